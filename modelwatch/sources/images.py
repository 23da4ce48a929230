"""Image-side sources: sidecar metadata folders, file manifests and VOC XML annotations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from modelwatch.sources.tables import in_few_tasks, many_folders

SIDECAR_SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("img_src", T.StringType()),
                               T.StructField("earth_date", T.StringType()), T.StructField("sol", T.IntegerType())])
SIDECAR_OUTPUT = "image_id bigint, image string, date timestamp, martian_sol int"


def _has_files(spark: SparkSession, folder: str) -> bool:
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(path) and fs.listFiles(path, True).hasNext()


def _parent(path: F.Column) -> F.Column:
    return F.regexp_replace(path, r"/[^/]*$", "")


def read_sidecars(spark: SparkSession, folder: str, image_ids: DataFrame | None = None) -> DataFrame:
    """One row per image folder from its JSON sidecar; the date becomes 12:00 UTC of earth_date.

    ``folder`` holds one sub-folder per image, named by (or ending in) the
    image ID. ``image_ids`` (column image_id), when given, keeps only those
    images. No folders gives an empty result with the same columns.
    """
    if not _has_files(spark, folder):
        return spark.createDataFrame([], SIDECAR_OUTPUT)
    with many_folders(spark):
        files = spark.read.schema(SIDECAR_SCHEMA).option("recursiveFileLookup", "true").option("pathGlobFilter", "*.json").json(folder)
    rows = in_few_tasks(files.withColumn("_dir", _parent(F.col("_metadata.file_path"))))
    noon = F.timestamp_seconds(F.unix_date(F.to_date("earth_date")).cast("long") * 86400 + 43200)
    out = rows.select(F.regexp_extract("_dir", r"(\d+)$", 1).cast("long").alias("image_id"),
                      F.concat(F.col("_dir"), F.lit("/image.jpg")).alias("image"), noon.alias("date"),
                      F.col("sol").alias("martian_sol"))
    if image_ids is not None:
        out = out.join(image_ids.select("image_id"), "image_id", "left_semi")
    return out


def image_manifest(spark: SparkSession, paths: str | Sequence[str],
                   extensions: Sequence[str] = ("jpg", "jpeg", "png")) -> DataFrame:
    """Image files under folders or globs: path, size, label (the parent folder) and file name.

    Only file metadata is read; the binary content column is never selected,
    so it is pruned from the scan.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .load(list(paths) if not isinstance(paths, str) else paths))
    ext = F.lower(F.regexp_extract("path", r"\.([^./]+)$", 1))
    return (files.where(ext.isin([e.lower() for e in extensions]))
            .select("path", F.col("length").alias("bytes"),
                    F.regexp_extract("path", r"/([^/]+)/[^/]+$", 1).alias("label"),
                    F.regexp_extract("path", r"/([^/]+)$", 1).alias("file_name")))


VOC_BOX = T.StructType([T.StructField(c, T.DoubleType()) for c in ("xmin", "ymin", "xmax", "ymax")])
VOC_SCHEMA = T.StructType([
    T.StructField("filename", T.StringType()),
    T.StructField("object", T.ArrayType(T.StructType([
        T.StructField("name", T.StringType()), T.StructField("bndbox", VOC_BOX),
        T.StructField("part", T.ArrayType(T.StructType([
            T.StructField("name", T.StringType()), T.StructField("bndbox", VOC_BOX)]))),
    ]))),
])


def read_voc(spark: SparkSession, folder: str) -> DataFrame:
    """One row per object and per part box of a VOC XML corpus; files that do not parse are skipped.

    Coordinates are rounded half to even. Returns filename, kind ('object' or
    'part'), name, object_index, xmin, ymin, xmax, ymax.
    """
    docs = in_few_tasks(spark.read.format("xml").option("rowTag", "annotation").option("mode", "DROPMALFORMED")
                        .schema(VOC_SCHEMA).load(folder).where(F.col("filename").isNotNull()))
    objs = docs.select("filename", F.posexplode("object").alias("object_index", "o"))

    def box(kind: str, of: F.Column) -> F.Column:
        return F.struct(F.lit(kind).alias("kind"), of["name"].alias("name"), of["bndbox"].alias("b"))

    # An object and its parts come from one pass over the files.
    parts = F.transform(F.filter(F.coalesce("o.part", F.array()), lambda p: p.isNotNull()), lambda p: box("part", p))
    boxes = objs.select("filename", "object_index", F.explode(F.concat(F.array(box("object", F.col("o"))), parts)).alias("x"))
    return boxes.select("filename", "x.kind", "x.name", "object_index", *[
        F.bround(F.col("x.b")[c], 0).cast("int").alias(c) for c in ("xmin", "ymin", "xmax", "ymax")]).where(F.col("xmin").isNotNull())

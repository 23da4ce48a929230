"""Imagery jobs over the terrain-mask catalogue: missing assets and mask regions as boxes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from modelwatch.functions.timecols import utc
from modelwatch.operators import detection as D
from modelwatch.operators.enrich import cell_means, score_arrays
from modelwatch.operators.masks import masks_to_boxes as _masks_to_boxes
from modelwatch.operators.sampling import split_column
from modelwatch.session import new_output_dir
from modelwatch.sources.tables import in_all_tasks, read_table
from modelwatch.sources.yolo import to_yolo, write_yolo

_MASK = ("image_id", "height", "width", "pixels")


def pending_assets(spark: SparkSession, root: str) -> DataFrame:
    """Catalogued images still missing their image file, their sidecar, or both."""
    cat = read_table(spark, root, "terrain_masks").select("image_id", "earth_date", "image_path", "sidecar_path")
    img, side = F.col("image_path").isNull(), F.col("sidecar_path").isNull()
    missing = F.when(img & side, F.lit("both")).when(img, F.lit("image")).when(side, F.lit("sidecar"))
    return cat.where(img | side).select("image_id", "earth_date", missing.alias("missing"))


PENDING_ASSETS_SQL = """SELECT image_id, earth_date,
  CASE WHEN image_path IS NULL AND sidecar_path IS NULL THEN 'both' WHEN image_path IS NULL THEN 'image'
       ELSE 'sidecar' END AS missing
FROM terrain_masks WHERE image_path IS NULL OR sidecar_path IS NULL"""


def masks_to_boxes(spark: SparkSession, root: str) -> DataFrame:
    """Every 8-connected same-class region of each terrain mask as a box; also written as JSON by image."""
    boxes = _masks_to_boxes(in_all_tasks(read_table(spark, root, "terrain_masks").select(*_MASK)))
    out = new_output_dir(spark, "mask-boxes")
    boxes.write.mode("overwrite").parquet(out)
    stored = spark.read.schema(boxes.schema).parquet(out)
    (stored.repartitionByRange("image_id").sortWithinPartitions("image_id", "class_id", "y", "x")
     .write.mode("overwrite").json(f"{out}-json"))
    return stored


def detector_training_set(spark: SparkSession, root: str, seed: int = 23, test_fraction: float = 0.25) -> DataFrame:
    """Cleaned box labels of terrain masks, with each image in a train or test part, for training a detector.

    Writes one label file per image under its part, the boxes as JSON annotation records and the rejected images
    counted by reason. An image's part depends on the seed and its ID alone.
    """
    masks, out = read_table(spark, root, "terrain_masks"), new_output_dir(spark, "detector-training")
    place = Window.partitionBy("image_id").orderBy("class_id", "x", "y", "w", "h")  # the regions of one image
    regions = _masks_to_boxes(in_all_tasks(masks.select(*_MASK))).withColumn("box_index", F.row_number().over(place)).drop("n_pixels")
    regions.write.parquet(f"{out}/regions")
    kept, rejected = D.clean_annotations(spark.read.schema(regions.schema).parquet(f"{out}/regions"), masks.select("image_id", "width", "height"))
    rejected.groupBy("reason").agg(F.count(F.lit(1)).alias("n_images")).write.json(f"{out}/rejected")
    relative = to_yolo(kept, masks).drop("class_id")
    rows = kept.join(relative, ["image_id", "box_index"]).withColumn("part", split_column(seed, "image_id", test_fraction))
    rows.write.parquet(f"{out}/boxes")
    stored = spark.read.schema(rows.schema).parquet(f"{out}/boxes")
    for part in ("train", "test"):
        write_yolo(stored.where(F.col("part") == part), f"{out}/{part}")
    record = F.struct("class_id", "x", "y", "w", "h")
    stored.groupBy("image_id", "part").agg(F.array_sort(F.collect_list(record)).alias("boxes")).write.json(f"{out}/annotations")
    return stored.select("image_id", "class_id", "x", "y", "w", "h", "cx", "cy", "rw", "rh", "part")


def image_anomaly_scores(spark: SparkSession, root: str, new_since: str = "2024-04-01", cells: int = 12) -> DataFrame:
    """How unusual each image taken since a day looks beside those taken before it: 0 like their mean, towards 1 far from it.

    Images are compared by the mean grey values of a grid of cells. Only images from before the day shape the baseline, so a
    new image never changes the score of another. Images whose pixels do not fill their size count on neither side.
    """
    images, out = read_table(spark, root, "scan_images"), new_output_dir(spark, "image-cells")
    features = images.select("image_id", "taken_at", F.coalesce(F.col("taken_at") < F.lit(utc(new_since)), F.lit(False)).alias("known"),
                             cell_means(cells)("height", "width", "pixels").alias("means"))
    features.where("means is not null").write.parquet(out)  # each image is read once, for both sides
    stored = spark.read.schema(features.schema).parquet(out)
    return score_arrays(stored.where("not known"), stored.where("known"), "means").select("image_id", "taken_at", "anomaly_score")


IMAGE_ANOMALY_SCORES_SQL = """WITH usable AS (
  SELECT *, coalesce(taken_at < TIMESTAMPTZ '2024-04-01 00:00:00+00', false) AS known FROM scan_images
  WHERE len(pixels) = height * width AND height % 12 = 0 AND width % 12 = 0 AND list_count(pixels) = len(pixels)),
dots AS (SELECT image_id, taken_at, known, height, width, unnest(pixels) AS grey, generate_subscripts(pixels, 1) - 1 AS i FROM usable),
cells AS (SELECT image_id, taken_at, known, (i // width) // (height // 12) AS r, (i % width) // (width // 12) AS c, avg(grey) AS x
          FROM dots GROUP BY ALL),
moments AS (SELECT r, c, avg(x) AS mean, stddev_pop(x) AS sd FROM cells WHERE known GROUP BY r, c),
far AS (SELECT image_id, taken_at, sqrt(avg(pow((x - mean) / sd, 2)) FILTER (WHERE sd > 0)) AS d
        FROM cells LEFT JOIN moments USING (r, c) WHERE NOT known GROUP BY image_id, taken_at)
SELECT image_id, taken_at, d / (1 + d) AS anomaly_score FROM far"""

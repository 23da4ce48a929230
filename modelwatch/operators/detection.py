"""Object-detection tables: parsing box lists, overlap joins, cleaning, NMS, matching and AP.

Boxes live one per row: (image_id, kind, box_index, class_id, confidence,
x, y, w, h). Pairwise work joins on (image, class) *and* a grid cell, so an
image with very many boxes never produces all pairs: only boxes that share
a cell meet, and each overlapping pair is kept in exactly one cell (the cell
of the top-left corner of their intersection).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelwatch.functions.boxes import contains, intersection, iou
from modelwatch.operators.metrics import running_sums

BOX_COLUMNS = ("image_id", "kind", "box_index", "class_id", "confidence", "x", "y", "w", "h")
CELL = 128.0


def whole_boxes(parsed: Column) -> Column:
    """A list of boxes, or NULL when any of them is not six numbers."""
    ok = F.forall(parsed, lambda b: b.isNotNull() & (F.size(b) == 6) & F.forall(b, lambda v: v.isNotNull()))
    return F.when(ok, parsed)


def parse_box_list(text: Column) -> Column:
    """A JSON list of [class_id, confidence, x, y, w, h]; NULL when any entry is not six numbers."""
    return whole_boxes(F.from_json(text, "array<array<double>>", {"mode": "PERMISSIVE"}))


def parse_boxes(annotations: DataFrame, text_col: str, kind: str, keep: Sequence[str] = ()) -> DataFrame:
    """One row per box of a list column; unparsable or empty text gives no rows."""
    rows = annotations.select("image_id", *keep, F.posexplode(parse_box_list(F.col(text_col))).alias("box_index", "b"))
    return rows.select(
        "image_id", *keep, F.lit(kind).alias("kind"), F.col("box_index").cast("int"),
        F.col("b")[0].cast("int").alias("class_id"), F.col("b")[1].alias("confidence"),
        F.col("b")[2].alias("x"), F.col("b")[3].alias("y"), F.col("b")[4].alias("w"), F.col("b")[5].alias("h"))


def all_boxes(annotations: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Label and detection boxes of every image."""
    return (parse_boxes(annotations, "label", "label", keep)
            .unionByName(parse_boxes(annotations, "objects_detected", "detection", keep)))


def unparsable_labels(annotations: DataFrame) -> DataFrame:
    """Images whose label text does not parse as a box list."""
    return annotations.where(F.col("label").isNotNull() & parse_box_list(F.col("label")).isNull()).select("image_id")


def _cells(lo: Column, size: Column, cell: float) -> Column:
    return F.sequence(F.floor(lo / cell).cast("long"), F.floor((lo + size) / cell).cast("long"))


def covered_cells(boxes: DataFrame, cell: float = CELL) -> DataFrame:
    """Each box once per grid cell it touches, as columns cx, cy."""
    return (boxes.withColumn("cx", F.explode(_cells(F.col("x"), F.col("w"), cell)))
            .withColumn("cy", F.explode(_cells(F.col("y"), F.col("h"), cell))))


def _prefixed(df: DataFrame, prefix: str, keys: Sequence[str]) -> DataFrame:
    return df.select(*keys, *[F.col(c).alias(f"{prefix}{c}") for c in df.columns if c not in keys])


def overlap_pairs(left: DataFrame, right: DataFrame, keys: Sequence[str] = ("image_id", "class_id"),
                  cell: float = CELL) -> DataFrame:
    """Pairs of boxes with the same keys whose intersection has positive area.

    Columns of ``left`` are prefixed ``a_`` and of ``right`` ``b_`` (keys kept
    as they are), plus ``iou``.
    """
    a = _prefixed(covered_cells(left, cell), "a_", keys)
    b = _prefixed(covered_cells(right, cell), "b_", keys)
    cond = [a[k] == b[k] for k in keys] + [a["a_cx"] == b["b_cx"], a["a_cy"] == b["b_cy"]]
    j = a.join(b, cond, "inner").select(*[a[k] for k in keys], *[c for c in a.columns if c not in keys],
                                        *[c for c in b.columns if c not in keys])
    A = [F.col(f"a_{c}") for c in ("x", "y", "w", "h")]
    B = [F.col(f"b_{c}") for c in ("x", "y", "w", "h")]
    owner = ((F.floor(F.greatest(A[0], B[0]) / cell) == F.col("a_cx"))
             & (F.floor(F.greatest(A[1], B[1]) / cell) == F.col("a_cy")))
    pairs = j.where(owner & (intersection(*A, *B) > 0)).drop("a_cx", "a_cy", "b_cx", "b_cy")
    return pairs.withColumn("iou", iou(*A, *B))


def nested_boxes(boxes: DataFrame, keys: Sequence[str] = ("image_id", "class_id"), cell: float = CELL) -> DataFrame:
    """(image_id, box_index) of boxes contained, edges included, in another box with the same keys.

    The inner box is placed only in the cell of its top-left corner, the outer
    box in every cell it covers, so each (inner, outer) pair meets once.
    """
    inner = _prefixed(boxes.withColumn("cx", F.floor(F.col("x") / cell).cast("long"))
                      .withColumn("cy", F.floor(F.col("y") / cell).cast("long")), "i_", keys)
    outer = _prefixed(covered_cells(boxes, cell), "o_", keys)
    cond = [inner[k] == outer[k] for k in keys] + [inner["i_cx"] == outer["o_cx"], inner["i_cy"] == outer["o_cy"],
                                                   inner["i_box_index"] != outer["o_box_index"]]
    j = inner.join(outer, cond, "inner")
    I = [F.col(f"i_{c}") for c in ("x", "y", "w", "h")]
    O = [F.col(f"o_{c}") for c in ("x", "y", "w", "h")]
    return (j.where(contains(*O, *I)).select(inner["image_id"], F.col("i_box_index").alias("box_index"))
            .distinct())


def drop_nested(boxes: DataFrame, cell: float = CELL) -> DataFrame:
    """Boxes not lying inside another box of the same image and class (identical boxes both go)."""
    return boxes.join(nested_boxes(boxes, cell=cell), ["image_id", "box_index"], "left_anti")


def with_image_share(boxes: DataFrame, sizes: DataFrame) -> DataFrame:
    """Add area, share of the image and the image's summed coverage."""
    j = boxes.join(sizes.select("image_id", "width", "height"), "image_id", "inner")
    share = (F.col("w") * F.col("h")) / (F.col("width") * F.col("height"))
    return (j.withColumn("area", F.col("w") * F.col("h")).withColumn("share", share)
            .withColumn("coverage", F.sum("share").over(Window.partitionBy("image_id"))))


def clean_annotations(labels: DataFrame, sizes: DataFrame, min_share: float = 0.001, min_coverage: float = 0.5,
                      max_boxes: int = 7) -> tuple[DataFrame, DataFrame]:
    """Drop nested boxes, then tiny ones; reject sparse and crowded images.

    Returns (kept boxes, rejected images with reason). ``sizes`` lists the images; one without boxes is sparse.
    """
    kept = drop_nested(labels)
    sized = kept.join(sizes.select("image_id", "width", "height"), "image_id", "inner")
    share = (F.col("w") * F.col("h")) / (F.col("width") * F.col("height"))
    big = sized.withColumn("share", share).where(F.col("share") >= min_share)
    per_image = big.groupBy("image_id").agg(F.sum("share").alias("coverage"), F.count(F.lit(1)).alias("n"))
    verdict = per_image.select("image_id", F.when(F.col("coverage") < min_coverage, F.lit("low_coverage"))
                               .when(F.col("n") > max_boxes, F.lit("too_many_boxes")).alias("reason"))
    emptied = sizes.select("image_id").join(per_image, "image_id", "left_anti").select(
        "image_id", F.lit("low_coverage").alias("reason"))
    rejected = verdict.where(F.col("reason").isNotNull()).unionByName(emptied)
    out = big.join(verdict.where(F.col("reason").isNull()).select("image_id"), "image_id", "left_semi")
    return out.select(*[c for c in labels.columns]), rejected


def non_max_suppression(dets: DataFrame, threshold: float = 0.45, keys: Sequence[str] = ("image_id", "class_id")
                        ) -> DataFrame:
    """Greedy NMS per image and class by falling confidence (ties by box_index).

    A detection is kept unless a kept one before it has IoU >= threshold.
    The fold runs over each (image, class) group's detections, which a
    detector bounds by its fixed output size.
    """
    item = F.struct((-F.col("confidence")).alias("neg"), "box_index", "confidence", "x", "y", "w", "h")
    groups = dets.groupBy(*keys).agg(F.array_sort(F.collect_list(item)).alias("items"))

    def overlaps(k, d):
        return iou(k["x"], k["y"], k["w"], k["h"], d["x"], d["y"], d["w"], d["h"]) >= threshold

    kept = F.aggregate("items", F.filter(F.col("items"), lambda _: F.lit(False)),
                       lambda acc, d: F.when(F.exists(acc, lambda k: overlaps(k, d)), acc)
                       .otherwise(F.concat(acc, F.array(d))))
    return (groups.select(*keys, F.explode(kept).alias("d"))
            .select(*keys, "d.box_index", "d.confidence", "d.x", "d.y", "d.w", "d.h"))


def match_detections(dets: DataFrame, labels: DataFrame, iou_threshold: float = 0.5, cell: float = CELL) -> DataFrame:
    """Each detection's best same-class label box and whether it is a true positive.

    The best label has the highest IoU (ties: lower label index); with no
    overlapping label it is the image's lowest-index label of that class at
    IoU 0. A detection is a true positive when that IoU >= threshold and no
    higher-confidence detection (ties: lower box_index) of the image took the
    same label box as a true positive; there is no second choice.
    """
    pairs = overlap_pairs(dets, labels, cell=cell)
    w_best = Window.partitionBy("image_id", "a_box_index").orderBy(F.col("iou").desc(), F.col("b_box_index"))
    best = (pairs.withColumn("_r", F.row_number().over(w_best)).where(F.col("_r") == 1)
            .select("image_id", F.col("a_box_index").alias("box_index"),
                    F.col("b_box_index").alias("_lab"), F.col("iou").alias("_iou")))
    first_label = labels.groupBy("image_id", "class_id").agg(F.min("box_index").alias("_first"))
    d = (dets.join(best, ["image_id", "box_index"], "left")
         .join(first_label, ["image_id", "class_id"], "left"))
    d = d.select("image_id", "box_index", "class_id", "confidence",
                 F.coalesce("_lab", "_first").cast("int").alias("matched_label"),
                 F.when(F.col("_lab").isNotNull(), F.col("_iou"))
                 .when(F.col("_first").isNotNull(), F.lit(0.0)).alias("iou"))
    passing = F.col("iou") >= iou_threshold
    w_claim = Window.partitionBy("image_id", "matched_label", passing).orderBy(F.col("confidence").desc(),
                                                                                 F.col("box_index"))
    ranked = d.withColumn("_c", F.row_number().over(w_claim))
    return ranked.select("image_id", "box_index", "class_id", "confidence", "matched_label", "iou",
                         (F.coalesce(passing, F.lit(False)) & (F.col("_c") == 1)).alias("tp"))


def precision_recall(matches: DataFrame, n_labels: DataFrame) -> DataFrame:
    """Running precision and recall per class by falling confidence (ties: image_id, box_index)."""
    m = matches.withColumn("_tp", F.col("tp").cast("long")).withColumn("_fp", (~F.col("tp")).cast("long"))
    run = running_sums(m, ["class_id"], "confidence", ["_tp", "_fp"], descending=True,
                       tie_cols=["image_id", "box_index"], with_rank=True, value_range=(0.0, 1.0))
    run = run.join(n_labels, "class_id", "left").fillna(0, ["n_labels"])
    return run.select("class_id", "rank", "image_id", "box_index", F.col("cum__tp").cast("long").alias("cum_tp"),
                      F.col("cum__fp").cast("long").alias("cum_fp"), (F.col("cum__tp") / F.col("rank")).alias("precision"),
                      F.when(F.col("n_labels") > 0, F.col("cum__tp") / F.col("n_labels")).alias("recall"),
                      "tp", "n_labels")


def average_precision(curve: DataFrame, n_labels: DataFrame, classes: Sequence[int], block: int = 1024) -> DataFrame:
    """All-point interpolated AP per class: sum over true positives of (1/n_labels) * max precision at or after.

    The suffix maximum of precision is taken within blocks of ranks and
    combined with the maxima of later blocks, so no class is one task.
    Classes without labels or detections get AP 0; a NULL class row holds the mean.
    """
    c = curve.withColumn("_blk", F.floor((F.col("rank") - 1) / block))
    w_in = Window.partitionBy("class_id", "_blk").orderBy(F.col("rank").desc()).rowsBetween(
        Window.unboundedPreceding, 0)
    c = c.withColumn("_in", F.max("precision").over(w_in))
    blocks = c.groupBy("class_id", "_blk").agg(F.max("precision").alias("_bm"))
    w_later = Window.partitionBy("class_id").orderBy(F.col("_blk").desc()).rowsBetween(Window.unboundedPreceding, -1)
    later = blocks.select("class_id", "_blk", F.max("_bm").over(w_later).alias("_later"))
    c = c.join(later, ["class_id", "_blk"], "left")
    interp = F.greatest(F.col("_in"), F.coalesce(F.col("_later"), F.lit(0.0)))
    ap = (c.where(F.col("tp") & (F.col("n_labels") > 0))
          .groupBy("class_id").agg(F.sum(interp / F.col("n_labels")).alias("ap")))
    spark = curve.sparkSession
    all_classes = spark.createDataFrame([(int(k),) for k in classes], "class_id int")
    per = (all_classes.join(n_labels, "class_id", "left").join(ap, "class_id", "left")
           .select("class_id", F.coalesce("n_labels", F.lit(0)).cast("long").alias("n_labels"),
                   F.coalesce("ap", F.lit(0.0)).alias("ap")))
    mean = per.agg(F.lit(None).cast("int").alias("class_id"), F.sum("n_labels").cast("long").alias("n_labels"),
                   F.avg("ap").alias("ap"))
    return per.unionByName(mean)


def rescale_boxes(net_boxes: DataFrame, sizes: DataFrame | None = None, net_w: int = 416, net_h: int = 416) -> DataFrame:
    """Undo letterbox padding: corners given as fractions of the network input to image pixels.

    ``net_boxes`` has image_id, box_index and fx_min, fy_min, fx_max, fy_max;
    the image is scaled to fit the network keeping its aspect ratio, so the
    padded side is removed and the rest stretched back. Corners are
    truncated to integers; there is no clipping. Without ``sizes``, the boxes
    carry their image's width and height.
    """
    j = net_boxes if sizes is None else net_boxes.join(sizes.select("image_id", "width", "height"), "image_id", "inner")
    W, H = F.col("width").cast("double"), F.col("height").cast("double")
    fit_w = F.lit(net_w) / W < F.lit(net_h) / H
    new_w = F.when(fit_w, F.lit(float(net_w))).otherwise(W * net_h / H)
    new_h = F.when(fit_w, H * net_w / W).otherwise(F.lit(float(net_h)))
    x_off, x_scale = (F.lit(net_w) - new_w) / 2 / net_w, new_w / net_w
    y_off, y_scale = (F.lit(net_h) - new_h) / 2 / net_h, new_h / net_h
    return j.select("image_id", "box_index",
                    ((F.col("fx_min") - x_off) / x_scale * W).cast("int").alias("xmin"),
                    ((F.col("fy_min") - y_off) / y_scale * H).cast("int").alias("ymin"),
                    ((F.col("fx_max") - x_off) / x_scale * W).cast("int").alias("xmax"),
                    ((F.col("fy_max") - y_off) / y_scale * H).cast("int").alias("ymax"))


def augment_boxes(boxes: DataFrame, params: DataFrame, net_w: int = 416, net_h: int = 416) -> DataFrame:
    """Boxes of a resized, shifted and possibly mirrored training image; boxes that vanish are dropped.

    ``params`` has image_id, width, height, new_w, new_h, dx, dy, flip. Corners
    are scaled, shifted, clamped to the network size and truncated; a flip
    mirrors them horizontally.
    """
    j = boxes.join(params, "image_id", "inner")
    sx = F.col("new_w").cast("double") / F.col("width")
    sy = F.col("new_h").cast("double") / F.col("height")

    def clamp(v, hi):
        return F.least(F.lit(float(hi)), F.greatest(F.lit(0.0), v)).cast("int")

    xmin = clamp(F.col("x") * sx + F.col("dx"), net_w)
    xmax = clamp((F.col("x") + F.col("w")) * sx + F.col("dx"), net_w)
    ymin = clamp(F.col("y") * sy + F.col("dy"), net_h)
    ymax = clamp((F.col("y") + F.col("h")) * sy + F.col("dy"), net_h)
    moved = j.select("image_id", "box_index", "flip", xmin.alias("xmin"), ymin.alias("ymin"),
                     xmax.alias("xmax"), ymax.alias("ymax"))
    kept = moved.where((F.col("xmax") > F.col("xmin")) & (F.col("ymax") > F.col("ymin")))
    return kept.select("image_id", "box_index",
                       F.when(F.col("flip"), F.lit(net_w) - F.col("xmax")).otherwise(F.col("xmin")).alias("xmin"),
                       "ymin",
                       F.when(F.col("flip"), F.lit(net_w) - F.col("xmin")).otherwise(F.col("xmax")).alias("xmax"),
                       "ymax")


def corners_to_xywh(corners: DataFrame) -> DataFrame:
    """Corner boxes to integer [class, confidence, x, y, width, height] records.

    ``corners`` has image_id, kind, box_index, class_id, confidence, xmin,
    ymin, xmax, ymax; labels get confidence 1 and widths are truncated.
    """
    return corners.select(
        "image_id", "kind", "box_index", "class_id",
        F.when(F.col("kind") == "label", F.lit(1.0)).otherwise(F.col("confidence")).alias("confidence"),
        F.col("xmin").cast("int").alias("x"), F.col("ymin").cast("int").alias("y"),
        (F.col("xmax") - F.col("xmin")).cast("int").alias("w"), (F.col("ymax") - F.col("ymin")).cast("int").alias("h"))


# Anchor boxes (width, height in network pixels) of a three-scale YOLO detector, smallest first.
YOLO_ANCHORS = ((10, 13), (16, 30), (33, 23), (30, 61), (62, 45), (59, 119), (116, 90), (156, 198), (373, 326))


def decode_grid(cells: DataFrame, obj_threshold: float = 0.5, net_w: int = 416, net_h: int = 416,
                anchors: Sequence[tuple[int, int]] = YOLO_ANCHORS) -> DataFrame:
    """Decode detector grid cells into scored boxes.

    ``cells`` has image_id, scale (0 is the coarsest grid), grid_h, grid_w,
    row, col, anchor (0..2) and out = [tx, ty, tw, th, objectness logit, class
    logits...]. Scale j uses anchor triple 2 - j. Centre offsets and
    objectness pass a sigmoid, sizes are anchor * exp, and each class score is
    objectness times the softmax of the class logits. Cells whose objectness is
    at or below the threshold are dropped. Returns image_id, scale, row, col,
    anchor, x, y, w, h (fractions of the network input, top-left corner),
    objectness, class_id and score of the best class.
    """
    table = F.array(*[F.array(F.lit(float(w)), F.lit(float(h))) for w, h in anchors])
    k = (F.lit(2) - F.col("scale")) * 3 + F.col("anchor")
    anchor = F.element_at(table, (k + 1).cast("int"))

    def sig(v):
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-v))

    out = F.col("out")
    obj = sig(out[4])
    logits = F.slice(out, 6, F.size(out) - 5)
    top = F.array_max(logits)
    exps = F.transform(logits, lambda z: F.exp(z - top))
    total = F.aggregate(exps, F.lit(0.0), lambda a, z: a + z)
    best = F.array_position(logits, top) - 1
    cx = (F.col("col") + sig(out[0])) / F.col("grid_w")
    cy = (F.col("row") + sig(out[1])) / F.col("grid_h")
    w = anchor[0] * F.exp(out[2]) / net_w
    h = anchor[1] * F.exp(out[3]) / net_h
    decoded = cells.select("image_id", "scale", "row", "col", "anchor", obj.alias("objectness"),
                           (cx - w / 2).alias("x"), (cy - h / 2).alias("y"), w.alias("w"), h.alias("h"),
                           best.cast("int").alias("class_id"), (obj / total).alias("score"))
    return decoded.where(F.col("objectness") > obj_threshold)


def detect_objects(outputs: DataFrame, obj_threshold: float = 0.5, nms_threshold: float = 0.45, n_classes: int = 20,
                   net: int = 416) -> DataFrame:
    """Final boxes in image pixels from a detector's raw grids.

    ``outputs`` has output_id, image_id, image_width, image_height, scale_index, grid_h, grid_w and grid_output (cells
    row by row, each with 3 anchors of 5 + ``n_classes`` values). Background anchors are left out before a grid is
    taken apart, so rows grow with the objects, not with the grids. Null grids have no boxes.
    """
    size = 5 + n_classes
    floor = math.log(obj_threshold / (1 - obj_threshold)) - 1e-6  # decoding applies the exact threshold
    anchors = F.sequence(F.lit(0), F.col("grid_h") * F.col("grid_w") * 3 - 1)
    # Each object takes its own values out of the grid, so that no row after this one carries the grid.
    objects = F.transform(F.filter(anchors, lambda i: F.get("grid_output", i * size + 4) > floor),
                          lambda i: F.struct(i.alias("i"), F.slice("grid_output", i * size + 1, size).cast("array<double>").alias("out")))
    found = outputs.select("output_id", "image_id", F.col("image_width").alias("width"), F.col("image_height").alias("height"),
                           F.col("scale_index").alias("scale"), "grid_h", "grid_w", F.inline(objects))
    place = F.struct("output_id", F.floor(F.col("i") / (F.col("grid_w") * 3)).cast("int").alias("grid_row"),
                     (F.floor(F.col("i") / 3) % F.col("grid_w")).cast("int").alias("grid_col"), (F.col("i") % 3).alias("anchor"),
                     "width", "height")
    cells = found.select(F.struct("image_id", place.alias("at")).alias("image_id"), "scale", "grid_h", "grid_w", place["grid_row"].alias("row"),
                         place["grid_col"].alias("col"), place["anchor"].alias("anchor"), "out")
    boxes = decode_grid(cells, obj_threshold, net, net)
    at = F.col("image_id.at")
    index = F.struct(at["output_id"].alias("output_id"), at["grid_row"].alias("grid_row"), at["grid_col"].alias("grid_col"),
                     at["anchor"].alias("anchor"), "class_id", "score")
    pixels = rescale_boxes(boxes.select(F.col("image_id.image_id").alias("image_id"), at["width"].alias("width"), at["height"].alias("height"),
                                        index.alias("box_index"), F.col("x").alias("fx_min"), F.col("y").alias("fy_min"),
                                        (F.col("x") + F.col("w")).alias("fx_max"), (F.col("y") + F.col("h")).alias("fy_max")), None, net, net)
    dets = pixels.select("image_id", "box_index", F.col("box_index.class_id").alias("class_id"), F.col("box_index.score").alias("confidence"),
                         F.col("xmin").alias("x"), F.col("ymin").alias("y"), (F.col("xmax") - F.col("xmin")).alias("w"),
                         (F.col("ymax") - F.col("ymin")).alias("h"))
    return non_max_suppression(dets, nms_threshold).select(
        "image_id", *[F.col(f"box_index.{c}").alias(c) for c in ("output_id", "grid_row", "grid_col", "anchor")],
        "class_id", "confidence", "x", "y", "w", "h")

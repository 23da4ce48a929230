"""Segmentation masks to boxes: 8-connected regions per class, one box per region.

Each mask is one row (row-major class codes). Regions are found per mask in
``mapInPandas`` with a run-length union-find: each image row is cut into
runs of equal code, and runs of the same class in neighbouring rows that
touch (diagonals included) are merged. Spark spreads the masks over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

BOX_SCHEMA = T.StructType([
    T.StructField("image_id", T.LongType()), T.StructField("class_id", T.IntegerType()),
    T.StructField("x", T.IntegerType()), T.StructField("y", T.IntegerType()),
    T.StructField("w", T.IntegerType()), T.StructField("h", T.IntegerType()),
    T.StructField("n_pixels", T.LongType()),
])


def _find(parent: list[int], i: int) -> int:
    while parent[i] != i:
        parent[i] = parent[parent[i]]
        i = parent[i]
    return i


def regions(mask: np.ndarray, classes: tuple[int, ...] = (0, 1, 2, 3)) -> list[tuple[int, int, int, int, int, int]]:
    """(class, x, y, w, h, n_pixels) of every 8-connected region of a 2-D code array."""
    runs = []  # (row, start, end_inclusive, code)
    by_row: list[list[int]] = []
    for r in range(mask.shape[0]):
        row = mask[r]
        cuts = np.flatnonzero(np.diff(row)) + 1
        starts = np.concatenate(([0], cuts))
        ends = np.concatenate((cuts, [row.size])) - 1
        ids = []
        for s, e in zip(starts.tolist(), ends.tolist()):
            code = int(row[s])
            if code in classes:
                ids.append(len(runs))
                runs.append((r, s, e, code))
        by_row.append(ids)
    parent = list(range(len(runs)))
    for r in range(1, len(by_row)):
        above, here = by_row[r - 1], by_row[r]
        i = 0
        for b in here:
            _, bs, be, bc = runs[b]
            while i < len(above) and runs[above[i]][2] < bs - 1:
                i += 1
            j = i
            while j < len(above) and runs[above[j]][1] <= be + 1:
                a = above[j]
                if runs[a][3] == bc:
                    ra, rb = _find(parent, a), _find(parent, b)
                    if ra != rb:
                        parent[rb] = ra
                j += 1
    boxes: dict[int, list[int]] = {}
    for k, (r, s, e, code) in enumerate(runs):
        root = _find(parent, k)
        box = boxes.get(root)
        if box is None:
            boxes[root] = [code, s, r, e, r, e - s + 1]
        else:
            box[1] = min(box[1], s)
            box[2] = min(box[2], r)
            box[3] = max(box[3], e)
            box[4] = max(box[4], r)
            box[5] += e - s + 1
    return [(c, x0, y0, x1 - x0 + 1, y1 - y0 + 1, n) for c, x0, y0, x1, y1, n in boxes.values()]


def _boxes_of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        out = []
        for image_id, height, width, pixels in zip(pdf["image_id"], pdf["height"], pdf["width"], pdf["pixels"]):
            mask = np.asarray(pixels, dtype=np.int32).reshape(int(height), int(width))
            out.extend((int(image_id), *reg) for reg in regions(mask))
        yield pd.DataFrame(out, columns=[f.name for f in BOX_SCHEMA.fields])


def masks_to_boxes(masks: DataFrame) -> DataFrame:
    """One row per connected region of each mask: image_id, class_id, x, y, w, h, n_pixels."""
    return masks.select("image_id", "height", "width", "pixels").mapInPandas(_boxes_of_batches, BOX_SCHEMA)

"""Box geometry expressions: IoU, containment and coordinate conversions.

Boxes are (x, y, w, h) in pixels with a top-left origin; corners are
(x, y, x + w, y + h). There is no +1 pixel term.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def intersection(ax: Column, ay: Column, aw: Column, ah: Column,
                 bx: Column, by: Column, bw: Column, bh: Column) -> Column:
    """Area of the overlap of two boxes (0 when they only touch or are apart)."""
    iw = F.least(ax + aw, bx + bw) - F.greatest(ax, bx)
    ih = F.least(ay + ah, by + bh) - F.greatest(ay, by)
    return F.greatest(iw, F.lit(0.0)) * F.greatest(ih, F.lit(0.0))


def iou(ax: Column, ay: Column, aw: Column, ah: Column,
        bx: Column, by: Column, bw: Column, bh: Column) -> Column:
    """Intersection over union; 0 when the union is 0."""
    inter = intersection(ax, ay, aw, ah, bx, by, bw, bh)
    union = aw * ah + bw * bh - inter
    return F.when(union > 0, inter / union).otherwise(F.lit(0.0))


def contains(ox: Column, oy: Column, ow: Column, oh: Column,
             ix: Column, iy: Column, iw: Column, ih: Column) -> Column:
    """True when the outer box contains the inner one, edges included."""
    return (ix >= ox) & (iy >= oy) & (ix + iw <= ox + ow) & (iy + ih <= oy + oh)


def yolo_center(x: Column, w: Column, size: Column) -> Column:
    """Box centre as a fraction of the image size."""
    return (x + w / 2) / size

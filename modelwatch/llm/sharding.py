"""Shards that each hold the corpus' mixture of sources, by proportional stratified interleaving.

Rows are shuffled within their source by a seeded hash, and each gets its fractional rank there: the third of nine
rows stands at about a third. Sorted by that fraction, every stretch of the corpus has each source in proportion; the
order is cut into shards of equal length. Ranks come from counts of narrow cells and a row number within each cell,
so neither a large source nor the whole order ever has to lie in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelwatch.llm.tables import save

CELLS = 4096


def _before(table: DataFrame, order: str, *groups: str) -> DataFrame:
    """``table`` of counts ``n`` with ``before``: their sum over the smaller cells of the same group."""
    window = Window.partitionBy(*groups).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return table.withColumn("before", F.coalesce(F.sum("n").over(window), F.lit(0)))


def interleave(rows: DataFrame, shards: int, source: str = "source", seed: int = 0) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot`` (gapless from 0 within the shard).

    Shards differ by at most one row, and hold each source in its share of the whole to within a few rows. The
    result depends on the rows and ``seed`` alone, not on partitioning. Columns must be of orderable types. Rows
    with a null source form a source of their own; equal rows are dealt out like any others; with fewer rows than
    shards some shards stay empty, and an empty table gives an empty result. Columns already called ``shard`` or
    ``slot`` are replaced.
    """
    columns = [c for c in rows.columns if c.lower() not in ("shard", "slot")]

    def cell(value: Column) -> Column:
        return F.least(F.floor(value * CELLS), F.lit(CELLS - 1)).cast("int")

    def unit(value: Column) -> Column:
        """A hash as a number from 0 to 1."""
        return F.shiftrightunsigned(value, 11) / float(1 << 53)

    drawn = rows.select(F.struct(*columns).alias("row"), F.col(source).cast("string").alias("source"), F.xxhash64(F.lit(seed), *columns).alias("draw"))
    drawn = drawn.withColumn("cell", cell(unit(F.col("draw"))))
    counts = _before(drawn.groupBy("source", "cell").agg(F.count("*").alias("n")), "cell", "source")
    counts = counts.withColumn("total", F.sum("n").over(Window.partitionBy("source")))
    nth = F.row_number().over(Window.partitionBy("source", "cell").orderBy("draw", "row"))
    ranked = drawn.withColumn("nth", nth).alias("d").join(
        counts.alias("c"), F.expr("d.source <=> c.source and d.cell = c.cell")).select("row", "d.source", "draw", "total", (F.col("before") + F.col("nth")).alias("rank"))
    # Each source starts at a random point of its first step, so that many small ones do not meet in the middle.
    ranked = save(ranked.withColumn("at", (F.col("rank") - unit(F.xxhash64(F.lit(seed), "source"))) / F.col("total")).withColumn("cell", cell(F.col("at")))
                  .drop("rank", "total"), "ranked")

    cells = _before(ranked.groupBy("cell").agg(F.count("*").alias("n")), "cell")
    size = cells.agg(F.sum("n").alias("size"))
    nth = F.row_number().over(Window.partitionBy("cell").orderBy("at", "source", "draw", "row"))
    placed = ranked.withColumn("nth", nth).join(cells.crossJoin(F.broadcast(size)), "cell").withColumn("place", F.col("before") + F.col("nth") - 1)
    placed = placed.withColumn("shard", F.expr(f"int(place * {shards} div size)"))
    return placed.select("row.*", "shard", F.expr(f"place - (shard * size + {shards - 1}) div {shards}").alias("slot"))


def write_shards(placed: DataFrame, path: str) -> None:
    """Write interleaved rows as Parquet, one folder for each shard, its files and rows in the order of slots."""
    placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)

"""Dense, ordered numbering of rows without a single-partition window.

A global ``row_number()`` moves every row into one task. Here the rows are
range-partitioned on the order, sorted within partitions and staged, which
fixes each row's partition and place. Spark's
``monotonically_increasing_id`` then equals (partition << 33) + place, so a
small table of per-partition counts, prefix-summed and broadcast, turns it
into a dense number. The count table has at most one row per partition and
group, so its size is bounded by the partition count plus the group count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from varloom.session import checkpoint_root, staged

_PARTITION_SHIFT = 33


def number_rows(rows: DataFrame, order_by: list[str], within: list[str] | None = None,
                start: int | Column = 1, out: str = "row_no",
                partitions: int | None = None) -> DataFrame:
    """Add ``out``: start, start+1, ... in ``order_by`` order, restarting per ``within`` group.

    The rows are staged (a reliable checkpoint) before they are dealt into
    ranges, so the range partitioner's sampling pass and a recomputed task see
    the same rows, and again once they are sorted: the counts per partition
    and the places within it are taken from one and the same copy. Two plans
    over the ranges would each draw their own range bounds. Rows tied on the whole order are told apart by their place in
    the staged rows, which is fixed; so a key repeated very often is split
    over several ranges instead of landing in one task, and tied rows get
    numbers in a fixed but open order.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    within = list(within or [])
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(c).asc_nulls_first() for c in within + order_by] + [F.col("_nr_tie")]
    fixed = rows.checkpoint(eager=True).withColumn("_nr_tie", F.monotonically_increasing_id())
    ranged = fixed.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    tagged = ranged.withColumn("_nr_id", F.monotonically_increasing_id()).withColumn(
        "_nr_part", F.shiftright("_nr_id", _PARTITION_SHIFT))
    groups = ["_nr_part"] + within
    counts = tagged.groupBy(*groups).agg(F.count(F.lit(1)).alias("_nr_count"),
                                         F.min("_nr_id").alias("_nr_first"))
    before = Window.partitionBy(*[F.col(c) for c in within]).orderBy("_nr_part").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_nr_offset", F.coalesce(F.sum("_nr_count").over(before), F.lit(0)))
    start_col = start if isinstance(start, Column) else F.lit(start)
    joined = tagged.join(F.broadcast(offsets.drop("_nr_count")), groups, "inner")
    numbered = joined.withColumn(
        out, (start_col + F.col("_nr_offset") + F.col("_nr_id") - F.col("_nr_first")).cast("bigint"))
    return numbered.drop("_nr_id", "_nr_part", "_nr_offset", "_nr_first", "_nr_tie")


def number_staged(rows: DataFrame, path: str, out: str = "row_no") -> DataFrame:
    """The rows staged at ``path``, with ``out``: 1, 2, ... in the order they were written.

    A row's partition and place in it are written with it, so reading the rows again
    in other partitions changes no number. Counts per partition (one row each) are
    prefix-summed and broadcast; no row moves. The sums are staged beside the rows, so
    that each later read of the numbered rows doesn't count all of them again.
    """
    tagged = staged(rows.withColumn("_ns_id", F.monotonically_increasing_id()), path).withColumn(
        "_ns_part", F.shiftright("_ns_id", _PARTITION_SHIFT))
    counts = tagged.groupBy("_ns_part").agg(F.count(F.lit(1)).alias("_ns_count"))
    before = Window.orderBy("_ns_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = counts.select("_ns_part", F.coalesce(F.sum("_ns_count").over(before), F.lit(0)).alias("_ns_offset"))
    offsets = staged(sums, f"{path}_offsets")
    joined = tagged.join(F.broadcast(offsets), "_ns_part")
    place = F.col("_ns_id") - F.shiftleft(F.col("_ns_part"), _PARTITION_SHIFT)
    return joined.withColumn(out, (F.col("_ns_offset") + place + 1).cast("bigint")).drop("_ns_id", "_ns_part", "_ns_offset")

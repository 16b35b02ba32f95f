"""Numbering rows 1..n within groups, in key order, at any group size.

``row_number().over(Window.partitionBy(group).orderBy(key))`` sorts each group in
one task, so a tenant holding a quarter of the rows would be numbered by a single
core.  Here the rows are range-partitioned on (group, key) instead - the sampled
range bounds split a hot group across many tasks - and each row's number is its
position inside its partition plus the number of rows of its group in earlier
partitions.  Those offsets come from a table with one row per (group, partition),
at most groups + partitions rows.  The partitioned rows are written once, so that
the offsets and the result are taken from the same partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeaudit.session import written_once


def sequence_rows(df: DataFrame, by: list[str], order: str | list[str], seq_col: str = "seq") -> DataFrame:
    """Add ``seq_col``: 1..n per group of ``by`` in ascending (binary) order of ``order``.

    ``order`` is one column or a list; NULLs sort first.  Rows equal in every order
    column get distinct numbers in arbitrary order.  With ``by=[]`` the whole input
    is one group, still numbered by many tasks.
    """
    keys = [*by, *([order] if isinstance(order, str) else order)]
    ranged = written_once(df.repartitionByRange(*keys).sortWithinPartitions(*keys)
                          .withColumn("_pid", F.spark_partition_id())
                          .withColumn("_pos", F.monotonically_increasing_id()), "sequence")
    groups = [f"_g{i}" for i in range(len(by))]
    stats = (ranged.groupBy(*[F.col(c).alias(g) for c, g in zip(by, groups)], F.col("_pid").alias("_sp"))
             .agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n")))
    before = Window.partitionBy(*groups).orderBy("_sp").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.select(*groups, "_sp", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    cond = [F.col("_pid") == F.col("_sp")] + [F.col(c).eqNullSafe(F.col(g)) for c, g in zip(by, groups)]
    joined = ranged.join(stats, cond, "inner")
    seq = (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("bigint")
    return joined.select(*df.columns, seq.alias(seq_col))


def ranges(seq: str, size: int) -> F.Column:
    """Inclusive range (page) number 1.. of a 1-based sequence number."""
    return F.expr(f"({seq} - 1) div {int(size)} + 1").cast("bigint")

"""Counter-sample logs: parsing sample lines and detecting counter changes.

A sample line holds 13 white-space separated fields: date, time, uptime, then the
collector counters S0, S1, E, O, P, YGC, YGCT, FGC, FGCT, GCT.  The 11th field
(FGC) counts full collections; a change is any sample whose FGC differs from the
previous sample of the same process (a decrease after a restart too).  The first
sample of a process is a change with no previous sample.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Names of the 13 fields of a sample line, in order.
FIELDS = ["date", "time", "uptime", "s0", "s1", "e", "o", "p", "ygc", "ygct", "fgc", "fgct", "gct"]
INTEGER_FIELDS = {"ygc", "fgc"}
TIME_FORMAT = "yyyy/MM/dd HH:mm:ss"
_INT = r"^[+-]?[0-9]+$"
_DEC = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
# Lines per bucket when the previous sample is looked up; bounds the rows one task sorts.
DEFAULT_BUCKET = 1 << 16


def fields(line: Column) -> Column:
    """The white-space separated fields of a line, outer white space ignored."""
    return F.split(F.regexp_replace(line, r"^\s+|\s+$", ""), r"\s+")


def _f(i: int) -> Column:
    return F.get(F.col("_fields"), i)


def with_fields(lines: DataFrame) -> DataFrame:
    return lines.withColumn("_fields", fields(F.col("line")))


def is_change_sample() -> Column:
    """Exactly 13 fields with an integer 11th field (FGC)."""
    return (F.size("_fields") == 13) & _whole(10)


def _whole(i: int) -> Column:
    """Field ``i`` is an integer that fits a bigint."""
    return _f(i).rlike(_INT) & _f(i).try_cast("bigint").isNotNull()


def sample_time() -> Column:
    """Fields 1-2 as a zoneless time; NULL unless they form a valid 'YYYY/MM/DD hh:mm:ss'."""
    text = F.concat_ws(" ", _f(0), _f(1))
    shaped = text.rlike(r"^[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")
    valid = shaped & F.try_to_timestamp(text, F.lit(TIME_FORMAT)).isNotNull()
    return F.when(valid, F.to_timestamp_ntz(text, F.lit(TIME_FORMAT)))


def is_full_sample() -> Column:
    """A complete sample: 13 fields, a valid time, decimal counters, integer YGC and FGC."""
    return is_timed_sample(FIELDS[2:])


def is_timed_sample(names: list[str]) -> Column:
    """13 fields with a valid time and, in the fields ``names``, numbers of their kind."""
    ok = (F.size("_fields") == 13) & sample_time().isNotNull()
    for name in names:
        i = FIELDS.index(name)
        ok = ok & (_whole(i) if name in INTEGER_FIELDS else _f(i).rlike(_DEC))
    return ok


def typed_sample() -> list[Column]:
    """Typed columns ts, uptime, s0 .. gct of a complete sample."""
    out = [sample_time().alias("ts")]
    for i, name in enumerate(FIELDS[2:], start=2):
        out.append(_f(i).try_cast("bigint" if name in INTEGER_FIELDS else "double").alias(name))
    return out


def line_bucket(order: str, bucket: int = DEFAULT_BUCKET) -> Column:
    """Bucket of a row: ``order`` div ``bucket``."""
    return F.floor(F.col(order) / bucket)


def previous_in_order(rows: DataFrame, key: str, order: str, carry: list[str],
                      bucket: int = DEFAULT_BUCKET) -> DataFrame:
    """Add ``prev_<c>`` for ``order`` and each ``carry`` column: the values of the row
    just before in ``order`` within the same ``key``.

    A window over the whole key would sort a busy process in one task.  Rows are
    instead windowed per (key, order div bucket); the first row of a bucket takes
    the last row of the nearest earlier non-empty bucket from a table with one row
    per bucket, joined on the bucket without reshuffling the rows.  Rows that
    already carry ``_bucket`` (``line_bucket`` of the same size), for instance
    because they were deduplicated on a partitioning by (key, _bucket), keep it, so
    that partitioning serves the window too.
    """
    cols = [order, *carry]
    b = rows if "_bucket" in rows.columns else rows.withColumn("_bucket", line_bucket(order, bucket))
    w = Window.partitionBy(key, "_bucket").orderBy(order)
    last = b.groupBy(key, "_bucket").agg(F.max_by(F.struct(*cols), F.col(order)).alias("_last"))
    b = b.select("*", *[F.lag(c).over(w).alias(f"prev_{c}") for c in cols])
    wb = Window.partitionBy(key).orderBy("_bucket")
    carry_in = last.select(F.col(key).alias("_k"), F.col("_bucket").alias("_b"),
                           F.lag("_last").over(wb).alias("_in"))
    j = b.join(carry_in, (F.col(key) == F.col("_k")) & (F.col("_bucket") == F.col("_b")), "left")
    first = F.col(f"prev_{order}").isNull()
    out = list(rows.columns)
    prevs = [F.when(first, F.col(f"_in.{c}")).otherwise(F.col(f"prev_{c}")).alias(f"prev_{c}") for c in cols]
    return j.select(*out, *prevs)


def changes(samples: DataFrame, key: str = "source", order: str = "line_no", counter: str = "fgc",
            carry: tuple[str, ...] = (), bucket: int = DEFAULT_BUCKET) -> DataFrame:
    """Samples whose counter differs from the previous sample's (the first one included)."""
    with_prev = previous_in_order(samples, key, order, [counter, *carry], bucket)
    return with_prev.filter(~F.col(counter).eqNullSafe(F.col(f"prev_{counter}")) | F.col(f"prev_{order}").isNull())

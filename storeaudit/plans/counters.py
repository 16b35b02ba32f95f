"""Counter-log jobs: typed samples, counter changes and the full-collection change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeaudit.operators import counters as C
from storeaudit.session import work_dir
from storeaudit.sources.lines import numbered_lines
from storeaudit.sources.tables import Store


def _lines(spark: SparkSession, root: str) -> DataFrame:
    """Distinct raw lines with their fields and line bucket; copies of a line are read once.

    The copies are removed on a partitioning by (source, line bucket), the one the
    change detection's window needs, so the log is shuffled once for both.
    """
    rows = Store(spark, root).gc_samples.select("source", "line_no", "line",
                                                C.line_bucket("line_no").alias("_bucket"))
    return C.with_fields(rows.repartition("source", "_bucket").distinct())


def parse_samples(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw lines into typed samples and the quarantined rest (source, line_no, line)."""
    ok = C.is_full_sample()
    samples = lines.filter(ok).select("source", "line_no", *C.typed_sample())
    rest = lines.filter(~ok).select("source", "line_no", "line")
    return samples, rest


def counter_samples(spark: SparkSession, root: str) -> DataFrame:
    """Typed samples of the raw counter logs; the other lines go to a quarantine table."""
    samples, rest = parse_samples(_lines(spark, root))
    rest.write.mode("overwrite").parquet(work_dir(spark, "counter_samples") + "/quarantine")
    return samples


_FIELDS_CTE = r"""d AS (SELECT DISTINCT source, line_no, line FROM gc_samples),
f AS (SELECT source, line_no, line, string_split_regex(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') AS x FROM d)"""
_INT = r"'^[+-]?[0-9]+$'"
_DEC = r"'^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$'"
_TS = r"""CASE WHEN regexp_full_match(x[1] || ' ' || x[2], '[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
  THEN try_strptime(x[1] || ' ' || x[2], '%Y/%m/%d %H:%M:%S') END"""
COUNTER_SAMPLES_SQL = f"""WITH {_FIELDS_CTE}
SELECT source, line_no, {_TS} AS ts,
  x[3]::DOUBLE AS uptime, x[4]::DOUBLE AS s0, x[5]::DOUBLE AS s1, x[6]::DOUBLE AS e, x[7]::DOUBLE AS o,
  x[8]::DOUBLE AS p, x[9]::BIGINT AS ygc, x[10]::DOUBLE AS ygct, x[11]::BIGINT AS fgc, x[12]::DOUBLE AS fgct,
  x[13]::DOUBLE AS gct
FROM f WHERE len(x) = 13 AND {_TS} IS NOT NULL
  AND regexp_matches(x[3], {_DEC}) AND regexp_matches(x[4], {_DEC}) AND regexp_matches(x[5], {_DEC})
  AND regexp_matches(x[6], {_DEC}) AND regexp_matches(x[7], {_DEC}) AND regexp_matches(x[8], {_DEC})
  AND regexp_matches(x[9], {_INT}) AND regexp_matches(x[10], {_DEC}) AND regexp_matches(x[11], {_INT})
  AND regexp_matches(x[12], {_DEC}) AND regexp_matches(x[13], {_DEC})"""


def change_samples(lines: DataFrame) -> DataFrame:
    """Lines that count for change detection: 13 fields with an integer FGC."""
    keep = [c for c in ("_bucket",) if c in lines.columns]
    return lines.filter(C.is_change_sample()).select(
        "source", "line_no", "line", C.sample_time().alias("ts"), F.get(F.col("_fields"), 10).try_cast("bigint").alias("fgc"),
        *keep)


def counter_changes(spark: SparkSession, root: str) -> DataFrame:
    """One row per change of the full-collection counter between consecutive samples of a process."""
    ch = C.changes(change_samples(_lines(spark, root)))
    return ch.select("source", "line_no", "ts", "fgc", "prev_line_no", "prev_fgc")


_CHANGES_CTE = f"""{_FIELDS_CTE},
s AS (SELECT source, line_no, line, {_TS} AS ts, x[11]::BIGINT AS fgc FROM f
      WHERE len(x) = 13 AND regexp_matches(x[11], {_INT})),
l AS (SELECT *, lag(line_no) OVER w AS prev_line_no, lag(fgc) OVER w AS prev_fgc, lag(line) OVER w AS prev_line
      FROM s WINDOW w AS (PARTITION BY source ORDER BY line_no))"""
COUNTER_CHANGES_SQL = f"""WITH {_CHANGES_CTE}
SELECT source, line_no, ts, fgc, prev_line_no, prev_fgc FROM l
WHERE prev_line_no IS NULL OR fgc IS DISTINCT FROM prev_fgc"""


def full_gc_log(spark: SparkSession, root: str) -> DataFrame:
    """Sample pairs around each change of the full-collection count, over many processes.

    Non-sample lines are quarantined; each change is also written as two text
    lines, the previous sample then the current one (the first sample alone).
    """
    lines = _lines(spark, root)
    out = work_dir(spark, "full_gc_log")
    lines.filter(~C.is_change_sample()).select("source", "line_no", "line") \
        .write.mode("overwrite").parquet(f"{out}/quarantine")
    ch = C.changes(change_samples(lines), carry=("line",))
    result = ch.select("source", "line_no", "line", "prev_line_no", "prev_line", "fgc")
    result.select(F.concat_ws("\n", "prev_line", "line").alias("value")).write.mode("overwrite").text(f"{out}/changes")
    return result


FULL_GC_LOG_SQL = f"""WITH {_CHANGES_CTE}
SELECT source, line_no, line, prev_line_no, prev_line, fgc FROM l
WHERE prev_line_no IS NULL OR fgc IS DISTINCT FROM prev_fgc"""


def collection_time(spark: SparkSession, root: str) -> DataFrame:
    """Time that garbage collection took per process and day, to find servers short of memory."""
    return daily_collection_time(Store(spark, root).gc_samples)


def daily_collection_time(lines: DataFrame) -> DataFrame:
    """Per process and day: samples, full collections, seconds in full and in all collections, the longest full one.

    Counters only grow until their process restarts, so a sample adds what it is above the
    one before it, or all it has if it is lower.  The gain belongs to the later sample's day.
    """
    counters = ["fgc", "fgct", "gct"]
    samples = (C.with_fields(lines).filter(C.is_timed_sample(counters)).select("source", "line_no", *C.typed_sample())
               .withColumn("_bucket", C.line_bucket("line_no")).dropDuplicates(["source", "_bucket", "line_no"]))
    rows = C.previous_in_order(samples, "source", "line_no", counters)

    def gain(c: str):
        return (F.when(F.col("prev_line_no").isNull(), 0).when(F.col(c) < F.col(f"prev_{c}"), F.col(c))
                .otherwise(F.col(c) - F.col(f"prev_{c}")))

    return rows.groupBy("source", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("samples"), F.sum(gain("fgc")).cast("bigint").alias("full_collections"),
        F.sum(gain("fgct")).cast("double").alias("full_seconds"), F.sum(gain("gct")).cast("double").alias("all_seconds"),
        F.max(gain("fgct")).cast("double").alias("longest_full_seconds"))


COLLECTION_TIME_SQL = r"""
WITH f AS (SELECT DISTINCT source, line_no, string_split_regex(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') AS x FROM gc_samples),
s AS (SELECT source, line_no, try_strptime(x[1] || ' ' || x[2], '%Y/%m/%d %H:%M:%S') AS ts, TRY_CAST(x[11] AS BIGINT) AS fgc,
        TRY_CAST(x[12] AS DOUBLE) AS fgct, TRY_CAST(x[13] AS DOUBLE) AS gct
      FROM f WHERE len(x) = 13 AND regexp_full_match(x[1] || ' ' || x[2], '[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
        AND regexp_matches(x[11], '^[+-]?[0-9]+$') AND regexp_matches(x[12], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$')
        AND regexp_matches(x[13], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$')),
l AS (SELECT *, lag(line_no) OVER w AS p, lag(fgc) OVER w AS a, lag(fgct) OVER w AS b, lag(gct) OVER w AS c
      FROM s WHERE ts IS NOT NULL AND fgc IS NOT NULL WINDOW w AS (PARTITION BY source ORDER BY line_no)),
g AS (SELECT source, ts::DATE AS day, CASE WHEN p IS NULL THEN 0 WHEN fgc < a THEN fgc ELSE fgc - a END AS full_n,
        CASE WHEN p IS NULL THEN 0 WHEN fgct < b THEN fgct ELSE fgct - b END AS full_s,
        CASE WHEN p IS NULL THEN 0 WHEN gct < c THEN gct ELSE gct - c END AS all_s FROM l)
SELECT source, day, count(*) AS samples, sum(full_n)::BIGINT AS full_collections, sum(full_s) AS full_seconds,
  sum(all_s) AS all_seconds, max(full_s) AS longest_full_seconds FROM g GROUP BY source, day"""


def memory_samples(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Samples of numbered log lines with the old generation's use and the full collections; and the lines that are none."""
    parsed, ok = C.with_fields(lines), C.is_timed_sample(["o", "fgc"])
    return (parsed.filter(ok).select("source", "line_no", *C.typed_sample()).select("source", "line_no", "ts", "o", "fgc"),
            parsed.filter(~F.coalesce(ok, F.lit(False))).select("source", "line_no", "line"))


def memory_freed(samples: DataFrame) -> DataFrame:
    """Use of the old generation before and after each rise of the full collections.

    ``samples`` carry the sample before them as prev_fgc and prev_o.  After a restart the
    counter is lower, which is no collection.
    """
    return samples.filter(F.col("fgc") > F.col("prev_fgc")).select(
        "source", F.col("line_no").alias("line_number"), "ts", (F.col("fgc") - F.col("prev_fgc")).alias("collections"),
        F.col("prev_o").alias("old_before"), F.col("o").alias("old_after"))


def full_gc_memory(spark: SparkSession, folder: str, skipped: str) -> DataFrame:
    """How full memory was before and after each full collection, from the log files in ``folder``.

    Lines that are no samples are written to ``skipped`` with their file and number.
    """
    lines = numbered_lines(spark, folder)
    samples, rest = memory_samples(lines)
    rest.write.parquet(skipped)
    return memory_freed(C.previous_in_order(samples, "source", "line_no", ["fgc", "o"]))

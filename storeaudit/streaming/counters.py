"""Counter-change detection over a stream of log lines that may arrive late.

State lives in tables under a work folder rather than in one state row per process:

* ``samples``  - every sample seen, appended per micro-batch, partitioned by line
  bucket so a batch reads back only the buckets it needs;
* ``buckets``  - per batch, one row per (process, bucket) it wrote: the small table
  that says which buckets exist, so no batch scans all samples to learn that;
* ``changes``  - change rows recomputed per (process, line bucket) by a batch;
* ``covered``  - the (process, bucket) pairs each batch recomputed;
* ``late``     - per batch and process, the highest line that has arrived and the number
  of rows that arrived below a line already seen, in earlier batches or in the same one.

A micro-batch recomputes only the buckets its rows fall in, plus the next
non-empty bucket of the process (whose first sample's predecessor may have
changed), reading the previous non-empty bucket for context.  The current result
is, for every (process, bucket), the change rows of the newest batch that covered
it, so a change emitted earlier and invalidated by a late row is corrected, and
the final result equals batch detection whatever the arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeaudit.operators import counters as C
from storeaudit.session import written_once
from storeaudit.streaming.incremental import read_batches, write_batch

SAMPLE_SCHEMA = "source string, line_no bigint, line string, ts timestamp_ntz, fgc bigint, bucket bigint, batch bigint"
CHANGE_SCHEMA = ("source string, line_no bigint, ts timestamp_ntz, fgc bigint, prev_line_no bigint, "
                 "prev_fgc bigint, bucket bigint, batch bigint")
COVER_SCHEMA = "source string, bucket bigint, batch bigint"
BUCKET_SCHEMA = "source string, bucket bigint, batch bigint"
LATE_SCHEMA = "source string, late_rows bigint, high bigint, batch bigint"
# Rows of one file whose running maximum one task works out; a file's stretches are joined by their maxima.
STRETCH = 100_000


def late_counts(rows: DataFrame, seen: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """Per process: rows that arrived below a line already seen, and the highest line so far.

    ``rows`` holds source, line_no, _file and _row (arrival order); ``seen`` the highest line
    (source, high) of earlier batches.  Rows without a process or line number have no place
    in a log and do not count.  A running maximum is kept per stretch of a file and started
    from the maxima of the stretches before it, so one busy process is spread over many tasks.
    """
    part = ["source", "_file", "_part"]
    rows = (rows.filter(F.col("source").isNotNull() & F.col("line_no").isNotNull())
            .withColumn("_part", F.floor(F.col("_row") / stretch)))
    earlier = Window.partitionBy("source").orderBy("_file", "_part").rowsBetween(Window.unboundedPreceding, -1)
    start = (rows.groupBy(*part).agg(F.max("line_no").alias("_top"))
             .join(seen, "source", "left")
             .select(*part, F.greatest(F.max("_top").over(earlier), "high").alias("_start"), "high"))
    before = Window.partitionBy(*part).orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    placed = (rows.withColumn("_before", F.max("line_no").over(before)).join(start, part)
              .withColumn("_before", F.greatest("_before", "_start")))
    return placed.groupBy("source").agg(F.count_if(F.col("line_no") < F.col("_before")).alias("late_rows"),
                                        F.greatest(F.max("line_no"), F.max("high")).alias("high"))


class CounterChangeState:
    """Incremental change detector writing its state under ``work``.

    ``timed`` keeps only samples whose first two fields form a valid time.
    """

    def __init__(self, spark: SparkSession, work: str, timed: bool = False, bucket: int = C.DEFAULT_BUCKET):
        self.spark, self.work, self.timed, self.bucket = spark, work, timed, bucket

    def _samples(self, lines: DataFrame) -> DataFrame:
        parsed = C.with_fields(lines.select("source", "line_no", "line").dropDuplicates(["source", "line_no"]))
        keep = C.is_change_sample()
        if self.timed:
            keep = keep & C.sample_time().isNotNull()
        return parsed.filter(keep).select(
            "source", "line_no", "line", C.sample_time().alias("ts"),
            F.get(F.col("_fields"), 10).try_cast("bigint").alias("fgc"),
            F.floor(F.col("line_no") / self.bucket).cast("bigint").alias("bucket"))

    def stored(self, buckets: list[int]) -> DataFrame:
        """Samples stored so far in some line buckets, repeats across batches removed.

        Samples are partitioned by bucket, so no file of another bucket is read.
        """
        return (read_batches(self.spark, f"{self.work}/samples", SAMPLE_SCHEMA)
                .filter(F.col("bucket").isin(buckets)).dropDuplicates(["source", "line_no"]))

    def bucket_index(self) -> DataFrame:
        """(source, bucket) of every stored bucket: one row per bucket and batch."""
        return read_batches(self.spark, f"{self.work}/buckets", BUCKET_SCHEMA)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        new = self._samples(batch).persist()
        # A replayed batch must not meet its own rows as if they had come before.
        seen = (read_batches(self.spark, f"{self.work}/late", LATE_SCHEMA).filter(F.col("batch") < batch_id)
                .groupBy("source").agg(F.max("high").alias("high")))
        late = written_once(late_counts(batch, seen), "late-rows")
        write_batch(late, f"{self.work}/late", batch_id)
        (new.withColumn("batch", F.lit(batch_id).cast("bigint")).write.mode("overwrite")
         .partitionBy("bucket").parquet(f"{self.work}/samples/batch={batch_id}"))
        write_batch(new.select("source", "bucket").distinct(), f"{self.work}/buckets", batch_id)

        buckets = self.bucket_index().select("source", F.col("bucket").alias("_b")).distinct()
        touched = new.select("source", "bucket").distinct()
        after = (touched.join(buckets, "source").filter(F.col("_b") > F.col("bucket"))
                 .groupBy("source", "bucket").agg(F.min("_b").alias("_next")))
        affected = touched.unionByName(after.select("source", F.col("_next").alias("bucket"))).distinct()
        prior = (affected.join(buckets, "source").filter(F.col("_b") < F.col("bucket"))
                 .groupBy("source", "bucket").agg(F.max("_b").alias("_prev")))
        needed = written_once(affected.unionByName(prior.select("source", F.col("_prev").alias("bucket"))).distinct(),
                              "needed-buckets")
        # One number per stretch of lines, whatever the number of processes.
        buckets = [row["bucket"] for row in needed.select("bucket").distinct().collect()]
        subset = self.stored(buckets).join(needed, ["source", "bucket"], "left_semi").drop("batch")
        found = C.changes(subset, bucket=self.bucket).join(affected, ["source", "bucket"], "left_semi")
        write_batch(found.select("source", "line_no", "ts", "fgc", "prev_line_no", "prev_fgc", "bucket"),
                    f"{self.work}/changes", batch_id)
        write_batch(affected, f"{self.work}/covered", batch_id)
        new.unpersist()

    def changes(self) -> DataFrame:
        """Current change rows: per (source, bucket), those of the newest batch covering it."""
        covered = read_batches(self.spark, f"{self.work}/covered", COVER_SCHEMA)
        newest = covered.groupBy("source", "bucket").agg(F.max("batch").alias("batch"))
        found = read_batches(self.spark, f"{self.work}/changes", CHANGE_SCHEMA)
        return found.join(newest, ["source", "bucket", "batch"], "inner")

    def touched_hours(self, batch_id: int) -> DataFrame:
        """(source, window_start) whose count the batch may have changed.

        These are the hours of every change ever found in the buckets it recomputed, so an
        hour that lost its last change is among them.
        """
        covered = (read_batches(self.spark, f"{self.work}/covered", COVER_SCHEMA)
                   .filter(F.col("batch") == batch_id).select("source", "bucket"))
        found = read_batches(self.spark, f"{self.work}/changes", CHANGE_SCHEMA)
        return (hourly_changes(found.join(covered, ["source", "bucket"], "left_semi"))
                .select("source", "window_start"))

    def late_rows(self) -> DataFrame:
        """Rows per process that arrived below a line already seen."""
        late = read_batches(self.spark, f"{self.work}/late", LATE_SCHEMA)
        return late.groupBy("source").agg(F.sum("late_rows").alias("late_rows"))


def hourly_changes(changes: DataFrame) -> DataFrame:
    """Changes per process and hour of the sample time; first samples do not count."""
    return (changes.filter(F.col("prev_line_no").isNotNull())
            .groupBy("source", F.date_trunc("hour", F.col("ts")).cast("timestamp_ntz").alias("window_start"))
            .agg(F.count(F.lit(1)).alias("changes")))


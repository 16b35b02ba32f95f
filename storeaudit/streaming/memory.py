"""Memory around full collections, from counter logs that are still being written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeaudit.operators import counters as C
from storeaudit.plans.counters import memory_freed, memory_samples
from storeaudit.session import written_once
from storeaudit.sources.growing import SPLIT, GrowingFiles
from storeaudit.sources.lines import with_line_numbers
from storeaudit.streaming.incremental import latest_per_key, read_batches, run_until_drained, write_batch

FREED = "source string, line_number bigint, ts timestamp_ntz, collections bigint, old_before double, old_after double"
# Per file and batch: its lines so far and its latest sample.
STATE = "source string, lines bigint, last struct<fgc: bigint, o: double>, batch bigint"


def follow_full_gc_memory(spark: SparkSession, folder: str, work: str, split: int = SPLIT) -> DataFrame:
    """Read what was added to the log files in ``folder`` since the last call with the same ``work`` folder.

    Returns all rows found so far, those that ``full_gc_memory`` finds in the files as they are.
    Lines that are no samples are under ``skipped``.  A batch that is repeated after a failure
    replaces what it wrote, and never sees state that it wrote itself.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        before = latest_per_key(read_batches(spark, f"{work}/state", STATE).filter(F.col("batch") < batch_id), ["source"])
        before = written_once(before.select("source", "lines", "last"), "log-state")
        lines = written_once(with_line_numbers(written_once(batch, "log-batch"), before), "log-lines")
        samples, rest = memory_samples(lines)
        write_batch(rest, f"{work}/skipped", batch_id)
        first = F.col("prev_line_no").isNull()
        rows = C.previous_in_order(samples, "source", "line_no", ["fgc", "o"]).join(before, "source", "left")
        for name in ("fgc", "o"):
            rows = rows.withColumn(f"prev_{name}", F.when(first, F.col(f"last.{name}")).otherwise(F.col(f"prev_{name}")))
        write_batch(memory_freed(rows), f"{work}/freed", batch_id)
        latest = samples.groupBy("source").agg(F.max_by(F.struct("fgc", "o"), "line_no").alias("_latest"))
        state = (lines.groupBy("source").agg(F.max("line_no").alias("lines")).join(latest, "source", "left")
                 .join(before.select("source", "last"), "source", "left")
                 .select("source", "lines", F.coalesce("_latest", "last").alias("last")))
        write_batch(state, f"{work}/state", batch_id)

    spark.dataSource.register(GrowingFiles)
    stream = spark.readStream.format("growing_files").option("split", split).load(folder)
    run_until_drained(stream, handle, f"{work}/checkpoint")
    return read_batches(spark, f"{work}/freed", FREED).drop("batch")

"""Tables written once to the shared work folder, and Arrow batches cut at group borders."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from storeaudit.session import work_dir


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once into a fresh shared folder and read back.

    Later jobs read the copy: they neither repeat the work nor see another order of
    rows, and losing an executor costs nothing that was written.
    """
    path = f"{work_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str], rows: int) -> Iterator[pa.Table]:
    """Join batches sorted by ``keys`` into tables of about ``rows`` rows that split no group."""
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        held.append(batch)
        count += batch.num_rows
        if count < rows:
            continue
        joined = pa.Table.from_batches(held)
        last = [joined[k][count - 1].as_py() for k in keys]
        cut = count - 1
        while cut and [joined[k][cut - 1].as_py() for k in keys] == last:
            cut -= 1
        if cut:
            yield joined.slice(0, cut)
        held = joined.slice(cut).combine_chunks().to_batches()
        count -= cut
    if count:
        yield pa.Table.from_batches(held)

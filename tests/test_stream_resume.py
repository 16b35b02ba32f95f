"""Streams stopped and started again with their work folder, and what they count on the way."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
from storeaudit.streaming.counters import late_counts


def _halves(root, table, folder):
    """Two writers, each of which adds one half of ``table`` to ``folder`` as a file."""
    rows = pq.read_table(os.path.join(root, f"{table}.parquet"))
    half = rows.num_rows // 2
    os.makedirs(folder)
    return [lambda part=part, i=i: pq.write_table(part, os.path.join(folder, f"part-{i}.parquet"))
            for i, part in enumerate((rows.slice(0, half), rows.slice(half)))]


def _stopped_and_resumed(root, table, tmp_path, run):
    """Rows of ``run(folder, work)`` after a stop between the two halves, and again without new files."""
    folder, work = str(tmp_path / "in"), str(tmp_path / "work")
    for add in _halves(root, table, folder):
        add()
        got = sorted(run(folder, work).collect(), key=str)
    assert sorted(run(folder, work).collect(), key=str) == got
    return got


def test_late_rows_in_short_stretches_and_after_a_replay(spark):
    rows = spark.createDataFrame([("a", n, 1 + i // 4, i % 4) for i, n in enumerate([5, 7, 6, 7, 3, 9, 8, 10])],
                                 "source string, line_no bigint, _file int, _row bigint")
    for stretch in (1, 2, 100):
        none = spark.createDataFrame([], "source string, high bigint")
        assert [tuple(r) for r in late_counts(rows, none, stretch).collect()] == [("a", 3, 10)]
        seen = spark.createDataFrame([("a", 9)], "source string, high bigint")
        assert [tuple(r) for r in late_counts(rows, seen, stretch).collect()] == [("a", 6, 10)]

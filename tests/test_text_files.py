"""Text files read in several splits: line numbers, bulk files and memory logs (all lines are made up)."""

import json

import pytest

from storeaudit.plans import counters
from storeaudit.streaming.memory import follow_full_gc_memory


@pytest.fixture(params=["40b", "128m"])
def split_size(spark, request):
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", request.param)
    yield request.param
    spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def _write(folder, **files):
    for name, lines in files.items():
        path = folder / name[0] / f"{name} +1%.log"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("".join(line + "\n" for line in lines), encoding="utf-8", newline="")
    return str(folder)


def _action(key, index="u0_t1"):
    return json.dumps({"create": {"_index": index, "_type": "x", "_id": key, "_routing": "r"}})


def sample(second, old, full):
    return f"2026/06/01 00:00:{second:02d}  1.0 0 0 0 {old} 0 1 0.1 {full} 0.1 0.2"


def test_memory_around_each_full_collection(spark, tmp_path, split_size):
    folder = _write(tmp_path / "logs", a=[
        sample(1, 10, 3), "", sample(2, 90.5, 3), "header", sample(3, 20, 5), sample(4, 30, 0), sample(5, 15, 1)], b=[sample(1, 50, 9)])
    skipped = str(tmp_path / "skipped")
    got = counters.full_gc_memory(spark, folder, skipped).select("line_number", "collections", "old_before", "old_after")
    assert sorted(map(tuple, got.collect())) == [(5, 2, 90.5, 20.0), (7, 1, 30.0, 15.0)]
    assert sorted((r["line_no"], r["line"]) for r in spark.read.parquet(skipped).collect()) == [(2, ""), (4, "header")]


@pytest.mark.parametrize("split", [70, 1 << 20])
def test_growing_logs_give_the_rows_of_the_whole_files(spark, tmp_path, split):
    folder, work = tmp_path / "logs", str(tmp_path / "work")
    log = [sample(1, 10, 3), "", sample(2, 90.5, 3), "header é", sample(3, 20, 5), sample(4, 30, 0), sample(5, 15, 1), sample(6, 14, 2)]
    text = "".join(line + "\n" for line in log)
    folder.mkdir()
    for stop in (130, len(text)):  # the first ends within a line
        (folder / "a").write_text(text[:stop], encoding="utf-8")
        if stop > 130:
            (folder / "b").write_text(text, encoding="utf-8")
        found = follow_full_gc_memory(spark, str(folder), work, split)
    whole = counters.full_gc_memory(spark, str(folder), str(tmp_path / "skipped"))
    assert whole.count() == 6
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, whole.collect()))
    assert spark.read.parquet(f"{work}/skipped").count() == 4

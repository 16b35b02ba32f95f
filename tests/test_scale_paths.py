"""Brute-force checks of the operators that split hot groups across tasks, and of the streams."""

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Window
from pyspark.sql import functions as F

from storeaudit.functions import json as J
from storeaudit.operators import counters as C
from storeaudit.operators.sequencing import sequence_rows
from storeaudit.plans import audit
from tests.conftest import data_dir


def test_sequence_rows_matches_row_number_with_a_hot_group(spark):
    rnd = random.Random(7)
    # one group holds most rows, so it spans many range partitions
    data = [("hot" if rnd.random() < 0.7 else f"g{rnd.randint(0, 5)}", f"{rnd.getrandbits(40):010x}") for _ in range(3000)]
    df = spark.createDataFrame(data, "grp string, id string").dropDuplicates(["grp", "id"]).repartition(7)
    got = sequence_rows(df, ["grp"], "id").select("grp", "id", "seq")
    want = df.select("grp", "id", F.row_number().over(Window.partitionBy("grp").orderBy("id")).alias("seq"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_sequence_rows_without_groups(spark):
    df = spark.range(0, 500).select(F.format_string("%05d", "id").alias("k")).repartition(5)
    got = [r["seq"] for r in sequence_rows(df, [], "k").orderBy("k").collect()]
    assert got == list(range(1, 501))


def test_previous_sample_across_buckets(spark):
    rnd = random.Random(3)
    rows = [("p", n, rnd.choice([1, 1, 2])) for n in rnd.sample(range(1, 400), 150)]
    df = spark.createDataFrame(rows, "source string, line_no long, fgc long")
    want = df.select("source", "line_no", F.lag("line_no").over(Window.partitionBy("source").orderBy("line_no"))
                     .alias("prev_line_no"))
    for bucket in (1, 7, 64, 1 << 16):
        got = C.previous_in_order(df, "source", "line_no", ["fgc"], bucket).select("source", "line_no", "prev_line_no")
        assert sorted(got.collect()) == sorted(want.collect())


def _split_log(spark, src_root, folder, parts, seed):
    """Write the counter log as several files with rows shuffled across them, late rows included."""
    table = pq.read_table(os.path.join(src_root, "gc_samples.parquet"))
    order = list(range(table.num_rows))
    random.Random(seed).shuffle(order)
    os.makedirs(folder, exist_ok=True)
    for i in range(parts):
        idx = order[i::parts]
        pq.write_table(table.take(pa.array(idx)), os.path.join(folder, f"part-{i:03d}.parquet"))


def test_approx_distinct_within_five_percent(spark):
    root = data_dir("sf0.01")
    est = {(r["tenant"], r["family"]): r["distinct_ids"] for r in audit.approx_distinct_ids(spark, root).collect()}
    docs = spark.read.parquet(f"{root}/index_docs.parquet").filter(F.col("index_name").startswith("u0_"))
    exact = (docs.select(F.substring("index_name", 4, 1000).alias("tenant"),
                         F.when(F.col("doc_type") == "Cell", "cell").when(F.col("doc_type") == "link", "link")
                         .when(F.col("doc_type") == "dav", "dav").otherwise("entity").alias("family"), "doc_id")
             .groupBy("tenant", "family").agg(F.count_distinct("doc_id").alias("n")).collect())
    assert len(exact) == len(est)
    for r in exact:
        assert abs(est[(r["tenant"], r["family"])] - r["n"]) <= 0.05 * r["n"]


def test_lag_quantiles_are_values_of_near_rank(spark):
    root = data_dir("sf0.01")
    got = {r["family"]: r for r in audit.approx_lag_quantiles(spark, root).collect()}
    from storeaudit.operators.records import index_records, master_records
    from storeaudit.sources.tables import Store
    store = Store(spark, root)
    m = master_records(store.cell_rows, store.entity_rows, store.link_rows, store.dav_nodes).filter(
        (F.col("family") != "cell") & F.col("updated").isNotNull())
    i = index_records(store.index_docs).filter((F.col("family") != "cell") & F.col("version").isNotNull()
                                               & (F.col("index_name") != "u0_ad")).select(
        "tenant", "family", "id", "version").distinct()
    lags = m.join(i, ["tenant", "family", "id"]).select("family", (F.col("version") - F.col("updated")).alias("lag"))
    for fam in got:
        values = sorted(r["lag"] for r in lags.filter(F.col("family") == fam).collect())
        n = len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[fam][col]
            assert v in values
            ranks = [k for k, x in enumerate(values) if x == v]
            target = q * n
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_sequence_rows_keeps_every_row_of_a_wide_table_at_any_partition_count(spark):
    rows = spark.range(60_000).select(F.pmod(F.xxhash64("id"), F.lit(3)).alias("grp"), F.sha2(F.col("id").cast("string"), 256).alias("key"),
                                      F.repeat(F.lit("x"), 50).alias("payload"))
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    want = rows.select("grp", "key", F.row_number().over(Window.partitionBy("grp").orderBy("key")).cast("bigint").alias("seq"))
    try:
        for partitions, merged in ((4, "true"), (16, "false"), (200, "true")):
            spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
            spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", merged)
            got = sequence_rows(rows, ["grp"], "key").select("grp", "key", "seq")
            assert got.count() == 60_000 and got.exceptAll(want).count() == 0
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_text_after_a_json_value_is_malformed(spark):
    texts = ['{"a":1}', '{"a":1} {"b":2}', '{"a":1} x}', "1 2", "1", "null", "[1]", "", "{broken", "1],[0", '{"u":5} x', ' {"u":5} ', None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [tuple(r) for r in df.select(J.payload_status("t"), J.index_version(J.parse("t"))).collect()]
    bad = ("malformed", None)
    assert got == [(None, None), bad, bad, bad, ("not_object", None), ("not_object", None), ("not_object", None), bad, bad, bad, bad,
                   (None, 5), (None, None)]


def test_oversized_counters_are_left_out(spark):
    line = "2025/01/01 00:00:00 1 2 3 4 5 6 7 8 {} 10 11"  # made-up sample
    rows = C.with_fields(spark.createDataFrame([("a", 1, line.format("9" * 30)), ("a", 2, line.format("12"))],
                                               "source string, line_no bigint, line string"))
    assert [r["line_no"] for r in rows.filter(C.is_change_sample()).collect()] == [2]
    assert [r["fgc"] for r in rows.filter(C.is_full_sample()).select(*C.typed_sample()).collect()] == [12]


def test_text_that_ends_the_enclosing_array_early_is_malformed(spark):
    rows = [('{"a":1},0]',), ('{"a":1},0] x',), ('{"a":1} , 0\n] x',), ('1,0],[2',), ('{"a":[1,0]}',), ('{"a":"x,0]"}',)]
    df = spark.createDataFrame(rows, "t string")
    assert [r[0] for r in df.select(J.payload_status("t")).collect()] == ["malformed"] * 4 + [None, None]

"""Hand-built edge cases of the audit, rebuild, sweep, backup and counter rules."""

import datetime as dt

from pyspark.sql import functions as F

from storeaudit.functions import json as J
from storeaudit.functions import text as X
from storeaudit.operators import counters as C
from storeaudit.plans import audit, counts, rebuild, sweep
from storeaudit.session import work_dir
from storeaudit.sources.tables import Store
from tests.builders import cell, doc, entity, write_store
from tests.conftest import data_dir


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_version_rules(spark, tmp_path):
    # master 5 vs index NULL mismatches with -2147483648; master NULL vs index 5 never mismatches;
    # a master record without document prints version 0; ids differing only in case are different records
    root = write_store(spark, str(tmp_path), entity_rows=[
        entity("a", "t", "c", updated=1394595138928), entity("b", "t", "c", updated=5),
        entity("n", "t", "c", updated=None), entity("gone", "t", "c", updated=None), entity("Ab", "t", "c")],
        index_docs=[doc("a", "u0_t", "UserData", '{"u":1394595138935}'), doc("b", "u0_t", "UserData", '{"u":null}'),
                    doc("n", "u0_t", "UserData", '{"u":[5]}'), doc("ab", "u0_t", "UserData", '{"u":1}')])
    got = rows(audit.reconcile_records(spark, root), "id", "version", "finding")
    assert got == [("Ab", 1, "missing_in_index"), ("a", 1394595138935, "version_mismatch"),
                   ("ab", 1, "missing_in_master"), ("b", -2147483648, "version_mismatch"),
                   ("gone", 0, "missing_in_index")]


def test_reconcile_equals_three_checks(spark):
    root = "/".join([__import__("os").environ["TEST_DATA_DIR"], "odd"])
    one = sorted(audit.reconcile_records(spark, root).collect())
    three = (audit.missing_in_index(spark, root).withColumn("finding", F.lit("missing_in_index"))
             .unionByName(audit.missing_in_master(spark, root).withColumn("finding", F.lit("missing_in_master")))
             .unionByName(audit.version_mismatch(spark, root).drop("master_version")
                          .withColumn("finding", F.lit("version_mismatch"))))
    assert one == sorted(three.select("tenant", "family", "id", "version", "finding").collect())


def test_changed_type_only_seen_by_signature_diff(spark, tmp_path):
    root = write_store(spark, str(tmp_path), entity_rows=[entity("x", "t", "c", type="Role", updated=7)],
                       index_docs=[doc("x", "u0_t", "Box", '{"u":7}')])
    assert audit.version_mismatch(spark, root).count() == 0
    assert rows(audit.signature_diff(spark, root), "side", "type") == [("index", "Box"), ("master", "Role")]


def test_unmatched_indices_one_direction(spark, tmp_path):
    cat = [dict(name=n, store="index") for n in ("u0_ad", "u0_a", "u0_b")] + \
          [dict(name=n, store="database") for n in ("u0_a", "u0_c")]
    root = write_store(spark, str(tmp_path), store_catalog=cat)
    assert rows(audit.unmatched_indices(spark, root), "index_name") == [("u0_b",)]


def test_owner_keys(spark):
    df = spark.createDataFrame([(None,), ("t1",), ("https://unit.example/#t1",), ("xt1",)], "o string")
    assert [r[0] for r in df.select(J.owner_key(F.col("o"))).collect()] == ["anon", "t1", "t1", "xt1"]


def test_name_lookup_is_exact(spark, tmp_path):
    root = write_store(spark, str(tmp_path), cell_rows=[cell("1", "t", name="a_c"), cell("2", "t", name="abc"),
                                                         cell("3", "u", name="hub"), cell("4", "v", name="hub")])
    got = {r["name"]: (r["matches"], r["cell_id"]) for r in counts.resolve_cell_names(spark, root).collect()}
    assert got["a_c"] == (1, "1") and got["hub"] == (2, None) and got["no-such-cell"] == (0, None)


def test_domain_routing(spark, tmp_path):
    root = write_store(spark, str(tmp_path), entity_rows=[
        entity("d1", "t", "c1", type="Domain"), entity("d2", "t", "c1", type="DOMAIN"), entity("b", "t", "c1", type="Box")])
    got = rows(rebuild.document_routes(spark, root), "id", "index_name", "routing")
    assert got == [("b", "u0_t", "c1"), ("d1", "u0_t", "pcsCell"), ("d2", "u0_t", "pcsCell")]


def test_payload_decoding(spark):
    df = spark.createDataFrame([(None,), ("{}",), ("{broken",), ("[1]",), ('{"a":1} x',), ("",)], "p string")
    got = [r[0] for r in df.select(J.payload_status(F.col("p"))).collect()]
    assert got == [None, None, "malformed", "not_object", "malformed", "malformed"]


def test_link_splitting(spark):
    df = spark.createDataFrame([('["a", "b"]',), ("[]",), ('["a,b"]',), ('[" a "]',), ('["x[0]"]',), (None,)], "l string")
    got = [r[0] for r in df.select(X.normalize_links(F.col("l"))).collect()]
    assert got == [["a", "b"], [], ["a", "b"], ["a"], ["x0"], []]


def test_blob_paths(spark):
    df = spark.createDataFrame([("t", "F8RXW9"), ("t", "abc")], "tenant string, id string")
    got = [r[0] for r in df.select(X.blob_path("tenant", "id")).collect()]
    assert got == ["dav/t/F8/RX/F8RXW9", "dav/t/abc/abc"]


def test_invalid_snapshot_names(spark):
    names = ["data_20260230.tar.gz", "data_2026063.tar.gz", "dav.20260501-old", "eventlog.20260511.tmp",
             "data_20260601", "eventlog.20260601"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = df.select(X.snapshot_kind("name").alias("k"), X.snapshot_date("name").alias("d")).collect()
    assert [(r["k"], r["d"]) for r in got][-1] == ("eventlog", dt.date(2026, 6, 1))
    assert all(r["d"] is None for r in got[:-1])


def test_counter_changes_fire_on_any_difference(spark):
    lines = [(i + 1, f"2026/06/01 00:00:0{i} 1.0 1 1 1 1 1 5 1.0 {v} 1.0 1.0") for i, v in enumerate([74, 74, 74, 75, 0])]
    df = C.with_fields(spark.createDataFrame([("p", n, line) for n, line in lines], "source string, line_no long, line string"))
    samples = df.select("source", "line_no", F.get("_fields", 10).cast("bigint").alias("fgc"))
    for bucket in (1, 2, 1 << 16):
        assert rows(C.changes(samples, bucket=bucket), "line_no") == [(1,), (4,), (5,)]


def test_sweep_of_whole_tenant_and_idempotence(spark, tmp_path):
    ents = [entity("e1", "t", "c1"), entity("e2", "t", "c1"), entity("e3", "u", "c2")]
    queue = [dict(db_name="u0_t", table_name="ENTITY", cell_id="c1", create_date=1),
             dict(db_name="u0_t", table_name="ENTITY", cell_id="c1", create_date=2),
             dict(db_name=" ", table_name="LINK", cell_id="c2", create_date=3),
             dict(db_name="u0_u", table_name="entity", cell_id="c2", create_date=4)]
    root = write_store(spark, str(tmp_path / "s"), entity_rows=ents, delete_queue=queue)
    led = {r["cell_id"] + r["table_name"]: (r["status"], r["rows_deleted"], r["requests"])
           for r in sweep.sweep_cells(spark, root).collect()}
    assert led == {"c1ENTITY": ("duplicate", 2, 2), "c2LINK": ("invalid", 0, 1), "c2entity": ("invalid", 0, 1)}
    assert rows(sweep.sweep_survivors(spark, root), "id") == [("e3",)]
    out = str(tmp_path / "out")
    sweep.sweep_into(Store(spark, root), out)
    from storeaudit import schemas
    assert spark.read.schema(schemas.ENTITY_ROWS).parquet(f"{out}/entity_rows").count() == 0
    assert spark.read.parquet(f"{out}/delete_queue").count() == 2


def test_drain_rounds_equal_one_request_at_a_time(spark, tmp_path):
    ents = [entity(f"e{i}", "t", f"c{i % 3}") for i in range(9)]
    queue = [dict(db_name="u0_t", table_name="ENTITY", cell_id=f"c{i % 3}", create_date=10 - i) for i in range(5)]
    root = write_store(spark, str(tmp_path), entity_rows=ents, delete_queue=queue)
    got = [(r["round"], r["cell_id"], r["rows_deleted"]) for r in sweep.sweep_until_empty(spark, root).orderBy("round").collect()]
    remaining, table, expected = list(queue), list(ents), []
    while True:
        valid = sorted(remaining, key=lambda q: (q["create_date"], q["db_name"], q["table_name"], q["cell_id"]))
        if not valid:
            break
        q = valid[0]
        hit = [e for e in table if e["cell_id"] == q["cell_id"]]
        table = [e for e in table if e["cell_id"] != q["cell_id"]]
        remaining = [r for r in remaining if (r["db_name"], r["table_name"], r["cell_id"]) != (q["db_name"], q["table_name"], q["cell_id"])]
        expected.append((len(expected) + 1, q["cell_id"], len(hit)))
    assert got == expected


def test_decoded_tables_keep_rows_with_rejected_payloads_nulled(spark):
    store = Store(spark, data_dir("odd"))
    out = work_dir(spark, "decode-test")
    rejects = rebuild.decode_into(store, out).filter(F.col("family") == "entity")
    decoded = spark.read.parquet(f"{out}/entity_rows")
    assert decoded.count() == store.entity_rows.count()
    columns = [r["payload_column"] for r in rejects.select("payload_column").distinct().collect()]
    assert columns
    for c in columns:
        bad = rejects.filter(F.col("payload_column") == c).select("tenant", "id")
        assert decoded.join(bad, ["tenant", "id"]).filter(F.col(c).isNotNull()).count() == 0


def test_draining_the_queue_leaves_the_one_pass_tables(spark):
    store = Store(spark, data_dir("odd"))
    a, b = work_dir(spark, "drain-test"), work_dir(spark, "sweep-test")
    sweep.drain_into(store, a)
    sweep.sweep_into(store, b)
    for table in sweep.SWEPT.values():
        x, y = spark.read.parquet(f"{a}/{table}"), spark.read.parquet(f"{b}/{table}")
        assert x.count() == y.count() and x.exceptAll(y.select(*x.columns)).count() == 0

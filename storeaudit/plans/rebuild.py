"""Rebuild jobs: master rows to routed index documents, loads into an index, paging."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeaudit.functions import json as J
from storeaudit.functions import text as X
from storeaudit.operators import documents as D
from storeaudit.operators.records import distinct_hits
from storeaudit.operators.sequencing import sequence_rows
from storeaudit.plans.common_sql import OWNER_KEY_EXPR
from storeaudit.plans.counts import scope_tenants
from storeaudit.session import require_none, work_dir
from storeaudit.sinks.index import load_index, write_bulk_lines
from storeaudit.sinks.tables import replace_tenants
from storeaudit.sources.tables import Store

log = logging.getLogger(__name__)


def _obj_sql(c: str) -> str:
    return f"CASE WHEN json_valid({c}) AND json_type({c}) = 'OBJECT' THEN {c} END"


def _status_sql(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL THEN NULL WHEN NOT json_valid({c}) THEN 'malformed' "
            f"WHEN json_type({c}) <> 'OBJECT' THEN 'not_object' END")


_LINKS_SQL = ("list_filter(list_transform(string_split(translate(coalesce(links, ''), '[]\"', ''), ','), "
              "lambda x: trim(x)), lambda x: x <> '')")


# Master tables whose JSON payloads are decoded, by family.
DECODED_TABLES = {"cell": "cell_rows", "entity": "entity_rows", "dav": "dav_nodes"}


def decode_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Every JSON payload of the master that is malformed or not an object.

    The decoded tables are written too: every row kept, a rejected payload set to
    NULL, partitioned by tenant.  Returns the rejects.
    """
    return decode_into(Store(spark, root), work_dir(spark, "decode_payloads"))


def decode_into(store: Store, out: str) -> DataFrame:
    """Write the decoded tables under ``out`` and return the rejects."""
    for family, table in DECODED_TABLES.items():
        replace_tenants(D.decode_payloads(store.table(table), family), f"{out}/{table}")
    return (D.payload_rejects(store.cell_rows, "cell")
            .unionByName(D.payload_rejects(store.entity_rows, "entity"))
            .unionByName(D.payload_rejects(store.dav_nodes, "dav")))


def _decode_sql() -> str:
    parts = []
    for family, table in (("cell", "cell_rows"), ("entity", "entity_rows"), ("dav", "dav_nodes")):
        for c in D.PAYLOAD_COLUMNS[family]:
            cond = "AND (type IS NULL OR type <> 'UserData')" if (family == "entity" and c == "links") else ""
            parts.append(f"SELECT '{family}' AS family, tenant, id, '{c}' AS payload_column, {_status_sql(c)} AS reason "
                         f"FROM {table} WHERE {c} IS NOT NULL {cond}")
    return "SELECT * FROM (" + " UNION ALL ".join(parts) + ") WHERE reason IS NOT NULL"


DECODE_PAYLOADS_SQL = _decode_sql()


def normalize_links(spark: SparkSession, root: str) -> DataFrame:
    """UserData link text as a clean list of link ids."""
    ent = Store(spark, root).entity_rows.filter(F.col("type") == D.USER_DATA)
    return ent.select("tenant", "id", X.normalize_links("links").alias("links"),
                      F.col("links").isNull().alias("null_links"))


NORMALIZE_LINKS_SQL = f"""SELECT tenant, id, {_LINKS_SQL} AS links, links IS NULL AS null_links
FROM entity_rows WHERE type = 'UserData'"""


def cell_documents(spark: SparkSession, root: str) -> DataFrame:
    """Cell rows projected to admin-index documents."""
    return D.cell_projection(Store(spark, root).cell_rows).drop("tenant")


CELL_DOCUMENTS_SQL = f"""SELECT id, cell_id AS c, box_id AS b, node_id AS n, coalesce(published, 0) AS p,
  coalesce(updated, 0) AS u, {_obj_sql('declared_properties')} AS s, {_obj_sql('dynamic_properties')} AS d,
  {_obj_sql('hidden_properties')} AS h, {_obj_sql('links')} AS l, {_obj_sql('acl')} AS a FROM cell_rows"""


def entity_documents(spark: SparkSession, root: str) -> DataFrame:
    """Entity rows projected to index documents; UserData links become a list."""
    return D.entity_projection(Store(spark, root).entity_rows).drop("type")


ENTITY_DOCUMENTS_SQL = f"""SELECT id, tenant, cell_id AS c, box_id AS b, node_id AS n, entity_id AS t,
  coalesce(published, 0) AS p, coalesce(updated, 0) AS u, {_obj_sql('declared_properties')} AS s,
  {_obj_sql('dynamic_properties')} AS d, {_obj_sql('hidden_properties')} AS h,
  CASE WHEN type = 'UserData' THEN {_LINKS_SQL} END AS l,
  CASE WHEN type IS NULL OR type <> 'UserData' THEN {_obj_sql('links')} END AS l_object FROM entity_rows"""


def link_documents(spark: SparkSession, root: str) -> DataFrame:
    """Link rows projected to flat index documents."""
    return D.link_projection(Store(spark, root).link_rows)


LINK_DOCUMENTS_SQL = """SELECT id, tenant, cell_id AS c, box_id AS b, node_id AS n, ent1_type AS t1, ent1_id AS k1,
  ent2_type AS t2, ent2_id AS k2, coalesce(published, 0) AS p, coalesce(updated, 0) AS u FROM link_rows"""


def dav_documents(spark: SparkSession, root: str) -> DataFrame:
    """Node-tree rows projected to index documents."""
    return D.dav_projection(Store(spark, root).dav_nodes)


DAV_DOCUMENTS_SQL = f"""SELECT id, tenant, cell_id AS c, box_id AS b, node_type AS t, parent_id AS s,
  coalesce(published, 0) AS p, coalesce(updated, 0) AS u, {_obj_sql('properties')} AS d, {_obj_sql('acl')} AS a,
  {_obj_sql('children')} AS o, {_obj_sql('file')} AS f FROM dav_nodes"""


def document_routes(spark: SparkSession, root: str) -> DataFrame:
    """Target index and routing key of every master record."""
    store = Store(spark, root)
    parts = []
    for family, df in store.master().items():
        etype = F.col("type") if family == "entity" else F.lit(None).cast("string")
        index, routing = D.route(F.lit(family), etype, F.col("tenant"), F.col("cell_id"))
        rows = df.filter(F.col("tenant") != X.ADMIN_SUFFIX) if family == "cell" else df
        parts.append(rows.select(F.lit(family).alias("family"), "tenant", "id",
                                 index.alias("index_name"), routing.alias("routing")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


DOCUMENT_ROUTES_SQL = """
SELECT 'cell' AS family, tenant, id, 'u0_ad' AS index_name, 'pcsCell' AS routing FROM cell_rows WHERE tenant <> 'ad'
UNION ALL SELECT 'entity', tenant, id, 'u0_' || tenant, CASE WHEN lower(type) = 'domain' THEN 'pcsCell' ELSE cell_id END
FROM entity_rows
UNION ALL SELECT 'link', tenant, id, 'u0_' || tenant, cell_id FROM link_rows
UNION ALL SELECT 'dav', tenant, id, 'u0_' || tenant, cell_id FROM dav_nodes"""


def _scoped_master(store: Store) -> dict[str, DataFrame]:
    tenants = scope_tenants(store.store_catalog).select("tenant")
    return {f: df.join(tenants, "tenant", "left_semi") for f, df in store.master().items()}


def rebuild_documents(store: Store) -> DataFrame:
    m = _scoped_master(store)
    return D.documents(m["cell"], m["entity"], m["link"], m["dav"])


class CountMismatchError(RuntimeError):
    """A written copy holds a different number of records than its source."""


def rebuild_into(store: Store, target: str, prefix: str = X.DEFAULT_PREFIX,
                 admin_suffix: str = X.ADMIN_SUFFIX) -> DataFrame:
    """Rebuild the indices of the catalog's tenants into the index store at ``target``.

    Steps: decode payloads and write the rejects; drop the rebuilt tenants' old cell
    documents from the admin index; replace each rebuilt index partition (other
    partitions are left alone); check per tenant and family that the written
    documents equal the master rows.  Returns the rebuilt documents as written.
    """
    spark = store.spark
    m = _scoped_master(store)
    docs = D.documents(m["cell"], m["entity"], m["link"], m["dav"], prefix, admin_suffix)
    D.rejects(m["cell"], m["entity"], m["dav"]).write.mode("overwrite").parquet(f"{target}/rejects")

    tenants = scope_tenants(store.store_catalog, prefix).select("tenant")
    admin = f"{prefix}_{admin_suffix}"
    old_admin = (store.index_docs.filter(F.col("index_name") == admin)
                 .withColumn("tenant", J.owner_key(J.body_owner(J.parse(F.col("body")))))
                 .join(tenants, "tenant", "left_anti"))
    kept = old_admin.select("index_name", "doc_type", "doc_id", "routing", "body",
                            J.index_version(J.parse(F.col("body"))).alias("u"), F.lit(None).cast("bigint").alias("p"),
                            "tenant", F.lit("cell").alias("family"), F.lit(False).alias("rebuilt"))
    new = docs.select("index_name", "doc_type", "doc_id", "routing", "body", "u", "p", "tenant", "family",
                      F.lit(True).alias("rebuilt"))
    load_index(kept.unionByName(new), f"{target}/index")

    written = spark.read.parquet(f"{target}/index").filter(F.col("rebuilt"))
    expected = (m["cell"].filter(F.col("tenant") != admin_suffix).select("tenant", F.lit("cell").alias("family"))
                .unionByName(m["entity"].select("tenant", F.lit("entity").alias("family")))
                .unionByName(m["link"].select("tenant", F.lit("link").alias("family")))
                .unionByName(m["dav"].select("tenant", F.lit("dav").alias("family")))
                .groupBy("tenant", "family").agg(F.count(F.lit(1)).alias("source")))
    got = written.groupBy("tenant", "family").agg(F.count(F.lit(1)).alias("copy"))
    require_none(expected.join(got, ["tenant", "family"], "full_outer")
                 .filter(~F.coalesce("source", F.lit(0)).eqNullSafe(F.coalesce("copy", F.lit(0)))),
                 "count-mismatches", CountMismatchError, "rebuilt document counts differ from the master")
    return written.select("index_name", "doc_type", "doc_id", "routing", "u", "p", "body")


def rebuild_index(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild every tenant index and the admin cell documents from the master tables."""
    store = Store(spark, root)
    return rebuild_into(store, work_dir(spark, "rebuild_index"))


def _body_sql(scalars: list[str], raw: list[tuple[str, str]]) -> str:
    obj = "json_object(" + ", ".join(f"'{k}', {v}" for k, v in scalars) + ")"
    tail = " || ".join(f"',\"{k}\":' || coalesce({v}, 'null')" for k, v in raw)
    return f"rtrim({obj}, '}}')" + (f" || {tail}" if tail else "") + " || '}'"


_P = "coalesce(published, 0)"
_U = "coalesce(updated, 0)"
REBUILD_INDEX_SQL = f"""
WITH t AS (SELECT DISTINCT substr(name, 4) AS tenant FROM store_catalog WHERE store = 'database' AND starts_with(name, 'u0_'))
SELECT 'u0_ad' AS index_name, 'Cell' AS doc_type, id AS doc_id, 'pcsCell' AS routing, {_U} AS u, {_P} AS p,
  {_body_sql([('c', 'cell_id'), ('b', 'box_id'), ('n', 'node_id'), ('p', _P), ('u', _U)],
             [(k, _obj_sql(c)) for k, c in (('s', 'declared_properties'), ('d', 'dynamic_properties'),
                                            ('h', 'hidden_properties'), ('l', 'links'), ('a', 'acl'))])} AS body
FROM cell_rows WHERE tenant IN (SELECT tenant FROM t) AND tenant <> 'ad'
UNION ALL
SELECT 'u0_' || tenant, type, id, CASE WHEN lower(type) = 'domain' THEN 'pcsCell' ELSE cell_id END, {_U}, {_P},
  {_body_sql([('c', 'cell_id'), ('b', 'box_id'), ('n', 'node_id'), ('t', 'entity_id'), ('p', _P), ('u', _U)],
             [('s', _obj_sql('declared_properties')), ('d', _obj_sql('dynamic_properties')),
              ('h', _obj_sql('hidden_properties')),
              ('l', "CASE WHEN type = 'UserData' THEN to_json(" + _LINKS_SQL + ")::VARCHAR ELSE " + _obj_sql('links') + " END")])}
FROM entity_rows WHERE tenant IN (SELECT tenant FROM t)
UNION ALL
SELECT 'u0_' || tenant, 'link', id, cell_id, {_U}, {_P},
  {_body_sql([('c', 'cell_id'), ('b', 'box_id'), ('n', 'node_id'), ('t1', 'ent1_type'), ('k1', 'ent1_id'),
              ('t2', 'ent2_type'), ('k2', 'ent2_id'), ('p', _P), ('u', _U)], [])}
FROM link_rows WHERE tenant IN (SELECT tenant FROM t)
UNION ALL
SELECT 'u0_' || tenant, 'dav', id, cell_id, {_U}, {_P},
  {_body_sql([('c', 'cell_id'), ('b', 'box_id'), ('t', 'node_type'), ('s', 'parent_id'), ('p', _P), ('u', _U)],
             [(k, _obj_sql(c)) for k, c in (('d', 'properties'), ('a', 'acl'), ('o', 'children'), ('f', 'file'))])}
FROM dav_nodes WHERE tenant IN (SELECT tenant FROM t)"""


def purge_tenant_cells_frame(index_docs: DataFrame, tenant: DataFrame, prefix: str = X.DEFAULT_PREFIX,
                             admin_suffix: str = X.ADMIN_SUFFIX) -> DataFrame:
    """Admin-index rows whose owner is not one of ``tenant`` (a one-column DataFrame), repeats kept."""
    admin = index_docs.filter(F.col("index_name") == f"{prefix}_{admin_suffix}").withColumn(
        "_owner", J.owner_key(J.body_owner(J.parse(F.col("body")))))
    return (admin.join(tenant.select(F.col(tenant.columns[0]).alias("_owner")), "_owner", "left_anti")
            .select("doc_id", "doc_type", "routing", "body"))


def purge_tenant_cells(spark: SparkSession, root: str) -> DataFrame:
    """Admin index without the cells of its largest owner, as before that tenant's rebuild."""
    docs = Store(spark, root).index_docs
    owners = (docs.filter(F.col("index_name") == f"{X.DEFAULT_PREFIX}_{X.ADMIN_SUFFIX}")
              .select(J.owner_key(J.body_owner(J.parse(F.col("body")))).alias("owner"))
              .groupBy("owner").agg(F.count(F.lit(1)).alias("n")))
    top = owners.orderBy(F.col("n").desc(), F.col("owner").asc()).limit(1).select("owner")
    return purge_tenant_cells_frame(docs, top)


PURGE_TENANT_CELLS_SQL = f"""
WITH a AS (SELECT doc_id, doc_type, routing, body, {OWNER_KEY_EXPR} AS owner FROM index_docs WHERE index_name = 'u0_ad'),
top AS (SELECT owner FROM a GROUP BY owner ORDER BY count(*) DESC, owner ASC LIMIT 1)
SELECT doc_id, doc_type, routing, body FROM a WHERE owner NOT IN (SELECT owner FROM top)"""


def bulk_lines(docs: DataFrame) -> DataFrame:
    """Bulk-load lines of documents: a ``create`` action with the envelope, then the body."""
    envelope = F.struct(F.col("index_name").alias("_index"), F.col("doc_type").alias("_type"),
                        F.col("doc_id").alias("_id"), F.col("routing").alias("_routing"))
    action = F.to_json(F.struct(envelope.alias("create")), {"ignoreNullFields": "false"})
    return docs.select(action.alias("action_line"), F.col("body").alias("body_line"))


def bulk_export(spark: SparkSession, root: str) -> DataFrame:
    """Every rebuilt document as an action line and a body line, also written as text."""
    store = Store(spark, root)
    m = store.master()
    lines = bulk_lines(D.documents(m["cell"], m["entity"], m["link"], m["dav"]))
    write_bulk_lines(lines, work_dir(spark, "bulk_export") + "/lines")
    return lines



def new_entity_documents(entity_rows: DataFrame, prefix: str = X.DEFAULT_PREFIX) -> DataFrame:
    """Keys of the documents a rebuild writes for entity rows."""
    return entity_rows.select(F.concat(F.lit(f"{prefix}_"), F.col("tenant")).alias("index_name"),
                              F.col("type").alias("doc_type"), F.col("id").alias("doc_id"))


def upsert_keys(existing: DataFrame, new: DataFrame) -> DataFrame:
    """Replace mode: every new document, plus existing rows whose key no new document has."""
    key = ["index_name", "doc_type", "doc_id"]
    kept = existing.select(*key).join(new.select(*key), key, "left_anti").withColumn("origin", F.lit("kept"))
    return new.select(*key).withColumn("origin", F.lit("new")).unionByName(kept)


def index_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Rebuilt entity documents loaded in replace mode over the existing index."""
    store = Store(spark, root)
    existing = distinct_hits(store.index_docs, [F.col("index_name"), F.col("doc_type"), F.col("doc_id")],
                             on=("doc_id", "index_name", "doc_type", "routing", "body"))
    return upsert_keys(existing, new_entity_documents(store.entity_rows))


INDEX_UPSERT_SQL = """
WITH e AS (SELECT DISTINCT * FROM index_docs),
n AS (SELECT 'u0_' || tenant AS index_name, type AS doc_type, id AS doc_id FROM entity_rows)
SELECT index_name, doc_type, doc_id, 'new' AS origin FROM n
UNION ALL
SELECT index_name, doc_type, doc_id, 'kept' FROM e
WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.index_name = e.index_name AND n.doc_type = e.doc_type AND n.doc_id = e.doc_id)"""


def create_conflicts(existing: DataFrame, new: DataFrame) -> DataFrame:
    """Create mode: new documents whose (index, id) exists already, with the error reported."""
    keys = existing.select("index_name", "doc_id").distinct()
    return (new.select("index_name", "doc_id").join(keys, ["index_name", "doc_id"], "left_semi")
            .withColumn("error", F.lit("document_already_exists")))


def index_create_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Rebuilt entity documents that a create-mode load would refuse."""
    store = Store(spark, root)
    return create_conflicts(store.index_docs, new_entity_documents(store.entity_rows))


INDEX_CREATE_CONFLICTS_SQL = """
SELECT 'u0_' || tenant AS index_name, id AS doc_id, 'document_already_exists' AS error FROM entity_rows r
WHERE EXISTS (SELECT 1 FROM index_docs d WHERE d.index_name = 'u0_' || r.tenant AND d.doc_id = r.id)"""


def master_append_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Entity rows to append from the index whose key the master already holds."""
    store = Store(spark, root)
    rows = (store.index_docs.filter(F.col("index_name").startswith(f"{X.DEFAULT_PREFIX}_")
                                    & (X.family_of_type("doc_type") == "entity"))
            .select(X.strip_prefix("index_name").alias("tenant"), F.col("doc_id").alias("id")).distinct())
    return rows.join(store.entity_rows.select("tenant", "id"), ["tenant", "id"], "left_semi")


MASTER_APPEND_CONFLICTS_SQL = """
SELECT DISTINCT substr(index_name, 4) AS tenant, doc_id AS id FROM index_docs d
WHERE starts_with(index_name, 'u0_') AND doc_type NOT IN ('Cell', 'link', 'dav')
  AND EXISTS (SELECT 1 FROM entity_rows e WHERE e.tenant = substr(d.index_name, 4) AND e.id = d.doc_id)"""

# Rows per page of a rebuild, and per range of a staged copy.
PAGE_SIZE = 10000


def routing_batches(spark: SparkSession, root: str) -> DataFrame:
    """Each tenant's entity rows cut into pages, each page grouped by routing key.

    A group holds at most one page of ids, so the collected list is bounded.
    """
    ent = Store(spark, root).entity_rows.select("tenant", "id", "type", "cell_id")
    seq = sequence_rows(ent, ["tenant"], "id")
    _, routing = D.route(F.lit("entity"), F.col("type"), F.col("tenant"), F.col("cell_id"))
    return (seq.select("tenant", F.expr(f"(seq - 1) div {PAGE_SIZE} + 1").alias("page"), routing.alias("routing"), "id")
            .groupBy("tenant", "page", "routing")
            .agg(F.count(F.lit(1)).alias("docs"), F.sort_array(F.collect_list("id")).alias("ids")))


ROUTING_BATCHES_SQL = f"""
WITH s AS (SELECT tenant, id, CASE WHEN lower(type) = 'domain' THEN 'pcsCell' ELSE cell_id END AS routing,
  row_number() OVER (PARTITION BY tenant ORDER BY id) AS seq FROM entity_rows)
SELECT tenant, (seq - 1) // {PAGE_SIZE} + 1 AS page, routing, count(*) AS docs, list_sort(list(id)) AS ids
FROM s GROUP BY ALL"""


def sequence_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Every master row numbered in id order within its tenant and family, cut into ranges."""
    store = Store(spark, root)
    recs = None
    for family, df in store.master().items():
        part = df.select("tenant", F.lit(family).alias("family"), "id")
        recs = part if recs is None else recs.unionByName(part)
    seq = sequence_rows(recs, ["tenant", "family"], "id")
    return seq.select("tenant", "family", "id", "seq", F.expr(f"(seq - 1) div {PAGE_SIZE} + 1").alias("range_no"))


SEQUENCE_RANGES_SQL = f"""
WITH r AS (SELECT tenant, 'cell' AS family, id FROM cell_rows UNION ALL SELECT tenant, 'entity', id FROM entity_rows
  UNION ALL SELECT tenant, 'link', id FROM link_rows UNION ALL SELECT tenant, 'dav', id FROM dav_nodes),
s AS (SELECT tenant, family, id, row_number() OVER (PARTITION BY tenant, family ORDER BY id) AS seq FROM r)
SELECT tenant, family, id, seq, (seq - 1) // {PAGE_SIZE} + 1 AS range_no FROM s"""

# Page of the busiest cell returned by the paging job.
PAGE_OFFSET, PAGE_LENGTH = 1000, 500


def page_of(rows: DataFrame, offset: int, size: int) -> DataFrame:
    """Rows ``offset+1 .. offset+size`` in id order with their position.

    Each task keeps only its first ``offset+size`` rows, so memory is bounded by
    the page, not by the group.
    """
    top = rows.orderBy(F.col("id").asc()).offset(offset).limit(size)
    return top.withColumn("pos", (F.row_number().over(Window.orderBy("id")) + offset).cast("bigint"))


def page_rows(spark: SparkSession, root: str) -> DataFrame:
    """One page (rows 1001-1500 in id order) of the entity rows of the busiest cell."""
    ent = Store(spark, root).entity_rows
    busiest = (ent.groupBy("cell_id").agg(F.count(F.lit(1)).alias("n"))
               .orderBy(F.col("n").desc(), F.col("cell_id").asc_nulls_last()).limit(1).select("cell_id"))
    rows = ent.join(busiest, "cell_id", "left_semi")
    return page_of(rows, PAGE_OFFSET, PAGE_LENGTH).select("pos", "id", "tenant", "type", "updated")


PAGE_ROWS_SQL = f"""
WITH c AS (SELECT cell_id FROM entity_rows GROUP BY cell_id ORDER BY count(*) DESC, cell_id ASC NULLS LAST LIMIT 1),
s AS (SELECT row_number() OVER (ORDER BY id) AS pos, id, tenant, type, updated
      FROM entity_rows WHERE cell_id = (SELECT cell_id FROM c))
SELECT * FROM s WHERE pos > {PAGE_OFFSET} AND pos <= {PAGE_OFFSET + PAGE_LENGTH}"""

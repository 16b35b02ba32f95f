"""Audit jobs: which records are missing, orphaned or stale between master and index.

Every function takes ``(spark, root)``, reads the store's tables under ``root`` and
returns a DataFrame.  The record checks compare ids within one tenant and family,
case-sensitively; only ids and versions are compared, never payloads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeaudit.functions import json as J
from storeaudit.functions import text as X
from storeaudit.operators import blobs as B
from storeaudit.operators import reconcile as R
from storeaudit.operators.records import HIT_COLUMNS, index_records, master_records
from storeaudit.plans.common_sql import (FAMILY_EXPR, FINDINGS_CTE, INDEX_RECORDS_CTE, INDEX_VERSION_EXPR,
                                         MASTER_RECORDS_CTE, OWNER_KEY_EXPR, findings_cte)
from storeaudit.plans.counts import scope_tenants
from storeaudit.session import work_dir
from storeaudit.sources.tables import Store


def _master(store: Store) -> DataFrame:
    return master_records(store.cell_rows, store.entity_rows, store.link_rows, store.dav_nodes)


def _index(store: Store, repeats: bool = False) -> DataFrame:
    """Index records; exact repeated hits are removed only when ``repeats`` is False
    and the caller counts hits.  Callers that reduce to distinct keys skip that shuffle."""
    return index_records(store.index_docs, distinct_on=None if repeats else HIT_COLUMNS)


def master_records_job(spark: SparkSession, root: str) -> DataFrame:
    """All rows of the four master tables as one record list (explicit schemas)."""
    return _master(Store(spark, root))


MASTER_RECORDS_SQL = f"WITH {MASTER_RECORDS_CTE} SELECT * FROM master"


def index_signatures(spark: SparkSession, root: str) -> DataFrame:
    """Exported index hits reduced to tenant, family, id and numeric version."""
    idx = index_records(Store(spark, root).index_docs,
                        distinct_on=("index_name", "doc_type", "doc_id", "body"))
    return idx.select("index_name", "tenant", "family", "doc_type", "id", "version")


INDEX_SIGNATURES_SQL = f"""
WITH d AS (SELECT DISTINCT index_name, doc_type, doc_id, body FROM index_docs WHERE starts_with(index_name, 'u0_'))
SELECT index_name,
  CASE WHEN index_name = 'u0_ad' THEN {OWNER_KEY_EXPR} ELSE substr(index_name, 4) END AS tenant,
  {FAMILY_EXPR} AS family, doc_type, doc_id AS id, {INDEX_VERSION_EXPR} AS version
FROM d"""


def reconcile_records(spark: SparkSession, root: str) -> DataFrame:
    """All three record findings of the audit from one pass over both stores."""
    store = Store(spark, root)
    return R.reconcile(_master(store), _index(store, repeats=True))


RECONCILE_RECORDS_SQL = f"WITH {FINDINGS_CTE} SELECT tenant, family, id, version, finding FROM findings"


def missing_in_index(spark: SparkSession, root: str) -> DataFrame:
    """Master records that have no document in the index."""
    store = Store(spark, root)
    return R.missing_in_index(_master(store), _index(store, repeats=True))


MISSING_IN_INDEX_SQL = (f"WITH {FINDINGS_CTE} SELECT tenant, family, id, version FROM findings "
                        "WHERE finding = 'missing_in_index'")


def missing_in_master(spark: SparkSession, root: str) -> DataFrame:
    """Index documents whose record no longer exists in the master."""
    store = Store(spark, root)
    return R.missing_in_master(_master(store), _index(store, repeats=True))


MISSING_IN_MASTER_SQL = (f"WITH {FINDINGS_CTE} SELECT tenant, family, id, version FROM findings "
                         "WHERE finding = 'missing_in_master'")


def version_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Records in both stores whose versions differ, older or newer."""
    store = Store(spark, root)
    return R.version_mismatch(_master(store), _index(store, repeats=True))


VERSION_MISMATCH_SQL = f"""WITH {MASTER_RECORDS_CTE},{INDEX_RECORDS_CTE},
iv AS (SELECT DISTINCT tenant, family, id, coalesce(version, -2147483648) AS version FROM idx)
SELECT m.tenant, m.family, m.id, m.updated AS master_version, iv.version
FROM master m JOIN iv USING (tenant, family, id)
WHERE m.updated IS NOT NULL AND m.updated <> iv.version"""


def _finding_kind() -> F.Column:
    f = F.col("finding")
    return (F.when(f == R.MISSING_IN_INDEX, "EsMiss").when(f == R.MISSING_IN_MASTER, "MySQLMiss")
            .when(f == R.VERSION_MISMATCH, "TimestampNotMatch"))


def report_lines(findings: DataFrame, prefix: str = X.DEFAULT_PREFIX, admin_suffix: str = X.ADMIN_SUFFIX) -> DataFrame:
    """Render findings as ``id,version,index,type,kind`` lines.

    Cells live in the admin index, other families in their tenant's index; blob
    findings print version 0 with empty index and type, and kind DavEsMiss for a
    file without node or DavFsMiss for a node without file.
    """
    record = _finding_kind().isNotNull()
    index = (F.when(~record, F.lit("")).when(F.col("family") == "cell", F.lit(f"{prefix}_{admin_suffix}"))
             .otherwise(F.concat(F.lit(f"{prefix}_"), F.col("tenant"))))
    family = F.when(record, F.col("family")).otherwise(F.lit(""))
    blob_kind = F.when(F.col("finding") == "orphan_blob", "DavEsMiss").when(F.col("finding") == "missing_blob", "DavFsMiss")
    kind = F.coalesce(_finding_kind(), blob_kind, F.col("finding"))
    return findings.select(F.concat_ws(",", F.col("id"), F.col("version").cast("string"), index,
                                       family, kind).alias("line"))


def findings_report(spark: SparkSession, root: str) -> DataFrame:
    """Audit record findings as report lines id,version,index,type,kind."""
    return report_lines(reconcile_records(spark, root))


FINDINGS_REPORT_SQL = f"""WITH {FINDINGS_CTE}
SELECT id || ',' || CAST(version AS VARCHAR) || ',' ||
  CASE WHEN family = 'cell' THEN 'u0_ad' ELSE 'u0_' || tenant END || ',' || family || ',' ||
  CASE finding WHEN 'missing_in_index' THEN 'EsMiss' WHEN 'missing_in_master' THEN 'MySQLMiss'
  ELSE 'TimestampNotMatch' END AS line
FROM findings"""


def signature_diff(spark: SparkSession, root: str) -> DataFrame:
    """Symmetric multiset difference of (version, id, type) between master and index.

    Unlike the version check, a record whose type changed is caught.  Counting each
    signature on both sides and joining the counts keeps one shuffle per side.
    """
    store = Store(spark, root)
    m = (_master(store).select(F.coalesce("updated", F.lit(0)).alias("updated"), "id", "type")
         .groupBy("updated", "id", "type").agg(F.count(F.lit(1)).alias("m")))
    i = (_index(store).select(F.coalesce("version", F.lit(0)).alias("updated"), "id", F.col("doc_type").alias("type"))
         .groupBy("updated", "id", "type").agg(F.count(F.lit(1)).alias("i")))
    j = m.join(i, ["updated", "id", "type"], "full_outer").select(
        "updated", "id", "type", F.coalesce("m", F.lit(0)).alias("m"), F.coalesce("i", F.lit(0)).alias("i"))
    return j.filter(F.col("m") != F.col("i")).select(
        F.when(F.col("m") > F.col("i"), "master").otherwise("index").alias("side"),
        "updated", "id", "type", F.abs(F.col("m") - F.col("i")).alias("excess"))


SIGNATURE_DIFF_SQL = f"""WITH {MASTER_RECORDS_CTE},{INDEX_RECORDS_CTE},
m AS (SELECT coalesce(updated, 0) AS updated, id, type, count(*) AS n FROM master GROUP BY ALL),
i AS (SELECT coalesce(version, 0) AS updated, id, doc_type AS type, count(*) AS n FROM idx GROUP BY ALL),
j AS (SELECT coalesce(m.updated, i.updated) AS updated, coalesce(m.id, i.id) AS id, coalesce(m.type, i.type) AS type,
        coalesce(m.n, 0) AS mn, coalesce(i.n, 0) AS inn
      FROM m FULL OUTER JOIN i ON m.updated = i.updated AND m.id = i.id AND m.type = i.type)
SELECT CASE WHEN mn > inn THEN 'master' ELSE 'index' END AS side, updated, id, type, abs(mn - inn) AS excess
FROM j WHERE mn <> inn"""


def unmatched_indices_frame(store_catalog: DataFrame, prefix: str = X.DEFAULT_PREFIX,
                            admin_suffix: str = X.ADMIN_SUFFIX) -> DataFrame:
    """Tenant indices with no tenant database (one direction only; admin index excepted)."""
    indices = store_catalog.filter((F.col("store") == "index") & F.col("name").startswith(f"{prefix}_")
                                   & (F.col("name") != f"{prefix}_{admin_suffix}")).select("name").distinct()
    dbs = store_catalog.filter(F.col("store") == "database").select("name")
    return indices.join(dbs, "name", "left_anti").select(F.col("name").alias("index_name"))


def unmatched_indices(spark: SparkSession, root: str) -> DataFrame:
    """Tenant indices of the catalog that have no tenant database."""
    return unmatched_indices_frame(Store(spark, root).store_catalog)


UNMATCHED_INDICES_SQL = """
SELECT DISTINCT name AS index_name FROM store_catalog c
WHERE store = 'index' AND starts_with(name, 'u0_') AND name <> 'u0_ad'
  AND NOT EXISTS (SELECT 1 FROM store_catalog d WHERE d.store = 'database' AND d.name = c.name)"""


def document_families(spark: SparkSession, root: str) -> DataFrame:
    """Index document types with their record family and number of hits."""
    docs = Store(spark, root).index_docs
    return (docs.groupBy("doc_type").agg(F.count(F.lit(1)).alias("docs"))
            .select("doc_type", X.family_of_type("doc_type").alias("family"), "docs"))


DOCUMENT_FAMILIES_SQL = f"SELECT doc_type, {FAMILY_EXPR} AS family, count(*) AS docs FROM index_docs GROUP BY doc_type"


def cell_owners(spark: SparkSession, root: str) -> DataFrame:
    """Every cell with the owner recorded in its hidden properties and the tenant it maps to."""
    cells = Store(spark, root).cell_rows
    owner = J.field(J.parse_object("hidden_properties"), "$.Owner")
    return (cells.select("id", "tenant", owner.alias("owner"))
            .withColumn("owner_tenant", J.owner_key(F.col("owner")))
            .withColumn("matches", F.col("owner_tenant") == F.col("tenant")))


CELL_OWNERS_SQL = """
SELECT id, tenant, owner, coalesce(regexp_extract(owner, '([^#]*)$', 1), 'anon') AS owner_tenant,
  coalesce(regexp_extract(owner, '([^#]*)$', 1), 'anon') = tenant AS matches
FROM (SELECT id, tenant, CASE WHEN json_valid(hidden_properties) AND json_type(hidden_properties) = 'OBJECT'
      THEN json_extract_string(hidden_properties, '$.Owner') END AS owner FROM cell_rows)"""


def audit_into(store: Store, out: str, prefix: str = X.DEFAULT_PREFIX,
               admin_suffix: str = X.ADMIN_SUFFIX) -> DataFrame:
    """Full audit of the catalog's tenants, written under ``out``; returns the findings.

    Index names without a database are written to ``unmatched_indices`` and the
    audit goes on.  Then the three record checks per tenant and family, then the
    two blob checks, and the findings as Parquet and as report lines.
    """
    spark = store.spark
    catalog = store.store_catalog
    unmatched_indices_frame(catalog, prefix, admin_suffix).write.mode("overwrite").parquet(f"{out}/unmatched_indices")
    tenants = scope_tenants(catalog, prefix).select("tenant").distinct()
    admin = f"{prefix}_{admin_suffix}"
    master = _master(store).join(tenants, "tenant", "left_semi")
    idx = (index_records(store.index_docs, prefix, admin_suffix, distinct_on=None)
           .filter((F.col("index_name") != admin) | (F.col("doc_type") == "Cell"))
           .join(tenants, "tenant", "left_semi"))
    records = R.reconcile(master, idx)
    live = B.live_files(store.blob_files).join(tenants, "tenant", "left_semi")
    nodes = (B.index_file_nodes(store.index_docs.filter(F.col("index_name").startswith(f"{prefix}_")), prefix)
             .join(tenants, "tenant", "left_semi"))
    orphans = B.orphan_blobs(live, nodes).select("tenant", F.col("name").alias("id"), F.lit("orphan_blob").alias("finding"))
    missing = B.missing_blobs(live, nodes).select("tenant", "id", F.lit("missing_blob").alias("finding"))
    blob_findings = orphans.unionByName(missing).select(
        "tenant", F.lit("dav").alias("family"), "id", F.lit(0).cast("bigint").alias("version"), "finding")
    findings = records.unionByName(blob_findings)
    findings.write.mode("overwrite").parquet(f"{out}/findings")
    written = spark.read.parquet(f"{out}/findings")
    report_lines(written, prefix, admin_suffix).write.mode("overwrite").text(f"{out}/report")
    return written


def audit_findings(spark: SparkSession, root: str) -> DataFrame:
    """Full consistency audit of records and blob files for every tenant database."""
    return audit_into(Store(spark, root), work_dir(spark, "audit_findings"))


_SCOPE_CTE = """scope AS (SELECT DISTINCT substr(name, 4) AS tenant FROM store_catalog
  WHERE store = 'database' AND starts_with(name, 'u0_'))"""
AUDIT_FINDINGS_SQL = f"""WITH {MASTER_RECORDS_CTE},{INDEX_RECORDS_CTE},{_SCOPE_CTE},
sm AS (SELECT * FROM master WHERE tenant IN (SELECT tenant FROM scope)),
si AS (SELECT * FROM idx WHERE (index_name <> 'u0_ad' OR doc_type = 'Cell') AND tenant IN (SELECT tenant FROM scope)),
{findings_cte('sm', 'si')},
live AS (SELECT DISTINCT tenant, name FROM blob_files WHERE area = 'dav' AND NOT starts_with(name, '.')
         AND NOT ends_with(name, '.deleted') AND tenant IN (SELECT tenant FROM scope)),
nodes AS (SELECT DISTINCT substr(index_name, 4) AS tenant, doc_id AS id FROM index_docs
          WHERE starts_with(index_name, 'u0_') AND doc_type = 'dav' AND json_valid(body)
            AND json_extract_string(body, '$.t') = 'dav.file' AND substr(index_name, 4) IN (SELECT tenant FROM scope))
SELECT tenant, family, id, version, finding FROM findings
UNION ALL SELECT tenant, 'dav', name, 0, 'orphan_blob' FROM live l
  WHERE NOT EXISTS (SELECT 1 FROM nodes n WHERE n.tenant = l.tenant AND n.id = l.name)
UNION ALL SELECT tenant, 'dav', id, 0, 'missing_blob' FROM nodes n
  WHERE NOT EXISTS (SELECT 1 FROM live l WHERE n.tenant = l.tenant AND n.id = l.name)"""


def tenant_health(spark: SparkSession, root: str) -> DataFrame:
    """One dashboard row per tenant: records, record findings by kind, blob files and bytes."""
    store = Store(spark, root)
    master = _master(store)
    records = master.groupBy("tenant").agg(F.count(F.lit(1)).alias("records"))
    findings = (R.reconcile(master, _index(store, repeats=True)).groupBy("tenant").pivot(
        "finding", [R.MISSING_IN_INDEX, R.MISSING_IN_MASTER, R.VERSION_MISMATCH]).count())
    files = (store.blob_files.filter(F.col("area") == "dav").groupBy("tenant")
             .agg(F.count(F.lit(1)).alias("files"), F.sum("size").alias("bytes")))
    # The tenant list reuses the per-tenant counts instead of scanning the master again.
    tenants = records.select("tenant").unionByName(store.blob_files.select("tenant")).distinct()
    out = tenants.join(records, "tenant", "left").join(findings, "tenant", "left").join(files, "tenant", "left")
    zero = F.lit(0).cast("bigint")
    cols = ["records", R.MISSING_IN_INDEX, R.MISSING_IN_MASTER, R.VERSION_MISMATCH, "files", "bytes"]
    return out.select("tenant", *[F.coalesce(F.col(c), zero).cast("bigint").alias(c) for c in cols])


TENANT_HEALTH_SQL = f"""WITH {FINDINGS_CTE},
t AS (SELECT tenant FROM master UNION SELECT tenant FROM blob_files),
r AS (SELECT tenant, count(*) n FROM master GROUP BY tenant),
f AS (SELECT tenant, count(*) FILTER (WHERE finding = 'missing_in_index') a,
        count(*) FILTER (WHERE finding = 'missing_in_master') b, count(*) FILTER (WHERE finding = 'version_mismatch') c
      FROM findings GROUP BY tenant),
b AS (SELECT tenant, count(*) n, sum(size) s FROM blob_files WHERE area = 'dav' GROUP BY tenant)
SELECT t.tenant, coalesce(r.n, 0) AS records, coalesce(f.a, 0) AS missing_in_index, coalesce(f.b, 0) AS missing_in_master,
  coalesce(f.c, 0) AS version_mismatch, coalesce(b.n, 0) AS files, coalesce(b.s, 0)::BIGINT AS bytes
FROM t LEFT JOIN r USING (tenant) LEFT JOIN f USING (tenant) LEFT JOIN b USING (tenant)"""

# Cells listed by the worst-cells report.
WORST_K = 20


def worst_cells(spark: SparkSession, root: str) -> DataFrame:
    """The 20 cells with the most record findings (cells with no key are left out)."""
    store = Store(spark, root)
    master = _master(store)
    idx = _index(store, repeats=True)
    # The master's cell key rides along the record join; only index-only records
    # look their cell up in the index.
    found = R.reconcile(master, idx, carry=("cell_key",))
    key = ["tenant", "family", "id"]
    m_side = found.filter(F.col("finding") != R.MISSING_IN_MASTER).select("cell_key")
    cell_of = idx.groupBy(*key).agg(F.min("cell_key").alias("cell_key"))
    i_side = (found.filter(F.col("finding") == R.MISSING_IN_MASTER).drop("cell_key")
              .join(cell_of, key, "inner").select("cell_key"))
    counts = (m_side.unionByName(i_side).filter(F.col("cell_key").isNotNull())
              .groupBy("cell_key").agg(F.count(F.lit(1)).alias("findings")))
    order = [F.col("findings").desc(), F.col("cell_key").asc()]
    top = counts.orderBy(*order).limit(WORST_K)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank"), "cell_key", "findings")


WORST_CELLS_SQL = f"""WITH {FINDINGS_CTE},
ic AS (SELECT tenant, family, id, min(CASE WHEN doc_type = 'Cell' THEN id
         WHEN json_valid(body) THEN json_extract_string(body, '$.c') END) AS cell_key FROM idx GROUP BY ALL),
fc AS (SELECT m.cell_key FROM findings f JOIN master m USING (tenant, family, id) WHERE f.finding <> 'missing_in_master'
       UNION ALL SELECT ic.cell_key FROM findings f JOIN ic USING (tenant, family, id) WHERE f.finding = 'missing_in_master'),
c AS (SELECT cell_key, count(*) AS findings FROM fc WHERE cell_key IS NOT NULL GROUP BY cell_key)
SELECT row_number() OVER (ORDER BY findings DESC, cell_key) AS rank, cell_key, findings FROM c
ORDER BY rank LIMIT {WORST_K}"""


def _pairs(store: Store) -> DataFrame:
    """Master records with a version matched to index records with a version: lag = index - master."""
    m = _master(store).filter(F.col("updated").isNotNull()).select("tenant", "family", "id", "updated")
    i = (_index(store, repeats=True).filter(F.col("version").isNotNull())
         .select("tenant", "family", "id", "version").distinct())
    return m.join(i, ["tenant", "family", "id"]).withColumn("lag", F.col("version") - F.col("updated"))


def index_version_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per tenant and family: matched pairs, mismatched, index ahead, and the largest lag."""
    return _pairs(Store(spark, root)).groupBy("tenant", "family").agg(
        F.count(F.lit(1)).alias("pairs"), F.count_if(F.col("lag") != 0).alias("mismatched"),
        F.count_if(F.col("lag") > 0).alias("ahead"), F.max(F.abs("lag")).alias("max_abs_lag"))


INDEX_VERSION_LAG_SQL = f"""WITH {MASTER_RECORDS_CTE},{INDEX_RECORDS_CTE},
p AS (SELECT i.version - m.updated AS lag, m.tenant, m.family FROM master m
      JOIN (SELECT DISTINCT tenant, family, id, version FROM idx WHERE version IS NOT NULL) i USING (tenant, family, id)
      WHERE m.updated IS NOT NULL)
SELECT tenant, family, count(*) AS pairs, count(*) FILTER (WHERE lag <> 0) AS mismatched,
  count(*) FILTER (WHERE lag > 0) AS ahead, max(abs(lag)) AS max_abs_lag FROM p GROUP BY ALL"""

# Binary logarithm of the hashes a distinct-count sketch keeps; its error is about 1%.
SKETCH_LOG_ENTRIES = 14
# Accuracy of the quantile sketch: rank error at most 1/accuracy of the rows.
QUANTILE_ACCURACY = 10000


def approx_distinct_ids(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct record ids per tenant index and family, for sizing rebuilds.

    Every group is sketched in one pass (partial aggregates, a small shuffle).
    """
    docs = Store(spark, root).index_docs.filter(F.col("index_name").startswith(f"{X.DEFAULT_PREFIX}_"))
    ids = docs.select(X.strip_prefix("index_name").alias("tenant"), X.family_of_type("doc_type").alias("family"),
                      "doc_id")
    sketch = F.theta_sketch_agg("doc_id", SKETCH_LOG_ENTRIES)
    return ids.groupBy("tenant", "family").agg(F.theta_sketch_estimate(sketch).cast("bigint").alias("distinct_ids"))


def approx_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p50, p90 and p99 of the index-minus-master version lag per family."""
    store = Store(spark, root)
    m = (master_records(store.cell_rows, store.entity_rows, store.link_rows, store.dav_nodes)
         .filter((F.col("family") != "cell") & F.col("updated").isNotNull()))
    i = (index_records(store.index_docs, distinct_on=None)
         .filter((F.col("family") != "cell") & F.col("version").isNotNull()
                 & (F.col("index_name") != f"{X.DEFAULT_PREFIX}_{X.ADMIN_SUFFIX}"))
         .select("tenant", "family", "id", "version").distinct())
    lag = m.join(i, ["tenant", "family", "id"]).select("family", (F.col("version") - F.col("updated")).alias("lag"))
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return lag.groupBy("family").agg(q.alias("_q")).select(
        "family", *[F.col("_q")[i].cast("bigint").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])

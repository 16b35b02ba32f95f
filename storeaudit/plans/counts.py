"""Counting jobs: record counts, count verification, cell slices, names and scope."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeaudit.functions import json as J
from storeaudit.functions import text as X
from storeaudit.operators.records import index_records, master_records
from storeaudit.plans.common_sql import INDEX_RECORDS_CTE, MASTER_RECORDS_CTE
from storeaudit.sources.tables import Store


def record_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per tenant and family, and per tenant, family and cell, with file nodes.

    Both levels come from one grouping-sets aggregate over a single scan.
    """
    store = Store(spark, root)
    recs = master_records(store.cell_rows, store.entity_rows, store.link_rows, store.dav_nodes,
                          extra=("node_type",))
    is_file = ((F.col("family") == "dav") & (F.col("node_type") == X.FILE_NODE_TYPE)).cast("int")
    agg = recs.withColumn("_f", is_file).groupingSets(
        [["tenant", "family"], ["tenant", "family", "cell_key"]], "tenant", "family", "cell_key"
    ).agg(F.count(F.lit(1)).alias("rows"), F.sum("_f").cast("bigint").alias("file_nodes"),
          F.grouping("cell_key").alias("_g"))
    return agg.select(F.when(F.col("_g") == 1, "tenant").otherwise("cell").alias("level"),
                      "tenant", "family", "cell_key", "rows", "file_nodes")


RECORD_COUNTS_SQL = """
WITH r AS (
  SELECT tenant, 'cell' AS family, id AS cell_key, 0 AS f FROM cell_rows
  UNION ALL SELECT tenant, 'entity', cell_id, 0 FROM entity_rows
  UNION ALL SELECT tenant, 'link', cell_id, 0 FROM link_rows
  UNION ALL SELECT tenant, 'dav', cell_id, CASE WHEN node_type = 'dav.file' THEN 1 ELSE 0 END FROM dav_nodes)
SELECT 'tenant' AS level, tenant, family, NULL::VARCHAR AS cell_key, count(*) AS rows, sum(f)::BIGINT AS file_nodes
FROM r GROUP BY tenant, family
UNION ALL
SELECT 'cell', tenant, family, cell_key, count(*), sum(f)::BIGINT FROM r GROUP BY tenant, family, cell_key"""


def verify_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tenants and families whose master and index record counts differ (a missing side is 0)."""
    store = Store(spark, root)
    m = (master_records(store.cell_rows, store.entity_rows, store.link_rows, store.dav_nodes)
         .groupBy("tenant", "family").agg(F.count(F.lit(1)).alias("master_rows")))
    i = (index_records(store.index_docs, distinct_on=None)
         .select("index_name", "doc_type", "id", "tenant", "family").distinct()
         .groupBy("tenant", "family").agg(F.count(F.lit(1)).alias("index_docs")))
    j = m.join(i, ["tenant", "family"], "full_outer")
    zero = F.lit(0).cast("bigint")
    return (j.select("tenant", "family", F.coalesce("master_rows", zero).alias("master_rows"),
                     F.coalesce("index_docs", zero).alias("index_docs"))
            .filter(F.col("master_rows") != F.col("index_docs")))


VERIFY_COUNTS_SQL = f"""WITH {MASTER_RECORDS_CTE},{INDEX_RECORDS_CTE},
m AS (SELECT tenant, family, count(*) n FROM master GROUP BY ALL),
i AS (SELECT tenant, family, count(*) n FROM (SELECT DISTINCT index_name, doc_type, id, tenant, family FROM idx) GROUP BY ALL)
SELECT coalesce(m.tenant, i.tenant) AS tenant, coalesce(m.family, i.family) AS family,
  coalesce(m.n, 0) AS master_rows, coalesce(i.n, 0) AS index_docs
FROM m FULL OUTER JOIN i ON m.tenant = i.tenant AND m.family = i.family
WHERE coalesce(m.n, 0) <> coalesce(i.n, 0)"""


def file_node_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per tenant and cell, the file nodes kept and the other nodes skipped."""
    nodes = Store(spark, root).dav_nodes
    return (nodes.groupBy("tenant", "cell_id")
            .agg(F.count_if(F.col("node_type") == X.FILE_NODE_TYPE).alias("files"), F.count(F.lit(1)).alias("_n"))
            .select("tenant", "cell_id", "files", (F.col("_n") - F.col("files")).alias("skipped")))


FILE_NODE_COUNTS_SQL = """
SELECT tenant, cell_id, count(*) FILTER (WHERE node_type = 'dav.file') AS files,
  count(*) - count(*) FILTER (WHERE node_type = 'dav.file') AS skipped
FROM dav_nodes GROUP BY tenant, cell_id"""


def queued_cells(delete_queue: DataFrame) -> DataFrame:
    """Distinct trimmed, non-blank cell ids named by the deletion queue."""
    return (delete_queue.filter(~X.is_blank("cell_id"))
            .select(F.trim("cell_id").alias("cell_id")).distinct())


def slice_counts(recs: DataFrame, cells: DataFrame) -> DataFrame:
    """Rows per (cell, family) for the given cells.

    Counting per cell key first lets the partial aggregate absorb the hot cell
    before anything is shuffled; only the small count table meets the cell list.
    """
    counts = recs.groupBy("cell_key", "family").agg(F.count(F.lit(1)).alias("rows"))
    return (counts.join(cells, counts["cell_key"] == cells["cell_id"], "inner")
            .select("cell_id", "family", "rows"))


def cell_slice_counts(spark: SparkSession, root: str) -> DataFrame:
    """Master rows of the queued cells, counted per family."""
    store = Store(spark, root)
    recs = master_records(store.cell_rows, store.entity_rows, store.link_rows, store.dav_nodes)
    return slice_counts(recs, queued_cells(store.delete_queue))


CELL_SLICE_COUNTS_SQL = f"""WITH {MASTER_RECORDS_CTE},
c AS (SELECT DISTINCT trim(cell_id) AS cell_id FROM delete_queue WHERE cell_id IS NOT NULL AND trim(cell_id) <> '')
SELECT c.cell_id, m.family, count(*) AS rows FROM master m JOIN c ON m.cell_key = c.cell_id GROUP BY ALL"""


def cell_names(cell_rows: DataFrame) -> DataFrame:
    """Cells with the top-level ``Name`` of their declared properties (exact text)."""
    return cell_rows.select("id", "tenant", J.field(J.parse_object("declared_properties"), "$.Name").alias("name"))


# Names looked up besides those of the cells themselves: the hot cell and an absent one.
EXTRA_LOOKUP_NAMES = ["hub", "no-such-cell"]


def resolve_names(cells: DataFrame, requested: DataFrame) -> DataFrame:
    """For each requested name the number of cells of that name, and the id if exactly one."""
    per_name = (cells.filter(F.col("name").isNotNull()).groupBy("name")
                .agg(F.count(F.lit(1)).alias("matches"), F.min("id").alias("_id")))
    return (requested.join(per_name, "name", "left")
            .select("name", F.coalesce("matches", F.lit(0)).cast("bigint").alias("matches"),
                    F.when(F.col("matches") == 1, F.col("_id")).alias("cell_id")))


def resolve_cell_names(spark: SparkSession, root: str) -> DataFrame:
    """Cell id of every cell name in use plus two probe names; exactly one match is required."""
    cells = cell_names(Store(spark, root).cell_rows)
    extra = spark.createDataFrame([(n,) for n in EXTRA_LOOKUP_NAMES], "name string")
    requested = cells.select("name").filter(F.col("name").isNotNull()).unionByName(extra).distinct()
    return resolve_names(cells, requested)


RESOLVE_CELL_NAMES_SQL = """
WITH c AS (SELECT id, CASE WHEN json_valid(declared_properties) AND json_type(declared_properties) = 'OBJECT'
           THEN json_extract_string(declared_properties, '$.Name') END AS name FROM cell_rows),
r AS (SELECT name FROM c WHERE name IS NOT NULL UNION SELECT 'hub' UNION SELECT 'no-such-cell'),
g AS (SELECT name, count(*) n, min(id) id FROM c WHERE name IS NOT NULL GROUP BY name)
SELECT r.name, coalesce(g.n, 0) AS matches, CASE WHEN g.n = 1 THEN g.id END AS cell_id FROM r LEFT JOIN g USING (name)"""


def scope_tenants(store_catalog: DataFrame, prefix: str = X.DEFAULT_PREFIX, exclude: tuple[str, ...] = (),
                  only: str | None = None) -> DataFrame:
    """Tenant databases a run covers: (database, tenant).

    A named tenant matches its database ignoring case and ignores exclusions;
    otherwise every ``<prefix>_*`` database (case-sensitive) not excluded.
    """
    dbs = store_catalog.filter(F.col("store") == "database").select(F.col("name").alias("database")).distinct()
    if only is not None:
        dbs = dbs.filter(F.lower("database") == f"{prefix}_{only}".lower())
    else:
        dbs = dbs.filter(F.col("database").startswith(f"{prefix}_"))
        if exclude:
            dbs = dbs.filter(~F.col("database").isin(list(exclude)))
    return dbs.select("database", F.substring("database", len(prefix) + 2, 1 << 30).alias("tenant"))


# Databases left out of a default run.
DEFAULT_EXCLUDED = ("u0_nomad",)


def tenant_scope(spark: SparkSession, root: str) -> DataFrame:
    """Tenants of a default run: prefixed databases minus the exclusion list."""
    return scope_tenants(Store(spark, root).store_catalog, exclude=DEFAULT_EXCLUDED)


TENANT_SCOPE_SQL = """
SELECT DISTINCT name AS database, substr(name, 4) AS tenant FROM store_catalog
WHERE store = 'database' AND starts_with(name, 'u0_') AND name <> 'u0_nomad'"""


def restore_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Cell names in use that a live cell of the admin index already carries."""
    store = Store(spark, root)
    names = cell_names(store.cell_rows).select("name").filter(F.col("name").isNotNull()).distinct()
    body = J.parse(F.col("body"))
    live = (store.index_docs.filter((F.col("index_name") == f"{X.DEFAULT_PREFIX}_{X.ADMIN_SUFFIX}")
                                    & (F.col("doc_type") == "Cell"))
            .select(J.field(body, "$.s.Name").alias("name"), "doc_id")
            .filter(F.col("name").isNotNull())
            .groupBy("name").agg(F.count_distinct("doc_id").alias("live_cells")))
    return names.join(live, "name", "inner").select("name", "live_cells")


RESTORE_CONFLICTS_SQL = """
WITH r AS (SELECT DISTINCT CASE WHEN json_valid(declared_properties) AND json_type(declared_properties) = 'OBJECT'
           THEN json_extract_string(declared_properties, '$.Name') END AS name FROM cell_rows),
l AS (SELECT json_extract_string(body, '$.s.Name') AS name, count(DISTINCT doc_id) AS live_cells FROM index_docs
      WHERE index_name = 'u0_ad' AND doc_type = 'Cell' AND json_valid(body) GROUP BY 1)
SELECT r.name, l.live_cells FROM r JOIN l ON r.name = l.name"""


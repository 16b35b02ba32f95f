"""Sweep jobs: apply the deletion queue to the master and keep a ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeaudit.functions import text as X
from storeaudit.operators import sweep as W
from storeaudit.operators.sequencing import sequence_rows
from storeaudit.session import work_dir
from storeaudit.sinks.tables import replace_tenants
from storeaudit.sources.tables import Store

# Swept tables by queue table name.
SWEPT = {"entity": "entity_rows", "link": "link_rows", "dav": "dav_nodes"}

_VALID_SQL = """db_name IS NOT NULL AND trim(db_name) <> '' AND table_name IS NOT NULL AND trim(table_name) <> ''
  AND cell_id IS NOT NULL AND trim(cell_id) <> '' AND table_name IN ('ENTITY', 'LINK', 'DAV_NODE')"""
_COUNTS_SQL = """counts AS (
  SELECT 'ENTITY' AS table_name, tenant, cell_id, count(*) AS n FROM entity_rows GROUP BY ALL
  UNION ALL SELECT 'LINK', tenant, cell_id, count(*) FROM link_rows GROUP BY ALL
  UNION ALL SELECT 'DAV_NODE', tenant, cell_id, count(*) FROM dav_nodes GROUP BY ALL)"""


def _swept_tables(store: Store) -> dict[str, DataFrame]:
    return {f: store.table(t) for f, t in SWEPT.items()}


def sweep_survivors(spark: SparkSession, root: str) -> DataFrame:
    """Entity rows left after the queued cells' entity rows are erased."""
    store = Store(spark, root)
    targets = W.request_targets(store.delete_queue)
    return W.survivors(store.entity_rows, "entity", targets).select("tenant", "id", "cell_id")


SWEEP_SURVIVORS_SQL = f"""
SELECT tenant, id, cell_id FROM entity_rows e WHERE NOT EXISTS (
  SELECT 1 FROM delete_queue q WHERE {_VALID_SQL} AND q.table_name = 'ENTITY'
    AND q.db_name = 'u0_' || e.tenant AND q.cell_id = e.cell_id)"""


def sweep_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Pending requests with the rows each would erase; blank and repeated requests flagged."""
    store = Store(spark, root)
    led = W.ledger(store.delete_queue, _swept_tables(store))
    state = (F.when(~F.col("valid"), "invalid").when(F.col("copies") > 1, "duplicate")
             .when(F.col("matching_rows") == 0, "empty").otherwise("pending"))
    return led.select(*W.QUEUE_KEY, "copies", "valid", "matching_rows", state.alias("state"))


_LEDGER_CTE = f"""{_COUNTS_SQL},
k AS (SELECT db_name, table_name, cell_id, min(create_date) AS create_date, count(*) AS copies,
        coalesce({_VALID_SQL}, false) AS valid FROM delete_queue GROUP BY ALL),
l AS (SELECT k.*, CASE WHEN k.valid THEN coalesce((SELECT n FROM counts c WHERE c.table_name = k.table_name
        AND starts_with(k.db_name, 'u0_') AND c.tenant = substr(k.db_name, 4) AND c.cell_id = k.cell_id), 0) ELSE 0 END
        AS matching_rows FROM k)"""

SWEEP_LEDGER_SQL = f"""WITH {_LEDGER_CTE}
SELECT db_name, table_name, cell_id, copies, valid, matching_rows,
  CASE WHEN NOT valid THEN 'invalid' WHEN copies > 1 THEN 'duplicate' WHEN matching_rows = 0 THEN 'empty'
  ELSE 'pending' END AS state FROM l"""


def write_survivors(store: Store, targets: DataFrame, target: str) -> None:
    """Write the swept tables of the tenants that valid requests touch, without the
    erased rows; other tenants are not rewritten."""
    affected = targets.select("tenant").filter(F.col("tenant").isNotNull()).distinct()
    for family, table in SWEPT.items():
        kept = W.survivors(store.table(table).join(affected, "tenant", "left_semi"), family, targets)
        replace_tenants(kept, f"{target}/{table}")


def sweep_into(store: Store, target: str) -> DataFrame:
    """Apply the whole queue: write the swept tables of the affected tenants, the
    remaining queue and the ledger under ``target``; return the ledger.

    Only tenants named by a valid request are rewritten (one partition each).
    The remaining queue keeps invalid rows; served requests leave it.
    """
    queue = store.delete_queue
    write_survivors(store, W.request_targets(queue), target)
    queue.filter(~W.is_valid()).write.mode("overwrite").parquet(f"{target}/delete_queue")
    led = W.ledger(queue, _swept_tables(store))
    status = F.when(~F.col("valid"), "invalid").when(F.col("copies") > 1, "duplicate").otherwise("done")
    out = led.select(*W.QUEUE_KEY, "create_date", F.col("copies").alias("requests"),
                     F.col("matching_rows").alias("rows_deleted"), status.alias("status"))
    out.write.mode("overwrite").parquet(f"{target}/ledger")
    return store.spark.read.parquet(f"{target}/ledger")


def sweep_cells(spark: SparkSession, root: str) -> DataFrame:
    """Apply the whole deletion queue to the master and return the sweep ledger."""
    return sweep_into(Store(spark, root), work_dir(spark, "sweep_cells"))


SWEEP_CELLS_SQL = f"""WITH {_LEDGER_CTE}
SELECT db_name, table_name, cell_id, create_date, copies AS requests, matching_rows AS rows_deleted,
  CASE WHEN NOT valid THEN 'invalid' WHEN copies > 1 THEN 'duplicate' ELSE 'done' END AS status FROM l"""


def drain_rounds(queue: DataFrame, tables: dict[str, DataFrame], prefix: str = X.DEFAULT_PREFIX) -> DataFrame:
    """The rounds of serving the queue one oldest valid request at a time.

    Each round takes the oldest remaining request (date, then key), erases its rows
    and retires its identical copies, until no valid request is left.  Requests erase
    disjoint rows and the queue is fixed for the run, so round r is the r-th request
    in that order and erases exactly the rows it matches: the rounds are computed
    at once instead of by re-reading the queue once per request.
    """
    led = W.ledger(queue, tables, prefix).filter("valid")
    numbered = sequence_rows(led, [], ["create_date", "db_name", "table_name", "cell_id"], "round")
    return numbered.select("round", *W.QUEUE_KEY, F.col("matching_rows").alias("rows_deleted"))


def sweep_until_empty(spark: SparkSession, root: str) -> DataFrame:
    """Serve the deletion queue oldest request first until nothing valid is left.

    Requests erase disjoint rows, so the tables after the last round are those of
    the one-pass sweep; they are written once, for the affected tenants.
    """
    return drain_into(Store(spark, root), work_dir(spark, "sweep_until_empty"))


def drain_into(store: Store, target: str) -> DataFrame:
    """Write the tables left after draining the queue under ``target``; return the rounds."""
    write_survivors(store, W.request_targets(store.delete_queue), target)
    return drain_rounds(store.delete_queue, _swept_tables(store))


SWEEP_UNTIL_EMPTY_SQL = f"""WITH {_LEDGER_CTE}
SELECT row_number() OVER (ORDER BY create_date NULLS FIRST, db_name, table_name, cell_id) AS round,
  db_name, table_name, cell_id, matching_rows AS rows_deleted FROM l WHERE valid"""

# Requests shown by the oldest-requests report.
OLDEST_K = 25


def oldest(queue: DataFrame, k: int) -> DataFrame:
    """The k oldest complete requests, identical ones collapsed, with their rank."""
    reqs = (queue.filter(W.is_complete()).groupBy(*W.QUEUE_KEY).agg(F.min("create_date").alias("create_date")))
    order = [F.col("create_date").asc_nulls_last(), *[F.col(c).asc() for c in W.QUEUE_KEY]]
    top = reqs.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank"),
                      *W.QUEUE_KEY, "create_date")


def oldest_requests(spark: SparkSession, root: str) -> DataFrame:
    """The 25 oldest deletion requests, oldest first."""
    return oldest(Store(spark, root).delete_queue, OLDEST_K)


OLDEST_REQUESTS_SQL = f"""
WITH r AS (SELECT db_name, table_name, cell_id, min(create_date) AS create_date FROM delete_queue
  WHERE db_name IS NOT NULL AND trim(db_name) <> '' AND table_name IS NOT NULL AND trim(table_name) <> ''
    AND cell_id IS NOT NULL AND trim(cell_id) <> '' GROUP BY ALL)
SELECT row_number() OVER (ORDER BY create_date NULLS LAST, db_name, table_name, cell_id) AS rank, *
FROM r ORDER BY rank LIMIT {OLDEST_K}"""


def deletion_impact(spark: SparkSession, root: str) -> DataFrame:
    """Per queued cell, the rows each table would lose in a sweep."""
    store = Store(spark, root)
    targets = W.request_targets(store.delete_queue)
    counts = W.rows_per_cell(_swept_tables(store))
    t = targets.join(counts, ["family", "tenant", "cell_id"], "left").withColumn("rows", F.coalesce("rows", F.lit(0)))
    out = t.groupBy("db_name", "cell_id").agg(
        F.first("tenant").alias("tenant"),
        *[F.sum(F.when(F.col("family") == f, F.col("rows")).otherwise(0)).cast("bigint").alias(name)
          for f, name in SWEPT.items()],
        F.count_distinct("table_name").alias("tables_requested"))
    return out.select(F.coalesce("tenant", X.strip_prefix("db_name")).alias("tenant"), "cell_id",
                      "entity_rows", "link_rows", "dav_nodes", "tables_requested")


DELETION_IMPACT_SQL = f"""WITH {_COUNTS_SQL},
r AS (SELECT DISTINCT db_name, table_name, cell_id FROM delete_queue WHERE {_VALID_SQL}),
j AS (SELECT r.db_name, r.table_name, r.cell_id, coalesce(c.n, 0) AS n FROM r LEFT JOIN counts c
      ON c.table_name = r.table_name AND starts_with(r.db_name, 'u0_') AND c.tenant = substr(r.db_name, 4) AND c.cell_id = r.cell_id)
SELECT CASE WHEN starts_with(db_name, 'u0_') THEN substr(db_name, 4) ELSE db_name END AS tenant, cell_id,
  sum(CASE WHEN table_name = 'ENTITY' THEN n ELSE 0 END)::BIGINT AS entity_rows,
  sum(CASE WHEN table_name = 'LINK' THEN n ELSE 0 END)::BIGINT AS link_rows,
  sum(CASE WHEN table_name = 'DAV_NODE' THEN n ELSE 0 END)::BIGINT AS dav_nodes,
  count(DISTINCT table_name) AS tables_requested
FROM j GROUP BY db_name, cell_id"""


def leftovers(tables: dict[str, DataFrame], targets: DataFrame) -> DataFrame:
    """References of surviving rows to rows that ``targets`` erase."""
    kept = W.references({f: W.survivors(df, f, targets) for f, df in tables.items()})
    gone = None
    for family in ("entity", "dav"):
        part = W.erased(tables[family], family, targets).select(F.lit(family).alias("to_family"), F.col("id").alias("target"))
        gone = part if gone is None else gone.union(part)
    return kept.join(gone, ["to_family", "target"], "left_semi").select("family", "tenant", "id", "reference", "target")


def sweep_leftovers(spark: SparkSession, root: str) -> DataFrame:
    """Rows that still point at erased ones after the queue is served, since erasing a cell's rows does not cascade."""
    store = Store(spark, root)
    return leftovers(_swept_tables(store), W.request_targets(store.delete_queue))


_GONE_SQL = f"""EXISTS (SELECT 1 FROM delete_queue q WHERE {_VALID_SQL} AND q.table_name = '{{}}'
    AND q.db_name = 'u0_' || r.tenant AND q.cell_id = r.cell_id)"""
SWEEP_LEFTOVERS_SQL = f"""
WITH e AS (SELECT *, {_GONE_SQL.format('ENTITY')} AS gone FROM entity_rows r),
l AS (SELECT *, {_GONE_SQL.format('LINK')} AS gone FROM link_rows r),
d AS (SELECT *, {_GONE_SQL.format('DAV_NODE')} AS gone FROM dav_nodes r),
items AS (SELECT DISTINCT tenant, id, trim(unnest(string_split(translate(links, '[]"', ''), ','))) AS target
          FROM e WHERE NOT gone AND type = 'UserData')
SELECT 'link' AS family, tenant, id, 'ent1_id' AS reference, ent1_id AS target FROM l WHERE NOT gone AND ent1_id IN (SELECT id FROM e WHERE gone)
UNION ALL SELECT 'link', tenant, id, 'ent2_id', ent2_id FROM l WHERE NOT gone AND ent2_id IN (SELECT id FROM e WHERE gone)
UNION ALL SELECT 'dav', tenant, id, 'parent_id', parent_id FROM d WHERE NOT gone AND parent_id IN (SELECT id FROM d WHERE gone)
UNION ALL SELECT 'entity', tenant, id, 'links', target FROM items WHERE target IN (SELECT id FROM e WHERE gone)"""

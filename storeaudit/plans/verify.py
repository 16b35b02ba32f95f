"""Jobs that check one job with another, as an operator would after running it.

* ``rebuild_then_audit``: rebuild the index from the master, then audit the master
  against what was written.  A rebuild is only trusted when that audit is clean.
* ``restored_rows_diff``: after a restore, compare every row of the restored cells
  with the rows they had before, column by column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeaudit.functions import text as X
from storeaudit.operators import reconcile as R
from storeaudit.operators.records import index_records, master_records
from storeaudit.plans.common_sql import INDEX_RECORDS_CTE, MASTER_RECORDS_CTE, findings_cte
from storeaudit.plans.counts import scope_tenants
from storeaudit.plans.rebuild import REBUILD_INDEX_SQL, rebuild_into
from storeaudit.session import work_dir
from storeaudit.sources.tables import Store

FINDINGS = [R.MISSING_IN_INDEX, R.MISSING_IN_MASTER, R.VERSION_MISMATCH]


def audit_counts(master: DataFrame, index: DataFrame) -> DataFrame:
    """Per tenant and family: master records, index records and each record finding.

    Every count is a partial aggregate; the one full outer join of the audit is
    the only shuffle of whole record lists.
    """
    key = ["tenant", "family"]
    found = R.reconcile(master, index).groupBy(*key).pivot("finding", FINDINGS).count()
    m = master.groupBy(*key).agg(F.count(F.lit(1)).alias("master_records"))
    i = index.groupBy(*key).agg(F.count(F.lit(1)).alias("index_records"))
    out = m.join(i, key, "full_outer").join(found, key, "left")
    zero = F.lit(0).cast("bigint")
    return out.select(*key, *[F.coalesce(F.col(c), zero).cast("bigint").alias(c)
                              for c in ["master_records", "index_records", *FINDINGS]])


def rebuild_then_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild every tenant index of the catalog from the master, then audit the master
    against the rebuilt documents.

    The audit covers the rebuilt tenants only, and the admin tenant's own cell rows,
    which a rebuild never indexes, are left out of the master side.  A correct rebuild
    gives zero findings in every row; a cell whose recorded owner names another
    tenant shows up as missing under one tenant and extra under the other.
    """
    store = Store(spark, root)
    work = work_dir(spark, "rebuild_then_audit")
    rebuild_into(store, work)
    tenants = scope_tenants(store.store_catalog).select("tenant")
    master = (master_records(store.cell_rows, store.entity_rows, store.link_rows, store.dav_nodes)
              .filter((F.col("family") != "cell") | (F.col("tenant") != X.ADMIN_SUFFIX))
              .join(tenants, "tenant", "left_semi"))
    rebuilt = spark.read.parquet(f"{work}/index").select("doc_id", "index_name", "doc_type", "routing", "body")
    index = index_records(rebuilt, distinct_on=None).join(tenants, "tenant", "left_semi")
    return audit_counts(master, index)


REBUILD_THEN_AUDIT_SQL = f"""WITH rb AS ({REBUILD_INDEX_SQL}),
{MASTER_RECORDS_CTE},{INDEX_RECORDS_CTE.replace("FROM index_docs", "FROM rb")},
scope AS (SELECT DISTINCT substr(name, 4) AS tenant FROM store_catalog WHERE store = 'database' AND starts_with(name, 'u0_')),
sm AS (SELECT * FROM master WHERE tenant IN (SELECT tenant FROM scope) AND NOT (family = 'cell' AND tenant = 'ad')),
si AS (SELECT * FROM idx WHERE tenant IN (SELECT tenant FROM scope)),
{findings_cte('sm', 'si')},
m AS (SELECT tenant, family, count(*) AS n FROM sm GROUP BY ALL),
i AS (SELECT tenant, family, count(*) AS n FROM si GROUP BY ALL),
f AS (SELECT tenant, family, count(*) FILTER (WHERE finding = 'missing_in_index') AS a,
        count(*) FILTER (WHERE finding = 'missing_in_master') AS b,
        count(*) FILTER (WHERE finding = 'version_mismatch') AS c FROM findings GROUP BY ALL),
mi AS (SELECT coalesce(m.tenant, i.tenant) AS tenant, coalesce(m.family, i.family) AS family,
         coalesce(m.n, 0) AS master_records, coalesce(i.n, 0) AS index_records
       FROM m FULL OUTER JOIN i ON m.tenant = i.tenant AND m.family = i.family)
SELECT mi.tenant, mi.family, master_records, index_records, coalesce(f.a, 0) AS missing_in_index,
  coalesce(f.b, 0) AS missing_in_master, coalesce(f.c, 0) AS version_mismatch
FROM mi LEFT JOIN f ON f.tenant = mi.tenant AND f.family = mi.family"""


def restored_rows_diff(before: dict[str, DataFrame], after: dict[str, DataFrame], cells: DataFrame) -> DataFrame:
    """Per restored cell and family: rows before, rows after, and rows that differ.

    ``before`` and ``after`` map families to master tables; ``cells`` holds the
    restored ``cell_id``s.  Whole rows are compared as multisets (``exceptAll`` both
    ways) with columns matched by name, so a row changed in any column, lost or
    duplicated counts.  Only the restored cells' rows are compared.
    """
    out = None
    for family, old in before.items():
        cols = old.columns
        key = "id" if family == "cell" else "cell_id"
        picked = cells.select(F.col("cell_id").alias("_cell"))

        def of_cells(df: DataFrame) -> DataFrame:
            return df.select(*cols).join(picked, F.col(key) == F.col("_cell"), "left_semi")

        o, n = of_cells(old), of_cells(after[family])
        diff = o.exceptAll(n).unionByName(n.exceptAll(o))
        counts = [df.groupBy(F.col(key).alias("cell_id")).agg(F.count(F.lit(1)).alias(name))
                  for df, name in ((o, "original_rows"), (n, "restored_rows"), (diff, "differing_rows"))]
        part = (counts[0].join(counts[1], "cell_id", "full_outer").join(counts[2], "cell_id", "left")
                .withColumn("family", F.lit(family)))
        out = part if out is None else out.unionByName(part)
    zero = F.lit(0).cast("bigint")
    return out.select("cell_id", "family", *[F.coalesce(c, zero).cast("bigint").alias(c)
                                             for c in ("original_rows", "restored_rows", "differing_rows")])

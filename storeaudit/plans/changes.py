"""What changed between two backups of the master, and where master and index part ways, by ranges of ids."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeaudit.operators import ranges as R
from storeaudit.operators.reconcile import reconcile
from storeaudit.operators.records import index_records, master_records
from storeaudit.plans.backup import tables_folder
from storeaudit.plans.common_sql import FAMILY_EXPR, INDEX_VERSION_EXPR, MASTER_RECORDS_CTE, OWNER_KEY_EXPR
from storeaudit.session import work_dir, written_once
from storeaudit.sources.tables import Store

RECORDS = "tenant string, family string, part int, id string, version bigint"
DIGESTS = "tenant string, family string, part int, records bigint, hash1 bigint, hash2 bigint"
ID_RANGE = ["tenant", "family", "id_prefix"]


def changed_records(spark: SparkSession, target: str, old_day: dt.date, new_day: dt.date, tenant: str | None = None) -> DataFrame:
    """Records added, changed or removed between the backups of exactly two days, of one tenant or all.

    The digests stored with both backups tell which ranges differ.  Files of tenants
    without such a range are not read, and no record of an equal range is shuffled.
    Fails if either day has no finished backup.
    """
    folders = [tables_folder(spark, target, day) for day in (old_day, new_day)]
    old, new = (spark.read.schema(DIGESTS).parquet(f"{folder}/digests") for folder in folders)
    differing = written_once(R.compared(old, new, R.PART_KEY), "compared-ranges").filter("NOT same").select(*R.PART_KEY)
    if tenant is not None:
        differing = differing.filter(F.col("tenant") == tenant)
    # no more names than the tenants' folders, which are listed here anyway
    tenants = [row["tenant"] for row in differing.select("tenant").distinct().collect()]
    sides = [spark.read.schema(RECORDS).parquet(f"{folder}/records").filter(F.col("tenant").isin(tenants)).join(differing, R.PART_KEY, "left_semi")
             .select("family", "tenant", "id", F.struct("version").alias(name)) for folder, name in zip(folders, ("_old", "_new"))]
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").otherwise("changed")
    return (sides[0].join(sides[1], ["family", "tenant", "id"], "full_outer").filter(~F.col("_old").eqNullSafe(F.col("_new")))
            .select("family", "tenant", "id", change.alias("change"), F.col("_old.version").alias("old_version"),
                    F.col("_new.version").alias("new_version")))


def compare_ranges(master: DataFrame, index: DataFrame) -> DataFrame:
    """Per range of ids, the distinct (id, version) pairs of master and index and whether the two sets differ.

    Both lists hold tenant, family, id and version; the index may repeat rows, the master
    holds each record once.  Ranges whose digests agree hold the same records, so their count
    stands.  Only the other ranges, which may differ by no more than repeats, are compared
    record by record.
    """
    lists = [df.select("*", R.id_prefix().alias("id_prefix")) for df in (master, index)]
    first = written_once(R.compared(*[R.digests(df, ID_RANGE, ["id", "version"]) for df in lists], ID_RANGE), "compared-ranges")
    suspect = first.filter("NOT same").select(*ID_RANGE)
    again = R.distinct_difference(*[df.join(suspect, ID_RANGE, "left_semi") for df in lists], ID_RANGE, ["id", "version"])
    return first.filter("same").union(again).select(
        *ID_RANGE, F.col("left_records").alias("master_records"), F.col("right_records").alias("index_records"),
        (~F.col("same")).alias("differs"))


def findings_in(ranges: DataFrame, master: DataFrame, index: DataFrame) -> DataFrame:
    """Records of the differing ``ranges`` that one side lacks or holds in another version."""
    inside = ranges.filter("differs").select(*ID_RANGE)
    m, i = (df.withColumn("id_prefix", R.id_prefix()).join(inside, ID_RANGE, "left_semi") for df in (master, index))
    return reconcile(m.withColumnRenamed("version", "updated"), i)


def differing_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Compare master and index by ranges of ids, and write the findings of the ranges that differ.

    A record without a version counts as version 0 on both sides.
    """
    store = Store(spark, root)
    version = F.coalesce("version", F.lit(0)).cast("bigint").alias("version")
    master = master_records(**{t: store.table(t) for t in ("cell_rows", "entity_rows", "link_rows", "dav_nodes")})
    master = master.withColumnRenamed("updated", "version").select("tenant", "family", "id", version)
    # bodies are parsed once, however often the records are read
    index = written_once(index_records(store.index_docs, distinct_on=None).select("tenant", "family", "id", version), "index-records")
    ranges = written_once(compare_ranges(master, index), "ranges")
    findings_in(ranges, master, index).write.parquet(f"{work_dir(spark, 'differing_ranges')}/findings")
    return ranges


DIFFERING_RANGES_SQL = f"""
WITH {MASTER_RECORDS_CTE},
i AS (SELECT DISTINCT CASE WHEN index_name = 'u0_ad' THEN {OWNER_KEY_EXPR} ELSE substr(index_name, 4) END AS tenant,
        {FAMILY_EXPR} AS family, doc_id AS id, coalesce({INDEX_VERSION_EXPR}, 0) AS version
      FROM index_docs WHERE starts_with(index_name, 'u0_')),
m AS (SELECT DISTINCT tenant, family, id, coalesce(updated, 0) AS version FROM master),
s AS (SELECT tenant, family, substr(id, 1, 2) AS id_prefix, true AS in_m,
        (tenant, family, id, version) IN (SELECT (tenant, family, id, version) FROM i) AS in_i FROM m
  UNION ALL SELECT tenant, family, substr(id, 1, 2), false, true FROM (SELECT * FROM i EXCEPT SELECT * FROM m))
SELECT tenant, family, id_prefix, count(*) FILTER (in_m) AS master_records, count(*) FILTER (in_i) AS index_records,
  count(*) FILTER (NOT in_m OR NOT in_i) > 0 AS differs
FROM s GROUP BY ALL"""

"""Record lists of both stores, reduced to comparable signatures.

A record is identified by ``(tenant, family, id)``: the audit compares ids within
one tenant database and one table at a time, so the key always carries both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeaudit.functions import json as J
from storeaudit.functions import text as X

RECORD_COLUMNS = ["tenant", "family", "type", "id", "cell_key", "updated"]
INDEX_RECORD_COLUMNS = ["index_name", "tenant", "family", "doc_type", "id", "version", "cell_key"]
# Raw columns of an exported hit; hits equal in all of them are exact repeats.
HIT_COLUMNS = ("index_name", "doc_type", "doc_id", "routing", "body")


def master_records(cell_rows: DataFrame, entity_rows: DataFrame, link_rows: DataFrame,
                   dav_nodes: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Stack the four master tables into one record list, repeats kept.

    ``type`` is the row type for cells and entities and the family name for links
    and nodes; ``cell_key`` is the cell a record belongs to (its own id for a cell).
    ``extra`` names further columns taken from tables that have them (NULL elsewhere).
    """
    def pick(df: DataFrame, family: str, type_col: Column, cell_key: Column) -> DataFrame:
        cols = [F.col("tenant"), F.lit(family).alias("family"), type_col.alias("type"), F.col("id"),
                cell_key.alias("cell_key"), F.col("updated")]
        for name in extra:
            cols.append((F.col(name) if name in df.columns else F.lit(None).cast("string")).alias(name))
        return df.select(*cols)

    return (
        pick(cell_rows, "cell", F.col("type"), F.col("id"))
        .unionByName(pick(entity_rows, "entity", F.col("type"), F.col("cell_id")))
        .unionByName(pick(link_rows, "link", F.lit("link"), F.col("cell_id")))
        .unionByName(pick(dav_nodes, "dav", F.lit("dav"), F.col("cell_id")))
    )


def distinct_hits(index_docs: DataFrame, derived: list[Column], on: tuple[str, ...] = HIT_COLUMNS) -> DataFrame:
    """Exported hits reduced to ``derived`` columns, exact repeats counted once.

    Hits are equal when they agree in the raw columns ``on``.  The derived columns
    are computed map-side from the raw hit, and the body is represented in the
    shuffle by its SHA-256 digest, so the multi-KB JSON text never leaves the scan.
    Since every derived column is a function of the hit, the distinct rows keep the
    multiplicity of the distinct hits.
    """
    raw = [F.col(c).alias(f"_hit_{c}") for c in on if c != "body"]
    digest = [F.unhex(F.sha2(F.col("body"), 256)).alias("_hit_body")] if "body" in on else []
    return index_docs.select(*raw, *digest, *derived).distinct().drop(*[f"_hit_{c}" for c in on])


def index_records(index_docs: DataFrame, prefix: str = X.DEFAULT_PREFIX, admin_suffix: str = X.ADMIN_SUFFIX,
                  distinct_on: tuple[str, ...] | None = HIT_COLUMNS) -> DataFrame:
    """Exported index hits as records: index_name, tenant, family, doc_type, id, version, cell_key.

    Only indices named ``<prefix>_*`` count.  The tenant is the index name without the
    prefix; in the admin index it is the owner key of the cell document instead.
    ``cell_key`` is the cell a document belongs to: its own id for a cell document,
    else the body's ``c``.

    ``distinct_on`` names the raw columns that make a hit distinct (exact repeats
    count once, see ``distinct_hits``); ``None`` keeps every hit, for callers that
    deduplicate on their own key anyway.  Every body is parsed once, map-side.
    """
    admin = f"{prefix}_{admin_suffix}"
    docs = index_docs.filter(F.col("index_name").startswith(f"{prefix}_"))
    body = J.parse(F.col("body"))
    cols = [
        F.col("index_name"),
        F.when(F.col("index_name") == admin, J.owner_key(J.body_owner(body)))
        .otherwise(X.strip_prefix("index_name", prefix)).alias("tenant"),
        X.family_of_type("doc_type").alias("family"),
        F.col("doc_type"),
        F.col("doc_id").alias("id"),
        J.index_version(body).alias("version"),
        F.when(F.col("doc_type") == "Cell", F.col("doc_id")).otherwise(J.field(body, "$.c")).alias("cell_key"),
    ]
    recs = distinct_hits(docs, cols, distinct_on) if distinct_on else docs.select(*cols)
    return recs.select(*INDEX_RECORD_COLUMNS)

"""Comparing what index documents say with their master rows, field by field."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeaudit.functions import json as J
from storeaudit.operators import documents as D
from storeaudit.operators.records import distinct_hits
from storeaudit.session import work_dir, written_once
from storeaudit.sinks.index import KEY
from storeaudit.sources.tables import Store

# Fields of a document's body that say the same as its master row.
BODY_FIELDS = ["c", "b", "p", "t", "s.Name", "h.Owner"]


def expected_values(master: dict[str, DataFrame]) -> DataFrame:
    """KEY, family and the (field, value) pairs that each master row wants its document to hold."""
    out = None
    for family, df in master.items():
        kind = {"cell": F.lit("Cell"), "entity": F.col("type")}.get(family, F.lit(family))
        index, routing = D.route(F.lit(family), kind, F.col("tenant"), F.col("cell_id"))
        values = {"routing": routing, "c": F.col("cell_id"), "b": F.col("box_id"), "p": F.coalesce("published", F.lit(0)).cast("string")}
        if family == "cell":
            values["s.Name"] = J.field(J.parse_object("declared_properties"), "$.Name")
            values["h.Owner"] = J.field(J.parse_object("hidden_properties"), "$.Owner")
        elif family != "link":
            values["t"] = F.col("entity_id" if family == "entity" else "node_type")
        pairs = F.array(*[F.struct(F.lit(name).alias("field"), value.alias("value")) for name, value in values.items()])
        part = df.select(index.alias("index_name"), kind.alias("doc_type"), F.col("id").alias("doc_id"), F.lit(family).alias("family"),
                         pairs.alias("expected"))
        out = part if out is None else out.union(part)
    return out


def held_values(index_docs: DataFrame) -> DataFrame:
    """KEY and the (field, value) pairs that each distinct document holds; a key that its body lacks is left out."""
    body = J.parse(F.col("body"))

    def pair(name: str) -> Column:
        held = F.try_variant_get(body, f"$.{name}", "variant").isNotNull()
        return F.when(held, F.struct(F.lit(name).alias("field"), J.field(body, f"$.{name}").alias("value")))

    routing = F.struct(F.lit("routing").alias("field"), F.col("routing").alias("value"))
    held = F.array_compact(F.array(routing, *[pair(name) for name in BODY_FIELDS]))
    return distinct_hits(index_docs, [*[F.col(c) for c in KEY], held.alias("held")])


def compared_fields(master: dict[str, DataFrame], index_docs: DataFrame) -> DataFrame:
    """One row per document and field that both sides name: KEY, family, field, expected and held value."""
    both = held_values(index_docs).join(expected_values(master), KEY)
    rows = both.select(*KEY, "family", "expected", F.explode("held").alias("_held"))
    wanted = F.get(F.filter("expected", lambda pair: pair["field"] == F.col("_held.field")), F.lit(0))
    return rows.withColumn("_wanted", wanted).filter(F.col("_wanted").isNotNull()).select(
        *KEY, "family", "_held.field", F.col("_wanted.value").alias("expected"), F.col("_held.value").alias("held"))


def audit_contents(spark: SparkSession, root: str) -> DataFrame:
    """Per index, family and field: documents compared with their master rows, and those that say something else.

    Every difference is written with both values.  A null in a body, a NULL and a value that
    the master lacks are the same.
    """
    store = Store(spark, root)
    fields = written_once(compared_fields(store.master(), store.index_docs), "compared-fields")
    other = ~F.col("expected").eqNullSafe(F.col("held"))
    fields.filter(other).write.parquet(f"{work_dir(spark, 'audit_contents')}/differences")
    return fields.groupBy("index_name", "family", "field").agg(F.count(F.lit(1)).alias("compared"), F.count_if(other).alias("different"))


def _object_value(column: str, key: str) -> str:
    return f"CASE WHEN json_valid({column}) AND json_type({column}) = 'OBJECT' THEN json_extract_string({column}, '$.{key}') END"


AUDIT_CONTENTS_SQL = f"""
WITH m AS (
  SELECT 'cell' AS family, 'u0_ad' AS index_name, 'Cell' AS doc_type, id AS doc_id, 'pcsCell' AS routing, cell_id AS c, box_id AS b,
    published AS p, NULL AS t, {_object_value('declared_properties', 'Name')} AS name, {_object_value('hidden_properties', 'Owner')} AS owner FROM cell_rows
  UNION ALL SELECT 'entity', 'u0_' || tenant, type, id, CASE WHEN lower(type) = 'domain' THEN 'pcsCell' ELSE cell_id END, cell_id, box_id,
    published, entity_id, NULL, NULL FROM entity_rows
  UNION ALL SELECT 'link', 'u0_' || tenant, 'link', id, cell_id, cell_id, box_id, published, NULL, NULL, NULL FROM link_rows
  UNION ALL SELECT 'dav', 'u0_' || tenant, 'dav', id, cell_id, cell_id, box_id, published, node_type, NULL, NULL FROM dav_nodes),
j AS (SELECT m.*, d.routing AS held, CASE WHEN json_valid(body) THEN body::JSON END AS body FROM m
      JOIN (SELECT DISTINCT * FROM index_docs) d USING (index_name, doc_type, doc_id)),
f AS (SELECT index_name, family, 'routing' AS field, routing AS x, held AS y FROM j
  UNION ALL SELECT index_name, family, 'c', c, body->>'$.c' FROM j WHERE json_exists(body, '$.c')
  UNION ALL SELECT index_name, family, 'b', b, body->>'$.b' FROM j WHERE json_exists(body, '$.b')
  UNION ALL SELECT index_name, family, 'p', coalesce(p, 0)::VARCHAR, body->>'$.p' FROM j WHERE json_exists(body, '$.p')
  UNION ALL SELECT index_name, family, 't', t, body->>'$.t' FROM j WHERE family IN ('entity', 'dav') AND json_exists(body, '$.t')
  UNION ALL SELECT index_name, family, 's.Name', name, body->>'$.s.Name' FROM j WHERE family = 'cell' AND json_exists(body, '$.s.Name')
  UNION ALL SELECT index_name, family, 'h.Owner', owner, body->>'$.h.Owner' FROM j WHERE family = 'cell' AND json_exists(body, '$.h.Owner'))
SELECT index_name, family, field, count(*) AS compared, count(*) FILTER (x IS DISTINCT FROM y) AS different FROM f GROUP BY ALL"""

"""Master rows as index documents: short body keys, routing and payload rejects.

Mapping of a row to its document (``J`` = the column's JSON text when it is an
object, else null):

======  ==============  =================  ===========  ===========
key     cell            entity             link         dav
======  ==============  =================  ===========  ===========
c, b    cell_id, box    cell_id, box       same         same
n       node_id         node_id            node_id      -
t       -               entity_id          -            node_type
s       J(declared)     J(declared)        -            parent_id
d, h    J(dynamic), J(hidden) (cell, entity)
l       J(links)        list (UserData)    -            -
a       J(acl)          -                  -            J(acl)
o, f    -               -                  -            J(children), J(file)
t1..k2  -               -                  ent1/ent2    -
p, u    published, updated, NULL as 0
======  ==============  =================  ===========  ===========

Payloads are validated once and spliced into the body as stored, so large
values are never re-serialised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeaudit.functions import json as J
from storeaudit.functions import text as X

# JSON payload columns of each family that must hold objects.
PAYLOAD_COLUMNS = {
    "cell": ["declared_properties", "dynamic_properties", "hidden_properties", "links", "acl"],
    "entity": ["declared_properties", "dynamic_properties", "hidden_properties", "links"],
    "dav": ["children", "acl", "properties", "file"],
}
# Entity type whose links are a list of ids rather than an object.
USER_DATA = "UserData"


def _payload_checked(family: str, column: str) -> Column:
    """Whether a payload column is validated for this row (entity links only off UserData)."""
    if family == "entity" and column == "links":
        return F.col("type").isNull() | (F.col("type") != USER_DATA)
    return F.lit(True)


def payload_rejects(df: DataFrame, family: str) -> DataFrame:
    """One row per payload value that is malformed or not an object.

    Output: family, tenant, id, payload_column, reason.  Each payload column is
    checked by its own projection over a scan pruned to that column, where the
    parse the status needs several times is computed once per row; an ``explode``
    over all columns' statuses would re-parse each payload for every use.
    """
    out = None
    for c in PAYLOAD_COLUMNS[family]:
        reason = F.when(F.col(c).isNotNull() & _payload_checked(family, c), J.payload_status(c))
        part = (df.select(F.lit(family).alias("family"), "tenant", "id", F.lit(c).alias("payload_column"),
                          reason.alias("reason"))
                .filter(F.col("reason").isNotNull()))
        out = part if out is None else out.unionByName(part)
    return out


def decode_payloads(df: DataFrame, family: str) -> DataFrame:
    """The rows with every rejected payload set to NULL; valid objects keep their text."""
    cols = []
    for c in df.columns:
        if c in PAYLOAD_COLUMNS.get(family, []):
            keep = J.payload_status(c).isNull() | ~_payload_checked(family, c)
            cols.append(F.when(keep, F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def _obj(c: str) -> Column:
    """Payload text when it is a JSON object, else NULL."""
    return F.when(J.payload_status(c).isNull(), F.col(c))


def _time(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint")


def cell_projection(cells: DataFrame) -> DataFrame:
    return cells.select(
        "id", "tenant", F.col("cell_id").alias("c"), F.col("box_id").alias("b"), F.col("node_id").alias("n"),
        _time("published").alias("p"), _time("updated").alias("u"),
        _obj("declared_properties").alias("s"), _obj("dynamic_properties").alias("d"),
        _obj("hidden_properties").alias("h"), _obj("links").alias("l"), _obj("acl").alias("a"))


def entity_projection(entities: DataFrame) -> DataFrame:
    is_user_data = F.col("type") == USER_DATA
    return entities.select(
        "id", "tenant", "type", F.col("cell_id").alias("c"), F.col("box_id").alias("b"),
        F.col("node_id").alias("n"), F.col("entity_id").alias("t"),
        _time("published").alias("p"), _time("updated").alias("u"),
        _obj("declared_properties").alias("s"), _obj("dynamic_properties").alias("d"),
        _obj("hidden_properties").alias("h"),
        F.when(is_user_data, X.normalize_links("links")).alias("l"),
        F.when(~is_user_data | F.col("type").isNull(), _obj("links")).alias("l_object"))


def link_projection(links: DataFrame) -> DataFrame:
    return links.select(
        "id", "tenant", F.col("cell_id").alias("c"), F.col("box_id").alias("b"), F.col("node_id").alias("n"),
        F.col("ent1_type").alias("t1"), F.col("ent1_id").alias("k1"),
        F.col("ent2_type").alias("t2"), F.col("ent2_id").alias("k2"),
        _time("published").alias("p"), _time("updated").alias("u"))


def dav_projection(nodes: DataFrame) -> DataFrame:
    return nodes.select(
        "id", "tenant", F.col("cell_id").alias("c"), F.col("box_id").alias("b"), F.col("node_type").alias("t"),
        F.col("parent_id").alias("s"), _time("published").alias("p"), _time("updated").alias("u"),
        _obj("properties").alias("d"), _obj("acl").alias("a"), _obj("children").alias("o"),
        _obj("file").alias("f"))


def json_body(scalars: list[str], raw: list[tuple[str, Column]]) -> Column:
    """JSON object text: ``scalars`` serialised by Spark (NULL kept as null), then
    ``raw`` keys whose values are JSON texts already (NULL written as null)."""
    head = F.to_json(F.struct(*[F.col(c) for c in scalars]), {"ignoreNullFields": "false"})
    inner = F.regexp_replace(head, r"\}$", "")
    tail = [F.concat(F.lit(f',"{k}":'), F.coalesce(v, F.lit("null"))) for k, v in raw]
    return F.concat(inner, *tail, F.lit("}"))


def route(family: Column, entity_type: Column, tenant: Column, cell_id: Column, prefix: str = X.DEFAULT_PREFIX,
          admin_suffix: str = X.ADMIN_SUFFIX, cell_key: str = X.CELL_ROUTING_KEY) -> tuple[Column, Column]:
    """Target index and routing key of a record.

    Cells go to the admin index under the cell routing key; other records to their
    tenant's index routed by cell id, except domain entities (type compared
    lower-case), which take the cell routing key.
    """
    index = F.when(family == "cell", F.lit(f"{prefix}_{admin_suffix}")).otherwise(
        F.concat(F.lit(f"{prefix}_"), tenant))
    routing = F.when((family == "cell") | ((family == "entity") & (F.lower(entity_type) == "domain")),
                     F.lit(cell_key)).otherwise(cell_id)
    return index, routing


def documents(cells: DataFrame, entities: DataFrame, links: DataFrame, nodes: DataFrame,
              prefix: str = X.DEFAULT_PREFIX, admin_suffix: str = X.ADMIN_SUFFIX,
              cell_key: str = X.CELL_ROUTING_KEY) -> DataFrame:
    """All four families as routed index documents with a JSON body.

    Output: tenant, family, index_name, doc_type, doc_id, routing, u, p, body.
    Cell rows of the admin tenant itself are dropped.
    """
    def finish(df: DataFrame, family: str, doc_type: Column, body: Column) -> DataFrame:
        etype = F.col("type") if family == "entity" else F.lit(None).cast("string")
        index, routing = route(F.lit(family), etype, F.col("tenant"), F.col("c"), prefix, admin_suffix, cell_key)
        return df.select("tenant", F.lit(family).alias("family"), index.alias("index_name"),
                         doc_type.alias("doc_type"), F.col("id").alias("doc_id"), routing.alias("routing"),
                         "u", "p", body.alias("body"))

    c = cell_projection(cells.filter(F.col("tenant") != admin_suffix))
    c = finish(c, "cell", F.lit("Cell"),
               json_body(["c", "b", "n", "p", "u"], [(k, F.col(k)) for k in ("s", "d", "h", "l", "a")]))
    e = entity_projection(entities)
    l_json = F.when(F.col("l").isNotNull(), F.to_json(F.col("l"))).otherwise(F.col("l_object"))
    e = finish(e, "entity", F.col("type"),
               json_body(["c", "b", "n", "t", "p", "u"], [("s", F.col("s")), ("d", F.col("d")),
                                                          ("h", F.col("h")), ("l", l_json)]))
    lk = finish(link_projection(links), "link", F.lit("link"),
                json_body(["c", "b", "n", "t1", "k1", "t2", "k2", "p", "u"], []))
    d = finish(dav_projection(nodes), "dav", F.lit("dav"),
               json_body(["c", "b", "t", "s", "p", "u"], [(k, F.col(k)) for k in ("d", "a", "o", "f")]))
    return c.unionByName(e).unionByName(lk).unionByName(d)


def rejects(cells: DataFrame, entities: DataFrame, nodes: DataFrame) -> DataFrame:
    """Payload rejects of a rebuild: (family, tenant, id, column, reason), NULL UserData links included."""
    null_links = (entities.filter((F.col("type") == USER_DATA) & F.col("links").isNull())
                  .select(F.lit("entity").alias("family"), "tenant", "id",
                          F.lit("links").alias("payload_column"), F.lit("null_links").alias("reason")))
    out = payload_rejects(cells, "cell").unionByName(payload_rejects(entities, "entity"))
    return out.unionByName(payload_rejects(nodes, "dav")).unionByName(null_links) \
        .withColumnRenamed("payload_column", "column")

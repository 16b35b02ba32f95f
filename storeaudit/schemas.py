"""Explicit schemas of the store's tables.

Nothing is inferred from data: every table is read with the schema below, and a
file that lacks one of its columns is refused (see ``sources.tables``).
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L = T.StringType(), T.LongType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CELL_ROWS = _struct(
    ("id", S), ("tenant", S), ("type", S), ("cell_id", S), ("box_id", S), ("node_id", S),
    ("declared_properties", S), ("dynamic_properties", S), ("hidden_properties", S),
    ("links", S), ("acl", S), ("published", L), ("updated", L),
)

ENTITY_ROWS = _struct(
    ("id", S), ("tenant", S), ("type", S), ("cell_id", S), ("box_id", S), ("node_id", S),
    ("entity_id", S), ("declared_properties", S), ("dynamic_properties", S),
    ("hidden_properties", S), ("links", S), ("published", L), ("updated", L),
)

LINK_ROWS = _struct(
    ("id", S), ("tenant", S), ("cell_id", S), ("box_id", S), ("node_id", S),
    ("ent1_type", S), ("ent1_id", S), ("ent2_type", S), ("ent2_id", S),
    ("updated", L), ("published", L),
)

DAV_NODES = _struct(
    ("id", S), ("tenant", S), ("cell_id", S), ("box_id", S), ("node_type", S), ("parent_id", S),
    ("children", S), ("acl", S), ("properties", S), ("file", S), ("published", L), ("updated", L),
)

INDEX_DOCS = _struct(("doc_id", S), ("index_name", S), ("doc_type", S), ("routing", S), ("body", S))

BLOB_FILES = _struct(("path", S), ("area", S), ("tenant", S), ("name", S), ("size", L), ("mtime", L))

BACKUP_MANIFEST = _struct(
    ("path", S), ("snapshot_date", T.DateType()), ("stored_in", T.DateType()), ("size", L), ("mtime", L),
)

DELETE_QUEUE = _struct(("db_name", S), ("table_name", S), ("cell_id", S), ("create_date", L))

SNAPSHOT_FILES = _struct(
    ("name", S), ("tenant", S), ("bytes", L),
    ("created_at", T.TimestampNTZType()), ("modified_at", T.TimestampNTZType()),
)

GC_SAMPLES = _struct(("source", S), ("line_no", L), ("line", S))

BULK_RESULTS = _struct(
    ("batch_id", L), ("index_name", S), ("doc_id", S), ("action", S), ("status", T.IntegerType()), ("error", S),
)

STORE_CATALOG = _struct(("name", S), ("store", S))

TABLES: dict[str, T.StructType] = {
    "cell_rows": CELL_ROWS,
    "entity_rows": ENTITY_ROWS,
    "link_rows": LINK_ROWS,
    "dav_nodes": DAV_NODES,
    "index_docs": INDEX_DOCS,
    "blob_files": BLOB_FILES,
    "backup_manifest": BACKUP_MANIFEST,
    "delete_queue": DELETE_QUEUE,
    "snapshot_files": SNAPSHOT_FILES,
    "gc_samples": GC_SAMPLES,
    "bulk_results": BULK_RESULTS,
    "store_catalog": STORE_CATALOG,
}

# The four master tables by record family.
MASTER_TABLES = {"cell": "cell_rows", "entity": "entity_rows", "link": "link_rows", "dav": "dav_nodes"}

# Master table of each record family.
MASTER_TABLES = {"cell": "cell_rows", "entity": "entity_rows", "link": "link_rows", "dav": "dav_nodes"}

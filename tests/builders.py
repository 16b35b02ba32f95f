"""Small stores built from rows written in the tests (all content is made up)."""

from __future__ import annotations

import os

from storeaudit import schemas


def write_store(spark, folder: str, **tables: list[dict]) -> str:
    """Write each table of the store under ``folder``; tables not given are empty."""
    os.makedirs(folder, exist_ok=True)
    for name, schema in schemas.TABLES.items():
        rows = tables.get(name, [])
        data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        spark.createDataFrame(data, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def cell(id, tenant, name=None, owner=None, updated=1, **kw):
    hidden = '{"Owner": "%s"}' % owner if owner is not None else "{}"
    row = dict(id=id, tenant=tenant, type="Cell", declared_properties='{"Name": "%s"}' % name if name else "{}",
               dynamic_properties="{}", hidden_properties=hidden, links="{}", acl="{}", published=1, updated=updated)
    row.update(kw)
    return row


def entity(id, tenant, cell_id, type="UserData", updated=1, **kw):
    row = dict(id=id, tenant=tenant, type=type, cell_id=cell_id, entity_id="e", declared_properties="{}",
               dynamic_properties="{}", hidden_properties="{}", links="[]", published=1, updated=updated)
    row.update(kw)
    return row


def doc(doc_id, index_name, doc_type, body, routing="r"):
    return dict(doc_id=doc_id, index_name=index_name, doc_type=doc_type, routing=routing, body=body)

"""Shared pieces of the reference SQL (DuckDB dialect) that state what the jobs return.

Each job module defines ``<NAME>_SQL`` constants beside its code; they read the
store's tables registered as views under their own names, and the tests compare
every job with its SQL.  The pieces below are the record lists both sides share.
"""

# Master records of the four tables: tenant, family, type, id, cell_key, updated.
MASTER_RECORDS_CTE = """
master AS (
  SELECT tenant, 'cell' AS family, type, id, id AS cell_key, updated FROM cell_rows
  UNION ALL SELECT tenant, 'entity', type, id, cell_id, updated FROM entity_rows
  UNION ALL SELECT tenant, 'link', 'link', id, cell_id, updated FROM link_rows
  UNION ALL SELECT tenant, 'dav', 'dav', id, cell_id, updated FROM dav_nodes
)"""

# Owner key of an index body: text after the last '#' of h.Owner, 'anon' when absent.
OWNER_KEY_EXPR = """coalesce(regexp_extract(CASE WHEN json_valid(body) THEN json_extract_string(body, '$.h.Owner') END, '([^#]*)$', 1), 'anon')"""

# Version of an index body: integer u, or the integer first element of an array u.
INDEX_VERSION_EXPR = """CASE WHEN NOT json_valid(body) THEN NULL
  WHEN json_type(body, '$.u') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(body, '$.u') AS BIGINT)
  WHEN json_type(body, '$.u') = 'ARRAY' AND json_type(body, '$.u[0]') IN ('BIGINT', 'UBIGINT')
    THEN TRY_CAST(json_extract(body, '$.u[0]') AS BIGINT) END"""

FAMILY_EXPR = """CASE doc_type WHEN 'Cell' THEN 'cell' WHEN 'link' THEN 'link' WHEN 'dav' THEN 'dav' ELSE 'entity' END"""

# Index records: distinct hits of u0_* indices with tenant, family, id and version.
INDEX_RECORDS_CTE = f"""
idx_raw AS (SELECT DISTINCT doc_id, index_name, doc_type, routing, body FROM index_docs
            WHERE starts_with(index_name, 'u0_')),
idx AS (
  SELECT index_name,
    CASE WHEN index_name = 'u0_ad' THEN {OWNER_KEY_EXPR} ELSE substr(index_name, 4) END AS tenant,
    {FAMILY_EXPR} AS family, doc_type, doc_id AS id, {INDEX_VERSION_EXPR} AS version, body
  FROM idx_raw
)"""


def findings_cte(master: str = "master", idx: str = "idx") -> str:
    """The three record findings of the audit over record lists named ``master`` and ``idx``."""
    return f"""
iv AS (SELECT DISTINCT tenant, family, id, coalesce(version, -2147483648) AS version FROM {idx}),
findings AS (
  SELECT tenant, family, id, coalesce(updated, 0) AS version, 'missing_in_index' AS finding
  FROM {master} m WHERE NOT EXISTS (SELECT 1 FROM iv WHERE iv.tenant = m.tenant AND iv.family = m.family AND iv.id = m.id)
  UNION ALL
  SELECT tenant, family, id, max(version), 'missing_in_master' FROM iv
  WHERE NOT EXISTS (SELECT 1 FROM {master} m WHERE iv.tenant = m.tenant AND iv.family = m.family AND iv.id = m.id)
  GROUP BY tenant, family, id
  UNION ALL
  SELECT m.tenant, m.family, m.id, iv.version, 'version_mismatch'
  FROM {master} m JOIN iv ON iv.tenant = m.tenant AND iv.family = m.family AND iv.id = m.id
  WHERE m.updated IS NOT NULL AND m.updated <> iv.version
)"""


# The three record findings of the audit over all records.
FINDINGS_CTE = f"""{MASTER_RECORDS_CTE},{INDEX_RECORDS_CTE},{findings_cte()}"""

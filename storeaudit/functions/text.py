"""Small text rules shared by the jobs: blanks, prefixes, families, links, paths, names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tenant databases and indices are named <prefix>_<tenant>; this is the default prefix.
DEFAULT_PREFIX = "u0"
# Name suffix of the shared admin index that holds the cell documents of all tenants.
ADMIN_SUFFIX = "ad"
# Routing key of cell documents (and of domain entities) in the index.
CELL_ROUTING_KEY = "pcsCell"
# Node type of a WebDAV file, the only node kind with bytes in the blob tree.
FILE_NODE_TYPE = "dav.file"
# Table names a deletion request may carry, with the family each one erases.
QUEUE_TABLES = {"ENTITY": "entity", "LINK": "link", "DAV_NODE": "dav"}
# Marker suffix of a blob that is deleted but not yet removed.
DELETED_SUFFIX = ".deleted"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: str | Column) -> Column:
    """NULL, empty or space-only text."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == "")


def strip_prefix(name: str | Column, prefix: str = DEFAULT_PREFIX) -> Column:
    """Tenant of a database or index name: one leading ``<prefix>_`` removed.

    A name without the prefix is returned as it is.
    """
    name = _col(name)
    p = f"{prefix}_"
    return F.when(name.startswith(p), F.substring(name, len(p) + 1, 1 << 30)).otherwise(name)


def family_of_type(doc_type: str | Column) -> Column:
    """Record family of an index document type; matching is case-sensitive."""
    t = _col(doc_type)
    expr = F.when(t == "Cell", "cell").when(t == "link", "link").when(t == "dav", "dav")
    return expr.otherwise("entity")


def normalize_links(links: str | Column) -> Column:
    """Stored link text of a UserData entity as a list of ids.

    Square brackets and double quotes are dropped, the rest is split at commas,
    items are trimmed of spaces and empty items dropped; order and repeats stay.
    This is deliberately not JSON parsing: '["a,b"]' gives a and b.
    NULL text gives an empty list.
    """
    cleaned = F.translate(_col(links), '[]"', "")
    items = F.transform(F.split(cleaned, ","), lambda x: F.trim(x))
    return F.coalesce(F.filter(items, lambda x: x != ""), F.array().cast("array<string>"))


def blob_path(tenant: str | Column, node_id: str | Column, area: str = "dav") -> Column:
    """Expected path of a file node's bytes: ``dav/<tenant>/<id[1:2]>/<id[3:4]>/<id>``.

    An id shorter than four characters is stored as ``dav/<tenant>/<id>/<id>``.
    Characters are Unicode characters.
    """
    t, i = _col(tenant), _col(node_id)
    sharded = F.concat_ws("/", F.lit(area), t, F.substring(i, 1, 2), F.substring(i, 3, 2), i)
    short = F.concat_ws("/", F.lit(area), t, i, i)
    return F.when(F.char_length(i) < 4, short).otherwise(sharded)


def eventlog_dir(tenant: str | Column, cell_id: str | Column) -> Column:
    """Directory of a cell's event logs: ``eventlog/<tenant>/<c[1:2]>/<c[3:4]>/<c>/``, sharded like :func:`blob_path`."""
    return F.concat(blob_path(tenant, cell_id, "eventlog"), F.lit("/"))


def eventlog_owner(path: str | Column) -> Column:
    """Cell whose own directory holds an event log, read off its path; NULL for a misplaced file."""
    p = _col(path)
    tenant, short, long_ = (F.split_part(p, F.lit("/"), F.lit(k)) for k in (2, 4, 5))
    return (F.when((F.char_length(short) < 4) & p.startswith(eventlog_dir(tenant, short)), short)
            .when((F.char_length(long_) >= 4) & p.startswith(eventlog_dir(tenant, long_)), long_))


def is_live_blob(name: str | Column, path: str | Column | None = None) -> Column:
    """A live file: not hidden (leading '.') and not marked deleted.

    With ``path`` a hidden directory anywhere on the path hides the file too.
    """
    n = _col(name)
    live = ~n.startswith(".") & ~n.endswith(DELETED_SUFFIX)
    if path is not None:
        live = live & ~_col(path).rlike(r"(^|/)\.")
    return live


# Backup object names: tables as data_<YYYYMMDD>.tar.gz, blobs as dav.<YYYYMMDD>,
# event logs as eventlog.<YYYYMMDD>.
SNAPSHOT_NAME_PATTERN = r"^(?:data_([0-9]{8})\.tar\.gz|dav\.([0-9]{8})|eventlog\.([0-9]{8}))$"


def snapshot_kind(name: str | Column) -> Column:
    """Kind of a backup object name (data, dav, eventlog); NULL for any other name."""
    n = _col(name)
    return (
        F.when(n.rlike(r"^data_[0-9]{8}\.tar\.gz$"), "data")
        .when(n.rlike(r"^dav\.[0-9]{8}$"), "dav")
        .when(n.rlike(r"^eventlog\.[0-9]{8}$"), "eventlog")
    )


def snapshot_date(name: str | Column) -> Column:
    """Date in a valid backup object name; NULL when the name or the date is invalid."""
    n = _col(name)
    digits = F.concat(F.regexp_extract(n, SNAPSHOT_NAME_PATTERN, 1),
                      F.regexp_extract(n, SNAPSHOT_NAME_PATTERN, 2),
                      F.regexp_extract(n, SNAPSHOT_NAME_PATTERN, 3))
    return F.when(F.length(digits) == 8, F.try_to_date(digits, "yyyyMMdd"))

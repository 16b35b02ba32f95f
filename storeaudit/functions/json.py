"""JSON payload columns: parse, type-test and extract, all as JVM-side expressions.

Payloads are stored as text.  They are parsed into VARIANT with ``try_parse_json``
so one parse serves several field lookups, and every lookup checks the JSON type
of the value instead of casting, since a cast would turn the text "123" into 123.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Version printed for an index record whose version is NULL.
NULL_INDEX_VERSION = -2147483648

# The only integral type name ``schema_of_variant`` reports for JSON integers.
_INTEGRAL = "BIGINT"

# JSON white space (space, tab, line feed, carriage return) around a value.
_JSON_SPACE = " \t\n\r"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _enclosed(text: Column) -> tuple[Column, Column]:
    """The text parsed as the first element of ``[text,0]``, and whether it is one whole JSON value.

    The parser ignores what follows a complete value, so ``{"a":1} x`` would pass on its
    own.  Enclosed, trailing text leaves no array of exactly two elements ending in 0,
    unless the text itself ends such an array early; then it must also be one value
    inside an object, which a closing bracket can't end.
    """
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(",0]")))
    whole = (F.try_variant_get(both, "$[1]", "string") == "0") & F.try_variant_get(both, "$[2]", "variant").isNull()
    member = F.try_parse_json(F.concat(F.lit('{"a":'), text, F.lit(',"b":0}')))
    ends_early = text.rlike(rf",[{_JSON_SPACE}]*0[{_JSON_SPACE}]*\]")
    whole &= ~ends_early | (F.try_variant_get(member, "$.b", "string") == "0")
    return both, F.coalesce(whole, F.lit(False))


def parse(text: str | Column) -> Column:
    """VARIANT of a JSON text, NULL when the text is NULL or not one JSON value."""
    both, whole = _enclosed(_col(text))
    return F.when(whole, F.try_variant_get(both, "$[0]", "variant"))


def payload_status(text: str | Column) -> Column:
    """NULL for a NULL or object payload, else 'malformed' or 'not_object'.

    The top-level type of a valid value is told by its first character, so no schema of
    a multi-KB document is built.
    """
    t = _col(text)
    _, whole = _enclosed(t)
    return (
        F.when(t.isNull(), F.lit(None).cast("string"))
        .when(~whole, F.lit("malformed"))
        .when(F.substring(F.btrim(t, F.lit(_JSON_SPACE)), 1, 1) != "{", F.lit("not_object"))
    )


def parse_object(text: str | Column) -> Column:
    """VARIANT of a payload that is a JSON object; NULL for NULL, malformed or non-object text."""
    t = _col(text)
    return F.when(payload_status(t).isNull() & t.isNotNull(), parse(t))


def field(variant: Column, path: str, dtype: str = "string") -> Column:
    return F.try_variant_get(variant, path, dtype)


def whole_number(variant: Column, path: str) -> Column:
    """The value at ``path`` when it is a JSON integer, else NULL."""
    inner = F.try_variant_get(variant, path, "variant")
    return F.when(F.schema_of_variant(inner) == _INTEGRAL, F.try_variant_get(variant, path, "bigint"))


def index_version(body: Column) -> Column:
    """Version key ``u`` of an index body: an integer, or the first element of an array.

    Absent, null, text, fractional and empty-array values give NULL.
    """
    kind = F.schema_of_variant(F.try_variant_get(body, "$.u", "variant"))
    return (
        F.when(kind == _INTEGRAL, F.try_variant_get(body, "$.u", "bigint"))
        .when(kind.startswith("ARRAY"), whole_number(body, "$.u[0]"))
    )


def owner_key(owner: Column) -> Column:
    """Tenant that owns a cell from its recorded owner: the text after the last '#'.

    An owner given as a URL ends in ``#<tenant>``; a bare tenant name has no '#'.
    A cell without owner belongs to 'anon'.
    """
    return F.coalesce(F.substring_index(owner, "#", -1), F.lit("anon"))


def body_owner(body: Column) -> Column:
    """Recorded owner ``h.Owner`` of an index body, NULL when absent or null."""
    return field(body, "$.h.Owner")

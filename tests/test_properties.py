"""Property tests: column rules checked against plain Python statements of them."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from storeaudit.functions import text as X


def split_links(text):
    """The link rule in plain Python: drop brackets and quotes, split at commas, trim spaces, drop empties."""
    if text is None:
        return []
    cleaned = text.replace("[", "").replace("]", "").replace('"', "")
    return [item.strip(" ") for item in cleaned.split(",") if item.strip(" ") != ""]


# Made-up link texts built from the characters the rule treats specially.
LINK_TEXT = st.one_of(st.none(), st.text(alphabet='[]", ab_', max_size=16))


@settings(max_examples=5, deadline=None)
@given(st.lists(LINK_TEXT, min_size=1, max_size=60))
def test_link_splitting_matches_the_rule(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, links string")
    got = {r["i"]: list(r["l"]) for r in df.select("i", X.normalize_links("links").alias("l")).collect()}
    assert got == {i: split_links(t) for i, t in enumerate(texts)}


def blob_path(tenant, node_id):
    """The sharded path rule in plain Python."""
    if len(node_id) < 4:
        return f"dav/{tenant}/{node_id}/{node_id}"
    return f"dav/{tenant}/{node_id[0:2]}/{node_id[2:4]}/{node_id}"


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet="ab_Z9é", min_size=1, max_size=8), min_size=1, max_size=60))
def test_blob_paths_match_the_rule(spark, ids):
    df = spark.createDataFrame([(i, n) for i, n in enumerate(ids)], "i int, id string")
    got = {r["i"]: r["p"] for r in df.select("i", X.blob_path(F.lit("t"), "id").alias("p")).collect()}
    assert got == {i: blob_path("t", n) for i, n in enumerate(ids)}


def snapshot_name(name):
    """The backup-name rule in plain Python: (kind, date) or (None, None)."""
    m = re.fullmatch(r"data_([0-9]{8})\.tar\.gz|dav\.([0-9]{8})|eventlog\.([0-9]{8})", name)
    if not m:
        return None, None
    kind = "data" if m.group(1) else "dav" if m.group(2) else "eventlog"
    digits = m.group(1) or m.group(2) or m.group(3)
    try:
        return kind, dt.datetime.strptime(digits, "%Y%m%d").date()
    except ValueError:
        return kind, None


# Made-up storage names: the three kinds with real, impossible and short dates (years from 1000,
# which both sides can represent), and junk around them.
NAMES = st.builds(lambda pre, d, post: pre + d + post,
                  st.sampled_from(["data_", "dav.", "eventlog.", "dav_", "tmp.dav.", ""]),
                  st.one_of(st.dates(min_value=dt.date(1000, 1, 1)).map(lambda d: d.strftime("%Y%m%d")),
                            st.text(alphabet="0123", min_size=5, max_size=8).map(lambda s: "2" + s)),
                  st.sampled_from(["", ".tar.gz", ".tmp", ".tar"]))


@settings(max_examples=5, deadline=None)
@given(st.lists(NAMES, min_size=1, max_size=60))
def test_snapshot_names_match_the_rule(spark, names):
    df = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "i int, name string")
    rows = df.select("i", X.snapshot_kind("name").alias("k"), X.snapshot_date("name").alias("d")).collect()
    got = {r["i"]: (r["k"], r["d"]) for r in rows}
    want = {}
    for i, n in enumerate(names):
        kind, day = snapshot_name(n)
        want[i] = (kind, day)
    assert got == want

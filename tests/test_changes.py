"""Comparisons by ranges: what changed between backups, and master against index (all rows are made up)."""

import datetime as dt
import glob

import pytest
from storeaudit.plans import changes
from tests.builders import entity

OLD, NEW = dt.date(2026, 3, 1), dt.date(2026, 6, 1)


def _records(spark, *rows):
    return spark.createDataFrame([("t", "entity", *row) for row in rows], "tenant string, family string, id string, version bigint")


def test_repeats_make_no_difference_and_equal_counts_may(spark):
    master = _records(spark, ("aa1", 1), ("aa2", 2), ("b", 1), ("Aa", 5), ("cc1", 1))
    index = _records(spark, ("aa1", 1), ("aa2", 2), ("aa2", 2), ("b", 2), ("dd", 0), ("cc1", 1))
    ranges = changes.compare_ranges(master, index)
    assert sorted(tuple(r)[2:] for r in ranges.collect()) == [
        ("Aa", 1, 0, True), ("aa", 2, 2, False), ("b", 1, 1, True), ("cc", 1, 1, False), ("dd", 0, 1, True)]
    found = changes.findings_in(ranges, master, index)
    assert sorted((r["id"], r["finding"]) for r in found.collect()) == [
        ("Aa", "missing_in_index"), ("b", "version_mismatch"), ("dd", "missing_in_master")]

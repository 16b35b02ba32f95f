"""Jobs checked by other jobs: a rebuilt index audits clean against its master."""

from pyspark.sql import functions as F

from storeaudit.plans import verify
from tests.conftest import data_dir


def test_rebuilt_index_audits_clean(spark):
    out = verify.rebuild_then_audit(spark, data_dir("sf0.001"))
    assert out.count() > 0
    bad = out.filter((F.col("missing_in_index") + F.col("missing_in_master") + F.col("version_mismatch")) > 0)
    assert bad.count() == 0, bad.collect()
    assert out.filter(F.col("family") != "cell").filter(F.col("master_records") != F.col("index_records")).count() == 0


def test_misowned_cells_move_between_tenants_and_nothing_else_differs(spark):
    # The odd tables hold cells whose recorded owner names another tenant (or none).
    out = verify.rebuild_then_audit(spark, data_dir("odd"))
    other = out.filter(F.col("family") != "cell")
    assert other.filter((F.col("missing_in_index") + F.col("missing_in_master") + F.col("version_mismatch")) > 0
                        ).count() == 0
    totals = out.filter(F.col("family") == "cell").agg(
        F.sum("master_records"), F.sum("index_records"), F.sum("missing_in_index"), F.sum("missing_in_master"),
        F.sum("version_mismatch")).first()
    master, index, missing, extra, mismatched = totals
    assert master == index and missing == extra and mismatched == 0

"""Physical-plan properties of the headline queries."""

from rushhour.plans import profiles
from rushhour.operators.locations import consolidate_catalogs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_gold_profile_prunes_columns_and_stays_in_jvm(spark, data_root):
    df = profiles.gold_profile(spark, f"{data_root}/sf0.001")
    plan = _plan(df)
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    scans = [l for l in plan.splitlines() if "snapshot_rows" in l and "ReadSchema" in l]
    assert scans and all("file_modified" not in l and "predominant_color" not in l for l in scans)


def test_catalog_side_is_broadcast_after_size_check(spark, data_root):
    df = profiles.hourly_mean(spark, f"{data_root}/sf0.001")
    assert "BroadcastHashJoin" in _plan(df) or "BroadcastExchange" in _plan(df)


def test_consolidated_catalog_has_one_shuffle(spark, data_root):
    from rushhour.sources.tables import Inputs

    df = consolidate_catalogs(Inputs(spark, f"{data_root}/sf0.001").catalogs())
    assert _plan(df).count("Exchange hashpartitioning") == 1

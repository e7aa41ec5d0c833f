"""Every query with check SQL gives the same rows as DuckDB over the same tables."""

import pytest

from rushhour.plans import census, clusters, ingest, profiles, runner

from tests.oracle import assert_same_rows, duck_rows

SPECIAL = {"BRONZE_SQL": "bronze_job", "SILVER_SQL": "silver_job", "RAW_CENSUS_SQL": "raw_census_job", "GOLD_PROFILE_SQL": "gold_profile"}


def _pairs():
    out = []
    for mod in (ingest, census, profiles, clusters, runner):
        for name in dir(mod):
            if not name.endswith("_SQL") or name.startswith("_"):
                continue
            fn = SPECIAL.get(name, name[:-4].lower())
            if hasattr(mod, fn):
                out.append(pytest.param(getattr(mod, fn), getattr(mod, name), id=fn))
    return out


@pytest.mark.parametrize("fn,sql", _pairs())
def test_query_matches_check_sql(spark, data_root, fn, sql):
    assert_same_rows(fn(spark, f"{data_root}/sf0.001"), f"{data_root}/sf0.001", sql)


CORE = ["bronze_job", "gold_profile", "hourly_mean", "resent_files", "consolidate_locations", "nearest_profile_neighbors", "reading_quarantine_job", "profile_backtest"]


@pytest.mark.parametrize("fn,sql", [p for p in _pairs() if p.id in CORE])
def test_query_matches_check_sql_on_odd_rows(spark, data_root, fn, sql):
    odd = data_root.rstrip("/") + "/odd"
    assert_same_rows(fn(spark, odd), odd, sql)


def test_gold_job_equals_fused_profile(spark, data_root):
    d = f"{data_root}/sf0.001"
    assert_same_rows(profiles.gold_job(spark, d), d, profiles.GOLD_PROFILE_SQL)


def test_distinct_locations_sketch_is_close(spark, data_root):
    d = f"{data_root}/sf0.01"
    est = {r.hour_mx: r.n_locations for r in profiles.approx_distinct_locations_per_hour(spark, d).collect()}
    exact = dict(duck_rows(d, profiles.DISTINCT_LOCATIONS_PER_HOUR_EXACT_SQL))
    assert set(est) == set(exact)
    errs = [abs(est[h] - exact[h]) / exact[h] for h in exact]
    assert max(errs) <= 0.15 and sum(errs) / len(errs) <= 0.05
    assert all(est[h] == exact[h] for h in exact if exact[h] < 100)


def test_metric_quantiles_are_within_rank_error(spark, data_root):
    import math

    from tests.oracle import duck_rows as rows_of

    d = f"{data_root}/sf0.01"
    got = {r.hour_mx: r for r in profiles.approx_metric_quantiles_per_hour(spark, d).collect()}
    vals = {}
    from rushhour.plans.sql_common import READINGS, TARGET_HOURS_SQL, with_ctes

    for h, v in rows_of(d, with_ctes(READINGS) + f" SELECT hour_mx_, v_ FROM local_readings WHERE v_ IS NOT NULL AND hour_mx_ IN {TARGET_HOURS_SQL}"):
        vals.setdefault(h, []).append(v)
    for h, vs in vals.items():
        vs.sort()
        n = len(vs)
        assert got[h].n_values == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = getattr(got[h], name)
            lo, hi = vs.index(v) + 1, n - vs[::-1].index(v)
            target = math.ceil(q * n)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n

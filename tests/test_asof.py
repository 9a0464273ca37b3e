"""Nearest-in-time join: worked cases and a brute-force comparison."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from isotherm.operators.asof import nearest_in_time
from isotherm.plans.training import labelled_rows

T0 = dt.datetime(2024, 1, 1)


def at(h: float, day: int = 0) -> dt.datetime:
    return T0 + dt.timedelta(days=day, hours=h)


FC_SCHEMA = "city_id BIGINT, ts_forecast_utc TIMESTAMP_NTZ, temp_c DOUBLE"
OBS_SCHEMA = ("city_id BIGINT, ts_utc TIMESTAMP_NTZ, temp_c DOUBLE, humidity_pct INT, "
              "pressure_hpa INT, wind_speed_ms DOUBLE, clouds_pct INT")


def test_worked_cases_horizon_3(spark):
    # City 1 forecasts 03:00=10, 06:00=12, 09:00=NULL; city 3 has 03:00=7 only.
    fc = spark.createDataFrame([(1, at(3), 10.0), (1, at(6), 12.0), (1, at(9), None),
                                (3, at(3), 7.0)], FC_SCHEMA)
    obs = spark.createDataFrame([
        (1, at(0), 1.0, 50, 1000, 1.0, 10), (1, at(1.5), 1.0, 50, 1000, 1.0, 10),
        (1, at(1 + 40 / 60), 1.0, 50, 1000, 1.0, 10), (1, at(5), 1.0, 50, 1000, 1.0, 10),
        (2, at(0), 1.0, 50, 1000, 1.0, 10), (3, at(0, day=19), 1.0, 50, 1000, 1.0, 10),
    ], OBS_SCHEMA)
    rows = {(r["city_id"], r["ts_utc"]): r["target_temp_plus_h"]
            for r in labelled_rows(obs, fc, 3).collect()}
    assert rows == {(1, at(0)): 10.0, (1, at(1.5)): 10.0, (1, at(1 + 40 / 60)): 12.0,
                    (3, at(0, day=19)): 7.0}


def test_only_earlier_rows_count_with_prefer_before(spark):
    left = spark.createDataFrame([(1, at(5)), (1, at(1)), (1, at(0, day=9)), (2, at(5)), (1, at(6))],
                                 "k BIGINT, t TIMESTAMP_NTZ")
    right = spark.createDataFrame([(1, at(2)), (1, at(6))], "k BIGINT, rt TIMESTAMP_NTZ")
    got = {(r["k"], r["t"]): r["match"] and r["match"]["rt"]
           for r in nearest_in_time(left, right, ["k"], "t", "rt", [], prefer="before").collect()}
    assert got == {(1, at(5)): at(2), (1, at(1)): None, (1, at(0, day=9)): at(6), (2, at(5)): None, (1, at(6)): at(6)}


def brute_force(left, right, tolerance=None):
    out = []
    for key, t, lid in left:
        best = None
        for rkey, rt, val in right:
            if rkey != key:
                continue
            d = abs((rt - t).total_seconds())
            if tolerance is not None and d > tolerance:
                continue
            cand = (d, rt, val)
            if best is None or cand[:2] < best[:2]:
                best = cand
        out.append((lid, None if best is None else (best[1], best[2])))
    return sorted(out)


times = st.integers(min_value=0, max_value=20 * 24 * 60).map(lambda m: T0 + dt.timedelta(minutes=m))


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(left=st.lists(st.tuples(st.integers(1, 3), times), min_size=1, max_size=30),
       right=st.lists(st.tuples(st.integers(1, 3), times,
                                st.one_of(st.none(), st.floats(-20, 40))), max_size=30),
       tolerance=st.one_of(st.none(), st.integers(0, 6 * 3600)),
       bucket=st.sampled_from([3600, 86400]))
def test_matches_brute_force(spark, left, right, tolerance, bucket):
    seen, uniq = set(), []
    for k, t, v in right:
        if (k, t) not in seen:
            seen.add((k, t))
            uniq.append((k, t, v))
    lrows = [(k, t, i) for i, (k, t) in enumerate(left)]
    ldf = spark.createDataFrame(lrows, "k BIGINT, t TIMESTAMP_NTZ, lid INT")
    rdf = spark.createDataFrame(uniq, "k BIGINT, rt TIMESTAMP_NTZ, v DOUBLE")
    got = nearest_in_time(ldf, rdf, ["k"], "t", "rt", ["v"], tolerance_seconds=tolerance,
                          bucket_seconds=bucket).collect()
    got = sorted((r["lid"], None if r["match"] is None else (r["match"]["rt"], r["match"]["v"]))
                 for r in got)
    assert got == brute_force(lrows, uniq, tolerance)


def test_each_side_is_read_once_within_a_tolerance(spark, tmp_path):
    spark.range(3).selectExpr("id AS k", "TIMESTAMP_NTZ'2024-01-01' AS t").write.parquet(f"{tmp_path}/left")
    spark.range(3).selectExpr("id AS k", "TIMESTAMP_NTZ'2024-01-01' AS rt").write.parquet(f"{tmp_path}/right")
    left, right = spark.read.parquet(f"{tmp_path}/left"), spark.read.parquet(f"{tmp_path}/right")
    joined = nearest_in_time(left, right, ["k"], "t", "rt", [], tolerance_seconds=600.0)
    plan = joined._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("FileScan") == 2
    assert joined.where("match.rt = t").count() == 3

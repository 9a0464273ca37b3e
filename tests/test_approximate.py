"""Approximate reports stay within their stated error; reject slots keep their content."""

from __future__ import annotations

import json
import math

import pytest

from isotherm.plans.accuracy import abs_error_quantiles
from isotherm.plans.ingest import _FORECAST_PARSED_SQL, approx_distinct_keys, forecast_rejects
from isotherm.plans.ingest import NORMALIZE_CURRENT_SQL
from isotherm.plans.accuracy import PREDICTION_ERRORS_SQL
from isotherm.plans.observations import temp_quantiles
from tests.conftest import data_dir, duck


def _rank_ok(values: list[float], got: float, q: float) -> bool:
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    if not ranks:
        return False
    return min(ranks) <= target + 0.01 * n and max(ranks) >= target - 0.01 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_temperature_quantiles_within_one_percent_of_rank(spark, scale):
    root = data_dir(scale)
    temps: dict = {}
    for city, t in duck(root).execute(
            "SELECT city_id, temp_c FROM weather_current WHERE city_id IS NOT NULL AND temp_c IS NOT NULL").fetchall():
        temps.setdefault(city, []).append(t)
    rows = temp_quantiles(spark, root).collect()
    assert {r["city_id"] for r in rows} == set(temps)
    for r in rows:
        values = temps[r["city_id"]]
        assert r["n_obs"] == len(values)
        assert r["p10"] <= r["p50"] <= r["p90"]
        for q, col in [(0.1, "p10"), (0.5, "p50"), (0.9, "p90")]:
            assert _rank_ok(values, r[col], q), (r["city_id"], col)


def test_error_quantiles_within_one_percent_of_rank(spark):
    root = data_dir("sf0.01")
    errs: dict = {}
    for city, h, e in duck(root).execute(
            f"SELECT city_id, horizon_h, abs_err FROM ({PREDICTION_ERRORS_SQL}) WHERE abs_err IS NOT NULL").fetchall():
        errs.setdefault((city, h), []).append(e)
    rows = abs_error_quantiles(spark, root).collect()
    assert {(r["city_id"], r["horizon_h"]) for r in rows} == set(errs)
    for r in rows:
        values = errs[(r["city_id"], r["horizon_h"])]
        assert r["n_pairs"] == len(values)
        assert _rank_ok(values, r["p50_abs_err"], 0.5)
        assert _rank_ok(values, r["p90_abs_err"], 0.9)


def test_distinct_key_estimate_within_five_percent(spark):
    root = data_dir("sf0.01")
    exact = {d: (n, k) for d, n, k in duck(root).execute(
        f"SELECT CAST(fetched_at AS DATE), count(*), count(DISTINCT (city_id, ts_utc)) "
        f"FROM ({NORMALIZE_CURRENT_SQL}) GROUP BY 1").fetchall()}
    rows = approx_distinct_keys(spark, root).collect()
    assert {r["fetch_day"] for r in rows} == set(exact)
    for r in rows:
        n, k = exact[r["fetch_day"]]
        assert r["n_records"] == n
        assert r["approx_keys"] <= n
        assert abs(r["approx_keys"] - k) <= 0.05 * k


def test_forecast_reject_slots_keep_their_content(spark):
    root = data_dir("odd")
    expected = sorted(
        (c, str(f), i, r, None if s is None else json.loads(s))
        for c, f, i, r, s in duck(root).execute(
            f"SELECT city_id, fetched_at, slot_index, reason, CAST(s AS VARCHAR) FROM ("
            + _FORECAST_PARSED_SQL.replace("SELECT city_id, fetched_at, body, CAST(i AS INTEGER)",
                                           "SELECT city_id, fetched_at, body, s, CAST(i AS INTEGER)")
            + ") WHERE reason IS NOT NULL").fetchall())
    got = sorted((r["city_id"], str(r["fetched_at"]), r["slot_index"], r["reason"],
                  None if r["slot"] is None else json.loads(r["slot"]))
                 for r in forecast_rejects(spark, root).where("slot_index IS NOT NULL").collect())
    assert got == expected

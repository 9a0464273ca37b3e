"""Physical plans: no cartesian products, no Python evaluation, no unbounded
single-partition steps: a single-partition exchange may only gather the
partial results of a global aggregate, one row per task.
"""

from __future__ import annotations

import importlib

import pytest

from tests.conftest import data_dir

QUERIES = {
    "isotherm.plans.observations": [
        "hot_days", "cold_days", "heatwave_runs", "avg_temp_7d", "degree_days", "daily_conditions",
        "condition_counts", "hourly_observations", "diurnal_profile", "wind_direction_counts",
        "observation_gaps", "ingest_freshness", "current_with_city", "time_features",
        "latest_per_city", "temp_quantiles"],
    "isotherm.plans.accuracy": [
        "prediction_errors", "accuracy_by_model", "accuracy_daily_trend", "abs_error_quantiles",
        "prediction_alert_flags", "alert_verification", "model_drift_daily"],
    "isotherm.plans.forecasts": ["forecast_daily", "provider_forecast_accuracy",
                                 "forecast_bias_by_hour"],
    "isotherm.plans.ingest": [
        "normalize_current", "normalize_forecast", "current_rejects", "forecast_rejects",
        "active_cities", "dedupe_current_batch", "late_payloads", "duplicate_payload_keys",
        "approx_distinct_keys", "forecast_revisions", "forecast_lead_accuracy"],
    "isotherm.plans.training": ["nearest_forecast", "training_set_3h", "training_set_6h"],
    "isotherm.plans.catalog": ["integrity_violations", "table_row_counts"],
}
CASES = [(m, q) for m, qs in QUERIES.items() for q in qs]
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
def test_plan_shape(spark, module, name):
    df = getattr(importlib.import_module(module), name)(spark, data_dir("sf0.001"))
    plan = plan_text(df)
    for op in FORBIDDEN:
        assert op not in plan, op
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            # Only partial aggregates (one row per task) may meet in one partition.
            assert "partial_" in lines[i + 1], lines[i + 1]


def test_filters_and_columns_reach_the_scan(spark):
    from isotherm.plans.observations import avg_temp_7d
    plan = plan_text(avg_temp_7d(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(ts_utc), GreaterThanOrEqual(ts_utc,2024-03-18T00:00)]" in plan
    assert "ReadSchema: struct<city_id:bigint,ts_utc:timestamp_ntz,temp_c:double>" in plan


def test_nearest_join_windows_are_bucketed_by_day(spark):
    import re
    from isotherm.plans.training import nearest_forecast
    plan = plan_text(nearest_forecast(spark, data_dir("sf0.001")))
    windows = [line for line in plan.splitlines() if "Window [last(_r" in line]
    assert len(windows) == 2
    for line in windows:
        # The window over observations is partitioned by city and day bucket.
        assert re.search(r"windowspecdefinition\(city_id#\d+L?, _b#\d+L?, _t", line), line

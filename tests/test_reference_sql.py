"""Every report with reference SQL equals that SQL run by DuckDB.

Runs over the regular tables and over the small copy with nulls, repeated
rows and repeated keys.
"""

from __future__ import annotations

import importlib

import pytest

from tests.conftest import assert_same_rows, data_dir, duck

MODULES = ["observations", "accuracy", "forecasts", "ingest", "training", "catalog",
           "outlook", "correction", "repair", "restatement", "energy", "archive"]
STREAM_SQL = ["stream_heat_daily", "stream_latest_conditions", "stream_payload_rate",
              "stream_alerts_by_day"]


def _cases():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"isotherm.plans.{m}")
        for const in sorted(vars(mod)):
            if const.endswith("_SQL") and not const.startswith("_"):
                name = const[:-4].lower()
                if callable(getattr(mod, name, None)):
                    out.append((f"isotherm.plans.{m}", name))
    out += [("isotherm.streaming.summaries", n) for n in STREAM_SQL]
    out.append(("isotherm.streaming.changes", "stream_alert_changes"))
    return out


CASES = _cases()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
def test_query_matches_reference_sql(spark, module, name, scale):
    mod = importlib.import_module(module)
    root = data_dir(scale)
    result = getattr(mod, name)(spark, root)
    assert_same_rows(result, duck(root), getattr(mod, f"{name.upper()}_SQL"))


def test_every_report_module_has_cases():
    names = {c[1] for c in CASES}
    assert {"heat_daily", "accuracy_kpi", "nearest_forecast", "normalize_current",
            "integrity_violations", "quick_export", "business_case_export"} <= names

"""Empty inputs write nothing; results do not depend on input partitioning."""

from __future__ import annotations

import tempfile

from isotherm import schemas
from isotherm.plans.accuracy import business_report
from isotherm.plans.observations import daily_condition_summary, daily_heat, series_gaps
from isotherm.session import path_exists
from isotherm.sources.tables import WeatherTables
from tests.conftest import data_dir, spark_rows


def test_no_predictions_no_business_files(spark):
    t = WeatherTables(spark, data_dir("odd"))
    out = tempfile.mkdtemp(prefix="business-") + "/exports"
    empty = spark.createDataFrame([], schemas.WEATHER_PREDICTIONS)
    assert business_report(spark, empty, t.weather_current, out).count() == 0
    assert not path_exists(spark, out)


def test_results_do_not_depend_on_partitioning(spark):
    current = WeatherTables(spark, data_dir("odd")).weather_current
    for build in (daily_heat, daily_condition_summary, series_gaps):
        # Unrounded means may differ in the last bits with summation order.
        one = sorted(spark_rows(build(current.coalesce(1)))[1], key=repr)
        many = sorted(spark_rows(build(current.repartition(13, "ts_utc")))[1], key=repr)
        assert one == many, build.__name__

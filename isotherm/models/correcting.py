"""Models that correct the provider's forecast by what was later observed.

They learn from what was known at the time: the forecast issued last before an
observation, and the observation itself.  The label is the temperature observed at the
forecast's time, so unlike the temperature models these are judged on measurements.  The
split is by time over all cities: a model is tested on days that it has not seen.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.models.boosting import TreeParams, fit_trees
from isotherm.models.gbt import TIME_FEATURES, mean_abs_error, with_features
from isotherm.operators.positions import with_position
from isotherm.plans.correction import correction_training_set
from isotherm.plans.training import MIN_TRAINING_ROWS, SplitSizes
from isotherm.session import fresh_dir

FEATURES = ["forecast_temp_c", "temp_c", "humidity_pct", "pressure_hpa", "wind_speed_ms", "clouds_pct",
            *TIME_FEATURES]
LABEL = "actual_temp_c"
PARAMS = TreeParams(n_trees=100, learning_rate=0.1)
SCHEMA = "horizon_h INT, n_train BIGINT, n_test BIGINT, provider_mae DOUBLE, test_mae DOUBLE"


def correction_path(model_dir: str, horizon_h: int) -> str:
    return f"{model_dir.rstrip('/')}/gbt_correction_{horizon_h}h"


def train_corrections(rows: DataFrame, model_dir: str, params: TreeParams = PARAMS,
                      min_rows: int = MIN_TRAINING_ROWS) -> DataFrame:
    """Fits and saves one model per horizon of ``rows``; its test error beside the provider's.

    ``rows`` are those of ``correction_rows``.  The last fifth of a horizon in time is the test.
    Horizons with fewer than ``min_rows`` rows are skipped.
    """
    spark = rows.sparkSession
    # One order for all horizons, so the rows are computed and sorted once.
    placed = with_position(rows, ["horizon_h", "ts_utc", "city_id"])
    sizes = {h: (first, SplitSizes.of(n)) for h, first, n in placed.groupBy("horizon_h").agg(
        F.min("position"), F.count("*")).collect() if n >= min_rows}
    data = with_features(placed).persist(StorageLevel.MEMORY_AND_DISK)

    def fit(h: int) -> tuple:
        first, size = sizes[h]
        own = data.where(F.col("horizon_h") == h).withColumn("position", F.col("position") - first)
        [model] = fit_trees(own, FEATURES, LABEL, [(params, size.n_train)])
        model.write().overwrite().save(correction_path(model_dir, h))
        test = own.where(F.col("position") >= size.n_train)
        provider = test.withColumn("prediction", F.col("forecast_temp_c"))
        return h, size.n_train, size.n_test, mean_abs_error(provider, LABEL), mean_abs_error(model.transform(test), LABEL)

    try:
        with ThreadPoolExecutor(max_workers=max(1, len(sizes))) as pool:
            return spark.createDataFrame(list(pool.map(fit, sorted(sizes))), SCHEMA)
    finally:
        data.unpersist()


def train_forecast_correction(spark: SparkSession, tables_dir: str, model_dir: str | None = None,
                              params: TreeParams = PARAMS) -> DataFrame:
    """Errors of the provider's and the corrected forecast on the latest landed observations."""
    return train_corrections(correction_training_set(spark, tables_dir), model_dir or fresh_dir(spark, "models"), params)

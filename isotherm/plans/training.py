"""Training data for the temperature models.

The label of an observation at ``ts_utc`` for horizon ``h`` is the
temperature of the same city's stored forecast nearest in time to
``ts_utc + h`` hours, earlier or later, at any distance (the earlier forecast
wins a tie, and a nearest forecast with no temperature still wins).  Rows are
then split by position in (city_id, ts_utc) order: the last fifth is the
holdout, and five expanding folds over the rest validate the model.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isotherm.functions.timecols import add_hours, seconds_between
from isotherm.operators.asof import nearest_in_time
from isotherm.operators.positions import with_position
from isotherm.sources.tables import WeatherTables

HORIZONS = (3, 6)
MEASURES = ["temp_c", "humidity_pct", "pressure_hpa", "wind_speed_ms", "clouds_pct"]
TRAINING_COLUMNS = ["city_id", "ts_utc", *MEASURES, "target_temp_plus_h"]
MIN_TRAINING_ROWS = 100
TEST_FRACTION = 0.2
N_FOLDS = 5


def nearest_forecasts(current: DataFrame, forecast: DataFrame,
                      horizons: tuple[int, ...] = HORIZONS) -> DataFrame:
    """Every observation paired with its city's forecast nearest to ts + h.

    All horizons share one pass of the as-of join.  Keeps the observation's
    measures; cities without forecasts give no rows.
    """
    obs = (current.where(F.col("city_id").isNotNull())
           .select("city_id", "ts_utc", *MEASURES)
           .withColumn("horizon_h", F.explode(F.array(*[F.lit(h) for h in horizons])))
           .withColumn("_target", add_hours("ts_utc", F.col("horizon_h"))))
    fc = forecast.select("city_id", "ts_forecast_utc", "temp_c")
    matched = nearest_in_time(obs, fc, ["city_id"], "_target", "ts_forecast_utc", ["temp_c"],
                              match_col="fc")
    gap = F.abs(seconds_between("_target", "fc.ts_forecast_utc"))
    return (matched.where(F.col("fc").isNotNull())
            .select("city_id", "ts_utc", "horizon_h", *MEASURES,
                    F.col("fc.ts_forecast_utc").alias("ts_forecast_utc"),
                    F.col("fc.temp_c").alias("target_temp_plus_h"),
                    gap.cast("long").alias("gap_s")))


def nearest_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every observation, the nearest forecast to three and six hours later."""
    t = WeatherTables(spark, tables_dir)
    return nearest_forecasts(t.weather_current, t.weather_forecast).select(
        "city_id", "ts_utc", "horizon_h", "ts_forecast_utc", "target_temp_plus_h", "gap_s")


NEAREST_FORECAST_SQL = """
WITH o AS (SELECT city_id, ts_utc, h AS horizon_h, ts_utc + h * INTERVAL 1 HOUR AS target
           FROM weather_current, (VALUES (3), (6)) hz(h) WHERE city_id IS NOT NULL),
     c AS (SELECT o.city_id, o.ts_utc, CAST(o.horizon_h AS INTEGER) AS horizon_h, f.ts_forecast_utc,
                  f.temp_c AS target_temp_plus_h,
                  CAST(abs(epoch(f.ts_forecast_utc) - epoch(o.target)) AS BIGINT) AS gap_s,
                  row_number() OVER (PARTITION BY o.city_id, o.ts_utc, o.horizon_h
                                     ORDER BY abs(epoch_us(f.ts_forecast_utc - o.target)), f.ts_forecast_utc) AS r
           FROM o JOIN weather_forecast f ON f.city_id = o.city_id)
SELECT city_id, ts_utc, horizon_h, ts_forecast_utc, target_temp_plus_h, gap_s FROM c WHERE r = 1
"""


def labelled_rows(current: DataFrame, forecast: DataFrame, horizon_h: int) -> DataFrame:
    """Complete training rows for one horizon (no NULL in any column)."""
    rows = nearest_forecasts(current, forecast, (horizon_h,)).select(*TRAINING_COLUMNS)
    return rows.na.drop("any")


def training_set(spark: SparkSession, tables_dir: str, horizon_h: int) -> DataFrame:
    t = WeatherTables(spark, tables_dir)
    return labelled_rows(t.weather_current, t.weather_forecast, horizon_h)


def training_set_3h(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled rows for the three-hour model, in (city_id, ts_utc) order."""
    return training_set(spark, tables_dir, 3).orderBy("city_id", "ts_utc")


def training_set_6h(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled rows for the six-hour model, in (city_id, ts_utc) order."""
    return training_set(spark, tables_dir, 6).orderBy("city_id", "ts_utc")


def _training_sql(h: int) -> str:
    return """
WITH o AS (SELECT city_id, ts_utc, temp_c, humidity_pct, pressure_hpa, wind_speed_ms, clouds_pct,
                  ts_utc + INTERVAL {h} HOUR AS target FROM weather_current WHERE city_id IS NOT NULL),
     c AS (SELECT o.*, f.temp_c AS target_temp_plus_h,
                  row_number() OVER (PARTITION BY o.city_id, o.ts_utc
                                     ORDER BY abs(epoch_us(f.ts_forecast_utc - o.target)), f.ts_forecast_utc) AS r
           FROM o JOIN weather_forecast f ON f.city_id = o.city_id)
SELECT city_id, ts_utc, temp_c, humidity_pct, pressure_hpa, wind_speed_ms, clouds_pct, target_temp_plus_h
FROM c WHERE r = 1 AND temp_c IS NOT NULL AND humidity_pct IS NOT NULL AND pressure_hpa IS NOT NULL
  AND wind_speed_ms IS NOT NULL AND clouds_pct IS NOT NULL AND target_temp_plus_h IS NOT NULL
""".format(h=h)


TRAINING_SET_3H_SQL = _training_sql(3)
TRAINING_SET_6H_SQL = _training_sql(6)


@dataclass
class SplitSizes:
    """Row counts of the holdout split and the expanding folds."""

    n: int
    n_test: int

    @property
    def n_train(self) -> int:
        return self.n - self.n_test

    @property
    def fold_size(self) -> int:
        return self.n_train // (N_FOLDS + 1)

    def fold_start(self, fold: int) -> int:
        """First validation position of ``fold`` (1-based) = its fit row count."""
        return self.n_train - (N_FOLDS + 1 - fold) * self.fold_size

    @classmethod
    def of(cls, n: int, test_fraction: float = TEST_FRACTION) -> "SplitSizes":
        return cls(n=n, n_test=max(1, int(n * test_fraction)))


def positioned(rows: DataFrame) -> tuple[DataFrame, SplitSizes]:
    """Rows with their position in (city_id, ts_utc) order, plus split sizes."""
    with_pos = with_position(rows, ["city_id", "ts_utc"])
    n = with_pos.count()
    return with_pos, SplitSizes.of(n)


def split_rows(with_pos: DataFrame, sizes: SplitSizes) -> DataFrame:
    """Adds ``split``: 'train' for the first n - n_test positions, else 'test'."""
    return with_pos.withColumn(
        "split", F.when(F.col("position") < sizes.n_train, F.lit("train")).otherwise(F.lit("test")))


def holdout(rows: DataFrame, min_rows: int = MIN_TRAINING_ROWS) -> tuple[DataFrame | None, SplitSizes]:
    """Positions and split of a training set; None when it is too small."""
    with_pos, sizes = positioned(rows)
    if sizes.n < min_rows:
        return None, sizes
    return split_rows(with_pos, sizes), sizes


def holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train/test split of the three-hour training set by position."""
    split, _ = holdout(training_set(spark, tables_dir, 3))
    if split is None:
        return spark.createDataFrame([], "city_id BIGINT, ts_utc TIMESTAMP_NTZ, position BIGINT, split STRING")
    return split.select("city_id", "ts_utc", "position", "split")


HOLDOUT_SPLIT_SQL = """
WITH t AS (""" + TRAINING_SET_3H_SQL + """),
     p AS (SELECT city_id, ts_utc, row_number() OVER (ORDER BY city_id, ts_utc) - 1 AS position,
                  count(*) OVER () AS n FROM t)
SELECT city_id, ts_utc, CAST(position AS BIGINT) AS position,
       CASE WHEN position < n - greatest(1, CAST(floor(n * 0.2) AS BIGINT)) THEN 'train' ELSE 'test' END AS split
FROM p WHERE n >= 100
"""


def fold_rows(split: DataFrame, sizes: SplitSizes) -> DataFrame:
    """Rows of the five expanding folds over the train rows, with their role."""
    v = sizes.fold_size
    train = split.where(F.col("split") == "train")
    fold = F.explode(F.sequence(F.lit(1), F.lit(N_FOLDS))).alias("fold")
    start = F.lit(sizes.n_train) - (F.lit(N_FOLDS + 1) - F.col("fold")) * F.lit(v)
    role = (F.when(F.col("position") < start, F.lit("fit"))
            .when(F.col("position") < start + F.lit(v), F.lit("validate")))
    return (train.select("*", fold).withColumn("role", role)
            .where(F.col("role").isNotNull()))


def expanding_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five expanding-window folds over the three-hour training rows."""
    split, sizes = holdout(training_set(spark, tables_dir, 3))
    if split is None:
        return spark.createDataFrame(
            [], "fold INT, city_id BIGINT, ts_utc TIMESTAMP_NTZ, position BIGINT, role STRING")
    return fold_rows(split, sizes).select("fold", "city_id", "ts_utc", "position", "role")


EXPANDING_FOLDS_SQL = """
WITH s AS (""" + HOLDOUT_SPLIT_SQL + """),
     tr AS (SELECT *, count(*) OVER () AS m FROM s WHERE split = 'train'),
     f AS (SELECT tr.*, CAST(i AS INTEGER) AS fold, m - (6 - i) * (m // 6) AS st, m // 6 AS v
           FROM tr, range(1, 6) r(i))
SELECT fold, city_id, ts_utc, position,
       CASE WHEN position < st THEN 'fit' ELSE 'validate' END AS role
FROM f WHERE position < st + v
"""


def persistence_errors(split: DataFrame, sizes: SplitSizes) -> DataFrame:
    """Errors of predicting the label by the current temperature.

    Validation ranges of the folds are disjoint and contiguous, so each train
    row belongs to at most one of them: one aggregation, no fold explosion.
    """
    spark = split.sparkSession
    v = sizes.fold_size
    s1 = sizes.fold_start(1)
    err = F.abs(F.col("target_temp_plus_h") - F.col("temp_c"))
    fold_of = (F.when(F.col("split") == "test", F.lit(N_FOLDS + 1))
               .when((F.col("position") >= s1) & (F.col("position") < s1 + N_FOLDS * v) & F.lit(v > 0),
                     F.floor((F.col("position") - F.lit(s1)) / F.lit(max(v, 1))).cast("int") + 1))
    maes = (split.withColumn("fold", fold_of).where(F.col("fold").isNotNull())
            .groupBy("fold").agg(F.avg(err).alias("mae")))
    counts = [(i, sizes.fold_start(i), v) for i in range(1, N_FOLDS + 1)]
    counts.append((N_FOLDS + 1, sizes.n_train, sizes.n_test))
    folds = spark.createDataFrame(counts, "fold INT, n_fit BIGINT, n_eval BIGINT")
    # Six rows: the cross-validation summary is a window over all of them.
    every = Window.partitionBy(F.lit(0))
    fold_mae = F.when(F.col("fold") <= N_FOLDS, F.col("mae"))
    return (folds.join(maes, "fold", "left")
            .withColumn("cv_mae_mean", F.avg(fold_mae).over(every))
            .withColumn("cv_mae_std", F.stddev_pop(fold_mae).over(every))
            .select("fold", "n_fit", "n_eval", "mae", "cv_mae_mean", "cv_mae_std"))


def persistence_fold_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persistence baseline errors on each fold and the holdout."""
    split, sizes = holdout(training_set(spark, tables_dir, 3))
    if split is None:
        return spark.createDataFrame(
            [], "fold INT, n_fit BIGINT, n_eval BIGINT, mae DOUBLE, cv_mae_mean DOUBLE, cv_mae_std DOUBLE")
    return persistence_errors(split, sizes)


PERSISTENCE_FOLD_ERRORS_SQL = """
WITH s AS (""" + HOLDOUT_SPLIT_SQL + """),
     t AS (""" + TRAINING_SET_3H_SQL + """),
     st AS (SELECT s.position, s.split, abs(t.target_temp_plus_h - t.temp_c) AS e,
                   count(*) FILTER (WHERE s.split = 'train') OVER () AS m,
                   count(*) FILTER (WHERE s.split = 'test') OVER () AS nt
            FROM s JOIN t USING (city_id, ts_utc)),
     f AS (SELECT CAST(i AS INTEGER) AS fold, st.* , m - (6 - i) * (m // 6) AS fs, m // 6 AS v
           FROM st, range(1, 6) r(i) WHERE st.split = 'train'),
     folds AS (SELECT fold, CAST(any_value(fs) AS BIGINT) AS n_fit, CAST(any_value(v) AS BIGINT) AS n_eval,
                      avg(e) FILTER (WHERE position >= fs AND position < fs + v) AS mae
               FROM f GROUP BY fold),
     hold AS (SELECT 6 AS fold, CAST(any_value(m) AS BIGINT) AS n_fit, CAST(any_value(nt) AS BIGINT) AS n_eval,
                     avg(e) FILTER (WHERE split = 'test') AS mae FROM st),
     allf AS (SELECT * FROM folds UNION ALL SELECT * FROM hold)
SELECT fold, n_fit, n_eval, mae,
       (SELECT avg(mae) FROM folds) AS cv_mae_mean, (SELECT stddev_pop(mae) FROM folds) AS cv_mae_std
FROM allf
"""

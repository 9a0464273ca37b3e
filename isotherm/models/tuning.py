"""Choosing how strongly to regularise the temperature models.

The rows that a leaf must hold at least decide how closely trees follow the training
rows.  Every candidate is fitted on the five expanding folds, the one with the lowest
validation error is fitted on all training rows, and only then do the test rows come in.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from isotherm.models.boosting import TreeParams, fit_trees
from isotherm.models.gbt import FEATURES, LABEL, fold_errors, fold_fits, mean_abs_error, spread, training_rows
from isotherm.plans.training import HORIZONS, MIN_TRAINING_ROWS, N_FOLDS, holdout, training_set
from isotherm.session import fresh_dir

LEAF_ROWS = (1, 10, 100)
TUNING_PARAMS = TreeParams(n_trees=40, learning_rate=0.15)
TUNING_SCHEMA = ("horizon_h INT, min_leaf_rows INT, n_eval BIGINT, cv_mae_mean DOUBLE, cv_mae_std DOUBLE, "
                 "chosen BOOLEAN, test_mae DOUBLE")


def tuned_path(model_dir: str, horizon_h: int) -> str:
    return f"{model_dir.rstrip('/')}/gbt_temp_{horizon_h}h_tuned"


def load_tuned(model_dir: str, horizon_h: int) -> PipelineModel:
    return PipelineModel.load(tuned_path(model_dir, horizon_h))


def tune_horizon(rows: DataFrame, horizon_h: int, model_dir: str, leaf_rows: tuple[int, ...] = LEAF_ROWS,
                 params: TreeParams = TUNING_PARAMS, min_rows: int = MIN_TRAINING_ROWS) -> list[tuple]:
    """Compares the candidates on labelled ``rows`` and saves the chosen model.

    One tuple of ``TUNING_SCHEMA`` per candidate; nothing for fewer than ``min_rows`` rows.
    """
    split, sizes = holdout(rows, min_rows)
    if split is None:
        return []
    data = training_rows(split, sizes)
    try:
        settings = {leaf: replace(params, min_rows_per_leaf=leaf) for leaf in sorted(set(leaf_rows))}
        models = fit_trees(data, FEATURES, LABEL, [fit for s in settings.values() for fit in fold_fits(s, sizes)])
        folds = {leaf: fold_errors(data, sizes, models[k * N_FOLDS:(k + 1) * N_FOLDS])
                 for k, leaf in enumerate(settings)}
        errors = {leaf: spread([mae for *_, mae in found]) for leaf, found in folds.items()}
        chosen = min(errors, key=lambda leaf: (errors[leaf][0], -leaf))
        [model] = fit_trees(data, FEATURES, LABEL, [(settings[chosen], sizes.n_train)])
        model.write().overwrite().save(tuned_path(model_dir, horizon_h))
        test_mae = mean_abs_error(model.transform(data.where("split = 'test'")))
    finally:
        data.unpersist()
    return [(horizon_h, leaf, sum(n for _, _, n, _ in folds[leaf]), *errors[leaf], leaf == chosen,
             test_mae if leaf == chosen else None) for leaf in settings]


def tune_regularisation(spark: SparkSession, tables_dir: str, model_dir: str | None = None,
                        leaf_rows: tuple[int, ...] = LEAF_ROWS, params: TreeParams = TUNING_PARAMS) -> DataFrame:
    """Validation error of every candidate and horizon, with the one chosen and its test error."""
    folder = model_dir or fresh_dir(spark, "models")
    with ThreadPoolExecutor(max_workers=len(HORIZONS)) as pool:
        found = pool.map(lambda h: tune_horizon(training_set(spark, tables_dir, h), h, folder, leaf_rows, params),
                         HORIZONS)
        return spark.createDataFrame([row for rows in found for row in rows], TUNING_SCHEMA)

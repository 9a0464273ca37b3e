"""Global positions, holdout sizes and expanding folds."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from isotherm.operators.positions import with_position
from isotherm.plans.training import SplitSizes, fold_rows, split_rows


def test_positions_equal_row_number(spark):
    df = spark.range(5000).select((F.col("id") % 7).alias("k"), (F.col("id") * 13 % 5000).alias("t"))
    got = with_position(df, ["k", "t"], num_partitions=5)
    expected = df.withColumn("p", F.row_number().over(Window.orderBy("k", "t")) - 1)
    joined = got.join(expected, ["k", "t"])
    assert joined.where(F.col("position") != F.col("p")).count() == 0
    assert got.count() == 5000


@pytest.mark.parametrize("n,train,test,fits,v", [
    (509, 408, 101, [68, 136, 204, 272, 340], 68),
    (100, 80, 20, [15, 28, 41, 54, 67], 13),
])
def test_split_sizes(n, train, test, fits, v):
    s = SplitSizes.of(n)
    assert (s.n_train, s.n_test, s.fold_size) == (train, test, v)
    assert [s.fold_start(i) for i in range(1, 6)] == fits


def test_fold_rows_roles(spark):
    sizes = SplitSizes.of(509)
    rows = spark.range(509).select(F.col("id").alias("position"), F.lit(1).alias("city_id"),
                                   F.col("id").alias("ts_utc"))
    folds = fold_rows(split_rows(rows, sizes), sizes)
    counts = {(r["fold"], r["role"]): r["count"] for r in folds.groupBy("fold", "role").count().collect()}
    for i, fit in enumerate([68, 136, 204, 272, 340], start=1):
        assert counts[(i, "fit")] == fit
        assert counts[(i, "validate")] == 68
    assert folds.where((F.col("role") == "validate") & (F.col("position") < 68)).count() == 0

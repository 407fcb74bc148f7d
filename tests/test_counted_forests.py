"""Forests grown from counts: equal rows count once, and errors are those of every single row."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stationcast.operators.counted_forests import CountedForests, bin_cuts

FEATURES = ("rain", "hour")


@pytest.fixture(scope="module")
def readings(spark):
    """Made-up readings: 20,000 rows, but only 4 * 24 different ones, and three parts."""
    rain, hour = F.col("id") % 7 % 4, F.floor(F.col("id") / 7) % 24
    noise = F.col("id") % 11 / 10
    return spark.range(20_000).select(
        "id", rain.cast("double").alias("rain"), hour.cast("int").alias("hour"),
        (F.abs(hour - 12) + rain * 2 + noise).alias("temperature"), (F.floor(F.col("id") / 168) % 3).cast("int").alias("part"),
    )


def test_trees_read_counts_and_not_rows(readings):
    forests = CountedForests(readings, ["id"], FEATURES, "temperature", part="part")
    assert forests.sizes == {0: 6720, 1: 6720, 2: 6560}
    assert forests.cells.count() == 3 * 4 * 24
    sample, parts = forests._sample(0)
    assert sample.count() <= 3 * 4 * 24 and parts == {0, 1, 2}
    assert sample.agg(F.sum("weight")).first()[0] == pytest.approx(20_000, rel=0.03)


def test_errors_are_those_of_every_row_and_models_can_be_saved(spark, readings, tmp_path):
    forests = CountedForests(readings, ["id"], FEATURES, "temperature", part="part")
    model = forests.fit(3, 6, left_out=1)
    model.write().save(f"{tmp_path}/model")
    loaded = type(model).load(f"{tmp_path}/model")
    scored = loaded.transform(readings.filter("part = 1"))
    assert scored.columns == [*readings.columns, "prediction"]
    n, error = scored.agg(F.count("*"), F.sum(F.expr("pow(temperature - prediction, 2)"))).first()
    assert n == 6720 and forests.squared_error(model, 1) == pytest.approx(error)
    assert error / n < scored.agg(F.var_pop("temperature")).first()[0] / 2
    # A smaller forest is the start of a larger one.
    assert [t.toDebugString for t in forests.fit(2, 6, left_out=1).stages[2:4]] == [t.toDebugString for t in model.stages[2:4]]


def test_a_common_value_leaves_cuts_for_the_others(spark):
    rows = spark.range(10_000).select(F.when(F.col("id") % 10 == 0, F.col("id") % 200 / 10).otherwise(0.0).alias("rain"))
    assert bin_cuts(rows, ["rain"]) == [[float(i) for i in range(1, 20)]]


def test_very_few_rows_still_give_a_forest(readings):
    few = readings.limit(1)
    model = CountedForests(few, ["id"], FEATURES, "temperature").fit(4, 2)
    assert model.transform(few).first().prediction == pytest.approx(few.first().temperature)
    with pytest.raises(ValueError, match="no training rows"):
        CountedForests(readings.limit(0), ["id"], FEATURES, "temperature").fit()

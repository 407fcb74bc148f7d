"""Aggregate diagnostics: counts, ranges, error metrics, histograms, quantiles.

All of them are single aggregations with partial (map-side) aggregation, so
a hot group such as one dominant station is combined inside each task before
anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Relative rank error of percentile_approx is 1 / accuracy.
QUANTILE_ACCURACY = 1_000


def row_count(df: DataFrame) -> DataFrame:
    """One row ``n``: the number of rows (0 for an empty table)."""
    return df.agg(F.count(F.lit(1)).alias("n"))


def value_range(df: DataFrame, column: str, prefix: str = "") -> DataFrame:
    """One row with the minimum and maximum of ``column`` (nulls when empty)."""
    return df.agg(
        F.min(column).alias(f"min_{prefix or column}"), F.max(column).alias(f"max_{prefix or column}")
    )


def residual(actual: Column, predicted: Column) -> Column:
    """Signed error, actual minus predicted."""
    return actual - predicted


def _error_aggregates(label: str, residual_col: str) -> list[Column]:
    r = F.col(residual_col)
    return [
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(r)).alias("mae"),
        F.sqrt(F.avg(r * r)).alias("rmse"),
        F.avg(r).alias("bias"),
        F.sum(r * r).alias("_sse"),
        # var_pop merges partial states stably; times n it is the total sum of squares.
        (F.var_pop(label) * F.count(F.lit(1))).alias("_sst"),
    ]


def error_metrics(
    df: DataFrame, label: str, residual_col: str, by: Sequence[str] = (), with_r2: bool = True
) -> DataFrame:
    """``n, mae, rmse, bias`` and optionally ``r2`` of residuals, overall or per group.

    ``r2 = 1 - SSE / SST`` and is null when the label has no spread.
    """
    grouped = df.groupBy(*by) if by else df
    out = grouped.agg(*_error_aggregates(label, residual_col))
    cols = [*by, "n", "mae", "rmse", "bias"]
    if with_r2:
        r2 = F.when(F.col("_sst") != 0, F.lit(1.0) - F.col("_sse") / F.col("_sst"))
        out = out.withColumn("r2", r2)
        cols.append("r2")
    return out.select(*cols)


def equal_width_histogram(spark: SparkSession, df: DataFrame, column: str, bins: int = 30) -> DataFrame:
    """Counts of ``column`` in ``bins`` equal-width bins from its minimum to maximum.

    Nulls and NaN are ignored.  The maximum falls in the last bin; empty
    bins are kept with ``n = 0``.  Equal minimum and maximum widen to
    ``[lo - 0.5, hi + 0.5]``; no values at all give ``[0, 1]``.

    The column is read twice, for its bounds and for the counts, and nothing is
    kept between.  Only the two bounds and the ``bins`` counts reach the
    driver; binning and counting run on the executors.
    """
    values = df.select(F.col(column).cast("double").alias("v")).filter(F.col("v").isNotNull() & ~F.isnan("v"))
    lo, hi = values.agg(F.min("v"), F.max("v")).first()
    if lo is None:
        lo, hi = 0.0, 1.0
    elif lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = hi - lo
    bin_of = F.least(F.floor((F.col("v") - F.lit(lo)) / F.lit(width) * F.lit(bins)), F.lit(bins - 1))
    counts = dict(values.groupBy(bin_of.cast("int").alias("bin")).count().collect())
    rows = [(b, lo + b * width / bins, lo + (b + 1) * width / bins, int(counts.get(b, 0))) for b in range(bins)]
    return spark.createDataFrame(rows, "bin int, lower double, upper double, n bigint")


def approx_quantiles(
    df: DataFrame, column: str, probabilities: Sequence[float], by: Sequence[str] = (), names: Sequence[str] = ()
) -> DataFrame:
    """Approximate quantiles of ``column`` (values taken from the data), overall or per group.

    With ``names`` the quantiles are columns; without, one row per
    probability with columns ``q`` and the value.
    """
    probs = [float(p) for p in probabilities]
    est = F.percentile_approx(F.col(column), probs, QUANTILE_ACCURACY)
    grouped = df.groupBy(*by) if by else df
    if names:
        out = grouped.agg(est.alias("_qs"))
        return out.select(*by, *[F.col("_qs")[i].alias(n) for i, n in enumerate(names)])
    out = grouped.agg(est.alias("_qs"))
    qs = F.array(*[F.lit(p) for p in probs])
    return out.select(*by, F.inline(F.arrays_zip(qs.alias("q"), F.col("_qs").alias(column))))

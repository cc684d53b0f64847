"""Log-linear trend fits over trailing calendar windows.

For each key and month, the least-squares line ln(value) = a + b*t over the key's
positive values in a trailing window of calendar months comes from windowed sums
(count, sum x, sum y, sum x^2, sum xy, sum y^2) on a range frame of ``t``.  Every fit
is therefore a few running sums over one partition per key, not a per-window job.
``t`` is shifted by each key's first month so the sums stay small and exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adoptlens.functions import month_index, month_of_index

#: Residual spread, in natural-log units, that may be rounding noise: the fits come from running
#: sums, so a series that follows its trend exactly shows a spread of about 1e-7.
NOISE = 1e-6


def trailing_fit(series: DataFrame, lo: int, hi: int) -> DataFrame:
    """Add a trailing fit to each row of ``series`` (key, month, value).

    The window holds the key's rows with value > 0 and t in [t + lo, t + hi].  Adds
    ``t``, ``x0`` (the key's shift), ``n_fit``, ``fit_a``, ``fit_b`` (ln value = a + b*(t - x0))
    and ``fit_sse`` (sum of squared residuals).
    """
    s = series.withColumn("t", month_index("month"))
    s = s.withColumn("x0", F.min("t").over(Window.partitionBy("key")))
    pos = F.col("value") > 0
    x = F.when(pos, (F.col("t") - F.col("x0")).cast("double"))
    y = F.when(pos, F.log(F.col("value").cast("double")))
    w = Window.partitionBy("key").orderBy("t").rangeBetween(lo, hi)
    s = (s.withColumn("n_fit", F.count(y).over(w))
          .withColumn("sx", F.sum(x).over(w)).withColumn("sy", F.sum(y).over(w))
          .withColumn("sxx", F.sum(x * x).over(w)).withColumn("sxy", F.sum(x * y).over(w))
          .withColumn("syy", F.sum(y * y).over(w)))
    n = F.col("n_fit").cast("double")
    cxx = F.col("sxx") - F.col("sx") * F.col("sx") / n
    cxy = F.col("sxy") - F.col("sx") * F.col("sy") / n
    cyy = F.col("syy") - F.col("sy") * F.col("sy") / n
    b = cxy / cxx
    a = F.col("sy") / n - b * F.col("sx") / n
    sse = F.greatest(cyy - cxy * cxy / cxx, F.lit(0.0))
    return (s.withColumn("fit_b", F.when(n >= 2, b)).withColumn("fit_a", F.when(n >= 2, a))
             .withColumn("fit_sse", F.when(n >= 2, sse))
             .drop("sx", "sy", "sxx", "sxy", "syy"))


def _predict(t_col, x0_col="x0"):
    return F.col("fit_a") + F.col("fit_b") * (t_col - F.col(x0_col))


def trend_forecast(series: DataFrame, horizons: int = 3, window: int = 12,
                   min_points: int = 6) -> DataFrame:
    """Fit each key's trend over the ``window`` months ending at the series' end and
    forecast the next ``horizons`` months."""
    end = series.select(F.max("month")).scalar()
    # Keys without a row at the end still get a fit from their earlier rows: anchor
    # them with a NULL-valued row at the end month (NULLs do not enter the sums).
    anchors = (series.select("key").distinct()
                     .join(series.where(F.col("month") == end).select("key"), "key", "left_anti")
                     .select("key", end.alias("month"),
                             F.lit(None).cast(series.schema["value"].dataType).alias("value")))
    fits = (trailing_fit(series.unionByName(anchors), -(window - 1), 0)
            .where(F.col("month") == end).where(F.col("n_fit") >= min_points))
    h = F.explode(F.sequence(F.lit(1), F.lit(horizons))).alias("h")
    out = fits.select("key", "t", "x0", "fit_a", "fit_b", h)
    target = F.col("t") + F.col("h")
    return out.select(F.col("key").alias("package"), month_of_index(target).alias("month"),
                      F.exp(_predict(target)).alias("forecast"),
                      (F.exp("fit_b") - 1).alias("monthly_growth"))


def forecast_backtest(series: DataFrame, horizons: int = 3, window: int = 12,
                      min_points: int = 6) -> DataFrame:
    """For each key and origin month, forecast 1..``horizons`` months ahead from the trend
    of the ``window`` months ending at the origin, against the actual values."""
    fits = trailing_fit(series, -(window - 1), 0).where(F.col("n_fit") >= min_points)
    h = F.explode(F.sequence(F.lit(1), F.lit(horizons))).alias("horizon")
    origins = fits.select("key", F.col("month").alias("origin"), "t", "x0", "fit_a", "fit_b", h)
    origins = origins.withColumn("target_t", F.col("t") + F.col("horizon"))
    actual = series.select("key", month_index("month").alias("target_t"),
                           F.col("value").alias("actual"))
    joined = origins.join(actual, ["key", "target_t"])
    forecast = F.exp(_predict(F.col("target_t")))
    return joined.select(F.col("key").alias("package"), "origin",
                         F.col("horizon").cast("int").alias("horizon"),
                         forecast.alias("forecast"), "actual",
                         (F.abs(forecast - F.col("actual")) / F.col("actual")).alias("ape"))


def anomaly_months(series: DataFrame, window: int = 12, min_points: int = 6,
                   threshold: float = 3.0) -> DataFrame:
    """Months whose value breaks from the key's trend over the preceding ``window``
    months by more than ``threshold`` residual standard deviations."""
    fits = trailing_fit(series, -window, -1).where(F.col("n_fit") >= min_points)
    s = F.sqrt(F.col("fit_sse") / (F.col("n_fit") - 2))
    expected = _predict(F.col("t"))
    r = F.log(F.col("value").cast("double")) - expected
    scored = fits.where(F.col("value") > 0).select(
        "key", "month", "value", s.alias("s"), expected.alias("ln_expected"), r.alias("r"))
    flagged = scored.where((F.col("s") > NOISE) & (F.abs("r") > threshold * F.col("s")))
    return flagged.select(F.col("key").alias("package"), "month",
                          F.exp("ln_expected").alias("expected"),
                          F.col("value").alias("actual"), (F.col("r") / F.col("s")).alias("z"),
                          F.when(F.col("r") > 0, F.lit("spike")).otherwise(F.lit("drop"))
                           .alias("direction"))

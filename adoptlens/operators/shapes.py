"""Adoption-curve shapes: group packages by how their downloads grew.

Each package's monthly series is summarised by a few scale-free features, computed
with grouped aggregates over its own rows:

* ``early_growth`` / ``late_growth``: compound monthly growth (log-linear slope) over
  the first and the last third of its observed months;
* ``recent_growth``: compound monthly growth over the last twelve months of the table;
* ``peak_position``: where in its span the peak month falls (0 = first month, 1 = end);
* ``end_to_peak``: latest value over peak value.

The features are clustered with k-means (Spark ML) and every cluster is named after
its centre: ``late surge`` (late growth well above early growth), ``early take-off``
(early growth above late growth, still growing), ``plateau`` (little recent growth, end
near the peak) or ``decline`` (end well below the peak).
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adoptlens.functions import month_index

FEATURES = ["early_growth", "late_growth", "recent_growth", "peak_position", "end_to_peak"]


def curve_features(series: DataFrame, min_months: int = 6) -> DataFrame:
    """Shape features of each key with at least ``min_months`` positive months."""
    s = series.where(F.col("value") > 0).withColumn("t", month_index("month"))
    end_t = s.select(F.max("t")).scalar()
    by_key = Window.partitionBy("key")
    s = (s.withColumn("i", F.row_number().over(by_key.orderBy("t")))
          .withColumn("n", F.count(F.lit(1)).over(by_key))
          .withColumn("y", F.log(F.col("value").cast("double")))
          .withColumn("x", F.col("t").cast("double")))
    third = F.ceil(F.col("n") / 3)
    early = F.col("i") <= third
    late = F.col("i") > F.col("n") - third
    recent = F.col("t") > end_t - 12

    def growth(cond):
        return F.exp(F.regr_slope(F.when(cond, F.col("y")), F.when(cond, F.col("x")))) - 1

    peak = F.max_by("t", F.struct("value", (-F.col("t")).alias("neg")))
    agg = s.groupBy("key").agg(
        F.max("n").alias("n"), growth(early).alias("early_growth"),
        growth(late).alias("late_growth"), growth(recent).alias("recent_growth"),
        F.min("t").alias("first_t"), F.max("t").alias("last_t"), peak.alias("peak_t"),
        F.max("value").alias("peak_value"),
        F.max(F.when(F.col("t") == end_t, F.col("value"))).alias("end_value"))
    span = F.greatest(F.col("last_t") - F.col("first_t"), F.lit(1))
    return (agg.where(F.col("n") >= min_months)
               .select("key", F.coalesce("early_growth", F.lit(0.0)).alias("early_growth"),
                       F.coalesce("late_growth", F.lit(0.0)).alias("late_growth"),
                       F.coalesce("recent_growth", F.lit(0.0)).alias("recent_growth"),
                       ((F.col("peak_t") - F.col("first_t")) / span).alias("peak_position"),
                       F.coalesce(F.col("end_value") / F.col("peak_value"), F.lit(0.0))
                        .alias("end_to_peak")))


def _shape_name():
    c = F.col
    return (F.when(c("c_end_to_peak") < 0.5, F.lit("decline"))
             .when(c("c_late_growth") > c("c_early_growth") + 0.02, F.lit("late surge"))
             .when(c("c_recent_growth") < 0.01, F.lit("plateau"))
             .otherwise(F.lit("early take-off")))


def trajectory_clusters(series: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """``package, cluster, shape`` plus the features: k-means over standardised shape
    features, each cluster named after its (unscaled) mean features."""
    feats = curve_features(series).cache()
    n = feats.count()
    if n == 0:
        feats.unpersist()
        return feats.select(F.col("key").alias("package"), F.lit(0).alias("cluster"),
                            F.lit("").alias("shape"), *FEATURES)
    vec = VectorAssembler(inputCols=FEATURES, outputCol="raw").transform(feats)
    scaled = StandardScaler(inputCol="raw", outputCol="features").fit(vec).transform(vec)
    model = KMeans(k=min(k, n), seed=seed, featuresCol="features",
                   predictionCol="cluster").fit(scaled)
    assigned = model.transform(scaled).select("key", "cluster", *FEATURES)
    centres = assigned.groupBy("cluster").agg(*[F.avg(f).alias("c_" + f) for f in FEATURES])
    # One row per cluster: at most k rows, whatever the number of packages.
    named = assigned.join(F.broadcast(centres.withColumn("shape", _shape_name())
                                              .select("cluster", "shape")), "cluster")
    feats.unpersist()
    return named.select(F.col("key").alias("package"), F.col("cluster").cast("int"), "shape",
                        *FEATURES)

"""Forecast of each pair's volatility for the coming hour, from its own past."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Earlier rows whose mean volatility the model sees: the last hours, the last day and the last week.
FRAMES = (6, 24, 168)
FEATURES = [*[f"mean_{rows}" for rows in FRAMES], "is_new"]
# The last fifth of each pair's rows is held out.
TRAINING_SHARE = (4, 5)


def volatility_features(signals: DataFrame) -> DataFrame:
    """Rows with a known volatility, and one per pair for the hour after them, with what was known before each.

    ``actual`` is the hour's volatility, NULL for the coming hour, and
    ``part`` is 'training', 'held out' or 'coming'. Means are differences of
    running totals, so a row costs the same whatever the frame. Volatilities that are not
    finite tell nothing and count as missing among the earlier rows.
    """
    known = signals.where(F.col("hourly_volatility_pct").isNotNull()).select(
        "symbol", "price_timestamp", F.col("hourly_volatility_pct").alias("actual"))
    coming = known.groupBy("symbol").agg((F.max("price_timestamp") + F.expr("INTERVAL 1 HOUR")).alias("price_timestamp"))
    by_time = Window.partitionBy("symbol").orderBy("price_timestamp")
    before = by_time.rowsBetween(Window.unboundedPreceding, -1)
    finite = F.when(F.abs("actual") < float("inf"), F.col("actual"))
    rows = (known.withColumn("is_coming", F.lit(False))
            .unionByName(coming.withColumn("is_coming", F.lit(True)), allowMissingColumns=True)
            .withColumn("total", F.coalesce(F.sum(finite).over(before), F.lit(0.0)))
            .withColumn("seen", F.count(finite).over(before))
            .withColumn("place", F.row_number().over(by_time))
            # The coming hour is a row of its own and does not count.
            .withColumn("places", F.count("*").over(Window.partitionBy("symbol")) - 1))
    for frame in FRAMES:
        total = F.col("total") - F.lag("total", frame, 0.0).over(by_time)
        seen = F.col("seen") - F.lag("seen", frame, 0).over(by_time)
        rows = rows.withColumn(f"mean_{frame}", F.coalesce(F.try_divide(total, seen), F.lit(0.0)))
    share, whole = TRAINING_SHARE
    part = (F.when(F.col("is_coming"), "coming").when(F.col("place") * whole > F.col("places") * share, "held out")
            .otherwise("training"))
    return rows.select("symbol", "price_timestamp", "actual", part.alias("part"), *FEATURES[:-1],
                       (F.col("seen") == 0).cast("double").alias("is_new"))


def fit_volatility(features: DataFrame, path: str) -> PipelineModel:
    """Fit a linear model to the training rows of all pairs, save it at ``path`` and load it from there.

    Pairs share one model, so a new pair has forecasts from its first hour.
    Without any training row the model says 0.
    """
    training = features.where((F.col("part") == "training") & (F.abs("actual") < float("inf"))).select("actual", *FEATURES)
    if training.isEmpty():
        training = features.sparkSession.range(1).select(*[F.lit(0.0).alias(name) for name in ("actual", *FEATURES)])
    Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"),
                     LinearRegression(labelCol="actual", predictionCol="predicted")]).fit(training).save(path)
    return PipelineModel.load(path)


def forecast_volatility(features: DataFrame, model: PipelineModel) -> DataFrame:
    """``actual`` and ``forecast`` of every held-out row and of each pair's coming hour."""
    return model.transform(features.where("part <> 'training'")).select(
        "symbol", "price_timestamp", "actual", F.greatest("predicted", F.lit(0.0)).alias("forecast"))


def held_out_error(features: DataFrame, forecasts: DataFrame) -> DataFrame:
    """One row: the forecasts' mean absolute error beside that of one constant, the median of the training rows."""
    constant = features.where("part = 'training'").agg(F.percentile_approx("actual", 0.5, 10_000).alias("constant"))
    return forecasts.where("actual IS NOT NULL").join(constant).agg(
        F.count("*").alias("n_rows"), F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("forecast_error"),
        F.avg(F.abs(F.col("constant") - F.col("actual"))).alias("constant_error"))

"""Learning jobs over the master: climate types, nearest climates and two
day-ahead models, all trained and scored on Spark."""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from climate_spark.operators.kmeans import cluster
from climate_spark.operators.neighbours import nearest
from climate_spark.operators.spells import day_number
from climate_spark.session import job
from climate_spark.sources.tables import daily_rows, read_master

MONTHS = list(range(1, 13))


def monthly_profiles(daily: DataFrame, measures: list[str]) -> DataFrame:
    """One row per city with the long-run mean of each measure per calendar
    month, as columns ``<measure>_<month>``; cities missing any value drop out."""
    aggs = [F.avg(F.when(F.col("month") == m, F.col(x))).alias(f"{x}_{m}") for x in measures for m in MONTHS]
    prof = daily.groupBy("city").agg(*aggs)
    cols = [f"{x}_{m}" for x in measures for m in MONTHS]
    return prof.dropna(subset=cols), cols


def standardized(profiles: DataFrame, cols: list[str]) -> DataFrame:
    """Each column minus its mean over the rows, over its population standard
    deviation (0 when the deviation is 0). The 2 x len(cols) statistics are
    one aggregate row."""
    stats = profiles.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    out = []
    for c in cols:
        mean, sd = stats[f"m_{c}"], stats[f"s_{c}"]
        if sd is None or sd == 0:
            out.append(F.lit(0.0).alias(c))
        else:
            out.append(((F.col(c) - F.lit(mean)) / F.lit(sd)).alias(c))
    return profiles.select("city", *out)


CLUSTERS = 8


@job
def climate_clusters(spark: SparkSession, tables: str, k: int = CLUSTERS) -> DataFrame:
    """Cities grouped into ``k`` climate types by their standardized monthly
    temperature and precipitation profiles."""
    prof, cols = monthly_profiles(daily_rows(read_master(spark, tables)), ["temp_mean_c", "precipitation_sum_mm"])
    return cluster(standardized(prof, cols), "city", cols, k)


NEIGHBOURS = 5


@job
def similar_climate_cities(spark: SparkSession, tables: str, k: int = NEIGHBOURS) -> DataFrame:
    """For each city, the ``k`` cities with the closest monthly temperature profile."""
    prof, cols = monthly_profiles(daily_rows(read_master(spark, tables)), ["temp_mean_c"])
    return nearest(prof, "city", cols, k)


# ---------------------------------------------------------- day-ahead models

HOLDOUT_START = "2025-07-01"


def _history_features(daily: DataFrame) -> DataFrame:
    """Per row, features from the same city's earlier days only, the calendar
    day and the latitude. Windows run per city over at most one row per day."""
    by_day = Window.partitionBy("city").orderBy(day_number("date"))
    past_month = Window.partitionBy("city", "month").orderBy(day_number("date")).rowsBetween(Window.unboundedPreceding, -1)
    past_all = by_day.rowsBetween(Window.unboundedPreceding, -1)
    t = F.col("temp_mean_c")
    p = F.col("precipitation_sum_mm")
    wet = F.when(p.isNotNull(), (p >= 1.0).cast("double"))
    doy = F.dayofyear("date")
    angle = F.lit(2 * math.pi) * doy / F.lit(365.25)
    return daily.withColumns({
        "t1": F.max(t).over(by_day.rangeBetween(-1, -1)),
        "t2": F.max(t).over(by_day.rangeBetween(-2, -2)),
        "t3": F.max(t).over(by_day.rangeBetween(-3, -3)),
        "t7": F.avg(t).over(by_day.rangeBetween(-7, -1)),
        "t_month": F.avg(t).over(past_month),
        "t_all": F.avg(t).over(past_all),
        "p1": F.max(p).over(by_day.rangeBetween(-1, -1)),
        "w7": F.avg(wet).over(by_day.rangeBetween(-7, -1)),
        "w_month": F.avg(wet).over(past_month),
        "w_all": F.avg(wet).over(past_all),
        "sin_doy": F.sin(angle),
        "cos_doy": F.cos(angle),
    }).withColumns({
        "lat_sin": F.col("latitude") * F.col("sin_doy"),
        "lat_cos": F.col("latitude") * F.col("cos_doy"),
    })


TEMP_FEATURES = ["t1", "t2f", "t3f", "t7f", "t_monthf", "sin_doy", "cos_doy", "lat_sin", "lat_cos"]


def next_day_temperature(daily: DataFrame, holdout_start: str = HOLDOUT_START) -> DataFrame:
    """Linear model of today's mean temperature from earlier days; predictions
    for the held-out days from ``holdout_start`` on."""
    f = _history_features(daily).where(F.col("temp_mean_c").isNotNull() & F.col("t1").isNotNull())
    f = f.withColumns({
        "t2f": F.coalesce("t2", "t1"),
        "t3f": F.coalesce("t3", "t2", "t1"),
        "t7f": F.coalesce("t7", "t1"),
        "t_monthf": F.coalesce("t_month", "t_all", "t1"),
    })
    data = VectorAssembler(inputCols=TEMP_FEATURES, outputCol="features").transform(f)
    cut = F.lit(holdout_start).cast("date")
    model = LinearRegression(featuresCol="features", labelCol="temp_mean_c").fit(data.where(F.col("date") < cut))
    scored = model.transform(data.where(F.col("date") >= cut))
    return scored.select("city", "date", F.col("temp_mean_c").alias("actual_c"), F.col("prediction").alias("predicted_c"))


@job
def next_day_temperature_model(spark: SparkSession, tables: str) -> DataFrame:
    """Day-ahead mean temperature model scored on the held-out last year."""
    return next_day_temperature(daily_rows(read_master(spark, tables)))


RAIN_FEATURES = ["p1f", "wet1", "w7f", "w_monthf", "sin_doy", "cos_doy", "lat_sin", "lat_cos", "has_p1"]


def wet_day_probability(daily: DataFrame, holdout_start: str = HOLDOUT_START, wet_mm: float = 1.0) -> DataFrame:
    """Logistic model of a wet day (at least ``wet_mm``) from earlier days;
    probabilities for the held-out days from ``holdout_start`` on."""
    f = _history_features(daily).where(F.col("precipitation_sum_mm").isNotNull())
    share = F.coalesce("w_month", "w_all", F.lit(0.3))
    f = f.withColumns({
        "label": (F.col("precipitation_sum_mm") >= wet_mm).cast("double"),
        "has_p1": F.col("p1").isNotNull().cast("double"),
        "p1f": F.log1p(F.coalesce(F.greatest(F.col("p1"), F.lit(0.0)), F.lit(0.0))),
        "wet1": F.coalesce((F.col("p1") >= wet_mm).cast("double"), share),
        "w7f": F.coalesce("w7", share),
        "w_monthf": share,
    })
    data = VectorAssembler(inputCols=RAIN_FEATURES, outputCol="features").transform(f)
    cut = F.lit(holdout_start).cast("date")
    model = LogisticRegression(featuresCol="features", labelCol="label").fit(data.where(F.col("date") < cut))
    scored = model.transform(data.where(F.col("date") >= cut))
    prob = F.element_at(_vector_to_array("probability"), 2)
    return scored.select("city", "date", (F.col("label") == 1.0).alias("wet"), prob.alias("probability"))


def _vector_to_array(col: str):
    from pyspark.ml.functions import vector_to_array

    return vector_to_array(F.col(col))


@job
def rain_day_classifier(spark: SparkSession, tables: str) -> DataFrame:
    """Wet-day probability model scored on the held-out last year."""
    return wet_day_probability(daily_rows(read_master(spark, tables)))

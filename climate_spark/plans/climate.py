"""Climate summaries of the master: yearly and monthly aggregates, extremes,
spells, seasons, smoothing and gap filling.

Every job reads weather_master with NaN treated as NULL and ignores rows
whose city or date is NULL; cities compare as exact text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from climate_spark.functions.dates import season_start_year
from climate_spark.operators.climatology import slope_per_decade
from climate_spark.operators.spells import day_number, runs
from climate_spark.plans.reports import CLEAN_MASTER_SQL as _CLEAN
from climate_spark.session import job
from climate_spark.sources.tables import daily_rows, read_master

# ------------------------------------------------------------- per year


def annual_climate(daily: DataFrame) -> DataFrame:
    return daily.groupBy("city", "year").agg(
        F.avg("temp_mean_c").alias("avg_temp_mean_c"),
        F.max("temp_max_c").alias("max_temp_c"),
        F.min("temp_min_c").alias("min_temp_c"),
        F.coalesce(F.sum("precipitation_sum_mm"), F.lit(0.0)).alias("total_precip_mm"),
        F.count(F.lit(1)).alias("data_days"),
        F.count_distinct("month").alias("months_observed"),
    )


@job
def annual_climate_by_city(spark: SparkSession, tables: str) -> DataFrame:
    """Mean temperatures, extremes, total precipitation and day counts per city and year."""
    return annual_climate(daily_rows(read_master(spark, tables)))


def frost_days(daily: DataFrame) -> DataFrame:
    return daily.groupBy("city", "year").agg(
        F.count(F.when(F.col("temp_min_c") < 0.0, F.lit(1))).alias("frost_days"),
        F.count(F.when(F.col("temp_max_c") < 0.0, F.lit(1))).alias("ice_days"),
        F.count(F.lit(1)).alias("data_days"),
    )


@job
def frost_days_per_year(spark: SparkSession, tables: str) -> DataFrame:
    """Frost days (minimum below 0) and ice days (maximum below 0) per city and year."""
    return frost_days(daily_rows(read_master(spark, tables)))


def precip_trend(daily: DataFrame) -> DataFrame:
    totals = daily.groupBy("city", "year").agg(
        F.sum("precipitation_sum_mm").alias("total")
    )
    return totals.groupBy("city").agg(
        F.count("total").alias("years_used"),
        slope_per_decade("total", "year").alias("precip_trend_mm_per_decade"),
    )


@job
def annual_precip_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Least-squares trend of yearly precipitation totals, mm per decade."""
    return precip_trend(daily_rows(read_master(spark, tables)))


# ----------------------------------------------------------- per calendar day

NORMAL_DAYS = 15  # calendar days on either side that a day's normal includes
NORMALS = {"temp_mean_c": "normal_mean_c", "temp_max_c": "normal_max_c", "temp_min_c": "normal_min_c", "precipitation_sum_mm": "normal_precip_mm"}


def climate_normals(daily: DataFrame) -> DataFrame:
    """Mean weather of each city around each of a leap year's 366 days.

    The calendar is a circle, so early January includes late December. Rows
    are first summed per city and calendar day, whatever the number of years,
    and only these sums are handed on to the days around them. A city's days,
    at most one for each date, are dealt to one task first: table files hold few
    days of many cities, which can't be summed up where they are read.
    """
    place = F.dayofyear(F.make_date(F.lit(2000), F.month("date"), F.dayofmonth("date"))) - 1
    sums = [f(m).alias(f"{p}_{m}") for m in NORMALS for p, f in (("s", F.sum), ("n", F.count))]
    per_day = daily.select("city", "date", *NORMALS).repartition("city").groupBy("city", place.alias("_day")).agg(F.count(F.lit(1)).alias("_rows"), *sums)
    around = F.explode(F.sequence(F.lit(-NORMAL_DAYS), F.lit(NORMAL_DAYS)))
    spread = per_day.withColumn("_step", around).withColumn("_day", F.pmod(F.col("_day") + F.col("_step"), F.lit(366)))
    means = [F.when(F.sum(f"n_{m}") > 0, F.sum(f"s_{m}") / F.sum(f"n_{m}")).alias(name) for m, name in NORMALS.items()]
    date = F.date_add(F.lit("2000-01-01").cast("date"), F.col("_day"))
    normals = spread.groupBy("city", "_day").agg(F.sum("_rows").alias("days_used"), *means)
    return normals.select("city", F.month(date).alias("month"), F.dayofmonth(date).alias("day"), "days_used", *NORMALS.values())


@job
def daily_climate_normals(spark: SparkSession, tables: str) -> DataFrame:
    """What weather to expect in each city on each day of the year."""
    return climate_normals(daily_rows(read_master(spark, tables)))


# ----------------------------------------------------------- per month

BASE_TEMP_C = 18.0


def degree_days(daily: DataFrame, base: float = BASE_TEMP_C) -> DataFrame:
    t = F.col("temp_mean_c")
    return daily.groupBy("city", "year", "month").agg(
        F.coalesce(F.sum(F.greatest(F.lit(0.0), F.lit(base) - t)), F.lit(0.0)).alias("heating_degree_days"),
        F.coalesce(F.sum(F.greatest(F.lit(0.0), t - F.lit(base))), F.lit(0.0)).alias("cooling_degree_days"),
        F.count(t).alias("days_used"),
    )


@job
def degree_days_monthly(spark: SparkSession, tables: str) -> DataFrame:
    """Heating and cooling degree days (base 18 C) per city, year and month."""
    return degree_days(daily_rows(read_master(spark, tables)))


def _earliest_at_extreme(value: str, largest: bool):
    """(value, date) of the extreme value, earliest date on ties, as a struct."""
    v = F.col(value) if largest else -F.col(value)
    return F.max(F.when(F.col(value).isNotNull(), F.struct(v.alias("v"), (-day_number("date")).alias("d"))))


def records(daily: DataFrame) -> DataFrame:
    g = daily.groupBy("city", "month").agg(
        _earliest_at_extreme("temp_max_c", True).alias("hi"),
        _earliest_at_extreme("temp_min_c", False).alias("lo"),
    ).where(F.col("hi").isNotNull() | F.col("lo").isNotNull())
    return g.select(
        "city", "month",
        F.col("hi.v").alias("record_high_c"),
        F.date_from_unix_date(-F.col("hi.d")).alias("record_high_date"),
        (-F.col("lo.v")).alias("record_low_c"),
        F.date_from_unix_date(-F.col("lo.d")).alias("record_low_date"),
    )


@job
def record_extremes(spark: SparkSession, tables: str) -> DataFrame:
    """Record high and low per city and calendar month, with the earliest date set."""
    return records(daily_rows(read_master(spark, tables)))


def quantiles_exact(daily: DataFrame) -> DataFrame:
    """Exact interpolated quantiles; each group holds at most ~31 days per year."""
    g = daily.where(F.col("temp_max_c").isNotNull()).groupBy("city", "month").agg(
        F.percentile("temp_max_c", [0.5, 0.9]).alias("q"), F.count(F.lit(1)).alias("n_values")
    )
    return g.select("city", "month", F.col("q")[0].alias("median_c"), F.col("q")[1].alias("p90_c"), "n_values")


@job
def monthly_quantiles_exact(spark: SparkSession, tables: str) -> DataFrame:
    """Exact median and 90th percentile of daily maximum temperature per city and month."""
    return quantiles_exact(daily_rows(read_master(spark, tables)))


def quantiles_nearest_rank(daily: DataFrame, qs=(0.5, 0.9)) -> DataFrame:
    """Observed values at the rank nearest to q * n per city and month.

    The rank error is at most half a rank, the least any observed value can
    have. Spark's sketch (``percentile_approx``) answers with rank
    ceil(q * n), which overshoots by up to one rank and so breaks a bound of
    1% of n on groups under 100 values; a city-month holds at most 31 values
    per year, so the per-group sort here is small and bounded by the
    calendar span.
    """
    vals = daily.where(F.col("temp_max_c").isNotNull()).select("city", "month", "temp_max_c")
    group = Window.partitionBy("city", "month")
    ranked = vals.withColumns({
        "_rn": F.row_number().over(group.orderBy("temp_max_c")),
        "_n": F.count(F.lit(1)).over(group),
    })

    def at(q):
        target = F.greatest(F.lit(1), F.least(F.col("_n"), F.floor(F.col("_n") * q + 0.5)))
        return F.max(F.when(F.col("_rn") == target, F.col("temp_max_c")))

    g = ranked.groupBy("city", "month").agg(at(qs[0]).alias("median_c"), at(qs[1]).alias("p90_c"), F.max("_n").alias("n_values"))
    return g.select("city", "month", "median_c", "p90_c", "n_values")


@job
def monthly_quantiles_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Median and 90th percentile of daily maximum temperature per city and
    month as observed values within a stated rank error."""
    return quantiles_nearest_rank(daily_rows(read_master(spark, tables)))


def feels_like(daily: DataFrame) -> DataFrame:
    both = daily.where(F.col("apparent_temp_mean_c").isNotNull() & F.col("temp_mean_c").isNotNull())
    return both.groupBy("city", "month").agg(
        F.avg(F.col("apparent_temp_mean_c") - F.col("temp_mean_c")).alias("avg_gap_c"),
        F.count(F.lit(1)).alias("days_used"),
    )


@job
def feels_like_gap(spark: SparkSession, tables: str) -> DataFrame:
    """Mean apparent-minus-measured temperature per city and calendar month."""
    return feels_like(daily_rows(read_master(spark, tables)))


WINDY_KMH = 50.0


def wind_snow(daily: DataFrame, windy: float = WINDY_KMH) -> DataFrame:
    g = daily.groupBy("city", "month").agg(
        F.avg("wind_speed_10m_max_kmh").alias("avg_wind_max_kmh"),
        F.count_distinct("year").alias("years_observed"),
        F.coalesce(F.sum("snowfall_sum_cm"), F.lit(0.0)).alias("_snow"),
        F.count(F.when(F.col("wind_speed_10m_max_kmh") >= windy, F.lit(1))).alias("windy_days"),
    )
    return g.select(
        "city", "month", "avg_wind_max_kmh", "years_observed",
        (F.col("_snow") / F.col("years_observed")).alias("avg_monthly_snow_cm"), "windy_days",
    )


@job
def monthly_wind_snow(spark: SparkSession, tables: str) -> DataFrame:
    """Wind and snowfall per city and calendar month, for travel planning."""
    return wind_snow(daily_rows(read_master(spark, tables)))


WET_MM = 1.0


def wet_days(daily: DataFrame, wet: float = WET_MM) -> DataFrame:
    p = F.col("precipitation_sum_mm")
    g = daily.groupBy("city", "month").agg(
        F.count(p).alias("days_with_value"),
        F.count(F.when(p >= wet, F.lit(1))).alias("wet_days"),
        F.avg(F.when(p >= wet, p)).alias("mean_wet_day_mm"),
    )
    share = F.when(F.col("days_with_value") > 0, F.col("wet_days") / F.col("days_with_value"))
    return g.select("city", "month", "days_with_value", "wet_days", share.alias("wet_share"), "mean_wet_day_mm")


@job
def wet_day_frequency(spark: SparkSession, tables: str) -> DataFrame:
    """Share of wet days (at least 1 mm) and mean wet-day amount per city and month."""
    return wet_days(daily_rows(read_master(spark, tables)))


SUMMER_DAY_C = 25.0
TROPICAL_NIGHT_C = 20.0


def extreme_indices(
    daily: DataFrame, wet: float = WET_MM, summer: float = SUMMER_DAY_C, tropical: float = TROPICAL_NIGHT_C
) -> DataFrame:
    """Yearly climate-extreme indices per city.

    * ``summer_days``: days with maximum above ``summer``;
    * ``tropical_nights``: days with minimum above ``tropical``;
    * ``rx1day_mm``: wettest day;
    * ``rx5day_mm``: wettest five consecutive calendar days ending in the
      year, counted only where all five days have a value;
    * ``sdii_mm``: mean precipitation of wet days (at least ``wet``), NULL
      without wet days;
    * ``dtr_c``: mean daily range, maximum minus minimum;
    * ``cwd_days``: longest run of consecutive wet days, by the year of its
      first day, 0 when none starts in the year.

    The five-day sums are a calendar-day range window per city; the master
    holds one row per city and day, so a window partition is bounded by the
    calendar span of one city. The yearly aggregate then reuses the window's
    partitioning by city, without another shuffle.
    """
    p = F.col("precipitation_sum_mm")
    w5 = Window.partitionBy("city").orderBy(day_number("date")).rangeBetween(-4, 0)
    rows = daily.withColumns({"_p5": F.sum(p).over(w5), "_n5": F.count(p).over(w5)})
    wet_p = F.when(p >= wet, p)
    per_year = rows.groupBy("city", "year").agg(
        F.count(F.when(F.col("temp_max_c") > summer, F.lit(1))).alias("summer_days"),
        F.count(F.when(F.col("temp_min_c") > tropical, F.lit(1))).alias("tropical_nights"),
        F.max(p).alias("rx1day_mm"),
        F.max(F.when(F.col("_n5") == 5, F.col("_p5"))).alias("rx5day_mm"),
        F.when(F.count(wet_p) > 0, F.sum(wet_p) / F.count(wet_p)).alias("sdii_mm"),
        F.avg(F.col("temp_max_c") - F.col("temp_min_c")).alias("dtr_c"),
        F.count(F.lit(1)).alias("data_days"),
    )
    wet_runs = runs(daily, ["city"], p >= wet).groupBy("city", F.year("start_date").alias("year")).agg(
        F.max("days").alias("cwd_days")
    )
    return per_year.join(wet_runs, ["city", "year"], "left").withColumn(
        "cwd_days", F.coalesce(F.col("cwd_days"), F.lit(0))
    )


@job
def climate_extremes_by_year(spark: SparkSession, tables: str) -> DataFrame:
    """Summer days, tropical nights, wettest day and five days, wet-day
    intensity, daily range and longest wet spell per city and year."""
    return extreme_indices(daily_rows(read_master(spark, tables)))


def country_rollup(master: DataFrame) -> DataFrame:
    """Country-month rows, country subtotals and one overall row (ROLLUP)."""
    from climate_spark.sources.tables import measures_without_nan

    m = measures_without_nan(master).where(F.col("date").isNotNull()).withColumn("month", F.month("date"))
    g = m.rollup("country", "month").agg(
        F.grouping_id().alias("_gid"),
        F.avg("temp_mean_c").alias("avg_temp_mean_c"),
        F.count(F.when(F.col("precipitation_sum_mm") >= WET_MM, F.lit(1))).alias("rain_days"),
        F.count(F.lit(1)).alias("days"),
    )
    level = F.when(F.col("_gid") == 0, F.lit("country_month")).when(F.col("_gid") == 1, F.lit("country")).otherwise(F.lit("all"))
    return g.select(level.alias("level"), "country", "month", "avg_temp_mean_c", "rain_days", "days")


@job
def country_monthly_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Mean temperature and rain days by country and month, with subtotals."""
    return country_rollup(read_master(spark, tables))


# ------------------------------------------------------ daily series


def anomalies(daily: DataFrame) -> DataFrame:
    known = daily.where(F.col("temp_mean_c").isNotNull())
    clim = F.avg("temp_mean_c").over(Window.partitionBy("city", "month"))
    return known.select("date", "city", "temp_mean_c", clim.alias("climatology_c")).withColumn(
        "anomaly_c", F.col("temp_mean_c") - F.col("climatology_c")
    )


@job
def daily_temperature_anomaly(spark: SparkSession, tables: str) -> DataFrame:
    """Each day's mean temperature minus the city's long-run mean for that month."""
    return anomalies(daily_rows(read_master(spark, tables)))


def rolling_mean(daily: DataFrame, days: int = 7) -> DataFrame:
    w = Window.partitionBy("city").orderBy(day_number("date")).rangeBetween(-(days - 1), 0)
    return daily.select(
        "date", "city",
        F.avg("temp_mean_c").over(w).alias("mean_7d"),
        F.count("temp_mean_c").over(w).cast("int").alias("days_in_window"),
    )


@job
def rolling_7day_mean_temp(spark: SparkSession, tables: str) -> DataFrame:
    """Trailing seven-calendar-day mean of daily mean temperature per city."""
    return rolling_mean(daily_rows(read_master(spark, tables)))


HOT_DAY_C = 35.0


def heat_waves(daily: DataFrame, threshold: float = HOT_DAY_C, min_days: int = 3) -> DataFrame:
    spells = runs(daily, ["city"], F.col("temp_max_c") >= threshold, [F.max("temp_max_c").alias("peak_temp_c")])
    return spells.where(F.col("days") >= min_days).select("city", "start_date", "end_date", "days", "peak_temp_c")


@job
def heat_wave_spells(spark: SparkSession, tables: str) -> DataFrame:
    """Runs of three or more consecutive days at or above 35 C per city."""
    return heat_waves(daily_rows(read_master(spark, tables)))


DRY_MM = 1.0


def dry_spells(daily: DataFrame, dry: float = DRY_MM) -> DataFrame:
    """Longest run of consecutive dry days per city and year of the run's first day."""
    spells = runs(daily, ["city"], F.col("precipitation_sum_mm") < dry).withColumn("year", F.year("start_date"))
    best = spells.groupBy("city", "year").agg(
        F.max(F.struct(F.col("days"), (-day_number("start_date")).alias("d"))).alias("b")
    )
    return best.select("city", "year", F.col("b.days").alias("longest_days"), F.date_from_unix_date(-F.col("b.d")).alias("start_date"))


@job
def longest_dry_spell(spark: SparkSession, tables: str) -> DataFrame:
    """Each city's longest run of days under 1 mm per year."""
    return dry_spells(daily_rows(read_master(spark, tables)))


def snow_seasons(daily: DataFrame) -> DataFrame:
    snow = daily.where(F.col("snowfall_sum_cm") > 0).withColumn("season_start_year", season_start_year(F.col("date")))
    return snow.groupBy("city", "season_start_year").agg(
        F.min("date").alias("first_snow_date"), F.max("date").alias("last_snow_date"), F.count(F.lit(1)).alias("snow_days")
    )


@job
def snow_season(spark: SparkSession, tables: str) -> DataFrame:
    """First and last snow day and snow-day count per city and July-June season."""
    return snow_seasons(daily_rows(read_master(spark, tables)))


GROWING_BASE_C = 5.0
SPELL_DAYS = 6
MIN_YEAR_VALUES = 300


def growing_seasons(daily: DataFrame, base: float = GROWING_BASE_C, spell: int = SPELL_DAYS, min_values: int = MIN_YEAR_VALUES) -> DataFrame:
    """Growing season per city and year by the six-day warm and cold spell rule.

    A warm (cold) spell starts on a day when it and the next five calendar
    days of the same year all have a mean above (below) the base. The season
    starts on the first warm spell and ends the day before the first cold
    spell starting on or after July 1 and after the start, else December 31.
    """
    t = F.col("temp_mean_c")
    ahead = Window.partitionBy("city", "year").orderBy(day_number("date")).rangeBetween(0, spell - 1)
    flagged = daily.select(
        "city", "year", "date", t,
        (F.count(F.when(t > base, F.lit(1))).over(ahead) == spell).alias("warm_start"),
        (F.count(F.when(t < base, F.lit(1))).over(ahead) == spell).alias("cold_start"),
    )
    per_year = flagged.groupBy("city", "year").agg(
        F.count("temp_mean_c").alias("_n"),
        F.min(F.when(F.col("warm_start"), F.col("date"))).alias("start_date"),
    ).where(F.col("_n") >= min_values)
    july = F.make_date(F.col("year"), F.lit(7), F.lit(1))
    cold = flagged.join(per_year.select("city", "year", "start_date"), ["city", "year"]).where(
        F.col("cold_start") & (F.col("date") >= july) & (F.col("date") > F.col("start_date"))
    ).groupBy("city", "year").agg(F.min("date").alias("_cold"))
    out = per_year.join(cold, ["city", "year"], "left")
    end = F.when(F.col("start_date").isNotNull(), F.coalesce(F.date_sub("_cold", 1), F.make_date(F.col("year"), F.lit(12), F.lit(31))))
    return out.select("city", "year", "start_date", end.alias("end_date")).withColumn(
        "season_days", F.coalesce(F.datediff("end_date", "start_date") + 1, F.lit(0)).cast("int")
    )


@job
def growing_season_length(spark: SparkSession, tables: str) -> DataFrame:
    """Growing season start, end and length per city and year."""
    return growing_seasons(daily_rows(read_master(spark, tables)))


MAX_FILL_SPAN = 8


def gap_fill(daily: DataFrame, max_span: int = MAX_FILL_SPAN) -> DataFrame:
    """Straight-line values for dates between two known days at most
    ``max_span`` days apart; each known day emits at most max_span - 1 rows."""
    known = daily.where(F.col("temp_mean_c").isNotNull()).select("city", "date", "temp_mean_c")
    w = Window.partitionBy("city").orderBy("date")
    pairs = known.select(
        "city", F.col("date").alias("a"), F.col("temp_mean_c").alias("va"),
        F.lead("date").over(w).alias("b"), F.lead("temp_mean_c").over(w).alias("vb"),
    )
    span = F.datediff("b", "a")
    gaps = pairs.where((span > 1) & (span <= max_span))
    filled = gaps.select("city", "a", "b", "va", "vb", F.explode(F.sequence(F.date_add("a", 1), F.date_sub("b", 1))).alias("date"))
    value = F.col("va") + (F.col("vb") - F.col("va")) * F.datediff("date", "a") / F.datediff("b", "a")
    return filled.select("city", "date", value.alias("filled_c"), (F.datediff("b", "a") - 1).alias("gap_days"))


@job
def gap_fill_temperature(spark: SparkSession, tables: str) -> DataFrame:
    """Linear interpolation of daily mean temperature over short gaps."""
    return gap_fill(daily_rows(read_master(spark, tables)))


TOP_K = 10


def hottest_days(daily: DataFrame, k: int = TOP_K) -> DataFrame:
    """Top ``k`` days by maximum temperature per city; Spark keeps a per-task
    top-k before the shuffle, so no city is gathered whole."""
    w = Window.partitionBy("city").orderBy(F.desc("temp_max_c"), F.asc("date"))
    ranked = daily.where(F.col("temp_max_c").isNotNull()).select("city", "date", "temp_max_c", F.row_number().over(w).alias("rank"))
    return ranked.where(F.col("rank") <= k).select("city", "rank", "date", "temp_max_c")


@job
def hottest_days_top_k(spark: SparkSession, tables: str) -> DataFrame:
    """Each city's ten hottest days on record."""
    return hottest_days(daily_rows(read_master(spark, tables)))


# Reference SQL (DuckDB) ------------------------------------------------------


_M = "WITH m AS (" + _CLEAN.format(source="weather_master") + ")\n"

ANNUAL_CLIMATE_BY_CITY_SQL = _M + """
SELECT city, year, avg(temp_mean_c) AS avg_temp_mean_c, max(temp_max_c) AS max_temp_c, min(temp_min_c) AS min_temp_c,
       coalesce(sum(precipitation_sum_mm), 0e0) AS total_precip_mm, count(*) AS data_days,
       count(DISTINCT month) AS months_observed
FROM m GROUP BY city, year
"""

FROST_DAYS_PER_YEAR_SQL = _M + """
SELECT city, year, count(*) FILTER (WHERE temp_min_c < 0) AS frost_days,
       count(*) FILTER (WHERE temp_max_c < 0) AS ice_days, count(*) AS data_days
FROM m GROUP BY city, year
"""

ANNUAL_PRECIP_TREND_SQL = _M + """
, t AS (SELECT city, year, sum(precipitation_sum_mm) AS total FROM m GROUP BY city, year
        HAVING count(precipitation_sum_mm) > 0)
SELECT city, count(*) AS years_used,
       CASE WHEN count(*) >= 3 THEN round_even(regr_slope(total, year) * 10e0 * 1000e0, 0) / 1000e0 + 0e0 END
         AS precip_trend_mm_per_decade
FROM t GROUP BY city
"""

DEGREE_DAYS_MONTHLY_SQL = _M + """
SELECT city, year, month,
       coalesce(sum(greatest(0e0, 18e0 - temp_mean_c)), 0e0) AS heating_degree_days,
       coalesce(sum(greatest(0e0, temp_mean_c - 18e0)), 0e0) AS cooling_degree_days,
       count(temp_mean_c) AS days_used
FROM m GROUP BY city, year, month
"""

RECORD_EXTREMES_SQL = _M + """
SELECT city, month, max(temp_max_c) AS record_high_c,
       arg_min(date, (-temp_max_c, date)) FILTER (WHERE temp_max_c IS NOT NULL) AS record_high_date,
       min(temp_min_c) AS record_low_c,
       arg_min(date, (temp_min_c, date)) FILTER (WHERE temp_min_c IS NOT NULL) AS record_low_date
FROM m GROUP BY city, month
HAVING count(temp_max_c) + count(temp_min_c) > 0
"""

MONTHLY_QUANTILES_EXACT_SQL = _M + """
SELECT city, month, quantile_cont(temp_max_c, 0.5) AS median_c, quantile_cont(temp_max_c, 0.9) AS p90_c,
       count(*) AS n_values
FROM m WHERE temp_max_c IS NOT NULL GROUP BY city, month
"""

FEELS_LIKE_GAP_SQL = _M + """
SELECT city, month, avg(apparent_temp_mean_c - temp_mean_c) AS avg_gap_c, count(*) AS days_used
FROM m WHERE apparent_temp_mean_c IS NOT NULL AND temp_mean_c IS NOT NULL GROUP BY city, month
"""

MONTHLY_WIND_SNOW_SQL = _M + """
SELECT city, month, avg(wind_speed_10m_max_kmh) AS avg_wind_max_kmh, count(DISTINCT year) AS years_observed,
       coalesce(sum(snowfall_sum_cm), 0e0) / count(DISTINCT year) AS avg_monthly_snow_cm,
       count(*) FILTER (WHERE wind_speed_10m_max_kmh >= 50) AS windy_days
FROM m GROUP BY city, month
"""

WET_DAY_FREQUENCY_SQL = _M + """
SELECT city, month, count(precipitation_sum_mm) AS days_with_value,
       count(*) FILTER (WHERE precipitation_sum_mm >= 1) AS wet_days,
       CASE WHEN count(precipitation_sum_mm) > 0
            THEN count(*) FILTER (WHERE precipitation_sum_mm >= 1) / count(precipitation_sum_mm) END AS wet_share,
       avg(precipitation_sum_mm) FILTER (WHERE precipitation_sum_mm >= 1) AS mean_wet_day_mm
FROM m GROUP BY city, month
"""

COUNTRY_MONTHLY_ROLLUP_SQL = """
WITH m AS (SELECT country, CAST(month(date) AS INTEGER) AS month,
                  CASE WHEN isnan(temp_mean_c) THEN NULL ELSE temp_mean_c END AS t,
                  CASE WHEN isnan(precipitation_sum_mm) THEN NULL ELSE precipitation_sum_mm END AS p
           FROM weather_master WHERE date IS NOT NULL)
SELECT CASE grouping(country, month) WHEN 0 THEN 'country_month' WHEN 1 THEN 'country' ELSE 'all' END AS level,
       country, month, avg(t) AS avg_temp_mean_c, count(*) FILTER (WHERE p >= 1) AS rain_days, count(*) AS days
FROM m GROUP BY ROLLUP (country, month)
"""

DAILY_TEMPERATURE_ANOMALY_SQL = _M + """
SELECT date, city, temp_mean_c, avg(temp_mean_c) OVER (PARTITION BY city, month) AS climatology_c,
       temp_mean_c - avg(temp_mean_c) OVER (PARTITION BY city, month) AS anomaly_c
FROM m QUALIFY temp_mean_c IS NOT NULL
"""

ROLLING_7DAY_MEAN_TEMP_SQL = _M + """
SELECT date, city,
       avg(temp_mean_c) OVER w AS mean_7d, CAST(count(temp_mean_c) OVER w AS INTEGER) AS days_in_window
FROM m WINDOW w AS (PARTITION BY city ORDER BY date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""

_RUNS = """
, h AS (SELECT city, date, {value} AS v FROM m WHERE {cond}),
r AS (SELECT *, date - CAST(row_number() OVER (PARTITION BY city ORDER BY date) AS INTEGER) AS grp FROM h),
s AS (SELECT city, min(date) AS start_date, max(date) AS end_date, CAST(count(*) AS INTEGER) AS days, max(v) AS peak
      FROM r GROUP BY city, grp)
"""

HEAT_WAVE_SPELLS_SQL = _M + _RUNS.format(value="temp_max_c", cond="temp_max_c >= 35") + """
SELECT city, start_date, end_date, days, peak AS peak_temp_c FROM s WHERE days >= 3
"""

LONGEST_DRY_SPELL_SQL = _M + _RUNS.format(value="precipitation_sum_mm", cond="precipitation_sum_mm < 1") + """
SELECT city, CAST(year(start_date) AS INTEGER) AS year, max(days) AS longest_days,
       arg_min(start_date, (-days, start_date)) AS start_date
FROM s GROUP BY city, year(start_date)
"""

SNOW_SEASON_SQL = _M + """
SELECT city, CASE WHEN month >= 7 THEN year ELSE year - 1 END AS season_start_year,
       min(date) AS first_snow_date, max(date) AS last_snow_date, count(*) AS snow_days
FROM m WHERE snowfall_sum_cm > 0 GROUP BY 1, 2
"""

GROWING_SEASON_LENGTH_SQL = _M + """
, f AS (
  SELECT city, year, date, temp_mean_c,
         count(*) FILTER (WHERE temp_mean_c > 5) OVER w = 6 AS warm_start,
         count(*) FILTER (WHERE temp_mean_c < 5) OVER w = 6 AS cold_start
  FROM m WINDOW w AS (PARTITION BY city, year ORDER BY date RANGE BETWEEN CURRENT ROW AND INTERVAL 5 DAYS FOLLOWING)),
y AS (SELECT city, year, min(date) FILTER (WHERE warm_start) AS start_date FROM f GROUP BY city, year
      HAVING count(temp_mean_c) >= 300),
c AS (SELECT f.city, f.year, min(f.date) AS cold FROM f JOIN y USING (city, year)
      WHERE f.cold_start AND f.date >= make_date(f.year, 7, 1) AND f.date > y.start_date GROUP BY 1, 2)
SELECT y.city, y.year, y.start_date,
       CASE WHEN y.start_date IS NOT NULL THEN coalesce(CAST(c.cold - 1 AS DATE), make_date(y.year, 12, 31)) END AS end_date,
       CAST(coalesce(CASE WHEN y.start_date IS NOT NULL
                          THEN coalesce(CAST(c.cold - 1 AS DATE), make_date(y.year, 12, 31)) END - y.start_date + 1, 0) AS INTEGER)
         AS season_days
FROM y LEFT JOIN c USING (city, year)
"""

GAP_FILL_TEMPERATURE_SQL = _M + """
, k AS (SELECT city, date AS a, temp_mean_c AS va, lead(date) OVER w AS b, lead(temp_mean_c) OVER w AS vb
        FROM m WHERE temp_mean_c IS NOT NULL WINDOW w AS (PARTITION BY city ORDER BY date)),
g AS (SELECT * FROM k WHERE b - a > 1 AND b - a <= 8),
x AS (SELECT city, a, b, va, vb, CAST(unnest(generate_series(a + 1, b - 1, INTERVAL 1 DAY)) AS DATE) AS date FROM g)
SELECT city, date, va + (vb - va) * (date - a) / (b - a) AS filled_c, CAST(b - a - 1 AS INTEGER) AS gap_days FROM x
"""

HOTTEST_DAYS_TOP_K_SQL = _M + """
SELECT city, CAST(rank AS INTEGER) AS rank, date, temp_max_c FROM (
  SELECT city, date, temp_max_c, row_number() OVER (PARTITION BY city ORDER BY temp_max_c DESC, date) AS rank
  FROM m WHERE temp_max_c IS NOT NULL) WHERE rank <= 10
"""

CLIMATE_EXTREMES_BY_YEAR_SQL = _M + _RUNS.format(value="precipitation_sum_mm", cond="precipitation_sum_mm >= 1") + """
, x AS (SELECT *, sum(precipitation_sum_mm) OVER w AS p5, count(precipitation_sum_mm) OVER w AS n5 FROM m
        WINDOW w AS (PARTITION BY city ORDER BY date RANGE BETWEEN INTERVAL 4 DAY PRECEDING AND CURRENT ROW)),
y AS (SELECT city, year,
             count(*) FILTER (WHERE temp_max_c > 25) AS summer_days,
             count(*) FILTER (WHERE temp_min_c > 20) AS tropical_nights,
             max(precipitation_sum_mm) AS rx1day_mm,
             max(p5) FILTER (WHERE n5 = 5) AS rx5day_mm,
             CASE WHEN count(*) FILTER (WHERE precipitation_sum_mm >= 1) > 0
                  THEN sum(precipitation_sum_mm) FILTER (WHERE precipitation_sum_mm >= 1)
                       / count(*) FILTER (WHERE precipitation_sum_mm >= 1) END AS sdii_mm,
             avg(temp_max_c - temp_min_c) AS dtr_c,
             count(*) AS data_days
      FROM x GROUP BY city, year),
c AS (SELECT city, CAST(year(start_date) AS INTEGER) AS year, max(days) AS cwd_days FROM s GROUP BY 1, 2)
SELECT y.*, coalesce(c.cwd_days, 0) AS cwd_days FROM y LEFT JOIN c USING (city, year)
"""

DAILY_CLIMATE_NORMALS_SQL = _M + """
, d AS (SELECT *, unnest(range(-15, 16)) AS step FROM m),
k AS (SELECT *, DATE '2000-01-01' + CAST((dayofyear(make_date(2000, month, day(date))) - 1 + step + 366) % 366 AS INTEGER) AS near FROM d)
SELECT city, CAST(month(near) AS INTEGER) AS month, CAST(day(near) AS INTEGER) AS day, count(*) AS days_used, avg(temp_mean_c) AS normal_mean_c,
       avg(temp_max_c) AS normal_max_c, avg(temp_min_c) AS normal_min_c, avg(precipitation_sum_mm) AS normal_precip_mm
FROM k GROUP BY city, near
"""

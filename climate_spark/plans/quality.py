"""Data-quality and coverage jobs over landed rows, the master and the
configuration.

Groupings are aggregates with map-side combining, so a key holding a large
share of the rows is pre-reduced in every task before the shuffle. Windows
only run per city over the master, which holds at most one row per city and
day, so a window partition is bounded by the calendar span.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from climate_spark.operators.indexing import contiguous_index
from climate_spark.operators.latest import latest_per_key
from climate_spark.plans.ingest import classify, clean_locations, resolve_ranges, usable_locations
from climate_spark.schema import DAILY_VARIABLES, MEASURES, OBSERVATION_COLUMNS
from climate_spark.session import job
from climate_spark.sources.tables import measures_without_nan, read_observations, read_table

# ------------------------------------------------------------ landed rows


def latest_by_location(observations: DataFrame) -> DataFrame:
    """One row per (date, location_id): latest stamp (NULL latest), then larger run."""
    stamp = F.col("ingested_at_utc")
    best = latest_per_key(measures_without_nan(observations), ["date", "location_id"], [stamp.isNull(), stamp, F.col("run_id")])
    rest = [c for c in OBSERVATION_COLUMNS if c not in ("date", "location_id")]
    return best.select("date", "location_id", *rest)


@job
def latest_per_location(spark: SparkSession, tables: str) -> DataFrame:
    """Landed observations deduplicated per location and day."""
    return latest_by_location(read_observations(spark, tables))


def revisions_in_conflict(observations: DataFrame) -> DataFrame:
    """(date, location) groups whose repeated fetches disagree on a measure."""
    clean = measures_without_nan(observations)
    g = clean.groupBy("date", "location_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.struct(*MEASURES)).alias("n_versions"),
        (F.max("temp_mean_c") - F.min("temp_mean_c")).alias("max_temp_mean_spread"),
    )
    return g.where(F.col("n_versions") >= 2)


@job
def conflicting_revisions(spark: SparkSession, tables: str) -> DataFrame:
    """Days where repeated fetches of one location disagree on the values."""
    return revisions_in_conflict(read_observations(spark, tables))


def copies_by_run(observations: DataFrame) -> DataFrame:
    """Per run: rows, and rows beyond the first of each identical group.

    Most rows occur once, so grouping them before they are dealt out would only
    fill each reading task's memory with its whole share of the table."""
    per_row = observations.repartition("run_id", "location_id", "date").groupBy(*OBSERVATION_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return per_row.groupBy("run_id").agg(
        F.sum("n").alias("n_rows"), (F.sum("n") - F.count(F.lit(1))).alias("n_copies")
    )


@job
def duplicate_rows_by_run(spark: SparkSession, tables: str) -> DataFrame:
    """Exact copies among each run's landed rows."""
    return copies_by_run(read_observations(spark, tables))


def lateness_by_run(observations: DataFrame) -> DataFrame:
    """How many whole days after the described day each run's rows arrived."""
    late = F.datediff(F.to_date("ingested_at_utc"), F.col("date"))
    return observations.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("ingested_at_utc").isNull(), F.lit(1))).alias("null_stamps"),
        F.min(late).alias("min_late_days"),
        F.max(late).alias("max_late_days"),
        F.count(F.when(late > 30, F.lit(1))).alias("rows_over_30_days"),
        F.count(F.when(late < 0, F.lit(1))).alias("rows_before_date"),
    )


@job
def late_arrival_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Per run: lateness of its rows relative to the day they describe."""
    return lateness_by_run(read_observations(spark, tables))


def active_cities(observations: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per date: exact row count and a HyperLogLog++ estimate of distinct cities.

    The sketch merges across tasks, so no date's cities are ever gathered
    in one place; ``rsd`` is the relative standard deviation of the estimate.
    """
    return observations.groupBy("date").agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("city", rsd).alias("approx_cities")
    )


@job
def approx_active_cities_per_day(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated number of distinct cities reporting each day."""
    return active_cities(read_observations(spark, tables))


def _nfc_series(names: pd.Series) -> pd.Series:
    return names.map(lambda s: unicodedata.normalize("NFC", s) if isinstance(s, str) else None)


def nfc(col: str):
    """Unicode NFC form of each name (NULL stays NULL), as an Arrow-batched UDF."""
    return F.pandas_udf(_nfc_series, T.StringType())(F.col(col))


def spelling_variants(observations: DataFrame) -> DataFrame:
    """City names that differ only by Unicode normalization form.

    Rows are first counted per distinct name, so the Python normalization
    runs once per name, not per row.
    """
    names = observations.where(F.col("city").isNotNull()).groupBy("city").agg(F.count(F.lit(1)).alias("n"))
    g = names.withColumn("city_nfc", nfc("city")).groupBy("city_nfc").agg(
        F.count(F.lit(1)).alias("n_variants"),
        F.array_sort(F.collect_list("city")).alias("variants"),
        F.sum("n").alias("rows"),
    )
    return g.where(F.col("n_variants") >= 2)


@job
def city_spelling_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Landed city names that differ only by Unicode normalization."""
    return spelling_variants(read_observations(spark, tables))


def _given(c: str):
    return F.col(c).isNotNull() & (F.length(c) > 0)


def missed_fetches(runs: DataFrame, locations: DataFrame, observations: DataFrame) -> DataFrame:
    """(daily run, usable location) pairs that landed no rows.

    Daily runs are numbered 0..R-1 in run order. For each location the runs
    it appears in are sorted, and the missing runs are the holes between
    them (and before the first and after the last), so the work grows with
    the present and missing pairs only; no run-by-location product is built.
    """
    landed = observations.select("run_id").distinct()
    daily = (
        resolve_ranges(runs).join(runs.select("run_id", "mode", F.col("start_date").alias("s_txt"), F.col("end_date").alias("e_txt")), "run_id")
        .where((F.col("status") == "ok") & (F.col("mode").isNull() | (F.col("mode") == "yesterday")))
        .where(~_given("s_txt") & ~_given("e_txt"))
        .join(landed, "run_id", "left_semi")
        .select("run_id", F.col("start_date").alias("date"))
    )
    indexed = contiguous_index(daily, "run_id")
    n_runs = F.lit(indexed.count())
    usable = usable_locations(locations).select("location_id")
    present = (
        observations.select("run_id", "location_id").distinct()
        .join(indexed.select("run_id", "idx"), "run_id")
        .join(usable, "location_id", "left_semi")
    )
    w = Window.partitionBy("location_id").orderBy("idx")
    holes_between = present.select(
        "location_id", (F.col("idx") + 1).alias("lo"), (F.lead("idx").over(w) - 1).alias("hi")
    ).where(F.col("hi").isNotNull())
    ends = present.groupBy("location_id").agg(F.min("idx").alias("first"), F.max("idx").alias("last"))
    before = ends.select("location_id", F.lit(0).alias("lo"), (F.col("first") - 1).alias("hi"))
    after = ends.select("location_id", (F.col("last") + 1).alias("lo"), (n_runs - 1).alias("hi"))
    never = usable.join(ends, "location_id", "left_anti").select(
        "location_id", F.lit(0).alias("lo"), (n_runs - 1).alias("hi")
    )
    holes = holes_between.unionByName(before).unionByName(after).unionByName(never).where(F.col("lo") <= F.col("hi"))
    missing = holes.select("location_id", F.explode(F.sequence("lo", "hi")).alias("idx"))
    return missing.join(indexed, "idx").select("run_id", "date", "location_id")


@job
def missed_daily_fetches(spark: SparkSession, tables: str) -> DataFrame:
    """Usable locations a landed daily run skipped, with the day to backfill."""
    return missed_fetches(
        read_table(spark, tables, "fetch_runs"), read_table(spark, tables, "locations"), read_observations(spark, tables)
    )


# ---------------------------------------------------------------- master


def _named_master(master: DataFrame) -> DataFrame:
    return master.where(F.col("city").isNotNull() & F.col("date").isNotNull())


def gaps(master: DataFrame) -> DataFrame:
    """Maximal runs of missing dates strictly inside each city's observed span."""
    days = _named_master(master).select("city", "date").distinct()
    nxt = F.lead("date").over(Window.partitionBy("city").orderBy("date"))
    g = days.withColumn("_next", nxt).where(F.datediff("_next", "date") > 1)
    return g.select(
        "city",
        F.date_add("date", 1).alias("gap_start"),
        F.date_sub("_next", 1).alias("gap_end"),
        (F.datediff("_next", "date") - 1).alias("missing_days"),
    )


@job
def coverage_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Stretches of missing days inside each city's observed period."""
    return gaps(read_table(spark, tables, "weather_master"))


MAX_BACKFILL_DAYS = 366


def backfill(master: DataFrame, locations: DataFrame, max_days: int = MAX_BACKFILL_DAYS) -> DataFrame:
    """Range requests covering each gap, cut into pieces of at most ``max_days``,
    one per piece and usable location of the gap's city."""
    g = gaps(master)
    pieces = g.select(
        "city", "gap_start", "gap_end",
        F.explode(F.sequence(F.lit(0), F.floor((F.col("missing_days") - 1) / max_days).cast("int"))).alias("i"),
    )
    start = F.date_add("gap_start", F.col("i") * max_days)
    pieces = pieces.withColumn("start_date", start).withColumn(
        "end_date", F.least(F.date_add("start_date", max_days - 1), F.col("gap_end"))
    )
    loc = usable_locations(locations).select("location_id", "city")
    return pieces.join(loc, "city").select(
        "location_id", "city", "start_date", "end_date",
        (F.datediff("end_date", "start_date") + 1).alias("days"),
    )


@job
def backfill_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Range requests, at most a year each, that would fill the master's gaps."""
    return backfill(read_table(spark, tables, "weather_master"), read_table(spark, tables, "locations"))


def quality_by_city(master: DataFrame) -> DataFrame:
    """Missing and NaN measure counts per city."""
    def missing(c):
        return F.count(F.when(F.col(c).isNull() | F.isnan(c), F.lit(1)))

    nan_total = sum((F.when(F.isnan(m), F.lit(1)).otherwise(F.lit(0)) for m in MEASURES), F.lit(0))
    return master.where(F.col("city").isNotNull()).groupBy("city").agg(
        F.count(F.lit(1)).alias("rows"),
        missing("temp_mean_c").alias("null_temp_mean"),
        missing("precipitation_sum_mm").alias("null_precip"),
        F.sum(nan_total).cast("long").alias("nan_values"),
        F.count(F.when(F.col("ingested_at_utc").isNull(), F.lit(1))).alias("null_stamps"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


@job
def data_quality_by_city(spark: SparkSession, tables: str) -> DataFrame:
    """Missing and not-a-number measure counts per city in the master."""
    return quality_by_city(read_table(spark, tables, "weather_master"))


def contradictions(master: DataFrame) -> DataFrame:
    """Rows whose minimum, mean and maximum temperatures contradict each other."""
    m = measures_without_nan(master)
    lo, mid, hi = F.col("temp_min_c"), F.col("temp_mean_c"), F.col("temp_max_c")
    problem = (
        F.when(lo > mid, F.lit("min_above_mean"))
        .when(mid > hi, F.lit("mean_above_max"))
        .when(lo > hi, F.lit("min_above_max"))
    )
    return m.select("date", "city", "temp_min_c", "temp_mean_c", "temp_max_c", problem.alias("problem")).where(
        F.col("problem").isNotNull()
    )


@job
def inconsistent_temperatures(spark: SparkSession, tables: str) -> DataFrame:
    """Master rows whose min, mean and max temperatures contradict each other."""
    return contradictions(read_table(spark, tables, "weather_master"))


def size_by_year(master: DataFrame) -> DataFrame:
    """Rows, distinct cities and date span per calendar year."""
    return master.where(F.col("date").isNotNull()).groupBy(F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("city").alias("cities"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


@job
def rows_per_year(spark: SparkSession, tables: str) -> DataFrame:
    """Master size per calendar year, for year-partitioned storage planning."""
    return size_by_year(read_table(spark, tables, "weather_master"))


# --------------------------------------------------------- configuration


def name_collisions(locations: DataFrame) -> DataFrame:
    """Cleaned place names held by two or more configured locations."""
    clean = clean_locations(locations).where(F.col("city").isNotNull())
    g = clean.groupBy("city").agg(
        F.count(F.lit(1)).alias("n_locations"),
        F.count_distinct("country").alias("n_countries"),
        F.array_sort(F.collect_list("location_id")).alias("location_ids"),
    )
    return g.where(F.col("n_locations") >= 2)


@job
def same_name_collisions(spark: SparkSession, tables: str) -> DataFrame:
    """Place names shared by several configured locations."""
    return name_collisions(read_table(spark, tables, "locations"))


NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def coordinate_drift(payloads: DataFrame, locations: DataFrame, tolerance: float = 0.1) -> DataFrame:
    """Coordinates a usable response reports versus the configured ones."""
    ok = classify(payloads).where(F.col("outcome") == "ok")
    v = F.try_parse_json("body")

    def number(member):
        m = F.try_variant_get(v, f"$.{member}", "variant")
        return F.when(F.schema_of_variant(m).rlike(NUMERIC_VARIANT), F.try_variant_get(m, "$", "double"))

    body = ok.select("payload_id", "location_id", number("latitude").alias("body_latitude"), number("longitude").alias("body_longitude"))
    cfg = usable_locations(locations).select("location_id", F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"))
    j = body.join(cfg, "location_id")
    lat_diff = F.abs(F.col("body_latitude") - F.col("_lat"))
    lon_diff = F.abs(F.col("body_longitude") - F.col("_lon"))
    drifted = F.coalesce(lat_diff > tolerance, F.lit(False)) | F.coalesce(lon_diff > tolerance, F.lit(False))
    return j.select(
        "payload_id", "location_id", "body_latitude", "body_longitude",
        lat_diff.alias("lat_diff"), lon_diff.alias("lon_diff"), drifted.alias("drifted"),
    )


@job
def payload_coordinate_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Reported versus configured coordinates of every usable response."""
    return coordinate_drift(read_table(spark, tables, "payloads"), read_table(spark, tables, "locations"))


def schema_drift(payloads: DataFrame) -> DataFrame:
    """Per daily variable name: usable responses carrying it and not."""
    ok = classify(payloads).where(F.col("outcome") == "ok").select(
        "payload_id", F.try_variant_get(F.try_parse_json("body"), "$.daily", "map<string,variant>").alias("d")
    )
    total = ok.count()
    carried = (
        ok.select("payload_id", F.explode(F.map_keys("d")).alias("variable"))
        .where(F.col("variable") != "time")
        .groupBy("variable")
        .agg(F.count_distinct("payload_id").alias("payloads_with"))
    )
    spark = payloads.sparkSession
    expected = spark.createDataFrame([(name, True) for name in DAILY_VARIABLES], "variable string, expected boolean")
    j = carried.join(expected, "variable", "full")
    with_n = F.coalesce(F.col("payloads_with"), F.lit(0)).cast("long")
    return j.select(
        "variable",
        F.coalesce(F.col("expected"), F.lit(False)).alias("expected"),
        with_n.alias("payloads_with"),
        (F.lit(total).cast("long") - with_n).alias("payloads_without"),
    )


@job
def payload_schema_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Which daily variables usable responses carry, expected or new."""
    return schema_drift(read_table(spark, tables, "payloads"))


# Reference SQL (DuckDB) ------------------------------------------------------


def _nan_free(cols):
    return ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" if c in MEASURES else c for c in cols)


LATEST_PER_LOCATION_SQL = f"""
SELECT date, location_id, {_nan_free([c for c in OBSERVATION_COLUMNS if c not in ('date', 'location_id')])}
FROM (SELECT *, row_number() OVER (PARTITION BY date, location_id
        ORDER BY (ingested_at_utc IS NULL) DESC, ingested_at_utc DESC, run_id DESC) AS rn
      FROM observations) WHERE rn = 1
"""

CONFLICTING_REVISIONS_SQL = f"""
WITH o AS (SELECT date, location_id, {_nan_free(MEASURES)} FROM observations)
SELECT date, location_id, count(*) AS n_rows,
       count(DISTINCT ({', '.join(f"coalesce(CAST({m} AS VARCHAR), '~')" for m in MEASURES)})) AS n_versions,
       max(temp_mean_c) - min(temp_mean_c) AS max_temp_mean_spread
FROM o GROUP BY date, location_id
HAVING count(DISTINCT ({', '.join(f"coalesce(CAST({m} AS VARCHAR), '~')" for m in MEASURES)})) >= 2
"""

DUPLICATE_ROWS_BY_RUN_SQL = f"""
SELECT run_id, sum(n) AS n_rows, sum(n) - count(*) AS n_copies
FROM (SELECT {', '.join(OBSERVATION_COLUMNS)}, count(*) AS n FROM observations GROUP BY ALL)
GROUP BY run_id
"""

LATE_ARRIVAL_PROFILE_SQL = """
SELECT run_id, count(*) AS rows, count(*) FILTER (WHERE ingested_at_utc IS NULL) AS null_stamps,
       CAST(min(CAST(ingested_at_utc AS DATE) - date) AS INTEGER) AS min_late_days,
       CAST(max(CAST(ingested_at_utc AS DATE) - date) AS INTEGER) AS max_late_days,
       count(*) FILTER (WHERE CAST(ingested_at_utc AS DATE) - date > 30) AS rows_over_30_days,
       count(*) FILTER (WHERE CAST(ingested_at_utc AS DATE) - date < 0) AS rows_before_date
FROM observations GROUP BY run_id
"""

CITY_SPELLING_VARIANTS_SQL = """
WITH n AS (SELECT city, count(*) AS n FROM observations WHERE city IS NOT NULL GROUP BY city)
SELECT nfc_normalize(city) AS city_nfc, count(*) AS n_variants,
       list_sort(list(city)) AS variants, sum(n) AS rows
FROM n GROUP BY 1 HAVING count(*) >= 2
"""

COVERAGE_GAPS_SQL = """
SELECT city, date + 1 AS gap_start, nxt - 1 AS gap_end, CAST(nxt - date - 1 AS INTEGER) AS missing_days
FROM (SELECT city, date, lead(date) OVER (PARTITION BY city ORDER BY date) AS nxt
      FROM (SELECT DISTINCT city, date FROM weather_master WHERE city IS NOT NULL AND date IS NOT NULL))
WHERE nxt - date > 1
"""

DATA_QUALITY_BY_CITY_SQL = f"""
SELECT city, count(*) AS rows,
       count(*) FILTER (WHERE temp_mean_c IS NULL OR isnan(temp_mean_c)) AS null_temp_mean,
       count(*) FILTER (WHERE precipitation_sum_mm IS NULL OR isnan(precipitation_sum_mm)) AS null_precip,
       CAST(sum({' + '.join(f"CASE WHEN isnan({m}) THEN 1 ELSE 0 END" for m in MEASURES)}) AS BIGINT) AS nan_values,
       count(*) FILTER (WHERE ingested_at_utc IS NULL) AS null_stamps,
       min(date) AS first_date, max(date) AS last_date
FROM weather_master WHERE city IS NOT NULL GROUP BY city
"""

INCONSISTENT_TEMPERATURES_SQL = """
SELECT * FROM (
  SELECT date, city, tn AS temp_min_c, tm AS temp_mean_c, tx AS temp_max_c,
         CASE WHEN tn > tm THEN 'min_above_mean' WHEN tm > tx THEN 'mean_above_max'
              WHEN tn > tx THEN 'min_above_max' END AS problem
  FROM (SELECT date, city,
               CASE WHEN isnan(temp_min_c) THEN NULL ELSE temp_min_c END AS tn,
               CASE WHEN isnan(temp_mean_c) THEN NULL ELSE temp_mean_c END AS tm,
               CASE WHEN isnan(temp_max_c) THEN NULL ELSE temp_max_c END AS tx
        FROM weather_master))
WHERE problem IS NOT NULL
"""

ROWS_PER_YEAR_SQL = """
SELECT CAST(year(date) AS INTEGER) AS year, count(*) AS rows, count(DISTINCT city) AS cities,
       min(date) AS first_date, max(date) AS last_date
FROM weather_master WHERE date IS NOT NULL GROUP BY 1
"""

BACKFILL_REQUESTS_SQL = f"""
WITH g AS ({COVERAGE_GAPS_SQL}),
l AS (SELECT location_id, city FROM ({{locations}}) WHERE problem IS NULL),
p AS (SELECT city, gap_start, gap_end, unnest(range(0, CAST((missing_days - 1) // 366 + 1 AS BIGINT))) AS i FROM g),
q AS (SELECT city, CAST(gap_start + CAST(i * 366 AS INTEGER) AS DATE) AS start_date, gap_end FROM p)
SELECT l.location_id, q.city, q.start_date, least(CAST(q.start_date + 365 AS DATE), q.gap_end) AS end_date,
       CAST(least(CAST(q.start_date + 365 AS DATE), q.gap_end) - q.start_date + 1 AS INTEGER) AS days
FROM q JOIN l USING (city)
"""

SAME_NAME_COLLISIONS_SQL = """
SELECT city, count(*) AS n_locations, count(DISTINCT country) AS n_countries,
       list_sort(list(location_id)) AS location_ids
FROM ({locations}) WHERE city IS NOT NULL GROUP BY city HAVING count(*) >= 2
"""

MISSED_DAILY_FETCHES_SQL = """
WITH r AS ({runs}),
d AS (
  SELECT r.run_id, r.start_date AS date FROM r JOIN fetch_runs f USING (run_id)
  WHERE r.status = 'ok' AND (f.mode IS NULL OR f.mode = 'yesterday')
    AND NOT (f.start_date IS NOT NULL AND length(f.start_date) > 0)
    AND NOT (f.end_date IS NOT NULL AND length(f.end_date) > 0)
    AND r.run_id IN (SELECT run_id FROM observations)),
l AS (SELECT location_id FROM ({locations}) WHERE problem IS NULL)
SELECT d.run_id, d.date, l.location_id FROM d CROSS JOIN l
WHERE NOT EXISTS (SELECT 1 FROM observations o WHERE o.run_id = d.run_id AND o.location_id = l.location_id)
"""

PAYLOAD_COORDINATE_DRIFT_SQL = """
WITH c AS (SELECT * FROM ({classified}) WHERE outcome = 'ok'),
b AS (
  SELECT payload_id, location_id,
         CASE WHEN json_type(body, '$.latitude') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
              THEN CAST(json_extract(body, '$.latitude') AS DOUBLE) END AS body_latitude,
         CASE WHEN json_type(body, '$.longitude') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
              THEN CAST(json_extract(body, '$.longitude') AS DOUBLE) END AS body_longitude
  FROM c),
l AS (SELECT location_id, latitude, longitude FROM ({locations}) WHERE problem IS NULL)
SELECT payload_id, location_id, body_latitude, body_longitude,
       abs(body_latitude - l.latitude) AS lat_diff, abs(body_longitude - l.longitude) AS lon_diff,
       coalesce(abs(body_latitude - l.latitude) > 0.1, false) OR coalesce(abs(body_longitude - l.longitude) > 0.1, false)
         AS drifted
FROM b JOIN l USING (location_id)
"""

PAYLOAD_SCHEMA_DRIFT_SQL = """
WITH c AS (SELECT payload_id, body FROM ({classified}) WHERE outcome = 'ok'),
k AS (SELECT payload_id, unnest(json_keys(body, '$.daily')) AS variable FROM c),
w AS (SELECT variable, count(DISTINCT payload_id) AS payloads_with FROM k WHERE variable <> 'time' GROUP BY 1),
e AS (SELECT unnest(['temperature_2m_mean', 'temperature_2m_max', 'temperature_2m_min', 'apparent_temperature_mean',
                     'precipitation_sum', 'rain_sum', 'snowfall_sum', 'wind_speed_10m_max']) AS variable, true AS expected)
SELECT variable, coalesce(expected, false) AS expected, coalesce(payloads_with, 0) AS payloads_with,
       (SELECT count(*) FROM c) - coalesce(payloads_with, 0) AS payloads_without
FROM w FULL JOIN e USING (variable)
"""


def _bind_sql():
    from climate_spark.plans import ingest

    parts = {"locations": ingest.LOAD_LOCATIONS_SQL, "runs": ingest.RESOLVE_RUN_RANGES_SQL, "classified": ingest.CLASSIFIED_SQL}
    out = {}
    for name in ["BACKFILL_REQUESTS_SQL", "SAME_NAME_COLLISIONS_SQL", "MISSED_DAILY_FETCHES_SQL",
                 "PAYLOAD_COORDINATE_DRIFT_SQL", "PAYLOAD_SCHEMA_DRIFT_SQL"]:
        out[name] = globals()[name].format(**parts)
    globals().update(out)


_bind_sql()

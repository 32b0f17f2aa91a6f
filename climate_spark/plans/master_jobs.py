"""Jobs that maintain the master and the by-date folder.

* ``upsert_master``: fold landed observations into the master, latest wins;
* ``upsert_change_log``: what an upsert does to each touched day and city;
* ``master_as_of_run``: the master as it stood right after a given run;
* ``write_daily_partitions``: the by-date folder after every run replaced
  the dates it fetched;
* ``pack_daily_partitions``: the same with old months packed into one folder each;
* ``recover_master``: a lost master rebuilt from that folder;
* ``partition_master_mismatch``: days where that folder and the merged
  master disagree on the cities they hold;
* ``master_csv_round_trip``: export the master as text and read it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climate_spark.operators.merge import merge_latest
from climate_spark.plans.reports import MERGED_MASTER_SQL
from climate_spark.schema import MASTER_COLUMNS, OBSERVATION_COLUMNS
from climate_spark.session import fresh_folder, job
from climate_spark.sources import daily_folder
from climate_spark.sources.csv_text import read_master_csv, write_master_csv
from climate_spark.sources.master_store import MasterStore
from climate_spark.sources.packed_dates import PackedDates
from climate_spark.sources.tables import read_observations, read_table


def upsert_into_store(spark: SparkSession, master: DataFrame, new_rows: DataFrame, out: str) -> DataFrame:
    """Fold ``new_rows`` into the store at ``out/master``, which starts from
    ``master`` if it doesn't exist yet, and return the stored master."""
    store = MasterStore(spark, f"{out}/master")
    store.upsert(new_rows, master)
    return store.read()


@job
def upsert_master(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """weather_master with the landed observations merged in, written as a
    table of its own. Neither the input nor an earlier version is overwritten."""
    out = out or fresh_folder(spark, "upsert")
    return upsert_into_store(
        spark, read_table(spark, tables, "weather_master"), read_observations(spark, tables), out
    )


def change_log(master: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Per (date, city) of ``new_rows``: insert, update or stale, the winning
    run and the number of new rows for the key."""
    counts = new_rows.groupBy("date", "city").agg(F.count(F.lit(1)).alias("new_rows"))
    touched = master.join(counts.select("date", "city"), ["date", "city"], "left_semi")
    winners = merge_latest(touched, new_rows, keep_provenance=True).select("date", "city", "landed", "run_id")
    had = master.select("date", "city").distinct().withColumn("_had", F.lit(True))
    joined = counts.join(winners, ["date", "city"]).join(had, ["date", "city"], "left")
    action = (
        F.when(F.col("_had").isNull(), F.lit("insert"))
        .when(F.col("landed"), F.lit("update"))
        .otherwise(F.lit("stale"))
    )
    return joined.select(
        "date", "city", action.alias("action"),
        F.when(F.col("landed"), F.col("run_id")).alias("winner_run_id"), "new_rows",
    )


@job
def upsert_change_log(spark: SparkSession, tables: str) -> DataFrame:
    """What merging the landed observations does to each day and city they touch."""
    return change_log(read_table(spark, tables, "weather_master"), read_observations(spark, tables))


def default_as_of_run(observations: DataFrame) -> int:
    """A mid-history snapshot point: halfway between the first and last landed run."""
    row = observations.agg(F.min("run_id").alias("lo"), F.max("run_id").alias("hi")).first()
    return (row.lo + row.hi) // 2


@job
def master_as_of_run(spark: SparkSession, tables: str, run_id: int | None = None) -> DataFrame:
    """The master as it stood right after run ``run_id``: weather_master merged
    with the observations of runs up to it (default: a mid-history run)."""
    obs = read_observations(spark, tables)
    r = default_as_of_run(obs) if run_id is None else run_id
    return merge_latest(read_table(spark, tables, "weather_master"), obs.where(F.col("run_id") <= F.lit(r)))


@job
def write_daily_partitions(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Write the by-date folder from the landed observations and return its
    contents: for each date, the rows of the largest run holding that date."""
    folder = out or fresh_folder(spark, "daily")
    daily_folder.apply_runs(spark, read_observations(spark, tables), folder)
    return daily_folder.read_folder(spark, folder)


@job
def pack_daily_partitions(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Write the landed observations by date, pack the old months before the last
    run comes, and return what a reader then finds: the same rows as without packing."""
    packed = PackedDates(spark, out or fresh_folder(spark, "packed"))
    rows = read_observations(spark, tables)
    last = rows.agg(F.max("run_id")).first()[0]
    packed.apply_runs(rows.where(F.col("run_id") < last))
    packed.pack()
    packed.apply_runs(rows.where(F.col("run_id") == last))
    return packed.read() if packed.exists() else rows.select(*OBSERVATION_COLUMNS)


def master_from_folder(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Write the master that the by-date folder's rows give to ``out``, which must
    not hold one, and return it."""
    store = MasterStore(spark, out)
    if store.exists():
        raise FileExistsError(f"there is a master at {out} already")
    store.upsert(daily_folder.read_folder(spark, folder))
    return store.read()


@job
def recover_master(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Rebuild a lost master from the by-date folder that the landed runs left.

    Rows that a later run replaced in the folder don't come back. Days that are
    only in the lost master's own history can't be recovered this way."""
    out = out or fresh_folder(spark, "recovered")
    daily_folder.apply_runs(spark, read_observations(spark, tables), f"{out}/daily")
    return master_from_folder(spark, f"{out}/daily", f"{out}/master")


def partition_mismatch(master: DataFrame, observations: DataFrame) -> DataFrame:
    """Keys of the merged master whose date has a partition lacking their city."""
    parts = daily_folder.rows_of_latest_run_per_date(observations).select("date", "city").distinct()
    dates = observations.select("date").distinct()
    merged = merge_latest(master, observations).select("date", "city")
    had = master.select("date", "city").distinct().withColumn("in_weather_master", F.lit(True))
    return (
        merged.join(dates, "date", "left_semi")
        .join(parts, ["date", "city"], "left_anti")
        .join(had, ["date", "city"], "left")
        .select("date", "city", F.coalesce("in_weather_master", F.lit(False)).alias("in_weather_master"))
    )


@job
def partition_master_mismatch(spark: SparkSession, tables: str) -> DataFrame:
    """Where the by-date folder and the merged master disagree on a day's cities."""
    return partition_mismatch(read_table(spark, tables, "weather_master"), read_observations(spark, tables))


@job
def master_csv_round_trip(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Export weather_master as CSV text and read it back by column name."""
    path = out or fresh_folder(spark, "master-csv")
    write_master_csv(read_table(spark, tables, "weather_master"), path)
    return read_master_csv(spark, path)


# Reference SQL (DuckDB) ------------------------------------------------------

_NAN_FREE = ", ".join(
    f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" if c.endswith(("_c", "_mm", "_cm", "_kmh")) else c
    for c in MASTER_COLUMNS
)

UPSERT_MASTER_SQL = f"SELECT {_NAN_FREE} FROM ({MERGED_MASTER_SQL})"

MASTER_AS_OF_RUN_SQL = UPSERT_MASTER_SQL.replace(
    "FROM observations",
    "FROM observations WHERE run_id <= (SELECT (min(run_id) + max(run_id)) // 2 FROM observations)",
)

UPSERT_CHANGE_LOG_SQL = f"""
WITH w AS (
  SELECT * FROM ({MERGED_MASTER_SQL})),
c AS (SELECT date, city, count(*) AS new_rows FROM observations GROUP BY 1, 2),
h AS (SELECT DISTINCT date, city FROM weather_master)
SELECT c.date, c.city,
       CASE WHEN h.city IS NULL THEN 'insert' WHEN w.landed THEN 'update' ELSE 'stale' END AS action,
       CASE WHEN w.landed THEN w.run_id END AS winner_run_id, c.new_rows
FROM c JOIN w USING (date, city) LEFT JOIN h USING (date, city)
"""

_DAILY_ROWS_SQL = """
SELECT o.* FROM observations o
JOIN (SELECT date, max(run_id) AS run_id FROM observations GROUP BY date) m USING (date, run_id)
"""

WRITE_DAILY_PARTITIONS_SQL = f"SELECT {', '.join(OBSERVATION_COLUMNS)} FROM ({_DAILY_ROWS_SQL})"

RECOVER_MASTER_SQL = f"""
SELECT {_NAN_FREE} FROM (
  SELECT *, row_number() OVER (PARTITION BY date, city ORDER BY (ingested_at_utc IS NULL) DESC, ingested_at_utc DESC, location_id DESC) AS rn
  FROM ({_DAILY_ROWS_SQL}))
WHERE rn = 1
"""

PARTITION_MASTER_MISMATCH_SQL = f"""
WITH p AS (SELECT DISTINCT date, city FROM ({_DAILY_ROWS_SQL})),
d AS (SELECT DISTINCT date FROM observations),
w AS (SELECT date, city FROM ({MERGED_MASTER_SQL})),
h AS (SELECT DISTINCT date, city FROM weather_master)
SELECT w.date, w.city, h.city IS NOT NULL AS in_weather_master
FROM w JOIN d USING (date)
LEFT JOIN p ON p.date = w.date AND p.city = w.city
LEFT JOIN h ON h.date = w.date AND h.city = w.city
WHERE p.city IS NULL
"""

MASTER_CSV_ROUND_TRIP_SQL = f"SELECT {_NAN_FREE} FROM weather_master"

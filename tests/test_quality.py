"""Master-maintenance and data-quality jobs against reference SQL."""

import pytest

from climate_spark.plans import master_jobs, quality
from tests.oracle import assert_same, duck

CASES = [
    (master_jobs.upsert_master, master_jobs.UPSERT_MASTER_SQL, ["date", "city"]),
    (master_jobs.master_as_of_run, master_jobs.MASTER_AS_OF_RUN_SQL, ["date", "city"]),
    (master_jobs.upsert_change_log, master_jobs.UPSERT_CHANGE_LOG_SQL, ["date", "city"]),
    (master_jobs.write_daily_partitions, master_jobs.WRITE_DAILY_PARTITIONS_SQL,
     ["date", "run_id", "location_id", "ingested_at_utc", "temp_mean_c", "temp_max_c"]),
    (master_jobs.partition_master_mismatch, master_jobs.PARTITION_MASTER_MISMATCH_SQL, ["date", "city"]),
    (master_jobs.master_csv_round_trip, master_jobs.MASTER_CSV_ROUND_TRIP_SQL, ["date", "city"]),
    (quality.latest_per_location, quality.LATEST_PER_LOCATION_SQL, ["date", "location_id"]),
    (quality.conflicting_revisions, quality.CONFLICTING_REVISIONS_SQL, ["date", "location_id"]),
    (quality.duplicate_rows_by_run, quality.DUPLICATE_ROWS_BY_RUN_SQL, ["run_id"]),
    (quality.late_arrival_profile, quality.LATE_ARRIVAL_PROFILE_SQL, ["run_id"]),
    (quality.city_spelling_variants, quality.CITY_SPELLING_VARIANTS_SQL, ["city_nfc"]),
    (quality.coverage_gaps, quality.COVERAGE_GAPS_SQL, ["city", "gap_start"]),
    (quality.data_quality_by_city, quality.DATA_QUALITY_BY_CITY_SQL, ["city"]),
    (quality.inconsistent_temperatures, quality.INCONSISTENT_TEMPERATURES_SQL, ["date", "city"]),
    (quality.rows_per_year, quality.ROWS_PER_YEAR_SQL, ["year"]),
    (quality.backfill_requests, quality.BACKFILL_REQUESTS_SQL, ["location_id", "start_date"]),
    (quality.same_name_collisions, quality.SAME_NAME_COLLISIONS_SQL, ["city"]),
    (quality.missed_daily_fetches, quality.MISSED_DAILY_FETCHES_SQL, ["run_id", "location_id"]),
    (quality.payload_coordinate_drift, quality.PAYLOAD_COORDINATE_DRIFT_SQL, ["payload_id"]),
    (quality.payload_schema_drift, quality.PAYLOAD_SCHEMA_DRIFT_SQL, ["variable"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd"])
def test_matches_sql(spark, request, which, job, sql, key):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), duck(folder, sql), key)


@pytest.mark.parametrize("which", ["sf_mid", "odd"])
def test_approx_active_cities_within_five_percent(spark, request, which):
    folder = request.getfixturevalue(which)
    exact = duck(folder, "SELECT date, count(*) AS rows, count(DISTINCT city) AS n FROM observations GROUP BY date")
    want = {r.date.date(): (r.rows, r.n) for r in exact.itertuples()}
    got = quality.approx_active_cities_per_day(spark, folder).collect()
    assert len(got) == len(want)
    for r in got:
        rows, n = want[r.date]
        assert r.rows == rows
        assert abs(r.approx_cities - n) <= -(-5 * n // 100)


def test_contiguous_index_across_buckets(spark):
    """Brute force: positions equal a sorted Python enumeration, odd ids included."""
    from climate_spark.operators.indexing import contiguous_index

    ids = [-7, 0, 3, 4, 5, 9, 10, 11, 2**40, 12, 13, 100, 101, 55, 56, 57, 58, 1, 2]
    df = spark.createDataFrame([(i, f"r{i}") for i in ids], "run_id bigint, tag string").repartition(3)
    for per_bucket in (None, 4, 1):
        got = {r.run_id: r.idx for r in contiguous_index(df, "run_id", rows_per_bucket=per_bucket).collect()}
        assert got == {v: k for k, v in enumerate(sorted(ids))}


def test_landed_rows_are_dealt_out_before_copies_are_counted(spark, odd):
    """Otherwise a reading task holds all different rows of its share."""
    plan = quality.duplicate_rows_by_run(spark, odd)._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("HashAggregate") < plan.rindex("Exchange hashpartitioning(run_id")

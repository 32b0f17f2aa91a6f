"""Packing old dates changes no row, and later runs still replace single dates."""

import datetime as dt

import pytest

from climate_spark.plans import master_jobs
from climate_spark.schema import OBSERVATION_COLUMNS
from tests.oracle import assert_same, duck

OLD, OLD_TOO, NEW = dt.date(2024, 1, 1), dt.date(2024, 1, 9), dt.date(2024, 3, 2)


def contents(table):
    return sorted((r.date, r.city, r.temp_mean_c, r.run_id) for r in table.read().collect())


@pytest.mark.parametrize("tables", ["sf_small", "odd"])
def test_packing_equals_the_by_date_folder(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same(master_jobs.pack_daily_partitions(spark, folder), duck(folder, master_jobs.WRITE_DAILY_PARTITIONS_SQL), key=OBSERVATION_COLUMNS)

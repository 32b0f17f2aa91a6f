"""Climate summaries against reference SQL on the test tables."""

import pytest

from climate_spark.plans import climate
from tests.oracle import assert_same, duck

CASES = [
    (climate.annual_climate_by_city, climate.ANNUAL_CLIMATE_BY_CITY_SQL, ["city", "year"]),
    (climate.frost_days_per_year, climate.FROST_DAYS_PER_YEAR_SQL, ["city", "year"]),
    (climate.annual_precip_trend, climate.ANNUAL_PRECIP_TREND_SQL, ["city"]),
    (climate.degree_days_monthly, climate.DEGREE_DAYS_MONTHLY_SQL, ["city", "year", "month"]),
    (climate.record_extremes, climate.RECORD_EXTREMES_SQL, ["city", "month"]),
    (climate.monthly_quantiles_exact, climate.MONTHLY_QUANTILES_EXACT_SQL, ["city", "month"]),
    (climate.feels_like_gap, climate.FEELS_LIKE_GAP_SQL, ["city", "month"]),
    (climate.monthly_wind_snow, climate.MONTHLY_WIND_SNOW_SQL, ["city", "month"]),
    (climate.wet_day_frequency, climate.WET_DAY_FREQUENCY_SQL, ["city", "month"]),
    (climate.country_monthly_rollup, climate.COUNTRY_MONTHLY_ROLLUP_SQL, ["level", "country", "month"]),
    (climate.daily_temperature_anomaly, climate.DAILY_TEMPERATURE_ANOMALY_SQL, ["date", "city"]),
    (climate.rolling_7day_mean_temp, climate.ROLLING_7DAY_MEAN_TEMP_SQL, ["date", "city"]),
    (climate.heat_wave_spells, climate.HEAT_WAVE_SPELLS_SQL, ["city", "start_date"]),
    (climate.longest_dry_spell, climate.LONGEST_DRY_SPELL_SQL, ["city", "year"]),
    (climate.snow_season, climate.SNOW_SEASON_SQL, ["city", "season_start_year"]),
    (climate.growing_season_length, climate.GROWING_SEASON_LENGTH_SQL, ["city", "year"]),
    (climate.gap_fill_temperature, climate.GAP_FILL_TEMPERATURE_SQL, ["city", "date"]),
    (climate.hottest_days_top_k, climate.HOTTEST_DAYS_TOP_K_SQL, ["city", "rank"]),
    (climate.daily_climate_normals, climate.DAILY_CLIMATE_NORMALS_SQL, ["city", "month", "day"]),
    (climate.climate_extremes_by_year, climate.CLIMATE_EXTREMES_BY_YEAR_SQL, ["city", "year"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd"])
def test_matches_sql(spark, request, which, job, sql, key):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), duck(folder, sql), key)


@pytest.mark.parametrize("which", ["sf_mid", "odd"])
def test_approx_quantiles_within_rank_bound(spark, request, which):
    folder = request.getfixturevalue(which)
    exact = duck(folder, climate._M + "SELECT city, month, list_sort(list(temp_max_c)) AS xs FROM m "
                 "WHERE temp_max_c IS NOT NULL GROUP BY city, month")
    values = {(r.city, r.month): list(r.xs) for r in exact.itertuples()}
    got = climate.monthly_quantiles_approx(spark, folder).collect()
    assert len(got) == len(values)
    for r in got:
        xs = values[(r.city, r.month)]
        n = len(xs)
        assert r.n_values == n
        for q, v in ((0.5, r.median_c), (0.9, r.p90_c)):
            assert v in xs
            lo = xs.index(v) + 1
            hi = n - xs[::-1].index(v)
            target = q * n
            distance = 0.0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))
            # The nearest observed rank is never more than half a rank away, and the
            # 1%-of-n bound must hold whenever some observed value can meet it.
            achievable = any(abs(k - target) <= 0.01 * n for k in range(1, n + 1))
            assert distance <= 0.5, (r.city, r.month, q, v, lo, hi, n)
            if achievable:
                assert distance <= 0.01 * n, (r.city, r.month, q, v, lo, hi, n)


def test_normals_are_summed_up_after_a_city_is_in_one_task(spark, odd):
    """Otherwise a reading task holds sums of nearly every row of its share."""
    plan = climate.daily_climate_normals(spark, odd)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1 and plan.rindex("HashAggregate") < plan.rindex("Exchange ")

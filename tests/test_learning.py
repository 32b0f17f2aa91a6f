"""Learning jobs checked by their laws and against brute force."""

import math

import pytest

from climate_spark.plans import learning


def test_nearest_exact_on_dense_and_spread_points(spark):
    import random

    from climate_spark.operators.neighbours import nearest

    rnd = random.Random(3)
    pts = [(f"p{i:03d}", *[rnd.gauss(0, 1) * (10 if i % 7 == 0 else 1) for _ in range(3)]) for i in range(120)]
    pts += [("dup_a", 0.0, 0.0, 0.0), ("dup_b", 0.0, 0.0, 0.0)]
    df = spark.createDataFrame(pts, "key string, a double, b double, c double")
    got = {}
    for r in nearest(df, "key", ["a", "b", "c"], 4).collect():
        got.setdefault(r.key, []).append((r.rank, r.neighbour))
    for key, *a in pts:
        want = sorted((math.dist(a, b), o) for o, *b in pts if o != key)[:4]
        assert [o for _, o in sorted(got[key])] == [o for _, o in want]


@pytest.mark.parametrize("which", ["sf_mid", "odd"])
def test_clusters_obey_nearest_centre_law(spark, request, which):
    folder = request.getfixturevalue(which)
    prof, cols = learning.monthly_profiles(
        learning.daily_rows(learning.read_master(spark, folder)), ["temp_mean_c", "precipitation_sum_mm"]
    )
    z = {r.city: [r[c] for c in cols] for r in learning.standardized(prof, cols).collect()}
    got = {r.city: (r.cluster, r.distance) for r in learning.climate_clusters(spark, folder).collect()}
    assert set(got) == set(z)
    assert len({c for c, _ in got.values()}) <= 8
    assert all(0 <= c < 8 for c, _ in got.values())
    centres = {}
    for city, (c, _) in got.items():
        centres.setdefault(c, []).append(z[city])
    centres = {c: [sum(col) / len(col) for col in zip(*members)] for c, members in centres.items()}
    for city, (c, d) in got.items():
        own = math.dist(z[city], centres[c])
        assert abs(own - d) < 1e-6
        assert all(own ** 2 <= math.dist(z[city], other) ** 2 + 1e-9 for other in centres.values())

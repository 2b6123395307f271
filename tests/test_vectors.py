import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, to_sorted_pandas, collect_rows
from threshfold.frames import create_local_df
from threshfold.functions.geo import haversine_km
from threshfold.operators import proximity
from threshfold.operators.batches import l2_normalize_rows
from threshfold.operators.proximity import with_nearest_distances


def make_clustered_vectors(spark, rng, n, noise=0.8):
    """Return vectors clustered by identity, their identity labels and their cosine similarity matrix.

    The data is skewed: one identity has about a third of the rows.
    """
    identity = np.where(rng.random(n) < 1 / 3, 0, rng.integers(1, n // 6, n))
    x = rng.normal(size=(n, 64))[identity] + noise * rng.normal(size=(n, 64))
    x[-20:] = x[-1]
    rows = zip(range(n), map(str, identity), x.tolist())
    df = create_local_df(spark, rows, "id long, identity string, vector array<double>")
    unit_vectors = x / np.linalg.norm(x, axis=1, keepdims=True)
    return df, identity, unit_vectors @ unit_vectors.T


def brute_force_top_k(similarities, k):
    return np.argsort(
        -np.round(similarities - 9 * np.eye(len(similarities)), 9),
        axis=1,
        kind="stable",
    )[:, :k]


def make_tight_clusters(spark, rng, n, dimensions=64):
    """Generate eight low-variance clusters with two identities each."""
    x = (
        rng.normal(size=(8, dimensions))[np.arange(n) % 8]
        + rng.normal(size=(n, dimensions)) / 25
    )
    rows = [(i, str(i % 16), vector) for i, vector in enumerate(x.tolist())]
    return create_local_df(
        spark, rows, "id long, identity string, vector array<double>"
    ), l2_normalize_rows(x)


def spy_on_calls(monkeypatch, module, name):
    """Patch a function with a spy and return the list that records the arguments of each call."""
    calls, original_fn = [], getattr(module, name)
    monkeypatch.setattr(
        module, name, lambda *args: calls.append(args) or original_fn(*args)
    )
    return calls


@pytest.mark.parametrize("limits", [{}, {"max_bytes": 0, "piece_rows": 150}])
def test_nearest_distances_match_brute_force(spark, random, limits):
    def sample_coords(n):
        return zip(
            random.normal(-17, 0.2, n), (random.normal(180, 0.2, n) + 180) % 360 - 180
        )

    edge_cases = [
        (900, "isle", 0.0, 0.0),
        (901, "isle", 95.0, 0.0),
        (902, "isle", None, 1.0),
        (903, "unmapped", 1.0, 1.0),
    ]
    point_rows = [
        (i, "isle", *coords) for i, coords in enumerate(sample_coords(500))
    ] + edge_cases
    points_df = create_local_df(
        spark, point_rows, "id long, region string, latitude double, longitude double"
    )
    place_rows = [("isle", "park", *coords) for coords in sample_coords(400)] + [
        ("isle", "mall", None, None)
    ]
    places_df = create_local_df(
        spark,
        place_rows,
        "region string, kind string, latitude double, longitude double",
    )
    actual_df = with_nearest_distances(
        points_df,
        places_df,
        "id",
        "region",
        "kind",
        {"park": 0.8, "mall": 2.0},
        **limits,
    )
    pairs_df = points_df.where("id <= 900").join(
        places_df.toDF("region", "kind", "lat", "lon"), "region"
    )
    expected_df = pairs_df.groupBy("id").agg(
        F.min(haversine_km("latitude", "longitude", "lat", "lon")).alias("dist_park_km")
    )
    assert_same_rows(
        collect_rows(actual_df.where("id <= 900").select(*expected_df.columns)),
        collect_rows(expected_df),
    )
    unmatched_df = actual_df.where("id > 900").select(
        "id", "dist_park_km", "dist_mall_km"
    )
    assert sorted(unmatched_df.collect()) == [
        (901, None, None),
        (902, None, None),
        (903, 0.8, 2.0),
    ]


def test_search_radius_expands_only_for_points_without_nearby_place(
    spark, random, monkeypatch
):
    homes, stops, malls = (
        random.uniform([50, -2], [54, 2], (n, 2)) for n in (300, 30_000, 3)
    )
    schema = "id long, region string, kind string, latitude double, longitude double"
    points_df = create_local_df(
        spark,
        [(i, "ab"[i < 20], None, *coords) for i, coords in enumerate(homes.tolist())],
        schema,
    )
    place_groups = [
        ("a", "stop", stops),
        ("b", "stop", stops[:9000]),
        ("b", "mall", malls),
    ]
    places_df = create_local_df(
        spark,
        [
            (0, *keys, *coords)
            for *keys, locations in place_groups
            for coords in locations.tolist()
        ],
        schema,
    )
    search_calls = spy_on_calls(monkeypatch, proximity, "_search_cells")
    defaults = {"stop": -1.0, "mall": -1.0}
    actual = to_sorted_pandas(
        with_nearest_distances(
            points_df, places_df, "id", "region", "kind", defaults, 0, 3000
        ),
        "id",
    )

    def min_distance_km(points, places):
        (lat, lon), (lats, lons) = (
            np.radians(points).T[:, :, None],
            np.radians(places).T,
        )
        haversines = (
            np.sin((lats - lat) / 2) ** 2
            + np.cos(lat) * np.cos(lats) * np.sin((lons - lon) / 2) ** 2
        )
        return 2 * 6371 * np.arcsin(np.sqrt(haversines.min(axis=1)))

    np.testing.assert_allclose(
        actual.dist_stop_km,
        [
            *min_distance_km(homes[:20], stops[:9000]),
            *min_distance_km(homes[20:], stops),
        ],
    )
    np.testing.assert_allclose(
        actual.dist_mall_km, [*min_distance_km(homes[:20], malls), *[-1] * 280]
    )
    assert search_calls[0][0].count() == 300 and 0 < search_calls[1][0].count() <= 20

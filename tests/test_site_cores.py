import numpy as np
import pytest

from rollgap.operators.nearest import with_site_core_distances
from tests.shuffles import find_shuffles_with_columns
from tests.tables import make_points_df, collect_sorted


def test_shuffles_one_distance_per_site_when_all_neighbours_share_its_tile(spark):
    xy = np.random.default_rng(0).random((1000, 2))
    result_df = with_site_core_distances(
        make_points_df(spark, xy).selectExpr("*", "1L AS weight"), 10
    )
    (distance_shuffle,) = find_shuffles_with_columns(result_df, "id", "buf")
    assert distance_shuffle.n_bytes < 40 * len(xy)
    expected = np.sort(np.linalg.norm(xy[:, None] - xy, axis=2))[:, 9]
    assert [
        core_distance for _, core_distance in collect_sorted(result_df, "id", "core")
    ] == pytest.approx(expected)

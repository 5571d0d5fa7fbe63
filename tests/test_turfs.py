import numpy as np

from rollgap.operators.turfs import _assign_initial_turfs
from tests.shuffles import find_shuffles_with_columns
from tests.tables import make_points_df, collect_sorted


def test_initial_turfs_for_regular_groups_use_one_shuffle_and_match_skewed_path(spark):
    xy = np.random.default_rng(0).integers(0, 25, (300, 2)).astype(float)
    points_df = make_points_df(spark, xy).selectExpr(
        "*", "if(id < 5, NULL, least(id % 5, 2)) AS grp"
    )
    regular_df = _assign_initial_turfs(points_df, 20, sorted_rows=300)
    assert len(find_shuffles_with_columns(regular_df)) == 1
    assert collect_sorted(regular_df) == collect_sorted(
        _assign_initial_turfs(points_df, 20, sorted_rows=100)
    )

"""Assertions for jobs whose results cannot be expressed in SQL. Each check takes the result and a ``ReferenceSql``."""

from __future__ import annotations

import json
import math
from fractions import Fraction
from functools import cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.plain_sql import ReferenceSql


def _table(plain: ReferenceSql, name: str) -> pd.DataFrame:
    return plain.table(name).to_pandas()


def _sorted_rows(df: pd.DataFrame) -> list[tuple]:
    return sorted(df.itertuples(index=False, name=None))


@cache
def _labelled_homes(plain: ReferenceSql) -> pd.DataFrame:
    homes = _table(plain, "unregistered_homes")[
        ["row_id", "cntyvtd", "oa_lon", "oa_lat"]
    ]
    if len(homes) < 20:
        return homes.assign(hdb_labels=-1)
    return homes.assign(
        hdb_labels=brute_force.hdbscan(
            homes[["oa_lon", "oa_lat"]].to_numpy(), homes.row_id.tolist(), 10
        )
    )


def _expected_clusters(plain: ReferenceSql):
    return _labelled_homes(plain).query("hdb_labels != -1").groupby("hdb_labels")


def _auc(labels: pd.Series, scores: pd.Series) -> float:
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    return (scores.rank()[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


def _folds_are_balanced(folds: pd.Series) -> bool:
    """Return whether every fold's size is within three standard deviations of one fifth of the rows."""
    return (
        np.abs(np.bincount(folds, minlength=5) - len(folds) / 5)
        <= 3 * math.sqrt(len(folds) * 4 / 25)
    ).all()


def _signed_area(ring: np.ndarray) -> float:
    x, y = (ring - ring[0]).T
    return (x[:-1] @ y[1:] - x[1:] @ y[:-1]) / 2


def cluster_unregistered_homes(found: pd.DataFrame, plain: ReferenceSql) -> None:
    assert _sorted_rows(found) == _sorted_rows(_labelled_homes(plain))


def cluster_sizes(found: pd.DataFrame, plain: ReferenceSql) -> None:
    expected = [
        (
            label,
            len(c),
            c.oa_lon.mean(),
            c.oa_lat.mean(),
            c.cntyvtd.nunique(),
            c.cntyvtd.mode().min(),
            len(c) > 80,
        )
        for label, c in _expected_clusters(plain)
    ]
    pd.testing.assert_frame_equal(
        pd.DataFrame(_sorted_rows(found)), pd.DataFrame(expected), rtol=1e-12
    )


def cluster_size_summary(found: pd.DataFrame, plain: ReferenceSql) -> None:
    labels = _labelled_homes(plain).hdb_labels
    sizes = _expected_clusters(plain).size()
    expected = (
        labels.nunique(),
        (labels == -1).sum(),
        sizes.max(),
        (sizes > 80).sum(),
        sizes.mean(),
        sizes.std(ddof=0),
    )
    assert _sorted_rows(found) == [pytest.approx(expected, nan_ok=True)]


def cluster_size_histogram(found: pd.DataFrame, plain: ReferenceSql) -> None:
    sizes = _expected_clusters(plain).size().to_numpy(float)
    n_bins = max(
        len(np.histogram_bin_edges(sizes, rule)) - 1 for rule in ("fd", "sturges")
    )
    counts, edges = np.histogram(sizes, n_bins)
    expected = [
        pytest.approx((i, *edges[i : i + 2], count)) for i, count in enumerate(counts)
    ]
    assert _sorted_rows(found) == (expected if len(sizes) else [])


def cluster_outlines(found: pd.DataFrame, plain: ReferenceSql) -> None:
    def to_exact_points(df: pd.DataFrame) -> list[tuple]:
        return [(Fraction(x), Fraction(y)) for x, y in df.to_numpy()]

    def cross_product(a, b, c) -> Fraction:
        return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])

    assert set(found.hdb_labels) == set(_expected_clusters(plain).groups)
    for label, cluster in _expected_clusters(plain):
        hull = found[found.hdb_labels == label].sort_values("vertex_no")
        vertices, homes = to_exact_points(hull[["lon", "lat"]]), to_exact_points(
            cluster[["oa_lon", "oa_lat"]]
        )
        assert list(hull.vertex_no) == list(range(len(set(vertices))))
        assert (
            vertices[0] == min(homes)
            and max(homes) in vertices
            and set(vertices) <= set(homes)
        )
        for a, b in pairwise([*vertices, vertices[0]]):
            assert all(cross_product(a, b, home) >= 0 for home in homes)
            assert all(
                cross_product(a, b, vertex) > 0
                for vertex in vertices
                if vertex not in (a, b)
            )


def reachability_spanning_tree(found: pd.DataFrame, plain: ReferenceSql) -> None:
    homes = _table(plain, "eligible_homes").sort_values("row_id")
    assert len(found) == (len(homes) - 1 if len(homes) >= 10 else 0)
    index_by_id = {row_id: i for i, row_id in enumerate(homes.row_id)}
    if edges := [
        (index_by_id[a], index_by_id[b], weight) for a, b, weight in _sorted_rows(found)
    ]:
        brute_force.assert_reachability_tree(
            edges, homes[["oa_lon", "oa_lat"]].to_numpy(), 10
        )


def canvass_turfs(found: pd.DataFrame, plain: ReferenceSql) -> None:
    homes = _table(plain, "unregistered_homes")
    assert _sorted_rows(found[["row_id", "cntyvtd"]]) == _sorted_rows(
        homes[["row_id", "cntyvtd"]]
    )
    for _, precinct in (
        found.merge(homes).rename(columns={"row_id": "id"}).groupby("cntyvtd")
    ):
        brute_force.assert_converged_turfs(precinct, 80)


def export_boundary_geojson(found: pd.DataFrame, plain: ReferenceSql) -> None:
    export_filter = "layer == 'precinct' or layer == 'district' and feature_id in ('4810', '4821', '4825')"
    expected = _table(plain, "prepare_boundaries").query(export_filter)
    assert len(found) == len(expected) == len(joined := found.merge(expected))
    for row in joined.itertuples():
        feature = json.loads(row.feature)
        assert feature["properties"] == {
            "layer": row.layer,
            "feature_id": row.feature_id,
        }
        assert (
            feature["geometry"]["type"] == row.geometry_type
            and row.geometry_type.lower() == row.kind
        )
        coordinates = feature["geometry"]["coordinates"]
        polygons = [coordinates] if row.kind == "polygon" else coordinates
        rings = [
            (ring_index, np.array(ring))
            for polygon in polygons
            for ring_index, ring in enumerate(polygon)
        ]
        assert all(
            (ring[0] == ring[-1]).all()
            and (_signed_area(ring) > 0) == (ring_index == 0)
            for ring_index, ring in rings
        )
        positions = np.concatenate([ring for _, ring in rings])
        assert row.n_rings == len(rings) == len(polygons) + row.n_holes
        assert row.n_positions == len(positions) == row.n_vertices
        extent = [*positions.min(axis=0), *positions.max(axis=0)]
        assert extent == pytest.approx(
            [row.min_lon, row.min_lat, row.max_lon, row.max_lat], abs=1e-9
        )


def precinct_district_shares(found: pd.DataFrame, plain: ReferenceSql) -> None:
    """Check the area shares against an independent scanline estimate of each precinct-district overlap."""

    def scanline_intervals(edges: np.ndarray, y: float) -> np.ndarray:
        x1, y1, x2, y2 = edges[(edges[:, 1] > y) != (edges[:, 3] > y)].T
        return np.sort(x1 + (y - y1) * (x2 - x1) / (y2 - y1)).reshape(-1, 2)

    def load_feature_edges(layer: str) -> dict[str, np.ndarray]:
        edges = _table(plain, "grid_edges").query(f"layer == '{layer}'").dropna()
        return {
            feature_id: rows[["x1", "y1", "x2", "y2"]].to_numpy()
            for feature_id, rows in edges.groupby("feature_id")
        }

    shares = {(p, d): share for p, d, share in _sorted_rows(found)}
    districts = load_feature_edges("district")
    assert all(0 < share <= 1 for share in shares.values())
    for precinct, edges in load_feature_edges("precinct").items():
        south, north = edges[:, 1].min(), edges[:, 1].max()
        scanlines = {
            y: scanline_intervals(edges, y)
            for y in np.linspace(south, north, 401)[1::2]
        }
        total_length = sum(np.diff(intervals).sum() for intervals in scanlines.values())
        for district, boundary in districts.items():
            boundary = boundary[
                (boundary[:, 1::2].max(axis=1) >= south)
                & (boundary[:, 1::2].min(axis=1) <= north)
            ]
            pairs = (
                [
                    (intervals[:, None], scanline_intervals(boundary, y))
                    for y, intervals in scanlines.items()
                ]
                if len(boundary)
                else []
            )
            overlap_length = sum(
                (np.minimum(a[..., 1], b[:, 1]) - np.maximum(a[..., 0], b[:, 0]))
                .clip(0)
                .sum()
                for a, b in pairs
            )
            assert shares.get((precinct, district), 0) == pytest.approx(
                overlap_length / total_length, abs=0.005
            )


def approx_distinct_voter_addresses(found: pd.DataFrame, plain: ReferenceSql) -> None:
    voters = _table(plain, "keyed_voters")
    groups = {
        ("all", ""): voters,
        **{("county", name): rows for name, rows in voters.groupby("vf_countyname")},
    }
    assert len(found) == len(groups)
    for grain, county, n_records, *estimates in _sorted_rows(found):
        rows = groups[grain, county]
        assert n_records == len(rows)
        assert estimates == pytest.approx(
            [rows.vf_street_address.nunique(), rows.vf_voter_file_vanid.nunique()],
            0.05,
            2,
        )


def approx_crowded_addresses(found: pd.DataFrame, plain: ReferenceSql) -> None:
    counts = _table(plain, "keyed_voters").vf_street_address.value_counts()
    error_bound = counts.sum() / 20_000
    assert (
        set(counts[counts >= 2 * error_bound].index)
        <= set(found.vf_street_address)
        <= set(counts[counts >= error_bound].index)
    )
    assert all(
        abs(estimate - counts[key]) <= error_bound
        for key, estimate in _sorted_rows(found)
    )


def approx_cross_zip_matches(found: pd.DataFrame, plain: ReferenceSql) -> None:
    voters = _table(plain, "leftover_voters")[
        ["vf_streetno", "vf_zip5", "vf_street_address"]
    ].drop_duplicates()
    candidates = voters.merge(
        _table(plain, "selected_addresses"), left_on="vf_streetno", right_on="oa_number"
    )
    expected_pairs = {
        (key, row_id, address, score)
        for key, row_id, address in candidates.query("vf_zip5 != oa_postcode")[
            found.columns[:3]
        ].to_numpy()
        if (score := brute_force.ratio(key, address.upper())) >= 0.867
    }
    assert _sorted_rows(found) == sorted(expected_pairs)


def learn_match_model(found: pd.DataFrame, plain: ReferenceSql) -> None:
    reviews = (
        plain.query("SELECT * FROM match_reviews")
        .to_pandas()
        .merge(_table(plain, "score_address_pairs"))
    )
    scored = found.merge(reviews.drop(columns="is_same"))
    folds = scored.groupby(["voter_key", "address_key"]).fold
    assert len(scored) == len(reviews) and scored.probability.between(0, 1).all()
    assert (folds.nunique() == 1).all() and _folds_are_balanced(folds.first())
    labelled = scored.dropna(subset="is_same")
    labels = labelled.is_same.astype(bool)
    if min(labels.sum(), (~labels).sum()) >= 200:
        assert _auc(labels, labelled.probability) > _auc(labels, labelled.fuzzy_score)


def predict_residential(found: pd.DataFrame, plain: ReferenceSql) -> None:
    addresses = _table(plain, "prepare_addresses")
    scored = found.merge(addresses).merge(
        _table(plain, "service_answers"),
        left_on="oa_street_address",
        right_on="lookup_key",
    )
    assert len(scored) == len(addresses) and scored.probability.between(0, 1).all()
    assert _folds_are_balanced(scored.fold)
    assert list(scored.is_residential) == [
        {"Residential": True, "Commercial": False}.get(address_type)
        for address_type in scored.residential
    ]

    labelled = scored.dropna(subset="is_residential")
    labels = labelled.is_residential.astype(bool)
    street_suffixes = labelled.oa_street.map(lambda s: s.upper().split(" ")[-1])
    if min(labels.sum(), (~labels).sum()) >= 200:
        baseline = pd.concat(
            street_suffixes[holdout]
            .map(labels[~holdout].groupby(street_suffixes).mean())
            .fillna(labels[~holdout].mean())
            for holdout in (labelled.fold == fold for fold in range(5))
        )
        assert (
            _auc(labels, labelled.probability)
            >= _auc(labels, baseline[labels.index]) - 0.02
        )

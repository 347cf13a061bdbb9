"""Exact geospatial neighbour searches that avoid all-pairs comparisons in dense regions.

Points (see ``functions.geo.point``) are binned into 3D grid cells. Each cell is summarised by a bounding box and a
sample point, which give lower and upper bounds on the distance to its nearest point. These bounds resolve most cells.
Of the rest, sparse cells are compared point by point and dense cells are subdivided and re-evaluated.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contractflow.functions.geo import EARTH_RADIUS_KM, great_circle_km
from contractflow.operators.conform import union_by_name
from contractflow.operators.graph import connected_components
from contractflow.runtime import store, store_with_metrics

SPARSE_POINTS = 64

_AXES = "xyz"
# Subdivision factor per axis. A power of two, so that child cells nest exactly in floating point.
_ZOOM = 4
# Bounds are relaxed by this tolerance, so that rounding errors never prune a true neighbour.
_TOLERANCE_KM = 1e-9


def _axis_struct(template: str) -> str:
    return (
        "struct("
        + ", ".join(f"{template.format(axis=axis)} AS {axis}" for axis in _AXES)
        + ")"
    )


def _grid_cell(point: str, cell_size: float) -> str:
    return _axis_struct(f"floor({point}.{{axis}} / {cell_size!r}D)")


def _compute_bounding_boxes(points: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate each group's distinct points into a ``box`` struct with their count, a sample point and bounds."""
    min_corner = _axis_struct("min(point.{axis})")
    max_corner = _axis_struct("max(point.{axis})")
    return points.groupBy(*group_cols).agg(
        F.expr(
            f"struct(count(*) AS size, min(point) AS sample, {min_corner} AS low, {max_corner} AS high) AS box"
        )
    )


def _box_distance_km(min_corner: str, max_corner: str, box: str) -> str:
    """Build SQL for the Euclidean distance between two boxes, a lower bound on the great-circle distance."""
    squared_gaps = (
        f"pow(greatest({min_corner}.{axis} - {box}.high.{axis}, {box}.low.{axis} - {max_corner}.{axis}, 0D), 2)"
        for axis in _AXES
    )
    return f"sqrt({' + '.join(squared_gaps)}) - {_TOLERANCE_KM!r}D"


def _explode_nearby_cells(
    df: DataFrame, point: str, radius_km: float, output_col: str
) -> DataFrame:
    """Explode each row into the cells of size ``2 * radius_km`` within ``radius_km`` of its point (two per axis)."""
    for axis in _AXES:
        first_cell, last_cell = (
            f"floor(({point}.{axis} {sign} {radius_km!r}D) / {2 * radius_km!r}D)"
            for sign in "-+"
        )
        df = df.selectExpr(
            "*", f"explode(sequence({first_cell}, {last_cell})) AS _{axis}"
        )
    return df.selectExpr(
        "* EXCEPT (_x, _y, _z)", f"{_axis_struct('_{axis}')} AS {output_col}"
    )


def find_nearest_within_radius(
    queries: DataFrame,
    candidates: DataFrame,
    join_keys: Sequence[str],
    radius_km: float,
    max_sparse_points: int = SPARSE_POINTS,
) -> DataFrame:
    """Find the nearest candidate within the radius for each query ``point``, matching on ``join_keys``.

    Candidates are identified by ``offer``, and the lowest value breaks ties. The result has the join keys,
    ``point``, ``distance_km`` and ``offer``. Unmatched query points are omitted.
    """
    join_keys = list(join_keys)
    cell_size = 2 * float(radius_km)
    origins = queries.selectExpr(
        *join_keys, "point AS origin", f"{float(radius_km)!r}D AS reach"
    ).distinct()
    probes = _explode_nearby_cells(origins, "origin", float(radius_km), "parent")
    points = candidates.selectExpr("*", f"{_grid_cell('point', cell_size)} AS parent")
    match_dfs = []
    while True:
        points = store(
            points.join(
                probes.select(*join_keys, "parent").distinct(),
                [*join_keys, "parent"],
                "left_semi",
            )
            .groupBy(*join_keys, "parent", "point")
            .agg(F.expr("min(offer) AS offer"))
            .selectExpr("*", f"{_grid_cell('point', cell_size)} AS cube")
        )
        min_sample_distance = f"min({great_circle_km('origin', 'box.sample')}) OVER (PARTITION BY {', '.join(join_keys)}, origin)"
        is_dense = (
            f"box.size > {max_sparse_points}" if cell_size > _TOLERANCE_KM else "false"
        )
        candidate_cells, (dense_count,) = store_with_metrics(
            probes.join(
                _compute_bounding_boxes(points, [*join_keys, "parent", "cube"]),
                [*join_keys, "parent"],
            )
            .withColumn("reach", F.expr(f"least(reach, {min_sample_distance})"))
            .filter(f"{_box_distance_km('origin', 'origin', 'box')} <= reach")
            .selectExpr(
                *join_keys, "origin", "reach", "cube", f"{is_dense} AS crowded"
            ),
            "count_if(crowded)",
        )
        match_dfs.append(
            candidate_cells.filter("NOT crowded").join(points, [*join_keys, "cube"])
        )
        if not dense_count:
            break
        probes = candidate_cells.filter("crowded").selectExpr(
            *join_keys, "origin", "reach", "cube AS parent"
        )
        points = points.selectExpr(*join_keys, "point", "offer", "cube AS parent")
        cell_size = cell_size / _ZOOM
    return (
        union_by_name(*match_dfs)
        .selectExpr(
            *join_keys,
            "origin",
            f"{great_circle_km('origin', 'point')} AS distance_km",
            "offer",
        )
        .filter(f"distance_km <= {radius_km}")
        .groupBy(*join_keys, "origin")
        .agg(F.expr("min(struct(distance_km, offer)) AS best"))
        .selectExpr(*join_keys, "origin AS point", "best.*")
    )


def cluster_within_radius(
    df: DataFrame, radius_km: float, max_sparse_points: int = SPARSE_POINTS
) -> DataFrame:
    """Add a ``cluster`` id by single-linkage clustering of ``point``, linking points within the radius.

    A cell whose diagonal is within the radius is a clique, so connected components runs on cells rather than points.
    """
    chord_km = 2 * EARTH_RADIUS_KM * math.sin(radius_km / (2 * EARTH_RADIUS_KM))
    cell_size = (chord_km - _TOLERANCE_KM) / math.sqrt(3)
    binned_df = df.selectExpr("*", f"{_grid_cell('point', cell_size)} AS node")
    points = store(binned_df.select("node", "point").distinct())
    components = connected_components(
        _find_linked_clique_pairs(points, cell_size, radius_km, max_sparse_points)
    )
    return binned_df.join(components, "node", "left").selectExpr(
        *df.columns, "coalesce(root, node) AS cluster"
    )


def _find_linked_clique_pairs(
    points: DataFrame, cell_size: float, radius_km: float, max_sparse_points: int
) -> DataFrame:
    """Return the pairs of cliques connected by at least one pair of points within the radius."""

    def suffix_columns(df: DataFrame, suffix: str) -> DataFrame:
        return df.toDF(*(f"{name}_{suffix}" for name in df.columns))

    points = points.selectExpr("*", "node AS cube")
    boxes = _compute_bounding_boxes(points, ["node", "cube"])
    search_radius_km = radius_km + 2 * cell_size
    candidate_pairs = (
        _explode_nearby_cells(
            suffix_columns(boxes, "a"), "box_a.sample", search_radius_km, "block"
        )
        .join(
            suffix_columns(boxes, "b").selectExpr(
                "*", f"{_grid_cell('box_b.sample', 2 * search_radius_km)} AS block"
            ),
            "block",
        )
        .filter("node_a < node_b")
    )
    edge_cols, edge_dfs = ["node_a", "node_b"], []
    while True:
        is_linked = f"{great_circle_km('box_a.sample', 'box_b.sample')} <= {radius_km}"
        is_dense = (
            f"box_a.size > {max_sparse_points**2} / box_b.size"
            if cell_size > _TOLERANCE_KM
            else "false"
        )
        classified_pairs, (dense_count,) = store_with_metrics(
            candidate_pairs.filter(
                f"{_box_distance_km('box_a.low', 'box_a.high', 'box_b')} <= {radius_km}"
            ).selectExpr(
                *edge_cols,
                "cube_a",
                "cube_b",
                f"{is_linked} AS linked",
                f"{is_dense} AS crowded",
            ),
            "count_if(crowded AND NOT linked)",
        )
        cell_points = points.select("cube", "point")
        pairwise_matches = (
            classified_pairs.filter("NOT linked AND NOT crowded")
            .join(suffix_columns(cell_points, "a"), "cube_a")
            .join(suffix_columns(cell_points, "b"), "cube_b")
            .filter(f"{great_circle_km('point_a', 'point_b')} <= {radius_km}")
        )
        edge_dfs += [
            classified_pairs.filter("linked").select(*edge_cols),
            pairwise_matches.select(*edge_cols),
        ]
        if not dense_count:
            return union_by_name(*edge_dfs)
        cell_size /= _ZOOM
        points = points.selectExpr(
            "point", "cube AS parent", f"{_grid_cell('point', cell_size)} AS cube"
        )
        boxes = _compute_bounding_boxes(points, ["parent", "cube"])
        candidate_pairs = (
            classified_pairs.filter("crowded")
            .join(
                classified_pairs.filter("linked").select(*edge_cols).distinct(),
                edge_cols,
                "left_anti",
            )
            .selectExpr(*edge_cols, "cube_a AS parent_a", "cube_b AS parent_b")
            .join(suffix_columns(boxes, "a"), "parent_a")
            .join(suffix_columns(boxes, "b"), "parent_b")
        )

"""Exact k-nearest-neighbour search for low-dimensional points, without comparing all pairs.

The space is partitioned at quantiles, one axis at a time, until every cell is small. Each point
first searches its own cell to get a search radius, then searches only the cells within that radius.
"""

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.operators.joins import lookup_join
from quotelake.operators.ranking import top_n
from quotelake.sources.scratch import WorkingTable, materialize

POINTS_PER_CELL = 1024

_SPLIT_QUANTILES = (0.25, 0.5, 0.75)
_CELL_KEYS = ["group", "cell"]
_QUERIES_PER_CHUNK = 256
# Prevents floating-point error from pruning a cell that lies exactly at the search radius.
_RADIUS_MARGIN = 1 + 1e-9


def find_nearest_neighbours(
    points: DataFrame, dimensions: int, k: int, points_per_cell: int = POINTS_PER_CELL
) -> DataFrame:
    """Find each point's `k` nearest other points in the same group by Euclidean distance.

    `points` has the columns `group`, `id` (a string, unique per group) and `vector`. The result has
    `group`, `id`, `place` (rank), `neighbour` and `distance`. Ties are broken by neighbour id.
    """
    # Identical points share the same k + 1 nearest neighbours (including themselves), so only one
    # needs to be queried, and only the first k + 1 of them can appear in any result.
    n_neighbours = k + 1
    candidates = top_n(points, ["group", "vector"], ["id"], n_neighbours, "copy")
    candidates, levels = _partition_into_cells(
        candidates, dimensions, max(points_per_cell, n_neighbours)
    )
    unique_points = candidates.where(F.col("copy") == 1).drop("copy")

    queries = unique_points
    if levels:
        local_matches = _search_cells(unique_points, candidates, n_neighbours).groupBy(
            "group", "id"
        )
        radius = F.when(F.count("*") == n_neighbours, F.max("distance")).otherwise(
            float("inf")
        )
        queries = _route_queries(
            unique_points.join(
                local_matches.agg(radius.alias("radius")), ["group", "id"]
            ),
            levels,
        )

    order_by = ["distance", "neighbour"]
    nearest_df = (
        top_n(
            _search_cells(queries, candidates, n_neighbours),
            ["group", "id"],
            order_by,
            n_neighbours,
            "place",
        )
        .groupBy("group", "id")
        .agg(F.sort_array(F.collect_list(F.struct(*order_by))).alias("nearest"))
        .join(unique_points, ["group", "id"])
        .select("group", "vector", "nearest")
    )
    neighbours = F.slice(
        F.filter("nearest", lambda hit: hit["neighbour"] != F.col("id")), 1, k
    )
    return (
        lookup_join(points, nearest_df, ["group", "vector"])
        .select("group", "id", F.posexplode(neighbours).alias("index", "hit"))
        .select(
            "group",
            "id",
            (F.col("index") + 1).alias("place"),
            "hit.neighbour",
            "hit.distance",
        )
    )


def _partition_into_cells(
    points: DataFrame, dimensions: int, points_per_cell: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the points with their `cell`, and the `axis` and `cuts` of each level's split cells.

    A cell id is its path from the root of the tree, with one digit per split.
    """
    assignments, levels = WorkingTable(points), []
    assignments.advance(lambda df: df.withColumn("cell", F.lit("")))
    while True:
        axis = len(levels) % dimensions
        coordinate = F.col("vector")[axis]
        cell_stats_df = assignments.rows.groupBy(*_CELL_KEYS).agg(
            F.count("*").alias("size"),
            F.lit(axis).alias("axis"),
            F.array_distinct(
                F.percentile_approx(coordinate, list(_SPLIT_QUANTILES))
            ).alias("cuts"),
            F.max(coordinate).alias("top"),
        )
        oversized_cells = materialize(
            cell_stats_df.where(F.col("size") > points_per_cell)
        )
        if oversized_cells.isEmpty():
            return assignments.rows, levels
        levels.append(oversized_cells)
        assignments.advance(partial(_split_cells, crowded=oversized_cells))


def _split_cells(points: DataFrame, crowded: DataFrame) -> DataFrame:
    split_df = lookup_join(points, crowded, _CELL_KEYS, "left").withColumn(
        "cell", _child_cell_id(_bucket_index())
    )
    return split_df.select(*points.columns)


def _bucket_index() -> Column:
    """Return the number of split boundaries below a point's coordinate.

    The cell's maximum always goes in the last bucket, so a boundary equal to it still separates it.
    """
    coordinate = F.col("vector")[F.col("axis")]
    is_max = coordinate == F.col("top")
    return F.array_size(
        F.filter("cuts", lambda boundary: (coordinate > boundary) | is_max)
    )


def _child_cell_id(bucket: Column) -> Column:
    return F.concat_ws("", "cell", bucket.cast("string"))


def _route_queries(queries: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Return one row per query point and leaf cell within its `radius`."""
    coordinate = F.col("vector")[F.col("axis")]
    bucket = F.col("slab")
    gap = F.greatest(
        F.get("cuts", bucket - 1) - coordinate, coordinate - F.get("cuts", bucket)
    )
    gaps = F.transform(
        "gaps",
        lambda prev_gap, i: F.greatest(prev_gap, F.when(i == F.col("axis"), gap)),
    )
    distance = F.sqrt(F.aggregate("gaps", F.lit(0.0), lambda acc, x: acc + x * x))

    def descend_level(df: DataFrame, crowded: DataFrame) -> DataFrame:
        return (
            lookup_join(df, crowded, _CELL_KEYS, "left")
            .withColumn(
                "slab", F.explode_outer(F.sequence(F.lit(0), F.array_size("cuts")))
            )
            .withColumns({"cell": _child_cell_id(bucket), "gaps": gaps})
            .where(distance <= F.col("radius") * _RADIUS_MARGIN)
            .select(*df.columns)
        )

    initial_gaps = F.array_repeat(F.lit(0.0), F.size("vector"))
    routed = WorkingTable(
        queries.withColumns({"cell": F.lit(""), "gaps": initial_gaps})
    )
    for oversized_cells in levels:
        routed.advance(partial(descend_level, crowded=oversized_cells))
    return routed.rows


def _search_cells(
    queries: DataFrame, candidates: DataFrame, n_neighbours: int
) -> DataFrame:
    """Find each query point's `n_neighbours` nearest candidates in every cell it is routed to."""
    columns = [*_CELL_KEYS, "id", "vector"]
    tagged_queries = queries.select(*columns, F.lit(True).alias("seeks"))
    tagged_candidates = candidates.select(*columns, F.lit(False).alias("seeks"))
    group_type = candidates.schema["group"].dataType.simpleString()
    schema = f"`group` {group_type}, id string, neighbour string, distance double"
    cells = tagged_queries.unionByName(tagged_candidates).groupBy(*_CELL_KEYS)
    return cells.applyInPandas(lambda pdf: _search_cell(pdf, n_neighbours), schema)


def _search_cell(pdf: pd.DataFrame, n_neighbours: int) -> pd.DataFrame:
    queries = pdf[pdf["seeks"]]
    candidates = pdf[~pdf["seeks"]].sort_values("id")
    if queries.empty or candidates.empty:
        return pd.DataFrame()
    candidate_vectors = np.stack(candidates["vector"])
    indices, distances = [], []
    for start in range(0, len(queries), _QUERIES_PER_CHUNK):
        query_vectors = np.stack(
            queries["vector"].iloc[start : start + _QUERIES_PER_CHUNK]
        )
        distance_matrix = np.linalg.norm(
            query_vectors[:, None] - candidate_vectors, axis=2
        )
        nearest_idx = np.argsort(distance_matrix, axis=1, kind="stable")[
            :, :n_neighbours
        ]
        indices.append(nearest_idx.ravel())
        distances.append(
            np.take_along_axis(distance_matrix, nearest_idx, axis=1).ravel()
        )
    return pd.DataFrame(
        {
            "group": pdf["group"].iloc[0],
            "id": queries["id"].to_numpy().repeat(min(n_neighbours, len(candidates))),
            "neighbour": candidates["id"].to_numpy()[np.concatenate(indices)],
            "distance": np.concatenate(distances),
        }
    )

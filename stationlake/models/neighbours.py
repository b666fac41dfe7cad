"""Approximate nearest-neighbour search for the most similar earlier days of each station-day.

To avoid comparing all pairs, the n profiles are clustered into about sqrt(n) k-means cells, and
each query probes only its nearest cells. The search width is calibrated by searching every cell
for a sample of profiles and choosing the smallest width that reaches the target recall.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count,
    explode,
    inline,
    lit,
    percentile,
    pmod,
    row_number,
    sequence,
    unix_date,
    xxhash64,
)

from stationlake.models.profiles import HOURS
from stationlake.session import register_module_by_value
from stationlake.storage.scratch import write_checkpoint

register_module_by_value(__name__)

TARGET_RECALL = 0.96

_MAX_CELLS = 2048
_TRAINING_PROFILES_PER_CELL = 50
_KMEANS_ITERATIONS = 12
_RECALL_SAMPLE_SIZE = 400
_SEARCHES_PER_TASK = 20_000
_DISTANCE_BLOCK_ROWS = 64
_STATION_DAY_KEY = ["station", "day"]


def similar_days(
    profiles: DataFrame, k: int = 5, recall: float = TARGET_RECALL
) -> DataFrame:
    """Rank the ``k`` nearest profiles from earlier days, at any station, by Euclidean distance.

    ``recall`` is the approximate fraction of true neighbours found; 1 probes every cell and is
    exact. Distances are always exact, and each profile gets ``k`` neighbours, or all candidates
    if there are fewer.
    """
    probes, candidates = plan_cell_probes(profiles, k, recall)
    ranked = _rank_top_k(_search_cells(probes, candidates, k), k)
    return ranked.select(
        *_STATION_DAY_KEY, "rank", "similar_station", "similar_day", "distance"
    )


def plan_cell_probes(
    profiles: DataFrame, k: int, recall: float
) -> tuple[DataFrame, DataFrame]:
    """Return the probes (one row per profile and ``cell`` to search) and each cell's candidates."""
    profiles = write_checkpoint(profiles)
    centroids = _train_centroids(profiles)

    @arrow_udf("long")
    def assign_cell(vectors: pa.Array) -> pa.Array:
        return pa.array(_nearest_centroid(_to_matrix(vectors), centroids))

    # Keep only the earliest k duplicates of a profile, since later ones cannot improve any result.
    duplicate_rank = row_number().over(
        Window.partitionBy("profile").orderBy("day", "station")
    )
    candidates = profiles.withColumn("copy", duplicate_rank).filter(col("copy") <= k)
    candidates = write_checkpoint(candidates.withColumn("cell", assign_cell("profile")))

    cell_index = _CellIndex(
        centroids, _earliest_candidate_days(candidates, len(centroids), k)
    )
    width = (
        math.inf
        if recall >= 1
        else _estimate_search_width(profiles, candidates, cell_index, k, recall)
    )
    return write_checkpoint(cell_index.visits(profiles, width)), candidates


@dataclass(frozen=True)
class _CellIndex:
    """Each cell's centroid and the days of its earliest ``k`` candidates."""

    centres: np.ndarray
    first_days: np.ndarray

    def visits(self, profiles: DataFrame, width: float) -> DataFrame:
        """Assign each profile to its nearest cells until the candidate count exceeds ``width``.

        Only candidates in ``first_days`` that predate the profile count, so early profiles, which
        have few eligible candidates, search further. ``offered`` is the cumulative count before
        the current cell.
        """

        def select_probe_cells(vectors: pa.Array, days: pa.Array) -> pa.Array:
            probe_lists = []
            for vector, day in zip(_to_matrix(vectors), days.to_numpy()):
                cell_order = np.argsort(np.square(self.centres - vector).sum(axis=1))
                n_eligible = (self.first_days[cell_order] < day).sum(axis=1)
                n_seen = np.cumsum(n_eligible) - n_eligible
                probe_lists.append(
                    np.column_stack([cell_order, n_seen])[
                        (n_eligible > 0) & (n_seen <= width)
                    ]
                )
            probes = pa.StructArray.from_arrays(
                np.concatenate(probe_lists).T, ["cell", "offered"]
            )
            return pa.ListArray.from_arrays(
                np.cumsum([0, *map(len, probe_lists)]), probes
            )

        probe_udf = arrow_udf(
            select_probe_cells, "array<struct<cell: long, offered: long>>"
        )
        return profiles.select("*", inline(probe_udf("profile", unix_date("day"))))


def _train_centroids(profiles: DataFrame) -> np.ndarray:
    """Run k-means on a bounded sample.

    Poor centroids slow the search but do not reduce recall, which is calibrated afterwards.
    """
    n_cells = min(_MAX_CELLS, math.isqrt(profiles.count()) + 1)
    hash_ordered = profiles.select("profile").distinct().orderBy(xxhash64("profile"))
    sample = hash_ordered.take(n_cells * _TRAINING_PROFILES_PER_CELL)
    sample = np.array([row.profile for row in sample]).reshape(-1, HOURS)
    centroids = sample[:n_cells].copy()
    for _ in range(_KMEANS_ITERATIONS if len(sample) else 0):
        assignments = _nearest_centroid(sample, centroids)
        for cell in np.unique(assignments):
            centroids[cell] = sample[assignments == cell].mean(axis=0)
    return centroids


def _earliest_candidate_days(candidates: DataFrame, n_cells: int, k: int) -> np.ndarray:
    rank = row_number().over(Window.partitionBy("cell").orderBy("day"))
    ranked = candidates.select("cell", rank.alias("place"), unix_date("day"))
    days = np.full((n_cells, k), np.inf)
    for cell, rank, day in ranked.filter(col("place") <= k).collect():
        days[cell, rank - 1] = day
    return days


def _estimate_search_width(
    profiles: DataFrame,
    candidates: DataFrame,
    cell_index: _CellIndex,
    k: int,
    recall: float,
) -> float:
    sample_queries = profiles.orderBy(xxhash64(*_STATION_DAY_KEY)).limit(
        _RECALL_SAMPLE_SIZE
    )
    exhaustive_probes = write_checkpoint(cell_index.visits(sample_queries, math.inf))
    true_neighbours = _rank_top_k(_search_cells(exhaustive_probes, candidates, k), k)
    return max(true_neighbours.agg(percentile("offered", recall)).first()[0] or 0, k)


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy(_STATION_DAY_KEY).orderBy(
        "distance", "similar_day", "similar_station"
    )
    return matches.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )


def _search_cells(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Find each query's ``k`` nearest candidates in its ``cell``, salting skewed cells across tasks."""
    salt_counts = queries.groupBy("cell").agg(
        ceil(count("*") / _SEARCHES_PER_TASK).alias("parts")
    )

    def group_by_salted_cell(df: DataFrame, salt: Column) -> GroupedData:
        salted = df.join(salt_counts, "cell").withColumn("part", salt)
        # Re-alias the columns to avoid ambiguity, since both sides of the cogroup share lineage.
        return salted.toDF(*salted.columns).groupBy("cell", "part")

    query_salt = pmod(xxhash64(*_STATION_DAY_KEY), "parts")
    all_salts = explode(sequence(lit(0), col("parts") - 1))
    schema = (
        "station string, day date, offered long, similar_station string, similar_day date, "
        "distance double"
    )

    def search_cell(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        return _find_nearest_neighbours(
            queries.sort_by("day"), candidates.sort_by("day"), k
        )

    cogrouped = group_by_salted_cell(queries, query_salt).cogroup(
        group_by_salted_cell(candidates, all_salts)
    )
    return cogrouped.applyInArrow(search_cell, schema)


def _find_nearest_neighbours(
    queries: pa.Table, candidates: pa.Table, k: int
) -> pa.Table:
    """Find each query's ``k`` nearest candidates from earlier days.

    Both inputs must be sorted by day, so each block of queries scans only a prefix of the candidates.
    """
    query_vectors, candidate_vectors = (
        _to_matrix(table["profile"].combine_chunks()) for table in (queries, candidates)
    )
    n_earlier = np.searchsorted(candidates["day"].to_numpy(), queries["day"].to_numpy())
    pairs = []
    for start in range(0, len(query_vectors), _DISTANCE_BLOCK_ROWS):
        rows = slice(start, start + _DISTANCE_BLOCK_ROWS)
        n_eligible = n_earlier[rows, None]
        sq_distances = _squared_distances(
            query_vectors[rows], candidate_vectors[: n_eligible.max()]
        )
        sq_distances[np.arange(n_eligible.max()) >= n_eligible] = np.inf
        top_k = np.argpartition(sq_distances, min(k, n_eligible.max()) - 1, axis=1)[
            :, :k
        ]
        pairs.append(
            (start + np.nonzero(top_k < n_eligible)[0], top_k[top_k < n_eligible])
        )
    i, j = map(np.concatenate, zip(*pairs))
    return pa.table(
        {
            **{name: queries[name].take(i) for name in (*_STATION_DAY_KEY, "offered")},
            **{
                f"similar_{name}": candidates[name].take(j) for name in _STATION_DAY_KEY
            },
            "distance": np.linalg.norm(query_vectors[i] - candidate_vectors[j], axis=1),
        }
    )


def _to_matrix(profiles: pa.Array) -> np.ndarray:
    return profiles.flatten().to_numpy().reshape(-1, HOURS)


def _nearest_centroid(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    blocks = np.split(
        vectors, range(_DISTANCE_BLOCK_ROWS, len(vectors), _DISTANCE_BLOCK_ROWS)
    )
    return np.concatenate(
        [_squared_distances(block, centroids).argmin(axis=1) for block in blocks]
    )


def _squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a**2).sum(axis=1)[:, None] - 2 * a @ b.T + (b**2).sum(axis=1), 0)

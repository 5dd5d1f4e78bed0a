"""Exact top-k inner product search, implemented as a Voronoi-partitioned k-nearest-neighbour join.

See Lu et al., "Efficient Processing of k Nearest Neighbor Joins using MapReduce" (2012). An extra
coordinate maps all data vectors onto a sphere, where the nearest neighbour has the highest inner product.

1. Partition queries and data into the Voronoi cells of a bounded number of pivots.
2. Summarise each cell by its row count, its radius and the vectors nearest to its pivot.
3. Use the summaries to bound the k-th neighbour distance for all queries in a cell.
4. Group nearby query cells into zones, and replicate each vector only to zones whose bound it satisfies.
5. Split zones into bounded-size tiles, score each with a matrix product, and merge the per-tile top k.

Clustered data is replicated to few zones. Data with no cluster structure is replicated to every zone,
and the join degrades to a blocked brute-force comparison of all queries with all vectors.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    desc,
    explode,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from sprintloom.llm.batches import to_list_array, lengths_to_offsets
from sprintloom.llm.frames import make_batch_udf, named
from sprintloom.llm.sampling import bounded_sample
from sprintloom.session import checkpoint_to_parquet
from sprintloom.sources.tables import create_literal_df

_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"
_SAMPLES_PER_PIVOT = 16
_PIVOT_REFINEMENTS = 5
_QUERY_BATCH_SIZE = 64
# Distance bounds are widened by this fraction of the sphere's radius, which far exceeds any rounding error.
_DISTANCE_TOLERANCE = 1e-5


@dataclass(frozen=True)
class _PivotSpace:
    dimensions: int
    radius: float
    pivots: np.ndarray | None = None

    def lift(self, vectors: pa.Array, as_queries: bool = False) -> np.ndarray:
        """Map vectors onto the sphere: data via an extra coordinate, queries by rescaling (ranking is unaffected)."""
        matrix = _to_matrix(vectors, self.dimensions)
        norms = np.linalg.norm(matrix, axis=1, keepdims=True)
        if as_queries:
            return np.hstack(
                [
                    matrix / np.where(norms > 0, norms, 1) * self.radius,
                    np.zeros_like(norms),
                ]
            )
        return np.hstack([matrix, np.sqrt(np.maximum(self.radius**2 - norms**2, 0))])

    def distances(self, points: np.ndarray) -> np.ndarray:
        """Return the Euclidean distance from each point to each pivot."""
        squared_distances = (
            (points**2).sum(axis=1)[:, None]
            - 2 * points @ self.pivots.T
            + (self.pivots**2).sum(axis=1)
        )
        return np.sqrt(np.maximum(squared_distances, 0))


@dataclass(frozen=True)
class VoronoiJoin:
    """A configurable k-NN join. Only `k` affects the result; pivots are fitted on a sample of 16 vectors per pivot."""

    k: int = 5
    max_pivots: int = 512
    tile_queries: int = 2048
    tile_numbers: int = 2**21
    seed: int = 0

    def top_k(
        self,
        queries_df: DataFrame,
        data_df: DataFrame,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> DataFrame:
        """Return up to `k` matches per query by highest inner product, as `query_id`, `rank`, `vec_id` and `score`.

        Ids are integers, and a query never matches its own id. Ties are broken by the smaller id. Rows
        with a null id, a null vector, or a null or non-finite component are ignored. Shorter vectors,
        including empty ones, are zero-padded. Duplicate data rows are separate candidates, and
        duplicate queries each get their own results. Other columns are dropped, and the result is
        empty if either input is empty. Scores of integer-valued vectors are exact up to 2**53.
        """
        queries_df, data_df = (
            _select_valid_vectors(df, id_column, vector_column)
            for df in (queries_df, data_df)
        )
        space = self._fit_space(data_df)
        if space is None:
            return create_literal_df(data_df.sparkSession, [], _RESULT_SCHEMA)
        query_tiles, data_tiles = (
            df.groupBy("zone", "group", "shard")
            for df in self._tile(queries_df, data_df, space)
        )
        k, dimensions = self.k, space.dimensions
        candidates_df = query_tiles.cogroup(data_tiles).applyInArrow(
            lambda query_table, data_table: _top_k_in_tile(
                query_table, data_table, k, dimensions
            ),
            "number bigint, query_id bigint, vec_id bigint, score double",
        )
        rank = row_number().over(
            Window.partitionBy("number").orderBy(desc("score"), "vec_id")
        )
        return candidates_df.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).where(col("rank") <= k)

    def _fit_space(self, data_df: DataFrame) -> _PivotSpace | None:
        squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + x * x)
        count, dimensions, max_squared_norm = data_df.agg(
            F.count("*"), F.max(size("vector")), F.max(squared_norm)
        ).first()
        if not count:
            return None
        n_pivots = min(self.max_pivots, math.isqrt(count))
        sample_size = n_pivots * _SAMPLES_PER_PIVOT
        sample = (
            bounded_sample(data_df, 2 * sample_size / count, sample_size, self.seed)
            .toArrow()["vector"]
            .combine_chunks()
        )
        space = _PivotSpace(dimensions, math.sqrt(max_squared_norm))
        points = space.lift(sample)
        space = replace(space, pivots=points[:n_pivots])
        for _ in range(_PIVOT_REFINEMENTS):
            cells = space.distances(points).argmin(axis=1)
            space = replace(
                space,
                pivots=np.array(
                    [points[cells == cell].mean(axis=0) for cell in np.unique(cells)]
                ),
            )
        return space

    def _tile(
        self, queries_df: DataFrame, data_df: DataFrame, space: _PivotSpace
    ) -> tuple[DataFrame, DataFrame]:
        """Replicate query and data rows to their tiles, keyed by `zone`, query `group` and data `shard`."""
        queries_df = _assign_cells(queries_df, space, as_queries=True)
        data_df = _assign_cells(data_df, space, as_queries=False)
        query_counts, query_radii = _compute_cell_stats(queries_df, len(space.pivots))
        data_counts, data_radii = _compute_cell_stats(data_df, len(space.pivots))
        pivot_distances = space.distances(space.pivots)
        # Triangle inequality: a neighbour is within its query's bound, and the query is within the cell radius of the pivot.
        search_radii = (
            self._neighbor_bounds(data_df, pivot_distances)
            + 2 * query_radii
            + _DISTANCE_TOLERANCE * space.radius
        )
        zones = _group_cells_into_zones(
            query_counts, pivot_distances, self.tile_queries
        )

        zone_layout = []
        vectors_per_tile = max(self.tile_numbers // max(space.dimensions, 1), 1)
        for zone, cells in enumerate(zones):
            in_range = (
                pivot_distances[cells] - data_radii <= search_radii[cells, None]
            ).any(axis=0)
            n_groups = math.ceil(query_counts[cells].sum() / self.tile_queries)
            zone_layout.append(
                (
                    zone,
                    cells,
                    n_groups,
                    max(math.ceil(data_counts[in_range].sum() / vectors_per_tile), 1),
                )
            )
        zone_lookup_df = create_literal_df(
            data_df.sparkSession,
            zone_layout,
            "zone int, cells array<int>, groups bigint, shards bigint",
        )
        cell_lookup_df = zone_lookup_df.withColumn("cell", explode("cells"))

        candidate_zones_udf = make_batch_udf(
            partial(
                _find_candidate_zones, space=space, reach=search_radii, zones=zones
            ),
            "array<int>",
        )
        replicated_df = data_df.withColumn(
            "zones", candidate_zones_udf("vector")
        ).withColumn("zone", explode("zones"))
        return (
            _replicate_to_tiles(
                queries_df.join(broadcast(cell_lookup_df), "cell"),
                one="group",
                every="shard",
            ),
            _replicate_to_tiles(
                replicated_df.join(broadcast(zone_lookup_df), "zone"),
                one="shard",
                every="group",
            ),
        )

    def _neighbor_bounds(
        self, data_df: DataFrame, pivot_distances: np.ndarray
    ) -> np.ndarray:
        """Return a radius per pivot that covers k + 1 distinct ids, since one of them may be the query's own."""
        rank = row_number().over(Window.partitionBy("cell").orderBy("distance", "id"))
        nearest_df = data_df.select(
            "id", "cell", "distance", rank.alias("place")
        ).where(col("place") <= self.k + 1)
        nearest_pdf = nearest_df.toArrow().to_pandas().drop_duplicates("id")
        if len(nearest_pdf) <= self.k:
            return np.full(len(pivot_distances), np.inf)
        return np.sort(
            pivot_distances[:, nearest_pdf["cell"]]
            + nearest_pdf["distance"].to_numpy(),
            axis=1,
        )[:, self.k]


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vector = named(vector_column).cast("array<double>")
    vectors_df = df.select(
        named(id_column).cast("long").alias("id"), vector.alias("vector")
    )
    return vectors_df.where(
        col("id").isNotNull() & forall("vector", lambda x: F.abs(x) < math.inf)
    )


def _assign_cells(df: DataFrame, space: _PivotSpace, as_queries: bool) -> DataFrame:
    def find_nearest_pivot(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            distances = space.distances(space.lift(vectors, as_queries))
            fields = {
                "cell": distances.argmin(axis=1).astype(np.int32),
                "distance": distances.min(axis=1),
            }
            yield pa.record_batch(fields).to_struct_array()

    assigned_df = df.withColumn(
        "home",
        make_batch_udf(find_nearest_pivot, "struct<cell: int, distance: double>")(
            "vector"
        ),
    )
    # `number` is a surrogate key that distinguishes duplicate rows; checkpointing makes it stable.
    return checkpoint_to_parquet(
        assigned_df.select(
            "id", "vector", "home.*", monotonically_increasing_id().alias("number")
        )
    )


def _compute_cell_stats(
    assigned_df: DataFrame, n_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    counts = np.zeros(n_cells, np.int64)
    radii = np.zeros(n_cells)
    for cell, count, radius in (
        assigned_df.groupBy("cell").agg(F.count("*"), F.max("distance")).collect()
    ):
        counts[cell], radii[cell] = count, radius
    return counts, radii


def _group_cells_into_zones(
    query_counts: np.ndarray, pivot_distances: np.ndarray, max_queries: int
) -> list[list[int]]:
    """Greedily group the largest remaining cell with its nearest cells, as long as they fit in `max_queries`."""
    zones = []
    remaining = np.flatnonzero(query_counts)
    while len(remaining):
        remaining = remaining[
            np.argsort(
                pivot_distances[remaining[query_counts[remaining].argmax()], remaining],
                kind="stable",
            )
        ]
        n_cells = max(
            np.searchsorted(
                np.cumsum(query_counts[remaining]), max_queries, side="right"
            ),
            1,
        )
        zones.append(remaining[:n_cells].tolist())
        remaining = remaining[n_cells:]
    return zones


def _find_candidate_zones(
    batches: Iterator[pa.Array],
    space: _PivotSpace,
    reach: np.ndarray,
    zones: list[list[int]],
) -> Iterator[pa.Array]:
    for vectors in batches:
        in_range = space.distances(space.lift(vectors)) <= reach
        zone_mask = (
            np.array([in_range[:, cells].any(axis=1) for cells in zones], bool)
            .reshape(-1, len(vectors))
            .T
        )
        yield to_list_array(
            np.nonzero(zone_mask)[1].astype(np.int32),
            lengths_to_offsets(zone_mask.sum(axis=1)),
        )


def _replicate_to_tiles(df: DataFrame, one: str, every: str) -> DataFrame:
    """Hash-partition rows along the `one` axis of their zone's tile grid and replicate them along the `every` axis."""
    hash_bucket = pmod(xxhash64("number"), col(f"{one}s"))
    replica_index = explode(sequence(lit(0), col(f"{every}s") - 1))
    return df.select(
        "number",
        "id",
        "vector",
        col("zone").alias("zone"),
        hash_bucket.alias(one),
        replica_index.alias(every),
    )


def _top_k_in_tile(
    query_table: pa.Table, data_table: pa.Table, k: int, dimensions: int
) -> pa.Table:
    # Sort by id so that argmax breaks ties in favour of the smallest id.
    data_table = data_table.sort_by("id")
    query_ids = query_table["id"].to_numpy()
    data_ids = data_table["id"].to_numpy()
    query_matrix, data_matrix = (
        _to_matrix(table["vector"].combine_chunks(), dimensions)
        for table in (query_table, data_table)
    )
    top_indices = np.zeros((len(query_matrix), min(k, len(data_matrix))), np.int64)
    top_scores = np.zeros(top_indices.shape)
    for start in range(0, len(query_matrix), _QUERY_BATCH_SIZE):
        batch_slice = slice(start, start + _QUERY_BATCH_SIZE)
        scores = query_matrix[batch_slice] @ data_matrix.T
        scores[query_ids[batch_slice, None] == data_ids] = -np.inf
        for rank in range(top_indices.shape[1]):
            max_coords = np.arange(len(scores)), scores.argmax(axis=1)
            top_indices[batch_slice, rank], top_scores[batch_slice, rank] = (
                max_coords[1],
                scores[max_coords],
            )
            scores[max_coords] = -np.inf
    is_match = top_scores > -np.inf
    query_indices = np.nonzero(is_match)[0]
    matches = {
        "query_id": query_ids[query_indices],
        "vec_id": data_ids[top_indices[is_match]],
        "score": top_scores[is_match],
    }
    return pa.table(
        {"number": query_table["number"].to_numpy()[query_indices], **matches}
    )


def _to_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Stack vectors, zero-padded or truncated to `dimensions`. Truncated components would only be multiplied by zero."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), max(dimensions, lengths.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dimensions]

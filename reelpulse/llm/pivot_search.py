"""Exact top-k inner product search using a pivot distance table (LAESA, Micó 1994).

By the triangle inequality, the distance between two vectors is at least the difference between
their distances to any pivot. The largest such difference gives an upper bound on their inner
product. Candidates are scored in descending bound order until none can reach the k-th best score.

The same bound reduces shuffle volume. Each vector is assigned to the cell of its nearest pivot,
and cells are split into blocks. A query first searches one block of its own cell. The k-th score
found there becomes its threshold (`floor`), and it is then routed only to cells that could meet it.

Pruning is effective on clustered vectors but negligible on uniformly distributed, high-dimensional
ones. The result is the same either way.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelpulse.llm import arrays
from reelpulse.llm.columns import hash_bucket
from reelpulse.llm.texts import to_list_array
from reelpulse.operators.ranking import top_rows_per_group
from reelpulse.scratch import materialize

_INT64_INFO = np.iinfo(np.int64)
# Distances are stored in single precision. Bounds are relaxed by far more than the rounding error.
_ROUNDING_TOLERANCE = 1e-5
_FIRST_STEP, _STEP_GROWTH = 32, 16
# No partial sum of an inner product exceeds the product of the two norms. Each dtype is exact while
# that product is below its limit. Ordered from fastest to slowest.
_EXACT_DTYPE_LIMITS = (
    (2.0**23, np.float32),
    (2.0**52, np.float64),
    (2.0**62, np.int64),
    (np.inf, object),
)
_TILE = ("cell", "block", "tile")
_ENTRY = ("vec_id", "vector", "distances")


def quantize_embedding(embedding: Column | str, scale: float = 256.0) -> Column:
    """Quantize each component to `floor(scale * x)`; return null if any is null or non-finite."""

    def quantize(component: Column) -> Column:
        scaled = component.cast("double") * scale
        limit = F.lit(2.0**62)
        return F.floor(F.greatest(F.least(scaled, limit), -limit))

    all_finite = F.forall(embedding, lambda component: F.abs(component) < float("inf"))
    return F.when(all_finite, F.transform(embedding, quantize))


def top_k_search(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    n_pivots: int = 32,
    pivot_sample_size: int = 2048,
    block_values: int = 1 << 18,
) -> DataFrame:
    """Return each query's top `k` `vectors` by inner product, excluding its own id.

    Both inputs have a `vec_id` and an integer array `vector`. The result has `query_id`, a 1-based
    `rank`, `vec_id` and `score`; ties go to the smaller id. Pivots are selected from
    `pivot_sample_size` rows, but every row is indexed. Queries and vectors are cogrouped in blocks
    of about `block_values` components, and each task emits only its local top-k.

    Rows with a null id, vector or component are dropped. Rows are deduplicated by id, keeping the
    lexicographically smallest vector. Short vectors are zero-padded, and scores saturate at the
    int64 limits. A query with fewer than `k` candidates returns all of them. Empty input yields
    empty output.
    """
    if k < 1 or n_pivots < 1:
        raise ValueError("at least one neighbour and one pivot are needed")
    queries, vectors = materialize(_clean_vectors(queries)), materialize(
        _clean_vectors(vectors)
    )
    (n_queries, query_dim), (n_vectors, vector_dim) = (
        df.agg(F.count("*"), F.max(F.size("vector"))).first()
        for df in (queries, vectors)
    )
    dim = max(query_dim or 1, vector_dim or 1)
    sample = vectors.orderBy(F.xxhash64("vec_id")).limit(pivot_sample_size).toArrow()
    pivots = _select_pivots(_to_matrix(sample["vector"], dim), n_pivots)
    rows_per_block = max(block_values // dim, 1)

    queries, vectors = (
        materialize(_with_distances(df, pivots)) for df in (queries, vectors)
    )
    # Per-cell tables have at most one row per pivot, so they are small enough to broadcast.
    cells = F.broadcast(
        materialize(_summarize_cells(vectors, len(pivots), rows_per_block))
    )
    blocks = vectors.join(cells, "cell").withColumn("block", _block_id())

    def search(probes: DataFrame) -> DataFrame:
        """Split each block's queries into tiles, replicate the block per tile, and search it."""
        queries_per_block = F.sum(F.size("wanted")) / F.max("blocks")
        tile_counts = probes.groupBy("cell").agg(
            F.ceil(queries_per_block / rows_per_block).alias("tiles")
        )
        tile_counts = F.broadcast(materialize(tile_counts))
        tiled_queries = probes.join(tile_counts, "cell").withColumn(
            "tile", hash_bucket(F.col("tiles"), "vec_id")
        )
        tiled_queries = tiled_queries.withColumn("block", F.explode("wanted")).select(
            *_TILE, *_ENTRY, "floor"
        )
        tile_ids = F.explode(_index_sequence(F.col("tiles")))
        replicated_blocks = (
            blocks.join(tile_counts, "cell")
            .withColumn("tile", tile_ids)
            .select(*_TILE, *_ENTRY)
        )
        return (
            tiled_queries.groupBy(*_TILE)
            .cogroup(replicated_blocks.groupBy(*_TILE))
            .applyInArrow(
                lambda query_tile, block: _search_tile(query_tile, block, dim, k),
                "query_id long, vec_id long, score long",
            )
        )

    initial_probe_cols = {
        "wanted": F.array(_block_id()),
        "floor": F.lit(_INT64_INFO.min),
    }
    first_pass = materialize(
        search(queries.join(cells, "cell").withColumns(initial_probe_cols))
    )
    candidates = first_pass.union(search(further_visits(queries, first_pass, cells, k)))
    top_k = top_rows_per_group(candidates, "query_id", [F.desc("score"), "vec_id"], k)
    return top_k.select("query_id", F.col("position").alias("rank"), "vec_id", "score")


def _block_id() -> Column:
    """Assign blocks by hashing the id, which also spreads identical vectors across blocks."""
    return hash_bucket(F.col("blocks"), "vec_id")


def _summarize_cells(
    vectors: DataFrame, n_pivots: int, rows_per_block: int
) -> DataFrame:
    """Compute each cell's number of `blocks` and its min and max distance per pivot (`rings`)."""
    distances = [F.col("distances")[pivot].cast("double") for pivot in range(n_pivots)]
    rings = (
        F.struct(F.min(dist).alias("inner"), F.max(dist).alias("outer"))
        for dist in distances
    )
    n_blocks = F.ceil(F.count("*") / rows_per_block)
    return vectors.groupBy("cell").agg(
        n_blocks.alias("blocks"), F.array(*rings).alias("rings")
    )


def further_visits(
    queries: DataFrame, first: DataFrame, cells: DataFrame, k: int
) -> DataFrame:
    """Return the (query, cell) pairs whose unsearched blocks could reach the query's `floor`."""
    kth_score = F.when(F.count("*") == k, F.min("score")).alias("floor")
    thresholds = first.groupBy(F.col("query_id").alias("vec_id")).agg(kth_score)
    with_thresholds = queries.withColumnRenamed("cell", "home").join(
        thresholds, "vec_id", "left"
    )
    with_thresholds = with_thresholds.withColumn(
        "floor", F.coalesce("floor", F.lit(_INT64_INFO.min))
    )
    probes = with_thresholds.withColumn(
        "cell", F.explode(_index_sequence(F.size("distances")))
    ).join(cells, "cell")

    gaps = F.zip_with(
        "distances",
        "rings",
        lambda dist, ring: F.greatest(
            ring["inner"] - dist, dist - ring["outer"], F.lit(0.0)
        ),
    )
    # The first pivot is the origin, so distances to it are vector norms.
    sq_norm_sum = F.col("distances")[0] ** 2 + F.col("rings")[0]["outer"] ** 2
    tolerance = (
        _ROUNDING_TOLERANCE
        * F.greatest(F.array_max("distances"), F.array_max("rings.outer")) ** 2
    )
    upper_bound = F.greatest(
        (sq_norm_sum - F.array_max(gaps) ** 2) / 2 + tolerance, F.lit(_INT64_INFO.min)
    )
    searched_block = F.when(F.col("cell") == F.col("home"), _block_id()).otherwise(-1)
    remaining_blocks = F.array_remove(_index_sequence(F.col("blocks")), searched_block)
    candidates = probes.where(upper_bound >= F.col("floor")).withColumn(
        "wanted", remaining_blocks
    )
    return candidates.where(F.size("wanted") > 0)


def _index_sequence(count: Column) -> Column:
    return F.sequence(F.lit(0).cast("long"), count - 1)


def _clean_vectors(rows: DataFrame) -> DataFrame:
    valid_rows = rows.where(F.col("vec_id").isNotNull() & ~F.exists("vector", F.isnull))
    by_id = valid_rows.groupBy(F.col("vec_id").cast("long").alias("vec_id"))
    return by_id.agg(F.min(F.col("vector").cast("array<long>")).alias("vector"))


def _to_matrix(list_array: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    lengths = pc.list_value_length(list_array).to_numpy()
    matrix = np.zeros((len(list_array), dim), np.int64)
    matrix[np.arange(dim) < lengths[:, None]] = pc.list_flatten(list_array).to_numpy()
    return matrix


def pivot_distances(pivots: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance matrix, with one row per vector and one column per pivot."""
    vectors = vectors.astype(np.float64)
    return np.stack(
        [np.linalg.norm(vectors - pivot, axis=1) for pivot in pivots], 1, dtype="f4"
    )


def _select_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Select pivots from the sample by farthest-first traversal, starting with the origin."""
    pivots = np.zeros((1, sample.shape[1]))
    min_distances = np.full(len(sample), np.inf)
    for _ in range(min(count - 1, len(sample))):
        min_distances = np.minimum(
            min_distances, pivot_distances(pivots[-1:], sample)[:, 0]
        )
        pivots = np.vstack([pivots, sample[min_distances.argmax()]])
    return pivots


def _with_distances(rows: DataFrame, pivots: np.ndarray) -> DataFrame:
    def add_distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distances = pivot_distances(
                pivots, _to_matrix(batch["vector"], pivots.shape[1])
            )
            offsets = np.arange(len(batch) + 1) * len(pivots)
            result = batch.append_column(
                "distances", to_list_array(distances.ravel(), offsets)
            )
            yield result.append_column(
                "cell", pa.array(distances.argmin(axis=1), pa.int64())
            )

    schema = "vec_id long, vector array<long>, distances array<float>, cell long"
    return rows.mapInArrow(add_distances, schema)


class PivotTable:
    """Pivot distance index for one block of vectors. `scored` counts inner products computed."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, distances: np.ndarray
    ) -> None:
        self._ids = ids
        self._vectors_as = cache(vectors.astype)
        self._distances = distances.T.copy()
        self._gaps = np.empty_like(self._distances)
        self._squares = np.square(vectors, dtype=np.float64).sum(axis=1)
        self._longest = self._squares.max()
        self._farthest = float(distances.max())
        self.scored = 0

    def search(
        self,
        query_id: int,
        query: np.ndarray,
        distances: np.ndarray,
        k: int,
        floor: int = _INT64_INFO.min,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` ids and scores that reach `floor`, best first, excluding `query_id`."""
        query_sq_norm = np.square(query, dtype=np.float64).sum()
        upper_bounds = self._bounds(query_sq_norm, distances)
        candidates = np.flatnonzero((upper_bounds >= floor) & (self._ids != query_id))
        dtype = next(
            dtype
            for limit, dtype in _EXACT_DTYPE_LIMITS
            if query_sq_norm * self._longest < limit**2
        )
        vectors = self._vectors_as(dtype)
        query = query.astype(dtype)
        ids = scores = np.zeros(0, np.int64)
        batch_size = _FIRST_STEP
        while len(candidates):
            if len(candidates) > batch_size:
                candidates = candidates[
                    np.argpartition(-upper_bounds[candidates], batch_size)
                ]
            rows = candidates[:batch_size]
            candidates = candidates[batch_size:]
            batch_size = batch_size * _STEP_GROWTH
            self.scored += len(rows)
            batch_scores = _to_int64(vectors.take(rows, axis=0) @ query)
            if (meets_floor := batch_scores >= floor).any():
                ids = np.append(ids, self._ids[rows[meets_floor]])
                scores = np.append(scores, batch_scores[meets_floor])
                top_k = np.lexsort((ids, ~scores))[:k]
                ids, scores = ids[top_k], scores[top_k]
                if len(ids) == k:
                    floor = scores[-1]
                    candidates = candidates[upper_bounds[candidates] >= floor]
        return ids, scores

    def _bounds(self, query_sq_norm: float, distances: np.ndarray) -> np.ndarray:
        """Return an upper bound on each vector's score for a query with the given squared norm."""
        gaps = np.subtract(self._distances, distances[:, None], out=self._gaps)
        min_distances = np.abs(gaps, out=gaps).max(axis=0).astype(np.float64)
        tolerance = (
            _ROUNDING_TOLERANCE * max(self._farthest, float(distances.max())) ** 2
        )
        return np.maximum(
            (query_sq_norm + self._squares - min_distances**2) / 2 + tolerance,
            _INT64_INFO.min,
        )


def _to_int64(products: np.ndarray) -> np.ndarray:
    if products.dtype == object:
        products = np.clip(products, _INT64_INFO.min, _INT64_INFO.max)
    return products.astype(np.int64)


def _search_tile(queries: pa.Table, block: pa.Table, dim: int, k: int) -> pa.Table:
    def unpack(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        distances = pc.list_flatten(rows["distances"]).to_numpy().reshape(len(rows), -1)
        return rows["vec_id"].to_numpy(), _to_matrix(rows["vector"], dim), distances

    if not len(queries) or not len(block):
        return pa.table(
            dict.fromkeys(("query_id", "vec_id", "score"), np.zeros(0, np.int64))
        )
    index = PivotTable(*unpack(block))
    query_rows = zip(*unpack(queries), queries["floor"].to_pylist())
    ids, scores = zip(*(index.search(*query, k, floor) for *query, floor in query_rows))
    query_ids = queries["vec_id"].take(
        arrays.parent_indices(arrays.lengths_to_offsets(list(map(len, ids))))
    )
    return pa.table(
        {"query_id": query_ids, "vec_id": np.hstack(ids), "score": np.hstack(scores)}
    )

"""Exact top-k movie similarity by audience overlap.

Movies are hashed into blocks. A task receives the movie list of every user who rated a movie in
its block, counts all co-occurrences of those movies, and emits only their top neighbours. This
avoids shuffling movie pairs. The replicated data is still quadratic in list length, so each movie
is encoded in a few bytes, and blocks are processed in batches that each shuffle only a small
multiple of the input. Three kinds of skew are handled separately, without approximation:

* A movie with too many pairs for one task is salted into slices, whose partial counts are summed.
* Long lists are split into chunks (`piece`), so that no task expands all of a heavy user's pairs.
* Hubs, users who each generate a large share of all pairs, are not counted pair by pair. Each
  movie stores its hubs in a bitmask, from which their contribution to any overlap is computed.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.operators.lookup import lookup_join
from reelpulse.operators.ranking import top_rows_per_group
from reelpulse.operators.records import filter_known_user_and_movie
from reelpulse.operators.sizing import (
    run_in_batches,
    group_by_high_cardinality,
    task_count,
)
from reelpulse.scratch import materialize, write_scratch_table

# A hub generates more than 1/_HUB_SHARE of all pairs, so the hub bitmask always fits in a long.
_HUB_SHARE = 63
_PAIR_COLUMNS = ("movie_id", "other_movie_id", "both_audiences", "common_hubs")
_MOVIE_COLUMNS = ("movie_id", "audience", "hubs")
# Batch size: this many pairs per view (distinct user and movie), or this many blocks if larger.
_WAVE_PAIRS_PER_VIEW, _WAVE_BLOCKS = 5, 64
_BLOCKS_PER_TASK = 4


def similar_movies(
    ratings: DataFrame,
    limit: int = 10,
    min_shared: int = 3,
    *,
    piece_movies: int = 2_000,
    pairs_per_task: int = 1_000_000,
) -> DataFrame:
    """Return each movie's top `limit` neighbours by Jaccard similarity of their audiences.

    Neighbours share at least `min_shared` users. `piece_movies` (movies per chunk of a user's
    list) and `pairs_per_task` (pairs a task counts at a time) affect only performance.
    """
    if min_shared < 1:
        raise ValueError("neighbours must share at least one user")
    tasks = task_count(ratings)
    cores = ratings.sparkSession.sparkContext.defaultParallelism
    user_movies = filter_known_user_and_movie(ratings).select("user_id", "movie_id")
    views = write_scratch_table(
        user_movies.repartition(tasks, "user_id", "movie_id").distinct()
    )
    encoded_views, widths, view_count = _encode_views(
        views.rows, limit, min_shared, piece_movies, tasks
    )
    pairs_per_batch = max(
        _WAVE_PAIRS_PER_VIEW * view_count, _WAVE_BLOCKS * pairs_per_task
    )
    replicated = _replicate_views(encoded_views, tasks)
    views.discard()

    load = F.sum(F.length("others") / sum(widths)).alias("load")
    movie_loads = materialize(replicated.groupBy("entry").agg(load))
    pair_count = movie_loads.agg(F.sum("load")).first()[0] or 1
    num_batches = ceil(pair_count / pairs_per_batch)
    blocks_per_batch = max(ceil(pair_count / num_batches / pairs_per_task), cores)
    num_slices = F.ceil(2 * F.col("load") / pairs_per_task).alias("slices")
    hot_movies = movie_loads.where(F.col("load") > pairs_per_task).select(
        "entry", num_slices
    )
    block_hash = F.xxhash64("entry", F.pmod(F.xxhash64("user_id", "piece"), "slices"))
    with_blocks = lookup_join(replicated, hot_movies, ["entry"], "left").select(
        F.pmod(block_hash, num_batches * blocks_per_batch).cast("int").alias("block"),
        F.col("slices").isNull().alias("is_whole"),
        F.unhex("entry").alias("entry"),
        "is_counted",
        "others",
    )

    def count_overlaps(batch_index: int) -> DataFrame:
        batch = with_blocks.where(
            F.floor(F.col("block") / blocks_per_batch) == batch_index
        )
        partitioned = batch.repartitionById(
            max(blocks_per_batch // _BLOCKS_PER_TASK, cores), "block"
        )
        schema = ", ".join(f"{name} bigint" for name in (*_PAIR_COLUMNS, "counted"))
        return partitioned.groupBy("block").applyInArrow(
            _make_pair_counter(widths, limit, min_shared), schema
        )

    by_pair = group_by_high_cardinality(
        run_in_batches(num_batches, count_overlaps), *_PAIR_COLUMNS
    )
    return _best(by_pair.agg(F.sum("counted").alias("counted")), limit, min_shared)


def _encode_views(
    views: DataFrame, limit: int, min_shared: int, piece_movies: int, tasks: int
) -> tuple[DataFrame, list[int], int]:
    """Return the pruned, encoded views, the entry field widths in bytes, and the total view count.

    A view's `entry` is the hex encoding of its movie's ID, `audience` and `hubs` bitmask.

    Among movies with the same hubs, those with the smallest audiences are the most similar to any
    movie with which they share no other user. A hub therefore needs only `limit` candidates per
    bitmask, plus one in case a candidate is the movie itself.
    """
    length = F.col("length")
    user_pairs = F.col("length") ** 2
    by_user = group_by_high_cardinality(views, "user_id", tasks=tasks)
    user_counts = materialize(by_user.agg(F.count("*").alias("length")))
    view_count, pair_count = (
        user_counts.agg(F.sum(length), F.sum(user_pairs)).fillna(0).first()
    )
    heavy_users = write_scratch_table(user_counts.where(length > piece_movies))
    hub_ids = sorted(
        row.user_id
        for row in heavy_users.rows.where(
            user_pairs > pair_count / _HUB_SHARE
        ).collect()
    )
    views = views.withColumn(
        "hub", F.array_position(F.lit(hub_ids).cast("array<string>"), F.col("user_id"))
    )
    hub_bit = F.when(F.col("hub") > 0, F.expr("shiftleft(1L, int(hub))")).otherwise(0)
    aggregates = (F.count("*").alias("audience"), F.bit_or(hub_bit).alias("hubs"))
    movies = materialize(views.groupBy("movie_id").agg(*aggregates))
    audiences = movies.select("movie_id", "audience")
    hub_candidates = top_rows_per_group(
        movies, "hubs", ["audience", "movie_id"], limit + 1
    )
    hex_lengths = movies.agg(
        *(F.max(F.length(F.hex(name))) for name in _MOVIE_COLUMNS)
    ).first()
    widths = [ceil((hex_length or 1) / 2) for hex_length in hex_lengths]
    entry = F.concat(
        *(
            F.lpad(F.hex(name), 2 * width, "0")
            for name, width in zip(_MOVIE_COLUMNS, widths)
        )
    )
    movies = movies.join(
        hub_candidates.select("movie_id", "position"), "movie_id", "left"
    )
    movies = movies.where(F.col("audience") >= min_shared).select(
        "movie_id",
        entry.alias("entry"),
        (F.bit_count("hubs") >= min_shared).alias("hubs_suffice"),
        F.col("position").isNotNull().alias("is_offered"),
    )
    chunk_counts = heavy_users.select(
        "user_id", F.ceil(length / piece_movies).alias("pieces")
    )
    with_chunks = lookup_join(
        views, chunk_counts, ["user_id"], "left", sizes=user_counts
    ).fillna(1, ["pieces"])
    is_non_hub = F.col("hub") == 0
    encoded_views = lookup_join(with_chunks, movies, ["movie_id"], sizes=audiences)
    encoded_views = encoded_views.where(is_non_hub | F.col("hubs_suffice")).select(
        "user_id",
        "entry",
        "pieces",
        F.pmod(F.xxhash64("movie_id"), "pieces").alias("piece"),
        is_non_hub.alias("is_counted"),
        (~is_non_hub & F.col("is_offered")).alias("is_offered"),
    )
    return encoded_views, widths, view_count


def _replicate_views(views: DataFrame, tasks: int) -> DataFrame:
    """Pair each view's `entry` with every chunk of its user's candidates, packed in `others`.

    A hub's candidates are its movies flagged `is_offered`. For other users, all of their movies
    are candidates and are collected only once. Only the lists are materialized; they are
    replicated lazily each time the result is read.
    """
    entries = F.collect_list("entry")
    hub_candidates = F.collect_list(F.when(F.col("is_offered"), F.col("entry")))
    candidates = F.when(F.col("is_counted"), entries).otherwise(hub_candidates)
    movie_lists = materialize(
        group_by_high_cardinality(
            views, "user_id", "is_counted", "pieces", "piece", tasks=tasks
        ).agg(
            entries.alias("own"), F.unhex(F.array_join(candidates, "")).alias("others")
        )
    )
    join_keys = ["user_id", "piece"]
    multi_chunk = movie_lists.where("pieces > 1")
    chunk_ids = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("pieces") - 1))
    replicated = (
        multi_chunk.drop("others")
        .withColumn("piece", chunk_ids)
        .repartition(tasks, *join_keys)
    )
    chunk_pairs = materialize(
        replicated.join(
            multi_chunk.where(F.length("others") > 0).select(*join_keys, "others"),
            join_keys,
        )
    )
    return (
        movie_lists.where("pieces = 1")
        .unionByName(chunk_pairs)
        .select(*join_keys, "is_counted", "others", F.explode("own").alias("entry"))
    )


def _make_pair_counter(
    widths: list[int], limit: int, min_shared: int
) -> Callable[[pa.Table], pa.Table]:
    """Build an `applyInArrow` function that counts the non-hub users shared by each movie pair.

    The function outputs `_PAIR_COLUMNS` and `counted`. It returns all pairs for salted movies,
    whose counts are partial, and only the top `limit` pairs for other movies.
    """
    entry_size = sum(widths)

    def decode_fields(entries: np.ndarray) -> list[np.ndarray]:
        parts = np.split(entries, np.cumsum(widths)[:-1], axis=1)
        padded = (np.pad(part, ((0, 0), (8 - part.shape[1], 0))) for part in parts)
        return [part.ravel().view(">i8").astype(np.int64) for part in padded]

    def factorize(packed_lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct entries as rows of bytes, and each entry's index into those rows."""
        buffer = pa.py_buffer(b"".join(packed_lists.to_numpy()))
        entries = pa.Array.from_buffers(
            pa.binary(entry_size), len(buffer) // entry_size, [None, buffer]
        )
        encoded = entries.dictionary_encode()
        dictionary = encoded.dictionary
        distinct = np.frombuffer(
            dictionary.buffers()[1] or b"", np.uint8, len(dictionary) * entry_size
        )
        return distinct.reshape(-1, entry_size), encoded.indices.to_numpy().astype(
            np.int64
        )

    def bit_count(masks: np.ndarray) -> np.ndarray:
        return np.bitwise_count(masks.view(np.uint64)).astype(np.int64)

    def count_pairs(block: pa.Table) -> pa.Table:
        (movies, movie_idx), (others, other_idx) = factorize(block["entry"]), factorize(
            block["others"]
        )
        movie_ids, audience, hubs = decode_fields(movies)
        is_unsalted = np.bincount(movie_idx, block["is_whole"].to_numpy()) > 0
        lengths = pc.binary_length(block["others"]).to_numpy() // entry_size

        # Bit layout of a pair key, high to low: movie index, other movie index, non-hub flag.
        pair_keys = (
            np.repeat(movie_idx << 32 | block["is_counted"].to_numpy(), lengths)
            | other_idx << 1
        )
        pair_keys.sort()
        run_ends = np.flatnonzero(np.diff(pair_keys >> 1, append=-1))
        counts = np.diff(np.cumsum(pair_keys & 1)[run_ends], prepend=0)
        pair_keys = pair_keys[run_ends]
        min_counts = np.where(is_unsalted, min_shared - bit_count(hubs), 0)
        may_qualify = counts >= min_counts[pair_keys >> 32]
        counts = counts[may_qualify]
        pair_keys = pair_keys[may_qualify]

        movie_idx = pair_keys >> 32
        other_ids, other_audience, other_hubs = decode_fields(
            others[pair_keys % 2**32 >> 1]
        )
        audience_sum = audience[movie_idx] + other_audience
        common_hubs = bit_count(hubs[movie_idx] & other_hubs)
        shared_users = counts + common_hubs
        is_candidate = (other_ids != movie_ids[movie_idx]) & (
            (shared_users >= min_shared) | ~is_unsalted[movie_idx]
        )
        order = np.lexsort(
            (other_ids, -shared_users / (audience_sum - shared_users), movie_idx)
        )
        order = order[is_candidate[order]]
        sorted_movie_idx = movie_idx[order]
        position = np.arange(len(sorted_movie_idx)) - np.searchsorted(
            sorted_movie_idx, sorted_movie_idx
        )
        output_idx = order[(position < limit) | ~is_unsalted[sorted_movie_idx]]
        columns = (movie_ids[movie_idx], other_ids, audience_sum, common_hubs, counts)
        return pa.table(
            [column[output_idx] for column in columns], [*_PAIR_COLUMNS, "counted"]
        )

    return count_pairs


def _best(overlaps: DataFrame, limit: int, min_shared: int) -> DataFrame:
    shared_users = F.col("counted") + F.col("common_hubs")
    neighbours = overlaps.where(shared_users >= min_shared).withColumns(
        {
            "shared_users": shared_users,
            "similarity": shared_users / (F.col("both_audiences") - shared_users),
        }
    )
    order_by = [F.desc("similarity"), "other_movie_id"]
    top_neighbours = top_rows_per_group(neighbours, "movie_id", order_by, limit)
    return top_neighbours.select(
        "movie_id", "position", "other_movie_id", "shared_users", "similarity"
    )

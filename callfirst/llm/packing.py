"""Pack documents into training sequences with Sum-of-Squares bin packing (Csirik et al., 2006).

Let N(g) be the number of open sequences with room for exactly g more tokens. Each piece is placed to
minimise the sum of all N(g)^2, which keeps a few gaps of every size available for later pieces to fill.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from callfirst.llm.batches import (
    Batches,
    to_binary_array,
    lengths_to_offsets,
    map_batches,
    concat_ranges,
    split_text_batches,
)
from callfirst.llm.documents import select_texts
from callfirst.llm.tokens import encoder_for, resolve_vocabulary_path
from callfirst.plans.scratch import stage

PIECES_PER_POOL = 50_000
"""Target number of pieces packed together. Pools of this size leave about 0.1% of capacity unused."""

_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)
_UNAVAILABLE = 1 << 60


def pack_documents(
    docs: DataFrame,
    capacity: int,
    end_id: int,
    vocabulary: str | None = None,
    pool_pieces: int = PIECES_PER_POOL,
) -> DataFrame:
    """Pack each document's tokens, followed by ``end_id``, into sequences of at most ``capacity`` tokens.

    Only documents longer than ``capacity`` are split: the first piece holds the remainder and the rest are
    full. The result has one row per piece: ``doc_id``, ``piece``, its ``start`` in the document, ``length``,
    32-bit little-endian ``ids``, ``sequence_id`` and its ``offset`` in that sequence.

    A null or empty text produces a piece containing only ``end_id``. Each row is a separate document,
    including duplicates and rows with a null id. Pieces of equal length are placed in input order.
    Empty input returns an empty result. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    tokenized = map_batches(
        select_texts(docs),
        partial(
            _tokenize_and_split, resolve_vocabulary_path(vocabulary), capacity, end_id
        ),
        _PIECE_SCHEMA,
    )
    pieces = stage(
        tokenized.withColumn("piece_id", monotonically_increasing_id()), "pieces"
    )
    is_full = col("length") == capacity

    # Shuffle only lengths to the pools, not token ids. Full pieces already fill a sequence and skip packing.
    lengths = pieces.filter(~is_full).select("piece_id", "length")
    pools = lengths.withColumn(
        "pool", pmod(xxhash64("piece_id"), lengths.count() // pool_pieces + 1)
    )
    assignments = pools.groupBy("pool").applyInArrow(
        lambda pool: _pack_pool(pool, capacity),
        "piece_id long, sequence_id long, offset long",
    )
    full_pieces = pieces.filter(is_full).withColumns(
        {"sequence_id": col("piece_id"), "offset": lit(0).cast("long")}
    )
    return full_pieces.unionByName(
        pieces.filter(~is_full).join(assignments, "piece_id")
    ).drop("piece_id")


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, plus its pieces' ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces)
        .selectExpr(
            "sequence_id",
            "n_tokens",
            "aggregate(pieces.ids, X'', (done, more) -> done || more) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def pack_sum_of_squares(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Assign a bin to each length in input order, breaking ties by tightest fit."""
    open_bins: list[list[int]] = [[] for _ in range(capacity)]
    # Change in the sum when a bin is removed from or added to each gap size. Empty and full bins are excluded.
    remove_cost = np.full(capacity + 1, _UNAVAILABLE)
    add_cost = np.ones(capacity + 1, np.int64)
    remove_cost[capacity] = add_cost[0] = 0

    def update_costs(gap: int) -> None:
        count = len(open_bins[gap])
        remove_cost[gap], add_cost[gap] = (
            1 - 2 * count if count else _UNAVAILABLE
        ), 2 * count + 1

    bins, n_bins = [], 0
    for length in lengths.tolist():
        remaining = int(
            (remove_cost[length:] + add_cost[: capacity + 1 - length]).argmin()
        )
        if remaining + length == capacity:
            bins.append(n_bins)
            n_bins += 1
        else:
            bins.append(open_bins[remaining + length].pop())
            update_costs(remaining + length)
        if remaining:
            open_bins[remaining].append(bins[-1])
            update_costs(remaining)
    return np.array(bins, np.int64)


def pack_lengths(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Assign bins to ``lengths``, which must be sorted in descending order.

    Sum-of-Squares reserves gaps for future pieces, leaving some bins underfilled when the input ends.
    Bins with below-average fill are therefore repacked together until the bin count stops decreasing.
    """
    bins = pack_sum_of_squares(lengths, capacity)
    while True:
        fill = np.bincount(bins, lengths)
        is_underfilled = fill < fill.mean()
        repack_indices = np.flatnonzero(is_underfilled[bins])
        repacked = pack_sum_of_squares(lengths[repack_indices], capacity)
        if repacked.max(initial=-1) + 1 >= np.count_nonzero(is_underfilled):
            return bins
        bins[repack_indices] = len(fill) + repacked
        bins = np.unique(bins, return_inverse=True)[1]


def _pack_pool(pool: pa.Table, capacity: int) -> pa.Table:
    """Pack one pool. Each sequence takes its first piece's id, so ids are unique without coordination across pools."""
    pool = pool.sort_by([("length", "descending"), ("piece_id", "ascending")])
    bins = pack_lengths(pool["length"].to_numpy(), capacity)
    order = np.argsort(bins, kind="stable")
    piece_ids = pool["piece_id"].to_numpy()[order]
    offsets = lengths_to_offsets(pool["length"].to_numpy()[order])
    bin_starts = lengths_to_offsets(np.bincount(bins))[bins[order]]
    return pa.table(
        {
            "piece_id": piece_ids,
            "sequence_id": piece_ids[bin_starts],
            "offset": offsets[:-1] - offsets[bin_starts],
        }
    )


def _tokenize_and_split(
    vocabulary: str, capacity: int, end_id: int, batches: Batches
) -> Batches:
    for batch in split_text_batches(batches):
        ids, offsets = encoder_for(vocabulary).encode(batch["text"], end_id)
        n_tokens = np.diff(offsets)
        n_pieces = -(-n_tokens // capacity)
        doc_index = np.repeat(np.arange(len(batch)), n_pieces)
        piece_index = concat_ranges(np.zeros_like(n_pieces), n_pieces)
        stop = n_tokens[doc_index] - (n_pieces[doc_index] - 1 - piece_index) * capacity
        start = np.maximum(stop - capacity, 0)
        tokens = to_binary_array(
            ids.astype("<u4", copy=False), lengths_to_offsets(stop - start)
        )
        yield pa.record_batch(
            [batch["doc_id"].take(doc_index), piece_index, start, stop - start, tokens],
            _PIECE_SCHEMA,
        )

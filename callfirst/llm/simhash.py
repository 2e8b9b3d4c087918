"""Near-duplicate detection using SimHash (Charikar, 2002) and a generalised pigeonhole search.

Exact duplicates share a fingerprint, so only distinct fingerprints are searched. Each is indexed under one
key per bit partition and probes the keys within its own thresholds. Skewed keys are split into tiles of
bounded size. Tasks verify the full Hamming distance and emit only the edges needed to preserve connectivity.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, collect_list, count_if, struct

from callfirst.llm.batches import (
    Batches,
    lengths_to_offsets,
    map_batches,
    concat_ranges,
    slice_by_size,
    split_text_batches,
)
from callfirst.llm.components import find_connected_components, to_star_edges
from callfirst.llm.documents import select_texts
from callfirst.llm.pigeonhole import (
    FINGERPRINT_BITS,
    Search,
    to_bit_matrix,
    count_blocks,
    group_correlated_bits,
)
from callfirst.plans.scratch import stage
from callfirst.plans.sizing import get_shuffle_partitions
from callfirst.plans.skew import lookup_join

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42

TILE_ROWS = 4_096
"""Keys with more members or probes than this are split into tiles of roughly this size."""

_FINGERPRINTS_PER_BATCH = 4_096
_PAIRS_PER_BATCH = 1 << 20

_FINGERPRINT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text_hash": pa.int64(), "fingerprint": pa.int64()}
)
_POSTING_SCHEMA = pa.schema(
    {"key": pa.int64(), "fingerprint": pa.int64(), "is_probe": pa.bool_()}
)
_EDGE_SCHEMA = pa.schema({"first": pa.int64(), "second": pa.int64()})
_CELL_COUNT_SCHEMA = pa.schema({"cell": pa.int64(), "count": pa.int64()})


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``fingerprint`` (long), ``component_id`` and ``kept`` for each row.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. The component id
    is the smallest ``doc_id`` in the component (nulls last), and that document is marked as kept.

    Null texts and texts without words get fingerprint zero and are clustered normally. A text shorter
    than one shingle forms a single shingle, and long texts use all their shingles. Duplicate rows get
    the same result. If different texts share an id, the smaller ``text_hash`` breaks the tie. Empty
    input gives empty output. Other columns are ignored.
    """
    fingerprints = stage(
        map_batches(
            select_texts(docs),
            partial(_fingerprint_rows, shingle_words),
            _FINGERPRINT_SCHEMA,
        ),
        "prints",
    )
    sort_key = struct(col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    distinct = stage(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("keeper")),
        "distinct-prints",
    )
    roots = find_connected_components(
        find_hamming_edges(distinct, max_distance)
    ).withColumnRenamed("node", "fingerprint")

    root = coalesce("root", "fingerprint")
    with_roots = stage(
        distinct.join(roots, "fingerprint", "left").withColumn("root", root),
        "rooted-prints",
    )
    representatives = with_roots.groupBy("root").agg(F.min("keeper").alias("keeper"))
    clusters = lookup_join(
        with_roots.select("fingerprint", "root"), representatives, ["root"]
    ).drop("root")
    return lookup_join(fingerprints, clusters, ["fingerprint"]).select(
        *fingerprints.columns,
        col("keeper.doc_id").alias("component_id"),
        (sort_key == col("keeper")).alias("kept"),
    )


def find_hamming_edges(
    distinct_fingerprints: DataFrame,
    max_distance: int,
    partitions: int | None = None,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return edges (``first``, ``second``) giving the same components as all pairs within ``max_distance``.

    The input must have distinct ``fingerprint`` values. The bits are split into three ``partitions`` by
    default, or two wider ones when three would leave hundreds of fingerprints per key. Any partition
    count of two or more gives the same components.
    """
    fingerprints = distinct_fingerprints.select("fingerprint")
    count = fingerprints.count()
    partitions = partitions or (3 if count < 1 << 28 else 2)
    if not 2 <= partitions <= FINGERPRINT_BITS:
        raise ValueError(
            f"The bits must be cut into 2 to {FINGERPRINT_BITS} partitions."
        )
    layout = group_correlated_bits(
        _aggregate_counts(fingerprints, _count_bit_pairs), count, partitions
    )
    search = Search.from_counts(
        layout,
        _aggregate_counts(fingerprints, partial(count_blocks, partitions=layout)),
        max_distance,
    )

    # Repartition first: each fingerprint expands to dozens of postings, so a whole file is too large for one task.
    repartitioned = fingerprints.repartition(
        get_shuffle_partitions(fingerprints.sparkSession), "fingerprint"
    )
    postings = stage(
        map_batches(repartitioned, partial(_emit_postings, search), _POSTING_SCHEMA),
        "postings",
    )
    return map_batches(
        _build_candidate_tiles(postings, tile_rows),
        partial(_verify_candidates, max_distance),
        _EDGE_SCHEMA,
    )


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash as a signed integer, with the bits that are set in over half of the shingle hashes.

    Words are split on ASCII whitespace, and only A to Z are lower-cased.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(words[shift:] for shift in range(min(shingle_words, len(words)))),
            strict=False,
        ),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    majority = (
        to_bit_matrix(hashes.view(np.int64)).sum(0, dtype=np.uint32) > len(hashes) // 2
    )
    return int.from_bytes(
        np.packbits(majority, bitorder="little"), "little", signed=True
    )


def _fingerprint_rows(shingle_words: int, batches: Batches) -> Batches:
    for batch in split_text_batches(batches):
        fingerprints = [
            simhash(text, shingle_words)
            for text in batch["text"].cast(pa.large_binary()).to_pylist()
        ]
        yield pa.record_batch(
            [batch["doc_id"], batch["text_hash"], fingerprints], _FINGERPRINT_SCHEMA
        )


def _steps(batches: Batches) -> Iterator[np.ndarray]:
    for batch in batches:
        for start in range(0, len(batch), _FINGERPRINTS_PER_BATCH):
            yield batch["fingerprint"][
                start : start + _FINGERPRINTS_PER_BATCH
            ].to_numpy()


def _count_bit_pairs(fingerprints: np.ndarray) -> np.ndarray:
    bits = to_bit_matrix(fingerprints).astype(np.float32)
    return (bits.T @ bits).astype(np.int64)


def _aggregate_counts(
    fingerprints: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum the fixed-shape count arrays returned by ``count_fn`` over all fingerprints."""
    total = count_fn(np.empty(0, np.int64))

    def count_partition(batches: Batches) -> Batches:
        counts = np.ravel(sum(map(count_fn, _steps(batches))))
        yield pa.record_batch(
            [np.flatnonzero(counts), counts[counts != 0]], _CELL_COUNT_SCHEMA
        )

    sums = (
        map_batches(fingerprints, count_partition, _CELL_COUNT_SCHEMA)
        .groupBy("cell")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    total.flat[sums["cell"].to_numpy()] = sums["count"].to_numpy()
    return total


def _emit_postings(search: Search, batches: Batches) -> Batches:
    for fingerprints in _steps(batches):
        for keys in search.index_keys(fingerprints):
            yield pa.record_batch(
                [keys, fingerprints, np.zeros(len(keys), bool)], _POSTING_SCHEMA
            )
        for keys, probes in search.probes(fingerprints):
            yield pa.record_batch(
                [keys, probes, np.ones(len(keys), bool)], _POSTING_SCHEMA
            )


def _build_candidate_tiles(postings: DataFrame, tile_rows: int) -> DataFrame:
    """Group postings into ``probes`` and ``members`` lists, with each of a key's probe-member pairs in exactly one row."""
    grid_sizes = postings.groupBy("key").agg(
        ceil(count_if("is_probe") / tile_rows).alias("n_rows"),
        ceil(count_if(~col("is_probe")) / tile_rows).alias("n_columns"),
    )
    skewed_keys = stage(
        grid_sizes.filter("n_rows > 1 OR n_columns > 1"), "crowded-keys"
    )
    with_grid_sizes = lookup_join(postings, skewed_keys, ["key"], "left")
    grid_postings = with_grid_sizes.fillna(1, ["n_rows", "n_columns"]).filter(
        "n_rows * n_columns > 0"
    )
    # Hash each probe to one row of its key's grid and replicate it across the columns, and vice versa for members.
    replicated = grid_postings.selectExpr(
        "*", "explode(sequence(0, if(is_probe, n_columns, n_rows) - 1)) AS visit"
    ).selectExpr(
        "key",
        "if(is_probe, pmod(xxhash64(fingerprint), n_rows), visit) AS tile_row",
        "if(is_probe, visit, pmod(xxhash64(fingerprint), n_columns)) AS tile_column",
        "if(is_probe, fingerprint, NULL) AS probe",
        "if(is_probe, NULL, fingerprint) AS member",
    )
    tile_keys = ["key", "tile_row", "tile_column"]
    # Repartition first, since map-side aggregation of collect_list does not reduce the shuffle size.
    tiles = (
        replicated.repartition(*tile_keys)
        .groupBy(*tile_keys)
        .agg(
            collect_list("probe").alias("probes"),
            collect_list("member").alias("members"),
        )
    )
    return tiles.filter("size(probes) > 0 AND size(members) > 0").select(
        "probes", "members"
    )


def _verify_candidates(max_distance: int, batches: Batches) -> Batches:
    for batch in batches:
        probes = batch["probes"].flatten().to_numpy()
        members = batch["members"].flatten().to_numpy()
        member_counts = pc.list_value_length(batch["members"]).to_numpy()
        tile_indices = np.repeat(
            np.arange(len(batch)), pc.list_value_length(batch["probes"]).to_numpy()
        )
        starts = lengths_to_offsets(member_counts)[tile_indices]
        pair_counts = member_counts[tile_indices]
        nodes = roots = np.empty(0, np.int64)
        for chunk in slice_by_size(pair_counts, _PAIRS_PER_BATCH):
            queries = probes[chunk].repeat(pair_counts[chunk])
            candidates = members.take(concat_ranges(starts[chunk], pair_counts[chunk]))
            # Each matching pair is found in both directions, so keep only one.
            is_match = (
                np.bitwise_count((queries ^ candidates).view(np.uint64)) <= max_distance
            ) & (candidates < queries)
            nodes, roots = to_star_edges(
                np.append(nodes, queries[is_match]),
                np.append(roots, candidates[is_match]),
            )
        yield pa.record_batch([nodes, roots], _EDGE_SCHEMA)

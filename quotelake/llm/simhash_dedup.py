"""Near-duplicate detection by SimHash and pigeonhole blocking (Manku et al., 2007).

A fingerprint is split into `max_distance + 3` blocks, so any pair within that distance matches on
at least three blocks. Fingerprints are bucketed by every combination of three blocks, and Hamming
distance is verified only within a bucket. Three optimizations keep large duplicate clusters cheap:

- Identical fingerprints are deduplicated first, with map-side aggregation.
- An oversized bucket is split by the same principle, on the bits in which its members still differ.
- Each bucket emits a spanning forest instead of all of its edges.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from quotelake.llm.documents import doc_id, document_key, per_text
from quotelake.llm.hamming import N_BITS, bits_of, block_masks, from_bits
from quotelake.operators.components import connected_components
from quotelake.operators.joins import lookup_join
from quotelake.sources.scratch import materialize

MAX_BUCKET = 512

# Use Spark's seed so that shingle hashes match its `xxhash64` function.
_SEED = 42
_MATCHING_BLOCKS = 3
_SHINGLE_BATCH_SIZE = 2**15
_BUCKET_KEYS = ["mask", "key"]


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_bucket_size: int = MAX_BUCKET,
) -> DataFrame:
    """Return each row's `doc_id`, 64-bit `fingerprint` and near-duplicate `component_id`.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A fingerprint bit is set if
    it is set in over half of the text's XXH64 shingle hashes, counting repeats. Documents share an
    edge if their fingerprints differ in at most `max_distance` bits. Each connected component is
    identified by its smallest `doc_id`, which is null only if all of its ids are null.

    A text shorter than a shingle counts as one shingle. A null or wordless text has fingerprint 0
    and is matched like any other. Long texts are not truncated, duplicate rows are preserved, other
    columns are ignored, and empty input gives no rows. `max_bucket_size` doesn't affect the result.
    """
    fingerprinted = _compute_fingerprints(documents, shingle_words)
    clusters = _groups(fingerprinted, max_distance, max_bucket_size)
    leader = F.coalesce("leader", "document_key")
    return lookup_join(fingerprinted, clusters, ["fingerprint"], "left").select(
        "doc_id",
        "fingerprint",
        F.when(~leader["lacks_id"], leader["id"]).alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one full row per `find_near_duplicates` component, choosing the smallest id."""
    fingerprinted = _compute_fingerprints(documents, shingle_words)
    clusters = _groups(fingerprinted, max_distance, MAX_BUCKET)
    to_drop = lookup_join(fingerprinted, clusters, ["fingerprint"]).filter(
        "document_key != leader"
    )
    # Deduplicating on the join key reuses the shuffle that the join already needs.
    return (
        documents.select(document_key(), F.struct("*").alias("row"))
        .dropDuplicates(["document_key"])
        .join(to_drop.select("document_key").distinct(), "document_key", "left_anti")
        .select("row.*")
    )


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, max_bucket_size: int = MAX_BUCKET
) -> DataFrame:
    """Return edges (`one`, `other`) between the distinct values of `fingerprint`.

    The edges form the same connected components as all pairs within `max_distance` bits would.
    """
    if not 0 <= max_distance <= 10:
        raise ValueError("max_distance must lie between 0 and 10")
    # Above this size, a bucket has enough varying bits for every refined block to split it.
    max_bucket_size = max(max_bucket_size, 2**max_distance)
    blocks = block_masks(max_distance + _MATCHING_BLOCKS)
    masks = np.array(
        [sum(combo) for combo in combinations(blocks, _MATCHING_BLOCKS)], np.uint64
    )
    members = _assign_buckets(fingerprints, F.lit(masks.view(np.int64).tolist()))

    varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
    completed_levels = []
    while True:
        stats = members.groupBy(*_BUCKET_KEYS).agg(
            F.count("*").alias("size"), varying_bits.alias("varying")
        )
        oversized = materialize(stats.filter(F.col("size") > max_bucket_size))
        if oversized.isEmpty():
            break
        refined = oversized.select(
            *_BUCKET_KEYS, _refine_masks(max_distance + 1).alias("finer")
        )
        joined = lookup_join(members, refined, _BUCKET_KEYS, "left")
        completed_levels.append(joined.filter(F.isnull("finer")))
        members = materialize(_assign_buckets(joined, F.col("finer")).distinct())

    list_agg = F.collect_list("fingerprint").alias("fingerprints")
    buckets = [
        level.groupBy(*_BUCKET_KEYS).agg(list_agg)
        for level in [*completed_levels, members]
    ]
    candidates = reduce(DataFrame.unionByName, buckets).filter(
        F.size("fingerprints") > 1
    )
    verify = partial(_spanning_edges, max_distance=max_distance)
    return candidates.select("fingerprints").mapInArrow(
        verify, "one bigint, other bigint"
    )


def _compute_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    simhash = per_text(
        lambda texts: [_simhash(text, shingle_words) for text in texts], "bigint"
    )
    return materialize(
        documents.select(doc_id(), document_key(), simhash.alias("fingerprint"))
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED))
    bit_counts = np.zeros(N_BITS, np.int64)
    n_hashes = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts += bits_of(batch).sum(axis=0, dtype=np.uint16)
        n_hashes += len(batch)
    return from_bits(2 * bit_counts > n_hashes).view(np.int64).item()


def _groups(
    fingerprinted: DataFrame, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Map each `fingerprint` in a multi-row cluster to that cluster's smallest key (`leader`)."""
    nodes = materialize(
        fingerprinted.groupBy("fingerprint").agg(
            F.min("document_key").alias("first"), F.count("*").alias("n_rows")
        )
    )
    edges = find_hamming_edges(
        nodes.select("fingerprint"), max_distance, max_bucket_size
    )
    components = connected_components(edges, "one", "other").toDF("fingerprint", "root")
    roots = components.unionByName(
        components.selectExpr("root AS fingerprint", "root").distinct()
    )
    clustered = materialize(
        nodes.join(roots, "fingerprint", "left")
        .filter("n_rows > 1 OR root IS NOT NULL")
        .selectExpr("fingerprint", "first", "coalesce(root, fingerprint) AS root")
    )
    leaders = clustered.groupBy("root").agg(F.min("first").alias("leader"))
    return lookup_join(clustered, leaders, ["root"]).select("fingerprint", "leader")


def _assign_buckets(fingerprints: DataFrame, masks: Column) -> DataFrame:
    exploded = fingerprints.select("fingerprint", F.explode(masks).alias("mask"))
    return exploded.withColumn("key", F.expr("fingerprint & mask"))


def _refine_masks(n_blocks: int) -> Column:
    """Split a bucket's `varying` bits round-robin across masks that each keep all other bits."""
    positions = F.sequence(F.lit(0), F.lit(N_BITS - 1))
    varying_positions = F.filter(
        positions, lambda place: F.getbit("varying", place) == 1
    )

    def build_mask(block: Column) -> Column:
        block_positions = F.filter(
            varying_positions, lambda _, index: index % n_blocks == block
        )
        return F.aggregate(block_positions, F.bitwise_not("varying"), _set_bit)

    return F.transform(F.sequence(F.lit(0), F.lit(n_blocks - 1)), build_mask)


def _set_bit(mask: Column, place: Column) -> Column:
    return mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), place))


def _spanning_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Verify all buckets in a batch at once, and link each value to its component's minimum."""
    for batch in batches:
        sizes = batch["fingerprints"].value_lengths().to_numpy()
        members = batch["fingerprints"].flatten().to_numpy()
        values, nodes = np.unique(members, return_inverse=True)
        roots = np.arange(len(values))
        indices = np.arange(len(members))
        bucket_ends = np.repeat(np.cumsum(sizes), sizes)
        for offset in range(1, sizes.max(initial=0)):
            indices = indices[indices + offset < bucket_ends[indices]]
            diff_bits = (members[indices] ^ members[indices + offset]).view(np.uint64)
            matches = indices[np.bitwise_count(diff_bits) <= max_distance]
            roots = _union_components(roots, nodes[matches], nodes[matches + offset])
        is_child = values != values[roots]
        yield pa.record_batch(
            {"one": values[is_child], "other": values[roots[is_child]]}
        )


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    while (roots[src] != roots[dst]).any():
        lower, higher = np.sort([roots[src], roots[dst]], axis=0)
        np.minimum.at(roots, higher, lower)
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots

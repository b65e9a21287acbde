"""Exact deduplication using content-defined chunking, as in backup systems.

Chunk boundaries depend on the content, so identical texts and shared passages produce identical
chunks. Each document is represented by its *recipe*, the ordered list of its chunk IDs, at about 1%
of its size. Equal recipes guarantee equal texts, even when hashes collide.

A digest that occurs only once cannot be a collision, so its chunk is never shuffled. Only chunks
with duplicate digests are recomputed and shuffled for byte-for-byte comparison.
"""

import hashlib
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from quotelake.llm.documents import WHITE_SPACE, doc_id, per_text
from quotelake.operators.joins import lookup_join, split_by_bloom_filter
from quotelake.sources.scratch import materialize

# A chunk boundary follows an 8-byte window whose multiplicative hash (its product with this odd
# constant, modulo 2^64) reaches a threshold.
_CUT_BYTES = 8
_CUT_MULTIPLIER = 0x9E3779B97F4A7C15
_DIGEST_SEED = 42


def find_exact_duplicates(
    documents: DataFrame,
    ignored: str = WHITE_SPACE,
    chunk_bytes: int = 1024,
    digest_bits: int = 64,
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept`, `recipe` and binary `sha256` for each row.

    Texts are duplicates if they are identical after removing the `ignored` ASCII characters;
    `sha256` is the digest of that normalised text. Each group keeps the text with the most code
    points, breaking ties by smallest ID (nulls last). Exactly one row is `kept` even when rows are
    identical. Null text is treated as empty, long texts are compared in full, extra columns are
    ignored, and empty input produces empty output.

    Neither `chunk_bytes` (the mean chunk size) nor `digest_bits` affects which texts match.
    """
    if not ignored.isascii() or chunk_bytes < _CUT_BYTES or not 1 <= digest_bits <= 64:
        raise ValueError(
            "needs ASCII to ignore, chunk_bytes >= 8 and 1 <= digest_bits <= 64"
        )
    chunker = _Chunker(ignored.encode(), chunk_bytes, digest_bits)
    recipes = _with_recipes(documents.select(doc_id(), "text"), chunker)

    sort_key = F.struct(-F.col("n_chars"), F.isnull("doc_id"), "doc_id", "row_no")
    groups = recipes.groupBy("recipe").agg(
        F.count("*").alias("size"), F.min(sort_key).alias("keeper")
    )
    canonical = F.coalesce("keeper", sort_key)
    return lookup_join(recipes, groups.filter("size > 1"), ["recipe"], "left").select(
        "doc_id",
        canonical["doc_id"].alias("keep_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
        (canonical["row_no"] == F.col("row_no")).alias("kept"),
        "recipe",
        "sha256",
    )


def split_into_chunks(data: bytes, mean_bytes: int) -> list[bytes]:
    """Split `data` into chunks of 0.25 to 4 times `mean_bytes`; only the last may be shorter."""
    return next(_chunk_texts([data], mean_bytes))


def _chunk_texts(texts: list[bytes], mean_bytes: int) -> Iterator[list[bytes]]:
    """Yield each text's chunks, finding all cut points in one vectorised pass per byte offset."""
    min_bytes = mean_bytes // 4
    max_bytes = mean_bytes * 4
    threshold = np.uint64(2**64 - 2**64 // (mean_bytes - min_bytes))
    data, cuts_by_offset = b"".join(texts), []
    for offset in range(_CUT_BYTES):
        shifted = data[offset:]
        windows = np.frombuffer(shifted, "<u8", len(shifted) // _CUT_BYTES)
        is_cut_point = windows * np.uint64(_CUT_MULTIPLIER) >= threshold
        cuts_by_offset.append((np.flatnonzero(is_cut_point) + 1) * _CUT_BYTES + offset)
    cuts = np.sort(np.concatenate(cuts_by_offset)).tolist()

    start = 0
    for stop in accumulate(map(len, texts)):
        chunks = []
        ends = cuts[bisect_left(cuts, start + _CUT_BYTES) : bisect_left(cuts, stop)]
        for end in [*ends, stop]:
            while end - start >= (min_bytes if end < stop else 1):
                chunk_end = end if end - start <= max_bytes else start + max_bytes
                chunks.append(data[start:chunk_end])
                start = chunk_end
        yield chunks


@dataclass(frozen=True)
class _Chunker:
    """Normalises, chunks and hashes texts."""

    ignored: bytes
    chunk_bytes: int
    digest_bits: int

    def outline(self, texts: list[bytes]) -> list[tuple]:
        """Return each text's manifest: its code point count, SHA-256 and chunk digests."""
        normalised = [text.translate(None, self.ignored) for text in texts]
        n_chars = (len(text.decode(errors="replace")) for text in texts)
        sha256 = (hashlib.sha256(text).digest() for text in normalised)
        chunked = _chunk_texts(normalised, self.chunk_bytes)
        return list(
            zip(
                n_chars, sha256, (list(map(self._digest, chunks)) for chunks in chunked)
            )
        )

    def cut(self, texts: list[bytes]) -> list[list[tuple]]:
        """Split each text into `(digest, chunk)` pairs."""
        normalised = [text.translate(None, self.ignored) for text in texts]
        chunked = _chunk_texts(normalised, self.chunk_bytes)
        return [
            [(self._digest(chunk), chunk) for chunk in chunks] for chunks in chunked
        ]

    def _digest(self, chunk: bytes) -> int:
        signed = (xxh64_intdigest(chunk, _DIGEST_SEED) ^ 2**63) - 2**63
        return signed >> (64 - self.digest_bits)


def _with_recipes(texts: DataFrame, chunker: _Chunker) -> DataFrame:
    """Build each row's `recipe` of chunk IDs: a `digest` plus a `variant` to resolve collisions."""
    recipe = F.transform(
        "digests",
        lambda digest, position: F.struct(
            digest.alias("digest"),
            F.zeroifnull(F.col("variants")[position]).alias("variant"),
        ),
    )
    return (
        _resolve_digest_collisions(texts, chunker)
        .withColumn("recipe", recipe)
        .drop("digests", "variants")
    )


def _resolve_digest_collisions(texts: DataFrame, chunker: _Chunker) -> DataFrame:
    """Return each row's manifest, with `variants` for any chunks whose digests collide."""
    manifests = _build_manifests(texts, chunker)
    chunk_refs = manifests.select("doc_id", F.explode("digests").alias("digest"))
    duplicates = _find_duplicate_digests(chunk_refs)
    _, candidates = split_by_bloom_filter(
        texts, _find_docs_with_digests(chunk_refs, duplicates), ["doc_id"]
    )
    _, chunks = split_by_bloom_filter(
        _explode_chunks(candidates, chunker).drop("place"), duplicates, ["digest"]
    )
    collisions = _find_duplicate_digests(chunks.distinct())
    if collisions.isEmpty():
        return manifests.withColumn("variants", F.lit(None).cast("map<int, int>"))

    # Row numbers are not stable across reads, so affected rows get new, negative ones.
    # Both Bloom filters are built from the same IDs, so they select the same rows.
    affected_ids = _find_docs_with_digests(chunk_refs, collisions)
    unaffected, _ = split_by_bloom_filter(manifests, affected_ids, ["doc_id"])
    _, affected = split_by_bloom_filter(texts, affected_ids, ["doc_id"])
    rebuilt = _build_manifests(affected, chunker, "text").withColumn(
        "row_no", -1 - F.col("row_no")
    )
    variants = _assign_collision_variants(
        _explode_chunks(rebuilt, chunker, "row_no"), collisions
    )
    resolved = lookup_join(rebuilt.drop("text"), variants, ["row_no"], "left")
    return unaffected.unionByName(resolved, allowMissingColumns=True)


def _build_manifests(
    texts: DataFrame, chunker: _Chunker, *extra_cols: str
) -> DataFrame:
    """Compute and materialize `row_no`, `n_chars`, `sha256` and `digests` for each row."""
    manifest = per_text(
        chunker.outline, "n_chars bigint, sha256 binary, digests array<bigint>"
    )
    manifests = texts.select("doc_id", *extra_cols, manifest.alias("outline"))
    row_no = F.monotonically_increasing_id().alias("row_no")
    return materialize(manifests.select(row_no, "doc_id", *extra_cols, "outline.*"))


def _explode_chunks(texts: DataFrame, chunker: _Chunker, *extra_cols: str) -> DataFrame:
    """Return one row per `chunk`, with its `digest` and its position in the text (`place`)."""
    chunks = per_text(chunker.cut, "array<struct<digest: bigint, chunk: binary>>")
    exploded = texts.select(*extra_cols, F.posexplode(chunks).alias("place", "use"))
    return exploded.select(*extra_cols, "place", "use.*")


def _find_duplicate_digests(df: DataFrame) -> DataFrame:
    return materialize(
        df.groupBy("digest").count().filter("count > 1").select("digest")
    )


def _find_docs_with_digests(chunk_refs: DataFrame, digests: DataFrame) -> DataFrame:
    """Return IDs of documents containing any of `digests`, plus a few harmless false positives."""
    _, matched = split_by_bloom_filter(chunk_refs, digests, ["digest"])
    return materialize(matched.select("doc_id").distinct())


def _assign_collision_variants(chunks: DataFrame, collisions: DataFrame) -> DataFrame:
    """Map each colliding chunk's position to its variant, for the few rows with collisions."""
    colliding = materialize(lookup_join(chunks, collisions, ["digest"], "left_semi"))
    variant = F.row_number().over(Window.partitionBy("digest").orderBy("chunk"))
    variant_lookup = (
        colliding.select("digest", "chunk").distinct().withColumn("variant", variant)
    )
    variants = F.map_from_entries(F.collect_list(F.struct("place", "variant")))
    resolved = lookup_join(colliding, variant_lookup, ["digest", "chunk"])
    return resolved.groupBy("row_no").agg(variants.alias("variants"))

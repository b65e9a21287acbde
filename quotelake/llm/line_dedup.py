"""Remove duplicate runs of lines and duplicate passages, keeping the first occurrence.

Winnowing selects a subset of hashes as fingerprints, such that two identical runs are guaranteed
to share one. The span of text around a shared fingerprint is removed directly if the entire span
occurred earlier. Where spans with the same fingerprint differ, such as at the boundaries of a
duplicate, the match is extended line by line and word by word. Both steps group by hash instead of
comparing positions pairwise, so a line shared by a third of the corpus costs no more than others.

Spans and extensions are represented by 64-bit hashes. A text is shuffled once to remove its
duplicate runs, and once before that if it has a match to extend.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.functions.columns import prevent_inlining, let
from quotelake.llm.documents import document_key, per_text
from quotelake.llm.winnowing import (
    HASHED_SCHEMA,
    RUNS_SCHEMA,
    WINNOWED_SCHEMA,
    MatchCriteria,
    extensions_within,
    merged_runs,
    winnow,
)
from quotelake.operators.joins import lookup_join, split_by_bloom_filter
from quotelake.sources.scratch import WorkingTable, materialize


def remove_repeated_runs(
    documents: DataFrame, rule: MatchCriteria = MatchCriteria()
) -> DataFrame:
    """Return each row as a `document` struct with deduplicated `text`, plus its `deleted_runs`.

    A run is removed if it also starts at an earlier position, either in a document with a smaller
    id or in the same document. A passage may start and end at any word. Line comparison ignores
    leading and trailing whitespace. Blank lines are not compared and are removed only inside a run.
    Each deleted run records its zero-based `first_line` and `last_line` and its `start` and `end`
    byte offsets in the input text.

    Null, empty and duplicate-free texts are unchanged, and long texts are searched in full. Null
    ids sort last, and different texts with the same id are ordered by hash. Duplicate rows are
    treated as one document and all get the same result. Other columns are preserved, and empty
    input produces empty output.
    """
    # Release the intermediate hashes before shuffling the text.
    runs = WorkingTable(documents)
    runs.advance(partial(_find_candidate_matches, rule=rule))
    runs.advance(partial(_find_repeated_runs, documents=documents, rule=rule))

    keyed_documents = documents.select(document_key(), F.struct("*").alias("document"))
    text = F.col("document.text")
    deleted_runs = F.col("deleted_runs")
    merged = per_text(
        partial(merged_runs, rule=rule), RUNS_SCHEMA, F.col("runs"), column="affected"
    )
    deduplicated_text = F.when(F.size(deleted_runs) == 0, text).otherwise(
        _strip_runs(text, deleted_runs)
    )
    # If inlined, Spark would recompute the removal at each use and fail to pass it to a Python UDF.
    deduplicated = (
        _shuffle_hash_join(keyed_documents, runs.rows, "left")
        .withColumn("affected", F.when(F.isnotnull("runs"), text))
        .select("document", prevent_inlining(merged).alias("deleted_runs"))
        .withColumn("shortened", prevent_inlining(deduplicated_text))
    )
    document = F.col("document").withField("text", F.col("shortened"))
    return deduplicated.select(document.alias("document"), deleted_runs)


def _find_candidate_matches(documents: DataFrame, rule: MatchCriteria) -> DataFrame:
    """Return spans with a duplicate fingerprint, plus a few harmless Bloom filter false positives.

    The same scan also detects repeated boilerplate. Its positions are appended with a null `hash`.
    """
    winnowed = per_text(partial(winnow, rule=rule), WINNOWED_SCHEMA)
    materialized = _materialize_arrays(
        documents.select(document_key(), "text"), winnowed
    )
    spans = _explode_arrays(
        materialized, fingerprint="fingerprints", hash="hashes", extent="extents"
    )
    fingerprints = materialized.select(F.explode("fingerprints").alias("fingerprint"))
    _, candidates = split_by_bloom_filter(
        spans, materialize(_find_duplicate_fingerprints(fingerprints)), ["fingerprint"]
    )
    lines = _explode_arrays(materialized, hash="line_hashes", extent="line_extents")
    return candidates.unionByName(
        _find_repeated_boilerplate(lines, rule), allowMissingColumns=True
    )


def _find_repeated_runs(
    matches: DataFrame, documents: DataFrame, rule: MatchCriteria
) -> DataFrame:
    """Return the extents of the `runs` to remove from each affected document."""
    spans = matches.filter("hash IS NOT NULL")
    boilerplate = matches.filter("hash IS NULL").select("document_key", "extent")
    first_occurrences = materialize(_first_occurrences(spans, "fingerprint"))
    partial_matches = lookup_join(
        first_occurrences,
        _find_duplicate_fingerprints(first_occurrences),
        ["fingerprint"],
        "left_semi",
    )
    runs_to_extend = materialize(
        _group_runs_by_document(partial_matches.select("first.*"))
    )

    _, texts = split_by_bloom_filter(
        documents.select(document_key(), "text"), runs_to_extend, ["document_key"]
    )
    extension_arrays = per_text(
        partial(extensions_within, rule=rule), HASHED_SCHEMA, F.col("runs")
    )
    materialized = _materialize_arrays(
        _shuffle_hash_join(texts, runs_to_extend, "inner"), extension_arrays
    )
    extensions = _explode_arrays(materialized, hash="hashes", extent="extents")
    duplicates = _later_occurrences(spans, first_occurrences).union(
        _later_occurrences(extensions, _first_occurrences(extensions))
    )
    return _group_runs_by_document(duplicates.union(boilerplate))


def _find_repeated_boilerplate(lines: DataFrame, rule: MatchCriteria) -> DataFrame:
    """Return positions of short `lines` shared by many documents, excluding first occurrences."""
    first_per_document = lines.groupBy("hash", "document_key").agg(
        F.min("extent").alias("extent")
    )
    is_boilerplate = F.col("count") >= rule.min_boilerplate_documents
    return _later_occurrences(
        lines, _first_occurrences(first_per_document).filter(is_boilerplate)
    )


def _shuffle_hash_join(rows: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
    """Join `rows` to `lookup`, which has one row per document, using a shuffle hash join.

    `lookup` grows with the corpus, so it is never broadcast. A hash join avoids sorting the large
    rows, and if both sides are plain scans, Spark splits partitions skewed by duplicate rows.
    """
    return rows.join(lookup.hint("shuffle_hash"), "document_key", how)


def _materialize_arrays(texts: DataFrame, arrays: Column) -> DataFrame:
    keyed_arrays = texts.select("document_key", arrays.alias("arrays"))
    return materialize(keyed_arrays.select("document_key", "arrays.*"))


def _explode_arrays(df: DataFrame, **arrays: str) -> DataFrame:
    """Zip and explode each document's `arrays`, using the keywords as output column names."""
    return df.select(
        "document_key", F.inline(F.arrays_zip(*arrays.values())).alias(*arrays)
    )


def _find_duplicate_fingerprints(spans: DataFrame) -> DataFrame:
    return (
        spans.groupBy("fingerprint").count().filter("count > 1").select("fingerprint")
    )


def _first_occurrences(occurrences: DataFrame, *extra_group_keys: str) -> DataFrame:
    """Return the `first` position and occurrence `count` for each hash.

    Map-side aggregation prevents task skew, even for the most frequent hash.
    """
    first_position = F.min(F.struct("document_key", "extent")).alias("first")
    return occurrences.groupBy("hash", *extra_group_keys).agg(
        first_position, F.count("*").alias("count")
    )


def _later_occurrences(
    occurrences: DataFrame, first_occurrences: DataFrame
) -> DataFrame:
    """Return the positions of `occurrences` that come after their match in `first_occurrences`."""
    duplicate_hashes = first_occurrences.filter("count > 1").select("hash", "first")
    return (
        lookup_join(
            occurrences.select("hash", "document_key", "extent"),
            duplicate_hashes,
            ["hash"],
        )
        .filter(F.struct("document_key", "extent") != F.col("first"))
        .select("document_key", "extent")
    )


def _group_runs_by_document(positions: DataFrame) -> DataFrame:
    return positions.groupBy("document_key").agg(F.collect_set("extent").alias("runs"))


def _strip_runs(text: Column, runs: Column) -> Column:
    """Replace each run and adjacent separators with a newline if they contain one, else a space."""

    def remove_runs(padded: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return padded.substr(start + 1, end - start).cast("string")

        def choose_separator(start: Column, end: Column) -> Column:
            return F.when(slice_text(start, end).contains("\n"), "\n").otherwise(" ")

        run_starts = runs["start"]
        run_ends = F.transform(runs, lambda run: run["end"] + 2)
        segment_ends = F.array_append(run_starts, F.length(padded))
        retained_segments = F.zip_with(
            F.array_prepend(run_ends, 0), segment_ends, slice_text
        )
        separators = F.array_append(
            F.zip_with(run_starts, run_ends, choose_separator), ""
        )
        return F.array_join(
            F.zip_with(
                retained_segments,
                separators,
                lambda segment, separator: F.concat(segment, separator),
            ),
            "",
        )

    # Pad with newlines so that runs at either end of the text also have a separator on both sides.
    padded_result = let(
        F.concat(F.lit("\n"), text, F.lit("\n")).cast("binary"), remove_runs
    )
    return let(
        padded_result, lambda padded: padded.substr(F.lit(2), F.length(padded) - 2)
    )

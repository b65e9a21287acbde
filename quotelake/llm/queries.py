"""Queries that run the text operators over full archive tables with production parameters.

The archive contains `documents` (`doc_id`, `text`), `benchmark` (`item_id`, `text`) and `pages`
(`page_id`, `url`, `html`).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.decontamination import find_leaks
from quotelake.llm.exact_dedup import find_exact_duplicates
from quotelake.llm.licenses import scan_licenses
from quotelake.llm.line_dedup import remove_repeated_runs
from quotelake.llm.packing import pack_documents, piece_ids
from quotelake.llm.pseudo_likelihood import score_documents, train_masked_model
from quotelake.llm.quality import score_quality, train_quality_model
from quotelake.llm.simhash_dedup import find_near_duplicates
from quotelake.llm.warc_reader import read_warc
from quotelake.llm.warc_writer import PAGE_ID_FIELD, write_warc
from quotelake.operators.joins import lookup_join
from quotelake.sources.archive import read_table
from quotelake.sources.scratch import materialize, create_scratch_folder


def tokenizer_file(folder: str | None = None) -> str:
    """Return the path of the packing tokenizer in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_pieces(spark: SparkSession, archive: str) -> DataFrame:
    """Pack documents into 4096-token sequences and return each piece's position and token CRC-32."""

    def with_checksum(piece: Column) -> Column:
        return piece.withField("ids_crc32", F.crc32(piece_ids(piece)))

    return (
        pack_documents(_documents(spark, archive), tokenizer_file())
        .select("sequence_id", F.inline(F.transform("pieces", with_checksum)))
        .select(
            "doc_id",
            "start",
            "length",
            "ids_crc32",
            "doc_tokens",
            "sequence_id",
            "offset",
        )
    )


def pseudo_likelihoods(spark: SparkSession, archive: str) -> DataFrame:
    """Score each document's pseudo-likelihood with a masked model trained on the full corpus."""
    documents = _documents(spark, archive)
    return score_documents(documents, train_masked_model(documents))


def benchmark_leaks(spark: SparkSession, archive: str) -> DataFrame:
    """Return the documents that contain a benchmark item, with the item and its position."""
    return find_leaks(
        _documents(spark, archive), read_table(spark, archive, "benchmark")
    )


def exact_copies(spark: SparkSession, archive: str) -> DataFrame:
    """Map each document to the canonical one among its exact duplicates, ignoring whitespace."""
    text_sha256 = F.lower(F.hex("sha256")).alias("text_sha256")
    duplicates = find_exact_duplicates(_documents(spark, archive))
    return duplicates.select("doc_id", "keep_id", "group_size", "kept", text_sha256)


def archived_pages(spark: SparkSession, archive: str) -> DataFrame:
    """Round-trip pages through WARC files, resolving revisits to the original response payload."""
    folder = create_scratch_folder(spark, "warc")
    write_warc(read_table(spark, archive, "pages"), folder)
    headers = F.col("headers")
    records = materialize(
        read_warc(spark, folder).select(
            headers[PAGE_ID_FIELD.lower()].cast("bigint").alias("page_id"),
            F.length("payload").cast("bigint").alias("payload_bytes"),
            "payload_digest",
            "record_type",
            F.coalesce(headers["warc-refers-to"], headers["warc-record-id"]).alias(
                "response_id"
            ),
        )
    )
    is_revisit = F.col("record_type") == "revisit"
    responses = records.filter(~is_revisit)
    revisits = records.filter(is_revisit).drop("payload_bytes", "payload_digest")
    payloads = (
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .distinct()
    )
    resolved = lookup_join(revisits, payloads, ["response_id"], "left")
    return responses.unionByName(resolved, allowMissingColumns=True).drop("response_id")


def unrepeated_texts(spark: SparkSession, archive: str) -> DataFrame:
    """Return each document's text with duplicate runs of lines removed, plus the deleted runs."""
    lengths = F.transform("deleted_runs", lambda run: run["end"] - run["start"])
    n_bytes = F.aggregate(lengths, F.lit(0), lambda total, length: total + length)
    deduped = remove_repeated_runs(_documents(spark, archive).select("doc_id", "text"))
    return deduped.select(
        "document.*", n_bytes.alias("n_deleted_bytes"), "deleted_runs"
    )


def document_licenses(spark: SparkSession, archive: str) -> DataFrame:
    """Return the licences declared in each document."""
    return scan_licenses(_documents(spark, archive))


def near_copies(spark: SparkSession, archive: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate cluster.

    Clusters are connected components, linking fingerprints within a Hamming distance of 3.
    """
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return find_near_duplicates(_documents(spark, archive)).withColumn(
        "fingerprint", fingerprint_hex
    )


def quality_scores(spark: SparkSession, archive: str) -> DataFrame:
    """Score each document's quality with a classifier trained only on heuristic labels."""
    documents = _documents(spark, archive)
    return score_quality(documents, train_quality_model(documents))


def _documents(spark: SparkSession, archive: str) -> DataFrame:
    return read_table(spark, archive, "documents")

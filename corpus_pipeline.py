"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the archive path. Its result is
checkpointed as Parquet under `spark.checkpoint.dir`, so losing an executor only reruns tasks of the
current stage. All stages except the last preserve their input columns, whatever their names. Every
stage handles null or duplicate ids, long texts and empty input.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.decontamination import drop_contaminated
from quotelake.llm.line_dedup import remove_repeated_runs
from quotelake.llm.packing import pack_documents
from quotelake.llm.quality import drop_low_quality, train_quality_model
from quotelake.llm.queries import tokenizer_file
from quotelake.llm.simhash_dedup import drop_near_duplicates
from quotelake.session import build_session
from quotelake.sources.archive import read_table
from quotelake.sources.scratch import WorkingTable


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on `docs` and drop low-quality, null and empty texts."""
    return drop_low_quality(docs, train_quality_model(docs))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate runs of lines and drop documents that become blank as a result.

    Recomputes `n_chars` for shortened documents if the column exists. Null texts, empty texts and
    duplicate rows pass through.
    """
    document = F.col("document")
    is_shortened = F.size("deleted_runs") > 0
    if "n_chars" in docs.columns:
        n_chars = F.length("document.text").cast(docs.schema["n_chars"].dataType)
        document = F.when(
            is_shortened, document.withField("n_chars", n_chars)
        ).otherwise(document)
    return (
        remove_repeated_runs(docs)
        .filter(~is_shortened | F.col("document.text").rlike(r"\S"))
        .select(document.alias("document"))
        .select("document.*")
    )


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per SimHash group. Duplicate rows share a group, as do all texts without words."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the archive's benchmark.

    Texts without words pass through. Line deduplication removes all but the first copy of an item,
    so any long sentence it leaves behind also counts as contamination.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 4096-token sequences. A null or empty text yields only its end token."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_near_copies),
    ("benchmark_decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the archive's `documents` table and return the training sequences."""
    corpus = WorkingTable(read_table(spark, sf_dir, "documents"))
    for _, stage in STAGES:
        corpus.advance(lambda docs, stage=stage: stage(spark, docs, sf_dir))
    return corpus.rows


def main() -> None:
    """Run the pipeline on an archive and write the sequences to a new directory."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "archive", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="where the sequences go, as Parquet")
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.archive).write.parquet(options.output)


if __name__ == "__main__":
    main()

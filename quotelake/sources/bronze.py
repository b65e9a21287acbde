"""Bronze layer I/O: `*.json` files, at any depth, with one envelope per line.

Lines are written and read as text, then parsed. Spark's JSON writer cannot write a malformed
line, and its reader turns a line containing an array into zero or more rows.

Readers strip a leading U+FEFF from a file as a byte order mark (BOM). Text that starts with this
character is written after an empty line, so it is preserved regardless of its position in a file.
"""

import posixpath
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.functions.envelopes import is_json_object, to_single_line
from quotelake.layers.bronze import unwrap_envelopes
from quotelake.sources.folders import Folder
from quotelake.sources.inbox import rate_limit_options

_LINE_SCHEMA = "raw_text string"
_JSON_READ_OPTIONS = {"pathGlobFilter": "*.json", "recursiveFileLookup": "true"}
_RENAME_THREADS = 8
_BYTE_ORDER_MARK = "\ufeff"


def write_bronze(lines: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append each `raw_text` as a line in new `*.json` files, leaving existing files unchanged.

    Files are written to a hidden staging directory and renamed once complete, so readers never
    see a partial file.
    """
    bronze_dir = Folder(lines.sparkSession, path)
    staging_name = f"_incoming-{uuid4().hex}"
    writer = lines.select(*partition_by, _bom_safe_line()).write.partitionBy(
        *partition_by
    )
    writer.mode("append").text(
        bronze_dir.create_temporary(staging_name), compression="none"
    )
    _commit_output_files(bronze_dir, f"{staging_name}/", depth=len(partition_by))
    bronze_dir.remove_temporary(staging_name)


def overwrite_bronze(lines: DataFrame, path: str) -> None:
    """Overwrite the bronze directory at `path` with one line per `raw_text` value."""
    lines.select(_bom_safe_line()).write.mode("overwrite").text(
        path, compression="none"
    )
    _commit_output_files(Folder(lines.sparkSession, path))


def read_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Read the non-empty lines of the `*.json` files under `paths` as `raw_text`."""
    return (
        spark.read.schema(_LINE_SCHEMA)
        .options(**_JSON_READ_OPTIONS)
        .text(list(paths))
        .filter("raw_text != ''")
    )


def read_bronze(spark: SparkSession, path: str, infer: bool = False) -> DataFrame:
    """Read one envelope per non-blank line.

    With `infer`, Spark infers the schema from the files, at the cost of a second pass. Use this
    to explore fields missing from the declared schema.
    """
    if infer:
        return spark.read.options(**_JSON_READ_OPTIONS).json(path)
    return unwrap_envelopes(read_lines(spark, path))


def read_objects(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory with one file per poll as `object_key`, `stored_at` and `raw_text`.

    Incomplete uploads are included. JSON objects are collapsed to one line; other text is left
    unchanged. Spark never opens zero-byte files, so they have empty text and a null `stored_at`.
    """
    files = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    text = F.regexp_replace("value", f"^{_BYTE_ORDER_MARK}", "")
    is_multiline_json = text.rlike(r"[\r\n]") & is_json_object(text)
    non_empty_df = files.select(
        F.col("_metadata.file_path").alias("object_key"),
        F.col("_metadata.file_modification_time").alias("stored_at"),
        F.when(is_multiline_json, to_single_line(text))
        .otherwise(text)
        .alias("raw_text"),
    )
    return non_empty_df.unionByName(
        _find_empty_objects(spark, path), allowMissingColumns=True
    )


def stream_bronze(
    spark: SparkSession, path: str, max_files: int | None = None
) -> DataFrame:
    """Stream bronze envelopes, reading each file once and at most `max_files` per batch."""
    reader = spark.readStream.options(
        **_JSON_READ_OPTIONS, **rate_limit_options(max_files)
    )
    return unwrap_envelopes(reader.text(path).toDF("raw_text"))


def _bom_safe_line() -> Column:
    text = F.col("raw_text")
    return F.when(
        text.startswith(_BYTE_ORDER_MARK), F.concat(F.lit("\n"), text)
    ).otherwise(text)


def _find_empty_objects(spark: SparkSession, path: str) -> DataFrame:
    """Find files that Spark lists but returns no rows for, without reading file contents."""
    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    uris = pa.array(
        [uri.replace(":///", ":/", 1) for uri in files.inputFiles()], pa.string()
    )
    listed_df = spark.createDataFrame(pa.table({"object_key": uris}))
    return listed_df.exceptAll(files.select("_metadata.file_path")).withColumn(
        "raw_text", F.lit("")
    )


def _commit_output_files(bronze_dir: Folder, prefix: str = "", depth: int = 0) -> None:
    """Rename Spark's `*.txt` files, `depth` levels below `prefix`, to their final `*.json` paths."""
    sources = bronze_dir.glob(f"{prefix}{'*/' * depth}part-*.txt")
    targets = [
        name.removeprefix(prefix).removesuffix(".txt") + ".json" for name in sources
    ]
    with ThreadPoolExecutor(_RENAME_THREADS) as pool:
        list(pool.map(bronze_dir.create, {posixpath.dirname(name) for name in targets}))
        list(pool.map(bronze_dir.rename, sources, targets))

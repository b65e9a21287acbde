"""Plain Parquet I/O for silver, gold and derived tables."""

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotelake.schemas import STORED_ASSETS, gold_schema, silver_schema
from quotelake.sources.folders import Folder
from quotelake.sources.scratch import materialize, scratch_scope

# Streams write each batch of a layer to a `refresh_no=<n>` partition. Readers drop this column.
REFRESH_NO = "refresh_no"


class IncompleteTableError(RuntimeError):
    """Raised when a directory has no committed write and must not be treated as an empty table."""


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    null_row = spark.range(1).select(F.lit(None).cast(schema).alias("row"))
    return null_row.select("row.*").filter(F.lit(False))


def read_folders(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read Parquet files under `paths` recursively; return no rows if `paths` is empty."""
    if not paths:
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)


def replace_table(
    rows: DataFrame,
    path: str,
    partition_by: str | None = None,
    arrange: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Overwrite the table at `path` with `rows` and return the stored table.

    Spark clears the target before computing the output, so if a table already exists, the rows
    are staged first to avoid losing it. `arrange` controls the output file layout.
    """
    spark = rows.sparkSession
    with scratch_scope():
        output_df = materialize(rows) if Folder(spark, path).glob("[^_.]*") else rows
        arrange(output_df).write.parquet(
            path, mode="overwrite", partitionBy=partition_by
        )
    return spark.read.schema(rows.schema).parquet(path)


def read_silver(
    spark: SparkSession, path: str, assets: Sequence[str] = STORED_ASSETS
) -> DataFrame:
    """Read the silver table. Raise if it is missing or incomplete, to avoid emptying gold."""
    silver_df = _read_layer(spark, path, silver_schema(assets))
    markers = Folder(spark, path).glob("{_SUCCESS,_temporary}")
    if "_SUCCESS" not in markers and (
        "_temporary" in markers or not silver_df.inputFiles()
    ):
        raise IncompleteTableError(f"no write to {path} has finished")
    return silver_df


def read_gold(
    spark: SparkSession, path: str, assets: Sequence[str] = STORED_ASSETS
) -> DataFrame:
    """Read the gold table with schema merging. The result is empty before the first refresh."""
    if not Folder(spark, path).exists():
        return create_empty_df(spark, gold_schema(assets))
    return _read_layer(spark, path, gold_schema(assets))


def query_layer(layer_df: DataFrame, view_name: str, sql: str) -> DataFrame:
    """Register `layer_df` as the temporary view `view_name` and run `sql`."""
    layer_df.createOrReplaceTempView(view_name)
    return layer_df.sparkSession.sql(sql)


def _read_layer(
    spark: SparkSession, path: str, schema_if_empty: StructType
) -> DataFrame:
    try:
        reader = spark.read.options(mergeSchema=True, pathGlobFilter="*.parquet")
        return reader.parquet(path).drop(REFRESH_NO)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return create_empty_df(spark, schema_if_empty)

"""Connected components using the alternating large-star/small-star method (Kiveris et al., 2014).

The iteration count grows with the logarithm of a component's size rather than its diameter, and
the edge count never increases. The centre of a huge star is a skewed key, salted by `lookup_join`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotelake.operators.joins import lookup_join
from quotelake.sources.scratch import WorkingTable, materialize


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each linked `node` to `root`, the smallest node in its component; roots are omitted."""
    directed_df = df.select(
        F.greatest(src_col, dst_col), F.least(src_col, dst_col)
    ).toDF("node", "target")
    edges = WorkingTable(directed_df.filter(F.col("node") != F.col("target")))
    edges.advance(DataFrame.distinct)
    while not _is_star_forest(edges.rows):
        edges.advance(lambda edges_df: _small_star(materialize(_large_star(edges_df))))
    return edges.rows.withColumnRenamed("target", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the smallest node that its target points to, if any."""
    min_targets_df = _get_min_targets(edges).withColumnRenamed("node", "target")
    joined_df = lookup_join(edges, min_targets_df, ["target"], "left")
    return joined_df.select("node", F.coalesce("least", "target").alias("target"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its other targets to its smallest target."""
    node = F.when(F.col("target") == F.col("least"), F.col("node")).otherwise(
        F.col("target")
    )
    joined_df = lookup_join(edges, _get_min_targets(edges), ["node"])
    return joined_df.select(
        node.alias("node"), F.col("least").alias("target")
    ).distinct()


def _get_min_targets(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("target").alias("least"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has a total degree of one."""
    endpoints_df = edges.select(
        F.posexplode(F.array("target", "node")).alias("points", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("points").alias("points"), F.count("*").alias("degree")
    )
    return degrees_df.filter("points = 1 AND degree > 1").isEmpty()

"""Parameter mixing (McDonald et al., 2010): tasks train model replicas, and Spark averages them.

Averaging aggregates by parameter index, so no task or collect holds more than one replica.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPLICA_SCHEMA = "n_examples bigint, parameters array<float>"


def serialize_replica(parameters: np.ndarray, n_examples: int) -> pa.RecordBatch:
    """Serialize a task's model replica as a single-row record batch."""
    values = pa.array([parameters.astype(np.float32)], pa.list_(pa.float32()))
    return pa.record_batch({"n_examples": [n_examples], "parameters": values})


def average_replicas(replicas: DataFrame, initial_parameters: np.ndarray) -> np.ndarray:
    """Average replicas weighted by example count. Return `initial_parameters` if there are none."""
    weighted_mean = F.sum(F.col("value").cast("double") * F.col("n_examples")) / F.sum(
        "n_examples"
    )
    means = (
        replicas.filter("n_examples > 0")
        .select("n_examples", F.posexplode("parameters").alias("place", "value"))
        .groupBy("place")
        .agg(weighted_mean.cast("float").alias("value"))
        .toArrow()
    )
    parameters = initial_parameters.copy()
    parameters[means["place"].to_numpy()] = means["value"].to_numpy()
    return parameters

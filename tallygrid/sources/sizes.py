"""DataFrame input size estimates, used to choose join strategies and partition counts."""

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from tallygrid.sources import files

# Bounds on stored input bytes per task, when per-row work is expensive enough to justify a shuffle.
_MIN_TASK_BYTES = 128 << 10
_MAX_TASK_BYTES = 32 << 20


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the size of the files and checkpoints that ``df`` reads, without running a job.

    A source of unknown size is treated as very large.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        _estimate_leaf_bytes(df.sparkSession, leaves.apply(i))
        for i in range(leaves.size())
    )


def _estimate_leaf_bytes(spark: SparkSession, leaf: JavaObject) -> int:
    # Spark has no size statistics for a checkpoint, so measure its files instead.
    if leaf.nodeName() == "LogicalRDD":
        checkpoint_path = leaf.rdd().getCheckpointFile()
        if checkpoint_path.isDefined():
            return files.size_in_bytes(spark, checkpoint_path.get())
    return int(str(leaf.computeStats().sizeInBytes()))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def repartition_for_compute(df: DataFrame, key: str) -> DataFrame:
    """Repartition a stored or checkpointed DataFrame before expensive per-row work.

    Spark's default size-based partitioning is too coarse for such work.
    """
    size_bytes = estimate_size_bytes(df)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        min(parallelism, size_bytes // _MIN_TASK_BYTES),
        size_bytes // _MAX_TASK_BYTES,
        1,
    )
    return df.repartition(num_partitions, key)

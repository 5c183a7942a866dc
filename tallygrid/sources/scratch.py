"""Checkpoints and intermediate results on shared storage, which survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, Row, SparkSession

from tallygrid.sources.tables import TableFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_scratch_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out; it gets a temporary folder.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if not shared_dir and not context.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        context.setCheckpointDir(shared_dir or tempfile.mkdtemp(prefix="tallygrid-"))
    return context.getCheckpointDir()


def checkpoint_df(df: DataFrame) -> DataFrame:
    """Write ``df`` to a reliable checkpoint, truncating its lineage and resetting its size estimate."""
    spark = df.sparkSession
    get_scratch_dir(spark)
    checkpointed_jdf = df.checkpoint()._jdf
    # A checkpoint inherits its plan's size estimate. Estimates multiply at each join, so in a loop
    # they would grow until planning stalls. A new DataFrame over the same files has no estimate.
    rdd = checkpointed_jdf.queryExecution().analyzed().rdd()
    jdf_without_stats = spark._jsparkSession.internalCreateDataFrame(
        rdd, checkpointed_jdf.schema(), False
    )
    return DataFrame(jdf_without_stats, spark)


def checkpoint_with_aggregates(
    df: DataFrame, *aggregates: str
) -> tuple[DataFrame, Row]:
    """Return the result of :func:`checkpoint_df` and a row of SQL aggregates computed over it."""
    checkpointed = checkpoint_df(df)
    return checkpointed, checkpointed.selectExpr(*aggregates).first()


def scratch_folder(spark: SparkSession, prefix: str) -> TableFolder:
    """Return a unique, empty scratch folder for a job that has no output location."""
    return TableFolder(spark, f"{get_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex}")

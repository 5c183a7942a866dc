"""Shared streaming components: a file source, checkpointing and a micro-batch handler."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallygrid.sources.specs import TableSpec
from tallygrid.sources.tables import TableFolder

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"


def read_parquet_stream(
    spark: SparkSession, path: str, spec: TableSpec, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream the Parquet files that arrive in a directory, using the schema of ``spec``."""
    reader = spark.readStream.schema(spec.ddl()).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


class StreamingJob(ABC):
    """Base class for jobs that keep their tables and checkpoint in one folder on shared storage.

    After a failure, Spark replays the incomplete micro-batch with the same batch ID. Every job
    must make :meth:`apply_batch` idempotent, so that no row is lost or counted twice.
    """

    def __init__(self, folder: TableFolder) -> None:
        self.folder = folder

    @abstractmethod
    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current result from the stored tables."""

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Resume from the checkpoint. Without ``trigger_interval``, process available data and stop."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = stream.writeStream.foreachBatch(self._apply_adaptively).trigger(
            **trigger
        )
        return writer.start(checkpointLocation=self.folder.path_of("_checkpoint"))

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream).awaitTermination()

    def _apply_adaptively(self, batch: DataFrame, batch_id: int) -> None:
        # A stream runs in a cloned session with adaptive query execution (AQE) disabled. Each
        # micro-batch is ordinary batch work, which needs AQE to size partitions and split skewed joins.
        conf = batch.sparkSession.conf
        original_aqe_setting = conf.get(_AQE_ENABLED_KEY)
        conf.set(_AQE_ENABLED_KEY, self.folder.spark.conf.get(_AQE_ENABLED_KEY))
        try:
            self.apply_batch(batch, batch_id)
        finally:
            conf.set(_AQE_ENABLED_KEY, original_aqe_setting)

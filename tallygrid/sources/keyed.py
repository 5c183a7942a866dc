"""Hash-bucketed Parquet tables that support key lookups without a full scan."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallygrid.functions.sql import literal, is_in
from tallygrid.operators.frames import extend
from tallygrid.sources.tables import TableFolder


@dataclass(frozen=True)
class BucketedTable:
    """A table hash-bucketed on a string ``key`` column, with each file sorted by that key.

    Reads prune to the buckets of the requested keys, and Parquet statistics skip most pages in
    those files. There is no index to maintain.

    Attributes:
        buckets: The number of bucket directories. It must not change once the table is created.
    """

    folder: TableFolder
    name: str
    key: str
    buckets: int = 32

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``. A bucket with a hot key is split into many files."""
        bucketed = extend(rows, bucket=self._bucket_of(self.key)).hint(
            "rebalance", "bucket"
        )
        self.folder.write(
            self.name, bucketed.sortWithinPartitions("bucket", self.key), "bucket"
        )

    def read(self, keys: Iterable[str]) -> DataFrame:
        """Return the rows that exactly match ``keys``. Repeated keys do not duplicate rows."""
        keys = list(keys)
        buckets = ", ".join(self._bucket_of(literal(key)) for key in keys) or "NULL"
        predicate = f"bucket IN ({buckets}) AND {is_in(self.key, keys)}"
        return self.folder[self.name].filter(predicate).drop("bucket")

    def _bucket_of(self, key_expr: str) -> str:
        return f"pmod(hash({key_expr}), {self.buckets})"

"""Collections of named tables, either built lazily or stored in a folder as Parquet."""

from collections.abc import Callable, Iterator, Mapping
from functools import partial
from operator import getitem
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from tallygrid.concurrency import map_concurrently
from tallygrid.sources import files

Tables = Mapping[str, DataFrame]
Reader = Callable[[SparkSession, str], Tables]

_FULL_OVERWRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
    "partitionOverwriteMode": "static",
}


def read_input(spark: SparkSession, data_dir: str, name: str, ddl: str) -> DataFrame:
    """Read the file or directory ``<data_dir>/<name>.parquet`` with an explicit schema."""
    return spark.read.schema(ddl).parquet(f"{data_dir}/{name}.parquet")


class LazyTables(Tables):
    """Tables that are built on first access, so a job plans only the ones it reads."""

    def __init__(self, **builders: Callable[[], DataFrame]) -> None:
        self._builders = builders
        self._locks = {name: Lock() for name in builders}
        self._built: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        with self._locks[name]:
            if name not in self._built:
                self._built[name] = self._builders[name]()
            return self._built[name]

    def __contains__(self, name: object) -> bool:
        return name in self._builders

    def __iter__(self) -> Iterator[str]:
        return iter(self._builders)

    def __len__(self) -> int:
        return len(self._builders)

    def __or__(self, other: Tables) -> "LazyTables":
        """Merge two table collections lazily; ``other`` takes precedence on name conflicts."""
        return LazyTables(
            **{
                name: partial(getitem, tables, name)
                for tables in (self, other)
                for name in tables
            }
        )


class TableFolder(Tables):
    """A folder with one Parquet table per subfolder. Only committed writes count as tables."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._written: dict[str, DataFrame] = {}
        self._subfolders: dict[str, TableFolder] = {}

    def path_of(self, name: str) -> str:
        """Return the path of the named table or subfolder."""
        return f"{self.path}/{name}"

    def subfolder(self, name: str) -> "TableFolder":
        """Return the nested table folder with this name."""
        return self._subfolders.setdefault(
            name, TableFolder(self.spark, self.path_of(name))
        )

    def write(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite a table with ``df`` and return the written table.

        If ``df`` reads from the table being overwritten, checkpoint it first. A directory that
        holds anything other than a complete or partially written table is never overwritten.

        Args:
            partition_by: The partition column, which must be the last column of ``df``.
        """
        path = self.path_of(name)
        data_prefixes = ("part-", f"{partition_by}=") if partition_by else ("part-",)
        if name not in self:
            if not all(
                entry.startswith((*data_prefixes, "_", "."))
                for entry in files.list_names(self.spark, path)
            ):
                raise FileExistsError(f"{path} is not a table; it was not replaced")
        df.write.options(**_FULL_OVERWRITE_OPTIONS).parquet(
            path, "overwrite", partition_by
        )
        # An empty partitioned write leaves no file to infer the schema from; rewrite unpartitioned.
        if partition_by and not any(
            entry.startswith(data_prefixes)
            for entry in files.list_names(self.spark, path)
        ):
            return self.write(name, df.limit(0))
        self._written[name] = self.spark.read.schema(df.schema).parquet(path)
        return self._written[name]

    def write_all(self, tables: Tables) -> dict[str, DataFrame]:
        """Overwrite several tables concurrently and return the written tables by name."""
        written = map_concurrently(
            self.spark, lambda name: self.write(name, tables[name]), tables
        )
        return dict(zip(tables, written, strict=True))

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self:
            raise KeyError(f"no finished table at {self.path_of(name)}")
        if name in self._written:
            return self._written[name]
        return self.spark.read.parquet(self.path_of(name))

    def __contains__(self, name: object) -> bool:
        return files.exists(self.spark, self.path_of(f"{name}/_SUCCESS"))

    def __iter__(self) -> Iterator[str]:
        return (
            name for name in files.list_names(self.spark, self.path) if name in self
        )

    def __len__(self) -> int:
        return sum(1 for _ in self)

"""Parquet tables with exactly-once appends and upserts, keyed by batch ID."""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallygrid.functions.sql import literal, is_in
from tallygrid.operators.frames import aggregate, extend, literal_table
from tallygrid.operators.joins import fits_in_broadcast, flag_possible_matches
from tallygrid.sources import files
from tallygrid.sources.scratch import checkpoint_with_aggregates
from tallygrid.sources.specs import TableSpec
from tallygrid.sources.tables import TableFolder

# Maps each partition of an upsert table to its active slot, 0 or 1.
PartitionSlots = dict[int, int]


class AppendOnlyTable:
    """A table with one partition per batch; rewriting a batch overwrites its partition."""

    def __init__(self, folder: TableFolder, spec: TableSpec) -> None:
        self._folder = folder.subfolder(spec.name)
        self._spec = spec

    def write(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Write a batch and return the persisted rows."""
        return self._folder.write(
            f"batch_id={batch_id}", rows.selectExpr(*self._spec.columns)
        )

    def write_unseen(
        self, batch_id: int, rows: DataFrame, in_order_of: str
    ) -> DataFrame:
        """Deduplicate rows within the batch and against earlier batches; write and return them.

        Comparisons are null-safe. Existing rows are shuffled only if they may match the batch, so
        the shuffle cost does not grow with the table. ``rows`` is scanned three times.

        Args:
            in_order_of: A column that roughly follows arrival order. Existing rows are read only
                if their value is null or within the batch's min/max range.
        """
        columns = list(self._spec.columns)
        bounds = rows.selectExpr(f"min({in_order_of})", f"max({in_order_of})").first()
        range_filter = (
            f"{in_order_of} BETWEEN {literal(bounds[0])} AND {literal(bounds[1])}"
        )
        existing = self.read().filter(f"batch_id < {batch_id}")
        in_range = existing.filter(f"{range_filter} OR {in_order_of} IS NULL")
        candidates = flag_possible_matches(in_range, rows, columns).filter("_may_match")
        combined = rows.selectExpr(*columns, "false AS seen").union(
            candidates.selectExpr(*columns, "true")
        )
        new_rows = aggregate(combined, columns, new="NOT bool_or(seen)").filter("new")
        return self.write(batch_id, new_rows.sortWithinPartitions(in_order_of))

    def read(self) -> DataFrame:
        """Read all batches, including the ``batch_id`` column."""
        spark = self._folder.spark
        path = self._folder.path
        if not files.exists(spark, path):
            return literal_table(
                spark, {**self._spec.columns, "batch_id": "bigint"}, []
            )
        return spark.read.schema(f"{self._spec.ddl()}, batch_id bigint").parquet(path)


@dataclass(frozen=True)
class UpsertTable:
    """A single-writer table with one row per key, updated by upserts.

    A merge reads only the partitions affected by its batch, shuffles only the rows whose keys may
    be in the batch, and writes each affected partition once. Each partition has two slots, and a
    merge writes to the inactive one. A small commit file then records the batch ID and the active
    slots. Merges are therefore atomic and idempotent: a failed merge changes nothing, readers never
    see partial results, and a redelivered batch is skipped.

    Attributes:
        folder: The parent folder of the table and its commit log.
        spec: The table's name and schema.
        partition: An integer SQL expression over the key, with bounded cardinality.
        combine: Reduces rows with the table's schema to one row per key.
    """

    folder: TableFolder
    spec: TableSpec
    partition: str
    combine: Callable[[DataFrame], DataFrame]

    def read(self) -> DataFrame:
        """Read the current snapshot, which stays valid until the second subsequent merge begins."""
        return self._scan(self._slots())

    def applied_batches(self) -> set[int]:
        """Return the IDs of all committed batches."""
        return {int(name.partition("-")[2]) for name in self._commits()}

    def merge(self, batch_id: int, rows: DataFrame) -> None:
        """Upsert ``rows``, which must have one row per key, into the table."""
        if batch_id in self.applied_batches():
            return
        cast_exprs = (
            f"cast({name} AS {dtype}) AS {name}"
            for name, dtype in self.spec.columns.items()
        )
        partition_expr = f"coalesce(int({self.partition}), 0)"
        updates, (affected_parts,) = checkpoint_with_aggregates(
            rows.selectExpr(*cast_exprs), f"collect_set({partition_expr})"
        )
        active_slots = self._slots()
        merged = self._merged(
            self._scan(
                {p: active_slots[p] for p in affected_parts if p in active_slots}
            ),
            updates,
        )

        target_slots = {p: 1 - active_slots.get(p, 1) for p in affected_parts}
        with_slots = extend(
            merged, part=partition_expr, slot=_build_slot_expr(target_slots)
        )
        sorted_df = with_slots.sortWithinPartitions("part", "slot", *self.spec.key)
        writer = sorted_df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self._table_path, mode="overwrite", partitionBy=["part", "slot"])
        self._commit(batch_id, active_slots | target_slots)

    def _merged(self, existing: DataFrame, updates: DataFrame) -> DataFrame:
        def apply_updates(target: DataFrame) -> DataFrame:
            # Rebalance to write few files per partition while splitting large ones across tasks.
            rows = extend(
                self.combine(target.unionByName(updates)), _part=self.partition
            )
            return rows.hint("rebalance", "_part").selectExpr(*self.spec.columns)

        if fits_in_broadcast(existing):
            return apply_updates(existing)
        flagged = flag_possible_matches(existing, updates, self.spec.key)
        unchanged = flagged.filter("NOT _may_match").drop("_may_match")
        return unchanged.union(
            apply_updates(flagged.filter("_may_match").drop("_may_match"))
        )

    def _scan(self, slots: PartitionSlots) -> DataFrame:
        if not slots:
            return literal_table(self.folder.spark, self.spec.columns, [])
        paths = (
            f"{self._table_path}/part={part}/slot={slot}"
            for part, slot in slots.items()
        )
        return self.folder.spark.read.schema(self.spec.ddl()).parquet(*paths)

    def _slots(self) -> PartitionSlots:
        if not (commits := self._commits()):
            return {}
        return dict(
            json.loads(files.read_text(self.folder.spark, f"{self._log}/{commits[-1]}"))
        )

    def _commits(self) -> list[str]:
        names = files.list_names(self.folder.spark, self._log)
        return [name for name in names if name[0].isdigit()]

    def _commit(self, batch_id: int, slots: PartitionSlots) -> None:
        path = f"{self._log}/{len(self._commits()):010d}-{batch_id}"
        files.write_text_atomic(
            self.folder.spark, path, json.dumps(sorted(slots.items()))
        )

    @property
    def _table_path(self) -> str:
        return self.folder.path_of(self.spec.name)

    @property
    def _log(self) -> str:
        return f"{self._table_path}_commits"


def _build_slot_expr(slots: PartitionSlots) -> str:
    return f"int({is_in('part', [part for part, slot in slots.items() if slot])})"

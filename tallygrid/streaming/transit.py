"""Streaming aggregation of stop times into call counts per stop and route."""

from functools import partial

from pyspark.sql import DataFrame

from tallygrid.operators.frames import add_up, aggregate
from tallygrid.operators.joins import lookup_join
from tallygrid.operators.loading import QUARANTINE, get_accepted_rows, rejected
from tallygrid.sources.batched import AppendOnlyTable, UpsertTable
from tallygrid.sources.scratch import checkpoint_df
from tallygrid.sources.specs import TableSpec
from tallygrid.sources.tables import TableFolder, Tables
from tallygrid.streaming.job import StreamingJob
from tallygrid.transit.feed import validate_stop_times
from tallygrid.transit.stops import (
    BUS_ROUTE_TYPE,
    ROUTE_KEY,
    RouteTypes,
    get_distinct_routes,
)
from tallygrid.transit.tables import STOP_TIMES_RAW

STOP_ROUTE_CALLS = TableSpec(
    "stop_route_calls",
    {
        "stop_id": "string",
        "route_number": "string",
        "route_name": "string",
        "call_count": "bigint",
    },
    key=("stop_id", *ROUTE_KEY),
)

_CALLS = TableSpec(
    "calls", {"trip_id": "string", "stop_sequence": "int", "stop_id": "string"}
)
_REJECTED_STOP_TIMES = TableSpec(
    "stop_times", {**STOP_TIMES_RAW.columns, "reason": "string"}
)


class StopRouteStream(StreamingJob):
    """Counts the distinct calls of each route at each stop, from string-typed stop times.

    Calls already counted are stored in a Parquet table to deduplicate across batches. Feeds order
    their calls by trip, so a batch can skip stored data outside its own range of trip IDs. Within
    that range, only potential duplicates are shuffled.

    Args:
        feed: The static ``trips`` and ``routes`` tables.
        num_partitions: The number of hash partitions, by route, in the stored table. A batch
            rewrites only its routes' partitions. It must not change once the table is created.
    """

    def __init__(
        self,
        folder: TableFolder,
        feed: Tables,
        route_types: RouteTypes = (BUS_ROUTE_TYPE,),
        num_partitions: int = 8,
    ) -> None:
        super().__init__(folder)
        self.quarantine = AppendOnlyTable(
            folder.subfolder(QUARANTINE), _REJECTED_STOP_TIMES
        )
        self._calls = AppendOnlyTable(folder, _CALLS)
        merge_fn = partial(add_up, STOP_ROUTE_CALLS)
        partition_expr = f"pmod(hash({', '.join(ROUTE_KEY)}), {num_partitions})"
        self._pairs = UpsertTable(folder, STOP_ROUTE_CALLS, partition_expr, merge_fn)
        trips_with_routes = lookup_join(
            feed["trips"],
            get_distinct_routes(feed["routes"], route_types),
            ["route_id"],
        )
        self._routes_of_trips = checkpoint_df(
            trips_with_routes.select("trip_id", *ROUTE_KEY).distinct()
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        validated = validate_stop_times(batch)
        self.quarantine.write(batch_id, rejected(validated).select("raw.*", "reason"))
        calls = get_accepted_rows(validated, _CALLS)
        new_calls = self._calls.write_unseen(
            batch_id, checkpoint_df(calls), in_order_of="trip_id"
        )
        calls_with_routes = lookup_join(new_calls, self._routes_of_trips, ["trip_id"])
        self._pairs.merge(
            batch_id,
            aggregate(calls_with_routes, STOP_ROUTE_CALLS.key, call_count="count(*)"),
        )

    def result(self) -> DataFrame:
        return self._pairs.read()

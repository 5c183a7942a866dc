"""Bucketed storage of the loaded timetable for lookups by stop and by route."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from tallygrid.concurrency import run_concurrently
from tallygrid.operators.joins import lookup_join
from tallygrid.sources.keyed import BucketedTable
from tallygrid.sources.tables import TableFolder, Tables


class Timetable:
    """Stop times bucketed by stop and trips bucketed by route, stored in one folder.

    Stop times are denormalised with their trip columns, so a stop's departures can be read without
    a join.
    """

    def __init__(self, folder: TableFolder) -> None:
        self._calls = BucketedTable(folder, "calls_by_stop", "stop_id")
        self._trips = BucketedTable(folder, "trips_by_route", "route_id")

    def publish(self, feed: Tables) -> None:
        """Overwrite the stored timetable with the ``stop_times`` and ``trips`` of a loaded feed."""
        stop_times = feed["stop_times"]
        trips = feed["trips"]
        run_concurrently(
            trips.sparkSession,
            lambda: self._calls.replace(lookup_join(stop_times, trips, ["trip_id"])),
            lambda: self._trips.replace(trips),
        )

    def calls_at(self, stop_ids: Iterable[str]) -> DataFrame:
        """Return the stop times for the given stops, including their trip columns."""
        return self._calls.read(stop_ids)

    def trips_of(self, route_ids: Iterable[str]) -> DataFrame:
        """Return the trips for the given routes, including trips with no stop times."""
        return self._trips.read(route_ids)

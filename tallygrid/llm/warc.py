"""Read and write web pages as ZIP-packaged WARC archives.

Reading has two stages. The first parses each package's central directory and indexes to get the
byte range of every record. The second partitions those ranges by size and fetches them with range
reads, so a large package is read by many tasks in parallel without being extracted.
"""

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallygrid.llm.batches import rows_to_batches, iter_rows
from tallygrid.llm.corpus import SaltedGroups, estimate_task_count
from tallygrid.llm.storage import (
    MANIFEST_TABLE,
    attempt_file_name,
    create_file,
    open_file,
    resolve_shared_folder,
)
from tallygrid.llm.warc_format import (
    Record,
    iter_index_entries,
    parse_record,
    payload_digest,
    write_package,
)
from tallygrid.llm.zip_directory import ZipPackage
from tallygrid.operators.frames import extend_without_inlining, extend, union_all
from tallygrid.operators.joins import flag_possible_matches
from tallygrid.sources.scratch import checkpoint_df, checkpoint_with_aggregates

RECORDS_PER_PACKAGE = 50_000
BYTES_PER_TASK = 16 << 20

_RANGES_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "member": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORDS_SCHEMA = pa.schema(
    dict.fromkeys(Record._fields, pa.string())
    | {"page_id": pa.int64(), "payload": pa.binary()}
)


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    package_records: int = RECORDS_PER_PACKAGE,
) -> DataFrame:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row and return the packages.

    Identical payloads are deduplicated: the page with the largest id is written as the response,
    and all others, including exact duplicates of that row, as revisit records. Null ids sort
    lowest, null html becomes an empty payload, and a null URL becomes ``about:blank``. Empty input
    produces no packages.

    Args:
        path: Output directory, which must be accessible from all executors.
        min_revisit_bytes: Payloads smaller than this are never deduplicated.
        captured_at: UTC capture time of the records. Defaults to the current time.
    """
    folder = resolve_shared_folder(pages.sparkSession, path)
    package_folder = folder.path_of("packages")
    capture_time = captured_at or datetime.now(UTC)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = map(_row_to_record, iter_rows(batches))
        for package_index, first_record in enumerate(records):
            name = attempt_file_name(
                TaskContext.get().partitionId(), package_index, ".wacz"
            )
            with create_file(f"{package_folder}/{name}") as file:
                n_records = write_package(
                    file,
                    chain([first_record], islice(records, package_records - 1)),
                    capture_time,
                )
            yield pa.RecordBatch.from_pylist(
                [{"package": name, "n_records": n_records}]
            )

    marked_pages = _mark_duplicate_payloads(pages, min_revisit_bytes)
    folder.write(
        MANIFEST_TABLE,
        marked_pages.mapInArrow(write_partition, "package string, n_records long"),
    )
    return list_archives(pages.sparkSession, path)


def _mark_duplicate_payloads(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each ``page`` with its payload and, for duplicate payloads, the ``original`` page.

    A first pass over the digests finds the duplicate payloads. Only candidate duplicates are
    shuffled; all other pages are archived by the task that reads them.
    """
    captures = pages.selectExpr(
        "struct(bigint(page_id) AS id, make_valid_utf8(url) AS url) AS page",
        "binary(coalesce(html, '')) AS payload",
    )
    hashed = extend_without_inlining(captures, sha256="sha2(payload, 256)")
    group_by_payload = partial(SaltedGroups, keys=["sha256"], spread_by="page")
    original_expr = f"max(page) FILTER (WHERE length(payload) >= {min_revisit_bytes})"
    payload_stats = group_by_payload(hashed).totals(
        original=original_expr, n="count(*)"
    )
    duplicates = checkpoint_df(payload_stats.where("n > 1").drop("n"))
    flagged = flag_possible_matches(hashed, duplicates, ["sha256"])
    candidates = group_by_payload(flagged.where("_may_match")).join(duplicates, "left")
    # Number the exact duplicates of each row. The join has already co-located them.
    page_window = "OVER (PARTITION BY sha256, _salt ORDER BY page)"
    numbered = extend(
        candidates, repetition=f"row_number() {page_window} - rank() {page_window}"
    )
    unique = extend(flagged.where("NOT _may_match"), repetition="0")
    return union_all([numbered, unique]).drop("_may_match", "_salt")


def list_archives(spark: SparkSession, path: str) -> DataFrame:
    """Return ``path`` and ``n_records`` for each package committed by :func:`write_archives`."""
    folder = resolve_shared_folder(spark, path)
    package_path = F.concat(F.lit(folder.path_of("packages/")), "package")
    return folder[MANIFEST_TABLE].select(package_path.alias("path"), "n_records")


def read_archives(packages: DataFrame, task_bytes: int = BYTES_PER_TASK) -> DataFrame:
    """Read all indexed records from the packages in the ``path`` column as ``Record`` rows.

    Null and duplicate paths are ignored. A corrupt package or record fails the job.
    """

    def list_byte_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            with open_file(row["path"]) as file:
                ranges = (
                    (row["path"], *entry)
                    for entry in iter_index_entries(ZipPackage(file))
                )
                yield from rows_to_batches(ranges, _RANGES_SCHEMA)

    def fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, ranges in groupby(iter_rows(batches), itemgetter("path")):
            with open_file(path) as file:
                package = ZipPackage(file)
                raw_records = (
                    package.read_range(r["member"], r["offset"], r["length"])
                    for r in ranges
                )
                yield from rows_to_batches(
                    map(parse_record, raw_records), _RECORDS_SCHEMA
                )

    paths = packages.where("path IS NOT NULL").select("path")
    paths = paths.repartition(
        estimate_task_count(paths, paths.count(), per_task=16), "path"
    ).distinct()
    ranges, (n_bytes,) = checkpoint_with_aggregates(
        paths.mapInArrow(list_byte_ranges, from_arrow_schema(_RANGES_SCHEMA)),
        "coalesce(sum(length), 0)",
    )
    offset_bucket = F.expr(f"offset DIV {max(1, task_bytes // 8)}")
    partitioned = ranges.repartition(
        estimate_task_count(ranges, n_bytes, task_bytes),
        "path",
        "member",
        offset_bucket,
    )
    sorted_ranges = partitioned.sortWithinPartitions("path", "member", "offset")
    return sorted_ranges.mapInArrow(fetch_records, from_arrow_schema(_RECORDS_SCHEMA))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Drop the payload from each record and add ``payload_bytes`` and ``refers_to``.

    For a revisit, these are the payload size and page id of the referenced record, or null if
    that record is not in the input.
    """
    metadata = records.selectExpr(
        *(name for name in Record._fields if name != "payload"),
        "bigint(length(payload)) AS own_bytes",
        "coalesce(refers_to_record, record_id) AS original",
    )
    by_original = SaltedGroups(
        checkpoint_df(metadata), ["original"], spread_by="record_id"
    )
    originals = by_original.totals(
        payload_bytes="max(if(record_id = original, own_bytes, NULL))",
        original_page="max(if(record_id = original, page_id, NULL))",
    )
    return by_original.join(originals).selectExpr(
        "* EXCEPT (original, own_bytes, original_page, _salt)",
        "if(record_type = 'revisit', original_page, NULL) AS refers_to",
    )


def _row_to_record(row: dict) -> Record:
    def make_record_id(page: dict, repetition: int) -> str:
        return uuid.uuid5(
            uuid.NAMESPACE_URL, repr((page, row["sha256"], repetition))
        ).urn

    page, original = row["page"], row["original"]
    is_revisit = original is not None and (page != original or row["repetition"] > 0)
    return Record(
        record_id=make_record_id(page, row["repetition"]),
        record_type="revisit" if is_revisit else "response",
        page_id=page["id"],
        url=page["url"],
        refers_to_record=make_record_id(original, 0) if is_revisit else None,
        payload_digest=payload_digest(row["payload"]),
        payload=None if is_revisit else row["payload"],
        refers_to_url=original["url"] if is_revisit else None,
    )

"""Parallel record reader for CSV files of any size with line breaks inside quoted fields.

Spark reads a multiline CSV file in one task, because a task that starts mid-file cannot know
whether it is inside quotes. However, that depends only on the parity of the preceding quotes. The
first pass counts the quotes in each split and keeps the fragments of records that cross split
boundaries. The second pass joins the remaining lines into records within each split. Only the
boundary fragments are shuffled, and the first pass is skipped if no file has multiple splits.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallygrid.functions.records import (
    SPLIT_BOUNDARIES_SCHEMA,
    RECORDS_SCHEMA,
    join_lines,
    split_edges,
)
from tallygrid.operators.frames import aggregate, extend
from tallygrid.sources.scratch import checkpoint_df


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or directory into ``record`` (without trailing LF or CRLF) and ``is_header``.

    An unclosed quote turns the rest of its file into a single record.
    """
    lines = spark.read.text(path, lineSep="\n").selectExpr(
        "xxhash64(_metadata.file_path) AS file",
        "_metadata.file_block_start AS split",
        "value",
    )
    scan_rdd = lines._jdf.queryExecution().toRdd()
    if any(
        split.start()
        for partition in scan_rdd.partitions()
        for split in partition.files()
    ):
        # Pin the splits: each plan sizes them by available cores, and both passes must agree.
        pinned_jdf = spark._jsparkSession.internalCreateDataFrame(
            scan_rdd, lines._jdf.schema(), False
        )
        records = _parse_split_records(DataFrame(pinned_jdf, spark))
    else:
        records = lines.mapInArrow(partial(join_lines, set()), RECORDS_SCHEMA)
    strip_cr_expr = (
        r"if(endswith(record, '\r'), left(record, length(record) - 1), record)"
    )
    return records.selectExpr(f"{strip_cr_expr} AS record", "is_header")


def _parse_split_records(lines: DataFrame) -> DataFrame:
    """Assemble records from files that span multiple input splits."""
    fragments = checkpoint_df(_extract_boundary_fragments(lines))
    # Safe to collect: at most two rows per split, and the driver already lists every split.
    fragment_metadata = fragments.selectExpr(
        "file", "split", "continues", "record IS NULL AS too_long"
    ).collect()
    splits_inside_quotes = {
        (row.file, row.split) for row in fragment_metadata if row.continues
    }
    records = lines.mapInArrow(
        partial(join_lines, splits_inside_quotes), RECORDS_SCHEMA
    )
    if not splits_inside_quotes:
        return records
    # Fragments that were too long to keep in the first pass require a third pass.
    if any(row.too_long for row in fragment_metadata):
        fragments = records.filter("continues OR unfinished")
    complete_records = records.filter("NOT continues AND NOT unfinished").select(
        "record", "is_header"
    )
    return complete_records.union(_merge_fragments(fragments))


def _extract_boundary_fragments(lines: DataFrame) -> DataFrame:
    """Return the record fragments that cross split boundaries.

    A split contributes its head if it starts mid-record, and its tail if a record that starts in
    the split continues past its end.
    """
    splits = extend(
        lines.mapInArrow(split_edges, SPLIT_BOUNDARIES_SCHEMA),
        odd_so_far="sum(odd_lines) OVER (PARTITION BY file ORDER BY split)",
    )
    unpivot_expr = """stack(2, (odd_so_far - odd_lines) % 2 = 1, head, true, false,
                            odd_so_far % 2 = 1 AND odd_lines > 0, tail, false, tail_is_header)
                   AS (crosses, record, continues, is_header)"""
    return (
        splits.selectExpr("file", "split", unpivot_expr)
        .filter("crosses")
        .drop("crosses")
    )


def _merge_fragments(fragments: DataFrame) -> DataFrame:
    """Append each ``continues`` fragment to the preceding ones. A split has at most two fragments."""
    window_spec = "PARTITION BY file ORDER BY split, continues DESC"
    return aggregate(
        fragments.selectExpr(
            "*", f"count_if(NOT continues) OVER ({window_spec}) AS number"
        ),
        ["file", "number"],
        record=r"array_join(sort_array(collect_list(struct(split, record))).record, '\n')",
        is_header="bool_or(is_header)",
    ).select("record", "is_header")

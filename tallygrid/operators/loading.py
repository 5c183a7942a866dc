"""Validate incoming rows against a table spec, load valid rows and quarantine the rest.

*Validated rows* have the spec's typed columns and a rejection ``reason``, which is null for
accepted rows. For text input, rejected rows also keep their original values in ``raw``.
"""

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame

from tallygrid.functions.sql import any_of, case_when, literal
from tallygrid.functions.text import try_parse
from tallygrid.operators.frames import aggregate, extend_without_inlining, extend
from tallygrid.operators.joins import (
    HotKeySample,
    fits_in_broadcast,
    lookup_join,
    flag_possible_matches,
)
from tallygrid.operators.quality import (
    check_foreign_key,
    find_duplicate_keys,
    flag_matched_keys,
)
from tallygrid.operators.repair import update_where
from tallygrid.sources.scratch import checkpoint_df
from tallygrid.sources.specs import TableSpec
from tallygrid.sources.tables import TableFolder, Tables

QUARANTINE = "quarantine"

INVALID_REASONS = ("malformed", "bad_value", "missing_required")
KEY_REASONS = ("repeated_row", "conflicting_key")


def foreign_key_reason(column: str) -> str:
    """Return the rejection reason for a foreign key violation on ``column``."""
    return f"unknown_{column}"


def parse_text_columns(
    df: DataFrame,
    spec: TableSpec,
    text_exprs: Mapping[str, str] | None = None,
    malformed: str = "false",
    raw: Sequence[str] | None = None,
) -> DataFrame:
    """Parse text columns to the spec's types and return validated rows.

    Args:
        text_exprs: SQL for each column's source text; defaults to the input column of that name.
        malformed: SQL condition that is true for records that could not be split into fields.
        raw: The input columns to keep with rejected rows; defaults to all columns.
    """
    text_exprs = {name: name for name in spec.columns} | dict(text_exprs or {})
    conversions = {
        name: try_parse(text_exprs[name], data_type)
        for name, data_type in spec.columns.items()
        if data_type != "string"
    }
    value_exprs = text_exprs | {name: f"_typed_{name}" for name in conversions}
    reason = first_rejection_reason(spec, text_exprs, value_exprs, malformed)
    # One step per column keeps each generated method small enough for the JIT, at any table width.
    typed = df
    for name, sql in conversions.items():
        typed = extend_without_inlining(typed, **{value_exprs[name]: sql})
    return extend_without_inlining(typed, reason=reason).selectExpr(
        *(f"{value} AS {name}" for name, value in value_exprs.items()),
        f"if(reason IS NULL, NULL, struct({', '.join(raw or df.columns)})) AS raw",
        "reason",
    )


def first_rejection_reason(
    spec: TableSpec,
    text_exprs: Mapping[str, str],
    value_exprs: Mapping[str, str],
    malformed: str,
) -> str:
    """Build SQL for a record's first rejection reason from its text and typed value expressions."""
    typed_columns = (
        name for name, data_type in spec.columns.items() if data_type != "string"
    )
    parse_failures = (
        f"{value_exprs[name]} IS NULL AND {text_exprs[name]} IS NOT NULL"
        for name in typed_columns
    )
    return case_when(
        {
            "malformed": malformed,
            "bad_value": any_of(parse_failures),
            "missing_required": any_of(
                f"{value_exprs[name]} IS NULL" for name in spec.required
            ),
        }
    )


def validate_required_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Check already typed input for nulls in required columns and return validated rows."""
    is_missing = any_of(f"{name} IS NULL" for name in spec.required)
    return df.selectExpr(
        *spec.columns, f"{case_when({'missing_required': is_missing})} AS reason"
    )


def validate_unique_key(validated: DataFrame, spec: TableSpec) -> DataFrame:
    """Reject all but one copy of exact duplicates, then reject all rows that still share a key.

    For large tables, only the keys and the few rows with duplicate keys are shuffled. Exact
    duplicates are counted rather than ranked, so they collapse to one row before the shuffle. The
    added ``row_count`` is the number of input rows each row represents; it is 1 for accepted rows.
    """
    if not spec.key:
        return extend(validated, row_count="1L")
    if fits_in_broadcast(validated):
        distinct_rows = aggregate(
            validated.repartition(*spec.key), validated.columns, _copies="count(*)"
        )
        valid_per_key = (
            f"count_if(reason IS NULL) OVER (PARTITION BY {', '.join(spec.key)})"
        )
        return _flag_duplicate_keys(
            extend(distinct_rows, _contested=f"{valid_per_key} > 1"), validated.columns
        )

    def get_duplicate_keys(df: DataFrame) -> DataFrame:
        duplicates = find_duplicate_keys(df.filter("reason IS NULL"), spec.key)
        return checkpoint_df(duplicates.selectExpr(*spec.key, "true AS _contested"))

    checkpointed = checkpoint_df(validated)
    flagged = flag_possible_matches(
        checkpointed, get_duplicate_keys(checkpointed), spec.key
    )
    unique_rows = flagged.filter("NOT _may_match").selectExpr(
        *checkpointed.columns, "1L AS row_count"
    )
    possible_duplicates = flagged.filter("_may_match")
    distinct_rows = checkpoint_df(
        aggregate(possible_duplicates, checkpointed.columns, _copies="count(*)")
    )
    with_conflict_flag = lookup_join(
        distinct_rows, get_duplicate_keys(distinct_rows), spec.key, "left"
    )
    return unique_rows.unionByName(
        _flag_duplicate_keys(with_conflict_flag, checkpointed.columns)
    )


def _flag_duplicate_keys(distinct_rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Derive ``reason`` and ``row_count`` from each row's ``_copies`` and ``_contested`` flag."""
    counts_by_reason = """
        CASE WHEN reason IS NOT NULL THEN map(reason, _copies)
             WHEN _contested THEN map('conflicting_key', 1L, 'repeated_row', _copies - 1)
             ELSE map('', 1L, 'repeated_row', _copies - 1) END"""
    data_columns = [name for name in columns if name != "reason"]
    return (
        distinct_rows.selectExpr(
            *data_columns, f"explode({counts_by_reason}) AS (_verdict, row_count)"
        )
        .filter("row_count > 0")
        .selectExpr(*data_columns, "nullif(_verdict, '') AS reason", "row_count")
    )


def validate_foreign_keys(
    validated: DataFrame, spec: TableSpec, parents: Tables
) -> DataFrame:
    """Reject rows with a non-null foreign key that has no match in its parent table.

    A large parent is joined only to the distinct foreign key values. The rows are then joined to
    the missing keys, which are usually few enough to broadcast.
    """
    result = validated
    sample = HotKeySample(validated, *([column] for column in spec.links))
    for column, parent in spec.links.items():
        if fits_in_broadcast(parents[parent]):
            flagged = flag_matched_keys(result, parents[parent], column, "_known")
            is_orphan = f"{column} IS NOT NULL AND _known IS NULL"
        else:
            missing_keys = checkpoint_df(
                check_foreign_key(validated, parents[parent], column)
            )
            flagged = lookup_join(
                result, missing_keys.toDF(column, "_rows"), [column], "left", sample
            )
            is_orphan = "_rows IS NOT NULL"
        assignments = {"reason": literal(foreign_key_reason(column))}
        updated = update_where(flagged, f"reason IS NULL AND {is_orphan}", assignments)
        result = updated.select(*validated.columns)
    return result


def get_accepted_rows(validated: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the rows that passed validation, with only the spec's columns."""
    return validated.filter("reason IS NULL").selectExpr(*spec.columns)


def rejected(validated: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their rejection reasons."""
    return validated.filter("reason IS NOT NULL")


class LoadedTables(Tables):
    """A folder of loaded tables, keyed by name, each storing its accepted and quarantined rows.

    Each load is a single write partitioned into ``verdict=accepted`` and ``verdict=rejected``, so
    validation runs once and a table is always replaced together with its quarantine.
    """

    def __init__(self, folder: TableFolder) -> None:
        self._folder = folder

    def load(self, name: str, validated: DataFrame) -> DataFrame:
        """Overwrite a table and its quarantine, and return the accepted rows as written."""
        with_verdict = extend(
            validated, verdict="if(reason IS NULL, 'accepted', 'rejected')"
        )
        self._folder.write(name, with_verdict, partition_by="verdict")
        return self[name]

    def quarantine(self, name: str) -> DataFrame:
        """Return the rows rejected when the table was loaded, with their rejection reasons."""
        return self._folder[name].filter("verdict = 'rejected'").drop("verdict")

    def __getitem__(self, name: str) -> DataFrame:
        accepted_rows = self._folder[name].filter("verdict = 'accepted'")
        return accepted_rows.drop("raw", "reason", "row_count", "verdict")

    def __iter__(self) -> Iterator[str]:
        return iter(self._folder)

    def __len__(self) -> int:
        return len(self._folder)

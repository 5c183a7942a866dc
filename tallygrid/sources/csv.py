"""CSV I/O with explicit schemas, for whole files and for lines stored as table rows.

Fields map to columns by position, and quotes inside quoted fields are escaped by doubling. An
unquoted empty field is null, while a quoted one is an empty string. In a file, a quoted field may
contain line breaks. Any other quote makes record boundaries ambiguous, so the read fails.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallygrid.functions.sql import literal, is_in
from tallygrid.functions.text import try_parse
from tallygrid.operators.frames import extend_without_inlining
from tallygrid.operators.loading import (
    first_rejection_reason,
    rejected,
    parse_text_columns,
)
from tallygrid.sources.records import read_records
from tallygrid.sources.specs import TableSpec
from tallygrid.sources.tables import read_input

CSV_LINES = TableSpec(
    "csv_lines",
    {
        "file_path": "string",
        "line_no": "bigint",
        "source_name": "string",
        "line_text": "string",
    },
)

_FIELD_PATTERN = r'"[^"]*(?:""[^"]*)*+"|[^",]*'
# Fast path: most lines contain only simple fields, which just need their quotes stripped.
_PLAIN_FIELD_PATTERN = r'"[^",]+"|[^",]+'
_UNQUOTE_EXPR = """CASE WHEN startswith(f, '"') THEN replace(substr(f, 2, length(f) - 2), '""', '"')
                    WHEN f != '' THEN f END"""


def write_csv(
    df: DataFrame, path: str, file_order: Sequence[str] | None = None
) -> None:
    """Write ``df`` to a new folder of CSV files with headers; round-trips with :func:`read_csv`."""
    df.select(*(file_order or df.columns)).write.csv(
        path,
        header=True,
        escape='"',
        nullValue="",
        emptyValue='""',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_csv(
    spark: SparkSession,
    path: str,
    spec: TableSpec,
    file_order: Sequence[str] | None = None,
) -> DataFrame:
    """Read CSV files into the table's column order, failing on the first invalid record.

    Args:
        file_order: The column order in the files, if it differs from the table's.
    """
    error_message = (
        f"concat({literal(f'cannot load {spec.name}: ')}, reason, ' in ', to_json(raw))"
    )
    typed_df = read_csv_typed(spark, path, spec, file_order)
    return typed_df.filter(
        f"if(reason IS NULL, true, raise_error({error_message}))"
    ).select(*spec.columns)


def read_csv_text(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read CSV files as string columns; ``malformed_record`` holds rows with a wrong field count.

    Each file's first record is its header. Blank lines are skipped unless there is only one column.
    """
    record_pattern = literal(
        rf"\A\uFEFF?(?:(?:{_FIELD_PATTERN}),)*+(?:{_FIELD_PATTERN})\z"
    )
    error_message = f"concat({literal(f'cannot load {path}: broken quoting in ')}, left(record, 200))"

    def with_quoting_check(expr: str) -> str:
        return (
            f"if(record RLIKE {record_pattern}, {expr}, raise_error({error_message}))"
        )

    is_data = f"if(is_header, {with_quoting_check('false')}, record != '' OR {len(columns) == 1})"
    records = read_records(spark, path).filter(is_data)
    fields = _fields("record", len(columns), otherwise=with_quoting_check("NULL"))
    return extend_without_inlining(records, fields=fields).selectExpr(
        *(f"get(fields, {i}) AS {name}" for i, name in enumerate(columns)),
        "if(fields IS NULL, record, NULL) AS malformed_record",
    )


def read_csv_typed(
    spark: SparkSession,
    path: str,
    spec: TableSpec,
    file_order: Sequence[str] | None = None,
) -> DataFrame:
    """Like :func:`read_csv`, but tag invalid rows with a ``reason`` so they can be quarantined."""
    text_df = read_csv_text(spark, path, list(file_order or spec.columns))
    return parse_text_columns(text_df, spec, malformed="malformed_record IS NOT NULL")


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the input table that stores CSV files as one row per line."""
    return read_input(spark, data_dir, CSV_LINES.name, CSV_LINES.ddl())


def parse_lines(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse and validate the lines of one source, skipping the header on line 1 of each file."""
    data_lines = lines.filter(f"source_name = {literal(spec.name)} AND line_no > 1")
    with_fields = extend_without_inlining(
        data_lines, fields=_fields("line_text", len(spec.columns))
    )
    return parse_text_columns(
        with_fields, spec, _texts(spec), "fields IS NULL", raw=lines.columns
    )


def find_rejected_lines(lines: DataFrame, specs: Sequence[TableSpec]) -> DataFrame:
    """Return the lines that :func:`parse_lines` rejects for ``specs``, with reasons, in one scan."""
    data_lines = lines.filter(
        f"{is_in('source_name', [spec.name for spec in specs])} AND line_no > 1"
    )
    when_clauses = (
        f"WHEN {literal(spec.name)} THEN {_fields('line_text', len(spec.columns))}"
        for spec in specs
    )
    validated = extend_without_inlining(
        data_lines, fields=f"CASE source_name {' '.join(when_clauses)} END"
    )
    # One projection per source keeps each generated method small enough for JIT compilation.
    reason_cols = [f"_fault_{i}" for i in range(len(specs))]
    for reason_col, spec in zip(reason_cols, specs, strict=True):
        text_exprs = _texts(spec)
        value_exprs = {
            column: try_parse(text_exprs[column], dtype)
            for column, dtype in spec.columns.items()
        }
        reason_expr = first_rejection_reason(
            spec, text_exprs, value_exprs, malformed="fields IS NULL"
        )
        validated = extend_without_inlining(
            validated,
            **{
                reason_col: f"if(source_name = {literal(spec.name)}, {reason_expr}, NULL)"
            },
        )
    return rejected(
        validated.selectExpr(
            *lines.columns, f"coalesce({', '.join(reason_cols)}) AS reason"
        )
    )


def _fields(record: str, num_fields: int, otherwise: str = "NULL") -> str:
    """Build SQL that splits a record into unquoted fields, or yields ``otherwise`` if malformed.

    A record is malformed if its quoting is invalid or it does not have ``num_fields`` fields.
    """
    plain_pattern, general_pattern = (
        literal(rf"\A(?:(?:{field}),){{{num_fields - 1}}}+(?:{field})\z")
        for field in (_PLAIN_FIELD_PATTERN, _FIELD_PATTERN)
    )
    raw_fields = (
        f"regexp_extract_all({record} || ',', {literal(f'({_FIELD_PATTERN}),')})"
    )
    return f"""CASE WHEN {record} RLIKE {plain_pattern} THEN split(replace({record}, '"'), ',')
                    WHEN {record} RLIKE {general_pattern} THEN transform({raw_fields}, f -> {_UNQUOTE_EXPR})
                    ELSE {otherwise} END"""


def _texts(spec: TableSpec) -> dict[str, str]:
    return {name: f"get(fields, {i})" for i, name in enumerate(spec.columns)}

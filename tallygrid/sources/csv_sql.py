"""DuckDB reference SQL for the CSV parsing rules, used by tests to verify the Spark loads."""

from tallygrid.sources.specs import TableSpec

_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'


def build_cast_sql(text_expr: str, data_type: str) -> str:
    """Build DuckDB SQL that casts a string to ``data_type``, or yields null if it is invalid."""
    if data_type == "string":
        return text_expr
    if data_type == "date":
        pattern = "[0-9]{8}"
        cast_expr = f"try_strptime({text_expr}, '%Y%m%d')::date"
        return f"CASE WHEN {text_expr} SIMILAR TO '{pattern}' AND {text_expr} >= '0001' THEN {cast_expr} END"
    cast_expr = f"try_cast({text_expr} AS {data_type})"
    if data_type == "double":
        pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
        return f"CASE WHEN {text_expr} SIMILAR TO '{pattern}' AND isfinite({cast_expr}) THEN {cast_expr} END"
    return f"CASE WHEN {text_expr} SIMILAR TO ' *[+-]?[0-9]+ *' THEN {cast_expr} END"


def line_ctes(spec: TableSpec) -> str:
    """Build two CTEs: ``<name>_lines`` with rejection reasons, and ``<name>`` with valid rows."""
    pattern = ",".join([_FIELD_PATTERN] * len(spec.columns))
    text_exprs = (f"""CASE WHEN f.{c} LIKE '"%' THEN replace(f.{c}[2:-2], '""', '"')
                 ELSE nullif(f.{c}, '') END AS text_{c}""" for c in spec.columns)
    value_exprs = (
        f"{build_cast_sql(f'text_{c}', dtype)} AS {c}"
        for c, dtype in spec.columns.items()
    )
    bad_value_checks = (f"text_{c} IS NOT NULL AND {c} IS NULL" for c in spec.columns)
    null_checks = (f"{c} IS NULL" for c in spec.required)
    return f"""
{spec.name}_lines AS (
    SELECT *, CASE WHEN (line_text SIMILAR TO '{pattern}') IS NOT TRUE THEN 'malformed'
                   WHEN {" OR ".join(bad_value_checks)} THEN 'bad_value'
                   WHEN {" OR ".join(null_checks) or "false"} THEN 'missing_required' END AS reason
    FROM (SELECT *, {", ".join(value_exprs)}
          FROM (SELECT *, {", ".join(text_exprs)}
                FROM (SELECT *, regexp_extract(line_text, '^{pattern}$', {list(spec.columns)}) AS f
                      FROM csv_lines WHERE source_name = '{spec.name}' AND line_no > 1)))
),
{spec.name} AS (SELECT {", ".join(spec.columns)} FROM {spec.name}_lines WHERE reason IS NULL)"""

"""Shared DuckDB SQL fragments, implemented independently of the library's logic."""

MISSING_MARKERS_SQL = """('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None',
    '<NA>', '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')"""

USABLE_ROWS = """
SELECT *, if(('0x' || md5('42:' || doc_id)[:8])::BIGINT % 100 < 80, 'train', 'test') AS split
FROM crop_data
WHERE country IS NOT NULL AND crop IS NOT NULL
  AND isfinite(production) AND isfinite(area) AND isfinite(temperature) AND isfinite(yield)
"""


def parse_number(expr: str) -> str:
    """Return SQL that parses `expr` as a finite decimal number, or yields null if it is not one."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    value = f"try_cast({expr} AS DOUBLE)"
    return f"if(regexp_full_match({expr}, '{pattern}') AND isfinite({value}), {value}, NULL)"


def parse_integer(expr: str, type_name: str) -> str:
    pattern = " *[+-]?[0-9]+ *"
    return f"if(regexp_full_match({expr}, '{pattern}'), try_cast({expr} AS {type_name}), NULL)"


def nan_to_null(expr: str) -> str:
    return f"if(isnan({expr}), NULL, {expr})"


def marker_to_null(expr: str) -> str:
    return f"if({expr} IN {MISSING_MARKERS_SQL}, NULL, {expr})"


def percentile(expr: str, percent: int) -> str:
    """Return a SQL aggregate expression for the nearest-rank percentile."""
    return f"list_sort(list({expr}))[({percent} * count({expr}) + 99) // 100]"


def union_all(statements) -> str:
    return "\nUNION ALL\n".join(f"({statement})" for statement in statements)

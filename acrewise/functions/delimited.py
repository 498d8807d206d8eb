"""Expressions for splitting and joining comma-separated lines."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from acrewise.functions.columns import named

# Control characters and the space (U+0000 to U+0020). A no-break space is not padding.
_PADDING = "".join(map(chr, range(ord(" ") + 1)))

_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_CSV_FIELD = rf'(?:"{_QUOTED_TEXT}"|[^",]*+)'
_CSV_LINE = rf"\A{_CSV_FIELD}(?:,{_CSV_FIELD})*+\z"
_CSV_FIELD_TEXT = rf'"?+((?<="){_QUOTED_TEXT}|[^,]*+)"?+,'


def _line_content(line: Column, keep_trailing_empty: bool) -> Column:
    """Strip trailing commas unless `keep_trailing_empty` is set. An empty result becomes null."""
    if not keep_trailing_empty:
        # Trimming non-space characters scans the whole line, even if there is nothing to trim.
        line = F.when(line.endswith(","), F.rtrim(line, F.lit(","))).otherwise(line)
    return F.nullif(line, F.lit(""))


def split_fields(line: Column, keep_trailing_empty: bool = False) -> Column:
    """Split on every comma, ignoring quoting. Return an empty array for a line with no fields."""
    return F.coalesce(F.split(_line_content(line, keep_trailing_empty), ","), F.array())


def count_fields(line: Column, keep_trailing_empty: bool = False) -> Column:
    """Count the fields that `split_fields` would return, without building the array."""
    content = _line_content(line, keep_trailing_empty)
    n_commas = F.octet_length(content) - F.octet_length(F.replace(content, F.lit(",")))
    return F.coalesce(n_commas + 1, F.lit(0))


def has_control_chars(line: Column) -> Column:
    return ~line.rlike(r"\A[^\x00-\x1f]*+\z")


def strip_padding(field: Column, line_has_control_chars: Column) -> Column:
    """Remove spaces and control characters from both ends.

    Trimming only spaces is several times faster, and is enough for nearly every line.
    """
    return F.when(line_has_control_chars, F.btrim(field, F.lit(_PADDING))).otherwise(
        F.trim(field)
    )


def blank_to_default(field: Column, default: str) -> Column:
    return F.when(field == "", default).otherwise(field)


def join_fields(column_names: Sequence[str]) -> Column:
    """Join string columns with commas, writing nulls as empty fields."""
    return F.array_join(F.array(*map(named, column_names)), ",", "")


def split_csv(line: Column) -> Column:
    """Split an RFC 4180 line into fields for `csv_field`. Return null if the quoting is invalid.

    Spark's CSV parser tolerates invalid quoting and does not distinguish too few fields from
    too many, so it cannot be used to identify malformed lines.
    """
    extracted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_CSV_FIELD_TEXT)
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_CSV_LINE), extracted_fields
    )


def csv_field(fields: Column, index: int) -> Column:
    """Return one unescaped field of a `split_csv` result, or null if `index` is out of range."""
    return F.replace(F.get(fields, index), F.lit('""'), F.lit('"'))

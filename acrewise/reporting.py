"""Reporting helpers for jobs. All output goes to the `acrewise` logger."""

import logging

from pyspark.sql import DataFrame, Row

log = logging.getLogger("acrewise")


def report_table(title: str, summary: DataFrame) -> list[Row]:
    """Collect, log and return the rows of `summary`, whose size must not grow with the input."""
    rows = summary.collect()
    lines = [
        summary.columns,
        *([_format_value(value) for value in row] for row in rows),
    ]
    widths = [max(map(len, cells)) for cells in zip(*lines)]
    text = "\n".join("  ".join(map(str.ljust, line, widths)).rstrip() for line in lines)
    log.info("%s\n%s", title, text)
    return rows


def percentage(count: int, total: int) -> float | None:
    return 100 * count / total if total else None


def _format_value(value: object) -> str:
    if value is None:
        return "null"
    return f"{value:.6g}" if isinstance(value, float) else str(value)

"""Tests for exact and approximate percentiles and the outlier filters that use them."""

import math
import random
import sys

import numpy as np
import pytest

from acrewise import YIELD_ROLES
from acrewise.plans import preparation
from acrewise.sources.tables import create_local_dataframe
from tests import brute_force
from tests.helpers import assert_same_rows

PERCENTS = (0, 5, 25, 50, 75, 95, 100)
EXTREME_VALUES = [
    x * sign for x in (0.0, 5e-324, sys.float_info.max, math.inf) for sign in (1, -1)
]


def make_double_table(spark, values):
    return create_local_dataframe(spark, [(value,) for value in values], "x double")


def expected_percentiles(values) -> tuple:
    valid = [value for value in values if value is not None and not math.isnan(value)]
    percentiles = tuple(
        brute_force.percentile(valid, p) if valid else None for p in PERCENTS
    )
    return len(valid), percentiles


def assert_rank_is_close(values, percent, actual):
    ordered = np.sort(values)
    min_rank = np.searchsorted(ordered, actual) + 1
    max_rank = np.searchsorted(ordered, actual, "right")
    target_rank = math.ceil(percent * len(values) / 100)
    tolerance = len(values) / 10_000 + 1
    assert min_rank <= max_rank, "the value does not occur"
    assert min_rank - tolerance <= target_rank <= max_rank + tolerance


@pytest.fixture(scope="module")
def crowded_values():
    """Return tightly clustered values with many ties that a coarse histogram cannot separate."""
    rng = random.Random(1)
    adjacent_floats = [1 + rng.randrange(300) * 2**-52 for _ in range(600)]
    return (
        adjacent_floats
        + [-7 - rng.random() / 1e4 for _ in range(400)]
        + [1.001] * 500
        + EXTREME_VALUES
    )


def test_quantile_stats(spark, any_tables):
    table = brute_force.read(any_tables, "crop_data")
    result = preparation.quantile_stats(spark, any_tables).collect()
    assert [row.column_name for row in result] == list(YIELD_ROLES.measures)
    for name, n_values, mean, stddev, *quantiles in result:
        values = table[name].dropna()
        assert n_values == len(values)
        if values.empty:
            assert {mean, stddev, *quantiles} == {None}
            continue
        assert (mean, stddev) == pytest.approx((values.mean(), values.std()))
        for percent, value in zip((5, 25, 75, 95), quantiles):
            assert_rank_is_close(values, percent, value)


def test_approx_outlier_bounds_and_filtered_rows(spark, any_tables, reports):
    rows = brute_force.read(any_tables, "crop_data").dropna(
        subset=list(YIELD_ROLES.required)
    )
    steps = preparation.approx_outlier_bounds(spark, any_tables).collect()
    assert [step[:2] for step in steps] == list(
        enumerate(["yield", *YIELD_ROLES.numeric], start=1)
    )
    for _, name, q_low, q_high, lower, upper, n_before, n_after in steps:
        assert n_before == len(rows)
        if rows.empty:
            assert (q_low, q_high, lower, upper, n_after) == (None, None, None, None, 0)
            continue
        percent, margin = (25, 1.5 * (q_high - q_low)) if name == "yield" else (5, 0)
        assert_rank_is_close(rows[name], percent, q_low)
        assert_rank_is_close(rows[name], 100 - percent, q_high)
        assert (lower, upper) == (q_low - margin, q_high + margin)
        rows = rows[rows[name].between(lower, upper) & (rows[name] > 0)]
        assert n_after == len(rows)

    expected = rows[["doc_id", *YIELD_ROLES.required]].itertuples(index=False)
    assert_same_rows(
        preparation.prepare_trimmed_training_table(spark, any_tables), expected
    )
    assert f"Removed {steps[0].n_before - len(rows)} rows as outliers" in reports.text
    assert f"bounds are {(steps[0].lower_bound, steps[0].upper_bound)}" in reports.text

"""Tests for feature encoding edge cases: spelling variants of categorical labels."""

import unicodedata
from collections import Counter

import pytest

from acrewise import Roles
from acrewise.ml.labels import find_label_variants
from acrewise.plans.features import category_variants
from acrewise.sources.tables import create_local_dataframe
from tests import brute_force
from tests.helpers import assert_same_rows

ROLES = Roles(numeric=("x", "flat"), categorical=("label",), target="y", key="id")
SCHEMA = "id int, x double, flat double, label string"


@pytest.fixture
def fitted(spark):
    return create_local_dataframe(
        spark, [(n, n + 1.0, 0.1, label) for n, label in enumerate("bbca")], SCHEMA
    )


@pytest.fixture
def new_rows(spark):
    rows = [
        (0, 9.0, 7.0, "c"),
        (1, 0.0, 0.1, "unseen"),
        (2, 1.0, 0.1, None),
        (3, None, 0.1, "a"),
    ]
    return create_local_dataframe(spark, rows, SCHEMA)


def test_label_variants_map_to_most_frequent_spelling(spark):
    canonical = "Cr\u00e8te"
    decomposed = "Cre\u0300te"
    variants = [
        decomposed,
        canonical.upper(),
        f" {canonical}\t",
        f"{canonical}\xa0",
        "Crete",
    ]
    labels = [
        *[canonical] * 3,
        *variants,
        "Crete",
        "Creta",
        "Rye",
        "rye",
        "",
        " ",
        None,
    ]
    variants_df = find_label_variants(
        create_local_dataframe(spark, zip(labels), "name string"), ["name"]
    )
    expected = [
        ("name", variant, canonical, labels.count(variant)) for variant in variants
    ]
    assert_same_rows(
        variants_df, [*expected, ("name", "rye", "Rye", 1), ("name", " ", "", 1)]
    )


def test_category_variants_match_brute_force(spark, data_dir):
    def normalize_label(label: str) -> str:
        decomposed = unicodedata.normalize("NFD", label.strip().casefold())
        return "".join(char for char in decomposed if not unicodedata.combining(char))

    expected = []
    for column in ("country", "crop"):
        counts = Counter(brute_force.read(data_dir, "crop_data")[column].dropna())
        canonical_labels = {}
        for label in sorted(counts, key=lambda label: (-counts[label], label.encode())):
            if canonical_labels.setdefault(normalize_label(label), label) != label:
                expected.append(
                    (
                        column,
                        label,
                        canonical_labels[normalize_label(label)],
                        counts[label],
                    )
                )
    assert expected
    assert_same_rows(category_variants(spark, data_dir), expected)

"""Test source mixing against brute-force targets and selections."""

import random
from collections import Counter, defaultdict

import pytest

from acrewise.llm import queries
from acrewise.llm.mixing import plan_mix
from tests.helpers import assert_same_rows, get_query_plan
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents, with_clashing_columns

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
BUDGETS = (0.3, 1.0, 1.5, 2.5)


def brute_force_targets(sizes: dict, budget: float) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    targets, remaining = {}, budget * sum(sizes.values())
    while weights:
        shares = {
            source: remaining * w / sum(weights.values())
            for source, w in weights.items()
        }
        capped_sources = [
            source for source, share in shares.items() if share > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            remaining -= targets[source]
            del weights[source]
    return targets


def assert_matches_source_targets(allocations: list, budget: float) -> None:
    rows_by_source = defaultdict(list)
    for row in allocations:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    for source, target in brute_force_targets(sizes, budget).items():
        rows = rows_by_source[source]
        assert {row.source_size for row in rows} == {sizes[source]}
        assert all(abs(row.target - target) < 1e-6 for row in rows)
        assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    sources = ["hot"] * 12 + ["a", "B", "é", "￿", "😀", "", None]
    typical = [(i, "w " * rng.randrange(9), rng.choice(sources)) for i in range(30_000)]
    edge_cases = [(-i, text, "odd") for i, text in enumerate(EDGE_CASE_TEXTS, 1)]
    return [
        *typical,
        *edge_cases,
        (None, "no id", "a"),
        (-50, None, "void"),
        (-51, "w " * 50_000, "long"),
    ]


@pytest.fixture(scope="module")
def mix(spark, rows):
    return plan_mix(
        make_documents(spark, rows, schema=DOCUMENT_SCHEMA), (3, 1, 2), BUDGETS
    )


@pytest.mark.parametrize("budget", BUDGETS)
def test_each_source_is_within_half_a_document_of_target(mix, rows, budget):
    allocations = mix.ledger(budget).collect()
    sizes = {doc_id: len((text or "").encode().split()) for doc_id, text, _ in rows}
    assert (
        len(allocations) == len(rows)
        and {row.doc_id: row.size for row in allocations} == sizes
    )
    assert_matches_source_targets(allocations, budget)


def test_larger_budgets_select_supersets_of_smaller_budgets(mix):
    copies = [
        dict(mix.ledger(budget).select("doc_id", "copies").collect())
        for budget in BUDGETS
    ]
    for smaller, larger in zip(copies, copies[1:]):
        assert all(n <= larger[doc_id] for doc_id, n in smaller.items())


def test_mix_is_independent_of_partitioning_and_join_strategy(
    spark, mix, rows, shuffled
):
    repartitioned_mix = plan_mix(
        make_documents(spark, rows[::-1], 7, DOCUMENT_SCHEMA), (3, 1, 2), [1.5]
    )
    assert_same_rows(repartitioned_mix.ledger(1.5), mix.ledger(1.5))


def test_take_preserves_columns_without_sort_or_python_udfs(spark, mix, rows):
    docs = with_clashing_columns(make_documents(spark, rows, schema=DOCUMENT_SCHEMA))
    sampled_df = mix.take(docs, 1.5)
    assert (
        sampled_df.columns == docs.columns and sampled_df.first()["copies"] == "copies"
    )
    copies = Counter(dict(mix.ledger(1.5).select("doc_id", "copies").collect()))
    assert (
        Counter(row.doc_id for row in sampled_df.select("doc_id").collect()) == copies
    )
    assert not any(
        node in get_query_plan(sampled_df) for node in ("Sort", "Python", "Window")
    )


def test_named_weights_exclude_unlisted_sources_and_sample_duplicates_together(spark):
    rows = [(i // 2, "a b", ["x", "y", None][i // 2 % 3]) for i in range(600)]
    docs = make_documents(spark, rows, schema=DOCUMENT_SCHEMA)
    allocations = plan_mix(docs, {"x": 1, None: 4}, [0.5]).ledger(0.5)
    assert dict(allocations.groupBy("source").sum("taken").collect()) == {
        "x": 120,
        "y": 0,
        None: 480,
    }
    assert (allocations.count(), allocations.distinct().count()) == (600, 300)


def test_empty_input_returns_empty_mix(spark):
    assert (
        plan_mix(make_documents(spark, [], schema=DOCUMENT_SCHEMA), [1])
        .ledger(1.0)
        .collect()
        == []
    )


def test_query_meets_source_targets(spark, data_dir):
    assert_matches_source_targets(queries.source_mix(spark, data_dir).collect(), 1.5)

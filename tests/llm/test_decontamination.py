"""Test winnowing-based decontamination against a brute-force sliding-window search."""

import random
import re

import pytest

from acrewise.llm import queries, queries_sql
from acrewise.llm.decontamination import drop_contaminated, find_contamination
from tests.helpers import assert_matches_sql, assert_same_rows, get_query_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    lower_ascii,
    make_prose,
    with_clashing_columns,
    words,
)

ITEMS_SCHEMA = "item_id long, text string"


def tokenize(text: str | None) -> tuple[bytes, ...]:
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", lower_ascii(text)))


def brute_force_contamination(rows: list, items: list, window: int) -> list[tuple]:
    item_ids_by_ngram: dict[tuple, set] = {}
    for item_id, text in items:
        tokens = tokenize(text)
        for i in range(max(1, len(tokens) - window + 1) if tokens else 0):
            item_ids_by_ngram.setdefault(tokens[i : i + window], set()).add(item_id)
    expected = []
    for doc_id, text in rows:
        tokens, hits, item_ids = tokenize(text), set(), set()
        for width in {len(ngram) for ngram in item_ids_by_ngram}:
            for i in range(len(tokens) - width + 1):
                if tokens[i : i + width] in item_ids_by_ngram:
                    hits.update(range(i, i + width))
                    item_ids |= item_ids_by_ngram[tokens[i : i + width]]
        starts = sorted(i for i in hits if i - 1 not in hits)
        ends = sorted(i + 1 for i in hits if i + 1 not in hits)
        expected.append(
            (
                doc_id,
                len(tokens),
                len(hits),
                [*zip(starts, ends)],
                sorted(item_ids - {None}),
            )
        )
    return expected


def assert_matches_brute_force(
    spark, rows: list, items: list, window: int
) -> list[tuple]:
    expected = brute_force_contamination(rows, items, window)
    result = find_contamination(
        make_documents(spark, rows),
        make_documents(spark, items, 2, ITEMS_SCHEMA),
        window,
    )
    assert_same_rows(result, expected)
    return expected


@pytest.mark.parametrize(
    ("window", "vocabulary"), [(10, 5000), (10, 2), (13, 3), (4, 9), (1, 900)]
)
def test_finds_all_shared_ngrams_without_false_positives(spark, window, vocabulary):
    rng = random.Random(window)
    items = [words(rng, rng.randrange(7, 30), vocabulary) for _ in range(12)]
    rows = []
    for doc_id in range(200):
        item, start = rng.choice(items), rng.randrange(6)
        passage = item[start : start + rng.randrange(window - 1, window + 3)]
        padding = [words(rng, rng.randrange(15), vocabulary) for _ in range(2)]
        rows.append((doc_id, " ".join([*padding[0], *passage, *padding[1]])))
    expected = assert_matches_brute_force(
        spark, rows, list(enumerate(map(" ".join, items))), window
    )
    assert 20 < sum(row[2] > 0 for row in expected) < len(rows)


def make_edge_case_corpus() -> tuple[list, list]:
    rng = random.Random(2)
    passage = make_prose(rng, 14)
    items = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, passage),
        (50, passage),
        (None, "only anonymous words"),
    ]
    items += [(100 + n, make_prose(rng, n, stem="short")) for n in range(1, 11)]
    rows = [
        (item_id, f"Before, {text.upper()}; after")
        for item_id, text in items
        if text and item_id
    ]
    rows += [
        (-item_id, text.rpartition(" ")[0])
        for item_id, text in items
        if text and item_id
    ]
    rows += [
        *enumerate(EDGE_CASE_TEXTS, 900),
        (None, passage),
        (7, passage),
        (7, passage),
    ]
    rows += [(8, "only anonymous words"), (9, passage.replace(" ", " _-\n"))]
    return [*rows, (999, f"{make_prose(rng, 60_000)} {passage}")], items


def test_handles_edge_case_rows_and_short_benchmark_items(spark):
    assert_matches_brute_force(spark, *make_edge_case_corpus(), 10)


def test_matches_brute_force_when_benchmark_is_too_large_to_broadcast(spark, shuffled):
    assert_matches_brute_force(spark, *make_edge_case_corpus(), 10)


def test_empty_tables(spark):
    assert_matches_brute_force(spark, [], [(1, "an item")], 10)
    assert_matches_brute_force(spark, [(1, "a document")], [], 10)


def test_drop_contaminated_preserves_clean_rows_without_python_udfs(spark):
    rows = [
        (1, "clean text"),
        (1, "the secret answer"),
        (2, None),
        (None, "clean"),
        (2, None),
    ]
    docs = with_clashing_columns(make_documents(spark, rows))
    clean_df = drop_contaminated(
        docs, make_documents(spark, [(0, "Secret answer.")], 1, ITEMS_SCHEMA)
    )
    assert_same_rows(
        clean_df, [row for row in docs.collect() if row.text != "the secret answer"]
    )
    assert clean_df.columns == docs.columns and "Python" not in get_query_plan(clean_df)


def test_query_matches_sql(spark, data_dir):
    result = queries.benchmark_contamination(spark, data_dir)
    assert_matches_sql(result, queries_sql.CONTAMINATION, data_dir)

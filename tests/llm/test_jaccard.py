"""Test the Jaccard similarity join and its helpers against a brute-force all-pairs comparison."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from acrewise.llm import components, jaccard, queries, queries_sql, shingles
from acrewise.llm.jaccard import JaccardJoin
from acrewise.llm.signatures import prefix_signatures
from acrewise.llm.words import hash_ngrams, split_words
from acrewise.operators.lookup import LookupTable
from tests.helpers import assert_matches_sql, assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    lower_ascii,
    make_prose,
    with_clashing_columns,
    words,
)


def make_shingles(text: str | None, n: int) -> list[tuple]:
    tokens = tuple(lower_ascii(text).split())
    return [tokens[i : i + n] for i in range(max(len(tokens) - n + 1, bool(tokens)))]


def jaccard_similarity(a: set, b: set) -> Fraction:
    return Fraction(len(a & b), len(a | b) or 1)


def find_connected_components(nodes, edges) -> dict:
    component_ids = {node: node for node in nodes}
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def brute_force_clusters(rows: list, n: int, threshold: str) -> list[tuple]:
    sets = [(doc_id, set(make_shingles(text, n))) for doc_id, text in rows]
    pairs = combinations([row for row in sets if row[0] is not None], 2)
    edges = [
        (a, b)
        for (a, x), (b, y) in pairs
        if jaccard_similarity(x, y) >= Fraction(threshold)
    ]
    component_ids = find_connected_components([doc_id for doc_id, _ in rows], edges)
    return [(doc_id, len(ngrams), component_ids[doc_id]) for doc_id, ngrams in sets]


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.none() | st.text("aAbé\x00 \n\x1c ", max_size=40)), st.integers(1, 5)
)
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(texts, n):
    tokenized = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    hashes, doc_indices = hash_ngrams(tokenized.hashes(), tokenized.counts, n)
    expected = [
        (i, ngram) for i, text in enumerate(texts) for ngram in make_shingles(text, n)
    ]
    ngrams = [ngram for _, ngram in expected]
    assert doc_indices.tolist() == [i for i, _ in expected]
    assert len(set(hashes)) == len(set(ngrams)) == len(set(zip(hashes, ngrams)))


def compute_signatures(sets: list[set], threshold: Fraction, **kwargs) -> list[dict]:
    """For each set, map its prefix signatures to their maximum overlap bound."""
    level = {
        t: n.bit_length()
        for t, n in Counter(t for s in sets for t in s).items()
        if n > 1
    }
    shared = [sorted(s & level.keys(), key=lambda t: (level[t], t)) for s in sets]
    tokens = [token for shared_tokens in shared for token in shared_tokens]
    arrays = (
        tokens,
        [level[t] for t in tokens],
        [*map(len, shared)],
        [*map(len, sets)],
    )
    max_bounds = [defaultdict(int) for _ in sets]
    postings = prefix_signatures(*map(np.array, arrays), threshold, **kwargs)
    for signature, set_index, bound in zip(*postings):
        max_bounds[set_index][signature] = max(
            max_bounds[set_index][signature], int(bound)
        )
    return max_bounds


@pytest.mark.parametrize(
    "threshold", [Fraction(t) for t in ("0.3", "0.6", "0.85", "1")]
)
@pytest.mark.parametrize("class_levels", [(0, 0), (0, 9), (3, 5), (5, 10)])
def test_similar_sets_share_a_signature_that_bounds_their_overlap(
    threshold, class_levels
):
    rng, sets = random.Random(1), []
    for size in [1, 2, 3, 4, 6, 8, 15, 17, 31, 64, 130]:
        pool = [rng.getrandbits(60) for _ in range(size + size // 4 + 1)]
        for _ in range(25):
            drop_rate = rng.random() ** 2 * 0.6
            sets.append(
                {token for token in pool if rng.random() > drop_rate} or {pool[0]}
            )
    signatures = compute_signatures(sets, threshold, class_levels=class_levels)
    for (x, x_sigs), (y, y_sigs) in combinations(zip(sets, signatures), 2):
        if jaccard_similarity(x, y) >= threshold:
            assert max(
                min(x_sigs[s], y_sigs[s]) for s in x_sigs.keys() & y_sigs.keys()
            ) >= len(x & y)


def test_multi_token_signatures_reduce_candidates_when_all_tokens_are_frequent():
    rng = random.Random(2)
    pool = [rng.getrandbits(60) for _ in range(400)]
    sets = [set(rng.sample(pool, 40)) for _ in range(300)]
    n_single_candidates, n_triple_candidates = (
        sum(not a.keys().isdisjoint(b) for a, b in combinations(sigs, 2))
        for sigs in (
            compute_signatures(sets, Fraction("0.85"), class_levels=c)
            for c in [(99, 99), (0, 0)]
        )
    )
    assert n_triple_candidates < n_single_candidates / 5


def make_near_duplicate_chains(seed: int) -> list[tuple]:
    """Generate near-duplicate chains via small edits, with many pairs just below the threshold."""
    rng, texts = random.Random(seed), []
    passage = words(rng, 30)
    for length in (5, 12, 40, 40, 90, 200):
        variants = [words(rng, length) + passage * (length > 30)]
        for _ in range(45):
            variant = list(rng.choice(variants))
            start = rng.randrange(length)
            variant[start : start + rng.randrange(3)] = words(rng, rng.randrange(4))
            variants.append(variant)
        texts += map(" ".join, rng.sample(variants, 38))
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(("n", "threshold"), [(4, "0.85"), (5, "0.8"), (1, "0.5")])
def test_components_match_brute_force(spark, n, threshold):
    rows = make_near_duplicate_chains(n)
    result = JaccardJoin.of(
        make_documents(spark, rows), n, float(threshold)
    ).components()
    assert_same_rows(result, brute_force_clusters(rows, n, threshold))


def test_finds_all_edges_with_small_blocks_small_tiles_and_shuffle_joins(
    spark, shuffled, monkeypatch
):
    monkeypatch.setattr(jaccard, "TILE_POSTINGS", 4)
    monkeypatch.setattr(shingles, "BLOCK_TEXT_BYTES", 3000)
    rows = make_near_duplicate_chains(9)
    join = JaccardJoin.of(make_documents(spark, rows), 4, 0.85)
    assert_same_rows(join.components(), brute_force_clusters(rows, 4, "0.85"))

    sets = {
        i: frozenset(make_shingles(text, 4)) for i, text in sorted(rows, reverse=True)
    }
    min_ids = {ngrams: i for i, ngrams in sets.items()}
    canonical_ids = sorted(min_ids.values())
    pairs = [
        (a, b, jaccard_similarity(sets[a], sets[b]))
        for a, b in combinations(canonical_ids, 2)
    ]
    assert_same_rows(
        join.links(), [(a, b, float(s)) for a, b, s in pairs if s >= Fraction("0.85")]
    )
    duplicates = [
        (i, min_ids[ngrams])
        for i, ngrams in sets.items()
        if ngrams and min_ids[ngrams] < i
    ]
    assert_same_rows(join.members, duplicates)


def make_edge_case_rows() -> list[tuple]:
    long_text = make_prose(random.Random(3), 40_000)
    tokens = [f"t{i}" for i in range(23)]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *enumerate(EDGE_CASE_TEXTS, 100),
        (None, "one"),
        (None, "one"),
    ]
    rows += [
        (200, long_text),
        (201, f"{long_text} more"),
        (202, "ONE  two"),
        (203, "été ÉTÉ"),
    ]
    rows += [(300 + start, " ".join(tokens[start:])) for start in (0, 3)] + [
        (304, " ".join(tokens[:-4]))
    ]
    return [
        *rows,
        (400, "twice"),
        (400, "twice"),
        (400, "other text"),
        (401, "other text"),
    ]


def test_handles_edge_case_rows_and_similarity_equal_to_threshold(spark):
    expected = brute_force_clusters(make_edge_case_rows(), 4, "0.85")
    assert {(303, 17, 300), (304, 16, 304), (100, 0, 100), (None, 1, None)} <= set(
        expected
    )
    docs = with_clashing_columns(make_documents(spark, make_edge_case_rows()))
    assert_same_rows(JaccardJoin.of(docs, 4, 0.85).components(), expected)


def test_deduplicate_keeps_one_row_per_cluster_and_preserves_columns(spark):
    docs = with_clashing_columns(make_documents(spark, make_edge_case_rows()))
    deduplicated_df = JaccardJoin.of(docs, 4, 0.85).deduplicate(docs)
    canonical_ids = {
        i
        for i, _, min_id in brute_force_clusters(make_edge_case_rows(), 4, "0.85")
        if i == min_id
    }
    expected = [
        *{row for row in make_edge_case_rows() if row[0] in canonical_ids},
        (None, "one"),
    ]
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_empty_input_returns_no_components(spark):
    assert JaccardJoin.of(make_documents(spark, [])).components().collect() == []


def test_large_near_duplicate_cluster_avoids_all_pairs_verification(spark, monkeypatch):
    base = words(random.Random(4), 150)
    n_verified = []
    original_verify = JaccardJoin._verify
    rows = [
        (i, " ".join([*base[: i % 150], f"x{i}", *base[i % 150 :]]))
        for i in range(3000)
    ]

    def verify_spy(join, candidates):
        n_verified.append(candidates.distinct().count())
        return original_verify(join, candidates)

    monkeypatch.setattr(JaccardJoin, "_verify", verify_spy)
    result = JaccardJoin.of(make_documents(spark, rows)).components().collect()
    assert {row.component_id for row in result} == {0} and sum(n_verified) < 60 * len(
        rows
    )


def test_shuffle_join_looks_up_component_once_per_posting(spark, shuffled, monkeypatch):
    rows = make_near_duplicate_chains(6)[76:114]
    join = JaccardJoin.of(make_documents(spark, rows))
    n_lookups = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_lookups.add(len(batch))
            yield batch

    def with_component_spy(df, *args):
        result = components.with_component(df, *args)
        return (
            result.mapInArrow(count_rows, result.schema)
            if df is join.postings
            else result
        )

    monkeypatch.setattr(jaccard, "with_component", with_component_spy)
    assert_same_rows(join.components(), brute_force_clusters(rows, 5, "0.8"))
    assert n_lookups.value == join.postings.count() > 0


def test_verification_shuffles_only_candidate_shingle_sets(
    spark, shuffled, monkeypatch
):
    texts = [" ".join(f"t{i}w{j}" for j in range(40)) for i in range(50)]
    join = JaccardJoin.of(
        make_documents(spark, [*enumerate(texts * 2), (100, f"{texts[0]} more")])
    )
    shuffled_ids = set()
    original_attach = LookupTable.attach

    def attach_spy(table, *args):
        if any(name.endswith("shingles") for name in table.rows.columns):
            shuffled_ids.update(row.doc_id for row in table.rows.collect())
        return original_attach(table, *args)

    monkeypatch.setattr(LookupTable, "attach", attach_spy)
    assert_same_rows(join.links(), [(0, 100, 36 / 37)])
    assert join.sets.rows.count() == 51 and shuffled_ids == {0, 100}


def test_connected_components_merges_long_chains_and_large_stars_across_tasks(
    spark, shuffled, monkeypatch
):
    monkeypatch.setattr(components, "EDGES_AT_ONCE", 1)
    chain = random.Random(5).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((99_999, i) for i in range(1000, 31_000)),
        (7, 7),
    ]
    result = components.connected_components(
        make_documents(spark, edges, 2, "a long, b long")
    )
    expected = {i: 0 for i in range(1, 300)} | {
        i: 1000 for i in [*range(1001, 31_000), 99_999]
    }
    assert dict(result.rows.collect()) == expected


def test_query_matches_sql(spark, data_dir):
    result = queries.near_duplicate_groups(spark, data_dir)
    assert_matches_sql(result, queries_sql.NEAR_DUPLICATE_GROUPS, data_dir)

"""Test the hidden Markov model against brute-force sums over state paths and on held-out text."""

import math
import random
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from acrewise.llm import queries, queries_sql
from acrewise.llm.hmm import Hmm, Sequences, add_expected_counts, log_likelihoods
from acrewise.llm.language_model import (
    END,
    FIRST_WORD,
    RARE,
    TrainingSettings,
    fit_language_model,
)
from acrewise.llm.words import split_words
from tests.helpers import assert_same_rows, connect_duckdb
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_prose,
    with_clashing_columns,
)

SEQUENCES = [[2], [0, 1, 3, 3, 2], [1, 1], [3, 0, 2, 1, 0]]
OPENINGS = [0, 1, 0, 0]


def brute_force_path_probabilities(
    model: Hmm, symbols: list[int], initial_row: int = 0
) -> dict[tuple, float]:
    return {
        path: model.initial[initial_row, path[0]]
        * math.prod(model.transition[state_pair] for state_pair in pairwise(path))
        * math.prod(model.emission[symbols, path])
        for path in product(range(len(model.transition)), repeat=len(symbols))
    }


def test_forward_backward_matches_brute_force():
    dirichlet = np.random.default_rng(0).dirichlet
    model = Hmm(dirichlet([1] * 3, 2), dirichlet([1] * 3, 3), dirichlet([1] * 4, 3).T)
    counts, expected = (
        Hmm(*map(np.zeros_like, vars(model).values())) for _ in range(2)
    )
    likelihoods = []
    for symbols, initial_row in zip(SEQUENCES, OPENINGS):
        path_probs = brute_force_path_probabilities(model, symbols, initial_row)
        likelihoods.append(sum(path_probs.values()))
        for path, prob in path_probs.items():
            expected.initial[initial_row, path[0]] += prob / likelihoods[-1]
            for state_pair in pairwise(path):
                expected.transition[state_pair] += prob / likelihoods[-1]
            np.add.at(expected.emission, (symbols, path), prob / likelihoods[-1])

    lengths = np.array([len(symbols) for symbols in SEQUENCES])
    sequences = Sequences(np.concatenate(SEQUENCES), lengths, np.array(OPENINGS))
    assert log_likelihoods(model, sequences) == pytest.approx(np.log(likelihoods))
    add_expected_counts(model, sequences, counts)
    for name, values in vars(counts).items():
        assert values == pytest.approx(getattr(expected, name))


def test_rare_word_probability_scales_rare_symbol_by_relative_frequency(spark):
    corpus = make_documents(spark, [(1, "a a a a a b b"), (2, "A c b d d")])
    model = fit_language_model(
        corpus, settings=TrainingSettings(n_states=2, n_iterations=2, max_words=1)
    )
    assert model.lexicon.frequent_words == split_words(pa.array(["a"])).hashes().view(
        np.int64
    )
    [row] = model.score(make_documents(spark, [(9, "b a new c")])).collect()
    likelihood = sum(
        brute_force_path_probabilities(
            model.hmm, [RARE, FIRST_WORD, RARE, RARE, END]
        ).values()
    )
    assert 10**row.score == pytest.approx(likelihood * 3.5 / 8 * 0.5 / 8 * 1.5 / 8)
    assert 10**row.unigram_score == pytest.approx(3.5 * 6.5 * 0.5 * 1.5 * 2.5 / 17**5)
    assert (row.n_tokens, row.n_known, row.trains) == (5, 4, False)


def make_two_dialect_corpus() -> list[tuple]:
    rng = random.Random(0)
    return [
        (i, make_prose(rng, rng.randrange(20, 600), 40, "xy"[i % 2]))
        for i in range(120)
    ]


def test_hidden_states_learn_dialects_regardless_of_partitioning(spark, shuffled):
    def fit_and_score(n_iterations: int, n_partitions: int) -> list:
        docs = make_documents(spark, make_two_dialect_corpus(), n_partitions)
        settings = TrainingSettings(4, n_iterations)
        return (
            fit_language_model(docs, F.col("doc_id") >= 20, settings).score().collect()
        )

    def compute_gain(rows: list) -> float:
        held_out = [row for row in rows if not row.trains]
        return sum(r.score - r.unigram_score for r in held_out) / sum(
            r.n_tokens for r in held_out
        )

    scores = fit_and_score(5, 1)
    assert (
        max(compute_gain(fit_and_score(1, 1)), 0.9 * math.log10(2))
        < compute_gain(scores)
        < math.log10(2)
    )
    assert_same_rows(fit_and_score(5, 6), scores)


@pytest.mark.parametrize("trains", [True, None])
def test_edge_case_rows_get_finite_scores_with_or_without_training(spark, trains):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "one"),
        (3, "one"),
        (50, "long text " * 30_000),
    ]
    docs = with_clashing_columns(make_documents(spark, rows))
    model = fit_language_model(
        docs, F.lit(trains).cast("boolean"), TrainingSettings(n_iterations=1)
    )
    scored = model.score().collect()
    n_tokens = [
        (doc_id, len((text or "").encode().split()) + 1) for doc_id, text in rows
    ]
    assert_same_rows([(row.doc_id, row.n_tokens) for row in scored], n_tokens)
    assert all(-math.inf < row.score < 0 for row in scored)
    assert all(row.n_known == (row.n_tokens if trains else 0) for row in scored)
    assert len({round(row.score, 9) for row in scored if row.doc_id in (3, None)}) == 1


def test_empty_input_returns_no_scores(spark):
    model = fit_language_model(
        make_documents(spark, []), settings=TrainingSettings(n_iterations=1)
    )
    assert model.score().collect() == []


def test_query_matches_sql_unigram_baseline_and_outperforms_it_on_held_out_text(
    spark, data_dir
):
    rows = queries.language_model_scores(spark, data_dir).collect()
    held_out = [row for row in rows if row.held_out]
    with connect_duckdb(data_dir) as connection:
        connection.register(
            "held_out_ids", pa.table({"doc_id": [row.doc_id for row in held_out]})
        )
        expected = connection.sql(queries_sql.UNIGRAM_SCORES).fetchall()
    assert_same_rows([row[:-1] for row in rows], expected)
    assert sum(r.score - r.base_score for r in held_out) > 0.1 * sum(
        r.n_tokens for r in held_out
    )

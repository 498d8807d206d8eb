"""Test the quality and toxicity classifiers on held-out rows and against reference formulas."""

import random
import zlib
from copy import copy
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from acrewise.llm import queries
from acrewise.llm.classification import Examples, sample_examples, sigmoid
from acrewise.llm.quality import FtrlSettings, fit_quality, ngram_features
from acrewise.llm.toxicity import TrainingSettings, fit_toxicity, hashed_terms
from acrewise.sources.tables import read_table
from tests.helpers import assert_same_rows, get_query_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_prose,
    with_clashing_columns,
    words,
)

LABELS_SCHEMA = "doc_id long, good int"
# Synthetic placeholders for insults and group names.
INSULTS = ["blorg", "snerd", "frump"]
GROUPS = ["zibs", "quons", "mards"]


def make_examples(pairs: list[tuple[str, int]]) -> Examples:
    texts, labels = zip(*pairs)
    return Examples(pa.array(texts), np.array(labels, float), np.ones(len(pairs)))


def accuracy(model, pairs: list[tuple[str, int]]) -> float:
    held_out = make_examples(pairs)
    return np.mean((model.log_odds(held_out.texts) > 0) == held_out.labels)


def make_targeted_insults(seed: int) -> list[tuple[str, int]]:
    """Generate non-linearly-separable samples where only matching insult-group pairs are toxic."""
    rng, pairs = random.Random(seed), []
    for _ in range(2500):
        insult, group = rng.randrange(5), rng.randrange(5)
        tokens = [
            *words(rng, 12, 300),
            *INSULTS[insult : insult + 1],
            *GROUPS[group : group + 1],
        ]
        pairs.append(
            (" ".join(rng.sample(tokens, len(tokens))), int(insult == group < 3))
        )
    return pairs


def test_latent_factors_learn_interactions_that_linear_model_misses():
    training = make_examples(make_targeted_insults(0))
    held_out = make_targeted_insults(1)
    assert accuracy(fit_toxicity(training), held_out) > 0.99
    assert (
        accuracy(fit_toxicity(training, TrainingSettings(n_factors=0)), held_out) < 0.9
    )


def test_linear_time_interaction_term_matches_pairwise_sum():
    model = fit_toxicity(make_examples(make_targeted_insults(0)))
    text = pa.array(["Blorg, snerd... ZIBS! blorg w1 w2"])
    active = np.flatnonzero(np.isin(model.slots, hashed_terms(text).slots))
    x, v = model.scales[active], model.factors[active]
    pair_sum = sum(x[i] * x[j] * v[i] @ v[j] for i, j in combinations(range(len(x)), 2))
    expected = (
        model.intercept
        + model.weights[active] @ x
        + pair_sum / max(1, np.linalg.norm(x))
    )
    assert len(x) > 3 and model.log_odds(text)[0] == pytest.approx(expected)


def make_quality_samples(
    seed: int, stem: str, n_per_class: int = 100
) -> list[tuple[str, int]]:
    rng, pairs = random.Random(seed), []
    for _ in range(n_per_class):
        clean = words(rng, 40, stem=stem)
        junk = rng.choice(
            [
                [w.upper() + "!!" for w in clean],
                [clean[0]] * 40,
                [w + " |" for w in clean],
            ]
        )
        pairs += [(" ".join(clean), 1), (" ".join(junk), 0)]
    return pairs


def test_quality_model_is_sparse_and_generalizes_to_unseen_words():
    training = make_examples(make_quality_samples(0, "w"))
    model = fit_quality(training)
    assert accuracy(model, make_quality_samples(1, "v")) == 1
    assert len(model.slots) < 0.1 * len(set(ngram_features(training.texts, 2).slots))


def test_quality_weights_match_ftrl_update_rule():
    training = make_examples(make_quality_samples(2, "w", 6))
    config = FtrlSettings(max_epochs=2)
    z, n = {}, {}

    def get_weight(slot):
        thresholded = np.sign(z.get(slot, 0)) * max(abs(z.get(slot, 0)) - config.l1, 0)
        return -thresholded / (
            (config.beta + n.get(slot, 0) ** 0.5) / config.alpha + config.l2
        )

    for text, label in 2 * list(zip(training.texts, training.labels)):
        features = ngram_features(pa.array([text]), 2)
        x = dict(zip(features.slots.tolist(), features.values.tolist())) | {"bias": 1.0}
        error = (
            sigmoid(sum(get_weight(slot) * value for slot, value in x.items())) - label
        )
        for slot, value in x.items():
            sum_sq = n.get(slot, 0) + (error * value) ** 2
            sigma = (sum_sq**0.5 - n.get(slot, 0) ** 0.5) / config.alpha
            z[slot], n[slot] = (
                z.get(slot, 0) + error * value - sigma * get_weight(slot),
                sum_sq,
            )

    model = fit_quality(training, settings=config)
    expected = {
        slot: get_weight(slot) for slot in z if slot != "bias" and get_weight(slot)
    }
    assert dict(zip(model.slots.tolist(), model.weights)) == pytest.approx(expected)


@pytest.mark.parametrize("fit", [fit_quality, fit_toxicity])
def test_edge_case_probabilities_depend_only_on_row_text(spark, fit):
    model = fit(make_examples(make_targeted_insults(0)[:300]))
    long_text = make_prose(random.Random(0), 300_000, 300)
    texts = [*EDGE_CASE_TEXTS, long_text, f"{long_text} blorg zibs"]
    docs = with_clashing_columns(
        make_documents(spark, [(None, text) for text in texts * 2])
    )
    expected = [
        float(sigmoid(model.log_odds(pa.array([text], pa.string())))[0])
        for text in texts
    ]
    scored_df = docs.select("text", model.score(F.col("text")))
    assert_same_rows(scored_df, 2 * list(zip(texts, expected)))
    assert expected[0] == expected[1] == expected[2] == sigmoid(model.intercept)
    assert expected[-1] != expected[-2] and all(0 <= score <= 1 for score in expected)
    assert make_documents(spark, []).select(model.score(F.col("text"))).collect() == []


@pytest.mark.parametrize("fit", [fit_quality, fit_toxicity])
def test_model_is_neutral_without_labels_and_predicts_single_observed_class(spark, fit):
    docs = make_documents(spark, [(1, "a text"), (2, None)])
    text = pa.array(["any text"])
    for labels, sign in [([], 0), ([(1, 1), (2, 1)], 1), ([(2, 0)], -1)]:
        model = sample_examples(
            docs, make_documents(spark, labels, 1, LABELS_SCHEMA), "good"
        ).fit(fit)
        assert np.sign(model.log_odds(text)[0]) == sign


def test_sampling_drops_invalid_labels_and_deduplicates(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (2, "a"),
        (3, "b"),
        (4, "c"),
        (5, None),
        (None, "d"),
        (6, "e"),
    ]
    labels = [
        (1, 1),
        (1, 1),
        (2, 1),
        (3, 0),
        (3, 1),
        (4, None),
        (5, 0),
        (None, 1),
        (6, 2),
        (9, 0),
    ]
    tables = make_documents(spark, rows), make_documents(
        spark, labels, 2, LABELS_SCHEMA
    )
    sample = sample_examples(*map(with_clashing_columns, tables), "good").fit(copy)
    assert sorted(zip(sample.texts.to_pylist(), sample.labels)) == [("", 0), ("a", 1)]


def test_sampling_respects_size_limits_and_reweights_to_class_proportions(spark):
    docs = make_documents(spark, [(i, f"text {i:05}") for i in range(1000)])
    labels = make_documents(
        spark, [(i, int(i % 10 == 0)) for i in range(1000)], 2, LABELS_SCHEMA
    )
    sample = sample_examples(docs, labels, "good", max_rows=60).fit(copy)
    assert (len(sample.texts), sample.labels.sum()) == (60, 30)
    assert np.average(sample.labels, weights=sample.weights) == pytest.approx(0.1)
    byte_limited = sample_examples(
        docs.repartition(7), labels, "good", 60, max_bytes=250
    ).fit(copy)
    assert byte_limited.texts == sample.texts[:25]


CLASSIFIERS = [
    (queries.quality_scores, "quality", (5, 0), 0.3, 0.99),
    (queries.toxicity_scores, "toxic", (3, 1), 0.7, 0.9),
]


@pytest.mark.parametrize(("query", "label", "fold", "cut", "min_auc"), CLASSIFIERS)
def test_queries_meet_held_out_auc_without_label_leakage(
    spark, data_dir, tmp_path, query, label, fold, cut, min_auc
):
    result = query(spark, data_dir)
    rows = result.collect()
    labels = read_table(spark, data_dir, "labels")
    assert all(
        r.held_out == (zlib.crc32(b"%d" % r.doc_id) % fold[0] == fold[1]) for r in rows
    )
    assert all(row.predicted == (row.score >= cut) for row in rows)
    assert "Exchange" not in get_query_plan(result)

    y_true = dict(labels.select("doc_id", label).collect())
    neg, pos = (
        [r.score for r in rows if r.held_out and y_true.get(r.doc_id) == v]
        for v in (0, 1)
    )
    assert np.greater.outer(pos, neg).mean() > min_auc

    is_held_out = F.col("doc_id").isin([row.doc_id for row in rows if row.held_out])
    flipped_labels = labels.withColumn(
        label, F.abs(is_held_out.cast("int") - F.col(label))
    )
    flipped_labels.write.parquet(str(tmp_path / "labels.parquet"))
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(query(spark, str(tmp_path)), rows)

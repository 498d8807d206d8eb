"""Test the corpus pipeline on a synthetic corpus with one test case per stage."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from acrewise.llm import queries
from acrewise.llm.tables import store
from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_prose,
    with_clashing_columns,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CLEAN, JUNK = range(100, 190), range(200, 230)
COPY, NEAR_COPY, LEAK = 300, 301, 302


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    rng = random.Random(0)
    output_dir = tmp_path_factory.mktemp("corpus")
    item_text = make_prose(rng, 25)
    texts = {i: make_prose(rng, 120) for i in CLEAN} | {
        i: f"BUY{i}!! " * 60 for i in JUNK
    }
    texts |= {
        COPY: texts[100],
        NEAR_COPY: f"{texts[101]} more",
        LEAK: f"{make_prose(rng, 99)} {item_text}",
    }
    rows = [
        *texts.items(),
        *enumerate(EDGE_CASE_TEXTS),
        (None, make_prose(rng, 50_000)),
        (102, texts[102]),
    ]
    labels = [
        (i, int(i not in JUNK)) for i in [*CLEAN, *JUNK, *range(len(EDGE_CASE_TEXTS))]
    ]
    sources = ["a", "b", None]
    tables = {
        "documents": (
            [(*row, None, sources[(row[0] or 0) % 3], None) for row in rows],
            DOCUMENT_SCHEMA,
        ),
        "labels": (labels, "doc_id long, quality int"),
        "benchmark": ([(1, item_text)], "item_id long, text string"),
    }
    for name, (table_rows, schema) in tables.items():
        make_documents(spark, table_rows, 2, schema).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


def test_each_stage_produces_expected_rows_and_preserves_schema(spark, corpus_dir):
    tables = [
        with_clashing_columns(spark.read.parquet(f"{corpus_dir}/documents.parquet"))
    ]
    for _, stage in corpus_pipeline.STAGES:
        assert tables[-1].dtypes == tables[0].dtypes
        tables.append(store(stage(spark, tables[-1], corpus_dir)))

    id_counts = (Counter(row.doc_id for row in table.collect()) for table in tables)
    raw, filtered, deduplicated, decontaminated, mixed, encoded = id_counts
    assert {i for i in raw - filtered if i >= 100} == set(JUNK) and filtered[
        0
    ] == filtered[None] == 1
    assert filtered - deduplicated == Counter([COPY, NEAR_COPY, 102])
    assert deduplicated - decontaminated == Counter([LEAK])
    allocations = queries.training_mix(tables[3]).ledger(queries.MIX_BUDGET)
    assert (
        mixed
        == Counter(dict(allocations.select("doc_id", "copies").collect()))
        != decontaminated
    )
    assert encoded == mixed
    assert_same_rows(corpus_pipeline.run(spark, corpus_dir), tables[-1])


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_each_stage_returns_empty_output_for_empty_input(spark, corpus_dir, stage):
    assert (
        stage(
            spark, make_documents(spark, [], schema=DOCUMENT_SCHEMA), corpus_dir
        ).collect()
        == []
    )

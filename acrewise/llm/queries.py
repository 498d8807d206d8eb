"""Queries that run the corpus operators with production settings on a data directory's tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acrewise.llm.classification import Sample, sample_examples
from acrewise.llm.decontamination import find_contamination
from acrewise.llm.jaccard import JaccardJoin
from acrewise.llm.language_model import fit_language_model
from acrewise.llm.mixing import MixPlan, plan_mix
from acrewise.llm.neighbours import nearest_neighbours
from acrewise.llm.quality import fit_quality
from acrewise.llm.sharding import assign_shards, write_shards
from acrewise.llm.site_style import extract_main_text
from acrewise.llm.tables import text_or_empty
from acrewise.llm.token_store import read_token_store, write_token_store
from acrewise.llm.toxicity import fit_toxicity
from acrewise.llm.vector_index import build_index
from acrewise.sources.tables import read_table
from acrewise.workspace import scratch_path

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_PASSES = 2
N_SHARDS = 8
BENCHMARK_WINDOW = 10
TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.3


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text of each web page, removing site boilerplate."""
    articles = extract_main_text(read_table(spark, data_dir, "pages"))
    return articles.withColumn("n_chars", F.length("text").cast("long"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(3, 1)
    sample = _sample_training_examples(
        docs, read_table(spark, data_dir, "labels"), "toxic", held_out
    )
    return _predict_held_out(
        docs,
        held_out,
        sample.fit(fit_toxicity).score(F.col("text")),
        TOXICITY_THRESHOLD,
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store and return each one's location and token id checksum."""
    return store_token_ids(read_table(spark, data_dir, "documents"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every twentieth embedding and report the measured recall."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % 20 == 0)
    neighbours = nearest_neighbours(build_index(embeddings), queries, k=20)
    return neighbours.rows.withColumn("measured_recall", F.lit(neighbours.recall))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix 1.5 times the corpus size."""
    return training_mix(read_table(spark, data_dir, "documents")).ledger(MIX_BUDGET)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components at Jaccard similarity >= 0.85 on 4-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return JaccardJoin.of(docs, n_words=4, threshold=0.85).components()


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability, holding out a fifth of them from training."""
    model = fit_language_model(
        read_table(spark, data_dir, "documents"), ~_in_fold(5, 1)
    )
    return model.score().select(
        "doc_id",
        (~F.col("trains")).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.lexicon.n_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as eight shuffled shards and return each stored row's shard and slot."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    shards = write_shards(assign_shards(docs, N_SHARDS), scratch_path(spark, "shards"))
    return shards.select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word overlap with benchmark items, matching on ten-word windows."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(docs, benchmark, BENCHMARK_WINDOW).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a fifth of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    score = quality_score(docs, read_table(spark, data_dir, "labels"))
    return _predict_held_out(docs, _in_fold(5, 0), score, QUALITY_THRESHOLD)


def quality_score(docs: DataFrame, labels: DataFrame) -> Column:
    """Train on four fifths of the labelled rows of `docs` and return a quality score for `text`."""
    return (
        _sample_training_examples(docs, labels, "quality", _in_fold(5, 0))
        .fit(fit_quality)
        .score(F.col("text"))
    )


def training_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix with source weights cycling through 3, 1, 2 and at most two passes per source."""
    return plan_mix(docs, SOURCE_WEIGHTS, [MIX_BUDGET], MAX_PASSES)


def store_token_ids(
    docs: DataFrame, path: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write `docs` to a token store, then read it back and return a summary of each document.

    Args:
        path: A new directory for the store. Defaults to an application-scoped scratch directory.
        tokenizer_dir: The directory of the tokenizer file. Defaults to `$TOKENIZER_DIR`.
    """
    spark = docs.sparkSession
    path = path or scratch_path(spark, "tokens")
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    write_token_store(docs, path, tokenizer_path, END_ID)
    return read_token_store(spark, path).select(
        "doc_id",
        "start",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def _in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of `doc_id` modulo `n_folds` is `fold`. A null id is in no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, label: str, held_out: Column
) -> Sample:
    return sample_examples(docs, labels.filter(~held_out), label)


def _predict_held_out(
    docs: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored_df = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

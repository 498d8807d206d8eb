"""From raw documents to stored token ids: filter, deduplicate, decontaminate, mix and encode.

Every stage takes `(spark, docs, sf_dir)`, where `docs` is the previous stage's full output and
`sf_dir` contains the `labels` and `benchmark` tables. All stages except the last preserve the input
columns, regardless of their names. Each processes texts of any length without truncation, and
returns an empty DataFrame for empty input.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from acrewise.llm import queries
from acrewise.llm.decontamination import drop_contaminated
from acrewise.llm.jaccard import JaccardJoin
from acrewise.llm.tables import store
from acrewise.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier.

    Scores depend only on the text, so duplicates are kept or dropped together and other columns
    may be null. Null text is scored as an empty string. Without usable labels, all rows are kept.
    """
    score = queries.quality_score(docs, read_table(spark, sf_dir, "labels"))
    return docs.filter(score >= queries.QUALITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ID in each cluster linked by Jaccard similarity >= 0.8 on 5-word shingles.

    Rows with no words or a null ID never match and are kept. Rows with the same ID and text are
    deduplicated to one.
    """
    return JaccardJoin.of(docs, n_words=5, threshold=0.8).deduplicate(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing ten consecutive words of a benchmark item, or all of a shorter one.

    Null and empty texts are kept. Duplicates are kept or dropped together.
    """
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), queries.BENCHMARK_WINDOW
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero, one or two times according to the training mix.

    Null is treated as a separate source, and null text has zero words. Duplicates are sampled
    identically.
    """
    return queries.training_mix(docs).take(docs, queries.MIX_BUDGET)


def write_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write token IDs for every row, including duplicates, and list the stored contents.

    Null text is encoded as just the end token. Null document IDs sort first.
    """
    return queries.store_token_ids(docs, output)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table, materializing each intermediate result.

    The token store is written to the new directory `output`. If omitted, the store is temporary
    and lasts until the application exits.
    """
    *upstream_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in upstream_stages:
        docs = store(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir, output)


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder of the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="a new folder for the token store")
    args = parser.parse_args()
    session = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    stored = run(session, args.data_dir, args.output)
    stored.selectExpr("count(*) AS n_documents", "sum(n_tokens) AS n_tokens").show()

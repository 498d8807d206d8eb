"""Indexing, validation and encoding of the labels in categorical columns.

Labels are compared as exact strings, and the empty string is a valid label.
"""

from collections.abc import Mapping, Sequence

from pyspark.ml.feature import OneHotEncoder
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acrewise.functions.columns import named
from acrewise.operators.lookup import LookupTable
from acrewise.operators.ordering import number_rows


def index_labels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Index each column's labels from 0 by descending count, breaking ties by UTF-8 byte order."""
    counts_df = _count_labels(df, columns)
    indexed_df = number_rows(
        counts_df, [F.desc("n_rows"), "label"], "no", 0, within=["column_name"]
    )
    return indexed_df.selectExpr(
        "column_name", "label", "int(no) AS label_index", "n_rows"
    )


def find_label_variants(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Find labels that differ from a more frequent `usual_label` only in padding, case or accents.

    Each variant would be encoded as a separate feature. The comparison runs on the aggregated
    label counts rather than on the input rows.
    """
    trimmed_label = F.btrim("label", F.lit(" \t\N{NO-BREAK SPACE}"))
    variant_window = Window.partitionBy("column_name", "_word").orderBy(
        F.desc("n_rows"), "label"
    )
    return (
        _count_labels(df, columns)
        .withColumn("_word", F.collate(trimmed_label, "UNICODE_CI_AI"))
        .withColumn("usual_label", F.first("label").over(variant_window))
        .where(F.col("label") != F.col("usual_label"))
        .select("column_name", "label", "usual_label", "n_rows")
    )


def find_unseen_labels(
    df: DataFrame, train_df: DataFrame, columns: Sequence[str], key: str
) -> DataFrame:
    """Find labels in `df` that are absent from `train_df`, with their `n_keys` and `first_key`."""
    return (
        _build_seen_labels_lookup(train_df, columns)
        .attach(_labels(df, columns, [key]))
        .where("_seen IS NULL")
        .groupBy("column_name", "label")
        .agg(F.count_distinct(key).alias("n_keys"), F.min(key).alias("first_key"))
    )


def flag_unseen_labels(
    df: DataFrame, train_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add `is_unseen`, which is true if any label in the row is null or absent from `train_df`."""
    seen_labels = _build_seen_labels_lookup(train_df, columns)
    df = df.withColumn("is_unseen", F.lit(False))
    for column in columns:
        join_keys = {
            "column_name": F.lit(column),
            "label": named(column).cast("string"),
        }
        df = (
            seen_labels.attach(df.withColumns(join_keys))
            .withColumn("is_unseen", F.expr("is_unseen OR _seen IS NULL"))
            .drop("_seen", *join_keys)
        )
    return df


def map_labels(
    df: DataFrame,
    column: str,
    mapping: Mapping[str, float],
    output_col: str,
    default: float,
) -> DataFrame:
    """Add `output_col` with each label's mapped value, or `default` for null or unknown labels."""
    data_type = "int" if isinstance(default, int) else "double"
    lookup = LookupTable.of_labels(
        df.sparkSession, "_label", "_found", mapping, data_type
    )
    joined_df = lookup.attach(df.withColumn("_label", named(column).cast("string")))
    return joined_df.withColumn(output_col, F.coalesce("_found", F.lit(default))).drop(
        "_label", "_found"
    )


def with_one_hot_vector(
    df: DataFrame, column: str, labels: Sequence[str], vector_col: str, index_col: str
) -> DataFrame:
    """Add each row's label index and sparse one-hot vector. `labels` must not be empty."""
    label_to_index = {label: i for i, label in enumerate(labels)}
    indexed_df = map_labels(df, column, label_to_index, index_col, len(labels))
    # Declare the cardinality so MLlib does not scan the data for it. The last category is dropped.
    metadata = {"ml_attr": {"type": "nominal", "num_vals": len(labels) + 1}}
    indexed_df = indexed_df.withMetadata(index_col, metadata)
    return (
        OneHotEncoder(inputCol=index_col, outputCol=vector_col)
        .fit(indexed_df)
        .transform(indexed_df)
    )


def _count_labels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return (
        _labels(df, columns)
        .groupBy("column_name", "label")
        .agg(F.count("*").alias("n_rows"))
    )


def _build_seen_labels_lookup(
    train_df: DataFrame, columns: Sequence[str]
) -> LookupTable:
    seen_df = _labels(train_df, columns).distinct()
    return LookupTable.store(seen_df.withColumn("_seen", F.lit(True)), seen_df.columns)


def _labels(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    labels_df = df.select(*id_cols, *(named(name).cast("string") for name in columns))
    return labels_df.unpivot(list(id_cols), None, "column_name", "label").where(
        "label IS NOT NULL"
    )

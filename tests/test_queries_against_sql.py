"""Compare each query that has a SQL equivalent to DuckDB on typical, edge-case and empty tables."""

import re

import pytest

from acrewise.plans import (
    deliveries,
    deliveries_sql,
    documents,
    documents_sql,
    features,
    features_sql,
    models,
    models_sql,
    preparation,
    preparation_sql,
    side_tables,
    side_tables_sql,
    steps,
    steps_sql,
    streams,
    streams_sql,
)
from tests.helpers import assert_matches_sql, get_query_plan

SQL_BY_QUERY = {
    deliveries.sort_by_key: deliveries_sql.NUMBERED_RECORDS,
    deliveries.records_to_typed_table: deliveries_sql.TYPED_RECORDS,
    deliveries.rejected_records: deliveries_sql.REJECTED_LINES,
    deliveries.record_file_audit: deliveries_sql.FILE_AUDIT,
    deliveries.repeated_record_keys: deliveries_sql.DUPLICATE_KEYS,
    deliveries.zero_fill_bias: deliveries_sql.ZERO_FILL_BIAS,
    deliveries.merge_record_deliveries: deliveries_sql.LATEST_RECORDS,
    side_tables.inspect_side_tables: side_tables_sql.MISSING_VALUES,
    side_tables.head_and_tail_rows: side_tables_sql.FIRST_AND_LAST_REPORTS,
    side_tables.count_distinct: side_tables_sql.DISTINCT_COUNTS,
    side_tables.distinct_values: side_tables_sql.LABELS_BY_FIRST_OCCURRENCE,
    side_tables.coercion_audit: side_tables_sql.UNPARSEABLE_RAINFALL,
    side_tables.impute_by_district: side_tables_sql.TEMPERATURES_IMPUTED_BY_DISTRICT,
    side_tables.side_table_coverage: side_tables_sql.COVERAGE,
    side_tables.yield_trends: side_tables_sql.YIELD_TRENDS,
    side_tables.build_model_table: side_tables_sql.REPORTS_WITH_CONDITIONS,
    side_tables.csv_sink_indexed: side_tables_sql.INDEXED_REPORTS,
    documents.csv_infer_schema: documents_sql.CSV_COLUMN_TYPES,
    documents.malformed_csv_lines: documents_sql.MALFORMED_CSV_LINES,
    documents.collection_scan: documents_sql.TYPED_DOCUMENTS,
    documents.collection_infer_schema: documents_sql.DOCUMENT_FIELD_TYPES,
    documents.required_field_check: documents_sql.DOCUMENTS_MISSING_FIELDS,
    preparation.explore_table: preparation_sql.COLUMN_PROFILE,
    preparation.missing_value_patterns: preparation_sql.MISSING_PATTERNS,
    preparation.prepare_training_table: preparation_sql.COMPLETE_ROWS,
    preparation.removal_audit: preparation_sql.REMOVED_BY_STEP,
    preparation.outlier_loss_by_crop: preparation_sql.REMOVED_BY_CROP,
    preparation.iqr_filter: preparation_sql.IQR_FILTERED_YIELDS,
    preparation.iqr_filter_by_crop: preparation_sql.IQR_FILTERED_YIELDS_BY_CROP,
    preparation.iqr_filter_until_stable: preparation_sql.ITERATIVE_IQR_BOUNDS,
    preparation.percentile_trim: preparation_sql.TRIMMED_FEATURES,
    preparation.implausible_yields: preparation_sql.INCONSISTENT_YIELDS,
    preparation.train_test_split: preparation_sql.SPLITS_AND_FOLDS,
    features.index_categories: features_sql.LABEL_INDEXES,
    features.unseen_categories: features_sql.UNSEEN_LABELS,
    features.one_hot_encode: features_sql.ONE_HOT_REQUESTS,
    features.assemble_features: features_sql.SPARSE_FEATURES,
    features.scaler_statistics: features_sql.SLOT_STATISTICS,
    features.scale_features: features_sql.SCALED_REQUESTS,
    models.select_best_baseline: models_sql.BASELINE_SCORES,
    streams.stream_normalize_records: streams_sql.APPENDED_RECORDS,
    streams.stream_record_quality: streams_sql.DAILY_LINE_OUTCOMES,
    streams.stream_load_collection: documents_sql.COMPLETE_CSV_ROWS,
    streams.stream_column_profile: streams_sql.PROFILE_BY_CROP,
    streams.stream_request_drift: streams_sql.DAILY_REQUEST_DRIFT,
    steps.skip_header: steps_sql.LINES_WITHOUT_HEADERS,
    steps.split_fields: steps_sql.LINE_FIELDS,
    steps.field_count_filter: steps_sql.NINE_FIELD_LINES,
    steps.trim_fields: steps_sql.TRIMMED_FIELDS,
    steps.blank_to_default: streams_sql.APPENDED_RECORDS,
    steps.composite_key: deliveries_sql.KEYS_AND_VALUES,
    steps.text_sink: steps_sql.WRITTEN_RECORDS,
    steps.blank_to_null: steps_sql.RAINFALL_WITHOUT_BLANKS,
    steps.coerce_numeric: steps_sql.NUMERIC_RAINFALL,
    steps.impute_mean: steps_sql.IMPUTED_AMOUNTS,
    steps.cast_integer: steps_sql.INTEGER_AMOUNTS,
    steps.head_rows: steps_sql.FIRST_READINGS,
    steps.tail_rows: steps_sql.LAST_READINGS,
    steps.csv_sink: steps_sql.EXPORTED_PESTICIDES,
    steps.row_count: steps_sql.ROW_COUNT,
    steps.null_counts: steps_sql.NULL_COUNTS,
    steps.column_profile: steps_sql.NON_NULL_COUNTS,
    steps.select_numeric: steps_sql.NUMERIC_COLUMNS,
    steps.describe_columns: steps_sql.NUMERIC_STATISTICS,
    steps.select_required: steps_sql.REQUIRED_COLUMNS,
    steps.drop_incomplete: steps_sql.ROWS_WITHOUT_MISSING_VALUES,
    steps.drop_missing_required: steps_sql.ROWS_WITH_REQUIRED_VALUES,
    steps.positive_filter: steps_sql.POSITIVE_ROWS,
    steps.cast_double: steps_sql.DOUBLE_COLUMNS,
    steps.collection_replace: steps_sql.ROWS_WITHOUT_MISSING_VALUES,
    steps.encode_test_rows: features_sql.SCALED_TEST_ROWS,
}

JOIN_QUERIES = [
    deliveries.sort_by_key,
    deliveries.merge_record_deliveries,
    side_tables.distinct_values,
    side_tables.impute_by_district,
    side_tables.build_model_table,
    side_tables.csv_sink_indexed,
    preparation.iqr_filter_by_crop,
    features.index_categories,
    features.unseen_categories,
    features.assemble_features,
    models.select_best_baseline,
    streams.stream_request_drift,
]


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_sql(spark, any_tables, query):
    result = query(spark, any_tables)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_query_plan(result)
    )
    assert_matches_sql(result, SQL_BY_QUERY[query], any_tables)


@pytest.mark.parametrize("query", JOIN_QUERIES)
def test_query_matches_sql_with_broadcast_disabled(spark, awkward_dir, shuffled, query):
    assert_matches_sql(query(spark, awkward_dir), SQL_BY_QUERY[query], awkward_dir)

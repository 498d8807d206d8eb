"""Running statistics over a stream of labelled rows, with one state row per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from acrewise.ml.evaluation import evaluate
from acrewise.ml.splits import filter_usable_rows
from acrewise.ml.storage import load_model
from acrewise.operators.cleaning import drop_incomplete, select_required
from acrewise.operators.profiling import profile
from acrewise.schemas import Roles
from acrewise.streaming.outputs import StreamJob, upsert_aggregates


def track_profile(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str], output_dir: str
) -> StreamJob:
    """Track missing counts and statistics per group and column, skipping rows with missing keys."""
    filtered_df = drop_incomplete(
        select_required(df, [*group_cols, *columns]), group_cols
    )
    statistics = profile(filtered_df, group_cols).selectExpr(
        *group_cols,
        "column_name",
        "n_rows",
        "n_null + n_nan AS n_missing",
        "mean_value",
        "stddev_value",
        "min_value",
        "max_value",
    )
    return upsert_aggregates(statistics, output_dir, [*group_cols, "column_name"])


def track_errors(
    df: DataFrame,
    model_path: str,
    roles: Roles,
    group_cols: Sequence[str],
    output_dir: str,
) -> StreamJob:
    """Track a saved model's RMSE, MAE and R2 per group, computed over usable rows."""
    predictions = load_model(model_path).transform(
        drop_incomplete(filter_usable_rows(df, roles), group_cols)
    )
    return upsert_aggregates(
        evaluate(predictions, roles.target, group_cols), output_dir, group_cols
    )

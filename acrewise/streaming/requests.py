"""Streaming jobs for prediction requests, where exact duplicates may arrive arbitrarily late.

These jobs keep every request ID in state, so run them with `session.ROCKSDB_STATE_STORE_CONF`,
as the named queries do.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acrewise.functions.columns import alias_columns, any_of, named, utc_date
from acrewise.ml.labels import flag_unseen_labels
from acrewise.ml.splits import all_finite
from acrewise.ml.storage import load_model
from acrewise.operators.percentiles import group_percentiles
from acrewise.schemas import Roles
from acrewise.streaming.outputs import StreamJob, log_updates

DRIFT_PERCENTILES = (5, 95)


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Return an update-mode stream that emits each `key` once, in the batch where it first arrives.

    Streaming `dropDuplicates` shuffles every duplicate to its key's task. Partial aggregation
    combines duplicates before the shuffle, which avoids skew from a hot key. `current_timestamp`
    is constant within a batch, even on replay, so a key is new if it has only one timestamp.
    """
    first_values = (F.first(name).alias(name) for name in stream.drop(key).columns)
    return (
        stream.withColumn("_batch", F.current_timestamp())
        .groupBy(key)
        .agg(*first_values, (F.min("_batch") == F.max("_batch")).alias("_is_new"))
        .where("_is_new")
        .drop("_is_new")
    )


def score_request_stream(
    requests: DataFrame, model_path: str, output_dir: str
) -> StreamJob:
    """Write one prediction for each `request_id` whose numeric features are finite."""
    predictions = (
        load_model(model_path).transform(requests).select("request_id", "prediction")
    )
    return log_updates(deduplicate_stream(predictions, "request_id"), output_dir)


def track_drift(
    requests: DataFrame, training_df: DataFrame, roles: Roles, output_dir: str
) -> StreamJob:
    """Count requests per UTC day that cannot be scored or have drifted from `training_df`.

    A scorable request is `unseen` if any categorical value is null or new, and `outside` if any
    numeric feature is outside the training data's `DRIFT_PERCENTILES` range. It may be both.
    """
    flagged_df = flag_unseen_labels(
        requests.where(F.isnotnull("requested_at")), training_df, roles.categorical
    )
    is_scorable = all_finite(roles.numeric).eqNullSafe(True)
    flags = {
        "n_requests": F.lit(True),
        "n_unscorable": ~is_scorable,
        "n_unseen": is_scorable & F.col("is_unseen"),
        "n_outside": is_scorable & _is_outside_training_range(training_df, roles),
    }
    request_day = utc_date(F.col("requested_at")).alias("request_day")
    new_requests = deduplicate_stream(
        flagged_df.select("request_id", request_day, *alias_columns(flags)),
        "request_id",
    )

    def sum_by_day(df: DataFrame) -> DataFrame:
        sums = {name: F.sum(F.col(name).cast("bigint")) for name in flags}
        return df.groupBy("request_day").agg(*alias_columns(sums))

    return log_updates(new_requests, output_dir, merge=sum_by_day, summarize=sum_by_day)


def _is_outside_training_range(training_df: DataFrame, roles: Roles) -> Column:
    feature_values = training_df.unpivot(
        [], [named(name) for name in roles.numeric], "feature", "value"
    )
    bounds = group_percentiles(
        feature_values, "value", ["feature"], DRIFT_PERCENTILES
    ).rows.drop("n_values")
    return any_of(
        ~named(feature).between(low, high) for feature, low, high in bounds.collect()
    )

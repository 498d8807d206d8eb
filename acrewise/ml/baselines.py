"""Group-mean baselines that provide a reference error for trained models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acrewise.functions.columns import alias_columns
from acrewise.ml.evaluation import best_family, comparison_table, scorecard
from acrewise.ml.splits import HashSplitter
from acrewise.operators.group_means import mean_at, with_hierarchical_means


def compare_baselines(
    df: DataFrame, target: str, splitter: HashSplitter, levels: Sequence[str]
) -> DataFrame:
    """Evaluate the training mean at each depth of `levels` in one pass; flag the best by test RMSE.

    The levels `crop, country` produce the families `overall`, `crop` and `country_crop`. Groups
    missing from the training set fall back to the mean of their parent group.
    """
    predictions = {"overall": mean_at(0)}
    for depth in range(1, len(levels) + 1):
        family = "_".join(reversed(levels[:depth]))
        predictions[family] = F.coalesce(*map(mean_at, range(depth, -1, -1)))
    scored_df = (
        with_hierarchical_means(splitter.assign(df), splitter.train(df), target, levels)
        .select("split", target, *alias_columns(predictions))
        .unpivot(["split", target], None, "family", "prediction")
    )
    metrics = dict.fromkeys(predictions)
    metrics |= {
        row.family: row for row in scorecard(scored_df, target, ["family"]).collect()
    }
    best = best_family(
        {family: row and row.test_rmse for family, row in metrics.items()}
    )
    return comparison_table(df.sparkSession, metrics, best)

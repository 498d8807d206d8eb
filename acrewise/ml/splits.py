"""Filter rows for modelling and assign them to train/test splits and cross-validation folds."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acrewise.functions.columns import all_of, named, stable_hash
from acrewise.functions.missing import is_finite
from acrewise.operators.cleaning import cast_double, require_columns
from acrewise.schemas import Roles

SEED = 42
SPLITS = ("train", "test")


class EmptyTrainingSetError(ValueError):
    """Raised when there are no usable rows to fit a model on."""

    def __init__(self):
        super().__init__("There are no rows to fit a model on.")


def all_finite(columns: Sequence[str]) -> Column:
    """Return a condition that all `columns` are finite; null counts as false in a filter."""
    return all_of(is_finite(named(name)) for name in columns)


def filter_usable_rows(df: DataFrame, roles: Roles) -> DataFrame:
    """Keep rows with non-null categorical features and finite numeric features and target."""
    require_columns(df, roles.required)
    has_all_labels = all_of(F.isnotnull(named(name)) for name in roles.categorical)
    return cast_double(df, roles.measures).where(
        all_finite(roles.measures) & has_all_labels
    )


def with_content_hash_key(df: DataFrame, key: str) -> DataFrame:
    """Add a content hash as `key` for rows without an ID. Duplicates share a split and fold."""
    return df.withColumn(key, F.xxhash64(*map(named, df.columns)))


@dataclass(frozen=True)
class HashSplitter:
    """Assigns rows to splits and folds deterministically by hashing `key`.

    Unlike with `randomSplit`, a row's assignment is independent of the other rows and the file
    layout, so the splits stay disjoint without caching.
    """

    key: str
    seed: int = SEED
    train_percent: int = 80
    n_folds: int = 3

    @property
    def folds(self) -> range:
        return range(self.n_folds)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the `split` and `fold` columns. `fold` is null for test rows."""
        split = F.when(self._is_train(), "train").otherwise("test")
        fold = F.when(F.col("split") == "train", self._fold())
        return df.withColumn("split", split).withColumn("fold", fold)

    def train(self, df: DataFrame) -> DataFrame:
        """Return the training rows with a `fold` column."""
        return df.where(self._is_train()).withColumn("fold", self._fold())

    def test(self, df: DataFrame) -> DataFrame:
        return df.where(~self._is_train())

    def _is_train(self) -> Column:
        return stable_hash(named(self.key), f"{self.seed}:") % 100 < self.train_percent

    def _fold(self) -> Column:
        return (stable_hash(named(self.key), f"fold{self.seed}:") % self.n_folds).cast(
            "int"
        )

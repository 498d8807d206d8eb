"""A fitted linear model as a persistable pipeline stage for batch or streaming DataFrames."""

from collections.abc import Mapping
from typing import Self

from pyspark.ml import Model
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acrewise.functions.columns import named, sum_of
from acrewise.ml.labels import map_labels
from acrewise.ml.splits import all_finite
from acrewise.sources.tables import create_local_dataframe

# (column, None) for a numeric feature, or (column, label) for a categorical one.
type Feature = tuple[str, str | None]


class LinearModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """A linear model with an intercept, a slope per numeric feature and an effect per label.

    Coefficients are on the original feature scale. Scoring uses one lookup per categorical column
    and a sum, without assembling a feature vector. Null and unseen labels contribute zero.
    """

    intercept = Param(
        Params._dummy(), "intercept", "the prediction when all features are zero"
    )
    slopes = Param(Params._dummy(), "slopes", "coefficient by numeric column")
    effects = Param(
        Params._dummy(), "effects", "coefficient by categorical column and label"
    )

    @classmethod
    def of(cls, intercept: float, weights: Mapping[Feature, float]) -> Self:
        slopes, effects = {}, {}
        for (column, label), weight in weights.items():
            if label is None:
                slopes[column] = weight
            else:
                effects.setdefault(column, {})[label] = weight
        return cls()._set(intercept=intercept, slopes=slopes, effects=effects)

    def terms(self) -> tuple[float, dict[Feature, float]]:
        """Return the intercept and weights in the format accepted by `of`."""
        weights = {
            (column, None): w for column, w in self.getOrDefault(self.slopes).items()
        }
        for column, effects in self.getOrDefault(self.effects).items():
            weights |= {(column, label): effect for label, effect in effects.items()}
        return self.getOrDefault(self.intercept), weights

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """Return one row per `feature`: `intercept`, a numeric column, or `<column>=<label>`."""
        intercept, weights = self.terms()
        names = (
            column if label is None else f"{column}={label}"
            for column, label in weights
        )
        rows = [("intercept", intercept), *zip(names, weights.values())]
        return create_local_dataframe(spark, rows, "feature string, coefficient double")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        slopes = self.getOrDefault(self.slopes)
        effects = self.getOrDefault(self.effects)
        df = dataset.where(all_finite(list(slopes)))
        effect_cols = [f"_effect{i}" for i in range(len(effects))]
        for column, effect_col in zip(effects, effect_cols):
            df = map_labels(df, column, effects[column], effect_col, 0.0)
        terms = [
            *(named(c) * slope for c, slope in slopes.items()),
            *map(F.col, effect_cols),
        ]
        prediction = sum_of(terms) + self.getOrDefault(self.intercept)
        return df.withColumn("prediction", prediction).drop(*effect_cols)

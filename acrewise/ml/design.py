"""The design matrix for linear models: weighted sigma points stored in Spark as sparse vectors."""

import json
from collections.abc import Collection, Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from acrewise.functions.columns import double_array, named, sum_of
from acrewise.ml.labels import with_one_hot_vector
from acrewise.ml.linear_model import Feature, LinearModel
from acrewise.ml.moments import compute_group_moments, generate_sigma_points
from acrewise.schemas import Roles
from acrewise.workspace import materialize, temporary_table


class Residuals(NamedTuple):
    """Aggregated residuals of one solution.

    Attributes:
        squares: The sum of squared errors for each part.
        by_slot: The sum of residual times feature value over the training rows, for each slot.
    """

    squares: dict[int, float]
    by_slot: np.ndarray


class Design:
    """A compressed design matrix, built in one scan of a table split into numbered parts.

    The feature vector's slots are the numeric features followed by the one-hot encoded labels of
    all parts. A solution holds one coefficient per slot followed by the intercept. Measures are
    centered because MLlib computes variances from raw sums. Only model-sized data is collected to
    the driver: a few values per part and slot.

    Attributes:
        sizes: The row count of each non-empty part.
    """

    def __init__(self, rows: DataFrame, roles: Roles, part: Column):
        self.spark, self._roles = rows.sparkSession, roles
        label_cols = [f"label{i}" for i in range(len(roles.categorical))]
        labels = (
            named(c).cast("string").alias(name)
            for c, name in zip(roles.categorical, label_cols)
        )
        moments_df = compute_group_moments(
            rows, [part.alias("part"), *labels], roles.measures
        )
        with temporary_table(moments_df) as materialized_df:
            groups = _summarize(materialized_df, label_cols, len(roles.measures))
            self._parts = {
                g.part: g for g in groups if all(g[name] is None for name in label_cols)
            }
            self.sizes = {part_id: group.size for part_id, group in self._parts.items()}
            self._slots: list[Feature] = [(column, None) for column in roles.numeric]
            self._label_sizes = []
            for column, name in zip(roles.categorical, label_cols):
                label_counts = [
                    (g.part, (column, g[name]), g.size)
                    for g in groups
                    if g[name] is not None
                ]
                self._slots += sorted({feature for _, feature, _ in label_counts})
                self._label_sizes += label_counts
            if self.sizes:
                last_part = self._parts[max(self.sizes)]
                self._centres = np.clip(
                    last_part.means, last_part.lows, last_part.highs
                )
                self._rows = materialize(self._encode(materialized_df, label_cols))

    def rows_of(self, parts: Collection[int]) -> DataFrame:
        """Return the encoded rows of `parts`, with `features`, `target` and `weight` columns."""
        return self._rows.where(F.col("part").isin(list(parts)))

    def slots_of(self, columns: Collection[str] | None) -> np.ndarray:
        """Return a boolean mask of the slots derived from `columns`. None selects all slots."""
        return np.array(
            [columns is None or column in columns for column, _ in self._slots], bool
        )

    def moments(self, parts: Collection[int]) -> tuple[np.ndarray, np.ndarray]:
        """Return the means and standard deviations of all slots, with the target last.

        The standard deviation of a constant column is exactly 0.
        """
        part_stats = [self._parts[part] for part in parts if part in self._parts]
        sizes, means, variances, mins, maxs = (
            np.array([group[name] for group in part_stats])
            for name in ("size", "means", "variances", "lows", "highs")
        )
        minimum = mins.min(axis=0)
        maximum = maxs.max(axis=0)
        mean = np.average(means, 0, sizes).clip(minimum, maximum)
        variance = np.average(variances + (means - mean) ** 2, 0, sizes) * (
            minimum < maximum
        )

        counts = dict.fromkeys(self._slots[len(mean) - 1 :], 0)
        for part, feature, size in self._label_sizes:
            counts[feature] += size * (part in parts)
        frequencies = np.array(list(counts.values())) / sizes.sum()
        variance = np.insert(variance, -1, frequencies * (1 - frequencies))
        return np.insert(mean - self._centres, -1, frequencies), np.sqrt(variance)

    def prediction(self, solution: np.ndarray) -> Column:
        """Return the expression that predicts the `target` column of `rows_of` from `solution`."""
        return self._predict(double_array(solution.tolist()), 0)

    def residuals(
        self, solutions: Sequence[np.ndarray], train_parts: Sequence[Collection[int]]
    ) -> list[Residuals]:
        """Aggregate the residuals of all solutions in one pass, given each one's `train_parts`."""
        if not solutions:
            return []
        n_slots, roles = len(self._slots), self._roles
        weights = double_array(np.concatenate(solutions).tolist())
        error = F.col("target") - self._predict(weights, F.col("no") * (n_slots + 1))
        parts_array = F.from_json(
            F.lit(json.dumps(list(map(list, train_parts)))), "array<array<long>>"
        )
        terms = [
            *(f"{i}, measure{i}" for i in range(len(roles.numeric))),
            *(f"slot{i}, 1D" for i in range(len(roles.categorical))),
            f"{n_slots}, error",
        ]
        sums_df = (
            self._rows.select("*", F.posexplode(parts_array).alias("no", "parts"))
            .withColumns(
                {"error": error, "is_fitted": F.array_contains("parts", F.col("part"))}
            )
            .selectExpr(
                "*", f"stack({len(terms)}, {', '.join(terms)}) AS (slot, value)"
            )
            .where(f"is_fitted OR slot = {n_slots}")
            .groupBy("no", "slot", F.when(F.col("slot") == n_slots, F.col("part")))
            .agg(F.expr("sum(weight * error * value)"))
        )
        results = [Residuals({}, np.zeros(n_slots)) for _ in solutions]
        for solution_idx, slot, part, total in sums_df.collect():
            if part is None:
                results[solution_idx].by_slot[slot] = total
            else:
                results[solution_idx].squares[part] = total
        return results

    def model(self, parts: Collection[int], solution: np.ndarray) -> PipelineModel:
        """Convert `solution` to a model on the original columns, keeping labels seen in `parts`."""
        slopes = solution[: len(self._roles.numeric)]
        intercept = solution[-1] + self._centres[-1] - slopes @ self._centres[:-1]
        weights = zip(self._slots, solution.tolist(), self.moments(parts)[0])
        seen_weights = {
            slot: weight for slot, weight, freq in weights if slot[1] is None or freq
        }
        return PipelineModel([LinearModel.of(float(intercept), seen_weights)])

    def _encode(self, moments_df: DataFrame, label_cols: Sequence[str]) -> DataFrame:
        df = generate_sigma_points(
            moments_df, ["part", *label_cols], len(self._centres)
        )
        measure_cols = [
            *(f"measure{i}" for i in range(len(self._roles.numeric))),
            "target",
        ]
        centered = (
            F.col("measures")[i] - float(center)
            for i, center in enumerate(self._centres)
        )
        df = df.withColumns(dict(zip(measure_cols, centered)))
        vector_cols = []
        slots = []
        slot_offset = len(measure_cols) - 1
        for column, name in zip(self._roles.categorical, label_cols):
            labels = [
                label for c, label in self._slots if c == column and label is not None
            ]
            df = with_one_hot_vector(
                df, name, labels, f"{name}_vector", f"{name}_index"
            )
            vector_cols.append(f"{name}_vector")
            slots.append(
                (F.col(f"{name}_index") + slot_offset).alias(f"slot{len(slots)}")
            )
            slot_offset += len(labels)
        assembler = VectorAssembler(
            inputCols=[*measure_cols[:-1], *vector_cols], outputCol="features"
        )
        # Drop the per-slot attribute names, which would otherwise bloat every downstream plan.
        metadata = {"ml_attr": {"num_attrs": len(self._slots)}}
        features = F.col("features").alias("features", metadata=metadata)
        return assembler.transform(df).select(
            "part", "weight", *measure_cols, *slots, features
        )

    def _predict(self, weights: Column, offset: Column | int) -> Column:
        roles = self._roles
        numeric_terms = (
            weights[offset + i] * F.col(f"measure{i}")
            for i in range(len(roles.numeric))
        )
        effects = (
            weights[offset + F.col(f"slot{i}")] for i in range(len(roles.categorical))
        )
        return sum_of([weights[offset + len(self._slots)], *numeric_terms, *effects])


def _summarize(
    moments_df: DataFrame, label_cols: Sequence[str], n_measures: int
) -> list[Row]:
    """Collect the row count and measure moments for each part and each label within a part."""
    # Shift by one group's means before squaring to avoid catastrophic cancellation in the variance.
    reference_rows = (
        moments_df.orderBy(F.desc("part"), F.desc("size")).select("means").take(1)
    )
    if not reference_rows:
        return []
    pairs = list(combinations_with_replacement(range(n_measures), 2))
    terms = [
        {"no": i, "own": pairs.index((i, i)), "gap": f"(means[{i}] - {shift!r}D)"}
        for i, shift in enumerate(reference_rows[0].means)
    ]
    aggregates = {
        "means": "sum(size * means[{no}]) / sum(size)",
        "variances": (
            "greatest(0, sum(size * (covariances[{own}] + {gap} * {gap})) / sum(size)"
            " - pow(sum(size * {gap}) / sum(size), 2))"
        ),
        "lows": "min(lows[{no}])",
        "highs": "max(highs[{no}])",
    }
    array_exprs = (
        F.expr(f"array({', '.join(sql.format(**term) for term in terms)}) AS {name}")
        for name, sql in aggregates.items()
    )
    groups = moments_df.groupingSets(
        [["part"], *(["part", c] for c in label_cols)], "part", *label_cols
    )
    return groups.agg(F.sum("size").alias("size"), *array_exprs).collect()

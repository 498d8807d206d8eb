"""Feature vector slots stored as a DataFrame, to support high-cardinality categorical columns.

The slot layout matches `features.FeatureEncoder`, but labels are never collected to the driver.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acrewise.functions.columns import named
from acrewise.functions.statistics import has_multiple_values
from acrewise.ml.labels import index_labels
from acrewise.operators.cleaning import drop_incomplete
from acrewise.operators.lookup import LookupTable
from acrewise.schemas import Roles
from acrewise.sources.tables import create_local_dataframe


class FeatureSlotTable:
    """Assigns a slot to each numeric feature, then to each label in the usable training rows."""

    def __init__(self, train_df: DataFrame, roles: Roles):
        self._fitted, self._roles = train_df, roles
        self.n_slots = len(roles.numeric)
        self._first_slots = {}
        if roles.categorical:
            self._labels = LookupTable.store(
                index_labels(train_df, roles.categorical), ["label"]
            )
            cardinalities = dict(
                self._labels.rows.groupBy("column_name").count().collect()
            )
            for column in roles.categorical:
                self._first_slots[column] = self.n_slots
                self.n_slots += cardinalities.get(column, 0)

    def statistics(self) -> DataFrame:
        """Return each slot's mean and sample standard deviation; empty without training rows."""
        numeric_cols = [named(column) for column in self._roles.numeric]
        stddev_exprs = (
            F.when(has_multiple_values(col), F.stddev_samp(col)).otherwise(0.0)
            for col in numeric_cols
        )
        n, means, stddevs = self._fitted.agg(
            F.count("*"), F.array(*map(F.avg, numeric_cols)), F.array(*stddev_exprs)
        ).first()
        numeric_stats = enumerate(zip(self._roles.numeric, means, stddevs) if n else ())
        stats_df = create_local_dataframe(
            self._fitted.sparkSession,
            [
                (slot, column, None, mean, stddev)
                for slot, (column, mean, stddev) in numeric_stats
            ],
            "slot int, column_name string, label string, mean_value double, stddev_value double",
        )
        frequency = F.col("n_rows") / max(n, 1)
        stddev = F.sqrt(frequency * (n - F.col("n_rows")) / max(n - 1, 1))
        for column in self._roles.categorical:
            slots_df = self._slots_of(column)
            stats_df = stats_df.union(
                slots_df.select("slot", "column_name", "label", frequency, stddev)
            )
        return stats_df

    def assemble(self, df: DataFrame) -> DataFrame:
        """Add a sparse feature vector as the columns `n_slots`, `slots` and `slot_values`.

        Rows with a null or NaN numeric feature are dropped. A null or unseen label sets no slot.
        """
        numeric_features = self._roles.numeric
        entries = [
            (F.lit(i), named(column).cast("double"))
            for i, column in enumerate(numeric_features)
        ]
        encoded_df = drop_incomplete(df, numeric_features)
        slot_columns = [f"_slot{i}" for i in range(len(self._roles.categorical))]
        for column, slot_column in zip(self._roles.categorical, slot_columns):
            slots_df = (
                self._slots_of(column)
                .select("label", "slot")
                .toDF("_label", slot_column)
            )
            lookup = replace(self._labels, rows=slots_df, keys=("_label",))
            encoded_df = lookup.attach(
                encoded_df.withColumn("_label", named(column).cast("string"))
            )
            entries.append(
                (F.col(slot_column), F.isnotnull(slot_column).cast("double"))
            )

        def select_non_zero(tuple_index: int) -> Column:
            arrays = (
                F.when(e[1] != 0, F.array(e[tuple_index])).otherwise(F.array())
                for e in entries
            )
            return F.concat(*arrays)

        vector_cols = {
            "n_slots": F.lit(self.n_slots),
            "slots": select_non_zero(0),
            "slot_values": select_non_zero(1),
        }
        return encoded_df.withColumns(vector_cols).drop("_label", *slot_columns)

    def _slots_of(self, column: str) -> DataFrame:
        labels_df = self._labels.rows.where(F.col("column_name") == column)
        return labels_df.withColumn(
            "slot", F.col("label_index") + self._first_slots[column]
        )

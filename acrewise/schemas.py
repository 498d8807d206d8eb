"""Schemas for the farm data. Operators take these as arguments, so other schemas work too."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)


@dataclass(frozen=True)
class RecordLayout:
    """Field layout and parsing options for unquoted, comma-separated input lines.

    Attributes:
        key: Names of the leading fields, which form the record's composite key.
        measures: Names of the remaining fields.
        header_marker: A file's first line is a header if it contains this text.
        blank_measure: Default value that replaces a blank measure during normalisation.
        keep_trailing_empty: Whether to keep trailing empty fields. By default they are
            discarded, so extra trailing commas are ignored and an empty last field leaves the
            line with too few fields.
    """

    key: tuple[str, ...]
    measures: tuple[str, ...]
    header_marker: str
    blank_measure: str = "0"
    keep_trailing_empty: bool = False

    @property
    def fields(self) -> tuple[str, ...]:
        return (*self.key, *self.measures)


@dataclass(frozen=True)
class Roles:
    """Column roles for a model: numeric and categorical features, target and row key."""

    numeric: tuple[str, ...]
    categorical: tuple[str, ...]
    target: str
    key: str

    @property
    def measures(self) -> tuple[str, ...]:
        return (*self.numeric, self.target)

    @property
    def required(self) -> tuple[str, ...]:
        return (*self.numeric, *self.categorical, self.target)


FARM_RECORDS = RecordLayout(
    key=("state", "district", "crop_year", "crop"),
    measures=("area", "production", "rainfall", "temperature", "pesticide"),
    header_marker="State",
)

YIELD_ROLES = Roles(
    numeric=("production", "area", "temperature"),
    categorical=("country", "crop"),
    target="yield",
    key="doc_id",
)

# Join keys between harvest reports and the rainfall, temperature and pesticide tables.
DISTRICT_YEAR_KEYS = ("country", "district", "crop_year")

MODEL_TABLE_SCHEMA = StructType(
    [
        StructField("country", StringType()),
        StructField("crop", StringType()),
        StructField("crop_year", IntegerType()),
        StructField("area", DoubleType()),
        StructField("production", DoubleType()),
        StructField("rainfall", DoubleType()),
        StructField("temperature", DoubleType()),
        StructField("pesticide", DoubleType()),
        StructField("yield", DoubleType()),
    ]
)

# Maps each model table column to its field name in CSV headers and documents.
DOCUMENT_FIELDS = {
    "country": "Country",
    "crop": "Crop",
    "crop_year": "Year",
    "area": "Area",
    "production": "Production",
    "rainfall": "Rainfall",
    "temperature": "Temperature",
    "pesticide": "Pesticide",
    "yield": "Yield",
}

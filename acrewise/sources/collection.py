"""Document storage for the model table, backed by JSON Lines files or a document database."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Self
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from acrewise.filesystem import SUCCESS_MARKER_OPTIONS
from acrewise.operators.documents import find_present_fields, parse_documents
from acrewise.schemas import DOCUMENT_FIELDS, MODEL_TABLE_SCHEMA


@dataclass(frozen=True)
class DocumentCollection:
    """A Spark data source that holds one flat document per row.

    Stored documents use the field names in `DOCUMENT_FIELDS`; input and output DataFrames use
    the corresponding column names.
    """

    format: str
    options: Mapping[str, str] = field(repr=False)

    @classmethod
    def folder(cls, path: str) -> Self:
        options = {
            "path": path,
            "ignoreNullFields": "false",
            "recursiveFileLookup": "true",
        }
        return cls("json", options | SUCCESS_MARKER_OPTIONS)

    @classmethod
    def mongodb(cls, uri: str, database: str, collection: str) -> Self:
        """Return a MongoDB collection. Requires MongoDB Spark connector 10+ on the classpath."""
        options = {
            "connection.uri": uri,
            "database": database,
            "collection": collection,
        }
        return cls("mongodb", options)

    @classmethod
    def at(cls, location: str) -> Self:
        """Return the collection at a directory path or `mongodb://<host>/<database>.<collection>`."""
        parts = urlsplit(location)
        if not parts.scheme.startswith("mongodb"):
            return cls.folder(location)
        database, _, collection = parts.path.lstrip("/").partition(".")
        if not (database and collection):
            raise ValueError(
                "A database location must end in /<database>.<collection>."
            )
        return cls.mongodb(parts._replace(path="/").geturl(), database, collection)

    def read(
        self, spark: SparkSession, schema: StructType = MODEL_TABLE_SCHEMA
    ) -> DataFrame:
        """Read the documents with a known schema, such as the one they were written with."""
        document_schema = StructType(
            [StructField(_field_name(f.name), f.dataType) for f in schema]
        )
        documents = spark.read.load(
            format=self.format, schema=document_schema, **self.options
        )
        return documents.toDF(*schema.names)

    def discover(self, spark: SparkSession) -> DataFrame:
        """Read the model table's columns from documents with an unknown schema.

        A column is omitted if no document contains its exact field name.
        """
        if self.format != "json":
            present_fields = spark.read.load(format=self.format, **self.options).columns
            return self.read(spark, _schema_for_fields(present_fields))
        documents = spark.read.load(format="text", **self.options).toDF("body")
        present_fields = find_present_fields(documents, list(DOCUMENT_FIELDS.values()))
        return parse_documents(
            documents, _schema_for_fields(present_fields), DOCUMENT_FIELDS
        )

    def replace(self, rows: DataFrame) -> int:
        """Overwrite the collection with `rows` and return the number of documents written."""
        observation = Observation()
        documents = _rename_to_document_fields(rows).observe(
            observation, F.count("*").alias("n_documents")
        )
        documents.write.save(format=self.format, mode="overwrite", **self.options)
        return observation.get["n_documents"]

    def add(self, rows: DataFrame, batch_name: str) -> None:
        """Idempotently add `rows`, which must have an `_id` column.

        JSON collections overwrite the `batch_name` subdirectory. Databases upsert by `_id`.
        """
        writer = _rename_to_document_fields(rows).write.format(self.format)
        if self.format == "json":
            batch_collection = DocumentCollection.folder(
                f"{self.options['path']}/{batch_name}"
            )
            writer.save(mode="overwrite", **batch_collection.options)
        else:
            writer.save(mode="append", **self.options)


def _rename_to_document_fields(rows: DataFrame) -> DataFrame:
    """Rename the columns of `rows` to their document field names."""
    return rows.toDF(*map(_field_name, rows.columns))


def _field_name(column: str) -> str:
    return DOCUMENT_FIELDS.get(column, column)


def _schema_for_fields(field_names: list[str]) -> StructType:
    return StructType(
        [f for f in MODEL_TABLE_SCHEMA if _field_name(f.name) in field_names]
    )

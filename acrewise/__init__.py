"""Farm statistics on Spark, from raw data ingestion to crop yield model evaluation."""

from acrewise.schemas import FARM_RECORDS, YIELD_ROLES, RecordLayout, Roles

__all__ = ["FARM_RECORDS", "YIELD_ROLES", "RecordLayout", "Roles"]

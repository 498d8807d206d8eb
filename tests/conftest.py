from tests.fixtures import (
    any_tables,
    awkward_dir,
    data_dir,
    empty_dir,
    reports,
    shuffled,
    spark,
)

__all__ = [
    "any_tables",
    "awkward_dir",
    "data_dir",
    "empty_dir",
    "reports",
    "shuffled",
    "spark",
]

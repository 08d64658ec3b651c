"""Readers of the landed input tables.

Each reader takes the folder that holds the tables and returns a lazy
DataFrame with the declared schema, so later filters and projections reach
the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casequeue import schemas


def _path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_payments(spark: SparkSession, root: str) -> DataFrame:
    """Typed payment records as landed, one row per record, with their row id and load time."""
    return spark.read.schema(schemas.TRANSACTIONS).parquet(_path(root, "payments"))


def read_review_requests(spark: SparkSession, root: str) -> DataFrame:
    """Drill-down requests typed into the investigators' form."""
    return spark.read.schema(schemas.REVIEW_REQUESTS).parquet(_path(root, "review_requests"))


def read_payment_feed(spark: SparkSession, root: str) -> DataFrame:
    """Landing CSV lines, one row per text line with its file and 1-based line number."""
    return spark.read.parquet(_path(root, "payment_feed")).select("line_id", "file_name", "line_no", "line")

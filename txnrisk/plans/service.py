"""Versions of a model under one folder, and the record of which one is in service."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

_RECORD = "version string, since timestamp"


def version_path(root: str, version: str) -> str:
    """Where a version is saved and can be loaded from, with its thresholds."""
    return f"{root}/versions/{version}"


def put_in_service(spark: SparkSession, root: str, version: str) -> None:
    """Record that ``version`` is used from now on; earlier records stay."""
    row = spark.range(1).select(F.lit(version).alias("version"), F.current_timestamp().alias("since"))
    row.coalesce(1).write.mode("append").parquet(f"{root}/service")


def in_service(spark: SparkSession, root: str) -> str | None:
    """The version in service, or None before the first one."""
    try:
        return spark.read.schema(_RECORD).parquet(f"{root}/service").agg(F.max_by("version", "since")).first()[0]
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None

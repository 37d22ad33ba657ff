"""File sources other than the raw Parquet tables: landed experiment JSON and CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from armada.sources.tables import EXPERIMENT_DOC_SCHEMA

EXPERIMENT_PAGE_SCHEMA = T.StructType([
    T.StructField("experiments", T.ArrayType(EXPERIMENT_DOC_SCHEMA), True),
])


def read_experiment_pages(spark: SparkSession, path: str) -> DataFrame:
    """Experiment documents from landed API pages ``{"experiments": [...]}`` (one JSON value per file).

    The nested schema is declared, so malformed or missing fields become nulls
    instead of changing the inferred types.
    """
    pages = spark.read.schema(EXPERIMENT_PAGE_SCHEMA).json(path, multiLine=True)
    return pages.select(F.explode("experiments").alias("doc")).select("doc.*")


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """CSV with a header row; quoted fields may span lines and escape quotes by doubling."""
    return (spark.read.schema(schema)
            .option("header", True).option("multiLine", True)
            .option("escape", '"').option("quote", '"')
            .csv(path))

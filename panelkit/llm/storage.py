"""Intermediate tables in the folder that all machines of the cluster share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.session import shared_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one table of a data folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a result that several later steps read, and return the written table.

    The table lies below ``spark.checkpoint.dir``, so losing an executor costs no
    recomputation, and readers load only the columns they use.
    """
    path = f"{shared_dir(df.sparkSession)}/panelkit-llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keyed(docs: DataFrame) -> tuple[DataFrame, str]:
    """Add a number for each different pair of doc_id and text, and return the name of its column.

    Tells rows apart where ids are null or repeated; only exact repeats share a number.
    """
    name = "row_key"
    while name in docs.columns:
        name += "_"
    return docs.withColumn(name, F.xxhash64(F.col("doc_id").isNull(), "doc_id", F.col("text").isNull(), "text")), name

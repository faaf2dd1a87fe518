"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispersa import storage


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df``, written once as Parquet in the shared folder and read back.

    This cuts the lineage, so a lost executor costs at most the running step,
    and unlike ``checkpoint()`` it computes every row a single time.
    """
    path = storage.scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame) -> tuple[DataFrame, str]:
    """``df``, stored with a number for each row, and the name of that column.

    Equal rows and rows without an id can be told apart by it.
    """
    name = "row"
    while name.lower() in [c.lower() for c in df.columns]:
        name = f"_{name}"
    return stored(df.withColumn(name, F.monotonically_increasing_id()), "numbered-rows"), name

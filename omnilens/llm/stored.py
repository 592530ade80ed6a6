"""Intermediate tables that outlive the executor that made them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from omnilens.session import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the session's shared checkpoint folder and read it back.

    Cuts the lineage: later steps read the files, whichever executors are lost.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

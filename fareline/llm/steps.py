"""Storing the results of steps in jobs that take many."""

from __future__ import annotations

from pyspark.sql import DataFrame


def store_step(df: DataFrame) -> DataFrame:
    """``df``, written to the shared checkpoint folder and read from there.

    Spark deletes a shuffle's files on the executors when the driver collects the objects
    that refer to it. In a job of many small steps that would hardly ever happen by itself,
    so the driver is asked to. It frees what the steps before this one have shuffled.
    """
    df.sparkSession.sparkContext._jvm.java.lang.System.gc()
    return df.checkpoint()

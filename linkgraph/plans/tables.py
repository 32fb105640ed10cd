"""Reading the input tables of a folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from linkgraph import storage


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def link_edges(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "link_edges")


def output_folder(spark: SparkSession, name: str, output: str | None) -> str:
    return output if output else storage.new_work_dir(spark, f"out-{name}")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as parquet, completely or not at all, and read it back.

    The rows go to a sibling temporary folder that is renamed into place
    once the write has succeeded, so a failed job leaves no partial table.
    """
    spark = df.sparkSession
    tmp = f"{path.rstrip('/')}.inprogress-{uuid.uuid4().hex[:12]}"
    try:
        df.write.mode("errorifexists").parquet(tmp)
    except Exception:
        storage.delete(spark, tmp)
        raise
    if storage.exists(spark, path):
        raise FileExistsError(f"table already exists: {path}")
    storage.rename(spark, tmp, path)
    # The columns are known, so no job has to look them up in the files.
    return spark.read.schema(df.schema).parquet(path)

"""Tables that operators write between steps, in the folder all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from panelcast.session import checkpoint_root


def new_folder(spark: SparkSession, name: str) -> str:
    """Unused path for one table of one run, under the session's shared folder."""
    return f"{checkpoint_root(spark)}/panelcast-corpus/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and return it as read back.

    Later steps start from the written files: a lost executor costs only the
    tasks after this point, and Spark knows the table's true size when it
    chooses between a broadcast and a shuffle join.
    """
    path = new_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

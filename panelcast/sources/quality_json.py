"""The JSON quality report: ``{"quality_summary": [...]}``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

QUALITY_FIELDS = (
    "dataset",
    "rows_before",
    "rows_after",
    "dropped_rows",
    "columns_after",
    "missing_values_before",
    "missing_values_after",
)

QUALITY_SCHEMA = T.StructType(
    [
        T.StructField(
            "quality_summary",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("dataset", T.StringType()),
                        T.StructField("rows_before", T.LongType()),
                        T.StructField("rows_after", T.LongType()),
                        T.StructField("dropped_rows", T.LongType()),
                        T.StructField("columns_after", T.ArrayType(T.StringType())),
                        T.StructField("missing_values_before", T.MapType(T.StringType(), T.LongType())),
                        T.StructField("missing_values_after", T.MapType(T.StringType(), T.LongType())),
                    ]
                )
            ),
        )
    ]
)


def write_quality_json(quality: DataFrame, path: str) -> None:
    """Write the quality rows as one JSON document under ``quality_summary``.

    The report has one row per dataset of a manifest, so gathering it into a
    single document is bounded by the manifest's length.
    """
    doc = quality.agg(
        F.collect_list(F.struct(*QUALITY_FIELDS)).alias("quality_summary")
    )
    doc.coalesce(1).write.mode("overwrite").json(path)


def read_quality_json(spark: SparkSession, path: str) -> DataFrame:
    """Read a quality report back, flattened to one row per dataset."""
    doc = spark.read.schema(QUALITY_SCHEMA).option("multiLine", True).json(path)
    return doc.select(F.inline("quality_summary")).select(
        "dataset", "rows_before", "rows_after", "dropped_rows"
    )

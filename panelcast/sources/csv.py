"""Header CSV files with the usual missing-value tokens.

Written files keep leading and trailing spaces and full microsecond
timestamps; reading turns a field whose whole value is a missing-value token
into null and casts to the requested schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Whole-field values read as missing.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "None", "NULL", "null", "<NA>")

_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as header CSV (replacing what is there) and read it back typed like ``df``."""
    df.write.mode("overwrite").options(**_OPTIONS).csv(path)
    return read_csv(df.sparkSession, path, schema=df.schema)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, **options) -> DataFrame:
    """Read a header CSV: every field as text, missing-value tokens to null, then cast to ``schema``."""
    opts = {**_OPTIONS, **options}
    if schema is not None:
        text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
        raw = spark.read.options(**opts).schema(text_schema).csv(path)
    else:
        raw = spark.read.options(**opts).option("inferSchema", "false").csv(path)
    cleaned = raw.select(
        *[F.when(~F.col(f"`{c}`").isin(*NULL_TOKENS), F.col(f"`{c}`")).alias(c) for c in raw.columns]
    )
    if schema is None:
        return cleaned
    cols = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.TimestampNTZType):
            cols.append(c.try_cast("timestamp_ntz").alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            cols.append(c.alias(f.name))
        else:
            cols.append(c.try_cast(f.dataType).alias(f.name))
    return cleaned.select(*cols)

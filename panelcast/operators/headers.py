"""Header standardisation: snake_case names and canonical panel columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.text import snake_case, snake_case_name

# Canonical panel columns and their aliases, in priority order.
CANONICAL_ALIASES = {
    "year": ["fiscal_year", "reporting_year"],
    "region": ["health_authority", "ha", "authority"],
    "profession": ["occupation", "role", "discipline"],
    "workforce_supply": ["supply", "count", "fte"],
    "population": ["population_total", "pop"],
    "demand_indicator": ["demand_index", "service_demand"],
}


def canonical_renames(columns: list[str], aliases=None) -> dict[str, str]:
    """Renames that bring snake_case ``columns`` onto canonical names.

    A canonical name already present wins: nothing is renamed onto it.
    Otherwise the first alias present is renamed.
    """
    aliases = CANONICAL_ALIASES if aliases is None else aliases
    present = set(columns)
    renames: dict[str, str] = {}
    for canonical, names in aliases.items():
        if canonical in present:
            continue
        for alias in names:
            if alias in present and alias not in renames:
                renames[alias] = canonical
                break
    return renames


def apply_column_map(df: DataFrame, column_map: dict[str, str]) -> DataFrame:
    """Rename headers by an explicit map, matching on snake-cased names on both sides.

    Headers not named in the map keep their raw spelling.
    """
    mapped = {snake_case_name(k): snake_case_name(v) for k, v in column_map.items()}
    renames = {}
    for c in df.columns:
        target = mapped.get(snake_case_name(c))
        if target is not None and target != c:
            renames[c] = target
    return df.withColumnsRenamed(renames) if renames else df


def standardize_columns(df: DataFrame, column_map: dict[str, str] | None = None) -> DataFrame:
    """Snake-case every header, apply an explicit map, then canonical aliases.

    Both sides of ``column_map`` are snake-cased and matched against the
    snake-cased headers.
    """
    names = [snake_case_name(c) for c in df.columns]
    df = df.toDF(*names)
    if column_map:
        mapped = {snake_case_name(k): snake_case_name(v) for k, v in column_map.items()}
        df = df.withColumnsRenamed({k: v for k, v in mapped.items() if k in names and k != v})
    renames = canonical_renames(df.columns)
    return df.withColumnsRenamed(renames) if renames else df


def header_table(spark: SparkSession, frames: dict[str, DataFrame]) -> DataFrame:
    """One row per column of each frame: table_name, position (from 1), raw_name, snake_name.

    Only schema metadata is read; the snake_case rule runs as a Spark expression.
    """
    rows = [
        (name, pos, col)
        for name, df in frames.items()
        for pos, col in enumerate(df.columns, start=1)
    ]
    headers = spark.createDataFrame(rows, "table_name string, position int, raw_name string")
    return headers.withColumn("snake_name", snake_case(F.col("raw_name")))


def canonical_table(spark: SparkSession, frames: dict[str, DataFrame]) -> DataFrame:
    """One row per column: table_name, position, snake_name, final_name after canonical renames."""
    rows = []
    for name, df in frames.items():
        snake = [snake_case_name(c) for c in df.columns]
        renames = canonical_renames(snake)
        rows.extend(
            (name, pos, s, renames.get(s, s)) for pos, s in enumerate(snake, start=1)
        )
    return spark.createDataFrame(
        rows, "table_name string, position int, snake_name string, final_name string"
    )

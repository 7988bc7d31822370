"""Dataset manifest: load, clean, write and profile each listed dataset.

A manifest is a list of dataset specs.  Each spec names the dataset and its
source: ``frame`` (a DataFrame handed in), ``parquet`` or ``csv`` (a path),
or ``jdbc`` (a URL and a mandatory query).  An optional ``column_map`` renames
headers before cleaning, and ``order`` names the column giving file order.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.cleaning import clean_dataset, quality_profile
from panelcast.operators.headers import apply_column_map
from panelcast.session import write_table

SOURCE_TYPES = ("frame", "parquet", "csv", "jdbc")
FILE_ORDER = "file_row_order"


@dataclass
class DatasetSpec:
    name: str
    source: str = "csv"
    path: str | None = None
    frame: DataFrame | None = None
    url: str | None = None
    query: str | None = None
    column_map: dict[str, str] = field(default_factory=dict)
    order: str | None = None
    options: dict[str, str] = field(default_factory=dict)


def read_manifest(path: str) -> list[DatasetSpec]:
    """Dataset specs from a JSON manifest file ``{"datasets": [...]}``.

    Each entry has ``name``, ``source`` (default ``csv``), ``path`` or ``url``
    and ``query``, and an optional ``column_map`` and ``order``.  Relative
    paths resolve from the folder above the manifest's folder, so a manifest
    kept in ``<project>/config/`` names files relative to ``<project>``.  The
    manifest is configuration read on the driver; the datasets it names are
    read by Spark.
    """
    with open(path, encoding="utf-8") as fh:
        doc = json.load(fh)
    entries = doc.get("datasets", [])
    if not entries:
        raise ValueError("no datasets found in manifest")
    root = os.path.dirname(os.path.dirname(os.path.abspath(path)))
    specs = []
    for entry in entries:
        source = str(entry.get("source", "csv")).lower()
        if source not in SOURCE_TYPES:
            raise ValueError(f"unsupported source type: {source}")
        target = entry.get("path") or entry.get("database_path")
        if target and "://" not in target and not os.path.isabs(target):
            target = os.path.join(root, target)
        specs.append(
            DatasetSpec(
                name=entry.get("name", "dataset"),
                source=source,
                path=target,
                url=entry.get("url"),
                query=entry.get("query"),
                column_map=dict(entry.get("column_map") or {}),
                order=entry.get("order"),
            )
        )
    return specs


def load_dataset(spark: SparkSession, spec: DatasetSpec) -> DataFrame:
    """Load one manifest dataset; an unknown source type raises."""
    source = (spec.source or "csv").lower()
    if source == "frame":
        if spec.frame is None:
            raise ValueError(f"dataset '{spec.name}' has no frame")
        return spec.frame
    if source == "parquet":
        return spark.read.parquet(spec.path)
    if source == "csv":
        from panelcast.sources.csv import read_csv

        return read_csv(spark, spec.path, **spec.options)
    if source == "jdbc":
        from panelcast.sources.jdbc import read_query

        return read_query(spark, spec.url, spec.query, name=spec.name, **spec.options)
    raise ValueError(f"unsupported source type: {spec.source}")


def run_manifest(
    spark: SparkSession,
    specs: list[DatasetSpec],
    out_dir: str | None = None,
    approx: bool = False,
    fold_case: bool = False,
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Clean every dataset of the manifest and profile it.

    Returns the cleaned datasets by name and the quality table (one row per
    dataset).  With ``out_dir`` each cleaned dataset is written to
    ``<out_dir>/<name>_clean`` and read back from there.  ``fold_case`` makes
    keys that differ in case alone one key.
    """
    if not specs:
        raise ValueError("no datasets found in manifest")
    for spec in specs:
        if (spec.source or "csv").lower() not in SOURCE_TYPES:
            raise ValueError(f"unsupported source type: {spec.source}")
    cleaned: dict[str, DataFrame] = {}
    profiles = []
    for spec in specs:
        raw = load_dataset(spark, spec)
        if spec.column_map:
            raw = apply_column_map(raw, spec.column_map)
        order = spec.order
        source = raw
        if order is None and (spec.source or "csv").lower() == "csv":
            # File order for keep-first.  Tasks take large files first, so a row
            # id alone orders the rows of one split only.
            place = (F.col("_metadata.file_path"), F.col("_metadata.file_block_start"))
            source = raw.withColumn(FILE_ORDER, F.struct(*place, F.monotonically_increasing_id().alias("row")))
            order = FILE_ORDER
        clean = clean_dataset(source, order=order, approx=approx, fold_case=fold_case)
        if FILE_ORDER in clean.columns:
            clean = clean.drop(FILE_ORDER)
        if out_dir is not None:
            clean = write_table(clean, f"{out_dir.rstrip('/')}/{spec.name}_clean")
        cleaned[spec.name] = clean
        profiles.append(quality_profile(raw, clean, spec.name))
    quality = reduce(DataFrame.unionByName, profiles)
    return cleaned, quality

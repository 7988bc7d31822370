"""Where jobs keep their tables, plus size-checked broadcast joins.

Intermediate and output tables are written under the shared folder named by
``spark.checkpoint.dir``, which is read from the session.  Only a local-mode
session without that setting gets a fresh scratch folder of its own; a
cluster session without it is refused, since a machine-local folder would
not survive the loss of an executor.
"""

from __future__ import annotations

import os
import tempfile
import threading
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOCK = threading.Lock()
_LOCAL_ROOTS: dict[str, str] = {}

def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir``; a local-mode session without it gets its
    own scratch folder once, set as the checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by all executors"
        )
    app = spark.sparkContext.applicationId
    with _LOCK:
        if app not in _LOCAL_ROOTS:
            _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="panelcast-")
            spark.sparkContext.setCheckpointDir(os.path.join(_LOCAL_ROOTS[app], "rdd"))
        return _LOCAL_ROOTS[app]


def table_path(spark: SparkSession, *parts: str) -> str:
    """Path of a named table under the job folder ``<checkpoint root>/panelcast``."""
    return "/".join([checkpoint_root(spark), "panelcast", *parts])


def new_table_path(spark: SparkSession, *parts: str) -> str:
    """Unused path for one writing of a named table.

    Results already handed out stay readable when their job runs again, and
    sessions that share the folder do not meet.
    """
    return table_path(spark, *parts, uuid.uuid4().hex)


def write_table(df: DataFrame, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """Write ``df`` to ``path`` (replacing the previous run's table) and read it back.

    Reading the written files back cuts the lineage, so a lost executor only
    re-runs the tasks after this point.
    """
    df.write.mode("overwrite").format(fmt).options(**options).save(path)
    return df.sparkSession.read.format(fmt).options(**options).load(path)


_WRITTEN: dict[tuple[str, str, str, str], str] = {}


def input_fingerprint(spark: SparkSession, folder: str) -> str:
    """Changes when any Parquet file in ``folder`` is added, removed or replaced.

    Sums a hash of every file's path, size and time of change; contents are not read.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
        .load(folder).select(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)").alias("h"))
    )
    n, total = files.agg(F.count("h"), F.sum("h")).first()
    return f"{n}:{total}"


def reuse_table(spark: SparkSession, folder: str, name: str, path: str, build) -> DataFrame:
    """Table ``name`` derived from the landed tables in ``folder``, written once per session and input.

    ``build(spark, folder)`` returns the (lazy) table; the first call writes
    it to ``path``, later calls in the same session read the written table
    until a file in ``folder`` changes.
    """
    key = (spark.sparkContext.applicationId, folder, input_fingerprint(spark, folder), name)
    if key in _WRITTEN:
        try:
            return spark.read.parquet(_WRITTEN[key])
        except AnalysisException:
            del _WRITTEN[key]
    df = write_table(build(spark, folder), path)
    _WRITTEN[key] = path
    return df


def remember_table(spark: SparkSession, folder: str, name: str, df: DataFrame, path: str) -> DataFrame:
    """Record ``df``, just written at ``path``, as the session's current ``name`` for ``folder``."""
    _WRITTEN[spark.sparkContext.applicationId, folder, input_fingerprint(spark, folder), name] = path
    return df


def materialize(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into ``spark.checkpoint.dir``; keeps the partitioning."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join a large table to a small dimension table.

    No broadcast is forced: Spark broadcasts ``small`` only when its plan
    statistics (file sizes for scans, upper bounds above them) fall under
    ``spark.sql.autoBroadcastJoinThreshold``, and AQE re-checks the runtime
    size of shuffled sides.  A side past the bound gets a shuffle join, with
    AQE splitting skewed partitions, so nothing unbounded is broadcast.
    """
    return big.join(small, on, how)

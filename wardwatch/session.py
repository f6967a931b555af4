"""Spark session utilities and shared storage for intermediate results."""

import io
import json
import logging
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardwatch.sources.folders import HadoopFileSystem

LIBRARY_ARCHIVE = "wardwatch-code.zip"

log = logging.getLogger(__name__)
_ship_library_lock = threading.Lock()


def build_session(app_name: str = "wardwatch") -> SparkSession:
    """Build a session for the CLI. Master, memory and partition counts are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors reach: ``spark.checkpoint.dir``, or a temporary one in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can read and write."
            )
        shared_dir = tempfile.mkdtemp(prefix="wardwatch-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    path = f"{get_shared_folder(spark)}/wardwatch/{prefix}-{uuid.uuid4().hex}"
    log.info("Writing to %s", path)
    return path


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so that it survives executor loss."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def materialize_as_parquet(frame: DataFrame, prefix: str) -> DataFrame:
    """Like :func:`materialize`, but use Parquet for smaller files, column pruning and predicate pushdown.

    Spark then plans with the table's actual size instead of the upstream plan's estimate. Use this for iterative joins.
    """
    path = new_scratch_path(frame.sparkSession, prefix)
    frame.write.parquet(path, compression="zstd")
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors so that Python workers can import it without installing it."""
    package_dir = Path(__file__).parent
    with _ship_library_lock:
        if not package_dir.is_dir() or any(
            name.endswith(LIBRARY_ARCHIVE) for name in spark.sparkContext.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(
            buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
        ) as archive:
            for module in package_dir.rglob("*.py"):
                archive.write(module, module.relative_to(package_dir.parent))
        path = f"{new_scratch_path(spark, 'code')}/{LIBRARY_ARCHIVE}"
        HadoopFileSystem(spark, path).write_bytes(path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across actions and unpersist it on exit. Lost partitions are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def from_records(spark: SparkSession, records: list[dict], schema: str) -> DataFrame:
    """Create a DataFrame from a small list of JSON-serialisable records. Missing keys become null."""
    parsed = F.from_json(
        F.lit(json.dumps(records)), f"array<struct<{schema}>>", {"mode": "FAILFAST"}
    )
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def run_concurrently[T, R](
    spark: SparkSession,
    func: Callable[[T], R],
    items: Iterable[T],
    max_workers: int = 8,
) -> list[R]:
    """Run independent Spark actions in a thread pool so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)

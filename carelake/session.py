"""Spark session setup, shared scratch space and concurrent actions."""

import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from carelake.sources.files import HadoopFileSystem

Item = TypeVar("Item")
Result = TypeVar("Result")

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Streaming state grows with the number of keys, so store it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording the Python call site of every column costs more than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_scratch_roots: dict[tuple[str, str], str] = {}
_shipped_app_ids: set[str] = set()
_scratch_lock = threading.RLock()
_scope_root: ContextVar[str | None] = ContextVar("scope_root", default=None)


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the library defaults. If omitted, ``master`` comes from spark-submit."""
    builder = SparkSession.builder.appName("carelake")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(options or {})}).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``.

    It also becomes the context's checkpoint folder if there is none yet. Only a local session
    may leave the setting out; it then gets a temporary folder, which goes when it ends.
    """
    context = spark.sparkContext
    with _scratch_lock:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if context.getCheckpointDir() is None:
            if not configured_dir and not context.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder shared by all executors"
                )
            temp_dir = f"file:{tempfile.gettempdir()}"
            context.setCheckpointDir(
                configured_dir
                or HadoopFileSystem(spark).make_temporary_folder(temp_dir)
            )
        return configured_dir or context.getCheckpointDir()


def _get_scratch_root(spark: SparkSession) -> str:
    with _scratch_lock:
        checkpoint_dir = get_checkpoint_dir(spark)
        cache_key = (spark.sparkContext.applicationId, checkpoint_dir)
        if cache_key not in _scratch_roots:
            _scratch_roots[cache_key] = HadoopFileSystem(spark).make_temporary_folder(
                checkpoint_dir
            )
        return _scratch_roots[cache_key]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's scratch directory, which is deleted on exit."""
    return (
        f"{_scope_root.get() or _get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit, so long-running streams do not accumulate them."""
    with HadoopFileSystem(spark).short_lived_folder(_get_scratch_root(spark)) as folder:
        token = _scope_root.set(folder)
        try:
            yield
        finally:
            _scope_root.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared scratch space as Parquet and read them back.

    This truncates the lineage and tolerates executor loss. Unlike a checkpoint, the result
    supports column pruning and provides size statistics to the planner.
    """
    spark = rows.sparkSession
    folder = new_scratch_path(spark, "rows")
    rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors so Python workers can import it without installing it."""
    context = spark.sparkContext
    package_dir = Path(__file__).parent
    with _scratch_lock:
        # A package running from an archive was already distributed when the job was submitted.
        if context.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        archive_path = (
            f"{_get_scratch_root(spark)}/{package_dir.name}-{uuid.uuid4().hex}.zip"
        )
        HadoopFileSystem(spark).create(archive_path, buffer.getvalue())
        context.addPyFile(archive_path)
        _shipped_app_ids.add(context.applicationId)


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently to improve cluster utilization."""
    items = list(items)
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]

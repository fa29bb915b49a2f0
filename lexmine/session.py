"""SparkSession setup and management of the shared directory for intermediate results."""

import atexit
import io
import posixpath
import re
import shutil
import tempfile
import weakref
import zipfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from lexmine.sources.folders import ScratchDirectory

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# These settings only reduce run time and disk usage; they do not affect results.
RECOMMENDED_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
}

_cleanup_callbacks: ContextVar[list[Callable[[], None]] | None] = ContextVar(
    "scoped_removals", default=None
)
_contexts_with_package: weakref.WeakSet = weakref.WeakSet()


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, extended or overridden by ``config``."""
    builder = SparkSession.builder.appName("lexmine").config(
        map={**RECOMMENDED_CONFIG, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """This session's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave the setting out; it gets a temporary folder that
    lasts as long as the process.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    current_dir = sc.getCheckpointDir()
    if current_dir is None or (
        configured_dir and not _is_in_directory(current_dir, configured_dir)
    ):
        checkpoint_dir = configured_dir or _create_temp_dir(sc.master)
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique, unused path in the shared directory."""
    return ScratchDirectory(spark, get_shared_dir(spark), f"{name}-").path


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss.

    Upstream shuffle files are released immediately rather than at a later garbage collection.
    """
    get_shared_dir(df.sparkSession)
    checkpointed_df = df.checkpoint()
    df._jdf.queryExecution().toRdd().cleanShuffleDependencies(False)
    if (callbacks := _cleanup_callbacks.get()) is not None:
        cleaner = df.sparkSession.sparkContext._jsc.sc().cleaner()
        if cleaner.isDefined():
            callbacks.append(
                partial(
                    cleaner.get().doCleanCheckpoint,
                    checkpointed_df._jdf.logicalPlan().rdd().id(),
                )
            )
    return checkpointed_df


def materialize_table(
    df: DataFrame, config: Mapping[str, str] | None = None
) -> DataFrame:
    """Like ``materialize``, but write Parquet to enable predicate pushdown and reset Spark's size estimates.

    Args:
        config: Spark config overrides that apply only to this computation.
    """
    spark = df.sparkSession
    scratch_dir = ScratchDirectory(spark, get_shared_dir(spark), "table-")
    if (callbacks := _cleanup_callbacks.get()) is not None:
        callbacks.append(scratch_dir.remove)
    (_with_isolated_config(df, config) if config else df).write.parquet(
        scratch_dir.path
    )
    return spark.read.schema(df.schema).parquet(scratch_dir.path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete all data this thread materialized in the block. Results must be written before then."""
    callbacks: list[Callable[[], None]] = []
    token = _cleanup_callbacks.set(callbacks)
    try:
        yield
    finally:
        _cleanup_callbacks.reset(token)
        for callback in callbacks:
            callback()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to executors, unless it runs from an archive already shipped with ``--py-files``."""
    package_dir = Path(__file__).parent
    if spark.sparkContext in _contexts_with_package or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    scratch_dir = ScratchDirectory(spark, get_shared_dir(spark), "code-")
    scratch_dir.publish(f"{scratch_dir.name}.zip", buffer.getvalue())
    spark.sparkContext.addPyFile(f"{scratch_dir.path}/{scratch_dir.name}.zip")
    _contexts_with_package.add(spark.sparkContext)


def _with_isolated_config(df: DataFrame, config: Mapping[str, str]) -> DataFrame:
    """Bind the logical plan to a cloned session so that ``config`` does not affect other queries or threads."""
    spark = df.sparkSession
    cloned_session = spark._jsparkSession.cloneSession()
    for key, value in config.items():
        cloned_session.conf().set(key, value)
    jdf = spark._jvm.org.apache.spark.sql.classic.Dataset(
        cloned_session, df._jdf.logicalPlan(), df._jdf.encoder()
    )
    return DataFrame(jdf, spark)


def _is_in_directory(path: str, directory: str) -> bool:
    return posixpath.dirname(path).endswith(
        posixpath.normpath(urlparse(directory).path).strip("./")
    )


def _create_temp_dir(master: str) -> str:
    if not re.fullmatch(r"local(\[.*\])?", master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="lexmine-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir

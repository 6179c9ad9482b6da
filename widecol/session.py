"""Session settings and shared output folders.

Jobs that write (tables, quarantines, text exports, stream checkpoints) put
their output under the cluster's shared checkpoint folder, read from the
session (``spark.checkpoint.dir``). Only a local-mode session without that
setting gets a fresh temporary folder, so tests and single-machine runs work
without configuration; a cluster session without it is an error, because a
machine-local folder is not visible to executors.
"""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
#: Whether Spark removes the shuffle files of a query as soon as it ends.
CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Stages written since the innermost open ``short_lived_stages``, with their folders.
_written: ContextVar[list | None] = ContextVar("_written", default=None)
#: Applications whose workers already have the package.
_shipped: set[str] = set()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Falls back to a new temporary folder (registered as the checkpoint
    folder) only for ``local`` masters.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; widecol needs a shared folder for its outputs on a cluster"
        )
    root = tempfile.mkdtemp(prefix="widecol-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def output_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared root."""
    return f"{checkpoint_root(spark)}/widecol/{job}-{uuid.uuid4().hex[:12]}"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries that end inside leave no shuffle files.

    Otherwise these stay until the driver collects garbage, and the disks of a
    job of many steps hold the shuffles of all of them.
    """
    before = spark.conf.get(CLEANUP_CONF, None)
    spark.conf.set(CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.unset(CLEANUP_CONF) if before is None else spark.conf.set(CLEANUP_CONF, before)


def stage(df, name: str):
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    Later steps then start from files that outlive any executor, and the
    optimizer knows their size.
    """
    path = output_dir(df.sparkSession, name)
    with shuffles_removed(df.sparkSession):
        df.write.option("compression", "zstd").parquet(path)
    staged = df.sparkSession.read.schema(df.schema).parquet(path)
    if (written := _written.get()) is not None:
        written.append((path, staged))
    return staged


@contextmanager
def short_lived_stages(spark: SparkSession) -> Iterator[Callable]:
    """Remove the stages that are written inside once it ends, except for those given to the function it yields.

    Only for steps whose results are staged themselves: what is left must not read a removed stage.
    """
    kept, written = [], []
    outer = _written.get()
    mark = _written.set(written)
    try:
        yield kept.append
    finally:
        _written.reset(mark)
    for path, staged in written:
        if not any(staged is x for x in kept):
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
        elif outer is not None:
            outer.append((path, staged))


#: Rows that one task of a sort or a layout takes, about.
TASK_ROWS = 500_000


def task_count(df, rows_per_task: int | None = None) -> int:
    """How many tasks the rows of ``df`` need, so that tasks stay equally large however much data there is.

    ``df`` is counted, which costs little for stored tables: Parquet keeps its row counts.
    """
    return max(1, -(-df.count() // (rows_per_task or TASK_ROWS)))


def ship_package(spark: SparkSession) -> None:
    """Let Python workers import this package, wherever it lies on the driver.

    The package is zipped and handed to Spark once per application, as
    ``--py-files`` would do.
    """
    context = spark.sparkContext
    if context.applicationId in _shipped:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="widecol-package-"), "widecol")
    context.addPyFile(shutil.make_archive(target, "zip", os.path.dirname(package), os.path.basename(package)))
    _shipped.add(context.applicationId)


def enable_legacy_charsets(spark: SparkSession) -> None:
    """Let ``decode``/``encode`` accept every JVM charset (GB2312, GBK, ...) and replace malformed bytes.

    Without these settings Spark restricts the functions to a short list of
    Unicode charsets and stops at the first malformed byte. They are read when
    the plan is analysed and when it runs, so they stay set for the session.
    """
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    spark.conf.set("spark.sql.legacy.codingErrorAction", "true")


def table_path(data_dir: str, name: str) -> str:
    """Location of input table ``name`` inside ``data_dir`` (one Parquet file or folder)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str):
    """Read input table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))

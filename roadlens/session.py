"""Session helpers: building a session and locating the shared work folder.

Jobs write their durable outputs (typed tables, rejects, models, stream state)
below the folder the cluster names in ``spark.checkpoint.dir``. That folder is on
shared storage on a cluster, so outputs survive the loss of any executor.
"""

from __future__ import annotations

import hashlib
import posixpath
import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark.sql import SparkSession
from pyspark.util import inheritable_thread_target

T = TypeVar("T")

CHECKPOINT_CONF = "spark.checkpoint.dir"
WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


def build_session(master: str = "local[*]", app_name: str = "roadlens",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session with adaptive execution on and the UI off.

    On a cluster, leave ``master`` to the launcher and size shuffle partitions to the data.
    """
    b = (SparkSession.builder.master(master).appName(app_name)
         .config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false")
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
         .config("spark.sql.adaptive.skewJoin.enabled", "true")
         .config("spark.sql.session.timeZone", "UTC"))
    if shuffle_partitions is not None:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster it must be set: a machine-local default would not survive the loss
    of the machine. Only a local-mode session with no setting gets a fresh scratch
    folder, which is then recorded in the session so every job of the run shares it.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; set it to a shared folder before running jobs"
            )
        root = tempfile.mkdtemp(prefix="roadlens-")
        spark.conf.set(CHECKPOINT_CONF, root)
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """Path of a job output below the shared folder, e.g. ``work_path(spark, "extract", "accidents")``."""
    return posixpath.join(checkpoint_root(spark), "roadlens", *parts)


def input_tag(*paths: str) -> str:
    """Short stable tag of the inputs, so results of different inputs never mix."""
    return hashlib.sha1("|".join(paths).encode()).hexdigest()[:12]


def run_jobs(*jobs: Callable[[], T], max_workers: int | None = None) -> list[T]:
    """Run independent Spark actions (writes, fits) as concurrent jobs; results in order.

    Spark schedules jobs submitted from several threads side by side, so actions whose
    stages cannot fill the cluster on their own (a small table, one-task inputs) share
    it instead of queueing. The threads inherit the caller's job properties.
    """
    if len(jobs) == 1:
        return [jobs[0]()]
    # Worker threads have no active session of their own; fall back to the running one.
    active = SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()
    wrap = inheritable_thread_target(active)
    with ThreadPoolExecutor(max_workers=max_workers or len(jobs)) as pool:
        futures = [pool.submit(wrap(job)) for job in jobs]
        return [f.result() for f in futures]


@contextmanager
def open_writers(spark: SparkSession, partitions: int) -> Iterator[None]:
    """A task that writes up to so many partitions keeps a file open for each, instead of first sorting all its rows in memory."""
    before = spark.conf.get(WRITERS_CONF, "0")
    spark.conf.set(WRITERS_CONF, str(partitions))
    try:
        yield
    finally:
        spark.conf.set(WRITERS_CONF, before)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write below the shared folder; return the folder in use."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    path = posixpath.join(checkpoint_root(spark), "rdd")
    spark.sparkContext.setCheckpointDir(path)
    return path

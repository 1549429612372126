"""Session helpers: a tuned local session for tests and the scratch-folder rule.

Library jobs never invent machine-local folders on a cluster. Every folder a
job needs (sink tables, streaming checkpoints, exports) lives under the shared
folder named by ``spark.checkpoint.dir``. Only when that setting is missing and
Spark runs in local mode does :func:`scratch_root` create a temporary folder and
record it as the session's checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[8]", app: str = "rowledger", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are designed for."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for this session's job output and checkpoints.

    Read from ``spark.checkpoint.dir``; when unset in local mode a temporary
    folder is created and set as the session's checkpoint folder. On a cluster an unset value is an error, since a
    machine-local folder would not be visible to the executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            root = jdir.get()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "(for example an HDFS or object-store folder) before running jobs"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="rowledger-"))
        root = spark.sparkContext._jsc.sc().getCheckpointDir().get()
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder name under :func:`scratch_root` for one run of a job.

    The folder is not created here; the writer that fills it creates it.
    """
    root = scratch_root(spark)
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def run_concurrently(spark: SparkSession, fn, items, workers: int | None = None) -> list:
    """Apply ``fn`` to every item from a pool of driver threads, results in input order.

    Used to submit many small, independent Spark jobs (one per load request)
    at once so the cluster stays busy. Every call runs through PySpark's
    ``inheritable_thread_target``, so each thread gets its own copy of the
    JVM-side local properties rather than sharing one map with other threads,
    and each thread makes the session active on its JVM side, which formats
    registered with the session need.
    """
    from concurrent.futures import ThreadPoolExecutor

    from pyspark import inheritable_thread_target

    items = list(items)
    if not items:
        return []
    jvm_session = spark._jsparkSession
    session_cls = spark._jvm.org.apache.spark.sql.SparkSession

    @inheritable_thread_target(spark)
    def call(item):
        session_cls.setActiveSession(jvm_session)
        return fn(item)

    width = workers or max(spark.sparkContext.defaultParallelism, 1)
    with ThreadPoolExecutor(max_workers=min(width, len(items))) as pool:
        return list(pool.map(call, items))

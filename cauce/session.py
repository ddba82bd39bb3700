"""Session settings and shared-storage folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app: str = "cauce", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Get or create a session with adaptive execution on and the UI off.

    On a cluster the master and resources come from ``spark-submit``; ``master`` is for local runs.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables, also made the context's checkpoint
    directory so that ``DataFrame.checkpoint()`` can write there.

    It is the session's ``spark.checkpoint.dir`` (or the context's checkpoint dir). Only a local
    session with neither set gets a fresh temporary folder, because on a cluster every executor must
    see the same path.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
        # The setting is fixed when the session starts, so only the context's directory is set;
        # later calls find it through getCheckpointDir().
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cauce-"))
        return sc.getCheckpointDir().rstrip("/")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused path under :func:`work_root`, unique per call."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex}"


def stable_folder(spark: SparkSession, label: str, *parts: object) -> str:
    """A path under :func:`work_root` that is the same for the same job and inputs.

    Restartable jobs keep their checkpoints here, so that a rerun finds the work of a stopped run.
    """
    import hashlib

    digest = hashlib.sha1("\x1f".join(map(str, parts)).encode()).hexdigest()[:16]
    return f"{work_root(spark)}/{label}-{digest}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, through the Hadoop file system so any storage works."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def files_state(spark: SparkSession, path: str) -> list[str]:
    """Name, size and modification time of every file under ``path``: equal as long as nothing changed."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    found, files = [], p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(p, True)
    while files.hasNext():
        file = files.next()
        found.append(f"{file.getPath()}:{file.getLen()}:{file.getModificationTime()}")
    return sorted(found)


def create_marker(spark: SparkSession, path: str, text: str = "") -> bool:
    """Create a small marker file once (for example a commit record) through the Hadoop file
    system. Returns False, and changes nothing, when the file already exists."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    if fs.exists(p):
        return False
    try:
        out = fs.create(p, False)
    except Exception as exc:  # another writer created it first
        if "AlreadyExists" in type(exc).__name__ or "already exists" in str(exc):
            return False
        raise
    out.write(bytearray(text.encode()))
    out.close()
    return True


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of ``folder`` (empty if it does not exist)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(folder)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p))


def read_marker(spark: SparkSession, path: str) -> str | None:
    """Text of a marker file, or None if it does not exist (read through the Hadoop file system)."""
    if not path_exists(spark, path):
        return None
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    stream = p.getFileSystem(conf).open(p)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()

"""Session-level helpers: shared scratch folders, file-system calls, sessions.

Scratch data (staging of upserts, stream checkpoints, default job outputs)
goes under the shared folder the cluster names in ``spark.checkpoint.dir``,
never under a machine-local temporary folder, so that it survives the loss of
any one executor.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured for the session."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise ValueError("spark.checkpoint.dir is not set; set it to a shared folder or pass a folder explicitly")
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/martlane-{name}-{uuid.uuid4().hex[:12]}"


def fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (staging output)."""
    fs, hpath = fs_and_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def move_if_absent(spark: SparkSession, source: str, target: str) -> bool:
    """Rename the folder ``source`` to ``target`` unless that exists; return whether it was moved."""
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    _, source_path = fs_and_path(spark, source)
    _, target_path = fs_and_path(spark, target)
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target_path.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    options = gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    try:
        files.rename(source_path, target_path, options)
    except Py4JJavaError as e:
        if "FileAlreadyExistsException" in e.java_exception.getClass().getName():
            return False
        raise
    return True


def first_lines(spark: SparkSession, files: list[str]) -> dict[str, str]:
    """The first line of each text file; nothing more of the files is read."""
    jvm = spark.sparkContext._jvm

    def first_line(path: str) -> str:
        fs, hpath = fs_and_path(spark, path)
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(hpath), "UTF-8"), 4096)
        try:
            return reader.readLine() or ""
        finally:
            reader.close()

    with ThreadPoolExecutor(16) as pool:
        return dict(zip(files, pool.map(first_line, files), strict=True))


def list_files(spark: SparkSession, path: str, suffix: str = "") -> list[str]:
    """Data files directly under a folder (names starting with '_' or '.' skipped)."""
    fs, hpath = fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isFile() and not name.startswith(("_", ".")) and name.endswith(suffix):
            out.append(str(status.getPath()))
    return out


# Rows take up to thirty times the memory of their compressed form, and a task often holds them more than once.
COMPRESSED_PER_TASK = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m", "spark.sql.files.maxPartitionBytes": "16m"}


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Bytes of all files under ``path``; 0 if there is no such folder."""
    fs, hpath = fs_and_path(spark, path)
    return fs.getContentSummary(hpath).getLength() if fs.exists(hpath) else 0


def sized_session(spark: SparkSession, tasks: int) -> SparkSession:
    """A session for tables that need ``tasks`` tasks; ``spark`` itself if one is enough.

    It has the settings of ``spark``, but at least so many shuffle partitions, and reads
    and merges no more into one task than fits in memory however large the tables are.
    """
    if tasks <= 1:
        return spark
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, value)
    name = "spark.sql.shuffle.partitions"
    session.conf.set(name, str(max(tasks, int(spark.conf.get(name)))))
    for key, value in COMPRESSED_PER_TASK.items():
        session.conf.set(key, value)
    return session


def build_session(app_name: str = "martlane", master: str | None = None, shuffle_partitions: int | None = None) -> SparkSession:
    """A session with the settings these jobs are designed for.

    Adaptive execution re-plans joins from runtime sizes (broadcasting only
    what is measured small), coalesces small shuffle partitions and splits
    skewed ones. On a cluster, size ``spark.sql.shuffle.partitions`` to the
    data (about 128-256 MB of shuffle per partition) and let AQE coalesce.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    b = (
        b.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b.getOrCreate()

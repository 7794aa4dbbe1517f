"""Session settings and the shared working folder.

Jobs that write intermediate tables or cut lineage use the folder the cluster
names in ``spark.checkpoint.dir``.  Only when a session has none (a laptop, a
test) is a fresh private folder created and registered.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, registering a private one only when none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get(CHECKPOINT_KEY, None) or sc.getConf().get(CHECKPOINT_KEY, None)
    if not configured:
        configured = tempfile.mkdtemp(prefix="recallspark-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def _shared_base(spark: SparkSession) -> str:
    conf = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getConf().get(CHECKPOINT_KEY, None)
    if conf:
        return conf.rstrip("/")
    root = checkpoint_root(spark)
    # setCheckpointDir adds a random subfolder; keep our folders beside it.
    return root.rsplit("/", 1)[0] if "/" in root else root


def new_workspace(spark: SparkSession, name: str) -> str:
    """The path of a fresh folder for one run, inside the shared checkpoint area; Spark's writers create it."""
    return f"{_shared_base(spark)}/recallspark/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """A ``file:`` URI as a plain path (for the few helpers that use the local file API)."""
    if path.startswith("file://"):
        return path[len("file://") :]
    if path.startswith("file:"):
        return path[len("file:") :]
    return path


def build_session(master: str = "local[*]", app: str = "recallspark", **conf: str) -> SparkSession:
    """A session with the settings the library is tuned for (AQE on, UTC, Arrow, no UI)."""
    os.environ.setdefault("OPENBLAS_NUM_THREADS", "1")
    os.environ.setdefault("OMP_NUM_THREADS", "1")
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.executorEnv.OPENBLAS_NUM_THREADS", "1")
        .config("spark.executorEnv.OMP_NUM_THREADS", "1")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the cluster's Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder, with its parents, unless it exists."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hpath)


def folder_depth(spark: SparkSession, path: str) -> int:
    """How many names lead from the root of its file system to a folder, relative paths resolved."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return int(hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(hpath).depth())


def list_file_names(spark: SparkSession, folder: str, glob: str = "*") -> list[str]:
    """Names of the files directly inside ``folder`` matching ``glob`` (a metadata listing)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    statuses = fs.globStatus(jvm.org.apache.hadoop.fs.Path(folder.rstrip("/") + "/" + glob))
    return sorted(st.getPath().getName() for st in (statuses or []) if st.isFile())


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of the session's cluster.

    Operators that run Python code on executors call this once per
    SparkContext; it zips the package and adds it with ``addPyFile`` (what
    ``--py-files`` does), so executors need no separate installation.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    package = Path(__file__).resolve().parent
    folder = tempfile.mkdtemp(prefix="recallspark-pkg-")
    archive = os.path.join(folder, "recallspark.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for path in package.rglob("*"):
            if path.is_file() and "__pycache__" not in path.parts:
                zf.write(path, Path(package.name) / path.relative_to(package))
    sc.addPyFile(archive)
    _SHIPPED.add(key)

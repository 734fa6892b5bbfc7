"""Where stored tables, models and stream checkpoints live.

Everything the library writes goes below the shared folder the cluster names in
``spark.checkpoint.dir``. When the session names none (a local run), a fresh
folder is created once per process and set as the checkpoint directory.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import threading
import uuid
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import SparkSession

_LOCAL_ROOT: str | None = None

# Layout version of stored tables and models; a new version never reuses
# artifacts written under an older one.
STORE_VERSION = "2"

_BUILD_LOCKS: defaultdict[str, threading.RLock] = defaultdict(threading.RLock)
_LOCKS_GUARD = threading.Lock()


def build_lock(path: str) -> threading.RLock:
    """A per-path lock, so that jobs run from several threads build a stored
    table or model once instead of writing it concurrently."""
    with _LOCKS_GUARD:
        return _BUILD_LOCKS[path]


def work_dir(spark: SparkSession) -> str:
    """Shared base folder for this library's stored tables and models."""
    global _LOCAL_ROOT
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/") + "/ticketlens"
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/") + "/ticketlens"
    if _LOCAL_ROOT is None:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        _LOCAL_ROOT = tempfile.mkdtemp(prefix="ticketlens-")
        spark.sparkContext.setCheckpointDir(os.path.join(_LOCAL_ROOT, "checkpoints"))
    return _LOCAL_ROOT


def source_key(*parts: object) -> str:
    """Short stable name for a set of inputs, used to separate stored tables."""
    text = "|".join(str(p) for p in parts)
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:16]


def _input_state(spark: SparkSession, source: str, tables: Sequence[str]) -> str:
    """Sizes and times of the named input tables; another text once any is rewritten."""
    state = []
    for name in sorted(tables):
        fs, path = _fs_path(spark, f"{source}/{name}.parquet")
        if fs.exists(path):
            state.append((name, fs.getFileStatus(path).getModificationTime(), fs.getContentSummary(path).getLength()))
    return repr(state)


def dataset_dir(spark: SparkSession, source: str, tables: Sequence[str]) -> str:
    """Folder for what is derived from the named tables of one input folder.

    New or corrected tables give another folder, so nothing stale is reused; changes
    to the folder's other tables leave it as it is.
    """
    name = os.path.basename(os.path.normpath(source)) or "data"
    return f"{work_dir(spark)}/{name}-{source_key(os.path.abspath(source), ','.join(sorted(tables)), _input_state(spark, source, tables), STORE_VERSION)}"


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the work folder (for one run's output)."""
    return f"{work_dir(spark)}/runs/{label}-{uuid.uuid4().hex}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when the path exists on the cluster's file system."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def on_local_disk(spark: SparkSession, path: str) -> bool:
    """True when the path belongs to the machine's own file system."""
    return _fs_path(spark, path)[0].getUri().getScheme() == "file"


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")

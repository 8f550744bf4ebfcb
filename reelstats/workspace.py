"""Locations for the tables that jobs write.

Jobs write their outputs and intermediate tables under the shared folder that
the cluster names in ``spark.checkpoint.dir``. Only when that setting is unset
(a local session, as in tests) does the library create a private folder and
register it as the checkpoint directory.
"""

import hashlib
import os
import tempfile
from urllib.parse import urlsplit

from pyspark.sql import SparkSession


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") and not path.startswith("file://") else path


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, set up locally when unset."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not path:
        path = tempfile.mkdtemp(prefix="reelstats-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A stable folder for one job's tables under the shared folder."""
    return os.path.join(shared_dir(spark), "reelstats", *parts)


def source_key(path: str) -> str:
    """A short stable name for an input location, so state of different inputs never mixes."""
    return hashlib.sha1(normalise(path).encode("utf-8")).hexdigest()[:16]


def is_local_path(path: str) -> bool:
    return "://" not in path or path.startswith("file://")


def normalise(path: str) -> str:
    """Absolute form of a path for overlap checks."""
    p = path
    if p.startswith("file://"):
        p = p[len("file://"):]
    p = _strip_scheme(p)
    if is_local_path(p):
        p = os.path.realpath(os.path.abspath(p))
    return p.rstrip("/")


# File systems whose one name for a host may stand for another: a name service for its server, or none for the default.
_ONE_STORE = ("hdfs", "viewfs", "webhdfs", "swebhdfs")


def _may_share_store(a: str, b: str) -> bool:
    """Whether two addresses can lie in one store. Paths without a scheme belong to the cluster's default one."""
    (scheme_a, host_a), (scheme_b, host_b) = ((u.scheme.lower(), u.netloc) for u in map(urlsplit, (a, b)))
    if not scheme_a or not scheme_b:
        return True
    if scheme_a in _ONE_STORE and scheme_b in _ONE_STORE:
        return True
    # Stores such as S3 have several schemes for the same buckets: s3, s3a, s3n.
    return scheme_a[:2] == scheme_b[:2] and (host_a == host_b or not host_a or not host_b)


def overlaps(a: str, b: str) -> bool:
    """True when one path is, contains or lies inside the other, or may do so under another name of its store."""
    if not _may_share_store(a, b):
        return False
    a, b = (urlsplit(p).path.rstrip("/") if "://" in p and not is_local_path(p) else normalise(p) for p in (a, b))
    return a == b or a.startswith(b + "/") or b.startswith(a + "/")


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system the cluster uses for it."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def list_names(spark: SparkSession, path: str) -> list:
    """Names of the entries directly inside folder ``path`` (empty when it is missing)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def fingerprint(spark: SparkSession, path: str) -> str:
    """Changes whenever the files under ``path`` do: their size and latest change."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return "missing"
    files = fs.listStatus(p)
    return f"{total_bytes(spark, path)}-{max([f.getModificationTime() for f in files], default=0)}"


def total_bytes(spark: SparkSession, path: str) -> int:
    """Bytes stored under ``path`` (a file or a folder), 0 when it is missing."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return 0
    return int(fs.getContentSummary(p).getLength())

"""Session helpers: the shared work folder and shipping this package to executors."""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
import zipfile

from pyspark.sql import SparkSession

_shipped: set[str] = set()
_lock = threading.Lock()


def shared_dir(spark: SparkSession) -> str:
    """Folder on storage that every executor sees, taken from ``spark.checkpoint.dir``.

    Intermediate tables, streaming checkpoints and staged files live below it.
    On a local master with no such setting a private temporary folder is
    created and registered; on a cluster the setting is required, because a
    machine-local folder would not be visible to the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="docintake-"))
    return sc.getCheckpointDir().rstrip("/")


def work_path(spark: SparkSession, job: str) -> str:
    """A new folder for one piece of a job's output below :func:`shared_dir`.

    Every call names a folder no earlier call named, so a run never replaces
    or removes what another run stored; keeping or clearing old runs is left
    to the storage's own retention.
    """
    return f"{shared_dir(spark)}/docintake/{job}/{uuid.uuid4().hex}"


def run_path(spark: SparkSession, job: str, base: str) -> str:
    """A new folder for one run of ``job`` over the input folder ``base``."""
    return work_path(spark, f"{job}/{input_key(base)}")


def stored_path(spark: SparkSession, job: str, base: str) -> str:
    """The one place where ``job`` keeps its current result for the input folder ``base``, across sessions.

    It lies in the folder that ``spark.checkpoint.dir`` names; a session
    without that setting keeps results for as long as it lives.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or shared_dir(spark)
    return f"{root.rstrip('/')}/docintake-stored/{job}/{input_key(base)}"


def ship_package(spark: SparkSession) -> None:
    """Make ``docintake`` importable in the Python workers (once per context).

    Functions given to ``mapInArrow`` are pickled by reference to this
    package, so executors that did not install it receive a zip of it.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    with _lock:
        if key in _shipped:
            return
        pkg_dir = os.path.dirname(os.path.abspath(__file__))
        zip_dir = tempfile.mkdtemp(prefix="docintake-pkg-")
        zip_path = os.path.join(zip_dir, "docintake.zip")
        with zipfile.ZipFile(zip_path, "w", zipfile.ZIP_DEFLATED) as zf:
            for root, _dirs, files in os.walk(pkg_dir):
                if "__pycache__" in root:
                    continue
                for name in files:
                    if name.endswith((".py", ".sql")):
                        full = os.path.join(root, name)
                        rel = os.path.relpath(full, os.path.dirname(pkg_dir))
                        zf.write(full, rel)
        sc.addPyFile(zip_path)
        _shipped.add(key)


def input_key(base: str) -> str:
    """Short stable key of an input folder, so outputs of different inputs stay apart."""
    import hashlib

    return hashlib.sha256(base.rstrip("/").encode()).hexdigest()[:12]

"""Session-level settings shared by the jobs: shared work folder and Python shipping."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

_PACKAGE_DIR = os.path.dirname(os.path.abspath(__file__))


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name a shared file system folder.  A local
    session, as in tests, may leave it unset; a fresh local folder is created then and
    set, so that ``DataFrame.checkpoint`` and written intermediate tables work.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("Set spark.checkpoint.dir to a folder that the driver and all executors share.")
        configured = tempfile.mkdtemp(prefix="seqrec-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc._jsc.sc().getCheckpointDir().get()


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder for one job run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/seqrec-{name}-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession) -> None:
    """Make the ``seqrec`` package importable in Python workers (once per context).

    Python-side operators (Arrow batch functions) import ``seqrec`` inside the
    workers; the package is zipped and distributed with ``addPyFile``.
    """
    sc = spark.sparkContext
    if getattr(sc, "_seqrec_shipped", False):
        return
    folder = tempfile.mkdtemp(prefix="seqrec-pyfiles-")
    archive = os.path.join(folder, "seqrec.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, _, files in os.walk(_PACKAGE_DIR):
            if "__pycache__" in dirpath:
                continue
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(dirpath, f)
                    rel = os.path.relpath(full, os.path.dirname(_PACKAGE_DIR))
                    zf.write(full, rel)
    sc.addPyFile(archive)
    sc._seqrec_shipped = True

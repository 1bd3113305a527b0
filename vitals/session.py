"""Session settings shared by every job."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def ensure_utc(spark: SparkSession) -> None:
    """Dates and naive times in this package are UTC; pin the session zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the session (``spark.checkpoint.dir`` or the context's
    checkpoint directory).  Only when neither is set, as in local runs, a
    fresh local folder is created and registered.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = tempfile.mkdtemp(prefix="vitals-ckpt-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one job's output."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries made and run within it give up their shuffle files as soon as they end.

    Otherwise the files stay until the driver happens to collect garbage, and a job of
    many steps holds those of all of them at once.  For steps whose results are stored:
    a DataFrame that is run again has to shuffle again.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, True)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def ship_package(spark: SparkSession) -> None:
    """Make the ``vitals`` package importable by Python workers on every executor.

    The package's modules are zipped once per session and added with
    ``addPyFile``; jobs that run package code inside Python tasks call this.
    """
    import os
    import zipfile
    from pathlib import Path

    import vitals

    sc = spark.sparkContext
    if getattr(sc, "_vitals_shipped", False):
        return
    root = Path(vitals.__file__).parent
    target = os.path.join(tempfile.mkdtemp(prefix="vitals-pkg-"), "vitals.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for f in sorted(root.rglob("*")):
            if f.is_file() and f.suffix in (".py", ".sql"):
                zf.write(f, f.relative_to(root.parent))
    sc.addPyFile(target)
    sc._vitals_shipped = True

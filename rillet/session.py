"""Session settings the library relies on, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Runtime SQL settings every job assumes.  Times are formatted in UTC, JSON
# objects with a repeated key keep the last value (as common JSON parsers do),
# and adaptive execution re-plans joins and coalesces partitions at run time.
# Python workers get a few megabytes of rows at a time, since each batch is held
# several times on its way there and back.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs need; cheap and idempotent."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    The cluster names it in ``spark.checkpoint.dir``.  Where that is unset, a
    fresh folder under the warehouse is registered, which executors share too.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/work-{uuid.uuid4().hex[:12]}"
        spark.conf.set("spark.checkpoint.dir", path)
        try:
            spark.sparkContext.setCheckpointDir(path)
        except Exception:  # a remote session has no local SparkContext
            pass
    return path.rstrip("/")


def new_work_path(spark: SparkSession, name: str) -> str:
    """A path under the work folder that no earlier run has used."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str | None:
    """The local file-system path of a ``file:`` or bare path, else None."""
    if path.startswith("file:"):
        return path[len("file:"):]
    if "://" in path:
        return None
    return os.path.abspath(path)


_shipped: dict[str, str] = {}  # the archive that each application has been sent


def ship_package(spark: SparkSession) -> str:
    """Make this package importable in Python workers: zip it into a fresh
    folder and add the archive to the session (``addPyFile``), once for each
    application.  Needed where executors do not have the package installed and
    a job runs library code in Python workers.  The session gets the settings
    that such jobs need."""
    import shutil

    configure(spark)
    application = spark.sparkContext.applicationId
    if application in _shipped:
        return _shipped[application]
    package_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="rillet-pkg-")
    archive = shutil.make_archive(os.path.join(out_dir, "rillet"), "zip", os.path.dirname(package_dir), "rillet")
    spark.sparkContext.addPyFile(archive)
    _shipped[application] = archive
    return archive

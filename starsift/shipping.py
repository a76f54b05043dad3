"""Distribute this package to the executors so that it does not have to be installed on them."""

import io
import threading
import uuid
import weakref
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from starsift.sources import files
from starsift.sources.scratch import scratch_root

_shipped_contexts = weakref.WeakSet()
_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip this package and ship it to the executors once per application, unless it was loaded from an archive."""
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    with _lock:
        if sc in _shipped_contexts or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        folder = files.ManagedFolder(spark, scratch_root(spark), "starsift-code")
        zip_path = files.qualify_path(
            spark, f"{folder.path}/starsift-{uuid.uuid4().hex}.zip"
        )
        files.write_bytes(spark, zip_path, buffer.getvalue())
        sc.addPyFile(zip_path)
        _shipped_contexts.add(sc)

"""Distribute this package to executors for the few stages that run Python code there."""

import io
import threading
import weakref
import zipfile
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import SparkSession

import barwright
from barwright.runtime.files import Location
from barwright.runtime.scratch import new_scratch_path

_PACKAGE_DIR = Path(barwright.__file__).parent
_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Ship the package source to all current and future executors, once per application.

    This is a no-op if the package was imported from an archive, as the launcher already shipped it.
    """
    with _lock:
        if spark.sparkContext in _shipped_contexts or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module in _PACKAGE_DIR.rglob("*.py"):
                archive.write(module, module.relative_to(_PACKAGE_DIR.parent))
        target = Location(spark, f"{new_scratch_path(spark, 'package')}.zip")
        target.create(buffer.getvalue())
        spark.sparkContext.addPyFile(target.uri)
        _shipped_contexts.add(spark.sparkContext)

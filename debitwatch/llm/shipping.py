"""Make this package importable in executor Python workers, regardless of where it is installed."""

from __future__ import annotations

from io import BytesIO
from pathlib import Path
from threading import Lock
from weakref import WeakSet
from zipfile import ZipFile

from pyspark import SparkContext
from pyspark.sql import SparkSession

from debitwatch.storage import create_scratch_dir, write_file

_PACKAGE_DIR = Path(__file__).parents[1]
_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Zip the package source and distribute it via shared storage, once per SparkContext.

    This is a no-op when running from an archive, which has already been submitted with the job.
    """
    with _lock:
        if spark.sparkContext in _shipped_contexts or not _PACKAGE_DIR.is_dir():
            return
        zip_buffer = BytesIO()
        with ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
            for source_path in _PACKAGE_DIR.rglob("*.py"):
                archive.write(source_path, source_path.relative_to(_PACKAGE_DIR.parent))
        zip_path = (
            f"{create_scratch_dir(spark, 'library')}/{_PACKAGE_DIR.name}-source.zip"
        )
        write_file(spark, zip_path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path)
        _shipped_contexts.add(spark.sparkContext)

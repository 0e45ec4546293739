"""Distribute this package to the executors so that code running in tasks can import it."""

from __future__ import annotations

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from tablewright.files import StoragePath
from tablewright.workspace import new_temp_path

_PACKAGE_DIR = Path(__file__).resolve().parent

_ship_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Ship the package source with ``addPyFile``, once per application. Executors added later also receive it.

    Does nothing if the package was loaded from an archive, since ``--py-files`` has already distributed it.
    """
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
            return
        archive = StoragePath(spark, f"{new_temp_path(spark, _PACKAGE_DIR.name)}.zip")
        archive.publish(_zip_package_source())
        archive.remove_at_exit()
        sc.addPyFile(archive.uri())
        _shipped_app_ids.add(sc.applicationId)


def _zip_package_source() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module_path in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                module_path.relative_to(_PACKAGE_DIR.parent).as_posix(),
                module_path.read_bytes(),
            )
    return buffer.getvalue()

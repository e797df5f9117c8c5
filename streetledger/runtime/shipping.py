"""Distribution of this package to executors that do not have it installed."""

import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from streetledger.runtime import files
from streetledger.runtime.scratch import new_scratch_path

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_shipped_app_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Ship the package's source to all current and future executors, once per application."""
    app_id = spark.sparkContext.applicationId
    # A package imported from an archive was submitted with the application, so executors have it.
    if app_id in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                source.relative_to(_PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    path = f"{new_scratch_path(spark, _PACKAGE_DIR.name)}.zip"
    spark.sparkContext.addPyFile(files.write_bytes(spark, path, zip_buffer.getvalue()))
    _shipped_app_ids.add(app_id)

"""Make this package importable in the executors' Python workers."""

import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from pulselake.storage.files import SharedPath
from pulselake.storage.scratch import create_scratch_folder

_shipped_applications: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Distribute the package's modules to the executors, once per application.

    This is a no-op if the package was imported from a ZIP file, because `--py-files` has already distributed it.
    """
    package_dir = Path(__file__).parent
    app_id = spark.sparkContext.applicationId
    if app_id in _shipped_applications or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    zip_path = SharedPath(
        spark, f"{create_scratch_folder(spark, 'code')}/{package_dir.name}-modules.zip"
    )
    zip_path.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path.uri)
    _shipped_applications.add(app_id)

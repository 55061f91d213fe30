"""Make this package importable in the Python workers of a session."""

from __future__ import annotations

import os
import tempfile
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send the package to the executors, once per Spark application.

    Workers import the functions they run by name. They start in folders of
    their own, so the package goes along with the application's files.
    """
    context = spark.sparkContext
    if context.applicationId in _shipped:
        return
    package = Path(__file__).resolve().parents[1]
    if package.is_dir():
        target = os.path.join(tempfile.mkdtemp(prefix="lakelane-"), f"{package.name}.zip")
        with zipfile.ZipFile(target, "w") as archive:
            for source in sorted(package.rglob("*.py")):
                archive.write(source, source.relative_to(package.parent))
        context.addPyFile(target)
    _shipped.add(context.applicationId)

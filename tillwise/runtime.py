"""Making the package importable in executor Python workers.

Operators that run Python on the executors (model calls, encoders, the kNN
block search, header reads) refer to functions of this package by module
name. When the package is not installed on the cluster, ``ship_package``
zips it once per SparkContext into the shared work area and adds it with
``addPyFile``, the standard way to distribute Python code to executors.
"""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Add this package to the executors' Python path (once per SparkContext)."""
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="tillwise-pkg-")
    archive = os.path.join(out_dir, "tillwise.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(key)

"""Making the package importable where Python stages run.

Stages that run Python (``mapInPandas``) need ``salescast`` on the Python
workers. On a cluster the package is installed on every node or passed with
``--py-files``. A local session gets it shipped from the driver's copy
once per SparkContext.
"""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()


def ensure_package_on_workers(spark: SparkSession) -> None:
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        return
    app = sc.applicationId
    if app in _SHIPPED:
        return
    import salescast

    package_dir = os.path.dirname(os.path.abspath(salescast.__file__))
    root = os.path.dirname(package_dir)
    folder = tempfile.mkdtemp(prefix="salescast-pyfiles-")
    archive = os.path.join(folder, "salescast.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(dirpath, name)
                    zf.write(path, os.path.relpath(path, root))
    sc.addPyFile(archive)
    _SHIPPED.add(app)

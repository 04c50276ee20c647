"""Making the package importable by Python workers.

Jobs that run Python on executors (Arrow batches, grouped pandas functions,
sparse matrix rows) need the workers to import this package.  When it is not
installed on the cluster, ``ensure_package`` zips the package once per
application and hands it to ``SparkContext.addPyFile``, which copies it to
every executor.
"""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_shipped: set[str] = set()


def ensure_package(spark: SparkSession) -> None:
    """Ship this package to the executors of the session's application, once."""
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _shipped:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    folder = tempfile.mkdtemp(prefix="cinelytics-pkg-")
    archive = os.path.join(folder, "cinelytics.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _dirs, files in os.walk(root):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.join("cinelytics", os.path.relpath(full, root)))
    sc.addPyFile(archive)
    _shipped.add(app)

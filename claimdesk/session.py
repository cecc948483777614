"""Session settings and the shared work folder."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: UTC wall clock for all date arithmetic and
# formatting, adaptive execution for runtime coalescing and skew splitting.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streams keep one entry per claim in their state, which only this store supports.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs rely on to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str = "local[*]", app_name: str = "claimdesk",
                  shuffle_partitions: int = 8) -> SparkSession:
    """Create (or reuse) a session with the job settings applied."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """Shared folder for intermediate tables, stream checkpoints and sinks.

    It is the session's ``spark.checkpoint.dir``, else one under
    ``spark.sql.warehouse.dir``.  A warehouse on one machine's disk serves
    local sessions only: on a cluster it would not survive the loss of an
    executor, so it is refused there.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        warehouse = context._jvm.org.apache.hadoop.fs.Path(spark.conf.get("spark.sql.warehouse.dir"))
        system = warehouse.getFileSystem(context._jsc.hadoopConfiguration())
        if system.getScheme() == "file" and not re.match(r"local(\[|$)", context.master):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        context.setCheckpointDir(f"{system.makeQualified(warehouse).toString()}/_work")
        folder = context.getCheckpointDir()
    return folder


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the work folder for one run of a job."""
    return f"{work_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per Spark context).

    Jobs that run Python on executors (the lifecycle fold and state
    functions) pickle functions by reference to their module, so workers must
    import the package.  When the workers can already import it (installed,
    or passed with ``--py-files``) this is a no-op check; otherwise the
    package is zipped into the shared work folder and added with
    ``addPyFile``, as ``--py-files`` would.
    """
    import io
    import os
    import zipfile

    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    target = f"{work_dir(spark).rstrip('/')}/_pyfiles/claimdesk-{uuid.uuid4().hex[:8]}.zip"
    path = target[len("file:"):] if target.startswith("file:") else target
    if "://" in path:
        jvm = sc._jvm
        fs_path = jvm.org.apache.hadoop.fs.Path(target)
        fs = fs_path.getFileSystem(sc._jsc.hadoopConfiguration())
        out = fs.create(fs_path)
        out.write(bytearray(buf.getvalue()))
        out.close()
    else:
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(buf.getvalue())
    sc.addPyFile(target)
    _SHIPPED.add(key)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, asked through Hadoop so any cluster file system works."""
    sc = spark.sparkContext
    jpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(sc._jsc.hadoopConfiguration()).exists(jpath)

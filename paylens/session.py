"""Session settings and lineage checkpoints."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

# Settings every paylens job relies on: adaptive execution re-plans joins and
# splits skewed partitions at run time; timestamps are read as wall-clock UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "paylens", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    On a cluster, pass the master from spark-submit and size shuffle
    partitions to the data (about 128 MB of shuffle data per partition).
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder the cluster names.

    The folder comes from ``spark.checkpoint.dir``. Only when it is unset (a
    local session, as in tests) is a fresh folder under the system temp
    directory taken and recorded in the session.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured
    master = spark.sparkContext.master
    if not master.startswith("local") or master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="paylens-ckpt-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a Parquet table in a new folder under the shared
    checkpoint folder and return a DataFrame reading it.

    The written table survives the loss of executors, and unlike an RDD
    checkpoint it is columnar: later steps that read a few columns prune the
    rest at the scan, and filters are pushed into it.
    """
    spark = df.sparkSession
    path = os.path.join(checkpoint_dir(spark), "tables", uuid.uuid4().hex)
    df.write.parquet(path)
    return spark.read.parquet(path)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A sub-folder of the shared checkpoint folder for a job's own tables."""
    return os.path.join(checkpoint_dir(spark), name)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system Spark writes to (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder on the file system Spark reads from."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(hpath).isDirectory()


# Java never compiles a method of more bytes than this; it stays interpreted, several times slower.
COMPILED_METHOD_BYTES = 8000


def keep_methods_compilable(spark: SparkSession) -> None:
    """Let Spark split generated code that is too long for Java to compile, unless the session has its own limit.

    Dozens of rules over one row easily make such a method.
    """
    if spark.conf.get("spark.sql.codegen.hugeMethodLimit", None) is None:
        spark.conf.set("spark.sql.codegen.hugeMethodLimit", str(COMPILED_METHOD_BYTES))


_PACKAGE_DIR = os.path.dirname(os.path.abspath(__file__))


def ship_library(spark: SparkSession) -> None:
    """Make ``paylens`` importable in every Python worker, once per context.

    Executor-side functions (fuzzy matching, vector scoring, text models) are
    pickled by reference to this package. When the package is not installed
    on the workers, it is zipped on the driver and added with ``addPyFile``,
    which is what ``spark-submit --py-files`` does.
    """
    sc = spark.sparkContext
    if getattr(sc, "_paylens_shipped", False):
        return
    folder = tempfile.mkdtemp(prefix="paylens-lib-")
    archive = os.path.join(folder, "paylens.zip")
    root = os.path.dirname(_PACKAGE_DIR)
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for here, _, files in os.walk(_PACKAGE_DIR):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(here, name)
                    z.write(path, os.path.relpath(path, root))
    sc.addPyFile(archive)
    sc._paylens_shipped = True

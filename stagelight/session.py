"""Session helpers: where jobs keep their checkpoints and stored datasets."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


# Landed response bodies are JSON that compresses about twenty-fold in Parquet,
# so a scan split is sized for the expanded text: 8 MiB on disk is roughly
# 160 MiB of JSON per task. The open cost is lowered so small tables still
# spread over the cores. The columnar reader decodes 256 rows at a time, not
# 4096: with bodies of a few hundred KiB a default batch would hold a gigabyte.
# Stored datasets have a folder for each title or performance: a listing task
# takes many of them, as starting a task for each takes longer than listing it.
# Each value applies only where the session still has Spark's default.
TUNING = {
    "spark.sql.files.maxPartitionBytes": ("134217728b", "8m"),
    "spark.sql.files.openCostInBytes": ("4194304b", "1m"),
    "spark.sql.parquet.columnarReaderBatchSize": ("4096", "256"),
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": ("10000", "64"),
}


def configure(spark: SparkSession) -> None:
    """Apply the scan sizing above to a session that has not chosen its own."""
    for key, (default, value) in TUNING.items():
        if spark.conf.get(key) == default:
            spark.conf.set(key, value)


def ship_by_value(module) -> None:
    """Send a module's task-side Python code inside the task itself.

    Functions run by ``mapInPandas`` or ``applyInPandas`` are pickled together
    with the classes and helpers they use, so executors need no copy of this
    package installed.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(module)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and stored tables.

    It comes from ``spark.checkpoint.dir`` (or the checkpoint folder already
    set on the context). Only a local session (tests, a laptop) may fall back
    to a fresh temporary folder of its own.
    """
    sc = spark.sparkContext
    path = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        try:
            path = spark.conf.get("spark.checkpoint.dir", None)
        except Exception:
            path = None
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        path = tempfile.mkdtemp(prefix="stagelight-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def fresh_store(spark: SparkSession, name: str) -> str:
    """A new, empty folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/stagelight/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and continue from the stored rows.

    Used where a job reads the same intermediate table more than once, so its
    lineage is not re-run for every use (and a lost executor recomputes
    from the checkpoint, not from the raw tables).
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the Hadoop file system it names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def publish_version(spark: SparkSession, base: str, version: str) -> None:
    """Make ``{base}/{version}`` the current version of a set of tables.

    A new pointer file ``_CURRENT.{version}`` is written under a temporary name
    and renamed into place; readers take the greatest pointer, so tables are
    swapped together and nothing is overwritten in place.
    """
    fs, tmp = _fs(spark, f"{base}/_tmp.{version}")
    out = fs.create(tmp, True)
    out.write(bytearray(version.encode("utf-8")))
    out.close()
    _, final = _fs(spark, f"{base}/_CURRENT.{version}")
    if not fs.rename(tmp, final):
        raise RuntimeError(f"could not publish {base}/{version}")


def current_version(spark: SparkSession, base: str) -> str | None:
    """The version named by the greatest pointer under ``base``, if any."""
    fs, root = _fs(spark, base)
    if not fs.exists(root):
        return None
    names = [st.getPath().getName() for st in fs.listStatus(root)]
    pointers = sorted(n for n in names if n.startswith("_CURRENT."))
    return pointers[-1][len("_CURRENT."):] if pointers else None

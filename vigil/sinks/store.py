"""Where jobs write: a shared work folder and versioned table folders.

Jobs write below the folder the cluster names in `spark.checkpoint.dir`, which on a
cluster is shared storage that survives the loss of an executor.  A table is a
folder of versions (`v00001`, `v00002`, ...); a job that replaces a table writes a
new version beside the one it reads, and readers take the newest version that has
a `_SUCCESS` marker.  No folder that is being read is ever overwritten.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_CONF = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The shared work folder: `spark.checkpoint.dir`, set here only when unset.

    On a cluster the setting must name shared storage, so an unset value is an
    error there.  A local session (tests, a laptop) without it gets a fresh
    temporary folder, recorded in the session so later jobs share it.
    """
    root = spark.conf.get(_CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(_CHECKPOINT_CONF, None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {_CHECKPOINT_CONF} to a shared folder for job outputs and checkpoints")
        root = tempfile.mkdtemp(prefix="vigil-work-")
        spark.conf.set(_CHECKPOINT_CONF, root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder of its own for one run of `job` under the work folder."""
    return f"{work_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def _versions(spark: SparkSession, table_dir: str) -> list[str]:
    """Committed version folders of a table, oldest first."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(table_dir)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v") and name[1:].isdigit():
            if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(name)
    return sorted(out)


def next_version(spark: SparkSession, table_dir: str) -> str:
    """Path for the next version of a table.

    Numbering continues past every version folder, committed or not, so a write
    left half done by a failed attempt is never written into again.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(table_dir)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    n = 0
    if fs.exists(p):
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if st.isDirectory() and name.startswith("v") and name[1:].isdigit():
                n = max(n, int(name[1:]))
    return f"{table_dir.rstrip('/')}/v{n + 1:05d}"


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    """Path of the newest committed version of a table, None when it has none."""
    v = _versions(spark, table_dir)
    return f"{table_dir.rstrip('/')}/{v[-1]}" if v else None


def read_versioned(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The newest committed version of a table, None when the table is absent."""
    path = current_version(spark, table_dir)
    return spark.read.parquet(path) if path else None


def write_version(
    df: DataFrame,
    table_dir: str,
    partition_by: list[str] | None = None,
    sort_within: list | None = None,
) -> str:
    """Write `df` as the next version of a table and return its path.

    The previous version stays readable until the new one is committed, so a job
    may read a table and write its next version in one plan.
    """
    path = next_version(df.sparkSession, table_dir)
    if sort_within:
        df = df.sortWithinPartitions(*sort_within)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path

"""Publishing and storing tables.

* ``publish_view`` exposes a model to the session's SQL users without storing it.
* ``publish_stored`` gives a stored table a lasting name in the catalogue.
* ``overwrite_table`` replaces a published table in full.
* ``replace_partitions`` rewrites only some partitions of a partitioned
  Parquet table, with Spark's dynamic partition overwrite.  Whole partitions
  are moved into place one after the other when the job commits;
  ``loanmart.sources.versions`` makes such a change appear in one step.
* ``work_dir`` names a fresh folder for intermediate tables under the shared
  folder the cluster sets in ``spark.checkpoint.dir``.  All folders of one
  application lie in one run folder, which goes when the application ends.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_RUN = uuid.uuid4().hex
_MADE: set[str] = set()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set from ``spark.checkpoint.dir``.

    Only a local session without any setting gets a private temporary folder;
    on a cluster the setting is required, because a machine-local folder is
    not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="loanmart-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def _run_folder(spark: SparkSession) -> str:
    """This application's folder for intermediate tables, removed when the application ends."""
    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    folder = f"{base.rstrip('/')}/loanmart-work/{spark.sparkContext.applicationId}-{_RUN}"
    if folder not in _MADE:
        hadoop = spark._jvm.org.apache.hadoop.fs.Path(folder)
        files = hadoop.getFileSystem(spark._jsc.hadoopConfiguration())
        files.mkdirs(hadoop)
        files.deleteOnExit(hadoop)
        _MADE.add(folder)
    return folder


def work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path for this run's intermediate tables."""
    return f"{_run_folder(spark)}/{label}-{uuid.uuid4().hex}"


def publish_view(df: DataFrame, name: str) -> DataFrame:
    df.createOrReplaceTempView(name)
    return df


def publish_stored(spark: SparkSession, path: str, name: str) -> None:
    """Name the table stored at ``path`` in the catalogue, as a view that outlives the session."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{path}`")


def overwrite_table(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str, schema: str | T.StructType | None = None) -> DataFrame | None:
    """The table stored at ``path``, or None when nothing has been written there."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def replace_partitions(df: DataFrame, path: str, *columns: str) -> None:
    """Rewrite the partitions present in ``df``; leave the others as they are.

    Rows are clustered by the partition columns first, so each partition is
    written by one task instead of one small file per task.
    """
    (
        df.repartition(*columns)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*columns)
        .parquet(path)
    )

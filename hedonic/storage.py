"""Where jobs read their tables and write their outputs.

Jobs write models, scored tables, stream checkpoints and reject tables into a
shared folder that every executor can reach. On a cluster that folder is the
one named by ``spark.checkpoint.dir``. Only a local session without that
setting gets a fresh folder on the local disk, created once per session.
"""

from __future__ import annotations

import tempfile
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOCAL_PREFIX = "hedonic-"
# Marks a version folder as complete; data readers skip names with an underscore.
_PUBLISHED = "_PUBLISHED"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_folder(spark: SparkSession) -> str:
    """The session's shared output folder.

    Reads ``spark.checkpoint.dir`` (or the SparkContext checkpoint folder). A
    local session without one gets a new temporary folder, which also becomes
    its checkpoint folder. A cluster session without one is an error, since a
    machine-local folder would not be visible to other executors.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if folder:
        spark.sparkContext.setCheckpointDir(folder)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder every executor can reach; "
            "jobs write their models, outputs and stream checkpoints there."
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix=_LOCAL_PREFIX))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_output_path(spark: SparkSession, name: str) -> str:
    """A path that does not exist yet, under the shared folder, for one job run."""
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """A path and the Hadoop file system it is on."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, checked through Hadoop's file system for that path."""
    hadoop_path, files = _hadoop_path(spark, path)
    return bool(files.exists(hadoop_path))


def new_version(spark: SparkSession, path: str) -> str:
    """The folder for the next version of what is published at ``path``; readers don't see it before :func:`publish`."""
    numbers = [int(name.split("-")[1]) for name in _versions(spark, path)]
    return f"{path}/version-{max(numbers, default=0) + 1:08d}-{uuid.uuid4().hex[:8]}"


def publish(spark: SparkSession, version: str) -> None:
    """Make a completely written version the one that readers find.

    The marker is one empty file, which a file system creates whole or not at
    all. Earlier versions stay for the jobs that still read them.
    """
    marker, files = _hadoop_path(spark, f"{version}/{_PUBLISHED}")
    files.create(marker, False).close()


def published_version(spark: SparkSession, path: str) -> str | None:
    """The folder of the latest published version at ``path``, or None."""
    for name in sorted(_versions(spark, path), reverse=True):
        if path_exists(spark, f"{path}/{name}/{_PUBLISHED}"):
            return f"{path}/{name}"
    return None


def _versions(spark: SparkSession, path: str) -> list[str]:
    """Names of all version folders, also of those that were never finished."""
    if not path_exists(spark, path):
        return []
    hadoop_path, files = _hadoop_path(spark, path)
    names = [status.getPath().getName() for status in files.listStatus(hadoop_path)]
    return [name for name in names if name.startswith("version-")]


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over the session's parallelism when the input has fewer splits.

    For CPU-heavy, row-local work (decoding JSON messages) on a table stored
    in a few large row groups. Inputs that already have at least as many
    splits as the session has cores are returned unchanged, so large tables
    are never shuffled for this.
    """
    wanted = missing_parallelism(df)
    return df.repartition(wanted) if wanted else df


def missing_parallelism(df: DataFrame) -> int | None:
    """The session's parallelism if fewer of the splits of ``df`` hold rows, else None.

    A Parquet row group is read by one task, however many splits its file has.
    Splits are only looked into where there are few of them.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= 4 * target:
        return None
    filled = df.select(F.spark_partition_id().alias("split")).distinct().count()
    return target if filled < target else None

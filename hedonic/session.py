"""Session set-up and the shared work folder that jobs write their stages to.

Jobs that must persist a stage (a prepared review set, a keyed score file, a
per-category corpus) write it under the cluster's shared checkpoint folder,
``spark.checkpoint.dir``, or under ``spark.hedonic.workdir`` when a user names
one. Each call gets a fresh sub-folder, so nothing is ever overwritten and no
job needs to delete anything.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

WORKDIR_CONF = "spark.hedonic.workdir"

# Settings a data team would put in spark-defaults for these jobs: adaptive
# execution re-plans joins from runtime sizes, splits skewed partitions (one
# business holds a tenth of all reviews) and coalesces small shuffles.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName("hedonic")
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for stage outputs, as the session names it."""
    root = spark.conf.get(WORKDIR_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "No shared work folder: set spark.checkpoint.dir (or spark.hedonic.workdir) "
            "to a folder every executor can reach"
        )
    return root.rstrip("/")


def stage_path(spark: SparkSession, job: str, stage: str) -> str:
    """A fresh, unique path for one stage output of one job run."""
    return f"{work_root(spark)}/hedonic/{job}-{uuid.uuid4().hex[:12]}/{stage}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet into the shared folder and continue from it.

    Used by iterative jobs to cut the plan's lineage each round: a lost
    executor re-reads the written round instead of recomputing all earlier
    rounds, and the columnar files are far cheaper than serialized rows.
    """
    spark = df.sparkSession
    path = f"{work_root(spark)}/hedonic/rounds/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def release(df: DataFrame) -> None:
    """Delete the folder behind a DataFrame returned by :func:`cut_lineage`.

    Only folders this library wrote under its own ``rounds`` folder are
    removed; anything else is left alone.
    """
    spark = df.sparkSession
    files = df.inputFiles()
    if not files:
        return
    marker = "/hedonic/rounds/"
    folder = files[0].rsplit("/", 1)[0]
    if marker not in folder or folder.split(marker, 1)[1].count("/") != 0:
        return
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(path, True)

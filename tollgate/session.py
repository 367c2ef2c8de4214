"""Session helpers: building a session and locating the shared work folder.

Jobs that must persist a table (prepared bookings, the cleaned transaction table,
quarantine lists, fitted models) write below the folder the cluster names in
``spark.checkpoint.dir``.  That folder is shared by all executors, so the same
location also serves ``DataFrame.checkpoint()`` when a plan's lineage must be cut.
Each write goes to a fresh sub-folder and never replaces an existing path.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "tollgate",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or return) a session with adaptive execution on and the UI off."""
    builder = (SparkSession.builder.appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and written tables.

    It is read from the session (``spark.checkpoint.dir`` or a directory already
    given to ``SparkContext.setCheckpointDir``).  Only a local-mode session without
    one gets a fresh temporary folder; a cluster session without one is an error,
    because executors cannot share a machine-local folder.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="tollgate-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A path below the shared folder that no earlier run has used."""
    return f"{shared_dir(spark)}/tables/{name}/{uuid.uuid4().hex}"


def materialize(df, name: str):
    """Write ``df`` as a Parquet table below the shared folder and return it read back.

    This cuts the lineage like ``DataFrame.checkpoint`` but computes the plan once and
    stores columnar files, so later passes read only the columns they need.  The table is
    deleted when the application ends.
    """
    spark = df.sparkSession
    path = new_output_dir(spark, name)
    df.write.mode("errorifexists").parquet(path)
    delete_at_exit(spark, path)
    return spark.read.schema(df.schema).parquet(path)


def delete_at_exit(spark: SparkSession, path: str) -> None:
    """Have the file system delete a folder that this run has made when the application ends."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(folder)


def local_frame(spark: SparkSession, rows: list, schema, inline_limit: int = 64):
    """A small DataFrame from driver-side rows (summaries, picked quantiles, reports).

    Up to ``inline_limit`` rows become literals in the plan, which avoids sending the
    rows through Python serialization; larger inputs use ``createDataFrame``.
    """
    from pyspark.sql import functions as F

    if not rows or len(rows) > inline_limit:
        return spark.createDataFrame(rows, schema)
    structs = [F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, schema.fields)])
               for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))

"""Where jobs put their outputs, checkpoints and stream state.

Everything goes under the cluster's shared folder named by the session's
``spark.checkpoint.dir``. A session without that setting falls back to a
folder inside ``spark.sql.warehouse.dir``, which is shared storage too, and
registers a checkpoint folder under it so ``DataFrame.checkpoint`` works.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

_FALLBACK_SUBDIR = "_geoheat_shared"


def shared_dir(spark: SparkSession) -> str:
    """The stable shared base folder of this session.

    In order: ``spark.checkpoint.dir``; the context's checkpoint folder if one
    was set in code; a folder in the warehouse.
    A checkpoint folder is registered if none is set.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base and sc.getCheckpointDir() is not None:
        base = sc.getCheckpointDir()
    if not base:
        base = posixpath.join(spark.conf.get("spark.sql.warehouse.dir"), _FALLBACK_SUBDIR)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(posixpath.join(base, "checkpoints"))
    return base


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for one job's outputs under the shared base folder."""
    return posixpath.join(shared_dir(spark), "geoheat", *parts)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and return a read of it.

    Cuts lineage: a lost executor costs a re-read, not a re-computation. Each
    call has a folder of its own, which stays for as long as results need it.
    """
    spark = df.sparkSession
    path = job_dir(spark, name, uuid.uuid4().hex)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

"""Session helpers: the shared work folder and a session builder for local runs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, named by ``spark.checkpoint.dir``.

    Lineage cuts (``DataFrame.checkpoint``) and job outputs go here.  On a
    cluster the setting must name a shared file system; only a local-mode
    session without one gets a fresh folder of its own.
    """
    context = spark.sparkContext
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if context.getCheckpointDir() is None:
        if not conf and not (context.master or "").startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder for checkpoints and job outputs"
            )
        context.setCheckpointDir(conf or tempfile.mkdtemp(prefix="casequeue-ckpt-"))
    return (conf or context.getCheckpointDir()).rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/casequeue/{purpose}/{uuid.uuid4().hex}"


def local_session(app: str = "casequeue", cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the library is tested with."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )

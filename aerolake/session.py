"""Where jobs keep what they write: the shared folder named by the session.

Jobs write their layers and cut long lineages under the folder the cluster names in
``spark.checkpoint.dir``. Where that is not set, they use a folder in the session's
warehouse, which driver and executors share as well.
"""

from __future__ import annotations

import hashlib
import os
import re

from pyspark.sql import SparkSession

LAKE_ROOT_CONF = "spark.aerolake.lakeRoot"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; also registers it with the context."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    sc.setCheckpointDir(f"{warehouse}/_checkpoints")
    return sc.getCheckpointDir().rstrip("/")


def lake_root(spark: SparkSession, data_dir: str) -> str:
    """Root of the written layers for one source folder.

    ``spark.aerolake.lakeRoot`` wins when set; otherwise a folder under the shared
    checkpoint folder, named after the source folder so different sources never
    share run folders."""
    base = spark.conf.get(LAKE_ROOT_CONF, None) or f"{shared_dir(spark)}/lake"
    name = re.sub(r"[^A-Za-z0-9_.-]", "_", os.path.basename(data_dir.rstrip("/"))) or "data"
    digest = hashlib.sha1(data_dir.encode()).hexdigest()[:8]
    return f"{base.rstrip('/')}/{name}-{digest}"

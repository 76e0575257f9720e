"""Session helpers: recommended settings, the shared work folder and written lineage cuts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from pulsebands.sources.sinks import write_table


def recommended_conf() -> dict[str, str]:
    """Settings the jobs are written for: AQE with skew splitting, UTC dates.

    Rule tables (code map, thresholds, code groups) are joined without hints:
    the planner broadcasts a side only while its size estimate is under
    ``spark.sql.autoBroadcastJoinThreshold`` and AQE re-checks with the
    runtime size, so a larger user-supplied table falls back to a shuffled
    join. The few explicit broadcasts in the library have a size bound by
    construction (one row per bundle part or sorted partition, or the k
    sample patients).
    """
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # Scan splits and post-shuffle partitions of about 256 MB keep every
        # task's share of a wide readings table within executor memory.
        "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.ansi.enabled": "true",
    }


def shuffle_partitions_for(input_bytes: int, target_bytes: int = 256 * 1024 * 1024, minimum: int = 200) -> int:
    """A starting ``spark.sql.shuffle.partitions`` for a run over ``input_bytes`` of extracts.

    One partition per ``target_bytes`` of input (AQE coalesces the small
    ones after each shuffle), never fewer than ``minimum``: 100 TB of
    extracts gives about 400,000.
    """
    return max(minimum, -(-input_bytes // target_bytes))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, used for lineage cuts and outputs.

    On a cluster this must be configured (``spark.checkpoint.dir``). Only a
    local-mode session without one gets a fresh private folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pulsebands-"))
    return sc.getCheckpointDir()


def run_dir(spark: SparkSession, label: str) -> str:
    """A new folder under the shared folder for one run's outputs."""
    return os.path.join(shared_dir(spark), "runs", f"{label}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to a new folder under the shared folder and read it back.

    The written files cut the lineage: later stages, and any executor that
    is lost, start from them. Unlike a reliable checkpoint of an uncached
    plan, the plan runs once.
    """
    spark = df.sparkSession
    path = run_dir(spark, label)
    write_table(df, path)
    return spark.read.parquet(path)

"""Session settings the jobs are tuned for."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins and splits
# skewed partitions (one loyalty card can hold a large share of all lines),
# and the session time zone is pinned so that wall-clock timestamps never shift.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "nextbasket",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or get) a session with the recommended settings.

    ``conf`` overrides or extends the defaults, e.g. with
    ``spark.sql.shuffle.partitions`` sized for the cluster and
    ``spark.checkpoint.dir`` naming a shared folder for checkpoints and
    intermediate tables.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()

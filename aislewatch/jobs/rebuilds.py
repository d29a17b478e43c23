"""Batch jobs that rebuild derived tables from the full history.

Each run replaces its table with a new version, so reruns never create duplicate rows.
"""

from pyspark.sql import DataFrame, SparkSession

from aislewatch.channels import DEFAULT_LIMITS, Limits
from aislewatch.jobs.site_setup import load_site
from aislewatch.operators.alerts import detect_all
from aislewatch.operators.repair import repair_decisions
from aislewatch.sources.tables import read_table, read_tables
from aislewatch.sources.versioned import VersionedTable


def backfill_anomalies(
    spark: SparkSession,
    history_dir: str,
    config_dir: str,
    output_dir: str,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Run all four detectors over the stored telemetry, including late rows.

    Writes the alerts to `output_dir`, partitioned by type.
    """
    telemetry = read_table(spark, history_dir, "telemetry")
    alerts = detect_all(telemetry, load_site(spark, config_dir), limits)
    return VersionedTable(output_dir, alerts.schema, ["type"]).replace(alerts)


def decide_repairs(
    spark: SparkSession, history_dir: str, commands_dir: str
) -> DataFrame:
    """Write the freeze and repair commands derived from the stored alerts."""
    anomalies, experiments = read_tables(spark, history_dir, "anomalies", "experiments")
    actions = read_table(spark, history_dir, "operator_actions", missing_ok=True)
    decisions = repair_decisions(anomalies, actions, experiments)
    return VersionedTable(commands_dir, decisions.schema).replace(decisions)

"""Threshold-based health detection. All steps are stateless and support batch and streaming."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, lit, when

from aislewatch import schemas
from aislewatch.channels import CHANNEL_NAMES, CHANNELS, DEFAULT_LIMITS, Limits
from aislewatch.functions.columns import any_of, is_true
from aislewatch.vocabulary import AlertType


def is_unhealthy(
    limits: Limits = DEFAULT_LIMITS, *, with_model: bool = False
) -> Column:
    """Check whether any reading breaches its limit or, if `with_model`, `if_anomaly` is set."""
    breaches_limit = any_of(
        channel.breaks(limits[channel.name]) for channel in CHANNELS
    )
    return breaches_limit | (col("if_anomaly") == 1) if with_model else breaches_limit


def threshold_reasons(limits: Limits = DEFAULT_LIMITS) -> Column:
    """Return the names of the channels that breach their limits."""
    breached = [
        when(channel.breaks(limits[channel.name]), channel.name) for channel in CHANNELS
    ]
    return array_compact(array(*breached))


def health_alerts(
    telemetry: DataFrame, limits: Limits = DEFAULT_LIMITS, *, with_model: bool = False
) -> DataFrame:
    """Return one alert per unhealthy message. Model-only alerts have empty `threshold_reasons`."""
    return telemetry.filter(is_unhealthy(limits, with_model=with_model)).select(
        "msg_id",
        lit(AlertType.HEALTH).alias("type"),
        "ts",
        "robot_id",
        "run_id",
        threshold_reasons(limits).alias("threshold_reasons"),
        *(["if_anomaly"] if with_model else []),
        *CHANNEL_NAMES,
    )


def build_fleet_state(
    telemetry: DataFrame, limits: Limits = DEFAULT_LIMITS, *, with_model: bool = False
) -> DataFrame:
    """Build the operator view of each message: drop commanded speeds and add `health_anomaly`."""
    is_anomaly = is_true(is_unhealthy(limits, with_model=with_model))
    flagged = telemetry.withColumn("health_anomaly", is_anomaly)
    return flagged.select("msg_id", *schemas.FLEET_STATE.names)

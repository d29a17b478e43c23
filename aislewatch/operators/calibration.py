"""Compute nominal ranges for the health channels and relax thresholds to fit them."""

from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    count_if,
    get,
    lit,
    percentile_approx,
    struct,
    when,
)

from aislewatch.channels import (
    CHANNEL_NAMES,
    CHANNELS,
    DEFAULT_LIMITS,
    Limits,
    unpivot_channels,
)
from aislewatch.functions.columns import switch
from aislewatch.functions.numeric import finite, is_finite
from aislewatch.operators.ground_truth import nominal_rows, with_fault_flag
from aislewatch.operators.health import is_unhealthy
from aislewatch.primitives.quantiles import exact_quantiles
from aislewatch.vocabulary import AlertType

# The nominal range covers 99% of fault-free readings.
NOMINAL_QUANTILES = {"q_low": 0.005, "q_high": 0.995}
MIN_FALSE_POSITIVES = 3
LIMIT_DECIMALS = 2

# Approximate quantiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


class CalibrationDecision(StrEnum):
    TOO_FEW = "too_few"
    NO_DATA = "no_data"
    RELAXED = "relaxed"
    NOT_LOOSER = "not_looser"


def nominal_quantiles(telemetry: DataFrame, faults: DataFrame) -> DataFrame:
    """Compute the exact nominal range for each robot and channel."""
    valid_telemetry = telemetry.filter(col("robot_id").isNotNull())
    return exact_quantiles(
        _nominal_readings(valid_telemetry, faults),
        ["robot_id", "channel"],
        NOMINAL_QUANTILES,
    )


def approx_nominal_quantiles(telemetry: DataFrame, faults: DataFrame) -> DataFrame:
    """Estimate the fleet-wide nominal range of each channel in one pass with bounded memory."""
    probabilities = list(NOMINAL_QUANTILES.values())
    sketches = nominal_rows(telemetry, faults).select(
        [
            struct(
                count(finite(name)).alias("n_values"),
                percentile_approx(
                    finite(name), probabilities, PERCENTILE_ACCURACY
                ).alias("bounds"),
            ).alias(name)
            for name in CHANNEL_NAMES
        ]
    )
    bounds = [
        get("sketch.bounds", index).alias(name)
        for index, name in enumerate(NOMINAL_QUANTILES)
    ]
    return unpivot_channels(sketches, "sketch").select(
        "channel", "sketch.n_values", *bounds
    )


def calibrate(
    telemetry: DataFrame,
    anomalies: DataFrame,
    faults: DataFrame,
    min_false_positives: int = MIN_FALSE_POSITIVES,
) -> DataFrame:
    """Return one calibration decision per channel, starting from its default threshold.

    A threshold with at least `min_false_positives` alerts outside any fault window moves to the
    boundary of the nominal range, but only if that relaxes it.
    """
    false_positive_counts = nominal_rows(
        anomalies.filter(col("type") == AlertType.HEALTH), faults
    ).select(
        [
            count_if(array_contains("threshold_reasons", c)).alias(c)
            for c in CHANNEL_NAMES
        ]
    )
    nominal_ranges = exact_quantiles(
        _nominal_readings(telemetry, faults), ["channel"], NOMINAL_QUANTILES
    )

    fails_high = switch(
        "channel", {channel.name: channel.fails_high for channel in CHANNELS}
    )
    old_limit = switch("channel", DEFAULT_LIMITS)
    candidate = when(fails_high, col("q_high")).otherwise(col("q_low"))
    is_looser = when(fails_high, candidate > old_limit).otherwise(candidate < old_limit)
    decision = (
        when(col("false_positives") < min_false_positives, CalibrationDecision.TOO_FEW)
        .when(candidate.isNull(), CalibrationDecision.NO_DATA)
        .when(is_looser, CalibrationDecision.RELAXED)
        .otherwise(CalibrationDecision.NOT_LOOSER)
    )
    new_limit = when(
        decision == CalibrationDecision.RELAXED, F.round(candidate, LIMIT_DECIMALS)
    ).otherwise(old_limit)
    return (
        unpivot_channels(false_positive_counts, "false_positives")
        .join(nominal_ranges, "channel", "left")
        .select(
            "channel",
            "false_positives",
            old_limit.alias("old_threshold"),
            candidate.alias("candidate"),
            decision.alias("decision"),
            new_limit.alias("new_threshold"),
        )
    )


def compare_limits(
    telemetry: DataFrame, faults: DataFrame, old_limits: Limits, new_limits: Limits
) -> DataFrame:
    """Backtest both sets of thresholds, counting false and true positives per channel."""
    in_fault = col("in_fault")
    agg_exprs = []
    for channel in CHANNELS:
        breaches_old = channel.breaks(old_limits[channel.name])
        breaches_new = channel.breaks(new_limits[channel.name])
        channel_stats = struct(
            lit(float(old_limits[channel.name])).alias("old_threshold"),
            lit(float(new_limits[channel.name])).alias("new_threshold"),
            count_if(breaches_old & ~in_fault).alias("false_before"),
            count_if(breaches_new & ~in_fault).alias("false_after"),
            count_if(breaches_old & in_fault).alias("true_before"),
            count_if(breaches_new & in_fault).alias("true_after"),
        )
        agg_exprs.append(channel_stats.alias(channel.name))
    unhealthy_rows = telemetry.filter(
        is_unhealthy(old_limits) | is_unhealthy(new_limits)
    )
    alert_counts = with_fault_flag(unhealthy_rows, faults).select(agg_exprs)
    return unpivot_channels(alert_counts, "tally").select("channel", "tally.*")


def _nominal_readings(telemetry: DataFrame, faults: DataFrame) -> DataFrame:
    return unpivot_channels(nominal_rows(telemetry, faults), "value").filter(
        is_finite("value")
    )

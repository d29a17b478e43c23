"""Definitions and alert thresholds for the three robot health channels."""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

# Hard limits by channel name.
Limits = Mapping[str, float]


@dataclass(frozen=True)
class Channel:
    """A health metric and its thresholds.

    Attributes:
        name: The telemetry column name.
        fails_high: True if high readings indicate a fault, False if low readings do.
        limit_key: The key of the hard limit in the thresholds file.
        default_limit: The hard limit used until a calibrated one is available.
        soft_margin: Offset added to the hard limit to get the soft limit for pre-alerts.
        critical_level: The reading at which the robot is considered failed.
        min_slope_per_min: The smallest-magnitude slope that triggers a forecast.
        noise_deviation: The standard deviation of simulated sensor noise.
    """

    name: str
    fails_high: bool
    limit_key: str
    default_limit: float
    soft_margin: float
    critical_level: float
    min_slope_per_min: float
    noise_deviation: float

    def breaks(self, limit: float) -> Column:
        """Check whether the reading is finite and strictly past `limit`; null if it is null."""
        reading = col(self.name)
        low, high = (limit, math.inf) if self.fails_high else (-math.inf, limit)
        return (reading > low) & (reading < high)

    def breaks_soft_limit(self, limits: Limits) -> Column:
        return self.breaks(limits[self.name] + self.soft_margin)

    def is_critical(self) -> Column:
        return self.breaks(self.critical_level) | (
            col(self.name) == self.critical_level
        )


CHANNELS = (
    Channel(
        name="motor_temp",
        fails_high=True,
        limit_key="motor_temp_threshold_c",
        default_limit=55.0,
        soft_margin=-10.0,
        critical_level=85.0,
        min_slope_per_min=0.5,
        noise_deviation=6.0,
    ),
    Channel(
        name="motor_current",
        fails_high=True,
        limit_key="motor_current_threshold_a",
        default_limit=2.5,
        soft_margin=-0.5,
        critical_level=4.5,
        min_slope_per_min=0.05,
        noise_deviation=0.35,
    ),
    Channel(
        name="battery_pct",
        fails_high=False,
        limit_key="battery_low_threshold_pct",
        default_limit=20.0,
        soft_margin=10.0,
        critical_level=10.0,
        min_slope_per_min=-2.0,
        noise_deviation=3.0,
    ),
)
CHANNEL_NAMES = tuple(channel.name for channel in CHANNELS)
DEFAULT_LIMITS: Limits = {channel.name: channel.default_limit for channel in CHANNELS}


def unpivot_channels(df: DataFrame, value_name: str) -> DataFrame:
    """Unpivot the three channel columns into rows with `channel` and `value_name` columns.

    Unlike `DataFrame.unpivot`, this preserves the input partitioning for downstream steps.
    """
    channel_structs = [
        struct(lit(name).alias("channel"), col(name).alias(value_name))
        for name in CHANNEL_NAMES
    ]
    return df.select("*", inline(array(*channel_structs))).drop(*CHANNEL_NAMES)

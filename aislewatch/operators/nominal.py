"""Synthetic readings of a healthy robot, for training and testing the health model."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import least, lit, when

from aislewatch.functions.draws import DEFAULT_SEED, SeededRandom

# Maximum lidar range, reported when no obstacle is detected.
LIDAR_RANGE_M = 3.5
MOVING_SHARE = 0.6


@dataclass(frozen=True)
class NominalBehaviour:
    """Mean and standard deviation of a healthy motor's temperature and current."""

    temp_mean: float = 35.0
    temp_deviation: float = 1.0
    current_mean: float = 1.5
    current_deviation: float = 0.1


def generate_nominal_samples(
    keys: DataFrame,
    behaviour: NominalBehaviour = NominalBehaviour(),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate one independent sample per row of `keys`. The rows must be distinct."""
    rng = SeededRandom(seed, *keys.columns)
    is_moving = rng.uniform("moving") < MOVING_SHARE
    motor_temp = rng.normal("temp", behaviour.temp_mean, behaviour.temp_deviation)
    motor_current = rng.normal(
        "current", behaviour.current_mean, behaviour.current_deviation
    )
    speed = when(is_moving, rng.normal("cruise", 0.2, 0.03)).otherwise(
        rng.normal("standstill", 0.0, 0.01)
    )

    # Moving robots usually have a clear path and are sometimes in an aisle; parked robots are often
    # near an obstacle.
    scenario_draw = rng.uniform("scene")
    clear_path_dist = least(F.abs(rng.normal("clear", 3.4, 0.2)), lit(LIDAR_RANGE_M))
    obstacle_dist = (
        when(scenario_draw < when(is_moving, 0.7).otherwise(0.5), clear_path_dist)
        .when(~is_moving, rng.uniform("parked", 0.3, 2.0))
        .when(scenario_draw < 0.9, rng.uniform("aisle", 0.8, 1.5))
        .otherwise(rng.uniform("passing", 0.3, LIDAR_RANGE_M))
    )
    return keys.select(
        "*",
        is_moving.alias("moving"),
        motor_temp.alias("motor_temp"),
        motor_current.alias("motor_current"),
        rng.uniform("battery", 15.0, 100.0).alias("battery_pct"),
        F.abs(speed).alias("v_lin"),
        obstacle_dist.alias("min_obstacle_dist"),
    )

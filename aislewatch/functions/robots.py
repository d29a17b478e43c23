"""Filter predicates on robot IDs."""

from pyspark.sql import Column
from pyspark.sql.functions import col

# Matches physical robot IDs; IDs in any other format come from load tests.
REAL_ROBOT_ID_PATTERN = r"\AR[0-9]+\z"


def is_real_robot() -> Column:
    return col("robot_id").rlike(REAL_ROBOT_ID_PATTERN)


def has_robot_id() -> Column:
    """Check whether the row has a non-empty `robot_id`."""
    return col("robot_id") != ""


def has_robot_id_and_timestamp() -> Column:
    """Check that `robot_id` and `ts` are both non-null, as needed to order events per robot."""
    return col("robot_id").isNotNull() & col("ts").isNotNull()

"""As-of joins, implemented as a union and a running aggregate to avoid a many-to-many join.

Each extra keyword argument maps an output column to an aggregate over the facts, such as
`last_seen=(F.max, "ts")`. The column is null for a probe with no matching facts.

Null keys match each other; filter them out beforehand if they shouldn't. Both inputs are read
twice, so materialize any input that is expensive to compute.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bitwise_not, isnotnull, lit

from aislewatch.functions.columns import ColumnOrName, as_column
from aislewatch.primitives.timeline import RunningAggregate, Timeline


def look_back(
    probes: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    *,
    probe_time: ColumnOrName,
    fact_time: ColumnOrName,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """For each probe, aggregate the facts with the same key at or before the probe's time."""
    timed_facts = facts.filter(isnotnull(fact_time)).select(
        *keys,
        as_column(fact_time).alias("asof_time"),
        lit(False).alias("is_probe"),
        *[as_column(value).alias(name) for name, (_, value) in aggregates.items()],
    )
    timed_probes = probes.withColumns(
        {"asof_time": as_column(probe_time), "is_probe": lit(True)}
    )
    aggregated = Timeline(keys, "asof_time", ties=["is_probe"]).running(
        timed_probes.unionByName(timed_facts, allowMissingColumns=True),
        **{name: (agg_func, name) for name, (agg_func, _) in aggregates.items()},
    )
    return aggregated.filter("is_probe").select(*probes.columns, *aggregates)


def look_ahead(
    probes: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    *,
    probe_time: ColumnOrName,
    fact_time: ColumnOrName,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """For each probe, aggregate the facts with the same key at or after the probe's time."""
    # Bitwise NOT reverses the time order and, unlike negation, can't overflow.
    probe_time = bitwise_not(probe_time)
    fact_time = bitwise_not(fact_time)
    return look_back(
        probes, facts, keys, probe_time=probe_time, fact_time=fact_time, **aggregates
    )

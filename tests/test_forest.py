import math
from statistics import NormalDist

import numpy as np
import pandas as pd
import pytest

from aislewatch.jobs import forest_training
from aislewatch.operators.forest import (
    FEATURES,
    MAX_DEPTH,
    N_TREES,
    SAMPLES_PER_TREE,
    train_forest,
)
from aislewatch.operators.nominal import generate_nominal_samples
from aislewatch.plans import health_model
from aislewatch.plans.sql import load_sql
from tests.builders import numbered, reading, read_rows
from tests.comparison import assert_same_rows, collect_rows, run_duckdb_query


def compute_roc_auc(scores: pd.Series, is_anomaly: pd.Series) -> float:
    """Return ROC AUC: the fraction of (anomaly, normal) pairs in which the anomaly scores higher."""
    return (
        np.sort(scores[~is_anomaly]).searchsorted(scores[is_anomaly]).mean()
        / (~is_anomaly).sum()
    )


def join_scores_with_telemetry(scores_df, data_dir: str) -> pd.DataFrame:
    return pd.DataFrame(read_rows(data_dir, "telemetry")).merge(
        pd.DataFrame(collect_rows(scores_df))
    )


@pytest.fixture(scope="module")
def forest(spark):
    return train_forest(generate_nominal_samples(spark.range(5_000)), "id")


@pytest.fixture(scope="module")
def scored(spark, data_dir):
    return join_scores_with_telemetry(
        health_model.forest_scores(spark, data_dir), data_dir
    )


def test_nominal_samples_match_expected_distributions(spark, data_dir):
    samples = pd.DataFrame(collect_rows(health_model.nominal_samples(spark, data_dir)))
    moving = samples[samples.moving]
    parked = samples[~samples.moving]

    def uniform_cdf(low: float, high: float, x: float) -> float:
        return min(max((x - low) / (high - low), 0), 1)

    def clear_path_cdf(x: float) -> float:
        return 1 if x >= 3.5 else NormalDist(3.4, 0.2).cdf(x)

    def moving_clearance_cdf(x: float) -> float:
        return (
            0.7 * clear_path_cdf(x)
            + 0.2 * uniform_cdf(0.8, 1.5, x)
            + 0.1 * uniform_cdf(0.3, 3.5, x)
        )

    for values, expected_cdf in [
        (samples.moving.astype(int), lambda x: 0.4 + 0.6 * x),
        (samples.motor_temp, NormalDist(35, 1).cdf),
        (moving.motor_current, NormalDist(1.5, 0.1).cdf),
        (parked.battery_pct, lambda x: uniform_cdf(15, 100, x)),
        (moving.v_lin, NormalDist(0.2, 0.03).cdf),
        (parked.v_lin, lambda x: 2 * NormalDist(0, 0.01).cdf(x) - 1),
        (moving.min_obstacle_dist, moving_clearance_cdf),
        (
            parked.min_obstacle_dist,
            lambda x: 0.5 * clear_path_cdf(x) + 0.5 * uniform_cdf(0.3, 2, x),
        ),
    ]:
        empirical_cdf = values.rank(method="max") / len(values)
        assert (empirical_cdf - values.map(expected_cdf)).abs().max() < 2.5 / math.sqrt(
            len(values)
        )
    assert abs(samples.motor_temp.corr(samples.motor_current)) < 0.03


def test_samples_and_forest_do_not_depend_on_row_order(spark, forest):
    retrained = train_forest(
        generate_nominal_samples(spark.range(4_999, -1, -1).repartition(3)), "id"
    )
    assert retrained.cutoff == forest.cutoff
    assert np.array_equal(retrained.high, forest.high)


def test_scores_match_per_tree_leaf_lookup(spark, forest):
    assert len(set(forest.tree)) == N_TREES
    assert np.bincount(forest.tree).max() <= 2**MAX_DEPTH
    points = [
        tuple(row)[2:]
        for row in generate_nominal_samples(spark.range(300), seed=1).collect()
    ]
    boundary_points = [
        tuple(bounds) for bounds in np.minimum(forest.high[::97], 1e3).tolist()
    ]
    for row in collect_rows(
        forest.score(spark.createDataFrame(points + boundary_points, list(FEATURES)))
    ):
        point = [row[name] for name in FEATURES]
        leaf_mask = ((forest.low < point) & (point <= forest.high)).all(axis=1)
        assert forest.tree[leaf_mask].tolist() == list(range(N_TREES))
        assert row["score"] == pytest.approx(2 ** -forest.path_length[leaf_mask].mean())


def test_about_two_percent_of_held_out_samples_are_flagged(spark, forest):
    held_out_df = forest.score(generate_nominal_samples(spark.range(20_000), seed=7))
    assert 0.012 < held_out_df.where("if_anomaly = 1").count() / 20_000 < 0.028


def test_rows_with_missing_features_are_imputed_or_unscored(table, forest):
    rows = [
        reading(0),
        reading(0, motor_temp=85.0, motor_current=4.5, battery_pct=5.0),
        reading(0, v_lin=0.0, min_obstacle_dist=3.5),
        reading(0, v_lin=None, min_obstacle_dist=math.inf),
        reading(0, motor_temp=math.nan),
    ]
    scored_rows = sorted(forest.score(table("telemetry", numbered(rows))).collect())
    healthy, failing, explicit, imputed, unscorable = scored_rows
    assert (healthy.if_anomaly, failing.if_anomaly) == (0, 1)
    assert explicit.score == imputed.score
    assert (unscorable.scored, unscorable.score, unscorable.if_anomaly) == (
        False,
        None,
        0,
    )


@pytest.mark.parametrize("n_copies", [0, 1, 40])
def test_training_handles_empty_or_constant_input(table, n_copies):
    model = train_forest(
        table("telemetry", numbered([reading(0)] * n_copies)), "msg_id"
    )
    row = model.score(table("telemetry", [reading(0, motor_temp=99.0)])).first()
    assert (row.score, row.if_anomaly) == (0.5, 0)


def test_saved_forest_is_loaded_without_retraining(spark, forest, tmp_path):
    assert forest_training.load_forest(spark, str(tmp_path)) is None
    forest_training.save_forest(spark, forest, str(tmp_path))
    loaded = forest_training.load_or_train_forest(
        spark, "no such folder", str(tmp_path)
    )
    assert (loaded.cutoff, loaded.features) == (forest.cutoff, FEATURES)
    assert np.array_equal(loaded.path_length, forest.path_length)


def test_training_job_flags_two_percent_as_outliers(spark, data_dir):
    samples = pd.DataFrame(
        collect_rows(health_model.forest_training_job(spark, data_dir))
    )
    assert sorted(samples.sample_no) == list(range(5_000))
    assert samples.if_anomaly.sum() == 100
    motor_features = samples[["motor_temp", "motor_current"]]
    is_outlier = (
        (motor_features - motor_features.mean()).abs() > 2.5 * motor_features.std()
    ).any(axis=1)
    assert compute_roc_auc(samples.score, is_outlier) >= 0.8


def test_configured_forest_separates_motor_anomalies_from_healthy_rows(scored):
    rows = scored[scored.scored]
    assert (
        compute_roc_auc(rows.score, (rows.motor_temp > 55) | (rows.motor_current > 2.5))
        >= 0.65
    )
    nominal_rows = rows[
        rows.motor_temp.between(34, 36) & rows.motor_current.between(1.4, 1.6)
    ]
    assert nominal_rows.if_anomaly.mean() <= 0.03


def test_forest_from_history_flags_two_percent_of_fault_free_rows(spark, data_dir):
    rows = join_scores_with_telemetry(
        health_model.forest_from_history(spark, data_dir), data_dir
    )
    rows = rows[rows.scored]
    fault_msg_ids = [
        row["msg_id"]
        for row in run_duckdb_query(data_dir, load_sql("rows_in_fault_window"))
    ]
    assert 0.015 <= rows[~rows.msg_id.isin(fault_msg_ids)].if_anomaly.mean() <= 0.025
    assert (
        compute_roc_auc(rows.score, (rows.motor_temp > 55) | (rows.motor_current > 2.5))
        >= 0.8
    )


def test_forest_vs_thresholds_is_consistent_with_scores(spark, data_dir, scored):
    fault_rows = run_duckdb_query(data_dir, load_sql("rows_in_fault_window"))
    threshold_alert_ids = {
        row["msg_id"] for row in run_duckdb_query(data_dir, load_sql("health_alerts"))
    }
    anomaly_ids = set(scored.msg_id[scored.if_anomaly == 1])
    ids_by_fault_type = {
        None: set(scored.msg_id) - {row["msg_id"] for row in fault_rows}
    }
    for row in fault_rows:
        for fault_type in row["fault_types"]:
            ids_by_fault_type.setdefault(fault_type, set()).add(row["msg_id"])
    expected = [
        {
            "fault_type": fault_type,
            "n_rows": len(ids),
            "n_limit": len(ids & threshold_alert_ids),
            "n_forest": len(ids & anomaly_ids),
            "n_either": len(ids & (threshold_alert_ids | anomaly_ids)),
        }
        for fault_type, ids in ids_by_fault_type.items()
    ]
    assert_same_rows(health_model.forest_vs_thresholds(spark, data_dir), expected)


def test_cutoff_uses_full_training_set_not_tree_subsample(spark):
    training_df = generate_nominal_samples(spark.range(2 * N_TREES * SAMPLES_PER_TREE))
    n_flagged = (
        train_forest(training_df, "id")
        .score(training_df)
        .where("if_anomaly = 1")
        .count()
    )
    assert n_flagged == pytest.approx(0.02 * training_df.count(), abs=1)

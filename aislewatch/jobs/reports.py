"""Effectiveness and efficiency reports. Each stage writes a detail table and summary metrics."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, isnull, max_by, when

from aislewatch.operators import evaluation
from aislewatch.operators.answers import with_answer_match
from aislewatch.operators.forecast import backtest_forecasts
from aislewatch.operators.missions import RUN_ROBOT_KEYS
from aislewatch.primitives.staging import materialize
from aislewatch.session import run_concurrently
from aislewatch.sources.reports import Report, Summary, summary_to_df
from aislewatch.sources.tables import read_tables
from aislewatch.vocabulary import RunKind


def run_effectiveness_report(
    spark: SparkSession, history_dir: str, report_dir: str, evaluation_id: str
) -> DataFrame:
    """Score health detection, pre-alerts, forecasts and generated SQL against ground truth."""
    report = Report(spark, report_dir, evaluation_id, "effectiveness")
    telemetry, faults, question_log = read_tables(
        spark,
        history_dir,
        "telemetry",
        "injected_faults",
        "question_log",
        missing_ok=True,
    )

    def evaluate_detectors() -> Summary:
        robot_results = materialize(evaluation.replay_detection(telemetry, faults))
        detection_metrics = _write_stage(
            report,
            "detection_robots",
            robot_results.select(*RUN_ROBOT_KEYS, "has_fault", "detected"),
            *evaluation.classification_metrics("detected"),
        )
        summary = summary_to_df(spark, {"detection": detection_metrics}).drop("stage")
        report.write_table("detection_summary", summary.coalesce(1))
        live_prediction_metrics = _write_stage(
            report,
            "live_prediction_robots",
            robot_results.drop("detected"),
            *evaluation.classification_metrics("warned"),
            avg("latency_s").alias("avg_latency_s"),
        )
        return {
            "detection": detection_metrics,
            "live_prediction": live_prediction_metrics,
        }

    def evaluate_forecasts() -> Summary:
        metrics = _write_stage(
            report,
            "prediction_accuracy",
            materialize(backtest_forecasts(telemetry)),
            count("*").alias("scenarios"),
            count_if(isnull("error_s")).alias("missing"),
            avg(F.abs("error_s")).alias("mae_lead_time_s"),
        )
        return {"prediction": metrics}

    def evaluate_answers() -> Summary:
        evaluated = with_answer_match(question_log).drop(
            "reply", "expected_rows", "returned_rows"
        )
        metrics = _write_stage(
            report,
            "tag_accuracy",
            materialize(evaluated),
            count("*").alias("total"),
            count_if("correct").alias("correct"),
            avg(col("correct").cast("int")).alias("accuracy"),
        )
        return {"tag": metrics}

    return _run_stages(
        spark, report, evaluate_detectors, evaluate_forecasts, evaluate_answers
    )


def run_efficiency_report(
    spark: SparkSession, history_dir: str, report_dir: str, evaluation_id: str
) -> DataFrame:
    """Report throughput, alert latency, detection under load and repair dispatch latency."""
    report = Report(spark, report_dir, evaluation_id, "efficiency")
    table_names = ("telemetry", "anomalies", "injected_faults", "experiments")
    telemetry, anomalies, faults, experiments = read_tables(
        spark, history_dir, *table_names, missing_ok=True
    )
    latency_aggregations = [
        count("*").alias("trials"),
        count("latency_s").alias("successful"),
        avg("latency_s").alias("avg_latency_s"),
    ]

    def measure_throughput() -> Summary:
        load_tests = experiments.filter(col("run_kind") == RunKind.LOAD)
        missed_target_rate = when(col("overloaded"), col("target_msgs_s"))
        metrics = _write_stage(
            report,
            "throughput_sweep",
            materialize(evaluation.throughput_by_run(telemetry, load_tests)),
            F.min(missed_target_rate).alias("breaking_point_msgs_s"),
            F.max("achieved_msgs_s").alias("max_achieved_msgs_s"),
        )
        return {"throughput": metrics}

    def measure_alert_latency() -> Summary:
        metrics = _write_stage(
            report,
            "latency_onset_alert",
            materialize(evaluation.onset_alert_latency(faults, anomalies)),
            *latency_aggregations,
            F.max("latency_s").alias("max_latency_s"),
        )
        return {"latency": metrics}

    def measure_scalability() -> Summary:
        metrics = _write_stage(
            report,
            "scalability",
            materialize(evaluation.scores_by_load(experiments, anomalies, faults)),
            count("*").alias("levels"),
            F.max("num_robots").alias("max_robot_count"),
            max_by("precision", "num_robots").alias("precision_at_max_load"),
            max_by("recall", "num_robots").alias("recall_at_max_load"),
        )
        return {"scalability": metrics}

    def measure_dispatch_latency() -> Summary:
        trials = evaluation.dispatch_latency(telemetry, experiments)
        metrics = _write_stage(
            report, "dispatch_latency", materialize(trials), *latency_aggregations
        )
        return {"dispatch": metrics}

    return _run_stages(
        spark,
        report,
        measure_throughput,
        measure_alert_latency,
        measure_scalability,
        measure_dispatch_latency,
    )


def _write_stage(
    report: Report, table_name: str, df: DataFrame, *aggregations: Column
) -> Mapping:
    report.write_table(table_name, df)
    return df.select(*aggregations).first().asDict()


def _run_stages(
    spark: SparkSession, report: Report, *stages: Callable[[], Summary]
) -> DataFrame:
    summaries = run_concurrently(spark, stages)
    return report.file_summary(
        {stage: summary[stage] for summary in summaries for stage in summary}
    )

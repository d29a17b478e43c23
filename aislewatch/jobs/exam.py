"""End-to-end evaluation of question answering against questions with known answers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from aislewatch import schemas
from aislewatch.functions.sql_text import trim_whitespace
from aislewatch.jobs.guarded_sql import OK, SqlConsole
from aislewatch.jobs.language_models import LanguageModel
from aislewatch.jobs.prompts import DEFAULT_EVAL_SET
from aislewatch.jobs.questions import run_model_sql
from aislewatch.operators.answers import with_match_counts
from aislewatch.primitives.staging import materialize, scratch_folder
from aislewatch.session import create_local_df
from aislewatch.sources.reports import Report
from aislewatch.sources.tables import table_path

# Evaluation questions paired with their reference SQL.
EVAL_SET_SCHEMA = schemas.record(question=schemas.STRING, reference_sql=schemas.STRING)

CORRECT = "correct"


def evaluate_model(
    spark: SparkSession,
    history_dir: str,
    model: LanguageModel,
    report_dir: str,
    evaluation_id: str,
    eval_set: DataFrame | None = None,
) -> DataFrame:
    """Evaluate the model on `eval_set` (`EVAL_SET_SCHEMA`), or on the default set if omitted.

    Returns the output of `run_evaluation` and appends the questions to the history's question log.
    """
    if eval_set is None:
        eval_set = create_local_df(
            spark,
            [dict(zip(EVAL_SET_SCHEMA.names, q)) for q in DEFAULT_EVAL_SET.items()],
            EVAL_SET_SCHEMA,
        )
    ask_id = xxhash64(lit(evaluation_id), "asked_at", monotonically_increasing_id())
    questions = eval_set.select(
        *EVAL_SET_SCHEMA.names, current_timestamp().alias("asked_at")
    )
    questions = materialize(
        questions.withColumns({"ask_id": ask_id, "eval_id": lit(evaluation_id)})
    )
    evaluated = run_evaluation(
        questions, history_dir, model, Report(spark, report_dir, evaluation_id, "exam")
    )
    log_entries = evaluated.withColumnRenamed("statement", "reply")
    log_entries = log_entries.select(schemas.TABLE_SCHEMAS["question_log"].names)
    log_entries.write.parquet(
        table_path(spark, history_dir, "question_log"), mode="append"
    )
    return evaluated


def run_evaluation(
    questions: DataFrame, history_dir: str, model: LanguageModel, report: Report
) -> DataFrame:
    """Score each question (`ask_id`, `eval_id` and `EVAL_SET_SCHEMA` columns) and write the report.

    The reference and generated SQL run against the same history snapshot. The `verdict` is
    `no_truth` if the reference SQL doesn't run, `no_answer` if the generated SQL doesn't, `correct`
    if `n_matched` equals `n_expected`, and `wrong` otherwise. `eval_accuracy` is the fraction of
    the evaluation's questions answered correctly.
    """
    spark = questions.sparkSession
    console = SqlConsole(spark, history_dir, scratch_folder(spark, "results"))
    reference_sql = trim_whitespace(col("reference_sql")).alias("statement")
    expected = console.run_all(questions.select("*", reference_sql)).select(
        *questions.columns,
        col("rows").alias("expected_rows"),
        col("error").alias("truth_error")
    )
    actual = run_model_sql(questions, model, console).withColumnRenamed(
        "rows", "returned_rows"
    )
    joined = actual.join(
        expected.select("ask_id", "expected_rows", "truth_error"), "ask_id"
    )

    # Deduplicate by statement pair: many questions share one, and comparing results is expensive.
    joined = materialize(
        joined.withColumn("pair", struct("reference_sql", "statement"))
    )
    distinct_pairs = joined.select(
        "pair", "expected_rows", "returned_rows"
    ).dropDuplicates(["pair"])
    match_counts = with_match_counts(distinct_pairs).select(
        "pair", "n_expected", "n_matched"
    )
    verdict = (
        when(isnull("expected_rows"), "no_truth")
        .when(col("status") != OK, "no_answer")
        .when(col("n_matched") == col("n_expected"), CORRECT)
        .otherwise("wrong")
    )
    evaluated = joined.join(materialize(match_counts), "pair").withColumns(
        {
            "verdict": verdict,
            "correct": verdict == CORRECT,
            "n_matched": when(col("status") == OK, col("n_matched")),
            "error_text": coalesce("truth_error", "error"),
        }
    )
    scores = _write_evaluation_report(evaluated, report).select(
        "eval_id", col("accuracy").alias("eval_accuracy")
    )
    return evaluated.join(scores, "eval_id")


def _write_evaluation_report(evaluated: DataFrame, report: Report) -> DataFrame:
    """Write the per-question results table and add each evaluation's scores to the report index."""
    question_columns = [
        "ask_id",
        "eval_id",
        *EVAL_SET_SCHEMA.names,
        "statement",
        "attempts",
    ]
    report.write_table(
        "tag_accuracy",
        evaluated.select(*question_columns, "verdict", "correct", "error_text"),
    )
    scores = materialize(
        evaluated.groupBy("eval_id")
        .agg(count("*").alias("total"), count_if("correct").alias("correct"))
        .withColumn("accuracy", col("correct") / col("total"))
    )
    metrics = scores.select("eval_id", struct("total", "correct", "accuracy")).orderBy(
        "eval_id"
    )
    report.file_summary({eval_id: row.asDict() for eval_id, row in metrics.collect()})
    return scores

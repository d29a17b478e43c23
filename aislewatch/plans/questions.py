"""Text-to-SQL queries: natural-language questions and the SQL an LLM generated for them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col

from aislewatch.jobs.exam import run_evaluation
from aislewatch.jobs.guarded_sql import SqlConsole
from aislewatch.jobs.language_models import recorded_model
from aislewatch.jobs.questions import answer_questions
from aislewatch.operators import answers
from aislewatch.primitives.staging import scratch_folder
from aislewatch.sources.reports import Report
from aislewatch.sources.tables import read_table


def extract_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the SQL statement from each raw model reply."""
    return answers.extract_statements(_read_question_log(spark, data_dir))


def sql_guard_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every logged statement against the read-only SQL guard."""
    return answers.audit_statements(_read_question_log(spark, data_dir))


def guarded_sql_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each logged statement against the history tables and return its outcome."""
    results = _create_sql_console(spark, data_dir).run_all(extract_sql(spark, data_dir))
    return results.select("ask_id", "status", "column_names", "n_rows")


def natural_language_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every recorded question against the current history tables using its recorded replies.

    A dialog has one reply per attempt. The question log has only one reply per question, so those
    questions get no correction attempt.
    """
    dialogs = read_table(spark, data_dir, "question_dialogs", missing_ok=True)
    logged = _read_question_log(spark, data_dir).select(
        "ask_id", "question", array("reply")
    )
    questions = dialogs.select("ask_id", "question", "replies").union(logged)
    return answer_questions(
        questions, recorded_model, _create_sql_console(spark, data_dir)
    )


def question_evaluation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each recorded evaluation question and include its evaluation's overall accuracy."""
    questions = read_table(spark, data_dir, "question_dialogs").filter(
        col("eval_id").isNotNull()
    )
    report = Report(spark, scratch_folder(spark, "reports"), "recorded-exams", "exam")
    results = run_evaluation(questions, data_dir, recorded_model, report)
    return results.select(
        "ask_id", "eval_id", "verdict", "n_expected", "n_matched", "eval_accuracy"
    )


def answer_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the model's result matches the expected result for each logged question."""
    matched = answers.with_answer_match(_read_question_log(spark, data_dir))
    return matched.select("ask_id", "n_expected", "n_matched", "correct")


def answer_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of questions that the model answered correctly in each evaluation."""
    return answers.answer_accuracy(_read_question_log(spark, data_dir))


def _read_question_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "question_log")


def _create_sql_console(spark: SparkSession, data_dir: str) -> SqlConsole:
    return SqlConsole(spark, data_dir, scratch_folder(spark, "results"))

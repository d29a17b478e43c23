"""Answer natural language questions about the history tables.

A language model generates SQL, the console validates and runs it, a failed statement is corrected
once, and the result is summarized as text. Each step processes all questions as a batch.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    format_string,
    isnotnull,
    isnull,
    lit,
    nullif,
    struct,
    when,
)

from aislewatch.functions.sql_text import extract_statement, trim_whitespace
from aislewatch.functions.wording import summarize_result
from aislewatch.jobs.guarded_sql import (
    FAILED,
    MAX_RESULT_ROWS,
    OK,
    REJECTED,
    SqlConsole,
)
from aislewatch.jobs.language_models import LanguageModel, Step
from aislewatch.jobs.prompts import ANSWER_SYSTEM_PROMPT, build_sql_system_prompt
from aislewatch.primitives.staging import as_text_lookup, materialize
from aislewatch.session import union_all

NO_QUESTION, NO_REPLY = "no_question", "no_reply"


def answer_questions(
    questions: DataFrame, model: LanguageModel, console: SqlConsole
) -> DataFrame:
    """Return the `run_model_sql` output per `ask_id`, with an `answer` based on the full result.

    The model generates the answer. If it gives none, a templated summary is used as a fallback.
    """
    # Result rows are large and shared by many questions, so join them back only after the shuffles.
    outcomes = run_model_sql(questions, model, console).drop("rows")
    result_keys = ["question", "statement"]
    results = console.with_rows(
        outcomes.filter(col("status") == OK).dropDuplicates(result_keys)
    )
    user_prompt = format_string(
        "Question: %s\nQuery: %s\nResult:\n%s", *result_keys, "rows"
    )
    messages = [
        _chat_message("system", ANSWER_SYSTEM_PROMPT),
        _chat_message("user", user_prompt),
    ]
    fallback = summarize_result(col("rows"), col("column_names"), MAX_RESULT_ROWS)
    answer = coalesce(nullif(trim_whitespace(col("reply")), lit("")), fallback).alias(
        "answer"
    )
    answers = _call_model(model, Step.WORD_ANSWER, results, messages).select(
        *result_keys, answer
    )
    answered = outcomes.join(as_text_lookup(answers), result_keys, "left")
    return console.with_rows(answered).select(
        "ask_id",
        *result_keys,
        "attempts",
        "status",
        "column_names",
        "n_rows",
        col("rows").alias("result_rows"),
        "answer",
        "error",
    )


def run_model_sql(
    questions: DataFrame, model: LanguageModel, console: SqlConsole
) -> DataFrame:
    """Generate and run SQL per `question`, adding the final `statement`, its result and `attempts`.

    A rejected or failed statement is sent back to the model with its error for one retry. Blank
    questions are not sent to the model, and calls that return no reply are not retried.
    """

    def run_attempt(
        attempt: int, step: Step, pending: DataFrame, messages: list[Column]
    ) -> DataFrame:
        statement = when(isnotnull("reply"), extract_statement(col("reply"))).alias(
            "statement"
        )
        generated = materialize(
            _call_model(model, step, pending, messages).select(
                *questions.columns, statement
            )
        )
        outcomes = console.run_all(generated.filter(isnotnull("statement")))
        unanswered = _with_status(
            generated.filter(isnull("statement")), NO_REPLY, "the model gave no reply"
        )
        return union_all([outcomes, unanswered]).withColumn("attempts", lit(attempt))

    initial_messages = [
        _chat_message("system", build_sql_system_prompt()),
        _chat_message("user", col("question")),
    ]
    retry_prompt = format_string(
        "That failed: %s\nReply with the corrected query.", "error"
    )
    retry_messages = [
        _chat_message("assistant", col("statement")),
        _chat_message("user", retry_prompt),
    ]
    is_blank = trim_whitespace(col("question")) == ""
    needs_retry = col("status").isin(REJECTED, FAILED)

    first_attempt = run_attempt(
        1, Step.WRITE_SQL, questions.filter(~is_blank), initial_messages
    )
    second_attempt = run_attempt(
        2,
        Step.FIX_SQL,
        first_attempt.filter(needs_retry),
        initial_messages + retry_messages,
    )
    blank_questions = _with_status(
        questions.filter(is_blank), NO_QUESTION, "the question is blank"
    )
    return union_all(
        [
            first_attempt.filter(~needs_retry),
            second_attempt,
            blank_questions.withColumn("attempts", lit(0)),
        ]
    )


def _with_status(df: DataFrame, status: str, error: str) -> DataFrame:
    return df.withColumns({"status": lit(status), "error": lit(error)})


def _call_model(
    model: LanguageModel, step: Step, questions: DataFrame, messages: list[Column]
) -> DataFrame:
    return model(
        questions.withColumns({"step": lit(step), "messages": array(*messages)})
    )


def _chat_message(role: str, content: Column | str) -> Column:
    return struct(lit(role).alias("role"), lit(content).alias("content"))

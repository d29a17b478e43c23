"""All questions, model replies and API keys in these tests are synthetic."""

import csv
import io
import json
import math
import re
import urllib.request
from functools import cache

import duckdb
import pytest

from aislewatch import schemas
from aislewatch.jobs.exam import EVAL_SET_SCHEMA, evaluate_model
from aislewatch.jobs.guarded_sql import SqlConsole
from aislewatch.jobs.language_models import ChatEndpoint, ChatModel, recorded_model
from aislewatch.jobs.prompts import DEFAULT_EVAL_SET, FEW_SHOT_EXAMPLES
from aislewatch.jobs.questions import answer_questions
from aislewatch.operators import answers
from aislewatch.plans import questions as queries
from aislewatch.plans.sql import load_sql
from aislewatch.primitives import staging
from aislewatch.session import create_local_df
from aislewatch.sources.reports import read_index
from aislewatch.sources.tables import read_table
from tests.builders import numbered, reading, read_rows, write_rows
from tests.comparison import (
    assert_same_rows,
    open_tables,
    get_query_plan,
    run_duckdb_query,
)


@pytest.fixture
def history_dir(tmp_path):
    rows = numbered(reading(second, robot_id=f"R{second % 2}") for second in range(600))
    write_rows(tmp_path / "history/telemetry/first.parquet", "telemetry", rows)
    return tmp_path / "history"


@pytest.fixture
def scripted_model():
    def complete(messages: list[dict]) -> str | None:
        prompt = messages[-1]["content"]
        if prompt.startswith("Question: "):
            return f" In short: {prompt.splitlines()[-1]} "
        if "UNRESOLVED_COLUMN" in prompt:
            return "SELECT count(DISTINCT robot_id) AS n FROM telemetry"
        return {
            "How many messages?": "Sure!\n```sql\nSELECT count(*) AS n FROM telemetry;\n```",
            "How many robots?": "SELECT count(DISTINCT robot) FROM telemetry",
            "Tidy up, please.": "DROP TABLE telemetry",
        }.get(prompt)

    return ChatModel(complete, concurrency=2)


def make_question_log_df(table, **columns: list):
    rows = [dict(zip(columns, values)) for values in zip(*columns.values())]
    return table("question_log", numbered(rows, "ask_id"))


def run_all(spark, history_dir, output_dir, statements) -> list:
    rows = [{"statement": statement} for statement in statements]
    statements_df = create_local_df(
        spark, rows, schemas.record(statement=schemas.STRING)
    )
    return (
        SqlConsole(spark, str(history_dir), str(output_dir))
        .run_all(statements_df)
        .collect()
    )


@cache
def result_in_duckdb(data_dir: str, statement: str):
    with open_tables(data_dir) as connection:
        connection.execute("CREATE MACRO size(items) AS len(items)")
        try:
            return connection.sql(statement).to_arrow_table()[:500]
        except duckdb.Error:
            return None


def get_duckdb_outcome(data_dir: str, statement: str) -> tuple:
    result = result_in_duckdb(data_dir, statement)
    return (
        ("failed", None, None)
        if result is None
        else ("ok", result.column_names, len(result))
    )


def test_extracts_sql_from_first_closed_code_fence(table):
    cases = {
        None: (False, ""),
        "\u00a0SELECT 1; ;;\u2003\n": (False, "SELECT 1;"),
        "So: ```SQL\nSELECT 1;\n``` or ```SELECT 2```": (True, "SELECT 1"),
        "```sql SELECT 1": (False, "```sql SELECT 1"),
        "``````": (True, ""),
        "`````": (False, "`````"),
        "a" + " " * 200_000 + "b ": (False, "a" + " " * 200_000 + "b"),
    }
    extracted = sorted(
        answers.extract_statements(
            make_question_log_df(table, reply=list(cases))
        ).collect()
    )
    assert [row[1:] for row in extracted] == list(cases.values())


def test_sql_guard_reports_first_rejection_reason(table):
    cases = {
        " ; ": ("empty", None),
        "DROP x; SELECT 1": ("multiple_statements", None),
        "SELECTED rows": ("not_select", None),
        "select 'set' -- or Update": ("forbidden_keyword", "UPDATE"),
        "SELECT éDROPé": ("forbidden_keyword", "DROP"),
        "WITH dropped AS (SELECT offset, set_1, ſet FROM t) SELECT(1)": (
            "allowed",
            None,
        ),
    }
    audited = sorted(
        answers.audit_statements(
            make_question_log_df(table, reply=list(cases))
        ).collect()
    )
    assert [row[1:] for row in audited] == list(cases.values())


def test_results_match_by_value_within_tolerance(table):
    cases = [
        ('[{"a": "R1", "b": 10}]', '[{"x": 10.5, "y": "R1", "z": 0}]', (1, 1, True)),
        ('[{"a": "R1", "b": 10}]', '[{"x": "R1"}, {"y": 10}]', (1, 0, False)),
        (
            '[{"a": 10}, {"a": 10}, {"a": 1}]',
            '[{"a": 9.5}, {"a": true, "b": "1"}]',
            (3, 2, False),
        ),
        ('[{"a": "7"}, {"a": "8"}]', '[{"a": 7, "b": 8.0}]', (2, 1, False)),
        ('[{"a": null}, {"a": true}]', '[{"a": null, "b": "true"}]', (2, 1, False)),
        ("[]", None, (0, 0, True)),
        (
            f'[{{"a": "{10**19}"}}, {{"a": "{-(7**60)}"}}]',
            f'[{{"a": {10**19}}}]',
            (2, 1, False),
        ),
        (
            f'[{{"a": "{-(7**60)}", "b": 1}}]',
            f'[{{}}, {{"a": {-(7**60)}, "b": 1}}]',
            (1, 1, True),
        ),
        ('[{"a": 1}],"b": 2', '[{"a": 1}]', (None, None, False)),
        ('[{"a": 1}]', '[{"a": 1}, 2]', (1, 0, False)),
        ('[{"a": 1}, null]', '[{"a": 1}]', (None, None, False)),
        ('{"a": 1}', '[{"a": 1}]', (None, None, False)),
    ]
    expected, returned, verdicts = zip(*cases)
    log_df = make_question_log_df(table, expected_rows=expected, returned_rows=returned)
    matched_df = answers.with_answer_match(log_df)
    assert tuple(row[-3:] for row in sorted(matched_df.collect())) == verdicts


def test_console_limits_rows_blocks_unsafe_sql_and_continues_on_error(
    spark, history_dir, tmp_path
):
    cases = {
        "SELECT msg_id FROM telemetry ORDER BY msg_id DESC": ("ok", ["msg_id"], 500),
        "SELECT 1 AS `a.b`, double('NaN') AS n, 3 AS n": ("ok", ["a.b", "n", "n"], 1),
        "SELECT ts FROM TELEMETRY WHERE false": ("ok", ["ts"], 0),
        "SELECT * FROM anomalies": ("failed", None, None),
        "SELECT raise_error(robot_id) FROM telemetry": ("failed", None, None),
        "SELECT (": ("failed", None, None),
        f"SELECT * FROM parquet.`{history_dir}/telemetry`": ("failed", None, None),
        "SELECT java_method('java.lang.System', 'getProperty', 'user.dir')": (
            "failed",
            None,
            None,
        ),
        "SELECT (SELECT TRANSFORM (1) USING 'cat' AS line)": ("failed", None, None),
        "SELECT ts FROM telemetry JOIN telemetry b USING (ts) LIMIT 7": (
            "ok",
            ["ts"],
            7,
        ),
        "DELETE FROM telemetry": ("rejected", None, None),
        "SELECT * FROM global_temp.telemetry": ("failed", None, None),
        "SELECT 1 WHERE EXISTS (SELECT * FROM global_temp.telemetry)": (
            "failed",
            None,
            None,
        ),
        "WITH t AS (SELECT * FROM global_temp.telemetry) SELECT * FROM t": (
            "failed",
            None,
            None,
        ),
        "SELECT ts FROM IDENTIFIER('tele' || 'metry') LIMIT 2": ("ok", ["ts"], 2),
        "WITH t(n) AS (VALUES 1, 2) SELECT n FROM t, range(3)": ("ok", ["n"], 6),
    }
    spark.range(3).createOrReplaceGlobalTempView("telemetry")
    for row in run_all(spark, history_dir, tmp_path / "out", [*cases] * 2):
        assert (row.status, row.column_names, row.n_rows) == cases[row.statement]
        assert (row.error is None) == (row.status == "ok")

    files = (tmp_path / "out").rglob("*.json")
    output_records = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    assert len(output_records) == len(cases) - 1
    (truncated_rows,) = [
        json.loads(record["rows"])
        for record in output_records
        if record.get("n_rows") == 500
    ]
    assert (truncated_rows[0], truncated_rows[-1]) == ({"msg_id": 599}, {"msg_id": 100})


def test_statements_read_newly_appended_history(spark, history_dir, tmp_path):
    statements = ["SELECT count(*) AS n FROM telemetry"]
    assert (
        run_all(spark, history_dir, tmp_path / "before", statements)[0].rows
        == '[{"n":600}]'
    )
    write_rows(history_dir / "telemetry/second.parquet", "telemetry", [reading(601)])
    assert (
        run_all(spark, history_dir, tmp_path / "after", statements)[0].rows
        == '[{"n":601}]'
    )


def test_few_shot_and_eval_set_statements_run_without_errors(
    spark, small_data_dir, tmp_path
):
    statements = [*FEW_SHOT_EXAMPLES.values(), *DEFAULT_EVAL_SET.values()]
    outcomes = run_all(spark, small_data_dir, tmp_path / "out", statements)
    assert [row.error for row in outcomes] == [None] * len(statements)


def test_logged_statement_outcomes_match_duckdb(spark, data_dir):
    verdicts = {
        row["ask_id"]: row
        for row in run_duckdb_query(data_dir, load_sql("sql_guard_audit"))
    }
    expected = []
    for request in run_duckdb_query(data_dir, load_sql("extract_sql")):
        outcome = "rejected", None, None
        if verdicts[request["ask_id"]]["verdict"] == "allowed":
            outcome = get_duckdb_outcome(data_dir, request["statement"])
        columns = ("ask_id", "status", "column_names", "n_rows")
        expected.append(dict(zip(columns, (request["ask_id"], *outcome))))
    assert_same_rows(queries.guarded_sql_job(spark, data_dir), expected)


def test_failed_sql_is_retried_once(
    table, spark, scripted_model, history_dir, tmp_path
):
    questions = ["How many messages?", "How many robots?", "Tidy up, please."]
    requests_df = make_question_log_df(table, question=questions * 2)
    console = SqlConsole(spark, str(history_dir), str(tmp_path / "out"))
    answers_df = answer_questions(
        requests_df.select("ask_id", "question"), scripted_model, console
    )
    assert [
        (row.attempts, row.status, row.answer) for row in sorted(answers_df.collect())
    ] == [
        (1, "ok", 'In short: [{"n":600}]'),
        (2, "ok", 'In short: [{"n":2}]'),
        (2, "no_reply", None),
    ] * 2


def test_answers_include_and_summarize_all_returned_rows(
    spark, table, history_dir, tmp_path
):
    cases = {
        ("SELECT 1 WHERE false",): "Nothing in the history matches.",
        ("SELECT (", "SELECT count(*) AS n_msgs FROM telemetry"): "The n msgs is 600.",
        ("SELECT 'R1' id, 2 / 3 load, NULL goal",): (
            "There is one result: id is R1, load is 0.667 and goal is unknown."
        ),
        (
            "SELECT robot_id, min(msg_id) AS opener FROM telemetry GROUP BY 1 ORDER BY 1",
        ): (
            "There are 2 results. In the first, robot id is R0 and opener is 0. "
            "The opener ranges from 0 to 1."
        ),
        (None, "SELECT 1"): None,
        ("SELECT msg_id FROM telemetry ORDER BY 1 DESC",): (
            "These are the first 500 results, and there may be more. In the first, msg id is 599. "
            "The msg id ranges from 100 to 599."
        ),
    }
    requests = [
        {"question": " "},
        *({"question": "Well?", "replies": replies} for replies in cases),
    ]
    console = SqlConsole(spark, str(history_dir), str(tmp_path / "out"))
    dialogs_df = table("question_dialogs", numbered(requests, "ask_id"))
    blank_row, *answer_rows = sorted(
        answer_questions(dialogs_df, recorded_model, console).collect()
    )
    assert (blank_row.status, blank_row.attempts) == ("no_question", 0)
    assert [row.answer for row in answer_rows] == list(cases.values())
    assert [row["msg_id"] for row in json.loads(answer_rows[-1].result_rows)] == [
        *range(599, 99, -1)
    ]


@pytest.mark.parametrize("max_broadcast_rows", [staging.MAX_BROADCAST_ROWS, 0])
def test_shared_result_is_not_shuffled_per_request(
    spark, table, history_dir, tmp_path, stored_plans, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(staging, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    repeated_request = {
        "question": "Which?",
        "replies": ["SELECT msg_id FROM telemetry ORDER BY 1"],
    }
    requests = [
        {"question": "Tidy up.", "replies": ["DROP TABLE telemetry"] * 2},
        *[repeated_request] * 50,
    ]
    console = SqlConsole(spark, str(history_dir), str(tmp_path / "out"))
    dialogs_df = table("question_dialogs", numbered(requests, "ask_id"))
    answers_df = answer_questions(dialogs_df, recorded_model, console)

    plans = "".join([*stored_plans, get_query_plan(answers_df)])
    shuffled_columns = [
        set(re.findall(r"(\w+)#", line))
        for line in re.findall(r"\) Exchange\n(.*)", plans)
    ]
    assert any({"question", "statement"} <= columns for columns in shuffled_columns)
    assert not any({"ask_id", "rows"} <= columns for columns in shuffled_columns)

    rejected_row, *answer_rows = sorted(answers_df.collect())
    assert (rejected_row.status, rejected_row.result_rows, rejected_row.answer) == (
        "rejected",
        None,
        None,
    )
    expected_rows = [{"msg_id": msg_id} for msg_id in range(500)]
    assert [json.loads(row.result_rows) for row in answer_rows] == [expected_rows] * 50
    assert all(
        row.answer.endswith("The msg id ranges from 0 to 499.") for row in answer_rows
    )


def test_text_lookup_with_long_answers_is_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(staging, "MAX_BROADCAST_ROWS", 10)
    requests_df = spark.range(3).selectExpr("string(id) AS question")
    for length, join_strategy in ((10, "BroadcastHashJoin"), (10_000, "SortMergeJoin")):
        answers_df = requests_df.selectExpr(
            "question", f"repeat('a', {length}) AS answer"
        )
        assert join_strategy in get_query_plan(
            requests_df.join(staging.as_text_lookup(answers_df), "question", "left")
        )


def test_evaluation_scores_answers_and_writes_report_and_log(
    spark, scripted_model, history_dir, tmp_path
):
    cases = [
        (
            "How many messages?",
            " SELECT count(msg_id) FROM telemetry\n",
            ("correct", 1, 1),
        ),
        ("How many messages?", "SELECT 600;", ("no_truth", None, None)),
        ("How many messages?", None, ("no_truth", None, None)),
        ("How many robots?", "SELECT 3", ("wrong", 1, 0)),
        ("Tidy up, please.", "SELECT 1", ("no_answer", 1, None)),
    ]
    eval_df = create_local_df(
        spark,
        [dict(zip(EVAL_SET_SCHEMA.names, case)) for case in cases],
        EVAL_SET_SCHEMA,
    )
    reports_dir = tmp_path / "reports"
    result_df = evaluate_model(
        spark, str(history_dir), scripted_model, str(reports_dir), "trial", eval_df
    )
    verdicts = result_df.selectExpr(
        *EVAL_SET_SCHEMA.names, "(verdict, n_expected, n_matched)"
    ).collect()
    assert set(verdicts) == set(cases)

    (entry,) = read_index(spark, str(reports_dir))
    assert entry["summary"] == {"trial": {"total": 5, "correct": 1, "accuracy": 0.2}}
    report_rows = [
        row
        for file in reports_dir.rglob("*.csv")
        for row in csv.DictReader(file.open())
    ]
    assert sorted(row["correct"] for row in report_rows) == ["false"] * 4 + ["true"]
    log_df = read_table(spark, str(history_dir), "question_log")
    assert answers.answer_accuracy(log_df).collect() == [("trial", 5, 1, 3, 0.2)]


@pytest.fixture(scope="module")
def recorded_answers(spark, data_dir) -> dict:
    return {
        row.ask_id: row
        for row in queries.natural_language_answers(spark, data_dir).collect()
    }


def test_every_recorded_question_returns_answer_or_error(data_dir, recorded_answers):
    requests = [
        *read_rows(data_dir, "question_log"),
        *read_rows(data_dir, "question_dialogs"),
    ]
    assert recorded_answers.keys() == {request["ask_id"] for request in requests}
    for row in recorded_answers.values():
        assert (row.status == "ok") == (row.answer is not None) == (row.error is None)
        if row.status == "ok":
            duckdb_outcome = get_duckdb_outcome(data_dir, row.statement)
            assert len(json.loads(row.result_rows)) == row.n_rows == duckdb_outcome[2]
    assert any(row.attempts == 2 and row.answer for row in recorded_answers.values())


def test_recorded_evaluations_match_reference_implementation(
    spark, data_dir, recorded_answers
):
    def values_match(expected: object, actual: object) -> bool:
        if type(expected) in (int, float) and math.isfinite(expected):
            return type(actual) in (int, float) and abs(expected - actual) <= 0.5
        expected = None if type(expected) is float else expected
        return (
            (type(actual), actual) == (type(expected), expected)
            or type(actual) is int
            and str(actual) == expected
        )

    def evaluate_answer(request: dict) -> tuple:
        reference_sql = (request["reference_sql"] or "").strip()
        answer = recorded_answers[request["ask_id"]]
        is_allowed = (
            reference_sql.startswith(("SELECT", "WITH")) and ";" not in reference_sql
        )
        ground_truth = result_in_duckdb(data_dir, reference_sql) if is_allowed else None
        if ground_truth is None or answer.status != "ok":
            return (
                ("no_truth", None, None)
                if ground_truth is None
                else ("no_answer", len(ground_truth), None)
            )
        expected_rows = json.loads(json.dumps(ground_truth.to_pylist(), default=float))
        actual_rows = [row.values() for row in json.loads(answer.result_rows)]
        n_matched = sum(
            any(
                all(any(values_match(v, w) for w in actual) for v in row.values())
                for actual in actual_rows
            )
            for row in expected_rows
        )
        return (
            "correct" if n_matched == len(ground_truth) else "wrong",
            len(ground_truth),
            n_matched,
        )

    requests = [
        request
        for request in read_rows(data_dir, "question_dialogs")
        if request["eval_id"] is not None
    ]
    results = queries.question_evaluation_job(spark, data_dir).collect()
    assert {row.ask_id: row[2:5] for row in results} == {
        request["ask_id"]: evaluate_answer(request) for request in requests
    }
    for row in results:
        correct_flags = [
            other.verdict == "correct"
            for other in results
            if other.eval_id == row.eval_id
        ]
        assert row.eval_accuracy == pytest.approx(
            sum(correct_flags) / len(correct_flags)
        )


def test_endpoint_retries_and_returns_none_when_exhausted(monkeypatch):
    valid_response = io.BytesIO(b'{"choices": [{"message": {"content": "SELECT 1"}}]}')
    responses = [io.BytesIO(b"{}"), valid_response]
    requests = []

    def fake_urlopen(request, timeout):
        requests.append(request)
        if not responses:
            raise TimeoutError
        return responses.pop(0)

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    endpoint = ChatEndpoint(
        "https://models.example/chat", "tiny", "made-up-key", pauses_s=(0, 0)
    )
    assert endpoint([{"role": "user", "content": "?"}]) == "SELECT 1"
    assert json.loads(requests[0].data)["model"] == "tiny"
    assert requests[0].get_header("Authorization") == "Bearer made-up-key"
    assert endpoint([]) is None
    assert "made-up-key" not in repr(endpoint)

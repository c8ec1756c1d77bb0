import csv
from pathlib import Path

import duckdb
import pytest

from tests.support import frame, rows, run_sql, sql_rows
from tickerloom.jobs.statements import run_replies
from tickerloom.operators.sql_console import RefusedStatement, SqlConsole
from tickerloom.plans.context import HAS_QUESTION_SQL
from tickerloom.plans.statements import run_generated_sql

# Synthetic test statements that must never be executed.
REJECTED_STATEMENTS = [
    "",
    "-- only a comment",
    "These tables say nothing about that.",
    "items",
    "SELECT missing FROM items",
    "SELECT 1; SELECT 2",
    "SELECT 1; DROP VIEW items",
    "DROP VIEW items",
    "CREATE OR REPLACE TEMP VIEW items AS SELECT 1",
    "WITH x AS (SELECT 1) INSERT INTO items SELECT * FROM x",
    "FROM items INSERT OVERWRITE DIRECTORY 'out' USING csv SELECT name",
    "SET spark.sql.ansi.enabled = false",
    "EXECUTE IMMEDIATE 'DROP VIEW items'",
    "BEGIN DROP VIEW items; END",
    "SELECT * FROM text.`/etc/hostname`",
    "SELECT TRANSFORM(name) USING 'cat' AS x FROM items",
    "SELECT reflect('java.lang.System', 'getProperty', 'user.dir')",
    "SELECT (SELECT java_method('java.lang.System', 'getProperty', 'user.dir'))",
    "SELECT 1 FROM items WHERE try_reflect('java.lang.System', 'getProperty', name) IS NULL",
]


@pytest.fixture(scope="module")
def console(spark):
    return SqlConsole(
        spark, {"items": frame(spark, "name string, n int", [("a", 1), ("b", 0)])}
    )


@pytest.mark.parametrize("text", REJECTED_STATEMENTS)
def test_rejects_anything_but_a_single_read_only_query(console, text):
    with pytest.raises(RefusedStatement):
        console.query(text)
    assert console.query("TABLE items").count() == 2


def test_allows_comments_semicolons_and_blocked_keywords_in_literals(console):
    statement = "-- drop nothing\nSELECT '; DELETE reflect(' AS x, WEEK('2021-01-01') /* ; */ ; -- end"
    assert rows(console.query(statement)) == [("; DELETE reflect(", 53)]


def test_bound_parameters_prevent_sql_injection(console):
    statement = "SELECT n FROM items WHERE name = :name"
    assert rows(console.query(statement, {"name": "a"})) == [(1,)]
    assert rows(console.query(statement, {"name": "a' OR '1' = '1"})) == []
    assert rows(console.query(statement, {"name": "\\' OR true --"})) == []


def test_views_and_functions_do_not_leak_into_caller_session(spark, console):
    assert console.query("TABLE items").sparkSession is spark
    assert not spark.catalog.tableExists("items") and not spark.catalog.functionExists(
        "week"
    )
    assert (
        spark.sql("SHOW VIEWS IN global_temp")
        .filter("namespace = 'global_temp'")
        .isEmpty()
    )


def test_results_are_exported_and_errors_reported(spark, console, tmp_path):
    statements = [
        "SELECT name, name, array(n) AS `a.b` FROM items ORDER BY n",
        "SELECT 1 / n FROM items",
        "SELECT name FROM items WHERE false",
        "SELECT count(*) AS n FROM items WHERE n > 5 GROUP BY name",
    ]
    replies_df = frame(
        spark, "query_id bigint, sql_reply string", enumerate(statements)
    )
    report_df = run_replies(replies_df, console, str(tmp_path))
    succeeded, failed, *empty_results = report_df.orderBy("query_id").collect()
    assert (succeeded.status, succeeded.n_rows, succeeded.column_names) == (
        "ok",
        2,
        "name,name,a.b",
    )
    (csv_file,) = Path(succeeded.csv_path).glob("*.csv")
    csv_rows = list(csv.reader(csv_file.read_text().splitlines()))
    assert csv_rows == [
        ["name_1", "name_2", "a.b"],
        ["b", "b", "[0]"],
        ["a", "a", "[1]"],
    ]
    assert (failed.status, failed.n_rows) == (
        "error",
        None,
    ) and "DIVIDE_BY_ZERO" in failed.reason
    assert [(row.status, row.n_rows) for row in empty_results] == [("ok", 0), ("ok", 0)]
    assert not any(
        row.csv_path or (tmp_path / f"query-{row.query_id}").exists()
        for row in empty_results
    )


def test_statement_runs_once_and_does_not_overwrite_existing_export(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    console = SqlConsole(
        spark, {"numbers": spark.range(10).mapInArrow(count_rows, "id bigint")}
    )
    statement = (
        "SELECT id % 2 AS parity FROM numbers GROUP BY parity HAVING max(id) = 9"
    )
    replies_df = frame(spark, "query_id bigint, sql_reply string", [(1, statement)])
    (first_result,) = run_replies(replies_df, console, str(tmp_path)).collect()
    assert (first_result.status, first_result.n_rows) == ("ok", 1)
    assert rows_read.value == 10

    exported_files = sorted(Path(first_result.csv_path).iterdir())
    (second_result,) = run_replies(replies_df, console, str(tmp_path)).collect()
    assert second_result.status == "error" and "already exists" in second_result.reason
    assert sorted(Path(first_result.csv_path).iterdir()) == exported_files


def test_generated_sql_results_match_duckdb(spark, data_dir):
    replies_sql = f"""SELECT query_id, sql_reply FROM questions
                  WHERE app = 'sql' AND sql_reply IS NOT NULL AND {HAS_QUESTION_SQL}"""
    expected = []
    for query_id, reply in sql_rows(data_dir, replies_sql):
        statement = reply.replace("```sql", "").replace("```", "").strip()
        outcome = ("error", None, None)
        try:
            if [s.type for s in duckdb.extract_statements(statement)] == [
                duckdb.StatementType.SELECT
            ]:
                result = run_sql(data_dir, statement)
                outcome = ("ok", result.num_rows, ",".join(result.column_names))
        except duckdb.Error:
            pass
        expected.append((query_id, statement, *outcome))
    assert rows(run_generated_sql(spark, data_dir)) == expected

"""Queries that run SQL written by analysts or by a language model."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from tickerloom.jobs.statements import generate_and_run, run_replies
from tickerloom.operators import generation
from tickerloom.operators.search import filter_questions
from tickerloom.operators.sql_console import SqlConsole
from tickerloom.runtime import make_unique_path
from tickerloom.sources.files import read_table
from tickerloom.sources.schemas import SQL_TABLES

DEFAULT_QUERY = """
    SELECT ticker, avg(close_price) AS avg_price FROM prices_daily
    WHERE trade_date BETWEEN make_date(:year, 1, 1) AND make_date(:year, 12, 31)
    GROUP BY ticker"""
DEFAULT_PARAMETERS = {"year": 2021}


def _create_console(
    spark: SparkSession, data_dir: str, tables: Iterable[str] = SQL_TABLES
) -> SqlConsole:
    return SqlConsole(
        spark, {name: read_table(spark, data_dir, name) for name in tables}
    )


def adhoc_sql(
    spark: SparkSession,
    data_dir: str,
    query: str = DEFAULT_QUERY,
    parameters: Mapping[str, object] = DEFAULT_PARAMETERS,
    tables: Iterable[str] = SQL_TABLES,
) -> DataFrame:
    """Run a read-only query on `tables`. The default query returns mean prices for 2021."""
    return _create_console(spark, data_dir, tables).query(query, parameters)


MEAN_PRICES_OF_2021_SQL = """
    SELECT ticker, avg(close_price) AS avg_price FROM prices_daily
    WHERE year(trade_date) = 2021 GROUP BY ticker"""


def sql_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a text-to-SQL prompt for each data question."""
    return generation.build_sql_prompts(
        read_table(spark, data_dir, "questions"), SQL_TABLES
    )


def run_generated_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run read-only SQL from stored model responses, export results, and report on every response."""
    responses = filter_questions(read_table(spark, data_dir, "questions"), "sql")
    report = run_replies(
        responses,
        _create_console(spark, data_dir),
        make_unique_path(spark, "sql-exports"),
    )
    return report.drop("csv_path", "reason")


def generate_sql(
    spark: SparkSession, data_dir: str, model: generation.Model
) -> DataFrame:
    """Generate SQL with `model` for each data question, run it, export results, and return a report."""
    questions = read_table(spark, data_dir, "questions")
    export_dir = make_unique_path(spark, "sql-exports")
    return generate_and_run(
        questions, model, _create_console(spark, data_dir), export_dir
    ).drop("csv_path")

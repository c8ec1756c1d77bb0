"""Run batches of model-generated SQL statements and export their results."""

import logging
import uuid
from functools import partial
from itertools import batched

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, lit
from pyspark.sql.pandas.types import from_arrow_schema

from tickerloom.functions.text import strip_code_fences
from tickerloom.operators.generation import Model, build_sql_prompts, with_model_reply
from tickerloom.operators.rows import drop_nulls
from tickerloom.operators.sql_console import RefusedStatement, SqlConsole
from tickerloom.runtime import make_unique_path, materialize, run_concurrently
from tickerloom.sources import folders
from tickerloom.sources.exports import export_csv
from tickerloom.sources.schemas import SQL_TABLES

log = logging.getLogger(__name__)

STATEMENT_BATCH_SIZE = 1000
STAGING_DIR = "_drafts"
REPORT_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "sql_text": pa.string(),
        "status": pa.string(),
        "n_rows": pa.int64(),
        "column_names": pa.string(),
        "csv_path": pa.string(),
        "reason": pa.string(),
    }
)


def run_replies(
    replies: DataFrame, console: SqlConsole, export_folder: str
) -> DataFrame:
    """Clean and run each `sql_reply`, and export non-empty results as CSV to `query-<id>`.

    Returns a `status` per statement: 'ok' with the row count, columns and `csv_path`, or 'error'
    with the `reason`. Each statement runs as a separate Spark job, so the SQL text must be fetched
    to the driver; the executors write the results directly to files.

    Each statement runs once and writes to the hidden staging folder `_drafts`. Only complete,
    non-empty results are renamed to their final path, and existing exports are never overwritten.
    """
    spark = replies.sparkSession
    statements = drop_nulls(replies, "sql_reply").select(
        "query_id", strip_code_fences("sql_reply")
    )
    report_path = make_unique_path(spark, "statements")
    folders.make_folder(spark, report_path)
    for batch in batched(statements.toLocalIterator(), STATEMENT_BATCH_SIZE):
        jobs = [partial(_run_statement, console, export_folder, *row) for row in batch]
        outcomes = pa.Table.from_pylist(run_concurrently(spark, jobs), REPORT_SCHEMA)
        spark.createDataFrame(outcomes).coalesce(1).write.parquet(
            report_path, mode="append"
        )
    return spark.read.schema(from_arrow_schema(REPORT_SCHEMA)).parquet(report_path)


def generate_and_run(
    questions: DataFrame, model: Model, console: SqlConsole, export_folder: str
) -> DataFrame:
    """Generate SQL for each data question with `model`, then execute it with `run_replies`.

    Failed model calls are also reported as errors.
    """
    generated = with_model_reply(
        build_sql_prompts(questions, SQL_TABLES), model, "sql_reply"
    )
    replies = materialize(
        generated.select("query_id", "sql_reply", "error"), "sql-replies"
    )
    model_errors = drop_nulls(replies, "error").select(
        "query_id", lit("error").alias("status"), col("error").alias("reason")
    )
    report = run_replies(replies, console, export_folder)
    return report.unionByName(model_errors, allowMissingColumns=True)


def _run_statement(
    console: SqlConsole, export_folder: str, query_id: int, text: str
) -> dict:
    statement = {"query_id": query_id, "sql_text": text}
    export_path = f"{export_folder}/query-{query_id}"
    observation = Observation()
    staging_path = f"{export_folder}/{STAGING_DIR}/{uuid.uuid4().hex}"
    try:
        result = console.query(text)
        export_csv(
            result.observe(observation, count("*").alias("n_rows")), staging_path
        )
        if n_rows := observation.get.get("n_rows", 0):
            folders.rename(result.sparkSession, staging_path, export_path)
    except (RefusedStatement, PySparkException, Py4JJavaError, OSError) as error:
        reason = str(getattr(error, "java_exception", error)).strip().splitlines()[0]
        log.warning("query %d failed: %s", query_id, reason)
        return {**statement, "status": "error", "reason": reason}
    export_info = {"n_rows": n_rows, "csv_path": export_path if n_rows else None}
    return {
        **statement,
        **export_info,
        "status": "ok",
        "column_names": ",".join(result.columns),
    }

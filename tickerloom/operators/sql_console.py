"""Validate and run SQL written by analysts or language models, allowing only read-only queries."""

import re
import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Matches plan nodes that would let a query run a script or call arbitrary Java methods.
EXTERNAL_CODE_PATTERN = re.compile(
    r'"class":"[\w.]+\.(ScriptTransformation|CallMethodViaReflection)"'
)


class RefusedStatement(ValueError):
    """Raised before execution when the SQL is not exactly one valid read-only query."""


class SqlConsole:
    """Runs externally supplied SQL against named tables, with a WEEK() function for the ISO week.

    The views and function are registered in an isolated session, so the caller's views, functions
    and settings are unaffected. This only guards against modifications; use catalog permissions to
    restrict read access to other tables.
    """

    def __init__(self, spark: SparkSession, tables: Mapping[str, DataFrame]):
        self._caller = spark
        self._session = spark.newSession()
        self._session.conf.set("spark.sql.runSQLOnFiles", "false")
        for setting in ("spark.sql.session.timeZone", "spark.sql.ansi.enabled"):
            self._session.conf.set(setting, spark.conf.get(setting))
        self._session.sql(
            "CREATE TEMPORARY FUNCTION week(day DATE) RETURN weekofyear(day)"
        )
        for name, table in tables.items():
            _rebind_to_session(table, self._session).createTempView(name)

    def query(
        self, sql_text: str, parameters: Mapping[str, object] | None = None
    ) -> DataFrame:
        """Return one query's result lazily, binding `parameters` to markers such as `:year`."""
        sql_args = dict(parameters) if parameters else None
        try:
            # spark.sql executes commands eagerly, so validate with DESCRIBE QUERY first. It
            # executes nothing, and Spark's grammar only allows it to take a single query.
            self._session.sql(f"DESCRIBE QUERY\n{sql_text}", sql_args)
            result = self._session.sql(sql_text, sql_args)
        except AnalysisException as error:
            raise RefusedStatement(str(error).strip().splitlines()[0]) from error
        if EXTERNAL_CODE_PATTERN.search(
            result._jdf.queryExecution().analyzed().toJSON()
        ):
            raise RefusedStatement("a query may not run scripts or call Java methods")
        return _rebind_to_session(result, self._caller)


def _rebind_to_session(df: DataFrame, session: SparkSession) -> DataFrame:
    """Return a DataFrame with the same logical plan as `df`, bound to `session`."""
    view_name = f"handover_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)

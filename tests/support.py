"""Test helpers for building inputs and comparing results."""

import math
import tracemalloc
import uuid
from collections.abc import Callable, Iterable, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickerloom.sources.schemas import INPUTS
from tickerloom.sources.warehouse import Warehouse


def arrow_table(schema: StructType, records: Iterable[tuple]) -> pa.Table:
    row_dicts = [dict(zip(schema.names, record, strict=True)) for record in records]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def frame(
    spark: SparkSession, schema: StructType | str, records: Iterable[tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(arrow_table(schema, records), schema)


def write_tables(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write all input tables as Parquet; omitted tables are written empty."""
    for name, schema in INPUTS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in INPUTS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def rows(source: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Return the rows as tuples, sorted with nulls last."""
    if isinstance(source, DataFrame):
        source = source.toArrow()
    if isinstance(source, pa.Table):
        source = zip(*(column.to_pylist() for column in source.columns))
    return sorted(
        map(tuple, source), key=lambda row: [_sort_key(value) for value in row]
    )


def sql_rows(data_dir: str, statement: str) -> list[tuple]:
    return rows(run_sql(data_dir, statement))


def assert_rows_equal(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows match in any order, comparing floats with relative `tolerance`."""
    actual, expected = rows(actual), rows(expected)
    assert len(actual) == len(expected), f"{actual[:20]} != {expected[:20]}"
    for actual_row, expected_row in zip(actual, expected):
        pairs = zip(actual_row, expected_row, strict=True)
        assert all(
            _values_equal(a, b, tolerance) for a, b in pairs
        ), f"{actual_row} != {expected_row}"


def _sort_key(value):
    if value is None or value != value:
        return (2 if value is None else 1, 0)
    return (0, float(f"{value:.7g}") if isinstance(value, float) else value)


def _values_equal(a, b, tolerance: float) -> bool:
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(
            _values_equal(x, y, tolerance) for x, y in zip(a, b)
        )
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance) or (a != a and b != b)
    return a == b


def reopen(warehouse: Warehouse) -> Warehouse:
    """Reopen the warehouse files under a new prefix to simulate a new session with an empty catalog."""
    prefix = f"reopened_{uuid.uuid4().hex}_"
    bucket_bytes = warehouse.chunks.layer.bucket_bytes
    return Warehouse(warehouse.spark, warehouse.location, prefix, bucket_bytes)


def make_small_bucket_warehouse(
    spark: SparkSession, folder: Path, bucket_bytes: int
) -> Warehouse:
    return Warehouse(spark, str(folder), f"small_{uuid.uuid4().hex}_", bucket_bytes)


def data_files(location: str) -> set[Path]:
    return set(Path(location.removeprefix("file:")).rglob("*.parquet"))


@contextmanager
def session_settings(spark: SparkSession, settings: Mapping[str, object]):
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def final_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def measure_peak_memory(func: Callable[[], object]) -> int:
    """Return the peak memory in bytes used by Python objects and NumPy arrays while `func` runs."""
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def measure_max_batch_bytes(spark: SparkSession) -> int:
    """Return the largest Arrow batch size in bytes sent to Python for a 16 MB task under current settings."""

    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    texts = spark.range(4000, numPartitions=1).selectExpr("repeat('x', 4000) AS text")
    return max(
        size for (size,) in texts.mapInArrow(get_batch_sizes, "size long").collect()
    )


def fail(*_, **__):
    raise OSError("stopped on purpose")


def plan_nodes(df: DataFrame) -> list:
    """Execute `df` and return its physical plan operators, excluding those beneath a cached table."""

    def flatten_plan(node) -> list:
        if node.nodeName() == "AdaptiveSparkPlan":
            return flatten_plan(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return flatten_plan(node.plan())
        children = (node.children().apply(n) for n in range(node.children().size()))
        return [
            node,
            *(descendant for child in children for descendant in flatten_plan(child)),
        ]

    df.collect()
    return flatten_plan(df._jdf.queryExecution().executedPlan())


def rows_scanned(df: DataFrame, location: str) -> int:
    """Execute `df` and return the number of rows decoded from Parquet files under `location`."""
    scans = (
        node for node in plan_nodes(df) if node.nodeName().startswith("Scan parquet")
    )
    matching_scans = (
        scan
        for scan in scans
        if location in scan.relation().location().rootPaths().toString()
    )
    return sum(scan.metrics().apply("numOutputRows").value() for scan in matching_scans)

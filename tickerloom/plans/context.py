"""Default run times and scratch warehouse helpers shared by the named queries."""

import uuid
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickerloom.runtime import make_unique_path, run_concurrently, repartition_if_small
from tickerloom.sources.files import read_table
from tickerloom.sources.warehouse import Warehouse

RUN_DAY = datetime(2024, 12, 10)
NIGHTLY_RUN = datetime(2024, 12, 10, 2, 15)
EVENING_RUN = datetime(2024, 12, 10, 21, 0)
HOLDOUT_START = date(2024, 1, 1)

TRACKED_SQL = "ticker IN (SELECT ticker FROM universe)"
WHITE_SPACE_SQL = r"[\t-\r\x{85}\p{Z}]"
HAS_QUESTION_SQL = f"NOT regexp_full_match(question, '{WHITE_SPACE_SQL}*')"


def read_text_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with expensive-to-process rows, repartitioning it across all cores if small."""
    return repartition_if_small(read_table(spark, data_dir, table_name))


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse isolated from other runs."""
    return Warehouse(
        spark, make_unique_path(spark, "warehouse"), f"scratch_{uuid.uuid4().hex[:12]}_"
    )


def copy_tables(warehouse: Warehouse, data_dir: str, *table_names: str) -> Warehouse:
    """Copy the given input tables into the warehouse tables of the same name."""

    def copy_table(name: str) -> None:
        df = read_table(warehouse.spark, data_dir, name)
        if name == "chunks":
            warehouse.chunks.upsert(repartition_if_small(df))
        else:
            getattr(warehouse, name).append(df)

    run_concurrently(
        warehouse.spark, [partial(copy_table, name) for name in table_names]
    )
    return warehouse


def create_seeded_warehouse(
    spark: SparkSession, data_dir: str, *table_names: str
) -> Warehouse:
    """Create a scratch warehouse seeded with copies of the given input tables."""
    return copy_tables(create_scratch_warehouse(spark), data_dir, *table_names)

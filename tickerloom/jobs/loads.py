"""End-to-end loads from the landing zone: the nightly load and a new warehouse's initial backfill.

Each step inserts only keys missing from its table, so rerunning an interrupted load completes it.
"""

from dataclasses import dataclass
from datetime import date, datetime, time
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit

from tickerloom.functions.dates import TimeRange
from tickerloom.jobs.documents import ingest_filings, ingest_news
from tickerloom.jobs.prices import (
    RECENT_DAYS,
    backfill_slices,
    ingest_prices,
    promote_history,
    promote_recent,
)
from tickerloom.jobs.steps import step
from tickerloom.operators.insights import yearly_sentiment_prices
from tickerloom.operators.rows import last_per_key, union_batches
from tickerloom.runtime import scratch_scope, repartition_if_small
from tickerloom.sources.files import read_table
from tickerloom.sources.tables import LOAD_STAMP, AppendOnlyTable, Table, load_stamp
from tickerloom.sources.warehouse import Warehouse

NIGHTLY_TABLES = ("news", "staged_prices", "prices_daily", "filings")


@dataclass(frozen=True)
class Landing:
    """The folder containing the raw feeds and ticker universe, each as `<name>.<file_format>`.

    If `fetched_by` is set, price bars and news responses fetched after that date are filtered out.
    """

    spark: SparkSession
    folder: str
    file_format: str = "parquet"
    fetched_by: date | None = None

    def read(self, name: str) -> DataFrame:
        df = read_table(self.spark, self.folder, name, self.file_format)
        if self.fetched_by is None or "fetched_at" not in df.columns:
            return df
        fetch_range = TimeRange(end=datetime.combine(self.fetched_by, time.max))
        return df.filter(fetch_range.contains("fetched_at"))


class _TableStats(NamedTuple):
    """A table's row count and maximum id as of the load stamp `through`."""

    rows_after: int = 0
    top_id: int = 0
    through: int = 0


def daily_load(warehouse: Warehouse, landing: Landing, run_time: datetime) -> DataFrame:
    """Run `load_feeds` and report each table's row count before and after the load.

    The report is saved to `table_sizes` so the next run can count incrementally, scanning only
    the files that any job has written since.
    """
    with step("set-up"):
        warehouse.setup()
        recorded_stats = _read_recorded_stats(warehouse)
        start_stamp = load_stamp()
        for table, stats in recorded_stats.items():
            table.resume_ids(stats.top_id, stats.through)
    load_feeds(warehouse, landing, run_time)
    with step("report"):
        growth = union_batches(
            _compute_table_growth(table, stats, start_stamp)
            for table, stats in recorded_stats.items()
        )
        return warehouse.table_sizes.append(growth.coalesce(1)).drop(
            "top_id", "through"
        )


def load_feeds(warehouse: Warehouse, landing: Landing, run_time: datetime) -> None:
    """Load news, recent price bars, daily prices and filing sections, in that order."""
    with step("news"), scratch_scope(warehouse.spark):
        universe = landing.read("universe")
        ingest_news(warehouse, landing.read("news_feed"), universe, run_time)
    with step("prices"):
        ingest_prices(warehouse, landing.read("price_feed"), universe, run_time)
    with step("daily prices"):
        staged = warehouse.staged_prices.read(TimeRange.trailing(run_time, RECENT_DAYS))
        promote_recent(warehouse, staged, run_time)
    with step("filings"), scratch_scope(warehouse.spark):
        ingest_filings(warehouse, landing.read("filing_feed"), universe, run_time)


def load_history(
    warehouse: Warehouse, landing: Landing, lexicon: DataFrame, run_time: datetime
) -> DataFrame:
    """Backfill seven years of bars and filing sections, and return yearly sentiment and prices."""
    with step("prices"):
        universe = landing.read("universe")
        backfill_slices(warehouse, landing.read("price_feed"), universe, run_time)
    with step("daily prices"):
        promote_history(warehouse, warehouse.staged_prices.read())
    with step("filings"):
        ingest_filings(warehouse, landing.read("filing_feed"), universe, run_time)
    sections = repartition_if_small(warehouse.filings.read())
    return yearly_sentiment_prices(sections, warehouse.prices_daily.read(), lexicon)


def profile_warehouse(warehouse: Warehouse) -> DataFrame:
    """Return the row count and non-null count for each column of each core table."""
    return union_batches(map(_profile_table, warehouse.core_tables))


def _read_recorded_stats(warehouse: Warehouse) -> dict[AppendOnlyTable, _TableStats]:
    stats_by_name = dict.fromkeys(NIGHTLY_TABLES, _TableStats())
    if warehouse.table_sizes.exists():
        history = warehouse.table_sizes.read().select(
            "table_name", *_TableStats._fields
        )
        for name, *values in last_per_key(
            history, ["table_name"], ["through"]
        ).collect():
            stats_by_name[name] = _TableStats(*values)
    return {getattr(warehouse, name): stats for name, stats in stats_by_name.items()}


def _compute_table_growth(
    table: AppendOnlyTable, baseline: _TableStats, start_stamp: int
) -> DataFrame:
    is_added = col(LOAD_STAMP) > start_stamp
    max_id = F.max(table.id_column) if table.id_column else lit(0)
    return table.written_after(baseline.through, LOAD_STAMP).agg(
        lit(table.name).alias("table_name"),
        (count_if(~is_added) + baseline.rows_after).alias("rows_before"),
        count_if(is_added).alias("rows_added"),
        (count("*") + baseline.rows_after).alias("rows_after"),
        greatest(max_id, lit(baseline.top_id)).alias("top_id"),
        lit(load_stamp()).alias("through"),
    )


def _profile_table(table: Table) -> DataFrame:
    columns = table.schema.names
    counts = table.read().agg(
        lit(table.layer.name).alias("layer"),
        lit(table.name).alias("table_name"),
        count("*").alias("n_rows"),
        *(count(column).alias(column) for column in columns),
    )
    non_null_counts = counts.unpivot(
        ["layer", "table_name", "n_rows"], columns, "column_name", "n_filled"
    )
    return non_null_counts.select(
        "layer", "table_name", "column_name", "n_rows", "n_filled"
    )

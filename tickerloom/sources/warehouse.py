"""Warehouse definition: three table layers under a single storage location."""

import re

from pyspark.sql import SparkSession

from tickerloom.functions.text import filing_of_chunk
from tickerloom.operators.articles import HEADLINE_KEY, REPLY_KEY
from tickerloom.operators.filings import REPORT_KEY, SECTION_KEY
from tickerloom.runtime import run_concurrently
from tickerloom.sources import folders, schemas
from tickerloom.sources.tables import (
    BUCKET_BYTES,
    AppendOnlyTable,
    UpsertTable,
    Layer,
    Layout,
    SnapshotTable,
    Table,
)

BAR_KEY = ("ticker", "bar_time")
PRICE_KEY = ("ticker", "trade_date")
QUARANTINE_KEY = ("record_id", "article_no", "raw_record")


class Warehouse:
    """The `stage`, `curated` and `search` databases, with their tables exposed as attributes.

    All state is stored in the files under `location`, so a new session that opens the same location
    sees the same data. `prefix` is prepended to the database names so that multiple warehouses can
    share a catalog. An upsert rewrites approximately `bucket_bytes` per affected bucket.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        prefix: str = "",
        bucket_bytes: int = BUCKET_BYTES,
    ):
        if not re.fullmatch("[A-Za-z0-9_]*", prefix):
            raise ValueError(
                f"a prefix has only letters, digits and underscores, not {prefix!r}"
            )
        self.spark = spark
        self.location = folders.get_qualified_uri(spark, location)
        stage, curated, search = (
            Layer(spark, name, prefix + name, f"{self.location}/{name}", bucket_bytes)
            for name in ("stage", "curated", "search")
        )
        self._declare_stage(stage)
        self._declare_curated(curated)
        self._declare_search(search)

    @property
    def core_tables(self) -> list[Table]:
        """The tables created by `setup`. All other tables are created lazily on first use."""
        return [
            self.staged_prices,
            self.news,
            self.filings,
            self.prices_daily,
            self.forecasts,
            self.index_ledger,
            self.chunks,
        ]

    def setup(self) -> None:
        """Create any missing layers and core tables. This operation is idempotent."""
        run_concurrently(self.spark, [table.create for table in self.core_tables])

    def _declare_stage(self, layer: Layer) -> None:
        self.staged_prices = AppendOnlyTable(
            layer, "staged_prices", schemas.STAGED_PRICES, BAR_KEY, Layout("bar_time")
        )
        self.news = AppendOnlyTable(
            layer,
            "news",
            schemas.NEWS,
            HEADLINE_KEY,
            Layout("news_time"),
            "news_id",
            "fetch_id",
        )
        self.filings = AppendOnlyTable(
            layer,
            "filings",
            schemas.FILINGS,
            SECTION_KEY,
            Layout(lookup="ticker"),
            "section_id",
        )
        # Each feed has its own quarantine table so that the loaders can run concurrently.
        self.price_quarantine, self.news_quarantine = (
            AppendOnlyTable(
                layer,
                name,
                schemas.QUARANTINE,
                QUARANTINE_KEY,
                Layout(lookup="record_id"),
            )
            for name in ("price_quarantine", "news_quarantine")
        )
        self.processed_replies = AppendOnlyTable(
            layer, "processed_replies", schemas.PROCESSED_REPLIES, REPLY_KEY
        )
        self.sectionless_reports = AppendOnlyTable(
            layer, "sectionless_reports", schemas.SECTIONLESS_REPORTS, REPORT_KEY
        )
        self.table_sizes = AppendOnlyTable(
            layer, "table_sizes", schemas.TABLE_SIZES, ("table_name", "through")
        )
        self.day_log = AppendOnlyTable(
            layer, "day_log", schemas.DAY_LOG, ("run_date", "event")
        )

    def _declare_curated(self, layer: Layer) -> None:
        self.prices_daily = AppendOnlyTable(
            layer, "prices_daily", schemas.PRICES_DAILY, PRICE_KEY, Layout("trade_date")
        )
        self.forecasts = SnapshotTable(layer, "forecasts", schemas.FORECASTS)
        self.prices_yearly = SnapshotTable(
            layer, "prices_yearly", schemas.PRICES_YEARLY
        )
        self.day_reports = AppendOnlyTable(
            layer,
            "day_reports",
            schemas.DAY_REPORTS,
            ("run_date", "ticker"),
            Layout("run_date"),
        )
        by_news_id = Layout("news_date", lookup="news_id")
        self.headline_scores = AppendOnlyTable(
            layer, "headline_scores", schemas.HEADLINE_SCORES, ("news_id",), by_news_id
        )
        by_ticker = Layout(hashed="ticker", lookup="ticker")
        self.close_history, self.served_closes = (
            AppendOnlyTable(layer, name, schemas.CLOSE_HISTORY, PRICE_KEY, by_ticker)
            for name in ("close_history", "served_closes")
        )
        self.live_forecasts = UpsertTable(
            layer, "live_forecasts", schemas.LIVE_FORECASTS, ("ticker",), by_ticker
        )
        self.served_states = UpsertTable(
            layer, "served_states", schemas.SERIES_STATES, ("ticker",), by_ticker
        )
        # A batch spans many tickers but few dates, so bucketing by date limits write amplification.
        by_news_date = Layout(hashed="news_date")
        by_trade_date = Layout(hashed="trade_date")
        self.daily_sentiment = UpsertTable(
            layer,
            "daily_sentiment",
            schemas.DAILY_SENTIMENT,
            ("ticker", "news_date"),
            by_news_date,
        )
        self.price_predictions = UpsertTable(
            layer,
            "price_predictions",
            schemas.PRICE_PREDICTIONS,
            PRICE_KEY,
            by_trade_date,
        )

    def _declare_search(self, layer: Layer) -> None:
        self.index_ledger = AppendOnlyTable(
            layer,
            "index_ledger",
            schemas.INDEX_LEDGER,
            SECTION_KEY,
            Layout(lookup="ticker"),
        )
        # All chunks of a filing share a bucket, so indexing one filing rewrites one bucket.
        by_filing = Layout(hashed="chunk_id", family=filing_of_chunk, lookup="chunk_id")
        self.chunks = UpsertTable(
            layer, "chunks", schemas.CHUNKS, ("chunk_id",), by_filing
        )
        self.postings = UpsertTable(
            layer,
            "postings",
            schemas.POSTINGS,
            ("chunk_id",),
            by_filing._replace(lookup="cell"),
        )
        self.centroids = AppendOnlyTable(
            layer, "centroids", schemas.CENTROIDS, ("generation", "number")
        )
        self.collection_settings = SnapshotTable(
            layer, "collection_settings", schemas.COLLECTION_SETTINGS
        )

"""Ingestion jobs for news headlines and annual report sections.

Stored rows are immutable, so these jobs are idempotent and safe to restart. Each job returns the
rows it added.
"""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from tickerloom.functions.dates import TimeRange
from tickerloom.operators.articles import (
    REPLY_KEY,
    accepted_articles,
    article_rejects,
    examine_replies,
    deduplicate_headlines,
)
from tickerloom.operators.filings import (
    annual_reports,
    clean_sections,
    newest_for_all_years,
    newest_of_each_year,
    filter_by_form,
    recent_years,
    sectionless_reports,
    group_requested_reports,
    extract_requested_sections,
)
from tickerloom.operators.reconcile import find_new_rows_by_digest
from tickerloom.operators.rows import (
    build_pushdown_filter,
    drop_nulls,
    filter_universe,
    matching_rows,
    count_rows_per_key,
)
from tickerloom.runtime import (
    is_small,
    materialize,
    run_concurrently,
    repartition_if_small,
)
from tickerloom.sources.warehouse import Warehouse

NEWS_LOOKBACK_DAYS = 7 * 365

log = logging.getLogger(__name__)


def quarantine_replies(warehouse: Warehouse, replies: DataFrame) -> DataFrame:
    """Quarantine each distinct malformed response or article with its rejection reason."""
    return _quarantine_rejects(warehouse, examine_replies(replies))


def _quarantine_rejects(warehouse: Warehouse, parsed: DataFrame) -> DataFrame:
    return warehouse.news_quarantine.append_increment(
        article_rejects(parsed).distinct()
    )


def pending_replies(
    warehouse: Warehouse, replies: DataFrame, universe: DataFrame
) -> DataFrame:
    """Return the id and ticker of each unprocessed response for the tracked tickers.

    If `processed_replies` is large, only the id blocks whose digests differ from the feed are joined.
    """
    processed_table = warehouse.processed_replies
    feed_keys = filter_universe(replies.select(REPLY_KEY), universe)
    if is_small(processed_table.stored()):
        return processed_table.unseen(feed_keys)
    return find_new_rows_by_digest(
        feed_keys,
        filter_universe(processed_table.read(), universe),
        REPLY_KEY,
        "fetch_id",
    )


def ingest_news(
    warehouse: Warehouse,
    replies: DataFrame,
    universe: DataFrame,
    run_time: datetime,
    days: int = NEWS_LOOKBACK_DAYS,
    run_no: int | None = None,
) -> DataFrame:
    """Like `store_news_responses`, but load only the tracked tickers' unprocessed responses.

    Responses are selected by id and ticker only, which picks up late arrivals and backfills newly
    tracked tickers. Their ids are pushed down to the payload scan; if none are pending, nothing is
    parsed or written. A response with a null id can't be tracked and is reprocessed on every run.

    A response is recorded in `processed_replies` only after its headlines are stored, along with
    its counts and `run_no` (default: the last run number plus one). Headlines carry their response
    id, so the counts are the same after a restart.
    """
    processed_table = warehouse.processed_replies
    pending = materialize(
        pending_replies(warehouse, replies, universe), "pending-replies"
    )
    if pending.isEmpty():
        log.info("no new replies")
        return warehouse.news.read().limit(0)
    pushdown_filter = build_pushdown_filter(pending, "fetch_id")
    join_key = struct(REPLY_KEY).alias("reply")
    candidates = replies.filter(pushdown_filter | col("fetch_id").isNull()).select(
        "*", join_key
    )
    parsed = _parse_responses(
        matching_rows(candidates, pending.select(join_key), ["reply"])
    )
    lookback = TimeRange.trailing(run_time, days, from_midnight=False)
    added = _append_new_headlines(warehouse, parsed, universe, lookback)

    count_inputs = {
        "n_pending": drop_nulls(pending, "fetch_id"),
        "n_articles": accepted_articles(parsed),
        "n_rejected": drop_nulls(parsed, "reason"),
        "n_added": warehouse.news.stored().filter(pushdown_filter),
    }
    next_run_no = (
        processed_table.read().select(coalesce(F.max("run_no"), lit(0)) + 1).scalar()
    )
    counts = count_rows_per_key(count_inputs, REPLY_KEY).filter("n_pending > 0")
    processed_table.append(
        counts.withColumn("run_no", next_run_no if run_no is None else lit(run_no))
    )
    return added


def store_news_responses(
    warehouse: Warehouse,
    replies: DataFrame,
    universe: DataFrame,
    run_time: datetime,
    days: int = NEWS_LOOKBACK_DAYS,
) -> DataFrame:
    """Append new headlines for the tracked tickers, starting `days` before `run_time` (UTC).

    Each response is parsed once to produce both headlines and rejected records.
    """
    lookback = TimeRange.trailing(run_time, days, from_midnight=False)
    return _append_new_headlines(
        warehouse, _parse_responses(replies), universe, lookback
    )


def _parse_responses(replies: DataFrame) -> DataFrame:
    return materialize(examine_replies(repartition_if_small(replies)), "articles")


def _append_new_headlines(
    warehouse: Warehouse, parsed: DataFrame, universe: DataFrame, lookback: TimeRange
) -> DataFrame:
    articles = accepted_articles(parsed).filter(lookback.contains("news_time"))
    headlines = filter_universe(deduplicate_headlines(articles), universe)
    added, _ = run_concurrently(
        warehouse.spark,
        [
            lambda: warehouse.news.append_increment(headlines),
            lambda: _quarantine_rejects(warehouse, parsed),
        ],
    )
    return added


def ingest_filings(
    warehouse: Warehouse,
    feed: DataFrame,
    universe: DataFrame,
    run_time: datetime,
    match_year: bool = True,
) -> DataFrame:
    """Append a cleaned MD&A section for each tracked ticker and recent year that is missing one.

    The section is extracted from that year's latest annual report. If `match_year` is false, the
    ticker's latest report of any year fills all its missing years. Reports are selected by metadata
    only, and those found to lack the section are recorded so that later loads don't reparse them.
    """
    years = recent_years(run_time.year)
    reports = annual_reports(feed, years) if match_year else filter_by_form(feed)
    candidates = (newest_of_each_year if match_year else newest_for_all_years)(
        feed, years
    )
    missing = warehouse.filings.unseen(filter_universe(candidates, universe))
    # Materialize so Spark knows this side is small and joins without shuffling report bodies.
    requested = materialize(
        group_requested_reports(warehouse.sectionless_reports.unseen(missing)),
        "reports",
    )
    added = warehouse.filings.append(
        clean_sections(extract_requested_sections(reports, requested))
    )
    warehouse.sectionless_reports.append(sectionless_reports(requested, added))
    return added

"""Select annual reports, and extract and audit their management discussion (MD&A) sections."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    explode,
    lit,
    struct,
    when,
    year,
)

from tickerloom.functions.batches import limit_arrow_batch_size
from tickerloom.functions.columns import evaluate_once
from tickerloom.functions.dates import TimeRange
from tickerloom.functions.text import clean_filing_text, item_section
from tickerloom.operators.rows import (
    distinct_tickers,
    drop_empty,
    drop_nulls,
    first_per_key,
    last_per_key,
    lookup_join,
    find_new_rows,
    count_rows_per_key,
)
from tickerloom.runtime import is_small, repartition_if_small

ANNUAL_FORM = "10-K"
MDA_ITEM = "7"
SECTION_KEY = ["ticker", "filing_year"]
FILING_ORDER = ["filed_at", "filing_id"]
REPORT_KEY = ["ticker", *FILING_ORDER]


def recent_years(run_year: int, count: int = 7) -> range:
    """Return the last `count` years, up to and including `run_year`."""
    return range(run_year - count + 1, run_year + 1)


def filter_by_form(feed: DataFrame, form: str = ANNUAL_FORM) -> DataFrame:
    """Filter filings by exact form type; amendments have their own form types."""
    return feed.filter(col("form_type") == form)


def annual_reports(feed: DataFrame, years: range) -> DataFrame:
    """Return the annual reports filed in `years`, adding a `filing_year` column."""
    in_years = TimeRange(date(years[0], 1, 1), date(years[-1], 12, 31)).contains(
        "filed_at"
    )
    reports = drop_nulls(filter_by_form(feed), "ticker").filter(in_years)
    return reports.withColumn("filing_year", year("filed_at"))


def latest_filing(feed: DataFrame, form: str = ANNUAL_FORM) -> DataFrame:
    """Return the ID and date of each ticker's latest `form` filing, without reading `body`."""
    filings = drop_nulls(filter_by_form(feed, form), "ticker").select(
        "ticker", "filing_id", "filed_at"
    )
    return last_per_key(filings, ["ticker"], FILING_ORDER)


def extract_section(feed: DataFrame, item: str = MDA_ITEM) -> DataFrame:
    """Replace `body` with the `section_text` of `item`, or null if the item is missing."""
    return feed.withColumn(
        "section_text", evaluate_once(item_section("body", item))
    ).drop("body")


def newest_of_each_year(feed: DataFrame, years: range) -> DataFrame:
    """Return the ID and date of the latest report per ticker and year, without reading `body`."""
    reports = annual_reports(feed, years).select(*SECTION_KEY, *FILING_ORDER)
    return last_per_key(reports, SECTION_KEY, FILING_ORDER)


def newest_for_all_years(feed: DataFrame, years: range) -> DataFrame:
    """Return the ID and date of each ticker's latest report, repeated for every year in `years`."""
    return explode_years(latest_filing(feed), years)


def group_requested_reports(requested: DataFrame) -> DataFrame:
    """Group `requested` by report, collecting the filing years to populate into `years`."""
    return requested.groupBy(REPORT_KEY).agg(collect_set("filing_year").alias("years"))


def extract_requested_sections(reports: DataFrame, requested: DataFrame) -> DataFrame:
    """Extract the MD&A section, if any, for each ticker and year from `group_requested_reports`.

    Only the requested reports are parsed, once each. IDs increase in arrival order, so scanning a
    large feed skips files that precede the first requested report.
    """
    if is_small(reports):
        reports = repartition_if_small(reports)
    else:
        filing_id = col("filing_id")
        min_id, max_id = requested.agg(F.min(filing_id), F.max(filing_id)).first()
        reports = reports.filter(filing_id.between(min_id, max_id) | filing_id.isNull())
    join_key = struct(REPORT_KEY).alias("report")
    years = requested.select(join_key, "years")
    bodies = lookup_join(reports.select(join_key, "ticker", "body"), years, ["report"])
    sections = drop_empty(extract_section(bodies), "section_text")
    exploded = sections.select(
        "ticker", explode("years").alias("filing_year"), "section_text"
    )
    return first_per_key(exploded, SECTION_KEY, ["section_text"])


def sectionless_reports(requested: DataFrame, sections: DataFrame) -> DataFrame:
    """Return the keys of requested reports that produced no section, skipping keys with nulls."""
    keyed = drop_nulls(requested, *REPORT_KEY).withColumn(
        "filing_year", array_min("years")
    )
    return find_new_rows(keyed, sections, SECTION_KEY).select(REPORT_KEY)


def extract_earliest_sections(feed: DataFrame, years: range) -> DataFrame:
    """Extract the first non-empty MD&A section per ticker and year, in arrival order."""
    sections = drop_empty(extract_section(annual_reports(feed, years)), "section_text")
    return first_per_key(sections, SECTION_KEY, ["filing_id"]).select(
        *SECTION_KEY, "section_text"
    )


def clean_sections(sections: DataFrame) -> DataFrame:
    """Clean extracted sections into section table rows, with `graph_reply` initialized to null."""
    return limit_arrow_batch_size(sections).select(
        *SECTION_KEY,
        clean_filing_text("section_text").alias("mda_text"),
        lit(None).cast("string").alias("graph_reply"),
    )


def explode_years(df: DataFrame, years: range) -> DataFrame:
    return df.withColumn("filing_year", explode(lit(list(years))))


def coverage_grid(
    universe: DataFrame, sections: DataFrame, feed: DataFrame, years: range
) -> DataFrame:
    """Count stored sections and available annual reports per tracked ticker and year."""
    tables = {
        "n_wanted": explode_years(distinct_tickers(universe), years),
        "n_stored": sections,
        "n_offered": annual_reports(feed, years),
    }
    return (
        count_rows_per_key(tables, SECTION_KEY)
        .filter(col("n_wanted") > 0)
        .drop("n_wanted")
    )


def deduplicate_sections(sections: DataFrame) -> DataFrame:
    """Keep the first stored section per ticker and year, even if it has no text."""
    keyed = drop_nulls(sections, *SECTION_KEY).select(
        *SECTION_KEY, "section_id", "mda_text"
    )
    return first_per_key(keyed, SECTION_KEY, ["section_id"])


def lookup_sections(sections: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the first section for each requested ticker and year, omitting unmatched keys."""
    requested = keys.select(SECTION_KEY).distinct()
    return deduplicate_sections(sections).join(requested, SECTION_KEY, "left_semi")


def pending_keys(sections: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return distinct section keys missing from the ledger. Nulls compare equal, as in EXCEPT."""
    counts = count_rows_per_key(
        {"n_sections": sections, "n_ledger_rows": ledger}, SECTION_KEY
    )
    return counts.filter(col("n_ledger_rows") == 0).select(SECTION_KEY)


def audit_index(sections: DataFrame, ledger: DataFrame, chunks: DataFrame) -> DataFrame:
    """Count section, ledger and chunk rows per ticker and year, and derive `index_state`."""
    tables = {"n_sections": sections, "n_ledger_rows": ledger, "n_chunks": chunks}
    in_ledger = col("n_ledger_rows") > 0
    has_chunks = col("n_chunks") > 0
    state = (
        when(col("n_sections") == 0, "orphan")
        .when(in_ledger & has_chunks, "indexed")
        .when(in_ledger, "no_vectors")
        .when(has_chunks, "interrupted")
        .otherwise("pending")
    )
    counts = drop_nulls(count_rows_per_key(tables, SECTION_KEY), *SECTION_KEY)
    return counts.withColumn("index_state", state)

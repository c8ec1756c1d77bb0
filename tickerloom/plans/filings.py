"""Queries on annual reports, their MD&A sections and the knowledge graphs extracted from them."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickerloom.functions.batches import limit_arrow_batch_size
from tickerloom.functions.dates import year_to_epoch_ns
from tickerloom.functions.text import clean_filing_text
from tickerloom.jobs.documents import ingest_filings
from tickerloom.operators import filings, generation, graph
from tickerloom.operators.rows import drop_empty
from tickerloom.plans.context import (
    NIGHTLY_RUN,
    TRACKED_SQL,
    read_text_table,
    create_seeded_warehouse,
)
from tickerloom.runtime import make_unique_path
from tickerloom.sources import exports
from tickerloom.sources.files import read_files, read_table


def latest_filing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest annual report for each ticker."""
    return filings.latest_filing(read_table(spark, data_dir, "filing_feed"))


LATEST_REPORT_SQL = """
    SELECT ticker, filing_id, filed_at FROM filing_feed
    WHERE ticker IS NOT NULL AND form_type = '10-K'
    QUALIFY row_number() OVER (PARTITION BY ticker
                               ORDER BY filed_at DESC NULLS LAST, filing_id DESC) = 1"""


def ticker_year_grid(
    spark: SparkSession, data_dir: str, run_time: datetime = NIGHTLY_RUN
) -> DataFrame:
    """Count stored sections and available reports for each tracked ticker's last seven years."""
    return filings.coverage_grid(
        read_table(spark, data_dir, "universe"),
        read_table(spark, data_dir, "filings"),
        read_table(spark, data_dir, "filing_feed"),
        filings.recent_years(run_time.year),
    )


COVERAGE_GRID_SQL = """
    SELECT ticker, filing_year,
           (SELECT count(*) FROM filings f
            WHERE f.ticker = grid.ticker AND f.filing_year = grid.filing_year) AS n_stored,
           (SELECT count(*) FROM filing_feed f WHERE f.ticker = grid.ticker
               AND form_type = '10-K' AND year(filed_at) = grid.filing_year) AS n_offered
    FROM (SELECT DISTINCT ticker, CAST(unnest(range(2018, 2025)) AS INT) AS filing_year
          FROM universe WHERE ticker IS NOT NULL) grid"""


def extract_section(
    spark: SparkSession, data_dir: str, item: str = filings.MDA_ITEM
) -> DataFrame:
    """Extract `item` (MD&A by default) from every annual report that contains it."""
    reports = filings.filter_by_form(read_text_table(spark, data_dir, "filing_feed"))
    sections = drop_empty(filings.extract_section(reports, item), "section_text")
    return sections.select("filing_id", "section_text")


REVIEW_SECTIONS_SQL = r"""
    WITH lines AS (
        SELECT filing_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
        FROM (SELECT filing_id, regexp_extract_all(body, '[^\n]*\n|[^\n]+') AS parts
              FROM filing_feed WHERE form_type = '10-K')),
    headed AS (
        SELECT *, regexp_extract(
            line, '^[ \t]*[Ii][Tt][Ee][Mm][ \t\xa0]+([0-9]+[A-Za-z]?)\.', 1) AS item
        FROM lines),
    parts AS (
        SELECT *, max(line_no) FILTER (item <> '')
                      OVER (PARTITION BY filing_id ORDER BY line_no) AS heading_no
        FROM headed)
    SELECT filing_id, string_agg(line, '' ORDER BY line_no) AS section_text
    FROM parts GROUP BY filing_id, heading_no HAVING max(item) = '7'
    QUALIFY row_number() OVER (PARTITION BY filing_id
                               ORDER BY length(section_text) DESC, heading_no) = 1"""


def clean_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode HTML entities and remove table markers and blank lines from each filing's text."""
    feed = limit_arrow_batch_size(read_text_table(spark, data_dir, "filing_feed"))
    return feed.select("filing_id", clean_filing_text("body").alias("clean_text"))


def filing_ingest(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = NIGHTLY_RUN,
    match_year: bool = True,
) -> DataFrame:
    """Ingest tracked tickers' missing years from each year's report and return the new rows."""
    warehouse = create_seeded_warehouse(spark, data_dir, "filings")
    feed = read_table(spark, data_dir, "filing_feed")
    universe = read_table(spark, data_dir, "universe")
    new_sections = ingest_filings(warehouse, feed, universe, run_time, match_year)
    return new_sections.select(*filings.SECTION_KEY, "mda_text")


NEW_SECTION_KEYS_SQL = f"""
    WITH chosen AS (
        SELECT ticker, year(filed_at) AS filing_year, filing_id FROM filing_feed
        WHERE form_type = '10-K' AND filing_year BETWEEN 2018 AND 2024 AND {TRACKED_SQL}
        QUALIFY row_number() OVER (PARTITION BY ticker, filing_year
                                   ORDER BY filed_at DESC, filing_id DESC) = 1)
    SELECT ticker, filing_year FROM chosen
    SEMI JOIN ({REVIEW_SECTIONS_SQL}) USING (filing_id)
    ANTI JOIN filings USING (ticker, filing_year)"""


def filing_ingest_newest(
    spark: SparkSession, data_dir: str, run_time: datetime = NIGHTLY_RUN
) -> DataFrame:
    """Ingest each tracked ticker's missing years from its latest report and return the new rows."""
    return filing_ingest(spark, data_dir, run_time, match_year=False)


def lookup_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the stored section for each ticker and year in the index ledger."""
    lookup_keys = read_table(spark, data_dir, "index_ledger")
    sections = filings.lookup_sections(
        read_table(spark, data_dir, "filings"), lookup_keys
    )
    return sections.withColumn("published_timestamp", year_to_epoch_ns("filing_year"))


FIRST_SECTIONS_SQL = """
    SELECT ticker, filing_year, section_id, mda_text FROM filings
    QUALIFY section_id = min(section_id) OVER (PARTITION BY ticker, filing_year)"""
REQUESTED_SECTIONS_SQL = f"""
    SELECT *, epoch_ns(make_timestamp(filing_year, 1, 1, 0, 0, 0)) AS published_timestamp
    FROM ({FIRST_SECTIONS_SQL}) SEMI JOIN index_ledger USING (ticker, filing_year)"""


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all sections, including long multi-line text, to CSV and read them back."""
    sections = read_text_table(spark, data_dir, "filings")
    output_dir = make_unique_path(spark, "csv-export")
    exports.export_csv(sections, output_dir)
    return read_files(spark, output_dir, sections.schema, "csv")


EXPORTED_SECTIONS_SQL = """
    SELECT section_id, nullif(ticker, '') AS ticker, filing_year,
           nullif(mda_text, '') AS mda_text, nullif(graph_reply, '') AS graph_reply
    FROM filings"""


def extract_triples(
    spark: SparkSession, data_dir: str, model: generation.Model
) -> DataFrame:
    """Use `model` to extract up to 25 entity-relationship triples per section as JSON."""
    return generation.extract_triples(read_table(spark, data_dir, "filings"), model)


def triples_to_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each section's stored knowledge-graph response into directed, labelled edges."""
    return graph.triples_to_edges(read_table(spark, data_dir, "filings"))


GRAPH_EDGES_SQL = """
    WITH triples AS (
        SELECT section_id, unnest(items) AS item, generate_subscripts(items, 1) AS item_no
        FROM (SELECT section_id, CASE WHEN json_valid(graph_reply)
                  THEN json_extract(graph_reply, '$.knowledge_graph[*]') END AS items
              FROM filings))
    SELECT section_id, item ->> '$.entity1' AS src, item ->> '$.entity2' AS dst,
           arg_max(item ->> '$.relationship', item_no) AS label
    FROM triples
    WHERE json_type(item, ['$.entity1', '$.relationship', '$.entity2'])
          = ['VARCHAR', 'VARCHAR', 'VARCHAR']
    GROUP BY ALL"""


def entity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of companies, units and products across all section graphs."""
    return graph.find_connected_components(
        graph.explode_triples(read_table(spark, data_dir, "filings"))
    )


LINKED_ENTITIES_SQL = f"""
    WITH RECURSIVE edges AS ({GRAPH_EDGES_SQL}),
    links AS (SELECT src, dst FROM edges UNION SELECT dst, src FROM edges),
    reached(entity, origin) AS (
        SELECT src, src FROM links
        UNION
        SELECT dst, origin FROM reached JOIN links ON entity = src WHERE origin < dst)
    SELECT entity, min(origin) AS group_name, count(*) OVER (PARTITION BY min(origin)) AS group_size
    FROM reached GROUP BY entity"""

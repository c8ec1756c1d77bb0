"""Queries that chunk, embed, index, audit and export the vector collection."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, count, lit, size

from tickerloom.functions.json import json_record
from tickerloom.functions.text import terms
from tickerloom.jobs import indexing
from tickerloom.operators.chunking import chunk_sections
from tickerloom.operators.embedding import DOCUMENT, QUERY, Encoder, with_embedding
from tickerloom.operators.filings import (
    SECTION_KEY,
    audit_index,
    deduplicate_sections,
    pending_keys,
)
from tickerloom.operators.rows import lookup_join
from tickerloom.plans.context import (
    NIGHTLY_RUN,
    read_text_table,
    create_seeded_warehouse,
)
from tickerloom.runtime import make_unique_path, repartition_if_small
from tickerloom.sources.exports import export_vector_records, read_vector_records
from tickerloom.sources.files import read_table
from tickerloom.sources.warehouse import Warehouse


def pending_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys of unindexed filings, each with a JSON record and the total count."""
    sections = read_table(spark, data_dir, "filings")
    pending = pending_keys(sections, read_table(spark, data_dir, "index_ledger"))
    n_pending = pending.select(count("*")).scalar()
    return pending.withColumns(
        {"record_json": json_record(*SECTION_KEY), "n_pending": n_pending}
    )


PENDING_FILINGS_SQL = """
    SELECT *, json_object('ticker', ticker, 'filing_year', filing_year)::VARCHAR AS record_json,
           count(*) OVER () AS n_pending
    FROM (SELECT ticker, filing_year FROM filings EXCEPT SELECT * FROM index_ledger)"""


def chunk_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split one section per ticker and year into overlapping chunks at natural boundaries."""
    return chunk_sections(
        repartition_if_small(
            deduplicate_sections(read_table(spark, data_dir, "filings"))
        )
    )


def embed_text(
    spark: SparkSession, data_dir: str, encoder: Encoder | None = None
) -> DataFrame:
    """Recompute embeddings for the stored chunks and the search questions."""
    chunks = read_text_table(spark, data_dir, "chunks")
    return _embed_chunks_and_questions(
        chunks, read_table(spark, data_dir, "questions"), encoder
    )


def embed_text_semantic(
    spark: SparkSession, data_dir: str, encoder: Encoder
) -> DataFrame:
    """Embed all section chunks and the search questions with a pretrained `encoder`."""
    questions = read_table(spark, data_dir, "questions")
    return _embed_chunks_and_questions(
        chunk_documents(spark, data_dir), questions, encoder
    )


def _embed_chunks_and_questions(
    chunks: DataFrame, questions: DataFrame, encoder: Encoder | None
) -> DataFrame:
    def embed(df: DataFrame, id_col: str, text_col: str, task: str) -> DataFrame:
        return with_embedding(df, text_col, task, encoder).select(
            lit(task).alias("task"),
            col(id_col).cast("string").alias("item_id"),
            size(terms(text_col)).alias("n_terms"),
            "embedding",
        )

    search_questions = questions.filter(col("app") == "search")
    chunk_embeddings = embed(chunks, "chunk_id", "chunk_text", DOCUMENT)
    return chunk_embeddings.unionByName(
        embed(search_questions, "query_id", "question", QUERY)
    )


def vector_upsert(
    spark: SparkSession, data_dir: str, encoder: Encoder | None = None
) -> DataFrame:
    """Reindex all sections and return the collection with each record's upsert outcome."""
    warehouse = create_seeded_warehouse(spark, data_dir, "chunks")
    outcomes = indexing.reindex_sections(
        warehouse, read_table(spark, data_dir, "filings"), encoder
    )
    vector_size = array_size("embedding").alias("vector_size")
    records = warehouse.chunks.read().select("chunk_id", "chunk_text", vector_size)
    return outcomes.join(records, "chunk_id")


def index_filings(
    spark: SparkSession, data_dir: str, encoder: Encoder | None = None
) -> DataFrame:
    """Index the filings missing from the ledger and return the full collection."""
    warehouse = create_seeded_warehouse(spark, data_dir, "chunks", "index_ledger")
    indexing.index_sections(warehouse, read_table(spark, data_dir, "filings"), encoder)
    return collection_report(warehouse)


def collection_report(warehouse: Warehouse) -> DataFrame:
    """Return each stored chunk with its embedding dimension and its filing's ledger row count."""
    records = warehouse.chunks.read().withColumn("vector_size", array_size("embedding"))
    ledger_counts = warehouse.index_ledger.read().groupBy(SECTION_KEY).count()
    joined = lookup_join(records.drop("embedding"), ledger_counts, SECTION_KEY, "left")
    return joined.withColumn("ledger_rows", coalesce("count", lit(0))).drop("count")


def ingest_and_index(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = NIGHTLY_RUN,
    encoder: Encoder | None = None,
) -> DataFrame:
    """Ingest and index raw annual reports, then summarize each newly indexed filing."""
    warehouse = create_seeded_warehouse(
        spark, data_dir, "filings", "chunks", "index_ledger"
    )
    feed = read_table(spark, data_dir, "filing_feed")
    universe = read_table(spark, data_dir, "universe")
    return indexing.ingest_and_index(warehouse, feed, universe, run_time, encoder)


def index_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the sections, index ledger and vector collection by ticker and year."""
    table_names = ("filings", "index_ledger", "chunks")
    return audit_index(*(read_table(spark, data_dir, name) for name in table_names))


INDEX_STATES_SQL = """
    SELECT ticker, filing_year, coalesce(s, 0) AS n_sections, coalesce(l, 0) AS n_ledger_rows,
           coalesce(c, 0) AS n_chunks,
           CASE WHEN s IS NULL THEN 'orphan'
                WHEN l IS NULL THEN if(c IS NULL, 'pending', 'interrupted')
                ELSE if(c IS NULL, 'no_vectors', 'indexed') END AS index_state
    FROM (SELECT ticker, filing_year, count(*) AS s FROM filings GROUP BY ALL)
    FULL JOIN (SELECT ticker, filing_year, count(*) AS l FROM index_ledger GROUP BY ALL)
        USING (ticker, filing_year)
    FULL JOIN (SELECT ticker, filing_year, count(*) AS c FROM chunks GROUP BY ALL)
        USING (ticker, filing_year)
    WHERE ticker IS NOT NULL AND filing_year IS NOT NULL"""


def vector_records_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the collection as JSON Lines for a vector store and read the records back."""
    export_dir = make_unique_path(spark, "vector-export")
    export_vector_records(read_text_table(spark, data_dir, "chunks"), export_dir)
    return read_vector_records(spark, export_dir)


EXPORTED_VECTORS_SQL = """
    SELECT chunk_id, embedding, published_timestamp, chunk_index, chunk_text
    FROM chunks WHERE embedding IS NOT NULL"""

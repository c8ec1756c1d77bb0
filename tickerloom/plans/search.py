"""Queries that retrieve filing chunks for analysts' search questions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tickerloom.jobs.indexing import index_sections
from tickerloom.operators import generation, search
from tickerloom.operators.embedding import Encoder
from tickerloom.operators.vector_index import VectorIndex
from tickerloom.plans.context import HAS_QUESTION_SQL, create_scratch_warehouse
from tickerloom.plans.filings import FIRST_SECTIONS_SQL
from tickerloom.sources.files import read_table


def _read_questions_and_chunks(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    questions = search.filter_questions(
        read_table(spark, data_dir, "questions"), "search"
    )
    return questions, read_table(spark, data_dir, "chunks")


def cosine_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top-k stored chunks for each question by cosine similarity."""
    payload_cols = ["chunk_index", "chunk_text", "published_timestamp"]
    return search.cosine_top_k(
        *_read_questions_and_chunks(spark, data_dir), payload_cols
    )


_WITH_VECTOR_SQL = """
    SELECT * EXCLUDE (embedding), CAST(embedding AS DOUBLE[768]) AS vector FROM {}
    WHERE list_max(embedding) <> 0 OR list_min(embedding) <> 0"""
CLOSEST_PASSAGES_SQL = f"""
    SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, chunk_id)
                          AS INT) AS hit_rank, best.*
    FROM ({_WITH_VECTOR_SQL.format("questions")}) q JOIN LATERAL (
        SELECT chunk_id, round(array_cosine_similarity(q.vector, c.vector), 6) AS score,
               chunk_index, chunk_text, published_timestamp
        FROM ({_WITH_VECTOR_SQL.format("chunks")}) c ORDER BY score DESC, chunk_id LIMIT 15) best
      ON app = 'search' AND {HAS_QUESTION_SQL}
    QUALIFY hit_rank <= coalesce(top_k, 1)"""


def cosine_top_k_approx(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """Build a vector index and probe each question's nearest cells for approximate top-k chunks."""
    questions, chunks = _read_questions_and_chunks(spark, data_dir)
    return VectorIndex.build(chunks).search(questions, k).hits


def text_search(
    spark: SparkSession, data_dir: str, encoder: Encoder | None = None
) -> DataFrame:
    """Find each question's most similar chunks from raw text, ignoring stored embeddings."""
    return search.text_search(*_read_questions_and_chunks(spark, data_dir), encoder)


def top_hit_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full section for each question's top hit, tagged with the company's sectors."""
    return search.get_top_hit_documents(
        *_read_questions_and_chunks(spark, data_dir),
        read_table(spark, data_dir, "filings"),
        read_table(spark, data_dir, "universe"),
    )


BEST_HIT_SECTIONS_SQL = f"""
    SELECT query_id, chunk_id, section_id, mda_text,
           (SELECT string_agg(DISTINCT sector, ', ' ORDER BY sector) FROM universe
            WHERE universe.ticker = chunks.ticker) AS tags
    FROM ({CLOSEST_PASSAGES_SQL}) JOIN chunks USING (chunk_id)
    JOIN ({FIRST_SECTIONS_SQL}) USING (ticker, filing_year)
    WHERE hit_rank = 1"""


def answer_questions(
    spark: SparkSession, data_dir: str, model: generation.Model | None = None
) -> DataFrame:
    """Return each question's retrieved context, prompt and, if `model` is given, answer."""
    answers = generation.answer_questions(
        *_read_questions_and_chunks(spark, data_dir), model
    )
    return answers.drop(*generation.HIT_LIST_COLUMNS)


def ask_filings(
    spark: SparkSession,
    data_dir: str,
    encoder: Encoder | None = None,
    model: generation.Model | None = None,
) -> DataFrame:
    """Index all sections into a new collection, then use it to answer the raw-text questions."""
    warehouse = create_scratch_warehouse(spark)
    index_result = index_sections(
        warehouse, read_table(spark, data_dir, "filings"), encoder
    )
    questions = search.filter_questions(
        read_table(spark, data_dir, "questions"), "search"
    )
    answers = generation.ask(questions, warehouse.chunks.read(), encoder, model)
    n_indexed = lit(index_result.records.count()).cast("long").alias("n_indexed")
    return answers.select("query_id", n_indexed, *answers.columns[1:])

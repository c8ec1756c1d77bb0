"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. All stages except the last return rows of
`documents` and preserve every input column, regardless of its name. Every stage processes texts
without truncation, treats null text as empty, and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from tickerloom.llm.exact_dedup import drop_exact_duplicates
from tickerloom.llm.mixing import mix
from tickerloom.llm.near_dedup import drop_near_duplicates
from tickerloom.llm.packing import pack_pieces
from tickerloom.llm.quality import drop_bad_quality
from tickerloom.llm.queries import read, tokenize_documents, load_trusted_documents
from tickerloom.runtime import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the documents labelled as good.

    Identical texts are kept or dropped together, regardless of id. If no labelled documents are
    present, all rows are kept.
    """
    return drop_bad_quality(docs, load_trusted_documents(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace and keeping the row with the smallest id.

    All blank texts count as duplicates, null ids sort last, and identical rows collapse to one.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the smallest id in each cluster.

    Documents are linked when their five-word shingles have a similarity of at least 0.8. Rows with
    blank text or a null id are always kept, and rows with the same id are kept or dropped together.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 60% of the corpus by word count to rebalance sources, languages and topics.

    Sampling is without replacement. A null source or language is a separate category, and
    identical rows are kept or dropped together.
    """
    return mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk, with its token `ids`, to a sequence of 2,048 tokens.

    Use `assemble_sequences` to concatenate the chunks. Empty text yields a single end token, and
    each input row is treated as a separate document.
    """
    return pack_pieces(tokenize_documents(docs))


STAGES = [
    ("quality", keep_good_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output in the shared directory."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs

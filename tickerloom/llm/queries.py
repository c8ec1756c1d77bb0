"""Named queries that run the corpus operators on a folder of Parquet tables.

The tables are `documents` (doc_id, text, lang, source), `labels` (doc_id, quality), `embeddings`
(vec_id, embedding, label) and `pages` (page_id, url, html).
"""

import os
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, lower, sha2, size, struct

from tickerloom.llm.exact_dedup import longest_first, mark_duplicates
from tickerloom.llm.fill_in_middle import (
    DEFAULT_SENTINELS,
    fill_in_middle,
    restore_original,
)
from tickerloom.llm.language_model import perplexity, train_model
from tickerloom.llm.licences import scan_licences, train_licence_model
from tickerloom.llm.minhash import SimilarityConfig
from tickerloom.llm.mixing import plan_mix
from tickerloom.llm.near_dedup import find_near_duplicates
from tickerloom.llm.neighbours import build_forests, search_forests
from tickerloom.llm.packing import tokenize_into_pieces, pack_pieces
from tickerloom.llm.quality import classify_quality
from tickerloom.llm.seekable import frames_sha256, compress_to_frames
from tickerloom.llm.suffix_dedup import remove_repeated_substrings
from tickerloom.llm.vector_codes import compress_vectors
from tickerloom.llm.warc import ORIGINAL_FIELD, PAGE_FIELD, read_warc, write_warc
from tickerloom.operators.rows import lookup_join
from tickerloom.runtime import make_unique_path

TOKENIZER_FILE = "word_bpe_49k.json"
QUALITY_FOLDS, MODEL_FOLDS = 3, 5
# Pages have no capture timestamp, so all WARC records use this placeholder.
CAPTURED_AT = datetime(1970, 1, 1)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def held_out(n_folds: int) -> Column:
    """Return whether a document is in the held-out fold. Null IDs are never held out."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(1)


def load_trusted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the IDs of documents that are labelled good and not held out."""
    labels = read(spark, folder, "labels")
    return labels.filter((col("quality") == 1) & ~held_out(QUALITY_FOLDS)).select(
        "doc_id"
    )


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into pieces of at most 2,048 token `ids`, each with a CRC-32 checksum."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return tokenize_into_pieces(docs, tokenizer_file).withColumn(
        "ids_crc32", crc32("ids")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampling rate and outcome, balancing sources, languages and topics."""
    return plan_mix(read(spark, folder, "documents")).rows


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five nearest neighbours, excluding itself, of each vector with vec_id % 50 == 0."""
    vectors = read(spark, folder, "embeddings")
    return search_forests(
        build_forests(vectors), vectors.filter(col("vec_id") % 50 == 0)
    )


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC, read them back, and return each record's metadata."""
    archive_path = make_unique_path(spark, "archives")
    write_warc(read(spark, folder, "pages"), archive_path, CAPTURED_AT)
    return read_warc(spark, archive_path).select(
        col("headers")[PAGE_FIELD].cast("long").alias("page_id"),
        *("payload_bytes", "payload_digest", "record_type"),
        col("headers")[ORIGINAL_FIELD].cast("long").alias("refers_to"),
        "error",
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return each piece's placement."""
    return pack_pieces(tokenize_documents(read(spark, folder, "documents")).drop("ids"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return every document's log probability under a trigram model fit on the training folds."""
    docs = read(spark, folder, "documents")
    model = train_model(
        docs.filter(~held_out(MODEL_FOLDS)), make_unique_path(spark, "model")
    )
    return model.score(docs).select(
        "doc_id",
        held_out(MODEL_FOLDS).alias("held_out"),
        *("n_tokens", "n_known"),
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        *("base_score", "score"),
        perplexity().alias("perplexity"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality, training on the positive labels that aren't held out."""
    scored = classify_quality(
        read(spark, folder, "documents"), load_trusted_documents(spark, folder)
    )
    return scored.select(
        "doc_id", held_out(QUALITY_FOLDS).alias("held_out"), "score", "predicted"
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and mark the longest in each group as kept."""
    return mark_duplicates(read(spark, folder, "documents"), rank=longest_first)


EXACT_DUPLICATES_SQL = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER preferred AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER preferred = 1 AS kept, sha256(content) AS text_sha256
FROM normalised
WINDOW preferred AS (PARTITION BY content ORDER BY points DESC, doc_id NULLS LAST)
"""


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Detect each document's licence and the paragraphs that contain a licence notice."""
    docs = read(spark, folder, "documents")
    return scan_licences(docs, train_licence_model(docs))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's connected component at 0.85 similarity over three-word shingles."""
    return find_near_duplicates(
        read(spark, folder, "documents"), SimilarityConfig(shingle_words=3, percent=85)
    )


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's 16-byte code, its quantisation error, and its label's total error."""
    compressed = compress_vectors(read(spark, folder, "embeddings"), carry=["label"])
    # Wrap the label in a struct to make the join null-safe.
    codes = compressed.codes.withColumn("label", struct("label"))
    label_errors = codes.groupBy("label").agg(F.sum("error").alias("label_error"))
    return lookup_join(codes, label_errors, ["label"], "left").select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        *("error", "label_error"),
        lit(compressed.codebooks_sha256()).alias("codebooks_sha256"),
        "n_rescans",
    )


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated 400-byte substrings; return per-document stats and a hash of what remains."""
    return remove_repeated_substrings(read(spark, folder, "documents")).select(
        *("doc_id", "n_bytes", "n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def infilling_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Apply fill-in-the-middle at two line boundaries and hash the output and the restored text."""
    examples = fill_in_middle(
        compress_to_frames(read(spark, folder, "documents"), reserved=DEFAULT_SENTINELS)
    )
    return examples.select(
        *("doc_id", "n", "form", "prefix_chars", "middle_chars"),
        frames_sha256(col("frames")).alias("output_sha256"),
        frames_sha256(restore_original(col("frames"), col("form"))).alias(
            "restored_sha256"
        ),
    )

"""Embed text with a user-supplied encoder or an offline feature-hashing default."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, nullcontext

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    coalesce,
    col,
    format_string,
    lit,
    raise_error,
    when,
)

from tickerloom.functions.dates import year_to_epoch_ns
from tickerloom.functions.text import null_to_empty, terms
from tickerloom.functions.vectors import DIMENSIONS, as_list_array
from tickerloom.operators.chunking import chunk_sections

DOCUMENT, QUERY = "document", "query"
TEXTS_PER_CALL = 100

Encode = Callable[[Sequence[str], str], ArrayLike]
"""Takes texts and their task, DOCUMENT or QUERY, and gives one vector per text. Runs in tasks."""
Encoder = Encode | AbstractContextManager[Encode]
"""Such a function, or a context that sets one up, as by loading weights. A task enters it once."""


def with_embedding(
    df: DataFrame,
    text_col: str,
    task: str,
    encoder: Encoder | None = None,
    dim: int = DIMENSIONS,
) -> DataFrame:
    """Encode `text_col` into an `embedding` column. Vectors not of length `dim` fail the job.

    The default encoder hashes the distinct terms and L2-normalizes the result; text with no terms
    gets a zero vector. It captures lexical overlap, not semantic similarity.
    """
    if task not in (DOCUMENT, QUERY):
        raise ValueError(f"task must be {DOCUMENT!r} or {QUERY!r}, not {task!r}")
    if encoder is not None:
        return df.withColumn(
            "embedding", _make_encoder_udf(encoder, task, dim)(null_to_empty(text_col))
        )
    hasher = HashingTF(
        numFeatures=dim, binary=True, inputCol="_terms", outputCol="_hashed"
    )
    normalizer = Normalizer(inputCol="_hashed", outputCol="_unit")
    normalized = normalizer.transform(
        hasher.transform(df.withColumn("_terms", terms(text_col)))
    )
    embedded = normalized.withColumn("embedding", vector_to_array("_unit", "float32"))
    return embedded.drop("_terms", "_hashed", "_unit")


def _make_encoder_udf(
    encoder: Encoder, task: str, dim: int
) -> Callable[[Column], Column]:
    def encode_batch(encode: Encode, texts: pa.Array) -> pa.Array:
        vectors = np.empty((len(texts), dim), np.float32)
        for start in range(0, len(texts), TEXTS_PER_CALL):
            sub_batch = texts[start : start + TEXTS_PER_CALL].to_pylist()
            encoded = encode(sub_batch, task)
            if [len(vector) for vector in encoded] != [dim] * len(sub_batch):
                raise ValueError(f"expected one vector of length {dim} per text")
            vectors[start : start + len(sub_batch)] = encoded
        return as_list_array(vectors)

    @arrow_udf("array<float>")
    def encode_all(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        is_context_manager = isinstance(encoder, AbstractContextManager)
        with encoder if is_context_manager else nullcontext(encoder) as encode:
            yield from (encode_batch(encode, texts) for texts in batches)

    # Mark as nondeterministic so Catalyst doesn't duplicate calls, which may be slow or billed.
    return encode_all.asNondeterministic()


def require_dimensions(
    df: DataFrame,
    dim: int = DIMENSIONS,
    key: str = "chunk_id",
    allow_null: bool = False,
) -> DataFrame:
    """Fail the job if an `embedding` is not of length `dim`, reporting the row's `key`."""
    vector = col("embedding")
    error_message = format_string(f"%s needs a vector of length {dim}", key)
    validated = when(coalesce(array_size(vector) == dim, lit(allow_null)), vector)
    return df.withColumn("embedding", validated.otherwise(raise_error(error_message)))


def build_vector_records(
    sections: DataFrame, encoder: Encoder | None = None, dim: int = DIMENSIONS
) -> DataFrame:
    """Chunk and embed sections into records for the vector collection."""
    chunks = chunk_sections(sections)
    timestamped = chunks.withColumn(
        "published_timestamp", year_to_epoch_ns("filing_year")
    )
    return with_embedding(timestamped, "chunk_text", DOCUMENT, encoder, dim)

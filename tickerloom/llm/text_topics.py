"""Topic clustering with spherical k-means on TF-IDF vectors (Dhillon and Modha, 2001).

Each text is converted once to a set of hashed terms. Document frequencies and Lloyd iterations use
the full corpus. Only centroid initialisation uses a sample, which is over-clustered and then merged
down to the requested number of topics so that no topic is missed due to poor seeding.
"""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, length

from tickerloom.llm.frames import bounded_sample
from tickerloom.llm.sums import sum_arrays
from tickerloom.llm.words import (
    split_lowercase_words,
    slice_batches,
    slices,
    start_offsets,
)

N_TERMS = 1 << 15
SAMPLE_TEXTS = 2000
SEEDS_PER_TOPIC = 5
SAMPLE_PASSES, CORPUS_PASSES = 4, 3
TERM_DTYPE = np.dtype("<u2")


class _Texts(NamedTuple):
    """Concatenated term ids for a batch of texts, with the number of terms in each text."""

    terms: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, term_sets: pa.Array) -> "_Texts":
        sizes = pc.binary_length(term_sets).to_numpy() // TERM_DTYPE.itemsize
        return cls(
            np.frombuffer(b"".join(term_sets.to_pylist()), TERM_DTYPE).astype(np.intp),
            sizes,
        )

    def totals(self, term_weights: np.ndarray) -> np.ndarray:
        totals = np.zeros(len(self.sizes))
        has_terms = self.sizes > 0
        totals[has_terms] = np.add.reduceat(
            term_weights.take(self.terms), start_offsets(self.sizes)[has_terms]
        )
        return totals


class TopicModel(NamedTuple):
    """Inverse document frequency per term and the sum of unit text vectors per topic."""

    idf: np.ndarray
    sums: np.ndarray

    def assign(self, terms_col: str) -> Column:
        """Return each row's nearest topic. Ties, including rows without terms, get the lowest id."""

        def predict_topics(term_sets: pa.Array) -> pa.Array:
            topic_ids = [
                self._nearest(_Texts.of(term_sets[chunk]))
                for chunk in slices(term_sets)
            ]
            return pa.array(np.concatenate(topic_ids))

        return arrow_udf(predict_topics, "bigint")(terms_col)

    def regroup(self, texts: _Texts) -> np.ndarray:
        """Assign each text to its nearest topic and return the recomputed `sums`."""
        return _sum_vectors(texts, self.idf, self._nearest(texts), len(self.sums))

    def _nearest(self, texts: _Texts) -> np.ndarray:
        norms = np.maximum(np.linalg.norm(self.sums, axis=1, keepdims=True), 1)
        centroids = (self.sums * self.idf / norms).astype(np.float32)
        return np.argmax([texts.totals(centroid) for centroid in centroids], axis=0)


def text_profile(text: Column) -> Column:
    """Return a struct of `n_tokens` and `terms`, the distinct hashes of punctuation-trimmed words."""
    return arrow_udf(_profile_texts, "n_tokens bigint, terms binary")(text)


def fit_topics(profiles: DataFrame, n_topics: int) -> TopicModel:
    """Fit at most `n_topics` topics on the `terms` column. Partitioning does not affect the result.

    Topics are based on word co-occurrence, so texts with a single distinct term are excluded from
    fitting. They can still be assigned a topic.
    """

    def iter_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[_Texts]:
        return (_Texts.of(batch["terms"]) for batch in slice_batches(batches, "terms"))

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for texts in iter_texts(batches):
            yield np.append(
                np.bincount(texts.terms, minlength=N_TERMS), len(texts.sizes)
            )

    def run_lloyd_iteration(model: TopicModel) -> TopicModel:
        def sum_by_topic(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
            return (model.regroup(texts).ravel() for texts in iter_texts(batches))

        return model._replace(
            sums=sum_arrays(terms_df, sum_by_topic, model.sums.size).reshape(
                -1, N_TERMS
            )
        )

    terms_df = profiles.select("terms").filter(length("terms") > TERM_DTYPE.itemsize)
    doc_freqs, n_texts = np.split(
        sum_arrays(terms_df, count_doc_freqs, N_TERMS + 1), [N_TERMS]
    )
    idf = np.log((n_texts + 1) / (doc_freqs + 1)) * (doc_freqs > 1)
    sample = bounded_sample(terms_df, SAMPLE_TEXTS, "terms").toArrow()["terms"].unique()
    model = _init_topics(sample, idf, n_topics)
    for _ in range(CORPUS_PASSES if len(sample) else 0):
        model = run_lloyd_iteration(model)
    return model


def _profile_texts(texts: pa.Array) -> pa.Array:
    n_tokens = np.zeros(len(texts), np.int64)
    term_sets = []
    for chunk in slices(texts):
        words = split_lowercase_words(texts[chunk])
        trimmed = words._replace(
            distinct=pc.ascii_trim(words.distinct, string.punctuation)
        )
        terms = (trimmed.hashes() % N_TERMS).astype(np.int64)
        text_term_keys = np.sort(words.owners() * N_TERMS + terms[words.codes])
        text_term_keys = text_term_keys[np.diff(text_term_keys, prepend=-1) != 0]
        ends = np.searchsorted(
            text_term_keys, np.arange(1, len(words.lengths)) * N_TERMS
        )
        term_sets += map(
            bytes, np.split((text_term_keys % N_TERMS).astype(TERM_DTYPE), ends)
        )
        n_tokens[chunk] = words.lengths
    return pa.StructArray.from_arrays([n_tokens, term_sets], ["n_tokens", "terms"])


def _sum_vectors(
    texts: _Texts, idf: np.ndarray, topic_ids: np.ndarray, n_topics: int
) -> np.ndarray:
    """Sum unit vectors per topic in fixed point, so the result is independent of summation order."""
    scale = 2**16 / np.sqrt(np.maximum(texts.totals(idf**2), 1e-12))
    weights = np.rint(idf.take(texts.terms) * np.repeat(scale, texts.sizes))
    flat_indices = np.repeat(topic_ids * N_TERMS, texts.sizes) + texts.terms
    return np.bincount(flat_indices, weights, n_topics * N_TERMS).reshape(
        n_topics, N_TERMS
    )


def _init_topics(sample: pa.Array, idf: np.ndarray, n_topics: int) -> TopicModel:
    texts = _Texts.of(sample)
    seeds = _Texts.of(sample[: SEEDS_PER_TOPIC * n_topics])
    sums = _sum_vectors(
        seeds, idf, np.arange(len(seeds.sizes)), max(len(seeds.sizes), 1)
    )
    for _ in range(SAMPLE_PASSES):
        sums = TopicModel(idf, sums).regroup(texts)
    while len(sums) > n_topics:
        dot_products = sums @ sums.T
        squared_norms = np.diag(dot_products)
        norm_sums = np.add.outer(np.sqrt(squared_norms), np.sqrt(squared_norms))
        merge_cost = norm_sums - np.sqrt(
            np.add.outer(squared_norms, squared_norms) + 2 * dot_products
        )
        np.fill_diagonal(merge_cost, np.inf)
        target, source = np.unravel_index(merge_cost.argmin(), merge_cost.shape)
        sums[target] += sums[source]
        sums = np.delete(sums, source, axis=0)
    return TopicModel(idf, sums)

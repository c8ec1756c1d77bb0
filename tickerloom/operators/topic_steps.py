"""Variational updates for latent Dirichlet allocation (LDA), applied by each task to its shards.

A shard is one row that holds a bounded number of (document, term, count) entries of one corpus.
Entries are dictionary-encoded once and stored as raw bytes, so iterations need no decoding. Small
shards are batched into the same vectorized operations but are updated independently.

Each shard also computes its contribution to the evidence lower bound (ELBO) on the corpus's log
likelihood. Contributions are summed like the counts and stored on the corpus's totals row: `bound`
is the ELBO of the latest iteration, and `history` holds the earlier values.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tickerloom.functions.vectors import as_list_array, as_matrix

# Sentinel term for the row that holds a corpus's per-topic totals. Real terms are never empty.
TOTALS_TERM = ""
MODEL_COLUMNS = ["corpus", "term", "counts", "bound", "history"]
SWEEPS_PER_STEP = 8
BLOCK_ENTRIES = 250_000

Batches = Iterator[pa.RecordBatch]


class _EStepResult(NamedTuple):
    """Expected topic-word counts, per-document topic mixtures and per-shard ELBO contributions."""

    word_counts: np.ndarray
    mix: np.ndarray
    bounds: np.ndarray


class _ShardBatch:
    """A batch of shards as flat arrays. A "word" here is a distinct (shard, term) pair."""

    def __init__(self, batch: pa.RecordBatch, n_topics: int):
        self.batch = batch
        self.n_topics = n_topics
        self.prior = 1 / n_topics
        self.word_terms = batch["terms"].flatten()
        self.word_shard = pc.list_parent_indices(batch["terms"]).to_numpy()
        ids = [np.frombuffer(buf, "<i8") for buf in batch["doc_ids"].to_pylist()]
        entries = [
            np.frombuffer(buf, "<i4").reshape(3, -1)
            for buf in batch["entries"].to_pylist()
        ]
        doc_idx, word_idx, self.counts = np.hstack(entries)

        def get_shard_offsets(sizes) -> np.ndarray:
            return np.repeat(np.cumsum(sizes) - sizes, batch["n_entries"])

        self.word = word_idx + get_shard_offsets(
            pc.list_value_length(batch["terms"]).to_numpy()
        )
        self.doc = doc_idx + get_shard_offsets([*map(len, ids)])
        self.doc_ids = np.concatenate(ids)
        self.doc_shard = np.repeat(np.arange(len(ids)), [*map(len, ids)])

    def expect(self, word_counts: np.ndarray, totals: np.ndarray) -> _EStepResult:
        """Run the E-step given the model's topic counts per word and topic totals per shard."""
        vocabulary_prior = self.prior * self.batch["vocabulary_size"].to_numpy()
        norms = _exp_digamma(totals + vocabulary_prior).take(self.word_shard, axis=1)
        word_weights = _exp_digamma(word_counts + self.prior) / norms
        likelihood = word_weights.take(self.word, axis=1)
        doc_topics = np.ones((self.n_topics, len(self.doc_ids)))
        for _ in range(SWEEPS_PER_STEP):
            topic_weights = _exp_digamma(doc_topics)
            assignments = topic_weights.take(self.doc, axis=1)
            assignments *= likelihood
            evidence = assignments.sum(axis=0)
            assignments *= self.counts / evidence
            doc_topics = self.prior + _sum_by(self.doc, assignments)

        # Split global ELBO terms across shards: word terms by frequency, topic terms evenly.
        doc_elbo = self._dirichlet_terms(
            doc_topics - self.prior, topic_weights
        ) - _log_gamma(doc_topics.sum(0))
        word_elbo = self._dirichlet_terms(word_counts, word_weights) * self.own_share(
            word_counts
        )
        word_elbo += np.bincount(self.word, self.counts * np.log(evidence))
        topic_elbo = (
            _log_gamma(vocabulary_prior) - _log_gamma(totals + vocabulary_prior)
        ).sum(0)
        bounds = np.bincount(self.doc_shard, doc_elbo) + np.bincount(
            self.word_shard, word_elbo
        )
        bounds += topic_elbo / self.batch["n_shards"].to_numpy()
        return _EStepResult(_sum_by(self.word, assignments), doc_topics, bounds)

    def own_share(self, word_counts: np.ndarray) -> np.ndarray:
        """Return, for each word, the fraction of the term's corpus-wide count in its shard."""
        return np.bincount(self.word, self.counts) / word_counts.sum(axis=0)

    def look_up(
        self, common: pa.Table
    ) -> tuple[np.ndarray, np.ndarray, list[list[float]]]:
        """Look up word counts, totals and ELBO history in `common` and the shards' `rare` rows."""
        rare = pa.Table.from_struct_array(self.batch["rare"].flatten())
        model = pa.concat_tables([common, rare.cast(common.schema)])
        model_keys = _keys(model["corpus"], model["term"])
        corpus = self.batch["corpus"]
        lookup_keys = (
            _keys(corpus.take(self.word_shard), self.word_terms),
            _keys(corpus, TOTALS_TERM),
        )
        word_idx, totals_idx = (pc.index_in(keys, model_keys) for keys in lookup_keys)
        counts = as_matrix(model["counts"], self.n_topics)
        totals_rows = model.take(totals_idx).to_pylist()
        histories = [
            [*(row["history"] or ()), *filter(None, [row["bound"]])]
            for row in totals_rows
        ]
        return counts[word_idx].T, counts[totals_idx].T, histories

    def model_rows(
        self,
        word_counts: np.ndarray,
        bounds: Sequence[float | None],
        histories: Sequence[list],
    ) -> pa.RecordBatch:
        """Build one model row per word, followed by one totals row per shard."""
        corpus = self.batch["corpus"]
        counts = np.hstack([word_counts, _sum_by(self.word_shard, word_counts)]).T
        totals_terms = pa.array([TOTALS_TERM] * len(corpus), self.word_terms.type)
        elbo_cols = pa.array(bounds, pa.float64()), pa.array(
            histories, pa.list_(pa.float64())
        )
        return pa.record_batch(
            [
                pa.concat_arrays([corpus.take(self.word_shard), corpus]),
                pa.concat_arrays([self.word_terms, totals_terms]),
                as_list_array(counts),
                *(
                    pa.concat_arrays([pa.nulls(len(self.word_terms), c.type), c])
                    for c in elbo_cols
                ),
            ],
            MODEL_COLUMNS,
        )

    def _dirichlet_terms(self, counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
        terms = (
            _log_gamma(counts + self.prior)
            - math.lgamma(self.prior)
            - counts * np.log(weights)
        )
        return terms.sum(axis=0)


def has_converged(bounds: Sequence[float], tolerance: float) -> bool:
    """Check that the latest ELBO gain is within the relative `tolerance` and is not increasing.

    Small but increasing gains mean that the topics are only starting to separate.
    """
    gains = np.diff(bounds[-3:])
    return len(gains) == 2 and gains[1] <= min(
        tolerance * abs(bounds[-1]), max(gains[0], 0)
    )


def encode_shards(batches: Batches) -> Batches:
    """Dictionary-encode `entries` as bytes, adding `n_entries` and distinct `terms` and `doc_ids`.

    Input order is arbitrary, so entries are sorted to make the sums and the fit deterministic.
    """
    for batch in filter(len, batches):
        encoded = []
        for shard_entries in batch["entries"]:
            ids, terms, counts = shard_entries.values.sort().flatten()
            (doc_ids, doc_idx), words = (
                np.unique(ids, return_inverse=True),
                terms.dictionary_encode(),
            )
            encoded.append(
                {
                    "n_entries": len(doc_idx),
                    "terms": words.dictionary.to_pylist(),
                    "doc_ids": doc_ids.astype("<i8").tobytes(),
                    "entries": np.stack([doc_idx, words.indices, counts])
                    .astype("<i4")
                    .tobytes(),
                }
            )
        metadata = batch.drop_columns("entries")
        payload = pa.RecordBatch.from_pylist(encoded)
        yield pa.record_batch(
            metadata.columns + payload.columns,
            metadata.column_names + payload.column_names,
        )


def fit_whole(
    batches: Batches, n_topics: int, seed: int, tolerance: float, max_iterations: int
) -> Batches:
    """Run all iterations locally for single-shard corpora, which need no shuffle."""
    for shards in _iter_shard_batches(batches, n_topics):
        word_counts = _initial_counts(shards.word_terms, n_topics, seed)
        bounds = np.empty((len(shards.batch), 0))
        for iteration in range(1, max_iterations + 1):
            step = shards.expect(word_counts, _sum_by(shards.word_shard, word_counts))
            # The initial counts don't come from the corpus, so the first ELBO isn't a valid bound.
            bounds = np.column_stack([bounds, step.bounds]) if iteration > 1 else bounds
            done = np.array([has_converged(history, tolerance) for history in bounds])
            done |= iteration == max_iterations
            word_counts = step.word_counts[:, ~done[shards.word_shard]]
            if done.any():
                rows = shards.model_rows(
                    step.word_counts, [None] * len(done), bounds.tolist()
                )
                yield rows.filter(np.append(done[shards.word_shard], done))
                if done.all():
                    break
                shards, bounds = (
                    _ShardBatch(shards.batch.filter(~done), n_topics),
                    bounds[~done],
                )


def starting_model(batches: Batches, n_topics: int, seed: int) -> Batches:
    """Yield the initial counts for each `corpus` and `term`, plus a matching partial totals row."""
    for batch in batches:
        counts = as_list_array(_initial_counts(batch["term"], n_topics, seed).T)
        elbo_cols = [
            pa.nulls(len(batch), dtype)
            for dtype in (pa.float64(), pa.list_(pa.float64()))
        ]
        for terms in (
            batch["term"],
            pa.array([TOTALS_TERM] * len(batch), batch["term"].type),
        ):
            yield pa.record_batch(
                [batch["corpus"], terms, counts, *elbo_cols], MODEL_COLUMNS
            )


def expected_counts(
    batches: Batches, common: pa.Table, n_topics: int, tolerance: float, is_first: bool
) -> Batches:
    """Yield each shard's partial model for the next iteration. Converged models stay unchanged."""
    for shards in _iter_shard_batches(batches, n_topics):
        word_counts, totals, histories = shards.look_up(common)
        done = np.array([has_converged(history, tolerance) for history in histories])
        partial_counts = word_counts * shards.own_share(word_counts)
        bounds = [None] * len(done)
        if not done.all():
            step = shards.expect(word_counts, totals)
            partial_counts = np.where(
                done[shards.word_shard], partial_counts, step.word_counts
            )
            bounds = np.where(done | is_first, None, step.bounds)
        yield shards.model_rows(partial_counts, bounds, histories)


def topic_shares(batches: Batches, common: pa.Table, n_topics: int) -> Batches:
    """Yield each document's topic distribution under the model."""
    for shards in _iter_shard_batches(batches, n_topics):
        doc_topics = shards.expect(*shards.look_up(common)[:2]).mix
        shares = as_list_array((doc_topics / doc_topics.sum(axis=0)).T)
        yield pa.record_batch({"doc_id": shards.doc_ids, "shares": shares})


def merge_partial_models(partials: pa.Table, n_topics: int) -> pa.Table:
    """Merge partial models into one row per corpus and term by summing their counts and bounds."""
    keys = _keys(partials["corpus"], partials["term"]).combine_chunks()
    group_idx = keys.dictionary_encode().indices.to_numpy()
    corpus, term, _, bound, history = partials.take(
        np.unique(group_idx, return_index=True)[1]
    ).columns
    counts = as_list_array(
        _sum_by(group_idx, as_matrix(partials["counts"], n_topics).T).astype(float).T
    )
    bound_sums = np.bincount(group_idx, partials["bound"].fill_null(0)).astype(float)
    bound = pc.if_else(bound.is_valid(), bound_sums, None)
    return pa.table([corpus, term, counts, bound, history], MODEL_COLUMNS)


def _initial_counts(terms: pa.Array, n_topics: int, seed: int) -> np.ndarray:
    """Return pseudorandom initial topic-term counts that depend only on the seed and the term."""
    term_values = terms.to_numpy(zero_copy_only=False)
    keys = (f"{seed % 10**12:012d}{topic:04d}" for topic in range(n_topics))
    return (
        0.5
        + np.stack([pd.util.hash_array(term_values, hash_key=key) for key in keys])
        / 2**64
    )


def _keys(corpora: pa.Array, terms: pa.Array | str) -> pa.Array:
    """Build space-delimited composite keys from term and corpus. Terms never contain spaces."""
    return pc.binary_join_element_wise(terms, corpora, " ")


def _iter_shard_batches(batches: Batches, n_topics: int) -> Iterator[_ShardBatch]:
    """Yield batches of whole shards with about BLOCK_ENTRIES entries each, to bound task memory."""
    for batch in batches:
        block_ids = np.cumsum(batch["n_entries"]) // BLOCK_ENTRIES
        _, starts, lengths = np.unique(block_ids, return_index=True, return_counts=True)
        for start, length in zip(starts, lengths):
            yield _ShardBatch(batch.slice(start, length), n_topics)


def _sum_by(group_idx: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return np.stack([np.bincount(group_idx, row) for row in rows])


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    """Compute exp(digamma(x)) to about five digits via a series at x + 3 and the recurrence."""
    z = x + 2.5
    series = z + (1 / 24 - 37 / 5760 / (z * z)) / z
    return series * np.exp(-1 / x - 1 / (x + 1) - 1 / (x + 2))


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Compute lgamma(x) to six decimal places via Stirling's series at x + 4 and the recurrence."""
    z = x + 4
    series = (
        (z - 0.5) * np.log(z)
        - z
        + math.log(2 * math.pi) / 2
        + (1 / 12 - 1 / 360 / z**2) / z
    )
    return series - np.log(x * (x + 1) * (x + 2) * (x + 3))

"""One shard of an n-gram model, stored as an Elias-Fano trie (Pibiri and Venturini, 2017).

Contexts are stored in reverse word order, and each has a range of successors. A level holds two
monotone sequences: pointers from parents to their child ranges, and labels offset by the last value
of the previous range. A successor's label is its rank among the successors of the next shorter
context, which is much smaller than a word ID. Log values are quantised to one byte each.

The value stored for an n-gram is its lift: its probability divided by the unigram probability of
its word. If the last context word is split across shards, the lift is relative to the bigram
instead, and the bigram's own lift is stored in a separate trie.
"""

import io
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np
import zstandard

from tickerloom.llm import elias_fano
from tickerloom.llm.sorting import factorize_rows

QUANTISATION_STEPS = 256
LABEL_MASK = 0xFFFFFFFF
# Discount estimation only needs the frequencies of counts below this cap.
COUNT_CAP = 5
# Fallback discounts for counts of 1, 2 and 3+, used when a level is too small to estimate them.
DEFAULT_DISCOUNTS = (0.75, 1.25, 1.75)


class NGrams(NamedTuple):
    """N-gram rows. `columns` index `keys`: the predicted word, then its context in reverse."""

    keys: np.ndarray
    columns: list[np.ndarray]
    counts: np.ndarray


class _NGramLevel(NamedTuple):
    """Distinct contexts and n-grams of one order, each packed as parent << 32 | label."""

    contexts: np.ndarray
    grams: np.ndarray
    shorter: np.ndarray
    counts: np.ndarray


class _PrunedLevel(NamedTuple):
    """Contexts and n-grams of one order after pruning. `totals` includes pruned n-grams."""

    contexts: np.ndarray
    totals: np.ndarray
    context: np.ndarray
    shorter: np.ndarray
    counts: np.ndarray


class Counted(NamedTuple):
    """Unsmoothed counts for one shard. Smoothing requires the counts from all shards."""

    keys: np.ndarray
    seen: np.ndarray
    orders: list[_PrunedLevel]

    def to_bytes(self) -> bytes:
        level_arrays = (array for level in self.orders for array in level)
        return pack_arrays([self.keys, self.seen, *level_arrays])

    @staticmethod
    def from_bytes(data) -> "Counted":
        keys, context_counts, *level_arrays = unpack_arrays(data)
        return Counted(
            keys,
            context_counts,
            [
                _PrunedLevel(*fields)
                for fields in batched(level_arrays, len(_PrunedLevel._fields))
            ],
        )


def pack_arrays(arrays: Sequence[np.ndarray]) -> bytes:
    """Serialise integer arrays using byte shuffling and Zstandard compression."""
    flat = np.concatenate([[len(arrays), *map(len, arrays)], *arrays], dtype=np.int64)
    encoder = zstandard.ZstdCompressor(level=1).compressobj(flat.nbytes)
    byte_planes = flat.view(np.uint8).reshape(-1, 8).T
    return b"".join(
        [*(encoder.compress(plane.copy()) for plane in byte_planes), encoder.flush()]
    )


def unpack_arrays(data) -> list[np.ndarray]:
    flat = np.empty(zstandard.frame_content_size(data) // 8, np.int64)
    with io.BufferedReader(zstandard.ZstdDecompressor().stream_reader(data)) as decoder:
        for plane in flat.view(np.uint8).reshape(-1, 8).T:
            plane[:] = np.frombuffer(decoder.read(len(flat)), np.uint8)
    return _split_sections(flat)


def count_shard(
    ngrams: NGrams, is_split_key: np.ndarray, min_count: int
) -> tuple[Counted, np.ndarray, dict[str, np.ndarray]]:
    """Return the shard's counts, its counts of counts per order, and its partial bigram counts.

    `is_split_key` flags keys whose contexts span multiple shards. Their bigrams are excluded from
    the counts of counts and marked `needed` only if they are the suffix of a retained n-gram.
    N-grams of order 3+ seen fewer than `min_count` times are pruned; their mass goes to backoff.
    """
    levels = list(_count_orders(ngrams))
    pruned_levels = []
    counts_of_counts = []
    parent_id_map = suffix_id_map = np.arange(len(ngrams.keys))
    for level, next_level in zip(levels, [*levels[1:], None]):
        counts = np.bincount(next_level.shorter) if next_level else level.counts
        context_ids = level.grams >> 32
        keep_ngram = level.counts >= min_count
        complete_counts = counts
        if level is levels[0]:
            prev_word_ids = (level.contexts >> 32)[context_ids]
            is_partial = is_split_key[prev_word_ids]
            keep_ngram = ~is_partial
            complete_counts = counts[~is_partial]
            if next_level:
                keep_ngram[next_level.shorter[next_level.counts >= min_count]] = True
            partial_bigrams = {
                "context": ngrams.keys[prev_word_ids[is_partial]],
                "word": ngrams.keys[level.shorter[is_partial]],
                "count": counts[is_partial],
                "needed": keep_ngram[is_partial],
            }
        counts_of_counts.append(
            np.bincount(np.minimum(complete_counts, COUNT_CAP), minlength=COUNT_CAP + 1)
        )

        keep_context = np.bincount(context_ids, keep_ngram) > 0
        contexts = level.contexts[keep_context]
        context_id_map = np.cumsum(keep_context) - 1
        pruned_levels.append(
            _PrunedLevel(
                parent_id_map[contexts >> 32] << 32 | contexts & LABEL_MASK,
                np.bincount(context_ids, counts)[keep_context].astype(np.int64),
                context_id_map[context_ids[keep_ngram]],
                suffix_id_map[level.shorter[keep_ngram]],
                counts[keep_ngram],
            )
        )
        parent_id_map = context_id_map
        suffix_id_map = np.cumsum(keep_ngram) - 1
    context_counts = np.bincount(
        ngrams.columns[1], ngrams.counts, len(ngrams.keys)
    ).astype(np.int64)
    return (
        Counted(ngrams.keys, context_counts, pruned_levels),
        np.array(counts_of_counts),
        partial_bigrams,
    )


def estimate_discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Estimate each order's discounts for counts of 1, 2 and 3+ from its counts of counts."""
    return np.array(
        [
            _estimate_order_discounts(np.arange(COUNT_CAP + 1), row)
            for row in counts_of_counts
        ]
    )


def build_trie(
    shard: Counted,
    discounts: np.ndarray,
    unigram_probs: np.ndarray,
    is_split_key: np.ndarray,
    bigram_probs: np.ndarray,
) -> np.ndarray:
    """Build a trie with interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).

    `unigram_probs` holds each key's probability. `bigram_probs` holds the probabilities of the
    split keys' `needed` bigrams, sorted by context and word.
    """
    probability = unigram_probs
    baseline = unigram_probs
    levels = []
    for level, discount in zip(shard.orders, discounts):
        contexts, totals, context_ids, suffix_ids, counts = level
        discounted = (counts - discount[np.minimum(counts, 3) - 1]) / totals[
            context_ids
        ]
        backoff = 1.0 - np.bincount(context_ids, discounted)
        probability = discounted + backoff[context_ids] * probability[suffix_ids]
        baseline = baseline[suffix_ids]
        if level is shard.orders[0]:
            is_split = is_split_key[contexts >> 32]
            backoff[is_split] = 1.0
            probability[is_split[context_ids]] = baseline[is_split[context_ids]] = (
                bigram_probs
            )
        levels.append(
            (contexts, backoff, context_ids, suffix_ids, probability / baseline)
        )
    return _encode_trie(shard.keys, shard.seen, levels)


def build_pair_trie(
    prev_words: np.ndarray, words: np.ndarray, backoffs: np.ndarray, lifts: np.ndarray
) -> np.ndarray:
    """Build a trie from smoothed bigrams, which must be sorted by context key and word key."""
    keys, word_ids = np.unique(np.append(prev_words, words), return_inverse=True)
    prev_words, words = np.split(word_ids, 2)
    parents, first_rows, context_ids = np.unique(
        prev_words, return_index=True, return_inverse=True
    )
    level = (parents << 32, backoffs[first_rows], context_ids, words, lifts)
    return _encode_trie(keys, np.zeros_like(keys), [level])


def empty_trie() -> np.ndarray:
    return _encode_trie(*np.zeros((2, 0), np.int64), [])


class Trie:
    """A view over a buffer produced by `build_trie`, such as a memory-mapped file.

    Only the shard's vocabulary is kept decoded. Each level is searched in place, or scanned once
    when a lookup covers a large part of it.
    """

    def __init__(self, buffer):
        sections = _split_sections(np.frombuffer(buffer, np.uint64))
        keys, self._seen = map(elias_fano.EliasFanoSequence, sections[:2])
        self._keys = keys[np.arange(len(keys))]
        levels = [_TrieLevel(*sections[i : i + 4]) for i in range(2, len(sections), 4)]
        self._orders = list(zip(levels[::2], levels[1::2]))

    def numbers(self, keys: np.ndarray) -> np.ndarray:
        """Return the trie-local word ID for each key, or -1 if it is out of vocabulary."""
        positions = np.searchsorted(self._keys, keys)
        in_vocab = np.append(self._keys, -1)[positions] == keys
        return np.where(in_vocab, positions, -1).astype(np.int32)

    def times_seen(self, word_ids: np.ndarray) -> np.ndarray:
        """Return how often each word was the last context word in this shard's training data."""
        counts = np.zeros(len(word_ids), np.int64)
        in_vocab = word_ids >= 0
        counts[in_vocab] = (
            self._seen[word_ids[in_vocab] + 1] - self._seen[word_ids[in_vocab]]
        )
        return counts

    def log_lifts(self, columns: list[np.ndarray]) -> np.ndarray:
        """Return the log lift of each row's longest stored n-gram plus higher-order backoffs."""
        ranks, context_ids = columns[:2]
        scores, rows = np.zeros(len(ranks)), np.arange(len(ranks))
        for (contexts, successors), labels in zip(self._orders, [None, *columns[2:]]):
            if labels is None:
                context_ids = contexts.only_child(context_ids)
            else:
                context_ids, _ = contexts.find(context_ids, labels.take(rows))
            active = np.flatnonzero(context_ids >= 0)
            rows, ranks, context_ids = (
                values.take(active) for values in (rows, ranks, context_ids)
            )
            ngram_ids, ranks = successors.find(context_ids, ranks)
            scores[rows] += contexts.values(context_ids)
            matched = np.flatnonzero(ngram_ids >= 0)
            scores[rows[matched]] = successors.values(ngram_ids[matched])
        return scores


class _TrieLevel:
    def __init__(self, pointers, labels, codebook, codes):
        self._pointers = elias_fano.EliasFanoSequence(pointers)
        self._labels = elias_fano.EliasFanoSequence(labels)
        self._codebook = codebook.view(np.float64)
        self._codes = codes.view(np.uint8)

    def values(self, nodes: np.ndarray) -> np.ndarray:
        return self._codebook.take(self._codes.take(nodes))

    def only_child(self, parents: np.ndarray) -> np.ndarray:
        """Return each parent's child, or -1 if absent. Assumes at most one child per parent."""
        children = np.full(len(parents), -1, np.int32)
        valid_rows = np.flatnonzero(parents >= 0)
        parent_ids = parents.take(valid_rows).astype(np.int64)
        begin, end = np.split(self._pointers[np.append(parent_ids, parent_ids + 1)], 2)
        children[valid_rows] = np.where(begin < end, begin, -1)
        return children

    def find(
        self, parents: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the child node and sibling rank for each (parent, label), or -1 if absent."""
        valid_rows = np.flatnonzero((parents >= 0) & (labels >= 0))
        pairs, pair_ids = _factorize_pairs(
            parents.take(valid_rows), labels.take(valid_rows)
        )
        parent_ids = pairs >> 32
        begin, end = np.split(self._pointers[np.append(parent_ids, parent_ids + 1)], 2)

        positions, found = self._labels.successor((pairs & LABEL_MASK) + 1, above=begin)
        found &= positions <= end
        nodes, ranks = np.full((2, len(parents)), -1, np.int32)
        nodes[valid_rows] = (positions * found - 1).astype(np.int32).take(pair_ids)
        ranks[valid_rows] = (
            ((positions - begin) * found - 1).astype(np.int32).take(pair_ids)
        )
        return nodes, ranks


def _count_orders(ngrams: NGrams) -> Iterator[_NGramLevel]:
    word_ids, context_ids = ngrams.columns[:2]
    suffix_ids = word_ids
    for labels in [np.zeros_like(word_ids), *ngrams.columns[2:]]:
        contexts, context_ids = _factorize_pairs(context_ids, labels)
        unique_ngrams, ngram_ids = _factorize_pairs(context_ids, word_ids)
        suffixes = np.empty(len(unique_ngrams), np.int32)
        suffixes[ngram_ids], suffix_ids = suffix_ids, ngram_ids
        yield _NGramLevel(
            contexts,
            unique_ngrams,
            suffixes,
            np.bincount(ngram_ids, ngrams.counts).astype(np.int64),
        )


def _factorize_pairs(
    parents: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    rows, pair_ids = factorize_rows([parents, labels])
    return parents.take(rows).astype(np.int64) << 32 | labels.take(rows), pair_ids


def _estimate_order_discounts(
    counts: np.ndarray, weights: np.ndarray | None = None
) -> np.ndarray:
    frequency = np.bincount(np.minimum(counts, COUNT_CAP), weights, COUNT_CAP + 1)[
        1:COUNT_CAP
    ]
    if frequency.all():
        scale = frequency[0] / (frequency[0] + 2 * frequency[1])
        count = np.arange(1, 4)
        discounts = count - (count + 1) * scale * frequency[1:] / frequency[:-1]
        return np.where(discounts > 0, discounts, DEFAULT_DISCOUNTS)
    return np.array(DEFAULT_DISCOUNTS)


def _encode_trie(
    keys: np.ndarray, context_counts: np.ndarray, levels: Iterable[tuple]
) -> np.ndarray:
    sections = [
        elias_fano.encode(keys),
        elias_fano.encode(np.append(0, np.cumsum(context_counts))),
    ]
    ranks, n_parents = np.arange(len(keys)), len(keys)
    for contexts, backoff, context_ids, suffix_ids, lifts in levels:
        sections += _encode_level(n_parents, contexts >> 32, contexts & LABEL_MASK)
        sections += _quantise(backoff)
        sections += _encode_level(len(contexts), context_ids, ranks[suffix_ids])
        sections += _quantise(lifts)
        ranks = (
            np.arange(len(context_ids))
            - np.flatnonzero(np.diff(context_ids, prepend=-1))[context_ids]
        )
        n_parents = len(contexts)
    header = np.array([len(sections), *map(len, sections)], np.uint64)
    return np.concatenate([header, *sections])


def _split_sections(buffer: np.ndarray) -> list[np.ndarray]:
    sizes, body = np.split(buffer[1:], [int(buffer[0])])
    return np.split(body, np.cumsum(sizes[:-1].astype(np.int64)))


def _encode_level(
    n_parents: int, parents: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    pointers = np.append(0, np.cumsum(np.bincount(parents, None, n_parents)))
    is_range_start = np.diff(parents, prepend=-1) != 0
    deltas = np.where(is_range_start, labels + 1, np.diff(labels, prepend=0))
    return [
        elias_fano.encode(pointers),
        elias_fano.encode(np.append(0, np.cumsum(deltas))),
    ]


def _quantise(factors: np.ndarray) -> list[np.ndarray]:
    """Quantise log factors into equal-width bins; return a codebook of bin means and the codes.

    Code 0 is reserved for factors of exactly 1, which must not change a score.
    """
    log_factors = np.log10(factors)
    shifted = log_factors - log_factors.min(initial=0.0)
    bins = (shifted * ((QUANTISATION_STEPS - 2) / shifted.max(initial=1.0))).astype(
        np.uint8
    )
    codes = (bins + 1) * (log_factors != 0)
    bin_counts = np.bincount(codes, minlength=QUANTISATION_STEPS)
    codebook = np.bincount(codes, log_factors, QUANTISATION_STEPS) / np.maximum(
        bin_counts, 1
    )
    return [
        codebook.view(np.uint64),
        np.pad(codes, (0, -len(codes) % 8)).view(np.uint64),
    ]

"""Count n-grams, group them by shard and serialize them into compact shuffle messages.

One Spark row per n-gram would be several times the size of the corpus. Instead, a message holds all
n-grams of a slice of texts for one shard, as varint columns in which common words take fewer bytes.

For scoring, a lookup request lists each distinct n-gram of the slice once, and the shard responds
with one value per n-gram, in the same order. The slice's `Roster` maps n-grams back to their texts
and is sent only once. Shuffle size in both directions is therefore independent of the shard count.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tickerloom.llm.ngram_trie import NGrams, pack_arrays, unpack_arrays
from tickerloom.llm.sorting import sum_counts_by_row, argsort_rows
from tickerloom.llm.words import (
    TokenizedTexts,
    split_lowercase_words,
    splitmix64,
    start_offsets,
)

END_HASH = np.uint64(0)
# The contexts of a word this frequent are split across shards by a hash of the preceding word.
PIECE_TOKENS = 1 << 18
RARE_KEY_OFFSET = 1 << 62
# Multiplier for 32-bit Fibonacci hashing.
GOLDEN_RATIO = np.uint32(0x9E3779B1)
# Fixed-point units for logarithms, so that sums don't depend on the order of addition.
BASE_UNIT, LIFT_UNIT = 2.0**-34, 2.0**-12

# Fields that a shard copies unchanged from a request to its response.
ENVELOPE_FIELDS = {
    "slice": "bigint",
    "shard": "int",
    "ids": "array<bigint>",
    "roster": "binary",
}
ENVELOPE_SCHEMA = ", ".join(
    f"{name} {dtype}" for name, dtype in ENVELOPE_FIELDS.items()
)
RESPONSE_SCHEMA = f"{ENVELOPE_SCHEMA}, lifts binary, rare_counts binary"
SCORE_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)


class Vocabulary(NamedTuple):
    """Training token totals and the `counts` of common words, indexed by rank.

    A common word is keyed by its rank. A rare word is keyed by 62 bits of its hash, and its count
    is stored in the shard that holds its contexts.
    """

    n_tokens: int
    n_distinct: int
    hashes: np.ndarray
    ranks: np.ndarray
    counts: np.ndarray
    piece_tokens: int

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        keys = (hashes >> 2).view(np.int64) | RARE_KEY_OFFSET
        if len(self.hashes):
            order = argsort_rows([(hashes >> 32).view(np.int64)])
            positions = np.searchsorted(self.hashes[:-1], hashes[order])
            is_common = self.hashes[positions] == hashes[order]
            keys[order[is_common]] = self.ranks[positions[is_common]]
        return keys

    def common_counts(self, keys: np.ndarray) -> np.ndarray:
        """Return the count of each common word, or 0 for rare words."""
        return np.append(self.counts, 0)[np.minimum(keys, len(self.counts))]

    def add_half(self, counts: np.ndarray) -> np.ndarray:
        return (counts + 0.5) / (self.n_tokens + 0.5 * (self.n_distinct + 1))

    def base_units(self, counts: np.ndarray) -> np.ndarray:
        return np.rint(np.log10(self.add_half(counts)) / BASE_UNIT)

    def unigrams(self, keys: np.ndarray, rare_counts: np.ndarray) -> np.ndarray:
        """Return smoothed unigram probabilities, using `rare_counts` for rare words."""
        return self.add_half(
            np.where(keys < RARE_KEY_OFFSET, self.common_counts(keys), rare_counts)
        )

    def divided(self, keys: np.ndarray, order: int) -> np.ndarray:
        """Return whether the contexts ending in each word are split into multiple partitions."""
        return (self.common_counts(keys) >= self.piece_tokens) & (order > 2)

    def pieces(self, keys: np.ndarray, columns: Sequence[np.ndarray]) -> np.ndarray:
        """Return each n-gram's partition index among the contexts that end in the same word."""
        if len(columns) < 3:
            return np.zeros_like(columns[0])
        n_partitions = (self.common_counts(keys) // self.piece_tokens + 1).astype(
            np.int32
        )
        return (splitmix64(keys) >> 33).astype(np.int32).take(
            columns[2]
        ) % n_partitions.take(columns[1])


class Roster(NamedTuple):
    """An inverted index from a slice's n-grams to the texts that contain them.

    It also stores each text's token count and the base score of its common tokens. `counts` holds
    the number of occurrences of each n-gram, and `owners` the text index of each occurrence.
    """

    n_tokens: np.ndarray
    common_units: np.ndarray
    counts: np.ndarray
    owners: np.ndarray

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-n-gram `values` over the occurrences in each text."""
        return np.bincount(
            self.owners, np.repeat(values, self.counts), len(self.n_tokens)
        )

    def to_bytes(self) -> bytes:
        return pack_arrays(self._replace(common_units=self.common_units.view(np.int64)))

    @staticmethod
    def from_bytes(data: bytes) -> "Roster":
        n_tokens, common_units, *occurrences = unpack_arrays(data)
        return Roster(n_tokens, common_units.view(np.float64), *occurrences)


def encode_with_end_token(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct token hashes, with the end token last, and the codes of all tokens."""
    tokens = np.insert(words.codes, np.cumsum(words.lengths), len(words.distinct))
    return np.append(words.hashes(), END_HASH), tokens


def build_count_messages(
    texts: pa.Array, vocabulary: Vocabulary, order: int, n_shards: int
) -> pa.RecordBatch:
    """Build one message per `shard`, containing its n-grams from `texts` and their `counts`."""
    hashes, tokens = encode_with_end_token(split_lowercase_words(texts))
    keys = vocabulary.keys(hashes)
    shards, columns = _assign_ngram_shards(keys, tokens, vocabulary, order, n_shards)
    shards, columns, counts, _ = _merge_duplicate_ngrams(shards, columns)
    bounds, encoded_ngrams = _encode_ngram_columns(keys, shards, columns)
    encoded_counts = {
        "counts": _concat_binary_ranges(_encode_small_varints(counts), bounds)
    }
    return pa.record_batch(
        {"shard": shards[bounds[:-1]]} | encoded_ngrams | encoded_counts
    )


def build_lookup_requests(
    docs: pa.RecordBatch,
    slice_id: int,
    vocabulary: Vocabulary,
    order: int,
    n_shards: int,
    n_pair_shards: int = 0,
) -> pa.RecordBatch:
    """Build one request per `shard` for a slice. Only one carries the document ids and `Roster`.

    Bigrams whose first word has partitioned contexts are also looked up in their pair shard.
    """
    words = split_lowercase_words(docs["text"])
    hashes, tokens = encode_with_end_token(words)
    keys = vocabulary.keys(hashes)
    n_tokens = words.lengths + 1
    shards, columns = _assign_ngram_shards(keys, tokens, vocabulary, order, n_shards)
    doc_indices = np.repeat(np.arange(len(docs), dtype=np.int32), n_tokens)
    if n_pair_shards:
        hot_key_rows = np.flatnonzero(vocabulary.divided(keys, order).take(columns[1]))
        bigrams = [columns[0][hot_key_rows], columns[1][hot_key_rows]]
        pair_shards = (
            n_shards
            + sum(keys[word] % n_pair_shards for word in bigrams) % n_pair_shards
        )
        bigrams += [np.full_like(bigrams[0], len(keys) - 1)] * (order - 2)
        columns = [np.append(*column_pair) for column_pair in zip(columns, bigrams)]
        shards = np.append(shards, pair_shards.astype(np.int32))
        doc_indices = np.append(doc_indices, doc_indices[hot_key_rows])
    shards, columns, counts, sort_indices = _merge_duplicate_ngrams(shards, columns)
    bounds, encoded_ngrams = _encode_ngram_columns(keys, shards, columns)

    common_word_units = vocabulary.base_units(vocabulary.common_counts(keys)) * (
        keys < RARE_KEY_OFFSET
    )
    common_units = np.add.reduceat(
        common_word_units.take(tokens), start_offsets(n_tokens)
    )
    inverted_index = Roster(
        n_tokens, common_units, counts, doc_indices.take(sort_indices)
    )
    n_requests = len(bounds) - 1
    omit_metadata = (
        np.arange(n_requests) != splitmix64(np.array([slice_id])) % n_requests
    )
    metadata_indices = pa.array(np.zeros(n_requests, np.int32), mask=omit_metadata)
    envelope = {
        "slice": np.full(n_requests, slice_id),
        "shard": shards[bounds[:-1]],
        "ids": pa.ListArray.from_arrays([0, len(docs)], docs["doc_id"]).take(
            metadata_indices
        ),
        "roster": pa.array([inverted_index.to_bytes()]).take(metadata_indices),
    }
    return pa.record_batch(envelope | encoded_ngrams)


def build_lookup_responses(
    requests: pa.Table, lifts: np.ndarray, rare_counts: np.ndarray
) -> pa.Table:
    """Encode each n-gram's log lift and the count of its last context word (-1 if common)."""
    bounds = np.append(0, np.cumsum(requests["n_grams"].to_numpy()))
    units = np.rint(lifts / LIFT_UNIT).astype(np.int64)
    unsigned = {"lifts": units << 1 ^ units >> 63, "rare_counts": rare_counts + 1}
    payload = {
        name: _concat_binary_ranges(_encode_small_varints(values), bounds)
        for name, values in unsigned.items()
    }
    return pa.table({name: requests[name] for name in ENVELOPE_FIELDS} | payload)


def aggregate_scores(responses: pa.Table, vocabulary: Vocabulary) -> pa.Table:
    """Combine all shard responses for a slice into per-document scores with `SCORE_SCHEMA`."""
    responses = responses.sort_by("shard")
    ids, serialized_index = (
        responses[name].drop_null()[0] for name in ("ids", "roster")
    )
    inverted_index = Roster.from_bytes(serialized_index.as_py())
    zigzag_lifts = _decode_varints(responses["lifts"])
    # A text's tokens are also the last words of its contexts, so each is counted once.
    counts = _decode_varints(responses["rare_counts"]) - 1
    rare_indices = np.flatnonzero(counts >= 0)
    rare_units = np.zeros(len(counts))
    rare_units[rare_indices] = vocabulary.base_units(counts[rare_indices])
    base_score = (
        inverted_index.common_units + inverted_index.per_text(rare_units)
    ) * BASE_UNIT
    return pa.table(
        {
            "doc_id": ids.values,
            "n_tokens": inverted_index.n_tokens,
            "n_known": inverted_index.n_tokens
            - inverted_index.per_text(counts == 0).astype(np.int64),
            "base_score": base_score,
            "score": base_score
            + inverted_index.per_text(zigzag_lifts >> 1 ^ -(zigzag_lifts & 1))
            * LIFT_UNIT,
        }
    )


def ngram_schema(order: int) -> str:
    return ", ".join(["n_grams bigint", *(f"word{n} binary" for n in range(order))])


def rebatch_messages(
    batches: Iterable[pa.RecordBatch], target_ngrams: int
) -> Iterator[pa.Table]:
    """Rebatch messages into tables of about `target_ngrams` n-grams each."""
    buffered, size = [], 0
    for batch in batches:
        cum_sizes = np.cumsum(batch["n_grams"].to_numpy())
        while len(batch) and size + cum_sizes[-1] >= target_ngrams:
            n_rows = int(np.searchsorted(cum_sizes, target_ngrams - size)) + 1
            yield pa.Table.from_batches([*buffered, batch[:n_rows]])
            buffered = []
            size = 0
            batch = batch[n_rows:]
            cum_sizes = cum_sizes[n_rows:] - cum_sizes[n_rows - 1]
        if len(batch):
            buffered = [*buffered, batch]
            size = size + cum_sizes[-1]
    if buffered:
        yield pa.Table.from_batches(buffered)


def decode_ngrams(
    messages: pa.Table, order: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Decode messages into distinct word keys and n-gram columns that index into those keys."""
    words = np.concatenate(
        [_decode_varints(messages[f"word{n}"]) for n in range(order)]
    )
    keys, columns = _factorize_keys(words)
    return keys, np.split(columns, order)


def decode_ngram_counts(messages: pa.Table, order: int) -> NGrams:
    return NGrams(*decode_ngrams(messages, order), _decode_varints(messages["counts"]))


def add_grams(first: NGrams, second: NGrams) -> NGrams:
    """Merge two sets of n-grams, summing the counts of duplicates."""
    keys, codes = _factorize_keys(np.append(first.keys, second.keys))
    first_codes, second_codes = np.split(codes, [len(first.keys)])
    columns = [
        np.append(first_codes[a], second_codes[b])
        for a, b in zip(first.columns, second.columns)
    ]
    rows, counts = sum_counts_by_row(columns, np.append(first.counts, second.counts))
    return NGrams(keys, [column[rows] for column in columns], counts)


def encode_varints(values: np.ndarray) -> pa.Array:
    """Encode LEB128 varints: 7 bits per byte, lowest first, with the high bit for continuation."""
    digits = np.empty((len(values), 9), np.uint8)
    used = np.ones((len(values), 10), bool)
    for i in range(9):
        used[:, i + 1] = values > 127
        digits[:, i], values = values & 127 | used[:, i + 1] << 7, values >> 7
    data = digits[used[:, :-1]]
    return _build_binary_array(
        np.append(0, np.flatnonzero(data < 128) + 1), pa.py_buffer(data)
    )


def _assign_ngram_shards(
    keys: np.ndarray,
    tokens: np.ndarray,
    vocabulary: Vocabulary,
    order: int,
    n_shards: int,
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the shard and the words (in reverse order) of the n-gram ending at each token."""
    end_code = len(keys) - 1
    columns = [tokens, np.roll(tokens, 1)]
    while len(columns) < order:
        columns.append(
            np.where(columns[-1] == end_code, end_code, np.roll(columns[-1], 1))
        )
    base_shards = (splitmix64(keys) % n_shards).astype(np.int32)
    return (
        base_shards.take(columns[1]) + vocabulary.pieces(keys, columns)
    ) % n_shards, columns


def _merge_duplicate_ngrams(
    shards: np.ndarray, words: Sequence[np.ndarray]
) -> tuple[np.ndarray, list[np.ndarray], np.ndarray, np.ndarray]:
    """Sort by shard and context, deduplicate, and return shards, words, counts and sort indices.

    Sorting on a short hash of the words groups duplicates, and adjacent rows are then compared in
    full. At worst, a hash collision leaves duplicates unmerged; their counts still sum correctly.
    """
    digest = np.zeros(len(shards), np.uint32)
    for column in words:
        digest = (digest + column.astype(np.uint32)) * GOLDEN_RATIO
    sort_indices = argsort_rows([shards, words[1], digest >> 16])
    columns = np.column_stack([shards, *words]).take(sort_indices, axis=0).T
    differs = reduce(or_, (column[1:] != column[:-1] for column in columns))
    starts = np.append(0, np.flatnonzero(differs) + 1)
    distinct = [column[starts] for column in columns]
    return distinct[0], distinct[1:], np.diff(starts, append=len(shards)), sort_indices


def _encode_ngram_columns(
    keys: np.ndarray, shards: np.ndarray, columns: Sequence[np.ndarray]
) -> tuple[np.ndarray, dict[str, pa.Array]]:
    """Return each shard's row boundaries and the encoded `ngram_schema` columns of its message."""
    bounds = np.append(np.flatnonzero(np.diff(shards, prepend=-1)), len(shards))
    encoded_keys = encode_varints(keys)
    words = {
        f"word{n}": _concat_binary_ranges(encoded_keys.take(column), bounds)
        for n, column in enumerate(columns)
    }
    return bounds, {"n_grams": pa.array(np.diff(bounds))} | words


def _encode_small_varints(values: np.ndarray) -> pa.Array:
    """Encode varints, using a lookup table of 0 to the maximum if it is smaller than the input."""
    if (max_value := values.max()) >= len(values):
        return encode_varints(values)
    return encode_varints(np.arange(max_value + 1)).take(values)


def _decode_varints(column: pa.ChunkedArray) -> np.ndarray:
    """Decode all varints in a message column, reading each backwards from its last byte."""
    data = np.concatenate([_as_byte_array(chunk) for chunk in column.chunks])
    ends = np.flatnonzero(data < 128)
    values = data.take(ends).astype(np.int64)
    pending = np.flatnonzero(data.take(ends - 1) > 127)
    positions = ends.take(pending) - 1
    acc = values.take(pending)
    while len(pending):
        acc <<= 7
        acc |= data.take(positions) & 127
        positions -= 1
        if not (has_more := data.take(positions) > 127).all():
            values[pending] = acc
            remaining = np.flatnonzero(has_more)
            pending = pending.take(remaining)
            positions = positions.take(remaining)
            acc = acc.take(remaining)
    return values


def _factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the inverse indices. Only rare keys need sorting."""
    rare_indices = np.flatnonzero(keys >= RARE_KEY_OFFSET)
    rare_keys, rare_codes = np.unique(keys[rare_indices], return_inverse=True)
    slots = keys.copy()
    slots[rare_indices] = -1
    n_ranks = slots.max(initial=-1) + 1
    slots[rare_indices] = n_ranks + rare_codes
    used = np.zeros(n_ranks + len(rare_keys), bool)
    used[slots] = True
    return (
        np.append(np.arange(n_ranks), rare_keys)[used],
        (np.cumsum(used, dtype=np.int32) - 1)[slots],
    )


def _concat_binary_ranges(values: pa.Array, bounds: np.ndarray) -> pa.Array:
    return _build_binary_array(_offsets(values)[bounds], values.buffers()[2])


def _build_binary_array(offsets: np.ndarray, data: pa.Buffer) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), data]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _offsets(values: pa.Array) -> np.ndarray:
    dtype = np.int64 if pa.types.is_large_binary(values.type) else np.int32
    return np.frombuffer(values.buffers()[1], dtype)[values.offset :][: len(values) + 1]


def _as_byte_array(values: pa.Array) -> np.ndarray:
    offsets = _offsets(values)
    return np.frombuffer(values.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]

"""Encode Arrow batches of text as token ids using a serialized `tokenizers` tokenizer."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tickerloom.llm.words import split_words

TOKEN_IDS_TYPE = pa.list_(pa.uint32())
# Latin and Cyrillic letters that remain letters after normalisation and lowercasing (not U+0130).
PLAIN_LETTERS_PATTERN = "^[A-Za-zÀ-ÖØ-öø-įı-ɏЀ-џ]+$"
# Per-word encoding is enabled only if it matches full-text encoding on this sample.
PROBE_TEXT = (
    " It's  WELL-known,\tisn't it?\r\nÜber 12.5% said: Yes... naïve Мир!!   東京 end. "
)
WORDS_PER_CALL = 256
MAX_CACHED_WORDS = 1 << 20


class Encoder:
    """Tokenizer wrapper that produces identical token ids, without special tokens.

    Tokenization is by far the most expensive step of packing. A tokenizer that ignores case and
    whitespace and uses an end-of-word suffix encodes words independently of context, so each
    distinct word is tokenized only once. All other tokenizers run on the full text.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._forget()
        self.by_word = False
        if suffix := getattr(self._tokenizer.model, "end_of_word_suffix", None):
            vocabulary = self._tokenizer.get_vocab()
            self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
            self._ends_word[
                [i for token, i in vocabulary.items() if token.endswith(suffix)]
            ] = True
            probe = pa.array([PROBE_TEXT])
            self.by_word = self._encode_by_word(probe).equals(self._encode_whole(probe))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        texts = texts.cast(pa.string())
        return (
            self._encode_by_word(texts) if self.by_word else self._encode_whole(texts)
        )

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        encode = self._tokenizer.encode_batch_fast
        encodings = (
            encode([text], add_special_tokens=False)[0] for text in texts.to_pylist()
        )
        return pa.array([encoding.ids for encoding in encodings], TOKEN_IDS_TYPE)

    def _encode_by_word(self, texts: pa.Array) -> pa.ListArray:
        words = split_words(texts)
        stems = pc.ascii_rtrim(words.distinct, string.punctuation)
        is_plain = pc.match_substring_regex(stems, PLAIN_LETTERS_PATTERN)
        stems = pc.ascii_lower(pc.if_else(is_plain, stems, None)).dictionary_encode()
        suffixes = _extract_word_suffixes(words.distinct, is_plain).dictionary_encode()

        cache_indices = (
            self._remember(stems.dictionary).take(stems.indices).fill_null(0).to_numpy()
        )
        token_ids = pa.concat_arrays(
            [self._ids, self._encode_whole(suffixes.dictionary)]
        )
        index_pairs = np.column_stack(
            [cache_indices, suffixes.indices.to_numpy() + len(self._ids)]
        )
        ids_by_word = _concat_lists(
            token_ids.take(index_pairs.ravel()), np.full(len(index_pairs), 2)
        )
        return _concat_lists(ids_by_word.take(words.codes), words.lengths)

    def _remember(self, stems: pa.Array) -> pa.Array:
        """Encode and cache any new stems, then return each stem's index in `_ids`."""
        if len(self._stems) > MAX_CACHED_WORDS:
            self._forget()
        n_cached = len(self._stems)
        merged = pa.concat_arrays([self._stems, stems]).dictionary_encode()
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_stems(merged.dictionary[n_cached:])]
        )
        self._stems = merged.dictionary
        return merged.indices[n_cached:]

    def _encode_stems(self, stems: pa.Array) -> pa.ListArray:
        """Encode stems. ASCII stems need no normalisation or pre-tokenization, so they skip both."""
        is_ascii = np.asarray(pc.string_is_ascii(stems))
        tokenized = map(
            self._tokenizer.model.tokenize, stems.filter(is_ascii).to_pylist()
        )
        ascii_ids = pa.array(
            ([token.id for token in tokens] for tokens in tokenized), TOKEN_IDS_TYPE
        )
        non_ascii = stems.filter(~is_ascii)
        batches = (
            non_ascii[i : i + WORDS_PER_CALL]
            for i in range(0, len(non_ascii), WORDS_PER_CALL)
        )
        encoded = pa.concat_arrays([*map(self._encode_together, batches), ascii_ids])
        return encoded.take(np.argsort(np.argsort(is_ascii, kind="stable")))

    def _encode_together(self, stems: pa.Array) -> pa.ListArray:
        ids = self._encode_whole(pa.array([" ".join(stems.to_pylist())])).values
        end_offsets = np.flatnonzero(self._ends_word[ids.to_numpy()]) + 1
        if len(end_offsets) != len(stems):
            return self._encode_whole(stems)
        return pa.ListArray.from_arrays(np.append(0, end_offsets), ids)

    def _forget(self) -> None:
        self._stems, self._ids = pa.array([""]), pa.array([[]], TOKEN_IDS_TYPE)


def _extract_word_suffixes(words: pa.Array, is_plain: pa.Array) -> pa.Array:
    """Return the trailing punctuation where `is_plain` is true, and the full word otherwise."""
    letters = "".join(c for c in map(chr, range(0x460)) if c.isalpha())
    return pc.if_else(is_plain, pc.utf8_ltrim(words, letters), words)


def _concat_lists(lists: pa.ListArray, counts: np.ndarray) -> pa.ListArray:
    """Concatenate groups of consecutive lists, with group sizes given by `counts`."""
    boundaries = np.append(0, np.cumsum(counts))
    return pa.ListArray.from_arrays(lists.offsets.take(boundaries), lists.values)

"""Document-level quality features in [0, 1] for any script with whitespace-delimited words."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickerloom.llm.words import (
    TokenizedTexts,
    splitmix64,
    slices,
    split_words,
    start_offsets,
)

FEATURE_NAMES = (
    *(
        "plain_words",
        "shouted_words",
        "capitalised_words",
        "letterless_words",
        "sentence_ends",
    ),
    *("short_words", "long_words", "digits", "symbols", "word_length"),
    *("top_word", "repeated_words", "stutters", "repeated_phrases"),
    *("line_breaks", "brevity", "blank"),
)
PROSE_PUNCTUATION = ".,;:?!'\"()-"
SYMBOLS = "".join(sorted(set(string.punctuation) - set(".,'\"-")))


def extract_features(texts: pa.Array) -> np.ndarray:
    """Return one row of `FEATURE_NAMES` per text, square-root transformed to stabilise variance."""
    features = np.zeros((len(texts), len(FEATURE_NAMES)), np.float32)
    for chunk in slices(texts):
        words = split_words(texts[chunk])
        n_words = np.maximum(words.lengths, 1)
        n_newlines = pc.count_substring(texts[chunk], "\n").fill_null(0).to_numpy()
        layout_features = [n_newlines / n_words, n_words**-0.5, words.lengths == 0]
        features[chunk] = np.column_stack(
            [*_spelling_features(words), *_repetition_features(words), *layout_features]
        )
    return np.sqrt(np.minimum(features, 1))


def _spelling_features(words: TokenizedTexts) -> list[np.ndarray]:
    vocab, text_ids = words.distinct, words.owners()
    trimmed = pc.ascii_trim(vocab, PROSE_PUNCTUATION)
    byte_lengths = pc.binary_length(vocab).to_numpy()

    def sum_per_text(values) -> np.ndarray:
        return np.bincount(
            text_ids, np.asarray(values)[words.codes], len(words.lengths)
        )

    def count_chars(charset: str) -> np.ndarray:
        lookup = np.zeros(256, np.uint8)
        lookup[list(charset.encode())] = 1
        vocab_bytes = np.frombuffer(
            vocab.buffers()[2] or b"", np.uint8, byte_lengths.sum()
        )
        return np.add.reduceat(
            lookup[vocab_bytes], start_offsets(byte_lengths), dtype=np.int32
        )

    word_masks = [
        pc.utf8_is_alpha(trimmed),
        pc.utf8_is_upper(vocab),
        pc.utf8_is_title(vocab),
        pc.equal(pc.ascii_trim(vocab, string.punctuation + string.digits), ""),
        pc.ends_with(vocab, "."),
        np.asarray(pc.utf8_is_alpha(vocab)) & (byte_lengths <= 3),
        byte_lengths > 20,
    ]
    n_words = np.maximum(words.lengths, 1)
    n_bytes = np.maximum(sum_per_text(byte_lengths), 1)
    char_ratios = [
        sum_per_text(count_chars(charset)) / n_bytes
        for charset in (string.digits, SYMBOLS)
    ]
    return [
        *(sum_per_text(mask) / n_words for mask in word_masks),
        *char_ratios,
        n_bytes / n_words / 20,
    ]


def _repetition_features(words: TokenizedTexts) -> list[np.ndarray]:
    text_ids = words.owners()
    codes = words.codes.astype(np.int64)
    n_texts = len(words.lengths)
    text_word_keys = text_ids << 32 | codes
    adjacent_repeats = np.bincount(
        text_ids[1:][text_word_keys[1:] == text_word_keys[:-1]], minlength=n_texts
    )

    text_word_keys.sort()
    group_starts = np.flatnonzero(np.diff(text_word_keys, prepend=-1))
    top_word_repeats = np.zeros(n_texts, np.int64)
    np.maximum.at(
        top_word_repeats,
        text_ids[group_starts],
        np.diff(group_starts, append=len(text_word_keys)) - 1,
    )
    word_repeats = words.lengths - np.bincount(
        text_ids[group_starts], minlength=n_texts
    )

    hashes = words.hashes()
    trigrams = (
        splitmix64(hashes)[codes[:-2]]
        + hashes[codes[1:-1]]
        + splitmix64(~hashes)[codes[2:]]
    )
    trigrams = (text_ids[2:] << 40 | (trigrams >> 24).view(np.int64))[
        text_ids[2:] == text_ids[:-2]
    ]
    trigrams.sort()
    trigram_repeats = np.bincount(
        trigrams[1:][trigrams[1:] == trigrams[:-1]] >> 40, minlength=n_texts
    )
    return [
        count / np.maximum(words.lengths, 1)
        for count in (top_word_repeats, word_repeats, adjacent_repeats, trigram_repeats)
    ]

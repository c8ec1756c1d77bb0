import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import EDGE_CASE_ROWS, documents, prose
from tests.support import rows
from tickerloom.llm import queries, suffix_dedup
from tickerloom.llm.suffix_dedup import remove_repeated_substrings
from tickerloom.llm.suffix_radix import split_into_runs, sort_suffixes

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"\x00", b"\xff", b"ab", b"aaaaaaaaa"]), max_size=60
).map(b"".join)


def brute_force(records: list[tuple], depth: int) -> list[tuple]:
    """Compute the expected (doc_id, n_bytes, n_removed, spans, kept) rows by counting every window."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text, *_ in records]

    def hash_windows(data: bytes):
        return (hash(data[n : n + depth]) for n in range(len(data) - depth + 1))

    counts = Counter(w for _, data in texts for w in hash_windows(data))
    expected = []
    for doc_id, data in texts:
        duplicate_mask = bytearray(len(data))
        for start, window_hash in enumerate(hash_windows(data)):
            if counts[window_hash] > 1:
                duplicate_mask[start : start + depth] = b"x" * depth
        spans = [list(match.span()) for match in re.finditer(b"x+", duplicate_mask)]
        retained = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        expected.append((doc_id, len(data), len(data) - len(retained), spans, retained))
    return rows(expected)


def run_suffix_dedup(docs, depth: int) -> list[tuple]:
    spans_expr = "transform(spans, span -> array(span.start, span.end))"
    result = remove_repeated_substrings(docs, depth)
    return rows(result.selectExpr("doc_id", "n_bytes", "n_removed", spans_expr, "kept"))


@given(REPETITIVE_BYTES, st.integers(1, 30))
@settings(deadline=None)
def test_suffixes_are_sorted_and_grouped_by_window(data, depth):
    windows = [data[n : n + depth] for n in range(len(data) - depth + 1)]
    order, is_group_start = sort_suffixes(data, np.arange(len(windows)), depth)
    assert [windows[n] for n in order] == sorted(windows)
    assert [windows[n] for n in order[is_group_start]] == sorted(set(windows))


@given(
    st.lists(REPETITIVE_BYTES, min_size=1, max_size=3),
    st.integers(1, 12),
    st.integers(0, 8),
)
@settings(deadline=None)
def test_runs_cover_every_suffix_once_and_equal_windows_share_an_anchor(
    texts, n_seeds, extra_depth
):
    depth = n_seeds + extra_depth
    texts = [text.ljust(depth) for text in texts]
    data = np.frombuffer(b"".join(texts), np.uint8)
    lengths = np.array([*map(len, texts)])
    anchors, covered = {}, []
    for text_idx, start, size, anchor, periodic in zip(
        *split_into_runs(data, lengths, depth, n_seeds)
    ):
        windows = [texts[text_idx][n : n + depth] for n in range(start, start + size)]
        assert size <= depth and (periodic or len(set(windows)) == size)
        assert all(anchors.setdefault(window, anchor) == anchor for window in windows)
        covered += [(text_idx, n) for n in range(start, start + size)]
    assert covered == [
        (t, n) for t, size in enumerate(lengths) for n in range(size - depth + 1)
    ]


def test_query_matches_brute_force(spark, medium_dir):
    records = rows(
        queries.read(spark, medium_dir, "documents").select("doc_id", "text")
    )
    expected = [
        (doc_id, n_bytes, n_removed, len(spans), hashlib.sha256(retained).hexdigest())
        for doc_id, n_bytes, n_removed, spans, retained in brute_force(records, 400)
    ]
    assert rows(queries.repeated_strings(spark, medium_dir)) == expected
    assert {0, 1, 2} <= {row[3] for row in expected}


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    assert run_suffix_dedup(odd_docs, 400) == brute_force(EDGE_CASE_ROWS, 400)
    assert run_suffix_dedup(no_docs, 400) == []


def test_length_threshold_overlaps_document_boundaries_and_partial_utf8(spark):
    texts = [
        "<abcde>",
        "[abcde]",
        "(vwxy)",
        "{vwxy}",
        "000000",
        "11111",
        "klm",
        "no",
        "klmno",
    ]
    texts += ["-éQRST", "+©QRST", "123456789A", "12345", "6789A"]
    result = remove_repeated_substrings(documents(spark, texts), 5)
    _, deduped_texts, n_spans = zip(
        *rows(result.selectExpr("doc_id", "text", "size(spans)"))
    )
    assert deduped_texts == (
        "<>",
        "[]",
        *texts[2:4],
        "",
        *texts[5:9],
        "-",
        "+",
        "",
        "",
        "",
    )
    assert n_spans[11] == 1


@pytest.mark.parametrize("depth", [1, 64])
def test_skewed_anchors_are_split_without_changing_results(spark, monkeypatch, depth):
    rng = random.Random(5)
    template = prose(5, 40).split()
    texts = ["ab" * 900, "z" * 700, prose(6, 300)]
    for n in range(300):
        words = list(template)
        words[rng.randrange(len(words))] = str(n % 250)
        texts += map(
            " ".join, (words, template, [prose(n, 9), prose(7, 9), prose(-n, 5)])
        )
    original_sort = suffix_dedup._sort_bucket

    def sort_with_size_check(runs, depth):
        assert sum(len(data) - depth + 1 for data in runs["data"].to_pylist()) < 3000
        return original_sort(runs, depth)

    limits = {"CROWDED_SUFFIXES": 200, "BUCKET_SUFFIXES": 1000, "PIECE_SUFFIXES": 500}
    for name, value in {**limits, "_sort_bucket": sort_with_size_check}.items():
        monkeypatch.setattr(suffix_dedup, name, value)
    assert run_suffix_dedup(documents(spark, texts), depth) == brute_force(
        list(enumerate(texts)), depth
    )

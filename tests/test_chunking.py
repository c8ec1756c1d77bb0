import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from tests.support import assert_rows_equal
from tickerloom.operators.chunking import chunk_sections, split_text
from tickerloom.plans.indexing import chunk_documents

TEXT_FRAGMENTS = ["a", "bc", "📈", "defghijk", " ", " ", "\n", "\n\n", "\t"]
TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=80)


@settings(max_examples=2000, deadline=None, database=None)
@given(TEXTS.map("".join), st.integers(1, 30), st.floats(0, 0.99))
def test_split_text_matches_reference_implementation(text, size, overlap_ratio):
    overlap = int(size * overlap_ratio)
    chunks = split_text(text, size, overlap)
    assert chunks == brute_force.chunks(text, size, overlap)
    assert all(0 < len(chunk) <= size for chunk in chunks)


@settings(max_examples=300, deadline=None, database=None)
@given(TEXTS.map("".join), st.integers(1, 30))
def test_zero_overlap_preserves_non_whitespace_characters(text, size):
    assert "".join("".join(split_text(text, size, 0)).split()) == "".join(text.split())


def test_text_without_separators_is_split_by_character():
    assert [len(chunk) for chunk in split_text("x" * 700)] == [350, 350, 150]
    assert split_text("") == split_text(" \n\n ") == []


def test_overlap_must_be_smaller_than_size():
    with pytest.raises(ValueError):
        chunk_sections(None, size=10, overlap=10)


def test_chunk_documents_splits_stored_sections(spark, data_dir):
    records = brute_force.chunk_records(brute_force.stored_sections(data_dir))
    expected = [(chunk_id, *record[:4]) for chunk_id, record in records.items()]
    assert_rows_equal(chunk_documents(spark, data_dir), expected)

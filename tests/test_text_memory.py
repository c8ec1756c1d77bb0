"""Tests that text processing in Python workers uses bounded memory. All texts are synthetic."""

import pyarrow as pa

from tests.support import measure_max_batch_bytes, measure_peak_memory
from tickerloom.functions import batches
from tickerloom.functions.text import decode_entities
from tickerloom.plans import filings, indexing, warehouse

MEMORY_LIMIT_BYTES = 5 << 20


def test_filing_ingest_limits_arrow_batch_size(spark, small_dir, default_batches):
    assert measure_max_batch_bytes(spark) > MEMORY_LIMIT_BYTES
    filings.filing_ingest_newest(spark, small_dir)
    assert measure_max_batch_bytes(spark) < MEMORY_LIMIT_BYTES


def test_configured_arrow_batch_size_is_not_overridden(spark, default_batches):
    spark.conf.set(batches.BATCH_BYTES_CONF_KEY, 8 << 20)
    batches.limit_arrow_batch_size(spark.range(1))
    assert 7 << 20 < measure_max_batch_bytes(spark) < 9 << 20


def test_slicing_preserves_text_content_and_order(monkeypatch):
    monkeypatch.setattr(batches, "TEXT_SLICE_BYTES", 4)
    texts = ["ab", None, "", "é" * 9, "c", "defg", None]
    arrays = [pa.array(texts), pa.array([], pa.string()), pa.nulls(2, pa.string())]
    slices = list(batches.map_texts(str, arrays, pa.string()))
    assert len(slices) > 2 and pa.concat_arrays(slices).to_pylist() == [
        *texts,
        None,
        None,
    ]


def test_decoding_large_batch_uses_bounded_memory():
    texts = pa.array(["R&amp;D’s " + "x" * 10_000] * 2000)
    assert (
        measure_peak_memory(lambda: sum(map(len, decode_entities.func([texts]))))
        < texts.nbytes / 4
    )


def test_cleaning_limits_arrow_batch_size(spark, small_dir, default_batches):
    filings.clean_filings(spark, small_dir)
    assert measure_max_batch_bytes(spark) < MEMORY_LIMIT_BYTES


def test_chunking_limits_arrow_batch_size(spark, small_dir, default_batches):
    indexing.chunk_documents(spark, small_dir)
    assert measure_max_batch_bytes(spark) < MEMORY_LIMIT_BYTES


def test_warehouse_reports_limit_arrow_batch_size(spark, empty_dir, default_batches):
    warehouse.warehouse_reports(spark, empty_dir)
    assert measure_max_batch_bytes(spark) < MEMORY_LIMIT_BYTES

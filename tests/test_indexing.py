from collections import Counter

import pytest

from tests import brute_force, odd_tables
from tests.support import (
    assert_rows_equal,
    data_files,
    fail,
    frame,
    reopen,
    rows,
    sql_rows,
)
from tickerloom.jobs import indexing as jobs
from tickerloom.jobs.steps import StepFailed
from tickerloom.plans import indexing
from tickerloom.plans.context import NIGHTLY_RUN, create_seeded_warehouse
from tickerloom.sources import schemas
from tickerloom.sources.files import read_table

INDEX_TABLES = ("filings", "chunks", "index_ledger")


def read_stored_chunks(data_dir: str) -> dict[str, tuple]:
    query = "SELECT * REPLACE (len(embedding) AS embedding) FROM chunks"
    return {row[0]: row[1:] for row in sql_rows(data_dir, query)}


def pending(data_dir: str, sections: dict) -> dict:
    indexed_keys = set(sql_rows(data_dir, "SELECT * FROM index_ledger"))
    return {key: text for key, text in sections.items() if key not in indexed_keys}


def test_pending_filings_are_indexed(spark, data_dir):
    sections = pending(data_dir, brute_force.stored_sections(data_dir))
    ledger_counts = Counter(
        [*sql_rows(data_dir, "SELECT * FROM index_ledger"), *sections]
    )
    new_chunks = {
        key: (*record, 768)
        for key, record in brute_force.chunk_records(sections).items()
    }
    merged_chunks = read_stored_chunks(data_dir) | new_chunks
    expected = [
        (key, *record, ledger_counts[record[:2]])
        for key, record in merged_chunks.items()
    ]
    assert_rows_equal(indexing.index_filings(spark, data_dir), expected)


def test_reindexing_upserts_without_deleting(spark, data_dir):
    existing_chunks = read_stored_chunks(data_dir)
    expected = {
        key: ("kept", record[3], record[5]) for key, record in existing_chunks.items()
    }
    for key, record in brute_force.chunk_records(
        brute_force.stored_sections(data_dir)
    ).items():
        expected[key] = (
            "replaced" if key in existing_chunks else "inserted",
            record[3],
            768,
        )
    expected_rows = [(key, *values) for key, values in expected.items()]
    assert_rows_equal(indexing.vector_upsert(spark, data_dir), expected_rows)


def test_raw_filings_are_ingested_and_indexed(spark, data_dir):
    existing_sections = brute_force.stored_sections(data_dir)
    sections = pending(
        data_dir, brute_force.sections_by_year(data_dir) | existing_sections
    )
    new_chunks = brute_force.chunk_records(sections)
    n_chunks = Counter(record[:2] for record in new_chunks.values())
    n_stored = Counter(
        record[:2] for record in (read_stored_chunks(data_dir) | new_chunks).values()
    )
    expected = [
        (*key, key not in existing_sections, n_chunks[key], n_stored[key])
        for key in sections
    ]
    assert_rows_equal(indexing.ingest_and_index(spark, data_dir), expected)


def test_indexing_recovers_from_ledger_write_failure_and_is_idempotent(
    spark, odd_dir, monkeypatch
):
    def run_indexing(warehouse):
        inputs = [
            read_table(spark, odd_dir, name) for name in ("filing_feed", "universe")
        ]
        return jobs.ingest_and_index(warehouse, *inputs, NIGHTLY_RUN)

    baseline, interrupted = (
        create_seeded_warehouse(spark, odd_dir, *INDEX_TABLES) for _ in range(2)
    )
    run_indexing(baseline)
    monkeypatch.setattr(interrupted.index_ledger, "append", fail)
    with pytest.raises(StepFailed, match="index"):
        run_indexing(interrupted)
    assert rows(interrupted.chunks.read()) == rows(baseline.chunks.read())
    assert rows(interrupted.index_ledger.read()) == rows(odd_tables.INDEX_LEDGER)

    restarted = reopen(interrupted)
    run_indexing(restarted)
    for name in INDEX_TABLES:
        assert rows(getattr(restarted, name).read()) == rows(
            getattr(baseline, name).read()
        )
    files = data_files(restarted.location)
    assert run_indexing(restarted).isEmpty()
    assert data_files(restarted.location) == files


def test_encoder_failure_leaves_filing_pending(spark, warehouse, odd_dir):
    sections_df = read_table(spark, odd_dir, "filings")
    with pytest.raises(Exception, match="division by zero"):
        jobs.index_sections(warehouse, sections_df, lambda texts, task: 1 / 0)
    assert warehouse.index_ledger.read().isEmpty() and warehouse.chunks.read().isEmpty()
    indexed = jobs.index_sections(
        warehouse, sections_df, lambda texts, task: [[2] * 768] * len(texts)
    )
    assert {tuple(row.embedding) for row in indexed.records.collect()} == {(2.0,) * 768}


@pytest.mark.parametrize("vector", [[1.0] * 767, None])
def test_upsert_rejects_entire_batch_with_invalid_vector(spark, odd_dir, vector):
    warehouse = create_seeded_warehouse(spark, odd_dir, "chunks")
    records = [odd_tables.CHUNKS[1], (*odd_tables.CHUNKS[0][:-1], vector)]
    with pytest.raises(Exception, match="AAA_2023_0 needs a vector of length 768"):
        jobs.upsert_vectors(warehouse, frame(spark, schemas.CHUNKS, records))
    assert rows(warehouse.chunks.read()) == sql_rows(odd_dir, "SELECT * FROM chunks")

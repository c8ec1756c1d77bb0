import os
import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from tests.odd_tables import vector
from tests.support import (
    data_files,
    fail,
    final_plan,
    frame,
    reopen,
    rows,
    rows_scanned,
    make_small_bucket_warehouse,
)
from tickerloom.functions.dates import TimeRange
from tickerloom.sources import folders, schemas, tables
from tickerloom.sources.tables import load_stamp
from tickerloom.sources.warehouse import Warehouse

DAY = date(2024, 1, 2)


def make_chunk(chunk_id: str, text: str) -> tuple:
    return (chunk_id, "A", 2024, 0, text, 0, vector(1.0))


def read_chunk_texts(warehouse) -> list[tuple]:
    return rows(warehouse.chunks.read().select("chunk_id", "chunk_text"))


def forecasts(spark, *tickers: str):
    return frame(
        spark, schemas.FORECASTS, [(ticker, DAY, 1.0, 2.0, None) for ticker in tickers]
    )


def test_tables_are_registered_in_catalog_with_declared_schemas(spark, tmp_path):
    warehouse = Warehouse(spark, os.path.relpath(tmp_path / "it's a folder"), "named_")
    warehouse.setup()
    warehouse.chunks.upsert(frame(spark, schemas.CHUNKS, [make_chunk("a", "x")]))
    warehouse.forecasts.replace(forecasts(spark, "A"))
    assert spark.table("named_search.chunks").count() == 1
    assert spark.table("named_curated.forecasts").count() == 1
    for table in warehouse.core_tables:
        catalog_df = spark.table(table.catalog_name).select(table.schema.names)
        assert catalog_df.schema.simpleString() == table.schema.simpleString()


def test_rejects_conflicting_or_invalid_catalog_prefix(spark, tmp_path):
    Warehouse(spark, str(tmp_path / "one"), "taken_").setup()
    with pytest.raises(ValueError, match="another prefix"):
        Warehouse(spark, str(tmp_path / "two"), "taken_").setup()
    with pytest.raises(ValueError):
        Warehouse(spark, str(tmp_path), "x; DROP")


@pytest.mark.parametrize("method", ["append_unseen", "append_increment"])
def test_incremental_append_skips_existing_keys(spark, warehouse, large_inputs, method):
    append = getattr(warehouse.prices_daily, method)
    append(frame(spark, schemas.PRICES_DAILY, [("A", DAY, None, 1)]))
    batch = frame(spark, schemas.PRICES_DAILY, [("A", DAY, 2.0, 2), ("B", DAY, 3.0, 3)])
    assert rows(append(batch)) == [("B", DAY, 3.0, 3)]
    files = data_files(warehouse.location)
    assert rows(append(batch)) == []
    assert data_files(warehouse.location) == files
    assert rows(reopen(warehouse).prices_daily.read()) == [
        ("A", DAY, None, 1),
        ("B", DAY, 3.0, 3),
    ]


def test_time_range_read_prunes_year_partitions(spark, warehouse):
    prices = [("A", date(year, 6, 1), 1.0, 1) for year in range(2020, 2025)]
    warehouse.prices_daily.append(frame(spark, schemas.PRICES_DAILY, prices))
    recent_df = warehouse.prices_daily.read(TimeRange(date(2023, 7, 1)))
    assert rows(recent_df) == prices[-1:]
    assert len(recent_df.inputFiles()) == 2


def test_batch_lookup_prunes_year_partitions(spark, warehouse, large_inputs):
    prices = [("A", date(year, 6, 1), 1.0, 1) for year in range(2018, 2025)]
    warehouse.prices_daily.append(frame(spark, schemas.PRICES_DAILY, prices))
    batch = frame(spark, schemas.PRICES_DAILY, [prices[0], prices[-1]])
    matched_df = warehouse.prices_daily.matching(batch, ["ticker", "trade_date"])
    assert rows(matched_df) == [prices[0], prices[-1]]
    assert len(matched_df.inputFiles()) == 2


def test_generated_ids_exceed_existing_max_id(spark, warehouse):
    warehouse.filings.append(
        frame(spark, schemas.FILINGS, [(10**9, "A", 2020, "x", None)])
    )
    batch = frame(
        spark, schemas.FILINGS, [(0, "A", year, "y", None) for year in (2021, 2022)]
    )
    appended_df = warehouse.filings.append(batch.drop("section_id"))
    ids = {row.section_id for row in appended_df.collect()}
    assert len(ids) == 2 and min(ids) > 10**9


def test_upsert_keeps_latest_record_before_and_after_compaction(spark, warehouse):
    for batch in (["a", "b", "c"], ["b", "d"], [], ["c", "d"]):
        records = [make_chunk(chunk_id, "".join(batch)) for chunk_id in batch]
        warehouse.chunks.upsert(frame(spark, schemas.CHUNKS, records))
    expected = [("a", "abc"), ("b", "bd"), ("c", "cd"), ("d", "cd")]
    assert read_chunk_texts(warehouse) == expected
    warehouse.chunks.compact()
    assert read_chunk_texts(warehouse) == expected
    assert warehouse.chunks.stored().count() == 4
    warehouse.setup()
    assert warehouse.chunks.stored().count() == 4
    reopened = reopen(warehouse)
    assert reopened.chunks.stored().count() == 4
    reopened.chunks.upsert(frame(spark, schemas.CHUNKS, [make_chunk("a", "new")]))
    assert read_chunk_texts(reopened) == [("a", "new"), *expected[1:]]


def test_replace_is_atomic_and_retains_old_files(spark, warehouse):
    warehouse.forecasts.append(forecasts(spark, "OLD"))
    old_files = data_files(warehouse.location)
    failing_df = forecasts(spark, "X").withColumn(
        "ticker", raise_error("stopped on purpose")
    )
    with pytest.raises(Exception, match="stopped on purpose"):
        warehouse.forecasts.replace(failing_df)
    assert rows(reopen(warehouse).forecasts.read().select("ticker")) == [("OLD",)]

    warehouse.forecasts.replace(forecasts(spark, "A", "B"))
    warehouse.forecasts.append(forecasts(spark, "B"))
    assert rows(reopen(warehouse).forecasts.read().select("ticker")) == [
        ("A",),
        ("B",),
        ("B",),
    ]
    assert old_files <= data_files(warehouse.location)


def test_retry_after_partial_commit_creates_no_duplicates(spark, warehouse):
    warehouse.setup()
    keys = [("A", 2020), ("B", 2020), ("C", 2020)]
    folder = Path(warehouse.index_ledger.location.removeprefix("file:")) / "edition-0"
    # Simulate a killed job that committed one task's file and left another in _temporary.
    for key, subdir in zip(keys, ("", "_temporary/0/task_202401010000_0001_m_000001")):
        frame(spark, schemas.INDEX_LEDGER, [key]).write.parquet(
            str(folder / subdir / "part_no=0")
        )
    warehouse.setup()
    warehouse.index_ledger.append_unseen(frame(spark, schemas.INDEX_LEDGER, keys))
    assert rows(warehouse.index_ledger.read()) == keys


def test_loads_share_partitions_and_remain_identifiable_after_compaction(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "it's compact"), "compact_")
    table = warehouse.prices_daily
    prices = [("A", DAY if n % 3 else None, 1.0, n) for n in range(6)]
    load_stamps, appended_dfs = [], []
    for record in prices:
        load_stamps.append(load_stamp())
        appended_dfs.append(table.append(frame(spark, schemas.PRICES_DAILY, [record])))
    assert spark.sql(f"SHOW PARTITIONS {table.catalog_name}").count() == 2
    assert rows_scanned(table.written_after(load_stamps[4]), table.name) == 2

    reopen(warehouse).prices_daily.compact()
    table.append(frame(spark, schemas.PRICES_DAILY, prices[:1]))
    assert len(table.read().inputFiles()) == 3
    for table_handle in (table, reopen(warehouse).prices_daily):
        assert rows(table_handle.written_after(load_stamps[4])) == rows(
            prices[:1] + prices[4:]
        )
    assert [rows(df) for df in appended_dfs] == [[record] for record in prices]
    assert table.expired_folders() == [f"{table.location}/edition-0"]


@pytest.mark.parametrize("finished", [False, True])
def test_interrupted_compaction_causes_no_loss_or_duplicates(
    spark, warehouse, monkeypatch, finished
):
    ledger = warehouse.index_ledger
    keys = [("A", 2020), ("B", 2021), ("C", 2022)]
    for key in keys[:2]:
        ledger.append(frame(spark, schemas.INDEX_LEDGER, [key]))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(ledger, "_alter", fail)
        patch.setattr(
            tables, "MARK_SUCCESS", dict.fromkeys(tables.MARK_SUCCESS, finished)
        )
        ledger.compact()
    assert rows(reopen(warehouse).index_ledger.read()) == keys[:2]
    ledger.append(frame(spark, schemas.INDEX_LEDGER, keys[2:]))
    assert ledger.expired_folders() == [
        f"{ledger.location}/edition-{0 if finished else 1}"
    ]
    ledger.compact()
    assert rows(ledger.read()) == rows(reopen(warehouse).index_ledger.read()) == keys


def input_directories(df) -> set[str]:
    return {path.rpartition("/")[0] for path in df.inputFiles()}


def make_filing_chunks(spark, filings: range, text: str):
    records = [
        make_chunk(f"T{filing}_2024_{n}", text) for filing in filings for n in range(5)
    ]
    return frame(spark, schemas.CHUNKS, records)


def test_upsert_rewrites_only_affected_buckets_and_reads_need_no_join(spark, tmp_path):
    warehouse = make_small_bucket_warehouse(spark, tmp_path, 8000)
    table = warehouse.chunks
    table.upsert(make_filing_chunks(spark, range(1), "old").coalesce(1))
    assert table.n_buckets == 1
    table.upsert(make_filing_chunks(spark, range(1, 40), "old"))
    dirs_before = input_directories(table.read())
    assert table.n_buckets >= len(dirs_before) >= 4

    table.upsert(make_filing_chunks(spark, range(7, 8), "new").coalesce(1))
    dirs_after = input_directories(table.read())
    assert len(dirs_before - dirs_after) == len(dirs_after - dirs_before) == 1
    assert "Join" not in final_plan(spark.table(table.catalog_name))
    for folder in table.expired_folders():
        shutil.rmtree(folder.removeprefix("file:"))
    ids = [(f, f"T{f}_2024_{n}") for f in range(40) for n in range(5)]
    expected = sorted((chunk_id, "new" if f == 7 else "old") for f, chunk_id in ids)
    assert (
        read_chunk_texts(warehouse) == read_chunk_texts(reopen(warehouse)) == expected
    )
    assert len(data_files(table.location)) == len(table.read().inputFiles())


@pytest.mark.parametrize("finished", [False, True])
def test_interrupted_upsert_is_atomic(spark, tmp_path, monkeypatch, finished):
    warehouse = make_small_bucket_warehouse(spark, tmp_path, 8000)
    warehouse.chunks.upsert(make_filing_chunks(spark, range(1), "old").coalesce(1))
    before = read_chunk_texts(warehouse)
    batch = make_filing_chunks(spark, range(9), "new")
    after = rows(batch.select("chunk_id", "chunk_text"))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(warehouse.chunks, "_alter", fail)
        patch.setattr(
            tables, "MARK_SUCCESS", dict.fromkeys(tables.MARK_SUCCESS, finished)
        )
        warehouse.chunks.upsert(batch)
    assert (
        read_chunk_texts(reopen(warehouse))
        == read_chunk_texts(warehouse)
        == (after if finished else before)
    )
    warehouse.chunks.upsert(batch)
    assert read_chunk_texts(reopen(warehouse)) == read_chunk_texts(warehouse) == after


def test_opening_table_does_not_list_fully_superseded_versions(
    spark, warehouse, monkeypatch
):
    for text in "abcd":
        warehouse.chunks.upsert(frame(spark, schemas.CHUNKS, [make_chunk("a", text)]))
    listed_dirs = set()
    original_entry_names = folders.entry_names

    def record_listing(session, folder: str) -> list[str]:
        listed_dirs.add(folder.removeprefix(warehouse.chunks.location))
        return original_entry_names(session, folder)

    monkeypatch.setattr(folders, "entry_names", record_listing)
    assert read_chunk_texts(reopen(warehouse)) == [("a", "d")] and listed_dirs == {
        "",
        "/edition-4",
    }


def test_close_history_lookup_reads_only_matching_bucket(spark, tmp_path, large_inputs):
    history = make_small_bucket_warehouse(spark, tmp_path, 4000).close_history
    closes = [(f"T{n}", DAY, 1.0) for n in range(100)]
    for batch in (closes[:99], closes[99:]):
        history.append(frame(spark, schemas.CLOSE_HISTORY, batch))
    matched_df = history.matching(
        frame(spark, schemas.CLOSE_HISTORY, closes[:1]), ["ticker"]
    )
    assert (
        rows(matched_df) == closes[:1]
        and len(input_directories(matched_df)) == 1 < history.n_buckets
    )
    assert rows(history.read()) == rows(closes)


def scores(ids):
    return ids.selectExpr(
        "id news_id", "'A' ticker", "DATE '2024-01-02' news_date", "0d sentiment"
    )


def rejects(ids):
    return ids.selectExpr(
        "id record_id", "'p' feed", "0 article_no", "'' reason", "'' raw_record"
    )


@pytest.mark.parametrize(
    ("name", "with_ids"), [("headline_scores", scores), ("price_quarantine", rejects)]
)
def test_bloom_filters_skip_most_rows_for_small_batch(
    spark, warehouse, large_inputs, name, with_ids
):
    # Every file spans the full ID range, so only Bloom filters can skip files.
    table = getattr(warehouse, name)
    ids = spark.range(0, 80_000, 2).repartition(20)
    table.append(with_ids(ids))
    batch = with_ids(spark.range(40_001, 40_099, 2).union(spark.range(40_000, 40_001)))
    matched_df = table.matching(batch, table.key)
    assert matched_df.count() == 1 and rows_scanned(matched_df, name) <= 0.4 * 40_000
    assert table.append_increment(batch).count() == 49


def test_outlier_id_does_not_prevent_data_skipping(spark, warehouse, large_inputs):
    table = warehouse.price_quarantine
    table.append(rejects(spark.range(100_000, numPartitions=20)))
    matched_df = table.matching(
        rejects(spark.range(99_000, 103_000).union(spark.range(1))), table.key
    )
    assert matched_df.count() == 1001 and rows_scanned(matched_df, table.name) <= 10_000


def test_rejects_table_directory_with_unexpected_contents(spark, tmp_path):
    (tmp_path / "stage" / "news" / "year=2024").mkdir(parents=True)
    with pytest.raises(ValueError, match="only its editions"):
        Warehouse(spark, str(tmp_path), "foreign_").news.read()

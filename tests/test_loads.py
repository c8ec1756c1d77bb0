import pytest

from tests import brute_force
from tests.support import (
    assert_rows_equal,
    data_files,
    fail,
    reopen,
    rows,
    run_sql,
    sql_rows,
    write_tables,
)
from tickerloom.jobs import loads
from tickerloom.jobs.steps import StepFailed
from tickerloom.plans.bars import FIRST_OF_DAY_SQL, SEVEN_YEARS_OF_BARS_SQL
from tickerloom.plans.context import NIGHTLY_RUN, RUN_DAY, create_seeded_warehouse
from tickerloom.plans.sentiment import YEARLY_SENTIMENT_PRICES_SQL
from tickerloom.plans.warehouse import history_load_report
from tickerloom.sources.files import read_table

CORE_TABLE_NAMES = ("news", "prices_daily", "filings")


def snapshot_tables(warehouse) -> dict[str, list]:
    tables = [
        *warehouse.core_tables,
        warehouse.price_quarantine,
        warehouse.news_quarantine,
    ]
    tables += [warehouse.sectionless_reports, warehouse.processed_replies]
    return {table.name: rows(table.read()) for table in tables}


@pytest.fixture(scope="module")
def loaded(spark, odd_dir):
    warehouse = create_seeded_warehouse(spark, odd_dir, *CORE_TABLE_NAMES)
    loads.daily_load(warehouse, loads.Landing(spark, odd_dir), NIGHTLY_RUN)
    return warehouse


def test_daily_load_is_idempotent(spark, odd_dir, loaded, scratch):
    before = snapshot_tables(loaded)
    report_df = loads.daily_load(loaded, loads.Landing(spark, odd_dir), NIGHTLY_RUN)
    assert [row.rows_added for row in report_df.collect()] == [0, 0, 0, 0]
    assert snapshot_tables(loaded) == before and not any(scratch.iterdir())


def test_growth_report_reads_only_files_added_since_last_report(
    spark, odd_dir, monkeypatch
):
    warehouse = create_seeded_warehouse(spark, odd_dir, *CORE_TABLE_NAMES)
    landing = loads.Landing(spark, odd_dir)
    single_row_df = landing.read("prices_daily").limit(1)
    initial_count = landing.read("prices_daily").count()
    monkeypatch.setattr(
        loads,
        "load_feeds",
        lambda target, *_: target.prices_daily.append(single_row_df),
    )
    loads.daily_load(warehouse, landing, NIGHTLY_RUN)
    for name in CORE_TABLE_NAMES:
        for path in data_files(getattr(warehouse, name).location):
            path.write_text("deliberately spoilt, so that opening it fails")
    warehouse.prices_daily.append(single_row_df)
    report = rows(loads.daily_load(reopen(warehouse), landing, NIGHTLY_RUN))
    assert ("prices_daily", initial_count + 2, 1, initial_count + 3) in report


@pytest.mark.parametrize(
    ("function", "step"),
    [
        ("ingest_prices", "prices"),
        ("promote_recent", "daily prices"),
        ("ingest_filings", "filings"),
    ],
)
def test_daily_load_aborts_on_step_failure_and_completes_on_restart(
    spark, odd_dir, loaded, monkeypatch, function, step
):
    warehouse = create_seeded_warehouse(spark, odd_dir, *CORE_TABLE_NAMES)
    landing = loads.Landing(spark, odd_dir)
    with monkeypatch.context() as patch, pytest.raises(StepFailed) as exc_info:
        patch.setattr(loads, function, fail)
        loads.daily_load(warehouse, landing, NIGHTLY_RUN)
    assert exc_info.value.step == step
    assert rows(warehouse.filings.read()) == sql_rows(odd_dir, "SELECT * FROM filings")

    restarted = reopen(warehouse)
    loads.daily_load(restarted, landing, NIGHTLY_RUN)
    assert snapshot_tables(restarted) == snapshot_tables(loaded)


def test_history_report(spark, data_dir, tmp_path):
    daily_prices_sql = f"""SELECT ticker, trade_date, close_price, volume
               FROM ({SEVEN_YEARS_OF_BARS_SQL}) {FIRST_OF_DAY_SQL}"""
    sections = brute_force.sections_by_year(data_dir).items()
    expected_dir = write_tables(
        tmp_path,
        prices_daily=sql_rows(data_dir, daily_prices_sql),
        filings=[
            (filing_id, *key, text, None)
            for filing_id, (key, text) in enumerate(sections)
        ],
        lexicon=sql_rows(data_dir, "SELECT * FROM lexicon"),
    )
    expected = run_sql(expected_dir, YEARLY_SENTIMENT_PRICES_SQL)
    assert_rows_equal(history_load_report(spark, data_dir), expected)


def test_restarted_history_load_produces_same_report(
    spark, warehouse, odd_dir, monkeypatch
):
    load_args = (
        loads.Landing(spark, odd_dir),
        read_table(spark, odd_dir, "lexicon"),
        RUN_DAY,
    )
    with monkeypatch.context() as patch, pytest.raises(StepFailed):
        patch.setattr(loads, "ingest_filings", fail)
        loads.load_history(warehouse, *load_args)
    report_df = loads.load_history(reopen(warehouse), *load_args)
    assert report_df.count() == 3
    assert_rows_equal(report_df, history_load_report(spark, odd_dir))

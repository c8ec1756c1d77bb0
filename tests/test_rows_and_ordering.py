import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from tests.support import frame, rows, session_settings
from tickerloom.operators.ordering import (
    SortedRows,
    find_value_range,
    with_surrogate_ids,
)
from tickerloom.operators.rows import (
    build_pushdown_filter,
    distinct_tickers,
    drop_empty,
    filter_ticker,
    first_per_key,
    last_per_key,
    lookup_join,
    find_new_rows,
    count_rows_per_key,
    union_batches,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_filters(spark):
    df = frame(spark, "ticker string", [("A",), ("A",), ("a",), ("",), (None,)])
    assert filter_ticker(df, "All").count() == 5
    assert rows(filter_ticker(df, "A")) == [("A",), ("A",)]
    assert rows(distinct_tickers(df)) == [("",), ("A",), ("a",)]
    assert drop_empty(df, "ticker").count() == 3
    assert union_batches([df, df]).count() == 10


def test_deduplication_does_not_mix_values_across_rows(spark):
    df = frame(
        spark, "k string, n int, a int, b int", [("x", 1, None, 5), ("x", 2, 7, None)]
    )
    assert rows(first_per_key(df, ["k"], ["n"])) == [("x", 1, None, 5)]
    assert rows(last_per_key(df, ["k"], ["a", "b"])) == [("x", 2, 7, None)]


def test_null_keys_do_not_match_in_joins_but_are_grouped_in_counts(spark):
    left_df = frame(spark, "k string, n int", [("a", 1), ("a", None), ("b", 1)])
    right_df = frame(spark, "k string, n int, v int", [("a", 1, 10), ("a", None, 20)])
    assert rows(lookup_join(left_df, right_df, ["k", "n"])) == [("a", 1, 10)]
    assert rows(find_new_rows(left_df, right_df, ["k", "n"])) == [("a", None), ("b", 1)]
    counts_df = count_rows_per_key({"left": left_df, "right": right_df}, ["k", "n"])
    assert rows(counts_df) == [("a", 1, 1, 1), ("a", None, 1, 1), ("b", 1, 1, 0)]


def test_lookup_join_supports_mixed_int_and_bigint_keys(spark):
    int_df = frame(spark, "k int", [(1,), (2,)])
    bigint_df = frame(spark, "k bigint, v string", [(1, "one"), (2**32 + 2, "far")])
    assert rows(lookup_join(int_df, bigint_df, ["k"])) == [(1, "one")]
    assert rows(lookup_join(bigint_df, int_df, ["k"])) == [(1, "one")]


def test_row_numbers_across_partitions_with_skew_and_ties(spark):
    rng = random.Random(1)
    groups = ["hot", "hot", "cold", None]
    records = [
        (n, rng.choice(groups), rng.choice([5, 5, None, rng.randrange(99)]))
        for n in range(2000)
    ]
    expected, group_counts = [], {}
    sorted_records = sorted(records, key=lambda r: (r[2] is None, r[2] or 0, r[0]))
    for row_number, record in enumerate(sorted_records, 1):
        group_counts[record[1]] = group_counts.get(record[1], 0) + 1
        expected.append((*record, row_number, group_counts[record[1]]))
    with session_settings(spark, NO_COALESCE_CONF):
        sorted_rows = SortedRows(
            frame(spark, "id int, g string, t int", records), ["t", "id"]
        )
        assert sorted_rows.total == 2000
        assert rows(sorted_rows.numbered_by_group("overall", "g", "within")) == rows(
            expected
        )


def test_surrogate_ids_are_unique_and_independent_of_partitioning(spark):
    keys_df = spark.range(200_000).toDF("k")
    ids_df = with_surrogate_ids(keys_df, ["k"], "id", above=1000)
    assert ids_df.agg(count_distinct("id"), F.min("id") > 1000).first() == (
        200_000,
        True,
    )
    assert ids_df.exceptAll(
        with_surrogate_ids(keys_df.repartition(3), ["k"], "id", 1000)
    ).isEmpty()


def test_find_value_range_matches_full_sort(spark):
    values = [
        -(2**63),
        -5,
        0,
        0,
        0,
        7,
        *range(10**6, 10**6 + 30_000, 3),
        2**40,
        2**63 - 1,
    ]
    df = frame(
        spark, "n bigint", [(value,) for value in [None, *reversed(values), None]]
    )
    for start, stop in [
        (0, 1),
        (3, 6),
        (4000, 4500),
        (10_005, 10_007),
        (9000, 20_000),
        (0, 10**9),
    ]:
        page = values[start:stop]
        expected = (page[0], page[-1], values.index(page[0]))
        assert find_value_range(df, "n", start, stop) == expected
    assert find_value_range(df, "n", len(values), len(values) + 2) is None


@pytest.mark.parametrize(
    "value",
    [
        "id * 3074457345618",
        "string(id)",
        "date_from_unix_date(int(id % 9000))",
        "TIMESTAMP_NTZ '2024-10-06 02:10' + INTERVAL 1 MINUTE * id",
    ],
)
@pytest.mark.parametrize("n_rows", [0, 5, 3000])
def test_pushdown_filter_keeps_all_batch_values(spark, value, n_rows):
    batch_df = spark.range(-n_rows * 500, n_rows * 500, 997).selectExpr(
        f"{value} AS value"
    )
    assert (
        batch_df.filter(build_pushdown_filter(batch_df, "value")).count()
        == batch_df.count()
    )

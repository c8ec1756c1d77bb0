"""Filters, joins and aggregations that tolerate heavily skewed keys."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count_if,
    datediff,
    expr,
    floor,
    lit,
    max_by,
    min_by,
    struct,
    xxhash64,
)

from tickerloom.functions.dates import clock_literal

ALL_TICKERS = "All"
# Maximum IN-list size for a pushdown filter, and the number of range buckets used above that size.
MAX_LISTED_VALUES, RANGE_CELLS = 1000, 128


def filter_ticker(df: DataFrame, ticker: str = ALL_TICKERS) -> DataFrame:
    """Filter to one ticker, or return every row for 'All'."""
    return df if ticker == ALL_TICKERS else df.filter(F.col("ticker") == ticker)


def filter_universe(df: DataFrame, universe: DataFrame) -> DataFrame:
    """Filter to tracked tickers. Duplicates in `universe` do not duplicate output rows."""
    return matching_rows(df, universe, ["ticker"])


def drop_nulls(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, this pushes down to Parquet."""
    return df.filter(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def drop_empty(df: DataFrame, column: str) -> DataFrame:
    """Drop rows where `column` is null or an empty string."""
    return df.filter(F.col(column) != "")


def distinct_tickers(df: DataFrame) -> DataFrame:
    return drop_nulls(df, "ticker").select("ticker").distinct()


def union_batches(batches: Iterable[DataFrame]) -> DataFrame:
    """Union all batches by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, batches)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the first row per key by `order`, plus any `aggregates` over the key's rows.

    Uses an aggregation rather than a window, so duplicates are combined map-side before the
    shuffle. Nulls sort first; a single-column `order` must not contain nulls.
    """
    return _deduplicate_by_key(df, keys, order, min_by, aggregates)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Like `first_per_key`, but return the last row, so non-null `order` values take precedence."""
    return _deduplicate_by_key(df, keys, order, max_by, ())


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[str, Column], Column],
    aggregates: Sequence[Column],
) -> DataFrame:
    # Leave a single column unwrapped because a struct would prevent hash aggregation.
    sort_key = struct(*order) if len(order) > 1 else F.col(order[0])
    values = [
        agg_func(column, sort_key).alias(column)
        for column in df.columns
        if column not in keys
    ]
    return df.groupBy(*keys).agg(*values, *aggregates)


def lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed fact table to a lookup table with one row per key.

    Spark broadcasts `lookup` if it is small. Otherwise adaptive query execution splits the skewed
    partitions of `facts` across tasks, but only if the join shares no shuffle with an upstream or
    downstream aggregation. Prepending a hash to the join keys guarantees that, and also speeds up
    sorting. Null keys never match.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    key_hash = xxhash64(*keys)
    # Cast first: equal values must have the same type to produce the same hash.
    cast_lookup = lookup.withColumns(
        {k: F.col(k).try_cast(facts.schema[k].dataType) for k in keys}
    )
    hashed = cast_lookup.withColumn("_digest", key_hash).withColumnsRenamed(aliases)
    conditions = [
        key_hash == F.col("_digest"),
        *(expr(f"`{a}` = `{b}`") for a, b in aliases.items()),
    ]
    if how == "inner":
        # An inner join could broadcast `facts`, whose size Spark underestimates after an explode.
        joined = facts.join(hashed, conditions, "left").filter(
            key_hash.eqNullSafe(F.col("_digest"))
        )
    else:
        joined = facts.join(hashed, conditions, how)
    return joined.drop("_digest", *aliases.values())


def matching_rows(df: DataFrame, wanted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Semi-join `df` to `wanted` on `keys`. Both sides may contain duplicate keys."""
    return lookup_join(df, wanted.select(*keys).distinct(), keys, "left_semi")


def build_pushdown_filter(batch: DataFrame, column: str) -> Column:
    """Build a compact predicate that matches every non-null value of `column` in the batch.

    Unlike a join, it is pushed down to the Parquet scan. A small set of values becomes an IN list,
    which can use Bloom filters. A large numeric or temporal set becomes ranges that skip wide gaps,
    so that one late-arriving row doesn't force a scan of everything after it.
    """

    def to_literal(value: object) -> Column:
        return clock_literal(value) if isinstance(value, date) else lit(value)

    col = F.col(column)
    non_null = drop_nulls(batch, column).select(column)
    values = [
        value
        for (value,) in non_null.distinct().orderBy(col).take(MAX_LISTED_VALUES + 1)
    ]
    if len(values) <= MAX_LISTED_VALUES:
        if values and isinstance(values[0], int):
            # A SQL string sends the list to the JVM in one call instead of several per value.
            return expr(f"`{column}` IN ({', '.join(map(str, values))})")
        return col.isin([to_literal(value) for value in values])
    lowest = values[0]
    highest = non_null.agg(F.max(col)).first()[0]
    if isinstance(lowest, str):
        return col.between(lowest, highest)
    if isinstance(lowest, date):
        normalized = datediff(col.cast("date"), to_literal(lowest)) / (
            (highest - lowest).days + 2
        )
    else:
        normalized = (col.cast("double") - float(lowest)) / float(highest - lowest + 1)
    bucket_bounds = non_null.groupBy(floor(normalized * RANGE_CELLS)).agg(
        F.min(col), F.max(col)
    )
    buckets = {bucket: bounds for bucket, *bounds in sorted(bucket_bounds.collect())}
    starts = (
        to_literal(start)
        for bucket, (start, _) in buckets.items()
        if bucket - 1 not in buckets
    )
    ends = (
        to_literal(end)
        for bucket, (_, end) in buckets.items()
        if bucket + 1 not in buckets
    )
    return reduce(Column.__or__, map(col.between, starts, ends))


def find_new_rows(
    incoming: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Anti-join `incoming`, which has one row per key, against `stored`. Null keys never match."""
    return incoming.join(stored.select(*keys).distinct(), list(keys), "left_anti")


def count_rows_per_key(
    tables: Mapping[str, DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Return one row per key found in any table, with a row count column for each table.

    Nulls compare equal. A single aggregation over the unioned keys avoids a chain of outer joins.
    """
    unioned = union_batches(
        table.select(*keys, lit(index).alias("_table"))
        for index, table in enumerate(tables.values())
    )
    counts = [
        count_if(F.col("_table") == n).alias(name) for n, name in enumerate(tables)
    ]
    return unioned.groupBy(*keys).agg(*counts)

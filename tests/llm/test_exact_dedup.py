import hashlib
import re
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import trim, xxhash64

from tests.llm.support import EDGE_CASE_ROWS, documents, prose
from tests.support import final_plan, rows, session_settings
from tickerloom.llm import exact_dedup, queries
from tickerloom.llm.exact_dedup import (
    drop_exact_duplicates,
    longest_first,
    mark_duplicates,
)

MANY_PARTITIONS_CONF = {"spark.sql.shuffle.partitions": 24}


def brute_force(records) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text, *_ in records:
        dedup_key = re.sub("[\x20\x09-\x0d]", "", text or "")
        groups[dedup_key].append(
            (-len(text or ""), doc_id is None, doc_id or 0, doc_id)
        )
    return rows(
        (
            member[-1],
            min(group)[-1],
            len(group),
            n == 0,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, group in groups.items()
        for n, member in enumerate(sorted(group))
    )


@pytest.fixture(scope="module")
def crowded() -> list[str]:
    """Return skewed texts: a third are duplicates of one text and a third share a long prefix."""
    generators = (
        lambda n: prose(0) + " " * (n % 7),
        lambda n: f"{prose(0)} {n // 6}",
        prose,
    )
    return [generators[n % 3](n) for n in range(3000)]


def test_query_matches_reference_sql(spark, medium_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries.EXACT_DUPLICATES_SQL).to_arrow_table()
    result = queries.exact_duplicates(spark, medium_dir)
    assert result.columns == expected.column_names and rows(result) == rows(expected)


def test_merges_groups_split_across_range_partitions(spark, crowded):
    docs = documents(spark, crowded)
    with session_settings(spark, MANY_PARTITIONS_CONF):
        assert rows(mark_duplicates(docs, rank=longest_first)) == brute_force(
            enumerate(crowded)
        )
        retained_ids = rows(
            drop_exact_duplicates(docs, rank=longest_first).select("doc_id")
        )
    assert retained_ids == [
        row[:1] for row in brute_force(enumerate(crowded)) if row[3]
    ]


def test_hot_key_is_spread_across_range_partitions(spark, crowded):
    docs = documents(spark, crowded).repartition(2, "doc_id")
    with session_settings(spark, MANY_PARTITIONS_CONF):
        splitters = exact_dedup._sample_splitters(docs, trim)
    partitioned_df = exact_dedup._range_partition(
        docs, trim("text").cast("binary"), splitters
    )
    sizes = [size for _, size in rows(partitioned_df.groupBy("range").count())]
    assert len(sizes) == 24 and max(sizes) < 2 * len(crowded) / 24


def test_hash_collisions_do_not_merge_distinct_texts(spark, crowded, monkeypatch):
    real_hash = xxhash64
    monkeypatch.setattr(
        F, "xxhash64", lambda *keys: real_hash(*keys) % (1 if len(keys) < 2 else 9)
    )
    marked_df = mark_duplicates(documents(spark, crowded[:300]), rank=longest_first)
    assert rows(marked_df) == brute_force(enumerate(crowded[:300]))


def test_keeps_smallest_id_by_default_without_python_udfs(spark):
    deduped_df = drop_exact_duplicates(documents(spark, ["a b", "a  b", "A b", "ab"]))
    assert rows(deduped_df.select("doc_id")) == [(0,), (2,)]
    assert not re.search("Python|Pandas|Arrow", final_plan(deduped_df))


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    expected = brute_force(EDGE_CASE_ROWS)
    assert rows(mark_duplicates(odd_docs, rank=longest_first)) == expected
    deduped_df = drop_exact_duplicates(odd_docs, rank=longest_first)
    assert deduped_df.columns == odd_docs.columns and set(rows(deduped_df)) <= set(
        rows(odd_docs)
    )
    assert rows(deduped_df.select("doc_id")) == [row[:1] for row in expected if row[3]]
    assert rows(mark_duplicates(no_docs)) == rows(drop_exact_duplicates(no_docs)) == []

"""Tests that Python workers get a bounded number of shards per batch. Headlines are synthetic."""

import pytest

from tests.support import frame, rows
from tickerloom.functions import batches
from tickerloom.operators import topic_steps
from tickerloom.operators.topics import TopicSettings, fit_topics_per_ticker


@pytest.fixture
def fit(spark, monkeypatch, default_batches):
    """Return a function that fits a topic model on 30 shards, each over the batch size limit."""
    monkeypatch.setattr(batches, "BATCH_BYTES", 64)
    headlines = [
        (n, "A", f"chip{n % 7} cloud{n % 11} loss{n % 13}") for n in range(600)
    ]
    news_df = frame(spark, "news_id bigint, ticker string, title string", headlines)
    settings = TopicSettings(max_iterations=2, shard_entries=60)
    return lambda: fit_topics_per_ticker(
        news_df, frame(spark, "term string", []), settings
    )


def enforce_single_shard(monkeypatch, step_name: str) -> None:
    original_step = getattr(topic_steps, step_name)

    def checked_step(shard_batches, *args, **kwargs):
        for batch in shard_batches:
            if len(batch) > 1:
                raise MemoryError(f"{len(batch)} shards at once")
            yield from original_step([batch], *args, **kwargs)

    monkeypatch.setattr(topic_steps, step_name, checked_step)


def test_fit_processes_shards_in_bounded_batches(fit, monkeypatch):
    enforce_single_shard(monkeypatch, "encode_shards")
    enforce_single_shard(monkeypatch, "expected_counts")
    assert fit().shards.count() == 30


def test_document_shares_processes_shards_in_bounded_batches(spark, fit, monkeypatch):
    model = fit()
    spark.conf.unset(batches.BATCH_BYTES_CONF_KEY)
    enforce_single_shard(monkeypatch, "topic_shares")
    assert [doc_id for doc_id, _ in rows(model.document_shares())] == list(range(600))

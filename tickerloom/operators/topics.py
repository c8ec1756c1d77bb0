"""Headline topic modelling with latent Dirichlet allocation (Blei, Ng and Jordan, 2003).

Fits any number of corpora, such as one per ticker, in a single run of batch variational EM. Each
corpus's documents are hash-partitioned into enough shards to keep every shard small. The model is
initialised from a hash of each term, and every iteration sums the expected counts across shards,
so the shard count only affects floating-point rounding. Only model rows are shuffled between
iterations, never the shards. Each corpus is fitted until its evidence lower bound (ELBO), summed
over all its documents, converges.

MLlib's LDA fits one corpus per call and holds its whole vocabulary in one process. Here the number
of corpora, corpus size and vocabulary size are not limited by the memory of a single process.
"""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_repeat,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    floor,
    format_string,
    get,
    lit,
    octet_length,
    pmod,
    posexplode,
    struct,
    xxhash64,
)

from tickerloom.functions.batches import limit_arrow_batch_size
from tickerloom.functions.columns import evaluate_once
from tickerloom.functions.dates import period_start, time_to_date
from tickerloom.operators import topic_steps
from tickerloom.operators.rows import (
    ALL_TICKERS,
    drop_nulls,
    filter_ticker,
    lookup_join,
)
from tickerloom.operators.sentiment import mean_sentiment
from tickerloom.operators.terms import (
    MAX_BROADCAST_KEY_BYTES,
    count_terms,
    explode_distinct_terms,
    top_terms_by_weight,
    in_vocabulary,
    join_vocabulary,
)
from tickerloom.operators.topic_steps import TOTALS_TERM
from tickerloom.runtime import cached, materialize, repartition_if_small

TOPIC_RANGE = range(2, 11)
WORD_RANGE = range(5, 21)
TOPIC_WORD_COLUMNS = ["topic_no", "word_rank", "term", "weight"]
SHARD_KEY = ["corpus", "shard"]
MODEL_KEY = ["corpus", "term"]
MAX_COMMON_ROWS = 250_000
MODEL_SCHEMA = "corpus string, term string, counts array<double>, bound double, history array<double>"
SHARD_SCHEMA = (
    "corpus string, shard bigint, n_shards bigint, n_documents bigint, vocabulary_size int, "
    "n_entries bigint, terms array<string>, doc_ids binary, entries binary"
)


@dataclass(frozen=True)
class TopicSettings:
    """LDA settings. Fitting stops once the relative ELBO improvement falls below `tolerance`.

    `shard_entries` is the target number of (document, term) pairs per shard.
    """

    n_topics: int = 3
    seed: int = 42
    tolerance: float = 1e-3
    max_iterations: int = 100
    shard_entries: int = 100_000

    def __post_init__(self):
        _check_range("n_topics", self.n_topics, TOPIC_RANGE)
        if self.max_iterations < 1:
            raise ValueError("max_iterations must be positive")


@dataclass(frozen=True)
class TopicModel:
    """A fitted LDA model. `counts` holds the expected topic counts for each corpus and term."""

    counts: DataFrame
    shards: DataFrame
    n_topics: int

    def top_words(self, n_words: int = 10) -> DataFrame:
        """Return the most probable terms per corpus and `topic_no`, with `weight` and rank."""
        _check_range("n_words", n_words, WORD_RANGE)
        is_total = col("term") == TOTALS_TERM
        corpora = self.shards.select(
            "corpus", "n_documents", "vocabulary_size"
        ).distinct()
        totals = self.counts.filter(is_total).select(
            "corpus", col("counts").alias("totals")
        )
        corpus_stats = totals.join(corpora, "corpus")
        terms = lookup_join(self.counts.filter(~is_total), corpus_stats, ["corpus"])
        prior = 1 / self.n_topics
        normaliser = col("totals")[col("topic")] + prior * col("vocabulary_size")
        weights = terms.select(
            "*", posexplode("counts").alias("topic", "count")
        ).select(
            "corpus",
            (col("topic") + 1).alias("topic_no"),
            "term",
            # Truncate so that rounding errors can't push the sum of a topic's weights above 1.
            (floor((col("count") + prior) / normaliser * (1e12 - 1)) / 1e12).alias(
                "weight"
            ),
            "n_documents",
            "vocabulary_size",
        )
        return top_terms_by_weight(weights, ["corpus", "topic_no"], n_words)

    def topic_lines(self, n_words: int = 10) -> DataFrame:
        """Return the `top_words` of a single corpus, each with a display line for its topic."""
        line = format_string("Topic %d: %s", "topic_no", "top_words").alias(
            "topic_line"
        )
        return self.top_words(n_words).select(*TOPIC_WORD_COLUMNS, line)

    def bounds(self) -> DataFrame:
        """Return each corpus's ELBO history as `bounds`, starting at the second iteration."""
        history = array_compact(array_append("history", col("bound"))).alias("bounds")
        return self.counts.filter(col("term") == TOTALS_TERM).select("corpus", history)

    def document_shares(self) -> DataFrame:
        """Return topic `shares`, summing to 1, for each `doc_id` that has vocabulary terms."""
        infer = partial(topic_steps.topic_shares, n_topics=self.n_topics)
        exchange = _ModelExchange(
            limit_arrow_batch_size(repartition_if_small(self.shards)), self.n_topics
        )
        return exchange.apply(
            infer, self.counts, "doc_id bigint, shares array<double>"
        )[0]


class _ModelExchange:
    """Sends each shard the model rows for its terms and its corpus totals, avoiding join skew.

    At most `MAX_COMMON_ROWS` rows can each account for more than 1 / `MAX_COMMON_ROWS` of all
    shard lookups. These hot keys are broadcast, and only the other rows are joined to the shards.
    """

    def __init__(self, shards: DataFrame, n_topics: int):
        term_col = explode(array_append("terms", TOTALS_TERM)).alias("term")
        shard_terms = shards.select(*SHARD_KEY, term_col)
        self.shards = shards
        self.uses = materialize(shard_terms.groupBy(MODEL_KEY).count(), "term-uses")
        is_short_key = octet_length(concat(*MODEL_KEY)) <= MAX_BROADCAST_KEY_BYTES
        totals = self.uses.agg(count("*"), count_if(is_short_key), F.sum("count"))
        n_rows, n_short_keys, n_lookups = totals.first()
        self.n_topics, self.rare = n_topics, None
        self.few_uses = (n_lookups or 0) <= MAX_COMMON_ROWS
        if n_rows > min(n_short_keys, MAX_COMMON_ROWS):
            is_hot_key = col("count") > n_lookups / MAX_COMMON_ROWS
            self.common = broadcast(self.uses.filter(is_short_key & is_hot_key))
            self.rare = shard_terms.join(self.common, MODEL_KEY, "left_anti")

    @contextmanager
    def in_place(self) -> Iterator[None]:
        """Cache the shards and the mapping from rare terms to shards across iterations.

        Both are partitioned and sorted by the keys that join them to the model, so neither is
        shuffled again. If an executor is lost, Spark recomputes its data from the shard table.
        """

        def partition_and_sort(df: DataFrame, keys: list[str]) -> DataFrame:
            n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
            return df.repartition(n_partitions, *keys).sortWithinPartitions(keys)

        with ExitStack() as stack:
            if self.rare is not None:
                self.rare = stack.enter_context(
                    cached(partition_and_sort(self.rare, MODEL_KEY))
                )
                self.shards = partition_and_sort(self.shards, SHARD_KEY)
            stack.enter_context(cached(self.shards))
            yield

    def apply(
        self, step: Callable, partials: DataFrame, schema: str
    ) -> tuple[DataFrame, bool]:
        """Merge the partial models once, then map `step` over the shards with the merged model.

        Returns the result and whether any corpus in `partials` was still being fitted.
        """
        if self.rare is None:
            null_array = lit(None).cast(f"array<struct<{MODEL_SCHEMA}>>")
            step_input = self.shards.withColumn("rare", null_array)
            # Skip the shuffle when the partial models already fit within the broadcast row limit.
            counts = (
                partials
                if self.few_uses
                else _merge_partial_models(partials, self.n_topics)
            ).toArrow()
            n_bounds = len(counts) - counts["bound"].null_count
        else:
            merged = materialize(
                _merge_partial_models(partials, self.n_topics), "topic-model"
            )
            rows = collect_list(struct(merged.columns)).alias("rare")
            rare_rows = (
                self.rare.join(merged.hint("merge"), MODEL_KEY)
                .groupBy(SHARD_KEY)
                .agg(rows)
            )
            step_input = self.shards.join(rare_rows.hint("merge"), SHARD_KEY, "left")
            counts = merged.join(self.common, MODEL_KEY, "left_semi").toArrow()
            n_bounds = drop_nulls(merged, "bound").count()
        model = topic_steps.merge_partial_models(counts, self.n_topics)
        model_bc = partials.sparkSession.sparkContext.broadcast(model)
        return (
            step_input.mapInArrow(
                lambda batches: step(batches, model_bc.value), schema
            ),
            n_bounds > 0,
        )


def fit_headline_topics(
    news: DataFrame,
    stop_words: DataFrame,
    ticker: str = ALL_TICKERS,
    settings: TopicSettings | None = None,
) -> TopicModel:
    """Fit a single model on the headlines of one ticker, or of 'All' tickers combined."""
    # Catalyst would fold a plain literal into the join keys and turn the joins into cross joins.
    headlines = filter_ticker(news, ticker).withColumn(
        "ticker", evaluate_once(lit(ticker))
    )
    return fit_topics_per_ticker(headlines, stop_words, settings)


def fit_topics_per_ticker(
    news: DataFrame, stop_words: DataFrame, settings: TopicSettings | None = None
) -> TopicModel:
    """Fit a separate model and vocabulary for each ticker, using the ticker as the `corpus`."""
    settings = settings or TopicSettings()
    documents = drop_nulls(news, "ticker").select(
        col("ticker").alias("corpus"), col("news_id").alias("doc_id"), "title"
    )
    shards = materialize(
        _pack_shards(documents, stop_words, settings.shard_entries), "topic-shards"
    )
    stop_criteria = {
        "tolerance": settings.tolerance,
        "max_iterations": settings.max_iterations,
    }
    fit = partial(
        topic_steps.fit_whole,
        n_topics=settings.n_topics,
        seed=settings.seed,
        **stop_criteria,
    )
    counts = repartition_if_small(shards.filter("n_shards = 1")).mapInArrow(
        fit, MODEL_SCHEMA
    )
    if not (multi_shard := shards.filter("n_shards > 1")).isEmpty():
        counts = counts.unionByName(_fit_distributed(multi_shard, settings))
    return TopicModel(materialize(counts, "topic-model"), shards, settings.n_topics)


def compute_topic_sentiment_trend(
    scored_news: DataFrame, model: TopicModel
) -> DataFrame:
    """Compute each topic's monthly share of headlines and its share-weighted sentiment.

    Headlines without vocabulary terms get a uniform topic distribution.
    """
    uniform_shares = array_repeat(lit(1 / model.n_topics), model.n_topics)
    share = col("share")
    return (
        drop_nulls(scored_news, "news_time")
        .join(model.document_shares(), col("news_id") == col("doc_id"), "left")
        .select(
            period_start(time_to_date("news_time"), "month").alias("month_start"),
            "sentiment",
            posexplode(coalesce("shares", uniform_shares)).alias("topic", "share"),
        )
        .groupBy("month_start", (col("topic") + 1).alias("topic_no"))
        .agg(
            count("*").alias("n_headlines"),
            mean_sentiment().alias("month_sentiment"),
            avg(share).alias("topic_share"),
            (F.sum(share * col("sentiment")) / F.sum(share)).alias("topic_sentiment"),
        )
    )


def _pack_shards(
    documents: DataFrame, stop_words: DataFrame, shard_entries: int
) -> DataFrame:
    counts = count_terms(documents, "title", stop_words)
    corpus_sizes = documents.groupBy("corpus").agg(count("*").alias("n_documents"))
    doc_terms = explode_distinct_terms(documents, "title", stop_words)
    doc_freqs = doc_terms.groupBy("corpus", "term").agg(count("*").alias("doc_count"))
    vocabulary = materialize(
        lookup_join(doc_freqs, corpus_sizes, ["corpus"]).filter(
            in_vocabulary(col("n_documents"))
        ),
        "vocabulary",
    )
    corpus_stats = vocabulary.groupBy("corpus").agg(
        count("*").cast("int").alias("vocabulary_size"),
        ceil(F.sum("doc_count") / shard_entries).alias("n_shards"),
    )
    vocab_with_stats = lookup_join(vocabulary, corpus_stats, ["corpus"], "left")
    entries = limit_arrow_batch_size(
        join_vocabulary(counts, vocab_with_stats, ["corpus", "term"])
    )
    return (
        entries.withColumn("shard", pmod(xxhash64("doc_id"), col("n_shards")))
        .groupBy(*SHARD_KEY, "n_shards", "n_documents", "vocabulary_size")
        .agg(collect_list(struct("doc_id", "term", "term_count")).alias("entries"))
        .mapInArrow(topic_steps.encode_shards, SHARD_SCHEMA)
    )


def _fit_distributed(shards: DataFrame, settings: TopicSettings) -> DataFrame:
    n_topics = settings.n_topics
    init = partial(topic_steps.starting_model, n_topics=n_topics, seed=settings.seed)
    e_step = partial(
        topic_steps.expected_counts, n_topics=n_topics, tolerance=settings.tolerance
    )
    exchange = _ModelExchange(repartition_if_small(shards), n_topics)
    with exchange.in_place():
        partials = exchange.uses.filter(col("term") != TOTALS_TERM).mapInArrow(
            init, MODEL_SCHEMA
        )
        for iteration in range(1, settings.max_iterations + 1):
            step = partial(e_step, is_first=iteration == 1)
            partials, any_unconverged = exchange.apply(step, partials, MODEL_SCHEMA)
            if iteration > 2 and not any_unconverged:
                break
        return materialize(_merge_partial_models(partials, n_topics), "topic-model")


def _merge_partial_models(partials: DataFrame, n_topics: int) -> DataFrame:
    sums = (F.sum(col("counts")[topic]) for topic in range(n_topics))
    # All shards of a corpus have the same history.
    history = get(collect_set("history"), 0).alias("history")
    return partials.groupBy(MODEL_KEY).agg(
        array(*sums).alias("counts"), F.sum("bound").alias("bound"), history
    )


def _check_range(name: str, value: int, allowed: range) -> None:
    if value not in allowed:
        raise ValueError(
            f"{name} must be from {allowed[0]} to {allowed[-1]}, not {value}"
        )

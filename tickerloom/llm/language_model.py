"""Train an n-gram language model on a full corpus and score texts with it.

The model grows with the corpus, so no task loads all of it. It is stored as a folder of Elias-Fano
tries, sharded by the last context word so that all orders of a prediction are in the same trie. For
very frequent words, longer contexts are spread across shards by a hash of the preceding word. Their
bigrams are aggregated over those shards and stored in pair shards, partitioned by both words.
Discounts are estimated from global counts, so sharding affects scores only through quantisation.
Scoring shuffles the distinct n-grams of each slice of texts to the tasks that memory-map the
matching tries, then groups the responses by slice and sums them per text.

Texts are tokenised on ASCII whitespace, with A to Z lowercased and one end token appended.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    posexplode,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tickerloom.llm import ngram_parcels as parcels
from tickerloom.llm import ngram_trie
from tickerloom.llm.frames import select_id_and_text, shuffle_partitions, text_or_empty
from tickerloom.llm.ngram_parcels import PIECE_TOKENS, RARE_KEY_OFFSET, Vocabulary
from tickerloom.llm.ngram_trie import COUNT_CAP, Counted, Trie
from tickerloom.llm.task_files import (
    create_output_folder,
    memory_map_file,
    publish,
    scratch_folder,
    require_direct_uri,
)
from tickerloom.llm.words import WIDE_SLICE_BYTES, split_lowercase_words, slice_batches
from tickerloom.operators.rows import lookup_join, union_batches
from tickerloom.runtime import materialize, repartition_if_small, write_once

SHARD_TOKENS = 3 << 19
# Minimum fraction of all tokens for a word to be common, which limits the broadcast to 2**21 words.
# Counts of the remaining (rare) words are joined to the shards that request them.
COMMON_WORD_FRACTION = 2.0**-21
NGRAM_BATCH_SIZE = 1 << 20

# Each row holds a shard's counts of counts, a bigram, or a word whose count the shard requests.
SHARD_STATS_SCHEMA = pa.schema(
    dict.fromkeys(("shard", "context", "word", "count"), pa.int64())
    | {"needed": pa.bool_(), "frequencies": pa.list_(pa.int64())}
)


@dataclass(frozen=True)
class LanguageModelConfig:
    """Training settings. N-grams of order 3 or higher seen fewer than `min_count` times are pruned.

    The default prunes nothing; raise it to trade accuracy for a smaller model.
    """

    order: int = 3
    min_count: int = 1
    shard_tokens: int = SHARD_TOKENS
    piece_tokens: int = PIECE_TOKENS
    common_share: float = COMMON_WORD_FRACTION


def train_model(
    docs: DataFrame, folder: str, settings: LanguageModelConfig = LanguageModelConfig()
) -> "LanguageModel":
    """Count all n-grams in `text` and write the model to a new folder accessible to all tasks.

    A null or blank text is a single end token, and duplicate rows are counted each time. Empty
    input produces a model that assigns probability 1 to every text.
    """
    if settings.order < 2:
        raise ValueError("the order must be 2 or more")
    spark = docs.sparkSession
    texts = repartition_if_small(docs).select(text_or_empty().alias("text"))
    partial_counts = texts.mapInArrow(_count_words, "hash bigint, count bigint")
    word_counts = _materialize_to_parquet(
        partial_counts.groupBy("hash").agg(F.sum("count").alias("count")),
        f"{folder}/words",
    )
    vocabulary = _broadcast_vocabulary(spark, folder, settings)
    n_shards = max(
        ceil(_vocabulary_from_broadcast(vocabulary).n_tokens / settings.shard_tokens), 1
    )

    def build_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = _vocabulary_from_broadcast(vocabulary)
        for batch in slice_batches(batches, limit=WIDE_SLICE_BYTES):
            yield parcels.build_count_messages(
                batch["text"], vocab, settings.order, n_shards
            )

    trie_folder = create_output_folder(spark, f"{folder}/tries")
    message_schema = f"shard int, {parcels.ngram_schema(settings.order)}, counts binary"
    messages = texts.mapInArrow(build_messages, message_schema)
    with scratch_folder(spark, folder) as scratch:
        count_shard = partial(
            _count_shard, vocabulary=vocabulary, folder=scratch, settings=settings
        )
        partitioned = messages.repartitionById(n_shards, "shard")
        shard_stats = _materialize_to_parquet(
            partitioned.mapInArrow(count_shard, from_arrow_schema(SHARD_STATS_SCHEMA)),
            f"{scratch}/reports",
        )
        bigrams = _materialize_to_parquet(
            _aggregate_bigrams(shard_stats), f"{scratch}/pairs"
        )
        frequencies, n_bigrams = _compute_counts_of_counts(
            shard_stats, bigrams, settings.order
        )
        discounts = ngram_trie.estimate_discounts(frequencies)
        n_pair_shards = ceil(n_bigrams / settings.piece_tokens)

        shard_inputs = _route_to_shards(
            shard_stats, _smooth_bigrams(bigrams, discounts[0]), n_shards, n_pair_shards
        )
        placeholders = spark.range(n_shards + n_pair_shards).toDF("shard")
        shard_inputs = _with_rare_word_counts(shard_inputs, word_counts).unionByName(
            placeholders, allowMissingColumns=True
        )
        build_shard = partial(
            _build_shard,
            vocabulary=vocabulary,
            counted=scratch,
            folder=trie_folder,
            discounts=discounts,
            n_shards=n_shards,
        )
        partitioned = shard_inputs.repartitionById(
            n_shards + n_pair_shards, col("shard").cast("int")
        )
        manifest = partitioned.mapInArrow(build_shard, "n_bytes long").agg(
            F.sum("n_bytes").alias("n_bytes")
        )
        manifest = manifest.withColumn("n_pair_shards", lit(n_pair_shards))
        settings_struct = struct(
            *(lit(value).alias(name) for name, value in vars(settings).items())
        )
        write_once(
            manifest.withColumn("settings", settings_struct), f"{folder}/manifest"
        )
    return LanguageModel(spark, folder, vocabulary)


class LanguageModel:
    """A model written to `folder` by `train_model`. `n_bytes` is the total size of its tries."""

    def __init__(
        self, spark: SparkSession, folder: str, vocabulary: Broadcast | None = None
    ):
        manifest = spark.read.parquet(f"{folder}/manifest").first()
        self.settings = LanguageModelConfig(**manifest.settings.asDict())
        self._vocabulary = vocabulary or _broadcast_vocabulary(
            spark, folder, self.settings
        )
        self.train_tokens = _vocabulary_from_broadcast(self._vocabulary).n_tokens
        self._tries = require_direct_uri(spark, f"{folder}/tries")
        self._n_shards = max(ceil(self.train_tokens / self.settings.shard_tokens), 1)
        self._n_pair_shards = manifest.n_pair_shards
        self.n_bytes = manifest.n_bytes

    def score(self, docs: DataFrame, n_passes: int = 2) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known` (in-vocabulary), `base_score` and `score` per row.

        `score` is the log10 probability of the whole text under the model, and `base_score` is the
        same under add-half smoothed unigrams. All out-of-vocabulary words are treated as one word.
        A null or blank text is a single end token. Rows are scored independently, even with null or
        duplicate ids, and other columns are ignored. Empty input produces empty output.

        Texts are processed in `n_passes` equal parts. Each part's shuffle files are released before
        the next starts, which reduces peak executor disk usage.
        """
        texts = select_id_and_text(docs)
        pass_id = pmod(xxhash64("doc_id", octet_length("text")), lit(n_passes))
        parts = (self._score(texts.where(pass_id == i)) for i in range(n_passes))
        return union_batches(materialize(part, "scores") for part in parts)

    def _score(self, texts: DataFrame) -> DataFrame:
        vocabulary = self._vocabulary
        order = self.settings.order
        sharding_args = (order, self._n_shards, self._n_pair_shards)

        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            first_slice_id = TaskContext.get().partitionId() << 32
            for slice_id, batch in enumerate(
                slice_batches(batches, limit=WIDE_SLICE_BYTES), first_slice_id
            ):
                yield parcels.build_lookup_requests(
                    batch,
                    slice_id,
                    _vocabulary_from_broadcast(vocabulary),
                    *sharding_args,
                )

        def aggregate_responses(responses: pa.Table) -> pa.Table:
            return parcels.aggregate_scores(
                responses, _vocabulary_from_broadcast(vocabulary)
            )

        # Sort so that a retried task produces the same slices as the original attempt.
        sorted_texts = texts.sortWithinPartitions("doc_id", "text")
        request_schema = f"{parcels.ENVELOPE_SCHEMA}, {parcels.ngram_schema(order)}"
        look_up = partial(_look_up_ngrams, folder=self._tries, order=order)
        requests = self._deal(sorted_texts.mapInArrow(build_requests, request_schema))
        responses = requests.mapInArrow(look_up, parcels.RESPONSE_SCHEMA)
        return responses.groupBy("slice").applyInArrow(
            aggregate_responses, parcels.SCORE_SCHEMA
        )

    def _deal(self, requests: DataFrame) -> DataFrame:
        """Repartition requests by shard, salting when there are too few shards to use all cores."""
        tasks_per_shard = max(round(shuffle_partitions(requests) / self._n_shards), 1)
        partition_id = (
            col("shard") * tasks_per_shard + spark_partition_id() % tasks_per_shard
        )
        n_tasks = (self._n_shards + self._n_pair_shards) * tasks_per_shard
        return requests.withColumn("lane", partition_id).repartitionById(
            n_tasks, "lane"
        )


def perplexity() -> Column:
    """Compute perplexity from the output of `score`, for comparing texts of different lengths."""
    return F.pow(10.0, -col("score") / col("n_tokens"))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, limit=WIDE_SLICE_BYTES):
        hashes, tokens = parcels.encode_with_end_token(
            split_lowercase_words(batch["text"])
        )
        yield pa.record_batch(
            {"hash": hashes.view(np.int64), "count": np.bincount(tokens)}
        )


def _broadcast_vocabulary(
    spark: SparkSession, folder: str, settings: LanguageModelConfig
) -> Broadcast:
    word_counts = spark.read.schema("hash bigint, count bigint").parquet(
        f"{folder}/words"
    )
    n_distinct, n_tokens = word_counts.agg(
        count("*"), coalesce(F.sum("count"), lit(0))
    ).first()
    common = word_counts.where(
        col("count") >= settings.common_share * n_tokens
    ).toArrow()
    common = common.sort_by([("count", "descending"), ("hash", "ascending")])
    hashes = common["hash"].to_numpy().view(np.uint64)
    counts = common["count"].to_numpy()
    ranks = np.argsort(hashes)
    vocab = Vocabulary(
        n_tokens, n_distinct, hashes[ranks], ranks, counts, settings.piece_tokens
    )
    return spark.sparkContext.broadcast(tuple(vocab))


def _vocabulary_from_broadcast(vocabulary: Broadcast) -> Vocabulary:
    """Rebuild the `Vocabulary`, broadcast as a plain tuple as executors may lack this package."""
    return Vocabulary(*vocabulary.value)


def _trie_filename(shard: int) -> str:
    return f"shard-{shard:08d}.trie"


def _counts_filename(shard: int) -> str:
    return f"shard-{shard:08d}.counts"


def _materialize_to_parquet(df: DataFrame, path: str) -> DataFrame:
    write_once(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _count_shard(
    batches: Iterator[pa.RecordBatch],
    vocabulary: Broadcast,
    folder: str,
    settings: LanguageModelConfig,
) -> Iterator[pa.RecordBatch]:
    message_batches = parcels.rebatch_messages(batches, 2 * settings.shard_tokens)
    decoded = (
        parcels.decode_ngram_counts(batch, settings.order) for batch in message_batches
    )
    if first := next(decoded, None):
        ngrams = reduce(parcels.add_grams, decoded, first)
        shard = TaskContext.get().partitionId()
        is_split = _vocabulary_from_broadcast(vocabulary).divided(
            ngrams.keys, settings.order
        )
        shard_counts, frequencies, bigrams = ngram_trie.count_shard(
            ngrams, is_split, settings.min_count
        )
        with publish(folder, _counts_filename(shard)) as file:
            file.write(shard_counts.to_bytes())
        yield _make_stats_batch(shard, frequencies=[frequencies.ravel()])
        yield _make_stats_batch(shard, **bigrams)
        yield _make_stats_batch(shard, word=ngrams.keys[ngrams.keys >= RARE_KEY_OFFSET])


def _make_stats_batch(shard: int, **columns) -> pa.RecordBatch:
    n_rows = len(next(iter(columns.values())))
    columns["shard"] = np.full(n_rows, shard)
    nulls = {field.name: pa.nulls(n_rows, field.type) for field in SHARD_STATS_SCHEMA}
    return pa.record_batch(nulls | columns, schema=SHARD_STATS_SCHEMA)


def _aggregate_bigrams(shard_stats: DataFrame) -> DataFrame:
    """Sum bigram counts for words split across shards, and collect the `shards` that need each."""
    grouped = shard_stats.where("context IS NOT NULL").groupBy("context", "word")
    shards = collect_list(when(col("needed"), col("shard"))).alias("shards")
    return grouped.agg(F.sum("count").alias("count"), shards)


def _compute_counts_of_counts(
    shard_stats: DataFrame, bigrams: DataFrame, order: int
) -> tuple[np.ndarray, int]:
    """Return the global counts of counts (one row per order from 2) and the number of `bigrams`."""
    entries = posexplode("frequencies").alias("at", "times")
    shard_entries = shard_stats.select(entries, lit(0).alias("n"))
    bigram_entries = bigrams.select(least("count", lit(COUNT_CAP)), lit(1), lit(1))
    frequencies = np.zeros((order - 1, COUNT_CAP + 1))
    n_bigrams = 0
    for idx, frequency, n in (
        shard_entries.union(bigram_entries).groupBy("at").sum("times", "n").collect()
    ):
        frequencies.flat[idx], n_bigrams = frequency, n_bigrams + n
    return frequencies, n_bigrams


def _smooth_bigrams(bigrams: DataFrame, discounts: np.ndarray) -> DataFrame:
    """Add each bigram's discounted probability (`share`) and its context's `backoff` weight."""
    discount = lit(discounts.tolist())[least("count", lit(3)).cast("int") - 1]
    context_stats = bigrams.groupBy("context").agg(
        F.sum("count").alias("total"),
        *(count_if(least("count", lit(3)) == n).alias(f"n{n}") for n in (1, 2, 3)),
    )
    discounted_mass = sum(col(f"n{n}") * d for n, d in enumerate(discounts.tolist(), 1))
    return lookup_join(bigrams, context_stats, ["context"]).select(
        *("context", "word", "shards"),
        ((col("count") - discount) / col("total")).alias("share"),
        (discounted_mass / col("total")).alias("backoff"),
    )


def _route_to_shards(
    shard_stats: DataFrame, bigrams: DataFrame, n_shards: int, n_pair_shards: int
) -> DataFrame:
    """Route bigrams to their pair shard and requesting shards; other rows keep their shard."""
    n = max(n_pair_shards, 1)
    pair_shard = n_shards + (col("context") % n + col("word") % n) % n
    routed = bigrams.withColumn(
        "shard", explode(array_append("shards", pair_shard))
    ).drop("shards")
    non_bigrams = shard_stats.where("context IS NULL").select("shard", "word")
    return routed.unionByName(non_bigrams, allowMissingColumns=True)


def _with_rare_word_counts(
    shard_inputs: DataFrame, word_counts: DataFrame
) -> DataFrame:
    """Add the count of each rare `word` as `seen`. Common words bypass the join to avoid skew."""
    join_key = shiftrightunsigned("hash", 2).bitwiseOR(RARE_KEY_OFFSET).alias("word")
    non_singletons = (
        word_counts.where("count > 1")
        .groupBy(join_key)
        .agg(F.sum("count").alias("seen"))
    )
    is_rare = coalesce("word", lit(0)) >= RARE_KEY_OFFSET
    rare = shard_inputs.where(is_rare).join(non_singletons, "word", "left")
    # Most rare words occur once. Omit their counts, since shards default a missing count to 1.
    rare = rare.where("seen IS NOT NULL OR context IS NOT NULL")
    return rare.unionByName(
        shard_inputs.where(~is_rare), allowMissingColumns=True
    ).fillna(1, "seen")


def _build_shard(
    batches: Iterator[pa.RecordBatch],
    vocabulary: Broadcast,
    counted: str,
    folder: str,
    discounts: np.ndarray,
    n_shards: int,
) -> Iterator[pa.RecordBatch]:
    """Write the shard's trie, even if empty, so that a missing file is always a data loss error."""
    shard_inputs = pa.Table.from_batches(list(batches))
    shard = TaskContext.get().partitionId()
    if len(shard_inputs) == 1:
        trie = ngram_trie.empty_trie()  # The shard received only its placeholder row.
    else:
        counts_buffer = (
            memory_map_file(f"{counted}/{_counts_filename(shard)}")
            if shard < n_shards
            else None
        )
        trie = _build_smoothed_trie(
            shard_inputs,
            counts_buffer,
            _vocabulary_from_broadcast(vocabulary),
            discounts,
        )
    with publish(folder, _trie_filename(shard)) as file:
        file.write(trie)
    yield pa.record_batch({"n_bytes": [trie.nbytes]})


def _build_smoothed_trie(
    shard_inputs: pa.Table,
    counted: pa.Buffer | None,
    vocab: Vocabulary,
    discounts: np.ndarray,
) -> np.ndarray:
    """Build a trie from the n-gram counts in `counted`, or a pair shard's trie if it is None."""
    bigrams = shard_inputs.select(
        ["context", "word", "share", "backoff", "seen"]
    ).drop_null()
    bigrams = bigrams.sort_by([("context", "ascending"), ("word", "ascending")])
    context, word, discounted_probs, backoff, word_counts = (
        column.to_numpy() for column in bigrams.columns
    )
    lower_order_probs = vocab.unigrams(word, word_counts)
    bigram_probs = discounted_probs + backoff * lower_order_probs
    if counted is None:
        return ngram_trie.build_pair_trie(
            context, word, backoff, bigram_probs / lower_order_probs
        )
    shard_counts = Counted.from_bytes(counted)
    requested = shard_inputs.select(["word", "seen"]).drop_null()
    rare_counts = np.ones_like(shard_counts.keys)
    rare_counts[np.searchsorted(shard_counts.keys, requested["word"].to_numpy())] = (
        requested["seen"].to_numpy()
    )
    unigram_probs = vocab.unigrams(shard_counts.keys, rare_counts)
    is_split = vocab.divided(shard_counts.keys, len(shard_counts.orders) + 1)
    return ngram_trie.build_trie(
        shard_counts, discounts, unigram_probs, is_split, bigram_probs
    )


def _look_up_ngrams(
    batches: Iterator[pa.RecordBatch], folder: str, order: int
) -> Iterator[pa.RecordBatch]:
    trie = None
    for requests in parcels.rebatch_messages(batches, NGRAM_BATCH_SIZE):
        trie = trie or Trie(
            memory_map_file(f"{folder}/{_trie_filename(requests['shard'][0].as_py())}")
        )
        keys, columns = parcels.decode_ngrams(requests, order)
        word_ids = trie.numbers(keys)
        log_lifts = trie.log_lifts([word_ids.take(column) for column in columns])
        rare_counts = np.where(
            keys >= RARE_KEY_OFFSET, trie.times_seen(word_ids), -1
        ).take(columns[1])
        yield from parcels.build_lookup_responses(
            requests, log_lifts, rare_counts
        ).to_batches()

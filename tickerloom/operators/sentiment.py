"""Rule-based sentiment scores from -1 to 1, following VADER (Hutto and Gilbert, ICWSM 2014).

Text is tokenized on whitespace, and leading and trailing punctuation is stripped from each token.
Each token that the lexicon lists as a `word` has a valence, which is adjusted for all caps and for
boosters and negators in the three preceding tokens. The first "but" down-weights the tokens before
it and up-weights those after it. Exclamation and question marks amplify the sum, which is then
normalized to the output range.

Scoring uses only array expressions on each row's tokens, so it needs no shuffle or Python UDF.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    inline,
    least,
    lit,
    lower,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    replace,
    rint,
    signum,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from tickerloom.functions.columns import (
    ColumnOrName,
    as_column,
    nested_literal,
    evaluate_once,
)
from tickerloom.functions.text import null_to_empty

# Empirical constants from the published method.
CAPITALS_BOOST = 0.733
BOOSTER_DISTANCE_WEIGHTS = (1.0, 0.95, 0.9)
NEGATION_FACTOR = -0.74
BEFORE_BUT, AFTER_BUT = 0.5, 1.5
PER_EXCLAMATION, MOST_EXCLAMATIONS = 0.292, 4
PER_QUESTION, MANY_QUESTIONS = 0.18, 0.96
NORMALIZATION_ALPHA = 15
NEUTRAL_THRESHOLD = 0.05

SCORE_DECIMALS = 4
MAX_INLINE_ENTRIES = 50_000

_TOKEN_EDGE_PATTERN = r"[^\p{IsWhite_Space}\p{Punct}]"
TOKEN_PATTERN = rf"{_TOKEN_EDGE_PATTERN}(?:\P{{IsWhite_Space}}*{_TOKEN_EDGE_PATTERN})?"
LEXICON_ENTRY_TYPE = "struct<valence: double, boost: double, factor: double>"

_BOOST_SQL = " + ".join(
    f"{weight}d * coalesce(get(_entries, i - {offset}).boost, 0d)"
    for offset, weight in enumerate(BOOSTER_DISTANCE_WEIGHTS, 1)
)
_NEGATION_SQL = " * ".join(
    f"coalesce(get(_entries, i - {offset}).factor, 1d)"
    for offset, _ in enumerate(BOOSTER_DISTANCE_WEIGHTS, 1)
)
_IS_ALL_CAPS_SQL = "_tokens[i] = upper(_tokens[i]) AND _tokens[i] != _lowered[i]"
_VALENCE_SUM_SQL = f"""
    aggregate(
        transform(_entries, (entry, i) -> CASE WHEN entry.valence IS NOT NULL THEN
            (entry.valence + sign(entry.valence) * (
                IF(_has_lower AND {_IS_ALL_CAPS_SQL}, {CAPITALS_BOOST}d, 0d) + {_BOOST_SQL}))
            * {_NEGATION_SQL}
            * CASE WHEN _but_at < 0 OR i = _but_at THEN 1d
                   WHEN i < _but_at THEN {BEFORE_BUT}d ELSE {AFTER_BUT}d END
            ELSE 0d END),
        0d, (total, valence) -> total + valence)"""


def with_sentiment(
    df: DataFrame, text: ColumnOrName, lexicon: DataFrame, key: str
) -> DataFrame:
    """Add a `sentiment` score rounded to four decimal places. Null or blank text scores 0.

    `lexicon` has one row per lowercase `token`, with its `valence` and its `kind`: word, booster
    or negator. It is inlined in the query plan if it has at most MAX_INLINE_ENTRIES such rows. A
    larger lexicon is joined on token, which requires `key` to uniquely identify each row of `df`.
    """
    text = null_to_empty(text)
    tokenized = df.withColumn(
        "_tokens", evaluate_once(regexp_extract_all(text, lit(TOKEN_PATTERN), 0))
    )
    tokenized = tokenized.withColumn("_lowered", transform("_tokens", lower))

    entries_df = _lexicon_entries(lexicon)
    lexicon_rows = (
        entries_df.withColumn("hash", F.hash("token"))
        .limit(MAX_INLINE_ENTRIES + 1)
        .collect()
    )
    if len(lexicon_rows) <= MAX_INLINE_ENTRIES:
        entries = _inline_lookup(lexicon_rows)
    else:
        tokenized = _joined_lookup(tokenized, entries_df, key)
        entries = col("_found")

    # A generator evaluates these once per row; plain columns could be recomputed for every token.
    text_features = struct(
        entries.alias("_entries"),
        text.rlike(r"\p{Ll}").alias("_has_lower"),
        expr("int(array_position(_lowered, 'but')) - 1").alias("_but_at"),
    )
    summed = tokenized.select("*", inline(array(text_features)))
    summed = summed.withColumn("_sum", expr(_VALENCE_SUM_SQL))
    amplified = summed.withColumn(
        "_total", evaluate_once(_apply_punctuation_emphasis(col("_sum"), text))
    )
    score = expr(
        f"round(_total / sqrt(_total * _total + {NORMALIZATION_ALPHA}), {SCORE_DECIMALS})"
    )
    return amplified.select(*df.columns, score.alias("sentiment"))


def _lexicon_entries(lexicon: DataFrame) -> DataFrame:
    entry = f"""named_struct(
        'valence', IF(kind = 'word', valence, NULL),
        'boost', IF(kind = 'booster', valence, NULL),
        'factor', IF(kind = 'negator', {NEGATION_FACTOR}d, NULL))"""
    return lexicon.filter("kind != 'plain'").selectExpr("token", f"{entry} AS entry")


def _inline_lookup(lexicon_rows: list[Row]) -> Column:
    # Spark map lookups are linear scans, so hash the entries into many small maps.
    n_buckets = 1 << len(lexicon_rows).bit_length()
    buckets = [{} for _ in range(n_buckets)]
    for token, entry, token_hash in lexicon_rows:
        buckets[token_hash % n_buckets][token] = entry.asDict()
    table = nested_literal(
        [bucket or None for bucket in buckets],
        f"array<map<string, {LEXICON_ENTRY_TYPE}>>",
    )
    return transform(
        "_lowered", lambda token: table[F.hash(token).bitwiseAND(n_buckets - 1)][token]
    )


def _joined_lookup(tokenized: DataFrame, entries: DataFrame, key: str) -> DataFrame:
    sorted_entries = sort_array(collect_list(struct("index", "entry")))
    entries_by_key = (
        tokenized.select(key, posexplode_outer("_lowered").alias("index", "token"))
        .join(entries, "token", "left")
        .groupBy(key)
        .agg(sorted_entries["entry"].alias("_found"))
    )
    return tokenized.join(entries_by_key, key)


def _apply_punctuation_emphasis(total: Column, text: Column) -> Column:
    def count_char(char: str) -> Column:
        return octet_length(text) - octet_length(replace(text, lit(char)))

    n_question_marks = count_char("?")
    emphasis = least(count_char("!"), lit(MOST_EXCLAMATIONS)) * PER_EXCLAMATION + (
        when(n_question_marks < 2, 0.0)
        .when(n_question_marks < 4, n_question_marks * PER_QUESTION)
        .otherwise(MANY_QUESTIONS)
    )
    return when(F.abs(total) < 1e-9, 0.0).otherwise(total + signum(total) * emphasis)


def sentiment_label(score: ColumnOrName = "sentiment") -> Column:
    """Label a score as Positive, Negative or Neutral (-0.05 to 0.05 inclusive)."""
    score = as_column(score)
    return (
        when(score > NEUTRAL_THRESHOLD, "Positive")
        .when(score < -NEUTRAL_THRESHOLD, "Negative")
        .otherwise("Neutral")
    )


def to_fixed_point(score: ColumnOrName = "sentiment") -> Column:
    """Convert a score to integer ten-thousandths so that sums are exact and order-independent."""
    return rint(as_column(score) * 10**SCORE_DECIMALS).cast("long")


def mean_from_fixed_point(fixed_point_sum: Column, count: Column) -> Column:
    return try_divide(fixed_point_sum, count * 10**SCORE_DECIMALS)


def mean_sentiment(score: ColumnOrName = "sentiment") -> Column:
    """Return the mean score as an aggregate expression. Scores that cancel out give exactly 0."""
    return mean_from_fixed_point(F.sum(to_fixed_point(score)), F.count(score))

"""Document-term counts. The vocabulary is kept as a distributed table regardless of its size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    lit,
    octet_length,
    regexp_extract_all,
    row_number,
    sort_array,
    substring_index,
)

from tickerloom.functions.text import terms
from tickerloom.operators.rows import drop_nulls, lookup_join, matching_rows
from tickerloom.runtime import materialize

MIN_DOCUMENTS = 2
MAX_DOCUMENT_PERCENT = 95
MAX_BROADCAST_TERMS = 250_000
MAX_BROADCAST_KEY_BYTES = 100
REPEATED_TERM_PATTERN = r"([^ ]++ )\1*+"


def get_stop_words(lexicon: DataFrame) -> DataFrame:
    return lexicon.filter("is_stop").select(col("token").alias("term"))


def explode_distinct_terms(
    documents: DataFrame, text_col: str, stop_words: DataFrame
) -> DataFrame:
    """Replace `text_col` with one row per distinct `term` in it, excluding stop words."""
    exploded = documents.withColumn("term", explode(array_distinct(terms(text_col))))
    return exploded.drop(text_col).join(stop_words, "term", "left_anti")


def count_terms(
    documents: DataFrame, text_col: str, stop_words: DataFrame
) -> DataFrame:
    """Like `explode_distinct_terms`, but add each term's frequency in the document as `term_count`.

    Each document's terms are sorted, joined into one string and run-length encoded. This avoids
    the shuffle of a groupBy and, unlike higher-order array functions, supports code generation.
    """
    sorted_terms = concat(array_join(sort_array(terms(text_col)), " "), lit(" "))
    run_length = octet_length("_run") / (octet_length("term") + 1)
    return (
        documents.withColumn(
            "_run",
            explode(regexp_extract_all(sorted_terms, lit(REPEATED_TERM_PATTERN), 0)),
        )
        .withColumn("term", substring_index("_run", " ", 1))
        .withColumn("term_count", run_length.cast("int"))
        .drop(text_col, "_run")
        .join(stop_words, "term", "left_anti")
    )


def in_vocabulary(n_documents: Column) -> Column:
    """Check that a term's `doc_count` is neither too low nor too high to distinguish documents."""
    doc_count = col("doc_count")
    return (doc_count >= MIN_DOCUMENTS) & (
        doc_count * 100 <= n_documents * MAX_DOCUMENT_PERCENT
    )


def vocabulary(documents: DataFrame, text_col: str, stop_words: DataFrame) -> DataFrame:
    """Return the terms within the document frequency limits, with their `doc_count`.

    Documents without terms still count towards the total number of documents.
    """
    n_documents = documents.select(count("*")).scalar()
    by_term = explode_distinct_terms(documents, text_col, stop_words).groupBy("term")
    return by_term.agg(count("*").alias("doc_count")).filter(in_vocabulary(n_documents))


def join_vocabulary(
    doc_terms: DataFrame, vocab: DataFrame, keys: list[str]
) -> DataFrame:
    """Join distinct document-term rows to a materialized vocabulary, avoiding skew from hot keys.

    A small vocabulary is broadcast in full. For a larger one, only terms that account for at least
    1/N of all rows are broadcast, as there can be at most N. Only the remaining rows are shuffled.
    """
    key_bytes = octet_length(concat(*keys))
    n_terms, n_bytes, n_doc_terms = vocab.agg(
        count("*"), F.sum(key_bytes), F.sum("doc_count")
    ).first()
    if max(n_terms, (n_bytes or 0) / MAX_BROADCAST_KEY_BYTES) <= MAX_BROADCAST_TERMS:
        return doc_terms.join(broadcast(vocab), keys)
    is_hot = col("doc_count") >= n_doc_terms / MAX_BROADCAST_TERMS
    should_broadcast = is_hot & (key_bytes <= MAX_BROADCAST_KEY_BYTES)
    hot_terms = broadcast(vocab.filter(should_broadcast))
    remaining = lookup_join(
        doc_terms.join(hot_terms, keys, "left_anti"),
        vocab.filter(~should_broadcast),
        keys,
    )
    return doc_terms.join(hot_terms, keys).unionByName(remaining)


def build_document_term_counts(
    documents: DataFrame, key: str, text_col: str, stop_words: DataFrame
) -> DataFrame:
    """Return the term frequency and document frequency for each document and vocabulary term."""
    counts = count_terms(documents.select(key, text_col), text_col, stop_words)
    vocab = materialize(vocabulary(documents, text_col, stop_words), "vocabulary")
    return join_vocabulary(counts, vocab, ["term"]).select(
        key, "term", "term_count", "doc_count"
    )


def get_top_terms(
    documents: DataFrame,
    group_col: str,
    text_col: str,
    stop_words: DataFrame,
    n_words: int = 10,
) -> DataFrame:
    """Rank each group's most frequent terms, using the vocabulary built from all documents."""
    counts = count_terms(
        drop_nulls(documents, group_col).select(group_col, text_col),
        text_col,
        stop_words,
    )
    weights = counts.groupBy(group_col, "term").agg(F.sum("term_count").alias("weight"))
    vocab_weights = matching_rows(
        weights, vocabulary(documents, text_col, stop_words), ["term"]
    )
    return top_terms_by_weight(vocab_weights, [group_col], n_words)


def top_terms_by_weight(
    weights: DataFrame, group_cols: list[str], n_words: int
) -> DataFrame:
    """Keep each group's top terms by weight, adding `word_rank` and space-separated `top_words`.

    Spark limits each task's rows to `n_words` per group before the shuffle.
    """
    by_weight = Window.partitionBy(*group_cols).orderBy(desc("weight"), "term")
    whole_group = by_weight.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        weights.withColumn("word_rank", row_number().over(by_weight))
        .filter(col("word_rank") <= n_words)
        .withColumn(
            "top_words", array_join(collect_list("term").over(whole_group), " ")
        )
    )

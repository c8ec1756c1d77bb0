"""Build prompts and run batch inference with a user-supplied LLM, recording errors per row."""

from collections.abc import Callable, Mapping

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    pandas_udf,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tickerloom.functions.json import json_record
from tickerloom.functions.text import has_text, null_to_empty, strip_code_fences
from tickerloom.functions.vectors import DIMENSIONS
from tickerloom.operators.embedding import QUERY, Encoder, with_embedding
from tickerloom.operators.graph import GRAPH_FIELD, TRIPLE_FIELDS, parse_triples
from tickerloom.operators.search import filter_questions, cosine_top_k
from tickerloom.runtime import materialize, repartition_if_small

Model = Callable[[str], str]
"""Takes a prompt and gives the reply. Runs in tasks, so it must be picklable."""

MAX_TRIPLES = 25
HIT_LIST_COLUMNS = ("chunk_ids", "scores")

ANSWER_PROMPT_PREFIX = (
    "Answer the question at the end from the context, which holds passages of company filings. "
    "If the context is not enough to answer it, say so and do not guess.\n\nContext:\n"
)
SQL_PROMPT_PREFIX = "Write one read-only Spark SQL query over these tables.\n\n"
SQL_PROMPT_SUFFIX = (
    "\n\nTo filter dates, use YEAR(), MONTH(), QUARTER() and WEEK() for calendar periods and "
    "BETWEEN for ranges. Reply with the query and nothing else."
)
TRIPLES_PROMPT_PREFIX = (
    "List up to {limit} facts that the report section below states about companies, units and "
    'products. Reply with one JSON object. Its key "{field}" holds a list of objects with the '
    "string fields {fields}.\n\nSection:\n"
)


def with_model_reply(df: DataFrame, model: Model | None, output_col: str) -> DataFrame:
    """Add the model's reply to each `prompt` as `output_col`, and `error` if the call failed.

    If `model` is None, both are null, leaving the prompts for inspection or later use. Every
    action on the result calls the model again, so write it out before reusing it.
    """
    if model is None:
        null_string = lit(None).cast("string")
        return df.withColumns({output_col: null_string, "error": null_string})

    def try_call_model(prompt: str) -> tuple[str | None, str | None]:
        try:
            reply = model(prompt)
        except Exception as exc:
            return None, f"{type(exc).__name__}: {exc}"
        return (
            (reply, None)
            if isinstance(reply, str)
            else (None, "the model gave no text")
        )

    @pandas_udf("reply string, error string")
    def call_model(prompts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(try_call_model, prompts), columns=["reply", "error"])

    results = repartition_if_small(df).withColumn(
        "_call", call_model.asNondeterministic()("prompt")
    )
    return results.select(
        *df.columns, col("_call.reply").alias(output_col), "_call.error"
    )


def build_retrieval_context(hits: DataFrame) -> DataFrame:
    """Aggregate each question's hits into `chunk_ids`, `scores` and `context`, in rank order."""
    ranked = sort_array(
        collect_list(struct("hit_rank", "chunk_id", "score", "chunk_text"))
    )
    return hits.groupBy("query_id").agg(
        ranked["chunk_id"].alias("chunk_ids"),
        ranked["score"].alias("scores"),
        array_join(ranked["chunk_text"], "\n", "").alias("context"),
    )


def ask(
    questions: DataFrame,
    collection: DataFrame,
    encoder: Encoder | None = None,
    model: Model | None = None,
    dim: int = DIMENSIONS,
) -> DataFrame:
    """Embed rows of `query_id`, `question` and `top_k`, and pass them to `answer_questions`.

    Only the questions are embedded; `encoder` must be the one used for the collection's vectors.
    """
    return answer_questions(
        embed_questions(questions, encoder, dim), collection, model, dim
    )


def embed_questions(
    questions: DataFrame, encoder: Encoder | None, dim: int
) -> DataFrame:
    """Embed the non-blank questions, materializing the result so each is encoded only once."""
    non_blank = questions.where(has_text("question")).select(
        "query_id", "question", "top_k"
    )
    return materialize(
        with_embedding(non_blank, "question", QUERY, encoder, dim), "questions"
    )


def answer_questions(
    questions: DataFrame,
    chunks: DataFrame,
    model: Model | None = None,
    dim: int = DIMENSIONS,
) -> DataFrame:
    """Retrieve the top-k chunks, build a prompt and generate an answer per non-blank question."""
    questions = questions.where(has_text("question"))
    return answer_from_hits(
        questions, cosine_top_k(questions, chunks, ["chunk_text"], dim), model
    )


def answer_from_hits(
    questions: DataFrame, hits: DataFrame, model: Model | None = None
) -> DataFrame:
    """Answer questions using `hits` from any search method. The hits must include `chunk_text`."""
    contexts = build_retrieval_context(hits)
    context = null_to_empty("context")
    prompt = concat(
        lit(ANSWER_PROMPT_PREFIX), context, lit("\n\nQuestion:\n"), "question"
    )
    prompts = questions.join(contexts, "query_id", "left").select(
        "query_id",
        coalesce(array_size("scores"), lit(0)).alias("n_hits"),
        *(coalesce(column, array()).alias(column) for column in HIT_LIST_COLUMNS),
        context.alias("context"),
        prompt.alias("prompt"),
    )
    # Materialize so the size is known and the slow model calls can be spread across all cores.
    return with_model_reply(
        materialize(prompts, "prompts") if model else prompts, model, "answer"
    )


def build_sql_prompts(
    questions: DataFrame, tables: Mapping[str, StructType]
) -> DataFrame:
    """Build a text-to-SQL prompt for each data question, including the schemas of `tables`."""
    schema_text = "".join(
        f"{name}({', '.join(f'{c.name} {c.dataType.simpleString().upper()}' for c in schema)})\n"
        for name, schema in tables.items()
    )
    prefix = f"{SQL_PROMPT_PREFIX}{schema_text}\nQuestion:\n"
    prompt = concat(lit(prefix), "question", lit(SQL_PROMPT_SUFFIX))
    return filter_questions(questions, "sql").select(
        "query_id", "question", prompt.alias("prompt")
    )


def extract_triples(
    sections: DataFrame, model: Model, limit: int = MAX_TRIPLES
) -> DataFrame:
    """Send each non-blank section to the model in full and keep the first `limit` triples.

    `graph_reply` holds them as the JSON that `triples_to_edges` expects. If the call fails or the
    reply is malformed, it is null and `error` holds the reason.
    """
    fields = ", ".join(TRIPLE_FIELDS)
    prefix = TRIPLES_PROMPT_PREFIX.format(limit=limit, field=GRAPH_FIELD, fields=fields)
    prompts = sections.where(has_text("mda_text")).select(
        "section_id",
        "ticker",
        "filing_year",
        concat(lit(prefix), "mda_text").alias("prompt"),
    )
    triples = F.slice(parse_triples(strip_code_fences("reply", "json")), 1, limit)
    parsed = with_model_reply(prompts, model, "reply").withColumn(GRAPH_FIELD, triples)
    is_valid = col(GRAPH_FIELD).isNotNull()
    return parsed.select(
        "section_id",
        "ticker",
        "filing_year",
        array_size(GRAPH_FIELD).alias("n_triples"),
        when(is_valid, json_record(GRAPH_FIELD)).alias("graph_reply"),
        coalesce("error", when(~is_valid, "the reply is not a graph in JSON")).alias(
            "error"
        ),
    )

import json
from collections import defaultdict

from tests.odd_tables import make_graph_json
from tests.support import frame, rows, sql_rows
from tickerloom.operators.generation import extract_triples, with_model_reply
from tickerloom.operators.graph import triples_to_edges
from tickerloom.plans import search, statements
from tickerloom.plans.context import HAS_QUESTION_SQL
from tickerloom.sources import schemas


def questions_for(data_dir: str, app: str) -> list[tuple]:
    query = f"SELECT query_id, question FROM questions WHERE app = '{app}' AND {HAS_QUESTION_SQL}"
    return sql_rows(data_dir, query)


def test_prompts_contain_context_followed_by_question(spark, data_dir):
    passages = defaultdict(list)
    for query_id, *_, text, _ in sql_rows(data_dir, search.CLOSEST_PASSAGES_SQL):
        passages[query_id].append(text or "")
    result = rows(search.answer_questions(spark, data_dir))
    for row, (query_id, question) in zip(
        result, questions_for(data_dir, "search"), strict=True
    ):
        context = "\n".join(passages[query_id])
        assert row[:3] == (query_id, len(passages[query_id]), context)
        assert row[3].endswith(f"Context:\n{context}\n\nQuestion:\n{question}")
        assert row[4:] == (None, None)


def test_failed_model_call_does_not_affect_other_rows(spark, odd_dir):
    def fake_model(prompt):
        if "braces" in prompt:
            raise TimeoutError("too slow")
        return None if "Zero" in prompt else prompt[-5:]

    answers_df = search.answer_questions(spark, odd_dir, fake_model)
    result = rows(answers_df.select("query_id", "answer", "error"))
    assert result[:4] == [
        (1, "text?", None),
        (2, None, "TimeoutError: too slow"),
        (3, "gone?", None),
        (4, None, "the model gave no text"),
    ]


def test_model_is_called_once_per_prompt(spark):
    call_count = spark.sparkContext.accumulator(0)

    def fake_model(prompt):
        call_count.add(1)
        return prompt

    responses_df = with_model_reply(
        frame(spark, "prompt string", [("a",), ("b",)]), fake_model, "reply"
    )
    assert (
        len(responses_df.filter("error IS NULL AND reply > ''").collect())
        == call_count.value
        == 2
    )


def test_sql_prompts_contain_schema_question_and_instructions_in_order(spark, data_dir):
    result = rows(statements.sql_prompts(spark, data_dir))
    assert [row[:2] for row in result] == questions_for(data_dir, "sql")
    for _, question, prompt in result:
        schema, _, instructions = prompt.partition(f"Question:\n{question}")
        assert (
            "prices_daily(ticker STRING, trade_date DATE, close_price DOUBLE, volume"
            in schema
        )
        assert "filings(ticker STRING, filing_year INT, mda_text STRING)" in schema
        assert all(
            keyword in instructions
            for keyword in ("YEAR", "MONTH", "QUARTER", "WEEK", "BETWEEN")
        )


def test_generated_sql_is_cleaned_executed_and_reported(spark, odd_dir):
    def fake_model(prompt):
        # These responses are synthetic test data.
        if "Unanswered" in prompt:
            raise ConnectionError("no route")
        return (
            "DROP TABLE filings"
            if "Drop it" in prompt
            else "```sql\nTABLE filings\n```"
        )

    executed_row, rejected_row, model_error_row = rows(
        statements.generate_sql(spark, odd_dir, fake_model)
    )
    assert executed_row == (
        8,
        "TABLE filings",
        "ok",
        9,
        ",".join(schemas.FILINGS.names),
        None,
    )
    assert (
        rejected_row[:5] == (9, "DROP TABLE filings", "error", None, None)
        and rejected_row[5]
    )
    assert model_error_row == (
        11,
        None,
        "error",
        None,
        None,
        "ConnectionError: no route",
    )


def test_extracted_triples_are_validated_and_limited(spark):
    # The fake model echoes the section text, so each text doubles as a synthetic response.
    oversized_graph = make_graph_json(
        ("a", None, "b"), *((f"n{n}", "links", f"n{n + 1}") for n in range(40))
    )
    texts = [
        f"```json\n{oversized_graph}\n```",
        make_graph_json(),
        "No JSON here.",
        " ",
        None,
    ]
    sections_df = frame(
        spark, schemas.FILINGS, [(n, "A", 2024, t, None) for n, t in enumerate(texts)]
    )
    triples_df = extract_triples(
        sections_df, lambda prompt: prompt.partition("Section:\n")[2]
    )

    truncated, empty, non_json = (row[3:] for row in rows(triples_df))
    assert (
        truncated[0] == 25
        and json.loads(truncated[1])["knowledge_graph"][0]["entity1"] == "n0"
    )
    assert empty == (0, '{"knowledge_graph":[]}', None)
    assert non_json == (None, None, "the reply is not a graph in JSON")
    assert triples_to_edges(triples_df).count() == 25

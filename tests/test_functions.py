import json
import math
import sys
import time
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import array_size, struct, transform

from tests.brute_force import extract_terms
from tests.support import frame, session_settings
from tickerloom.functions import dates, text
from tickerloom.functions.columns import is_finite
from tickerloom.functions.dates import TimeRange
from tickerloom.functions.json import (
    is_json_object,
    json_integer,
    parse_json_array,
    json_record,
    json_string,
)


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each input to its expected value."""

    def assert_outputs(column_fn, input_type: str, cases: list[tuple]) -> None:
        input_df = frame(spark, f"value {input_type}", [(value,) for value, _ in cases])
        outputs = input_df.select(column_fn("value")).toArrow().column(0).to_pylist()
        assert outputs == [expected for _, expected in cases]

    return assert_outputs


def test_is_finite(check):
    cases = [
        (0.0, True),
        (-1e308, True),
        (math.nan, False),
        (-math.inf, False),
        (None, None),
    ]
    check(is_finite, "double", cases)


def test_trailing_range_starts_at_midnight_and_has_no_upper_bound(check):
    time_range = TimeRange.trailing(datetime(2024, 3, 15, 12), 7)
    cases = [(datetime(2024, 3, 7, 23, 59), False), (datetime(2024, 3, 8), True)]
    check(time_range.contains, "timestamp_ntz", [*cases, (datetime(2030, 1, 1), True)])
    check(
        time_range.contains,
        "date",
        [(date(2024, 3, 7), False), (date(2024, 3, 8), True)],
    )


def test_rejects_inverted_bounds_and_timezone_aware_datetimes(spark):
    with pytest.raises(ValueError):
        TimeRange.days_back(datetime(2024, 1, 1), near_days=9, far_days=1)
    with pytest.raises(ValueError):
        dates.clock_literal(datetime(2024, 1, 1, tzinfo=UTC))


def test_epoch_conversions(check):
    max_timestamp = datetime(9999, 12, 31, 23, 59, 59)
    cases = [
        (0, datetime(1970, 1, 1)),
        (253402300799, max_timestamp),
        (-1, None),
        (2**62, None),
    ]
    check(dates.epoch_to_time, "bigint", cases)
    check(dates.year_to_epoch_ns, "int", [(2021, 1609459200000000000), (None, None)])


def test_exchange_time_around_daylight_saving_changes(check):
    cases = [
        (datetime(2021, 1, 4, 16), datetime(2021, 1, 4, 21)),
        (datetime(2021, 7, 1, 16), datetime(2021, 7, 1, 20)),
        (datetime(2021, 3, 14, 2, 30), datetime(2021, 3, 14, 7, 30)),
        (datetime(2021, 11, 7, 1, 30), datetime(2021, 11, 7, 5, 30)),
    ]
    check(dates.exchange_time_to_utc, "timestamp_ntz", cases)


def test_iso_weeks_span_year_boundary(check):
    new_year = date(2021, 1, 1)
    check(
        lambda day: dates.period_start(day, "week"),
        "date",
        [(new_year, date(2020, 12, 28))],
    )
    check(lambda day: dates.period_number(day, "week"), "date", [(new_year, 53)])
    check(dates.forecast_date, "date", [(date(2024, 3, 15), date(2024, 3, 16))])


def test_whitespace_matches_unicode_definition(check):
    spaces = {chr(code) for code in range(sys.maxunicode) if chr(code).isspace()}
    assert set(text.WHITE_SPACE) == spaces - set("\x1c\x1d\x1e\x1f")
    check(
        text.has_text, "string", [(text.WHITE_SPACE, False), ("", False), (" . ", True)]
    )


def test_tokenization_matches_in_spark_and_python(check):
    samples = ["Don't re-RUN x_1 a 速報 Été 3½", "📈", "", None]
    assert extract_terms(samples[0]) == ["don", "re", "run", "x_1", "速報", "été", "3½"]
    check(text.terms, "string", [(sample, extract_terms(sample)) for sample in samples])


def test_strip_code_fences(check):
    cases = [
        ("```sql\nSELECT 1\n```\xa0", "SELECT 1"),
        ("```SQL x```", "SQL x"),
        (None, None),
    ]
    check(text.strip_code_fences, "string", cases)


def test_item_section(check):
    filing_text = (
        "Item 7. Review\nItem 7A. Risks\nItem 7. Review\nLonger.\nItem 7A. Risks\nFew."
    )
    cases = [
        (filing_text, "Item 7. Review\nLonger.\n"),
        ("Item 7. ab\nItem 7. cd\n", "Item 7. ab\n"),
        ("x\n  iTEM\t7.\r\nsee Item 8. here", "  iTEM\t7.\r\nsee Item 8. here"),
        ("Item 7 without a period\nItem 07.\nItem7.", None),
        (None, None),
    ]
    check(text.item_section, "string", cases)
    item_7a_cases = [(filing_text, "Item 7A. Risks\nFew.")]
    check(lambda body: text.item_section(body, "7a"), "string", item_7a_cases)


def test_item_section_does_not_truncate_large_sections(check):
    section = "Item 7. Review\n" + "A line of text.\n" * 200_000
    check(text.item_section, "string", [(section + "Item 8. Notes", section)])


def test_clean_filing_text(check):
    cases = [
        ("R&amp;D\n \n##TABLE_STARTx##TABLE_END", "R&D\nx"),
        ("&amp;lt; R&D &reg &#146;", "&lt; R&D ® ’"),
        ("a \r\n&nbsp;\r\n\n b", "a \r\n b"),
        ("##TABLE_##TABLE_ENDSTART &#35;#TABLE_END", "##TABLE_START "),
        (
            "&#" + "0" * 5000 + "65; &#" + "9" * 5000 + ";",
            "A \N{REPLACEMENT CHARACTER}",
        ),
        ("&#11;&#x7f &#0;&#38;lt;", "\x0b\x7f \N{REPLACEMENT CHARACTER}&lt;"),
        ("", ""),
        (None, None),
    ]
    check(text.clean_filing_text, "string", cases)


def test_parse_json_array_accepts_only_well_formed_arrays(check):
    # Synthetic responses, deliberately malformed.
    malformed = [
        "[1",
        "[1] x",
        "[1],[2]",
        "[1]]",
        "[1,]",
        "['a']",
        "[NaN]",
        '"[1]"',
        "{}",
        "",
    ]
    cases = [(" [1, null, {}]\n", 3), ("[]", 0), ('[{"a": 1, "a": 2}]', 1)]
    cases += [(response, None) for response in [*malformed, None]]
    check(
        lambda response: array_size(parse_json_array(response, ["a"])), "string", cases
    )


@pytest.mark.parametrize("allowed", [False, True])
def test_duplicate_json_keys_use_last_value_regardless_of_session_config(
    spark, check, allowed
):
    responses = [
        '[{"t": "a", "thumb": {"w": 1, "w": 2}}, {"t": "b", "w": [{"w": 3}]}]',
        r'[{"t": "{\"t\": }", "u": {"t": 0}, "t" : "é:", "T": 1}, "t", {"": 1, "": null}]',
        '[{"n": "1", "n": 2, "t": "x", "t": null}, {"n": 3, "n": "4", "t": "~"}, null, 5, [], {}]',
        r'[{"t": [{"n": 1, "n": 2}], "n": 7}, [{"n": 1, "n": 1}], "{\"n\": 1}", {"n":1, "n":1.0}]',
        r'[{"t": 1, "t": "\\\" $1 😀\n"}, {"t": "\\", "n": -9007199254740993}]',
    ]

    def extract_in_python(element: object) -> dict:
        t, n = (element.get(key) if isinstance(element, dict) else None for key in "tn")
        fields = {
            "t": t if type(t) is str else None,
            "n": n if type(n) is int else None,
        }
        return {"is_object": isinstance(element, dict), **fields}

    def extract_in_spark(element):
        fields = json_string(element, "t").alias("t"), json_integer(element, "n").alias(
            "n"
        )
        return struct(is_json_object(element).alias("is_object"), *fields)

    cases = [
        (response, [*map(extract_in_python, json.loads(response))])
        for response in responses
    ]
    # Synthetic responses that contain a duplicate key and are also deliberately malformed.
    suffixes = [
        "",
        "] x",
        "],[]",
        ",]",
        ",'a']",
        ",NaN]",
        ',{"b": "\t"}]',
        r',{"b": "\x"}]',
        ",01]",
    ]
    cases += [('[{"a": 1, "a": 2}' + suffix, None) for suffix in suffixes]
    nested_cases = [
        (f'{{"list": [1], "list": {response}}}', expected)
        for response, expected in cases
    ]
    nested_cases += [
        ('{"list": [], "list": "[]"}', None),
        ('[{"list": [], "list": []}]', None),
    ]
    with session_settings(spark, {"spark.sql.variant.allowDuplicateKeys": allowed}):
        check(
            lambda response: transform(
                parse_json_array(response, ["t", "n"]), extract_in_spark
            ),
            "string",
            cases,
        )
        check(
            lambda r: transform(
                parse_json_array(r, ["t", "n"], "list"), extract_in_spark
            ),
            "string",
            nested_cases,
        )


def test_large_response_with_duplicate_key_parses_in_linear_time(spark):
    def measure_parse_seconds(n_elements: int) -> float:
        titles = [
            f"Headline number {n} of a very long reply" for n in range(n_elements)
        ]
        response = json.dumps([{"t": title} for title in titles]).replace(
            "{", '{"t": 0, ', 1
        )
        titles_col = transform(
            parse_json_array("reply", ["t"]), lambda element: json_string(element, "t")
        )
        start = time.perf_counter()
        assert (
            frame(spark, "reply string", [(response,)]).select(titles_col).first()[0]
            == titles
        )
        return time.perf_counter() - start

    assert 20 * measure_parse_seconds(10_000) > measure_parse_seconds(80_000)


def test_json_record_preserves_nulls(spark):
    record = (
        frame(spark, "a string, b int", [('"é', None)])
        .select(json_record("a", "b"))
        .first()
    )
    assert json.loads(record[0]) == {"a": '"é', "b": None}

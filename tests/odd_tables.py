"""Small synthetic versions of all input tables, with deliberate edge-case rows for testing."""

import json
import math
import random
from datetime import date, datetime, timedelta

NAN, INF = math.nan, math.inf
FETCHED_AT = datetime(2024, 12, 10, 2)
LEAP_DAY_EVE = datetime(2024, 2, 28, 23, 30)
DEC_9_EPOCH_SECONDS = 1_733_745_600  # 2024-12-09 12:00 UTC


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def vector(*leading: float) -> list[float]:
    return [*leading, *[0.0] * (768 - len(leading))]


def article(
    epoch_seconds, title, link="https://example.com/a", publisher="Wire"
) -> dict:
    return {
        "providerPublishTime": epoch_seconds,
        "title": title,
        "link": link,
        "publisher": publisher,
    }


def report(review: str) -> str:
    return (
        f"Item 1. Business\nWidgets.\nItem 7. Review\n{review}\nItem 7A. Risks\nMany.\n"
    )


def make_graph_json(*triples) -> str:
    fields = ("entity1", "relationship", "entity2")
    items = [
        dict(zip(fields, item)) if isinstance(item, tuple) else item for item in triples
    ]
    return json.dumps({"knowledge_graph": items})


def walk(ticker: str, start_date: date, days: int, seed: int) -> list[tuple]:
    rng, close, prices = random.Random(seed), 50.0, []
    for day in range(days):
        close *= 1 + rng.gauss(0, 0.02)
        prices.append(
            (
                ticker,
                start_date + timedelta(days=day),
                round(close, 3),
                rng.randrange(10**6),
            )
        )
    return prices


UNIVERSE = [
    ("AAA", "cloud"),
    ("AAA", "cloud"),
    ("AAA", "chip"),
    ("BBB", None),
    ("CCC", "chip"),
    ("FLAT", "energy"),
    ("IDLE", "energy"),
    (None, "chip"),
]

LEXICON = [
    ("good", 2.0, "word", False),
    ("bad", -2.0, "word", False),
    ("naïve", -1.4, "word", False),
    ("best-ever", 2.2, "word", False),
    ("meh", 0.0, "word", False),
    ("modest", 0.1, "word", False),
    ("very", 0.293, "booster", True),
    ("barely", -0.293, "booster", False),
    ("not", 0.0, "negator", True),
    ("isn't", 0.0, "negator", False),
    ("but", 0.0, "plain", True),
    ("the", 0.0, "plain", True),
]

PRICE_FEED = [
    (40, "AAA", at("2024-12-09 00:00"), 11.0, 100, FETCHED_AT),
    (3, "AAA", at("2024-12-09 16:00"), 12.0, 2**40, FETCHED_AT),
    (41, "AAA", at("2024-12-09 00:00"), 13.0, 100, FETCHED_AT),
    (1, "AAA", at("2024-12-06 00:00"), NAN, 100, FETCHED_AT),
    (2, "AAA", at("2024-12-06 00:00"), 14.0, None, FETCHED_AT),
    (5, "AAA", at("2024-12-06 00:00"), 15.0, 0, FETCHED_AT),
    (6, "AAA", at("2024-12-03 00:00"), 16.0, 1, FETCHED_AT),
    (7, "AAA", at("2024-12-02 23:59:59.999999"), 17.0, 1, FETCHED_AT),
    (8, "AAA", at("2031-01-01 00:00"), 18.0, 1, FETCHED_AT),
    (9, "aaa", at("2024-12-09 00:00"), 19.0, 1, FETCHED_AT),
    (10, "AAA ", at("2024-12-09 00:00"), -1.0, 1, FETCHED_AT),
    (11, None, at("2024-12-09 00:00"), 1.0, 1, FETCHED_AT),
    (12, "BBB", None, None, None, FETCHED_AT),
    (13, "BBB", at("2024-12-09 00:00"), INF, 1, FETCHED_AT),
    (14, "BBB", at("2024-12-05 00:00"), -INF, None, FETCHED_AT),
    (15, "BBB", at("2024-12-04 00:00"), 20.0, 5, FETCHED_AT),
    (16, "BBB", at("2024-06-13 00:00"), 21.0, 5, FETCHED_AT),
    (17, "BBB", at("2018-01-16 00:00"), 22.0, 5, FETCHED_AT),
    (18, "BBB", at("2018-01-15 23:59"), 23.0, 5, FETCHED_AT),
    (19, "CCC", at("2021-03-14 02:30"), 24.0, 5, FETCHED_AT),
    (20, "CCC", at("2021-11-07 01:30"), 25.0, 5, FETCHED_AT),
    (21, "CCC", at("2021-12-11 00:00"), 26.0, 5, at("2021-12-18 23:00")),
    (22, "CCC", at("2018-12-12 00:00"), 27.0, 5, at("2018-12-20 00:00")),
    (23, "", at("2024-12-10 00:00"), 0.0, 5, FETCHED_AT),
]

PRICES_DAILY = [
    *walk("AAA", date(2022, 11, 1), 500, seed=1),
    *walk("CCC", date(2019, 12, 20), 400, seed=2),
    *walk("SHORT", date(2024, 1, 1), 12, seed=3),
    *[("FLAT", date(2023, 12, 1) + timedelta(days=day), 7.0, 9) for day in range(60)],
    ("AAA", date(2024, 12, 3), None, None),
    ("AAA", date(2024, 3, 1), 99.0, None),
    ("AAA", date(2024, 3, 1), 99.0, None),
    ("BBB", date(2021, 1, 1), 0.0, 2**40),
    ("BBB", date(2024, 3, 1), 5.0, 2**40),
    ("BBB", None, 5.0, 1),
    ("VOID", date(2024, 3, 1), None, None),
    (None, date(2021, 3, 1), 5.0, 1),
]

NEWS_FEED = [
    (
        1,
        "AAA",
        FETCHED_AT,
        json.dumps(
            [
                article(DEC_9_EPOCH_SECONDS, "Stored"),
                article(DEC_9_EPOCH_SECONDS, 'It\'s "new" é'),
            ]
        ),
    ),
    (
        2,
        "AAA",
        FETCHED_AT,
        json.dumps(
            [article(DEC_9_EPOCH_SECONDS, 'It\'s "new" é', "later"), {"title": "x"}]
        ),
    ),
    (
        3,
        "BBB",
        FETCHED_AT,
        json.dumps(
            [None, 5, "text", [1], {"providerPublishTime": DEC_9_EPOCH_SECONDS}]
        ),
    ),
    (
        4,
        "BBB",
        FETCHED_AT,
        json.dumps(
            [
                article(t, "t")
                for t in (str(DEC_9_EPOCH_SECONDS), DEC_9_EPOCH_SECONDS + 0.0, True, -1)
            ]
        ),
    ),
    (
        5,
        "BBB",
        FETCHED_AT,
        json.dumps(
            [article(t, "t") for t in (DEC_9_EPOCH_SECONDS * 1000, 10**30, None, [1])]
        ),
    ),
    (
        6,
        "CCC",
        FETCHED_AT,
        json.dumps([article(t, None) for t in (0, 1513044899, 1513044900)]),
    ),
    (
        7,
        "CCC",
        FETCHED_AT,
        json.dumps(
            [json.dumps(article(DEC_9_EPOCH_SECONDS, "An object inside a string"))]
        ),
    ),
    (
        8,
        "CCC",
        FETCHED_AT,
        json.dumps([article(253402300799, " 📈\n"), article(253402300800, "t")]),
    ),
    (
        9,
        "ZZZ",
        FETCHED_AT,
        " " + json.dumps([article(DEC_9_EPOCH_SECONDS, "Untracked")]) + "\n",
    ),
    (10, None, FETCHED_AT, json.dumps([article(DEC_9_EPOCH_SECONDS, "No ticker"), 5])),
    (11, "AAA", FETCHED_AT, json.dumps([article(DEC_9_EPOCH_SECONDS, "Cut off")])[:-1]),
    (
        12,
        "AAA",
        FETCHED_AT,
        json.dumps([article(DEC_9_EPOCH_SECONDS, "Trailing text")]) + " x",
    ),
    (
        13,
        "AAA",
        FETCHED_AT,
        json.dumps([article(DEC_9_EPOCH_SECONDS, "Two lists")]) + ",[]",
    ),
    (
        14,
        "AAA",
        FETCHED_AT,
        json.dumps([article(DEC_9_EPOCH_SECONDS, "Extra bracket")]) + "]",
    ),
    (15, "AAA", FETCHED_AT, str([article(DEC_9_EPOCH_SECONDS, "Single quotes")])),
    (16, "AAA", FETCHED_AT, json.dumps(article(DEC_9_EPOCH_SECONDS, "Not a list"))),
    (17, "AAA", FETCHED_AT, "[]"),
    (18, "AAA", FETCHED_AT, ""),
    (19, "AAA", FETCHED_AT, None),
    (20, "AAA", FETCHED_AT, "null"),
    (
        21,
        "AAA",
        FETCHED_AT,
        json.dumps(
            [{**article(DEC_9_EPOCH_SECONDS, "Nested"), "more": {"title": "Inner"}}]
        ),
    ),
]

TITLES = [
    "good",
    "not good",
    "Very GOOD quarter!!",
    "VERY GOOD QUARTER",
    "good sales but bad margins, but good outlook",
    "Is it bad??",
    "bad?????!!!!!!",
    "barely - modest",
    "not, isn't very (good)",
    "good bad!",
    "meh!!! very MEH",
    "Best-ever\xa0NAÏVE\u2003good\tsales",
    "“good” sales… the 速報 x_1 sales",
    "  ",
    "",
    None,
]
NEWS = [
    *[
        (
            100 + n,
            "AAA" if n % 4 else "BBB",
            LEAP_DAY_EVE + timedelta(hours=7 * n),
            t,
            "",
            "",
        )
        for n, t in enumerate(TITLES)
    ],
    (1, "AAA", at("2024-12-09 12:00"), "Stored", "old", "Wire"),
    (2, "AAA", at("2024-12-09 12:00"), "Stored", "old", "Wire"),
    (3, "BBB", at("2024-12-09 12:00"), None, None, None),
    (4, "All", at("2024-03-01 00:00"), "good 速報", None, None),
    (5, None, at("2024-03-01 00:00"), "bad quarter", None, None),
    (6, "AAA", None, "good quarter", None, None),
    (7, None, None, None, None, None),
    (8, "FLAT", at("2024-01-02 09:00"), "good", None, None),
    (9, "FLAT", at("2024-01-03 09:00"), "bad", None, None),
]

FILING_FEED = [
    (1, "AAA", "10-K", date(2023, 2, 1), report("Stored already.")),
    (2, "AAA", "10-K", date(2024, 2, 1), report("An early good report.")),
    (
        3,
        "AAA",
        "10-K",
        date(2024, 9, 1),
        report("R&amp;D\n &nbsp;\n##TABLE_STARTbad##TABLE_END"),
    ),
    (4, "AAA", "10-K/A", date(2024, 10, 1), report("An amendment.")),
    (
        5,
        "BBB",
        "10-K",
        date(2018, 1, 1),
        "Item 7. Review\nItem 8. Notes\n" + report("Very good."),
    ),
    (6, "BBB", "10-K", date(2020, 5, 1), report("Superseded.")),
    (
        7,
        "BBB",
        "10-K",
        date(2020, 5, 1),
        "See Item 7. in the middle of a line.\nItem 7A. Risks",
    ),
    (
        8,
        "CCC",
        "10-K",
        date(2021, 5, 1),
        "\t ITEM\xa07.\r\ngood\rItem 8. no\r\nitem 10b.\r\n",
    ),
    (
        9,
        "CCC",
        "10-K",
        date(2017, 12, 31),
        "Item 7. 📈📈\nItem 7. ab\nItem 17. x\nItem 70. y",
    ),
    (10, "CCC", "10-K", None, report("Undated.")),
    (11, "FLAT", "10-K", None, "Item 7."),
    (12, "FLAT", "10-k", date(2022, 1, 1), report("Wrong case.")),
    (
        13,
        "ZZZ",
        "10-K",
        date(2022, 1, 1),
        report("&amp;lt; &#146; &reg &#x41; R&D &bogus;"),
    ),
    (14, None, "10-K", date(2022, 1, 1), report("No ticker.")),
    (15, "IDLE", "10-K", date(2022, 1, 1), None),
    (16, "IDLE", None, None, ""),
]

LONG_REVIEW = "Not\ngood. " * 60 + "But very GOOD!"
FILINGS = [
    (
        7,
        "AAA",
        2023,
        "A later, bad text.",
        make_graph_json(("a", "owns", "b"), ("a", "sold", "b")),
    ),
    (2, "AAA", 2023, LONG_REVIEW, make_graph_json(("b", "r", "a"), ("c", "r", "c"))),
    (
        3,
        "AAA",
        2022,
        None,
        make_graph_json(None, 1, ("x", None, "y"), ("x", "r", 5), ('é"', "", "b ")),
    ),
    (
        4,
        "BBB",
        2021,
        "📈" * 700 + "\xa0end\n\n" + "word " * 200,
        make_graph_json(("b ", "r", "d"))[:-2],
    ),
    (5, "BBB", 2024, " \xa0\n", '{"knowledge_graph": {"entity1": "p"}}'),
    (
        6,
        "CCC",
        2020,
        'He said "good",\r\nthen\\left\r ',
        make_graph_json(("d", "r", "B")) + " Done.",
    ),
    (
        8,
        "CCC",
        None,
        "good",
        json.dumps([json.loads(make_graph_json(("p", "r", "q")))]),
    ),
    (9, None, 2020, "", make_graph_json(("d", "r", "b"), ("e", "r", "d"))),
    (10, None, None, "#comment", "Sorry, I can't."),
]

INDEX_LEDGER = [
    ("CCC", 2020),
    ("CCC", 2020),
    ("CCC", None),
    ("GONE", 2019),
    ("AAA", 2022),
]

CHUNKS = [
    ("AAA_2023_0", "AAA", 2023, 0, "Old text, to be replaced", 1, vector(1.0, 1.0)),
    (
        "AAA_2023_99",
        "AAA",
        2023,
        99,
        'A "leftover"\n é',
        1672531200000000001,
        vector(2.0, 2.0),
    ),
    ("CCC_2020_0", "CCC", 2020, 0, None, 3, vector(0.1, -0.7, 1e-30)),
    ("CCC_2020_1", "CCC", 2020, 1, "? !", 4, vector()),
    ("CCC_2020_2", "CCC", 2020, 2, "No vector", 5, None),
    ("GONE_2019_0", "GONE", 2019, 0, "", 6, vector(-1.0)),
    ("É_2019_0", "É", 2019, 0, "old TEXT", 7, vector(3.0, 3.0)),
]

FENCED_REPLY = "```sql\nSELECT WEEK(trade_date) w FROM prices_daily;\n```"
QUESTIONS = [
    (1, "search", "Old text?", 15, vector(1.0, 1.0), None),
    (2, "search", "{braces} and 100%s", None, vector(0.0, -1.0), None),
    (3, "search", "Whose parent is gone?", 2, vector(-5.0), None),
    (4, "search", "Zero vector", 3, vector(), None),
    (5, "search", "?", 3, None, None),
    (6, "search", " \xa0", 3, vector(1.0), None),
    (7, "search", None, 3, vector(1.0), None),
    (8, "sql", "{0} %s?", 3, vector(1.0), FENCED_REPLY),
    (9, "sql", "Drop it", None, None, "DROP TABLE filings"),
    (10, "sql", "\n", None, None, "SELECT 1"),
    (11, "sql", "Unanswered", None, None, None),
]

TABLES = {
    "universe": UNIVERSE,
    "lexicon": LEXICON,
    "price_feed": PRICE_FEED,
    "prices_daily": PRICES_DAILY,
    "news_feed": NEWS_FEED,
    "news": NEWS,
    "filing_feed": FILING_FEED,
    "filings": FILINGS,
    "index_ledger": INDEX_LEDGER,
    "chunks": CHUNKS,
    "forecasts": [
        ("AAA", date(2024, 3, 1), 1.0, 2.0, None),
        ("AAA", date(2024, 3, 1), None, 3.0, at("2024-02-29 21:00")),
        ("AAA", date(2024, 3, 1), None, 3.0, at("2024-02-29 21:00")),
        ("AAA", date(2020, 1, 1), 4.0, None, at("2024-12-10 21:00")),
        ("BBB", date(2022, 1, 1), 5.0, 6.0, None),
        ("BBB", date(2022, 1, 1), 5.0, 7.0, None),
        ("BBB", date(2025, 1, 1), 8.0, 9.0, None),
        ("IDLE", None, None, None, None),
        (None, date(2021, 1, 1), 1.0, 1.0, None),
    ],
    "market_calendar": [
        (n, day, day.weekday() < 5)
        for n, day in enumerate(
            date(2019, 1, 1) + timedelta(days) for days in range(2190)
        )
    ],
    "questions": QUESTIONS,
}

import shutil
from json import dumps

import pytest

from tests.support import rows
from tickerloom.cli import main
from tickerloom.sources.warehouse import Warehouse


def test_cli_builds_and_queries_warehouse(spark, small_dir, tmp_path, capsys):
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse"), "--prefix", "cli_"]
    load_args = [
        *warehouse_args,
        "--landing",
        small_dir,
        "--run-time",
        "2024-12-10T02:15",
    ]
    (tmp_path / "arrivals").mkdir()
    shutil.copy(f"{small_dir}/news.parquet", tmp_path / "arrivals")

    main(["setup", *warehouse_args])
    main(["daily-load", *load_args])
    assert "rows_added" in capsys.readouterr().out
    main(["news", *load_args])
    main(["catch-up", *load_args, "--first-day", "2024-12-10"])
    assert "headlines_added" in capsys.readouterr().out
    main(["backfill", *load_args, "--slices", "0", "1"])
    main(["promote", *warehouse_args, "--pages", "1"])
    main(["forecast", *load_args, "--replace"])
    main(["forecast", *load_args])
    main(["create-index", *warehouse_args, "--dim", "256"])
    main(["index", *warehouse_args])
    main(["compact", "chunks", *warehouse_args])
    main(["stream", "sentiment", *load_args, "--arrivals", str(tmp_path / "arrivals")])
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), "cli_")
    assert not any(
        t.read().isEmpty() for t in [*warehouse.core_tables, warehouse.daily_sentiment]
    )

    chunk = warehouse.chunks.read().orderBy("chunk_id").first()
    for i, search_args in enumerate((["--top-k", "2"], ["--exact"])):
        main(
            [
                "ask",
                chunk.chunk_text,
                *warehouse_args,
                *search_args,
                "--output",
                str(tmp_path / f"hits{i}"),
            ]
        )
        assert spark.read.parquet(str(tmp_path / f"hits{i}")).first().scores[0] == 1.0
    main(
        [
            "benchmark",
            *load_args,
            "--holdout-start",
            "2024-10-01",
            "--to",
            str(tmp_path / "models"),
        ]
    )
    assert "best_model" in capsys.readouterr().out
    main(
        [
            "report",
            *warehouse_args,
            "--names",
            "sentiment_counts",
            "--to",
            str(tmp_path / "reports"),
        ]
    )
    labels_df = spark.read.parquet(
        str(tmp_path / "reports" / "sentiment_counts")
    ).filter("combined")
    assert rows(labels_df.select("label")) == [
        ("Negative",),
        ("Neutral",),
        ("Positive",),
    ]

    query = "SELECT count(*) AS n FROM news WHERE year(news_time) = :year"
    output_args = ["--output", str(tmp_path / "answer"), "--output-format", "csv"]
    main(
        ["sql", query, *warehouse_args, "--parameters", '{"year": 2024}', *output_args]
    )
    expected = warehouse.news.read().filter("year(news_time) = 2024").count()
    assert rows(spark.read.csv(str(tmp_path / "answer"), header=True)) == [
        (str(expected),)
    ]


@pytest.mark.parametrize(
    ("name", "parameters", "condition", "count"),
    [
        ("sentiment.sentiment_impact", {"ticker": "AAA"}, "true", 1),
        ("prices.period_average", {"grains": ["year"], "end": "2019-12-31"}, "true", 1),
        ("bars.price_ingest", {"run_time": "2031-01-08T12:00"}, "true", 1),
        (
            "search.answer_questions",
            {"model": "string:capwords"},
            "answer LIKE 'Answer The%'",
            5,
        ),
    ],
)
def test_queries_accept_parameters(
    spark, odd_dir, tmp_path, name, parameters, condition, count
):
    output = str(tmp_path / "out")
    main(
        [
            "query",
            name,
            "--data",
            odd_dir,
            "--parameters",
            dumps(parameters),
            "--output",
            output,
        ]
    )
    assert spark.read.parquet(output).filter(condition).count() == count


def test_invalid_input_exits_with_error_message(spark, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["query", "prices.nothing", "--data", str(tmp_path)])
    assert "no query 'prices.nothing'" in capsys.readouterr().err
    with pytest.raises(SystemExit, match="refused"):
        main(
            [
                "sql",
                "DROP TABLE news",
                "--warehouse",
                str(tmp_path),
                "--prefix",
                "mistaken_",
            ]
        )

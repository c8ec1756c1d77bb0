"""Run the warehouse jobs and the named queries from a shell or a scheduler."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from importlib import import_module
from pkgutil import resolve_name
from typing import get_args, get_type_hints

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, posexplode

from tickerloom.functions.vectors import DIMENSIONS
from tickerloom.jobs import documents, forecasting, indexing, loads, prices, reports
from tickerloom.jobs.benchmark import benchmark_models
from tickerloom.jobs.catch_up import backfill_days
from tickerloom.jobs.collection import VectorCollection
from tickerloom.operators import generation
from tickerloom.operators.embedding import Encode
from tickerloom.operators.filings import recent_years
from tickerloom.operators.generation import Model
from tickerloom.operators.insights import yearly_sentiment
from tickerloom.operators.sql_console import RefusedStatement, SqlConsole
from tickerloom.session import build_session
from tickerloom.sources.exports import export_csv
from tickerloom.sources.files import READ_OPTIONS, read_files, write_files
from tickerloom.sources.schemas import LEXICON
from tickerloom.sources.tables import PartitionedTable, Table
from tickerloom.sources.warehouse import Warehouse
from tickerloom.streaming import aggregates, loaders
from tickerloom.streaming.arrivals import Arrivals

Options = argparse.Namespace
Command = Callable[[SparkSession, Options], DataFrame | None]

STREAMS = ("prices", "news", "filings", "index", "sentiment", "forecasts")
PARSERS = {
    datetime: datetime.fromisoformat,
    date: date.fromisoformat,
    Model: resolve_name,
    Encode: resolve_name,
}


def setup(spark: SparkSession, options: Options) -> DataFrame:
    """Create the missing layers and tables, and show how full they are."""
    warehouse = _warehouse(spark, options)
    warehouse.setup()
    return loads.profile_warehouse(warehouse)


def daily_load(spark: SparkSession, options: Options) -> DataFrame:
    """Load the landed news, bars and annual reports."""
    return loads.daily_load(
        _warehouse(spark, options), _build_landing(spark, options), options.run_time
    )


def catch_up(spark: SparkSession, options: Options) -> DataFrame:
    """Load and forecast every unfinished day from a first one to that of the run."""
    days = options.first_day, options.run_time.date()
    return backfill_days(
        _warehouse(spark, options), _build_landing(spark, options), *days
    )


def news(spark: SparkSession, options: Options) -> DataFrame:
    """Load the headlines of the news replies that no run has processed yet."""
    inputs = map(_build_landing(spark, options).read, ("news_feed", "universe"))
    return documents.ingest_news(_warehouse(spark, options), *inputs, options.run_time)


def backfill(spark: SparkSession, options: Options) -> None:
    """Stage old bars in half-year slices and fill the gaps in the daily prices."""
    warehouse = _warehouse(spark, options)
    landing = _build_landing(spark, options)
    bars = landing.read("price_feed")
    universe = landing.read("universe")
    prices.backfill_slices(warehouse, bars, universe, options.run_time, options.slices)
    prices.promote_history(warehouse, warehouse.staged_prices.read())


def promote(spark: SparkSession, options: Options) -> DataFrame:
    """Promote staged bars to daily prices page by page."""
    warehouse = _warehouse(spark, options)
    staged = warehouse.staged_prices.read()
    paging = (options.page_size, options.offset, options.pages)
    pages = prices.promote_pages(warehouse, staged, *paging)
    return pages.orderBy("page_offset", ascending=False)


def forecast(spark: SparkSession, options: Options) -> DataFrame:
    """Forecast the next closes and append them, or replace all stored forecasts."""
    warehouse = _warehouse(spark, options)
    universe = _build_landing(spark, options).read("universe")
    daily = warehouse.prices_daily.read()
    if options.replace:
        return forecasting.train_and_serve(warehouse, daily, universe)
    return forecasting.append_forecasts(warehouse, daily, universe, options.run_time)


def benchmark(spark: SparkSession, options: Options) -> DataFrame:
    """Compare all next-close models on the stored prices from a first held-out day on."""
    warehouse = _warehouse(spark, options)
    lexicon = _build_landing(spark, options).read("lexicon")
    inputs = warehouse.prices_daily.read(), yearly_sentiment(
        warehouse.filings.read(), lexicon
    )
    return benchmark_models(*inputs, options.holdout_start, options.to).overall


def create_index(spark: SparkSession, options: Options) -> None:
    """Fix the collection's vector size and give it a search index, which indexing keeps current."""
    VectorCollection.create(_warehouse(spark, options), options.dim)


def index(spark: SparkSession, options: Options) -> DataFrame:
    """Chunk and embed the stored sections that aren't indexed yet."""
    warehouse = _warehouse(spark, options)
    return indexing.index_sections(
        warehouse, warehouse.filings.read(), options.encoder
    ).keys


def ask(spark: SparkSession, options: Options) -> DataFrame:
    """Find the indexed passages closest to questions in plain text, and prompt a model on them."""
    listed = posexplode(lit(options.questions)).alias("query_id", "question")
    questions = spark.range(1).select(listed, lit(options.top_k).alias("top_k"))
    warehouse = _warehouse(spark, options)
    collection = VectorCollection(warehouse)
    encoder = options.encoder
    model = options.model
    if options.exact or not collection.is_indexed:
        return generation.ask(
            questions, warehouse.chunks.read(), encoder, model, collection.dim
        )
    embedded = generation.embed_questions(questions, encoder, collection.dim)
    hits = collection.search(embedded, options.top_k, ["chunk_text"])
    return generation.answer_from_hits(embedded, hits, model)


def report(spark: SparkSession, options: Options) -> DataFrame | None:
    """Write sentiment, topic and forecast reports on the warehouse; all give an overview too."""
    lexicon = read_files(spark, options.lexicon, LEXICON) if options.lexicon else None
    written = reports.write_reports(
        _warehouse(spark, options), options.to, options.names, lexicon
    )
    return (
        reports.build_overview(written)
        if written.keys() == reports.REPORT_BUILDERS.keys()
        else None
    )


def compact(spark: SparkSession, options: Options) -> None:
    """Rewrite a table into few large files, and list the folders that it no longer needs."""
    table = getattr(_warehouse(spark, options), options.table, None)
    if not isinstance(table, Table):
        raise SystemExit(f"no table {options.table!r}")
    if isinstance(table, PartitionedTable):
        table.compact()
    for folder in table.expired_folders():
        print(folder)


def serve(spark: SparkSession, options: Options) -> None:
    """Predict the next close of arriving daily prices with two saved models."""
    warehouse = _warehouse(spark, options)
    lexicon = _build_landing(spark, options).read("lexicon")
    sentiment = yearly_sentiment(warehouse.filings.read(), lexicon)
    models = (options.direction_model, options.close_model)
    aggregates.stream_predictions(
        warehouse, _build_arrivals(options), *models, sentiment, options.run_time.date()
    ).awaitTermination()


def stream(spark: SparkSession, options: Options) -> None:
    """Process the files that arrive in a folder, once or continuously."""
    warehouse = _warehouse(spark, options)
    landing = _build_landing(spark, options)
    arrivals = _build_arrivals(options)
    match options.name:
        case "prices":
            running = loaders.stream_prices(warehouse, arrivals)
        case "news":
            universe = landing.read("universe")
            running = loaders.stream_news(
                warehouse, arrivals, universe, options.run_time
            )
        case "filings":
            years = recent_years(options.run_time.year)
            running = loaders.stream_filings(
                warehouse, arrivals, landing.read("universe"), years
            )
        case "index":
            running = loaders.stream_index(warehouse, arrivals, options.encoder)
        case "sentiment":
            lexicon = landing.read("lexicon")
            running = aggregates.stream_daily_sentiment(warehouse, arrivals, lexicon)
        case _:
            running = aggregates.stream_forecasts(warehouse, arrivals)
    running.awaitTermination()


def sql(spark: SparkSession, options: Options) -> DataFrame:
    """Answer one read-only query on the warehouse's tables."""
    tables = {
        table.name: table.read() for table in _warehouse(spark, options).core_tables
    }
    try:
        return SqlConsole(spark, tables).query(options.text, options.parameters)
    except RefusedStatement as refusal:
        raise SystemExit(f"refused: {refusal}") from None


def query(spark: SparkSession, options: Options) -> DataFrame:
    """Run a named query, such as sentiment.sentiment_impact, on a folder of Parquet tables."""
    types = get_type_hints(options.name)
    arguments = {
        name: _parse_parameter(value, types.get(name))
        for name, value in options.parameters.items()
    }
    return options.name(spark, options.data, **arguments)


def _named_query(name: str) -> Callable[..., DataFrame]:
    module, _, function = name.partition(".")
    try:
        return getattr(import_module(f"tickerloom.plans.{module}"), function)
    except (ImportError, AttributeError):
        raise argparse.ArgumentTypeError(
            f"no query {name!r}; give it as module.query"
        ) from None


def _parse_parameter(value: object, declared_type: object) -> object:
    """A JSON parameter as the time, date, model or encoder that a query declares it to be."""
    for option in (declared_type, *get_args(declared_type)):
        if isinstance(value, str) and option in PARSERS:
            return PARSERS[option](value)
    return value


def _warehouse(spark: SparkSession, options: Options) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.prefix)


def _build_landing(spark: SparkSession, options: Options) -> loads.Landing:
    return loads.Landing(spark, options.landing, options.format)


def _build_arrivals(options: Options) -> Arrivals:
    return Arrivals(
        options.arrivals, options.format, options.files_per_batch, options.every
    )


def build_parser() -> argparse.ArgumentParser:
    result, stored, landed, encoded, arriving, parameters = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    result.add_argument(
        "--output", help="new folder for the result; without it, some rows show"
    )
    result.add_argument("--output-format", choices=READ_OPTIONS, default="parquet")
    stored.add_argument("--warehouse", required=True, help="location of the warehouse")
    stored.add_argument("--prefix", default="", help="prefix of its database names")
    landed.add_argument(
        "--landing", required=True, help="folder of the feeds and lists"
    )
    landed.add_argument("--format", choices=READ_OPTIONS, default="parquet")
    landed.add_argument("--run-time", type=datetime.fromisoformat, required=True)
    encoded.add_argument(
        "--encoder", type=resolve_name, help="an encoder as module:name"
    )
    arriving.add_argument(
        "--arrivals", required=True, help="folder in which files arrive"
    )
    arriving.add_argument(
        "--every", help="keep polling at this interval, such as '1 minute'"
    )
    arriving.add_argument("--files-per-batch", type=int)
    parameters.add_argument(
        "--parameters", type=json.loads, default={}, help="a JSON object"
    )

    parser = argparse.ArgumentParser(prog="tickerloom", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        about = command.__doc__
        added = commands.add_parser(
            name, parents=[*parents, result], help=about, description=about
        )
        added.set_defaults(command=command)
        return added

    add(setup, stored)
    add(daily_load, stored, landed)
    catching_up = add(catch_up, stored, landed)
    catching_up.add_argument("--first-day", type=date.fromisoformat, required=True)
    add(news, stored, landed)
    slices = add(backfill, stored, landed)
    slices.add_argument("--slices", type=int, nargs="+", default=prices.SEVEN_YEARS)
    paging = add(promote, stored)
    paging.add_argument("--page-size", type=int, default=prices.PAGE_SIZE)
    paging.add_argument("--offset", type=int, default=0)
    paging.add_argument("--pages", type=int, help="stop after this many pages")
    add(forecast, stored, landed).add_argument("--replace", action="store_true")
    comparing = add(benchmark, stored, landed)
    comparing.add_argument("--holdout-start", type=date.fromisoformat, required=True)
    comparing.add_argument(
        "--to", required=True, help="new folder for predictions and errors"
    )
    add(create_index, stored).add_argument("--dim", type=int, default=DIMENSIONS)
    add(index, stored, encoded)
    asking = add(ask, stored, encoded)
    asking.add_argument("questions", nargs="+")
    asking.add_argument("--top-k", type=int, default=1, help="passages per question")
    asking.add_argument(
        "--exact", action="store_true", help="scan all vectors despite an index"
    )
    asking.add_argument(
        "--model", type=resolve_name, help="a language model as module:name"
    )
    reporting = add(report, stored)
    reporting.add_argument(
        "--to", required=True, help="folder that gets a new folder per report"
    )
    reporting.add_argument(
        "--names",
        nargs="+",
        choices=reports.REPORT_BUILDERS,
        default=reports.REPORT_BUILDERS,
    )
    reporting.add_argument(
        "--lexicon", help="a Parquet lexicon in place of the built-in one"
    )
    add(compact, stored).add_argument("table")
    add(stream, stored, landed, encoded, arriving).add_argument("name", choices=STREAMS)
    serving = add(serve, stored, landed, arriving)
    serving.add_argument(
        "--direction-model", required=True, help="folder of the saved model"
    )
    serving.add_argument(
        "--close-model", required=True, help="folder of the saved model"
    )
    add(sql, stored, parameters).add_argument("text")
    named = add(query, parameters)
    named.add_argument("name", type=_named_query)
    named.add_argument("--data", required=True, help="folder of <table>.parquet inputs")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tickerloom").setLevel(logging.INFO)
    result = options.command(
        SparkSession.getActiveSession() or build_session(), options
    )
    if result is None:
        return
    if options.output is None:
        result.show(50, truncate=60)
    elif options.output_format == "csv":
        export_csv(result, options.output)
    else:
        write_files(result, options.output, options.output_format)

"""Explicit schemas for all feeds and tables. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIME = TimestampNTZType()
VECTOR = ArrayType(FloatType())


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


# Reference data maintained by the team.
UNIVERSE = _build_schema(ticker=TEXT, sector=TEXT)
LEXICON = _build_schema(token=TEXT, valence=DOUBLE, kind=TEXT, is_stop=BooleanType())
MARKET_CALENDAR = _build_schema(day_id=LONG, calendar_date=DATE, is_open=BooleanType())
QUESTIONS = _build_schema(
    query_id=LONG, app=TEXT, question=TEXT, top_k=INT, embedding=VECTOR, sql_reply=TEXT
)

# Raw landing zone feeds. The first column of each increases in arrival order.
PRICE_FEED = _build_schema(
    seq=LONG,
    ticker=TEXT,
    bar_time=TIME,
    close_price=DOUBLE,
    volume=LONG,
    fetched_at=TIME,
)
NEWS_FEED = _build_schema(fetch_id=LONG, ticker=TEXT, fetched_at=TIME, articles=TEXT)
FILING_FEED = _build_schema(
    filing_id=LONG, ticker=TEXT, form_type=TEXT, filed_at=DATE, body=TEXT
)

# Staging layer.
STAGED_PRICES = _build_schema(
    seq=LONG, ticker=TEXT, bar_time=TIME, close_price=DOUBLE, volume=LONG
)
NEWS = _build_schema(
    news_id=LONG, ticker=TEXT, news_time=TIME, title=TEXT, url=TEXT, news_source=TEXT
)
FILINGS = _build_schema(
    section_id=LONG, ticker=TEXT, filing_year=INT, mda_text=TEXT, graph_reply=TEXT
)
QUARANTINE = _build_schema(
    feed=TEXT, record_id=LONG, article_no=INT, reason=TEXT, raw_record=TEXT
)
SECTIONLESS_REPORTS = _build_schema(ticker=TEXT, filed_at=DATE, filing_id=LONG)
PROCESSED_REPLIES = _build_schema(
    fetch_id=LONG,
    ticker=TEXT,
    run_no=INT,
    n_articles=LONG,
    n_rejected=LONG,
    n_added=LONG,
)
TABLE_SIZES = _build_schema(
    table_name=TEXT,
    rows_before=LONG,
    rows_added=LONG,
    rows_after=LONG,
    top_id=LONG,
    through=LONG,
)
DAY_LOG = _build_schema(run_date=DATE, event=TEXT, stamp=LONG)

# Curated layer.
PRICES_DAILY = _build_schema(
    ticker=TEXT, trade_date=DATE, close_price=DOUBLE, volume=LONG
)
PRICES_YEARLY = _build_schema(
    ticker=TEXT, price_year=INT, avg_close=DOUBLE, avg_volume=DOUBLE
)
FORECASTS = _build_schema(
    ticker=TEXT,
    forecast_date=DATE,
    arima_forecast=DOUBLE,
    sarima_forecast=DOUBLE,
    created_at=TIME,
)
DAY_REPORTS = _build_schema(
    run_date=DATE,
    ticker=TEXT,
    prices_added=LONG,
    headlines_added=LONG,
    sections_added=LONG,
    forecast_date=DATE,
    arima_forecast=DOUBLE,
    sarima_forecast=DOUBLE,
    sarima_status=TEXT,
)
HEADLINE_SCORES = _build_schema(
    news_id=LONG, ticker=TEXT, news_date=DATE, sentiment=DOUBLE
)
DAILY_SENTIMENT = _build_schema(
    ticker=TEXT, news_date=DATE, n_headlines=LONG, sentiment=DOUBLE
)
CLOSE_HISTORY = _build_schema(ticker=TEXT, trade_date=DATE, close_price=DOUBLE)
LIVE_FORECASTS = _build_schema(
    ticker=TEXT,
    forecast_date=DATE,
    n_closes=INT,
    arima_forecast=DOUBLE,
    status=TEXT,
    last_date=DATE,
    recent=ArrayType(DOUBLE),
    gram=ArrayType(DOUBLE),
    moments=ArrayType(DOUBLE),
)
SERIES_STATES = _build_schema(
    ticker=TEXT,
    last_date=DATE,
    last_closes=ArrayType(_build_schema(trade_date=DATE, close_price=DOUBLE)),
    n_returns=DOUBLE,
    sum_sizes=DOUBLE,
    sum_products=DOUBLE,
    sum_squares=DOUBLE,
)
PRICE_PREDICTIONS = _build_schema(
    ticker=TEXT,
    trade_date=DATE,
    close_price=DOUBLE,
    p_up=DOUBLE,
    predicted_close=DOUBLE,
)

# Search layer.
INDEX_LEDGER = _build_schema(ticker=TEXT, filing_year=INT)
CHUNKS = _build_schema(
    chunk_id=TEXT,
    ticker=TEXT,
    filing_year=INT,
    chunk_index=INT,
    chunk_text=TEXT,
    published_timestamp=LONG,
    embedding=VECTOR,
)
COLLECTION_SETTINGS = _build_schema(dim=INT)
POSTINGS = _build_schema(chunk_id=TEXT, generation=LONG, cell=INT, code=BinaryType())
CENTROIDS = _build_schema(
    generation=LONG,
    number=LONG,
    is_coarse=BooleanType(),
    centroid=VECTOR,
    n_trained=LONG,
)

# A single record in a vector export.
VECTOR_RECORD = _build_schema(
    id=TEXT,
    values=VECTOR,
    metadata=_build_schema(published_timestamp=LONG, chunk_index=INT, chunk_text=TEXT),
)

# Table schemas exposed to the LLM for SQL generation.
SQL_TABLES = {
    "prices_daily": PRICES_DAILY,
    "filings": _build_schema(ticker=TEXT, filing_year=INT, mda_text=TEXT),
}

INPUTS = {
    "universe": UNIVERSE,
    "lexicon": LEXICON,
    "market_calendar": MARKET_CALENDAR,
    "questions": QUESTIONS,
    "price_feed": PRICE_FEED,
    "news_feed": NEWS_FEED,
    "filing_feed": FILING_FEED,
    "news": NEWS,
    "filings": FILINGS,
    "prices_daily": PRICES_DAILY,
    "forecasts": FORECASTS,
    "index_ledger": INDEX_LEDGER,
    "chunks": CHUNKS,
}

"""Brute-force reference implementations for results that can't be expressed in SQL."""

import html
import re
from collections import defaultdict
from datetime import date

import numpy as np

from tests.support import sql_rows
from tickerloom.plans.filings import FIRST_SECTIONS_SQL, REVIEW_SECTIONS_SQL
from tickerloom.plans.prices import CLOSE_SERIES_SQL

YEARS = range(2018, 2025)


def extract_terms(text: str | None) -> list[str]:
    return re.findall(r"\w{2,}", (text or "").lower())


def clean_text(text: str | None) -> str | None:
    if text is None:
        return None
    return re.sub(
        r"\n\s*\n", "\n", re.sub("##TABLE_(START|END)", "", html.unescape(text))
    )


def tracked_filings(data_dir: str) -> list[tuple]:
    """Return the 10-K filings of tracked tickers in arrival order.

    Each row is (filing_id, ticker, filed_at, cleaned review section or None).
    """
    query = f"""
        SELECT filing_id, ticker, filed_at, section_text
        FROM filing_feed LEFT JOIN ({REVIEW_SECTIONS_SQL}) USING (filing_id)
        WHERE form_type = '10-K' AND ticker IN (SELECT ticker FROM universe)"""
    return [(*filing, clean_text(text)) for *filing, text in sql_rows(data_dir, query)]


def sections_by_year(data_dir: str, match_year: bool = True) -> dict[tuple, str]:
    latest_sections = {}
    sorted_filings = sorted(
        tracked_filings(data_dir), key=lambda r: (r[2] or date.min, r[0])
    )
    for _, ticker, filed_at, text in sorted_filings:
        for year in YEARS:
            if not match_year or (filed_at and filed_at.year == year):
                latest_sections[ticker, year] = text
    return {key: text for key, text in latest_sections.items() if text}


def unstored_sections(data_dir: str, sections: dict[tuple, str]) -> list[tuple]:
    existing_keys = set(sql_rows(data_dir, "SELECT ticker, filing_year FROM filings"))
    return [(*key, text) for key, text in sections.items() if key not in existing_keys]


def stored_sections(data_dir: str) -> dict[tuple, str | None]:
    records = sql_rows(data_dir, FIRST_SECTIONS_SQL)
    return {
        (ticker, year): text
        for ticker, year, _, text in records
        if None not in (ticker, year)
    }


def chunks(
    text: str | None, size=350, overlap=75, separators=("\n\n", "\n", " ")
) -> list[str]:
    """Recursively split text into overlapping chunks, buffering one split at a time."""
    text = (text or "").replace("\xa0", " ")
    while separators and separators[0] not in text:
        separators = separators[1:]
    splits = list(text)
    if separators:
        head, *tail = text.split(separators[0])
        splits = [head, *(separators[0] + part for part in tail)]
    emitted, buffer = [], []
    for split in splits:
        if len(split) >= size and separators:
            emitted += ["".join(buffer), *chunks(split, size, overlap, separators[1:])]
            buffer = []
            continue
        if len("".join(buffer) + split) > size:
            emitted.append("".join(buffer))
            while len("".join(buffer)) > min(overlap, size - len(split)):
                buffer.pop(0)
        buffer.append(split)
    return [chunk.strip() for chunk in (*emitted, "".join(buffer)) if chunk.strip()]


def chunk_records(sections: dict[tuple, str | None]) -> dict[str, tuple]:
    """Map each chunk id to (ticker, year, index, text, timestamp)."""
    return {
        f"{ticker}_{year}_{index}": (ticker, year, index, chunk, epoch_ns(year))
        for (ticker, year), text in sections.items()
        for index, chunk in enumerate(chunks(text))
    }


def epoch_ns(year: int) -> int:
    return (date(year, 1, 1) - date(1970, 1, 1)).days * 86_400 * 10**9


def close_series(
    data_dir: str, condition: str = "true"
) -> dict[str, list[tuple[date, float]]]:
    series = defaultdict(list)
    for ticker, *row in sql_rows(
        data_dir, f"SELECT * FROM ({CLOSE_SERIES_SQL}) WHERE {condition}"
    ):
        series[ticker].append(tuple(row))
    return series


def arima_coefficients(closes) -> np.ndarray | None:
    if len(closes) < 11:
        return None
    diffs = np.diff(closes)
    lag_matrix = np.array([diffs[end - 5 : end][::-1] for end in range(5, len(diffs))])
    singular_values = np.linalg.svd(lag_matrix, compute_uv=False)
    if singular_values[-1] ** 2 <= 1e-9 * singular_values[0] ** 2:
        return None
    return np.linalg.lstsq(lag_matrix, diffs[5:], rcond=None)[0]


def arima_next(closes, coefficients) -> float:
    predicted_diff = (
        0 if coefficients is None else coefficients @ np.diff(closes[-6:])[::-1]
    )
    return float(closes[-1] + predicted_diff)


def sarima_css_and_forecast(closes, ar, ma, sar, sma) -> tuple[float, float]:
    """Return the conditional sum of squares and the one-step-ahead forecast.

    The SARIMA recursion is expanded term by term.
    """
    w, e = defaultdict(float), defaultdict(float)

    def predict_diff(t: int) -> float:
        ar_terms = ar * w[t - 1] + sar * w[t - 12] - ar * sar * w[t - 13]
        return ar_terms + ma * e[t - 1] + sma * e[t - 12] + ma * sma * e[t - 13]

    for t in range(13, len(closes)):
        w[t] = closes[t] - closes[t - 1] - closes[t - 12] + closes[t - 13]
        e[t] = w[t] - predict_diff(t)
    forecast = predict_diff(len(closes)) + closes[-1] + closes[-12] - closes[-13]
    return sum(residual * residual for residual in e.values()), forecast


def cosine_similarity(a, b) -> float:
    a, b = np.array(a, float), np.array(b, float)
    return round(float(a @ b / np.sqrt((a @ a) * (b @ b))), 6)


def nearest_neighbours(query, vectors: dict[str, list], k: int) -> list[tuple]:
    """Return (rank, id, score) for the top k non-zero vectors by cosine similarity."""
    scored = sorted(
        (-cosine_similarity(query, vector), key)
        for key, vector in vectors.items()
        if any(vector)
    )
    return [
        (rank, key, -score + 0.0) for rank, (score, key) in enumerate(scored[:k], 1)
    ]

"""Text expressions for headlines, filings and model responses."""

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_max,
    arrow_udf,
    btrim,
    coalesce,
    concat_ws,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    transform,
)
from pyspark.sql.types import StringType

from tickerloom.functions.batches import map_texts
from tickerloom.functions.columns import ColumnOrName, as_column

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)
TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"
# Table delimiters inserted by the filing service.
TABLE_MARKER_PATTERN = "##TABLE_START|##TABLE_END"
BLANK_LINES_PATTERN = r"\n\p{IsWhite_Space}*\n"
ITEM_PREFIX_PATTERN = r"^[ \t]*item[ \t\xa0]+"
NUMERIC_ENTITY_PATTERN = re.compile(r"&#(?:([0-9]+)|[xX]([0-9a-fA-F]+));?")


def has_text(column: ColumnOrName) -> Column:
    """Check for any character other than Unicode whitespace. Return null for null input."""
    return as_column(column).rlike(r"\P{IsWhite_Space}")


def null_to_empty(column: ColumnOrName) -> Column:
    return coalesce(column, lit(""))


def normalize_title(column: ColumnOrName) -> Column:
    """Lowercase the text, replacing null with an empty string."""
    return lower(null_to_empty(column))


def replace_nbsp(column: ColumnOrName) -> Column:
    return replace(column, lit("\xa0"), lit(" "))


def terms(column: ColumnOrName) -> Column:
    """Extract lowercase tokens of two or more letters, digits or underscores, in text order."""
    return regexp_extract_all(normalize_title(column), lit(TERM_PATTERN), 0)


def chunk_id(ticker: ColumnOrName, year: ColumnOrName, index: ColumnOrName) -> Column:
    return concat_ws("_", ticker, year, index)


def filing_of_chunk(chunk: ColumnOrName) -> Column:
    """Strip the index suffix from a `chunk_id`. IDs in other formats are returned unchanged."""
    return regexp_replace(chunk, r"(_\d{4})_\d+$", "$1")


def strip_code_fences(column: ColumnOrName, language: str = "sql") -> Column:
    """Strip Markdown code fences and surrounding whitespace from a model response."""
    stripped = replace(replace(column, lit(f"```{language}")), lit("```"))
    return btrim(stripped, lit(WHITE_SPACE))


def item_section(body: ColumnOrName, item: str = "7") -> Column:
    """Extract an annual report item, from its heading to the next heading, or null if absent.

    The table of contents repeats each heading, so the longest match is used. Ties go to the
    earliest match.
    """
    if not re.fullmatch("[0-9]+[A-Za-z]?", item):
        raise ValueError(f"an item is a number and at most one letter, not {item!r}")
    pattern = rf"(?dims){ITEM_PREFIX_PATTERN}{item}\..*?(?={ITEM_PREFIX_PATTERN}[0-9]+[a-z]?\.|\z)"
    candidates = transform(
        regexp_extract_all(body, lit(pattern), 0),
        lambda text, index: struct(length(text), -index, text.alias("text")),
    )
    return array_max(candidates)["text"]


def _unescape(text: str) -> str:
    return html.unescape(NUMERIC_ENTITY_PATTERN.sub(_normalize_numeric_entity, text))


def _normalize_numeric_entity(entity: re.Match) -> str:
    """Work around HTML5 gaps in `html.unescape`: huge numbers fail and control codes are dropped."""
    decimal, hexadecimal = entity.groups()
    # Eight significant digits already exceed the maximum Unicode code point.
    code_point = (
        int(hexadecimal, 16) if hexadecimal else int("0" + decimal.lstrip("0")[:8])
    )
    canonical = f"&#x{code_point:x};"
    return canonical if html.unescape(canonical) else chr(code_point)


@arrow_udf(StringType())
def decode_entities(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Decode HTML5 character entities in a single pass. Spark has no equivalent built-in."""
    return map_texts(_unescape, batches, pa.string())


def clean_filing_text(column: ColumnOrName) -> Column:
    """Decode HTML entities, remove table markers (keeping the tables) and collapse blank lines."""
    without_markers = regexp_replace(decode_entities(column), TABLE_MARKER_PATTERN, "")
    return regexp_replace(without_markers, BLANK_LINES_PATTERN, "\n")

"""Synthetic text and edge-case rows for the corpus operator tests."""

import random
import re
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import frame

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
SYLLABLES = "ba ce di fo gu ha ke li mo nu pa re si to vu".split()
# Names that collide with the operators' intermediate and output columns, or that need quoting.
CONFLICTING_COLUMNS = (
    "row rank key range cut head first run size content keep_id kept version component home tile "
    "values cell rate copies draw topic n_tokens traits score predicted tag length number piece "
    "offset sequence_id findings grams vector shard block host path canonical listed verdict "
    "payload original _digest a.b"
).split()


def prose(seed: int, n_words: int = 120) -> str:
    """Generate sentences of synthetic words, where shorter words recur more often."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    sentences = (" ".join(words[n : n + 12]) for n in range(0, n_words, 12))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def tokenize_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def documents(spark: SparkSession, texts) -> DataFrame:
    return frame(
        spark,
        DOCUMENTS_SCHEMA,
        [(n, text, "en", "web") for n, text in enumerate(texts)],
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


LONG_TEXT = prose(0, 300_000)
EDGE_CASE_ROWS = [
    (1, prose(1), "en", "web"),
    (1, prose(1), "en", "web"),
    (2, prose(1).replace(" ", "\t "), None, "web"),
    (3, prose(3), "de", None),
    (3, prose(4), "de", "books"),
    (None, prose(3), "en", "web"),
    (None, None, None, None),
    (5, None, "en", "web"),
    (6, "", "en", "books"),
    (7, " \n\x0b\x0c\r", "fr", "books"),
    (8, "ÉÉ Ab\xa0c 速報 \U0001f600\x00", "zh", "web"),
    (9, "one", "en", "web"),
    (-(2**63), LONG_TEXT, "en", "books"),
    (2**63 - 1, LONG_TEXT + " End.", "en", "web"),
]


def create_mount_table(spark: SparkSession, **links: Path) -> str:
    """Create a ViewFs mount table with each directory mounted under its keyword name.

    Return the root URI, which only Hadoop can resolve.
    """
    table = uuid.uuid4().hex
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mount.links.as.symlinks", "false")
    for name, target_dir in links.items():
        target_dir.mkdir(exist_ok=True)
        hadoop_conf.set(
            f"fs.viewfs.mounttable.{table}.link./{name}", target_dir.as_uri()
        )
    return f"viewfs://{table}"

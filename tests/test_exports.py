import csv
import json
import random

import numpy as np
import pytest

from tests import odd_tables
from tests.support import frame, rows
from tickerloom.sources import schemas
from tickerloom.sources.exports import (
    export_csv,
    export_vector_records,
    read_vector_records,
)
from tickerloom.sources.files import read_files

# Synthetic fragments used to build deliberately garbled text.
CSV_EDGE_CASES = [
    '"',
    '""',
    ",",
    "\n",
    "\r",
    "\r\n",
    "\\",
    '\\"',
    " ",
    "\t",
    "#",
    "'",
    "a",
    "é📈",
    "\0",
]


def test_csv_special_characters_round_trip_in_spark_and_python(spark, tmp_path):
    rng = random.Random(5)

    def make_random_text() -> str:
        return "".join(rng.choices(CSV_EDGE_CASES, k=rng.randrange(5)))

    records = [
        (make_random_text(), row_id, make_random_text()) for row_id in range(5000)
    ]
    source_df = frame(spark, "first string, id int, last string", records)
    export_csv(source_df, str(tmp_path / "out"))

    reloaded_df = read_files(spark, str(tmp_path / "out"), source_df.schema, "csv")
    assert rows(reloaded_df) == rows(
        (a or None, row_id, b or None) for a, row_id, b in records
    )
    parsed_rows = []
    for part in (tmp_path / "out").glob("*.csv"):
        with part.open(newline="", encoding="utf-8") as csv_file:
            header, *data_rows = csv.reader(csv_file, strict=True)
        assert header == source_df.columns
        parsed_rows += [(a, int(row_id), b) for a, row_id, b in data_rows]
    assert sorted(parsed_rows) == sorted(records)


def test_export_does_not_overwrite_existing_directory(spark, tmp_path):
    (tmp_path / "keep.txt").write_text("kept")
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        export_csv(spark.range(1), str(tmp_path))
    assert (tmp_path / "keep.txt").exists()


def test_vector_records_round_trip_losslessly_as_nested_json(spark, tmp_path):
    rng = np.random.default_rng(0)
    magnitudes = 10.0 ** rng.integers(-40, 38, 768)
    embedding = (rng.normal(size=768) * magnitudes).astype(np.float32).tolist()
    timestamp_ns = 1672531200000000001
    chunks = [
        ("A_2023_0", "A", 2023, 0, None, timestamp_ns, embedding),
        odd_tables.CHUNKS[4],
    ]
    export_vector_records(frame(spark, schemas.CHUNKS, chunks), str(tmp_path / "out"))

    (line,) = "".join(
        part.read_text() for part in (tmp_path / "out").glob("*.json")
    ).splitlines()
    metadata = {
        "published_timestamp": timestamp_ns,
        "chunk_index": 0,
        "chunk_text": None,
    }
    assert json.loads(line) | {"values": 0} == {
        "id": "A_2023_0",
        "values": 0,
        "metadata": metadata,
    }
    reloaded_df = read_vector_records(spark, str(tmp_path / "out"))
    assert rows(reloaded_df) == [("A_2023_0", embedding, timestamp_ns, 0, None)]

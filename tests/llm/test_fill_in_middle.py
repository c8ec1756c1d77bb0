import hashlib
import io
import re

import pytest
import zstandard
from pyspark.sql.functions import col, transform, when

from tests.llm.support import EDGE_CASE_ROWS, documents, prose
from tests.support import rows
from tickerloom.llm import queries
from tickerloom.llm.fill_in_middle import (
    DEFAULT_SENTINELS,
    FimConfig,
    SentinelTokens,
    fill_in_middle,
    restore_original,
)
from tickerloom.llm.seekable import (
    CHARACTER,
    LINE,
    decompress_frames,
    compress_to_frames,
)

UNIT_PATTERNS = {LINE: r"[^\n]*\n|[^\n]+", CHARACTER: r"(?s)."}
TEXTS = [
    "\n",
    "\n\n\n",
    "a\r\nb\rc d\n",
    "é速\U0001f600\n" * 9,
    "<\nP>\n<S\n>",
    "x<M>y\nz",
]
TEXTS += ["1234\n" * 6, f"{prose(1, 30)}\n\n{prose(2, 3)}\nlast", "@1\n", "", None]


def brute_force(
    doc_id: int | None, text: str | None, unit=LINE, config=FimConfig()
) -> tuple:
    text, (p, s, m) = text or "", config.markers
    units = re.findall(UNIT_PATTERNS[unit], text)
    digest = sha256(f"{config.seed}:{'' if doc_id is None else doc_id}")
    h1, h2, h3, h4 = (int(digest[n : n + 8], 16) for n in range(0, 32, 8))
    if not text or p in text or s in text or m in text or h3 % 100 >= config.percent:
        return doc_id, len(units), "plain", None, None, text, text
    start, end = sorted(h % (len(units) + 1) for h in (h1, h2))
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    form = "spm" if h4 % 100 < config.spm_percent else "psm"
    context = s + suffix + p + prefix if form == "spm" else p + prefix + s + suffix
    return (
        doc_id,
        len(units),
        form,
        len(prefix),
        len(middle),
        context + m + middle,
        text,
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def decoded_rows(examples_df, sentinels=DEFAULT_SENTINELS) -> list[tuple]:
    frames = col("frames")
    texts = decompress_frames(frames), decompress_frames(
        restore_original(frames, col("form"), sentinels)
    )
    return rows(examples_df.select(*examples_df.columns[:-1], *texts))


def test_query_matches_brute_force(spark, medium_dir):
    records = rows(
        queries.read(spark, medium_dir, "documents").select("doc_id", "text")
    )
    expected = [
        (*row[:-2], *map(sha256, row[-2:]))
        for row in (brute_force(*r) for r in records)
    ]
    assert rows(queries.infilling_examples(spark, medium_dir)) == rows(expected)


@pytest.mark.parametrize(
    "unit, frame_bytes, infilling",
    [
        (LINE, 5, FimConfig()),
        (LINE, 64, FimConfig(seed=1, percent=60, spm_percent=10)),
        (CHARACTER, 4, FimConfig(markers=SentinelTokens("@1", "@2", "@3"))),
    ],
)
def test_splits_are_independent_of_frame_boundaries(
    spark, unit, frame_bytes, infilling
):
    compressed_df = compress_to_frames(
        documents(spark, TEXTS * 30), unit, frame_bytes, infilling.markers
    )
    expected = [brute_force(*row, unit, infilling) for row in enumerate(TEXTS * 30)]
    assert (
        decoded_rows(fill_in_middle(compressed_df, infilling), infilling.markers)
        == expected
    )


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    actual = decoded_rows(
        fill_in_middle(compress_to_frames(odd_docs, reserved=DEFAULT_SENTINELS))
    )
    assert actual == rows(brute_force(*row[:2]) for row in EDGE_CASE_ROWS)
    assert (
        decoded_rows(
            fill_in_middle(compress_to_frames(no_docs, reserved=DEFAULT_SENTINELS))
        )
        == []
    )


def test_frames_form_valid_zstd_stream_with_cumulative_counts(spark):
    compressed = compress_to_frames(
        documents(spark, ["é\nabcdefg\n\nh"]), frame_bytes=5
    ).first()
    assert (compressed.units, compressed.chars) == ([1, 1, 4], [4, 9, 12])
    stream = io.BytesIO(b"".join(compressed.frames))
    reader = zstandard.ZstdDecompressor().stream_reader(stream, read_across_frames=True)
    assert reader.read().decode() == "é\nabcdefg\n\nh"


def test_decompresses_only_frames_at_split_points(spark):
    text = "".join(f"{n:04d}\n" for n in range(1000))
    _, _, _, start, length, _, _ = brute_force(0, text)
    split_frames = [(start - 1) // 50, (start + length - 1) // 50]
    # Replace all other frames with invalid bytes so that decompressing any of them would fail.
    corrupted = transform(
        "frames", lambda x, i: when(i.isin(split_frames), x).otherwise(b"spoilt")
    )
    compressed_df = compress_to_frames(
        documents(spark, [text]), frame_bytes=50, reserved=DEFAULT_SENTINELS
    )
    example = fill_in_middle(compressed_df.withColumn("frames", corrupted)).first()
    assert (example.prefix_chars, example.middle_chars) == (start, length)
    assert example.frames.count(b"spoilt") == 98


def test_rejects_invalid_config(no_docs):
    with pytest.raises(ValueError, match="any character"):
        compress_to_frames(no_docs, frame_bytes=3)
    with pytest.raises(ValueError, match="must differ"):
        fill_in_middle(
            compress_to_frames(no_docs),
            FimConfig(markers=SentinelTokens("a", "a", "b")),
        )

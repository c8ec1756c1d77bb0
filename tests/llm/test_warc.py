import base64
import hashlib
import io
import random
import struct
from datetime import datetime

import pytest
import zstandard
from pyspark.sql.functions import spark_partition_id

from tests.llm.support import (
    LONG_TEXT,
    create_mount_table,
    prose,
    with_conflicting_columns,
)
from tests.support import frame, rows
from tickerloom.llm import queries
from tickerloom.llm.warc import read_warc, write_warc
from tickerloom.llm.warc_format import read_frames, split_at_frames

PAGES_SCHEMA = "page_id bigint, url string, html string"
NOON = datetime(2024, 5, 6, 12)
HEADER = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:uuid:1>",
    "WARC-Date": "2024-05-06T12:00:00Z",
    "WARC-Target-URI": "http://example.com/",
    "Content-Length": 5,
}


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_warc_record(version: str = "WARC/1.0", **overrides) -> bytes:
    fields = HEADER | {
        name.replace("_", "-"): value for name, value in overrides.items()
    }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"{version}\r\n{lines}\r\nhello\r\n\r\n".encode()


def read_payloads_and_errors(spark, path) -> list[tuple]:
    return [
        row[1:]
        for row in rows(read_warc(spark, str(path))["offset", "payload", "error"])
    ]


def test_query_returns_length_and_digest_per_page(spark, medium_dir):
    first_id_by_payload, expected = {}, []
    for page_id, _, html in rows(queries.read(spark, medium_dir, "pages")):
        payload = (html or "").encode()
        original_id = first_id_by_payload.setdefault(payload, page_id)
        type_and_reference = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append(
            (page_id, len(payload), digest(payload), *type_and_reference, None)
        )
    assert rows(queries.warc_round_trip(spark, medium_dir)) == expected


def test_edge_case_pages_round_trip_as_responses_or_revisits(spark, tmp_path):
    warc_like_text = "é\r\n\r\nWARC/1.1\r\n\x00"
    records = [
        (9, "http://a/\r\nWARC-Type: x", warc_like_text),
        (4, None, warc_like_text),
        (4, None, warc_like_text),
    ]
    records += [
        (5, "", None),
        (6, "u", ""),
        (None, "u", ""),
        (None, "u", "x"),
        (7, "é", LONG_TEXT),
    ]
    pages = with_conflicting_columns(frame(spark, PAGES_SCHEMA, records))
    assert write_warc(pages, output_dir := str(tmp_path / "100% odd"), NOON) == 8
    actual = read_warc(spark, output_dir).selectExpr(
        *(
            "bigint(headers['page-id'])",
            "record_type",
            "bigint(headers['refers-to-page-id'])",
        ),
        *("string(payload)", "payload_bytes", "payload_digest", "error"),
    )
    expected = [(4, None, warc_like_text)] * 2 + [
        (5, None, ""),
        (6, 5, ""),
        (7, None, LONG_TEXT),
    ]
    expected += [(9, 4, warc_like_text), (None, None, "x"), (None, 5, "")]
    assert rows(actual) == [
        (
            page_id,
            "revisit" if ref_id else "response",
            ref_id,
            None if ref_id else text,
            len(raw),
            digest(raw),
            None,
        )
        for page_id, ref_id, text in expected
        for raw in [text.encode()]
    ]
    with pytest.raises(FileExistsError):
        write_warc(pages, output_dir, NOON)
    assert write_warc(pages.limit(0), str(tmp_path / "none"), NOON) == 0
    assert read_payloads_and_errors(spark, tmp_path / "none") == []


def test_archive_has_dictionary_frame_and_one_frame_per_record(spark, tmp_path):
    records = [(n, "u", prose(n) if n > 1 else "small") for n in range(300)]
    write_warc(
        frame(spark, PAGES_SCHEMA, records).coalesce(1),
        str(tmp_path),
        NOON,
        min_revisit_bytes=6,
    )
    (content,) = (path.read_bytes() for path in tmp_path.glob("*.warc.zst"))
    magic, size = struct.unpack("<II", content[:8])
    assert magic == 0x184D2A5D
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(content[8 : 8 + size])
    )
    decoder = zstandard.ZstdDecompressor(dictionary)
    actual = rows(
        read_warc(spark, str(tmp_path)).select("offset", "record_type", "payload")
    )
    assert actual[0][0] == 8 + size and {row[1] for row in actual} == {"response"}
    for offset, _, payload in actual:
        assert (
            zstandard.get_frame_parameters(content[offset:]).dict_id
            == dictionary.dict_id()
        )
        decompressed = decoder.stream_reader(io.BytesIO(content[offset:])).read(10**6)
        assert decompressed.startswith(b"WARC/1.1\r\n") and decompressed.endswith(
            payload + b"\r\n\r\n"
        )


def test_reports_corrupt_records_and_continues_reading(spark, tmp_path):
    # Synthetic test data: each of these records is deliberately corrupt.
    error_by_record = {
        make_warc_record("WARC/9"): "no WARC header",
        make_warc_record(WARC_Record_ID=None): "missing warc-record-id",
        make_warc_record(WARC_Target_URI=None): "missing warc-target-uri",
        make_warc_record(WARC_Date="yesterday"): "malformed warc-date",
        make_warc_record(Content_Length="-5"): "malformed content-length",
        make_warc_record(Content_Length=4): "content-length differs from the block's",
        make_warc_record() * 2: "content-length differs from the block's",
        make_warc_record(
            WARC_Block_Digest=f"sha1:{digest(b'other')}"
        ): "wrong warc-block-digest",
        make_warc_record(WARC_Payload_Digest="sha256:00"): "wrong warc-payload-digest",
    }
    dictionary = zstandard.ZstdCompressionDict(make_warc_record())
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, write_checksum=True
    ).compress
    valid_frame = compress(make_warc_record(Note="folded\r\n over lines"))
    frames = [
        struct.pack("<II", 0x184D2A5D, len(make_warc_record())),
        make_warc_record(),
        valid_frame,
    ]
    frames += [
        struct.pack("<II", 0x184D2A50, 3) + b"pad",
        *map(compress, error_by_record),
    ]
    frames += [
        valid_frame[:-1] + bytes([valid_frame[-1] ^ 1]),
        valid_frame,
        valid_frame[:-3],
    ]
    (tmp_path / "a.warc.zst").write_bytes(b"".join(frames))

    first_valid, *corrupt, bad_checksum, last_valid, truncated = (
        read_payloads_and_errors(spark, tmp_path)
    )
    assert first_valid == last_valid == (b"hello", None)
    assert corrupt == [(None, error) for error in error_by_record.values()]
    assert "checksum" in bad_checksum[1] and truncated == (None, "bad frame: cut off")


def test_dictionary_is_optional_but_must_not_be_truncated(spark, tmp_path):
    (tmp_path / "plain.warc.zst").write_bytes(zstandard.compress(make_warc_record()))
    (tmp_path / "cut.warc.zst").write_bytes(
        struct.pack("<II", 0x184D2A5D, 99) + b"short"
    )
    assert read_payloads_and_errors(spark, tmp_path) == [
        (b"hello", None),
        (None, "bad dictionary: cut off"),
    ]


def test_large_archive_is_split_across_tasks_without_changing_results(spark, tmp_path):
    pages = frame(spark, PAGES_SCHEMA, [(n, "u", prose(n % 250)) for n in range(300)])
    write_warc(pages.coalesce(1), str(tmp_path), NOON)
    (tmp_path / "small.warc.zst").write_bytes(zstandard.compress(make_warc_record()))
    # Synthetic test data: a large archive with a truncated dictionary.
    (tmp_path / "cut.warc.zst").write_bytes(
        struct.pack("<II", 0x184D2A5D, 10**6)
        + zstandard.compress(make_warc_record()) * 400
    )
    expected = rows(read_warc(spark, str(tmp_path)))
    split_df = read_warc(spark, str(tmp_path), split_bytes=20_000)
    actual = rows(split_df.withColumn("task", spark_partition_id()))
    assert len(expected) == 302 and [row[:-1] for row in actual] == expected
    assert len({row[-1] for row in actual if "part-" in row[0]}) >= 5


def test_archives_round_trip_through_mount_table(spark, tmp_path):
    root = create_mount_table(spark, old=tmp_path / "one", new=tmp_path / "two")
    pages = frame(spark, PAGES_SCHEMA, [(n, "u", prose(n)) for n in range(40)])
    write_warc(pages.filter("page_id < 30"), f"{root}/old/crawl", NOON)
    write_warc(pages.filter("page_id >= 30"), f"{root}/new/crawl", NOON)
    expected = [(n, prose(n)) for n in range(40)]
    # A glob spanning several mounts does not resolve to a single directory, so Spark fetches its files.
    for path, n_pages in (
        ("old/crawl", 30),
        ("old/cr*/*.zst", 30),
        ("{old,new}/crawl", 40),
    ):
        records = read_warc(spark, f"{root}/{path}")
        texts = records.selectExpr("bigint(headers['page-id'])", "string(payload)")
        assert rows(texts) == expected[:n_pages]


@pytest.mark.parametrize("split_bytes", [1, 150, 1000, 200_000, 10**7])
def test_splits_cover_each_frame_exactly_once(split_bytes):
    compress = zstandard.ZstdCompressor(write_checksum=True).compress
    valid = compress(make_warc_record())
    noise = random.Random(0).randbytes(300_000)
    nested = compress(noise[:150_000] + valid + noise[150_000:])
    assert valid in nested
    # Synthetic test data: garbage bytes and truncated frames mixed in with valid frames.
    parts = [
        valid,
        nested,
        struct.pack("<II", 0x184D2A50, len(valid)),
        valid,
        compress(bytes(10**6)),
    ]
    parts += [
        zstandard.compress(make_warc_record()),
        b"stray",
        valid,
        valid[:40],
        valid,
        valid,
        valid,
        valid[:-3],
    ]
    content = b"".join(parts)

    def open_stream() -> io.BufferedReader:
        return io.BufferedReader(io.BytesIO(content))

    def collect_frames(*byte_range: int) -> list[tuple]:
        return [
            (offset, repr(result))
            for offset, result in read_frames(open_stream(), *byte_range)
        ]

    splits = list(split_at_frames(open_stream(), len(content), split_bytes))
    assert (len(splits) > 1) == (split_bytes < len(content))
    assert [
        result for byte_range in splits for result in collect_frames(*byte_range)
    ] == collect_frames()

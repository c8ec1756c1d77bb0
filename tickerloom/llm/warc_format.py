"""Serialize and parse WARC 1.1 records and their Zstandard container (`.warc.zst`).

An archive may start with a skippable frame containing a compression dictionary, which may itself
be compressed. One Zstandard frame per record follows.
"""

import base64
import hashlib
import math
import re
import struct
from collections.abc import Iterator, Mapping
from typing import BinaryIO

import zstandard

# Magic numbers for the skippable dictionary frame and for a standard frame.
DICTIONARY_MAGIC = struct.pack("<I", 0x184D2A5D)
FRAME_MAGIC = struct.pack("<I", 0xFD2FB528)
# Magic number range for skippable frames, maximum frame header size, and the run-length encoded
# block type, which stores a single repeated byte.
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
MAX_HEADER_BYTES = 18
RLE_BLOCK_TYPE = 1

VERSIONS = ("WARC/1.0", "WARC/1.1")
# Header fields required on every record, and record types that also require a target URI.
MANDATORY_FIELDS = ("warc-record-id", "content-length", "warc-date", "warc-type")
TYPES_WITH_TARGET = (
    "response",
    "resource",
    "request",
    "revisit",
    "conversion",
    "continuation",
)
DATE = r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?"
LENGTH_PATTERN = r"[0-9]{1,18}"
BLANK_LINE = b"\r\n\r\n"

READ_BYTES = 4 << 10
# Frames that decompress beyond this size are reported as corrupt; Spark rows are limited to 2 GB.
MAX_RECORD_BYTES = 1 << 30


class WarcFormatError(ValueError):
    """Raised when a WARC record or its Zstandard container is malformed."""


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def dictionary_frame(dictionary: bytes) -> bytes:
    compressed = zstandard.compress(dictionary)
    return DICTIONARY_MAGIC + struct.pack("<I", len(compressed)) + compressed


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting fields set to None and adding the block digest and length."""
    computed_fields = {
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    lines = [
        f"{name}: {v}"
        for name, v in {**fields, **computed_fields}.items()
        if v is not None
    ]
    return (
        "\r\n".join([VERSIONS[-1], *lines]).encode() + BLANK_LINE + block + BLANK_LINE
    )


def read_frames(
    stream: BinaryIO, start: int = 0, end: float = math.inf
) -> Iterator[tuple[int, bytes | WarcFormatError]]:
    """Yield the offset and decompressed content of each frame that starts in [`start`, `end`).

    A corrupt frame yields an error, and reading resumes at the next frame. A corrupt dictionary
    makes the whole archive unreadable and is reported only by the split that starts at offset 0.
    """
    try:
        decompressor = zstandard.ZstdDecompressor(dict_data=_read_dictionary(stream))
        decompressor.decompressobj()
    except (WarcFormatError, zstandard.ZstdError) as error:
        if not start:
            yield 0, WarcFormatError(f"bad dictionary: {error}")
        return
    stream.seek(max(start, stream.tell()))
    while (offset := stream.tell()) < end and stream.peek(1):
        try:
            if content := _read_frame(stream, decompressor):
                yield offset, content
        except (WarcFormatError, zstandard.ZstdError) as error:
            yield offset, WarcFormatError(f"bad frame: {error}")
            _seek_frame(stream, offset + 1)


def split_at_frames(
    stream: BinaryIO, file_size: int, split_bytes: int
) -> Iterator[tuple[int, int]]:
    """Yield (start, end) byte ranges of roughly `split_bytes`, aligned to frame boundaries.

    Frames are skipped using their declared sizes, without decompression. Scanning for the magic
    number instead would also match frames of an archive nested in a record's payload.
    """
    start = 0
    while start + split_bytes < file_size and (offset := stream.tell()) < file_size:
        try:
            _skip_frame(stream, file_size)
        except (WarcFormatError, zstandard.ZstdError):
            _seek_frame(stream, offset + 1)
            continue
        if offset >= start + split_bytes:
            yield start, offset
            start = offset
    yield start, file_size


def parse_record(content: bytes) -> tuple[dict[str, str], bytes]:
    """Validate a single record and return its header fields (keyed by lowercase name) and block."""
    header, separator, body = content.partition(BLANK_LINE)
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )
    if version not in VERSIONS or not separator:
        raise WarcFormatError("no WARC header")
    fields = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if not (name and colon):
            raise WarcFormatError("malformed header line")
        fields.setdefault(name.lower(), value.strip(" \t"))

    target_fields = (
        ("warc-target-uri",) if fields.get("warc-type") in TYPES_WITH_TARGET else ()
    )
    if missing := [
        name for name in MANDATORY_FIELDS + target_fields if not fields.get(name)
    ]:
        raise WarcFormatError(f"missing {', '.join(missing)}")
    for name, pattern in (("warc-date", DATE), ("content-length", LENGTH_PATTERN)):
        if not re.fullmatch(pattern, fields[name]):
            raise WarcFormatError(f"malformed {name}")
    length = int(fields["content-length"])
    if body[length:] != BLANK_LINE:
        raise WarcFormatError("content-length differs from the block's")
    block = body[:length]
    _check_digest(fields, "warc-block-digest", block)
    return fields, block


def parse_payload(
    fields: Mapping[str, str], block: bytes
) -> tuple[bytes | None, int | None, str | None]:
    """Return (payload, length, SHA-1). Revisits have only the declared length and digest."""
    http_header, payload = b"", block
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = block.partition(BLANK_LINE)
    if fields["warc-type"] != "revisit":
        _check_digest(fields, "warc-payload-digest", payload)
        return payload, len(payload), sha1_base32(payload)
    length_match = re.search(
        rf"(?im)^content-length: *({LENGTH_PATTERN})\s*$", http_header.decode("latin-1")
    )
    algorithm, _, digest = fields.get("warc-payload-digest", "").partition(":")
    return (
        None,
        length_match and int(length_match[1]),
        digest.upper() if algorithm == "sha1" else None,
    )


def _check_digest(fields: Mapping[str, str], name: str, data: bytes) -> None:
    algorithm, _, expected = fields.get(name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, data).digest()
        encoded_digests = (
            base64.b32encode(digest).decode().lower().rstrip("="),
            digest.hex(),
        )
        if expected.rstrip("=") not in encoded_digests:
            raise WarcFormatError(f"wrong {name}")


def _read_dictionary(stream: BinaryIO) -> zstandard.ZstdCompressionDict | None:
    header = stream.read(8)
    if len(header) < 8 or not header.startswith(DICTIONARY_MAGIC):
        stream.seek(0)
        return None
    (size,) = struct.unpack("<I", header[4:])
    if size > MAX_RECORD_BYTES or len(content := stream.read(size)) < size:
        raise WarcFormatError("cut off")
    if content.startswith(FRAME_MAGIC):
        content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
    return zstandard.ZstdCompressionDict(content)


def _read_frame(stream: BinaryIO, decompressor: zstandard.ZstdDecompressor) -> bytes:
    frame = decompressor.decompressobj()
    content = bytearray()
    while not frame.eof:
        if not (chunk := stream.read(READ_BYTES)):
            raise WarcFormatError("cut off")
        content += frame.decompress(chunk)
        if len(content) > MAX_RECORD_BYTES:
            raise WarcFormatError("too large")
    stream.seek(stream.tell() - len(frame.unused_data))
    return bytes(content)


def _skip_frame(stream: BinaryIO, file_size: int) -> None:
    def seek_checked(position: int) -> None:
        if position > file_size:
            raise WarcFormatError("cut off")
        stream.seek(position)

    start = stream.tell()
    header = stream.read(MAX_HEADER_BYTES)
    if int.from_bytes(header[:4], "little") in SKIPPABLE_MAGICS:
        seek_checked(start + 8 + int.from_bytes(header[4:8], "little"))
        return
    has_checksum = zstandard.get_frame_parameters(header).has_checksum
    is_last = False
    seek_checked(start + zstandard.frame_header_size(header))
    while not is_last:
        start = stream.tell()
        block_header = int.from_bytes(stream.read(3), "little")
        is_last = block_header & 1
        block_type = block_header >> 1 & 3
        block_size = block_header >> 3
        seek_checked(start + 3 + (1 if block_type == RLE_BLOCK_TYPE else block_size))
    seek_checked(stream.tell() + 4 * has_checksum)


def _seek_frame(stream: BinaryIO, start: int) -> None:
    """Seek to the first frame magic number at or after `start`, or to EOF if there is none."""
    while True:
        stream.seek(start)
        chunk = stream.read(READ_BYTES)
        if (magic_offset := chunk.find(FRAME_MAGIC)) >= 0:
            stream.seek(start + magic_offset)
        if magic_offset >= 0 or len(chunk) < READ_BYTES:
            return
        start += READ_BYTES - len(FRAME_MAGIC)

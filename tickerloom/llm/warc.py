"""Read and write web pages as Zstandard-compressed WARC archives.

Tasks stream archives one record at a time, so files can be any size. Large archives are split at
frame boundaries and decoded in parallel.
"""

import io
import string
import uuid
from collections.abc import Iterator
from datetime import datetime
from functools import partial
from itertools import chain
from urllib.parse import quote, unquote

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, sha2, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from tickerloom.llm.frames import text_or_empty
from tickerloom.llm.task_files import (
    create_output_folder,
    resolve_direct_uri,
    open_file,
    publish,
)
from tickerloom.llm.warc_format import (
    WarcFormatError,
    dictionary_frame,
    format_record,
    parse_payload,
    parse_record,
    read_frames,
    sha1_base32,
    split_at_frames,
)
from tickerloom.llm.words import SLICE_BYTES, slice_batches
from tickerloom.operators.rows import lookup_join
from tickerloom.runtime import SPLIT_BYTES, materialize

SUFFIX = ".warc.zst"
# Extension header fields for the page id and, for duplicates, the original page's id.
PAGE_FIELD = "page-id"
ORIGINAL_FIELD = "refers-to-page-id"
# Standard WARC profile for revisit records deduplicated by payload digest.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DEFAULT_TARGET_URI = "about:blank"

# Each archive's compression dictionary is trained on its first records.
DICTIONARY_BYTES = 32 << 10
TRAINING_BYTES = 1 << 20

RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "target_uri": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "error": pa.string(),
    }
)
SPLIT_SCHEMA = pa.schema({"uri": pa.string(), "start": pa.int64(), "end": pa.int64()})


def write_warc(
    pages: DataFrame, folder: str, captured_at: datetime, min_revisit_bytes: int = 0
) -> int:
    """Write one record per (`page_id`, `url`, `html`) row to a new folder and return the count.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest id is
    written as a response and the rest as revisits that reference it. Duplicates that share that id
    are also responses, and null ids are never referenced. Null HTML is treated as empty, null or
    empty URLs become `about:blank`, and invalid URI characters are percent-encoded. `captured_at`
    must be in UTC. Empty input leaves the folder empty.
    """
    payload = text_or_empty("html").cast("binary")
    hashed_pages = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("content"),
    )
    originals = (
        hashed_pages.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.min("page_id").alias("original"), count("*").alias("copies"))
        .where("copies > 1")
    )
    records = lookup_join(
        hashed_pages, materialize(originals, "originals"), ["content"], "left"
    )
    write_partition = partial(
        _write_archive,
        folder=create_output_folder(pages.sparkSession, folder),
        date=f"{captured_at:%Y-%m-%dT%H:%M:%SZ}",
    )
    return (
        records.mapInArrow(write_partition, "records bigint")
        .agg(F.sum("records"))
        .first()[0]
        or 0
    )


def read_warc(
    spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read the archives at `path` (a file, folder or glob) into one `RECORD_SCHEMA` row per record.

    Validates versions, mandatory fields, dates, lengths, digests and frame checksums. A corrupt
    record has only `archive`, `offset` and `error` set, and doesn't affect subsequent records.
    Header names are lowercased. A revisit has no `payload`, but reports the length and base32
    SHA-1 of the original payload. Archives larger than `split_bytes` are split across tasks. The
    result is empty if there are no archives. If tasks can't access the file system directly, Spark
    loads each archive in full, so it must fit in a single row.
    """
    uri = resolve_direct_uri(spark, path)
    files = spark.read.load(uri or path, "binaryFile", pathGlobFilter=f"*{SUFFIX}")
    whole_file_exprs = ("_metadata.file_path AS uri", "0L AS start", "length AS end")
    if uri is None:
        with_content = files.selectExpr(*whole_file_exprs, "content")
        return with_content.mapInArrow(_read_splits, from_arrow_schema(RECORD_SCHEMA))
    splits = files.selectExpr(*whole_file_exprs)
    is_large = col("end") > split_bytes
    if (
        n_tasks := splits.where(is_large)
        .agg(F.sum(ceil(col("end") / split_bytes)))
        .first()[0]
    ):
        compute_splits = partial(_split_archives, split_bytes=split_bytes)
        large_file_splits = splits.where(is_large).mapInArrow(
            compute_splits, from_arrow_schema(SPLIT_SCHEMA)
        )
        splits = splits.where(~is_large).union(large_file_splits.repartition(n_tasks))
    return splits.mapInArrow(_read_splits, from_arrow_schema(RECORD_SCHEMA))


def _write_archive(
    batches: Iterator[pa.RecordBatch], folder: str, date: str
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in slice_batches(batches, "payload")
        for page in batch.to_pylist()
    )
    records = (_format_page_record(page, date) for page in pages)
    samples, sample_bytes = [], 0
    while sample_bytes < TRAINING_BYTES and (record := next(records, None)):
        samples.append(record)
        sample_bytes += len(record)
    if not samples:
        return

    dictionary = _train_dictionary(samples)
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    n_written = 0
    with publish(
        folder, f"part-{TaskContext.get().partitionId():06d}{SUFFIX}"
    ) as archive:
        if dictionary:
            archive.write(dictionary_frame(dictionary.as_bytes()))
        for record in chain(samples, records):
            archive.write(compressor.compress(record))
            n_written += 1
    yield pa.record_batch({"records": [n_written]})


def _train_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """Train the optional compression dictionary, or return None if there are too few records."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records, k=256, d=8)
    except zstandard.ZstdError:
        return None


def _format_page_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    original_id = page["original"]
    http_header = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["content"], date),
        "WARC-Date": date,
        "WARC-Target-URI": quote(
            page["url"] or DEFAULT_TARGET_URI, safe=string.punctuation
        ),
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "Content-Type": "application/http; msgtype=response",
        PAGE_FIELD: page["page_id"],
    }
    if original_id in (None, page["page_id"]):
        return format_record(fields, http_header + payload)
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original_id, page["content"], date),
        ORIGINAL_FIELD: original_id,
    }
    return format_record(fields | revisit_fields, http_header)


def _record_id(page_id: int | None, content_hash: bytes, date: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date} {page_id} {content_hash.hex()}').urn}>"


def _split_archives(
    batches: Iterator[pa.RecordBatch], split_bytes: int
) -> Iterator[pa.RecordBatch]:
    for file_info in (row for batch in batches for row in batch.to_pylist()):
        with open_file(unquote(file_info["uri"])) as archive:
            starts, ends = zip(*split_at_frames(archive, file_info["end"], split_bytes))
        yield pa.record_batch(
            [[file_info["uri"]] * len(starts), [*starts], [*ends]], schema=SPLIT_SCHEMA
        )


def _read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for split in (row for batch in batches for row in batch.to_pylist()):
        uri = unquote(split["uri"])
        with _open_archive(uri, split.get("content")) as archive:
            for offset, content in read_frames(archive, split["start"], split["end"]):
                rows.append(
                    {"archive": uri, "offset": offset, **_record_to_row(content)}
                )
                buffered_bytes += (
                    len(content) if isinstance(content, bytes) else len(uri)
                )
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _open_archive(uri: str, content: bytes | None) -> io.BufferedReader:
    return open_file(uri) if content is None else io.BufferedReader(io.BytesIO(content))


def _record_to_row(content: bytes | WarcFormatError) -> dict:
    if isinstance(content, WarcFormatError):
        return {"error": str(content)}
    try:
        fields, block = parse_record(content)
        payload, length, digest = parse_payload(fields, block)
    except WarcFormatError as error:
        return {"error": str(error)}
    return {
        "record_type": fields["warc-type"],
        "target_uri": fields.get("warc-target-uri"),
        "headers": fields,
        "payload": payload,
        "payload_bytes": length,
        "payload_digest": digest,
    }

"""Read and write Parquet, CSV and JSON Lines files with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickerloom.sources.schemas import INPUTS

# RFC 4180 with a header row: quotes are doubled, backslashes are literal, whitespace is preserved.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
# Unquoted empty fields are always null. A custom null sentinel preserves quoted empty strings.
_CSV_READ_OPTIONS = {"multiLine": "true", "nullValue": "\x00null\x00"}

READ_OPTIONS = {"parquet": {}, "csv": {**_CSV_OPTIONS, **_CSV_READ_OPTIONS}, "json": {}}
WRITE_OPTIONS = {
    "parquet": {},
    "csv": {**_CSV_OPTIONS, **_TIMESTAMP_OPTIONS},
    "json": {"ignoreNullFields": "false", **_TIMESTAMP_OPTIONS},
}


def read_files(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read a file or directory. CSV and JSON values that don't match the schema become null."""
    return spark.read.load(path, file_format, schema, **READ_OPTIONS[file_format])


def read_table(
    spark: SparkSession, folder: str, name: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the feed or table `name` from `<folder>/<name>.<file_format>`."""
    return read_files(
        spark, f"{folder}/{name}.{file_format}", INPUTS[name], file_format
    )


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream a directory. Each batch reads all new files, or the oldest `max_files_per_trigger`."""
    rate_limit = (
        {"maxFilesPerTrigger": max_files_per_trigger} if max_files_per_trigger else {}
    )
    return spark.readStream.load(
        path, file_format, schema, **READ_OPTIONS[file_format], **rate_limit
    )


def write_files(df: DataFrame, path: str, file_format: str = "parquet") -> None:
    """Write one file per task to a new directory, failing if the directory already exists."""
    df.write.save(path, file_format, "errorifexists", **WRITE_OPTIONS[file_format])

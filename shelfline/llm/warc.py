"""Write, read and deduplicate WARC archives. Only headers are shuffled; payloads are streamed from file to file.

An output folder contains `.warc.gz` files and `index.parquet`, which stores the headers and location of each record.
Each task attempt writes its own files, and the index lists only those from attempts that Spark committed. Readers use
the index, so orphaned files from a lost executor are never read. Folders written by other tools do not need an index.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    convert_timezone,
    count,
    current_timestamp,
    date_format,
    isnull,
    lit,
    struct,
    substring_index,
    when,
)

from shelfline.llm import warc_format
from shelfline.llm.batches import arrow_schema, limit_arrow_batch_size
from shelfline.llm.columns import null_to_empty
from shelfline.llm.warc_format import Record
from shelfline.operators.frames import salted_join
from shelfline.sources.storage import exists, join, materialized, qualify_path

INDEX_NAME = "index.parquet"
HEADERS_SCHEMA = """archive string, offset long, length long, record_id string, record_type string, page_id long, url string,
    date string, payload_digest string, payload_bytes long"""

_MAX_ARCHIVE_BYTES = 1 << 30
_BATCH_ROWS, _BATCH_BYTES = 10_000, 1 << 23


def _map_rows(
    df: DataFrame, transform: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows through `transform`, using size-bounded Arrow batches for input and output."""
    output_schema = arrow_schema(schema)

    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(
            [list(column) for column in zip(*rows)], schema=output_schema
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for row in transform(
            row for batch in batches for row in zip(*batch.to_pydict().values())
        ):
            rows.append(row)
            buffered_bytes += len(row[-1]) if isinstance(row[-1], bytes) else 0
            if len(rows) == _BATCH_ROWS or buffered_bytes >= _BATCH_BYTES:
                yield to_record_batch(rows)
                rows, buffered_bytes = [], 0
        if rows:
            yield to_record_batch(rows)

    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def _to_header_row(archive: str, offset: int, length: int, record: Record) -> tuple:
    record_type = record["WARC-Type"]
    url = record["WARC-Target-URI"]
    page_id = record[warc_format.PAGE_ID_FIELD]
    digest, size = record["WARC-Payload-Digest"], None
    if record_type == "response":
        digest = digest or warc_format.sha256_label(record.payload)
        size = len(record.block) - record.payload_start
    page_fields = None if page_id is None else int(page_id), (
        None if url == warc_format.PLACEHOLDER_URL else url
    )
    return (
        archive,
        offset,
        length,
        record["WARC-Record-ID"],
        record_type,
        *page_fields,
        record["WARC-Date"],
        digest,
        size,
    )


def _write_files(
    folder: str, level: int, archive_bytes: int, records: Iterator[Record]
) -> Iterator[tuple]:
    for first_record in records:
        name = f"{uuid.uuid4().hex}.warc.gz"
        with warc_format.create_archive(f"{folder}/{name}") as archive:
            offset = archive.write(
                warc_format.warcinfo(name, first_record["WARC-Date"]).compressed(level)
            )
            for record in chain([first_record], records):
                length = archive.write(record.compressed(level))
                yield _to_header_row(name, offset, length, record)
                offset += length
                if offset >= archive_bytes:
                    break


def _write_folder(
    rows: DataFrame, to_records: Callable, folder: str, level: int, archive_bytes: int
) -> None:
    folder = qualify_path(rows.sparkSession, folder)
    index = _map_rows(
        rows,
        lambda partition: _write_files(
            folder, level, archive_bytes, to_records(partition)
        ),
        HEADERS_SCHEMA,
    )
    index.write.parquet(join(folder, INDEX_NAME))


def write_pages(
    pages: DataFrame,
    folder: str,
    fetched_at: Column | None = None,
    level: int = 1,
    archive_bytes: int = _MAX_ARCHIVE_BYTES,
) -> None:
    """Write each row's `page_id`, `url` and `html` as a response record in a new folder, without a shuffle.

    The payload is the UTF-8 encoded HTML, or empty if the HTML is null. Null IDs and URLs round-trip as null, duplicate
    rows each get a record, and other columns are ignored. The record date is the `fetched_at` timestamp, falling back
    to the current time.
    """
    timestamp = (
        current_timestamp()
        if fetched_at is None
        else coalesce(fetched_at, current_timestamp())
    )
    utc_timestamp = convert_timezone(None, lit("UTC"), timestamp.cast("timestamp_ntz"))
    date = date_format(utc_timestamp, "yyyy-MM-dd'T'HH:mm:ss'Z'")
    rows = pages.select(
        "page_id",
        "url",
        date.alias("date"),
        null_to_empty("html").cast("binary").alias("payload"),
    )
    _write_folder(
        rows,
        lambda partition: (warc_format.response(*row) for row in partition),
        folder,
        level,
        archive_bytes,
    )


def _scan_files(folder: str, names: Iterator[tuple]) -> Iterator[tuple]:
    for (name,) in names:
        with warc_format.open_archive(f"{folder}/{name}") as archive:
            for offset, length, record in warc_format.stream_records(archive):
                if record["WARC-Type"] == "response" and (
                    expected := record["WARC-Payload-Digest"]
                ):
                    actual = warc_format.sha256_label(record.payload)
                    if (
                        expected.startswith("sha256:")
                        and len(expected) == len(actual)
                        and expected.lower() != actual
                    ):
                        raise ValueError(
                            f"The payload at offset {offset} of {name} does not match its digest"
                        )
                if record["WARC-Type"] != "warcinfo":
                    yield _to_header_row(name, offset, length, record)


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _read_index_if_exists(spark: SparkSession, folder: str) -> DataFrame | None:
    path = join(folder, INDEX_NAME)
    return spark.read.parquet(path) if exists(spark, path) else None


def scan_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Scan the archives in full and return the headers (`HEADERS_SCHEMA`) of all records except warcinfo records.

    Fails if an archive is truncated or corrupt, or if a payload does not match its hex-encoded SHA-256 digest.
    """
    index = _read_index_if_exists(spark, folder)
    if index is None:
        files = (
            spark.read.format("binaryFile")
            .option("pathGlobFilter", "*.warc.gz")
            .load(folder)
        )
        names = files.select(substring_index("path", "/", -1))
    else:
        # Repartition explicitly: the list of names is so small that Spark would otherwise assign all files to one task.
        names = (
            index.select("archive")
            .distinct()
            .repartition(_get_shuffle_partitions(spark))
        )
    return materialized(
        _map_rows(
            names, partial(_scan_files, qualify_path(spark, folder)), HEADERS_SCHEMA
        )
    )


def read_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Return a folder's record headers (`HEADERS_SCHEMA`) from its index, or by scanning the archives if it has none."""
    index = _read_index_if_exists(spark, folder)
    return scan_archives(spark, folder) if index is None else index


def with_originals(headers: DataFrame) -> DataFrame:
    """Add an `original` struct with the headers of the response that has the same payload digest and smallest page ID.

    Null IDs sort last, and ties are broken by earliest date, then smallest URL. `original` is null for that response
    itself, and for a revisit whose payload is not among these records.
    """
    sort_cols = [
        "page_id",
        "date",
        "url",
        "archive",
        "offset",
        "length",
        "record_id",
        "payload_bytes",
    ]
    response = when(
        col("record_type") == "response",
        struct(isnull("page_id").alias("unnumbered"), *sort_cols),
    )
    originals = (
        headers.filter(col("record_type").isin("response", "revisit"))
        .groupBy("payload_digest")
        .agg(F.min(response).alias("original"), count("*").alias("records"))
        .filter(col("records") > 1)
        .drop("records")
    )
    is_duplicate = (col("archive") != col("original.archive")) | (
        col("offset") != col("original.offset")
    )
    joined_df = salted_join(headers, originals, ["payload_digest"], salt_by="offset")
    is_capture = col("record_type").isin("response", "revisit")
    return joined_df.select(
        *headers.columns,
        when(is_capture & is_duplicate, col("original")).alias("original"),
    )


def resolve_revisits(headers: DataFrame) -> DataFrame:
    """Return the responses and revisits with a `refers_to` column holding the page ID of each revisit's original.

    A revisit also inherits its original's `payload_bytes` and location (`archive`, `offset` and `length`).
    """
    is_revisit = col("record_type") == "revisit"
    inherited_cols = {
        name: when(is_revisit, col("original")[name]).otherwise(col(name))
        for name in ("payload_bytes", "archive", "offset", "length")
    }
    resolved_df = with_originals(
        headers.filter(is_revisit | (col("record_type") == "response"))
    )
    refers_to = when(is_revisit, col("original.page_id"))
    return resolved_df.withColumns({**inherited_cols, "refers_to": refers_to}).drop(
        "original"
    )


def _partition_by_file_order(rows: DataFrame, *columns: Column | str) -> DataFrame:
    """Range-partition and sort records in file order. Including the record ID avoids skew from revisits of a hot payload."""
    sort_cols = "archive", "offset", "record_id"
    partitioned_df = rows.repartitionByRange(
        _get_shuffle_partitions(rows.sparkSession), *sort_cols
    )
    return partitioned_df.sortWithinPartitions(*sort_cols).select(
        "archive", "offset", "length", *columns
    )


def _fetch_records(
    folder: str, rows: Iterator[tuple]
) -> Iterator[tuple[Record | None, list]]:
    """For each row starting with (archive, offset, length), yield the record at that location and the remaining fields."""
    for name, archive_rows in groupby(rows, itemgetter(0)):
        if name is None:
            yield from ((None, rest) for _, _, _, *rest in archive_rows)
            continue
        with warc_format.open_archive(f"{folder}/{name}") as archive:
            for _, offset, length, *rest in archive_rows:
                yield warc_format.read_record_at(archive, offset, length), rest


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return `page_id`, `url` and `payload` for each response and revisit. Unresolved revisits have a null payload."""
    source = qualify_path(spark, folder)

    def read_payloads(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (*page_fields, record and record.payload)
            for record, page_fields in _fetch_records(source, rows)
        )

    locations = _partition_by_file_order(
        resolve_revisits(read_headers(spark, folder)), "page_id", "url"
    )
    return _map_rows(
        locations, read_payloads, "page_id long, url string, payload binary"
    )


def _rewrite_records(
    source: str, edition: uuid.UUID, rows: Iterator[tuple]
) -> Iterator[Record]:
    for record, (digest, original_id, *original_fields) in _fetch_records(source, rows):
        if original_id:
            yield warc_format.reassign_record_id(
                warc_format.revisit(record, digest, original_id, *original_fields),
                edition,
            )
        elif record["WARC-Type"] == "revisit":
            yield warc_format.reassign_record_id(record, edition).with_fields(
                {"WARC-Refers-To": record["WARC-Refers-To"]}
            )
        else:
            yield warc_format.reassign_record_id(record, edition)


def deduplicate_archives(
    spark: SparkSession,
    source: str,
    target: str,
    min_payload_bytes: int = 100,
    level: int = 1,
    archive_bytes: int = _MAX_ARCHIVE_BYTES,
) -> None:
    """Copy the archives in `source` to a new `target` folder, deduplicating payloads of at least `min_payload_bytes`.

    The original (see `with_originals`) remains a response, and its duplicates become revisits that refer to it.
    Existing revisits are repointed to it too, or keep their external reference if their payload is not in the folder.
    Every record gets a new header and ID; request and metadata records are copied with their references intact.
    """
    is_replaceable = (col("record_type") == "revisit") | (
        col("payload_bytes") >= min_payload_bytes
    )
    headers = with_originals(read_headers(spark, source)).withColumn(
        "original", when(is_replaceable, col("original"))
    )
    locations = _partition_by_file_order(
        headers, "payload_digest", "original.record_id", "original.url", "original.date"
    )
    _write_folder(
        locations,
        partial(_rewrite_records, qualify_path(spark, source), uuid.uuid4()),
        target,
        level,
        archive_bytes,
    )

"""Read and write WARC 1.1 records (ISO 28500) with per-record gzip compression. These helpers run within one task."""

import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import quote

from pyarrow import fs

_BLANK_LINE = b"\r\n\r\n"
_BUFFER_BYTES, _STEP_BYTES = 1 << 20, 1 << 14
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_LINK_FIELDS = ("warc-record-id", "warc-concurrent-to", "warc-refers-to")
PAGE_ID_FIELD = "WARC-Page-ID"
# WARC requires a target URI, so null URLs are written as this placeholder.
PLACEHOLDER_URL = "about:invalid"


class Record:
    """A WARC record: header fields (repeatable, case-insensitive) and a content block."""

    def __init__(self, fields: Iterable[tuple[str, object]], block: bytes):
        self.fields = [(name, value) for name, value in fields if value is not None]
        self.block = block
        self._values = {name.lower(): value for name, value in self.fields}

    def __getitem__(self, name: str):
        return self._values.get(name.lower())

    @property
    def payload_start(self) -> int:
        """Offset of the payload within the block, after the HTTP headers if there are any."""
        if not (self["Content-Type"] or "").startswith("application/http"):
            return 0
        header_end = self.block.find(_BLANK_LINE)
        return header_end + len(_BLANK_LINE) if header_end >= 0 else len(self.block)

    @property
    def payload(self) -> bytes:
        return self.block[self.payload_start :]

    def with_fields(
        self, updates: dict[str, object], block: bytes | None = None
    ) -> "Record":
        """Return a copy with the given fields replaced. A value of None removes the field."""
        updated_names = {name.lower() for name in updates}
        unchanged_fields = [
            (name, value)
            for name, value in self.fields
            if name.lower() not in updated_names
        ]
        return Record(
            [*unchanged_fields, *updates.items()],
            self.block if block is None else block,
        )

    def compressed(self, level: int) -> bytes:
        """Serialize the record as a single gzip member."""
        lines = [
            f"{name}: {value}"
            for name, value in self.fields
            if name.lower() != "content-length"
        ]
        header = "\r\n".join(
            ["WARC/1.1", *lines, f"Content-Length: {len(self.block)}"]
        ).encode()
        return gzip.compress(
            b"".join([header, _BLANK_LINE, self.block, _BLANK_LINE]), level, mtime=0
        )

    @classmethod
    def parse(cls, data: bytes) -> "Record":
        """Parse exactly one record. Its length is checked against Content-Length, so the block may hold any bytes."""
        header, _, body = data.partition(_BLANK_LINE)
        version, *lines = re.sub(
            r"\r\n[ \t]+", " ", header.decode(errors="replace")
        ).split("\r\n")
        parts = (line.partition(":") for line in lines)
        record = cls(
            ((name, value.strip(" \t")) for name, _, value in parts),
            body[: -len(_BLANK_LINE)],
        )
        if not version.startswith("WARC/") or int(
            record["Content-Length"] or -1
        ) != len(body) - len(_BLANK_LINE):
            raise ValueError(
                "Expected exactly one whole WARC record in each gzip member"
            )
        return record


def sha256_label(payload: bytes) -> str:
    """Return the payload's SHA-256 digest in WARC header format."""
    return f"sha256:{hashlib.sha256(payload).hexdigest()}"


def _new_record_id() -> str:
    return f"<{uuid.uuid4().urn}>"


def warcinfo(file_name: str, date: str) -> Record:
    """Build the warcinfo record written at the start of each file."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _new_record_id(),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return Record(
        fields.items(), b"software: shelfline\r\nformat: WARC File Format 1.1\r\n"
    )


def response(page_id: int | None, url: str | None, date: str, payload: bytes) -> Record:
    """Build a response record for an HTML page. Whitespace in the URL is escaped to prevent header injection."""
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _new_record_id(),
        "WARC-Date": date,
        "WARC-Target-URI": (
            PLACEHOLDER_URL
            if url is None
            else re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)
        ),
        PAGE_ID_FIELD: page_id,
        "WARC-Payload-Digest": sha256_label(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}"
    return Record(fields.items(), http_headers.encode() + _BLANK_LINE + payload)


def revisit(
    record: Record,
    digest: str,
    original_id: str,
    original_url: str | None,
    original_date: str,
) -> Record:
    """Convert a record to a revisit record, replacing its payload with a reference to the original response."""
    updates = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Payload-Digest": digest,
        "WARC-Refers-To": original_id,
        "WARC-Refers-To-Target-URI": original_url,
        "WARC-Refers-To-Date": original_date,
        "WARC-Truncated": "length",
        "WARC-Block-Digest": None,
    }
    return record.with_fields(updates, record.block[: record.payload_start])


def reassign_record_id(record: Record, namespace: uuid.UUID) -> Record:
    """Return a copy with a new ID. New IDs are derived from the old ones, so cross-record references stay valid."""
    fields = [
        (
            name,
            (
                f"<{uuid.uuid5(namespace, value).urn}>"
                if name.lower() in _LINK_FIELDS
                else value
            ),
        )
        for name, value in record.fields
        if name.lower() != "warc-warcinfo-id"
    ]
    return Record(fields, record.block)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:"):
        return fs.LocalFileSystem(), path.removeprefix("file:")
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", path))


def open_archive(path: str) -> io.BufferedReader:
    """Open the archive at a fully qualified path for reading."""
    file_system, file_path = _resolve_filesystem(path)
    return io.BufferedReader(file_system.open_input_file(file_path), _BUFFER_BYTES)


def create_archive(path: str):
    """Open a new archive at a fully qualified path for writing, creating its parent directory."""
    file_system, file_path = _resolve_filesystem(path)
    file_system.create_dir(file_path.rpartition("/")[0])
    return file_system.open_output_stream(
        file_path, compression=None, buffer_size=_BUFFER_BYTES
    )


def stream_records(archive: io.BufferedReader) -> Iterator[tuple[int, int, Record]]:
    """Yield (offset, compressed length, record) for each gzip member, holding one record in memory at a time."""
    offset, buffer = 0, b""
    while buffer := buffer or archive.read(_STEP_BYTES):
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        chunks = [decompressor.decompress(buffer)]
        while not decompressor.eof:
            if not (buffer := archive.read(_STEP_BYTES)):
                raise ValueError(
                    f"The archive ends inside the record at offset {offset}"
                )
            chunks.append(decompressor.decompress(buffer))
        buffer = decompressor.unused_data
        end = archive.tell() - len(buffer)
        yield offset, end - offset, Record.parse(b"".join(chunks))
        offset = end


def read_record_at(archive: io.BufferedReader, offset: int, length: int) -> Record:
    """Read the record with the given byte offset and compressed length."""
    archive.seek(offset)
    return Record.parse(zlib.decompress(archive.read(length), zlib.MAX_WBITS | 16))

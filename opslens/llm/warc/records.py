"""WARC 1.1 records (ISO 28500), each stored as a separate gzip member.

Headers are derived deterministically from the record's content, with no clock or random source.
"""

import base64
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import BinaryIO, Self
from urllib.parse import quote

# WARC format constants, and the extension header that stores the page id.
VERSION = "WARC/1.1"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
HTTP_RESPONSE_CONTENT_TYPE = "application/http; msgtype=response"
DOUBLE_CRLF = b"\r\n\r\n"
PAGE_ID_FIELD = "WARC-Page-ID"

URI_PUNCTUATION = "%:/?#[]@!$&'()*+,;="
GZIP_WBITS = 31
READ_BYTES = 2**14


@dataclass(frozen=True)
class Capture:
    """The unique key of a page's record. ``copy`` is the number of preceding duplicate rows."""

    url: bytes | None
    page_id: int | None
    payload_sha1: bytes
    copy: int = 0

    @property
    def record_id(self) -> str:
        """The deterministic record id for this capture."""
        return _name_based_id(
            repr((self.url, self.page_id, self.payload_sha1.hex(), self.copy))
        )

    @property
    def target_uri(self) -> str:
        """The URL, percent-encoded for use in a header, or ``about:blank`` if it is missing."""
        return quote(self.url or b"about:blank", URI_PUNCTUATION)


@dataclass(frozen=True)
class Record:
    """A WARC record, consisting of header fields and a content block."""

    fields: Mapping[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The HTTP body of the content block."""
        return self.block.partition(DOUBLE_CRLF)[2]

    def compress(self) -> bytes:
        """Serialize the record as a gzip member, adding the block's length and digest headers."""
        fields = {
            **self.fields,
            "WARC-Block-Digest": _format_sha1_digest(_sha1(self.block)),
            "Content-Length": len(self.block),
        }
        header = "\r\n".join(
            [VERSION, *(f"{name}: {value}" for name, value in fields.items())]
        )
        content = b"".join([header.encode(), DOUBLE_CRLF, self.block, DOUBLE_CRLF])
        return zlib.compress(content, wbits=GZIP_WBITS)

    @classmethod
    def decompress(cls, member: bytes) -> Self:
        """Deserialize a gzip member produced by :meth:`compress`."""
        return next(read_records(io.BytesIO(member)))[2]

    @classmethod
    def parse(cls, content: bytes) -> Self:
        """Parse one uncompressed record, raising ``ValueError`` on a length or digest mismatch."""
        header, _, rest = content.partition(DOUBLE_CRLF)
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        record = cls(fields, rest[: int(fields["Content-Length"])])
        digest_inputs = {"WARC-Block-Digest": record.block}
        if fields["WARC-Type"] == "response":
            digest_inputs["WARC-Payload-Digest"] = record.payload
        digests_match = all(
            fields[name] == _format_sha1_digest(_sha1(part))
            for name, part in digest_inputs.items()
        )
        if (
            version != VERSION
            or rest[len(record.block) :] != DOUBLE_CRLF
            or not digests_match
        ):
            raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
        return record


def build_warcinfo_record(filename: str, date: str) -> Record:
    """Build the warcinfo record that starts each file."""
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _name_based_id(f"{filename} {date}"),
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return Record(fields, b"software: opslens\r\nformat: WARC File Format 1.1\r\n")


def response(capture: Capture, payload: bytes, date: str) -> Record:
    """Build a response record containing the page's payload."""
    return Record(
        _capture_fields("response", capture, date), _http_header(len(payload)) + payload
    )


def revisit(
    capture: Capture, original: Capture, payload_bytes: int, date: str
) -> Record:
    """Build a revisit record for a page whose payload duplicates that of ``original``."""
    fields = _capture_fields("revisit", capture, date) | {
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": original.record_id,
        "WARC-Refers-To-Target-URI": original.target_uri,
        "WARC-Refers-To-Date": date,
        "WARC-Truncated": "length",
    }
    return Record(fields, _http_header(payload_bytes))


def read_records(stream: BinaryIO) -> Iterator[tuple[int, int, Record]]:
    """Yield the offset, compressed length and parsed record of each gzip member in a stream."""
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(READ_BYTES):
        decompressor = zlib.decompressobj(GZIP_WBITS)
        parts = [decompressor.decompress(buffer)]
        length = len(buffer)
        while not decompressor.eof:
            if not (chunk := stream.read(READ_BYTES)):
                raise ValueError(f"the record at byte {offset} is cut short")
            parts.append(decompressor.decompress(chunk))
            length += len(chunk)
        buffer = decompressor.unused_data
        yield offset, length - len(buffer), Record.parse(b"".join(parts))
        offset += length - len(buffer)


def digest_to_hex(digest: str) -> str:
    """Convert an ``algorithm:base32`` digest to lowercase hex without the prefix."""
    return base64.b32decode(digest.partition(":")[2]).hex()


def _capture_fields(record_type: str, capture: Capture, date: str) -> dict[str, str]:
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": capture.record_id,
        "WARC-Date": date,
        "WARC-Target-URI": capture.target_uri,
        "WARC-Payload-Digest": _format_sha1_digest(capture.payload_sha1),
        "Content-Type": HTTP_RESPONSE_CONTENT_TYPE,
    }
    return (
        fields
        if capture.page_id is None
        else fields | {PAGE_ID_FIELD: str(capture.page_id)}
    )


def _http_header(payload_bytes: int) -> bytes:
    return (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n" % payload_bytes
    )


def _name_based_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _sha1(content: bytes) -> bytes:
    return hashlib.sha1(content, usedforsecurity=False).digest()


def _format_sha1_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"

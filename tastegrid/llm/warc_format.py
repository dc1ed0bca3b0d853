"""Task-local serialization and parsing of WARC records and Zstandard archives.

An archive starts with a skippable frame containing a compression dictionary, followed by one frame
per record (IIPC, "Zstandard Compression for WARC Files 1.0").
"""

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import zstandard

# Magic numbers of skippable frames, and the one that identifies a dictionary frame.
SKIPPABLE_MAGIC_RANGE = range(0x184D2A50, 0x184D2A60)
DICTIONARY_MAGIC = 0x184D2A5D

# Supported ISO 28500 versions, and the header fields required for all records and per record type.
SUPPORTED_VERSIONS = "WARC/1.0", "WARC/1.1"
REQUIRED_FIELDS = "warc-type", "warc-record-id", "warc-date", "content-length"
REQUIRED_FIELDS_BY_TYPE = {
    "request": ("warc-target-uri",),
    "resource": ("warc-target-uri",),
    "response": ("warc-target-uri",),
    "revisit": ("warc-target-uri", "warc-profile"),
}

_DOUBLE_CRLF = b"\r\n\r\n"
_FIELD_PATTERN = re.compile(r"([!-9;-~]+):[ \t]*(.*)")
# Skippable frame header: magic number followed by content size.
_SKIPPABLE_HEADER_FORMAT = "<II"
# Dictionary size, maximum number of training samples, and maximum bytes per sample.
_DICTIONARY_BYTES = 32 << 10
_SAMPLES = 512
_SAMPLE_BYTES = 8192


class WarcError(ValueError):
    """Raised when an archive or record is malformed."""


class WarcRecord(NamedTuple):
    """A record's header fields, keyed by lowercase name, and its payload without HTTP headers."""

    fields: dict[str, str]
    payload: bytes


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting fields that are None and adding Content-Length."""
    field_lines = (
        f"{name}: {value}" for name, value in fields.items() if value is not None
    )
    header = "\r\n".join(
        [SUPPORTED_VERSIONS[-1], *field_lines, f"Content-Length: {len(block)}"]
    )
    return b"".join([header.encode(), _DOUBLE_CRLF, block, _DOUBLE_CRLF])


def parse_record(data: bytes) -> WarcRecord:
    """Parse ``data`` as exactly one record, validating its fields, length and digests."""
    header, _, rest = data.partition(_DOUBLE_CRLF)
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )
    if version not in SUPPORTED_VERSIONS:
        raise WarcError(f"unknown version {version[:20]!r}")
    matches = list(map(_FIELD_PATTERN.fullmatch, lines))
    if not all(matches):
        raise WarcError("a header line is not a named field")
    fields = {match[1].lower(): match[2].rstrip() for match in matches}
    for name in REQUIRED_FIELDS + REQUIRED_FIELDS_BY_TYPE.get(
        fields.get("warc-type"), ()
    ):
        if not fields.get(name):
            raise WarcError(f"{name} is missing")
    block = payload = rest.removesuffix(_DOUBLE_CRLF)
    if not rest.endswith(_DOUBLE_CRLF) or not re.fullmatch(
        r"[0-9]{1,20}", fields["content-length"]
    ):
        raise WarcError("content-length is not a number, or the record has no end")
    if int(fields["content-length"]) != len(block):
        raise WarcError(
            f"content-length is {fields['content-length']}, not {len(block)}"
        )
    if fields.get("content-type", "").startswith("application/http"):
        payload = block.partition(_DOUBLE_CRLF)[2]
    _check_digest(fields, "warc-block-digest", block)
    # Skip revisit, truncated and segmented records: their digest covers a full payload they lack.
    is_partial = fields.keys() & {"warc-truncated", "warc-segment-number"}
    if fields["warc-type"] != "revisit" and not is_partial:
        _check_digest(fields, "warc-payload-digest", payload)
    return WarcRecord(fields, payload)


def _check_digest(fields: Mapping[str, str], name: str, data: bytes) -> None:
    algorithm, _, expected = fields.get(name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, data).digest()
        if expected != digest.hex() and expected.rstrip("=") != _base32(digest):
            raise WarcError(f"{name} does not match")


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode().lower().rstrip("=")


def build_skippable_frame(magic: int, content: bytes) -> bytes:
    """Wrap ``content`` in a skippable frame, which decompressors ignore."""
    return struct.pack(_SKIPPABLE_HEADER_FORMAT, magic, len(content)) + content


def compress_archive(records: Sequence[bytes]) -> bytes:
    """Compress records using a dictionary trained on them, or without one if there are too few."""
    samples = [
        record[:_SAMPLE_BYTES] for record in records[:: 1 + len(records) // _SAMPLES]
    ]
    try:
        dictionary = zstandard.train_dictionary(_DICTIONARY_BYTES, samples, k=256, d=8)
        dict_frame = build_skippable_frame(
            DICTIONARY_MAGIC, zstandard.compress(dictionary.as_bytes())
        )
    except zstandard.ZstdError:
        dictionary, dict_frame = None, b""
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    return b"".join([dict_frame, *map(compressor.compress, records)])


def read_archive(
    data: bytes, max_record_bytes: int
) -> Iterator[tuple[int, WarcRecord | WarcError]]:
    """Yield each frame's offset with its record or error, resuming at the next frame on error."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while 0 <= offset < len(data):
        try:
            magic, size = struct.unpack_from(_SKIPPABLE_HEADER_FORMAT, data, offset)
            if magic not in SKIPPABLE_MAGIC_RANGE:
                content, end = _decode_frame(
                    decompressor, data, offset, max_record_bytes
                )
                yield offset, parse_record(content)
            elif (
                end := offset + struct.calcsize(_SKIPPABLE_HEADER_FORMAT) + size
            ) > len(data):
                raise WarcError("the archive ends inside a skippable frame")
            elif magic == DICTIONARY_MAGIC:
                decompressor = _build_decompressor(
                    data[end - size : end], max_record_bytes
                )
        except (WarcError, zstandard.ZstdError, struct.error) as exc:
            yield offset, WarcError(str(exc))
            end = data.find(zstandard.FRAME_HEADER, offset + 1)
        offset = end


def _build_decompressor(content: bytes, max_bytes: int) -> zstandard.ZstdDecompressor:
    if content.startswith(zstandard.FRAME_HEADER):
        content = _decode_frame(zstandard.ZstdDecompressor(), content, 0, max_bytes)[0]
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(content))


def _decode_frame(
    decompressor: zstandard.ZstdDecompressor, data: bytes, offset: int, max_bytes: int
) -> tuple[bytes, int]:
    """Decompress the frame at ``offset`` and return its content and end offset.

    Input is decompressed in small chunks to bound memory use.
    """
    frame = decompressor.decompressobj()
    content = bytearray()
    while not frame.eof:
        if not (chunk := data[offset : offset + 2048]):
            raise WarcError("the archive ends inside a frame")
        content += frame.decompress(chunk)
        offset += len(chunk)
        if len(content) > max_bytes:
            raise WarcError(f"a frame holds more than {max_bytes} bytes")
    return bytes(content), offset - len(frame.unused_data)

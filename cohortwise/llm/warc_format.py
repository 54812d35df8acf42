"""The ``.warc.zst`` file format: an optional dictionary in a skippable frame, then one frame per WARC record."""

import base64
import hashlib
import struct
from collections.abc import Iterator, Mapping, Sequence
from typing import BinaryIO, NamedTuple

import zstandard

# Magic numbers of Zstandard skippable frames, and the one that the WARC profile reserves for the dictionary.
_SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
_DICTIONARY_MAGIC = 0x184D2A5D
# The WARC standard requires a version line and these header fields in every record.
_VERSIONS = (b"WARC/1.0", b"WARC/1.1")
_MANDATORY_FIELDS = ("warc-record-id", "content-length", "warc-date", "warc-type")

_BLANK_LINE = b"\r\n\r\n"
_DICTIONARY_BYTES = 2**16
_READ_BYTES = 2**12


class WarcError(ValueError):
    """Raised when an archive or record is malformed or fails validation."""


class Record(NamedTuple):
    """A validated WARC record. The keys of ``fields`` are lowercase."""

    fields: dict[str, str]
    payload: bytes


def base32_sha1(data: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest conventionally used in WARC files, without the ``sha1:`` prefix."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting null fields and adding the block's length and digest."""
    headers = {
        **fields,
        "WARC-Block-Digest": f"sha1:{base32_sha1(block)}",
        "Content-Length": len(block),
    }
    lines = [
        _VERSIONS[-1],
        *(
            f"{name}: {value}".encode()
            for name, value in headers.items()
            if value is not None
        ),
    ]
    return b"\r\n".join(lines) + _BLANK_LINE + block + _BLANK_LINE


def begin_archive(samples: Sequence[bytes]) -> tuple[bytes, zstandard.ZstdCompressor]:
    """Train a dictionary on sample records and return the archive's dictionary frame and compressor.

    If there are too few samples to train on, the dictionary is omitted, which the format allows.
    """
    try:
        dictionary = zstandard.train_dictionary(
            _DICTIONARY_BYTES, list(samples), k=1024, d=8
        )
    except zstandard.ZstdError:
        return b"", zstandard.ZstdCompressor(write_checksum=True)
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(
        dictionary.as_bytes()
    )
    dictionary_frame = (
        struct.pack("<II", _DICTIONARY_MAGIC, len(compressed)) + compressed
    )
    return dictionary_frame, zstandard.ZstdCompressor(
        dict_data=dictionary, write_checksum=True
    )


class FrameReader:
    """Streaming reader that decompresses one record at a time. ``offset`` is the current frame's byte offset."""

    def __init__(self, stream: BinaryIO, max_record_bytes: int):
        self.offset = 0
        self._stream = stream
        self._max_record_bytes = max_record_bytes
        self._ahead = b""
        self._consumed = 0

    def __iter__(self) -> Iterator[bytes]:
        decompressor = zstandard.ZstdDecompressor()
        try:
            while header := self._read(8):
                magic = int.from_bytes(header[:4], "little")
                if magic in _SKIPPABLE_MAGICS:
                    content = self._skippable_content(header)
                    if magic == _DICTIONARY_MAGIC and self.offset == 0:
                        decompressor = _create_decompressor(content)
                else:
                    self._unread(header)
                    yield self._decode(decompressor)
                self.offset = self._consumed
        except zstandard.ZstdError as error:
            raise WarcError(f"The frame cannot be decoded: {error}") from error

    def _skippable_content(self, header: bytes) -> bytes:
        size = int.from_bytes(header[4:], "little")
        content = self._read(min(size, self._max_record_bytes))
        if len(header) + len(content) < 8 + size:
            raise WarcError("A skippable frame is cut off or too large")
        return content

    def _decode(self, decompressor: zstandard.ZstdDecompressor) -> bytes:
        decoder = decompressor.decompressobj()
        content = bytearray()
        while not decoder.eof:
            if not (chunk := self._read(_READ_BYTES)):
                raise WarcError("The frame is cut off")
            content += decoder.decompress(chunk)
            if len(content) > self._max_record_bytes:
                raise WarcError(
                    f"The record has more than {self._max_record_bytes} bytes"
                )
        self._unread(decoder.unused_data)
        return bytes(content)

    def _read(self, size: int) -> bytes:
        data, self._ahead = self._ahead[:size], self._ahead[size:]
        while len(data) < size and (chunk := self._stream.read(size - len(data))):
            data += chunk
        self._consumed += len(data)
        return data

    def _unread(self, data: bytes) -> None:
        self._ahead = data + self._ahead
        self._consumed -= len(data)


def _create_decompressor(dictionary: bytes) -> zstandard.ZstdDecompressor:
    if dictionary.startswith(zstandard.FRAME_HEADER):
        dictionary = zstandard.ZstdDecompressor().decompressobj().decompress(dictionary)
    return zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary)
    )


def parse_record(frame: bytes) -> Record:
    """Parse a frame as exactly one WARC record, validating its version, fields, length and SHA-1 digests."""
    header, blank_line, body = frame.partition(_BLANK_LINE)
    version, *lines = (
        header.replace(b"\r\n ", b" ").replace(b"\r\n\t", b" ").split(b"\r\n")
    )
    if (
        version not in _VERSIONS
        or not blank_line
        or not all(b":" in line for line in lines)
    ):
        raise WarcError("The frame does not start with a WARC header")
    field_pairs = (line.decode(errors="replace").split(":", 1) for line in lines)
    fields = {name.lower(): value.strip(" \t") for name, value in field_pairs}
    if missing := [name for name in _MANDATORY_FIELDS if not fields.get(name)]:
        raise WarcError(f"The header lacks {', '.join(missing)}")

    block = body.removesuffix(_BLANK_LINE)
    if block == body or fields["content-length"].lstrip("0") != str(len(block)).lstrip(
        "0"
    ):
        raise WarcError(
            f"The frame is not one block of Content-Length {fields['content-length']} and a blank line"
        )
    _check_digest(fields, "warc-block-digest", block)

    is_http = fields.get("content-type", "").startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    if (
        fields["warc-type"] != "revisit"
        and not {"warc-truncated", "warc-segment-number"} & fields.keys()
    ):
        _check_digest(fields, "warc-payload-digest", payload)
    return Record(fields, payload)


def _check_digest(fields: Mapping[str, str], name: str, data: bytes) -> None:
    algorithm, _, expected = fields.get(name, "").upper().partition(":")
    if (
        algorithm == "SHA1"
        and expected != base32_sha1(data)
        and expected != hashlib.sha1(data).hexdigest().upper()
    ):
        raise WarcError(f"The content does not have its {name}")

"""Read and write WARC 1.1 records and the IIPC Zstandard container format, which starts with a dictionary frame."""

from __future__ import annotations

import base64
import hashlib
import io
import struct
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

import zstandard

# Magic numbers of the skippable frame that holds the dictionary and of a regular Zstandard frame.
DICTIONARY_FRAME_MAGIC = struct.pack("<I", 0x184D2A5D)
ZSTD_FRAME_MAGIC = struct.pack("<I", 0xFD2FB528)

_BLANK_LINE = b"\r\n\r\n"


class WarcRecord(NamedTuple):
    """A WARC record: its header fields, keyed by lowercase name, and its content block."""

    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block with any HTTP headers removed."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


def base32_sha1(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest used in WARC headers, without the ``sha1:`` prefix."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a complete WARC record, omitting fields whose value is None."""
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Build an archive's leading frame: the compressed dictionary, in a frame that standard decoders skip."""
    if not dictionary:
        return b""
    content = zstandard.ZstdCompressor(write_checksum=True).compress(dictionary)
    return DICTIONARY_FRAME_MAGIC + struct.pack("<I", len(content)) + content


def read_dictionary(archive: BinaryIO) -> zstandard.ZstdCompressionDict | None:
    """Read the dictionary, if any, from a newly opened archive, leaving the stream at the first record."""
    if archive.read(4) != DICTIONARY_FRAME_MAGIC:
        archive.seek(0)
        return None
    content = archive.read(*struct.unpack("<I", archive.read(4)))
    if content.startswith(ZSTD_FRAME_MAGIC):
        content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
    return zstandard.ZstdCompressionDict(content)


def read_records(archive: BinaryIO) -> Iterator[WarcRecord]:
    """Yield an archive's records in order, holding only one in memory at a time."""
    decompressor = zstandard.ZstdDecompressor(dict_data=read_dictionary(archive))
    stream = io.BufferedReader(
        decompressor.stream_reader(archive, read_across_frames=True)
    )
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"a record starts with {version[:40]!r}")
        fields = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip(" \t")
        block = stream.read(int(fields.get("content-length", 0)))
        if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
            raise ValueError(f"the record {fields.get('warc-record-id')} is cut short")
        yield WarcRecord(fields, block)

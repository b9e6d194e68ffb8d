"""Token file format: a sequence of independently decodable frames, each containing complete documents.

All integers are little-endian. Frame layout:

    header    magic `TOK1`, document count (u32), token count (u64), data size in bytes (u64), body CRC-32 (u32)
    body      per document: id (i64), token count (u32), id validity flag (u8)
              Stream VByte control bytes for the tokens' frequency ranks
              Stream VByte data bytes
"""

import struct
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa

from cardlake.errors import CardlakeError
from cardlake.llm.tokens import stream_vbyte

_MAGIC = b"TOK1"
_HEADER = struct.Struct("<4sIQQI")
_DOCUMENT_DTYPE = np.dtype([("id", "<i8"), ("tokens", "<u4"), ("has_id", "?")])


class TokenFileError(CardlakeError):
    """Raised when a token file is truncated or corrupt."""


class Frame(NamedTuple):
    doc_ids: pa.Array
    counts: np.ndarray
    ranks: np.ndarray


def write_frame(stream: BinaryIO, frame: Frame) -> None:
    documents = np.zeros(len(frame.counts), _DOCUMENT_DTYPE)
    documents["id"] = frame.doc_ids.fill_null(0).to_numpy()
    documents["tokens"] = frame.counts
    documents["has_id"] = frame.doc_ids.is_valid().to_numpy(zero_copy_only=False)
    control, data = stream_vbyte.encode(frame.ranks)
    body = b"".join(section.tobytes() for section in (documents, control, data))
    stream.write(
        _HEADER.pack(
            _MAGIC, len(documents), len(frame.ranks), len(data), zlib.crc32(body)
        )
    )
    stream.write(body)


def read_frames(stream: BinaryIO) -> Iterator[Frame]:
    while header := stream.read(_HEADER.size):
        if len(header) < _HEADER.size or not header.startswith(_MAGIC):
            raise TokenFileError("a frame has no header")
        _, n_documents, n_tokens, data_size, checksum = _HEADER.unpack(header)
        section_sizes = [
            n_documents * _DOCUMENT_DTYPE.itemsize,
            stream_vbyte.control_size(n_tokens),
            data_size,
        ]
        body = stream.read(sum(section_sizes))
        if len(body) < sum(section_sizes) or zlib.crc32(body) != checksum:
            raise TokenFileError("a frame is cut off or fails its checksum")
        documents, control, data = np.split(
            np.frombuffer(body, np.uint8), np.cumsum(section_sizes[:2])
        )
        documents = documents.view(_DOCUMENT_DTYPE)
        doc_ids = pa.array(documents["id"].copy(), mask=~documents["has_id"])
        yield Frame(
            doc_ids,
            documents["tokens"].astype(np.int64),
            stream_vbyte.decode(control, data, n_tokens),
        )

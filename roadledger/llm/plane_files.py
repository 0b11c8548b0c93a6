"""A file format for token ids: fixed-size blocks, each stored as zstandard-compressed byte planes.

Plane 0 of a block holds the least significant byte of every id, plane 1 the next, and so on. For small ids the high
planes are nearly constant and the middle one has far less entropy than the lowest, so each is compressed separately.

    planes            four zstandard frames per block, with checksums
    chunk index       Arrow stream, one row per block: first_id, n_ids, offset, plane_bytes
    document index    Arrow stream, one row per document in order: doc_id, n_tokens
    trailer           the offsets of the two indexes as little-endian uint64, then the magic bytes

Only the last block of a file may be partial. Any range of ids can be read by decompressing just the blocks it overlaps.
"""

import struct

import numpy as np
import pyarrow as pa
import zstandard

_MAGIC = b"IDPLANE1"
_TRAILER = struct.Struct("<QQ8s")
_NUM_PLANES = 4
_CHUNK_INDEX_SCHEMA = pa.schema(
    {
        "first_id": pa.int64(),
        "n_ids": pa.int64(),
        "offset": pa.int64(),
        "plane_bytes": pa.list_(pa.int64(), _NUM_PLANES),
    }
)


class PlaneWriter:
    """Streams documents to a new plane file, buffering at most one block and the two indexes."""

    def __init__(self, sink: pa.NativeFile, block_ids: int, level: int):
        self.n_ids = 0
        self.n_docs = 0
        self._sink = sink
        self._block_ids = block_ids
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._pending = np.empty(0, "<u4")
        self._chunks: list[dict] = []
        self._documents: list[pa.RecordBatch] = []

    def add(
        self, doc_ids: pa.Array, n_tokens: np.ndarray, token_ids: np.ndarray
    ) -> None:
        self._documents.append(
            pa.record_batch({"doc_id": doc_ids, "n_tokens": n_tokens.astype(np.int64)})
        )
        self.n_docs += len(doc_ids)
        self.n_ids += len(token_ids)
        self._pending = np.concatenate([self._pending, token_ids.astype("<u4")])
        while len(self._pending) >= self._block_ids:
            self._write_block()

    def finish(self) -> None:
        if len(self._pending):
            self._write_block()
        chunk_index_offset = self._write_index(
            pa.Table.from_pylist(self._chunks, _CHUNK_INDEX_SCHEMA)
        )
        doc_index_offset = self._write_index(
            pa.Table.from_batches(self._documents).combine_chunks()
        )
        self._sink.write(_TRAILER.pack(chunk_index_offset, doc_index_offset, _MAGIC))

    def _write_block(self) -> None:
        block, self._pending = (
            self._pending[: self._block_ids],
            self._pending[self._block_ids :],
        )
        frames = [
            self._compressor.compress(plane.copy())
            for plane in block.view(np.uint8).reshape(-1, _NUM_PLANES).T
        ]
        entry = (
            len(self._chunks) * self._block_ids,
            len(block),
            self._sink.tell(),
            [len(frame) for frame in frames],
        )
        self._chunks.append(dict(zip(_CHUNK_INDEX_SCHEMA.names, entry)))
        self._sink.write(b"".join(frames))

    def _write_index(self, index: pa.Table) -> int:
        buffer = pa.BufferOutputStream()
        with pa.ipc.new_stream(
            buffer, index.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
        ) as stream:
            stream.write_table(index)
        offset = self._sink.tell()
        self._sink.write(buffer.getvalue())
        return offset


class PlaneReader:
    """Random-access reader for one plane file. ``chunks`` and ``documents`` are its two indexes."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        self._decompressor = zstandard.ZstdDecompressor()
        trailer_offset = max(source.size() - _TRAILER.size, 0)
        trailer = source.read_at(_TRAILER.size, trailer_offset)
        if len(trailer) < _TRAILER.size or not trailer.endswith(_MAGIC):
            raise ValueError("This is not a complete file of token planes.")
        chunk_index_offset, doc_index_offset, _ = _TRAILER.unpack(trailer)
        self.chunks = pa.ipc.open_stream(
            source.read_at(doc_index_offset - chunk_index_offset, chunk_index_offset)
        ).read_all()
        self.documents = pa.ipc.open_stream(
            source.read_at(trailer_offset - doc_index_offset, doc_index_offset)
        ).read_all()
        self._first_ids = self.chunks["first_id"].to_numpy()

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)`` of the file, as little-endian uint32."""
        if stop <= start:
            return np.empty(0, "<u4")
        first_block, last_block = (
            np.searchsorted(self._first_ids, [start, stop - 1], "right") - 1
        )
        token_ids = np.concatenate(
            [
                self._block(chunk)
                for chunk in self.chunks[first_block : last_block + 1].to_pylist()
            ]
        )
        return token_ids[
            start - self._first_ids[first_block] : stop - self._first_ids[first_block]
        ]

    def _block(self, chunk: dict) -> np.ndarray:
        frames = memoryview(
            self._source.read_at(sum(chunk["plane_bytes"]), chunk["offset"])
        )
        block = np.empty((chunk["n_ids"], _NUM_PLANES), np.uint8)
        for plane, size in enumerate(chunk["plane_bytes"]):
            block[:, plane] = np.frombuffer(
                self._decompressor.decompress(frames[:size]), np.uint8
            )
            frames = frames[size:]
        return block.view("<u4").ravel()

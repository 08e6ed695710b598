"""Token id file format that stores each block as separately compressed bit or byte planes.

The high and low bits of token ids have different distributions, so they compress better
separately. All numbers are little-endian::

    planes       one zstandard frame per plane per block, least significant plane first
    chunk index  int64 start offset of each frame, then the end offset of the last frame
    documents    int64 doc_id of each document, then the int64 token count of each
    trailer      document count, token count, ids per block, bytes per id, bits per plane, "QMTP"
"""

import struct
from dataclasses import astuple, dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

from quartermill.llm.arrays import sizes_to_offsets

MAGIC = b"QMTP"
_TRAILER_FORMAT = "<qqiBB4s"
_INDEX_TYPE = np.dtype("<i8")


@dataclass(frozen=True)
class PlaneLayout:
    """Parameters for transposing a block of token ids into planes."""

    block_ids: int
    id_bytes: int
    plane_bits: int

    def __post_init__(self):
        if (
            self.block_ids < 1
            or self.id_bytes not in (1, 2, 3, 4)
            or self.plane_bits not in (1, 8)
        ):
            raise ValueError(f"no such layout: {self}")

    @property
    def shifts(self) -> range:
        """The bit offset of each plane within an id."""
        return range(0, 8 * self.id_bytes, self.plane_bits)

    def to_planes(self, ids: np.ndarray) -> list[np.ndarray]:
        """Transpose a block of ids into bit or byte planes."""
        planes = [(ids >> shift).astype(np.uint8) for shift in self.shifts]
        return (
            planes
            if self.plane_bits == 8
            else [np.packbits(plane & 1) for plane in planes]
        )

    def from_planes(self, planes: list[bytes], count: int) -> np.ndarray:
        """Reconstruct a block of ``count`` ids from its planes. Inverse of `to_planes`."""
        ids = np.zeros(count, "<u4")
        for shift, plane in zip(self.shifts, planes, strict=True):
            values = np.frombuffer(plane, np.uint8)
            values = (
                values if self.plane_bits == 8 else np.unpackbits(values, count=count)
            )
            ids |= values.astype(np.uint32) << shift
        return ids


class PlaneWriter:
    """Streams documents to a file, buffering less than one block of ids between calls."""

    def __init__(self, sink: pa.NativeFile, layout: PlaneLayout):
        self._sink, self._layout = sink, layout
        self._compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
        self._waiting = np.zeros(0, np.int32)
        self._frame_sizes: list[int] = []
        self.doc_ids: list[int] = []
        self.lengths: list[int] = []

    def add(self, doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> None:
        """Append documents whose token ids are concatenated in ``ids``."""
        self.doc_ids += doc_ids.tolist()
        self.lengths += lengths.tolist()
        self._waiting = np.concatenate([self._waiting, ids])
        while len(self._waiting) >= self._layout.block_ids:
            self._write_block()

    def finish(self) -> None:
        """Flush any partial block, then write the indexes and trailer."""
        if len(self._waiting):
            self._write_block()
        for index in (sizes_to_offsets(self._frame_sizes), self.doc_ids, self.lengths):
            self._sink.write(np.asarray(index, _INDEX_TYPE).tobytes())
        counts = len(self.doc_ids), sum(self.lengths)
        self._sink.write(
            struct.pack(_TRAILER_FORMAT, *counts, *astuple(self._layout), MAGIC)
        )

    def _write_block(self) -> None:
        block, self._waiting = np.split(self._waiting, [self._layout.block_ids])
        for plane in self._layout.to_planes(block):
            self._frame_sizes.append(self._sink.write(self._compressor.compress(plane)))


class PlaneReader:
    """Random-access reader that loads only the blocks covering the requested range of ids.

    Document ``doc_ids[i]`` spans positions ``offsets[i]`` to ``offsets[i + 1]`` (exclusive).
    """

    def __init__(self, source: pa.NativeFile):
        trailer_size = struct.calcsize(_TRAILER_FORMAT)
        index_end = source.size() - trailer_size
        trailer = source.read_at(trailer_size, max(index_end, 0))
        if index_end < 0 or not trailer.endswith(MAGIC):
            raise ValueError("not a complete file of token planes")
        n_docs, self._n_ids, *layout, _ = struct.unpack(_TRAILER_FORMAT, trailer)
        self._source = source
        self._layout = PlaneLayout(*layout)
        self._decompressor = zstandard.ZstdDecompressor()
        n_offsets = (
            -(-self._n_ids // self._layout.block_ids) * len(self._layout.shifts) + 1
        )
        index_size = (n_offsets + 2 * n_docs) * _INDEX_TYPE.itemsize
        index = np.frombuffer(
            source.read_at(index_size, index_end - index_size), _INDEX_TYPE
        )
        self._frames, self.doc_ids, lengths = np.split(
            index, [n_offsets, n_offsets + n_docs]
        )
        self.offsets = sizes_to_offsets(lengths)

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the ids at token positions ``[start, stop)``, relative to the start of the file."""
        if not 0 <= start <= stop <= self._n_ids:
            raise IndexError(
                f"ids {start} to {stop} are not among the file's {self._n_ids}"
            )
        size = self._layout.block_ids
        blocks = [
            self._read_block(index) for index in range(start // size, -(-stop // size))
        ]
        return np.concatenate([np.zeros(0, "<u4"), *blocks])[start % size :][
            : stop - start
        ]

    def _read_block(self, block_index: int) -> np.ndarray:
        n_planes = len(self._layout.shifts)
        size = self._layout.block_ids
        frame_offsets = self._frames[block_index * n_planes :][: n_planes + 1]
        data = self._source.read_at(
            frame_offsets[-1] - frame_offsets[0], frame_offsets[0]
        )
        planes = [
            self._decompressor.decompress(data[start:stop])
            for start, stop in pairwise(frame_offsets - frame_offsets[0])
        ]
        return self._layout.from_planes(
            planes, min(size, self._n_ids - block_index * size)
        )

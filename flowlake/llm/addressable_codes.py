"""The token file format: directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Token ids are assigned codes in descending frequency order, and each code is split into chunks,
least significant bits first. Level k stores the k-th chunk of every code that has one, a
continuation bitmap, and a rank directory for that bitmap. A code's position in the next level is
the rank of its continuation bit, so reading any token takes a few short reads per level and never
requires decoding a whole block.

A file is ``MAGIC``, the number of sections, their offsets, and the sections, all little-endian:

    doc_ids int64 | has_id uint8 | doc_borders int64 | ids by code uint32 | chunk widths uint8
    then for each level: chunks | continuation bitmap | ranks int64, one per 512 bits
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from flowlake.llm.tokenizing import TOKEN_ID_DTYPE

MAGIC = b"TOKDAC01"
CHUNK_BITS = (8, 4, 4, 8, 8)

_INT64, _BYTE = np.dtype("<i8"), np.dtype("u1")
_RANK_BLOCK_BITS = 512
_DOC_IDS, _HAS_ID, _DOC_BORDERS, _IDS, _WIDTHS, _FIRST_LEVEL = range(6)
_SECTIONS_PER_LEVEL = 3


def write_file(
    sink: pa.NativeFile,
    doc_ids: pa.Array,
    doc_lengths: np.ndarray,
    batches: Sequence[np.ndarray],
) -> None:
    """Write a token file from per-document token counts and ordered ``batches`` of token ids."""
    counts = np.zeros(max(int(batch.max()) for batch in batches) + 1, np.int64)
    for batch in batches:
        counts += np.bincount(batch, minlength=len(counts))
    token_ids = np.argsort(-counts, kind="stable")
    codes = np.argsort(token_ids).astype(np.min_scalar_type(len(token_ids)))
    sections = [
        doc_ids.fill_null(0).to_numpy().astype(_INT64),
        doc_ids.is_valid().to_numpy(zero_copy_only=False).astype(_BYTE),
        np.cumulative_sum(doc_lengths, include_initial=True).astype(_INT64),
        token_ids[: np.count_nonzero(counts)].astype(TOKEN_ID_DTYPE),
        np.array(CHUNK_BITS, _BYTE),
        *_encode_levels(np.concatenate([codes[batch] for batch in batches])),
    ]
    header_bytes = len(MAGIC) + _INT64.itemsize * (len(sections) + 2)
    offsets = np.cumsum([header_bytes, *(section.nbytes for section in sections)])
    for part in (MAGIC, np.array([len(sections), *offsets], _INT64), *sections):
        sink.write(part)


class TokenFile:
    """Random-access token file reader that fetches only the bytes each lookup needs."""

    def __init__(self, source: pa.NativeFile) -> None:
        if source.read_at(len(MAGIC), 0) != MAGIC:
            raise ValueError("not a token file")
        self._source = source
        (n_sections,) = self._values(len(MAGIC), _INT64, 1)
        self._offsets = self._values(
            len(MAGIC) + _INT64.itemsize, _INT64, n_sections + 1
        )
        if self._offsets[-1] != source.size():
            raise ValueError(
                f"a token file of {self._offsets[-1]} bytes has {source.size()}"
            )
        self._ids = self._section(_IDS, TOKEN_ID_DTYPE)
        self._widths = self._section(_WIDTHS, _BYTE).tolist()

    def documents(self) -> tuple[pa.Array, np.ndarray]:
        """Return the document ids and the token offsets of the document boundaries."""
        has_id = self._section(_HAS_ID, _BYTE).astype(bool)
        doc_ids = pa.array(self._section(_DOC_IDS, _INT64), mask=~has_id)
        return doc_ids, self._section(_DOC_BORDERS, _INT64)

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``[start, stop)``."""
        codes = np.zeros(stop - start, np.uint32)
        pending = np.arange(stop - start)
        level, shift = _FIRST_LEVEL, 0
        for width in self._widths:
            if not len(pending):
                break
            stop = start + len(pending)
            codes[pending] |= (
                self._chunks(level, width, start, stop).astype("u4") << shift
            )
            pending = pending[self._chunks(level + 1, 1, start, stop).view(bool)]
            start = self._rank(level + 1, start)
            level = level + _SECTIONS_PER_LEVEL
            shift = shift + width
        return self._ids[codes]

    def _rank(self, bitmap: int, position: int) -> int:
        """Count the set bits before ``position``."""
        block = position // _RANK_BLOCK_BITS
        (base_rank,) = self._values(
            self._offsets[bitmap + 1] + _INT64.itemsize * block, _INT64, 1
        )
        return int(base_rank) + np.count_nonzero(
            self._chunks(bitmap, 1, block * _RANK_BLOCK_BITS, position)
        )

    def _chunks(self, section: int, width: int, start: int, stop: int) -> np.ndarray:
        per_byte = 8 // width
        start_byte = start // per_byte
        stop_byte = -(-stop // per_byte)
        packed = self._values(
            self._offsets[section] + start_byte, _BYTE, stop_byte - start_byte
        )
        chunks = np.stack(
            [packed >> shift & 2**width - 1 for shift in range(0, 8, width)], axis=1
        )
        return chunks.ravel()[
            start - start_byte * per_byte : stop - start_byte * per_byte
        ]

    def _section(self, section: int, dtype: np.dtype) -> np.ndarray:
        start, stop = self._offsets[section : section + 2]
        return self._values(start, dtype, (stop - start) // dtype.itemsize)

    def _values(self, offset: int, dtype: np.dtype, count: int) -> np.ndarray:
        return np.frombuffer(
            self._source.read_at(dtype.itemsize * count, offset), dtype, count
        )


def _encode_levels(codes: np.ndarray) -> Iterator[np.ndarray]:
    for width in CHUNK_BITS:
        high_bits = codes >> width
        has_next_chunk = high_bits > 0
        bitmap = np.packbits(has_next_chunk, bitorder="little")
        block_starts = np.arange(0, len(bitmap), _RANK_BLOCK_BITS // 8)
        block_counts = np.add.reduceat(
            np.bitwise_count(bitmap), block_starts, dtype=np.int64
        )
        yield _pack_chunks((codes & 2**width - 1).astype(_BYTE), width)
        yield bitmap
        yield np.cumulative_sum(block_counts, include_initial=True).astype(_INT64)
        codes = high_bits[has_next_chunk]


def _pack_chunks(chunks: np.ndarray, width: int) -> np.ndarray:
    per_byte = 8 // width
    packed = np.zeros(-(-len(chunks) // per_byte), _BYTE)
    for slot in range(per_byte):
        slot_chunks = chunks[slot::per_byte]
        packed[: len(slot_chunks)] |= slot_chunks << slot * width
    return packed

"""Compact files of token ids: patched frame-of-reference blocks.

A file holds blocks of BLOCK ids, an index of where each block starts, and the
ids and lengths of its documents. A block stores its minimum and the distance
of each id from it at a bit width that fits most of them; the rest are listed
as exceptions. Layout, little-endian:

    magic | blocks | index: uint64 per block | documents: Arrow stream | trailer
    block: minimum uint32, width uint8, exceptions uint16, count uint16,
           packed distances, exception places uint16, exception distances uint32
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

MAGIC = b"TOKFOR01"
BLOCK = 1024
#: Share of the distances in a block that its bit width must fit.
PERCENTILE = 95
HEAD = struct.Struct("<IBHH")
TRAILER = struct.Struct("<QQQ8s")
#: Blocks coded at once.
GROUP = 256


def pack(ids: np.ndarray) -> list[bytes]:
    """Code ids block by block; only the last block may be shorter."""
    whole = len(ids) // BLOCK * BLOCK
    out = _pack(ids[:whole].reshape(-1, BLOCK)) if whole else []
    return out + (_pack(ids[whole:].reshape(1, -1)) if whole < len(ids) else [])


def _pack(blocks: np.ndarray) -> list[bytes]:
    n = blocks.shape[1]
    low = blocks.min(axis=1)
    gaps = blocks - low[:, None]
    at = min(n - 1, n * PERCENTILE // 100)
    widths = np.ceil(np.log2(np.partition(gaps, at, axis=1)[:, at].astype(np.float64) + 1)).astype(np.int64)
    out: list[bytes] = [b""] * len(blocks)
    for width in np.unique(widths):
        rows = np.flatnonzero(widths == width)
        part = gaps[rows]
        bits = (part[:, :, None] >> np.arange(width, dtype=np.uint32)) & 1
        packed = np.packbits(bits.astype(np.uint8).reshape(len(rows), -1), axis=1, bitorder="little")
        over = part >= (1 << int(width))
        for i, row in enumerate(rows):
            places = np.flatnonzero(over[i]).astype("<u2")
            head = HEAD.pack(int(low[row]), int(width), len(places), n)
            out[row] = b"".join((head, packed[i].tobytes(), places.tobytes(), part[i][places].astype("<u4").tobytes()))
    return out


def unpack(data: bytes, starts: np.ndarray) -> np.ndarray:
    """The ids of the blocks of ``data`` that begin at ``starts``."""
    heads = [HEAD.unpack_from(data, s) for s in starts]
    rows: list[np.ndarray | None] = [None] * len(heads)
    same: dict[tuple[int, int], list[int]] = {}
    for i, (_, width, _, n) in enumerate(heads):
        same.setdefault((width, n), []).append(i)
    for (width, n), members in same.items():
        size = (width * n + 7) // 8
        packed = np.array([np.frombuffer(data, np.uint8, size, starts[i] + HEAD.size) for i in members]).reshape(len(members), size)
        bits = np.unpackbits(packed, axis=1, count=width * n, bitorder="little").reshape(len(members), n, width)
        wide = np.zeros((len(members), n, 32), np.uint8)
        wide[:, :, :width] = bits
        gaps = np.packbits(wide, axis=2, bitorder="little").view("<u4")[:, :, 0]
        for i, gap in zip(members, gaps):
            low, _, exceptions, _ = heads[i]
            at = int(starts[i]) + HEAD.size + size
            places = np.frombuffer(data, "<u2", exceptions, at)
            gap[places] = np.frombuffer(data, "<u4", exceptions, at + 2 * exceptions)
            rows[i] = gap + np.uint32(low)
    return np.concatenate(rows) if rows else np.zeros(0, np.uint32)


class Writer:
    """Write documents one after another to an open binary file; ``close`` adds the index."""

    def __init__(self, file, key: pa.DataType) -> None:
        self.file, self.key = file, key
        self.at = file.write(MAGIC)
        self.starts: list[int] = []
        self.docs: list[tuple[object, int]] = []
        self.waiting: list[np.ndarray] = []
        self.held = self.total = 0

    def add(self, key, ids: np.ndarray) -> None:
        self.docs.append((key, len(ids)))
        self.waiting.append(ids)
        self.held += len(ids)
        if self.held >= GROUP * BLOCK:
            self._flush(self.held // BLOCK * BLOCK)

    def _flush(self, count: int) -> None:
        ids = np.concatenate(self.waiting) if self.waiting else np.zeros(0, np.uint32)
        for at in range(0, count, GROUP * BLOCK):
            for block in pack(ids[at : min(count, at + GROUP * BLOCK)]):
                self.starts.append(self.at)
                self.at += self.file.write(block)
        self.waiting, self.held, self.total = [ids[count:]], len(ids) - count, self.total + count

    def close(self) -> int:
        """Finish the file and return the number of ids in it."""
        self._flush(self.held)
        index = self.at
        self.at += self.file.write(np.array(self.starts, "<u8").tobytes())
        keys, sizes = [k for k, _ in self.docs], [n for _, n in self.docs]
        listed = pa.record_batch([pa.array(keys, self.key), pa.array(sizes, pa.int64())], ["key", "n_tokens"])
        with pa.ipc.new_stream(self.file, listed.schema) as out:
            out.write_batch(listed)
        self.file.write(TRAILER.pack(index, self.at, self.total, MAGIC))
        return self.total


def read(file) -> Iterator[tuple[object, np.ndarray]]:
    """(key, ids) of each document of an open file, holding a group of blocks and one document at a time."""
    size = file.size()
    file.seek(size - TRAILER.size)
    index, docs, _, magic = TRAILER.unpack(file.read(TRAILER.size))
    if magic != MAGIC:
        raise ValueError("not a token file")
    file.seek(index)
    starts = np.append(np.frombuffer(file.read(docs - index), "<u8").astype(np.int64), index)
    listed = pa.ipc.open_stream(file.read(size - TRAILER.size - docs)).read_all()

    held, group = np.zeros(0, np.uint32), 0
    for key, count in zip(listed["key"].to_pylist(), listed["n_tokens"].to_pylist()):
        parts = [held]
        while sum(map(len, parts)) < count:
            upto = min(group + GROUP, len(starts) - 1)
            file.seek(int(starts[group]))
            data = file.read(int(starts[upto] - starts[group]))
            parts.append(unpack(data, starts[group:upto] - starts[group]))
            group = upto
        held = np.concatenate(parts) if len(parts) > 1 else held
        yield key, held[:count]
        held = held[count:]

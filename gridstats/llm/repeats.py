"""Remove passages that occur more than once, by blockwise suffix sorting with a difference cover.

Suffixes are compared to WINDOW bytes. Sorting them all would take many times
the corpus, so a difference cover goes first: every two positions are the same
short distance before positions of the cover. If a window repeats, then so does
the string at one of its cover positions. The cover is a seventh of all
suffixes; once those are ranked as tied or not, only suffixes before tied ones
are sorted. Each sort handles one bucket of suffixes at a time. Order within a
bucket is by fingerprint, as only ties matter here.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ._common import raw_texts, scratch, slices, store, table

WINDOW = 200
#: Any difference modulo PERIOD is one between two of these.
COVER = (0, 1, 3, 13, 32, 36, 43, 52)
PERIOD = 57
SAMPLE = WINDOW - PERIOD + 1
BLOCK_BYTES = 4 << 20
#: Text bytes per bucket of suffixes, and the least number of buckets as a power of two.
BUCKET_BYTES = 64 << 20
LEAST_BITS = 8
SLICE = 1 << 15

BLOCKS = "docs array<long>, sizes array<int>, data binary"
REQUEST = "bucket int, no long, keys binary, texts binary"
REPLY = "no long, bucket int, tied binary, texts binary"


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def fingerprints(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """64-bit fingerprints of the ``length`` bytes (a multiple of 8) from each of the ascending ``starts``."""
    out = np.empty(len(starts), np.uint64)
    cuts = np.searchsorted(starts, np.arange(0, len(data) + SLICE, SLICE))
    for at, (a, b) in enumerate(zip(cuts, cuts[1:])):
        if a < b:
            part = data[at * SLICE : (at + 1) * SLICE + length]
            level = _mix(np.ndarray(len(part) - 7, "<u8", part.tobytes(), 0, (1,)) + np.uint64(length))
            place, width, found = starts[a:b] - at * SLICE, 8, np.zeros(b - a, np.uint64)
            while width <= length:
                if length & width:
                    found = _mix(found * np.uint64(0x9E3779B97F4A7C15) + level[place])
                    place = place + width
                width *= 2
                if width <= length:
                    level = _mix(level[: -width // 2] * np.uint64(0xBF58476D1CE4E5B9) + level[width // 2 :])
            out[a:b] = found
    return out


class Block:
    """Some documents one after another, with what earlier sorts have found about them."""

    def __init__(self, row: dict, bits: int) -> None:
        self.row, self.bits = row, bits
        size = sum(row["sizes"])
        self.raw = pa.decompress(row["data"], size, "zstd", asbytes=True) if size else b""
        self.data = np.frombuffer(self.raw, np.uint8)
        self.ends = np.cumsum(row["sizes"], dtype=np.int64)
        self.begins = self.ends - np.array(row["sizes"], np.int64)

    def _whole(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Those starts whose string ends within the document."""
        return starts[starts + length <= self.ends[np.searchsorted(self.ends, starts, "right")]] if len(starts) else starts

    def cover(self) -> tuple[np.ndarray, np.ndarray]:
        every = (np.arange(0, len(self.data), PERIOD)[:, None] + np.array(COVER)).ravel()
        starts = self._whole(every[every < len(self.data)], SAMPLE)
        return starts, fingerprints(self.data, starts, SAMPLE) >> np.uint64(32 - self.bits)

    def texts(self) -> np.ndarray:
        """A fingerprint of each document that is long enough to repeat; 0 for others."""
        return np.array([xxhash.xxh3_64_intdigest(self.raw[a:b]) | 1 if b - a >= WINDOW else 0 for a, b in zip(self.begins, self.ends)], np.uint64)

    def copies(self, texts: np.ndarray, replies: list[dict]) -> tuple[np.ndarray, np.ndarray]:
        """Which documents have an exact copy, and which of those another one stands for."""
        keys, first, count = np.unique(texts, return_index=True, return_counts=True)
        known = _answers(replies, "texts")
        place = np.searchsorted(keys[keys > 0], texts)
        state = np.append(known, 0)[place] * (texts > 0)
        lead = np.zeros(len(texts), bool)
        lead[first] = True
        copied = (texts > 0) & ((state > 0) | (count[np.searchsorted(keys, texts)] > 1))
        return copied, copied & ((state == 2) | ~lead)

    def suspects(self, replies: list[dict], skip: np.ndarray) -> np.ndarray:
        """Starts of the windows that may repeat: those that hold a tied sample."""
        starts, keys = self.cover()
        tied = _tied(keys, replies)
        near = np.zeros(len(self.data) + PERIOD, np.int32)
        near[starts[tied]] += 1
        near[starts[tied] + PERIOD] -= 1
        open_ = np.cumsum(near)[PERIOD - 1 : -1] > 0
        for i in np.flatnonzero(skip):
            open_[self.begins[i] : self.ends[i]] = False
        return self._whole(np.flatnonzero(open_), WINDOW)


def _tied(keys: np.ndarray, replies: list[dict]) -> np.ndarray:
    """For each key, whether it occurs again in this block or, by the replies, in another."""
    _, place, count = np.unique(keys, return_inverse=True, return_counts=True)
    return ((count > 1) | _answers(replies, "tied").astype(bool))[place] if len(keys) else np.zeros(0, bool)


def _answers(replies: list[dict], name: str) -> np.ndarray:
    """Replies in order of the buckets, and so of the sorted keys."""
    parts = [np.frombuffer(r[name], np.uint8) for r in sorted(replies, key=lambda r: r["bucket"])]
    return np.concatenate([*parts, np.zeros(0, np.uint8)])


def _requests(no: int, keys: np.ndarray, shift: int, width: int, texts: np.ndarray, bits: int) -> pa.RecordBatch:
    """The distinct keys of a block by bucket, the bits above ``shift``; the lower ``width`` bytes of each are sent."""
    keys, texts = np.unique(keys), np.unique(texts[texts > 0])
    bounds = np.arange(1 << bits, dtype=np.uint64)
    cut = [np.append(np.searchsorted(many, bounds << np.uint64(up)), len(many)) for many, up in ((keys, shift), (texts, 64 - bits))]
    low = keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]
    rows = [(b, no, low[cut[0][b] : cut[0][b + 1]].tobytes(), texts[cut[1][b] : cut[1][b + 1]].tobytes()) for b in range(1 << bits)]
    rows = [r for r in rows if r[2] or r[3]]
    kinds = [pa.int32(), pa.int64(), pa.binary(), pa.binary()]
    return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 4, kinds)], ["bucket", "no", "keys", "texts"])


def _sorted_bucket(width: int):
    """Sort one bucket of suffixes and tell each block which of its keys another block has too."""

    def ties(rows: pa.Table) -> pa.Table:
        numbers = rows["no"].to_numpy()
        keys, texts = [], []
        for packed, text in zip(rows["keys"].to_pylist(), rows["texts"].to_pylist()):
            wide = np.zeros((len(packed) // width, 8), np.uint8)
            wide[:, :width] = np.frombuffer(packed, np.uint8).reshape(-1, width)
            keys.append(wide.view("<u8")[:, 0])
            texts.append(np.frombuffer(text, "<u8"))
        tied, copied = [], []
        for many, out in ((keys, tied), (texts, copied)):
            joint = np.concatenate(many)
            order = np.argsort(joint, kind="stable")
            ranked = joint[order]
            same = ranked[1:] == ranked[:-1]
            again, next_ = np.append(False, same), np.append(same, False)
            state = np.zeros(len(joint), np.uint8)
            state[order] = np.where(again, 2, np.where(next_, 1, 0))
            out += np.split(state, np.cumsum([len(x) for x in many])[:-1])
        return pa.table([pa.array(numbers), rows["bucket"], pa.array([x.tobytes() for x in tied], pa.binary()), pa.array([x.tobytes() for x in copied], pa.binary())], ["no", "bucket", "tied", "texts"])

    return ties


def _blocks(docs: DataFrame) -> DataFrame:
    def pack(batches):
        ids, texts, size = [], [], 0

        def block():
            data = pa.compress(b"".join(texts), "zstd", asbytes=True)
            return pa.record_batch([pa.array([ids], pa.list_(pa.int64())), pa.array([list(map(len, texts))], pa.list_(pa.int32())), pa.array([data], pa.binary())], ["docs", "sizes", "data"])

        for batch in slices(batches):
            for doc, text in zip(batch["doc_id"].to_pylist(), raw_texts(batch["text"])):
                ids.append(doc)
                texts.append(text)
                size += len(text)
                if size >= BLOCK_BYTES:
                    yield block()
                    ids, texts, size = [], [], 0
        if ids:
            yield block()

    return docs.mapInArrow(pack, BLOCKS).withColumn("no", F.monotonically_increasing_id())


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_bytes, kept, spans) of each document: what stays, and the (start, end) byte runs that go.

    A byte goes if a WINDOW-byte string over it also starts anywhere else, in
    the same document or another. Null counts as empty; rows may repeat.
    """
    folder = scratch(docs, "repeats")
    blocks = store(_blocks(docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))), folder, "blocks")
    size = blocks.select(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda s, x: s + x))).first()[0] or 0
    bits = max(LEAST_BITS, (size // BUCKET_BYTES).bit_length())

    def rows(batches):
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                yield row, Block(row, bits)

    def ask_cover(batches):
        for row, block in rows(batches):
            yield _requests(row["no"], block.cover()[1], 32, 4, block.texts(), bits)

    def ask_windows(batches):
        for row, block in rows(batches):
            skip = block.copies(block.texts(), row["cover"] or [])[1]
            starts = block.suspects(row["cover"] or [], skip)
            yield _requests(row["no"], fingerprints(block.data, starts, WINDOW), 64 - bits, 7, np.zeros(0, np.uint64), bits)

    def finish(batches):
        for row, block in rows(batches):
            copied, skip = block.copies(block.texts(), row["cover"] or [])
            starts = block.suspects(row["cover"] or [], skip)
            hit = starts[_tied(fingerprints(block.data, starts, WINDOW), row["windows"] or [])]
            step = np.zeros(len(block.data) + 1, np.int32)
            step[hit] += 1
            step[hit + WINDOW] -= 1
            gone = np.cumsum(step[:-1]) > 0
            out = []
            for doc, a, b, whole in zip(row["docs"], block.begins, block.ends, copied):
                mask = np.ones(b - a, bool) if whole else gone[a:b]
                edge = np.flatnonzero(np.diff(np.concatenate(([0], mask.view(np.int8), [0]))))
                out.append((doc, b - a, block.data[a:b][~mask].tobytes(), [{"start": s, "end": e} for s, e in zip(edge[::2], edge[1::2])]))
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*out), [pa.int64(), pa.int64(), pa.binary(), span])], ["doc_id", "n_bytes", "kept", "spans"])

    def answers(asked: DataFrame, width: int, name: str) -> DataFrame:
        found = store(asked.groupBy("bucket").applyInArrow(_sorted_bucket(width), REPLY), folder, name)
        return found.groupBy("no").agg(F.collect_list(F.struct("bucket", "tied", "texts")).alias(name))

    cover = answers(blocks.mapInArrow(ask_cover, REQUEST), 4, "cover")
    ranked = blocks.join(cover, "no", "left")
    windows = answers(ranked.mapInArrow(ask_windows, REQUEST), 7, "windows")
    return ranked.join(windows, "no", "left").mapInArrow(finish, "doc_id long, n_bytes long, kept binary, spans array<struct<start:long,end:long>>")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is left without repeated passages."""
    found = remove_repeats(table(spark, tables_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))

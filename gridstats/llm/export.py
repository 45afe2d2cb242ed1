"""Write the token ids of a corpus as files in order of the document ids, and read them back."""

from __future__ import annotations

import os
import re
import struct
import uuid
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from . import tokenfile
from ._common import filesystem, scratch, slices, store, table, tasks

END = 2
#: Encoded words that a task remembers before it starts afresh.
REMEMBERED = 1_000_000


#: A space that is not the last white space before a word: the byte-level split may not cut before it.
RUN = re.compile(r"\s (?:\s|\Z)")
MARKS = ".,;:!?\"')]}%*$&#|-"


def _byte_letters() -> dict[int, str]:
    """The letters by which byte-level vocabularies write the bytes that aren't printable."""
    hidden = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
    return {byte: chr(0x100 + i) for i, byte in enumerate(hidden)}


class PieceEncoder(dict):
    """Ids, as bytes, of each text piece that follows a space, encoded once and remembered.

    The byte-level split always cuts before a space, except within a run of
    white space; texts with such runs are encoded whole. Words and the marks
    after them are pre-tokens of their own, so the model can take them as they
    are; all other pieces go through the whole tokenizer.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__()
        self.tokenizer, self.model, self.letters = tokenizer, tokenizer.model, _byte_letters()

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        line, newline, rest = piece.partition("\n")
        if newline and line[-1:].strip() and rest[:1].strip():
            ids = self[line] + self.merged("\n") + self.token_ids("", rest)
        else:
            ids = self.token_ids(" ", piece)
        self[piece] = ids
        return ids

    def token_ids(self, space: str, piece: str) -> bytes:
        word = piece.rstrip(MARKS)
        if not word.isalpha():
            return self.whole(space + piece)
        return self.merged(space + word) + (self.merged(piece[len(word) :]) if len(word) < len(piece) else b"")

    def merged(self, token: str) -> bytes:
        if token.isascii():
            written = token.replace(" ", self.letters[32]).replace("\n", self.letters[10])
        else:
            written = token.encode().decode("latin-1").translate(self.letters)
        return struct.pack(f"<{len(ids)}I", *ids) if (ids := [t.id for t in self.model.tokenize(written)]) else b""

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: str) -> np.ndarray:
        if RUN.search(text):
            return np.frombuffer(self.whole(text), "<u4")
        first, *rest = text.split(" ")
        return np.frombuffer(self.whole(first) + b"".join([self[x] for x in rest]), "<u4")


@lru_cache(maxsize=2)
def _encoder(definition: str) -> PieceEncoder:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    return PieceEncoder(tokenizer)


def write_tokens(df: DataFrame, path: str, tokenizer: str, key: str = "doc_id", text: str = "text", end: int = END) -> DataFrame:
    """Encode each text, add ``end``, and write the files below ``path``; returns their (part, name, n_tokens).

    Documents are in ascending order of ``key`` over the files in order of
    ``part``, null first; null texts count as empty. A task writes under a name
    of its own and renames the finished file, so a repeated task does no harm.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    ordered = df.select(F.col(key).alias("key"), F.col(text).alias("text"))
    ordered = ordered.repartitionByRange(tasks(df.sparkSession), "key").sortWithinPartitions("key", F.xxhash64("text"))

    def write(batches):
        encoder, writer, part = _encoder(definition), None, TaskContext.get().partitionId()
        files, folder = filesystem(path)
        draft, name = f"{folder}/.{uuid.uuid4().hex}", f"part-{part:06d}.tok"
        for batch in slices(batches):
            if writer is None:
                files.create_dir(folder)
                file = files.open_output_stream(draft)
                writer = tokenfile.Writer(file, batch.schema.field("key").type)
            for doc, body in zip(batch["key"].to_pylist(), batch["text"].to_pylist()):
                writer.add(doc, np.append(encoder.encode(body or ""), np.uint32(end)))
        if writer:
            total = writer.close()
            file.close()
            files.move(draft, f"{folder}/{name}")
            yield pa.record_batch([pa.array([part]), pa.array([name]), pa.array([total])], ["part", "name", "n_tokens"])

    return store(ordered.mapInArrow(write, "part long, name string, n_tokens long"), path, "manifest")


def read_tokens(files: DataFrame, path: str, key: str = "doc_id", key_type: str = "long") -> DataFrame:
    """Per document of the files: key, start (ids of all documents before it), n_tokens and the CRC-32 of its ids."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))

    def summarise(batches):
        store_, folder = filesystem(path)
        for batch in batches:
            for name, at in zip(batch["name"].to_pylist(), batch["start"].to_pylist()):
                keys, rows = [], []
                with store_.open_input_file(f"{folder}/{name}") as file:
                    for doc, ids in tokenfile.read(file):
                        keys.append(doc)
                        rows.append((at, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                        at += len(ids)
                yield pa.record_batch([pa.array(keys), *(pa.array(c, pa.int64()) for c in zip(*rows))], [key, "start", "n_tokens", "ids_crc32"])

    spread = placed.repartition(tasks(files.sparkSession), "part")
    return spread.mapInArrow(summarise, f"`{key}` {key_type}, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents as token files and return what the files hold for each."""
    docs = table(spark, tables_dir, "documents")
    path = scratch(docs, "tokens")
    files = write_tokens(docs, path, os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_tokens(files, path)

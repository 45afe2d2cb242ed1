"""Byte-level BPE encoding and decoding of texts of any length.

A long text is cut into overlapping chunks that are split into pre-tokens in
parallel. Where two neighbours agree on a boundary, everything after it is the
same for both, so the text is cut there and the pieces are encoded apart.
"""

from __future__ import annotations

import base64
import hashlib
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructType

from ._common import return_memory, table, tasks

#: How the vocabularies split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

CHUNK_CHARS = 1 << 15
OVERLAP_CHARS = 1 << 10

CHUNKS = ArrayType(StructType().add("no", "integer").add("body", "string"))
EDGES = StructType().add("head", ArrayType(IntegerType())).add("tail", ArrayType(IntegerType()))
DIGEST = StructType().add("n_tokens", "long").add("ids_sha256", "string").add("decoded_sha256", "string")


class Vocabulary:
    """Merge ranks of a .tiktoken file. The driver reads the file; tasks get its content."""

    def __init__(self, path: str, split: str = SPLIT) -> None:
        with open(path, "rb") as file:
            self.content, self.split = file.read(), split

    @property
    def encoding(self) -> tiktoken.Encoding:
        return _encoding(self.content, self.split)

    def texts(self) -> tuple[list[bytes], list[str]]:
        """The bytes and the decimal form of each id."""
        return _texts(self.content)


@lru_cache(maxsize=2)
def _ranks(content: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


@lru_cache(maxsize=2)
def _encoding(content: bytes, split: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=split, mergeable_ranks=_ranks(content), special_tokens={})


@lru_cache(maxsize=2)
def _texts(content: bytes) -> tuple[list[bytes], list[str]]:
    ranks = _ranks(content)
    pieces = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        pieces[rank] = token
    return pieces, [str(i) for i in range(len(pieces))]


def _strings(column: pa.Array):
    for part in (column.slice(at, 1000) for at in range(0, len(column), 1000)):
        for x in part.to_pylist():
            yield x or ""
    return_memory()


def _id_lists(column: pa.Array):
    """The lists of a column one by one; null is empty. All ids at once would take ten times their size as objects."""
    offsets, values = column.offsets.to_numpy(), column.values.to_numpy(zero_copy_only=False)
    for start, end in zip(offsets, offsets[1:]):
        yield values[start:end].tolist()
    return_memory()


def _encoder(vocabulary: Vocabulary):
    @F.arrow_udf(ArrayType(IntegerType()))
    def encode_texts(text: pa.Array) -> pa.Array:
        ids = [vocabulary.encoding.encode_to_numpy(x, disallowed_special=()) for x in _strings(text)]
        offsets = np.cumsum([0, *map(len, ids)])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate([*ids, np.zeros(0, np.uint32)]).view(np.int32)))

    return encode_texts


def decoder(vocabulary: Vocabulary):
    """Column function from ids to the bytes they stand for; null gives no bytes."""

    @F.arrow_udf(BinaryType())
    def decode_ids(ids: pa.Array) -> pa.Array:
        pieces, _ = vocabulary.texts()
        return pa.array([b"".join([pieces[i] for i in row]) for row in _id_lists(ids)], pa.binary())

    return decode_ids


@F.arrow_udf(CHUNKS)
def _chunks(text: pa.Array, size: pa.Array) -> pa.Array:
    step = size[0].as_py() if len(size) else 1
    cut = [[{"no": i // step, "body": x[i : i + step + OVERLAP_CHARS]} for i in range(0, len(x), step)] for x in _strings(text)]
    return pa.array(cut, pa.list_(pa.struct([("no", pa.int32()), ("body", pa.string())])))


def _edge_finder(split: str):
    @F.arrow_udf(EDGES)
    def edges(body: pa.Array, size: pa.Array) -> pa.Array:
        """Pre-token boundaries at both ends of a chunk; those at the very end of the body may still move."""
        pattern, step, rows = regex.compile(split), size[0].as_py() if len(size) else 1, []
        for x in _strings(body):
            ends = [0, *(e for m in pattern.finditer(x) if (e := m.end()) < len(x))]
            rows.append({"head": [e for e in ends if e < OVERLAP_CHARS], "tail": [e - step for e in ends if e >= step]})
        return pa.array(rows, pa.struct([("head", pa.list_(pa.int32())), ("tail", pa.list_(pa.int32()))]))

    return edges


def encode(df: DataFrame, vocabulary: Vocabulary, text: str = "text", into: str = "ids", chunk: int = CHUNK_CHARS) -> DataFrame:
    """``df`` with the token ids of each text in place of the text; null and empty texts have none.

    If two chunks share no boundary, for example inside one endless word, the
    rest of that text is encoded in one piece. ``df`` must give the same rows
    in the same order when read again, as a stored table does.
    """
    ids = _encoder(vocabulary)
    keep = [c for c in df.columns if c != text]
    long = F.coalesce(F.char_length(text), F.lit(0)) > chunk
    short = df.where(~long).select(*keep, ids(text).alias(into))

    size = F.lit(chunk)
    rows = df.where(long).select(F.monotonically_increasing_id().alias("row"), F.struct(F.lit(1).alias("_"), *keep).alias("kept"), _chunks(text, size).alias("parts"))
    parts = rows.select("row", "kept", F.inline("parts")).repartition(tasks(df.sparkSession), "row", "no")
    in_row = Window.partitionBy("row").orderBy("no")
    shared = F.array_min(F.array_intersect(F.lag("edges.tail").over(in_row), F.col("edges.head")))
    marked = (
        parts.withColumn("edges", _edge_finder(vocabulary.split)("body", size))
        .withColumn("cut", F.when(F.col("no") == 0, 0).otherwise(shared))
        .withColumn("synced", F.min(F.col("cut").isNotNull()).over(in_row))
        .withColumn("start", F.when(F.col("synced"), F.col("cut")).otherwise(0))
        .withColumn("end", F.lead(F.lit(chunk) + F.col("start")).over(in_row))
        .withColumn("piece", F.sum(F.col("synced").cast("int")).over(in_row))
    )
    body = F.expr("substring(body, start + 1, coalesce(end, char_length(body)) - start)")
    joined = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("no", body.alias("body")))), lambda x: x["body"]), "")
    pieces = marked.groupBy("row", "piece").agg(joined.alias("body"), F.first("kept").alias("kept")).withColumn("ids", ids("body"))
    ordered = F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("piece", "ids"))), lambda x: x["ids"]))
    whole = pieces.groupBy("row").agg(ordered.alias("ids"), F.first("kept").alias("kept"))
    return short.unionByName(whole.select(*[F.col("kept")[c].alias(c) for c in keep], F.col("ids").alias(into)))


def _digester(vocabulary: Vocabulary):
    @F.arrow_udf(DIGEST)
    def digest(ids: pa.Array) -> pa.Array:
        pieces, numbers = vocabulary.texts()
        out = []
        for row in _id_lists(ids):
            listed = hashlib.sha256(",".join([numbers[i] for i in row]).encode()).hexdigest()
            out.append((len(row), listed, hashlib.sha256(b"".join([pieces[i] for i in row])).hexdigest()))
        counts, listed, decoded = zip(*out) if out else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(listed, pa.string()), pa.array(decoded, pa.string())], DIGEST.names)

    return digest


def document_tokens(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the bytes that they decode to."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return token_digests(docs, tokenizers)


def token_digests(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    vocabulary = Vocabulary(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoded = encode(docs.select("doc_id", "text"), vocabulary)
    return encoded.select("doc_id", _digester(vocabulary)("ids").alias("digest")).select("doc_id", "digest.*")

"""Find and mask secrets: every rule is part of one automaton that reads each text once."""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from ._common import fresh, raw_texts, table
from .automaton import Rules

#: Kinds in the order in which spans with the same start are listed, with their patterns.
#: Lengths are left to CONFIRM: each counted repeat would multiply the states of the automaton.
RULES = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""",
    "access": r"AKIA[A-Z0-9]+",
    "hex": r"[0-9a-f]{8,}",
    "github": r"gh[pousr]_[A-Za-z0-9]+",
    "slack": r"xox[abprs]-[A-Za-z0-9-]+",
    "private_key": r"-----BEGIN (RSA |EC |DSA |OPENSSH |PGP |ENCRYPTED )?PRIVATE KEY( BLOCK)?-----",
}
#: What a span of a kind must also fulfil; the span itself stays consumed when it fails.
CONFIRM = {
    "assign": re.compile(rb"""[A-Za-z_]+["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{6,}"""),
    "access": re.compile(rb"AKIA[A-Z0-9]{16,}"),
    "hex": re.compile(rb"[0-9a-f]{24,}"),
    "github": re.compile(rb"gh[pousr]_[A-Za-z0-9]{36,}"),
    "slack": re.compile(rb"xox[abprs]-[A-Za-z0-9-]{10,}"),
}
#: The line that ends a private key, or that starts the next one if the end is missing.
KEY_LINE = re.compile(rb"-----(BEGIN|END) (?:[A-Z0-9]+ )*PRIVATE KEY(?: BLOCK)?-----")
#: A key without an end: header fields, then long runs of base64 digits and shorter ones that end a line.
KEY_BODY = re.compile(
    rb"""(?:(?:\\[nr]|\s)*+[A-Za-z][A-Za-z-]*:\x20(?:(?!\\[nr])[^\n])*+)*+"""
    rb"""(?:(?:\\[nr]|[\s>|\#*"'`,\\])*+(?:[A-Za-z0-9+/=]{20,}+|[A-Za-z0-9+/=]++(?=[\x20\t\r"'`,]*+(?:\\[nr]|\n|\Z))))*+"""
)
BASE = ("assign", "access", "hex")
SPANS = ArrayType(StructType().add("kind", "string").add("start", "integer").add("end", "integer"))
DIGEST = StructType().add("n_assign", "long").add("n_access", "long").add("n_hex", "long").add("base_sha256", "string").add("spans", "string")


@lru_cache(maxsize=4)
def _rules(patterns: tuple[str, ...]) -> Rules:
    return Rules(list(patterns))


def find_secrets(data: bytes) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each secret in a UTF-8 text, in code points, ordered by start and then by rule."""
    names = list(RULES)
    spans = sorted((start, kind, end) for kind, start, end in _rules(tuple(RULES.values())).spans(data))
    out, chars, upto = [], 0, 0
    for start, kind, end in spans:
        check = CONFIRM.get(names[kind])
        if check and not check.fullmatch(data, start, end):
            continue
        if names[kind] == "private_key":
            end = _key_end(data, end)
        chars += _code_points(data[upto:start])
        upto = start
        out.append((names[kind], chars, chars + _code_points(data[start:end])))
    return out


def _key_end(data: bytes, start: int) -> int:
    """Where the private key ends whose first line ends at ``start``: after its last line, or after its body if there is none."""
    line = KEY_LINE.search(data, start)
    if line and line[1] == b"END":
        return line.end()
    return KEY_BODY.match(data, start, line.start() if line else len(data)).end()


def _code_points(data: bytes) -> int:
    return len(data) if data.isascii() else len(data.decode("utf-8", "surrogateescape"))


@F.arrow_udf(SPANS)
def secret_spans(text: pa.Array) -> pa.Array:
    """All secrets of each text; an empty list for null and for clean texts."""
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    rows = [[{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(x)] for x in raw_texts(text)]
    return pa.array(rows, kind)


@F.arrow_udf(StringType())
def _masked(text: pa.Array, mark: pa.Array) -> pa.Array:
    out = []
    for data, null, by in zip(raw_texts(text), text.is_null().to_pylist(), mark.to_pylist()):
        whole, upto, kept = data.decode("utf-8", "replace"), 0, []
        for _, start, end in find_secrets(data):
            if start >= upto:
                kept += [whole[upto:start], by]
            upto = max(upto, end)
        out.append(None if null else "".join(kept) + whole[upto:])
    return pa.array(out, pa.string())


def with_secrets(df: DataFrame, text: str = "text", into: str = "secrets") -> DataFrame:
    """``df`` with the list of secrets of each text; one pass over the rows, no shuffle."""
    return df.withColumn(into, secret_spans(F.col(text)))


def mask_secrets(df: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """``df`` with every secret in its text replaced by ``mark``; null texts stay null."""
    return df.withColumn(text, _masked(F.col(text), F.lit(mark)))


@F.arrow_udf(DIGEST)
def _digest(spans: pa.Array) -> pa.Array:
    out = []
    for row in spans.to_pylist():
        shown = [(x["kind"], f"{x['kind']}:{x['start']}:{x['end']}") for x in row]
        counts = {f"n_{k}": sum(kind == k for kind, _ in shown) for k in BASE}
        base = ",".join(s for kind, s in shown if kind in BASE)
        out.append(counts | {"base_sha256": hashlib.sha256(base.encode()).hexdigest(), "spans": ",".join(s for _, s in shown)})
    kinds = [(f"n_{k}", pa.int64()) for k in BASE] + [("base_sha256", pa.string()), ("spans", pa.string())]
    return pa.array(out, pa.struct(kinds))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts of the three base kinds, a digest of their spans, and all spans as text."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    found = fresh(docs, "found")
    return docs.select("doc_id", _digest(secret_spans("text")).alias(found)).select("doc_id", f"{found}.*")

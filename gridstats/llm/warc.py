"""Convert legacy ARC archives to WARC files, storing repeated payloads once, and read WARC files.

Each ARC record becomes a WARC record with an identifier, time stamp, type and
digest made from what the ARC holds. Of equal payloads one is stored in full;
the others become revisit records that name it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ._common import filesystem, store, tasks
from .arc import read_arc, split_head

#: Payloads below this size are stored every time.
REVISIT_BYTES = 1000
RECORDS = "record_id string, key long, url string, date string, mime string, head binary, payload binary, digest string, n_bytes long"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Payload bytes handed on at once.
BATCH_BYTES = 16 << 20


def _batches(rows: Iterator[tuple], schema: pa.Schema, sizes: int | None = None) -> Iterator[pa.RecordBatch]:
    """Rows as batches of bounded size; ``sizes`` is the column whose values may be large."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 100 + (len(row[sizes] or b"") if sizes is not None else 0)
        if size > BATCH_BYTES:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema)
            held, size = [], 0
    if held:
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema)


def timestamp(date: str) -> str:
    """An ARC date of up to 14 digits as a WARC date; missing digits stand for the earliest time."""
    digits = "".join(c for c in date if c.isdigit())[:14]
    full = digits + "00000101000000"[len(digits) :]
    try:
        return datetime.strptime(full, "%Y%m%d%H%M%S").replace(tzinfo=UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    except ValueError:
        return "1970-01-01T00:00:00Z"


def arc_records(archives: DataFrame, key_header: str) -> DataFrame:
    """Records of ARC archives given as (path, content), as Spark's binaryFile source reads them.

    ``key_header`` names the HTTP header that holds a record's number; it
    decides which of several equal payloads is kept.
    """
    schema = pa.schema([("record_id", pa.string()), ("key", pa.int64()), ("url", pa.string()), ("date", pa.string()), ("mime", pa.string()), ("head", pa.binary()), ("payload", pa.binary()), ("digest", pa.string()), ("n_bytes", pa.int64())])

    def rows(batches):
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                for r in read_arc(content.as_py() or b""):
                    number = r.header(key_header)
                    name = uuid.uuid5(uuid.NAMESPACE_URL, f"{path.as_py()}#{r.offset}").urn
                    yield name, int(number) if number else None, r.url, timestamp(r.date), r.mime, r.head, r.body, hashlib.sha1(r.body).hexdigest(), len(r.body)

    return archives.select("path", "content").mapInArrow(lambda batches: _batches(rows(batches), schema, 6), RECORDS)


def _record(row: dict) -> bytes:
    """One WARC record of a response, or of a revisit if the row refers to another record."""
    revisit = row["refers_to"] is not None
    block = row["head"] if revisit else row["head"] + row["payload"]
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <{row['record_id']}>",
        f"WARC-Date: {row['date']}",
        f"WARC-Target-URI: {row['url']}",
        f"WARC-Payload-Digest: sha1:{row['digest']}",
        f"WARC-Identified-Payload-Type: {row['mime']}",
        "Content-Type: application/http; msgtype=response" if row["head"] else f"Content-Type: {row['mime']}",
        f"Content-Length: {len(block)}",
    ]
    if revisit:
        lines += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: <{row['refers_to']}>"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_warc(records: DataFrame, path: str) -> DataFrame:
    """Write records as gzip-compressed WARC files below ``path``; returns the names of the files.

    Records of equal payloads of REVISIT_BYTES or more refer to the one with
    the largest key. A task writes a draft and renames it when it is complete.
    """
    sized = records.where(F.col("n_bytes") >= REVISIT_BYTES)
    kept = sized.groupBy("digest").agg(F.max(F.struct("key", "record_id")).alias("kept"), F.count("*").alias("n")).where("n > 1")
    kept = store(kept.select(F.col("digest").alias("same"), F.col("kept.record_id").alias("refers_to")), path, "repeats")
    matched = records.join(kept, (F.col("digest") == F.col("same")) & (F.col("n_bytes") >= REVISIT_BYTES), "left").drop("same")
    marked = matched.withColumn("refers_to", F.when(F.col("refers_to") != F.col("record_id"), F.col("refers_to")))

    def write(batches):
        files, folder = filesystem(path)
        part, file = TaskContext.get().partitionId(), None
        draft, name = f"{folder}/.{uuid.uuid4().hex}", f"part-{part:06d}.warc.gz"
        for batch in batches:
            for at in range(batch.num_rows):
                if file is None:
                    files.create_dir(folder)
                    file = files.open_output_stream(draft, compression=None)
                file.write(gzip.compress(_record(batch.slice(at, 1).to_pylist()[0]), 4, mtime=0))
        if file:
            file.close()
            files.move(draft, f"{folder}/{name}")
            yield pa.record_batch([pa.array([name])], ["name"])

    return store(marked.mapInArrow(write, "name string"), path, "files")


def parse_warc(file) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers with lower-case names, block) of each record of an open file, plain or gzip-compressed."""
    stream = io.BufferedReader(file)
    if stream.peek(2)[:2] == b"\x1f\x8b":
        stream = gzip.open(stream)
    while line := stream.readline():
        if not line.strip():
            continue
        headers = {}
        while (line := stream.readline().strip()):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.lower()] = value.strip()
        yield headers, stream.read(int(headers["content-length"]))


def read_warc(names: DataFrame, path: str, key_header: str) -> DataFrame:
    """Records of WARC files: record_id, key, record_type, payload_digest, refers_to and the stored payload bytes.

    The payload of each response is hashed; one that doesn't fit the digest in
    its header, in hexadecimal or base 32, is an error.
    """
    columns = ["record_id", "key", "record_type", "payload_digest", "refers_to", "stored_bytes"]
    schema = pa.schema(list(zip(columns, [pa.string(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64()])))

    def rows(batches):
        files, folder = filesystem(path)
        header = key_header.lower().encode() + b":"
        for batch in batches:
            for name in batch["name"].to_pylist():
                with files.open_input_file(f"{folder}/{name}") as file:
                    for h, block in parse_warc(file):
                        head, payload = split_head(block) if "application/http" in h["content-type"] else (b"", block)
                        number = next((int(x.split(b":")[1]) for x in head.split(b"\n") if x.lower().startswith(header)), None)
                        other, digest = h.get("warc-refers-to"), h["warc-payload-digest"].removeprefix("sha1:")
                        if h["warc-type"] == "response":
                            found = hashlib.sha1(payload)
                            if digest not in (found.hexdigest(), base64.b32encode(found.digest()).decode()):
                                raise ValueError(f"damaged payload of {h['warc-record-id']} in {name}")
                            digest = found.hexdigest()
                        yield h["warc-record-id"].strip("<>"), number, h["warc-type"], digest, other and other.strip("<>"), len(payload)

    spread = names.repartition(tasks(names.sparkSession), "name")
    return spread.mapInArrow(lambda batches: _batches(rows(batches), schema), "record_id string, key long, record_type string, payload_digest string, refers_to string, stored_bytes long")


def convert(archives: DataFrame, path: str, key_header: str) -> DataFrame:
    """Convert ARC archives to WARC files below ``path`` and return what the files hold per record.

    A revisit has the payload size, the digest and the key of the record that it refers to.
    """
    found = store(read_warc(write_warc(arc_records(archives, key_header), path), path, key_header), path, "records")
    full = found.where("record_type = 'response'").select(F.col("record_id").alias("original"), F.col("key").alias("refers_key"), F.col("stored_bytes").alias("full_bytes"), F.col("payload_digest").alias("full_digest"))
    digest = F.when(F.col("record_type") == "revisit", F.col("full_digest")).otherwise(F.col("payload_digest"))
    return found.join(full, F.col("refers_to") == F.col("original"), "left").select(
        "key", F.coalesce("full_bytes", "stored_bytes").alias("payload_bytes"), digest.alias("payload_digest"), "record_type", F.col("refers_key").alias("refers_to")
    )

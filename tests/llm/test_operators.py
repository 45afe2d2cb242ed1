"""Each operator against a brute-force version or a round trip, on small rows made up for the tests."""

import glob
import gzip
import hashlib
import io
import os
import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from gridstats.llm import bpe, export, mixing, neardup, quality, repeats, search, secrets, shards, tokenfile, warc
from gridstats.llm.arc import read_arc

SCHEMA = "doc_id long, text string, source string, spans string, hash int, plan string, node int"


@pytest.fixture(scope="module")
def odd(spark):
    """Made-up documents: null, empty, tiny, repeated, very long and deliberately strange texts."""
    rng = random.Random(3)
    words = ["alpha", "Beta", "gamma,", "delta.", "épsilon", "zeta\n", "eta", "theta", "123", "  "]
    texts = [None, "", " ", "one", "x" * 3000, " \n\t " * 300, "😀 " * 500]
    texts += [" ".join(rng.choices(words, k=rng.randint(1, 300))) for _ in range(60)]
    texts += texts[8:30] + [t + " more" for t in texts[30:50]]
    texts.append(" ".join(rng.choices(words, k=20_000)))
    rows = [(i, t, [None, "a", "b", "c"][i % 4], "x", 1, "y", 2) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def texts_of(df):
    return {r.doc_id: r.text or "" for r in df.collect()}


def stored(df, path):
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def test_repeated_passages(odd):
    texts = {k: t.encode() for k, t in texts_of(odd).items()}
    seen = Counter(hashlib.md5(t[i : i + 200]).digest() for t in texts.values() for i in range(len(t) - 199))
    for row in repeats.remove_repeats(odd).collect():
        text = texts[row.doc_id]
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 199):
            if seen[hashlib.md5(text[i : i + 200]).digest()] > 1:
                gone[i : i + 200] = True
        assert row.kept == np.frombuffer(text, np.uint8)[~gone].tobytes()
        assert sum(s.end - s.start for s in row.spans) == gone.sum()


def test_cover_holds_every_difference():
    assert {(a - b) % repeats.PERIOD for a in repeats.COVER for b in repeats.COVER} == set(range(repeats.PERIOD))


@pytest.mark.parametrize("chunk", [700, 5000])
def test_chunked_encoding_equals_whole(odd, tmp_path, chunk):
    words = bpe.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    texts = texts_of(odd)
    encoded = bpe.encode(stored(odd, str(tmp_path / "docs")), words, chunk=chunk)
    assert set(encoded.columns) == (set(odd.columns) - {"text"}) | {"ids"}
    rows = encoded.withColumn("back", bpe.decoder(words)("ids")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.ids == words.encoding.encode_ordinary(texts[row.doc_id])
        assert row.back == texts[row.doc_id].encode()


def test_secrets_match_plain_expressions():
    rng = random.Random(5)
    # Made-up fragments of credentials.
    parts = [b"password", b"Token", b"api_key", b"=", b":", b" ", b'"', b"abc", b"AKIA", b"A1B2C3D4E5F6G7H8", b"0123456789abcdef", b"deadbeef", b"\n", "é".encode()]
    assign = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    for _ in range(5000):
        data = b"".join(rng.choices(parts, k=rng.randint(0, 14)))
        text = data.decode()
        found = [("assign", *m.span()) for m in assign.finditer(text) if len(m[1]) >= 6]
        found += [("access", *m.span()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        found += [("hex", *m.span()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24]
        assert [s for s in secrets.find_secrets(data) if s[0] in secrets.BASE] == sorted(found, key=lambda s: (s[1], secrets.BASE.index(s[0])))


@pytest.mark.parametrize("start", ['"token":"secret:', "secret=tokentoken=", "token=a secret:"])
def test_long_runs_take_time_in_proportion(start):
    # Made up: what could be a second secret starts inside the first one.
    began, data = time.monotonic(), start.encode() + b"x" * 1_000_000
    assign = re.compile(rb"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    assert secrets.find_secrets(data) == [("assign", *m.span()) for m in assign.finditer(data) if len(m[1]) >= 6]
    assert time.monotonic() - began < 20


def test_masking_keeps_the_rest(spark):
    # A made-up credential.
    df = spark.createDataFrame([(1, "é token=abcdef123 end"), (2, None), (3, "clean")], "doc_id long, text string")
    assert [r.text for r in secrets.mask_secrets(df).orderBy("doc_id").collect()] == ["é [secret] end", None, "clean"]


@pytest.mark.parametrize("kind", ["RSA PRIVATE KEY", "ENCRYPTED PRIVATE KEY", "PRIVATE KEY", "PGP PRIVATE KEY BLOCK"])
@pytest.mark.parametrize("newline", ["\n", "\r\n", "\\n"])
def test_masking_leaves_nothing_of_a_private_key(spark, kind, newline):
    # Made-up keys: random digits between the lines that mark a key.
    rng = random.Random(7)
    digits = "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", k=200)) + "=="
    body = ["Proc-Type: 4,ENCRYPTED", "", *(digits[i : i + 64] for i in range(0, len(digits), 64))]
    begin, end = f"-----BEGIN {kind}-----", f"-----END {kind}-----"
    whole, cut = newline.join([begin, *body, end]), newline.join([begin, *body])
    texts = [f"é {whole} after", f"é {cut}", f"é {cut}{newline}Some words after", f"é {cut}{newline}{whole} after", f"é {begin} is a line"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    masked = [r.text for r in secrets.mask_secrets(df).orderBy("doc_id").collect()]
    assert masked[:3] == ["é [secret] after", "é [secret]", f"é [secret]{newline}Some words after"]
    assert masked[3].replace(newline, "") == "é [secret][secret] after" and masked[4] == "é [secret] is a line"
    assert secrets.find_secrets(f"é {begin}é{end}é".encode())[-1] == ("private_key", 2, 3 + len(begin + end))


def test_token_files_round_trip(odd, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    whole, texts, at = export.Tokenizer.from_file(path), texts_of(odd), 0
    files = export.write_tokens(odd, str(tmp_path / "tokens"), path)
    for row in sorted(export.read_tokens(files, str(tmp_path / "tokens")).collect()):
        ids = np.array(whole.encode(texts[row.doc_id], add_special_tokens=False).ids + [2], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)


def test_remembered_pieces_equal_whole_texts():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        encoder, rng = export._encoder(file.read()), random.Random(1)
    parts = ["a", "Word", " ", "  ", "\n", "\t", "1", "é", "'s", "'", "!", "\xa0", "<|endoftext|>", "\r\n", "😀", "."]
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 12)))
        assert encoder.encode(text).tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_blocks_keep_outliers():
    ids = np.random.default_rng(0).integers(0, 300, 5000, dtype=np.uint32)
    ids[::97] = 2**32 - 1
    out = io.BytesIO()
    writer = tokenfile.Writer(out, pa.int64())
    for key, part in ((None, ids[:3000]), (7, ids[3000:3000]), (9, ids[3000:])):
        writer.add(key, part)
    writer.close()
    read = [(k, x.tolist()) for k, x in tokenfile.read(pa.BufferReader(out.getvalue()))]
    assert read == [(None, ids[:3000].tolist()), (7, []), (9, ids[3000:].tolist())]


def test_mix_comes_near_its_targets(spark):
    rows = spark.range(6000).selectExpr("id doc_id", "case when id % 3 = 0 then 'big' when id % 50 = 1 then null else 's' || id % 4 end source", "1 + id % 40 size")
    mixed = mixing.with_copies(rows, "doc_id", "source", rows["size"]).selectExpr("source", "mix.*", "size * mix.copies taken").toPandas()
    assert len(mixed) == 6000 and mixed.copies.max() <= 3
    for _, group in mixed.groupby("source", dropna=False):
        assert abs(group.taken.sum() - group.target.iloc[0]) <= 40
    assert abs(mixed.groupby("source", dropna=False).target.first().sum() - mixed["size"].sum()) < 1


@pytest.mark.parametrize("count", [1, 6, 20])
def test_targets_of_equal_sources_add_up(spark, count):
    sizes = spark.range(count).selectExpr("concat('s', id) source", "100L source_size")
    assert abs(mixing.source_targets(sizes).agg({"target": "sum"}).first()[0] - 100 * count) < 1e-6


def test_mix_repeats_rows_and_keeps_columns(odd):
    mixed = mixing.mix(odd)
    assert mixed.schema == odd.schema and mixed.count() > 0 and mixing.mix(odd.limit(0)).count() == 0


def test_shards_fit_or_hold_one_key(spark):
    rows = spark.range(3000).selectExpr("if(id < 900, 5, id) doc_id", "if(id = 2000, 50000, 100) size", "1 hash", "2 shard")
    placed = shards.with_shards(rows, "doc_id", rows["size"], "placed", limit=3000).selectExpr("doc_id", "size", "placed.*").toPandas()
    assert len(placed) == 3000
    for _, group in placed.groupby("name"):
        assert group["size"].sum() == group.shard_bytes.iloc[0]
        assert group["size"].sum() <= 3000 or group.doc_id.nunique() == 1
    assert shards.with_shards(rows.limit(0), "doc_id", rows["size"], "placed").count() == 0


def test_document_shards_hold_whole_documents(odd, spark, tmp_path):
    odd.write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r for r in shards.document_shards(spark, str(tmp_path)).collect()}
    (files,) = glob.glob(f"{spark.conf.get('spark.checkpoint.dir')}/gridstats/document-shards-*/files")
    assert sorted(map(str, spark.read.parquet(files).select(odd.columns).collect())) == sorted(map(str, odd.collect()))
    sizes = {k: len(t.encode()) for k, t in texts_of(odd).items()}
    assert {k: r.n_bytes for k, r in found.items()} == sizes
    assert {(r.shard, r.depth, r.shard_bytes, r.shard_rows) for r in found.values()} == {("", 0, sum(sizes.values()), len(sizes))}


def test_written_shards_hold_every_row_once(spark, tmp_path):
    rows = spark.range(500).selectExpr("id doc_id", "100 size", "2 shard")
    shards.write_shards(rows, str(tmp_path / "s"), "doc_id", rows["size"], limit=9000)
    back = spark.read.parquet(str(tmp_path / "s")).toPandas()
    assert sorted(back.doc_id) == list(range(500)) and set(back["shard"]) == {2}
    assert back.groupby("shard_", observed=True)["size"].sum().max() <= 9000


@pytest.mark.parametrize("words", [2, 5])
def test_near_duplicates(odd, words):
    sets = {}
    for key, text in texts_of(odd).items():
        w = text.encode().lower().split()
        n = min(words, len(w))
        sets[key] = {tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if w else set()
    root = {k: k for k, s in sets.items() if s}
    for _ in range(4):
        for a in root:
            for b in root:
                shared = len(sets[a] & sets[b])
                if 100 * shared >= 80 * (len(sets[a]) + len(sets[b]) - shared):
                    root[a] = root[b] = min(root[a], root[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in neardup.near_duplicates(odd, words).collect()}
    assert found == {k: (len(sets[k]), root[k]) for k in root}


def test_pairs_grow_with_a_group_of_near_copies(spark, monkeypatch):
    # Each made-up copy has other words replaced, so many are alike only through the others.
    rng, confirmed, compared = random.Random(9), neardup._confirmed, []
    monkeypatch.setattr(neardup, "_confirmed", lambda pairs, *rest: compared.append(pairs.count()) or confirmed(pairs, *rest))

    def pairs(count):
        base, rows = [f"w{i}" for i in range(150)], []
        for i in range(count):
            words = list(base)
            for at in rng.sample(range(150), rng.randint(0, 12)):
                words[at] = f"v{rng.randrange(10**6)}"
            rows.append((i, " ".join(words)))
        compared.clear()
        neardup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 2)
        return sum(compared)

    assert pairs(800) < 3 * pairs(400)


def test_exact_search(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(0, 128, (900, 24)).astype(int)
    vectors[50:60] = vectors[0]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, vector array<long>")
    found = sorted(tuple(r) for r in search.top_k(rows.where("id % 100 = 0"), rows, 10).collect())
    expected = []
    for q in range(0, 900, 100):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(900), -scores)) if i != q][:10]
        expected += [(q, rank, i, scores[i]) for rank, i in enumerate(best, 1)]
    assert found == expected


def arc(version, *records, newline="\r\n"):
    """A made-up archive of either version."""
    about = f"{version} 0 test\nfields\n".encode()
    out = f"filedesc://t.arc 0.0.0.0 20240101 text/plain {len(about)}\n".encode() + about
    more = "200 - - 0 t.arc " if version == 2 else ""
    for number, body in records:
        content = f"HTTP/1.1 200 OK{newline}X-Number: {number}{newline}{newline}".encode() + body
        out += f"http://a.invalid/a b 192.0.2.1 2024013 text/html {more}{len(content)}\n".encode() + content + b"\n"
    return out


@pytest.mark.parametrize("newline", ["\r\n", "\n"])
def test_archives_keep_equal_payloads_once(spark, tmp_path, newline):
    same, small = b"s\r\n\r\n" * 200, b"small"
    rows = [("one", arc(1, (1, same), (2, small), (3, b""), newline=newline)), ("two", arc(2, (4, same), (5, small), (6, same), newline=newline)), ("none", b"")]
    found = warc.convert(spark.createDataFrame(rows, "path string, content binary"), str(tmp_path / "w"), "X-Number")
    shown = {r.key: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found.collect()}
    full = hashlib.sha1(same).hexdigest()
    assert shown[1] == shown[4] == (1000, full, "revisit", 6) and shown[6] == (1000, full, "response", None)
    assert shown[2] == shown[5] == (5, hashlib.sha1(small).hexdigest(), "response", None) and shown[3][0] == 0


def test_damaged_payload_is_an_error(spark, tmp_path):
    # A made-up record whose payload was changed after its digest was taken.
    about = {"record_id": "urn:a", "refers_to": None, "date": "2024-01-01T00:00:00Z", "url": "http://a.invalid/", "mime": "text/plain"}
    record = warc._record(about | {"head": b"HTTP/1.1 200 OK\n\n", "payload": b"changed", "digest": hashlib.sha1(b"payload").hexdigest()})
    (tmp_path / "a.warc").write_bytes(record)
    with pytest.raises(Exception, match="damaged payload"):
        warc.read_warc(spark.createDataFrame([("a.warc",)], "name string"), str(tmp_path), "X-Number").collect()


def test_compressed_archive_reads_like_a_plain_one():
    plain = arc(1, (1, b"payload"), (2, b""))
    at = plain.index(b"http://")
    assert list(read_arc(gzip.compress(plain[:at]) + gzip.compress(plain[at:]))) == list(read_arc(plain))


def test_cut_off_archive_is_an_error():
    with pytest.raises(ValueError):
        list(read_arc(arc(1, (1, b"payload"))[:-4]))


def test_text_statistics():
    stats = dict(zip(quality.COUNTS, quality.text_stats("a b c\na b c\n\nx# é".encode())))
    assert (stats["n_words"], stats["word_chars"], stats["n_symbols"], stats["n_dup_lines"], stats["n_repeat_words"]) == (8, 9, 1, 1, 6)
    assert quality.text_stats(b"")[:5] == [0] * 5


def test_rules_on_held_out_documents(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    rules = quality.train(docs, labels.where("doc_id % 2 = 0"))
    rated = docs.join(labels.where("doc_id % 2 = 1"), "doc_id").select("quality", quality.stats_of("text").alias("s"))
    rated = rated.where(~quality.failed_base("s")).select("quality", quality.verdict(rules, "s").alias("kept")).toPandas()
    assert ((rated.quality == 1) == rated.kept).mean() > 0.97
    assert rated[rated.quality == 1].kept.mean() > 0.99


def test_filters_keep_all_columns(odd, spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.keep_good(odd, labels).schema == odd.schema
    assert neardup.keep_one_of_each(odd).schema == odd.schema


def test_one_row_of_each_group_stays(spark):
    one, two, three, four = (" ".join(f"{name}{i}" for i in range(40)) for name in "abcd")
    rows = [(1, one), (1, one), (None, one), (None, two), (None, two), (2, three), (3, three), (3, four), (4, None), (4, None)]
    kept = neardup.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [(1, one), (None, two), (2, three), (3, four), (4, None), (4, None)]))

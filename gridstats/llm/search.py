"""Exact top-k inner products from an impact-ordered index.

Every vector component is a posting whose impact is its size. A block of
vectors keeps its postings in segments by impact. A search adds up segments
from the greatest impact down for all queries at once, with coarse impacts,
and stops when the bound on what is left proves which rows can still be among
the best; only those are scored exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ._common import scratch, store, table

SCALE = 1024
BLOCK_ROWS = 8192
QUERY_ROWS = 512
#: Impacts are stored as multiples of this.
IMPACT_STEP = 16
#: A query is settled once at most so many times k rows can be among its best.
SETTLED = 8


class ImpactIndex:
    """Segments of postings, from the greatest impact to the least."""

    def __init__(self, rows: np.ndarray) -> None:
        self.rows = rows
        size = np.abs(rows)
        top = int(size.max(initial=1)).bit_length()
        # One segment for each power of two, and one for all impacts below the step.
        self.floors = [1 << b for b in range(top - 1, IMPACT_STEP.bit_length() - 2, -1)] or [1]
        self.segments, self.rest = [], []
        left = rows.astype(np.float64)
        upper = np.inf
        for floor in self.floors:
            here = (size >= floor) & (size < upper)
            coarse = np.where(here, np.round(rows / IMPACT_STEP) * IMPACT_STEP, 0.0)
            left = left - coarse
            self.segments.append(coarse.T.copy())
            self.rest.append(np.sqrt((left**2).sum(axis=1)))
            upper = floor

    def search(self, queries: np.ndarray, k: int) -> list[np.ndarray]:
        """For each query the rows that may be among its k best; all others are proven not to be."""
        scores = np.zeros((len(queries), len(self.rows)))
        norms = np.sqrt((queries.astype(np.float64) ** 2).sum(axis=1))
        found: list[np.ndarray | None] = [None] * len(queries)
        open_ = np.arange(len(queries))
        for segment, rest in zip(self.segments, self.rest):
            if not len(open_):
                break
            scores[open_] += queries[open_].astype(np.float64) @ segment
            last = rest is self.rest[-1]
            slack = norms[open_, None] * rest[None, :] * (1 + 1e-9) + 1e-3
            low = scores[open_] - slack
            kth = np.partition(low, len(self.rows) - min(k, len(self.rows)), axis=1)[:, len(self.rows) - min(k, len(self.rows))]
            able = scores[open_] + slack >= kth[:, None]
            for i in np.flatnonzero((able.sum(axis=1) <= SETTLED * k) | last):
                found[open_[i]] = np.flatnonzero(able[i])
            open_ = np.array([q for q in open_ if found[q] is None], np.int64)
        return found


def _packed(df: DataFrame, rows: int, name: str) -> DataFrame:
    """(id, vector) rows as blocks of at most ``rows`` vectors of whole numbers; shorter vectors are filled up with 0."""

    def pack(batches):
        ids, vectors = [], []

        def block():
            wide = np.zeros((len(ids), max(map(len, vectors))), "<i8")
            for i, v in enumerate(vectors):
                wide[i, : len(v)] = v
            return pa.record_batch([pa.array([np.array(ids, "<i8").tobytes()]), pa.array([wide.tobytes()]), pa.array([len(ids)])], ["ids", "vectors", "n"])

        for batch in batches:
            for i, v in zip(batch["id"].to_pylist(), batch["vector"]):
                ids.append(i)
                vectors.append(v.values.to_numpy())
                if len(ids) == rows:
                    yield block()
                    ids, vectors = [], []
        if ids:
            yield block()

    return df.select("id", "vector").mapInArrow(pack, "ids binary, vectors binary, n long").select(F.struct("*").alias(name))


def _unpacked(block: dict) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(block["ids"], "<i8"), np.frombuffer(block["vectors"], "<i8").reshape(block["n"], -1)


def _best(queries: tuple[np.ndarray, np.ndarray], ids: np.ndarray, index: ImpactIndex, k: int) -> pa.RecordBatch:
    """Exact scores of the ``k`` best rows of one block for each query."""
    asked, wanted = queries
    out = []
    for query, vector, able in zip(asked, wanted, index.search(_widened(wanted, index.rows.shape[1]), k + 1)):
        able = able[ids[able] != query]
        scores = index.rows[able] @ _widened(vector[None], index.rows.shape[1])[0]
        order = np.lexsort((ids[able], -scores))[:k]
        out.append((np.full(len(order), query), ids[able][order], scores[order]))
    return pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*out)], ["query_id", "id", "score"])


def _widened(vectors: np.ndarray, width: int) -> np.ndarray:
    """The vectors at another length; what one side lacks counts as 0."""
    short = vectors[:, :width]
    return np.pad(short, ((0, 0), (0, width - short.shape[1])))


def top_k(queries: DataFrame, rows: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows of highest inner product per query, as (query_id, rank, id, score).

    Both tables have a long id and a vector of whole numbers. A row with the
    id of the query is no candidate; ties go to the smaller id; a query with
    fewer candidates gets them all. Each block of queries meets each block of
    rows once and takes at most k rows per query from it.
    """
    folder = scratch(rows, "search")
    index = store(_packed(rows, BLOCK_ROWS, "rows"), folder, "rows")
    asked = store(_packed(queries, QUERY_ROWS, "queries"), folder, "queries")

    def search(batches):
        built, name = None, None
        for batch in batches:
            for at in range(batch.num_rows):
                pair = batch.slice(at, 1).to_pylist()[0]
                ids, vectors = _unpacked(pair["rows"])
                if name != pair["rows"]["ids"]:
                    built, name = ImpactIndex(vectors), pair["rows"]["ids"]
                yield _best(_unpacked(pair["queries"]), ids, built, k)

    found = index.crossJoin(asked).mapInArrow(search, "query_id long, id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, by inner product of components in units of 1/SCALE."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    rows = table(spark, tables_dir, "embeddings").where(finite & F.col("vec_id").isNotNull()).select(F.col("vec_id").alias("id"), whole.alias("vector"))
    found = top_k(rows.where("id % 100 = 0"), rows)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")

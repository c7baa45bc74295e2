"""Exact search for the vectors with the highest inner product, by MaxScore.

Every dimension is a term whose posting list holds the vectors' values. For a query, the
greatest share each term can add to a score is known. Terms are essential until the others
together cannot reach the query's lowest kept score: their postings are read for all vectors.
The other terms are looked up only for vectors that can still reach that score. Shards of
vectors are searched apart and their best rows merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 4096
QUERY_ROWS = 512
SHARDS_TOGETHER = 32


def search(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
           k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query row, vector row, score) of each query's k best vectors, smaller ids first in ties.

    A vector with the query's id is no result. Whole numbers below 2^53 stay exact.
    """
    low, high = vectors.min(axis=0), vectors.max(axis=0)
    order = np.argsort(-(high - low) * np.abs(queries).mean(axis=0), kind="stable")
    queries, vectors, low, high = queries[:, order], vectors[:, order], low[order], high[order]
    most = np.maximum(queries * low, queries * high)
    # most_left[:, d]: what the terms from d on can add at most.
    most_left = np.concatenate([np.cumsum(most[:, ::-1], axis=1)[:, ::-1], np.zeros((len(queries), 1))], axis=1)
    terms = queries.shape[1]
    # The first rows' full scores give a floor to start with.
    seed = queries @ vectors[:256].T
    seed[query_ids[:, None] == ids[None, :256]] = -np.inf
    floor = np.sort(seed, axis=1)[:, -k] if seed.shape[1] >= k else np.full(len(queries), -np.inf)
    # Queries of a block share one split, at their mean; a row's own bounds decide whether it stays.
    essential = int(np.ceil((most_left[:, :-1] >= floor[:, None]).sum(axis=1).mean())) if len(queries) else 0
    partial = queries[:, :essential] @ vectors[:, :essential].T
    query, row = np.nonzero(partial + most_left[:, essential, None] >= floor[:, None])
    score = partial[query, row]
    for start in range(essential, terms, 8):
        end = min(start + 8, terms)
        score = score + np.einsum("ij,ij->i", queries[query, start:end], vectors[row, start:end])
        alive = score + most_left[query, end] >= floor[query]
        query, row, score = query[alive], row[alive], score[alive]
    other = query_ids[query] != ids[row]
    query, row, score = query[other], row[other], score[other]
    order = np.lexsort((ids[row], -score, query))
    query, row, score = query[order], row[order], score[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    return query[rank < k], row[rank < k], score[rank < k]


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k highest inner products of every query with all vectors but its own.

    Both tables have vec_id (bigint) and embedding (array of numbers); components x count as
    floor(256 * x). Rows with a null id or embedding, or with a null or non-finite component,
    take no part; shorter vectors count as padded with zeros. Returns query_id, rank (from 1),
    vec_id and score, with ties to the smaller vec_id; fewer than k rows if there are fewer
    vectors. Equal rows are one, in both tables. Queries are searched in blocks of about
    QUERY_ROWS, so no table is broadcast; a task compares a block with some SHARDS_TOGETHER shards.
    """
    def pack(rows_at_once):
        def packed(batches):
            for batch in batches:
                for start in range(0, len(batch), rows_at_once):
                    part = batch.slice(start, rows_at_once)
                    lists = part.column("terms")
                    lengths = np.diff(lists.offsets.to_numpy())
                    rows = np.zeros((len(part), int(lengths.max(initial=0))), np.int64)
                    rows[np.arange(rows.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
                    first = part.column("block")[0].as_py()
                    yield pa.record_batch([[first], [part.column("vec_id").to_numpy().tobytes()], [rows.tobytes()]],
                                          names=["block", "ids", "rows"])
        return packed

    def compare(batches):
        for batch in batches:
            for query_ids, queries_, ids, rows in zip(*(batch.column(c) for c in ("query_ids", "queries", "ids", "rows"))):
                query_ids, ids = (np.frombuffer(x.as_buffer(), np.int64) for x in (query_ids, ids))
                wanted, found = (np.frombuffer(x.as_buffer(), np.int64).reshape(len(n), -1).astype(float)
                                 for x, n in ((queries_, query_ids), (rows, ids)))
                width = max(wanted.shape[1], found.shape[1])
                wanted, found = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (wanted, found))
                query, row, score = search(wanted, query_ids, found, ids, k)
                yield pa.record_batch([pa.array(query_ids[query]), pa.array(ids[row]),
                                       pa.array(score.astype(np.int64))], names=["query_id", "vec_id", "score"])

    # Copies of one row would otherwise fill a shard's k places and push out other vectors.
    wanted = _terms(queries).distinct()
    blocks = max(1, -(-wanted.count() // QUERY_ROWS))
    salts = max(8, -(-vectors.count() // (SHARD_ROWS * SHARDS_TOGETHER)))
    shards = _terms(vectors).distinct().withColumn("block", F.lit(0)) \
        .mapInArrow(pack(SHARD_ROWS), "block bigint, ids binary, rows binary").drop("block") \
        .withColumn("salt", F.pmod(F.xxhash64("ids"), F.lit(salts)).cast("int")) \
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    # Each block's rows are packed from sorted partitions, then copied to every salt.
    by_block = wanted.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
    packed = by_block.groupBy("block").applyInArrow(
        lambda table: pa.Table.from_batches(pack(1 << 30)(table.combine_chunks().to_batches())),
        "block bigint, ids binary, rows binary")
    queries_at = packed.select("block", F.col("ids").alias("query_ids"), F.col("rows").alias("queries")) \
        .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    best = shards.join(queries_at, ["block", "salt"]).select("query_ids", "queries", "ids", "rows") \
        .mapInArrow(compare, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def _terms(vectors: DataFrame) -> DataFrame:
    """vec_id and whole-number components of the usable rows."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(usable).select(
        F.col("vec_id").cast("bigint").alias("vec_id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("bigint")).alias("terms"))

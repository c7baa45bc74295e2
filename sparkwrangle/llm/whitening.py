"""Whitening of integer vectors by a covariance that counts repeated vectors once and weighs them.

Equal vectors are grouped first. The covariance is a sum of products of the distinct vectors,
each centred before it is multiplied and weighted by its number of copies. Every distinct vector
is whitened once, and the rows get their results back by a join.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwrangle.llm.joins import join_counted
from sparkwrangle.session import materialize

LARGEST = 1 << 40
RESULT = "component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"


def whiten(vectors: DataFrame, components: int = 32, count_copies: bool = True) -> DataFrame:
    """Project every vector on the strongest principal components, each scaled to variance one.

    ``vectors`` has vec_id and vector (array<bigint>). The fit counts every row or, without
    ``count_copies``, every distinct vector once. Returns for each row and component: vec_id,
    component (from 1, by falling variance), n (vectors in the fit), deviation (sum over the
    dimensions of (n * x - S)^2, where S is the sum of all x; exact, null beyond a bigint),
    whitened, explained (the component's share of the variance) and identity_error (the largest
    difference between the covariance of the results and the identity matrix).

    Vectors that are null or empty, or hold null or an entry of 2^40 or more in size, take no part,
    and neither do those of another length than most (of equally common lengths, the longest
    counts). Components without variance are left out, so equal vectors alone give no rows.
    Repeated rows are returned as often as they came.
    """
    id_type = vectors.schema["vec_id"].dataType.simpleString()

    def packed(batches):
        for batch in batches:
            lists = batch.column("vector").combine_chunks() if isinstance(batch.column("vector"), pa.ChunkedArray) \
                else batch.column("vector")
            offsets = (lists.offsets.to_numpy() - lists.offsets[0].as_py()) * 8
            data = np.ascontiguousarray(lists.flatten().to_numpy(zero_copy_only=False), np.int64)
            yield pa.record_batch([batch.column("vec_id"), pa.Array.from_buffers(pa.large_binary(), len(lists), [
                None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]).cast(pa.binary())], names=["vec_id", "vector"])

    whole = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < F.lit(LARGEST)))
    rows = materialize(vectors.select("vec_id", "vector").where(whole & (F.size("vector") > 0))
                       .mapInArrow(packed, f"vec_id {id_type}, vector binary"), "vectors")
    lengths = rows.groupBy(F.octet_length("vector").alias("bytes")).count().orderBy(F.desc("count"), F.desc("bytes")).first()
    empty = vectors.sparkSession.createDataFrame([], f"vec_id {id_type}, {RESULT}")
    if lengths is None:
        return empty
    dims = lengths["bytes"] // 8
    distinct = materialize(rows.where(F.octet_length("vector") == dims * 8).groupBy("vector").agg(F.count("*").alias("copies")),
                           "distinct-vectors")
    weighted = distinct.select("vector", (F.col("copies") if count_copies else F.lit(1).cast("bigint")).alias("weight"))

    def totals(batches):
        for batch in batches:
            values, weights = read_vectors(batch, dims, np.int64), batch.column("weight").to_numpy()
            if len(weights) and int(np.abs(values).max()) * int(weights.sum()) >= 2**63:
                values, weights = values.astype(object), weights.astype(object)  # Python's integers have no limit
            found = [str(int(x)) for x in weights @ values] if len(weights) else []
            yield pa.record_batch([pa.array(range(len(found)), pa.int32()), pa.array(found, pa.string())], names=["place", "total"])

    n = weighted.agg(F.sum("weight")).first()[0]
    sums = [0] * dims
    for place, total in weighted.mapInArrow(totals, "place int, total string").groupBy("place") \
            .agg(F.sum(F.col("total").cast("decimal(38,0)"))).collect():
        sums[place] = int(total)
    # The mean as a whole number and the rest, so that centring loses no digits.
    whole_mean = np.array([s // n for s in sums], np.int64)
    rest = [s % n for s in sums]

    def centre(values: np.ndarray) -> np.ndarray:
        return (values - whole_mean) - np.array(rest, np.float64) / n

    variance = covariance(weighted, n, dims, lambda batch: centre(read_vectors(batch, dims, np.int64)))
    strength, axes = np.linalg.eigh(variance)
    order = np.argsort(-strength)[:components]
    order = order[strength[order] > dims * 1e-13 * max(strength.max(), 0)]
    if not len(order):
        return empty
    scaled = axes[:, order] / np.sqrt(strength[order])

    def project(batches):
        for batch in batches:
            values = read_vectors(batch, dims, np.int64)
            centred = centre(values)
            yield pa.record_batch([
                batch.column("vector"), batch.column("copies"), pa.array(deviations(values, centred), pa.int64()),
                pa.array(list(centred @ scaled), pa.list_(pa.float64()))], names=["vector", "copies", "deviation", "whitened"])

    def deviations(values: np.ndarray, centred: np.ndarray) -> list:
        shifted = values - whole_mean
        found = np.square(n * shifted - np.array(rest, np.int64)).sum(1).tolist()
        for i in np.flatnonzero(float(n) ** 2 * np.square(centred).sum(1) >= 2.0**62):
            exact = sum((n * int(x) - r) ** 2 for x, r in zip(shifted[i], rest))
            found[i] = exact if exact < 2**63 else None
        return found

    key = F.unhex(F.md5("vector")).alias("key")
    whitened = materialize(distinct.mapInArrow(
        project, "vector binary, copies bigint, deviation bigint, whitened array<double>")
        .select(key, "copies", "deviation", "whitened"), "whitened-vectors")
    results = whitened.select("whitened", (F.col("copies") if count_copies else F.lit(1).cast("bigint")).alias("weight"))
    error = covariance(results, n, len(order), lambda batch: batch.column("whitened").flatten().to_numpy().reshape(-1, len(order)))
    error = float(np.abs(error - np.eye(len(order))).max())
    explained = F.array(*[F.lit(float(share)) for share in strength[order] / np.trace(variance)])
    return join_counted(rows.select("vec_id", key), whitened, ["key"]) \
        .select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")) \
        .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("bigint").alias("n"), "deviation", "whitened",
                F.element_at(explained, F.col("place") + 1).alias("explained"), F.lit(error).alias("identity_error"))


def read_vectors(batch: pa.RecordBatch, dims: int, kind: type) -> np.ndarray:
    """The packed vectors of a batch as rows of a matrix."""
    return np.frombuffer(b"".join(batch.column("vector").to_pylist()), kind).reshape(-1, dims)


def covariance(table: DataFrame, n: int, dims: int, centred) -> np.ndarray:
    """Covariance of the rows that ``centred`` makes of a batch, weighted by its column weight.

    Every task adds up the products of its rows, and only sums per cell of the matrix reach the
    driver. What is left of the mean is taken off at the end."""
    upper = np.triu_indices(dims + 1)

    def products(batches):
        total = np.zeros((dims + 1, dims + 1))
        for batch in batches:
            rows = np.column_stack([centred(batch), np.ones(batch.num_rows)])
            total += (rows * batch.column("weight").to_numpy()[:, None]).T @ rows
        yield pa.record_batch([pa.array(np.arange(len(upper[0])), pa.int32()), pa.array(total[upper])], names=["cell", "value"])

    matrix = np.zeros((dims + 1, dims + 1))
    for cell, value in table.mapInArrow(products, "cell int, value double").groupBy("cell").agg(F.sum("value")).collect():
        matrix[upper[0][cell], upper[1][cell]] = matrix[upper[1][cell], upper[0][cell]] = value
    mean = matrix[:dims, dims] / n
    return matrix[:dims, :dims] / n - np.outer(mean, mean)

"""Toxicity scores from a factorization machine over hashed terms.

Besides a weight, each term has a short vector; the products of two terms' vectors weigh
their meeting in one text. So a term that is harmless alone can count next to another one,
which a sum of weights cannot express.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwrangle.llm.words import text_slices, word_hashes

TERM_BITS = 20


@dataclass
class FactorizationMachine:
    """terms: the hashed terms with weights, in order; factors: a row for each of them."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def scores(self, found: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Chance that each text is toxic; text i has the distinct terms found[bounds[i]:bounds[i + 1]]."""
        count = len(bounds) - 1
        place = np.minimum(np.searchsorted(self.terms, found), max(0, len(self.terms) - 1))
        known = self.terms[place] == found if len(self.terms) else np.zeros(len(found), bool)
        text = np.repeat(np.arange(count), np.diff(bounds))[known]
        return _chance(_margin(text, place[known], count, self.bias, self.weights, self.factors)[0])


def _chance(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def _margin(text, term, count, bias, weights, factors):
    """Log odds of each text and the sums of its terms' vectors."""
    margin = bias + np.bincount(text, weights[term], count)
    sums = np.empty((count, factors.shape[1]))
    for k in range(factors.shape[1]):
        vector = factors[term, k]
        sums[:, k] = np.bincount(text, vector, count)
        margin += (sums[:, k] ** 2 - np.bincount(text, vector**2, count)) / 2
    return margin, sums


def distinct_terms(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The distinct hashed terms of each text."""
    hashes, bounds = word_hashes(data, offsets, marks=False)
    terms = (hashes >> np.uint64(64 - TERM_BITS)).astype(np.uint32)
    return [np.unique(terms[start:end]) for start, end in zip(bounds[:-1], bounds[1:])]


def _evidence(both: np.ndarray, toxic: np.ndarray, count: int, count_toxic: float) -> np.ndarray:
    """Log-likelihood ratio of each term's link with the label.

    ``both`` and ``toxic`` are the texts, and the toxic texts, that hold the term.
    """
    share = count_toxic / max(1, count)

    def part(seen, expected):
        return np.where(seen > 0, seen * np.log(np.maximum(seen, 1) / np.maximum(expected, 1e-9)), 0)

    rest, rest_toxic = count - both, count_toxic - toxic
    return 2 * (part(toxic, both * share) + part(both - toxic, both * (1 - share))
                + part(rest_toxic, rest * share) + part(rest - rest_toxic, rest * (1 - share)))


def _linked_together(text: np.ndarray, term: np.ndarray, labels: np.ndarray, first: np.ndarray, size: int,
                     min_texts: int, min_evidence: float) -> np.ndarray:
    """Which terms are linked with the label among the texts that hold one of the terms ``first``.

    As many pairs are tried, chance alone reaches higher ratios, and the least one rises with their number.
    """
    least = min_evidence + 2 * np.log(max(1, len(first) * size))
    starts = np.searchsorted(text, np.arange(len(labels) + 1))
    by_term = np.argsort(term, kind="stable")
    bounds = np.searchsorted(term[by_term], np.stack([first, first + 1]))
    linked = np.zeros(size, bool)
    for begin, end in bounds.T:
        holders = text[by_term[begin:end]]
        count, count_toxic = len(holders), labels[holders].sum()
        if not 0 < count_toxic < count:
            continue
        lengths = starts[holders + 1] - starts[holders]
        place = np.repeat(starts[holders] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        both = np.bincount(term[place], minlength=size)
        seen = np.flatnonzero((both >= min_texts) & ~linked)
        toxic = np.bincount(term[place], np.repeat(labels[holders], lengths), size)[seen]
        linked[seen[_evidence(both[seen].astype(float), toxic, count, count_toxic) >= least]] = True
    return linked


def fit(texts: list[np.ndarray], labels: np.ndarray, factors: int = 4, min_texts: int = 4,
        min_evidence: float = 10.0, penalty: float = 1e-3, steps: int = 150) -> FactorizationMachine:
    """Learn from the distinct terms of labelled texts.

    Terms take part if ``min_texts`` texts hold them and their link with the label has a
    log-likelihood ratio of ``min_evidence``. So do terms that are harmless alone, if they have such
    a link among the texts that hold one of the first terms. Gradient steps use all texts (Adam).
    """
    labels = np.asarray(labels, float)
    share = float(np.clip(labels.mean(), 1e-3, 1 - 1e-3)) if len(labels) else 1e-3
    bias = float(np.log(share / (1 - share)))
    found = np.concatenate(texts) if texts else np.zeros(0, np.uint32)
    text = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    terms, term = np.unique(found, return_inverse=True)
    both = np.bincount(term, minlength=len(terms)).astype(float)
    toxic = np.bincount(term, labels[text], len(terms))

    chosen = (both >= min_texts) & (_evidence(both, toxic, len(labels), labels.sum()) >= min_evidence)
    chosen |= _linked_together(text, term, labels, np.flatnonzero(chosen), len(terms), min_texts, min_evidence)
    keep = chosen[term]
    text, term = text[keep], (np.cumsum(chosen) - 1)[term[keep]]
    terms = terms[chosen]
    size = len(terms)
    start = np.random.Generator(np.random.PCG64(5)).normal(0, 0.01, (size, factors))
    # Both classes weigh the same: toxic texts are few, and missing one costs more.
    weight = np.where(labels == 1, 0.5 / max(1, labels.sum()), 0.5 / max(1, (1 - labels).sum()))
    values = np.concatenate([[bias], np.zeros(size), start.ravel()])
    mean, spread = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        weights, vectors = values[1:size + 1], values[size + 1:].reshape(size, factors)
        margin, sums = _margin(text, term, len(labels), values[0], weights, vectors)
        error = (_chance(margin) - labels) * weight
        slope = np.empty_like(values)
        slope[0] = error.sum()
        at = error[text]
        own = np.bincount(term, at, size)
        slope[1:size + 1] = own + penalty * weights
        by_factor = slope[size + 1:].reshape(size, factors)
        for k in range(factors):
            by_factor[:, k] = np.bincount(term, at * sums[text, k], size) - own * vectors[:, k]
        by_factor += 5 * penalty * vectors
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope**2
        values = values - 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-9)
    return FactorizationMachine(terms, float(values[0]), values[1:size + 1], values[size + 1:].reshape(size, factors))


def held_out(doc_id="doc_id"):
    """Whether a row is kept from learning: CRC-32 of the id as text, modulo 5, is 0."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def learn_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000) -> FactorizationMachine:
    """Fit the model on labelled texts that are not held out.

    ``labels`` has doc_id and toxic (0 or 1; null rows are skipped). At most ``max_rows``
    labels are used, those with the least hash of their id, so what reaches the driver has
    a bound; equal texts count once. Without usable labels every score is near 0.
    """
    sample = labels.where("toxic is not null and doc_id is not null").where(~held_out()) \
        .select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropDuplicates(["doc_id"]) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)

    def terms_of(batches):
        for batch in batches:
            for part, data, offsets in text_slices(batch):
                yield pa.record_batch([part.column("toxic"), pa.array(
                    [terms.tobytes() for terms in distinct_terms(data, offsets)], pa.binary())],
                    names=["toxic", "terms"])

    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("toxic", "text") \
        .mapInArrow(terms_of, "toxic int, terms binary").groupBy("terms").agg(F.max("toxic").alias("toxic")) \
        .orderBy("terms").toArrow()
    texts = [np.frombuffer(value.as_buffer(), np.uint32) for value in rows.column("terms")]
    return fit(texts, rows.column("toxic").to_numpy())


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """``docs`` (with text) and a score from 0 to 1 for each row, higher for toxic texts.

    The score depends on the text alone. Null and empty texts get the score of a text
    without known terms. A column named score is replaced.
    """
    rows = docs.drop("score")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch in batches:
            for part, data, offsets in text_slices(batch):
                terms = distinct_terms(data, offsets)
                bounds = np.cumsum([0, *map(len, terms)])
                scores = shared.value.scores(np.concatenate(terms), bounds)
                yield pa.record_batch(part.columns + [pa.array(scores)], names=part.schema.names + ["score"])

    schema = rows.withColumn("score", F.lit(0.0)).schema
    return rows.mapInArrow(score, schema)

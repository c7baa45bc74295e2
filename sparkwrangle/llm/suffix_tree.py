"""Text probabilities from a probabilistic suffix tree.

The tree reads a text as symbols: the bytes of its words in lower case, a space after each
word, and an end mark. Its states are contexts of up to DEPTH symbols. A context stays if it
is common enough and if what follows it differs from what follows the next shorter one, so
contexts are as long as they need to be. A symbol's probability comes from the longest state
that ends the text before it, smoothed towards the shorter states.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwrangle.llm.words import WHITE_SPACE, text_slices, word_hashes
from sparkwrangle.session import materialize

DEPTH = 5
END = 255  # occurs in no UTF-8 text
SPACE = 32
WORD_END = int(np.uint64(0x7E57ED0E5D0C5E1D).view(np.int64))  # stands for the end token among word hashes
KEYS_AT_ONCE = 1 << 22

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IS_SPACE = np.isin(np.arange(256), [ord(c) for c in WHITE_SPACE])


def symbol_keys(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each symbol with its context as one number, and where each text's symbols start.

    The lowest byte is the symbol, the next ones are the symbols before it, nearest first.
    Before a text's start every symbol counts as END.
    """
    ends = np.repeat(offsets[1:], 2)
    symbols = _LOWER[np.insert(data, ends, np.tile(np.array([SPACE, END], np.uint8), len(offsets) - 1))]
    space = _IS_SPACE[symbols]
    before = np.concatenate([[END], symbols[:-1]])
    symbols = np.where(space, SPACE, symbols)[~space | ~(_IS_SPACE[before] | (before == END))]
    keys = symbols.astype(np.uint64)
    context = symbols
    for distance in range(1, DEPTH + 1):
        earlier = np.full(len(symbols), END, np.uint8)
        earlier[distance:] = symbols[:-distance]
        context = earlier if distance == 1 else np.where(context == END, END, earlier)
        keys |= context.astype(np.uint64) << np.uint64(8 * distance)
    return keys, np.concatenate([[0], np.flatnonzero(symbols == END) + 1])


def key_counts(arrays: Iterable[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct values and their counts, merged for as many arrays as memory allows."""
    keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for array in arrays:
        found, repeats = np.unique(array, return_counts=True)
        merged = np.concatenate([keys, found])
        order = np.argsort(merged, kind="stable")
        merged = merged[order]
        starts = np.flatnonzero(np.diff(merged, prepend=~merged[:1]))
        counts = np.add.reduceat(np.concatenate([counts, repeats])[order], starts) if len(starts) else counts
        keys = merged[starts]
        if len(keys) > KEYS_AT_ONCE // 4:
            yield keys, counts
            keys, counts = keys[:0], counts[:0]
    if len(keys):
        yield keys, counts


@dataclass
class SuffixTree:
    """For each depth the states' contexts, the counts of each symbol that follows one, and for
    each state how many symbols follow it in all (totals) and how many different ones (kinds)."""

    contexts: list[np.ndarray]
    totals: list[np.ndarray]
    keys: list[np.ndarray]
    counts: list[np.ndarray]
    kinds: list[np.ndarray]

    def log10(self, keys: np.ndarray) -> np.ndarray:
        """log10 probability of each symbol after its context."""
        chance = np.full(len(keys), 1 / 256)
        for depth, (contexts, totals, kinds, pairs, counts) in enumerate(
                zip(self.contexts, self.totals, self.kinds, self.keys, self.counts)):
            if not len(contexts):
                continue
            pair = keys & np.uint64((1 << 8 * (depth + 1)) - 1)
            place = np.minimum(np.searchsorted(contexts, pair >> np.uint64(8)), len(contexts) - 1)
            state = contexts[place] == pair >> np.uint64(8)
            total, new = totals[place], kinds[place]
            place = np.minimum(np.searchsorted(pairs, pair), len(pairs) - 1)
            seen = np.where(pairs[place] == pair, counts[place], 0)
            chance = np.where(state, (seen + new * chance) / (total + new), chance)
        return np.log10(chance)


def count_corpus(docs: DataFrame) -> DataFrame:
    """(kind, key, count) over all texts: symbols in context (kind 0) and words (kind 1)."""
    def count(batches):
        symbols, words = [], []
        for batch in batches:
            for part, data, offsets in text_slices(batch):
                symbols.append(symbol_keys(data, offsets)[0])
                hashes = word_hashes(data, offsets)[0]
                words.append(np.append(hashes, np.full(len(part), WORD_END).view(np.uint64)))
                if sum(map(len, symbols)) >= KEYS_AT_ONCE * 2:
                    yield from rows(symbols, words)
                    symbols, words = [], []
        yield from rows(symbols, words)

    def rows(symbols, words):
        for kind, arrays in ((0, symbols), (1, words)):
            for keys, counts in key_counts(arrays):
                yield pa.record_batch([pa.array(np.full(len(keys), kind, np.int32)), pa.array(keys.view(np.int64)),
                                       pa.array(counts)], names=["kind", "key", "count"])

    return docs.select("text").mapInArrow(count, "kind int, key bigint, count bigint") \
        .groupBy("kind", "key").agg(F.sum("count").alias("count"))


def grow_tree(counts: DataFrame, min_count: int = 3, min_divergence: float = 4.0) -> SuffixTree:
    """Choose the states from the counts of symbols in context (key, count).

    A context needs ``min_count`` occurrences, whatever the corpus size, so the tree grows with
    the corpus, and a divergence from the next shorter context of ``min_divergence`` nats over
    all its occurrences.
    """
    masks = F.array(*[F.lit((1 << 8 * (d + 1)) - 1) for d in range(DEPTH + 1)])
    pairs = counts.select(F.posexplode(masks).alias("depth", "mask"), "key", "count") \
        .groupBy("depth", F.col("key").bitwiseAND(F.col("mask")).alias("key")).agg(F.sum("count").alias("count"))
    pairs = materialize(pairs.withColumn("context", F.shiftright("key", 8)), "contexts")
    states = pairs.groupBy("depth", "context").agg(F.sum("count").alias("total")) \
        .where((F.col("total") >= min_count) | (F.col("depth") == 0))
    common = pairs.join(states, ["depth", "context"])
    shorter = common.select((F.col("depth") + 1).alias("depth"), F.col("key").alias("short_key"),
                            F.col("count").alias("short_count"), F.col("total").alias("short_total"))
    short = F.element_at(masks, F.greatest("depth", F.lit(1)))  # the mask of the depth below
    divergence = F.sum(F.col("count") * F.log(F.col("count") * F.col("short_total")
                                             / (F.col("short_count") * F.col("total").cast("double"))))
    differing = common.where("depth > 0").withColumn("short_key", F.col("key").bitwiseAND(short)) \
        .join(shorter, ["depth", "short_key"]).groupBy("depth", "context").agg(divergence.alias("divergence")) \
        .where(F.col("divergence") >= min_divergence).select("depth", "context")
    kept = common.where("depth = 0").select("depth", "key", "count").union(
        common.join(differing, ["depth", "context"]).select("depth", "key", "count")).toArrow()
    depth, key, count = (kept.column(name).to_numpy() for name in ("depth", "key", "count"))
    tree = SuffixTree([], [], [], [], [])
    for level in range(DEPTH + 1):
        keys = key[depth == level].astype(np.uint64)
        order = np.argsort(keys)
        keys, counted = keys[order], count[depth == level][order]
        contexts, place = np.unique(keys >> np.uint64(8), return_inverse=True)
        tree.contexts.append(contexts)
        tree.totals.append(np.bincount(place, counted, len(contexts)))
        tree.kinds.append(np.bincount(place, minlength=len(contexts)))
        tree.keys.append(keys)
        tree.counts.append(counted)
    return tree


def score_texts(docs: DataFrame, training: DataFrame, common_share: float = 1e-6) -> DataFrame:
    """Probability of each text of ``docs`` under the tree and under single words.

    Both models learn from ``training`` (text); ``docs`` needs doc_id and text. The tokens of
    a text are its words (runs without ASCII white space, A-Z as a-z) and one end. Returns
    doc_id, n_tokens, n_known (tokens that occur in training), train_tokens, base_score (sum of
    log10((c + 1) / (N + V + 1)) for a token's count c, all N and the V distinct tokens of
    training) and score (log10 under the tree), one row per row of ``docs``. Null texts count
    as empty. Words with ``common_share`` of all tokens are broadcast (1 / common_share at
    most); the others are joined with their counts.
    """
    counts = materialize(count_corpus(training), "corpus-counts")
    tree = grow_tree(counts.where("kind = 0"))
    words = counts.where("kind = 1").select(F.col("key").alias("word"), "count")
    total, distinct = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    common = words.where(F.col("count") >= common_share * total).orderBy("word").toArrow()
    shared = docs.sparkSession.sparkContext.broadcast((tree, common.column("word").to_numpy(),
                                                       common.column("count").to_numpy()))

    def score(batches):
        tree, common, count = shared.value
        place_of = np.log10(count + 1.0)
        for batch in batches:
            for part, data, offsets in text_slices(batch):
                keys, starts = symbol_keys(data, offsets)
                distinct_keys, place = np.unique(keys, return_inverse=True)
                sums = np.add.reduceat(tree.log10(distinct_keys)[place], starts[:-1])
                hashes, bounds = word_hashes(data, offsets)
                hashes = np.insert(hashes.view(np.int64), bounds[1:], WORD_END)
                bounds = bounds + np.arange(len(bounds))
                place = np.minimum(np.searchsorted(common, hashes), max(0, len(common) - 1))
                known = common[place] == hashes if len(common) else np.zeros(len(hashes), bool)
                text = np.repeat(np.arange(len(part)), np.diff(bounds))
                rare_bounds = np.concatenate([[0], np.cumsum(~known)])[bounds].astype(np.int32)
                yield pa.record_batch([
                    part.column("doc_id"), pa.array(np.diff(bounds)), pa.array(sums),
                    pa.array(np.bincount(text[known], minlength=len(part)).astype(np.int64)),
                    pa.array(np.bincount(text[known], place_of[place[known]] if len(common) else None, len(part)).astype(float)),
                    pa.ListArray.from_arrays(rare_bounds, hashes[~known])],
                    names=["doc_id", "n_tokens", "score", "known", "logs", "rare"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = materialize(docs.select("doc_id", "text").mapInArrow(
        score, f"doc_id {kind}, n_tokens bigint, score double, known bigint, logs double, rare array<bigint>")
        .withColumn("row", F.monotonically_increasing_id()), "scored")
    rare = scored.select("row", F.explode("rare").alias("word")).join(words, "word").groupBy("row").agg(
        F.count("*").alias("rare_known"), F.sum(F.log10(F.col("count") + 1)).alias("rare_logs"))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("logs") + F.coalesce("rare_logs", F.lit(0.0))
         - F.col("n_tokens") * F.log10(F.lit(float(total + distinct + 1)))).alias("base_score"), "score")

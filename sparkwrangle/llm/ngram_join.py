"""Similarity join of documents on their word n-grams, by vertical partitioning.

A document is the set of its distinct word n-grams, in the global order of their
hashes. Two documents are linked when the Jaccard similarity of their sets reaches a
threshold. The order is cut into fragments:

* For candidates, a document is cut into more fragments than a linked partner can
  differ in, so linked documents agree in some whole fragments, whose number is known.
  Only fragment hashes are shuffled, and documents that share fewer of them with all
  others together are left out.
* For similarity, the overlap of candidates is counted for one fragment at a time and
  summed per pair, as a product of bounded incidence matrices.

Groups of equal sets are joined as one set. Groups of near copies are compared in
blocks of bounded size and return a spanning forest, not their pairs. Only texts that
have candidates are shuffled; a small bit map of their ids leaves out nearly all others.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkwrangle.llm.components import connected_components
from sparkwrangle.llm.words import gram_hashes, mix, text_slices, word_hashes
from sparkwrangle.session import brief_shuffles, materialize

# N-grams and sets in one block of a group of candidates: two blocks meet in one task.
BLOCK_GRAMS = 1 << 18
BLOCK_SETS = 512
# Cells of one incidence matrix (documents x n-grams of a fragment).
MATRIX_CELLS = 1 << 21
# Size of the bit map that tells which documents have candidates: with more of them, more others pass.
BITS_PER_ID = 16
LARGEST_MAP = 1 << 30


class FragmentPlan:
    """Into how many fragments a document of a given size is cut.

    Sizes fall into classes, each topped by a largest size. Documents linked with a
    larger partner also take part in that partner's class.
    """

    def __init__(self, similarity: Fraction):
        self.similarity = similarity
        self.tops = [1]

    def classes(self, size: int) -> list[tuple[int, int, int]]:
        """(largest size, most differing n-grams, fragments) for each class of a set."""
        largest_partner = int(size / self.similarity)
        while self.tops[-1] < largest_partner:
            self.tops.append(max(self.tops[-1] + 1, self.tops[-1] * 3 // 2))
        first, last = np.searchsorted(self.tops, [size, largest_partner])
        found = []
        for top in self.tops[first:last + 1]:
            differing = int(2 * top * (1 - self.similarity) / (1 + self.similarity))
            found.append((top, differing, differing + 2 + differing // 8))
        return found


def _set_key(grams: np.ndarray) -> int:
    return int(mix(np.add.reduce(mix(grams ^ np.uint64(0xA5A5A5A5)), keepdims=True)).view(np.int64)[0]) if len(grams) else 0


def fragment_hashes(grams: np.ndarray, plan: FragmentPlan) -> tuple[np.ndarray, int]:
    """Hashes of the full fragments of one sorted set, for every class that it is part of,
    and how many of them it shares with any linked partner at least."""
    found, needed = [], len(grams) + 1
    mixed = mix(grams)
    for top, differing, fragments in plan.classes(len(grams)):
        if not differing:
            continue  # only equal sets are linked, and those are one set already
        place = ((grams >> np.uint64(32)) * np.uint64(fragments)) >> np.uint64(32)
        starts = np.flatnonzero(np.diff(place, prepend=np.uint64(2**64 - 1)))
        sums = np.add.reduceat(mixed, starts)
        places = place[starts]
        # A linked union has at most size / similarity n-grams, so this set may bound the difference further.
        shared = len(places) - min(differing, int(len(grams) * (1 - plan.similarity) / plan.similarity))
        if shared < 1:
            # So few full fragments that a partner may agree in empty ones only.
            empty = np.setdiff1d(np.arange(fragments, dtype=np.uint64), places)
            places, sums = np.append(places, empty), np.append(sums, np.zeros(len(empty), np.uint64))
        needed = min(needed, max(1, shared))
        found.append(mix(sums + mix(places + np.uint64(top << 32))))
    return (np.concatenate(found) if found else np.zeros(0, np.uint64)), needed


def link_documents(docs: DataFrame, words: int = 3, similarity: Fraction = Fraction(9, 10)) -> DataFrame:
    """Group documents (doc_id, text) whose n-gram sets are similar, directly or by steps.

    Returns doc_id, n_shingles (size of the set) and component_id, the smallest doc_id
    that links reach, its own included; one row per row of ``docs``. Texts with fewer
    words than ``words`` are one n-gram. Null or empty texts, and texts of white space
    only, have an empty set and no links. Rows with a null doc_id stay and keep a null
    component_id unless they equal or are linked with a row that has one.
    """
    plan = FragmentPlan(similarity)

    def outline(batches):
        for batch in batches:
            for part, data, offsets in text_slices(batch):
                hashes, bounds = word_hashes(data, offsets)
                sizes, keys, fragments, needed = [], [], [], []
                for start, end in zip(bounds[:-1], bounds[1:]):
                    grams = np.unique(gram_hashes(hashes[start:end], words))
                    sizes.append(len(grams))
                    keys.append(_set_key(grams))
                    hashed, shared = fragment_hashes(grams, plan)
                    fragments.append(hashed)
                    needed.append(shared)
                yield pa.record_batch([
                    part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.array(needed, pa.int64()),
                    pa.ListArray.from_arrays(
                        np.cumsum([0, *map(len, fragments)], dtype=np.int32),
                        np.concatenate(fragments).view(np.int64))],
                    names=["doc_id", "n_shingles", "set_key", "needed", "fragments"])

    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    # Fragments are as large as the texts, so they are computed again rather than written.
    fragmented = docs.mapInArrow(
        outline, "doc_id bigint, n_shingles bigint, set_key bigint, needed bigint, fragments array<bigint>")
    with brief_shuffles(docs.sparkSession):
        outlines = materialize(fragmented.drop("fragments"), "outlines")
        sets = outlines.where("n_shingles > 0").groupBy("set_key").agg(
            F.min("doc_id").alias("first_id"), F.max("n_shingles").alias("size"),
            F.max("needed").alias("needed")).where("first_id is not null")
        candidates = _candidates(fragmented, sets)
        links = _compare(docs, candidates, words, similarity)
        ids = sets.select("set_key", "first_id")
        edges = links.join(ids, "set_key").join(
            ids.select(F.col("set_key").alias("other_key"), F.col("first_id").alias("other_id")), "other_key") \
            .select(F.col("first_id").alias("a"), F.col("other_id").alias("b"))
        components = connected_components(edges)
    known = sets.join(components, sets.first_id == components.node, "left").select(
        F.col("set_key"), F.coalesce("component", "first_id").alias("component_id"))
    # A set of one document needs no lookup, so only repeated and linked sets are joined.
    return outlines.select("doc_id", "n_shingles", "set_key").join(known, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _candidates(fragmented: DataFrame, sets: DataFrame) -> DataFrame:
    """(hub, set_key): the sets that share a fragment, gathered under its smallest set.

    Linked sets share fragments and so a hub. A set leaves the hubs with its fewest shared
    fragments while those are less than half of what it shares with any linked partner; as
    the partner does the same, they still meet under some hub.
    """
    rows = fragmented.select("set_key", F.explode("fragments").alias("fragment"))
    alike = Window.partitionBy("fragment")
    shared = rows.withColumn("hub", F.min("set_key").over(alike)).withColumn("last", F.max("set_key").over(alike)) \
        .where("hub != last").groupBy("hub", "set_key").agg(F.count("*").alias("shared"))
    own = Window.partitionBy("set_key")
    return materialize(
        shared.withColumn("total", F.sum("shared").over(own))
        .withColumn("fewest", F.sum("shared").over(own.orderBy("shared", "hub")))
        .join(sets, "set_key").where("total >= needed and 2 * fewest >= needed")
        .select("hub", "set_key", "size", "first_id"), "candidates")


def rows_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is in ``ids`` (doc_id), and a few others, without a shuffle of ``docs``.

    The ids are hashed to the places of a bit map, which is broadcast in pieces.
    """
    bits = min(LARGEST_MAP, BITS_PER_ID * ids.count() + 1)
    place = F.pmod(F.xxhash64("doc_id"), F.lit(bits)) + 1
    marked = ids.groupBy(F.bitmap_bucket_number(place).alias("_piece")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("_marks"))
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_marks", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return docs.withColumn("_piece", F.bitmap_bucket_number(place)).join(F.broadcast(marked), "_piece") \
        .where(F.getbit(byte, (bit % 8).cast("int")) == 1).select(*docs.columns)


def _compare(docs: DataFrame, candidates: DataFrame, words: int, similarity: Fraction) -> DataFrame:
    """(set_key, other_key): links that connect all linked sets of each hub."""
    def grams_of(batches):
        for batch in batches:
            for part, data, offsets in text_slices(batch):
                hashes, bounds = word_hashes(data, offsets)
                grams = [np.unique(gram_hashes(hashes[s:e], words)) for s, e in zip(bounds[:-1], bounds[1:])]
                yield pa.record_batch([*map(part.column, ("hub", "i", "j")), pa.array([_set_key(g) for g in grams], pa.int64()),
                                       pa.array([g.tobytes() for g in grams], pa.binary())],
                                      names=["hub", "i", "j", "set_key", "grams"])

    def linked(table: pa.Table) -> pa.Table:
        keys, place = np.unique(table.column("set_key").to_numpy(), return_index=True)
        binary = table.column("grams").combine_chunks()
        grams = [np.frombuffer(binary[int(i)].as_buffer(), np.uint64) for i in place]
        labels = link_labels(grams, similarity)
        moved = labels != np.arange(len(keys))
        return pa.table({"set_key": keys[moved], "other_key": keys[labels[moved]]})

    blocks = candidates.groupBy("hub").agg(F.count("*").alias("sets"), F.ceil(F.greatest(
        F.sum("size") / F.lit(BLOCK_GRAMS), F.count("*") / F.lit(BLOCK_SETS))).cast("int").alias("blocks")) \
        .where("sets > 1")
    compared = candidates.join(blocks, "hub", "left_semi").select(F.col("first_id").alias("doc_id")).distinct()
    placed = candidates.join(blocks, "hub") \
        .withColumn("own", F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int")) \
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)"))) \
        .select(F.col("first_id").alias("doc_id"), "hub", F.least("own", "other").alias("i"),
                F.greatest("own", "other").alias("j"))
    return rows_of(docs, compared).join(placed, "doc_id").select("hub", "i", "j", "text") \
        .mapInArrow(grams_of, "hub bigint, i int, j int, set_key bigint, grams binary") \
        .groupBy("hub", "i", "j").applyInArrow(linked, "set_key bigint, other_key bigint").distinct()


def link_labels(sets: list[np.ndarray], similarity: Fraction) -> np.ndarray:
    """For each sorted set the index of the first set that links reach within ``sets``."""
    count = len(sets)
    sizes = np.array([len(s) for s in sets])
    grams = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    owner = np.repeat(np.arange(count), sizes)
    order = np.argsort(grams, kind="stable")
    grams, owner = grams[order], owner[order]
    new = np.diff(grams, prepend=~grams[:1]) != 0
    column = np.cumsum(new) - 1
    shared = np.bincount(column)[column] > 1
    owner, column = owner[shared], column[shared]
    column = np.cumsum(np.diff(column, prepend=-1) != 0) - 1
    overlap = np.zeros((count, count), np.float32)
    width = max(1, MATRIX_CELLS // max(1, count))
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        start, end = np.searchsorted(column, [first, first + width])
        fragment = np.zeros((count, min(width, int(column[-1]) + 1 - first)), np.float32)
        fragment[owner[start:end], column[start:end] - first] = 1
        overlap += fragment @ fragment.T
    overlap = overlap.astype(np.float64)
    union = sizes[:, None] + sizes[None, :] - overlap
    links = overlap * similarity.denominator >= union * similarity.numerator
    links |= np.eye(count, dtype=bool)
    labels = np.arange(count)
    while True:
        lower = np.where(links, labels[None, :], count).min(axis=1)
        lower = np.minimum(lower, lower[lower])
        if (lower == labels).all():
            return labels
        labels = lower

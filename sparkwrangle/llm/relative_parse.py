"""Remove passages that an earlier document has, by parsing documents relative to earlier ones.

As in relative Lempel-Ziv coding, a document is parsed greedily into factors, the longest stretches
that go on unchanged in a block of reference text. Every document is reference for those after it.
An index tells which block to look at: each passage of ``length`` words holds a seed, a short string
of words chosen by its content, and the index has the first place of every seed that several
documents hold. Factors start from there and grow to both sides.

A passage that occurs at its seed's first place lies in one factor, so factors of ``length`` words
and more are copies. What is left are the passages across factors' ends, which may come from a
document that is not the first with their seed. These are compared with each other by their hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwrangle.llm.joins import join_counted
from sparkwrangle.llm.words import gram_hashes, mix, text_slices, word_hashes
from sparkwrangle.session import materialize

BLOCK = 256
_PLACE = np.uint64((1 << 24) - 1)
SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def seed_places(seeds: np.ndarray, span: int) -> np.ndarray:
    """For each passage, the place of its seed: the one with the least hash among ``span``, the first of equals."""
    count = len(seeds) - span + 1
    if count <= 0:
        return np.zeros(0, np.int64)
    least = (seeds & ~_PLACE) | (np.arange(len(seeds), dtype=np.uint64) & _PLACE)
    size = 1
    while size < span:
        step = min(size, span - size)
        least = np.minimum(least[:-step], least[step:])
        size += step
    start = np.arange(count, dtype=np.uint64)
    return (start + (((least & _PLACE) - start) & _PLACE)).astype(np.int64)


def common_length(a: np.ndarray, b: np.ndarray) -> int:
    """How many of the first items of two arrays are the same."""
    size = min(len(a), len(b))
    differ = a[:size] != b[:size]
    first = int(differ.argmax()) if size else 0
    return first if size and differ[first] else size


def find_factors(words: np.ndarray, matches: list[tuple], blocks: dict[int, np.ndarray], length: int) -> list[tuple[int, int]]:
    """Parse one text: stretches of ``length`` words and more that go on in the blocks their seeds point to.

    ``matches`` are (place, block, place in the block), by place."""
    factors, current, end = [], None, 0
    for place, source, there in matches:
        if (source, place - there) == current and place < end:
            continue  # still in the last factor
        block = blocks[source]
        start = place - common_length(words[:place][::-1], block[:there][::-1])
        current, end = (source, place - there), place + common_length(words[place:], block[there:])
        if end - start >= length:
            factors.append((start, end))
    return factors


def copied_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """Find the words to remove so that no ``length`` words in a row also start in an earlier document.

    Words are what ASCII white space parts, compared exactly. A word goes if a passage of ``length``
    words (4 or more) that covers it occurs in a document with a smaller doc_id; repeats in the same
    document stay, and texts are judged as they came. Returns one row for each distinct pair of doc_id
    and text that changes: doc_id, text_key (MD5 of the text), n_removed, spans (start and end words of
    what goes, in order) and kept (the other words, joined by one space).

    ``docs`` needs doc_id and text. Null texts count as empty, texts shorter than ``length`` never
    change, and rows without doc_id take no part. Texts that share a doc_id are no copies of each
    other. Long texts are parsed whole, but read their references in blocks of 256 words.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    size = max(1, length // 4)
    span = length - size + 1
    texts = docs.where("doc_id is not null and text is not null").select("doc_id", F.unhex(F.md5("text")).alias("text_key"), "text")

    def sample(batches):
        for batch in batches:
            for part, data, offsets in text_slices(batch):
                words, bounds = word_hashes(data, offsets, cased=True)
                places, seeds = [], []
                for start, end in zip(bounds[:-1], bounds[1:]):
                    found = gram_hashes(words[start:end], size) if end - start >= length else np.zeros(0, np.uint64)
                    places.append(np.unique(seed_places(found, span)))
                    seeds.append(found[places[-1]])
                lists = pa.ListArray.from_arrays(
                    pa.array(np.cumsum([0, *map(len, places)]), pa.int32()), pa.StructArray.from_arrays(
                        [pa.array(np.concatenate(seeds).view(np.int64)), pa.array(np.concatenate(places), pa.int32())], ["seed", "place"]))
                yield pa.record_batch([part.column("doc_id"), part.column("text_key"), pa.array(np.diff(bounds), pa.int32()), lists],
                                      names=["doc_id", "text_key", "n_words", "seeds"])

    sampled = materialize(texts.mapInArrow(
        sample, f"doc_id {id_type}, text_key binary, n_words int, seeds array<struct<seed:bigint,place:int>>")
        .where(F.col("n_words") >= length), "sampled")
    # Copies of a text stand behind the first one, which alone is parsed.
    firsts = materialize(sampled.groupBy("text_key").agg(F.min("doc_id").alias("owner"), F.first("seeds").alias("seeds")), "first-texts")
    seeds = firsts.select("text_key", "owner", F.inline("seeds"))
    index = materialize(seeds.groupBy("seed").agg(
        F.min(F.struct("owner", "text_key", "place")).alias("first"), F.max("owner").alias("last"), F.count("*").alias("copies"))
        .where("first.owner < last").drop("last"), "seed-index")
    matches = join_counted(seeds, index, ["seed"]).where("text_key != first.text_key or place != first.place").select(
        "text_key", "place", (F.col("first.owner") < F.col("owner")).alias("earlier"), F.col("first.text_key").alias("source_key"),
        F.floor(F.col("first.place") / BLOCK).cast("int").alias("block"), F.col("first.place").alias("there"))
    matches = materialize(matches, "seed-matches")
    wanted = materialize(matches.where("earlier").select("text_key", "source_key", "block").distinct(), "wanted-blocks")
    roles = matches.groupBy("text_key").agg(F.collect_list(F.struct(
        "place", "earlier", F.xxhash64("source_key", "block").alias("source"), (F.col("there") % BLOCK).alias("there"))).alias("matches")) \
        .join(wanted.groupBy("source_key", "block").agg(F.count("*").alias("copies")).groupBy(F.col("source_key").alias("text_key"))
              .agg(F.collect_list(F.struct("block", "copies")).alias("blocks")), "text_key", "full")
    chosen = materialize(
        texts.join(roles.join(firsts.select("text_key", F.col("owner").alias("doc_id")), "text_key"), ["text_key", "doc_id"])
        .dropDuplicates(["text_key"]), "parsed-texts")

    def cut_blocks(batches):
        for batch in batches:
            rows = []
            for key, text, blocks in zip(*map(batch.column, ("text_key", "text", "blocks"))):
                words = text.as_py().encode().split()
                for block in blocks.as_py():
                    start = block["block"] * BLOCK
                    rows.append((key.as_py(), block["block"], block["copies"],
                                 b" ".join(words[max(0, start - span):start]), b" ".join(words[start:start + BLOCK + length])))
            if rows:
                yield pa.record_batch([pa.array(list(column), kind) for column, kind in zip(
                    zip(*rows), (pa.binary(), pa.int32(), pa.int64(), pa.binary(), pa.binary()))],
                    names=["source_key", "block", "copies", "before", "words"])

    blocks = materialize(chosen.where("blocks is not null").select("text_key", "text", "blocks").mapInArrow(
        cut_blocks, "source_key binary, block int, copies bigint, before binary, words binary"), "reference-blocks")
    references = join_counted(wanted, blocks, ["source_key", "block"]).groupBy("text_key").agg(
        F.collect_list(F.struct(F.xxhash64("source_key", "block").alias("source"), "before", "words")).alias("references"))

    def parse(batches):
        for batch in batches:
            for part, data, offsets in text_slices(batch, limit=1 << 20):
                words, bounds = word_hashes(data, offsets, cased=True)
                factors, edges = [], []
                for i, (start, end) in enumerate(zip(bounds[:-1], bounds[1:])):
                    found, rest = parse_text(words[start:end], part.column("matches")[i].values, part.column("references")[i].values)
                    factors.append([{"start": a, "end": b} for a, b in found])
                    edges.append(rest)
                counts = np.cumsum([0, *(len(rest[0]) for rest in edges)])
                edges = pa.StructArray.from_arrays([pa.array(np.concatenate(column), kind) for column, kind in zip(
                    zip(*edges), (pa.int64(), pa.int64(), pa.int32()))], ["seed", "passage", "start"])
                yield pa.record_batch([part.column("text_key"), part.column("doc_id"), pa.array(factors, SPANS),
                                       pa.ListArray.from_arrays(pa.array(counts, pa.int32()), edges)],
                                      names=["text_key", "owner", "factors", "edges"])

    def parse_text(words, matches, references):
        """The factors of a text, and (seed, hash, start) of passages with common seeds outside of them."""
        blocks, shift = {}, {}
        if references is not None and len(references):
            before, inside = (word_hashes(np.frombuffer(b"".join(x), np.uint8), np.cumsum([0, *map(len, x)]), cased=True)
                              for x in (references.field("before").to_pylist(), references.field("words").to_pylist()))
            for k, source in enumerate(references.field("source").to_pylist()):
                head, body = (found[at[k]:at[k + 1]] for found, at in (before, inside))
                blocks[source], shift[source] = np.concatenate([head, body]), len(head)
        found = sorted(zip(*(matches.field(name).to_pylist() for name in ("place", "earlier", "source", "there"))))
        factors = find_factors(words, [(place, source, there + shift[source]) for place, earlier, source, there in found if earlier],
                               blocks, length)
        copied = np.zeros(len(words) + 1, np.int32)
        for start, end in factors:
            copied[start] += 1
            copied[end - length + 1] -= 1
        seeds = gram_hashes(words, size)
        places = seed_places(seeds, span)
        common = np.zeros(len(seeds), bool)
        common[[place for place, *_ in found]] = True
        starts = np.flatnonzero(common[places] & (np.cumsum(copied)[:len(places)] == 0))
        passages = np.zeros(len(starts), np.uint64)
        for offset in [*range(0, length - size, size), length - size]:
            passages = mix(passages + seeds[starts + offset])
        return factors, (seeds[places[starts]].view(np.int64), passages.view(np.int64), starts)

    parsed = materialize(chosen.where("matches is not null").join(references, "text_key", "left")
                         .select("text_key", "doc_id", "text", "matches", "references").mapInArrow(
        parse, f"text_key binary, owner {id_type}, factors array<struct<start:int,end:int>>, "
               "edges array<struct<seed:bigint,passage:bigint,start:int>>"), "factors")
    edges = parsed.select("text_key", "owner", F.inline("edges"))
    repeated = materialize(edges.groupBy("seed", "passage").agg(
        F.min("owner").alias("first"), F.max("owner").alias("last"), F.count("*").alias("copies")).where("first < last"), "repeated-edges")
    starts = join_counted(edges, repeated, ["seed", "passage"]).where("first < owner") \
        .groupBy("text_key").agg(F.collect_list("start").alias("starts"))

    def cut(batches):
        for batch in batches:
            removed, spans, kept = [], [], []
            for text, factors, starts in zip(*map(batch.column, ("text", "factors", "starts"))):
                words = text.as_py().encode().split()
                cover = np.zeros(len(words) + 1, np.int32)
                starts = starts.values.to_numpy() if starts.is_valid else np.zeros(0, np.int64)
                for first, end in ((factors.values.field("start").to_numpy(), factors.values.field("end").to_numpy()),
                                   (starts, starts + length)):
                    np.add.at(cover, first, 1)
                    np.add.at(cover, end, -1)
                gone = np.cumsum(cover) > 0
                spans.append([{"start": a, "end": b} for a, b in np.flatnonzero(np.diff(gone, prepend=False)).reshape(-1, 2).tolist()])
                removed.append(int(gone.sum()))
                kept.append(b" ".join([words[k] for k in np.flatnonzero(~gone[:-1])]))
            yield pa.record_batch([batch.column("doc_id"), batch.column("text_key"), pa.array(removed, pa.int64()), pa.array(spans, SPANS),
                                   pa.array(kept, pa.binary()).cast(pa.string())],
                                  names=["doc_id", "text_key", "n_removed", "spans", "kept"])

    changed = chosen.join(parsed.select("text_key", "factors"), "text_key").join(starts, "text_key", "left") \
        .where("size(factors) > 0 or starts is not null").select("doc_id", "text_key", "text", "factors", "starts").mapInArrow(
        cut, f"doc_id {id_type}, text_key binary, n_removed bigint, spans array<struct<start:int,end:int>>, kept string")
    copies = sampled.join(firsts.select("text_key", F.col("owner").alias("doc_id")), ["text_key", "doc_id"], "left_anti") \
        .select("doc_id", "text_key", "n_words").distinct().select(
        "doc_id", "text_key", F.col("n_words").cast("bigint").alias("n_removed"),
        F.array(F.struct(F.lit(0).alias("start"), F.col("n_words").alias("end"))).alias("spans"), F.lit("").alias("kept"))
    return changed.unionByName(copies)

"""Remove byte passages that occur more than once, found by anchors and hashes.

Only the first ``length`` bytes of a suffix matter here, and only whether they occur again, so
suffixes are grouped, not ordered: by the hashes of these bytes' two halves. Suffixes that agree
in both start the same passage; groups of one are not repeated.

Most suffixes are never grouped. Each text is sampled at anchors, places chosen by their
content so that every passage of ``length`` bytes holds at least one, whole, wherever it
occurs. A passage whose anchor occurs once in the corpus occurs once itself. The others are
compared in stretches first, the neighbouring passages with one anchor: if a whole stretch
occurs again, all its passages do, and one copy of it stands for the rest in the groups.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkwrangle.llm.joins import join_counted
from sparkwrangle.llm.words import mix, powers, text_slices
from sparkwrangle.session import materialize

_BYTES = np.random.Generator(np.random.PCG64(77)).integers(1, 2**64 - 1, 256, dtype=np.uint64)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_tables: list[np.ndarray] = [np.zeros(0, np.uint64), np.zeros(0, np.uint64)]


def byte_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of the hashed bytes before each place, and factors that free them of the place."""
    if len(_tables[0]) < len(data):
        size = max(1 << 16, 1 << len(data).bit_length())
        inverse = np.full(size, _INVERSE, np.uint64)
        inverse[0] = 1
        _tables[:] = [powers(size), np.cumprod(inverse, dtype=np.uint64)]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * _tables[0][:len(data)], out=sums[1:])
    return sums, _tables[1]


def window_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` bytes from each place of ``data`` that has so many."""
    count = len(data) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    sums, factors = byte_sums(data)
    return mix((sums[length:] - sums[:-length]) * factors[:count])


def anchor_places(data: np.ndarray, length: int) -> np.ndarray:
    """For each passage of ``length`` bytes, the place of its anchor.

    The anchor is the half-length string with the least hash, the first of equals, so it
    depends on nothing but the passage.
    """
    half = length // 2
    hashes = window_hashes(data, half)
    span = length - half + 1
    if len(hashes) < span:
        return np.zeros(0, np.int64)
    # Places in the low bits tell apart equal hashes and name the least one.
    low = np.uint64((1 << len(hashes).bit_length()) - 1)
    size = -(-len(hashes) // span) * span
    ranks = np.full(size, np.uint64(2**64 - 1))
    ranks[:len(hashes)] = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
    # The least of a run is that of a block's end and the next block's start.
    blocks = ranks.reshape(-1, span)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return (np.minimum(behind[:len(hashes) - span + 1], ahead[span - 1:len(hashes)]) & low).astype(np.int64)


def repeated_passages(docs: DataFrame, length: int = 400) -> DataFrame:
    """Find what to remove so that no ``length`` bytes occur twice in the input texts.

    A byte goes if a passage of ``length`` bytes that covers it also starts anywhere else,
    in the same text or another; overlaps count, and texts are judged as they came. Returns
    one row for each distinct text that changes: text_key (MD5 of the text), spans (array of
    start and end bytes removed, in order) and kept (the other bytes). ``docs`` needs text;
    null texts count as empty, and texts shorter than ``length`` never change.
    """
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(F.unhex(F.md5(text)).alias("text_key"), "text", F.xxhash64("doc_id").alias("row")) \
        .where(F.octet_length("text") >= length)
    copies = texts.groupBy("text_key").agg(F.count("*").alias("copies"), F.min("row").alias("row"))

    def sample(batches):
        for batch in batches:
            for part, data, offsets in text_slices(batch):
                place, hashes, owner = [], [], []
                for i, (start, end) in enumerate(zip(offsets[:-1], offsets[1:])):
                    places = np.unique(anchor_places(data[start:end], length))
                    place.append(places)
                    hashes.append(window_hashes(data[start:end], length // 2)[places])
                    owner.append(np.full(len(places), i))
                yield pa.record_batch([part.column("text_key").take(pa.array(np.concatenate(owner))),
                                       pa.array(np.concatenate(place), pa.int32()),
                                       pa.array(np.concatenate(hashes).view(np.int64))],
                                      names=["text_key", "place", "anchor"])

    sampled = materialize(texts.select("text_key", "text").mapInArrow(
        sample, "text_key binary, place int, anchor bigint"), "anchors")
    # Counts combine before the shuffle, so a passage that is everywhere costs no task more than others.
    spot = F.xxhash64("text_key", "place")
    again = materialize(sampled.groupBy("anchor").agg(
        F.count("*").alias("copies"), F.min(spot).alias("low"), F.max(spot).alias("high"))
        .where("low != high").select("anchor", "copies"), "repeated-anchors")
    repeated = join_counted(sampled, again, ["anchor"]).groupBy("text_key").agg(F.collect_set("place").alias("places"))
    wanted = copies.join(repeated, "text_key", "left").where("copies > 1 or places is not null")
    chosen = materialize(
        texts.join(wanted, ["text_key", "row"]).dropDuplicates(["text_key", "row"]).drop("row"), "passages")

    def stretches(batches):
        for batch in batches:
            for part, data, offsets in text_slices(batch, limit=1 << 20):
                for i, (start, end) in enumerate(zip(offsets[:-1], offsets[1:])):
                    body = data[start:end]
                    anchor = anchor_places(body, length)
                    first = np.flatnonzero(np.diff(anchor, prepend=-1))
                    last = np.append(first[1:], len(anchor)) - 1
                    again = np.isin(anchor[first], part.column("places")[i].values.to_numpy())
                    first, last = first[again], last[again]
                    if len(first):
                        sums, factors = byte_sums(body)
                        whole = mix((sums[last + length] - sums[first]) * factors[first] + mix((last - first).astype(np.uint64)))
                        yield pa.record_batch([
                            pa.array(window_hashes(body, length // 2)[anchor[first]].view(np.int64)),
                            pa.array(whole.view(np.int64)), pa.array([part.column("text_key")[i].as_py()] * len(first), pa.binary()),
                            pa.array(first, pa.int32()), pa.array(last, pa.int32())],
                            names=["anchor", "stretch", "text_key", "first", "last"])

    def suffixes(batches):
        half = length // 2
        for batch in batches:
            for part, data, offsets in text_slices(batch, limit=1 << 18):
                for i, (start, end) in enumerate(zip(offsets[:-1], offsets[1:])):
                    runs = part.column("runs")[i].values
                    suffix = np.concatenate([np.arange(a, b + 1) for a, b in zip(
                        runs.field("first").to_numpy(), runs.field("last").to_numpy())])
                    digits = window_hashes(data[start:end], half)
                    yield pa.record_batch([
                        pa.array(digits[suffix].view(np.int64)), pa.array(digits[suffix + length - half].view(np.int64)),
                        pa.array([part.column("text_key")[i].as_py()] * len(suffix), pa.binary()),
                        pa.array(suffix, pa.int32())], names=["first", "second", "text_key", "place"])

    runs = F.collect_list(F.struct("first", "last"))
    compared = materialize(chosen.where("places is not null").select("text_key", "text", "places")
        .mapInArrow(stretches, "anchor bigint, stretch bigint, text_key binary, first int, last int")
        .withColumn("spot", F.xxhash64("text_key", "first")), "stretches")
    stretch = ["anchor", "stretch"]
    kinds = materialize(compared.groupBy(*stretch).agg(F.count("*").alias("alike"), F.min("spot").alias("lead")), "kinds")
    anchors = materialize(kinds.groupBy("anchor").agg(
        F.count("*").alias("kinds"), F.min("alike").alias("fewest")), "anchor-kinds")
    kinds = materialize(join_counted(kinds, anchors, ["anchor"], "kinds")
                        .select(*stretch, "alike", "lead", (F.col("fewest") == 1).alias("single")), "judged-kinds")
    compared = materialize(join_counted(compared, kinds, stretch, "alike"), "judged-stretches")
    unsettled = compared.where("single and spot = lead").groupBy("text_key").agg(runs.alias("runs"))
    settled = compared.where("alike > 1").groupBy("text_key").agg(runs.alias("runs"))
    ordered = chosen.select("text_key", "text").join(unsettled, "text_key") \
        .mapInArrow(suffixes, "first bigint, second bigint, text_key binary, place int")
    starts = ordered.withColumn("alike", F.count("*").over(Window.partitionBy("first", "second"))) \
        .where("alike > 1").groupBy("text_key").agg(F.collect_list("place").alias("starts"))

    def cut(batches):
        for batch in batches:
            spans, kept = [], []
            for text, copies, found, settled in zip(*map(batch.column, ("text", "copies", "starts", "runs"))):
                body = np.frombuffer(text.as_buffer(), np.uint8)
                repeated = np.full(len(body) - length + 1, copies.as_py() > 1)
                if found.is_valid:
                    repeated[found.values.to_numpy()] = True
                for run in settled.as_py() or ():
                    repeated[run["first"]:run["last"] + 1] = True
                found = np.flatnonzero(repeated)
                gaps = np.flatnonzero(np.diff(found) > length)
                runs = np.stack([found[np.append(0, gaps + 1)], found[np.append(gaps, len(found) - 1)] + length], 1)
                stay = np.ones(len(body), bool)
                for start, end in runs:
                    stay[start:end] = False
                spans.append([{"start": int(start), "end": int(end)} for start, end in runs])
                kept.append(body[stay].tobytes())
            yield pa.record_batch([batch.column("text_key"),
                                   pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                                   pa.array(kept, pa.binary())], names=["text_key", "spans", "kept"])

    return chosen.join(starts, "text_key", "left").join(settled, "text_key", "left") \
        .where("copies > 1 or starts is not null or runs is not null") \
        .select("text_key", "text", "copies", "starts", "runs") \
        .mapInArrow(cut, "text_key binary, spans array<struct<start:int,end:int>>, kept binary")

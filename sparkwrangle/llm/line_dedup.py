"""Drop lines that many documents repeat, keeping each in one document.

Two Bloom filters hold the hashes of lines seen once and of lines seen twice. Tasks send the
places of their lines, which are merged in a tree: a place sent twice goes to the second
filter. Only lines that the second filter suspects are shuffled, to count their documents
exactly and to choose the document that keeps them. The filters grow with the number of lines
up to 128 MB, enough for some 130 million lines. Beyond that more lines become suspects; the
result stays the same.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwrangle.llm.joins import join_counted
from sparkwrangle.llm.words import WHITE_SPACE
from sparkwrangle.session import materialize

SEGMENT_BITS = 1 << 20
HASHES_AT_ONCE = 1 << 18
MERGED_AT_ONCE = 64
BITS_PER_LINE = 8
LARGEST_FILTER = 1 << 30


def line_key(line: str, min_length: int) -> bytes | None:
    """Hash of a line stripped and in lower case (ASCII only), or None if it is too short."""
    line = line.strip(WHITE_SPACE)
    return xxhash.xxh3_128_digest(line.encode().lower()) if len(line) >= min_length else None


def _keys(text: str | None, min_length: int) -> set[bytes]:
    if not text or len(text) < min_length:
        return set()
    return {line_key(line, min_length) for line in text.split("\n") if len(line) >= min_length} - {None}


def filter_places(keys: np.ndarray, bits: int) -> np.ndarray:
    """The two bit places of each 16-byte key."""
    return (keys.view(np.uint64).reshape(-1, 2) % np.uint64(bits)).astype(np.int64)


def drop_repeated_lines(docs: DataFrame, min_length: int = 40, min_docs: int = 5,
                        largest_filter: int = LARGEST_FILTER) -> DataFrame:
    """Remove lines found in ``min_docs`` or more documents, but in the largest doc_id.

    Lines are compared stripped of ASCII white space and with A-Z in lower case; only
    those of ``min_length`` code points or more can go. Within the document that keeps a
    line, its repeats stay too. ``docs`` needs doc_id and text. Returns its columns with
    the remaining lines as text, plus n_lines (before) and n_dropped; columns of these
    names are replaced. A null or empty text is one empty line and becomes an empty text.
    Rows that share a doc_id count as one document. ``largest_filter`` (bits, a power of two
    from 2^20) bounds the broadcast filter. Texts are read whole, one at a time, however long.
    """
    spark = docs.sparkSession
    keyed = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    filter_bits, tasks = _filter_size(keyed, min_length, largest_filter)
    suspected = spark.sparkContext.broadcast(_twice_seen(keyed, min_length, filter_bits, tasks))

    def suspects(batches):
        for batch in batches:
            found, ids = [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                keys = _keys(text, min_length)
                found.extend(keys)
                ids.extend([doc_id] * len(keys))
            if found:
                places = filter_places(np.frombuffer(b"".join(found), np.uint8), filter_bits)
                bits = suspected.value[places >> 3] >> (7 - (places & 7)) & 1
                chosen = pa.array(bits.all(axis=1))
                yield pa.record_batch([pa.array(found, pa.binary()), pa.array(ids, pa.int64())],
                                      names=["key", "doc_id"]).filter(chosen)

    holders = materialize(keyed.mapInArrow(suspects, "key binary, doc_id bigint").distinct(), "holders")
    repeated = materialize(holders.groupBy("key").agg(F.count("*").alias("docs"), F.max("doc_id").alias("keeper"))
                           .where(F.col("docs") >= min_docs), "repeated-lines")
    drops = join_counted(holders, repeated, ["key"], "docs").where(~F.col("doc_id").eqNullSafe(F.col("keeper"))) \
        .groupBy(F.col("doc_id").alias("_drop_id")).agg(F.collect_list("key").alias("_drop_keys"))
    rows = docs.drop("n_lines", "n_dropped")
    joined = rows.join(drops, rows.doc_id.eqNullSafe(drops._drop_id), "left").drop("_drop_id")
    names = rows.columns
    place = names.index("text")

    def rewrite(batches):
        for batch in batches:
            texts, lines, dropped = [], [], []
            for text, keys in zip(batch.column(place).to_pylist(), batch.column(len(names)).to_pylist()):
                text = text or ""
                total = gone = text.count("\n") + 1
                if keys:
                    keys = set(keys)
                    kept = [line for line in text.split("\n")
                            if len(line) < min_length or line_key(line, min_length) not in keys]
                    text, gone = "\n".join(kept), total - len(kept)
                else:
                    gone = 0
                texts.append(text)
                lines.append(total)
                dropped.append(gone)
            columns = batch.columns[:len(names)]
            columns[place] = pa.array(texts, pa.string())
            yield pa.record_batch(columns + [pa.array(lines, pa.int64()), pa.array(dropped, pa.int64())],
                                  names=names + ["n_lines", "n_dropped"])

    schema = rows.withColumns({"text": F.col("text").cast("string"), "n_lines": F.lit(0).cast("bigint"),
                               "n_dropped": F.lit(0).cast("bigint")}).schema
    for field in schema:
        field.nullable = True
    return joined.mapInArrow(rewrite, schema)


def _filter_size(docs: DataFrame, min_length: int, largest: int) -> tuple[int, int]:
    """Bits of a filter that suits the lines of ``docs``, and how many tasks read them."""
    length = F.length("text")
    breaks = length - F.length(F.replace("text", F.lit("\n"), F.lit("")))
    lines, tasks = docs.select(F.least(breaks + 1, F.floor(length / max(1, min_length))).alias("lines"),
                               F.spark_partition_id().alias("task")).agg(F.sum("lines"), F.max("task")).first()
    wanted = 1 << (BITS_PER_LINE * (lines or 0)).bit_length()
    return max(SEGMENT_BITS, min(wanted, largest)), (tasks or 0) + 1


def _twice_seen(docs: DataFrame, min_length: int, filter_bits: int, tasks: int) -> np.ndarray:
    """The filter of lines that two documents or more may hold, as packed bits."""
    def fill(batches):
        waiting: list[bytes] = []
        for batch in batches:
            for text in batch.column(1).to_pylist():
                waiting.extend(_keys(text, min_length))
                if len(waiting) >= HASHES_AT_ONCE:
                    yield places(waiting)
                    waiting = []
        if waiting:
            yield places(waiting)

    def places(keys):
        """The places of some lines by segment of the filter, and those of lines that repeat among them."""
        unique, repeats = np.unique(np.frombuffer(b"".join(keys), "V16").view("u8,u8"), return_counts=True)
        edges = np.arange(0, filter_bits + 1, SEGMENT_BITS)
        columns = [pa.array(np.arange(len(edges) - 1))]
        for lines in (unique, unique[repeats > 1]):
            bits = np.unique(filter_places(lines.view(np.uint8), filter_bits))
            columns.append(pa.ListArray.from_arrays(np.searchsorted(bits, edges).astype(np.int32),
                                                    (bits % SEGMENT_BITS).astype(np.int32)))
        return pa.record_batch(columns, names=["segment", "once", "twice"])

    def gather(table: pa.Table) -> pa.Table:
        once, twice = np.zeros(SEGMENT_BITS, bool), np.zeros(SEGMENT_BITS, bool)
        for sent, repeated in zip(table.column("once"), table.column("twice")):
            sent = sent.values.to_numpy()
            twice[sent[once[sent]]] = True
            twice[repeated.values.to_numpy()] = True
            once[sent] = True
        return packed(table, np.packbits(once), np.packbits(twice))

    def merge(table: pa.Table) -> pa.Table:
        once = twice = np.zeros(SEGMENT_BITS // 8, np.uint8)
        for row_once, row_twice in zip(table.column("once"), table.column("twice")):
            seen = np.frombuffer(row_once.as_buffer(), np.uint8)
            twice = twice | np.frombuffer(row_twice.as_buffer(), np.uint8) | (once & seen)
            once = once | seen
        return packed(table, once, twice)

    def packed(table, once, twice):
        return pa.table({"segment": table.column("segment")[:1], "part": table.column("part")[:1],
                         "once": [once.tobytes()], "twice": [twice.tobytes()]})

    def joined_part(parts):
        """The part that takes in this one; the last level has one part, whatever came before."""
        return F.floor(F.col("part") / MERGED_AT_ONCE).cast("int") if parts > MERGED_AT_ONCE else F.lit(0)

    schema = "segment bigint, part int, once binary, twice binary"
    merged = docs.mapInArrow(fill, "segment bigint, once array<int>, twice array<int>") \
        .withColumn("part", F.spark_partition_id()).withColumn("part", joined_part(tasks)) \
        .groupBy("segment", "part").applyInArrow(gather, schema)
    while tasks > MERGED_AT_ONCE:
        tasks = -(-tasks // MERGED_AT_ONCE)
        merged = merged.withColumn("part", joined_part(tasks)).groupBy("segment", "part").applyInArrow(merge, schema)
    bits = np.zeros(filter_bits // 8, np.uint8)
    for row in merged.select("segment", "twice").toLocalIterator():
        start = row.segment * SEGMENT_BITS // 8
        bits[start:start + SEGMENT_BITS // 8] = np.frombuffer(row.twice, np.uint8)
    return bits

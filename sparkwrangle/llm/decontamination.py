"""Find training documents that contain benchmark items.

The items form an inverted index with BM25 impacts, and every passage of every document is
a query to it. As in block-max WAND, items lie in blocks, and each term has its greatest
impact per block; a block is scored only for passages whose terms could reach its lowest
threshold. All items above their threshold are then verified: the question and the answer
must both overlap with the document's own word n-grams.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwrangle.llm.words import gram_hashes, text_slices, word_hashes

BLOCKS = 128
ITEMS_AT_ONCE = 5_000


class ItemIndex:
    """BM25 index of benchmark items: for each term the items with it and their impacts."""

    def __init__(self, ids: list, texts: list[str], share: float, gram_words: int, overlap: float,
                 k1: float = 1.2, b: float = 0.75):
        words = [_words(text) for text in texts]
        # The longest items come first, so that a block's items have similar thresholds.
        order = sorted((i for i in range(len(words)) if len(words[i])), key=lambda i: len(words[i]))
        self.ids = [ids[i] for i in order]
        self.parts = [_question_and_answer(texts[i]) for i in order]
        self.gram_words, self.overlap = gram_words, overlap
        words = [words[i] for i in order]
        lengths = np.array([len(w) for w in words], float)
        self.passage = int(lengths.max(initial=1))
        item = np.repeat(np.arange(len(words)), lengths.astype(int))
        keys = np.concatenate(words) if words else np.zeros(0, np.uint64)
        self.terms, term = np.unique(keys, return_inverse=True)
        pairs, repeats = np.unique(term * max(1, len(words)) + item, return_counts=True)
        self.term, self.item = np.divmod(pairs, max(1, len(words)))
        holders = np.bincount(self.term, minlength=len(self.terms))
        rarity = np.log1p((len(words) - holders + 0.5) / (holders + 0.5))
        length = lengths[self.item] / max(1.0, lengths.mean() if len(lengths) else 1.0)
        self.impact = rarity[self.term] * repeats * (k1 + 1) / (repeats + k1 * (1 - b + b * length))
        self.starts = np.searchsorted(self.term, np.arange(len(self.terms) + 1))
        self.threshold = share * np.bincount(self.item, self.impact, len(words))
        self.block_items = max(1, -(-len(words) // BLOCKS))
        blocks = -(-len(words) // self.block_items)
        self.block_most = np.zeros((len(self.terms) + 1, blocks), np.float32)
        np.maximum.at(self.block_most, (self.term, self.item // self.block_items), self.impact.astype(np.float32))
        self.block_least = np.array([self.threshold[k * self.block_items:(k + 1) * self.block_items].min()
                                     for k in range(blocks)], np.float32)

    def candidates(self, hashes: np.ndarray, bounds: np.ndarray) -> list[tuple[int, int, float]]:
        """(text, item, score) for the items that a passage of a text scores above their threshold.

        A passage is two neighbouring runs of as many words as the longest item has.
        """
        place = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        known = np.flatnonzero(self.terms[place] == hashes)
        text = np.searchsorted(bounds, known, "right") - 1
        runs = -(-np.diff(bounds) // self.passage)
        first_run = np.concatenate([[0], np.cumsum(runs + 1)])  # an empty run parts the texts
        run = first_run[text] + (known - bounds[text]) // self.passage
        pairs = np.unique(run * (len(self.terms) + 1) + place[known])
        run, term = np.divmod(pairs, len(self.terms) + 1)
        if not len(run):
            return []
        starts = np.flatnonzero(np.diff(run, prepend=-1))
        most = np.zeros((int(first_run[-1]) + 1, self.block_most.shape[1]), np.float32)
        most[run[starts]] = np.add.reduceat(self.block_most[term], starts, axis=0)
        most[:-1] += most[1:]
        found: dict[tuple[int, int], float] = {}
        limits = np.append(starts, len(run))
        filled = run[starts]
        passages, blocks = np.nonzero(most >= self.block_least * np.float32(0.9999))
        for passage in np.unique(passages):
            lo, hi = np.searchsorted(filled, [passage, passage + 2])
            terms = np.unique(term[limits[lo]:limits[hi]])
            postings = np.concatenate([np.arange(self.starts[t], self.starts[t + 1]) for t in terms])
            scores = np.bincount(self.item[postings], self.impact[postings], len(self.threshold))
            owner = int(np.searchsorted(first_run, passage, "right")) - 1
            for item in np.flatnonzero(scores >= self.threshold - 1e-9):
                key = (owner, int(item))
                found[key] = max(found.get(key, 0.0), float(scores[item]))
        return [(text, item, score) for (text, item), score in found.items()]

    def verified(self, item: int, words: np.ndarray) -> tuple[float, float]:
        """Shares of the question's and of the answer's words that lie in n-grams of the document."""
        text, answer = self.parts[item]
        size = min(self.gram_words, len(text))
        found = np.isin(gram_hashes(text, size), gram_hashes(words, size))
        shared = np.convolve(found, np.ones(size)) > 0
        return float(shared[:answer].mean()) if answer else 1.0, float(shared[answer:].mean())


def _words(text: str) -> np.ndarray:
    data = np.frombuffer((text or "").encode(), np.uint8)
    return word_hashes(data, np.array([0, len(data)]), marks=False)[0]


def _question_and_answer(text: str) -> tuple[np.ndarray, int]:
    """An item's words and where its answer starts: after the last question mark, or halfway."""
    words = _words(text)
    question = len(_words(text.rpartition("?")[0]))
    return words, question if 0 < question < len(words) else len(words) // 2


def find_leaks(docs: DataFrame, items: DataFrame, share: float = 0.7, gram_words: int = 5,
               overlap: float = 0.8) -> DataFrame:
    """Pairs of documents (doc_id, text) and benchmark items (item_id, text) they contain.

    A pair is found when a passage reaches ``share`` of the score that the item's own text
    has, and kept when n-grams of the document cover ``overlap`` of the question's words and of
    the answer's. Words ignore case and ASCII punctuation. Returns doc_id, item_id, score,
    question_overlap and answer_overlap. Null or wordless texts match nothing; equal items
    are reported under each id. Items are indexed and broadcast ITEMS_AT_ONCE at a time.
    """
    spark = docs.sparkSession
    items = items.where("item_id is not null and text is not null").select("item_id", "text").distinct()
    doc_type, item_type = (table.schema[name].dataType.simpleString() for table, name in ((docs, "doc_id"), (items, "item_id")))
    schema = f"doc_id {doc_type}, item_id {item_type}, " \
             "score double, question_overlap double, answer_overlap double"
    kind = items.select("item_id").limit(0).toArrow().schema.field(0).type
    blocks = max(1, -(-items.count() // ITEMS_AT_ONCE))
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        index = ItemIndex([row.item_id for row in rows], [row.text for row in rows], share, gram_words, overlap)
        leaks = docs.select("doc_id", "text").mapInArrow(_search(spark.sparkContext.broadcast(index), kind), schema)
        found = leaks if found is None else found.union(leaks)
    return found


def _search(shared, kind: pa.DataType):
    def search(batches):
        index = shared.value
        for batch in batches:
            for part, data, offsets in text_slices(batch, limit=1 << 20):
                if not len(index.ids):
                    continue
                hashes, bounds = word_hashes(data, offsets, marks=False)
                rows = []
                for text, item, score in index.candidates(hashes, bounds):
                    question, answer = index.verified(item, hashes[bounds[text]:bounds[text + 1]])
                    if min(question, answer) >= index.overlap:
                        rows.append((text, index.ids[item], score, question, answer))
                if rows:
                    text, item, *numbers = zip(*rows)
                    yield pa.record_batch([part.column("doc_id").take(pa.array(text)), pa.array(item, kind),
                                           *map(pa.array, numbers)],
                                          names=["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])
    return search

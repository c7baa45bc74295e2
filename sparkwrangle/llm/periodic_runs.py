"""Find and collapse stretches of text that repeat themselves, such as looping model output.

A run is a stretch of words with a smallest period q (words q apart are the same) that repeats
at least three times and that no neighbouring word extends.

Every run repeats its Lyndon root, the least rotation of its period, for one of the two orders of
the words, and that root is the longest Lyndon word at its place. So each place gives two
candidates. Suffix trees of the words and of their reversal tell in constant time how far a
candidate's period goes on to either side.

Trees are built only where a run can be: a run of at least m words that repeats three times holds
no m/3 words in a row that its text has only once. What such unique strings leave is searched whole.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwrangle.llm.words import gram_hashes, mix, text_slices, word_hashes

REPEATS = 3
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
RUN_TYPE = "struct<start:bigint,length:bigint,period:bigint>"


class SuffixTree:
    """Suffix tree of positive integers, built from left to right, with its suffixes in order.

    An edge is known by its upper node and first symbol; the end of the text counts as symbol 0."""

    def __init__(self, symbols: np.ndarray):
        self.width = int(symbols.max()) + 1
        self._build([*symbols.tolist(), 0])

    def _build(self, text: list[int]) -> None:
        width, edges = self.width, {}
        first, end, link, suffix = [0], [0], [0], [-1]  # of each node: its edge's symbols, its suffix link, its leaf's place
        node = edge = length = pending = leaves = 0
        endless = len(text)
        for place, symbol in enumerate(text):
            pending += 1
            unlinked = 0
            while pending:
                if not length:
                    edge = place
                key = node * width + text[edge]
                below = edges.get(key)
                if below is None:
                    edges[key] = len(first)
                    upper = node
                else:
                    size = end[below] - first[below]
                    if length >= size:
                        edge += size
                        length -= size
                        node = below
                        continue
                    middle = first[below] + length
                    if text[middle] == symbol:
                        length += 1
                        if unlinked:
                            link[unlinked] = node
                        break
                    upper = len(first)  # the edge parts here
                    first.append(first[below]), end.append(middle), link.append(0), suffix.append(-1)
                    edges[key] = upper
                    edges[upper * width + text[middle]] = below
                    first[below] = middle
                    edges[upper * width + symbol] = len(first)
                first.append(place), end.append(endless), link.append(0), suffix.append(leaves)
                leaves += 1
                if unlinked:
                    link[unlinked] = upper
                unlinked = upper
                pending -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = place - pending + 1
        self.keys = np.fromiter(edges.keys(), np.int64, len(edges))
        self.nodes = np.fromiter(edges.values(), np.int64, len(edges))
        self.sizes, self.suffix = np.array(end) - np.array(first), suffix

    def tour(self, descending: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Ranks of the suffixes, and the string depth at which the tour turns between two neighbours.

        The end of the text comes before all symbols, also where these are ``descending``."""
        upper, symbol = np.divmod(self.keys, self.width)
        if descending:
            symbol = np.where(symbol > 0, self.width - symbol, 0)
        order = np.lexsort((-symbol, upper))  # the last is taken off the stack first
        below = self.nodes[order].tolist()
        bounds = np.searchsorted(upper[order], np.arange(len(self.suffix) + 1)).tolist()
        sizes, suffix = self.sizes.tolist(), self.suffix
        depth, turns, found = [0] * len(suffix), [], []
        stack, above = [0], [0] * len(suffix)
        while stack:
            node = stack.pop()
            upper_node = above[node]
            depth[node] = depth[upper_node] + sizes[node]
            if suffix[node] >= 0:
                found.append(suffix[node])
                if stack:
                    turns.append(depth[above[stack[-1]]])
            else:
                children = below[bounds[node]:bounds[node + 1]]
                for child in children:
                    above[child] = node
                stack += children
        ranks = np.empty(len(found), np.int64)
        ranks[found] = np.arange(len(found))
        return ranks, np.array(turns, np.int32)


class CommonPrefixes:
    """Length of the longest common prefix of any two suffixes, in constant time.

    It is the string depth of their lowest common ancestor: the least depth between them on the tour."""

    def __init__(self, ranks: np.ndarray, turns: np.ndarray):
        self.ranks, self.least = ranks, [turns]
        while 2 * (step := 1 << (len(self.least) - 1)) <= len(turns):
            self.least.append(np.minimum(self.least[-1][:-step], self.least[-1][step:]))

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        a, b = np.minimum(self.ranks[a], self.ranks[b]), np.maximum(self.ranks[a], self.ranks[b])
        level = np.frexp((b - a).astype(np.float64))[1] - 1
        found = np.empty(len(a), np.int64)
        for k in np.unique(level):
            at = level == k
            found[at] = np.minimum(self.least[k][a[at]], self.least[k][b[at] - (1 << k)])
        return found


def lyndon_lengths(ranks: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word at each place: it ends where the next smaller suffix starts."""
    ranks = ranks.tolist()
    lengths, waiting = [0] * (len(ranks) - 1), []
    for place, rank in enumerate(ranks):
        while waiting and ranks[waiting[-1]] > rank:
            start = waiting.pop()
            lengths[start] = place - start
        waiting.append(place)
    return np.array(lengths, np.int64)


def runs_of(symbols: np.ndarray, min_length: int) -> np.ndarray:
    """All runs of positive integers as rows (start, length, period)."""
    size = len(symbols)
    ahead, back = SuffixTree(symbols), SuffixTree(symbols[::-1])
    ranks, turns = ahead.tour()
    forward, backward = CommonPrefixes(ranks, turns), CommonPrefixes(*back.tour())
    found = []
    for order in (ranks, ahead.tour(descending=True)[0]):
        period = lyndon_lengths(order)
        start = np.flatnonzero(np.arange(size) + period < size)
        period = period[start]
        right = forward(start, start + period)
        left = np.zeros(len(start), np.int64)
        inner = np.flatnonzero(start)
        left[inner] = backward(size - start[inner], size - start[inner] - period[inner])
        found.append(np.stack([start - left, left + period + right, period], 1))
    found = np.concatenate(found)
    found = found[found[:, 1] >= np.maximum(min_length, REPEATS * found[:, 2])]
    return np.unique(found, axis=0)


def repeating_stretches(words: np.ndarray, bounds: np.ndarray, min_length: int) -> list[tuple[int, int, int]]:
    """Stretches (text, first word, end) that can hold runs: every string of m/3 words occurs twice in its text."""
    size = min_length // REPEATS
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    count = len(words) - size + 1
    if count < min_length - size + 1:
        return []
    whole = owner[:count] == owner[size - 1:]
    keys = gram_hashes(words, size) ^ mix(owner[:count].astype(np.uint64))
    # A small table of counts leaves few strings to sort.
    slots = (keys & np.uint64((1 << int(4 * count).bit_length()) - 1)).astype(np.int64)
    again = np.flatnonzero((np.bincount(slots)[slots] > 1) & whole)
    order = again[np.argsort(keys[again], kind="stable")]
    same = keys[order[1:]] == keys[order[:-1]]
    repeated = np.zeros(count + 1, bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    # Texts part stretches by themselves: no string reaches over their bounds.
    edges = np.flatnonzero(np.diff(repeated, prepend=False))
    return [(int(owner[a]), int(a), int(b) + size - 1) for a, b in edges.reshape(-1, 2) if b - a >= min_length - size + 1]


def collapse_runs(docs: DataFrame, min_length: int = 24) -> DataFrame:
    """Find the runs of every text and keep only the first period of each.

    Words are what ASCII white space parts, compared exactly. A run has at least ``min_length``
    words (6 or more) and three periods. Returns for each row of ``docs`` (doc_id, text; other
    columns are ignored): doc_id, runs (array of start, length and period in words, by start and
    period), strongest (the run with most periods, of equals the first one, then the one with the
    least period; null without runs) and collapsed (the words that are not in a run after its first
    period, joined by one space).

    Null and empty texts have no runs and collapse to ''. Repeated rows are returned as often as
    they came. Texts are searched whole, each in one task, which needs about a kilobyte for each
    word of its repeating stretches.
    """
    if min_length < 2 * REPEATS:
        raise ValueError(f"min_length must be at least {2 * REPEATS}")
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def search(batches):
        for batch in batches:
            for part, data, offsets in text_slices(batch):
                words, bounds = word_hashes(data, offsets, cased=True)
                runs: list[list] = [[] for _ in range(part.num_rows)]
                for text, start, end in repeating_stretches(words, bounds, min_length):
                    symbols = np.unique(words[start:end], return_inverse=True)[1] + 1
                    runs[text] += [(start - int(bounds[text]) + a, n, q) for a, n, q in runs_of(symbols, min_length).tolist()]
                collapsed = []
                for i, found in enumerate(runs):
                    kept = data[offsets[i]:offsets[i + 1]].tobytes().split()
                    if found:
                        stay = np.ones(len(kept), bool)
                        for start, length, period in found:
                            stay[start + period:start + length] = False
                        kept = [kept[k] for k in np.flatnonzero(stay)]
                    collapsed.append(b" ".join(kept))
                yield pa.record_batch([
                    part.column("doc_id"), pa.array([[dict(zip(RUN.names, run)) for run in sorted(found, key=lambda r: (r[0], r[2]))]
                                                     for found in runs], pa.list_(RUN)),
                    pa.array([dict(zip(RUN.names, min(found, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2])))) if found else None
                              for found in runs], RUN),
                    pa.array(collapsed, pa.binary()).cast(pa.string())], names=["doc_id", "runs", "strongest", "collapsed"])

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        search, f"doc_id {id_type}, runs array<{RUN_TYPE}>, strongest {RUN_TYPE}, collapsed string")

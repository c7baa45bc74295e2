"""Encode texts as the pieces of a SentencePiece BPE model, with seeded merge-dropout.

The pieces' scores order the merges. Candidate merges wait in an agenda, best first; each one
that comes up is skipped for good with the dropout rate's chance. The chances are drawn for each
text, from a hash of the seed and the text, and go on from word to word. So a word is cut in
different ways at its different places, each seed gives other segmentations, the same on every
run, and all of them decode to the text.

Most words have no skipped merge, so each distinct word is merged once without any. How many
merges a word takes then tells in which word of a text the next skipped one falls. Many texts
advance side by side, and the words where they stop are merged together, one merge at a time.
"""

from __future__ import annotations

import heapq
import re
from array import array
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b
from itertools import accumulate
from math import inf, log, log1p
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwrangle.llm.words import mix, powers, text_slices

SPACE_MARK = "▁"
SHORT_WORD = 40
WORDS_AT_ONCE = 4096
FEW_WORDS = 40
FAR = 1 << 40
HASH_BITS = 20
# Bytes of the texts that advance side by side.
TEXT_AT_ONCE = 1 << 22
NEVER = float("-inf")
_PARTS = re.compile(r"[^\W_]+|[\W_]+")
ROWS_AT_ONCE = 256
_CODE_VALUES = mix(np.arange(1, 0x110001, dtype=np.uint64))
_CODE_POWERS = powers(SHORT_WORD)


@dataclass
class PieceTable:
    """ids and scores of the pieces, the characters that are pieces, byte_ids (the pieces for
    single bytes), data (what each id stands for) and joiners (letters and digits that some piece
    joins with other marks; words without them can be cut at their marks before merging)."""

    ids: dict[str, int]
    scores: dict[str, float]
    characters: set[str]
    byte_ids: list[int]
    data: list[bytes]
    joiners: set[str]
    pairs: PairTable | None = None


class PairTable:
    """The pieces that neighbours make, for looking up many pairs at once.

    codes has the piece of each character (a space stands for the space mark). A character without
    one has a number above none, which no pair has. What a pair makes is one number: the rank of
    its score, 8 bits for its place, and the piece."""

    def __init__(self, table: PieceTable):
        ids = table.ids
        self.none = len(table.data)
        self.codes = np.arange(0x110000) + self.none + 1
        for character in table.characters:
            self.codes[ord(character)] = ids[character]
        self.codes[ord(" ")] = ids[SPACE_MARK]
        self.word_marks = np.fromiter((not chr(code).isalnum() for code in range(0x110000)), bool)
        self.joiners = np.zeros(0x110000, bool)
        self.joiners[[ord(joiner) for joiner in table.joiners if len(joiner) == 1]] = True
        ranks = {score: rank for rank, score in enumerate(sorted(set(table.scores.values())))}
        made = sorted((ids[piece[:k]] << 32 | ids[piece[k:]], ranks[table.scores[piece]] << 40 | number)
                      for piece, number in ids.items() for k in range(1, len(piece)) if piece[:k] in ids and piece[k:] in ids)
        self.keys, self.made = np.array([*made, (2**62, -1)], np.int64).T.copy()
        # Where a key is found by its hash, or the last one where no key has that hash.
        places = self._places(self.keys)
        self.hashed = np.full(1 << HASH_BITS, len(self.keys) - 1, np.int32)
        self.hashed[places] = np.arange(len(self.keys))
        self.crowded = np.bincount(places, minlength=1 << HASH_BITS) > 1

    @staticmethod
    def _places(keys: np.ndarray) -> np.ndarray:
        return keys * np.int64(0x1E3779B97F4A7C15) >> (64 - HASH_BITS) & ((1 << HASH_BITS) - 1)

    def merged(self, left: np.ndarray, right: np.ndarray, place: np.ndarray) -> np.ndarray:
        """What each pair makes, or -1. The largest is merged first: of equal scores, the first place."""
        keys = left << 32 | right
        places = self._places(keys)
        found = self.hashed[places]
        crowded = np.flatnonzero(self.crowded[places])
        if len(crowded):
            found[crowded] = np.searchsorted(self.keys, keys[crowded])
        return np.where(self.keys[found] == keys, self.made[found] + ((255 - place) << 32), -1)


def load_pieces(model_file: str) -> PieceTable:
    """Read the pieces of a BPE model that has one piece for every byte."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    table = PieceTable({}, {}, set(), [0] * 256, [], set())
    for number in range(model.get_piece_size()):
        piece = model.id_to_piece(number)
        if model.is_byte(number):
            table.byte_ids[int(piece[1:-1], 16)] = number
            table.data.append(bytes([int(piece[1:-1], 16)]))
        elif model.is_control(number) or model.is_unknown(number):
            table.data.append(b"")
        else:
            if SPACE_MARK in piece.lstrip(SPACE_MARK):
                raise ValueError(f"piece {piece!r} crosses a word's end")
            table.ids[piece] = number
            table.scores[piece] = model.get_score(number)
            if len(parts := _PARTS.findall(piece.lstrip(SPACE_MARK))) > 1:
                table.joiners.update(*(part for part in parts if part[0].isalnum()))
            table.data.append(piece.replace(SPACE_MARK, " ").encode())
    table.characters.update(piece for piece in table.ids if len(piece) == 1 and piece != SPACE_MARK)
    table.pairs = PairTable(table)
    return table


def merges_between(dropout: float, seed: int) -> Iterator[float]:
    """How many merges are made before each skipped one, if each is skipped with chance dropout."""
    draw = Random(seed).random
    scale = log1p(-dropout) if dropout < 1 else -inf
    while True:
        yield int(log(1 - draw()) / scale) if scale else inf


def encode_word(spaces: int, word: str, table: PieceTable, dropout: float, seed: int) -> array:
    """Piece ids of a word after so many spaces."""
    skipped = accumulate(merges_between(dropout, seed), lambda last, made: last + 1 + made)
    return _encode_skipping(spaces, word, table, skipped)[0]


def _encode_skipping(spaces: int, word: str, table: PieceTable, skipped: Iterator[float]) -> tuple[array, int]:
    """Piece ids of a word without the merges whose numbers are skipped, and how many came up."""
    parts: list = [SPACE_MARK] * spaces + list(word)
    if len(parts) <= SHORT_WORD and table.characters.issuperset(word):
        pieces, merges = _merge_short(parts, table, skipped)
        return array("i", map(table.ids.__getitem__, pieces)), merges
    # Characters without a piece, and space marks that are no spaces, become bytes.
    parts[spaces:] = [c if c in table.characters else None for c in word]
    ids = array("i")
    pieces, merges = _merge_long(parts, table, skipped)
    for start, part in pieces:
        if part is None:
            ids.extend(table.byte_ids[b] for b in word[start - spaces].encode("utf-8", "surrogatepass"))
        else:
            ids.append(table.ids[part])
    return ids, merges


def _merge_short(parts: list[str], table: PieceTable, skipped: Iterator[float]) -> tuple[list[str], int]:
    """The pieces after all merges, and how many merges came up; the agenda is a list with a place
    for each neighbour pair."""
    score = table.scores.get
    merges, skip = 0, next(skipped, inf)
    agenda = [score(a + b, NEVER) for a, b in zip(parts, parts[1:])]
    while agenda:
        best = max(agenda)
        if best == NEVER:
            break
        k = agenda.index(best)
        merges += 1
        if merges > skip:
            agenda[k], skip = NEVER, next(skipped, inf)
            continue
        parts[k] = piece = parts[k] + parts.pop(k + 1)
        del agenda[k]
        if k:
            agenda[k - 1] = score(parts[k - 1] + piece, NEVER)
        if k < len(agenda):
            agenda[k] = score(piece + parts[k + 1], NEVER)
    return parts, merges


def _merge_long(parts: list, table: PieceTable, skipped: Iterator[float]) -> tuple[Iterator[tuple], int]:
    """As _merge_short, with a heap as agenda, so that time hardly grows faster than the word."""
    scores, count = table.scores, len(parts)
    after, before = list(range(1, count + 1)), list(range(-1, count - 1))
    agenda: list = []
    gone = set()
    merges, skip = 0, next(skipped, inf)

    def propose(left, right):
        if left >= 0 and right < count and parts[left] is not None and parts[right] is not None:
            piece = parts[left] + parts[right]
            if piece in scores:
                heapq.heappush(agenda, (-scores[piece], left, right, piece))

    for k in range(count - 1):
        propose(k, k + 1)
    while agenda:
        _, left, right, piece = heapq.heappop(agenda)
        if left in gone or right in gone or after[left] != right or len(parts[left]) + len(parts[right]) != len(piece):
            continue
        merges += 1
        if merges > skip:
            skip = next(skipped, inf)
            continue
        parts[left] = piece
        gone.add(right)
        after[left] = after[right]
        if after[left] < count:
            before[after[left]] = left
        propose(left, after[left])
        propose(before[left], left)
    return ((k, part) for k, part in enumerate(parts) if k not in gone), merges


def _merge_many(codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray, pairs: PairTable,
                left: np.ndarray | None = None, gaps: list[Iterator] = ()) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge many short words at once: their pieces in a row, how many each has, and how many merges came up.

    ``left`` tells how many merges each word makes before one is skipped, and ``gaps`` how many
    follow before the next; ``left`` is brought up to date."""
    words, width = len(sizes), int(sizes.max())
    # One column a word. The last row is beyond both ends of every word.
    parts, agenda = np.full((width + 1) * words, pairs.none), np.full((width + 1) * words, -1)
    place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    at = place * words + np.repeat(np.arange(words), sizes)
    parts[at] = pairs.codes[codes[np.repeat(starts, sizes) + place]]
    agenda[at] = pairs.merged(parts[at], parts[at + words], place)
    after = np.arange(words, (width + 2) * words)
    before = np.roll(np.arange((width + 1) * words), words)
    merges = np.zeros(words, np.int64)
    while len(word := np.flatnonzero((best := agenda.reshape(-1, words).max(axis=0)) >= 0)):
        merges[word] += 1
        best = best[word]
        at = (255 - (best >> 32 & 255)) * words + word
        if left is not None:
            left[word] -= 1
            skip = left[word] < 0
            if skip.any():
                agenda[at[skip]] = -1
                skipped = word[skip]
                left[skipped] = [min(next(gaps[k]), FAR) for k in skipped.tolist()]
                at, best = at[~skip], best[~skip]
        piece, right = best & 0xFFFFFFFF, after[at]
        following, previous = after[right], before[at]
        parts[at], parts[right], agenda[right] = piece, pairs.none, -1
        after[at], before[following] = following, at
        agenda[at] = pairs.merged(piece, parts[following], at // words)
        agenda[previous] = pairs.merged(parts[previous], piece, previous // words)
    parts = parts.reshape(-1, words).T
    stay = parts != pairs.none
    return parts[stay], stay.sum(axis=1), merges


def _split(text: str, codes: np.ndarray, ends: np.ndarray, pairs: PairTable) -> np.ndarray:
    """Where the parts of words start: at their spaces, and at marks if no piece joins them."""
    space = codes == 32
    first = space.copy()
    first[1:] &= ~space[:-1]
    first[ends[:-1][ends[:-1] < len(codes)]] = True
    words = np.flatnonzero(first)
    whole = np.repeat(np.logical_or.reduceat(pairs.joiners[codes], words), np.diff(words, append=len(codes)))
    mark = pairs.word_marks[codes]
    first[1:] |= (mark[1:] != mark[:-1]) & ~space[1:] & ~space[:-1] & ~whole[1:]
    return np.flatnonzero(first)


def encode_texts(texts: list[str], table: PieceTable, dropout: float, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all texts in a row, and where each text starts and ends. A text counts as following one space."""
    pairs = table.pairs
    text = "".join([" " + text for text in texts if text])
    if not text:
        return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
    ends = np.cumsum([0, *(len(text) + 1 if text else 0 for text in texts)])
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    starts = _split(text, codes, ends, pairs)
    sizes = np.diff(starts, append=len(codes))
    bounds = np.searchsorted(starts, ends)
    pool, filled = [], 0
    begin, length, merges = (np.zeros(len(starts), np.int64) for _ in range(3))

    def keep(units, ids, lengths):
        nonlocal filled
        begin[units], length[units] = filled + np.cumsum(lengths) - lengths, lengths
        pool.append(ids)
        filled += len(ids)

    # Equal words are merged once, those of about one length together.
    short = np.flatnonzero(sizes <= SHORT_WORD)
    if len(short):
        inside = np.arange(len(codes)) - np.repeat(starts, sizes)
        hashes = np.add.reduceat(_CODE_VALUES[codes] * _CODE_POWERS[np.minimum(inside, SHORT_WORD - 1)], starts)[short]
        _, chosen, same = np.unique(hashes, return_index=True, return_inverse=True)
        chosen = short[chosen]
        order = chosen[np.argsort(sizes[chosen], kind="stable")]
        for k in range(0, len(order), WORDS_AT_ONCE):
            units = order[k:k + WORDS_AT_ONCE]
            ids, lengths, merges[units] = _merge_many(codes, starts[units], sizes[units], pairs)
            keep(units, ids, lengths)
        for values in (begin, length, merges):
            values[short] = values[chosen[same]]

    keys = [int.from_bytes(blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8, key=str(seed).encode()).digest())
            for text in texts]
    for unit in np.flatnonzero(sizes > SHORT_WORD).tolist():
        owner = int(np.searchsorted(bounds, unit, "right")) - 1
        part = text[starts[unit]:starts[unit] + sizes[unit]]
        word = part.lstrip(" ")
        ids = encode_word(len(part) - len(word), word, table, dropout, keys[owner] + 1 + unit - int(bounds[owner]))
        keep([unit], np.array(ids, np.int64), np.array([len(ids)]))

    # Each text goes on to the word with its next skipped merge, until there is none.
    gaps = [merges_between(dropout, key) for key in keys]
    total = np.cumsum(merges)
    active = np.flatnonzero(np.diff(bounds))
    target = (total - merges)[bounds[active]] + [min(next(gaps[k]), FAR) for k in active.tolist()]
    while len(active) >= FEW_WORDS:
        units = np.searchsorted(total, target, "right")
        going = units < bounds[active + 1]
        active, target, units = active[going], target[going], units[going]
        if len(active):
            left = target - total[units] + merges[units]
            ids, lengths, _ = _merge_many(codes, starts[units], sizes[units], pairs, left, [gaps[k] for k in active.tolist()])
            keep(units, ids, lengths)
            target = total[units] + left
    # The last texts, often long ones, go on by themselves.
    for k, wanted in zip(active.tolist(), target.tolist()):
        first, last = bounds[k:k + 2].tolist()
        sums, places = [int(total[first] - merges[first]), *total[first:last].tolist()], [*starts[first:last].tolist(), int(ends[k + 1])]
        units, found, lengths = [], array("i"), []
        unit = 0
        while (unit := bisect_right(sums, wanted, unit + 1)) < len(sums):
            part = text[places[unit - 1]:places[unit]]
            word = part.lstrip(" ")
            numbers = [wanted - sums[unit - 1]]
            ids, made = _encode_skipping(len(part) - len(word), word, table, _numbers(numbers, gaps[k]))
            wanted = sums[unit] + min(numbers[-1] - made, FAR)
            units.append(first + unit - 1)
            found.extend(ids)
            lengths.append(len(ids))
        keep(np.array(units, np.int64), np.array(found, np.int64), np.array(lengths, np.int64))

    places = np.arange(length.sum()) + np.repeat(begin - np.cumsum(length) + length, length)
    return _with_bytes(np.concatenate(pool)[places], np.append(0, np.cumsum(length))[bounds], table)


def _numbers(numbers: list, gaps: Iterator) -> Iterator:
    """The numbers of skipped merges, from the first on; ``numbers`` keeps those that were asked for."""
    while True:
        yield numbers[-1]
        numbers.append(numbers[-1] + 1 + next(gaps))


def _with_bytes(ids: np.ndarray, bounds: np.ndarray, table: PieceTable) -> tuple[np.ndarray, np.ndarray]:
    """Replace characters without a piece by the pieces of their bytes."""
    other = ids > table.pairs.none
    if other.any():
        codes = ids[other] - table.pairs.none - 1
        lengths = np.ones(len(ids), np.int64)
        lengths[other] += (codes >= 0x80) * 1 + (codes >= 0x800) + (codes >= 0x10000)
        data = codes.astype(np.uint32).tobytes().decode("utf-32-le", "surrogatepass").encode("utf-8", "surrogatepass")
        ids = np.repeat(ids, lengths)
        ids[np.repeat(other, lengths)] = np.array(table.byte_ids)[np.frombuffer(data, np.uint8)]
        bounds = np.append(0, np.cumsum(lengths))[bounds]
    return ids.astype(np.int32), bounds


def encode_text(text: str, table: PieceTable, dropout: float, seed: int) -> bytes:
    """Piece ids (32-bit) of a text, which counts as following one space."""
    return encode_texts([text], table, dropout, seed)[0].tobytes()


def encode(docs: DataFrame, table: PieceTable, dropout: float = 0.1, seed: int = 0, verify: bool = False) -> DataFrame:
    """``docs`` (with text) and pieces, the ids of each text; a column pieces is replaced.

    Null and empty texts have no pieces. ``dropout`` 0 gives the model's own segmentation.
    With ``verify``, the text is replaced by restored: whether decoding the pieces gives it back.
    """
    rows = docs.drop("pieces", "restored") if verify else docs.drop("pieces")
    shared = docs.sparkSession.sparkContext.broadcast(table)
    place = rows.columns.index("text")

    def encoded(batches):
        table = shared.value
        for batch in batches:
            for part, _, _ in text_slices(batch, limit=TEXT_AT_ONCE):
                texts = [text or "" for text in part.column(place).to_pylist()]
                ids, bounds = encode_texts(texts, table, dropout, seed)
                pieces = pa.ListArray.from_arrays(bounds.astype(np.int32), ids)
                columns, names = part.columns, part.schema.names
                if verify:
                    columns[place] = pa.array([a == b for a, b in zip(texts, decode_lists(pieces, table.data))], pa.bool_())
                    names[place] = "restored"
                yield pa.record_batch(columns + [pieces], names=names + ["pieces"])

    like = rows.withColumn("text", F.lit(True)).withColumnRenamed("text", "restored") if verify else rows
    return rows.mapInArrow(encoded, like.withColumn("pieces", F.array(F.lit(0))).schema)


def decode_lists(pieces: pa.ListArray, data: list[bytes]) -> list[str]:
    """The texts that lists of piece ids stand for."""
    offsets, ids = pieces.offsets.to_numpy(), pieces.values.to_numpy()
    return [b"".join(map(data.__getitem__, ids[a:b].tolist()))[1:].decode() for a, b in zip(offsets[:-1], offsets[1:])]


def decode(rows: DataFrame, table: PieceTable) -> DataFrame:
    """``rows`` (with pieces) and decoded, the text that the pieces stand for."""
    rows = rows.drop("decoded")
    shared = rows.sparkSession.sparkContext.broadcast(table.data)
    place = rows.columns.index("pieces")

    def decoded(batches):
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                texts = decode_lists(part.column(place), shared.value)
                yield pa.record_batch(part.columns + [pa.array(texts, pa.string())], names=part.schema.names + ["decoded"])

    return rows.mapInArrow(decoded, rows.withColumn("decoded", F.lit("")).schema)

"""Run detection against brute force, on texts made up for the tests."""

import random
import re
from fractions import Fraction

import numpy as np
import pytest

from sparkwrangle.llm.periodic_runs import SuffixTree, collapse_runs, runs_of


def plain_runs(words, min_length):
    """Every stretch that repeats with its smallest period, found by comparing words for each period."""
    found = []
    for period in range(1, len(words) // 3 + 1):
        same = [words[i] == words[i + period] for i in range(len(words) - period)] + [False]
        start = None
        for i, equal in enumerate(same):
            if equal and start is None:
                start = i
            if not equal and start is not None:
                length = i - start + period
                run = words[start:start + length]
                if length >= max(min_length, 3 * period) and not any(run[p:] == run[:-p] for p in range(1, period)):
                    found.append((start, length, period))
                start = None
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_of_random_words():
    pick = random.Random(1)
    for _ in range(400):
        size = pick.randint(6, 60)
        words = [pick.randint(1, pick.choice([1, 2, 3])) for _ in range(size)]
        period, first = pick.randint(1, 8), pick.randrange(size)
        for i in range(first + period, size):
            words[i] = words[i - period]
        got = sorted(map(tuple, runs_of(np.array(words), 6).tolist()), key=lambda r: (r[0], r[2]))
        assert got == plain_runs(words, 6)


def test_suffixes_come_in_order():
    words = np.array([2, 1, 3, 1, 2, 1, 3, 1, 1])
    ranks = SuffixTree(words).tour()[0]
    suffixes = sorted(range(10), key=lambda i: words[i:].tolist())
    assert [suffixes[r] for r in ranks] == list(range(10))


@pytest.mark.parametrize("min_length", [6, 24])
def test_collapsed_texts(spark, min_length):
    pick = random.Random(2)
    vocabulary = ["a", "A", "b,", "é", "▁x", "the end"]
    texts = [None, "", " \n\t", "x", "a " * 30, "a A " * 20, "one two " + "b c d\x0be " * 9 + "b c f", "é " * 23]
    for k in range(60):
        words = [pick.choice(vocabulary) for _ in range(pick.randint(1, 80))] + [f"w{k}"] * (k % 3)
        loop = pick.randint(1, 12)
        texts.append(pick.choice([" ", "\n", " \t "]).join(words + words[-loop:] * pick.randint(0, 4)))
    sentence = [f"w{i}" for i in range(700)]
    texts.append(" ".join(["start", *sentence * 30, "end"]))  # a very long text
    rows = [(k, text, "r", "s") for k, text in enumerate(texts)] + [(4, texts[4], "r", "s"), (None, "b " * 40, "r", "s")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs string, strongest string").repartition(3)
    got = collapse_runs(docs, min_length).collect()
    assert sorted(str(r.doc_id) for r in got) == sorted(str(r[0]) for r in rows)
    for row in got:
        text = texts[row.doc_id] if row.doc_id is not None else "b " * 40
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [(1, 21000, 700)] if row.doc_id == len(texts) - 1 else plain_runs(words, min_length)
        assert [tuple(r) for r in row.runs] == runs
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2])) if runs else None
        assert (row.strongest and tuple(row.strongest)) == best


def test_no_texts(spark):
    assert collapse_runs(spark.createDataFrame([], "doc_id int, text string")).count() == 0

"""Removal of copied passages against brute force, on texts made up for the tests."""

import hashlib
import random
import re

import pyarrow.parquet as pq
import pytest

from sparkwrangle.llm import relative_parse
from sparkwrangle.llm.queries import copied_words
from sparkwrangle.llm.relative_parse import copied_passages


def expected(docs, length):
    """Words kept of each document, and how many go, by a table of all passages."""
    words = {k: re.findall(r"[^\x20\x09-\x0D]+", text or "") for k, text in docs}
    first, result = {}, {}
    for k in sorted(words):
        found, gone = words[k], set()
        for i in range(len(found) - length + 1):
            if first.setdefault(hash(tuple(found[i:i + length])), k) < k:
                gone.update(range(i, i + length))
        result[k] = (len(found), len(gone), " ".join(w for i, w in enumerate(found) if i not in gone))
    return result


@pytest.mark.parametrize("length, block", [(8, 256), (12, 10), (50, 64)])
def test_copied_passages(spark, monkeypatch, length, block):
    monkeypatch.setattr(relative_parse, "BLOCK", block)  # so that passages reach over several blocks
    pick = random.Random(length)
    fresh = lambda n: ["%s%d" % (pick.choice("aAé▁"), pick.randrange(10**6)) for _ in range(n)]
    base = [fresh(pick.randint(1, 300)) for _ in range(12)]
    texts = [None, "", " \n", "x", "a " * 200, "a " * 90 + "b"]
    for _ in range(120):
        words = fresh(pick.randint(0, 30))
        for _ in range(pick.randint(0, 4)):
            source = pick.choice(base)
            start = pick.randrange(len(source))
            part = source[start:start + pick.randint(1, 4 * length)]
            if pick.random() < 0.4:
                part[pick.randrange(len(part))] = "edit%d" % pick.randrange(3)
            words += part + fresh(pick.choice([0, 0, 1, 5]))
        texts.append(pick.choice([" ", "\n", "\t "]).join(words))
    texts += [texts[20]] * 5 + [texts[20].upper()]
    ids = pick.sample(range(1000), len(texts))
    rows = [(k, text, "s", "p", "c") for k, text in zip(ids, texts)]
    docs = spark.createDataFrame(rows + rows[-2:] + [(None, texts[20], "s", "p", "c")],
                                 "doc_id bigint, text string, seed string, place string, copies string").repartition(3)
    got = copied_passages(docs, length).collect()
    want = {k: v for k, v in expected([r[:2] for r in rows], length).items() if v[1]}
    assert {r.doc_id: (r.n_removed, r.kept) for r in got} == {k: v[1:] for k, v in want.items()} and len(got) == len(want)
    assert all(sum(s.end - s.start for s in r.spans) == r.n_removed for r in got)
    assert len(want) > 50
    assert copied_passages(docs.limit(0), length).count() == 0


@pytest.mark.parametrize("scale", ["odd", "sf01"])
def test_copied_words_of_all_documents(spark, request, scale):
    tables = request.getfixturevalue(scale)
    docs = pq.read_table(f"{tables}/documents.parquet", columns=["doc_id", "text"]).to_pylist()
    want = {k: (n, gone, hashlib.sha256(kept.encode()).hexdigest())
            for k, (n, gone, kept) in expected([(d["doc_id"], d["text"]) for d in docs], 50).items()}
    rows = copied_words(spark, tables).collect()
    assert {r.doc_id: tuple(r)[1:] for r in rows} == want and len(rows) == len(docs)

"""Corpus operators against brute-force versions, on rows made up for the tests."""

import hashlib
import math
import os
import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkwrangle.llm import decontamination, line_dedup, ngram_join, pieces, quality, secrets, suffix_dedup, \
    suffix_tree, top_k, toxicity
from sparkwrangle.llm.components import connected_components
from sparkwrangle.llm.queries import piece_model

SCHEMA = "doc_id bigint, text string, score string, hub string, place string, row string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, count: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("aeioklmnrst") for _ in range(pick.randint(2, 7))) for _ in range(count))


def table(spark, texts, first=1):
    """Documents with further columns whose names the operators use themselves."""
    rows = [(first + k, text, "s", "h", "p", "r") for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


ODD = [None, "", " \n\t ", "x", "ÄÖ é\x0b\x00 ▁ 🎈", "a b", "a b"]


def components(links, ids):
    parent = {i: i for i in ids}
    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for a, b in links:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {i: find(i) for i in ids}


def test_connected_components(spark):
    pick = random.Random(1)
    chain = [(i, i + 1) for i in range(100, 140)]
    edges = chain + [(pick.randint(0, 60), pick.randint(0, 60)) for _ in range(40)] + [(5, 5), (None, 3)]
    nodes = {i for e in edges for i in e if i is not None and e[0] is not None and e[0] != e[1]}
    want = components([e for e in edges if None not in e and e[0] != e[1]], nodes)
    got = connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    assert sorted(map(tuple, got)) == sorted(want.items())
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


@pytest.mark.parametrize("words, similarity", [(3, Fraction(9, 10)), (5, Fraction(4, 5))])
def test_linked_documents(spark, monkeypatch, words, similarity):
    monkeypatch.setattr(ngram_join, "BLOCK_SETS", 8)  # so that the group of near copies has many blocks
    pick = random.Random(3)
    base = prose(1, 150).split()
    texts = ODD + [prose(k, pick.randint(1, 40)) for k in range(30)]
    for edits in range(40):
        copy = list(base)
        for _ in range(edits % 6):
            copy[pick.randrange(len(copy))] = "edit%d" % pick.randrange(10**6)
        texts.append(" ".join(copy).upper())
    texts += [texts[-1], " ".join(base[:140])]
    sets = {}
    for k, text in enumerate(texts, 1):
        found = WORD.findall((text or "").lower())
        sets[k] = {tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b])]
    want = components(links, sets)
    got = {r.doc_id: (r.n_shingles, r.component_id)
           for r in ngram_join.link_documents(table(spark, texts), words, similarity).collect()}
    assert got == {k: (len(sets[k]), want[k]) for k in sets}
    assert ngram_join.link_documents(table(spark, []), words, similarity).count() == 0


def test_only_texts_with_candidates_are_shuffled(spark):
    docs = table(spark, [prose(k, 20) for k in range(3000)]).select("doc_id", "text")
    wanted = [3, 700, 2999, 5000]
    few = ngram_join.rows_of(docs, spark.createDataFrame([(k,) for k in wanted], "doc_id bigint"))
    found = {r.doc_id for r in few.collect()}
    assert {3, 700, 2999} <= found and len(found) < 600
    many = ngram_join.rows_of(docs, docs.where("doc_id % 2 = 0").select("doc_id"))
    found = {r.doc_id for r in many.collect()}
    assert set(range(2, 3001, 2)) <= found and len(found) < 1700
    assert ngram_join.rows_of(docs, docs.select("doc_id").limit(0)).count() == 0


def test_repeated_lines(spark):
    line = "This line is made up and is found in MANY documents."
    texts = ODD + [f"head {k}\n {line.lower() if k % 2 else line}\t\ntail" for k in range(6)] + [f"{line}\n{line}\nend"]
    rows = {r.doc_id: r for r in line_dedup.drop_repeated_lines(table(spark, texts), 40, 5, 1 << 20).collect()}
    assert rows[len(texts)].text == texts[-1] and rows[len(texts)].n_dropped == 0
    for k, text in enumerate(texts[:-1], 1):
        kept = [part for part in (text or "").split("\n") if "made up" not in part]
        assert (rows[k].text, rows[k].n_lines) == ("\n".join(kept), (text or "").count("\n") + 1)
        assert rows[k].hub == "h"
    few = line_dedup.drop_repeated_lines(table(spark, texts[:11]), 40, 5, 1 << 20)
    assert few.agg(F.sum("n_dropped")).first()[0] == 0
    assert line_dedup.drop_repeated_lines(table(spark, []), 40, 5, 1 << 20).count() == 0


@pytest.mark.parametrize("merged_at_once", [64, 2])
def test_repeated_lines_equal_a_plain_count(spark, monkeypatch, merged_at_once):
    """Every task and level of the filter tree sees some holders of a line; one line is in most documents."""
    monkeypatch.setattr(line_dedup, "MERGED_AT_ONCE", merged_at_once)
    pick = random.Random(3)
    lines = [prose(k, 12) for k in range(60)]
    texts = ODD + ["\n".join(["\t" + lines[0].upper()] * (k % 5 > 0) + pick.choices(lines, k=3) + ["short", prose(1000 + k, 12)])
                   for k in range(150)] + ["\n".join(prose(2000 + k, 12) for k in range(20_000)) + "\n" + lines[0]]
    ids = [k // 2 if k % 10 == 0 else k for k in range(len(texts))]  # some documents have two rows
    holders = {}
    for doc_id, text in zip(ids, texts):
        for line in (text or "").split("\n"):
            key = line.strip("\x20\t\n\x0b\x0c\r").lower()
            if len(key) >= 40:
                holders.setdefault(key, set()).add(doc_id)
    want = []
    for doc_id, text in zip(ids, texts):
        kept = [line for line in (text or "").split("\n") if len(found := holders.get(
            line.strip("\x20\t\n\x0b\x0c\r").lower(), ())) < 5 or doc_id == max(found)]
        want.append((doc_id, "\n".join(kept)))
    docs = spark.createDataFrame(list(zip(ids, texts)), "doc_id bigint, text string").repartition(7)
    got = line_dedup.drop_repeated_lines(docs).collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter(want)
    assert sum(r.n_dropped for r in got) > 300


def test_repeated_passages(spark):
    length = 40
    shared, other = prose(5, 30), prose(6, 30)
    texts = ODD + [prose(7, 20) + shared + prose(8, 9), "é" + shared[:100] + other, other[10:] + prose(9, 30), "ab" * 200,
                   prose(10, 60), prose(10, 60), prose(11, 20) + shared[50:130]]
    data = [(text or "").encode() for text in texts]
    starts = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    want = {}
    for d in data:
        gone = set()
        for i in range(len(d) - length + 1):
            if starts[d[i:i + length]] > 1:
                gone.update(range(i, i + length))
        if gone:
            want[hashlib.md5(d).digest()] = bytes(b for i, b in enumerate(d) if i not in gone)
    got = suffix_dedup.repeated_passages(table(spark, texts), length).collect()
    assert {bytes(r.text_key): bytes(r.kept) for r in got} == want and len(got) == len(want)
    assert suffix_dedup.repeated_passages(table(spark, []), length).count() == 0


def test_toxicity_learns_meetings_of_terms():
    # Made-up terms: 1 and 2 are harmless alone and toxic together.
    pick = np.random.default_rng(0)
    texts, labels = [], []
    for k in range(1200):
        terms = {int(t) for t in pick.integers(10, 60, 5)} | ({1} if k % 2 else set()) | ({2} if k % 3 else set())
        texts.append(np.array(sorted(terms), np.uint32))
        labels.append(int({1, 2} <= terms))
    model = toxicity.fit(texts[:900], np.array(labels[:900]), min_evidence=2)
    held = texts[900:]
    scores = model.scores(np.concatenate(held), np.cumsum([0, *map(len, held)]))
    assert np.mean((scores >= 0.5) == np.array(labels[900:])) > 0.97


def test_toxicity_learns_a_term_that_is_harmless_alone():
    # Made-up terms: 1 is toxic only with 3, and 2 only without it, so 3 by itself says nothing.
    pick = np.random.default_rng(1)
    texts, labels = [], []
    for k in range(4000):
        terms = {int(t) for t in pick.integers(10, 400, 12)} | ({1 + k // 2 % 2} if k % 3 == 0 else set()) | ({3} if pick.random() < 0.5 else set())
        texts.append(np.array(sorted(terms), np.uint32))
        labels.append(int({1, 3} <= terms or (2 in terms and 3 not in terms)))
    learned, shown = np.array(labels[:3000], float), np.array([3 in t for t in texts[:3000]])
    assert toxicity._evidence(np.array([shown.sum()]), np.array([learned[shown].sum()]), 3000, learned.sum())[0] < 10
    model = toxicity.fit(texts[:3000], learned)
    assert 3 in model.terms and len(model.terms) < 10
    held = texts[3000:]
    scores = model.scores(np.concatenate(held), np.cumsum([0, *map(len, held)]))
    assert np.mean((scores >= 0.5) == np.array(labels[3000:])) > 0.97


def test_toxicity_scores_any_text(spark):
    insult = [prose(k, 30) + (" dunderhead," if k % 4 == 0 else "") for k in range(200)]
    docs = table(spark, insult + ODD)
    labels = spark.createDataFrame([(k + 1, int(k % 4 == 0)) for k in range(200)] + [(201, None), (None, 1)],
                                   "doc_id bigint, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels)).collect()}
    assert len(scores) == 207 and all((scores[k + 1] >= 0.5) == (k % 4 == 0) for k in range(200))
    assert all(0 <= scores[k] < 0.5 for k in range(201, 208))
    unlearned = toxicity.learn_toxicity(docs, labels.limit(0))
    assert toxicity.score_toxicity(docs, unlearned).where("score < 0.5").count() == 207


def test_text_probabilities(spark):
    texts = ODD + [prose(k % 20, 60) for k in range(60)]
    docs = table(spark, texts)
    rows = {r.doc_id: r for r in suffix_tree.score_texts(docs, docs.where("doc_id % 7 != 2"), common_share=0.02).collect()}
    tokens = {k: [w.encode().lower() for w in WORD.findall(text or "")] + [None] for k, text in enumerate(texts, 1)}
    counts = Counter(t for k, found in tokens.items() if k % 7 != 2 for t in found)
    total = sum(counts.values())
    for k, found in tokens.items():
        base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in found)
        assert (rows[k].n_tokens, rows[k].n_known, rows[k].train_tokens) == (
            len(found), sum(counts[t] > 0 for t in found), total)
        assert rows[k].base_score == pytest.approx(base)
        assert rows[k].score < 0
    # A text like those of the corpus is likelier than one of the same letters in another order.
    odd = suffix_tree.score_texts(table(spark, [texts[20], "".join(reversed(texts[20]))]), docs).orderBy("doc_id").collect()
    assert odd[0].score > odd[1].score
    assert suffix_tree.score_texts(table(spark, []), table(spark, [])).count() == 0


def plain_tree(texts, min_count, min_divergence):
    """States (contexts of up to five symbols) with the counts of what follows, and the symbols of a text."""
    def symbols(text):
        words = [w.encode().lower() for w in WORD.findall(text or "")]
        return b"".join(w + b" " for w in words) + b"\xff"
    counts = {}
    for text in texts:
        found = b"\xff" * 5 + symbols(text)
        for i in range(5, len(found)):
            for depth in range(6):
                counts.setdefault(found[i - depth:i], Counter())[found[i]] += 1
    def divergence(context):
        longer, shorter = counts[context], counts[context[1:]]
        return sum(n * math.log(n * shorter.total() / (shorter[x] * longer.total())) for x, n in longer.items())
    states = {c: found for c, found in counts.items() if not c or (
        found.total() >= min_count and counts[c[1:]].total() >= min_count and divergence(c) >= min_divergence)}
    return states, symbols


def test_tree_equals_a_plain_one(spark):
    texts = [None, ""] + [prose(7, 70).upper() if k % 2 else prose(k, 50) for k in range(60)]
    docs = table(spark, texts)
    states, symbols = plain_tree(texts, 3, 4.0)
    assert max(map(len, states)) == 5
    for row in suffix_tree.score_texts(docs, docs).collect():
        found, total = b"\xff" * 5 + symbols(texts[row.doc_id - 1]), 0.0
        for i in range(5, len(found)):
            chance = 1 / 256
            for depth in range(6):
                if counts := states.get(found[i - depth:i]):
                    chance = (counts[found[i]] + len(counts) * chance) / (counts.total() + len(counts))
            total += math.log10(chance)
        assert row.score == pytest.approx(total)


def test_symbol_chances_sum_to_one(spark):
    docs = table(spark, [prose(k % 9, 60) for k in range(40)])
    counts = suffix_tree.count_corpus(docs).where("kind = 0")
    tree = suffix_tree.grow_tree(counts)
    for context in (b"xxxxx", b"aeiok", *[prose(k, 9).encode()[-5:] for k in range(9)]):
        keys = np.uint64(int.from_bytes(context, "big") << 8) + np.arange(256, dtype=np.uint64)
        assert np.sum(10 ** tree.log10(keys)) == pytest.approx(1)
    # Twice the texts lift more contexts over the least count.
    more = suffix_tree.grow_tree(counts.withColumn("count", F.col("count") * 2))
    assert sum(map(len, more.contexts)) > sum(map(len, tree.contexts))


def test_secret_forms_and_random_tokens(spark):
    # All credentials here are made up for the test.
    pick = random.Random(4)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    keys = ["".join(pick.choice(letters) for _ in range(44)) for _ in range(30)]
    texts = ODD + ["é Password = 'abcdefgh1' and token=token:abcdefgh2", "AKIAABCDEFGHIJKL, AKIASHORT", "f" * 31 + " " + "0a" * 16] \
        + [f"see {key} there" for key in keys] + ["internationalization_of_words_2024 aaaaaaaaaaaaaaaaaaaaaaaaaaaa1"]
    rows = {r.doc_id: [(s.start, secrets.KINDS[s.kind], s.end) for s in r.spans]
            for r in secrets.find_secrets(table(spark, texts)).collect()}
    assert len(rows) == len(texts) and not any(rows[k] for k in range(1, 8))
    assert rows[8] == [(2, "assign", 23)]
    assert rows[9] == [(0, "access", 16)] and rows[10] == [(32, "hex", 64)]
    assert sum(rows[k] == [(4, "random", 48)] for k in range(11, 41)) >= 27
    assert rows[41] == []
    assert secrets.find_secrets(table(spark, [])).count() == 0


@pytest.mark.parametrize("letters, length", [
    ("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 32), ("abcdefghijklmnopqrstuvwxyz0123456789", 20), ("0123456789abcdef", 24),
    ("abcdefghijklmnopqrstuvwxyz", 24), ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", 24)])
def test_random_tokens_of_each_encoding(spark, sf01, letters, length):
    # All credentials here are made up for the test.
    pick = random.Random(length)
    keys = ["".join(pick.choice(letters) for _ in range(length)) for _ in range(30)]
    names = ["internationalizationofwords", "the_number_of_open_files", "/usr/share/common/licenses", "getNumberOfOpenConnections",
             "INTERNATIONALIZATIONS", "donaudampfschifffahrtsgesellschaft", "20240131235959000000", "read-the-notes-of-2024-first",
             "-" * 30, "1" + "-" * 30]
    texts = [f"see {key} there" for key in keys] + names
    ordinary = spark.read.parquet(f"{sf01}/documents.parquet").select(F.lit(0).alias("doc_id"), "text")
    docs = table(spark, texts).select("doc_id", "text").union(ordinary)
    found = {r.doc_id: len(r.spans) for r in secrets.find_secrets(docs).where("doc_id > 0").collect()}
    assert sum(found[k] == 1 for k in range(1, 31)) >= 27
    assert not any(found[k] for k in range(31, len(texts) + 1))


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a piece model")
def test_pieces_restore_the_text(spark):
    model = pieces.load_pieces(piece_model())
    texts = ODD + ["  two  spaces ", "don't ²x _a_", "ab" * 5000, prose(3, 200)]
    docs = table(spark, texts)
    seen = set()
    for dropout, seed in ((0.0, 0), (0.3, 1), (0.3, 2)):
        rows = pieces.decode(pieces.encode(docs, model, dropout, seed), model).collect()
        assert all(r.decoded == (r.text or "") for r in rows) and len(rows) == len(texts)
        seen.add(str(sorted((r.doc_id, r.pieces) for r in rows)))
    assert len(seen) == 3
    words = prose(4, 3000).split()
    from sentencepiece import SentencePieceProcessor
    library = SentencePieceProcessor(model_file=piece_model())
    assert [np.frombuffer(pieces.encode_text(w, model, 0.0, 0), np.int32).tolist() for w in words] == library.encode(words)
    checked = pieces.encode(docs, model, 0.3, 1, verify=True)
    assert checked.columns == [*(c if c != "text" else "restored" for c in docs.columns), "pieces"]
    assert checked.where("restored").count() == len(texts)
    everything = [list(pieces.encode_word(1, w, model, 1.0, 0)) for w in words[:50]]
    assert all(len(found) == len(w) + 1 for found, w in zip(everything, words))


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a piece model")
def test_a_word_is_cut_differently_at_its_places():
    model = pieces.load_pieces(piece_model())
    def cuts(text, dropout, seed):
        """How often each segmentation of the word occurs in a text of nothing else."""
        found = "".join(("|" if data[:1] != b" " else " ") + data.decode().strip() for data in map(
            model.data.__getitem__, np.frombuffer(pieces.encode_text(text, model, dropout, seed), np.int32)))
        return Counter(found.split())
    text = " ".join(["government"] * 2000)
    (plain, _), = cuts(text, 0.0, 1).items()
    once = cuts(text, 0.1, 1)
    assert len(once) > 3 and once == cuts(text, 0.1, 1) != cuts(text, 0.1, 2)
    # Words drawn one by one keep the plain segmentation as often.
    whole = pieces.encode_word(1, "government", model, 0.0, 0)
    alone = sum(pieces.encode_word(1, "government", model, 0.1, seed) == whole for seed in range(2000))
    assert abs(once[plain] - alone) < 120
    # The same word in other texts is cut in other ways, too.
    assert len({pieces.encode_text(f"government {k}", model, 0.1, 1)[:12] for k in range(100)}) > 3


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a piece model")
@pytest.mark.parametrize("dropout", [0.0, 0.1, 0.6, 1.0])
def test_texts_encoded_together_equal_words_merged_one_by_one(monkeypatch, dropout):
    model = pieces.load_pieces(piece_model())
    merge = pieces._encode_skipping
    texts = [text or "" for text in ODD] + ["  two  spaces ", "don't ²x _a_, (b)", " ", "the▁end 🎈🎈"] \
        + [prose(k, 20 + k).replace("a ", "a, ") for k in range(100)]

    def one_by_one(text):
        key = hashlib.blake2b(text.encode(), digest_size=8, key=b"5").digest()
        gaps = pieces.merges_between(dropout, int.from_bytes(key))
        left, found = next(gaps), []
        for spaces, word in re.findall("( +)([^ ]*)", " " + text if text else ""):
            count = len(spaces)
            for part in re.findall(r"[^\W_]+|[\W_]+", word) if word and model.joiners.isdisjoint(word) else [word]:
                numbers, merges = [], merge(count, part, model, iter(()))[1]
                while left < merges:
                    numbers.append(left)
                    left += 1 + next(gaps)
                    merges = merge(count, part, model, iter(numbers))[1]
                left -= merges
                found += merge(count, part, model, iter(numbers))[0]
                count = 0
        return found

    alone = []
    monkeypatch.setattr(pieces, "_encode_skipping", lambda *given: alone.append(given) or merge(*given))
    ids, bounds = pieces.encode_texts(texts, model, dropout, 5)
    assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])] == [one_by_one(text) for text in texts]
    assert len(alone) < 0.3 * sum(len(text.split()) for text in texts)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a piece model")
def test_a_long_word_is_cut_the_same_after_other_texts():
    model = pieces.load_pieces(piece_model())
    text = "well, " * 3 + "government" * 9
    first = pieces.encode_text(text, model, 0.3, 1)
    assert first == pieces.encode_text(text, model, 0.3, 1)
    assert pieces.encode_texts([prose(1, 50), text], model, 0.3, 1)[0].tobytes().endswith(first)


def test_nearest_vectors(spark):
    pick = np.random.default_rng(2)
    rows = [(int(k), [float(x) for x in pick.normal(0, 0.2, 16)]) for k in range(700)]
    rows[9] = (9, rows[8][1])
    bad = [(1000, None), (1001, [1.0, None]), (1002, [float("nan")]), (1003, [float("inf")]), (None, [1.0])]
    vectors = spark.createDataFrame(rows + bad, "vec_id bigint, embedding array<double>")
    got = sorted(map(tuple, top_k.nearest(vectors, vectors.where("vec_id % 50 = 0"), 5).collect()))
    whole = np.floor(256 * np.array([v for _, v in rows])).astype(int)
    want = []
    for q in range(0, 700, 50):
        best = sorted((-int(whole[q] @ whole[v]), v) for v in range(700) if v != q)[:5]
        want += [(q, rank, v, -score) for rank, (score, v) in enumerate(best, 1)]
    assert got == want
    assert top_k.nearest(vectors.limit(0), vectors.limit(0)).count() == 0


def test_repeated_vectors_take_one_place(spark):
    rows = [(k, [float(k), 1.0]) for k in range(20)]
    vectors = spark.createDataFrame(rows + [rows[19]] * 300, "vec_id bigint, embedding array<double>").coalesce(1)
    got = top_k.nearest(vectors, vectors.where("vec_id in (3, 19)"), 5).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id) for r in got) == \
        [(3, k, 20 - k) for k in range(1, 6)] + [(19, k, 19 - k) for k in range(1, 6)]


def test_benchmark_leaks(spark):
    items = [prose(100 + k, 12 + k) for k in range(20)] + ["Was it so? " + prose(200, 20), "", None]
    texts = ODD + [prose(k, 80) + " " + items[k].upper().replace(" ", ", ", 3) + ". " + prose(50 + k, 300) for k in range(20)] \
        + [items[20], prose(60, 50) + items[5][:len(items[5]) // 2] + prose(61, 50)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    got = decontamination.find_leaks(table(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(8 + k, k) for k in range(21)]
    assert decontamination.find_leaks(table(spark, texts), benchmark.limit(0)).count() == 0
    assert decontamination.find_leaks(table(spark, []), benchmark).count() == 0


def test_quality_uses_text_and_site(spark):
    rows = [(k, "!! " * 40 if k % 5 == 0 else prose(k, 60), "bad" if k % 7 == 0 else "good", None) for k in range(400)]
    docs = spark.createDataFrame(rows + [(900, None, None, "x")], "doc_id bigint, text string, host string, section string")
    labels = spark.createDataFrame([(k, int(k % 5 != 0 and k % 7 != 0)) for k in range(0, 400) if k % 3] + [(1, 1), (2, None)],
                                   "doc_id bigint, quality int")
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, labels, F.col("host"), F.col("section"), weight=2).collect()}
    assert len(scores) == 401
    held = [k for k in range(0, 400, 3)]
    assert np.mean([(scores[k] >= 0.5) == (k % 5 != 0 and k % 7 != 0) for k in held]) > 0.95
    none = quality.score_quality(docs, labels.limit(0), F.col("host"), F.col("section"))
    assert {round(r.score, 6) for r in none.collect()} == {0.5}

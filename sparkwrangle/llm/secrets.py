"""Find secrets in texts: known forms, and tokens that look random.

Everything runs as Spark expressions. Known forms are assignments to names such as
``password``, access keys and long hexadecimal runs. Other tokens are put through a battery
of tests in the encoding they seem to use. Three ask whether the characters could be random:
uniformity (chi-squared), runs above and below the alphabet's middle, and correlation of
neighbours. The evidence is how much likelier the token is as random characters of its
encoding than as an ordinary one, given how characters follow each other in the texts'
shorter tokens. It is held to a false-discovery rate within each encoding.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkwrangle.session import materialize

TOKEN = "[A-Za-z0-9+/_=-]"
# Kind, pattern, and the least length of its second group (the value).
FORMS = (
    ("assign", r"""(?i:(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 8),
    ("access", r"(AKIA[A-Z0-9]{12,})", 16),
    ("hex", r"([0-9a-f]{32,})", 32),
)
# Two letters or digits at least, as lines of marks have nothing to test.
RANDOM = ("random", rf"((?<!{TOKEN})(?=(?:[+/_=-]*+[A-Za-z0-9]){{2}}){TOKEN}{{20,}}+)", 20)
ALPHABETS = (
    ("^[a-z]+$", "abcdefghijklmnopqrstuvwxyz"),
    ("^[A-Z]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    ("^[A-Za-z]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"),
    ("^[0-9a-f]+$", "0123456789abcdef"),
    ("^[0-9A-F]+$", "0123456789ABCDEF"),
    ("^[A-Z2-7]+=*$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    ("^[0-9a-z]+$", "0123456789abcdefghijklmnopqrstuvwxyz"),
    ("^[0-9A-Z]+$", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    ("", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
)
# The characters of tokens after the mark for a token's start, and how many of each are taken
# as seen before any text: of letters as in English.
SYMBOLS = " etaoinshrdlucmwfgypbvkxjqz0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ+/_=-"
SEEN = np.array([0, 127, 91, 82, 75, 70, 67, 63, 61, 60, 43, 40, 28, 28, 24, 24, 22, 20, 20, 19, 15, 10, 8, 2, 2, 1, 1]
                + [3] * 10 + [1] * 26 + [3] * 5, float)
SPAN = "struct<start:int,kind:int,end:int,value:string>"


def form_spans(text: Column, kind: int, pattern: str, least: int) -> Column:
    """Spans of a form's matches whose value is long enough, in code points.

    Matches are cut out together with the text before them, whose lengths add up to places.
    """
    whole = F.lit(rf"(?s)(.*?)(?:({pattern})|\z)")
    parts = F.arrays_zip(*[F.regexp_extract_all(text, whole, F.lit(group)).alias(name)
                           for group, name in ((1, "gap"), (2, "match"), (3, "value"))])
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def add(state, part):
        begin = state["at"] + F.length(part["gap"])
        end = begin + F.length(part["match"])
        span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), part["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(F.length(part["value"]) >= least, F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    found = F.aggregate(parts, start, add, lambda state: state["spans"])
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(f"array<{SPAN}>"))


def tail(z: Column) -> Column:
    """Chance of a standard normal value above z (to about 0.0002)."""
    return 1 / (1 + F.exp(F.least(F.lit(700.0), 0.07056 * z * z * z + 1.5976 * z)))


def fold(token: Column) -> Column:
    """Tokens without small letters in small letters, so that capitals are no evidence."""
    return F.when(token.rlike("[a-z]"), token).otherwise(F.lower(token))


def ordinary_costs(docs: DataFrame, weight: float = 20.0, joined: float = 0.15) -> np.ndarray:
    """-log10 of the chance of each symbol after each other one in the texts' shorter tokens.

    Chances after a symbol start from ``weight`` times those of the symbols alone. ``joined`` is
    the chance that another word or a mark follows within a token. The result is flat, with a
    row of len(SYMBOLS) for each earlier symbol.
    """
    words = docs.select(F.explode(F.regexp_extract_all("text", F.lit(f"{TOKEN}++"), F.lit(0))).alias("word")) \
        .where(F.length("word") < RANDOM[2]).groupBy("word").agg(F.count("*").alias("count"))
    pairs = words.select(F.concat(F.lit(" "), fold(F.col("word"))).alias("word"), "count") \
        .select(F.explode(F.expr("transform(sequence(1, length(word) - 1), i -> substr(word, i, 2))")).alias("pair"), "count") \
        .groupBy("pair").agg(F.sum("count").alias("count"))
    counts = np.zeros((len(SYMBOLS), len(SYMBOLS)))
    for pair, count in pairs.collect():  # at most one for each two symbols
        counts[SYMBOLS.index(pair[0]), SYMBOLS.index(pair[1])] = count
    alone = counts.sum(axis=0) + SEEN
    chances = (counts + weight * alone / alone.sum()) / (counts.sum(axis=1, keepdims=True) + weight)
    # Long names are words joined with or without marks: after any symbol a word or a mark may start.
    marks = np.array([c in "+/_=-" for c in SYMBOLS]) / 5
    chances = (1 - joined) * chances + joined * (chances[0] + marks) / 2
    return -np.log10(np.maximum(chances, 1e-12)).ravel()


def battery(tokens: DataFrame, costs: np.ndarray, slack: float = 0.2) -> DataFrame:
    """``tokens`` (value) with alphabet, random (least p-value of the three randomness tests,
    corrected) and evidence (log10 of how much likelier the value is as random characters of the
    alphabet than as an ordinary token, by ``costs``). ``slack`` is taken off for each character,
    as names in languages that the texts hardly have are less likely by ``costs`` than they are."""
    alphabet = F.coalesce(*[F.when(F.col("value").rlike(pattern), F.lit(letters)) for pattern, letters in ALPHABETS])
    codes = F.expr("filter(transform(split(value, ''), c -> instr(alphabet, c)), c -> c > 0)")
    total = "aggregate({}, 0D, (s, x) -> s + x)".format
    tests = tokens.withColumn("alphabet", alphabet).withColumn("codes", codes) \
        .withColumn("places", F.transform(F.split(F.concat(F.lit(" "), fold(F.col("value"))), ""),
                                          lambda c: F.instr(F.lit(SYMBOLS), c) - 1)).withColumn("costs", F.lit(costs)) \
        .withColumns({"n": F.size("codes").cast("double"), "letters": F.length("alphabet").cast("double")}) \
        .withColumns({
            "chi": F.expr(total("transform(sequence(1, length(alphabet)), a -> "
                                "pow(size(filter(codes, c -> c = a)) - n / letters, 2) / (n / letters))")),
            "mean": F.expr(total("codes") + " / n"),
            "high": F.expr("cast(size(filter(codes, c -> c > letters / 2)) as double)"),
            "runs": F.expr("1D + size(filter(sequence(2, size(codes)), i -> "
                           "(codes[i - 1] > letters / 2) != (codes[i - 2] > letters / 2)))"),
            "cost": F.expr(total(f"transform(sequence(1, length(value)), i -> costs[places[i - 1] * {len(SYMBOLS)} + places[i]])"))}) \
        .withColumns({
            "spread": F.expr(total("transform(codes, c -> pow(c - mean, 2))")),
            "joint": F.expr(total("transform(sequence(2, size(codes)), i -> (codes[i - 1] - mean) * (codes[i - 2] - mean))")),
            "pairs": F.expr("2 * high * (n - high)")})
    uniform = F.expr("(chi - (letters - 1)) / sqrt(2 * (letters - 1))")
    runs = F.expr("coalesce(abs(runs - 1 - pairs / n) / sqrt(nullif(pairs * (pairs - n) / nullif(n * n * (n - 1), 0), 0)), 9D)")
    serial = F.expr("coalesce(abs(joint / nullif(spread, 0)) * sqrt(n), 9D)")
    return tests.select(*tokens.columns, "alphabet", F.least(F.lit(1.0), 3 * F.least(
        tail(uniform), 2 * tail(runs), 2 * tail(serial))).alias("random"),
        (F.col("cost") - F.length("value") * (F.log10("letters") + slack)).alias("evidence"))


def find_secrets(docs: DataFrame, false_share: float = 0.01, reject: float = 0.001) -> DataFrame:
    """Secrets in each text: doc_id and spans, an array of (start, kind, end, value).

    Starts and ends count code points, ends are exclusive, and kind is a place in
    KINDS. Spans are sorted by start, then kind. Known forms are always reported; random
    tokens are those outside of them that no randomness test rejects at ``reject`` and that
    stand out from ordinary tokens with at most ``false_share`` false discoveries among the
    tokens of the same encoding. Null and empty texts have no spans; there is one row per row
    of ``docs``.
    """
    text = F.coalesce("text", F.lit(""))
    known = F.concat(*[form_spans(F.col("text"), k, pattern, least) for k, (_, pattern, least) in enumerate(FORMS)])
    rows = materialize(docs.select("doc_id", text.alias("text")).select(
        "doc_id", F.array_sort(known).alias("known"), form_spans(F.col("text"), len(FORMS), *RANDOM[1:]).alias("tokens"))
        .withColumn("row", F.monotonically_increasing_id()), "secrets")
    outside = F.expr("filter(tokens, t -> not exists(known, k -> k.start < t.end and t.start < k.end))")
    tokens = rows.select("row", F.explode(outside).alias("span")).select("row", "span", F.col("span.value").alias("value"))
    tested = materialize(battery(tokens, ordinary_costs(docs)).where(F.col("random") >= reject).select(
        "row", "span", "alphabet", F.floor(10 * F.least(F.greatest("evidence", F.lit(0.0)), F.lit(30.0))).cast("int")
        .alias("evidence")), "tokens")
    # An ordinary token is x times likelier as a random one with a chance of 1 / x at most, so
    # 1 / x is a p-value. Benjamini and Hochberg's rule on p-values rounded up to tenths of a power
    # of ten: at most 301 groups for each encoding, whatever the number of tokens.
    encoding = Window.partitionBy("alphabet")
    groups = tested.groupBy("alphabet", "evidence").agg(F.count("*").alias("count"))
    accepted = groups.withColumn("found", F.sum("count").over(encoding.orderBy(F.desc("evidence")))) \
        .withColumn("tested", F.sum("count").over(encoding)) \
        .where(F.pow(F.lit(10.0), -F.col("evidence") / 10) * F.col("tested") <= false_share * F.col("found")) \
        .groupBy("alphabet").agg(F.min("evidence").alias("least"))
    added = tested.join(F.broadcast(accepted), "alphabet").where("evidence >= least") \
        .groupBy("row").agg(F.collect_list("span").alias("added"))
    return rows.join(added, "row", "left").select("doc_id", F.array_sort(F.concat(
        "known", F.coalesce("added", F.array().cast(f"array<{SPAN}>")))).alias("spans"))


KINDS = tuple(kind for kind, *_ in (*FORMS, RANDOM))


def span_list(spans: Column, kinds: int = len(KINDS)) -> Column:
    """The spans of the first ``kinds`` kinds as text: kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.filter(spans, lambda s: s["kind"] < kinds), lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")

"""Document quality from its text and from the sites around it, by hierarchical empirical Bayes.

A text is described by a few bounded numbers, and labelled documents tell how the share of
good ones changes with each. Sites add what is known about their other documents: the share
of good ones on a host is drawn towards the share in the whole corpus, and that of a path
towards its host, the more so the fewer labels it has.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BINS = 12


def text_measures(text: Column) -> dict[str, Column]:
    """Bins (0 to BINS) of what sets good texts apart, from the whole text."""
    size = F.greatest(F.length(text), F.lit(1))
    words = F.split(F.trim(text), r"\s+")
    count = F.greatest(F.size(words), F.lit(1))

    def share(part: Column, of: Column) -> Column:
        return F.least(F.lit(BINS), F.ceil(BINS * part / of)).cast("int")

    return {
        "length": F.least(F.lit(BINS), F.floor(F.log2(size.cast("double")) * 0.75)).cast("int"),
        "marks": share(3 * F.length(F.regexp_replace(text, r"[\p{L}\p{N}\s]+", "")), size),
        "capitals": share(F.length(F.regexp_replace(text, r"[^\p{Lu}]+", "")), size),
        "digits": share(3 * F.length(F.regexp_replace(text, r"[^0-9]+", "")), size),
        "variety": share(F.size(F.array_distinct(words)), count),
        "word_length": F.least(F.lit(BINS), F.floor(size / count)).cast("int"),
    }


def log_odds(good: Column, count: Column, prior: Column, weight: float) -> Column:
    """Log odds of the share good / count, drawn to ``prior`` as by ``weight`` more labels."""
    share = (good + weight * prior) / (count + weight)
    return F.log(share / (1 - share))


def score_quality(docs: DataFrame, labels: DataFrame, host: Column, path: Column, weight: float = 20.0) -> DataFrame:
    """Chance that each document (doc_id, text) is of good quality: doc_id and score.

    ``labels`` has doc_id and quality (0 or 1); null labels are skipped. ``host`` and
    ``path`` are columns of ``docs``, null meaning an unknown site, and ``weight`` says
    how many labels a site needs to count as much as the level above it. All labels are
    counted, in one aggregate whose groups are bins and sites. Null texts count as empty.
    Without labels every score is 0.5. One row per row of ``docs``.
    """
    text = F.coalesce("text", F.lit(""))
    measures = text_measures(text)
    site = F.coalesce(host.cast("string"), F.lit(""))
    part = F.coalesce(path.cast("string"), F.lit(""))
    rows = docs.select("doc_id", site.alias("host"), part.alias("path"),
                       *[column.alias(name) for name, column in measures.items()])
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.max("quality").cast("double").alias("good"))
    labelled = rows.join(known, "doc_id")
    share = labelled.agg(((F.sum("good") + 1) / (F.count("*") + 2)).alias("share")).first()[0] or 0.5
    prior = F.lit(float(share))
    start = F.log(prior / (1 - prior))
    # One row for each (measure, bin) with its evidence for a good text.
    bins = labelled.select("good", F.explode(F.array(*[
        F.struct(F.lit(name).alias("measure"), F.col(name).alias("bin")) for name in measures])).alias("at")) \
        .groupBy("at.measure", "at.bin").agg(F.sum("good").alias("good"), F.count("*").alias("count")) \
        .select("measure", "bin", (log_odds(F.col("good"), F.col("count"), prior, 2.0) - start).alias("evidence")).collect()
    evidence = {(row.measure, row.bin): row.evidence for row in bins}
    tables = {name: F.array(*[F.lit(float(evidence.get((name, k), 0.0))) for k in range(BINS + 1)]) for name in measures}
    text_evidence = reduce(lambda a, b: a + b, [F.get(table, F.col(name)) for name, table in tables.items()])
    paths = labelled.groupBy("host", "path").agg(F.sum("good").alias("path_good"), F.count("*").alias("path_count"))
    hosts = paths.groupBy("host").agg(F.sum("path_good").alias("host_good"), F.sum("path_count").alias("host_count")) \
        .withColumn("host_share", (F.col("host_good") + weight * prior) / (F.col("host_count") + weight))
    sites = paths.join(hosts, "host").select("host", "path", log_odds(
        F.col("path_good"), F.col("path_count"), F.col("host_share"), weight).alias("site"))
    hosts = hosts.select("host", F.log(F.col("host_share") / (1 - F.col("host_share"))).alias("host_site"))
    joined = rows.join(sites, ["host", "path"], "left").join(hosts, "host", "left")
    total = text_evidence + F.coalesce("site", "host_site", start)
    return joined.select("doc_id", (1 / (1 + F.exp(-total))).alias("score"))

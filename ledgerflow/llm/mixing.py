"""Mix documents so that the tokens of each domain match target weights.

A document belongs to every domain to some degree. A naive Bayes classifier over
the words that tell domains apart, fitted on a table of labelled documents, gives
each document's domain posteriors. Every document then gets a rate, how often to
read it, that is never negative. Rates start at 1 and follow a projected gradient
of the squared gap between expected domain tokens and targets, scaled by the
tokens that domains share, so they stay as near to 1 as the targets allow. Only
sums over domains leave the executors: a document's rate is an expression of its
posteriors and the steps taken so far.

Everything is built-in expressions. Defined results: a NULL text has no tokens
and the domains' prior posteriors; a target for an unknown domain is an error;
targets that the documents can't meet are met as nearly as they can be.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 20_000
WORDS = 400
STEPS = 25


@dataclass
class DomainModel:
    """Domains in order, their log priors, and what each telling word adds to their log odds."""

    domains: list[str]
    priors: list[float]
    words: dict[str, list[float]]


def words_of(text: str) -> Column:
    return F.split(F.lower(F.coalesce(F.col(text).cast("string"), F.lit(""))), r"[^\p{L}\p{N}]+")


def fit_domains(documents: DataFrame, labelled: DataFrame, sample_rows: int = SAMPLE_ROWS, words: int = WORDS) -> DomainModel:
    """Fit on ``text`` of ``documents`` and ``domain`` of ``labelled``, joined by ``doc_id``.

    ``sample_rows`` bounds the labels used, and what is broadcast: those first in
    the order of their ids' hashes. ``words`` bounds the model: the words with the
    most evidence for or against a domain.
    """
    known = labelled.where("doc_id IS NOT NULL AND domain IS NOT NULL").groupBy("doc_id").agg(F.min("domain").alias("domain"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    totals = {r.domain: r["count"] for r in sample.groupBy("domain").count().orderBy("domain").collect()}
    domains, texts = list(totals), sum(totals.values())
    if not domains:
        return DomainModel([], [], {})
    found = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("domain", F.explode(F.array_distinct(words_of("text"))).alias("word"))
    counts = found.where("word <> ''").groupBy("word").agg(F.count("*").alias("texts"), *[F.count_if(F.col("domain") == d).alias(f"n{i}") for i, d in enumerate(domains)])
    usual = (F.col("texts") + 1) / (texts + 2)
    odds = [F.log((F.col(f"n{i}") + usual) / (totals[d] + 1) / usual) for i, d in enumerate(domains)]
    evidence = F.greatest(*[F.abs(o) * F.sqrt(usual * totals[d]) for o, d in zip(odds, domains, strict=True)], F.lit(0.0))
    rows = counts.where("texts >= 3").select("word", F.array(*odds).alias("odds"), evidence.alias("evidence")).orderBy(F.desc("evidence"), "word").limit(words).collect()
    return DomainModel(domains, [float(np.log(n / texts)) for n in totals.values()], {r.word: r.odds for r in rows})


def _item(place: int) -> Callable[[Column], Column]:
    return lambda values: values[place]


def classify_domains(documents: DataFrame, model: DomainModel) -> DataFrame:
    """Add ``tokens`` (words of the text) and ``posteriors`` (one for each domain), replacing columns of those names."""
    words = words_of("text")
    found = F.array_intersect(words, F.array(*map(F.lit, model.words)).cast("array<string>"))
    entries = [x for word, odds in model.words.items() for x in (F.lit(word), F.array(*map(F.lit, odds)))]
    odds = F.transform(found, lambda w: F.element_at(F.create_map(*entries), w)) if entries else F.array().cast("array<array<double>>")
    marked = documents.drop("tokens", "posteriors").withColumns({"tokens": F.size(F.array_remove(words, "")).cast("long"), "posteriors": odds})
    scores = [F.aggregate(F.transform("posteriors", _item(i)), F.lit(prior), lambda a, b: a + b) for i, prior in enumerate(model.priors)]
    marked = marked.withColumn("posteriors", F.array(*scores).cast("array<double>"))
    marked = marked.withColumn("posteriors", F.transform("posteriors", lambda s: F.exp(s - F.array_max("posteriors"))))
    total = F.aggregate("posteriors", F.lit(0.0), lambda a, b: a + b)
    return marked.withColumn("posteriors", F.transform("posteriors", lambda s: s / total))


def _rate(steps: list[list[float]]) -> Column:
    rate = F.lit(1.0)
    for step in steps:
        move = sum((F.col("posteriors")[i] * F.lit(s) for i, s in enumerate(step)), F.lit(0.0))
        rate = F.greatest(F.lit(0.0), rate + move)
    return rate


def fit_rates(classified: DataFrame, model: DomainModel, targets: dict[str, float], most_steps: int = STEPS, tolerance: float = 1e-6) -> list[list[float]]:
    """The steps that lead from rate 1 to rates whose expected domain tokens match ``targets``.

    ``targets`` are weights by domain (0 if absent) of as many tokens as there are.
    Each step is one aggregate over ``tokens`` and ``posteriors``; pass staged rows.
    """
    if unknown := set(targets) - set(model.domains):
        raise ValueError(f"no labelled document for: {', '.join(sorted(unknown))}")
    size = len(model.domains)
    wanted = np.array([targets.get(d, 0.0) for d in model.domains])
    wanted = wanted / (wanted.sum() or 1)
    steps: list[list[float]] = []
    while size and len(steps) < most_steps:
        share = [F.col("posteriors")[i] * F.col("tokens") for i in range(size)]
        held = classified.withColumn("rate", _rate(steps))
        sums = [F.sum(s * F.col("rate")) for s in share]
        # Tokens of documents at rate 0 can't be lowered, so they don't count towards the scale.
        shared = [F.sum(F.when(F.col("rate") > 0, share[i] * F.col("posteriors")[j])) for i in range(size) for j in range(size)]
        row = [float(x or 0) for x in held.agg(F.sum("tokens"), *sums, *shared).first()]
        if not row[0]:
            break
        gap = wanted - np.array(row[1 : size + 1]) / row[0]
        if np.abs(gap).max() < tolerance:
            break
        scale = np.array(row[size + 1 :]).reshape(size, size) / row[0]
        steps.append((np.linalg.pinv(scale, rcond=1e-9, hermitian=True) @ gap).tolist())
    return steps


def with_rates(classified: DataFrame, steps: list[list[float]]) -> DataFrame:
    """Add ``rate``, replacing a column of that name."""
    return classified.withColumn("rate", _rate(steps))

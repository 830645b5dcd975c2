"""Scoring documents by their text and by where they come from, with hierarchical empirical Bayes."""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.session import cut_lineage, fresh_path

#: Labelled documents that the classifier is fitted on at most, and words that it knows for each label.
SAMPLE = 8_000
WORDS = 400
_UPPER = re.compile(r"[A-ZÀ-ÖØ-Þ]")
_MARKS = re.compile(r"[^\w\s.,;:'\"()?!-]")
_SHOUTS = re.compile(r"[!?]{2,}")
_DIGITS = re.compile(r"[0-9]")
_STYLE = 7

Weights = tuple[dict[str, int], list[np.ndarray], list[float]]


def _style(text: str, words: list[str], distinct: int) -> list[float]:
    """Shares of capitals, marks, shouts and digits, word length, variety and length of a text."""
    n, w = max(len(text), 1), max(len(words), 1)
    return [
        len(_UPPER.findall(text)) / n, min(len(_MARKS.findall(text)) / w, 3.0), min(len(_SHOUTS.findall(text)) / w, 1.0),
        len(_DIGITS.findall(text)) / n, min(n / w, 40) / 10, distinct / w, np.log1p(w) / 10,
    ]


def _bare(word: str) -> str:
    return word.strip(".,;:!?\"'()[]")


def features(text: str | None, known: dict[str, int]) -> np.ndarray:
    """The style of a text, and for every known word whether it occurs."""
    words = (text or "").lower().split()
    distinct = set(words)
    out = np.zeros(_STYLE + len(known))
    out[:_STYLE] = _style(text or "", words, len(distinct))
    for w in distinct:
        if (k := known.get(w, known.get(_bare(w)))) is not None:
            out[_STYLE + k] = 1
    return out


def train_classifier(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, good: Sequence[tuple[str, int]], sample: int = SAMPLE) -> Weights:
    """Fit one logistic regression for each label of `good`: (column, its value in good documents).

    The fit takes at most `sample` labelled documents, chosen by a hash of their ids. Its words are those that
    differ most between good and bad documents. Labels that have one value only decide nothing.
    """
    names = [f"label_{k}" for k in range(len(good))]
    marks = labels.select(F.col(id_col).alias("id"), *((F.col(c) == v).cast("double").alias(n) for n, (c, v) in zip(names, good, strict=True)))
    chosen = marks.dropna().dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(sample)
    # At most `sample` rows of a few numbers.
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(cut_lineage(chosen)), "id")
    rows = cut_lineage(rows.repartition(8))
    total, *goods = rows.agg(F.count("*"), *(F.sum(n) for n in names)).first()
    bare = F.transform(F.split(F.lower("text"), r"\s+"), lambda w: F.regexp_replace(w, r"""^[.,;:!?"'()\[\]]+|[.,;:!?"'()\[\]]+$""", ""))
    counts = rows.select(F.explode(F.array_distinct(bare)).alias("word"), *names).where("word <> ''").groupBy("word").agg(F.count("*").alias("n"), *(F.sum(n).alias(n) for n in names)).where("n >= 5")
    counts = cut_lineage(counts)
    words: set[str] = set()
    for name, all_good in zip(names, goods, strict=True):
        if total and 0 < all_good < total:
            expected = F.col("n") * F.lit(all_good / total)
            surprise = (F.col(name) - expected) ** 2 / (expected * F.lit(1 - all_good / total))
            words |= {r[0] for r in counts.orderBy(surprise.desc(), "word").select("word").limit(WORDS).collect()}
    known = {w: k for k, w in enumerate(sorted(words))}

    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return pd.Series([features(t, known) for t in texts], dtype=object)

    table = cut_lineage(rows.select(array_to_vector(measured("text")).alias("features"), *names))
    weights, offsets = [], []
    for name, all_good in zip(names, goods, strict=True):
        if total and 0 < all_good < total:
            model = LogisticRegression(labelCol=name, regParam=0.002, maxIter=60).fit(table)
            weights.append(model.coefficients.toArray())
            offsets.append(float(model.intercept))
        else:
            weights.append(np.zeros(_STYLE + len(known)))
            offsets.append(10.0 if all_good or not total else -10.0)
    return known, weights, offsets


def text_evidence(text: Column | str, model: Weights) -> Column:
    """Column of the probability that a text is good on every label."""
    known, weights, offsets = model

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        out = []
        for t in texts:
            x = features(t, known)
            out.append(np.prod([1 / (1 + np.exp(-np.clip(x @ w + o, -30, 30))) for w, o in zip(weights, offsets, strict=True)]))
        return pd.Series(out, dtype=float)

    return scored(text)


def judge_quality(
    docs: DataFrame, model: Weights, text_col: str = "text", site_cols: Sequence[str] = ("source", "lang"), threshold: float = 0.5,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add the text's evidence, its site's rate, the posterior and the verdict to every row of `docs`.

    `site_cols` name a hierarchy of sites from hosts to their parts. The rate of good documents of each level is
    shrunk towards that of the level above, and the hosts' towards the rate of all documents: the more so, the fewer
    documents a site has and the less sites differ. A document's posterior log-odds are its text's, moved by how far
    its site's rate lies from the overall one. Documents with a posterior of `threshold` or more are accepted.

    Null and empty texts are judged as texts without words, and nulls in `site_cols` are a site of their own.
    Repeated rows count each time. The new columns are quality_text, quality_site, quality and accepted; they replace
    columns of the same names. `keep` names the columns of `docs` to return, by default all. If the text isn't among
    them, the texts' evidence is stored and each text scored once; else twice, which costs less than to store them all.
    """
    if not site_cols:
        raise ValueError("at least one site column is needed")
    new = ("quality_text", "quality_site", "quality", "accepted")
    names = [c for c in (docs.columns if keep is None else keep) if c not in new]
    levels = [f"site_{k}" for k in range(len(site_cols))]
    # Null-safe keys, taken before columns of the new names go.
    scored = docs.withColumns({s: F.struct(F.col(c).isNull(), F.coalesce(F.col(c).cast("string"), F.lit(""))) for s, c in zip(levels, site_cols, strict=True)})
    scored = scored.withColumn("quality_text", text_evidence(text_col, model)).select(*names, *levels, "quality_text")
    if text_col not in names:
        scored = cut_lineage(scored)
    sites = cut_lineage(scored.groupBy(*levels).agg(F.count("*").alias("n"), F.sum("quality_text").alias("good")))
    # Written, so that Spark knows the rates' size: where few sites share the texts, these need not be dealt out by site.
    path = fresh_path(docs.sparkSession, "corpus", "site-rates")
    site_rates(sites, levels).write.parquet(path)
    rates = docs.sparkSession.read.parquet(path)
    return _verdict(scored.join(rates, levels, "left"), names, threshold)


def site_rates(sites: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Shrunken rates of good documents: (levels..., site_rate, all_rate), from counts (levels..., n, good)."""
    n, good = sites.agg(F.sum("n"), F.sum("good")).first()
    overall = min(max((good or 0) / n if n else 0.5, 1e-3), 1 - 1e-3)
    rates = sites.select(*levels).withColumn("above", F.lit(overall))
    for depth in range(1, len(levels) + 1):
        keys = list(levels[:depth])
        level = sites.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("good").alias("good")).join(rates.select(*keys, "above").distinct(), keys)
        level = cut_lineage(level)
        strength = _prior_strength(level)
        shrunk = (F.col("good") + strength * F.col("above")) / (F.col("n") + strength)
        rates = rates.drop("above").join(cut_lineage(level.select(*keys, shrunk.alias("above"))), keys)
    return rates.select(*levels, F.col("above").alias("site_rate"), F.lit(overall).alias("all_rate"))


def _prior_strength(level: DataFrame) -> float:
    """How many documents the rate above is worth, by the method of moments.

    Sites differ by chance and in truth; what chance can't explain sets how much a site's own rate counts.
    """
    n, above = F.col("n"), F.col("above")
    spread = n * (F.col("good") / n - above) ** 2
    seen, chance, total, squares, sites = level.agg(
        F.sum(spread), F.sum(above * (1 - above)), F.sum("n"), F.sum(n.cast("double") ** 2), F.count("*")
    ).first()
    weight = total - squares / total if total else 0
    truth = (seen - chance) / weight if weight > 0 else 0
    return float(min(max(chance / sites / truth if truth > 0 else 1e6, 1.0), 1e6)) if sites else 1.0


def _verdict(rows: DataFrame, names: Sequence[str], threshold: float) -> DataFrame:
    def logit(p: Column) -> Column:
        p = F.greatest(F.least(p, F.lit(1 - 1e-6)), F.lit(1e-6))
        return F.log(p / (1 - p))

    odds = logit(F.col("quality_text")) + logit(F.col("site_rate")) - logit(F.col("all_rate"))
    quality = 1 / (1 + F.exp(-odds))
    return rows.select(*names, "quality_text", F.col("site_rate").alias("quality_site"), quality.alias("quality"), (quality >= threshold).alias("accepted"))

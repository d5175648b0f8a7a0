"""Document quality from the text and from the site and path it comes from.

A classifier gives each text's own probability of being good.  Averaged over
sites and over paths within them, these probabilities say how good a place
usually is.  Places with few documents tell little, so each average is shrunk
towards the level above, a path towards its site and a site towards the whole
corpus, by a strength estimated from how much places really differ (empirical
Bayes).  A document's own probability is left out of its place's averages.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revdesk.llm.quality_rules import SAMPLE_ROWS, fit_quality, text_scores
from revdesk.session import shared_dir

_SURE = 1e-4


def site_quality(
    docs: DataFrame, labels: DataFrame, levels: Sequence[str] = ("source", "lang"), id_col: str = "doc_id", text_col: str = "text", sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """(id, evidence, one prior per level, score, kept) of every row of ``docs``.

    ``levels`` names the columns from site to path; null is a place like any
    other.  ``evidence`` is the text's own probability, ``<level>_prior`` the
    shrunk average of the place's other documents, and ``score`` combines the
    evidence with the innermost prior; ``kept`` means a score of at least one
    half.  The classifier is fitted on at most ``sample_rows`` labelled
    documents.  Null and empty texts are judged like texts without words.
    """
    shared_dir(docs.sparkSession)
    trees = fit_quality(docs, labels, id_col, text_col, sample_rows)
    names = [f"level_{i}" for i in range(len(levels))]
    texts = docs.select(F.col(id_col).alias("id"), *(F.col(c).cast("string").alias(n) for c, n in zip(levels, names)), F.col(text_col).cast("string").alias("text"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(c) for c in ("id", *names)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(text_scores(batch.column("text"), trees))], ["id", *names, "p"])

    kind = texts.schema["id"].dataType.simpleString()
    scored = texts.mapInArrow(judge, f"id {kind}, {''.join(f'{n} string, ' for n in names)}p double").checkpoint()
    places = scored.groupBy(*names).agg(F.sum("p").alias("sum"), F.count(F.lit(1)).alias("n")).checkpoint()
    total, count = places.agg(F.coalesce(F.sum("sum"), F.lit(0.0)), F.coalesce(F.sum("n"), F.lit(0))).first()
    mean = min(max(total / max(count, 1), _SURE), 1 - _SURE)

    out, above = scored, F.lit(mean)
    for i in range(len(levels)):
        keys = names[: i + 1]
        sums = places.groupBy(*keys).agg(F.sum("sum").alias(f"sum_{i}"), F.sum("n").alias(f"n_{i}"))
        strength = _strength(sums, F.col(f"sum_{i}"), F.col(f"n_{i}"), mean)
        sums = sums.select(*(F.col(k).alias(f"of_{k}") for k in keys), f"sum_{i}", f"n_{i}")
        same = [F.col(k).eqNullSafe(F.col(f"of_{k}")) for k in keys]
        out = out.join(sums, same).drop(*(f"of_{k}" for k in keys))
        prior = (F.col(f"sum_{i}") - F.col("p") + strength * above) / (F.col(f"n_{i}") - 1 + strength)
        out = out.withColumn(f"prior_{i}", prior)
        above = F.col(f"prior_{i}")
    score = 1 / (1 + F.exp(-(_logit(F.col("p")) + _logit(above) - _logit(F.lit(mean)))))
    priors = [F.col(f"prior_{i}").alias(f"{c}_prior") for i, c in enumerate(levels)]
    return out.select(F.col("id").alias(id_col), F.col("p").alias("evidence"), *priors, score.alias("score"), (score >= 0.5).alias("kept"))


def _logit(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(_SURE)), F.lit(1 - _SURE))
    return F.log(p / (1 - p))


def _strength(places: DataFrame, total: Column, n: Column, mean: float) -> float:
    """How many documents the level above counts for, by the method of moments.

    The spread of place averages beyond what chance gives is real difference;
    the less of it, the more the level above counts.
    """
    spread = F.sum(n * (total / n - mean) ** 2) / F.sum(n)
    observed, chance = places.agg(spread, F.count(F.lit(1)) / F.sum(n) * mean * (1 - mean)).first()
    real = max((observed or 0) - (chance or 0), 1e-6)
    return min(max(mean * (1 - mean) / real - 1, 1.0), 1e6)

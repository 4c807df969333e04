"""Quality classifier: a regularised quadratic discriminant over document statistics.

Each class is a Gaussian in the space of a document's transformed statistics.
Class covariances are shrunk towards the pooled one and its scale, so a class
with few labelled rows stays well conditioned. A score compares the two
log-densities, whose Mahalanobis terms come from Cholesky factors computed once.

Fitting sums moments in Spark over all labelled rows; the driver sees one row
per class. Defined results for odd input: null and empty texts are scored by
their statistics, which are all near zero; labels other than 0 and 1 are
ignored; without labelled rows of both classes every score is 0.5.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypoint.llm.divergence import CHARACTER_CLASSES, class_counts
from waypoint.llm.text import let, whole, words

# Added to the counts below a share, so that short texts have moderate shares.
PRIOR_WORDS, PRIOR_CHARACTERS = 10, 50
N_STATISTICS = 6 + len(CHARACTER_CLASSES)


def statistics(text: Column) -> Column:
    """Array of a text's transformed statistics: length, word length, variety, repetition and character classes."""

    def of(w: Column) -> Column:
        n = F.size(w)
        per_word = lambda count: F.sqrt(count / (n + PRIOR_WORDS))
        repeats = F.size(F.filter(w, lambda word, i: F.coalesce(word == F.get(w, i - 1), F.lit(False))))
        lines = F.filter(F.split(text, "\n"), lambda line: F.length(line) > 0)

        def with_classes(c: Column) -> Column:
            characters = F.aggregate(c, F.lit(0), lambda a, b: a + b)
            shares = [F.sqrt(c[i] / (characters + PRIOR_CHARACTERS)) for i in range(1, len(CHARACTER_CLASSES) + 1)]
            return F.array(
                F.log1p(n.cast("double")),
                F.log((characters + 5 * PRIOR_WORDS) / (n + PRIOR_WORDS)),
                per_word(n - F.size(F.array_distinct(w))),
                per_word(repeats),
                let(lines, lambda l: F.sqrt((F.size(l) - F.size(F.array_distinct(l))) / (F.size(l) + PRIOR_WORDS))),
                per_word(F.size(F.filter(w, lambda word: ~F.rlike(word, F.lit(r"[\p{L}\p{N}]"))))),
                *shares,
            )

        return let(class_counts(F.array_join(w, "")), with_classes)

    return let(words(text), of)


@dataclass(frozen=True)
class Shrinkage:
    """Parts of a class covariance taken from the pooled covariance and from its mean variance."""

    pooled: float = 0.1
    scale: float = 0.01


@dataclass(frozen=True)
class Discriminant:
    """Per class (0, 1): mean, inverse Cholesky factor of the covariance, and constant of the log-density."""

    means: np.ndarray
    whitening: np.ndarray
    constants: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of statistics."""
        log_density = [
            c - 0.5 * (((x - m) @ w.T) ** 2).sum(axis=1) for m, w, c in zip(self.means, self.whitening, self.constants)
        ]
        return 1 / (1 + np.exp(-np.clip(log_density[1] - log_density[0], -50, 50)))


def fit(labelled: DataFrame, shrinkage: Shrinkage = Shrinkage()) -> Discriminant | None:
    """The discriminant of (statistics, label) rows; None if a class has no rows."""
    x = lambda i: F.col("statistics")[i]
    upper = [(i, j) for i in range(N_STATISTICS) for j in range(i, N_STATISTICS)]
    moments = (
        labelled.filter("label in (0, 1)").groupBy("label").agg(
            F.count("*").alias("n"),
            F.array(*(F.sum(x(i)) for i in range(N_STATISTICS))).alias("first"),
            F.array(*(F.sum(x(i) * x(j)) for i, j in upper)).alias("second"),
        ).orderBy("label").collect()
    )
    if len(moments) < 2:
        return None
    n = np.array([m["n"] for m in moments], float)
    means = np.array([m["first"] for m in moments]) / n[:, None]
    scatter = np.zeros((2, N_STATISTICS, N_STATISTICS))
    for k, m in enumerate(moments):
        for (i, j), total in zip(upper, m["second"]):
            scatter[k, i, j] = scatter[k, j, i] = total - n[k] * means[k, i] * means[k, j]
    pooled = scatter.sum(axis=0) / n.sum()
    ridge = (np.trace(pooled) / N_STATISTICS + 1e-9) * np.eye(N_STATISTICS)
    own = 1 - shrinkage.pooled - shrinkage.scale
    covariances = own * scatter / n[:, None, None] + shrinkage.pooled * pooled + shrinkage.scale * ridge
    factors = np.linalg.cholesky(covariances)
    log_volume = np.log(np.diagonal(factors, axis1=1, axis2=2)).sum(axis=1)
    return Discriminant(means, np.linalg.inv(factors), np.log(n / n.sum()) - log_volume)


def with_score(measured: DataFrame, model: Discriminant | None) -> DataFrame:
    """Adds `score` to rows that hold `statistics`."""
    if model is None:
        return measured.withColumn("score", F.lit(0.5))

    @F.arrow_udf("double")
    def score(statistics: pa.Array) -> pa.Array:
        return pa.array(model.score(statistics.flatten().to_numpy(zero_copy_only=False).reshape(len(statistics), -1)))

    return measured.withColumn("score", score("statistics"))


def measure(docs: DataFrame) -> DataFrame:
    """doc_id and statistics of every document."""
    return docs.select("doc_id", statistics(whole(F.col("text"))).alias("statistics"))

"""Toxicity scores from a chain of linear classifiers.

The categories are predicted one after the other. Each classifier sees which words
a text has and the probabilities that the earlier ones gave, so it can use how
categories go together. If a later classifier were trained on what earlier ones say
about their own training rows, it would trust them too much; so those probabilities
come from models that were fitted without the row (out-of-fold predictions). The
same predictions set each category's threshold.

Training takes a bounded sample of the labelled rows. Scoring reads every text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.common import staged, text_of

#: Labelled rows that the chain is fitted on, at most: those whose ids hash lowest.
TRAINING_ROWS = 20_000
#: Words with a weight: the most frequent ones that occur in at least so many training texts.
VOCABULARY = 2**15
MIN_TEXTS = 5
FOLDS = 3
#: Strength of the L1 penalty, which leaves most words without a weight.
PENALTY = 0.0002
ITERATIONS = 30


@dataclass
class Link:
    """One category's classifier and the probability from which it applies."""

    category: str
    model: LogisticRegressionModel | None  # none: every training label was the same
    always: float
    threshold: float


@dataclass
class ToxicityChain:
    words: CountVectorizerModel
    links: list[Link]


def _with_words(df: DataFrame, text: str) -> DataFrame:
    """Column ``words``: the distinct words of the whole text in lower case, and how they begin.

    Beginnings of four and five letters stand for all forms of a word.
    """
    words = F.array_distinct(F.split(F.lower(text_of(text)), r"[^\p{L}]+"))
    begins = [
        F.transform(F.filter("words", lambda w, n=n: F.char_length(w) > n), lambda w, n=n: F.concat(F.left(w, F.lit(n)), F.lit("*")))
        for n in (4, 5)
    ]
    return df.withColumn("words", words).withColumn("words", F.array_distinct(F.concat("words", *begins)))


def _inputs(df: DataFrame, earlier: list[str]) -> DataFrame:
    """Column ``inputs``: the words' vector, then the earlier categories' probabilities."""
    return VectorAssembler(inputCols=["features", *earlier], outputCol="inputs").transform(df)


def _predict(df: DataFrame, link: Link, earlier: list[str], out: str) -> DataFrame:
    if link.model is None:
        return df.withColumn(out, F.lit(link.always))
    scored = link.model.transform(_inputs(df, earlier))
    return scored.withColumn(out, vector_to_array("probability")[1]).drop("inputs", "rawPrediction", "probability", "prediction")


def _fit(df: DataFrame, category: str, earlier: list[str]) -> Link:
    rows = df.where(F.col(category).isNotNull())
    positive, total = rows.agg(F.sum(category), F.count("*")).first()
    if not positive or positive == total:
        return Link(category, None, float(bool(positive)), 0.5)
    learner = LogisticRegression(
        featuresCol="inputs", labelCol=category, regParam=PENALTY, elasticNetParam=1.0, maxIter=ITERATIONS, standardization=False
    )
    return Link(category, learner.fit(_inputs(rows, earlier)), 0.0, 0.5)


def _best_threshold(df: DataFrame, category: str, score: str) -> float:
    """The probability with the highest F1 on out-of-fold predictions."""
    rows = np.array(df.where(F.col(category).isNotNull()).select(score, category).collect(), dtype=float)  # bounded sample
    if not len(rows) or not rows[:, 1].any():
        return 0.5
    rows = rows[np.argsort(-rows[:, 0], kind="stable")]
    hits = np.cumsum(rows[:, 1])
    f1 = 2 * hits / (np.arange(1, len(rows) + 1) + hits[-1])
    f1[:-1][rows[1:, 0] == rows[:-1, 0]] = 0  # equal scores fall on the same side
    best = int(np.argmax(f1))
    after = rows[best + 1, 0] if best + 1 < len(rows) else 0.0
    return float((rows[best, 0] + after) / 2)


def fit_chain(
    docs: DataFrame, labels: DataFrame, categories: list[str], text: str = "text", rows: int = TRAINING_ROWS
) -> ToxicityChain:
    """Fit one classifier per 0/1 column of ``labels``, in the order given. Null labels are left out.

    ``labels`` belongs to ``docs`` by ``doc_id``.
    """
    chosen = (
        labels.select("doc_id", *(F.col(c).cast("double").alias(f"y{i}") for i, c in enumerate(categories)))
        .where("doc_id is not null")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    texts = docs.select("doc_id", F.col(text).alias("text")).join(F.broadcast(chosen), "doc_id")
    sample = staged(_with_words(texts, "text").drop("text"), "toxicity-sample")
    vectorizer = CountVectorizer(inputCol="words", outputCol="features", vocabSize=VOCABULARY, minDF=MIN_TEXTS, binary=True)
    words = vectorizer.fit(sample if sample.head(1) else sample.sparkSession.createDataFrame([([""],)], "words array<string>"))
    train = staged(
        words.transform(sample).drop("words").withColumn("fold", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(FOLDS))), "toxicity-folds"
    )
    links: list[Link] = []
    earlier: list[str] = []
    for i, category in enumerate(categories):
        y, p = f"y{i}", f"p{i}"
        link = _fit(train, y, earlier)
        parts = [
            _predict(train.where(F.col("fold") == k), _fit(train.where(F.col("fold") != k), y, earlier), earlier, p)
            for k in range(FOLDS)
        ]
        train = staged(reduce(DataFrame.unionByName, parts), "toxicity-folds")
        links.append(Link(category, link.model, link.always, _best_threshold(train, y, p)))
        earlier = [*earlier, p]
    return ToxicityChain(words, links)


def score_toxicity(docs: DataFrame, chain: ToxicityChain, text: str = "text") -> DataFrame:
    """Columns ``doc`` (the input row), and per category its probability and ``is_<category>``.

    Null and empty texts are scored by the classifiers' intercepts alone.
    """
    df = docs.select(F.struct("*").alias("doc"))
    df = chain.words.transform(_with_words(df, f"doc.{text}")).drop("words")
    earlier: list[str] = []
    for i, link in enumerate(chain.links):
        df = _predict(df, link, earlier, f"p{i}")
        earlier = [*earlier, f"p{i}"]
    return df.select(
        "doc",
        *(F.col(f"p{i}").alias(link.category) for i, link in enumerate(chain.links)),
        *((F.col(f"p{i}") >= link.threshold).alias(f"is_{link.category}") for i, link in enumerate(chain.links)),
    )

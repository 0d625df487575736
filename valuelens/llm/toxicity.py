"""Toxicity of documents, by a chain of linear classifiers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, Normalizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuelens.llm.common import text_or_empty, written

NOT_LETTER = r"[^\p{L}]+"
STEM_LETTERS = (5, 7)
#: The examples are few, so a few tasks fit them fastest.
FIT_TASKS = 4


class TooFewLabels(ValueError):
    """A category lacks labelled documents of one class, so nothing can be learnt."""


@dataclass(frozen=True)
class ChainRules:
    """How the chain is fitted."""

    #: At most this many labelled documents are used for fitting, chosen by a hash of their id.
    max_examples: int = 20_000
    #: Stems that the models see: this many of the commonest, and as many that best tell a label's documents from the rest.
    vocabulary: int = 1_000
    #: A stem must occur in this many of the examples.
    min_documents: int = 10
    folds: int = 3
    regularisation: float = 0.002
    iterations: int = 30


@dataclass(frozen=True)
class ToxicityChain:
    """Fitted classifiers, one for each category in order.

    Each sees how frequent the known stems are in a text, and the earlier categories' probabilities.
    """

    categories: tuple[str, ...]
    stems: CountVectorizerModel
    models: tuple[LogisticRegressionModel, ...]

    def score(self, docs: DataFrame) -> DataFrame:
        """``doc_id`` and ``p_<category>`` for every row of ``docs(doc_id, text)``. Null and empty texts have no words."""
        rows = _rates(self.stems, _stems(docs.select("doc_id", "text")))
        for i, (category, model) in enumerate(zip(self.categories, self.models)):
            rows = _predicted(model, _inputs(rows, self.categories[:i]), category)
        return rows.select("doc_id", *(f"p_{c}" for c in self.categories))


def fit_toxicity_chain(docs: DataFrame, labels: DataFrame, categories: tuple[str, ...],
                       rules: ChainRules = ChainRules()) -> ToxicityChain:
    """Fit the chain on ``docs(doc_id, text)`` and ``labels(doc_id, <category> 0/1, ...)``.

    A later model is trained on the earlier categories' out-of-fold
    probabilities: each comes from a model that has not seen the document, as
    will be the case when new documents are scored. Rows with a null label are left
    out. With no labelled rows, or only one class in a category, it raises :class:`TooFewLabels`.
    """
    picked = (labels.select("doc_id", *(F.col(c).cast("double") for c in categories)).dropna().dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rules.max_examples))
    examples = _stems(docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")).drop("text")
    examples = written(examples, "toxicity_examples").coalesce(FIT_TASKS)
    classes = examples.agg(*(F.count_distinct(c).alias(c) for c in categories)).first()
    if any(classes[c] < 2 for c in categories):
        raise TooFewLabels(f"each of {categories} needs labelled documents of both classes")
    stems = CountVectorizerModel.from_vocabulary(_vocabulary(examples, categories, rules), "stems", "counts")
    fold = F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(rules.folds))
    rows = _rates(stems, examples).withColumn("fold", fold).select("fold", "rates", *categories)
    models = []
    for i, category in enumerate(categories):
        rows = written(_inputs(rows, categories[:i]), "toxicity_inputs").coalesce(FIT_TASKS)
        fit = LogisticRegression(featuresCol="inputs", labelCol=category, regParam=rules.regularisation,
                                 maxIter=rules.iterations).fit
        models.append(fit(rows))
        if i + 1 < len(categories):
            parts = [_predicted(fit(rows.where(F.col("fold") != k)), rows.where(F.col("fold") == k), category)
                     for k in range(rules.folds)]
            rows = parts[0]
            for part in parts[1:]:
                rows = rows.unionByName(part)
    return ToxicityChain(tuple(categories), stems, tuple(models))


def _stems(docs: DataFrame) -> DataFrame:
    """Adds ``stems``: the first letters of every word, for each of :data:`STEM_LETTERS`; inflected and compound words share them."""
    words = F.split(F.lower(text_or_empty("text")), NOT_LETTER)
    stems = F.concat(*(F.transform("words", lambda w, n=n: F.substring(w, 1, n)) for n in STEM_LETTERS))
    return docs.withColumn("words", words).withColumn("stems", stems).drop("words")


def _rates(stems: CountVectorizerModel, rows: DataFrame) -> DataFrame:
    """Adds ``rates``: each known stem's share of all known stems in the text."""
    return Normalizer(p=1.0, inputCol="counts", outputCol="rates").transform(stems.transform(rows)).drop("counts", "stems")


def _vocabulary(examples: DataFrame, categories: tuple[str, ...], rules: ChainRules) -> list[str]:
    """The commonest stems, and those with the largest chi-squared statistic for any category."""
    total = examples.agg(F.count("*").alias("n"), *(F.sum(c).alias(c) for c in categories)).first()
    seen = (examples.select(F.explode(F.array_distinct("stems")).alias("stem"), *categories).where("stem != ''")
            .groupBy("stem").agg(F.count("*").alias("n"), *(F.sum(c).alias(c) for c in categories))
            .where(F.col("n") >= min(rules.min_documents, max(1, total["n"] // 50))))
    scores = [F.lit(0.0)]
    for c in categories:
        share = total[c] / total["n"]
        expected = F.col("n") * share
        scores.append((F.col(c) - expected) ** 2 / (expected * (1 - share)))
    seen = written(seen.select("stem", "n", F.greatest(*scores).alias("score")), "toxicity_stems")
    best = [seen.orderBy(F.desc(by), "stem").limit(rules.vocabulary).collect() for by in ("n", "score")]
    return sorted({r["stem"] for rows in best for r in rows}) or [""]


def _inputs(rows: DataFrame, earlier: tuple[str, ...]) -> DataFrame:
    columns = ["rates", *(f"p_{c}" for c in earlier)]
    return VectorAssembler(inputCols=columns, outputCol="inputs").transform(rows.drop("inputs"))


def _predicted(model: LogisticRegressionModel, rows: DataFrame, category: str) -> DataFrame:
    scored = model.transform(rows).withColumn(f"p_{category}", vector_to_array("probability")[1])
    return scored.drop("rawPrediction", "probability", "prediction")

"""Score text quality with a sparse ensemble of rules.

Shallow trees are grown on text statistics.  Every path from a root is a rule:
a conjunction of comparisons.  A logistic regression with an L1 penalty gives
most rules no weight; the rest become one Spark column expression, so scoring
needs neither the trees nor a model library.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refundline.llm.labels import held_out, training_rows
from refundline.operators.lineage import materialize
from refundline.sources.tables import read_table

STATISTICS = ("n_words", "word_length", "distinct_share", "repeat_share", "upper_share", "digit_share",
              "mark_share", "symbol_share", "line_words")
TREES, DEPTH = 12, 3
L1_PENALTY = 0.001
# A document is kept when its score is at least this.
KEEP_SCORE = 0.3

_UPPER, _DIGITS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789"
_MARKS, _SYMBOLS = b".,;:!?'\"()-", b"#$%&*+/<=>@[\\]^_`{|}~"


def _share(text: bytes, chars: bytes) -> float:
    return 1 - len(text.translate(None, chars)) / len(text)


def text_statistics(text: str | None) -> tuple[float, ...]:
    """The statistics of one whole text, in the order of ``STATISTICS``; all 0 without words."""
    data = (text or "").encode()
    words = data.split()
    if not words:
        return (0.0,) * len(STATISTICS)
    n = len(words)
    return (
        float(n),
        sum(map(len, words)) / n,
        len(set(words)) / n,
        sum(map(operator.eq, words, islice(words, 1, None))) / n,
        *(_share(data, chars) for chars in (_UPPER, _DIGITS, _MARKS, _SYMBOLS)),
        n / (data.count(b"\n") + 1),
    )


@F.arrow_udf(T.StructType([T.StructField(name, T.DoubleType()) for name in STATISTICS]))
def statistics(texts: pa.Array) -> pa.Array:
    columns = zip(*(text_statistics(t.as_py()) for t in texts))
    return pa.StructArray.from_arrays([pa.array(c, pa.float64()) for c in columns], list(STATISTICS))


@dataclass(frozen=True)
class Rule:
    """Comparisons (statistic, "<=" or ">", threshold) that must all hold."""

    conditions: tuple[tuple[str, str, float], ...]

    def column(self) -> Column:
        holds = F.lit(True)
        for name, sign, threshold in self.conditions:
            holds &= F.col(name) <= threshold if sign == "<=" else F.col(name) > threshold
        return holds.cast("double")


def tree_rules(node, path: tuple = ()) -> list[Rule]:
    """The rules of all nodes below the root of a fitted Spark tree."""
    found = [Rule(path)] if path else []
    if node.subtreeDepth():
        split = node.split()
        name, threshold = STATISTICS[split.featureIndex()], split.threshold()
        found += tree_rules(node.leftChild(), (*path, (name, "<=", threshold)))
        found += tree_rules(node.rightChild(), (*path, (name, ">", threshold)))
    return found


@dataclass(frozen=True)
class RuleEnsemble:
    intercept: float
    weights: dict[Rule, float]

    def score(self) -> Column:
        """Probability of label 1, from columns named as in ``STATISTICS``."""
        total = F.lit(self.intercept)
        for rule, weight in self.weights.items():
            total += rule.column() * weight
        return 1 / (1 + F.exp(-total))


def fit_rules(rows: DataFrame, seed: int = 7) -> RuleEnsemble:
    """Learn the ensemble from rows with a label (0 or 1) and the statistics.

    Without rows every score is 0.5; if all rows share one label, it is that label's.
    """
    shares = rows.agg(F.count(F.lit(1)), F.avg("label")).first()
    if not shares[0] or shares[1] in (0.0, 1.0):
        return RuleEnsemble({None: 0.0, 0.0: -10.0, 1.0: 10.0}[shares[1]], {})
    vectors = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(rows)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=seed, featureSubsetStrategy="onethird").fit(vectors)
    rules = list(dict.fromkeys(r for tree in forest.trees for r in tree_rules(tree._call_java("rootNode"))))
    if not rules:
        return RuleEnsemble(0.0, {})
    held = rows.select("label", *[r.column().alias(f"rule{i}") for i, r in enumerate(rules)])
    vectors = VectorAssembler(inputCols=[f"rule{i}" for i in range(len(rules))], outputCol="features").transform(held)
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=L1_PENALTY, maxIter=60).fit(vectors)
    weights = {r: float(w) for r, w in zip(rules, lasso.coefficients.toArray()) if w}
    return RuleEnsemble(float(lasso.intercept), weights)


def with_statistics(documents: DataFrame) -> DataFrame:
    return documents.select("doc_id", statistics("text").alias("_s")).select("doc_id", "_s.*")


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; those held out were never learned from."""
    measured = materialize(with_statistics(read_table(spark, tables_dir, "documents")))
    model = fit_rules(materialize(training_rows(measured, read_table(spark, tables_dir, "labels"), "quality")))
    return measured.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), model.score().alias("score"),
    ).withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int"))


def keep_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose quality score reaches ``KEEP_SCORE``, in their own columns."""
    measured = with_statistics(documents)
    model = fit_rules(materialize(training_rows(measured, labels, "quality")))
    scored = documents.select(F.struct("*").alias("_row"), statistics("text").alias("_s")).select("_row", "_s.*")
    return scored.filter(model.score() >= KEEP_SCORE).select("_row.*")

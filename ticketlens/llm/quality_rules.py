"""Text quality by a sparse rule ensemble, compiled into column expressions.

Shallow trees over text statistics propose conjunctions of thresholds; a lasso
logistic regression keeps the few that carry weight. The kept rules become one
Spark expression, so scoring runs inside the scan without Python or a model file.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.sources.store import stored
from ticketlens.workspace import fresh_dir

# Labels used for fitting, at most; a hash of the id picks them.
MAX_TRAINING_ROWS = 20_000
TREES = 24
TREE_DEPTH = 3
PENALTY = 0.002

_STATS = ("chars", "words", "word_length", "symbols", "capitals", "digits", "distinct_words", "distinct_lines", "sentence_marks")


def _once(docs: DataFrame, *columns: Column) -> DataFrame:
    """Selects the columns behind a generator, so that later uses do not compute them again."""
    return docs.select(F.inline(F.array(F.struct(*columns))))


def _statistics(text: Column, words: Column, lines: Column) -> Column:
    """A struct of shape statistics of the whole text; shares are per character or word."""
    chars, n = F.length(text), F.size(words)

    def share(part: Column, whole: Column) -> Column:
        return F.coalesce(F.try_divide(part, whole), F.lit(0.0))

    def of(pattern: str) -> Column:
        return chars - F.length(F.regexp_replace(text, pattern, ""))

    return F.struct(
        chars.cast("double").alias("chars"),
        n.cast("double").alias("words"),
        share(chars, n).alias("word_length"),
        share(of(r"[#$%&*+/<=>@\\^_|~{}\[\]]+"), chars).alias("symbols"),
        share(of(r"\p{Lu}+"), chars).alias("capitals"),
        share(of(r"[0-9]+"), chars).alias("digits"),
        share(F.size(F.array_distinct(words)), n).alias("distinct_words"),
        share(F.size(F.array_distinct(lines)), F.size(lines)).alias("distinct_lines"),
        share(of(r"[!?.]+"), n).alias("sentence_marks"),
    )


def with_statistics(docs: DataFrame, text_col: str, *keep: str) -> DataFrame:
    """The kept columns and their text's statistics as ``stats``; null texts count as empty."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    kept = F.struct(*[F.col(c) for c in keep]).alias("kept")
    parts = _once(docs, kept, text.alias("text"), F.split(F.trim(F.translate(text, "\t\n\x0b\x0c\r", "     ")), " +").alias("words"), F.split(text, "\n").alias("lines"))
    words = F.when(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.col("words")).otherwise(F.array().cast("array<string>"))
    parts = _once(parts, F.col("kept"), F.col("text"), words.alias("words"), F.col("lines"))
    return _once(parts, F.col("kept"), _statistics(F.col("text"), F.col("words"), F.col("lines")).alias("stats")).select("kept.*", "stats")


@dataclass
class RuleEnsemble:
    """Weighted conjunctions of (statistic, is above, threshold)."""

    intercept: float
    rules: list[tuple[float, tuple[tuple[str, bool, float], ...]]] = field(default_factory=list)

    def score(self, stats: Column) -> Column:
        """Probability of good quality as one column expression."""
        total = F.lit(self.intercept)
        for weight, rule in self.rules:
            total = total + F.when(_condition(stats, rule), F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


def _condition(stats: Column, rule: tuple[tuple[str, bool, float], ...]) -> Column:
    tests = [stats[name] > cut if above else stats[name] <= cut for name, above, cut in rule]
    condition = tests[0]
    for test in tests[1:]:
        condition = condition & test
    return condition


def _paths(node, path: tuple = ()) -> list[tuple]:
    """Every path from the root to a node of one tree, as a rule."""
    found = [path] if path else []
    if node.subtreeDepth() > 0:
        split = node.split()
        name, cut = _STATS[split.featureIndex()], float(split.threshold())
        found += _paths(node.leftChild(), (*path, (name, False, cut)))
        found += _paths(node.rightChild(), (*path, (name, True, cut)))
    return found


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(text, label) of the documents behind at most MAX_TRAINING_ROWS labels.

    The bound holds before the join, so the labels can be broadcast and no text is
    shuffled. Of several labels of one document the lowest counts.
    """
    named = labels.where(F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).alias("labelled_id")).agg(F.min(label_col).alias("label"))
    picked = named.orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(MAX_TRAINING_ROWS)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.join(F.broadcast(picked), F.col("id") == F.col("labelled_id")).select("text", "label")


def fit_rules(spark: SparkSession, labelled: DataFrame) -> RuleEnsemble:
    """Learns the ensemble from rows of text and a 0/1 label.

    Without two different labels the score is the constant share of good rows (one
    half without any).
    """
    sample = labelled.select("text", F.col("label").cast("double").alias("label")).where("label in (0, 1)")
    train = stored(spark, with_statistics(sample, "text", "label"), f"{fresh_dir(spark, 'quality')}/train")
    good, rows_used = train.agg(F.coalesce(F.sum("label"), F.lit(0.0)), F.count("*")).first()
    if good in (0, rows_used):
        share = (good + 0.5) / (rows_used + 1)
        return RuleEnsemble(math.log(share / (1 - share)))
    flat = train.select("label", "stats", *[F.col(f"stats.{s}").alias(s) for s in _STATS])
    vectors = VectorAssembler(inputCols=list(_STATS), outputCol="features").transform(flat)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=TREE_DEPTH, seed=5, subsamplingRate=0.7, featureSubsetStrategy="onethird").fit(vectors)
    rules = sorted({path for tree in forest.trees for path in _paths(tree._java_obj.rootNode())})
    if not rules:
        share = good / rows_used
        return RuleEnsemble(math.log(share / (1 - share)))
    holds = F.array(*[_condition(F.col("stats"), rule).cast("double") for rule in rules])
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, standardization=False, maxIter=60)
    model = lasso.fit(train.select("label", array_to_vector(holds).alias("features")).coalesce(2).cache())
    weights = zip(model.coefficients.toArray().tolist(), rules)
    return RuleEnsemble(float(model.intercept), [(w, r) for w, r in weights if abs(w) > 1e-6])


def score_quality(docs: DataFrame, rules: RuleEnsemble, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id and score (0 to 1, higher is better) of every row; null texts count as empty."""
    stats = with_statistics(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "text", "id")
    return stats.select(F.col("id").alias(id_col), rules.score(F.col("stats")).alias("score"))

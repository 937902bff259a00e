"""A quality classifier made of rules over text statistics.

Shallow trees are grown on labelled examples. Every path from a root to a node is a rule:
a conjunction of comparisons. A logistic regression with an L1 penalty weighs the rules
and drops most of them. What is left is compiled into one Spark column, so scoring is a
plain expression over the statistics.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.llm.graphs import saved
from ridelens.llm.repeats import per_text
from ridelens.llm.text_blocks import TextBlock, mix, text_blocks

#: All are shares of a text's words or bytes, but for the first three.
STATISTICS = (
    "log_words", "word_length", "words_per_line", "distinct_words", "repeated_next_words", "long_words",
    "upper_case", "digits", "symbols", "sentence_marks", "non_ascii", "symbol_words",
)


def _statistics(block: TextBlock) -> np.ndarray:
    words, data = block.words, block.data
    n = words.counts()
    text = np.repeat(np.arange(len(block)), n)
    length = words.ends - words.starts
    _, distinct = np.unique(mix(words.hashes + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)
    again = np.append(False, (words.hashes[1:] == words.hashes[:-1]) & (text[1:] == text[:-1]))[: len(text)]
    upper, digit = (data >= 65) & (data <= 90), (data >= 48) & (data <= 57)
    letter = upper | (data >= 97) & (data <= 122) | (data >= 128)
    mark = np.isin(data, np.frombuffer(b".,;:?'\"-", np.uint8))
    symbol = (data > 32) & ~letter & ~digit & ~mark
    letters = np.append(0, np.cumsum(letter | digit))
    empty = letters[words.ends] == letters[words.starts]
    some, size = np.maximum(n, 1), np.maximum(np.diff(block.offsets), 1)
    return np.column_stack(
        [
            np.log1p(n),
            per_text(data > 32, block.offsets) / some,
            n / (1 + per_text(data == 10, block.offsets)),
            np.bincount(text[distinct], minlength=len(n)) / some,
            *(per_text(x, words.first) / some for x in (again, length > 15)),
            *(per_text(x, block.offsets) / size for x in (upper, digit, symbol, mark, data >= 128)),
            per_text(empty, words.first) / some,
        ]
    )


def text_statistics(documents: DataFrame, *, text_column: str = "text", carry: list[str] | None = None) -> DataFrame:
    """The statistics of every whole text, beside ``record``: a struct of the columns in ``carry`` (default: all).

    Null and empty texts have 0 for all of them.
    """
    kept = [F.col(f"`{c}`") for c in (carry if carry is not None else documents.columns)]
    rows = documents.select(F.col(text_column).alias("text"), F.struct(*kept).alias("record"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end, block in text_blocks(batch, "text"):
                columns = dict(zip(STATISTICS, _statistics(block).T, strict=True))
                yield pa.record_batch({"record": batch.column("record").slice(start, end - start), **columns})

    schema = f"record {rows.schema['record'].dataType.simpleString()}, " + ", ".join(f"{s} double" for s in STATISTICS)
    return rows.mapInArrow(measure, schema)


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; each rule is a SQL condition over the statistics."""

    intercept: float
    rules: tuple[tuple[str, float], ...]

    def score(self) -> Column:
        """Probability of label 1, from 0 to 1."""
        total = F.lit(self.intercept)
        for rule, weight in self.rules:
            total = total + F.when(F.expr(rule), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def tree_rules(description: str) -> set[str]:
    """All paths from a root to a node in the text Spark gives for a tree ensemble."""
    rules, path = set(), []
    for line in description.splitlines():
        if found := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) ([-\d.Ee]+)\)", line):
            indent, feature, sign, value = found.groups()
            path = [step for step in path if step[0] < len(indent)]
            path.append((len(indent), f"{STATISTICS[int(feature)]} {sign} {value}D"))
            rules.add(" and ".join(sorted({step[1] for step in path})))
        elif "Tree" in line:
            path = []
    return rules


def fit_rules(examples: DataFrame, *, trees: int = 20, depth: int = 3, penalty: float = 0.002, seed: int = 11) -> RuleModel:
    """Fit on rows of statistics with an integer ``label`` of 0 or 1.

    Without examples of both labels there is nothing to tell apart: the score is then 1
    if only label 1 occurs, 0 if only label 0 does, and 0.5 without examples.
    """
    examples = saved(examples.select(F.col("label").cast("double").alias("label"), *STATISTICS))
    labels = {r[0] for r in examples.select("label").distinct().collect()}
    if len(labels) < 2:
        return RuleModel({0.0: -40.0, 1.0: 40.0}.get(next(iter(labels), None), 0.0), ())
    vectors = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(examples)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, minInstancesPerNode=3).fit(vectors)
    rules = sorted(tree_rules(forest.toDebugString))
    if not rules:
        return RuleModel(0.0, ())
    held = examples.select("label", F.array(*[F.expr(r).cast("double") for r in rules]).alias("rules"))
    held = saved(held.select("label", array_to_vector("rules").alias("features")))
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60, standardization=False).fit(held)
    weights = zip(rules, lasso.coefficients.toArray().tolist(), strict=True)
    return RuleModel(float(lasso.intercept), tuple((r, w) for r, w in weights if w))


def labelled_examples(
    documents: DataFrame, labels: DataFrame, *, most: int = 20_000, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Statistics of labelled documents: ``label`` of 0 or 1, for ``fit_rules``.

    ``labels`` has the id and ``label``. Rows without either are left out; an id with both labels
    counts as 0. At most ``most`` ids are used, those with the least hashes; beyond some
    thousand examples, more do not change which rules are found.
    """
    known = labels.where("label in (0, 1)").groupBy(id_column).agg(F.min("label").alias("label")).where(F.col(id_column).isNotNull())
    known = known.orderBy(F.xxhash64(id_column), id_column).limit(most)
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return text_statistics(texts.join(F.broadcast(known.withColumnRenamed(id_column, "id")), "id"), carry=["label"]).select("record.label", *STATISTICS)


def quality_scores(documents: DataFrame, model: RuleModel, *, text_column: str = "text", carry: list[str] | None = None) -> DataFrame:
    """``record`` (as in ``text_statistics``) and ``score`` of every document, from its whole text alone."""
    return text_statistics(documents, text_column=text_column, carry=carry).select("record", model.score().alias("score"))

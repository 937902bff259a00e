"""The rule classifier on made-up prose and junk, by accuracy on rows it never saw."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from ridelens.llm.quality_rules import STATISTICS, RuleModel, fit_rules, labelled_examples, quality_scores, text_statistics, tree_rules
from tests.llm.rows import ODD_TEXTS, frame, prose


def examples(count=240):
    rng, rows, labels = random.Random(8), [], []
    for i in range(count):
        text = prose(rng, rng.randrange(20, 200))
        good = i % 3 > 0
        if not good:  # made-up junk: one word again and again, or shouting
            text = f"{text.split()[0]} " * 40 if i % 2 else text.upper().replace(" ", "!! ")
        rows.append((i, text))
        labels.append((i, int(good)))
    return rows, labels


def test_tells_junk_from_prose_it_never_saw(spark):
    rows, labels = examples()
    texts = frame(spark, rows + [(None, t) for t in ODD_TEXTS])
    known = spark.createDataFrame([x for x in labels if x[0] % 4] + [(None, 1), (1, None), (99999, 0)], "doc_id long, label int")
    model = fit_rules(labelled_examples(texts, known))
    assert model.rules
    got = quality_scores(texts, model, carry=["doc_id"]).select("record.doc_id", "score").collect()
    assert len(got) == len(rows) + len(ODD_TEXTS) and all(0 <= r.score <= 1 for r in got)
    truth = dict(labels)
    unseen = [(r.score >= 0.5) == bool(truth[r.doc_id]) for r in got if r.doc_id is not None and r.doc_id % 4 == 0]
    assert sum(unseen) / len(unseen) > 0.95


def test_without_labels_of_both_kinds(spark):
    texts = frame(spark, [(1, "some words"), (2, "more words")])
    for labels, score in (([], 0.5), ([(1, 1)], 1.0), ([(2, 0)], 0.0)):
        model = fit_rules(labelled_examples(texts, spark.createDataFrame(labels, "doc_id long, label int")))
        assert [round(r.score, 6) for r in quality_scores(texts, model).collect()] == [score] * 2


def test_statistics_of_texts(spark):
    table = frame(spark, [(1, "Ab ab ab, 12 !!\nx"), (2, None), (3, "")]).withColumn("digits", F.lit("a clashing name"))
    got = {r.record.doc_id: r for r in text_statistics(table).collect()}
    one = got[1]
    assert (one.distinct_words, one.repeated_next_words, one.symbol_words) == (1.0, 0.0, 1 / 6)
    assert (one.digits, one.upper_case, one.words_per_line) == (2 / 17, 1 / 17, 3.0)
    assert all(got[i][name] == 0 for i in (2, 3) for name in STATISTICS)


def test_rules_follow_the_paths_of_a_tree():
    text = """Tree 0 (weight 1.0):
    If (feature 0 <= 1.5)
     If (feature 6 > 0.25)
      Predict: 0.0
     Else (feature 6 <= 0.25)
      Predict: 1.0
    Else (feature 0 > 1.5)
     Predict: 1.0"""
    low, high = "log_words <= 1.5D", "log_words > 1.5D"
    assert tree_rules(text) == {low, high, f"{low} and upper_case > 0.25D", f"{low} and upper_case <= 0.25D"}
    assert RuleModel(0.0, ()).rules == ()

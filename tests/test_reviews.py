"""Review text jobs against SQL, plus edge cases of tokens, stop words and vocabularies."""

from __future__ import annotations

import pytest
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import functions as F

from ridelens import jobs
from ridelens.functions import ENGLISH_STOP_WORDS, remove_stop_words, tokenize
from ridelens.operators.text_mining import top_terms
from ridelens.plans import reviews as rv
from tests.sql_check import assert_same, duckdb_result

CASES = [
    (jobs.review_tokens, rv.REVIEW_TOKENS_SQL),
    (jobs.review_tokens_without_stop_words, rv.REVIEW_TOKENS_WITHOUT_STOP_WORDS_SQL),
    (jobs.review_token_preview, rv.REVIEW_TOKEN_PREVIEW_SQL),
    (jobs.top_review_terms, rv.TOP_REVIEW_TERMS_SQL),
    (jobs.review_term_counts, rv.REVIEW_TERM_COUNTS_SQL),
    (jobs.keyword_rating_effect, rv.KEYWORD_RATING_EFFECT_SQL),
    (jobs.review_keyword_report, rv.REVIEW_KEYWORD_REPORT_SQL),
    (jobs.review_length_by_rating, rv.REVIEW_LENGTH_BY_RATING_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), data_dir, sql)


def test_stop_words_equal_spark_defaults():
    assert list(ENGLISH_STOP_WORDS) == list(StopWordsRemover.loadDefaultStopWords("english"))


def test_tokenize_edge_cases(spark):
    df = spark.createDataFrame([("Don't  STOP, café a_b 42!",), (None,), ("   ",)], "t string")
    got = [r.tok for r in df.select(tokenize("t").alias("tok")).collect()]
    assert got == [["don", "t", "stop", "caf", "a_b", "42"], [], []]


def test_stop_words_keep_order_and_repeats(spark):
    df = spark.createDataFrame([(["not", "clean", "clean"],)], "t array<string>")
    assert df.select(remove_stop_words("t").alias("f")).first().f == ["clean", "clean"]


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_top_terms_ties_do_not_depend_on_partitioning(spark, parts):
    df = spark.createDataFrame([(["z", "z", "z", "c"],), (["b", "a", "q"],), (["q", "d"],)], "t array<string>")
    got = [r.term for r in top_terms(df.repartition(parts), "t", 4).orderBy("term_index").collect()]
    assert got == ["z", "q", "a", "b"]


def test_keyword_report_stop_word_has_only_false_group(spark, sf001):
    out = jobs.review_keyword_report(spark, sf001)
    stop = out.where(F.col("term").isin(list(ENGLISH_STOP_WORDS)))
    assert stop.count() > 0
    assert stop.where("contains_word").count() == 0


def test_approx_top_terms_within_error(spark, sf001):
    exact = duckdb_result(sf001, rv.TOP_REVIEW_TERMS_SQL.replace("LIMIT 10", ""))
    n = int(exact.occurrences.sum())
    truth = dict(zip(exact.term, exact.occurrences))
    tenth = sorted(truth.values(), reverse=True)[9]
    got = {r.term: r.estimate for r in jobs.approx_top_review_terms(spark, sf001).collect()}
    assert len(got) <= 10
    for term, est in got.items():
        assert abs(est - truth[term]) <= 0.001 * n
        assert truth[term] >= tenth - 0.002 * n
    for term, c in truth.items():
        if c > tenth + 0.002 * n:
            assert term in got

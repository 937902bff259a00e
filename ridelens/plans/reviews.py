"""Review text analyses: tokens, vocabularies, term counts and keyword rating effects.

Reviews are mined as they are stored: every ride_reviews row counts, copies
included, and each is paired with the rating of its ride's current version
(a review of an unknown ride keeps a missing rating).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelens.functions.ratings import valid_rating
from ridelens.functions.stopwords import stop_words_sql_list
from ridelens.functions.text import char_length, remove_stop_words, tokenize
from ridelens.operators.text_mining import approx_top_terms, keyword_effect, term_counts, top_terms, vocabulary_array
from ridelens.operators.versions import CURRENT_RIDES_SQL, current_rides

# SQL pieces (DuckDB dialect) shared by the SQL texts below.
TOKENS_SQL = "regexp_extract_all(lower(review), '[A-Za-z0-9_]+')"
FILTERED_SQL = f"list_filter({TOKENS_SQL}, lambda x: NOT list_contains([{stop_words_sql_list()}], x))"


def review_tokens(reviews: DataFrame) -> DataFrame:
    """Every review row with its lower-case word tokens."""
    return reviews.select("ride_id", tokenize("review").alias("tokens"))


REVIEW_TOKENS_SQL = f"SELECT ride_id, {TOKENS_SQL} AS tokens FROM ride_reviews"


def review_tokens_without_stop_words(reviews: DataFrame) -> DataFrame:
    """Every review row with its tokens and the tokens left after removing stop words."""
    return review_tokens(reviews).withColumn("filtered", remove_stop_words("tokens"))


REVIEW_TOKENS_WITHOUT_STOP_WORDS_SQL = f"SELECT ride_id, {TOKENS_SQL} AS tokens, {FILTERED_SQL} AS filtered FROM ride_reviews"


def review_token_preview(reviews: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` reviews by (ride_id, review) with their tokens, ranked 1..n."""
    order = [F.col("ride_id").asc(), F.col("review").asc()]
    first = reviews.orderBy(*order).limit(n)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return first.select(rank.alias("rank"), "ride_id", "review", tokenize("review").alias("tokens"))


REVIEW_TOKEN_PREVIEW_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY ride_id, review) AS INT) AS rank, ride_id, review, {TOKENS_SQL} AS tokens
FROM ride_reviews ORDER BY ride_id, review LIMIT 5
"""


def top_review_terms(reviews: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent review terms after stop-word removal."""
    return top_terms(review_tokens_without_stop_words(reviews), "filtered", k)


def _top_terms_sql(tokens_sql: str) -> str:
    return f"""WITH t AS (SELECT unnest({tokens_sql}) AS term FROM ride_reviews),
c AS (SELECT term, count(*) AS occurrences FROM t GROUP BY term)
SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, term) - 1 AS INT) AS term_index, term,
       CAST(occurrences AS BIGINT) AS occurrences
FROM c ORDER BY occurrences DESC, term LIMIT 10"""


TOP_REVIEW_TERMS_SQL = _top_terms_sql(FILTERED_SQL)


def review_term_counts(reviews: DataFrame, k: int = 10) -> DataFrame:
    """Per review row, the count of each of the ``k`` most frequent terms (stop words kept)."""
    tokens = review_tokens(reviews)
    vocab = top_terms(tokens, "tokens", k).select("term_index", "term")
    return term_counts(tokens, "tokens", vocab, keep=["ride_id"])


REVIEW_TERM_COUNTS_SQL = f"""
WITH vocab AS ({_top_terms_sql(TOKENS_SQL)}),
r AS (SELECT ride_id, {TOKENS_SQL} AS tokens FROM ride_reviews)
SELECT r.ride_id, v.term_index, v.term, CAST(len(list_filter(r.tokens, lambda x: x = v.term)) AS BIGINT) AS count
FROM r JOIN vocab v ON list_contains(r.tokens, v.term)
"""


def _with_current_rating(per_ride: DataFrame, rides: DataFrame) -> DataFrame:
    """Rows by ``ride_id`` with the stored rating of the ride's current version (null when unknown)."""
    cur = current_rides(rides).select(F.col("id").alias("__id"), "star_rating")
    return per_ride.join(cur, per_ride["ride_id"] == cur["__id"], "left").drop("__id")


def keyword_rating_effect(
    reviews: DataFrame, rides: DataFrame, k: int = 10, vocabulary_from: str = "filtered"
) -> DataFrame:
    """Per top term and presence flag: count and mean of valid ratings of the reviews.

    The vocabulary is the ``k`` most frequent terms of ``vocabulary_from``
    (``filtered`` tokens by default, or all ``tokens``); presence is always
    tested against the filtered tokens, so a stop word in the vocabulary only
    ever has a ``false`` group.
    """
    tokens = review_tokens_without_stop_words(reviews)
    vocab = top_terms(tokens, vocabulary_from, k).select("term_index", "term")
    # Of each text only the vocabulary terms in it are left before rows meet the ratings.
    found = tokens.withColumn("__vocabulary", vocabulary_array(vocab))
    found = found.select("ride_id", F.array_intersect("__vocabulary.term", "filtered").alias("found"))
    counted = found.groupBy("ride_id", "found").agg(F.count(F.lit(1)).alias("copies"))
    rated = _with_current_rating(counted, rides)
    out = keyword_effect(rated, "found", vocab, valid_rating("star_rating"), weight="copies")
    return out.select("term", "term_index", "contains_word", "rating_count", "mean_rating")


def _keyword_sql(vocab_tokens_sql: str) -> str:
    # The "false" groups are the totals over all reviews minus the "true" groups.
    return (
        "WITH"
        + CURRENT_RIDES_SQL
        + f""",
vocab AS ({_top_terms_sql(vocab_tokens_sql)}),
r AS (SELECT {FILTERED_SQL} AS filtered,
             CASE WHEN c.star_rating BETWEEN 1 AND 5 THEN c.star_rating END AS rating
      FROM ride_reviews v LEFT JOIN current_rides c ON c.id = v.ride_id),
hit AS (SELECT v.term, v.term_index, count(*) AS reviews, count(r.rating) AS n, sum(r.rating) AS s
        FROM r JOIN vocab v ON list_contains(r.filtered, v.term) GROUP BY 1, 2),
tot AS (SELECT count(*) AS reviews, count(rating) AS n, sum(rating) AS s FROM r),
groups AS (
  SELECT term, term_index, true AS contains_word, reviews, n, s FROM hit
  UNION ALL
  SELECT v.term, v.term_index, false,
         (SELECT reviews FROM tot) - coalesce(h.reviews, 0),
         (SELECT n FROM tot) - coalesce(h.n, 0),
         (SELECT s FROM tot) - coalesce(h.s, 0)
  FROM vocab v LEFT JOIN hit h USING (term, term_index)
)
SELECT term, term_index, contains_word, CAST(n AS BIGINT) AS rating_count,
       CASE WHEN n > 0 THEN s / n END::DOUBLE AS mean_rating
FROM groups WHERE reviews > 0
"""
    )


KEYWORD_RATING_EFFECT_SQL = _keyword_sql(FILTERED_SQL)


def review_keyword_report(reviews: DataFrame, rides: DataFrame) -> DataFrame:
    """From raw reviews to keyword effects, with the vocabulary taken from all tokens.

    The most frequent terms of the unfiltered tokens include stop words; those
    terms can never be among a review's filtered tokens, so they show only a
    ``false`` group. ``keyword_rating_effect`` takes the vocabulary from the
    filtered tokens instead.
    """
    return keyword_rating_effect(reviews, rides, 10, vocabulary_from="tokens")


REVIEW_KEYWORD_REPORT_SQL = _keyword_sql(TOKENS_SQL)


def review_length_by_rating(reviews: DataFrame, rides: DataFrame) -> DataFrame:
    """Per stored star rating of the reviewed ride: reviews, mean tokens, mean and max characters."""
    chars = char_length("review").cast("bigint")
    per_ride = reviews.groupBy("ride_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.size(tokenize("review")).cast("bigint")).alias("tokens"),
        F.sum(chars).alias("chars"),
        F.max(chars).alias("longest"),
    )
    out = _with_current_rating(per_ride, rides).groupBy("star_rating").agg(
        F.sum("n").cast("bigint").alias("reviews"),
        F.sum("tokens").alias("__tokens"),
        F.sum("chars").alias("__chars"),
        F.max("longest").cast("int").alias("max_chars"),
    )
    return out.select(
        "star_rating",
        "reviews",
        (F.col("__tokens") / F.col("reviews")).alias("mean_tokens"),
        (F.col("__chars") / F.col("reviews")).alias("mean_chars"),
        "max_chars",
    )


REVIEW_LENGTH_BY_RATING_SQL = (
    "WITH"
    + CURRENT_RIDES_SQL
    + f"""
SELECT c.star_rating, CAST(count(*) AS BIGINT) AS reviews, avg(len({TOKENS_SQL})) AS mean_tokens,
       avg(length(review)) AS mean_chars, CAST(max(length(review)) AS INT) AS max_chars
FROM ride_reviews v LEFT JOIN current_rides c ON c.id = v.ride_id
GROUP BY 1
"""
)


def approx_top_review_terms(reviews: DataFrame, k: int = 10) -> DataFrame:
    """Estimated ``k`` most frequent filtered review terms, from one bounded-memory sketch pass."""
    return approx_top_terms(review_tokens_without_stop_words(reviews), "filtered", k)

"""Text-mining operators over token arrays: vocabularies, term counts, keyword effects.

A vocabulary is a top-k result (k terms), so it is bounded by k whatever the
data size. Operators that need it on every row pass it as a scalar subquery
(one small array computed once and inlined into the plan) and work with
higher-order array functions per row, instead of exploding and re-grouping
by a row identity or cross-joining rows with terms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def term_occurrences(df: DataFrame, tokens: str, weight: str | None = None) -> DataFrame:
    """Total occurrences of each term over all token arrays (map-side combined).

    With ``weight``, each row counts that many times (e.g. its number of copies).
    """
    w = F.lit(1).cast("bigint") if weight is None else F.col(weight).cast("bigint")
    exploded = df.select(F.explode(tokens).alias("term"), w.alias("__w"))
    return exploded.groupBy("term").agg(F.sum("__w").alias("occurrences"))


def top_terms(df: DataFrame, tokens: str, k: int = 10, weight: str | None = None) -> DataFrame:
    """The ``k`` terms with most occurrences, ties by term ascending, with ``term_index`` 0..k-1.

    The ordering and limit run as a top-k sort on each partition followed by a
    merge of at most ``k`` rows per partition; the index is then numbered over
    those ``k`` rows only.
    """
    counts = term_occurrences(df, tokens, weight)
    top = counts.orderBy(F.col("occurrences").desc(), F.col("term").asc()).limit(k)
    idx = F.row_number().over(Window.orderBy(F.col("occurrences").desc(), F.col("term").asc())) - 1
    return top.select(idx.cast("int").alias("term_index"), "term", "occurrences")


def vocabulary_array(vocab: DataFrame) -> Column:
    """A vocabulary table (``term_index``, ``term``) as one array column, sorted by index.

    Evaluated once as a scalar subquery; its size is the vocabulary size.
    """
    return vocab.select(F.array_sort(F.collect_list(F.struct("term_index", "term"))).alias("v")).scalar()


def term_counts(df: DataFrame, tokens: str, vocab: DataFrame, keep: list[str]) -> DataFrame:
    """One row per input row and vocabulary term present in its tokens, with the term's count.

    Rows keep the columns in ``keep``; copies of an input row give copies of
    its output rows. No shuffle: the vocabulary arrives as a scalar.
    """
    df = df.withColumn("__vocab", vocabulary_array(vocab))
    v = F.col("__vocab")
    toks = F.col(tokens)
    per_term = F.transform(
        v,
        lambda e: F.struct(
            e["term_index"].alias("term_index"),
            e["term"].alias("term"),
            F.size(F.filter(toks, lambda t: t == e["term"])).cast("bigint").alias("count"),
        ),
    )
    present = F.filter(per_term, lambda s: s["count"] > 0)
    return df.select(*keep, F.explode(present).alias("c")).select(*keep, "c.term_index", "c.term", "c.count")


def keyword_effect(
    df: DataFrame, membership_tokens: str, vocab: DataFrame, rating: Column, weight: str | None = None
) -> DataFrame:
    """Per vocabulary term and ``contains_word``: count and mean of valid ratings.

    ``contains_word`` tests the term against ``membership_tokens``. Each input
    row yields one row per vocabulary term inside its stage; the grouped
    aggregate then combines map-side down to at most two rows per term. With
    ``weight``, each row counts that many times.
    """
    df = df.withColumn("__vocab", vocabulary_array(vocab))
    v = F.col("__vocab")
    toks = F.col(membership_tokens)
    flags = F.transform(
        v,
        lambda e: F.struct(
            e["term"].alias("term"),
            e["term_index"].alias("term_index"),
            F.array_contains(toks, e["term"]).alias("contains_word"),
        ),
    )
    w = F.lit(1).cast("bigint") if weight is None else F.col(weight).cast("bigint")
    exploded = df.select(F.explode(flags).alias("f"), rating.alias("__rating"), w.alias("__w"))
    rated_w = F.when(F.col("__rating").isNotNull(), F.col("__w"))
    out = exploded.groupBy("f.term", "f.term_index", "f.contains_word").agg(
        F.coalesce(F.sum(rated_w), F.lit(0)).cast("bigint").alias("rating_count"),
        F.sum(F.col("__rating").cast("bigint") * F.col("__w")).alias("__sum"),
    )
    return out.select(
        "term",
        "term_index",
        "contains_word",
        "rating_count",
        F.when(F.col("rating_count") > 0, F.col("__sum") / F.col("rating_count")).alias("mean_rating"),
    )


def approx_top_terms(df: DataFrame, tokens: str, k: int = 10, max_items_tracked: int = 10000) -> DataFrame:
    """Approximate top-``k`` terms and counts in one pass with a frequent-items sketch.

    Spark's ``approx_top_k`` keeps a bounded map of ``max_items_tracked``
    counters per partial aggregate and merges sketches across partitions;
    the count error is a small fraction of the total token count.
    """
    exploded = df.select(F.explode(tokens).alias("term"))
    top = exploded.agg(F.expr(f"approx_top_k(term, {int(k)}, {int(max_items_tracked)})").alias("top"))
    return top.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias("term"), F.col("t.count").cast("bigint").alias("estimate")
    )

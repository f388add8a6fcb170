"""Keyword mining over ticket titles and descriptions.

Whole texts are tokenised on the executors; tokens are filtered against the
stop-word set (a hash-set membership test), counted with a partial
aggregate, and only the top-k leaves the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.functions.text import MIN_KEYWORD_LENGTH, STOP_WORDS, keyword_tokens, ticket_text


def keyword_counts(tickets: DataFrame, stop_words: tuple[str, ...] = STOP_WORDS) -> DataFrame:
    """Every kept keyword with its number of occurrences."""
    tokens = tickets.select(F.explode(keyword_tokens(ticket_text(F.col("title"), F.col("description"))))
                            .alias("keyword"))
    kept = tokens.where((F.length("keyword") >= MIN_KEYWORD_LENGTH)
                        & ~F.col("keyword").isin(list(stop_words)))
    return kept.groupBy("keyword").agg(F.count(F.lit(1)).alias("count"))


def top_keywords(tickets: DataFrame, top_n: int = 10,
                 stop_words: tuple[str, ...] = STOP_WORDS) -> DataFrame:
    """The ``top_n`` most frequent keywords, ties by keyword."""
    return keyword_counts(tickets, stop_words).orderBy(F.desc("count"), "keyword").limit(top_n)


def top_groups(counts: DataFrame, key: str, count_col: str, top_n: int) -> DataFrame:
    """The ``top_n`` rows by count (ties by key) with rank 1, 2, ... ; the window sees top_n rows."""
    top = counts.orderBy(F.desc(count_col), F.asc(key)).limit(top_n)
    return top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc(count_col), F.asc(key))).cast("int"))

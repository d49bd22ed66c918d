"""Reduce stored batches to one row per search and one row per distinct quote.

Batches are appended, and a search can be saved twice (an exact copy, or a copy
re-saved later), so ``query_id`` repeats in ``searches`` and quotes repeat too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEARCH_FIELDS = ["avatar_id", "language", "city", "lead_days", "mobile"]
QUOTE_KEY = ["query_id", "hotel_id", "price", "stock"]


def one_row_per_search(searches: DataFrame) -> DataFrame:
    """One row per ``query_id``: the fields of its earliest saved copy.

    ``saved_at`` is the earliest save and ``avatar_name`` the smallest non-null
    name among the copies. One partial aggregate per query id; copies of one
    search are few, so no group is large.
    """
    first = F.min(F.struct("saved_at", *SEARCH_FIELDS)).alias("_first")
    return (searches.groupBy("query_id")
            .agg(first, F.min("avatar_name").alias("avatar_name"))
            .select("query_id", "avatar_name",
                    *[F.col(f"_first.{c}").alias(c) for c in SEARCH_FIELDS],
                    F.col("_first.saved_at").alias("saved_at")))


def distinct_quotes(quotes: DataFrame, keep_saved_at: bool = False) -> DataFrame:
    """Quote rows equal in query_id, hotel_id, price and stock count once.

    With ``keep_saved_at`` the earliest save time of the copies is kept.
    """
    if keep_saved_at:
        return quotes.groupBy(*QUOTE_KEY).agg(F.min("saved_at").alias("saved_at"))
    return quotes.select(*QUOTE_KEY).distinct()

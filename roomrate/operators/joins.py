"""Join helpers: size-checked broadcast, hotel enrichment and collected-key checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Upper bound on rows of a side we are willing to ship to every executor.
# Hotels (about a thousand rows) and per-key lookups sit far below it.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it holds at most ``max_rows`` rows.

    Beyond the bound the frame is returned unchanged, so the join falls back to a
    shuffle join (with AQE's skew handling) instead of exhausting executor memory.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def enrich_with_hotels(df: DataFrame, hotels: DataFrame,
                       max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Inner-join hotel attributes by ``hotel_id``; the row's own city wins over the hotel's.

    Rows naming an unknown hotel vanish. The hotel table is a dimension and is
    broadcast when its size check passes, so the fact side is never shuffled here.
    """
    attrs = hotels.select("hotel_id", "hotel_group", "brand", "parking", "pool",
                          "children_policy")
    return df.join(broadcast_if_small(attrs, max_rows), "hotel_id", "inner")


def flag_collected(keys: DataFrame, searches: DataFrame, key: list[str],
                   flag: str = "submitted") -> DataFrame:
    """Add ``flag`` = 1 where the key exists among stored searches, else 0.

    The stored side is reduced to its distinct keys first (a partial aggregate,
    bounded by the key domain), so a key stored many times flags one row once.
    """
    stored = searches.select(*key).distinct().withColumn("_stored", F.lit(1))
    return (keys.join(stored, key, "left")
            .withColumn(flag, F.coalesce(F.col("_stored"), F.lit(0)).cast("int"))
            .drop("_stored"))


def exclude_collected(keys: DataFrame, searches: DataFrame, key: list[str]) -> DataFrame:
    """Keys that no stored search has (left anti join on the key)."""
    return keys.join(searches.select(*key), key, "left_anti")

"""Label clean-up for hotel groups and brands.

Group and brand labels carry spaces, mixed case and '&'. Model and encoder
columns need safe names, and a label used both as a group and as a brand must
stay distinguishable once both become one-hot column names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Price tiers of hotel brands, cheapest first. Brands not listed pass through.
BRAND_TIERS = {
    "tier1": ["CV Express", "Pavo Lite", "Moss Inn"],
    "tier2": ["Corvane Classic", "Aubrin", "Stello Blu", "Independent"],
    "tier3": ["Corvane Select", "Helder", "Aubrin Lodge", "Pavo Garden"],
    "tier4": ["Helder Suites", "Nuit Bleue", "Stelloway", "Pavo Palace", "Pavo Marina"],
}


def safe_label(c: Column | str) -> Column:
    """Every run of characters other than letters and digits becomes '_', ends trimmed."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(F.regexp_replace(col, r"[^\p{L}\p{N}]+", "_"), r"^_+|_+$", "")


# Upper bound on distinct group and brand labels collected into a lookup map.
MAX_LABELS = 100_000


def strict_lookup(column: str, mapping: dict[str, str]) -> Column:
    """``column`` mapped through a literal map; an unknown non-null label fails the job.

    The map is a column expression, so the lookup runs inside generated code with
    no join; NULL stays NULL.
    """
    col = F.col(column)
    if not mapping:
        found = F.lit(None).cast("string")
    else:
        pairs = [F.lit(x) for k, v in sorted(mapping.items()) for x in (k, v)]
        found = F.try_element_at(F.create_map(*pairs), col)
    return F.when(col.isNull(), F.lit(None).cast("string")).otherwise(
        F.coalesce(found, F.raise_error(F.concat(F.lit(f"unknown {column} label: "), col))
                   .cast("string")))


def safe_hotel_labels(hotels: DataFrame) -> DataFrame:
    """The hotel dimension with safe group and brand labels.

    One aggregation lists each distinct group or brand label with the kinds it
    is used as and its safe form; that list is bounded by the label domain, is
    collected after a size check, and is applied as a literal map.
    """
    kinds = F.array(F.struct(F.lit("group").alias("kind"), F.col("hotel_group").alias("label")),
                    F.struct(F.lit("brand").alias("kind"), F.col("brand").alias("label")))
    labels = (hotels.select(F.inline(kinds)).where(F.col("label").isNotNull())
              .groupBy("label").agg(F.collect_set("kind").alias("kinds"))
              .select("label", "kinds", safe_label("label").alias("safe")))
    rows = labels.limit(MAX_LABELS + 1).collect()
    if len(rows) > MAX_LABELS:
        raise ValueError("too many distinct group and brand labels for a lookup map")
    maps = {"group": {}, "brand": {}}
    for r in rows:
        for kind in r["kinds"]:
            suffix = ("_Group" if kind == "group" else "_Brand") if len(r["kinds"]) == 2 else ""
            maps[kind][r["label"]] = r["safe"] + suffix
    return hotels.withColumns({"hotel_group": strict_lookup("hotel_group", maps["group"]),
                               "brand": strict_lookup("brand", maps["brand"])})


def brand_tier(c: Column | str, tiers: dict[str, list[str]] = BRAND_TIERS) -> Column:
    """Collapse a brand to its tier; unmapped brands pass through and NULL stays NULL."""
    col = F.col(c) if isinstance(c, str) else c
    pairs = [F.lit(x) for tier, brands in tiers.items() for b in brands for x in (b, tier)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), col), col)

"""Which search keys to collect next, so stored searches resemble the scoring set.

Every operator takes tables and returns a table of keys; nothing loops on the
driver. Random choices use :mod:`roomrate.functions.draws`, so a seed gives the
same rows under any partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roomrate.functions.draws import exponential_key, uniform
from roomrate.operators.joins import flag_collected
from roomrate.operators.profile import singleton_keys

KEY = ["city", "lead_days", "language", "mobile"]


def flipped_keys(scoring: DataFrame, searches: DataFrame) -> DataFrame:
    """Keys of exactly one scoring row, with the other device and whether that is stored."""
    single = singleton_keys(scoring, KEY, "row_id").drop("row_id")
    flipped = single.withColumn("new_mobile",
                                F.when(F.col("mobile") == 0, 1).otherwise(0).cast("int"))
    stored = searches.select("city", "lead_days", "language",
                             F.col("mobile").alias("new_mobile")).distinct()
    return flag_collected(flipped, stored, ["city", "lead_days", "language", "new_mobile"])


def neighbour_keys(scoring: DataFrame, searches: DataFrame) -> DataFrame:
    """Distinct scoring keys moved one day earlier (if not before day 0) and one later."""
    keys = scoring.select(*KEY).distinct()
    shifted = keys.select("city", F.explode(F.array(F.col("lead_days") - 1,
                                                    F.col("lead_days") + 1)).alias("lead_days"),
                          "language", "mobile")
    out = shifted.where(F.col("lead_days") >= 0).distinct()
    return flag_collected(out, searches, KEY)


def domain_values(domain: DataFrame, field: str) -> Column:
    """The allowed values of one request field as a scalar array (a scalar subquery)."""
    return (domain.where(F.col("field") == field)
            .select(F.array_sort(F.collect_set("value"))).scalar())


def field_sweep(scoring: DataFrame, searches: DataFrame, domain: DataFrame,
                field: str) -> DataFrame:
    """Each scoring key without ``field``, repeated for every allowed value of ``field``.

    ``field`` is a key column (language, city or mobile); the allowed values come
    from the service domain as a small scalar array, cast to the column's type.
    """
    others = [c for c in KEY if c != field]
    base = scoring.select(*others).distinct()
    kind = dict(scoring.dtypes)[field]
    values = F.explode(domain_values(domain, field).cast(f"array<{kind}>")).alias(field)
    swept = base.select(*others, values).distinct().select(*KEY)
    return flag_collected(swept, searches, KEY)


def language_sweep(scoring: DataFrame, searches: DataFrame, domain: DataFrame) -> DataFrame:
    """Each scoring key without its language, repeated for every allowed language."""
    return field_sweep(scoring, searches, domain, "language")


def collection_worklist(scoring: DataFrame, searches: DataFrame) -> DataFrame:
    """Flipped singleton keys and neighbouring days, distinct, flagged when stored."""
    flips = (singleton_keys(scoring, KEY, "row_id")
             .select("city", "lead_days", "language",
                     F.when(F.col("mobile") == 0, 1).otherwise(0).cast("int").alias("mobile")))
    keys = scoring.select(*KEY).distinct()
    near = keys.select("city", F.explode(F.array(F.col("lead_days") - 1,
                                                 F.col("lead_days") + 1)).alias("lead_days"),
                       "language", "mobile").where(F.col("lead_days") >= 0)
    out = flips.unionByName(near).distinct()
    return flag_collected(out, searches, KEY)


def next_batch(worklist: DataFrame, searches: DataFrame, n: int,
               order: list[str] | None = None) -> DataFrame:
    """First ``n`` pending worklist keys in worklist order, numbered 1..n.

    Pending = not flagged and not among stored searches. A distributed top-n
    (each task keeps its n best, then one merge), so the worklist is never sorted whole.
    """
    order = order or ["city", "language", "lead_days", "mobile"]
    pending = (worklist.where(F.col("submitted") == 0)
               .join(searches.select(*KEY).distinct(), KEY, "left_anti"))
    top = pending.orderBy(*order).limit(n)
    pos = F.row_number().over(Window.partitionBy(F.lit(1)).orderBy(*order)).cast("int")
    return top.select(pos.alias("position"), *KEY)


def mark_submitted(worklist: DataFrame, chosen: DataFrame) -> DataFrame:
    """The worklist with chosen keys flagged submitted (flags are never reset)."""
    marked = chosen.select(*KEY).distinct().withColumn("_chosen", F.lit(1))
    return (worklist.join(marked, KEY, "left")
            .withColumn("submitted",
                        F.greatest(F.col("submitted"),
                                   F.coalesce(F.col("_chosen"), F.lit(0))).cast("int"))
            .drop("_chosen"))


def uncollected_keys(scoring: DataFrame, searches: DataFrame) -> DataFrame:
    """Distinct scoring keys that no stored search has, with their scoring row counts."""
    counts = scoring.groupBy(*KEY).agg(F.count(F.lit(1)).alias("scoring_rows"))
    return counts.join(searches.select(*KEY), KEY, "left_anti")


def key_weights(marginals: DataFrame, domain: DataFrame) -> DataFrame:
    """Every key of the service domain with weight = product of its four field shares.

    The key space is the product of four small domains (the service's allowed
    values), built by exploding scalar arrays, not by joining tables.
    """
    allowed = domain.select(F.col("field").alias("feature"), "value")
    shares = (marginals.select("feature", "value", "probability")
              .join(allowed, ["feature", "value"], "left_semi"))

    def arr(field: str) -> Column:
        return (shares.where(F.col("feature") == field)
                .select(F.collect_list(F.struct("value", "probability"))).scalar())

    grid = (domain.sparkSession.range(1)
            .select(F.explode(arr("city")).alias("c"))
            .select("c", F.explode(arr("date")).alias("d"))
            .select("c", "d", F.explode(arr("language")).alias("l"))
            .select("c", "d", "l", F.explode(arr("mobile")).alias("m")))
    weight = (F.col("c.probability") * F.col("d.probability") * F.col("l.probability")
              * F.col("m.probability"))
    return grid.select(F.col("c.value").alias("city"),
                       F.col("d.value").cast("int").alias("lead_days"),
                       F.col("l.value").alias("language"),
                       F.col("m.value").cast("int").alias("mobile"),
                       weight.alias("weight"))


def sample_unseen(weights: DataFrame, searches: DataFrame, n: int, seed: int) -> DataFrame:
    """Draw ``n`` distinct unstored keys of positive weight, without replacement.

    Exponential keys turn the sequential weighted draw into a top-n, which Spark
    runs as a distributed take-ordered; fewer than ``n`` come back when keys run out.
    """
    cands = (weights.where(F.col("weight") > 0)
             .join(searches.select(*KEY).distinct(), KEY, "left_anti"))
    keyed = cands.withColumn("_k", exponential_key(seed, F.col("weight"), *KEY, stream="plan"))
    return keyed.orderBy("_k", *KEY).limit(n).select(*KEY)


def weighted_draw(units: DataFrame, unit: str, table: DataFrame, weight: str,
                  value_cols: list[str], seed: int) -> DataFrame:
    """Give every unit one row of ``table`` drawn with replacement by ``weight``.

    ``table`` is small (a profile table bounded by its pattern domain); it goes to
    each task as one scalar array of cumulative intervals, and every unit picks the
    interval holding its own seeded uniform number.
    """
    order = Window.partitionBy(F.lit(1)).orderBy(*value_cols)
    total = F.sum(weight).over(Window.partitionBy(F.lit(1)))
    cum = (table.where(F.col(weight) > 0)
           .select(*value_cols,
                   (F.sum(weight).over(order.rowsBetween(Window.unboundedPreceding, 0))
                    / total).alias("_hi")))
    arr = cum.select(F.array_sort(F.collect_list(F.struct("_hi", *value_cols)))).scalar()
    u = uniform(seed, unit, stream="profile")
    out = units.select(unit).distinct().select(unit, u.alias("_u"), arr.alias("_arr"))
    picked = F.filter("_arr", lambda p: p["_hi"] >= F.col("_u"))
    # rounding may leave the last bound just under 1; such draws take the last row
    chosen = F.coalesce(F.try_element_at(picked, F.lit(1)), F.try_element_at("_arr", F.lit(-1)))
    # an empty weight table has nothing to draw from, so it gives no rows
    return out.select(unit, chosen.alias("_p")).where(F.col("_p").isNotNull()).select(
        unit, *[F.col(f"_p.{c}").alias(c) for c in value_cols])


def sample_per_group(groups: DataFrame, unit: str, k: str, weights: DataFrame,
                     value: str, weight: str, seed: int) -> DataFrame:
    """Per unit, ``k`` distinct values drawn without replacement by weight, in draw order.

    The value domain (days) is bounded and travels as one scalar array; each unit
    sorts its exponential keys over that array, so there is no join and no window.
    """
    arr = weights.where(F.col(weight) > 0).select(
        F.collect_list(F.struct(F.col(value).alias("v"), F.col(weight).alias("w")))).scalar()

    def keyed(e: Column) -> Column:
        u = uniform(seed, F.col(unit), e["v"], stream="per_group")
        return F.struct((-F.log(u) / e["w"]).alias("key"), e["v"].alias("v"))

    with_arr = groups.select(unit, k, arr.alias("_arr"))
    drawn = with_arr.select(unit, F.slice(F.array_sort(F.transform("_arr", keyed)), 1,
                                          F.col(k).cast("int")).alias("_d"))
    return drawn.select(unit, F.posexplode("_d").alias("_pos", "_e")).select(
        unit, (F.col("_pos") + 1).cast("int").alias("draw_pos"),
        F.col("_e.v").alias(value))


def level_sets(df: DataFrame, unit: str, fields: list[str], search: str = "query_id",
               min_searches: int = 2) -> DataFrame:
    """Per unit with at least ``min_searches`` searches, the sorted distinct values of each field.

    Each set is bounded by its field's domain, not by the unit's row count.
    """
    return (df.groupBy(unit)
            .agg(F.countDistinct(search).alias("_searches"),
                 *[F.array_sort(F.collect_set(f)).alias(f"_{f}") for f in fields])
            .where(F.col("_searches") >= min_searches).drop("_searches"))


def session_grid(df: DataFrame, unit: str, fields: list[str]) -> DataFrame:
    """Every combination of the field values each multi-search unit used."""
    out = level_sets(df, unit, fields)
    for f in fields:
        out = out.withColumn(f, F.explode(f"_{f}")).drop(f"_{f}")
    return out.select(unit, *fields)


def covering_sample(df: DataFrame, unit: str, fields: list[str], seed: int) -> DataFrame:
    """Per multi-search unit, m distinct combinations using every level (m = largest set).

    Each set is shuffled by seeded hash; row i takes element i mod |set| of each set.
    The largest set then contributes each level once, so rows are distinct, and
    every smaller set is cycled through completely.
    """
    sets = level_sets(df, unit, fields)

    def shuffled(f: str) -> Column:
        keyed = F.transform(F.col(f"_{f}"), lambda v: F.struct(
            uniform(seed, F.col(unit), v.cast("string"), stream=f).alias("k"), v.alias("v")))
        return F.transform(F.array_sort(keyed), lambda e: e["v"])

    sets = sets.select(unit, *[shuffled(f).alias(f"_{f}") for f in fields])
    m = F.greatest(*[F.size(f"_{f}") for f in fields])
    rows = sets.select(unit, *[f"_{f}" for f in fields],
                       F.explode(F.sequence(F.lit(0), m - 1)).alias("_i"))
    picks = [F.element_at(F.col(f"_{f}"), (F.col("_i") % F.size(f"_{f}") + 1).cast("int"))
             .alias(f) for f in fields]
    return rows.select(unit, *picks)


def planned_sessions(units: DataFrame, unit: str, profiles: DataFrame, rows: DataFrame,
                     fields: dict[str, str], seed: int) -> DataFrame:
    """Searches of new users who behave like the users behind ``profiles``.

    Every unit draws a profile by its ``prob``: how many different values of each field
    it uses. Then it draws that many values of each field by their shares of ``rows``, without
    replacement. Its searches are as many combinations as the largest number, all different,
    which use every drawn value. ``fields`` maps a field to its count column in ``profiles``.
    All value domains are small and travel as arrays, so units are neither joined nor shuffled.
    """
    drawn = weighted_draw(units, unit, profiles, "prob", list(fields.values()), seed)

    def domain(field: str) -> Column:
        shares = rows.where(F.col(field).isNotNull()).groupBy(field).agg(F.count("*").alias("w"))
        return shares.select(F.array_sort(F.collect_list(F.struct(F.col(field).alias("v"), "w")))).scalar()

    def sample(field: str, size: str) -> Column:
        key = lambda e: exponential_key(seed, e["w"], unit, e["v"].cast("string"), stream=f"pick {field}")
        first = F.slice(F.array_sort(F.transform(f"_all_{field}", lambda e: F.struct(key(e).alias("k"), e["v"].alias("v")))), 1, F.col(size))
        # mixed once more: common values, drawn first, would else be paired with each other
        mixed = lambda e: F.struct(uniform(seed, unit, e["v"].cast("string"), stream=f"mix {field}").alias("k"), e["v"].alias("v"))
        return F.transform(F.array_sort(F.transform(first, mixed)), lambda e: e["v"])

    drawn = drawn.select("*", *(domain(field).alias(f"_all_{field}") for field in fields))
    sets = drawn.select(unit, *(sample(field, size).alias(f"_{field}") for field, size in fields.items()))
    most = F.greatest(*(F.size(f"_{field}") for field in fields))
    pick = lambda i: F.struct(*(F.get(f"_{field}", (i % F.size(f"_{field}")).cast("int")).alias(field) for field in fields))
    return sets.select(unit, F.explode(F.transform(F.sequence(F.lit(0), most - 1), pick)).alias("_s")).select(unit, "_s.*")


# How likely a session makes one, two, three or four searches before the wanted one.
LEADUP_SHARES = (0.4, 0.3, 0.2, 0.1)


def leadup_sessions(targets: DataFrame, domain: DataFrame, seed: int,
                    shares: tuple[float, ...] = LEADUP_SHARES) -> DataFrame:
    """One session per target key: a few searches for later stays, then the target itself.

    The service refuses a stay sooner than one asked before, so a session runs from the latest
    stay to the soonest. The number of earlier searches follows ``shares``; their days are drawn
    evenly from the allowed days after the target's, all of them where too few exist.
    Every draw depends on the target and the seed alone.
    """
    ends = [sum(shares[:i + 1]) for i in range(len(shares) - 1)]
    drawn = uniform(seed, *KEY, stream="lead-up searches")
    count = F.lit(1) + sum((drawn >= end).cast("int") for end in ends)
    later = F.filter(F.array_distinct("_days"), lambda day: day > F.col("lead_days"))
    keyed = F.transform(later, lambda day: F.struct(
        uniform(seed, *KEY, day, stream="lead-up day").alias("k"), day.alias("day")))
    chosen = F.transform(F.slice(F.array_sort(keyed), 1, count), lambda e: e["day"])
    days = F.sort_array(F.array_append(chosen, F.col("lead_days")), asc=False)
    rows = targets.select(*KEY, domain_values(domain, "date").cast("array<int>").alias("_days"))
    return rows.select("city", "language", "mobile", F.col("lead_days").alias("target_days"),
                       F.posexplode(days).alias("_at", "_day")).select(
        "city", "language", "mobile", "target_days", (F.col("_at") + 1).alias("position"),
        F.col("_day").alias("lead_days"))

"""Per-row numeric features, all plain column expressions (whole-stage codegen)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Language pairs merged into one indicator each.
LANGUAGE_PAIRS = [("arvani", "belosk"), ("corith", "dunmeri"), ("elvasi", "fenrik"),
                  ("galdor", "hestian"), ("iskari", "jorvan")]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def product(a: Column | str, b: Column | str) -> Column:
    """a * b as a 64-bit integer; NULL when either is NULL."""
    return _col(a).cast("long") * _col(b).cast("long")


def guarded_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den when den > 0, else 0.0; NULL when either input is NULL."""
    n, d = _col(num), _col(den)
    return (F.when(n.isNull() | d.isNull(), F.lit(None).cast("double"))
            .when(d > 0, n.cast("double") / d.cast("double"))
            .otherwise(F.lit(0.0)))


def pair_flag(c: Column | str, a: str, b: str) -> Column:
    """1 when the value equals ``a`` or ``b`` exactly, else 0 (NULL gives 0)."""
    return F.coalesce(_col(c).isin(a, b), F.lit(False)).cast("int")


def pair_flags(c: str = "language",
               pairs: list[tuple[str, str]] = LANGUAGE_PAIRS) -> list[Column]:
    """One ``<c>_<a>_<b>`` indicator column per pair."""
    return [pair_flag(c, a, b).alias(f"{c}_{a}_{b}") for a, b in pairs]

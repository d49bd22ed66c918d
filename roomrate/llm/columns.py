"""Column helpers for work inside one row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def scan(items: Column, start: Column, step: Callable[[Column, Column, Column], tuple[Column, Column]], out_type: str,
         context: Callable[[Column, Column], Column] = lambda at, block: F.lit(0)) -> Column:
    """A pass over an array that carries a state: a struct of the last ``state`` and of all outputs, ``out``.

    ``step`` takes the state, an item and the context, and gives the next state and an array of outputs. Items are taken in
    blocks, since outputs are copied whenever some are added; ``context`` is computed once for each block, from the state
    before it and its items.
    """
    none = F.array().cast(f"array<{out_type}>")

    def block_done(held: Column, block: Column) -> Column:
        def one(now: Column, item: Column) -> Column:
            state, out = step(now["state"], item, now["context"])
            return F.struct(state.alias("state"), now["context"].alias("context"), F.concat(now["out"], out).alias("out"))

        begin = F.struct(held["state"].alias("state"), context(held["state"], block).alias("context"), none.alias("out"))
        return let(F.aggregate(block, begin, one), lambda done: F.struct(
            done["state"].alias("state"), F.concat(held["out"], F.array(done["out"])).alias("out")))

    def run(items: Column) -> Column:
        blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(items) - 1) / BLOCK).cast("int")), lambda k: F.slice(items, k * BLOCK + 1, F.lit(BLOCK)))
        begin = F.struct(start.alias("state"), F.array().cast(f"array<array<{out_type}>>").alias("out"))
        done = F.aggregate(F.when(F.size(items) > 0, blocks).otherwise(F.array(F.slice(items, 1, 1))), begin, block_done)
        return let(done, lambda d: F.struct(d["state"].alias("state"), F.flatten(d["out"]).alias("out")))

    return let(items, run)

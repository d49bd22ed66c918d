"""Personal data in texts, by fixed forms and by contexts learned from them.

Mail addresses, network addresses, card numbers and phone numbers have fixed forms.
What stands after a label ("mail:", "card no =") or a phrase ("call me on") often has
none, so these contexts are learned: finds of fixed form are the seeds, the one to three
words before them are patterns, and patterns and the values after them are scored against
each other in a few rounds. Values with digits or an at sign after trusted patterns are
reported as further finds.

Only DataFrame functions are used. Positions count characters from 0, ends exclusive.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomrate.llm.columns import let, scan
from roomrate.session import scratch_path

KINDS = ("email", "ip", "card", "phone")
#: A search that begins inside a run of word characters could only fail again, so matches
#: begin where a run begins or the match before ended; runs are never given back.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Cheap signs that a text can hold a kind at all.
SIGNS = {"email": r"@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9](?:[ -]?[0-9]){13}", "phone": r"\+[0-9]"}
BYTE = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
#: Where a value can begin, and what shows that a number goes on as a word.
EDGE = r"(?<![^\s,;:=#(<\[\"'])"
GOES_ON = r"(?![.:/_@-]*+[\p{L}_@])"
#: Values: numbers with spaces, brackets, dots and hyphens inside; whatever follows a mark; words with a digit or an at sign.
VALUE = (rf"{EDGE}(?=[ ().+0-9-]{{6}})\+?+(?:\([0-9]++\)|[0-9]++{GOES_ON})(?:[ ().-]++[0-9]++{GOES_ON})*+{GOES_ON}"
         r"|(?<=\p{L} ?[:=#] ?)[^\s,;]{3,}[^\s,;.!?)\]>\"']"
         rf"|{EDGE}(?=[^\s,;:=#(<\[\"'0-9@]*+[0-9@])[^\s,;:=#(<\[\"']{{5,}}[^\s,;:=#(<\[\"'.!?)\]>](?![:=#])")
VALUE_SIGN = r"[0-9@]|\p{L} ?[:=#]"
#: Up to three words right before a value, and the mark of a label. They fit into the last ``REACH`` characters.
CONTEXT = r"(?<!\p{L})(?:\p{L}{1,20}+\s){0,2}\p{L}{1,20}+(?: ?[:=#])?\s?[(<\[\"']?$"
REACH = 80
#: The form of values that stand after a phrase without a mark.
SHAPES = {"email": r"\p{L}|@", "ip": r"^[0-9]+(?:\.[0-9]+){3}$", "card": r"^(?:[^0-9]*[0-9]){12,19}[^0-9]*$",
          "phone": r"^(?=[^\p{L}@]*$)(?:[^0-9]*[0-9]){7,15}[^0-9]*$"}
ONE_SPAN = "struct<start:int,end:int,kind:string,value:string>"
SPAN = f"array<{ONE_SPAN}>"


@dataclass(frozen=True)
class ContextRule:
    """When a pattern is trusted: enough different seeds after it, and a high share of all its values."""

    seeds: int = 3
    share: float = 0.6
    rounds: int = 3


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")
    if kind == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _places(text: Column, form: str, sign: str, kind, valid) -> Column:
    """Valid matches of a form, left to right without overlap.

    The text between matches and the matches themselves give the positions. ``kind`` is
    a name, or a function of the text between a match and the one before.
    """
    pairs = F.arrays_zip(F.split(text, form, -1).alias("gap"), F.regexp_extract_all(text, F.lit(form), F.lit(0)).alias("hit"))
    none = F.array().cast(SPAN)

    def step(at: Column, pair: Column, _: Column) -> tuple[Column, Column]:
        start = at + F.length(pair["gap"])
        end = start + F.coalesce(F.length(pair["hit"]), F.lit(0))
        name = F.lit(kind) if isinstance(kind, str) else kind(pair["gap"])
        span = F.struct(start.alias("start"), end.alias("end"), name.alias("kind"), pair["hit"].alias("value"))
        return end, F.when(pair["hit"].isNotNull() & valid(pair["hit"]), F.array(span)).otherwise(none)

    return F.when(text.rlike(sign), scan(pairs, F.lit(0), step, ONE_SPAN)["out"]).otherwise(none)


def _with_forms(texts: DataFrame) -> DataFrame:
    """``texts`` with finds of fixed form per kind, and values with the words before them as their kind."""
    text = F.coalesce("text", F.lit(""))
    before = lambda gap: F.lower(F.regexp_extract(F.right(gap, F.lit(REACH)), CONTEXT, 0))
    values = _places(text, VALUE, VALUE_SIGN, before, lambda v: F.lit(True))
    return texts.select("*", *(_places(text, FORMS[kind], SIGNS[kind], kind, lambda v, k=kind: _valid(k, v)).alias(kind) for kind in KINDS),
                        F.filter(values, lambda v: v["kind"] != "").alias("labelled"))


def _patterns(context: Column) -> Column:
    """The last one, two and three words of a context; those of a label end in a colon."""
    words = F.regexp_extract_all(context, F.lit(r"\p{L}+"), F.lit(0))
    mark = F.when(context.rlike("[:=#]"), ":").otherwise("")
    return F.transform(F.sequence(F.lit(1), F.size(words)), lambda n: F.concat(F.array_join(F.slice(words, -n, n), " "), mark))


def _fits(label: str, kind: str, value: str) -> Column:
    """Whether a value can be of a kind: any after a label, those of its shape after a phrase."""
    shaped = [(F.col(kind) == name) & F.col(value).rlike(shape) for name, shape in SHAPES.items()]
    return F.col(label).endswith(":") | reduce(or_, shaped)


def learn_contexts(values: DataFrame, rule: ContextRule = ContextRule()) -> DataFrame:
    """(label, kind) of trusted patterns from ``values`` (label, value, kind or null).

    Each round scores labels by the share of their different values whose kind is
    known, then passes the kind on to identifier-like values of the trusted labels, which
    may stand after other labels too. Ends early when no label is added.
    """
    spark = values.sparkSession
    at = scratch_path(spark, "label-values")
    values.groupBy("label", "value").agg(F.max("kind").alias("kind"), F.max("identifier").alias("identifier")).write.parquet(at)
    graph = spark.read.parquet(at)
    totals = graph.groupBy("label").agg(F.count("*").alias("total"))
    known = graph.where("kind is not null").groupBy("value").agg(F.max("kind").alias("known"))
    trusted, count = None, 0
    for _ in range(rule.rounds):
        scored = graph.join(known, "value").groupBy("label", "known").agg(F.count("*").alias("seeds")).join(totals, "label")
        trusted = (scored.where((F.col("seeds") >= rule.seeds) & (F.col("seeds") >= F.col("total") * rule.share))
                   .groupBy("label").agg(F.max_by("known", F.struct("seeds", "known")).alias("found")).checkpoint())
        if (size := trusted.count()) == count:
            break
        count = size
        passed = graph.where("identifier").join(trusted, "label").where(_fits("label", "found", "value")).select("value", F.coalesce("kind", "found").alias("known"))
        known = known.union(passed).groupBy("value").agg(F.max("known").alias("known"))
    return trusted.select("label", F.col("found").alias("kind"))


def _known_values(rows: DataFrame) -> DataFrame:
    """(id, label, value, start, end, kind, identifier): values after words, with the kind of the first form that overlaps them, if any.

    A value overlaps a form of a kind if, of the forms that begin before it ends, the furthest end lies behind its start. So one
    ordered pass over the finds of a text tells, however many there are.
    """
    found = rows.where(F.size("labelled") > 0)
    forms = found.select("id", F.explode(F.concat(*KINDS)).alias("s")).select("id", F.col("s.start").alias("at"), F.lit(0).alias("seeks"), "s")
    values = found.select("id", F.explode("labelled").alias("s")).select("id", (F.col("s.end") - 1).alias("at"), F.lit(1).alias("seeks"), "s")
    before = Window.partitionBy("id").orderBy("at", "seeks").rowsBetween(Window.unboundedPreceding, 0)
    reach = {kind: F.max(F.when((F.col("seeks") == 0) & (F.col("s.kind") == kind), F.col("s.end"))).over(before) for kind in KINDS}
    kind = F.coalesce(*(F.when(F.col(f"to_{kind}") > F.col("s.start"), kind) for kind in KINDS))
    return (forms.union(values).select("*", *(end.alias(f"to_{kind}") for kind, end in reach.items())).where("seeks = 1")
            .select("id", F.explode(_patterns(F.col("s.kind"))).alias("label"), "s.value", "s.start", "s.end", kind.alias("kind"),
                    (F.col("s.value").rlike("[0-9@]") & (F.length("s.value") >= 6)).alias("identifier")))


def _found(docs: DataFrame, text_col: str, rule: ContextRule, keep_text: bool) -> DataFrame:
    """``row`` (a struct of all columns but the text), ``text`` if kept, ``forms``, ``spans`` and the finds of each kind."""
    spark, others = docs.sparkSession, [F.col(f"`{c}`") for c in docs.columns if c != text_col]
    row = F.struct(*others) if others else F.lit(0)
    kept = _with_forms(docs.select(row.alias("row"), F.col(f"`{text_col}`").alias("text"))).withColumn("id", F.monotonically_increasing_id())
    at = scratch_path(spark, "private-forms")
    (kept if keep_text else kept.drop("text")).write.parquet(at)
    rows = spark.read.parquet(at)
    values_at = scratch_path(spark, "private-values")
    _known_values(rows).write.parquet(values_at)
    values = spark.read.parquet(values_at)
    trusted = learn_contexts(values, rule)
    further = (values.where("kind is null and identifier").drop("kind").join(trusted, "label").where(_fits("label", "kind", "value"))
               .groupBy("id", "start", "end", "value").agg(F.max_by("kind", F.struct(F.length("label"), "kind")).alias("kind"))
               .groupBy("id").agg(F.collect_list(F.struct("start", "end", "kind", "value")).alias("further")))

    def ordered(spans: Column) -> Column:
        keyed = F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).alias("k"), s.alias("s")))
        return F.transform(F.sort_array(keyed), lambda x: x["s"])

    forms = F.concat(*KINDS)
    return rows.join(further, "id", "left").select(
        "row", *(["text"] if keep_text else []), *KINDS, ordered(forms).alias("forms"),
        ordered(F.concat(forms, F.coalesce("further", F.array().cast(SPAN)))).alias("spans"))


def find_private(docs: DataFrame, text_col: str = "text", rule: ContextRule = ContextRule(), keep_text: bool = True) -> DataFrame:
    """``docs`` with further columns: ``forms`` (finds of fixed form), ``spans`` (all finds) and their numbers per kind.

    The text itself is left out unless ``keep_text``. Columns of ``docs`` with the names of these further columns are
    replaced. ``forms`` and ``spans`` hold start, end, kind and value, ordered by start and then by kind as in ``KINDS``.
    Finds from contexts never overlap those of fixed form. Null texts have none. Rows may repeat.
    """
    added = {"forms": F.col("forms"), "spans": F.col("spans"), **{f"n_{kind}": F.size(kind).cast("long") for kind in KINDS}}
    left = [F.col("text").alias(c) if c == text_col else F.col(f"row.`{c}`") for c in docs.columns
            if c not in added and (keep_text or c != text_col)]
    return _found(docs, text_col, rule, keep_text).select(*left, *(value.alias(name) for name, value in added.items()))


def listed(spans: str) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask_private(docs: DataFrame, text_col: str = "text", rule: ContextRule = ContextRule()) -> DataFrame:
    """``docs`` with every find replaced by its kind in brackets, such as [EMAIL]; overlapping finds become one.

    All other columns stay as they are, whatever their names.
    """
    text = F.col("text")

    def part(at: Column, block: Column) -> Column:
        """The text of a block of finds, so that no find is looked up from the start of a long text."""
        return F.struct(at.alias("from"), F.substring(text, at + 1, F.array_max(F.transform(block, lambda s: s["end"])) - at).alias("text"))

    def step(at: Column, s: Column, near: Column) -> tuple[Column, Column]:
        gap = F.substring(near["text"], at - near["from"] + 1, s["start"] - at)
        name = F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))
        return F.greatest(at, s["end"]), F.when(s["start"] < at, F.array().cast("array<string>")).otherwise(F.array(gap, name))

    masked = let(scan(F.col("spans"), F.lit(0), step, "string", part), lambda done: F.concat(
        F.array_join(done["out"], ""), F.substring(text, done["state"] + 1, F.length(text))))
    cleaned = F.when(F.size("spans") > 0, masked).otherwise(text)
    return _found(docs, text_col, rule, True).select(*(cleaned.alias(c) if c == text_col else F.col(f"row.`{c}`") for c in docs.columns))


def private_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in all ``documents``: counts per kind, a digest of the finds of fixed form, and all finds."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return find_private(docs, keep_text=False).select("doc_id", *(f"n_{kind}" for kind in KINDS),
                                     F.sha2(listed("forms"), 256).alias("base_sha256"), listed("spans").alias("spans"))

"""Personal data and license names against plain versions, on texts made up for the tests."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from roomrate.llm import licenses, private

FORMS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def valid(kind: str, value: str) -> bool:
    digits = re.sub("[^0-9]", "", value)
    return {"email": True, "ip": kind == "ip" and all(int(p) < 256 for p in value.split(".")),
            "card": 14 <= len(digits) <= 19 and luhn(digits), "phone": 10 <= len(digits) <= 15}[kind]


def forms(text: str | None) -> list[tuple]:
    found = [(m.start(), list(FORMS).index(kind), kind, m.end()) for kind, form in FORMS.items()
             for m in re.finditer(form, text or "") if valid(kind, m[0])]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def made_up_texts() -> list[str | None]:
    """Well-formed and broken addresses and numbers between words; none belongs to anybody."""
    draw = random.Random(9)
    card = lambda: next(c for c in ("".join(draw.choices("0123456789", k=16)) for _ in range(999)) if luhn(c))
    parts = [lambda: "ann.b@mail.example", lambda: "é@x.y a@b", lambda: "@a@b.c.d.", lambda: f"10.0.{draw.randrange(400)}.7", lambda: "1.2.3.4.5.6.7.8",
             lambda: " ".join(re.findall("....", card())), card, lambda: "4" * draw.randint(12, 21), lambda: "+1 (202) 555-01" + str(draw.randrange(99)),
             lambda: "+44 20-7946.0123 x", lambda: "word 😀", lambda: "call me on", lambda: "mail:"]
    texts = ["".join(draw.choice(parts)() + draw.choice([" ", "", ", ", "\n"]) for _ in range(draw.randrange(40))) for _ in range(150)]
    return [None, "", " ", *texts, *texts[:3], " ".join(f"u{k}@m.example" for k in range(1_500))]


def test_fixed_forms_match_a_plain_version(spark):
    texts = made_up_texts()
    found = private.find_private(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    rows = {r.doc_id: r for r in found.select("*", private.listed("forms").alias("listed")).collect()}
    for k, text in enumerate(texts):
        want = forms(text)
        assert rows[k].listed == ",".join(":".join(map(str, f)) for f in want), text
        assert [rows[k][f"n_{kind}"] for kind in private.KINDS] == [sum(f[0] == kind for f in want) for kind in private.KINDS]


def test_masking_keeps_columns_of_any_name_and_all_text_around_finds(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(k, t, "a", [k], {"k": k}, 1.5, "t") for k, t in enumerate(texts)],
                                 "n_email long, text string, spans string, _row array<long>, forms map<string,long>, id double, row string")
    masked, spans = private.mask_private(docs), private.find_private(docs.select(F.col("n_email").alias("k"), "text")).collect()
    assert masked.columns == docs.columns
    rows = {r.n_email: r for r in masked.collect()}
    for r in spans:
        out, at = [], 0
        for s in r.spans:
            if s.start >= at:
                out += [r.text[at:s.start], f"[{s.kind.upper()}]"]
            at = max(at, s.end)
        want = None if r.text is None else "".join(out) + r.text[at:]
        assert tuple(rows[r.k]) == (r.k, want, "a", [r.k], {"k": r.k}, 1.5, "t")
    assert private.mask_private(docs.select("text")).count() == len(texts)


def test_license_names_match_a_plain_version(spark, tmp_path):
    draw = random.Random(4)
    words = ["MIT", "license", "License,", "apache", "general", "public", "General\nPublic", "licence", "é", "a-b", "mit2"]
    texts = [None, "", *(" ".join(draw.choices(words, k=draw.randrange(60))) for _ in range(200))]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    phrases = {"mit": ["mit", "license"], "apache": ["apache", "license"], "gpl": ["general", "public", "license"]}
    for r in licenses.license_notices(spark, str(tmp_path)).collect():
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (texts[r.doc_id] or "").lower())
        places = sorted((i, label) for label, p in phrases.items() for i in range(len(found)) if found[i:i + len(p)] == p)
        assert (r.n_words, r.n_base) == (len(found), len(places))
        assert (r.first_word, r.last_word) == ((places[0][0], places[-1][0]) if places else (None, None))
        assert r.base_labels == ",".join(sorted({label for _, label in places})) and set(r.base_labels.split(",")) - {""} <= set(r.labels.split(","))

"""Line rules, spelling groups and phrase mining against plain single-process versions.

All texts are made up for the tests.
"""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from roomrate.llm import collocations, line_rules, spellings
from roomrate.llm.collocations import PhraseRule
from roomrate.llm.spellings import SpellingRule

BLANK = r"[\x20\x09-\x0D]"
ODD_TEXTS = [None, "", " \t\n", "one", "é ñ 😀 á\xa0b", "x" * 9_000, "a " * 3_000, "\n\n a\x0bb \r\nA\x0bb ", "Wort. wort! WORT, ÀÉ×÷ àé×÷"]


def made_up_texts(count: int = 150) -> list[str | None]:
    """Texts of common and rare words with slips, lines and repeated passages."""
    draw = random.Random(5)
    words = ["".join(draw.choices("abcdeéß", k=draw.randint(2, 8))) for _ in range(150)]
    texts = []
    for _ in range(count):
        picked = draw.choices(words, weights=range(1, len(words) + 1), k=draw.randint(1, 90))
        marks = draw.choices([" ", "  ", "\t", ", ", ". ", "\n"], weights=[40, 3, 2, 4, 4, 6], k=len(picked))
        text = "".join(w + m for w, m in zip(picked, marks))
        texts.append(text + "\n" + text if draw.random() < 0.2 else text.capitalize())
    return texts + ODD_TEXTS + ODD_TEXTS[:4]


@pytest.fixture(scope="module")
def rows():
    langs = ["en", "en", "de", None, "und"]
    return [(k, t, langs[k % len(langs)], "extra", k) for k, t in enumerate(made_up_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The texts with extra columns whose names the operators use themselves."""
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, key string, kept long").repartition(3)


def counted_lines(text: str | None) -> tuple:
    text = text or ""
    words = [w for w in re.split(f"{BLANK}+", text) if w]
    lines = [x for x in text.split("\n") if re.sub(BLANK, "", x)]
    windows = list(zip(words, words[1:], words[2:]))
    seen = Counter(windows)
    again = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again),
            len(words) < 50 or 100 * len(again) > 50 * len(words))


def test_line_counts_match_a_plain_version(docs, rows):
    found = {r.doc_id: tuple(r)[1:] for r in line_rules.line_report(docs).collect()}
    assert {k: v[:6] for k, v in found.items()} == {k: counted_lines(t) for k, t, *_ in rows}
    assert not any(v[6] for v in found.values() if v[5])


def test_bad_lines_go_and_texts_that_lose_too_much_are_rejected(spark):
    names = [f"{a}{b}" for a in "klmnprstvw" for b in ("ana", "ero", "iti", "olu", "umi", "ade")]
    prose = "\n".join(f"The {' '.join(names[i:i + 10])} stand here." for i in range(0, 60, 10))
    bad = ["Home | News | Shop | Contact | Help", "All rights reserved. Privacy policy.", "BUY NOW AND SAVE MORE TODAY", "*** ### $$$ !!! %%%", prose.split("\n")[0]]
    texts = [prose, "\n".join([bad[0], prose, *bad[1:]]), "\n".join(f"{w} |" * 3 for w in names), None, ""]
    rows = spark.createDataFrame([(k, t, "a", k) for k, t in enumerate(texts)], "doc_id long, text string, judged string, `row` long")
    kept = {r.doc_id: r.asDict() for r in line_rules.clean_lines(rows).collect()}
    assert kept == {k: {"doc_id": k, "text": prose, "judged": "a", "row": k} for k in (0, 1)}
    assert line_rules.clean_lines(rows.limit(0)).count() == line_rules.line_report(rows.limit(0)).count() == 0


def spelled(rows, rule: SpellingRule) -> dict:
    """Groups from all words with a common deletion or a common gap."""
    counts: Counter = Counter()
    for name, text, *_ in rows:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(c.lower() if c < "\x80" else c for c in word)
            draw = zlib.crc32(f"{name}:{word}".encode())
            if rule.slips and draw % rule.slips == 0:
                word = word[:draw % len(word)] + word[draw % len(word) + 1:]
            counts[word] += 1
    words = {w: n for w, n in counts.items() if len(w) >= rule.letters and n >= rule.least}
    near, gaps = defaultdict(set), defaultdict(set)
    for word in words:
        for i in range(len(word)):
            gaps[word[:i], word[i + 1:], len(word)].add(word)
            if (less := word[:i] + word[i + 1:]) in words:
                near[word].add(less)
                near[less].add(word)
    for group in gaps.values():
        for word in group:
            near[word] |= group - {word}
    best = {w: min(near[w], key=lambda x: (-words[x], x)) for w in words if near[w]}
    form = {w: b for w, b in best.items() if words[b] >= rule.times * words[w]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    return {w: (form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}


@pytest.mark.parametrize("cell_words", [10_000, 12])
def test_spelling_groups_match_a_plain_version(docs, rows, cell_words):
    rule = SpellingRule(letters=3, least=1, slips=7, cell_words=cell_words)
    found = spellings.spelling_groups(docs, rule=rule).collect()
    want = spelled(rows, rule)
    assert {r.word: tuple(r)[1:] for r in found} == want and len(found) == len(want)
    assert sum(v[3] for v in want.values()) > 200 and any(v[1] != v[0] is not None for v in want.values())


def test_spelling_groups_of_no_words(docs):
    assert spellings.spelling_groups(docs.limit(0)).count() == 0


def best_phrases(rows, rule: PhraseRule) -> list[tuple]:
    counts, totals, out = defaultdict(Counter), Counter(), []
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        for piece in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            words = re.findall(rb"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(zip(*(words[i:] for i in range(size))))
    for lang, f in counts.items():
        common = {p: a for p, a in f.items() if len(p) > 1 and a >= rule.least}
        inside = {q for p, a in common.items() if len(p) == 3 for q in (p[:2], p[1:]) if a >= rule.inside * f[q]}
        ranked = []
        for phrase, a in common.items():
            if phrase not in inside:
                score, k = min((10**6 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase)))
                ranked.append((-score, -a, b" ".join(phrase).decode(), f[phrase[:k]], f[phrase[k:]]))
        out += [(lang, i, p, -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:rule.top], 1)]
    return sorted(out)


@pytest.mark.parametrize("bits", [64, 10])
def test_phrases_match_a_plain_version_even_if_fingerprints_collide(docs, rows, bits):
    rule = PhraseRule(least=3, top=60)
    want = best_phrases(rows, rule)
    assert sorted(map(tuple, collocations.collocations(docs, rule, bits=bits).collect())) == want and len(want) > 100


def test_long_texts_are_cut_between_pieces_only(monkeypatch):
    monkeypatch.setattr(collocations, "SLICE_BYTES", 20)
    text = b"one two three, four five six seven eight nine ten eleven; twelve. thirteen"
    parts = list(collocations.text_slices(text))
    assert len(parts) > 1 and [p for x in parts for p in re.split(rb"[,;.]", x)] == re.split(rb"[,;.]", text)


def test_phrases_of_an_empty_table(docs):
    assert collocations.collocations(docs.limit(0)).count() == 0

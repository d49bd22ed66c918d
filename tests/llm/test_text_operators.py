"""Text operators against plain single-process versions, on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from roomrate.llm import bpe, licenses, near_text, packing, private, quality, repeats
from roomrate.llm.tokens import load_tokenizer, tokenizer_file

ODD_TEXTS = [None, "", " \t\n", "one", "One  two\x0bthree", "é ñ 😀 á", "<|endoftext|> a <|ENDOFTEXT|>.", "x" * 30_000, "a, b. c's ... \xa0  d\x1c e"]


def made_up_texts(count: int = 120) -> list[str | None]:
    """Texts of common and rare words with copies, near copies and shared passages."""
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(400)]
    text = lambda n: " ".join(draw.choices(words, k=n))
    texts, passage = [], text(60)
    for k in range(count):
        kind = k % 6
        base = draw.choice(texts) if kind in (1, 2) and texts else text(draw.randint(5, 120))
        if kind == 2:
            parts = base.split()
            parts[draw.randrange(len(parts))] = "changed"
            base = " ".join(parts)
        texts.append(base + (f"\n{passage} {k}" if kind == 3 else ""))
    return texts + ODD_TEXTS + ODD_TEXTS[:4]


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with an extra column whose name an operator uses itself."""
    rows = [(k, t, "extra", k) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, label string, n long").repartition(4)


def by_id(df) -> dict:
    return {r.doc_id: r for r in df.collect()}


def shingles(text: str | None, size: int) -> set:
    words = (text or "").encode().lower().split()
    size = min(size, len(words))
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set()


def test_near_text_groups_match_all_pairs(docs, texts):
    sets = [shingles(t, 4) for t in texts]
    group = list(range(len(sets)))
    for _ in range(len(sets)):
        before = group[:]
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
        if before == group:
            break
    found = by_id(near_text.near_text_groups(docs, near_text.NearTextRule(shingle_words=4, block_rows=3)))
    assert {k: (len(sets[k]), group[k], group[k] == k) for k in found} == {k: tuple(r)[1:] for k, r in found.items()}
    assert len(found) == len(texts)


def test_repeats_match_counted_windows(docs, texts):
    size, bodies = 60, [(t or "").encode() for t in texts]
    seen = Counter(b[i:i + size] for b in bodies for i in range(len(b) - size + 1))
    for hot_group in (1, 2_000):
        found = by_id(repeats.repeat_report(docs, length=size, hot_group=hot_group))
        for k, body in enumerate(bodies):
            gone = np.zeros(len(body), bool)
            for i in range(len(body) - size + 1):
                if seen[body[i:i + size]] > 1:
                    gone[i:i + size] = True
            kept = bytes(b for b, g in zip(body, gone) if not g)
            runs = int((np.diff(np.append(0, gone.astype(int))) == 1).sum())
            assert tuple(found[k])[1:] == (len(body), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest())


def test_encoding_matches_the_tokenizer(docs, texts):
    content = tokenizer_file("byte_bpe_50k.json")
    tokenizer = load_tokenizer(content)
    found = by_id(bpe.encode_decode(docs, content))
    for k, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert found[k].ids == ids
        assert found[k].decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_packing_keeps_every_token_once(docs, texts):
    content = tokenizer_file("word_bpe_49k.json")
    tokenizer = load_tokenizer(content)
    pieces = packing.pack_documents(docs, content, room=256, unit=4).collect()
    for k, text in enumerate(texts):
        own = sorted((p for p in pieces if p.doc_id == k), key=lambda p: p.start)
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert [i for p in own for i in p.ids] == ids
        assert all(p.doc_tokens == len(ids) and p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes()) for p in own)
    sequences = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + p.length
    assert max(sequences.values()) <= 256
    assert sum(sequences.values()) > 0.9 * 256 * len(sequences)


def test_license_names_and_notices_with_errors(spark):
    rows = [(0, "MIT License, mit-license; apache license"), (1, "Permision is hereby granted, free of charge, to any persn obtaining a copy"),
            (2, "submit licenses"), (3, None), (4, "Licensed under the Apache License, Version 2.0.")]
    found = by_id(licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")))
    assert (found[0].n_base, found[0].first_word, found[0].last_word, found[0].base_labels) == (3, 0, 4, "apache,mit")
    assert (found[1].n_base, found[1].base_labels, found[1].labels) == (0, "", "mit") and 0.9 < found[1].score < 1
    assert found[1].spans[0].first_word == 0 and found[1].spans[0].last_word == 12
    assert (found[2].labels, found[2].score, found[3].n_words, found[3].first_word) == ("", 0.0, 0, None)
    assert found[4].labels == "apache"


def test_notices_back_to_back_are_all_found():
    notice = licenses._Notice(b"released under the mit license", "mit")
    spans = licenses.find_notices(b"Released under the MIT license.\n" * 4, [notice])["spans"]
    assert [(s["first_word"], s["last_word"], s["similarity"]) for s in spans] == [(k, k + 4, 1.0) for k in (0, 5, 10, 15)]


def test_private_data_of_fixed_form_and_by_context(spark):
    """All addresses and numbers are made up."""
    texts = ["a@b.c_d@e.f", "1.2.3.4.5.6.7.8 and 256.1.1.1", "+1 (415) 555-2671 é 4111 1111 1111 1111 or 4111 1111 1111 1112", None, "", "9" * 20_000]
    texts += [f"contact: user{k}@mail.org" for k in range(9)] + ["please contact: u_x77-zz now", "time: 12h30m0s"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {k: [(s.kind, texts[k][s.start:s.end]) for s in r.spans] for k, r in by_id(private.find_private(docs)).items()}
    assert found[0] == [("email", "a@b.c"), ("email", "_d@e.f")]
    assert found[1] == [("ip", "1.2.3.4"), ("ip", "5.6.7.8")]
    assert found[2] == [("phone", "+1 (415) 555-2671"), ("card", "4111 1111 1111 1111")]
    assert found[3] == found[4] == found[5] == found[16] == []
    assert found[15] == [("email", "u_x77-zz")]
    masked = by_id(private.mask_private(docs))
    assert masked[15].text == "please contact: [EMAIL] now" and masked[3].text is None
    assert re.fullmatch(r"\[PHONE\] é \[CARD\] or 4111 1111 1111 1112", masked[2].text)


def test_contexts_of_numbers_phrases_and_long_values(spark):
    """All addresses and numbers are made up."""
    seeds = [f"phone: +1 (415) 555-26{k}" for k in range(10, 15)] + [f"just call me on +1 415 555 37{k} today" for k in range(10, 15)]
    seeds += [f"card: {n}" for n in ("4111 1111 1111 1111", "5500 0000 0000 0004", "3400 0000 0000 009", "6011 0000 0000 0004")]
    seeds += [f"mail: user{k}@mail.org" for k in range(5)]
    cases = {"phone: 020 7946 0123.": ("phone", "020 7946 0123"), "Call me on (020) 7946-0199, please": ("phone", "(020) 7946-0199"),
             "card: 4111 1111 1111 1112": ("card", "4111 1111 1111 1112"), "mail: " + "u7" * 90 + " end": ("email", "u7" * 90),
             "call me on 24 May 2024": None, "order 020 7946 0123": None}
    texts = seeds + list(cases)
    found = by_id(private.find_private(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    for k, want in enumerate(cases.values(), len(seeds)):
        assert [(s.kind, texts[k][s.start:s.end]) for s in found[k].spans] == ([want] if want else [])


def test_scoring_holds_the_features_of_few_texts():
    model = quality.QualityModel(np.linspace(-1, 1, quality.FEATURES + 1), 1.0, 0.0)
    texts = [b"a plain text %d" % (k % 50) for k in range(3_000)] + [None]
    tracemalloc.start()
    scores = quality._scores_of(texts, model)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < len(texts) * quality.FEATURES * 4 / 2
    assert scores == pytest.approx([model.scores(quality.text_features(t)[None])[0] for t in texts])
    assert not len(quality._scores_of([], model))


def test_quality_is_learned_for_unseen_rows(spark):
    draw = random.Random(5)
    word = lambda: "".join(draw.choices("aeinrst", k=draw.randint(2, 8)))
    rows, labels = [], []
    for k in range(900):
        good = k % 4 != 0
        rows.append((k, " ".join(word() if good else word().upper() + "!!" for _ in range(60))))
        if k % 2 == 0 or k % 3 == 0:
            labels.append((k, int(good)))
    rows += [(900, None), (901, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = quality.fit_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
    scored = by_id(quality.score_quality(docs, model).withColumn("held_out", quality.held_out("doc_id")))
    unseen = [k for k in range(900) if scored[k].held_out]
    assert np.mean([(scored[k].score >= 0.7) == (k % 4 != 0) for k in unseen]) > 0.95
    assert all(0 <= r.score <= 1 for r in scored.values())


def test_short_clean_texts_are_kept(spark, tmp_path, monkeypatch):
    """The model made up here knows clean text by its pairs of a, of which short texts have few."""
    weights = np.zeros(quality.FEATURES + 1)
    weights[0], weights[-1] = 10, -5
    monkeypatch.setattr(corpus_pipeline, "fit_quality", lambda *_: quality.QualityModel(weights, 1.0, 0.0))
    texts = ["aaaa", "a" * 500, "b" * 500] * 40
    spark.createDataFrame([(k, int("a" in t)) for k, t in enumerate(texts)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = Counter(r.text for r in corpus_pipeline.keep_good_text(spark, docs, str(tmp_path)).collect())
    assert kept == {"aaaa": 40, "a" * 500: 40}


def test_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for result in (near_text.near_text_groups(docs), repeats.repeat_report(docs), repeats.remove_repeats(docs),
                   bpe.encode_decode_digests(docs, tokenizer_file("byte_bpe_50k.json")), licenses.scan_licenses(docs),
                   packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json")), private.mask_private(docs),
                   quality.score_quality(docs, quality.fit_quality(docs, labels))):
        assert result.count() == 0

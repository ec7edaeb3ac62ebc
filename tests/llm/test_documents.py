"""Document jobs against brute force on small rows; all texts are made up for the tests."""

import hashlib
import math
import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from apothecary.llm import decontamination, language, line_rules, ngram_scores, pseudonyms, quality, shards

SCHEMA = "doc_id long, text string, source string, lang string, kept string"
ODD = [None, "", " \n\t", "x", "x", "word " * 30_000]


def table(spark, texts, sources=None, langs=None):
    sources, langs = sources or ["s"] * len(texts), langs or [None] * len(texts)
    rows = [(i, t, s, g, "own") for i, (t, s, g) in enumerate(zip(texts, sources, langs, strict=True))]
    return spark.createDataFrame(rows, SCHEMA)


def by_id(found):
    rows = found.collect()
    assert len({r.doc_id for r in rows}) == len(rows)
    return {r.doc_id: r for r in rows}


def test_line_rules_take_out_lines_common_in_a_host(spark):
    body = [" ".join(f"t{i}w{k}" for k in range(25)) for i in range(12)]
    menu = "Home  About Contact"
    texts = [f"{b}\n{menu}" for b in body] + [f"{menu}\n" * 9 + "a b c", "p q r s t u v w " * 4, *ODD]
    got = by_id(line_rules.line_frequency_rules(table(spark, texts)))
    assert all(got[i].clean_text == body[i] and got[i].kept for i in range(12))
    depleted, repeated = got[12], got[13]
    assert (depleted.n_dup_lines, depleted.n_boilerplate_words, depleted.kept) == (8, 27, False)
    assert (repeated.n_repeat_words, repeated.base_failed) == (32, True)
    assert [got[i].n_words for i in range(14, 20)] == [0, 0, 0, 1, 1, 30_000]
    elsewhere = table(spark, texts[:12], [f"host{i}" for i in range(12)])
    assert all(r.n_boilerplate_words == 0 for r in by_id(line_rules.line_frequency_rules(elsewhere)).values())
    assert line_rules.line_frequency_rules(table(spark, [])).count() == 0


def test_line_rules_count_documents_in_hosts_of_any_size(spark):
    body = [" ".join(f"t{i}w{k}" for k in range(25)) for i in range(1100)]
    texts = [f"{b}\nFree to share" if i < 10 else b for i, b in enumerate(body)] + ["copied words"] * 10
    rows = table(spark, texts)
    resent = spark.createDataFrame([(5000, "stored again", "s", None, "own")] * 12, SCHEMA)
    unnamed = spark.createDataFrame([(None, "no id", "s", None, "own")] * 10, SCHEMA)
    found = line_rules.line_frequency_rules(rows.union(resent).union(unnamed)).collect()
    out = Counter(r.clean_text for r in found if r.n_boilerplate_words)
    assert out == Counter(body[:10] + [""] * 20)


def test_shards_are_even_and_copies_stay_together(spark):
    draw = random.Random(1)
    texts = ["y" * draw.randrange(400) for _ in range(3000)] + ["same text"] * 5 + ["hot" * 30] * 1500 + [None, ""]
    texts += ["half a shard" * 10] * 370 + ["a fifth" * 20] * 130
    rows = shards.balanced_shards(table(spark, texts), 8).collect()
    sizes, slots = Counter(), {}
    for r in rows:
        assert r.size == len(texts[r.doc_id] or "") + 16
        sizes[r.shard] += r.size
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(rows) == len(texts) and set(sizes) == set(range(8))
    assert max(sizes.values()) <= 1.1 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    for text in ("same text", texts[-131], texts[-1]):
        assert len({r.shard for r in rows if texts[r.doc_id] == text}) == 1
    hot = {r.shard for r in rows if (texts[r.doc_id] or "").startswith("hot")}
    assert 2 <= len(hot) <= 4  # they exceed a shard
    assert shards.balanced_shards(table(spark, []), 8).count() == 0


def test_decontamination_equals_a_search_for_every_window(spark):
    draw = random.Random(2)
    words = [f"w{k}" for k in range(12)]
    items = [(str(i), " ".join(draw.choices(words, k=draw.choice([3, 14, 30])))) for i in range(12)]
    items += [("none", None), ("blank", "..."), (None, "w1 w2 w3")]
    texts = [", ".join(draw.choices(words, k=200)) for _ in range(40)]
    texts += [f"before. {items[i][1].upper()}! after" for i in range(12)] + ODD
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for pass_bytes in (1 << 20, 200):  # in one pass, and in several that add up
        found = decontamination.find_passages(table(spark, texts), benchmark, pass_bytes=pass_bytes)
        got = by_id(decontamination.without_passages(found))
        for i, text in enumerate(texts):
            own, hit, hits = re.findall(r"\w+", (text or "").lower()), set(), set()
            for item, passage in items:
                w = re.findall(r"\w+", (passage or "").lower()) if item else []
                for k in range(max(len(w) - 12, min(len(w), 1))):
                    window = w[k : k + 13]
                    for at in range(len(own) - len(window) + 1):
                        if own[at : at + len(window)] == window:
                            hit |= set(range(at, at + len(window)))
                            hits.add(item)
            row = got[i]
            assert (row.n_words, row.n_hit, row["items"]) == (len(own), len(hit), sorted(hits))
            assert row.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(own))
            left = [w for k, w in enumerate(own) if k not in hit]
            assert re.findall(r"\w+", (row.clean_text or "").lower()) == left


def test_language_of_held_out_texts(spark):
    draw = random.Random(3)
    parts = {"aa": ["tion", "the", "ing", "er"], "bb": ["schl", "ung", "ein", "ö"], "cc": ["ñar", "que", "ció", "os"]}
    known = [(g, " ".join("".join(draw.choices(p, k=3)) for _ in range(40))) for g, p in parts.items() for _ in range(60)]
    labelled = table(spark, [t for _, t in known], langs=[g for g, _ in known])
    model = language.fit(labelled.where("doc_id % 3 <> 0"))
    got = by_id(language.predict(labelled, model))
    assert all(got[i].lang_pred == g and 0 <= got[i].score <= 1 for i, (g, _) in enumerate(known))
    odd = by_id(language.predict(table(spark, [None, "", "123 !?", "The ING"]), model))
    assert [odd[i].lang_pred for i in range(4)] == ["und", "und", "und", "aa"]
    untaught = language.fit(table(spark, []))
    assert {r.lang_pred for r in language.predict(labelled, untaught).collect()} == {"und"}


def test_pseudonyms_keep_format_and_links(spark):
    values = ["4316522678525456", "+1 (743) 555-3824", "152.143.123.131", "2024-02-29", "jo.do@mail.example.com"]
    texts = [f"a {v}, b" for v in values] + [f"{v}." for v in values] + ["4316522678525457 2023-02-29", *ODD]
    got = by_id(pseudonyms.pseudonymised(table(spark, texts), "key made up for the test"))
    for i, value in enumerate(values):
        new = got[i].text[2:-3]
        assert value not in got[i].text and got[i + 5].text == f"{new}." and got[i].n_pseudonyms == 1
        if "@" not in value and value.count(".") == 0:
            assert re.sub(r"\d", "0", new) == re.sub(r"\d", "0", value)
    card = [int(c) for c in got[0].text[2:-3]]
    assert sum(d if k % 2 else sum(divmod(2 * d, 10)) for k, d in enumerate(card)) % 10 == 0
    assert all(got[i].text == texts[i] and got[i].n_pseudonyms == 0 for i in range(10, len(texts)))


def test_pseudonyms_of_other_spellings(spark):
    """Numbers, dates and secrets are made up for the test."""
    values = ["+15550177713", "+33 1 23 45 67 89", "01 23 45 67 89", "5550177713", "0170 1234567", "+49 (0)30 1234567",
              "12/31/1999", "02/29/2024", 'TOKEN = "9233A8BC77D1"', "Api_Key: 9233A8BC77D1"]
    found = pseudonyms.pseudonymised(table(spark, [f"a {v}, b" for v in values]), "key made up for the test")
    new = [r.text[2:-3] for r in found.orderBy("doc_id").collect()]
    for value, other in zip(values, new, strict=True):
        assert other != value and len(other) == len(value)
    assert [re.sub(r"\d", "0", v) for v in new[:8]] == [re.sub(r"\d", "0", v) for v in values[:8]]
    assert new[0] == f"+1{new[3]}" and new[1] == f"+33 {new[2][1:]}"
    assert all(int(v[:2]) <= 12 < int(v[3:5]) for v in new[6:8])
    assert new[8].startswith('TOKEN = "') and new[9].startswith("Api_Key: ")


def test_digit_permutation_gives_each_number_once(spark):
    numbers = spark.range(1000).select(F.lpad(F.col("id").cast("string"), 3, "0").alias("n"))
    got = {r[0] for r in numbers.select(pseudonyms.permuted_digits(F.col("n"), F.lit("k"), "t")).collect()}
    assert got == {f"{i:03}" for i in range(1000)}


def test_quality_learns_from_labels_and_keeps_all_rows(spark):
    draw = random.Random(4)
    texts = []
    for i in range(400):
        words = draw.choices([f"word{k}" for k in range(80)], k=60)
        texts.append(" ".join(f"{w}$$$" if i % 4 == 0 else w for w in words))
    rows = table(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 4 > 0), None) for i in range(250)] + [(None, 1, 0), (3, None, 1)], "doc_id long, quality int, toxic int")
    got = by_id(quality.score(rows, quality.fit(rows, labels)))
    assert sum(got[i].kept == (i % 4 > 0) for i in range(250, 400)) >= 147
    assert len(by_id(quality.score(table(spark, ODD), quality.fit(rows, labels)))) == len(ODD)
    assert quality.fit(rows, labels.where("quality = 1")) is None
    assert all(r.kept is True for r in quality.score(rows, None).collect())


def test_quality_learns_marking_words_that_are_rare(spark):
    draw = random.Random(5)
    common, rare = ([f"{w}{k}" for k in range(100, past)] for w, past in (("word", 130), ("mark", 210)))
    texts = []
    for i in range(4000):
        marks = draw.sample(rare, 3) if i % 9 == 0 else draw.choices(common, k=3)
        texts.append(" ".join(draw.choices(common, k=15) + marks))
    rows = table(spark, texts)
    labels = spark.createDataFrame([(i, 1, int(i % 9 == 0)) for i in range(3000)], "doc_id long, quality int, toxic int")
    got = by_id(quality.score(rows, quality.fit(rows, labels)))
    assert sum(got[i].kept for i in range(3006, 4000, 9)) <= 20
    assert sum(got[i].kept for i in range(3000, 4000) if i % 9) >= 870


def test_scores_equal_counts_over_the_whole_corpus(spark):
    draw = random.Random(6)
    texts = [" ".join(draw.choices("a b c d e f g".split(), k=draw.randrange(12))) for _ in range(60)] + ["New A b", None]
    counts, every = Counter(), [(t or "").lower().split() for t in texts]
    for w in every:
        counts.update(tuple(w[k : k + n]) for n in (1, 2, 3) for k in range(len(w) - n + 1))
    size = sum(map(len, every))
    got = by_id(ngram_scores.likelihoods(table(spark, texts), order=3, block_bytes=100))
    for i, w in enumerate(every):
        score = 0.0
        for k in range(len(w)):
            for n in range(min(3, k + 1), 0, -1):
                gram = tuple(w[k - n + 1 : k + 1])
                if n == 1:
                    score += math.log10(max(counts[gram] - 1, 0.5) / size)
                elif counts[gram] > 1:
                    score += math.log10(min((counts[gram] - 1) / max(counts[gram[:-1]] - 1, 1), 1))
                    break
                else:
                    score += math.log10(0.4)
        assert got[i].n_words == len(w) and abs(got[i].log10_score - score) < 1e-6


def test_scores_see_two_words_of_context_by_default(spark):
    texts = ["a b c"] * 9 + ["d b e"] * 9 + ["a b e"]
    got = by_id(ngram_scores.likelihoods(table(spark, texts)))
    assert got[18].log10_score < got[9].log10_score - 0.3


def test_digest_of_no_items(spark):
    empty = spark.range(1).select(F.sha2(F.array_join(F.array().cast("array<string>"), ","), 256)).first()[0]
    assert empty == hashlib.sha256(b"").hexdigest()


def test_totals_are_looked_up_faster_than_by_binary_search():
    """Made-up hashes of a million words, each pair different."""
    words, pairs = np.random.default_rng(4).integers(1, 1 << 56, (2, 1_000_000), dtype=np.uint64)
    known = np.unique(np.concatenate([words, pairs]))
    totals = pa.array([ngram_scores._planes(np.arange(len(known)))], pa.binary())
    replies = pa.table({"turn": [0], "part": [0], "totals": totals})
    taken = {"search": [], "totals": []}
    for _ in range(3):
        start = time.process_time()
        places = [np.searchsorted(known, grams) for grams in (words, pairs)]
        middle = time.process_time()
        counts = ngram_scores._counts([words, pairs], replies, 1)
        taken["search"].append(middle - start)
        taken["totals"].append(time.process_time() - middle)
        assert all((a == b).all() for a, b in zip(places, counts, strict=True))
    assert min(taken["totals"]) < min(taken["search"])

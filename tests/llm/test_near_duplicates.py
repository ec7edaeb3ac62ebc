import random
import time
from collections import Counter

import numpy as np

from apothecary.llm import near_duplicates
from apothecary.llm.components import component_labels


def brute_force(rows, words=4, percent=85):
    sets = {}
    for i, text in rows:
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[k : k + words]) for k in range(max(len(w) - words + 1, min(len(w), 1)))}
    parent = {i: i for i in sets}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= percent * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                parent[y] = x
    return {i: (len(s), top(i)) for i, s in sets.items()}


def test_equals_all_pairs_on_groups_of_edited_copies(spark, monkeypatch):
    """Small cells and a small broadcast bound, so that large groups are cut and tables shuffled."""
    monkeypatch.setattr(near_duplicates, "CELL_SETS", 20)
    monkeypatch.setattr(near_duplicates, "BROADCAST_ROWS", 0)
    draw = random.Random(5)
    vocabulary = [f"w{k}" for k in range(60)]
    bases = [[draw.choice(vocabulary) for _ in range(80)] for _ in range(3)]
    rows = []
    for i in range(240):  # made-up texts, damaged on purpose
        words = list(bases[i % 3])
        for _ in range(draw.choice([0, 0, 1, 1, 2, 3, 4])):
            words[draw.randrange(80)] = draw.choice(vocabulary)
        rows.append((i, " ".join(words[: draw.choice([80, 80, 78, 3, 40])])))
    rows += [(900, None), (901, ""), (902, " \n"), (903, "One two"), (904, "one  TWO")]
    table = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, component_id int")
    got = near_duplicates.near_duplicate_components(table).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(rows)
    assert Counter(r.doc_id for r in got) == Counter(i for i, _ in rows)


def test_empty_table_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert near_duplicates.near_duplicate_components(spark.createDataFrame([], schema)).count() == 0
    rows = spark.createDataFrame([(1, "a b c d e"), (1, "a b c d e"), (None, "a b c d e")], schema)
    got = near_duplicates.near_duplicate_components(rows).collect()
    assert [r.component_id for r in got] == [1, 1, 1]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    got = {r.vertex: r.label for r in component_labels(links).collect()}
    assert got == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_outlines_never_overstate_the_difference():
    draw = np.random.default_rng(3)
    for size in (1, 40, 64, 127, 128, 700, 5000):
        grams = draw.integers(0, 1 << 63, 2 * size, dtype=np.uint64)
        a = grams[:size]
        for start in (0, 1, size // 8, size):
            b = grams[start : start + size + size // 10]
            packed = [np.frombuffer(near_duplicates._outline(x), dtype=np.uint64) for x in (a, b)]
            differ = near_duplicates._differing_bits(*packed)
            assert differ <= len(np.setxor1d(a, b))
            if start == size >= 700:
                assert differ > 0.2 * size


def test_a_passage_quoted_by_many_unlike_texts_does_not_pair_them(spark, monkeypatch):
    """Made-up texts, one in a hundred quoting one passage; copies among them are still found."""
    compared = []
    links = near_duplicates._links

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return links(pairs, *rest)

    monkeypatch.setattr(near_duplicates, "_links", counted)
    draw = random.Random(8)
    passage = [f"p{k}" for k in range(30)]
    rows = []
    for i in range(20_000):
        words = [f"w{draw.randrange(10**6)}" for _ in range(40)]
        rows.append((i, " ".join(words[:20] + passage * (i % 100 == 0) + words[20:])))
    rows += [(20_000 + i, rows[i][1] + " end") for i in range(0, 1000, 50)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_components(table).collect()}
    assert got == {i: i - 20_000 if i >= 20_000 else i for i, _ in rows}
    assert sum(compared) < 2000  # 200 texts that quote the passage would make 19,900 pairs


def test_a_text_costs_no_more_with_many_frequent_runs_of_words(spark, monkeypatch):
    """Made-up hashes; going through all of them for each of the short texts would take minutes."""
    texts = spark.range(10_000).selectExpr("id", "concat('a b c d ', id) AS text").coalesce(1)
    seconds = []
    for n in (1000, 2_000_000):
        frequent = np.unique(np.random.default_rng(2).integers(0, 1 << 63, n, dtype=np.uint64))
        monkeypatch.setattr(near_duplicates, "_frequent", lambda *_, f=frequent: (f, np.full(len(f), 9)))
        start = time.monotonic()
        assert near_duplicates._described(texts, "text", 4, 85).agg({"n_shingles": "sum"}).first()[0] == 20_000
        seconds.append(time.monotonic() - start)
    assert seconds[1] < 3 * seconds[0] + 10

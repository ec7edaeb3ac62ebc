import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from apothecary.llm.text_hashes import HashPlaces, shingles, spaced_word_bytes, words_of

TEXTS = st.lists(st.one_of(st.none(), st.text(alphabet="aBbéÉ \t\n\x0b.", max_size=30)), max_size=8)


def _words(text):
    return (text or "").encode().lower().split()


@settings(max_examples=200, deadline=None)
@given(TEXTS)
def test_equal_words_have_equal_hashes_and_different_words_different_ones(texts):
    found = words_of(pa.array(texts, pa.string()), spaced_word_bytes())
    assert found.counts().tolist() == [len(_words(t)) for t in texts]
    words = [w for t in texts for w in _words(t)]
    pairs = set(zip(words, found.hashes.tolist(), strict=True))
    assert len(pairs) == len(set(words)) == len(set(found.hashes.tolist()))


@settings(max_examples=100, deadline=None)
@given(TEXTS)
def test_shingles_stay_inside_their_text(texts):
    grams = shingles(words_of(pa.array(texts, pa.string()), spaced_word_bytes()), 3)
    expected = []
    for text in texts:
        w = _words(text)
        expected += [tuple(w[k : k + 3]) for k in range(max(len(w) - 2, min(len(w), 1)))]
    assert len(expected) == len(grams.hashes)
    assert len(set(zip(expected, grams.hashes.tolist(), strict=True))) == len(set(expected))


def test_a_word_longer_than_a_stretch_is_one_word():
    long = "x" * 700_000
    found = words_of(pa.array([f"a {long} b", long]), spaced_word_bytes())
    assert found.counts().tolist() == [3, 1]
    assert found.hashes[1] == found.hashes[3]
    assert len(np.unique(found.hashes)) == 3


@settings(max_examples=100, deadline=None)
@given(st.sets(st.integers(0, 2**56 - 1)), st.lists(st.integers(0, 2**56 - 1)), st.sampled_from([56, 64]))
def test_places_of_hashes(keys, others, bits):
    keys = sorted(keys)
    places = HashPlaces(np.array(keys, dtype=np.uint64), bits)
    wanted = [*keys, *others, 0, 2**bits - 1]
    expected = [keys.index(h) if h in keys else -1 for h in wanted]
    assert places.of(np.array(wanted, dtype=np.uint64)).tolist() == expected

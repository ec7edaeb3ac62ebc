import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from apothecary.llm import jobs, sentence_pieces

PATH = jobs.vocabulary_path(name=jobs.PIECE_MODEL)


@pytest.fixture(scope="module")
def both():
    return sentence_pieces.PrefixTable(*sentence_pieces.read_model(PATH)), SentencePieceProcessor(model_file=PATH)


@settings(max_examples=1000, deadline=None)
@given(text=st.text(alphabet="aehinrst  ▁\n\t\r\x00-=.0é日🙂\xa0́", max_size=60))
def test_equals_the_sentencepiece_library(both, text):
    mine, library = both
    ids = mine.encode(text)
    assert ids.tolist() == library.encode(text, add_eos=True)
    assert mine.decode(ids) == library.decode(ids.tolist())


def test_documents_with_odd_rows(spark, both):
    texts = [None, "", "  two  blanks ", "x</s>y", "ab" * 50_000, " " * 3000, "same", "same"]
    rows = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, N_Tokens int")
    got = {r.doc_id: r for r in sentence_pieces.encode(rows, PATH).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        ids = both[1].encode(text or "", add_eos=True)
        assert (got[i].token_ids, got[i].n_tokens, got[i].text) == (ids, len(ids), text)
        assert got[i].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert got[i].decoded_sha256 == hashlib.sha256(both[1].decode(ids).encode()).hexdigest()
    assert sentence_pieces.encode(rows.limit(0), PATH, digests_only=True).count() == 0

import hashlib
import os
import struct

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from apothecary.llm import byte_pairs, jobs

PATH = jobs.vocabulary_path()


@pytest.fixture(scope="module")
def both():
    library = Tokenizer.from_file(PATH)
    library.no_truncation()
    library.no_padding()
    with open(PATH, encoding="utf-8") as f:
        return byte_pairs.BytePairs(f.read()), library


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(st.text(alphabet="adelstv'’éİΣσß1²٣ \n\x1c\xa0*!<|>日é🙂", max_size=40), max_size=5))
def test_equals_the_tokenizers_library(both, texts):
    mine, library = both
    for text, packed in zip(texts, mine.encode(texts), strict=True):
        ids = library.encode(text, add_special_tokens=False).ids
        assert list(struct.unpack(f"<{len(packed) // 4}I", packed)) == ids
        assert mine.decode(packed) == library.decode(ids, skip_special_tokens=False)


def test_documents_with_odd_rows(spark, both):
    texts = [None, "", "x<|endoftext|>y", "a" * 50_000, "same", "same"]
    rows = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    got = {r.doc_id: r for r in byte_pairs.encode(rows, PATH).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        ids = both[1].encode(text or "", add_special_tokens=False).ids
        packed = struct.pack(f"<{len(ids)}I", *ids)
        assert (got[i].n_tokens, bytes(got[i].token_ids)) == (len(ids), packed)
        assert got[i].ids_sha256 == hashlib.sha256(packed).hexdigest()
        assert got[i].text == text
    assert os.path.basename(PATH) == jobs.VOCABULARY
    assert byte_pairs.encode(rows.limit(0), PATH).count() == 0

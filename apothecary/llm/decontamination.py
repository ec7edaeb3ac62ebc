"""Benchmark passages in training documents, found with a full-text index per shard.

Every run of 13 consecutive words of a benchmark item is a phrase; a shorter item is one
phrase. Each task turns its documents, shard by shard, into an index over words, searches
all phrases in it backwards, and merges what it finds into spans of words to remove.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apothecary.llm.columns import free_name, other_columns
from apothecary.llm.text_hashes import (
    alphanumeric_word_bytes,
    places_in,
    slices_by_size,
    words_of,
)
from apothecary.llm.word_index import WordIndex

#: Consecutive words of an item that make a match.
PHRASE_WORDS = 13
#: A document is contaminated if at least one in so many of its words is hit.
CONTAMINATED_ONE_IN = 20
#: Texts of one indexed shard hold about so many bytes.
SHARD_BYTES = 8 << 20
#: Benchmark texts that one pass over the documents searches for; more take further passes.
PASS_BYTES = 16 << 20

_RESULTS = ["n_words", "n_hit", "n_items", "spans", "items", "contaminated", "clean_text"]


@dataclass
class Phrases:
    """Phrases as rows of word numbers, and the items each comes from."""

    vocabulary: np.ndarray
    rows: np.ndarray
    lengths: np.ndarray
    phrase_of: np.ndarray
    item_of: np.ndarray
    item_ids: list[str]

    @staticmethod
    def of(items: list[tuple[str, str]], phrase_words: int) -> Phrases:
        words = words_of(pa.array([t for _, t in items], pa.string()), alphanumeric_word_bytes())
        vocabulary, numbers = np.unique(words.hashes, return_inverse=True)
        found: dict[tuple[int, ...], set[int]] = {}
        for i in range(len(items)):
            own = (numbers[words.starts[i] : words.starts[i + 1]] + 1).tolist()
            for k in range(max(len(own) - phrase_words + 1, min(len(own), 1))):
                found.setdefault(tuple(own[k : k + phrase_words]), set()).add(i)
        rows = np.zeros((len(found), phrase_words), dtype=np.int64)
        for k, phrase in enumerate(found):
            rows[k, : len(phrase)] = phrase
        pairs = [(k, i) for k, of in enumerate(found.values()) for i in sorted(of)]
        phrase_of, item_of = np.array(pairs, dtype=np.int64).reshape(-1, 2).T
        return Phrases(
            vocabulary, rows, np.count_nonzero(rows, axis=1), phrase_of, item_of, [i for i, _ in items]
        )


def _find(phrases: Phrases, hashes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Phrases found in a shard and the word at which each occurrence begins.

    A stretch of words that all occur in phrases, but fewer than the shortest phrase has,
    can hold none; such stretches stay out of the index.
    """
    none = np.zeros(0, dtype=np.int64)
    if not len(phrases.rows) or not len(hashes):
        return none, none
    numbers = places_in(phrases.vocabulary, hashes) + 1
    known = np.flatnonzero(numbers)
    if not len(known):
        return none, none
    text_begins = np.zeros(len(hashes) + 1, dtype=bool)
    text_begins[starts] = True
    new = np.r_[True, (np.diff(known) > 1) | text_begins[known[1:]]]
    stretch = np.cumsum(new) - 1
    kept = np.bincount(stretch)[stretch] >= phrases.lengths.min()
    known, new = known[kept], new[kept]
    if not len(known):
        return none, none
    at = np.arange(len(known)) + np.cumsum(new)  # a separator goes before each stretch
    symbols = np.zeros(at[-1] + 1, dtype=np.int64)
    symbols[at] = numbers[known]
    word_at = np.full(len(symbols), -1, dtype=np.int64)
    word_at[at] = known
    index = WordIndex(symbols, len(phrases.vocabulary))
    low, high = index.search(phrases.rows, phrases.lengths)
    times = high - low
    phrase = np.repeat(np.arange(len(low)), times)
    rows = np.repeat(low - (np.cumsum(times) - times), times) + np.arange(times.sum())
    return phrase, word_at[index.locate(rows)]


def _scan(documents: DataFrame, text_col: str, items: list[tuple[str, str]], phrase_words: int,
          state_col: str, keep_text: bool) -> DataFrame:
    """Adds what one set of items hits to the spans and items found so far."""
    carried = [c for c in documents.columns if c != state_col and (keep_text or c != text_col)]
    kinds = dict(documents.dtypes)
    state = (
        "struct<n_words:bigint,spans:array<struct<first:bigint,past:bigint,byte:bigint,"
        "byte_past:bigint>>,items:array<string>>"
    )
    schema = ", ".join([*(f"`{c}` {kinds[c]}" for c in carried), f"`{state_col}` {state}"])
    has_state = state_col in documents.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = Phrases.of(items, phrase_words)
        table = alphanumeric_word_bytes()
        for whole in batches:
            for batch in slices_by_size(whole, text_col, SHARD_BYTES):
                words = words_of(batch.column(text_col), table)
                before = batch.column(state_col).to_pylist() if has_state else None
                found = _document_hits(phrases, words, before)
                columns = [batch.column(c) for c in carried]
                yield pa.RecordBatch.from_arrays([*columns, found], names=[*carried, state_col])

    return documents.mapInArrow(run, schema)


_STATE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("spans", pa.list_(pa.struct([(n, pa.int64()) for n in ("first", "past", "byte", "byte_past")]))),
        ("items", pa.list_(pa.string())),
    ]
)


def _document_hits(phrases: Phrases, words, before: list[dict] | None) -> pa.Array:
    """Merged spans of hit words and the hit items of each document of a shard."""
    n = len(words.starts) - 1
    phrase, first = _find(phrases, words.hashes, words.starts)
    change = np.zeros(len(words.hashes) + 1, dtype=np.int64)
    np.add.at(change, first, 1)
    np.add.at(change, first + phrases.lengths[phrase], -1)
    items: list[set[str]] = [set() for _ in range(n)]
    text_of = np.searchsorted(words.starts, first, side="right") - 1
    pairs = np.unique(np.stack([text_of, phrase]), axis=1)
    for text, k in pairs.T.tolist():
        low, high = np.searchsorted(phrases.phrase_of, [k, k + 1])
        items[text].update(phrases.item_ids[i] for i in phrases.item_of[low:high])
    for i, old in enumerate(before or ()):
        items[i].update(old["items"])
        for span in old["spans"]:
            change[words.starts[i] + span["first"]] += 1
            change[words.starts[i] + span["past"]] -= 1
    hit = np.cumsum(change[:-1]) > 0
    edge = np.diff(np.r_[False, hit, False].astype(np.int8))
    begins, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    spans: list[list[dict]] = [[] for _ in range(n)]
    text_bytes = words.text_starts
    for a, b in zip(begins.tolist(), ends.tolist(), strict=True):
        while a < b:  # a span that runs on into the next text is cut there
            text = int(np.searchsorted(words.starts, a, side="right")) - 1
            past = min(b, int(words.starts[text + 1]))
            spans[text].append(
                {
                    "first": a - int(words.starts[text]),
                    "past": past - int(words.starts[text]),
                    "byte": int(words.begins[a] - text_bytes[text]),
                    "byte_past": int(words.ends[past - 1] - text_bytes[text]),
                }
            )
            a = past
    counts = words.counts().tolist()
    return pa.array(
        [
            {"n_words": w, "spans": s, "items": sorted(i)}
            for w, s, i in zip(counts, spans, items, strict=True)
        ],
        type=_STATE,
    )


def find_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    phrase_words: int = PHRASE_WORDS,
    keep_text: bool = True,
    pass_bytes: int = PASS_BYTES,
) -> DataFrame:
    """Marks the benchmark passages in every document.

    Words are runs of ASCII letters and digits and all non-ASCII characters, without regard
    to ASCII case. Added columns: ``n_words``, ``n_hit`` (words inside any occurrence),
    ``n_items`` and ``items`` (ids of the items hit, as sorted strings), ``spans`` (merged
    runs of hit words, with their bytes in the text) and ``contaminated`` (at least one word
    in 20 is hit). Null or empty texts have no words; items without words or without an id
    are not searched for. Without ``keep_text`` the text column is left out. Input columns of
    these names are replaced. Benchmark texts go to the tasks in sets of a bounded size, each
    in a further pass over the same documents.
    """
    wanted = benchmark.where(F.col(item_id_col).isNotNull() & F.col(item_text_col).isNotNull())
    wanted = wanted.select(F.col(item_id_col).cast("string").alias("id"), F.col(item_text_col).alias("text"))
    total = wanted.agg(F.sum(F.octet_length("text")).alias("n")).first()["n"] or 0
    sets = total // pass_bytes + 1
    state = free_name(documents, "found")
    rows = documents.select(*other_columns(documents, _RESULTS))
    for k in range(sets):
        chosen = wanted.where(F.pmod(F.xxhash64("id", "text"), F.lit(sets)) == k)
        items = [(r.id, r.text) for r in chosen.collect()]
        rows = _scan(rows, text_col, items, phrase_words, state, keep_text or k < sets - 1)
    spans = F.col(state)["spans"]
    hit = F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["past"] - s["first"])
    counted = rows.withColumns(
        {
            "n_words": F.col(state)["n_words"],
            "n_hit": hit,
            "n_items": F.size(F.col(state)["items"]).cast("long"),
            "items": F.col(state)["items"],
            "spans": spans,
        }
    ).drop(state)
    return counted.withColumn("contaminated", _contaminated(F.col("n_hit"), F.col("n_words")))


def _contaminated(n_hit: Column, n_words: Column) -> Column:
    return (n_hit > 0) & (CONTAMINATED_ONE_IN * n_hit >= n_words)


def without_passages(found: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds ``clean_text``: each text without the bytes of its marked spans."""
    raw = F.encode(F.col(text_col), "UTF-8")
    ends = F.concat(F.array(F.lit(0).cast("long")), F.transform("spans", lambda s: s["byte_past"]))
    begins = F.concat(F.transform("spans", lambda s: s["byte"]), F.array(F.octet_length(text_col).cast("long")))
    kept = F.zip_with(
        ends, begins, lambda a, b: F.decode(F.substr(raw, (a + 1).cast("int"), (b - a).cast("int")), "UTF-8")
    )
    clean = F.when(F.size("spans") == 0, F.col(text_col)).otherwise(F.array_join(kept, ""))
    return found.withColumn("clean_text", clean)

"""How likely each document is under an n-gram model of the whole corpus (stupid backoff).

A word scores the share of its n-gram among the occurrences of the n-gram's context; where the
n-gram occurs nowhere else, the next shorter one counts, at a discount. The work is a join of
two tables:

* documents are dealt into blocks, and each block asks once for every word and pair it holds;
* the requests go to the partition of the n-gram's hash, which adds up the counts of all
  blocks: together these partitions are the count tables of the corpus;
* each block takes the totals back. A longer n-gram can occur elsewhere only if both n-grams
  one word shorter do, so the next round asks only for those, one length at a time;
* with all totals at hand each block sums its documents' scores.

A frequent n-gram crosses the network once per block, however often it occurs.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apothecary.llm.columns import other_columns
from apothecary.llm.shared_tables import written
from apothecary.llm.text_hashes import HashPlaces, mix, spaced_word_bytes, words_of

ORDER = 3
DISCOUNT = 0.4
#: Text bytes of a block. A task needs about 40 times this much memory. Blocks and partitions
#: both grow in number with the corpus, so larger blocks suit larger corpora.
BLOCK_BYTES = 8 << 20
_HASH_BITS = 56
_RESULTS = ["n_words", "log10_score", "mean_log10_score"]


def _planes(values: np.ndarray) -> bytes:
    """The values' first bytes, then their second bytes and so on, which compress well."""
    width = values.dtype.itemsize
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, width).T.tobytes()


def _from_planes(data: bytes, dtype: type) -> np.ndarray:
    width = np.dtype(dtype).itemsize
    flat = np.frombuffer(data, np.uint8).reshape(width, -1).T
    return np.ascontiguousarray(flat).view(dtype).ravel()


def _grams(texts: pa.Array, order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """For each length from 1 the hash of the n-gram that ends at each word, 0 if there is none.

    Hashes have 56 bits. Among ten million million n-grams one in 7,000 shares its hash.
    """
    words = words_of(texts, spaced_word_bytes())
    place = np.arange(len(words.hashes)) - np.repeat(words.starts[:-1], words.counts())
    out = [mix(words.hashes + np.uint64(1))]
    for n in range(2, order + 1):
        longer = np.zeros_like(out[0])
        longer[1:] = mix(out[-1][:-1] * np.uint64(0x9E3779B97F4A7C15) + words.hashes[1:])
        longer[place < n - 1] = 0
        out.append(longer)
    return [gram >> np.uint64(64 - _HASH_BITS) for gram in out], words.counts()


def _next_asked(grams: list[np.ndarray], counts: list[np.ndarray]) -> list[np.ndarray]:
    """The n-grams whose totals are wanted next, 0 elsewhere: words and pairs, then longer ones."""
    if not counts:
        return grams[:2]
    both = counts[-1] > 1
    both[1:] &= counts[-1][:-1] > 1
    return [np.where(both, grams[len(counts)], np.uint64(0))]


def _different(grams: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The different n-grams in ascending order and how often each stands here."""
    every = np.concatenate(grams)
    return np.unique(every[every != 0], return_counts=True)


def _counts(grams: list[np.ndarray], replies: pa.Table | None, rounds: int) -> list[np.ndarray]:
    """By length, how often the n-gram that ends at each word occurs in the corpus.

    An n-gram nobody asked for counts 0; it occurs nowhere else.
    """
    counts: list[np.ndarray] = []
    for turn in range(rounds):
        own = replies.filter(pc.equal(replies["turn"], turn)).sort_by("part")
        totals = np.concatenate([*(_from_planes(t.as_py(), np.int64) for t in own["totals"]), [0]])
        wanted = _next_asked(grams, counts)
        places = HashPlaces(_different(wanted)[0], _HASH_BITS)
        counts += [totals[places.of(gram)] for gram in wanted]  # the last total, 0, is that of none
    return counts


def _scores(grams: list[np.ndarray], counts: list[np.ndarray], discount: float):
    """Each word's log score without the size of the corpus, and whether that has to come in."""
    left = np.ones(len(grams[0]), dtype=bool)
    out = np.zeros(len(left))
    for n in range(len(grams) - 1, 0, -1):
        context = np.concatenate([[0.0], counts[n - 1][:-1]])
        found = left & (counts[n] > 1)  # it occurs elsewhere too
        share = (counts[n][found] - 1) / np.maximum(context[found] - 1, 1)
        out[found] += np.log10(np.minimum(share, 1))
        left &= ~found
        out[left & (grams[n] != 0)] += math.log10(discount)
    out[left] += np.log10(np.maximum(counts[0][left] - 1, 0.5))
    return out, left


def likelihoods(
    documents: DataFrame,
    text_col: str = "text",
    order: int = ORDER,
    discount: float = DISCOUNT,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Scores every document by n-grams of up to ``order`` words, counted over all documents.

    Words are parted by ASCII white space, without regard to ASCII case. An occurrence does
    not count for itself: an n-gram found only once is taken as unseen, and a word found only
    once as half an occurrence. Added columns: ``n_words``, ``log10_score`` (sum over the
    words) and ``mean_log10_score``. Texts that are null or have no words get 0, 0.0 and null.
    The text column is left out, input columns of the added names are replaced.
    """
    size = documents.agg(F.sum(F.octet_length(text_col)).alias("n")).first()["n"] or 0
    blocks = int(size // block_bytes) + 1
    rounds = max(order - 1, 1)
    rest = other_columns(documents, [*_RESULTS, text_col])
    row_key = F.pmod(F.xxhash64(text_col, *rest), F.lit(blocks)).cast("int")
    dealt = documents.select(
        row_key.alias("block"), F.struct(*rest).alias("rest"), F.col(text_col).alias("text")
    )

    def requests(turn: int, key: tuple, group: pa.Table, replies: pa.Table | None) -> pa.Table:
        grams, _ = _grams(_column(group), order)
        asked, times = _different(_next_asked(grams, _counts(grams, replies, turn)))
        part = ((asked >> np.uint64(24)) * np.uint64(blocks)) >> np.uint64(32)
        cuts = np.searchsorted(part, np.arange(blocks + 1).astype(np.uint64))
        filled = np.flatnonzero(np.diff(cuts))
        return pa.table(
            {
                "block": pa.array([key[0].as_py()] * len(filled), pa.int32()),
                "part": pa.array(filled, pa.int32()),
                "grams": pa.array([_planes(asked[cuts[p] : cuts[p + 1]]) for p in filled], pa.binary()),
                "counts": pa.array(
                    [_planes(times[cuts[p] : cuts[p + 1]].astype(np.int64)) for p in filled], pa.binary()
                ),
            }
        )

    def total(group: pa.Table) -> pa.Table:
        grams = [_from_planes(g.as_py(), np.uint64) for g in group["grams"]]
        counts = np.concatenate([_from_planes(c.as_py(), np.int64) for c in group["counts"]])
        every = np.concatenate(grams)
        order_of = np.argsort(every, kind="stable")
        begins = np.flatnonzero(np.r_[True, np.diff(every[order_of]) != 0])
        sums = np.add.reduceat(counts[order_of], begins)
        totals = np.empty_like(counts)
        totals[order_of] = np.repeat(sums, np.diff(np.r_[begins, len(every)]))
        ends = np.cumsum([0, *map(len, grams)])
        return pa.table(
            {
                "block": group["block"],
                "part": group["part"],
                "totals": pa.array(
                    [_planes(totals[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary()
                ),
            }
        )

    def answer(group: pa.Table, replies: pa.Table) -> pa.Table:
        grams, counts = _grams(_column(group), order)
        score, by_size = _scores(grams, _counts(grams, replies, rounds), discount)
        owner = np.repeat(np.arange(len(group)), counts)
        return pa.table(
            {
                "rest": group["rest"],
                "n_words": pa.array(counts, pa.int64()),
                "partial": np.bincount(owner, score, minlength=len(group)),
                "by_size": pa.array(np.bincount(owner[by_size], minlength=len(group)), pa.int64()),
            }
        )

    def asker(turn: int) -> Callable[[tuple, pa.Table, pa.Table], pa.Table]:
        return lambda key, group, replies: requests(turn, key, group, replies)

    def totals_of(asked: DataFrame, turn: int) -> DataFrame:
        totals = asked.groupBy("part").applyInArrow(total, "block int, part int, totals binary")
        return totals.withColumn("turn", F.lit(turn))

    asked_kind = "block int, part int, grams binary, counts binary"
    texts = dealt.groupBy("block")
    replies = totals_of(texts.applyInArrow(lambda key, group: requests(0, key, group, None), asked_kind), 0)
    for turn in range(1, rounds):
        asked = texts.cogroup(replies.groupBy("block")).applyInArrow(asker(turn), asked_kind)
        replies = replies.union(totals_of(asked, turn))
    kind = dict(dealt.dtypes)["rest"]
    scored = written(
        dealt.groupBy("block")
        .cogroup(replies.groupBy("block"))
        .applyInArrow(answer, f"rest {kind}, n_words long, partial double, by_size long"),
        "scores",
    )
    words = scored.agg(F.sum("n_words").alias("n")).first()["n"] or 1
    log_score = F.col("partial") - F.col("by_size") * math.log10(max(words, 1))
    return scored.select(
        "rest.*",
        "n_words",
        log_score.alias("log10_score"),
        F.when(F.col("n_words") > 0, log_score / F.col("n_words")).alias("mean_log10_score"),
    )


def _column(group: pa.Table) -> pa.Array:
    return group.column("text").combine_chunks().cast(pa.large_string())

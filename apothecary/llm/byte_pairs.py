"""Byte-pair encoding of whole texts with a published vocabulary, and decoding back.

``encode`` reads a ``tokenizers`` JSON file of a lower-casing word-level BPE (NFC, lower
case, words cut by a pattern, bytes shown as printable characters, ``</w>`` at a word's end)
and gives the ids that library gives. New words of a batch are merged together: their symbols
lie in one flat array, and each round finds every word's lowest-ranked pair by binary search
over the sorted pair keys and joins it. Texts are rows of an ordinary scan, so nothing is
shuffled; each Python worker keeps a bounded cache of words it has merged before.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apothecary.llm.text_hashes import slices_by_size

#: Texts encoded together hold about so many bytes.
BATCH_BYTES = 1 << 20
#: Merged words kept by a Python worker; at the bound the cache starts anew.
CACHED_WORDS = 100_000
#: Longer words are merged but not kept.
CACHED_WORD_CHARS = 64
_NO_RANK = np.iinfo(np.int64).max


def printable_bytes() -> list[str]:
    """The character that stands for each byte: itself if printable, else one from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


class BytePairs:
    """A vocabulary with its merges, able to encode and decode batches of texts."""

    def __init__(self, vocabulary_json: str):
        spec = json.loads(vocabulary_json)
        model = spec["model"]
        self.suffix: str = model["end_of_word_suffix"]
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        vocab: dict[str, int] = model["vocab"]
        self.token_of = {i: t for t, i in vocab.items()} | {i: t for t, i in added.items()}
        self.added = added
        self.added_pattern = regex.compile(
            "|".join(regex.escape(t) for t in sorted(added, key=len, reverse=True)) or r"(?!)"
        )
        self.word_pattern = regex.compile(_split_pattern(spec["pre_tokenizer"]))
        self.byte_chars = printable_bytes()
        self.first_ids = np.array([vocab[c] for c in self.byte_chars], dtype=np.int64)
        self.last_ids = np.array([vocab[c + self.suffix] for c in self.byte_chars], dtype=np.int64)
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.size = max(self.token_of) + 1
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys, kind="stable")
        self.pair_keys = keys[order]
        self.pair_ranks = order.astype(np.int64)
        self.merged_ids = np.array([vocab[a + b] for a, b in pairs], dtype=np.int64)
        self.cache: dict[str, bytes] = {}

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], _NO_RANK)

    def merge_words(self, words: list[str]) -> list[np.ndarray]:
        """Ids of each word, all words merged in common rounds.

        A round joins, in every word, all places of its lowest-ranked pair from left to
        right. A pair made by a merge always ranks after that merge, so this equals joining
        one pair at a time. Words without a pair left drop out of the next round.
        """
        raw = [w.encode() for w in words]
        sizes = np.fromiter(map(len, raw), dtype=np.int64, count=len(raw))
        data = np.frombuffer(b"".join(raw), dtype=np.uint8)
        ids = self.first_ids[data]
        ends = np.cumsum(sizes)
        ids[ends - 1] = self.last_ids[data[ends - 1]]
        owner = np.repeat(np.arange(len(words)), sizes)
        done: list[np.ndarray | None] = [None] * len(words)
        while len(ids):
            ranks = np.full(len(ids), _NO_RANK)
            same = owner[1:] == owner[:-1]
            ranks[:-1][same] = self._pair_ranks(ids[:-1][same], ids[1:][same])
            begins = np.flatnonzero(np.r_[True, ~same])
            lowest = np.minimum.reduceat(ranks, begins)
            sizes = np.diff(np.r_[begins, len(ids)])
            over = lowest == _NO_RANK
            for k in np.flatnonzero(over):
                done[owner[begins[k]]] = ids[begins[k] : begins[k] + sizes[k]]
            join = (ranks == np.repeat(lowest, sizes)) & (ranks != _NO_RANK)
            join = _leftmost_apart(join)
            ids = ids.copy()
            ids[join] = self.merged_ids[ranks[join]]
            keep = ~np.r_[False, join[:-1]] & ~np.repeat(over, sizes)
            ids, owner = ids[keep], owner[keep]
        return done

    def _words(self, text: str) -> list[str]:
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return self.word_pattern.findall(text)

    def _parts(self, text: str) -> list[list[str] | str]:
        """The text's words, cut where it holds an added token as such."""
        parts: list[list[str] | str] = []
        at = 0
        for added in self.added_pattern.finditer(text):
            parts += [self._words(text[at : added.start()]), added[0]]
            at = added.end()
        return [*parts, self._words(text[at:])]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids, packed as little-endian unsigned 32-bit integers."""
        cut = [self._parts(text or "") for text in texts]
        if len(self.cache) > CACHED_WORDS:
            self.cache.clear()
        known = self.cache
        words = {w for parts in cut for part in parts if isinstance(part, list) for w in part}
        new = [w for w in words if w not in known]
        for word, ids in zip(new, self.merge_words(new), strict=True):
            known[word] = ids.astype("<u4").tobytes()
        packed = [
            b"".join(
                self.added[part].to_bytes(4, "little")
                if isinstance(part, str)
                else b"".join(map(known.__getitem__, part))
                for part in parts
            )
            for parts in cut
        ]
        for word in new:
            if len(word) > CACHED_WORD_CHARS:
                del known[word]
        return packed

    def decode(self, packed_ids: bytes) -> str:
        """Tokens of the ids with a blank between, as the vocabulary names no decoder."""
        return " ".join(map(self.token_of.__getitem__, np.frombuffer(packed_ids, "<u4").tolist()))


def _split_pattern(pre_tokenizer: dict) -> str:
    parts = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    return next(p["pattern"]["Regex"] for p in parts if p["type"] == "Split")


def _leftmost_apart(join: np.ndarray) -> np.ndarray:
    """Of places that follow one another directly, the first, third and so on."""
    at = np.flatnonzero(join)
    if len(at) < 2:
        return join
    new_run = np.r_[True, np.diff(at) > 1]
    run_start = np.maximum.accumulate(np.where(new_run, np.arange(len(at)), 0))
    out = np.zeros_like(join)
    out[at[(np.arange(len(at)) - run_start) % 2 == 0]] = True
    return out


def encode(
    documents: DataFrame,
    vocabulary_path: str,
    text_col: str = "text",
    digests_only: bool = False,
) -> DataFrame:
    """Adds each text's token ids and what they decode to.

    Columns added: ``token_ids`` (binary, little-endian unsigned 32-bit integers),
    ``n_tokens``, ``decoded``, and the SHA-256 hex digests ``ids_sha256`` and
    ``decoded_sha256``. With ``digests_only`` the ids and the decoded text are left out.
    A null or empty text has no ids. Columns of these names in the input are replaced.
    """
    with open(vocabulary_path, encoding="utf-8") as f:
        source = f.read()
    added = [
        ("token_ids", pa.binary(), "binary"),
        ("decoded", pa.string(), "string"),
        ("n_tokens", pa.int64(), "long"),
        ("ids_sha256", pa.string(), "string"),
        ("decoded_sha256", pa.string(), "string"),
    ]
    if digests_only:
        added = added[2:]
    names = {name for name, _, _ in added}
    kept = documents.select(
        [F.col(f"`{c}`") for c in documents.columns if c not in names or c == text_col]
    )
    carried = [c for c in kept.columns if c not in names and not (digests_only and c == text_col)]
    kinds = dict(kept.dtypes)
    schema = ", ".join(f"`{c}` {kinds[c]}" for c in carried) + "".join(
        f", {name} {kind}" for name, _, kind in added
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = BytePairs(source)
        for whole in batches:
            for batch in slices_by_size(whole, text_col, BATCH_BYTES):
                ids, shown, counts, ids_hex, shown_hex = [], [], [], [], []
                for packed in coder.encode(batch.column(text_col).to_pylist()):
                    text = coder.decode(packed)
                    counts.append(len(packed) // 4)
                    ids_hex.append(hashlib.sha256(packed).hexdigest())
                    shown_hex.append(hashlib.sha256(text.encode()).hexdigest())
                    if not digests_only:
                        ids.append(packed)
                        shown.append(text)
                made = [counts, ids_hex, shown_hex] if digests_only else [
                    ids, shown, counts, ids_hex, shown_hex,
                ]
                columns = [batch.column(c) for c in carried] + [
                    pa.array(values, type=kind)
                    for values, (_, kind, _) in zip(made, added, strict=True)
                ]
                yield pa.RecordBatch.from_arrays(columns, names=[*carried, *(a[0] for a in added)])

    return kept.mapInArrow(run, schema)


"""SentencePiece encoding of whole texts with a published byte-pair model, and decoding back.

``encode`` gives the ids that the ``sentencepiece`` library gives for models that only mark
blanks: a blank becomes ``▁``, one more stands before the text, and characters without a piece
become byte pieces. Whatever a text's later characters are, each of its prefixes has one last
piece. A table of these is filled from left to right: an automaton names the pieces that end at
a place, and the one taken is that which can follow the last piece of the prefix before it.
Going back through the table from the end gives the ids, in time that grows with the text alone.
Texts are rows of an ordinary scan, so nothing is shuffled; a Python worker keeps a bounded
number of words and of tested pairs.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from apothecary.llm.columns import free_name, other_columns, quoted
from apothecary.llm.text_hashes import slices_by_size

BLANK = "▁"
#: Texts encoded together hold about so many bytes.
BATCH_BYTES = 1 << 20
#: Encoded words (twice so many at most) and tested pairs kept by a Python worker.
CACHED_WORDS = 200_000
CACHED_PAIRS = 400_000
#: Longer words are encoded but not kept.
CACHED_WORD_CHARS = 64


class _Words(dict):
    """Packed ids by word, encoded when first asked for.

    At the bound all words are set aside and the next ones asked for are taken up again from
    there, so that frequent words stay.
    """

    def __init__(self, word_ids: Callable[[str], list[int]]):
        self.word_ids = word_ids
        self.aside: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        packed = self.aside.get(word) or array("I", self.word_ids(word)).tobytes()
        if len(word) <= CACHED_WORD_CHARS:
            if len(self) >= CACHED_WORDS:
                self.aside = dict(self)
                self.clear()
            self[word] = packed
        return packed


class PrefixTable:
    """The pieces of a model with the order they merge in, able to encode and decode texts."""

    def __init__(self, pieces: tuple[tuple[str, float], ...], byte_ids: tuple[int, ...], end_id: int):
        """``pieces`` lists text and score by id; pieces that no text yields have an empty text."""
        self.scores = {text: score for text, score in pieces if text}
        self.ids = {text: i for i, (text, _) in enumerate(pieces) if text}
        self.texts = [text for text, _ in pieces]
        self.byte_ids = byte_ids
        self.end_id = end_id
        self.shown = [text.replace(BLANK, " ").encode() for text in self.texts]
        for byte, i in enumerate(byte_ids):
            self.shown[i] = bytes([byte])
        self.decimals = [str(i) for i in range(len(pieces))]
        self.automaton = ahocorasick.Automaton()
        for text, i in self.ids.items():
            if len(text) == 1 or self._merged(text) == [text]:
                self.automaton.add_word(text, (len(text), i))
        self.automaton.make_automaton()
        # No piece holds a blank after another character, or one of these characters at all,
        # so pieces never reach across the places where words are cut.
        apart = "".join(c for c in "\n\t\r" if c not in self.ids)
        if any(BLANK in text.lstrip(BLANK) for text in self.ids):
            raise ValueError("the model has pieces that reach across words")
        self.word_pattern = re.compile(f"{BLANK}*[^{BLANK}{apart}]+|{BLANK}+|[^{BLANK}]")
        self.words = _Words(self.word_ids)
        self.pairs: dict[int, bool] = {}

    def _merged(self, text: str) -> list[str]:
        """A short text's pieces by definition: the best-scored pair merges, the leftmost of ties."""
        parts = list(text)
        scores = self.scores
        while True:
            best, at = None, -1
            for k in range(len(parts) - 1):
                score = scores.get(parts[k] + parts[k + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, k
            if at < 0:
                return parts
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def _can_follow(self, left: int, right: int) -> bool:
        """Whether the two pieces stay apart when merging their joint text."""
        if len(self.pairs) >= CACHED_PAIRS:
            self.pairs.clear()
        a, b = self.texts[left], self.texts[right]
        found = self.pairs[left * len(self.texts) + right] = self._merged(a + b) == [a, b]
        return found

    def word_ids(self, word: str) -> list[int]:
        """The word's ids, read backwards from the last piece of each of its prefixes."""
        tested, count = self.pairs.get, len(self.texts)
        last = [-1] * (len(word) + 1)  # -1: none, as at the start and after an unknown character
        sizes = [1] * (len(word) + 1)
        for end, (size, piece) in self.automaton.iter(word):
            end += 1
            if last[end] < 0:
                before = last[end - size]
                if before >= 0:
                    follows = tested(before * count + piece)
                    if not (self._can_follow(before, piece) if follows is None else follows):
                        continue
                last[end], sizes[end] = piece, size
        ids: list[int] = []
        at = len(word)
        while at:
            if last[at] < 0:
                ids += [self.byte_ids[b] for b in reversed(word[at - 1].encode())]
            else:
                ids.append(last[at])
            at -= sizes[at]
        ids.reverse()
        return ids

    def encode(self, text: str | None) -> array:
        """The text's ids and the end id."""
        words = self.word_pattern.findall(BLANK + text.replace(" ", BLANK)) if text else []
        ids = array("I", b"".join(map(self.words.__getitem__, words)))
        ids.append(self.end_id)
        return ids

    def decode(self, ids: array) -> str:
        """The text of the ids, without the blank that encoding puts before it."""
        text = b"".join(map(self.shown.__getitem__, ids)).decode(errors="replace")
        return text.removeprefix(" ")


def read_model(path: str) -> tuple[tuple[tuple[str, float], ...], tuple[int, ...], int]:
    """The arguments of ``PrefixTable`` for a model file; other kinds of model are refused."""
    model = SentencePieceProcessor(model_file=path)
    if model.normalize(" A  ﬁ\n") != f"{BLANK}{BLANK}A{BLANK}{BLANK}ﬁ\n":
        raise ValueError(f"{path} changes texts in other ways than marking blanks")
    every = range(model.get_piece_size())
    silent = {i for i in every if model.is_control(i) or model.is_unknown(i) or model.is_byte(i)}
    pieces = tuple(("" if i in silent else model.id_to_piece(i), model.get_score(i)) for i in every)
    byte_ids = tuple(model.piece_to_id(f"<0x{b:02X}>") for b in range(256))
    if not all(map(model.is_byte, byte_ids)):
        raise ValueError(f"{path} has no byte pieces")
    return pieces, byte_ids, model.eos_id()


@lru_cache(maxsize=1)
def prefix_table(*model) -> PrefixTable:
    """The model's table, built once by each Python worker."""
    return PrefixTable(*model)


def encode(
    documents: DataFrame, model_path: str, text_col: str = "text", digests_only: bool = False
) -> DataFrame:
    """Adds each text's token ids, an end id last, and what they decode to.

    Columns added: ``token_ids`` (array of int), ``decoded``, ``n_tokens``, and the SHA-256 hex
    digests ``ids_sha256`` (of the decimal ids with blanks between) and ``decoded_sha256``. With
    ``digests_only`` the text, the ids and the decoded text are left out. A null or empty text
    has the end id alone; repeated rows are encoded each. Columns of these names in the input
    are replaced, in any case of letters.
    """
    model = read_model(model_path)
    added = {"n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string()}
    if not digests_only:
        added |= {"token_ids": pa.list_(pa.int32()), "decoded": pa.string()}
    dropped = [*added, text_col] if digests_only else list(added)
    text = free_name(documents, "encoded_text")
    kept = documents.select(
        *other_columns(documents, dropped), F.col(quoted(text_col)).cast("string").alias(text)
    )
    carried = kept.columns[:-1]
    schema = StructType(kept.schema.fields[:-1])
    for name, kind in added.items():
        schema = schema.add(name, from_arrow_type(kind))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = prefix_table(*model)
        for whole in batches:
            for batch in slices_by_size(whole, text, BATCH_BYTES):
                made: dict[str, list] = {name: [] for name in added}
                for value in batch.column(text).to_pylist():
                    ids = table.encode(value)
                    shown = table.decode(ids)
                    decimals = " ".join(map(table.decimals.__getitem__, ids))
                    made["n_tokens"].append(len(ids))
                    made["ids_sha256"].append(hashlib.sha256(decimals.encode()).hexdigest())
                    made["decoded_sha256"].append(hashlib.sha256(shown.encode()).hexdigest())
                    if not digests_only:
                        made["token_ids"].append(ids)
                        made["decoded"].append(shown)
                columns = [batch.column(c) for c in carried]
                columns += [pa.array(made[name], type=kind) for name, kind in added.items()]
                yield pa.RecordBatch.from_arrays(columns, names=[*carried, *added])

    return kept.mapInArrow(run, schema)

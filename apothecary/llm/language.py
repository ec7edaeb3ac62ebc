"""Language of a text by its nearest centroid.

A text becomes a vector of hashed byte n-grams of its letters, weighted by TF-IDF and scaled
to length one. Each language has several centroids, found by clustering a bounded sample of
labelled texts; a text takes the language of the centroid with the highest cosine. A text
farther from that centroid than nearly all of its training texts were is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from apothecary.llm.columns import other_columns
from apothecary.llm.shared_tables import written
from apothecary.llm.text_hashes import slices_by_size

#: Hash buckets of the n-grams, and bytes per n-gram.
BUCKETS = 1 << 13
GRAM_BYTES = (2, 3, 4)
#: At most so many labelled texts of each language are learned from.
TEXTS_PER_LANGUAGE = 1000
CENTROIDS = 4
#: This share of a centroid's training texts lies beyond its rejection distance.
REJECTED_SHARE = 0.002
UNDETERMINED = "und"

_LETTER = r"\p{L}"
_PART_BYTES = 4 << 20
_PART_TEXTS = 256


@dataclass
class LanguageModel:
    """Centroids as rows of unit length, the language and the least cosine of each."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    least_cosine: np.ndarray


def _symbol_table() -> np.ndarray:
    """ASCII letters and all non-ASCII bytes stay; anything else counts as a blank."""
    table = np.full(256, 0x20, dtype=np.uint8)
    table[0x61:0x7B] = np.arange(0x61, 0x7B)
    table[0x80:] = np.arange(0x80, 0x100)
    return table


def _counts(texts: pa.Array) -> np.ndarray:
    """How often each n-gram bucket occurs in each text."""
    joined = pc.fill_null(pc.utf8_lower(texts), "").cast(pa.large_string())
    _, offsets, data = joined.buffers()
    bounds = np.frombuffer(offsets, np.int64)[joined.offset : joined.offset + len(joined) + 1]
    raw = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data is not None else np.zeros(0, np.uint8)
    sizes = np.diff(bounds)
    owner = np.repeat(np.arange(len(joined), dtype=np.int64), sizes)
    symbols = _symbol_table().take(raw)
    keep = np.ones(len(symbols), dtype=bool)
    keep[1:] = (symbols[1:] != 0x20) | (symbols[:-1] != 0x20)
    symbols, owner = symbols[keep].astype(np.uint32), owner[keep]
    found = np.zeros(len(joined) * BUCKETS, dtype=np.int64)
    code = symbols
    for n in range(2, max(GRAM_BYTES) + 1):
        if len(code) < 2:
            break
        code = code[:-1] * np.uint32(257) + symbols[n - 1 :]
        if n in GRAM_BYTES:
            within = owner[n - 1 :] == owner[: len(code)]
            bucket = (code * np.uint32(2654435761)) >> np.uint32(32 - BUCKETS.bit_length() + 1)
            place = owner[: len(code)] * BUCKETS + bucket
            found += np.bincount(place[within], minlength=len(found))
    return found.reshape(len(joined), BUCKETS)


def _unit(rows: np.ndarray) -> np.ndarray:
    length = np.sqrt(np.einsum("ij,ij->i", rows, rows))
    return rows / np.maximum(length, 1e-12)[:, None]


def _vectors(texts: pa.Array, idf: np.ndarray) -> np.ndarray:
    return _unit(np.log1p(_counts(texts).astype(np.float32)) * idf)


def _parts(texts: pa.Array) -> Iterator[pa.Array]:
    batch = pa.RecordBatch.from_arrays([texts], names=["text"])
    for piece in slices_by_size(batch, "text", _PART_BYTES):
        for i in range(0, len(piece), _PART_TEXTS):
            yield piece.slice(i, _PART_TEXTS).column("text")


def _clustered(rows: np.ndarray, wanted: int, rounds: int = 15) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means; centroids and each row's cosine to all of them.

    Starts are drawn with a probability that grows with the distance from earlier ones.
    """
    draw = np.random.default_rng(len(rows))
    centroids = _unit(rows.mean(axis=0, keepdims=True))
    far = np.maximum(1 - rows @ centroids[0], 1e-9) ** 2
    while len(centroids) < min(wanted, len(rows)):
        centroids = np.vstack([centroids, rows[draw.choice(len(rows), p=far.astype(np.float64) / far.sum(dtype=np.float64))]])
        far = np.minimum(far, np.maximum(1 - rows @ centroids[-1], 1e-9) ** 2)
    for _ in range(rounds):
        own = np.argmax(rows @ centroids.T, axis=1)
        sums = np.stack([rows[own == k].sum(axis=0) for k in range(len(centroids))])
        filled = np.bincount(own, minlength=len(centroids)) > 0
        centroids = np.where(filled[:, None], _unit(sums), centroids)
    return centroids, rows @ centroids.T


def training_texts(labelled: DataFrame, text_col: str, label_col: str, id_col: str) -> DataFrame:
    """Up to a thousand texts of each language, chosen by the hash of their ids."""
    chosen = (
        labelled.where(F.col(label_col).isNotNull() & F.col(text_col).isNotNull())
        .select(F.col(id_col).alias("id"), F.col(label_col).alias("language"))
        .withColumn(
            "place",
            F.row_number().over(Window.partitionBy("language").orderBy(F.xxhash64("id"), "id")),
        )
        .where(F.col("place") <= TEXTS_PER_LANGUAGE)
        .select("id", "language")
        .distinct()
    )
    texts = labelled.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(label_col).alias("language")
    )
    return texts.join(F.broadcast(chosen), ["id", "language"], "left_semi").select("language", "text")


def fit(
    labelled: DataFrame, text_col: str = "text", label_col: str = "lang", id_col: str = "doc_id"
) -> LanguageModel:
    """Learns the centroids of every language named in the labels.

    Rows without a text or a label are left out. Each language is clustered in a task of its
    own, over a bounded number of texts.
    """
    sample = written(training_texts(labelled, text_col, label_col, id_col), "language-sample")

    def seen(group: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for part in _parts(pa.array(group["text"], pa.string())):
            total += (_counts(part) > 0).sum(axis=0)
        return pd.DataFrame({"texts": [len(group)], "having": [total.tolist()]})

    rows = sample.groupBy("language").applyInPandas(seen, "texts long, having array<long>").collect()
    texts = sum(r.texts for r in rows)
    having = np.sum([r.having for r in rows], axis=0) if rows else np.zeros(BUCKETS)
    idf = np.log((1 + texts) / (1 + having)).astype(np.float32) + np.float32(1)

    def centroids_of(group: pd.DataFrame) -> pd.DataFrame:
        parts = _parts(pa.array(group["text"].sort_values(), pa.string()))
        rows = np.concatenate([_vectors(part, idf) for part in parts])
        centroids, cosines = _clustered(rows, CENTROIDS)
        own, nearest = np.argmax(cosines, axis=1), np.max(cosines, axis=1)
        least = [
            float(np.quantile(nearest[own == k], REJECTED_SHARE)) if (own == k).any() else 0.0
            for k in range(len(centroids))
        ]
        return pd.DataFrame(
            {
                "language": group["language"].iloc[0],
                "centroid": list(centroids.astype(np.float32)),
                "least_cosine": least,
            }
        )

    found = sample.groupBy("language").applyInPandas(
        centroids_of, "language string, centroid array<float>, least_cosine double"
    )
    learned = sorted(found.collect(), key=lambda r: (r.language, r.centroid))
    return LanguageModel(
        idf,
        np.array([r.centroid for r in learned], dtype=np.float32).reshape(-1, BUCKETS),
        [r.language for r in learned],
        np.array([r.least_cosine for r in learned]),
    )


def predict(documents: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Adds ``lang_pred``, its ``score`` (cosine, 0 to 1) and ``lang_rejected``.

    A text that is null or has no letter, and any text under a model that knows no language,
    gets ``und`` with score 0 and is rejected. Equal cosines go to the first language by
    name. The text column and input columns of the added names are left out.
    """
    added = ["lang_pred", "score", "lang_rejected"]
    kept = documents.select(*other_columns(documents, [*added, text_col]))
    carried, kinds = kept.columns, dict(kept.dtypes)
    schema = ", ".join(
        [*(f"`{c}` {kinds[c]}" for c in carried), "lang_pred string, score double, lang_rejected boolean"]
    )
    languages, centroids = np.array([*model.languages, UNDETERMINED], dtype=object), model.centroids

    def scored(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        cosines = _vectors(texts, model.idf) @ centroids.T
        nearest = np.argmax(cosines, axis=1)
        return nearest, cosines[np.arange(len(nearest)), nearest]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text_col)
            lettered = pc.fill_null(pc.match_substring_regex(texts, _LETTER), False).to_numpy(False)
            nearest = np.full(len(texts), len(model.languages))
            cosine = np.zeros(len(texts))
            if len(model.languages) and len(texts):
                found = [scored(part) for part in _parts(texts)]
                nearest[lettered] = np.concatenate([n for n, _ in found])[lettered]
                cosine[lettered] = np.clip(np.concatenate([c for _, c in found]), 0, 1)[lettered]
            least = np.append(model.least_cosine, 2.0)[nearest]
            made = [
                pa.array(languages[nearest], pa.string()),
                pa.array(cosine, pa.float64()),
                pa.array(cosine < least),
            ]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in carried), *made], names=[*carried, *added]
            )

    source = documents.select(*other_columns(documents, [*added, text_col]), F.col(text_col))
    return source.mapInArrow(run, schema)

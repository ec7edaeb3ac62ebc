"""Document quality by co-training two classifiers that see different sides of a document.

The content view sees which words and signs a text uses. The page view sees only data about
it: source, language tag, length, line layout, shares of character classes and of repeated
words. Both start from the same labelled documents. In each round a view labels the unlabelled
documents it is surest of, and the other view learns from them. At the end both scores are
calibrated together on labelled documents kept back, and the joint score judges every
document. Only the models are fitted on a bounded sample; scoring reads everything in place.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apothecary.llm.columns import free_name, other_columns
from apothecary.llm.text_hashes import (
    alphanumeric_word_bytes,
    mix,
    slices_by_size,
    spaced_word_bytes,
    words_of,
)

#: At most so many labelled and so many unlabelled documents are learned from.
LABELLED_DOCUMENTS = 6000
UNLABELLED_DOCUMENTS = 4000
ROUNDS = 3
#: Share of the unlabelled documents that a view labels for the other in a round.
LABELLED_PER_ROUND = 0.1
#: Documents with a lower chance of being good are rejected.
MIN_SCORE = 0.5

#: Buckets of the content view's words.
BUCKETS = 1 << 20
#: A feature counts if so many documents learned from have it, however many there are.
MIN_DOCUMENTS = 5
#: A feature moves freely if its documents' labels lie so many standard deviations off chance.
SURE_DEVIATIONS = 5
#: Steps into which each number about a page is cut, at quantiles of the sample.
STEPS = 12
_NUMBERS = 10
#: Pull of the views' weights towards zero.
PENALTY = 1e-4
_BATCH_BYTES = 2 << 20
_ADDED = ["quality_score", "content_score", "page_score", "kept"]


@dataclass
class View:
    """Logistic weights of present features, by sorted feature number."""

    features: np.ndarray
    weights: np.ndarray
    bias: float = 0.0

    def score(self, rows: np.ndarray, features: np.ndarray, n: int) -> np.ndarray:
        if not len(self.features) or not len(features):
            return np.full(n, self.bias)
        at = np.minimum(np.searchsorted(self.features, features), len(self.features) - 1)
        known = self.features[at] == features
        return self.bias + np.bincount(rows[known], self.weights[at[known]], minlength=n)


@dataclass
class QualityModel:
    content: View
    page: View
    edges: np.ndarray
    #: Weights of both views' scores and a constant.
    joint: np.ndarray = field(default_factory=lambda: np.zeros(3))


def _content(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of text and feature: each different word and each different run of signs."""
    words = alphanumeric_word_bytes()
    signs = spaced_word_bytes() & ~words
    batch = pa.RecordBatch.from_arrays([texts], names=["text"])
    pairs, before = [np.zeros(0, dtype=np.int64)], 0
    for part in slices_by_size(batch, "text", _BATCH_BYTES // 4):
        both = []
        for table, salt in ((words, np.uint64(0)), (signs, np.uint64(1))):
            found = words_of(part.column("text"), table)
            feature = (mix(found.hashes + salt) >> np.uint64(44)).astype(np.int64)
            row = np.repeat(np.arange(before, before + len(part)), found.counts())
            both.append(row * BUCKETS + feature)
        pairs.append(np.unique(np.concatenate(both)))
        before += len(part)
    joined = np.concatenate(pairs)
    return joined // BUCKETS, joined % BUCKETS


def _shares(texts: pa.Array) -> np.ndarray:
    """Numbers about each page: its size, lines, character classes and repeated words."""
    n = len(texts)
    filled = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = filled.buffers()
    bounds = np.frombuffer(offsets, np.int64)[filled.offset : filled.offset + n + 1]
    raw = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data is not None else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0]
    size = np.maximum(np.diff(bounds), 1)

    def count(chars: bytes) -> np.ndarray:
        table = bytes(c in chars for c in range(256))
        at = np.flatnonzero(np.frombuffer(raw.tobytes().translate(table), dtype=bool))
        return np.diff(np.searchsorted(at, bounds))

    words = words_of(texts, spaced_word_bytes())
    counts = words.counts()
    owner = np.repeat(np.arange(n), counts)
    again = np.zeros(len(owner), dtype=bool)
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1])
    lines = count(b"\n") + 1
    many = np.maximum(counts, 1)
    return np.stack(
        [
            np.log1p(np.diff(bounds)),
            np.log1p(counts),
            lines / many,
            count(bytes(range(0x41, 0x5B))) / size,
            count(bytes(range(0x30, 0x3A))) / size,
            count(b"#*$%&|<>{}[]=_\\/~^+@") / size,
            count(b"!?") / size,
            count(b".,;:") / many,
            size / many,
            np.bincount(owner[again], minlength=n) / many,
        ],
        axis=1,
    )


def _tags(tags: list[pa.Array], n: int) -> np.ndarray:
    """One feature for each tag of each page: the hash of its value, 0 for none."""
    every_byte = np.ones(256, dtype=bool)
    out = np.zeros((n, len(tags)), dtype=np.int64)
    for k, tag in enumerate(tags):
        found = words_of(tag, every_byte)
        out[found.counts() > 0, k] = (found.hashes >> np.uint64(34)).astype(np.int64)
        out[:, k] += (k + 1) << 32
    return out


def _page(numbers: np.ndarray, tags: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of text and feature: the step of each number and the feature of each tag."""
    steps = [np.searchsorted(edges[k], numbers[:, k]) + k * (STEPS + 1) for k in range(_NUMBERS)]
    steps += list(tags.T)
    return np.tile(np.arange(len(numbers)), len(steps)), np.concatenate(steps)


def _numbered(rows: np.ndarray, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pairs whose feature enough texts have, with features as places in a sorted list."""
    known, times = np.unique(features, return_counts=True)
    known = known[times >= MIN_DOCUMENTS].astype(np.int64)
    if not len(known):
        return rows[:0], np.zeros(0, dtype=np.int32), known
    place = np.minimum(np.searchsorted(known, features), len(known) - 1).astype(np.int32)
    common = known[place] == features
    return rows[common], place[common], known


def _trust(times: np.ndarray, good: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """From 0 to 1, how surely each feature tells good texts from bad ones.

    ``times`` and ``good`` say how many texts and how many good ones have the feature. A rare
    word found in bad texts alone counts in full; one spread as by chance hardly does.
    """
    share = labels.mean()
    spread = np.sqrt(times * share * (1 - share) * (1 - times / len(labels)) + 1e-9)
    return np.minimum(np.abs(good - times * share) / spread / SURE_DEVIATIONS, 1) ** 2


def _fit(rows: np.ndarray, column: np.ndarray, known: np.ndarray, labels: np.ndarray, used: np.ndarray) -> View:
    """Logistic regression on present features by adaptive gradient steps with a small penalty.

    Features enter by their trust, so the penalty holds back those that may be chance.
    """
    number = np.cumsum(used, dtype=np.int32) - 1
    taken = used[rows]
    rows, column, labels = number[rows[taken]], column[taken], labels[used]
    times = np.bincount(column, minlength=len(known))
    keep = times >= MIN_DOCUMENTS
    place = np.cumsum(keep, dtype=np.int32) - 1
    inside = keep[column]
    rows, column, known = rows[inside], place[column[inside]], known[keep]
    good = np.bincount(column, labels[rows], minlength=len(known))
    trust = _trust(times[keep], good, labels)
    weights, slope = np.zeros(len(known)), np.full(len(known), 1e-8)
    bias, bias_slope = 0.0, 1e-8
    for _ in range(150):
        score = bias + np.bincount(rows, (weights * trust)[column], minlength=len(labels))
        error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels) / len(labels)
        gradient = trust * np.bincount(column, error[rows], minlength=len(known)) + PENALTY * weights
        slope += gradient**2
        bias_slope += error.sum() ** 2
        weights -= 0.3 * gradient / np.sqrt(slope)
        bias -= 0.3 * error.sum() / np.sqrt(bias_slope)
    return View(known, weights * trust, bias)


def _joint(content: np.ndarray, page: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Calibrates the two scores together by logistic regression.

    Steps use a bound of the curvature, so they converge also where the classes part fully.
    Few documents leave the weights near a plain mean of both views.
    """
    inputs = np.stack([content, page, np.ones(len(labels))], axis=1)
    plain = np.array([0.5, 0.5, 0.0])
    weights = plain.copy()
    curve = inputs.T @ inputs / 4 + np.eye(3)
    for _ in range(500):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        weights -= np.linalg.solve(curve, inputs.T @ (chance - labels) + weights - plain)
    return weights


def cotrained(
    content: tuple[np.ndarray, np.ndarray],
    numbers: np.ndarray,
    tags: np.ndarray,
    labels: np.ndarray,
    rounds: int = ROUNDS,
) -> QualityModel:
    """Fits both views; ``labels`` holds 1 for good, 0 for bad and -1 for unlabelled texts.

    ``content`` has the pairs of text and word feature, ``numbers`` and ``tags`` a row for each
    text. Every fifth labelled text is kept back for calibration.
    """
    edges = np.quantile(numbers, np.arange(1, STEPS + 1) / (STEPS + 1), axis=0).T
    given = np.flatnonzero(labels >= 0)
    back = np.zeros(len(labels), dtype=bool)
    back[given[::5]] = True
    known = [np.where(back, -1, labels).astype(np.float64) for _ in range(2)]
    views = [_numbered(*pairs) for pairs in (content, _page(numbers, tags, edges))]
    free = labels < 0
    for turn in range(rounds + 1):
        fitted = [_fit(*pairs, known[v], known[v] >= 0) for v, pairs in enumerate(views)]
        if turn == rounds:
            break
        good = (known[0][known[0] >= 0]).mean()
        for v, pairs in enumerate(views):
            other = known[1 - v]
            score = fitted[v].score(pairs[0], pairs[2][pairs[1]], len(labels))
            open_rows = np.flatnonzero(free & (other < 0))
            order = open_rows[np.argsort(score[open_rows], kind="stable")]
            many = int(LABELLED_PER_ROUND * np.count_nonzero(free))
            bad_rows, good_rows = int(many * (1 - good)), int(many * good)
            low, high = order[:bad_rows], order[max(len(order) - good_rows, bad_rows) :]
            other[low[score[low] < 0]] = 0
            other[high[score[high] > 0]] = 1
    scores = [
        view.score(rows, known_features[column], len(labels))[back]
        for view, (rows, column, known_features) in zip(fitted, views, strict=True)
    ]
    return QualityModel(fitted[0], fitted[1], edges, _joint(*scores, labels[back]))


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns texts into what the views learn from, a small part of a text's size."""
    for whole in batches:
        for batch in slices_by_size(whole, "text", _BATCH_BYTES):
            texts, n = batch.column("text"), len(batch)
            rows, features = _content(texts)
            tags = _tags([batch.column(c) for c in batch.schema.names if c.startswith("tag")], n)
            lists = [
                pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(values))
                for starts, values in (
                    (np.searchsorted(rows, np.arange(n + 1)), features.astype(np.int32)),
                    (np.arange(n + 1) * _NUMBERS, _shares(texts).ravel()),
                    (np.arange(n + 1) * tags.shape[1], tags.ravel()),
                )
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("label"), *lists], names=["id", "label", "words", "numbers", "tags"]
            )


def fit(
    documents: DataFrame,
    labels: DataFrame,
    good: str = "quality = 1 AND coalesce(toxic, 0) = 0",
    id_col: str = "doc_id",
    text_col: str = "text",
    tag_cols: tuple[str, ...] = ("source", "lang"),
) -> QualityModel | None:
    """Learns from a bounded number of labelled and unlabelled documents.

    ``good`` is a condition on the labels; labels for which it is null are left out, and of
    several labels of a document one that says bad counts. Documents are chosen by the hash
    of their ids; only their features, not their texts, come to the driver. Returns None where the sample does not hold both good and bad documents.
    """
    spark = documents.sparkSession
    ids = labels.select(F.col(id_col).alias("id"), F.expr(good).cast("int").alias("label"))
    ids = ids.where(F.col("id").isNotNull() & F.col("label").isNotNull())
    labelled = ids.orderBy(F.xxhash64("id"), "id", "label").limit(LABELLED_DOCUMENTS).collect()
    label_of: dict = {}
    for row in labelled:
        label_of.setdefault(row.id, row.label)
    more = documents.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"))
    more = more.orderBy(F.xxhash64("id", F.lit("free")), "id").limit(UNLABELLED_DOCUMENTS).collect()
    for row in more:
        label_of.setdefault(row.id, -1)
    if not {0, 1} <= set(label_of.values()):
        return None
    kind = labels.schema[id_col].dataType.simpleString()
    chosen = spark.createDataFrame(list(label_of.items()), f"id {kind}, label int")
    rows = documents.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), *(F.col(c).cast("string").alias(f"tag{k}") for k, c in enumerate(tag_cols))
    )
    described = rows.join(F.broadcast(chosen), "id").mapInArrow(
        _described, f"id {kind}, label int, words array<int>, numbers array<double>, tags array<bigint>"
    )
    sample = described.toArrow().sort_by("id").combine_chunks()
    found = sample.column("label").to_numpy()
    if not {0, 1} <= set(found[np.flatnonzero(found >= 0)[::5]].tolist()):
        return None
    n = len(found)
    words = sample.column("words")
    owner = np.repeat(np.arange(n, dtype=np.int32), pc.list_value_length(words).to_numpy())
    flat = lambda name: pc.list_flatten(sample.column(name)).to_numpy()
    return cotrained(
        (owner, flat("words")), flat("numbers").reshape(n, -1), flat("tags").reshape(n, len(tag_cols)), found
    )


def score(
    documents: DataFrame,
    model: QualityModel | None,
    text_col: str = "text",
    tag_cols: tuple[str, ...] = ("source", "lang"),
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Adds ``quality_score`` (chance of being good), both views' scores and ``kept``.

    ``content_score`` and ``page_score`` are log odds. Null and empty texts score by their
    page data alone. Without a model nothing is known: every document scores 0.5 and stays.
    Input columns of the added names are replaced; all rows and other columns remain.
    """
    kept = documents.select(*other_columns(documents, _ADDED))
    if model is None:
        return kept.withColumns(
            {"quality_score": F.lit(0.5), "content_score": F.lit(0.0), "page_score": F.lit(0.0), "kept": F.lit(True)}
        )
    carried, kinds = kept.columns, dict(kept.dtypes)
    tags = [free_name(documents, f"tag{k}") for k in range(len(tag_cols))]
    source = kept.withColumns({t: F.col(c).cast("string") for t, c in zip(tags, tag_cols, strict=True)})
    schema = ", ".join(
        [*(f"`{c}` {kinds[c]}" for c in carried), *(f"{c} double" for c in _ADDED[:3]), "kept boolean"]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices_by_size(whole, text_col, _BATCH_BYTES):
                texts, n = batch.column(text_col), len(batch)
                content = model.content.score(*_content(texts), n)
                page = model.page.score(*_page(_shares(texts), _tags([batch.column(t) for t in tags], n), model.edges), n)
                joint = content * model.joint[0] + page * model.joint[1] + model.joint[2]
                chance = 1 / (1 + np.exp(-np.clip(joint, -30, 30)))
                made = [chance, content, page, chance >= min_score]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in carried), *map(pa.array, made)], names=[*carried, *_ADDED]
                )

    return source.mapInArrow(run, schema)

"""Quality rules for documents, chiefly how often a line recurs within its host.

A line that stands in many documents of one host is navigation, a licence note or another
piece of boilerplate. ``line_frequency_rules`` takes such lines out and rejects documents
that keep too little. Everything runs in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apothecary.llm.columns import free_name, other_columns

#: A line is boilerplate if so many documents of its host hold it, however large the host is.
MIN_LINE_DOCUMENTS = 10
#: A document is depleted if it keeps less than this share of its words.
MIN_KEPT_SHARE = 1 / 3
#: Shorter documents are rejected.
MIN_WORDS = 20
#: Repeated windows of so many words may cover this percentage of a document's words.
WINDOW_WORDS = 8
MAX_REPEAT_PERCENT = 30

_SPACE = r"[\x20\x09-\x0D]"
_NOT_SPACE = r"[^\x20\x09-\x0D]"
_SYMBOLS = "[#*$%&|<>]"
_RESULTS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_boilerplate_words",
    "clean_text",
    "base_failed",
    "kept",
]


def _window_hashes(words: Column) -> Column:
    """A hash for each run of 8 words, built by doubling: 1, 2, 4, 8 words."""
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    n = F.size(words)
    reach = 1
    while reach < WINDOW_WORDS:
        left = F.greatest(n - (2 * reach - 1), F.lit(0))
        hashes = F.zip_with(
            F.slice(hashes, 1, left), F.slice(hashes, reach + 1, left), lambda a, b: F.xxhash64(a, b)
        )
        reach *= 2
    return hashes


def _covered_words(places: Column) -> Column:
    """How many words lie in windows that begin at these ascending places."""
    return F.aggregate(
        places,
        F.struct(F.lit(0).alias("words"), F.lit(-WINDOW_WORDS).alias("last")),
        lambda acc, i: F.struct(
            (acc["words"] + F.least(F.lit(WINDOW_WORDS), i - acc["last"])).alias("words"),
            i.alias("last"),
        ),
        lambda acc: acc["words"],
    )


def _measured(rows: DataFrame, text: Column) -> DataFrame:
    """Adds the measures of each text alone.

    Each step is a projection of its own, so an array that is used more than once is made
    once. Places of repeated windows are sought only where some window is not unique.
    """
    pieces = F.split(F.coalesce(text, F.lit("")), _SPACE)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_NOT_SPACE))
    rows = rows.withColumns({"pieces": pieces, "lines": lines})
    rows = rows.withColumn("words", F.array_remove("pieces", ""))
    rows = rows.withColumns(
        {
            "n_words": F.size("words").cast("long"),
            "word_chars": F.coalesce(F.char_length(text), F.lit(0)).cast("long")
            - (F.size("pieces") - 1),
            "n_symbols": F.coalesce(F.regexp_count(text, F.lit(_SYMBOLS)), F.lit(0)).cast("long"),
            "n_dup_lines": F.coalesce(
                F.size("lines") - F.size(F.array_distinct("lines")), F.lit(0)
            ).cast("long"),
            "windows": _window_hashes(F.col("words")),
        }
    ).drop("pieces", "lines", "words")
    repeated = F.size(F.array_distinct("windows")) < F.size("windows")
    by_hash = F.sort_array(
        F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    )
    rows = rows.withColumn("placed", F.when(repeated, by_hash)).drop("windows")
    found_twice = F.filter(
        "placed",
        lambda x, k: (F.get(F.col("placed"), k - 1)["h"] == x["h"])
        | (F.get(F.col("placed"), k + 1)["h"] == x["h"]),
    )
    places = F.sort_array(F.transform(found_twice, lambda x: x["i"]))
    return rows.withColumn(
        "n_repeat_words",
        F.when(F.col("placed").isNull(), 0).otherwise(_covered_words(places)).cast("long"),
    ).drop("placed")


def _lines(documents: DataFrame, text: Column, host: Column, doc_id: Column) -> DataFrame:
    """One row per line with a word: keys of its document, text and normalised form, and words.

    The keys of texts and lines cover their host. A row without an id is a document of its own.
    """
    doc_key = free_name(documents, "doc_key")
    own = F.xxhash64(F.lit("row"), F.monotonically_increasing_id())
    line = F.col("line")
    normal = F.lower(F.btrim(F.regexp_replace(line, _SPACE + "+", " ")))
    return (
        documents.where(text.isNotNull())
        .withColumn(doc_key, F.when(doc_id.isNull(), own).otherwise(F.xxhash64(doc_id)))
        .select(
            F.xxhash64(host).alias("host_key"),
            F.col(doc_key).alias("doc_key"),
            F.xxhash64(host, text).alias("text_key"),
            F.posexplode(F.split(text, "\n")).alias("place", "line"),
        )
        .where(line.rlike(_NOT_SPACE))
        .select(
            "doc_key",
            "text_key",
            "place",
            F.xxhash64("host_key", normal).alias("line_key"),
            F.size(F.split(normal, " ")).alias("words"),
        )
    )


def boilerplate_lines(lines: DataFrame, min_documents: int = MIN_LINE_DOCUMENTS) -> DataFrame:
    """Keys of the lines that too many documents of their host hold.

    Rows are combined before each shuffle, and the first spreads a common line over its
    documents, so neither a large host nor a line found everywhere fills one task.
    """
    counts = lines.select("line_key", "doc_key").distinct().groupBy("line_key").agg(F.count("*").alias("documents"))
    return counts.where(F.col("documents") >= min_documents).select("line_key")


def line_frequency_rules(
    documents: DataFrame,
    text_col: str = "text",
    host_col: str = "source",
    min_documents: int = MIN_LINE_DOCUMENTS,
    min_kept_share: float = MIN_KEPT_SHARE,
    id_col: str = "doc_id",
) -> DataFrame:
    """Measures every document, takes out boilerplate lines and says which documents stay.

    Lines are compared in lower case with single blanks. A line is boilerplate if at least
    ``min_documents`` documents of its host hold it, copies included; rows with the same id
    are one document, and a null host is a host of its own. Added columns: ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` (lines equal to an earlier one), ``n_repeat_words`` (words in 8-word
    windows found more than once), ``n_boilerplate_words``, ``clean_text`` (without
    boilerplate lines), ``base_failed`` (too short or too repetitive by itself) and ``kept``.
    A null or empty text has no words and is not kept; its clean text is the text itself.
    Input columns of these names are replaced. Rows are never dropped or merged.
    """
    text, host = F.col(text_col), F.col(host_col)
    lines = _lines(documents, text, host, F.col(id_col))
    found = (
        lines.select("text_key", "place", "line_key", "words")
        .join(boilerplate_lines(lines, min_documents), "line_key")
        .groupBy("text_key", "place")  # copies of a text give each line once
        .agg(F.first("words").alias("words"))
        .groupBy("text_key")
        .agg(F.sum("words").alias("out_words"), F.collect_set("place").alias("out_places"))
    )
    key = free_name(documents, "text_key")
    found = found.select(F.col("text_key").alias(key), "out_words", "out_places")
    clean = F.when(F.col("out_places").isNull(), F.col("row.text")).otherwise(
        F.array_join(
            F.filter(
                F.split(F.col("row.text"), "\n"),
                lambda line, i: ~F.array_contains(F.col("out_places"), i),
            ),
            "\n",
        )
    )
    rest = other_columns(documents, _RESULTS)
    rows = documents.select(
        F.struct(text.alias("text"), F.struct(*rest).alias("rest")).alias("row"),
        F.xxhash64(host, text).alias(key),
    )
    rows = _measured(rows, F.col("row.text"))
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    out_words = F.coalesce(F.col("out_words"), F.lit(0)).cast("long")
    left_enough = F.col("n_words") - out_words >= min_kept_share * F.col("n_words")
    return rows.join(found, key, "left").select(
        "row.rest.*",
        *_RESULTS[:5],
        out_words.alias("n_boilerplate_words"),
        clean.alias("clean_text"),
        failed.alias("base_failed"),
        (~failed & left_enough).alias("kept"),
    )

"""Spelling variants: words one edit apart, each led back to its far more frequent form.

A pair one edit apart is found by exact signatures of its letters. The letters of a word, each
with its count, are a binary vector; replacing a letter changes two entries, and inserting or
deleting one changes a single entry. Letters are dealt into parts, and a signature holds those
of the parts that remain when as many parts are left out as entries can change: of any two near
words, at least one choice of parts leaves equal signatures. As the edit also lies in one half
of the word, a signature holds the other half as written, which keeps groups of equal signatures
small in a vocabulary of any size. An equi-join of signatures gives the candidates, and the edit
distance of each is then computed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apothecary.llm.shared_tables import written

MIN_LENGTH = 7
MIN_COUNT = 2
#: A near word so many times as frequent is the form that a word is a variant of.
FORM_FACTOR = 10
#: A run of Latin letters.
LETTERS = "[A-Za-zÀ-ÿ]"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_SAME, _SHORTER, _LONGER = 0, 1, 2


def words(text: Column, min_length: int = MIN_LENGTH) -> Column:
    """All maximal runs of at least so many Latin letters in a text, A to Z in lower case."""
    pattern = F.lit(f"{LETTERS}{{{min_length},}}")
    return F.regexp_extract_all(F.translate(text, _UPPER, _LOWER), pattern, F.lit(0))


def word_counts(
    occurrences: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT
) -> DataFrame:
    """How often each word of the column ``word`` occurs: columns word, n.

    Shorter and rarer words are left out, and null ones too.
    """
    long_enough = occurrences.where(F.char_length("word") >= min_length)
    return long_enough.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _signatures(counts: DataFrame) -> DataFrame:
    """Fourteen signatures of each word: key, role, word, n."""

    def letters(parts: int, part: int) -> Column:
        return F.array_join(F.filter("letters", lambda c: F.ascii(c) % parts == part), "")

    sizes = counts.withColumn("letters", F.array_sort(F.split("word", ""))).select(
        "word",
        "n",
        F.char_length("word").alias("size"),
        *(letters(3, part).alias(f"third{part}") for part in range(3)),
        *(letters(2, part).alias(f"half{part}") for part in range(2)),
    )
    made = []
    # Two near words of one length share a third of the parts; of lengths that differ by one, a half.
    for role, shared in ((_SAME, "third0 third1 third2"), (_SHORTER, "half0 half1"), (_LONGER, "half0 half1")):
        shorter = F.col("size") - (1 if role == _LONGER else 0)
        cut = F.floor(shorter / 2).cast("int")
        head = F.substring(F.col("word"), F.lit(1), cut)
        tail = F.right(F.col("word"), shorter - cut)
        for side, text in (("head", head), ("tail", tail)):
            for part in shared.split():
                key = F.xxhash64(F.lit(part), shorter, F.lit(side), text, F.col(part))
                made.append(F.struct(key.alias("key"), F.lit(role).alias("role")))
    return sizes.select("word", "n", F.explode(F.array(*made)).alias("made")).select(
        "made.key", "made.role", "word", "n"
    )


def near_words(counts: DataFrame) -> DataFrame:
    """All pairs of distinct words exactly one edit apart, in both directions: word, near, near_n."""
    signatures = _signatures(counts)
    a, b = signatures.alias("a"), signatures.alias("b")
    same = (F.col("a.role") == _SAME) & (F.col("b.role") == _SAME) & (F.col("a.word") < F.col("b.word"))
    longer = (F.col("a.role") == _SHORTER) & (F.col("b.role") == _LONGER)
    found = (
        a.join(b, (F.col("a.key") == F.col("b.key")) & (same | longer))
        .where(F.levenshtein("a.word", "b.word", 1) == 1)
        .select(
            F.col("a.word").alias("word"),
            F.col("a.n").alias("n"),
            F.col("b.word").alias("near"),
            F.col("b.n").alias("near_n"),
        )
        .distinct()
    )
    both = F.array(
        F.struct("word", "near", "near_n"),
        F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")),
    )
    return found.select(F.inline(both))


def variant_groups(counts: DataFrame, form_factor: int = FORM_FACTOR) -> DataFrame:
    """Each word with its number of near words, its form and the root its forms lead to.

    ``counts`` has distinct words with their counts, columns word and n. ``form`` is the most
    frequent near word (of ties the first in code-point order) if it occurs ``form_factor``
    times as often as the word; else it is null, as is ``form_n``. ``root`` follows the forms to
    the last one and is the word itself where there is none. Columns: word, form, root, n,
    n_near, form_n. No words give no rows.
    """
    counts = written(counts.select("word", "n"), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(counts).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    frequent = -F.col("best.less") >= form_factor * F.col("n")
    formed = written(
        counts.join(near, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(frequent, F.col("best.near")).alias("form"),
            F.when(frequent, -F.col("best.less")).alias("form_n"),
        ),
        "forms",
    )
    roots = _roots(formed.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _roots(forms: DataFrame) -> DataFrame:
    """Follows links to their end, twice as far each round; counts grow along them, so they do end."""
    while True:
        onward = forms.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        led = written(forms.join(onward, "root", "left"), "roots")
        forms = led.select("word", F.coalesce("onward", "root").alias("root"))
        if led.where("onward IS NOT NULL").isEmpty():
            return forms

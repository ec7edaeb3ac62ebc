"""The training-corpus pipeline: from raw documents to encoded, clean, distinct ones.

Each stage takes ``(spark, documents, folder)`` and returns a DataFrame, which is written as
Parquet and read again before the next stage. All but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apothecary.llm import byte_pairs, decontamination, jobs, near_duplicates, pseudonyms, quality
from apothecary.llm.shared_tables import written


#: Spark setting for the bytes that it hands to Python at once, and its value where none is set. By
#: default, memory outside the heap holds 64 MB for each running task, several times over.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20


def _bound_batches(spark: SparkSession) -> None:
    if _BATCH_SETTING not in spark.conf.getAll:
        spark.conf.set(_BATCH_SETTING, BATCH_BYTES)


def keep_good(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Leaves out the documents that the co-trained quality classifier rejects."""
    _bound_batches(spark)
    model = quality.fit(documents, jobs.table(spark, folder, "labels"))
    return quality.score(documents, model).where("kept").select(documents.columns)


def keep_distinct(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keeps one row, that of the smallest id, of each group of near duplicates.

    Groups are those of texts sharing four fifths of their runs of five words. Of rows with the
    same id and text one is kept. Rows without an id go where a copy with an id stays.
    """
    _bound_batches(spark)
    key = F.xxhash64("doc_id", "text")
    rows = documents.select("doc_id", "text", key.alias("key"))
    groups = written(
        near_duplicates.near_duplicate_components(rows, shingle_words=5, percent=80), "groups"
    ).where("component_id IS NOT NULL")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key"))["key"].alias("first")
    copies = groups.join(groups.groupBy("component_id").agg(first), "component_id")
    copies = copies.where("key != first").select("key").distinct()
    repeated = rows.groupBy("key").count().where("count > 1").select("key")
    left = documents.withColumn("key", key).join(copies, "key", "left_anti")
    once = left.join(repeated, "key", "left_anti")
    return once.union(left.join(repeated, "key", "left_semi").dropDuplicates(["key"])).select(documents.columns)


def _with_text(documents: DataFrame, text: str, changed: Column) -> DataFrame:
    """The documents' columns with a new text, and its length where it has changed."""
    size = F.when(changed, F.char_length(text).cast("long")).otherwise(F.col("n_chars"))
    return documents.withColumns({"text": F.col(text), "n_chars": size})


def keep_uncontaminated(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Leaves out documents of which benchmark passages make up a twentieth or more.

    Passages in the others are cut out.
    """
    _bound_batches(spark)
    found = decontamination.find_passages(documents, jobs.table(spark, folder, "benchmark"))
    clean = decontamination.without_passages(found.where(~F.col("contaminated")))
    return _with_text(clean, "clean_text", F.col("n_hit") > 0).select(documents.columns)


def without_personal_data(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Replaces personal data by pseudonyms, and brings the length of the text up to date."""
    changed = pseudonyms.pseudonymised(documents, jobs.pseudonym_key(spark))
    return _with_text(changed, "text", F.col("n_pseudonyms") > 0).select(documents.columns)


def encoded(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Encodes every text; ids are packed as little-endian unsigned 32-bit integers."""
    _bound_batches(spark)
    coded = byte_pairs.encode(documents, jobs.vocabulary_path())
    return coded.select("doc_id", "lang", "source", "token_ids", "n_tokens", "ids_sha256")


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_distinct),
    ("benchmark decontamination", keep_uncontaminated),
    ("personal data", without_personal_data),
    ("encoding", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the folder's documents."""
    documents = jobs.table(spark, folder, "documents")
    for name, stage in STAGES:
        documents = written(stage(spark, documents, folder), name.replace(" ", "-"))
    return documents

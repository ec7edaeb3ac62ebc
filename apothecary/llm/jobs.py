"""Ready-made corpus jobs: each takes ``(spark, folder)`` and reads whole tables there.

The folder holds ``documents``, ``labels``, ``benchmark``, ``conversations`` and ``embeddings``
as Parquet.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apothecary.llm import (
    byte_pairs,
    conversations,
    decontamination,
    language,
    line_rules,
    near_duplicates,
    ngram_scores,
    pseudonyms,
    quality,
    sentence_pieces,
    shards,
    whitening,
)

#: Spark setting with the secret key of the pseudonyms; without it a run draws its own. Spark
#: hides settings with "secret" in their name from its logs.
PSEUDONYM_KEY = "spark.apothecary.pseudonym.secret"
#: File of the vocabulary that texts are encoded with, in the folder of tokenizers.
VOCABULARY = "word_bpe_49k.json"
#: The SentencePiece model in that folder.
PIECE_MODEL = "piece_bpe_32k.model"
SHARDS = 40


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def pseudonym_key(spark: SparkSession) -> str:
    return spark.conf.get(PSEUDONYM_KEY, None) or secrets.token_hex(32)


def vocabulary_path(tokenizer_dir: str | None = None, name: str = VOCABULARY) -> str:
    """The vocabulary in the given folder, or in the one that TOKENIZER_DIR names."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with the group of near duplicates each belongs to."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    return near_duplicates.near_duplicate_components(documents).select(
        "doc_id", "n_shingles", "component_id"
    )


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is under an n-gram model of all documents."""
    return ngram_scores.likelihoods(table(spark, folder, "documents").select("doc_id", "text"))


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal data replaced: doc_id, text, n_pseudonyms."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymised(documents, pseudonym_key(spark))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents and whether each is kept."""
    documents = table(spark, folder, "documents").select("doc_id", "text", "source", "lang")
    model = quality.fit(documents, table(spark, folder, "labels"))
    return quality.score(documents, model).select(
        "doc_id", "quality_score", "content_score", "page_score", "kept"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a third is held out from learning."""
    documents = table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language.fit(documents.where(~held_out))
    return language.predict(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "lang_rejected"
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt into forty shards of near equal bytes."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    return shards.balanced_shards(documents, SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, and digests of their ids and decoded texts."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    return byte_pairs.encode(documents, vocabulary_path(), digests_only=True)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in all documents: hit words, hit items and the verdict."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_passages(
        documents, table(spark, folder, "benchmark"), keep_text=False
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        "n_items",
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def speaker_texts(spark: SparkSession, folder: str) -> DataFrame:
    """All conversations rendered once from the side of each speaker."""
    return conversations.speaker_perspectives(table(spark, folder, "conversations"))


def document_line_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of all documents and the verdict after boilerplate lines are out."""
    documents = table(spark, folder, "documents").select("doc_id", "text", "source")
    return line_rules.line_frequency_rules(documents).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_boilerplate_words",
    )


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of all documents' SentencePiece tokens, and digests of ids and decoded texts."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    return sentence_pieces.encode(documents, vocabulary_path(name=PIECE_MODEL), digests_only=True)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the leading principal components, one row per component."""
    vectors = table(spark, folder, "embeddings").select("vec_id", "embedding")
    model = whitening.fit(vectors)
    explained = [] if model is None else (model.eigenvalues / model.trace).tolist()
    return (
        whitening.whiten(vectors, model)
        .select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
        .select(
            "vec_id",
            (F.col("place") + 1).alias("component"),
            F.lit(model.n if model else 0).cast("long").alias("n"),
            F.col("deviation").cast("long").alias("deviation"),
            "whitened",
            F.lit(explained).cast("array<double>")[F.col("place")].alias("explained"),
            F.lit(model.identity_error if model else 0.0).alias("identity_error"),
        )
    )

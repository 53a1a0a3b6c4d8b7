"""Queries that run the LLM operators on corpus tables and return results that are easy to compare and audit.

The data directory contains ``documents``, ``benchmark``, ``labels``, ``conversations`` and ``embeddings`` as Parquet.
Vocabulary files are loaded from ``tokenizer_dir``, falling back to the directory set in ``TOKENIZER_DIR``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.llm.batches import configure_arrow_batch_size
from shelflens.llm.byte_bpe import ByteBpe, encode_and_decode
from shelflens.llm.decontamination import mark_contamination
from shelflens.llm.documents import in_fold, read_corpus_table
from shelflens.llm.encoders import (
    BYTE_VOCABULARY,
    WORD_VOCABULARY,
    LibraryEncoder,
    vocabulary_path,
)
from shelflens.llm.language_id import identify_languages, learn_profiles
from shelflens.llm.quality import (
    build_feature_table,
    train_quality_model,
    predict_quality,
)
from shelflens.llm.simhash import mark_near_duplicates
from shelflens.llm.substring_dedup import remove_duplicate_passages
from shelflens.llm.token_store import read_tokens, write_tokens
from shelflens.llm.top_k_search import quantise, top_inner_products
from shelflens.storage.folders import output_folder


def _read_documents_for_udf(spark: SparkSession, data_dir: str) -> DataFrame:
    configure_arrow_batch_size(spark)
    return read_corpus_table(spark, data_dir, "documents")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, count the words that overlap a benchmark passage and the benchmark items matched."""
    marked = mark_contamination(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )
    return marked.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(cast(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def packed_token_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Write all documents as bit-packed token ids, then read back each document's offset, length and checksum."""
    store_path = output_folder(spark, output_dir, "tokens")
    encoder = LibraryEncoder(
        vocabulary_path(WORD_VOCABULARY, tokenizer_dir), by_word=True
    )
    write_tokens(_read_documents_for_udf(spark, data_dir), store_path, encoder, end_id)
    tokens = read_tokens(spark, store_path, as_bytes=True)
    return tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def document_quality(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Score document quality, training on the positive labels of four folds and holding out the fifth."""
    held_out = in_fold(0, 5)
    features = build_feature_table(_read_documents_for_udf(spark, data_dir))
    positive_labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~held_out & (F.col("quality") == 1)
    )
    score = predict_quality(
        F.col("features"), train_quality_model(features, positive_labels)
    )
    scored = features.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on two folds and holding out the third."""
    docs = _read_documents_for_udf(spark, data_dir)
    held_out = in_fold(1, 3)
    predictions = identify_languages(docs, learn_profiles(docs.filter(~held_out)))
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    marked = mark_near_duplicates(_read_documents_for_udf(spark, data_dir))
    return marked.selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, and hash both the token ids and the decoded bytes."""
    bpe = ByteBpe.from_file(vocabulary_path(BYTE_VOCABULARY, tokenizer_dir))
    return encode_and_decode(_read_documents_for_udf(spark, data_dir), bpe).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(cast(token_ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages that also occur in an earlier document, and hash each document's remaining words."""
    deduplicated = remove_duplicate_passages(_read_documents_for_udf(spark, data_dir))
    # Single spaces are already normalised, and skipping them avoids a replacement for nearly every word.
    normalised_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s{2,}|[\t-\r]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def best_inner_products(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the top-k neighbours by inner product of every ``query_every``-th embedding, quantised to steps of 1/64."""
    vectors = read_corpus_table(spark, data_dir, "embeddings").withColumn(
        "embedding", quantise("embedding", 64)
    )
    queries = vectors.filter(F.col("vec_id") % query_every == 0).selectExpr(
        "vec_id AS query_id", "embedding"
    )
    return top_inner_products(vectors, queries, k)

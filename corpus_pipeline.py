"""Pipeline that turns raw documents into clean, tokenised training text.

    python corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage reads the previous stage's output and is written as Parquet. All but the last preserve the schema of
``documents``. A rerun with the same output directory resumes after the last completed stage,
unless the input files have changed, in which case it starts from scratch.

Every stage handles texts of any length without truncation, passes extra columns through, and returns an empty
DataFrame for empty input.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflens.cli import add_session_options, job_session, preview
from shelflens.llm.batches import configure_arrow_batch_size
from shelflens.llm.byte_bpe import ByteBpe, encode_and_decode
from shelflens.llm.decontamination import drop_contaminated
from shelflens.llm.documents import read_corpus_table
from shelflens.llm.encoders import BYTE_VOCABULARY, vocabulary_path
from shelflens.llm.language_id import filter_by_language, learn_profiles
from shelflens.llm.simhash import drop_near_duplicates
from shelflens.llm.substring_dedup import deduplicate_passages
from shelflens.sources.tables import table_path
from shelflens.storage.folders import input_fingerprint, output_folder, write_once


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Learn language profiles from the labelled documents and drop documents that match none of them.

    In practice, this only drops texts that are null, contain no letters or use another script: an unknown language
    written in a known script is kept. A document's own label is ignored when classifying it, and duplicate rows get
    the same result. If no document is labelled, there are no profiles and every text containing a letter is kept.
    """
    configure_arrow_batch_size(spark)
    profiles = learn_profiles(docs)
    return (
        filter_by_language(docs, profiles)
        if profiles
        else docs.filter(F.col("text").rlike(r"\p{L}"))
    )


def keep_one_of_each_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group.

    Identical rows collapse to one, null and blank texts count as duplicates of each other, and null ids sort last.
    """
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that occur in an earlier document, and drop documents this leaves empty.

    Null and short texts are unchanged, rows sharing an id are not matched against each other, and null ids sort last.
    ``n_chars`` is recomputed if present.
    """
    configure_arrow_batch_size(spark)
    deduped = deduplicate_passages(docs)
    return (
        deduped.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage.

    Null and empty texts are kept. Each row is checked independently, even if it is a duplicate or its id is null
    or not unique.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and a ``lossless`` flag for whether the tokens decode to the original text.

    Every row is kept and encoded independently. Null text is treated as empty, and both produce no tokens.
    """
    configure_arrow_batch_size(spark)
    encoded = encode_and_decode(
        docs, ByteBpe.from_file(vocabulary_path(BYTE_VOCABULARY))
    )
    lossless = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return encoded.withColumns(
        {"n_tokens": F.size("token_ids").cast("long"), "lossless": lossless}
    ).drop("decoded")


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_copy),
    ("substring_dedup", remove_repeated_passages),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("byte_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Filter by language, deduplicate documents and passages, remove benchmark contamination, and tokenise."""
    corpus_dir, docs = output_folder(spark, output_dir, "corpus"), read_corpus_table(
        spark, sf_dir, "documents"
    )
    input_paths = [table_path(sf_dir, table) for table in ("documents", "benchmark")]
    marker = f"_FINISHED-{input_fingerprint(spark, input_paths)}"
    for name, stage in STAGES:
        stage_path = write_once(
            spark,
            f"{corpus_dir}/{name}",
            lambda path: stage(spark, docs, sf_dir).write.parquet(path, "overwrite"),
            marker,
        )
        docs = spark.read.parquet(stage_path)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="corpus_pipeline", description=run.__doc__)
    parser.add_argument(
        "data_dir", help="folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="folder below which the stages are stored")
    add_session_options(parser)
    args = parser.parse_args(argv)
    with job_session(parser.prog, args.conf) as spark:
        corpus = run(spark, args.data_dir, args.output_dir)
        preview(
            corpus.agg(
                F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
            )
        )


if __name__ == "__main__":
    main()

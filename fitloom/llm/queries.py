"""Queries that run each operator over all documents in a data directory and return one row per document."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, crc32, get, length, sha2, size

from fitloom.folders import new_output_path
from fitloom.llm.bpe import BytePairCodec, compute_round_trip_digests
from fitloom.llm.documents import DOCUMENTS, load_documents
from fitloom.llm.jaccard_join import jaccard_groups
from fitloom.llm.language_id import fit_language_model, identify_languages
from fitloom.llm.line_dedup import deduplicate_lines
from fitloom.llm.mixing import plan_mix, round_robin_curriculum
from fitloom.llm.quality import fit_language_profiles, evaluate_quality
from fitloom.llm.suffix_dedup import build_index_in_batches, remove_duplicate_substrings
from fitloom.llm.token_shards import TextEncoder, audit_token_shards, write_token_shards
from fitloom.llm.word_cache import read_tokenizer

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and positions in the data mix, ordered by first position."""
    plan = plan_mix(
        load_documents(spark, data_dir), round_robin_curriculum(), keep=["doc_id"]
    )
    usage = plan.select(
        "document.doc_id", "size", "source_size", "target", "taken", "positions"
    )
    usage = usage.withColumn("first_position", get("positions", 0))
    return usage.orderBy(asc_nulls_last("first_position"), "doc_id")


def token_shard_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token ids to byte-plane shards, then read them back and return each document's offset and checksum."""
    output_dir = output_dir or new_output_path(spark, "token-shards")
    encoder = TextEncoder(read_tokenizer(WORD_TOKENIZER, tokenizer_dir), by_word=True)
    write_token_shards(
        DOCUMENTS.load(spark, data_dir), output_dir, encoder, END_OF_DOCUMENT_ID
    )
    return audit_token_shards(spark, output_dir)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    codec = BytePairCodec(read_tokenizer(BYTE_TOKENIZER, tokenizer_dir))
    return compute_round_trip_digests(load_documents(spark, data_dir), codec)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, distances from its language profile, and keep/drop decision."""
    docs = load_documents(spark, data_dir)
    return (
        evaluate_quality(docs, fit_language_profiles(docs))
        .select("document.doc_id", "*")
        .drop("document")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count, group at a Jaccard threshold of 0.8, and link count."""
    return jaccard_groups(load_documents(spark, data_dir))


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines and return each document's remaining text and removed line count."""
    return deduplicate_lines(load_documents(spark, data_dir)).select(
        "document.doc_id", "n_lines", "n_removed", "text"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of 100-byte substrings and return per-document removal counts and a digest of the kept bytes."""
    docs = DOCUMENTS.load(spark, data_dir)
    return remove_duplicate_substrings(docs, build_index_in_batches(docs)).select(
        "document.doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a neural network trained with about 20% of the documents held out."""
    docs = load_documents(spark, data_dir)
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    model = fit_language_model(docs.filter(~held_out))
    return identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )

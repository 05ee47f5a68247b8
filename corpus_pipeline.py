"""Corpus pipeline that turns raw documents into token ids in training order.

Each stage consumes the previous stage's output. Outputs are written to Parquet and read back, so losing an executor
only recomputes part of one stage. Every stage except the last preserves its input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    input_file_block_start,
    input_file_name,
    length,
    monotonically_increasing_id,
    regexp_extract,
    size,
    zeroifnull,
)

from fitloom.folders import new_output_path
from fitloom.llm.bpe import BytePairCodec, encode_documents
from fitloom.llm.documents import load_documents
from fitloom.llm.jaccard_join import drop_near_duplicates
from fitloom.llm.line_dedup import deduplicate_lines
from fitloom.llm.mixing import plan_mix, round_robin_curriculum, build_training_order
from fitloom.llm.quality import fit_language_profiles, evaluate_quality
from fitloom.llm.queries import BYTE_TOKENIZER
from fitloom.llm.word_cache import read_tokenizer
from fitloom.session import build_session
from fitloom.sources.tables import Location, write_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the quality rules, including those with null or empty text."""
    return (
        evaluate_quality(docs, fit_language_profiles(docs))
        .filter("kept")
        .select("document.*")
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicate lines and recompute ``n_chars``. Drop documents left blank by the removal."""
    text = col("text")
    deduplicated = deduplicate_lines(docs).filter(
        (col("n_removed") == 0) | text.rlike(r"\S")
    )
    document = (
        col("document")
        .withField("text", text)
        .withField("n_chars", length(text).cast("long"))
    )
    return deduplicated.select(document.alias("document")).select("document.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster. Texts without words are not clustered."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document occurrence in the mix, in curriculum order. Texts without words are excluded."""
    return build_training_order(plan_mix(docs, round_robin_curriculum())).select(
        "document.*"
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return ``doc_id``, ``n_tokens``, ``ids`` and ``place``. Null or empty text yields no ids.

    Spark does not guarantee file read order. Sort by ``place`` (file, split, row) to restore the curriculum order.
    """
    file_number = regexp_extract(input_file_name(), r"part-(\d+)[^/]*$", 1).try_cast(
        "long"
    )
    sort_key = array(
        zeroifnull(file_number), input_file_block_start(), monotonically_increasing_id()
    )
    encoded = encode_documents(
        docs,
        BytePairCodec(read_tokenizer(BYTE_TOKENIZER)),
        ["doc_id", sort_key.alias("place")],
    )
    return encoded.select(
        "doc_id", size("ids").cast("long").alias("n_tokens"), "ids", "place"
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", keep_one_of_each_group),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each stage's output to ``<output_dir>/<stage name>``."""
    output_dir = output_dir or new_output_path(spark, "corpus-pipeline")
    docs = load_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), Location(f"{output_dir}/{name}"))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument("target", help="folder for the stages' tables")
    arguments = parser.parse_args()
    run(build_session(), arguments.data, arguments.target).show()

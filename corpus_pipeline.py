"""Turn raw documents into token ids for training: filter, deduplicate, mix and encode.

Each stage takes the session, the previous stage's output and the input table directory. All but the
last return the retained documents with their columns unchanged, including any extra columns.
Null text is treated as empty, and empty input gives empty output; see the operators for other edge cases.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from retail_marts.llm.bpe import encode_documents
from retail_marts.llm.exact_dedup import drop_exact_duplicates
from retail_marts.llm.mixing import mix_documents
from retail_marts.llm.near_dedup import drop_near_duplicates
from retail_marts.llm.quality import drop_low_quality_documents, learn_quality_rules
from retail_marts.llm.tables import read_corpus_table
from retail_marts.session import build_session
from retail_marts.sources.paths import ScratchFolder, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the fixed quality rules or those learned from the `labels` table."""
    return drop_low_quality_documents(
        docs, learn_quality_rules(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates at 80% five-word shingle similarity and keep the smallest id per cluster."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw the largest sample whose token shares by source, language and topic meet the temperature-scaled targets."""
    return mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids`, `n_tokens` and `round_trip` (whether decoding restores the text).

    Existing columns with these three names are overwritten, and any `decoded_text` column is dropped.
    """
    encoded_df = encode_documents(docs).withColumn(
        "round_trip", expr("decoded_text = coalesce(text, '')")
    )
    return encoded_df.drop("text", "decoded_text")


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each stage's output is checkpointed as Parquet under `spark.checkpoint.dir` and read back for the next.
    Once it is written, the previous checkpoint and the stage's own intermediate data are deleted.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_checkpoint = None
    for name, stage in STAGES:
        checkpoint = ScratchFolder(spark, name)
        with scratch_scope():
            docs = checkpoint.hold(stage(spark, docs, sf_dir))
        if previous_checkpoint:
            previous_checkpoint.discard()
        previous_checkpoint = checkpoint
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description="Filter, deduplicate, mix and encode a corpus.")
    parser.add_argument(
        "data_dir", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    options = parser.parse_args()
    run(build_session(), options.data_dir).write.parquet(options.output)

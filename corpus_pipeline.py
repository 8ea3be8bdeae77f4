"""Pipeline that filters, deduplicates, mixes and tokenises raw documents into a training corpus.

Each stage takes the Spark session, the previous stage's output and the input table directory. The
two quality filters load their labelled examples from that directory, because most negative
examples have already been filtered out of the second stage's input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.llm import (
    byte_bpe,
    fair_queueing,
    neighbour_voting,
    quality_rules,
    simhash,
)
from meterlake.llm.expressions import sanitize_text
from meterlake.llm.queries import inputs
from meterlake.llm.rows import pack_row
from meterlake.sources.scratch import materialize


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or dissimilar to the trusted documents."""
    log_ratios = quality_rules.fit_log_ratios(
        docs, inputs.load_trusted_documents(spark, sf_dir)
    )
    scored_df = quality_rules.apply_quality_rules(
        docs.select(pack_row(), "text"), log_ratios
    )
    return scored_df.filter("kept").select("row.*")


def filter_by_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that the nearest-neighbour classifier predicts to be low quality."""
    model = inputs.fit_quality_model(spark, sf_dir)
    predictions_df = neighbour_voting.classify_quality(
        docs.select(pack_row(), "text"), model
    )
    return predictions_df.filter("predicted = 1").select("row.*")


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents so that each source has its target share of words."""
    return fair_queueing.mix_documents(docs, inputs.SOURCE_MIX)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``lossless`` (whether the ids decode to the text)."""
    encoded_df = byte_bpe.encode_and_decode(docs, byte_bpe.read_ranks())
    output_columns = {
        "n_tokens": F.size("token_ids").cast("long"),
        "lossless": F.col("decoded") == sanitize_text().cast("binary"),
    }
    return encoded_df.withColumns(output_columns).drop("decoded")


STAGES = [
    ("quality_rules", filter_by_rules),
    ("quality_classifier", filter_by_classifier),
    ("simhash_near_dedup", deduplicate),
    ("source_mixing", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on the documents in ``sf_dir``, materializing each stage's output.

    The first stage drops documents with null or empty text, and the third removes duplicate rows.
    Other columns pass through regardless of their contents. Empty input produces empty output.
    """
    docs = inputs.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs

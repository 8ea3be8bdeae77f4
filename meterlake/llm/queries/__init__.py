"""Queries that run each operator with production settings on a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.llm import (
    byte_bpe,
    fair_queueing,
    hidden_markov,
    neighbour_voting,
    page_differencing,
    quality_rules,
    reply_trees,
    simhash,
    url_filters,
    vector_search,
)
from meterlake.llm.chat_template import extract_spans, parse_turns
from meterlake.llm.expressions import in_fold
from meterlake.llm.queries import inputs

# Each rule is (verdict, host, path).
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product of each embedding with id divisible by 20."""
    embeddings = inputs.read(spark, data_dir, "embeddings")
    k = 20
    queries = embeddings.filter(F.col("vec_id") % 20 == 0)
    index = vector_search.build_index(embeddings)
    probes = vector_search.tune_probes(index, queries, k)
    return vector_search.search(index, queries, k, probes)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality by a vote of its labelled nearest neighbours."""
    model = inputs.fit_quality_model(spark, data_dir)
    scored = neighbour_voting.classify_quality(
        inputs.read(spark, data_dir, "documents"), model
    )
    held_out = inputs.is_classifier_holdout().alias("held_out")
    return scored.select("doc_id", held_out, "score", "predicted")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = inputs.read(spark, data_dir, "pages").select("page_id", "url", "html")
    return page_differencing.extract_main_text(pages).select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("long").alias("n_chars"),
        "n_template_lines",
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    documents = inputs.read(spark, data_dir, "documents")
    serialized_ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return byte_bpe.encode_and_decode(documents, byte_bpe.read_ranks()).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(serialized_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan how many words to take from each document, with source weights cycling 1, 2, 3."""
    return fair_queueing.plan_mix(
        inputs.read(spark, data_dir, "documents"), inputs.SOURCE_MIX
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, trusted-to-raw log-likelihood ratio and ``kept`` flag."""
    documents = inputs.read(spark, data_dir, "documents").select("doc_id", "text")
    log_ratios = quality_rules.fit_log_ratios(
        documents, inputs.load_trusted_documents(spark, data_dir)
    )
    return quality_rules.apply_quality_rules(documents, log_ratios).drop("text")


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as a single text, with the spans used for the training loss."""
    return reply_trees.format_conversations(
        inputs.read(spark, data_dir, "conversations")
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Return counts and digests of the turns and loss spans parsed from formatted conversations."""
    turns = parse_turns(F.col("formatted"))
    loss_text = F.array_join(extract_spans(F.col("formatted"), F.col("loss_spans")), "")
    serialized_turns = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    return conversations.withColumns({"turns": turns, "masked": loss_text}).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(serialized_turns, ""), 256).alias("turns_sha256"),
        F.length("masked").cast("long").alias("loss_chars"),
        F.sha2("masked", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each page as allowed or blocked by `URL_RULES`, directly or through an alias."""
    pages = inputs.read(spark, data_dir, "pages")
    rules = url_filters.create_rule_table(spark, URL_RULES)
    aliases = url_filters.extract_aliases(pages)
    return url_filters.apply_url_rules(
        pages.select("page_id", "url"), rules, aliases
    ).drop("url")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability under a language model trained on six of seven folds."""
    documents = inputs.read(spark, data_dir, "documents")
    held_out = in_fold(7, 2)
    model = hidden_markov.train_language_model(documents.filter(~held_out))
    scores = hidden_markov.score_texts(documents, model)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicate_groups(inputs.read(spark, data_dir, "documents"))


QUERIES = (
    nearest_embeddings,
    quality_scores,
    page_texts,
    token_digests,
    source_mix,
    rule_verdicts,
    formatted_conversations,
    url_verdicts,
    language_model_scores,
    near_duplicates,
)

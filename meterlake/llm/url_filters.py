"""Filter URLs with allow and block rules, and propagate blocks to a page's aliases.

URLs connected by redirects or canonical links are aliases of the same resource. Only built-in Spark
functions and equi-joins are used, so the rule table can be as large as the page table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.llm.expressions import lower_ascii, sanitize_text
from meterlake.llm.rows import pack_row, unpack_row
from meterlake.llm.urls import normalize_url, extract_host, extract_path, resolve_link
from meterlake.operators.components import connected_components
from meterlake.operators.joins import left_join_null_safe
from meterlake.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

# Comments and scripts are matched only to skip the tags inside them.
_LINK_OR_META_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^>]*))"
)
_REFRESH_TARGET_PATTERN = r"""(?is)^[\d.\s]*[;,]\s*(?:url\s*=\s*)?['"]?([^'"]*)"""


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a short list of (``verdict``, ``host``, ``path``) rules."""
    rule_array = F.array(*[F.struct(*map(F.lit, rule)) for rule in rules])
    typed_rules = rule_array.cast(
        "array<struct<verdict: string, host: string, path: string>>"
    )
    return spark.range(0, 1, 1, 1).select(F.inline(typed_rules))


def _extract_attribute(tag: Column, name: str) -> Column:
    raw_value = F.regexp_extract(
        tag, rf"""(?i)\s{name}\s*=\s*("[^"]*"|'[^']*'|\S+)""", 1
    )
    return F.regexp_replace(raw_value, r"""^["']?\s*|\s*["']?\z""", "")


def extract_aliases(pages: DataFrame) -> DataFrame:
    """Return ``url`` and ``target`` for each canonical link and meta refresh in ``html``."""
    tag = F.col("tag")
    is_canonical = _extract_attribute(tag, "rel").rlike(r"(?i)(^|\s)canonical(\s|\z)")
    is_refresh = F.lower(_extract_attribute(tag, "http-equiv")) == "refresh"
    target = F.when(is_canonical, _extract_attribute(tag, "href")).when(
        is_refresh,
        F.regexp_extract(
            _extract_attribute(tag, "content"), _REFRESH_TARGET_PATTERN, 1
        ),
    )
    tags = F.regexp_extract_all(sanitize_text("html"), F.lit(_LINK_OR_META_PATTERN), 1)
    return (
        pages.select("url", F.explode(tags).alias("tag"))
        .select("url", F.replace(target, F.lit("&amp;"), F.lit("&")).alias("target"))
        .filter(F.col("target") != "")
    )


def _with_matching_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add each ``url``'s ``host``, ``path``, best-matching ``rule`` and its ``verdict``."""
    urls = urls.withColumns(
        {"host": extract_host(F.col("url")), "path": extract_path(F.col("url"))}
    )
    max_labels = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    host_suffixes = [
        F.substring_index("host", ".", -n) for n in range(1, max_labels + 1)
    ]
    # Truncate each path only to the prefix lengths used by its domain's rules, then equi-join.
    prefix_lengths_df = rules.select(
        "domain", F.length("prefix").alias("length")
    ).distinct()
    rule = F.concat("domain", "prefix")
    precedence = F.struct(F.length(rule), F.col("verdict") == ALLOW, F.length("domain"))
    matches_df = (
        urls.select("host", "path")
        .distinct()
        .withColumn("domain", F.explode(F.array_distinct(F.array(*host_suffixes))))
        .join(materialize(prefix_lengths_df, "rule-lengths"), "domain")
        .withColumn("prefix", F.left("path", "length"))
        .join(rules, ["domain", "prefix"])
        .groupBy("host", "path")
        .agg(
            F.max_by(F.struct(rule.alias("rule"), "verdict"), precedence).alias("best")
        )
    )
    return left_join_null_safe(
        urls, matches_df.select("host", "path", "best.*"), "host", "path"
    )


def _blocked_aliases(aliases: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each ``address`` that has a blocked alias and no explicitly allowed alias.

    ``alias_rule`` is the lexicographically smallest of the blocking rules.
    """
    url = sanitize_text("url")
    target = sanitize_text("target")
    edges_df = aliases.select(
        normalize_url(url).alias("left"), resolve_link(url, target).alias("right")
    )
    components_df = connected_components(materialize(edges_df, "aliases")).toDF(
        "url", "component"
    )
    component_rules_df = (
        _with_matching_rule(components_df, rules)
        .groupBy("component")
        .agg(
            F.when(F.every(F.col("verdict") == BLOCK), F.min("rule")).alias(
                "alias_rule"
            )
        )
    )
    blocked_df = left_join_null_safe(
        components_df, component_rules_df, "component"
    ).filter(F.col("alias_rule").isNotNull())
    return materialize(
        blocked_df.select(F.col("url").alias("address"), "alias_rule"), "blocked"
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``alias_rule`` for every ``url``.

    A rule (``verdict``, ``host``, ``path``) matches URLs on its host or any subdomain whose path
    starts with the rule's path. The longest rule wins; ties prefer allow rules, then the longer
    host. Rules without a host or a known verdict are ignored, and a null path is treated as empty.

    ``aliases`` (``url``, ``target``) holds the output of `extract_aliases`, crawler redirects, or
    both. A URL that matches no rule is blocked if a rule blocks one of its aliases, transitively
    and in either direction, and no rule allows one; ``alias_rule`` names the blocking rule.
    Otherwise it is allowed, as are null and malformed URLs, whose host and path are empty.
    Duplicate rows get the same verdict, and empty input produces empty output.
    """
    rules = rules.filter(
        F.col("verdict").isin(ALLOW, BLOCK) & (F.col("host") != "")
    ).select(
        "verdict",
        lower_ascii(F.col("host")).alias("domain"),
        sanitize_text("path").alias("prefix"),
    )
    rules = materialize(rules.distinct(), "rules")
    matched_df = _with_matching_rule(
        pages.select(pack_row(), sanitize_text("url").alias("url")), rules
    )
    joined_df = matched_df.withColumn("address", normalize_url(F.col("url"))).join(
        _blocked_aliases(aliases, rules), "address", "left"
    )
    fallback_verdict = F.when(F.col("alias_rule").isNotNull(), BLOCK).otherwise(ALLOW)
    output_columns = {
        **{name: F.col(name) for name in ("host", "path", "rule")},
        "verdict": F.coalesce("verdict", fallback_verdict),
        "alias_rule": F.when(F.col("rule").isNull(), F.col("alias_rule")),
    }
    return unpack_row(joined_df, output_columns)

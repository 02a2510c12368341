"""Apply URL allow and block rules to pages and propagate blocks to aliases, using only DataFrame operations.

Redirects and canonical links indicate that two URLs identify the same resource. Their connected components form
alias groups. A block applies to every URL in a group unless a rule explicitly allows one of them.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.components import connected_components
from shelfwatch.llm.frames import (
    ascii_lower,
    null_to_empty,
    stored,
    materialize_with_cleanup,
    unpack_row,
    pack_row,
)
from shelfwatch.llm.urls import (
    extract_alias_targets,
    resolve_url,
    resource_key,
    url_host,
    url_path,
)

ALLOW, BLOCK = "allow", "block"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """Build a ``(verdict, host, path)`` DataFrame from a small set of rules such as ``("block", "example.com/de/")``."""
    rule_literals = [F.array(F.lit(verdict), F.lit(rule)) for verdict, rule in rules]
    pairs_df = spark.range(1, numPartitions=1).select(
        F.explode(F.array(*rule_literals).cast("array<array<string>>")).alias("pair")
    )
    host, path = (
        F.regexp_extract(F.col("pair")[1], "(?s)([^/]*)(.*)", group) for group in (1, 2)
    )
    return pairs_df.select(
        F.col("pair")[0].alias("verdict"), host.alias("host"), path.alias("path")
    )


def filter_urls(
    pages_df: DataFrame, rules_df: DataFrame, redirects_df: DataFrame | None = None
) -> DataFrame:
    """Add or replace ``host``, ``path``, ``rule``, ``verdict`` and ``alias_rule`` on pages ``(url, html)``.

    A rule ``(verdict, host, path)`` matches by path prefix on its host and all subdomains. The longest matching rule
    applies, and allow takes precedence in a tie. A page with a matching ``rule`` gets that rule's verdict.

    Any other page inherits its verdict from its aliases: the URLs connected to it by canonical links, ``<meta>``
    refreshes and the optional ``redirects_df (url, target)``, in either direction and whether or not they were crawled.
    It is allowed if a rule allows any alias, otherwise blocked if a rule blocks any alias, and allowed by default.
    ``alias_rule`` holds the inherited rule.

    A URL that is null or has no ``://`` has an empty host and path, no aliases, and is allowed. Null html contributes
    no links. Rows with the same URL get the same result. Rules without a host or a known verdict are ignored.
    """
    verdicts_df = materialize_with_cleanup(
        pages_df.sparkSession,
        lambda: _resolve_verdicts(pages_df, rules_df, redirects_df),
    )
    return unpack_row(
        pages_df.select(pack_row(), "url").join(verdicts_df, "url", "left"),
        host=url_host("url"),
        path=url_path("url"),
        rule=F.col("own.rule"),
        verdict=F.coalesce("own.verdict", "inherited.verdict", F.lit(ALLOW)),
        alias_rule=F.when(F.isnull("own"), F.col("inherited.rule")),
    )


def _resolve_verdicts(
    pages_df: DataFrame, rules_df: DataFrame, redirects_df: DataFrame | None
) -> DataFrame:
    """Return ``(url, own, inherited)`` for each URL whose alias group matches at least one rule.

    ``own`` holds the verdict and rule for the URL itself, and ``inherited`` those for its alias group.
    """
    links_df = pages_df.select(
        "url", F.explode_outer(extract_alias_targets("html")).alias("target")
    )
    if redirects_df is not None:
        links_df = links_df.union(redirects_df.select("url", "target"))
    links_df = stored(
        links_df.filter(F.col("url").contains("://")).select(
            "url", resolve_url("url", "target").alias("target")
        )
    )
    components_df = connected_components(
        links_df.select(
            resource_key("url").alias("a"), resource_key("target").alias("b")
        )
    )

    urls_df = links_df.select(F.explode(F.array("url", "target")).alias("url")).dropna()
    url_verdicts_df = (
        _match_best_rule(urls_df, rules_df)
        .withColumn("node", resource_key("url"))
        .join(components_df, "node", "left")
    )
    url_verdicts_df = stored(
        url_verdicts_df.select(
            "url", "own", F.coalesce("leader", "node").alias("class")
        )
    )
    # "allow" sorts before "block", so taking the minimum per alias group gives allow rules precedence.
    group_verdicts_df = stored(
        url_verdicts_df.filter(F.isnotnull("own"))
        .groupBy("class")
        .agg(F.min("own").alias("inherited"))
    )
    return url_verdicts_df.join(group_verdicts_df, "class").drop("class")


def _match_best_rule(urls_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return each distinct URL with the verdict and name of its longest matching rule as ``own`` (null if no match)."""
    rules_df = rules_df.filter(
        F.col("verdict").isin(ALLOW, BLOCK) & (F.col("host") != "")
    )
    rules_df = stored(
        rules_df.select(
            "verdict",
            ascii_lower("host").alias("domain"),
            null_to_empty("path").alias("prefix"),
        )
    )
    max_labels = (
        rules_df.agg(F.max(_count_host_labels(F.col("domain")))).first()[0] or 1
    )

    url_parts_df = urls_df.select(
        "url", url_host("url").alias("host"), url_path("url").alias("path")
    )
    max_depth = F.least(_count_host_labels(F.col("host")), F.lit(max_labels))
    depths_df = url_parts_df.withColumn(
        "depth", F.explode(F.sequence(F.lit(1), max_depth))
    )
    suffixes_df = depths_df.selectExpr(
        "url", "path", "substring_index(host, '.', -depth) AS suffix"
    )
    matches_df = suffixes_df.join(
        rules_df,
        (F.col("suffix") == F.col("domain")) & F.startswith("path", "prefix"),
        "left",
    )
    rule = F.concat("domain", "prefix").alias("rule")
    ranked_rule = F.struct(
        (-F.length(rule)).alias("rank"), F.struct("verdict", rule).alias("own")
    )
    return matches_df.groupBy("url").agg(
        F.min(F.when(F.isnotnull("verdict"), ranked_rule))["own"].alias("own")
    )


def _count_host_labels(host: Column) -> Column:
    return F.size(F.split(host, r"\."))

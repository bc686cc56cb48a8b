"""Allowlist and blocklist filtering of pages by URL and URL aliases, using only built-in Spark functions.

*Rules* are rows of ``host``, ``path`` and ``verdict`` (``allow`` or ``block``). A rule matches URLs on its host or any
subdomain whose path starts with the rule's path. The longest match wins, and ``allow`` wins ties.

A blocked page often has other URLs. Redirects and canonical links are therefore treated as graph edges, and a block
propagates to the whole connected component. Explicit rules take precedence: a URL that matches a rule keeps that rule's
verdict, and a single explicit allow applies to all unmatched URLs in the component.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    isnull,
    left,
    lit,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from gleanery.llm.rows import with_lookup_fields
from gleanery.llm.urls import (
    normalize_url,
    alias_links,
    ascii_lower,
    extract_host,
    extract_path,
    resolve_url,
)
from gleanery.operators.components import connected_components
from gleanery.operators.graphs import add_reverse_links
from gleanery.operators.joins import lookup_join
from gleanery.workspace import materialize, materialize_with_metrics


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from a short list of ``(verdict, host, path)``. Read long lists from a file instead."""
    rules_array = lit([list(rule) for rule in rules]).cast("array<array<string>>")
    exploded = spark.range(1, numPartitions=1).select(
        explode(rules_array).alias("rule")
    )
    return exploded.selectExpr(
        "rule[0] AS verdict", "rule[1] AS host", "rule[2] AS path"
    )


def extract_alias_edges(
    pages: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return ``url`` and absolute ``target`` for canonical links and meta refreshes in ``html``, and for ``redirects``."""
    edges = pages.select("url", explode(alias_links(col("html"))).alias("target"))
    if redirects is not None:
        edges = edges.union(redirects.select("url", "target"))
    return edges.withColumn("target", resolve_url(col("url"), col("target")))


def _with_matching_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the best matching ``rule`` and its ``allows`` flag to distinct ``url`` values, or nulls if none matches."""
    host = ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    valid_rules = rules.filter(
        (col("host") != "") & col("verdict").isin("allow", "block")
    )
    by_prefix = valid_rules.groupBy(host.alias("domain"), path.alias("prefix"))
    rules = materialize(
        by_prefix.agg(bool_or(col("verdict") == "allow").alias("allows"))
    )
    # Look up each URL by domain and by each prefix length in use, to avoid joining it to every rule of a host with many.
    prefix_lengths, metrics = materialize_with_metrics(
        rules.groupBy("domain").agg(collect_set(F.length("prefix")).alias("lengths")),
        most_labels=F.max(size(split("domain", r"\."))),
    )
    host_suffixes = [
        substring_index("host", ".", -n_labels)
        for n_labels in range(1, (metrics["most_labels"] or 1) + 1)
    ]
    parsed_urls = urls.select(
        "url",
        extract_host(col("url")).alias("host"),
        extract_path(col("url")).alias("path"),
    )
    domains = parsed_urls.select(
        "url", "path", explode(array_distinct(array(*host_suffixes))).alias("domain")
    )
    prefix = explode(transform("lengths", lambda length: left("path", length)))
    candidates = lookup_join(domains, prefix_lengths, ["domain"]).select(
        "url", "domain", prefix.alias("prefix")
    )
    rule = concat("domain", "prefix")
    best_matches = (
        lookup_join(candidates, rules, ["domain", "prefix"])
        .groupBy("url")
        .agg(
            F.max(struct(F.length(rule), "allows", rule.alias("rule"))).alias("winner")
        )
    )
    return urls.join(
        best_matches.select("url", "winner.rule", "winner.allows"), "url", "left"
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule`` and a ``verdict`` to pages with ``url`` and ``html`` columns.

    If no rule matches, ``inherited_rule`` is the deciding rule of an alias; without one the page is allowed.
    Edge targets are also evaluated, even if they are not in ``pages``. A URL that is null or lacks ``://``
    has an empty host and path, has no aliases and is allowed. Rules without a host or a known verdict are ignored, and
    a null rule path matches every path. Pages with the same URL get the same verdict.

    :param redirects: the ``url`` and ``target`` of HTTP redirects recorded by the crawler.
    """
    url = coalesce(col("url"), lit(""))
    edges = materialize(extract_alias_edges(pages, redirects))
    endpoints = edges.select(
        explode(array("url", "target")).alias("url"), lit(0).alias("n_pages")
    )
    occurrences = pages.select("url", lit(1).alias("n_pages")).union(endpoints)
    urls = materialize(
        occurrences.groupBy(url.alias("url")).agg(F.sum("n_pages").alias("n_pages"))
    )

    links = edges.select(
        normalize_url(col("url")).alias("node"),
        normalize_url(col("target")).alias("other_node"),
    )
    labels = connected_components(
        materialize(add_reverse_links(links).filter("node != other_node").distinct())
    )
    # Normalized URLs never contain "#", so this prefix makes a URL that cannot be normalized an isolated node.
    node = coalesce(normalize_url(col("url")), concat(lit("#"), "url"))
    nodes = _with_matching_rule(urls, rules).withColumn("node", node)
    labelled = lookup_join(nodes, labels, ["node"], "left", "volume").withColumn(
        "label", coalesce("label", "node")
    )
    labelled = materialize(labelled.drop("node", "volume"))

    best_rule = F.max(
        when(
            col("rule").isNotNull(),
            struct("allows", F.length("rule").alias("length"), "rule"),
        )
    )
    component_rules = labelled.groupBy("label").agg(
        best_rule.alias("alias"), count_if(isnull("rule")).alias("n_open")
    )
    component_rules = materialize(
        component_rules.filter("alias IS NOT NULL AND n_open > 0")
    )
    verdicts = materialize(
        lookup_join(labelled, component_rules, ["label"], "left", "n_open").drop(
            "label", "n_open"
        )
    )

    def build_output_fields(verdict: Column) -> Column:
        is_allowed = coalesce(verdict["allows"], verdict["alias"]["allows"], lit(True))
        return struct(
            extract_host(url).alias("host"),
            extract_path(url).alias("path"),
            verdict["rule"].alias("rule"),
            when(is_allowed, "allow").otherwise("block").alias("verdict"),
            when(verdict["rule"].isNull(), verdict["alias"]["rule"]).alias(
                "inherited_rule"
            ),
        )

    return with_lookup_fields(pages, url, verdicts, build_output_fields, "n_pages")

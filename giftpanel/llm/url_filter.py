"""Allow or block pages by URL rules, and propagate blocks to their aliases. Uses only built-in Spark expressions.

Redirects and canonical links indicate that two URLs refer to the same page. The connected components of these edges
form alias classes, so a site cannot evade a block through a mirror or short link, however long the chain.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from giftpanel.llm.frames import bind
from giftpanel.llm.urls import canonicalise_url, extract_alias_urls, url_host, url_path
from giftpanel.operators.components import connected_components
from giftpanel.operators.joins import null_safe_join
from giftpanel.operators.projection import select_once
from giftpanel.runtime.workspace import materialise, materialise_with_metrics

ALLOW, BLOCK = "allow", "block"


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build the rules DataFrame for :func:`evaluate_urls` from a small list of (verdict, host, path) tuples."""
    rule_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    return spark.range(1).select(
        F.inline(
            rule_array.cast("array<struct<verdict:string,host:string,path:string>>")
        )
    )


def evaluate_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Assign an allow or block verdict to each page.

    Returns one row per input row: ``page_id``, ``url``, ``host``, ``path``, ``rule``, ``verdict``, ``alias_class``
    and ``alias_rule``.

    ``pages`` has ``page_id``, ``url`` and ``html``; see :func:`match_rules` for ``rules``. Alias edges come from the
    pages' HTML and from ``redirects``, a crawler log of ``url`` and ``target``. Endpoints need not be in ``pages``.

    A page's own ``rule`` always takes precedence. A page without one inherits the ``alias_rule`` of its class, where
    an explicit allow overrides any block. If the class has no rule either, the page is allowed.

    A URL that is null or lacks ``://`` has an empty host and path and no aliases, and is allowed. Null HTML adds no
    edges. Ids do not affect verdicts, and duplicate rows get the same verdict. Empty input returns an empty result.
    """
    url = F.col("url")
    page_links = materialise(
        pages.select(
            "page_id", "url", extract_alias_urls(url, F.col("html")).alias("targets")
        )
    )
    links = page_links.select("url", F.explode("targets").alias("target"))
    if redirects is not None:
        links = links.union(redirects.select("url", "target"))
    edges = select_once(
        links,
        canonicalise_url(url).alias("a"),
        canonicalise_url(F.col("target")).alias("b"),
    )
    alias_classes = connected_components(edges).toDF("address", "alias_class")

    def with_alias_class(urls: DataFrame) -> DataFrame:
        joined = urls.withColumn("address", canonicalise_url(url)).join(
            alias_classes, "address", "left"
        )
        return joined.withColumn("alias_class", F.coalesce("alias_class", "address"))

    all_urls = page_links.select("url").union(
        links.select(F.explode(F.array("url", "target")))
    )
    matches = materialise(match_rules(all_urls, rules))
    top_priority_rule = F.min(
        F.struct((F.col("verdict") != ALLOW).alias("blocks"), "rule", "verdict")
    )
    alias_rules = (
        with_alias_class(matches)
        .groupBy("alias_class")
        .agg(top_priority_rule.alias("inherited"))
    )
    evaluated = null_safe_join(
        with_alias_class(page_links.drop("targets").join(matches, "url", "left")),
        alias_rules,
        ["alias_class"],
        "left",
    )
    return evaluated.select(
        "page_id",
        "url",
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        "rule",
        F.coalesce("verdict", "inherited.verdict", F.lit(ALLOW)).alias("verdict"),
        "alias_class",
        F.col("inherited.rule").alias("alias_rule"),
    )


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching ``rule`` and its ``verdict`` for each distinct matched ``url``; allow wins ties.

    ``rules`` has ``verdict``, ``host`` and ``path``, and can be any size. A rule matches its host and all subdomains
    if its path is a prefix of the URL's. A null path is treated as empty; rules without a host or verdict are ignored.
    URL paths are truncated to their host's rule prefix lengths and equi-joined, to avoid comparing with every rule.
    """
    valid_rules, metrics = materialise_with_metrics(
        rules.select(
            "verdict",
            F.lower("host").alias("domain"),
            F.coalesce("path", F.lit("")).alias("prefix"),
        )
        .filter(F.col("verdict").isin(ALLOW, BLOCK) & (F.col("domain") != ""))
        .distinct(),
        depth=F.max(F.size(F.split("domain", r"\."))),
    )

    def get_domain_suffixes(host: Column) -> Column:
        return F.array(
            *(
                F.substring_index(host, ".", -n - 1)
                for n in range(metrics["depth"] or 1)
            )
        )

    url = F.col("url")
    lengths = valid_rules.select(
        "domain", F.length("prefix").alias("length")
    ).distinct()
    domains = urls.select(
        "url",
        F.explode(F.array_distinct(bind(url_host(url), get_domain_suffixes))).alias(
            "domain"
        ),
    )
    prefixes = null_safe_join(domains, lengths, ["domain"]).withColumn(
        "prefix", F.left(url_path(url), "length")
    )
    rule = F.concat("domain", "prefix")
    priority = F.struct(
        F.length(rule), F.col("verdict") == ALLOW, rule.alias("rule"), "verdict"
    )
    best_matches = (
        prefixes.join(valid_rules, ["domain", "prefix"])
        .groupBy("url")
        .agg(F.max(priority).alias("best"))
    )
    return best_matches.select("url", "best.rule", "best.verdict")

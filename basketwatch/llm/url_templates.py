"""Filter URLs by explicit rules, falling back to a tree of path templates learned per host.

The tree is built top-down, one level at a time for all hosts, using only native Spark expressions. It operates on
counts per distinct path shape, and every join on a parent or template is salted for hot keys.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketwatch.llm.corpus import run_multi_pass
from basketwatch.operators.joins import salted_join, union_all
from basketwatch.operators.sizing import estimate_size_bytes
from basketwatch.sources.workspace import materialize

HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"

# Path parts that become placeholders regardless of their siblings: UUIDs and long hex ids first, then numbers.
PLACEHOLDER_PATTERNS = {
    r"(?i)\b(?:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9a-f]{16,})\b": "{id}",
    r"[0-9]+": "{n}",
}

# Number of equal-width purity bands. Branches can only merge within the same band.
PURITY_BANDS = 5

# Shape cardinality ranges from a handful to nearly one per URL, so the partition count is derived from data size.
SHAPE_BYTES_PER_TASK = 4 << 20

COUNT_COLUMNS = ("urls", "labelled", "bad")


class UrlRule(NamedTuple):
    """A rule that matches a path prefix on a host and all of its subdomains."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Settings for generalizing paths into templates and classifying them."""

    # Siblings with fewer than ``min_support`` URLs each become a wildcard if there are at least ``min_variants``.
    min_support: int = 3
    min_variants: int = 8
    # Siblings with at least ``min_labelled`` labels merge unless their bad-label rate is more than ``max_z`` standard
    # errors from the pooled rate.
    min_labelled: int = 5
    max_z: float = 1.96
    # Purity is the bad-label rate with additive ``smoothing``. Templates at or above ``block_purity`` are blocked.
    smoothing: float = 1.0
    block_purity: float = 0.8
    # Maximum tree depth. The last level treats the remainder of a deeper path as a single segment.
    levels: int = 8

    def purity(self) -> Column:
        return (F.col("bad") + self.smoothing) / (
            F.col("labelled") + 2 * self.smoothing
        )


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add or replace the ``host`` and ``path`` of ``url``, the longest matching ``rule`` and its ``rule_verdict``.

    Host and path are empty if the URL is null or lacks ``://``. Ties go to the rule listed first.
    """
    host, path = (
        F.coalesce(F.regexp_extract("url", HOST_AND_PATH_PATTERN, group), F.lit(""))
        for group in (1, 2)
    )
    parsed = pages.withColumns(
        {"host": F.translate(host, ascii_uppercase, ascii_lowercase), "path": path}
    )
    rule_matches = [
        F.when(
            F.concat(F.lit("."), "host").endswith(f".{rule.host}")
            & F.col("path").startswith(rule.path),
            F.array(F.lit(rule.host + rule.path), F.lit(rule.verdict)),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    longest_match = F.coalesce(*rule_matches, F.lit(None).cast("array<string>"))
    return parsed.withColumns(
        {"rule": longest_match[0], "rule_verdict": longest_match[1]}
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    is_bad: Column,
    config: TemplateTreeConfig = TemplateTreeConfig(),
) -> DataFrame:
    """Classify each ``url`` as allow or block, using the matching rule if there is one and its template otherwise.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and the template's ``purity``.
    ``is_bad`` labels a page as bad (true), good (false) or unlabelled (null). It may reference the input columns
    and those added by ``apply_rules``.

    Each input row produces one output row and counts as one URL, including duplicates and rows with a null id.
    Null and malformed URLs are grouped under the empty host. Unlabelled templates have purity 0.5 and are allowed.
    Paths are never truncated. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    shape = F.col("path")
    for pattern, placeholder in PLACEHOLDER_PATTERNS.items():
        shape = F.regexp_replace(shape, pattern, placeholder)
    urls = apply_rules(pages, rules).select(
        "page_id",
        "host",
        "path",
        "rule",
        "rule_verdict",
        shape.alias("shape"),
        is_bad.alias("is_bad"),
    )
    shapes = urls.groupBy("host", "shape").agg(
        F.count("*").alias("urls"),
        F.count("is_bad").alias("labelled"),
        F.count_if("is_bad").alias("bad"),
    )
    templates = run_multi_pass(
        pages.sparkSession, lambda: _build_templates(shapes, config)
    )
    template_verdict = F.when(
        F.col("purity") >= config.block_purity, "block"
    ).otherwise("allow")
    return salted_join(urls, templates, ["host", "shape"], "page_id").select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("rule_verdict", template_verdict).alias("verdict"),
        "template",
        "purity",
    )


def _build_templates(shapes: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Return the ``template`` and ``purity`` for each ``host`` and ``shape``."""
    segments = F.slice(F.split("shape", "/", config.levels + 1), 2, config.levels)
    pending = materialize(shapes.withColumns({"template": F.lit(""), "rest": segments}))
    completed = []
    n_partitions = estimate_size_bytes(pending) // SHAPE_BYTES_PER_TASK + 1
    while True:
        completed.append(pending.filter("size(rest) = 0"))
        pending = pending.filter("size(rest) > 0")
        if pending.isEmpty():
            break
        pending = materialize(_extend_templates(pending.coalesce(n_partitions), config))
    leaves = union_all(completed).coalesce(n_partitions)
    purities = _sum_counts(leaves, "host", "template").select(
        "host", "template", config.purity().alias("purity")
    )
    scored = salted_join(leaves, materialize(purities), ["host", "template"], "shape")
    return scored.select("host", "shape", "template", "purity")


def _extend_templates(shapes: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Extend each template by one path segment. Branches assigned the same name have their subtrees merged."""
    shapes = shapes.withColumn("segment", F.col("rest")[0])
    purity_band = F.least(
        F.floor(config.purity() * PURITY_BANDS), F.lit(PURITY_BANDS - 1)
    )
    kind = (
        F.when(F.col("urls") < config.min_support, "{*}")
        .when(
            F.col("labelled") >= config.min_labelled,
            F.format_string("{alike%d}", purity_band),
        )
        .otherwise("")
    )
    branches = materialize(
        _sum_counts(shapes, "host", "template", "segment").withColumn("kind", kind)
    )
    sibling_stats = branches.groupBy("host", "template", "kind").agg(
        F.count("*").alias("siblings"),
        F.try_divide(F.sum("bad"), F.sum("labelled")).alias("share"),
    )
    within_max_z = f"abs(bad - labelled * share) <= {config.max_z} * sqrt(labelled * share * (1 - share))"
    merge_condition = f"CASE kind WHEN '' THEN false WHEN '{{*}}' THEN siblings >= {config.min_variants} "
    merge_condition += f"ELSE siblings > 1 AND {within_max_z} END"
    segment_names = salted_join(
        branches, sibling_stats, ["host", "template", "kind"], "segment"
    ).selectExpr(
        "host", "template", "segment", f"if({merge_condition}, kind, segment) AS name"
    )
    return salted_join(
        shapes, materialize(segment_names), ["host", "template", "segment"], "shape"
    ).selectExpr(
        "host",
        "shape",
        *COUNT_COLUMNS,
        "concat(template, '/', name) AS template",
        "slice(rest, 2, size(rest)) AS rest",
    )


def _sum_counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(F.sum(column).alias(column) for column in COUNT_COLUMNS)
    )

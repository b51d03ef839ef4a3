"""URL filtering by host and path rules and, beyond them, by the purity of path templates."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admart.llm.joins import with_group_values
from admart.llm.quality_rules import SPACE, SYMBOLS, count_of
from admart.sources.tables import stored

MIN_PAGE_CHARS = 250
MAX_PAGE_SYMBOLS = 0.05
MIN_LABELLED = 5
SIMILAR_Z = 1.96
PRIOR_WEIGHT = 5
MIN_PURITY = 0.8
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# A segment that names one item: one with a digit in it, or a very long one.
_VARIABLE = r"[0-9]|^.{40,}$"


class UrlRule(NamedTuple):
    """``allow`` or ``block`` for ``host`` with all its subdomains, below a path."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """The part between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, with A-Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """struct(rule, verdict) of the longest rule that fits, or NULL."""
    fits = reduce(
        lambda rest, rule: F.when(
            ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path),
            F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("verdict")),
        ).otherwise(rest),
        sorted(rules, key=lambda r: (len(r.text), len(r.host))),
        F.lit(None).cast("struct<rule:string,verdict:string>"),
    )
    return fits


def poor_page(html: Column) -> Column:
    """Whether a page shows next to no text, or text full of symbols; NULL for a NULL page."""
    shown = F.regexp_replace(html, r"(?is)<(script|style|nav|footer)\b.*?</\1>|<[^>]*>", " ")
    text = F.translate(F.regexp_replace(shown, "&[a-zA-Z]+;", "&"), SPACE, "")
    return (F.length(text) < MIN_PAGE_CHARS) | (count_of(text, SYMBOLS) > MAX_PAGE_SYMBOLS * F.length(text))


def template_verdicts(urls: DataFrame) -> DataFrame:
    """(host, shape, template, purity, blocked) for every shape of path on every host.

    ``urls`` has ``host``, ``path`` and ``label``: whether the URL is known to
    be unwanted, or NULL.  A path's shape has ``*`` for each segment that names
    one item.  The shapes of a host form a tree.  In its templates,

    * branches whose labels do not differ from those of their siblings, by a
      two-proportion test, are merged into ``*``;
    * branches with fewer than five labelled URLs are pooled as ``?``, a sign
      that no path holds;
    * all others keep their names.

    ``purity`` is the share of unwanted URLs among a template's labelled ones,
    smoothed towards the share in the whole table.  Templates of 0.8 or more
    are blocked, but none without labelled URLs of its own.
    """
    shapes = stored(
        urls.groupBy("host", path_shape(F.col("path")).alias("shape")).agg(F.count("label").alias("labelled"), F.count_if("label").alias("unwanted"))
    )
    labelled, unwanted = shapes.agg(F.sum("labelled"), F.sum("unwanted")).first()
    prior = unwanted / labelled if labelled else 0.0
    segments = F.split(F.substring("shape", 2, 1 << 30), "/")
    steps = shapes.select("*", F.posexplode(segments).alias("depth", "branch")).withColumn(
        "place", F.xxhash64("host", "depth", F.expr("substring_index(shape, '/', depth + 1)"))
    )
    named = _named_branches(steps.groupBy("place", "branch").agg(F.sum("labelled").alias("n"), F.sum("unwanted").alias("k")))
    path = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("depth", "name"))), lambda step: step["name"]), "/")
    templates = stored(
        steps.join(named, ["place", "branch"]).groupBy("host", "shape", "labelled", "unwanted").agg(F.concat(F.lit("/"), path).alias("template"))
    )
    totals = templates.groupBy("host", "template").agg(F.sum("labelled").alias("n"), F.sum("unwanted").alias("k"))
    purity = (F.col("k") + PRIOR_WEIGHT * prior) / (F.col("n") + PRIOR_WEIGHT)
    judged = totals.select("host", "template", purity.alias("purity"), ((purity >= MIN_PURITY) & (F.col("n") > 0)).alias("blocked"))
    return templates.select("host", "shape", "template").join(judged, ["host", "template"])


def path_shape(path: Column) -> Column:
    """A path with ``*`` for the segments that name one item."""
    segments = F.split(F.regexp_replace(path, "^/", ""), "/")
    return F.concat(F.lit("/"), F.array_join(F.transform(segments, lambda s: F.when(s.rlike(_VARIABLE), "*").otherwise(s)), "/"))


def _named_branches(branches: DataFrame) -> DataFrame:
    """(place, branch, name): each branch of a place as it is called in templates."""
    compared = with_group_values(branches, "place", all_n=F.sum("n"), all_k=F.sum("k"))
    n, k, other_n, other_k = F.col("n"), F.col("k"), F.col("all_n") - F.col("n"), F.col("all_k") - F.col("k")
    share = F.col("all_k") / F.col("all_n")
    error = F.sqrt(share * (1 - share) * (1 / n + 1 / other_n))
    similar = F.when(other_n >= MIN_LABELLED, F.abs(k / n - other_k / other_n) <= SIMILAR_Z * error)
    return compared.select("place", "branch", F.when(n < MIN_LABELLED, "?").when(similar, "*").otherwise(F.col("branch")).alias("name"))


def judge_urls(
    pages: DataFrame, rules: Sequence[UrlRule], unwanted: Column, id_col: str = "page_id", url_col: str = "url"
) -> DataFrame:
    """(id, host, path, rule, verdict, template, purity) for every URL.

    ``rule`` is the longest rule that fits and gives the verdict.  Where none
    does, the verdict is that of the path's template, learnt from ``unwanted``:
    a condition on the rows of ``pages``, NULL where nothing is known, such as
    ``poor_page`` of what a URL returned.  A NULL URL has an empty host and path and no rule.
    Repeated rows give repeated results.
    """
    url = F.col(url_col)
    ruled = pages.select(F.col(id_col).alias("id"), url_host(url).alias("host"), url_path(url).alias("path"), unwanted.alias("label")).select(
        "*", matching_rule(F.col("host"), F.col("path"), rules).alias("fit")
    )
    templates = template_verdicts(ruled.select("host", "path", "label"))
    return ruled.withColumn("shape", path_shape(F.col("path"))).join(templates, ["host", "shape"], "left").select(
        F.col("id").alias(id_col),
        "host",
        "path",
        F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", F.when(F.col("blocked"), "block").otherwise("allow")).alias("verdict"),
        "template",
        "purity",
    )

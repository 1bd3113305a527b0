"""URL filter: hand-written rules first, then a tree of path templates learned from judged pages.

Rules name a host and the start of a path.  A page that no rule fits is judged
by its template: per host, path segments become branches of a tree, variable
segments (numbers, identifiers) become ``*``, and branches whose share of
blocked pages does not differ clearly from their siblings' merge into ``*``
too.  A template is blocked when more than half of its judged pages are.  Pages
on branches without any judged page are allowed, whatever their siblings are.

Everything is grouping and joining of distinct paths, so a busy host costs its
number of path shapes, not its number of pages.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitals.llm.tables import text_table

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """``verdict`` for a host with its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self) -> Column:
        host = (F.col("host") == self.host) | F.col("host").endswith(f".{self.host}")
        return host & F.col("path").startswith(self.path)


SITE_RULES = (
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def with_url_parts(pages: DataFrame) -> DataFrame:
    """``host`` in lower case and ``path`` of each url; both empty where it is null or has no ``://``."""
    part = lambda group: F.coalesce(F.regexp_extract("url", r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return pages.withColumns({"host": F.translate(part(1), _UPPER, _LOWER), "path": part(2)})


def longest_rule(rules: Sequence[Rule]) -> Column:
    """The text and verdict of the longest rule that fits ``host`` and ``path``, else null."""
    chosen = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: (len(str(r)), len(r.host))):
        chosen = F.when(rule.fits(), F.struct(F.lit(str(rule)).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def shape(path: str) -> Column:
    """Segments of a path, variable ones as ``*``: those with a digit and very long ones."""
    segments = F.filter(F.split(path, "/"), lambda s: s != "")
    return F.transform(segments, lambda s: F.when(s.rlike("[0-9]") | (F.length(s) > 40), "*").otherwise(s))


def path_templates(paths: DataFrame, depth: int = 3, prior: float = 4.0, distance: float = 2.0) -> DataFrame:
    """Template and share of blocked pages for every path shape of every host.

    ``paths``: host, shape, blocked (true, false or null where unknown), one
    row for each page.  Templates have ``depth`` segments, and more as long as
    their known pages differ and any of their paths goes on.  A branch stays
    apart from its siblings if its share lies ``distance`` standard errors or
    more from that of all pages under their common parent.  Shares are smoothed
    by ``prior`` pages of which half are blocked; a shape on a branch without
    known pages has a share of one half.  The tree is checkpointed level by
    level, which keeps each plan small.  Returns host, shape, template,
    blocked_share.
    """
    counts = paths.groupBy("host", "shape").agg(F.count("blocked").alias("known"), F.coalesce(F.count_if("blocked"), F.lit(0)).alias("bad")).checkpoint()
    longest = counts.agg(F.max(F.size("shape"))).first()[0] or 0

    def totals(frame: DataFrame, level: int) -> DataFrame:
        sums = frame.groupBy("host", "template").agg(F.sum("known").alias("all_known"), F.sum("bad").alias("all_bad"), F.max(F.size("shape")).alias("segments"))
        differ = (F.col("all_bad") > 0) & (F.col("all_bad") < F.col("all_known"))
        return sums.withColumn("grows", F.lit(level < depth) | (differ & (F.col("segments") > level)))

    tree = counts.withColumns({"template": F.lit(""), "judged": F.lit(True)})
    for level in range(max(depth, longest)):
        parent = totals(tree, level)
        if level >= depth and parent.filter("grows").isEmpty():
            break
        tree = tree.withColumn("segment", F.coalesce(F.get("shape", F.lit(level)), F.lit("")))
        branch = tree.groupBy("host", "template", "segment").agg(F.sum("known").alias("branch_known"), F.sum("bad").alias("branch_bad"))
        share = F.col("all_bad") / F.greatest("all_known", F.lit(1))
        error = F.sqrt(F.greatest(share * (1 - share), F.lit(0.01)) / F.col("branch_known"))
        apart = (F.col("branch_known") > 0) & (F.abs(F.col("branch_bad") / F.col("branch_known") - share) >= distance * error)
        name = F.when(apart, F.col("segment")).otherwise("*").alias("name")
        kept = branch.join(parent, ["host", "template"]).select("host", "template", "segment", name, "branch_known", "grows")
        grown = {
            "template": F.when(F.col("grows"), F.concat("template", F.lit("/"), "name")).otherwise(F.col("template")),
            "judged": F.col("judged") & (~F.col("grows") | (F.col("branch_known") > 0)),
        }
        tree = tree.join(kept, ["host", "template", "segment"]).withColumns(grown).drop("name", "segment", "branch_known", "grows").checkpoint()
    share = F.when(F.col("judged"), (F.col("all_bad") + prior / 2) / (F.col("all_known") + prior)).otherwise(0.5)
    return tree.join(totals(tree, 0), ["host", "template"]).select("host", "shape", "template", share.alias("blocked_share"))


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = SITE_RULES, judged: DataFrame | None = None) -> DataFrame:
    """page_id, host, path, the rule that fits, verdict, template and blocked_share.

    Templates learn from the pages that a rule judges and from ``judged``
    (page_id, blocked), such as reviewers' decisions; a page judged both ways is
    blocked.  Every row of ``pages`` gets one row, repeated and null ones too.
    """
    ruled = with_url_parts(pages.select("page_id", "url")).withColumn("ruled", longest_rule(rules)).withColumn("shape", shape("path"))
    blocked = F.col("ruled.verdict") == "block"
    known = ruled
    if judged is not None:
        known = ruled.join(judged.groupBy("page_id").agg(F.max("blocked").alias("reviewed")), "page_id", "left")
        blocked = F.coalesce(blocked, "reviewed")
    templates = path_templates(known.select("host", "shape", blocked.alias("blocked")))
    learned = F.when(F.col("blocked_share") > 0.5, "block").otherwise("allow")
    return ruled.join(templates, ["host", "shape"], "left").select(
        "page_id", "host", "path", "ruled.rule", F.coalesce("ruled.verdict", learned).alias("verdict"), "template", "blocked_share"
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block for every url of ``pages``."""
    return judge_urls(text_table(spark, folder, "pages"))

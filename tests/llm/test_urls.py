"""URL parts, rules and learned templates. Hosts and pages are made up for the tests."""

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from vitals.llm import urls


def test_parts_and_longest_rule(spark):
    rows = [
        (1, "http://WWW.Example.com/en/a?b#c"),
        (2, "https://m.example.com/en/9"),
        (3, "x://example.com/de/"),
        (4, "http://a.net/fr/x://y"),
        (5, "http://a.com"),
        (6, "nothing"),
        (7, None),
        (7, None),
        (8, "http://badexample.com/en/"),
        (9, "http://É.NET?/es/"),
    ]
    got = urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string").withColumn("host", F.lit(1))).collect()
    assert len(got) == len(rows)
    assert {tuple(r[:5]) for r in got} >= {
        (1, "www.example.com", "/en/a", "www.example.com/en/", "allow"),
        (2, "m.example.com", "/en/9", "example.com/en/", "block"),
        (3, "example.com", "/de/", "com/", "allow"),
        (4, "a.net", "/fr/x://y", "net/fr/", "block"),
        (8, "badexample.com", "/en/", "com/", "allow"),
    }
    rest = {r.page_id: (r.host, r.path, r.rule) for r in got}
    assert (rest[5], rest[6], rest[7], rest[9]) == (("a.com", "", None), ("", "", None), ("", "", None), ("É.net", "", None))


def test_templates_separate_branches_that_differ(spark):
    def page(kind, n, blocked):
        return [("h.example", f"/{kind}/{i}x/{'abc'[i % 3]}", blocked) for i in range(n)]

    rows = page("ads", 40, True) + page("docs", 40, False) + page("ads", 5, None) + page("new", 5, None)
    paths = spark.createDataFrame(rows, "host string, path string, blocked boolean").select("host", urls.shape("path").alias("shape"), "blocked")
    got = {(r.shape[0], r.template, r.blocked_share > 0.5) for r in urls.path_templates(paths).collect()}
    assert got == {("ads", "/ads/*/*", True), ("docs", "/docs/*/*", False), ("new", "/*/*/*", False)}


def test_templates_block_only_on_their_own_judged_pages(spark):
    rules = (urls.Rule("block", "a.example", "/ads/"), urls.Rule("block", "a.example", "/shop/1"))
    paths = [f"a.example/ads/{i}" for i in range(30)] + [f"a.example/shop/1{i}" for i in range(30)]
    paths += ["a.example/shop/25", "a.example/news/3", "a.example/", "b.example/ads/4"]
    pages = spark.createDataFrame([(i, f"http://{path}") for i, path in enumerate(paths)], "page_id long, url string")
    got = {r.host + r.path: r.verdict for r in urls.judge_urls(pages, rules).filter("rule IS NULL").collect()}
    assert got == {"a.example/shop/25": "block", "a.example/news/3": "allow", "a.example/": "allow", "b.example/ads/4": "allow"}


def grown_by_hand(pages, level=0, template="", depth=3):
    """(shape, template, share) of pages (shape, blocked, on a judged branch) of one host, one template at a time."""
    known = [b for _, b, _ in pages if b is not None]
    if level >= depth and not (0 < sum(known) < len(known) and any(len(s) > level for s, _, _ in pages)):
        return {(s, template, (sum(known) + 2) / (len(known) + 4) if judged else 0.5) for s, _, judged in pages}
    branches, merged = defaultdict(list), defaultdict(list)
    for page in pages:
        branches[page[0][level] if len(page[0]) > level else ""].append(page)
    share = sum(known) / max(len(known), 1)
    for segment, branch in branches.items():
        own = [b for _, b, _ in branch if b is not None]
        apart = own and abs(sum(own) / len(own) - share) >= 2 * math.sqrt(max(share * (1 - share), 0.01) / len(own))
        merged[segment if apart else "*"] += [(s, b, judged and bool(own)) for s, b, judged in branch]
    return set().union(*(grown_by_hand(branch, level + 1, f"{template}/{name}", depth) for name, branch in merged.items()))


@pytest.mark.parametrize("seed", range(3))
def test_tree_equals_one_grown_by_hand(spark, seed):
    rng = random.Random(seed)
    rows = []
    for _ in range(600):
        path = tuple(rng.choice("ab*") for _ in range(rng.randrange(7)))
        bad = path[:1] == ("a",) if rng.random() < 0.5 else path[4:5] == ("b",)
        rows.append((path, None if rng.random() < 0.3 or path[:2] == ("b", "b") else bad))
    paths = spark.createDataFrame([("h.example", list(p), b) for p, b in rows], "host string, shape array<string>, blocked boolean")
    got = {(tuple(r.shape), r.template, r.blocked_share) for r in urls.path_templates(paths).collect()}
    assert got == grown_by_hand([(p, b, True) for p, b in rows])
    assert any(template.count("/") > 3 for _, template, _ in got)


def test_templates_learn_from_judged_pages(spark):
    paths = [f"blog/y/m/d/{kind}/{i}" for kind in ("casino", "news") for i in range(30)]
    pages = spark.createDataFrame([(i, f"http://a.example/{path}") for i, path in enumerate(paths)], "page_id long, url string")
    judged = spark.createDataFrame([(i, i < 30) for i in range(0, 60, 2)] + [(0, False), (None, True), (99, True)], "page_id long, blocked boolean")
    got = {(r.page_id < 30, r.rule, r.verdict) for r in urls.judge_urls(pages, (), judged).collect()}
    assert got == {(True, None, "block"), (False, None, "allow")}


def test_no_pages(spark):
    assert urls.judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0

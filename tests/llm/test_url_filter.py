import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from quarry.llm import url_filter
from quarry.llm.url_filter import Rule

RULES = [Rule("com", "/", True), Rule("example.com", "/en/", False), Rule("www.example.com", "/en/", True)]
SCHEMA = "page_id long, url string, host string, rule string"


def judged(spark, urls, rules=RULES):
    pages = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(urls)], SCHEMA)
    return {r["page_id"]: r for r in url_filter.judge(pages, rules).collect()}


def test_longest_fitting_rule_decides(spark):
    got = judged(spark, ["http://a.Example.com/en/1?x=/", "http://www.example.com/en/", "http://example.com/de#/en/", "http://example.com",
                         "http://notexample.com/en/1", None, "no scheme/", "x://", "a://b\n.com/p\nq"])
    assert [(r["host"], r["path"], r["rule"], r["verdict"]) for _, r in sorted(got.items())][:5] == [
        ("a.example.com", "/en/1", "example.com/en/", "block"), ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        ("example.com", "/de", "com/", "allow"), ("example.com", "", None, "allow"), ("notexample.com", "/en/1", "com/", "allow")]
    assert [(got[i]["host"], got[i]["path"]) for i in (5, 6, 7, 8)] == [("", ""), ("", ""), ("", ""), ("b\n.com", "/p\nq")]


def test_template_follows_its_judged_urls(spark):
    # Judged by a rule for one sub-folder each; the other pages of the template follow.
    rules = [Rule("a.org", f"/shop/{n}", False) for n in range(1, 10)] + [Rule("a.org", f"/news/{n}", True) for n in range(1, 10)]
    urls = [f"http://a.org/{part}/{n}00" for part in ("shop", "news") for n in range(1, 10)]
    got = judged(spark, [*urls, "http://a.org/shop/012", "http://a.org/news/012", "http://b.org/shop/012"], rules)
    assert [(got[i]["rule"], got[i]["verdict"]) for i in (18, 19, 20)] == [(None, "block"), (None, "allow"), (None, "allow")]


def test_repeated_rows_and_empty_table(spark):
    pages = spark.createDataFrame([(1, "http://a.org/x", "", "")] * 3, SCHEMA)
    assert url_filter.judge(pages, RULES).count() == 3
    assert url_filter.judge(pages.where(F.lit(False)), RULES).count() == 0


@pytest.mark.parametrize("pages", [1, 2, 3, 10])
def test_folders_without_verdicts_do_not_follow_blocked_ones(spark, pages):
    rules = [Rule("net", "/es/", False), Rule("net", "/fr/", False)]
    urls = [f"http://a.net/{language}/page-{'abcdefghij'[n]}" for language in ("es", "fr", "de", "en") for n in range(pages)]
    got = judged(spark, urls, rules)
    assert [got[i]["verdict"] for i in range(len(urls))] == ["block"] * 2 * pages + ["allow"] * 2 * pages


def plain_verdicts(pages: list[tuple[str, str, str | None]]) -> dict[tuple[str, str], str]:
    """The verdict of every ``(host, path shape)`` by walking down each host's tree with dictionaries."""
    shapes = defaultdict(lambda: [0, 0, 0])
    for host, path, verdict in pages:
        counts = shapes[host, re.sub("[0-9]+", "*", path)]
        counts[0] += 1
        counts[1] += verdict is not None
        counts[2] += verdict == "block"
    template = {key: "" for key in shapes}
    for depth in range(url_filter.DEPTH):
        parents = defaultdict(lambda: defaultdict(list))
        for host, shape in shapes:
            segments = re.sub("^/", "", shape).split("/")
            last = depth == url_filter.DEPTH - 1
            segment = "/".join(segments[depth:]) if last else "".join(segments[depth: depth + 1])
            parents[host, template[host, shape]][segment].append(((host, shape), "".join(segments[depth + 1: depth + 2])))
        for (host, _), branches in parents.items():
            total = {s: [sum(shapes[key][i] for key, _ in some) for i in range(3)] for s, some in branches.items()}
            varied = len(branches) >= url_filter.VARIED_SEGMENTS and sum(t[0] for t in total.values()) < url_filter.FEW_URLS * len(branches)
            pools = defaultdict(list)
            for s, some in branches.items():
                if total[s][1] and not varied:
                    pools[max((shapes[key][0], following) for key, following in some)[1], 2 * total[s][2] > total[s][1]].append(s)
            names = {s: "*" if varied else s for s in branches}
            for members in pools.values():
                judged, blocked = (sum(total[s][i] for s in members) for i in (1, 2))
                p, like = blocked / judged, []
                for s in members:
                    n, b = total[s][1:]
                    if judged > n and (b / n - (blocked - b) / (judged - n)) ** 2 <= 3.84 * p * (1 - p) * (1 / n + 1 / (judged - n)) + 1e-12:
                        like.append(s)
                if len(like) > 1:
                    names |= {s: min(like) + "|..." for s in like}
            for s, some in branches.items():
                for key, _ in some:
                    template[key] += "/" + names[s]
    totals = defaultdict(lambda: [0, 0])
    for key, (_, judged, blocked) in shapes.items():
        totals[key[0], template[key]][0] += judged
        totals[key[0], template[key]][1] += blocked
    share = lambda judged, blocked: (blocked + 2) / (judged + 4)
    return {key: "block" if share(*totals[key[0], template[key]]) >= 0.7 else "allow" for key in shapes}


def test_verdicts_equal_walking_down_the_tree(spark):
    rng = random.Random(8)
    pages = []
    for _ in range(3000):
        host, parts = rng.choice(["a.b", "c.d", ""]), [rng.choice("pqrs") for _ in range(rng.randrange(6))]
        if parts and rng.random() < 0.5:
            parts[-1] = "".join(rng.choices("uvwxyz", k=3)) if rng.random() < 0.5 else str(rng.randrange(99))
        bad = 0.9 if "p" in parts[:2] else 0.1
        pages.append((host, "/" + "/".join(parts), None if rng.random() < 0.6 else "block" if rng.random() < bad else "allow"))
    got = url_filter.template_verdicts(spark.createDataFrame(pages, "host string, path string, verdict string")).collect()
    want = plain_verdicts(pages)
    assert {(r["host"], r["shape"]): r["template_verdict"] for r in got} == want and len(set(want.values())) == 2


def test_very_long_urls(spark):
    got = judged(spark, ["http://a.org/" + "x/" * 50_000, "http://" + "h" * 100_000 + "/?" + "q" * 100_000])
    assert [got[i]["verdict"] for i in (0, 1)] == ["allow", "allow"]

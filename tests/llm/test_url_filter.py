"""URL rules against plain Python, and the trees on unseen URLs."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from barwise.llm.url_filter import RULES, judge_urls


def parted(url: str | None) -> tuple[str, str]:
    _, found, rest = (url or "").partition("://")
    host = re.match(r"[^/?#]*", rest)[0] if found else ""
    path = re.match(r"[^?#]*", rest[len(host):])[0] if found else ""
    return re.sub("[A-Z]", lambda m: m[0].lower(), host), path


def ruled(host: str, path: str) -> tuple[str, str] | None:
    fitting = []
    for verdict, rule in RULES:
        site, _, start = rule.partition("/")
        if (host == site or host.endswith("." + site)) and path.startswith("/" + start):
            fitting.append((len(rule), verdict, rule))
    return max(fitting)[1:] if fitting else None


ODD = [None, "", "no scheme", "http://", "://x.net/es/a", "HTTP://WWW.Example.COM/en/x", "http://example.com/en/", "http://example.com/en",
       "http://badexample.com/en/", "http://com/", "https://a.b.example.com/en/?q=://x.net/fr/", "http://x.net/es/#y", "http://x.net/ES/",
       "http://x.net?/es/", "http://x.com", "http://É.net/fr/\n", "a://b://c.com/"]


def test_rules(spark):
    pages = spark.createDataFrame(list(enumerate(ODD)), "page_id long, url string")
    for row in judge_urls(pages, F.lit(None).cast("boolean")).collect():
        host, path = parted(ODD[row["page_id"]])
        assert (row["host"], row["path"]) == (host, path)
        rule = ruled(host, path)
        assert (row["verdict"], row["rule"]) == (rule or ("allow", None)), ODD[row["page_id"]]
    assert judge_urls(pages.limit(0), F.lit(True)).count() == 0


def test_unseen_urls_are_told_apart_by_their_form(spark):
    rng = random.Random(14)
    rows = []
    for k in range(1200):
        bad = k % 4 == 0
        word = "".join(rng.choice("abcdefghij") for _ in range(rng.randrange(4, 9)))
        url = (f"http://{word}{rng.randrange(10 ** 6)}-{word}.org/?a={rng.randrange(99)}&b={word}&c=1" if bad
               else f"https://www.{word}.org/{word}/{word}")
        rows.append((k, url, bad if k % 3 else None, bad))
    pages = spark.createDataFrame(rows, "page_id long, url string, known boolean, bad boolean")
    judged = judge_urls(pages, F.col("known")).where("known is null").collect()
    assert sum((r["verdict"] == "block") == r["bad"] for r in judged) > 0.97 * len(judged)

"""Verdicts that travel along made-up redirects."""

import pytest

from doclayers.llm.url_filter import judge_urls

RULES = [("bad.com/", "block"), ("good.com/", "allow")]


@pytest.fixture(scope="module")
def verdicts(spark):
    chain = [f"https://chain.org/{i:03d}" for i in range(300)]
    star = [f"https://star.org/{i:03d}" for i in range(300)]
    links = [*zip(chain, chain[1:]), (chain[-1], "https://bad.com/x")]
    links += [(s, "https://hub.org/") for s in star] + [("https://hub.org/", "https://bad.com/y"), (star[7], "https://good.com/y")]
    urls = [*chain, *star, "https://bad.com/y", "https://good.com/y", "https://alone.org/", None]
    judged = judge_urls(
        spark.createDataFrame([(u,) for u in urls], "url string"),
        spark.createDataFrame(RULES, "rule string, verdict string"),
        spark.createDataFrame(links, "from_url string, to_url string"),
    )
    return {r.url: r.verdict for r in judged.collect()}


def test_a_block_reaches_every_alias_of_a_long_chain(verdicts):
    assert {v for u, v in verdicts.items() if u and "chain.org" in u} == {"block"}


def test_an_allowed_alias_takes_precedence_but_own_rules_stay(verdicts):
    assert {v for u, v in verdicts.items() if u and "star.org" in u} == {"allow"}
    assert verdicts["https://bad.com/y"] == "block" and verdicts["https://good.com/y"] == "allow"


def test_urls_without_rule_and_alias_are_allowed(verdicts):
    assert verdicts["https://alone.org/"] == verdicts[None] == "allow"


def test_own_columns_of_any_name_stay_and_repeated_rows_too(spark):
    names = ["url", "_url", "_node", "_own", "_GROUP", "_group_verdict", "_rule_verdict", "rule"]
    rows = [("https://bad.com/x", *"abcdefg"), ("https://bad.com/x", *"abcdefg"), (None, *"abcdefg")]
    judged = judge_urls(
        spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names)),
        spark.createDataFrame(RULES, "rule string, verdict string"),
        spark.createDataFrame([], "from_url string, to_url string"),
    )
    assert judged.columns == [*names[:-1], "host", "path", "rule", "verdict"]
    assert sorted((tuple(r)[1:] for r in judged.collect()), key=lambda r: r[6]) == sorted(
        [(*"abcdef", "", "", None, "allow"), *[(*"abcdef", "bad.com", "/x", "bad.com/", "block")] * 2], key=lambda r: r[6]
    )


def test_empty_tables(spark):
    rules = spark.createDataFrame([], "rule string, verdict string")
    links = spark.createDataFrame([], "from_url string, to_url string")
    urls = spark.createDataFrame([("https://a.org/",)], "url string")
    assert [r.verdict for r in judge_urls(urls, rules, links).collect()] == ["allow"]
    assert judge_urls(urls.limit(0), rules, links).count() == 0

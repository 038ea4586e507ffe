import pytest

from spendprint.llm.jobs import URL_RULES
from spendprint.llm.url_filter import ALLOW, BLOCK, apply_url_rules, create_rule_table
from tests.comparison import assert_same_rows
from tests.llm.corpora import uses_python_workers

# Synthetic URLs, each with its expected host, path, rule and verdict.
URL_VERDICT_CASES = [
    (
        "https://WWW.Example.ORG/es/a?x=/de/",
        "www.example.org",
        "/es/a",
        "example.org/es/",
        BLOCK,
    ),
    (
        "http://example.org/en/19#top",
        "example.org",
        "/en/19",
        "example.org/en/1",
        BLOCK,
    ),
    ("http://example.org/en/21", "example.org", "/en/21", "org/", ALLOW),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", ALLOW),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", ALLOW),
    ("http://example.org", "example.org", "", None, ALLOW),
    ("http://example.org?next=/es/", "example.org", "", None, ALLOW),
    ("http://example.org:80/es/", "example.org:80", "/es/", None, ALLOW),
    ("http://com/de/", "com", "/de/", "com/de/", BLOCK),
    (
        "http://É.com/fr/\nhttp://b.com/de/",
        "É.com",
        "/fr/\nhttp://b.com/de/",
        "com/fr/",
        ALLOW,
    ),
    (
        "://" + "a." * 20_000 + "com/de/" + "x" * 50_000,
        "a." * 20_000 + "com",
        "/de/" + "x" * 50_000,
        "com/de/",
        BLOCK,
    ),
    ("example.org/es/", "", "", None, ALLOW),
    ("", "", "", None, ALLOW),
    (None, "", "", None, ALLOW),
]


def make_pages_df(spark, urls):
    rows = [(url, "extra", "extra", "extra") for url in urls]
    return spark.createDataFrame(
        rows, "url string, verdict string, page string, host_stem string"
    )


def test_applies_longest_matching_rule_to_each_row(spark):
    result_df = apply_url_rules(
        make_pages_df(spark, [case[0] for case in URL_VERDICT_CASES * 2]),
        create_rule_table(spark, URL_RULES),
    )
    actual_df = result_df.select(
        "url", "host", "path", "rule", "verdict", "page", "host_stem"
    )
    assert_same_rows(
        actual_df, [(*case, "extra", "extra") for case in URL_VERDICT_CASES * 2]
    )
    assert not uses_python_workers(result_df)


def test_hash_prefix_collisions_do_not_cause_false_matches(spark):
    rules_df = spark.range(600).selectExpr(
        "'block' AS verdict", "concat('site', 2 * id, '.test') AS host", "'/' AS path"
    )
    urls = [f"http://site{i}.test/page" for i in range(400)]
    result_df = apply_url_rules(make_pages_df(spark, urls), rules_df, prefix_bytes=1)
    assert_same_rows(
        result_df.select("url", "verdict"), zip(urls, [BLOCK, ALLOW] * 200)
    )


def test_tie_break_prefers_longer_host_then_block(spark):
    rules = [
        (BLOCK, "test", "/xy"),
        (ALLOW, "A.test", "/"),
        (ALLOW, "b.test", None),
        (BLOCK, "b.test", ""),
    ]
    rules += [(None, "c.test", "/"), (ALLOW, None, "/"), (ALLOW, "", "")]
    urls = ["http://a.test/xy", "http://b.test", "http://c.test/", None]
    result_df = apply_url_rules(
        make_pages_df(spark, urls), create_rule_table(spark, rules), default=BLOCK
    ).select("url", "rule", "verdict")
    assert_same_rows(
        result_df,
        zip(urls, ["a.test/", "b.test", None, None], [ALLOW, BLOCK, BLOCK, BLOCK]),
    )


def test_empty_rule_table_yields_default_verdict(spark):
    result_df = apply_url_rules(
        make_pages_df(spark, ["http://a.test/"]), create_rule_table(spark, [])
    )
    assert_same_rows(result_df.select("rule", "verdict"), [(None, ALLOW)])


def test_unknown_verdict_raises(spark):
    with pytest.raises(Exception, match="must be allow or block, not deny"):
        apply_url_rules(
            make_pages_df(spark, ["http://a.test/"]),
            create_rule_table(spark, [("deny", "test", "/")]),
        )

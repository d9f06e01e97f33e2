import re

from pyspark.sql import functions as F

from basketwatch.llm import jobs, sql
from basketwatch.llm.url_templates import TemplateTreeConfig, apply_rules, classify_urls
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    get_physical_plan,
    collect_sorted_rows,
)
from tests.llm.samples import generate_words

SCHEMA = "page_id long, url string, bad boolean"


def test_longest_matching_rule_takes_precedence(frame):
    cases = {
        None: ("", "", None, None),
        "example.net/en/": ("", "", None, None),
        "HTTP://A.Example.NET/en/x?y=/#z": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://a.net?to=http://b.org/fr/": ("a.net", "", None, None),
        "http://Émile.org:80/fr/\nx": ("Émile.org:80", "/fr/\nx", None, None),
        ":///fr/": ("", "/fr/", None, None),
    }
    rule_matches_df = apply_rules(
        frame([(url, "stale") for url in cases], "url string, host string"),
        jobs.URL_RULES,
    )
    assert_rows_equal(
        collect_sorted_rows(rule_matches_df),
        [(url, *expected) for url, expected in cases.items()],
    )


def test_templates_propagate_labels_to_unlabelled_urls(frame, tiny_shards):
    def make_url_rows(
        section: str, is_bad: bool, host: str = "shop.example"
    ) -> list[tuple]:
        slugs = enumerate(generate_words(len(section), 12))
        return [
            (n, f"http://{host}/{section}/{slug}", is_bad if n < 9 else None)
            for n, slug in slugs
        ]

    rows = (
        make_url_rows("tag", True)
        + make_url_rows("search", True)
        + make_url_rows("news", False)
        + make_url_rows("tag", False, "blog.example")
    )
    rows += [(n, f"http://thin.example/item-{n}", n == 0 or None) for n in range(5)]
    classified_df = classify_urls(frame(rows, SCHEMA), [], F.col("bad"))
    assert_rows_equal(
        collect_sorted_rows(
            classified_df.groupBy("host", "template", "purity", "verdict").count()
        ),
        [
            ("shop.example", "/{alike4}/{*}", 19 / 20, "block", 24),
            ("shop.example", "/news/{*}", 1 / 11, "allow", 12),
            ("blog.example", "/tag/{*}", 1 / 11, "allow", 12),
            ("thin.example", "/item-{n}", 2 / 3, "allow", 5),
        ],
    )


def test_classifies_all_edge_case_rows(frame):
    deep_path = "/a" * 20_000
    rows = [(None, None, True)] * 3 + [
        (1, "no scheme", None),
        (2, f"x://h{deep_path}", None),
        (3, "x://h.org/fr/", True),
    ]
    pages_df = frame(
        [(*row, "x", "y") for row in rows], f"{SCHEMA}, shape string, verdict string"
    )
    classified_df = classify_urls(
        pages_df,
        jobs.URL_RULES,
        F.col("bad"),
        TemplateTreeConfig(levels=2, block_purity=0.6),
    )
    assert_rows_equal(
        collect_sorted_rows(classified_df, "page_id", "template", "verdict"),
        [(None, "", "block")] * 3
        + [(1, "", "block"), (2, deep_path, "allow"), (3, "/fr/", "allow")],
    )


def test_empty_input_returns_no_rows(frame):
    assert classify_urls(frame([], SCHEMA), jobs.URL_RULES, F.col("bad")).isEmpty()


def test_job_applies_url_rules_without_python_udfs(spark, data_dir):
    classified_df = jobs.url_verdicts(spark, data_dir)
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(classified_df))
    assert_matches_sql(
        classified_df.select("page_id", "host", "path", "rule"),
        sql.URL_RULE_MATCHES,
        data_dir,
    )
    hosts_blocked_without_rule = collect_sorted_rows(
        classified_df.where("rule IS NULL AND verdict = 'block'"), "host"
    )
    assert all(
        any(word in host for word in jobs.SPAM_WORDS)
        for (host,) in hosts_blocked_without_rule
    )

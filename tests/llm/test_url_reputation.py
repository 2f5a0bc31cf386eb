from bestiary.llm import queries
from bestiary.llm.url_reputation import Rule, host_reputation, classify_urls
from tests.helpers import row_multiset, make_df, collect_tuples
from tests.llm.corpus import pages, run_sql

OUTCOME_SCHEMA = "url string, good boolean"


def labelled(host, good_count, bad_count):
    return [(f"http://{host}/", True)] * good_count + [
        (f"http://{host}/", False)
    ] * bad_count


def test_hosts_paths_and_rules_match_reference_sql(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    result = collect_tuples(queries.url_verdicts(spark, data_dir))
    expected = run_sql(
        queries.URL_RULE_MATCHES_SQL, pages=queries.read_table(spark, data_dir, "pages")
    )
    assert row_multiset([row[:4] for row in result]) == row_multiset(expected)
    verdict_by_rule = {
        rule.host + rule.path: rule.verdict for rule in queries.URL_RULES
    }
    assert all(
        verdict == verdict_by_rule[rule]
        for _, _, _, rule, verdict, *_ in result
        if rule
    )


def test_classifies_edge_case_urls_without_labels(spark):
    long_path = "/" + "x" * 500_000
    expected = {
        None: ("", "", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "HTTP://A.Example.ORG/es/?q=http://b.com/de/": (
            "a.example.org",
            "/es/",
            "example.org/es/",
            "block",
        ),
        "http://example.org/ES/#x": ("example.org", "/ES/", "org/", "allow"),
        "http://badexample.org/en/12": ("badexample.org", "/en/12", "org/", "allow"),
        "://É.com/de/a\nb": ("É.com", "/de/a\nb", "com/de/", "block"),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
        f"http://org{long_path}": ("org", long_path, "org/", "allow"),
    }
    pages_df = pages(spark, [(None, url, None) for url in expected] * 2)
    classified_df = classify_urls(
        pages_df, make_df(spark, OUTCOME_SCHEMA, []), queries.URL_RULES
    )
    assert row_multiset(
        classified_df.select("host", "path", "rule", "verdict")
    ) == row_multiset([*expected.values()] * 2)


def test_host_inherits_domain_reputation_until_it_has_enough_labels(spark):
    outcomes = [
        *(
            row
            for domain in range(8)
            for subdomain in "abc"
            for row in labelled(f"{subdomain}.fine{domain}.test", 27, 3)
        ),
        *(
            row
            for subdomain in "abc"
            for row in labelled(f"{subdomain}.spam.test", 1, 29)
        ),
        *labelled("hacked.fine0.test", 5, 95),
        *labelled("unlucky.fine1.test", 0, 1),
        ("http://unlucky.fine1.test/", None),
    ]
    expected = {
        "new.spam.test/": "block",
        "user@new.spam.test.:8080/": "block",
        "new.spam.test/pardon": "allow",
        "hacked.fine0.test/": "block",
        "unlucky.fine1.test/": "allow",
        "unheard.example/": "allow",
        "tie.example/ab": "block",
    }
    rules = [
        Rule("allow", "spam.test", "/pardon"),
        *(Rule(verdict, "tie.example", "/a") for verdict in ("allow", "block")),
    ]
    rows = [(page_id, f"https://{url}", None) for page_id, url in enumerate(expected)]
    classified_df = classify_urls(
        pages(spark, rows), make_df(spark, OUTCOME_SCHEMA, outcomes), rules
    )
    assert sorted(collect_tuples(classified_df.select("page_id", "verdict"))) == list(
        enumerate(expected.values())
    )


def test_domain_parsing_handles_multi_label_suffixes_and_ip_addresses(spark):
    expected = [
        ("a.b.co.uk", "b.co.uk", "co.uk"),
        ("a.b.de", "b.de", "de"),
        ("10.0.0.1:80", "10.0.0.1", ""),
    ]
    pages_df = pages(spark, [(1, f"http://{host}/", None) for host, _, _ in expected])
    assert row_multiset(
        host_reputation(pages_df, make_df(spark, OUTCOME_SCHEMA, [])).select(
            "host", "domain", "suffix"
        )
    ) == row_multiset(expected)


def test_empty_input_returns_no_rows(spark):
    assert classify_urls(pages(spark, []), make_df(spark, OUTCOME_SCHEMA, [])).isEmpty()

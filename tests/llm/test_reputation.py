import numpy as np
import pytest
from pyspark.sql.functions import lit

from marketlake.llm.recipe import URL_RULES
from marketlake.llm.reputation import (
    fit_reputation,
    classify_urls,
    estimate_prior_strength,
)
from tests.llm.corpus import make_df, sort_rows, to_sorted_tuples

OUTCOMES_SCHEMA = "url string, bad boolean"


@pytest.fixture(scope="module")
def reputation(spark):
    # Synthetic hosts, mapped to (bad page count, total page count).
    counts = {f"h{n}.site{n % 8}.example": (n % 4, 20) for n in range(40)}
    counts |= {f"h{n}.spam.co.example": (19 - n, 20) for n in range(4)}
    counts |= {"fine.co.example": (1, 60), "once.site0.example": (1, 1)}
    counts |= {"hacked.site1.example": (190, 200), "decent.spam.co.example": (2, 30)}
    rows = [
        (f"http://{host}/", n < bad)
        for host, (bad, total) in counts.items()
        for n in range(total)
    ]
    rows += [(None, True), ("http://fine.co.example/", None)]
    return fit_reputation(make_df(spark, OUTCOMES_SCHEMA, rows), ["co.example"])


def test_classifies_hosts_by_own_and_parent_domain_history(spark, reputation):
    expected_verdicts = {
        "h0.spam.co.example": "block",
        "user@h0.spam.co.example.:8080": "block",
        "hacked.site1.example": "block",
        "decent.spam.co.example": "allow",
        "fine.co.example": "allow",
        "once.site0.example": "allow",
        "new.site0.example": "allow",
        "unknown.test": "allow",
    }
    urls = [
        (f"https://{host}/",) for host in [*expected_verdicts, "new.spam.co.example"]
    ]
    pages = make_df(spark, "url string", urls)
    actual = {row.host: row for row in classify_urls(pages, reputation).collect()}
    assert {
        host: actual[host].verdict for host in expected_verdicts
    } == expected_verdicts
    assert (
        actual["new.site0.example"].bad_rate
        < 0.1
        < 0.5
        < actual["new.spam.co.example"].bad_rate
    )
    assert all(0 <= row.bad_rate_bound < row.bad_rate < 1 for row in actual.values())
    mean, weight = (
        reputation.beliefs["name"].filter("name LIKE 'hacked%'").first().belief
    )
    samples = np.random.default_rng(0).beta(mean * weight, (1 - mean) * weight, 100_000)
    lower_bound = actual["hacked.site1.example"].bad_rate_bound
    assert lower_bound == pytest.approx(np.quantile(samples, 0.05), abs=0.01)


def test_estimated_prior_strength_matches_true_value(spark):
    rng = np.random.default_rng(0)
    totals = rng.integers(1, 80, 4_000)
    means = np.tile([0.1, 0.4], 2_000)
    num_bad = rng.binomial(totals, rng.beta(20 * means, 20 * (1 - means)))
    nodes = make_df(
        spark, "parent double, pages long, bad long", list(zip(means, totals, num_bad))
    )
    assert estimate_prior_strength(nodes) == pytest.approx(20, rel=0.15)


def test_applies_longest_matching_rule_to_edge_case_urls(spark):
    expected = [
        (
            "http://A.Example.NET/en/x?y/#z",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
        ("http://example.net?/en/", "example.net", "", None, "allow"),
        ("http://example.net:80/", "example.net:80", "/", None, "allow"),
        (
            "x://É.example.com/de/://org",
            "É.example.com",
            "/de/://org",
            "example.com/de/",
            "block",
        ),
        (
            "://org/fr/" + "x\n" * 50_000,
            "org",
            "/fr/" + "x\n" * 50_000,
            "org/fr/",
            "allow",
        ),
        ("example.net/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = make_df(spark, "url string", expected).withColumns(
        {"host": lit(1), "name": lit(2)}
    )
    empty_model = fit_reputation(make_df(spark, OUTCOMES_SCHEMA, []))
    actual = classify_urls(pages, empty_model, URL_RULES).filter("name = 2")
    assert to_sorted_tuples(
        actual.select("url", "host", "path", "rule", "verdict")
    ) == sort_rows(expected)
    assert classify_urls(pages.limit(0), empty_model, URL_RULES).isEmpty()

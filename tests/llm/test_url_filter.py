"""URL rules against a plain-Python version, and the regression on sites that it has not seen."""

from __future__ import annotations

import re

import pytest

from hedonic.llm import url_filter

RULES = url_filter.RULES


@pytest.fixture(scope="module")
def model(spark):
    return url_filter.fit(url_filter.labelled_urls(spark))


def _judged(spark, urls, model, rules=RULES):
    rows = [(i, u, "x", 0.5) for i, u in enumerate(urls)]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string, score double")
    return {r["page_id"]: r for r in url_filter.judge(pages, model, rules).collect()}


def _expected(url):
    """Host, path and longest fitting rule."""
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = []
    for rule in RULES:
        name, beginning = rule.split("/", 1)
        if (host == name or host.endswith("." + name)) and path.startswith("/" + beginning):
            fits.append(rule)
    return host, path, max(fits, key=len, default=None)


def test_rules_equal_a_plain_version(spark, model):
    urls = [
        "http://example.org/es/1", "https://A.B.Example.ORG/en/12?x=/de", "http://example.org/en/2", "http://notexample.org/es/", "http://org",
        "http://shop.com/french", "http://shop.com/FR/1", "http://com/de", "http://shopcom/de", "http://a.com?u=http://b.org/", "x://y://z.org/a#b",
        "http://É.org/É", "no-scheme.org/es/", "", None, "://", "http://a.net/" + "long/" * 50_000, "http://example.org/es/1", "http://a.org/x\ny",
    ]
    got = _judged(spark, urls, model)
    assert len(got) == len(urls)
    for i, url in enumerate(urls):
        host, path, rule = _expected(url)
        assert (got[i]["host"], got[i]["path"], got[i]["rule"]) == (host, path, rule), url
        learned = "block" if got[i]["score"] >= url_filter.THRESHOLD else "allow"
        assert got[i]["verdict"] == (RULES[rule] if rule else learned)
    assert got[13]["verdict"] == got[14]["verdict"] == "allow"
    assert _judged(spark, [], model) == {}


def test_built_in_rules_end_at_whole_folders(spark, model):
    expected = {
        "http://shop.com/fr/1": ("com/fr/", "allow"),
        "http://casino-win.com/fr/": ("com/fr/", "allow"),
        "http://city-library.com/de/2?x=/fr/": ("com/de/", "block"),
        "http://a.example.org/es/3": ("example.org/es/", "block"),
        "http://example.org/en/12": ("example.org/en/1", "block"),
        "http://example.org/en/2": ("org/", "allow"),
        "http://city-library.com/french": (None, "allow"),
        "http://city-library.com/de": (None, "allow"),
        "http://city-library.com/design/de/": (None, "allow"),
        "http://casino-win.com/fr": (None, "block"),
    }
    got = _judged(spark, list(expected), model)
    assert {url: (got[i]["rule"], got[i]["verdict"]) for i, url in enumerate(expected)} == expected


def test_unknown_sites_are_recognised_by_their_parts(spark, model):
    unwanted = ["casino-slots", "free-pills", "poker-win", "cheap-viagra-pills", "adult-movies", "sports-betting", "ads-pixel"]
    wanted = ["village-theatre", "gardening", "historical-society", "northern-post", "weather-research", "kitchen-stories", "earthscience"]
    urls = [f"https://{prefix}{site}.net/en/{i}" for prefix in ("", "www.", "m.") for i, site in enumerate(unwanted + wanted)]
    got = _judged(spark, urls, model, {})
    expected = (["block"] * len(unwanted) + ["allow"] * len(wanted)) * 3
    right = sum(got[i]["verdict"] == verdict for i, verdict in enumerate(expected))
    assert right >= 0.9 * len(urls), [got[i]["host"] for i, v in enumerate(expected) if got[i]["verdict"] != v]

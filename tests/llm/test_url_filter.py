"""Test URL rules and their propagation through redirects and canonical links. All sites are fictional."""

from urllib.parse import urljoin

from pyspark.sql import functions as F

from giftpanel.llm.queries import URL_RULES
from giftpanel.llm.url_filter import evaluate_urls, create_rules_df
from giftpanel.llm.urls import resolve_url
from giftpanel.schemas import TEXT, build_schema
from tests.llm.corpus import PAGES_SCHEMA, add_colliding_columns
from tests.support import assert_same_rows, create_df, collect_rows

LINKS_SCHEMA = build_schema(url=TEXT, target=TEXT)


def make_canonical_link_html(url: str) -> str:
    return f'<head><link rel="stylesheet" href="http://styles.net/"><LINK href="{url}" REL=Canonical></head>'


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "http://A.Example.NET/en/1?x=/de/": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "x://example.com/de/a#b://c": (
            "example.com",
            "/de/a",
            "example.com/de/",
            "block",
        ),
        "://a.b.c.d.org/fr/\n": ("a.b.c.d.org", "/fr/\n", "org/fr/", "allow"),
        "http://tie.test/a": ("tie.test", "/a", "tie.test/", "allow"),
        "http://bare.net?/": ("bare.net", "", None, "allow"),
        "http://port.net:8080/": ("port.net:8080", "/", None, "allow"),
        "http://É.internet/": ("É.internet", "/", None, "allow"),
        f"http://{'a.' * 50_000}net/": (f"{'a.' * 50_000}net", "/", "net/", "block"),
        "example.net/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rules = [
        *URL_RULES,
        ("block", "tie.test", "/"),
        ("allow", "tie.test", "/"),
        ("block", None, None),
    ]
    pages = add_colliding_columns(
        create_df(spark, PAGES_SCHEMA, [(None, url, None) for url in expected] * 2)
    )
    result = evaluate_urls(pages, create_rules_df(spark, rules)).select(
        "url", "host", "path", "rule", "verdict"
    )
    assert_same_rows(result, [(url, *verdict) for url, verdict in expected.items()] * 2)


def test_block_propagates_to_aliases_unless_allow_takes_precedence(spark):
    blocked_url = "http://spam.net/offer?a=1&b=2"
    pages = [
        (
            "http://mirror.test/1",
            make_canonical_link_html(blocked_url.replace("&", "&amp;")),
            "block",
        ),
        ("https://www.mirror.test:443/1/?utm_source=feed#top", "", "block"),
        (
            "http://mirror.test/old/2",
            "<meta content=\"0; URL='../1'\" http-equiv=refresh>",
            "block",
        ),
        ("http://short.test/0", "<p>" * 100_000, "block"),
        (
            "http://example.net/en/review",
            make_canonical_link_html("http://spam.net/other"),
            "allow",
        ),
        (
            "http://copy.test/review",
            make_canonical_link_html("//example.net/en/review"),
            "allow",
        ),
        ("http://spam.net/other", None, "block"),
        (
            "http://blog.test/1",
            f"<!-- {make_canonical_link_html(blocked_url)} --><script>'{make_canonical_link_html(blocked_url)}'</script>",
            "allow",
        ),
        (
            "http://blog.test/2",
            f"<body>{make_canonical_link_html(blocked_url)}<a href='{blocked_url}'>",
            "allow",
        ),
        ("http://blog.test/3", make_canonical_link_html("/3"), "allow"),
        (None, make_canonical_link_html(blocked_url), "allow"),
    ]
    chain = [f"http://short.test/{n}" for n in range(6)]
    redirects = create_df(
        spark,
        LINKS_SCHEMA,
        [
            *zip(chain, [*chain[1:], blocked_url]),
            (chain[3], chain[1]),
            (None, blocked_url),
        ],
    )
    pages_df = create_df(
        spark, PAGES_SCHEMA, [(n, url, html) for n, (url, html, _) in enumerate(pages)]
    )
    result = evaluate_urls(pages_df, create_rules_df(spark, URL_RULES), redirects)
    assert_same_rows(
        result.select("page_id", "verdict"),
        [(n, page[2]) for n, page in enumerate(pages)],
    )


def test_meta_refresh_applies_anywhere_and_canonical_link_only_in_head(spark):
    blocked_url = "http://spam.net/offer"
    refresh = f'<meta http-equiv="refresh" content="0; url={blocked_url}">'
    inert_tags = (
        "script",
        "style",
        "noscript",
        "textarea",
        "template",
        "iframe",
        "xmp",
    )
    expected = {
        f"<head></head>{refresh}<body>": "block",
        f"<head></head><body>{'<p class=a>text' * 50_000}{refresh}</body>": "block",
        f"<body></body></html>{refresh}": "block",
        f"<body><!-- a --><script>b</script><title-bar><img alt='<!--'>{refresh}": "block",
        f"<meta http-equiv=refresh content=600><body>{refresh}": "block",
        f"{make_canonical_link_html(blocked_url)}<body>": "block",
        f"<head></head>{make_canonical_link_html(blocked_url)}": "allow",
        f"<body><!-- {refresh} -->": "allow",
        f"<body><input value='{refresh}'>": "allow",
        **{f"<body><{tag}>{refresh}</{tag}>": "allow" for tag in inert_tags},
    }
    pages = create_df(
        spark,
        PAGES_SCHEMA,
        [(n, f"http://mirror.test/{n}", html) for n, html in enumerate(expected)],
    )
    result = evaluate_urls(pages, create_rules_df(spark, URL_RULES))
    assert_same_rows(
        result.select("page_id", "verdict"), list(enumerate(expected.values()))
    )


def test_resolve_url_matches_urljoin(spark):
    links = [
        "g",
        "./g",
        "g/",
        "/g",
        "//g/h",
        "?y",
        "../g?y/../x",
        "../../../g",
        "..",
        "g/./h/../i",
        "https://x/.a",
    ]
    pairs = [
        (base, link) for base in ("http://a/b/c/d?q", "https://a") for link in links
    ]
    links_df = create_df(
        spark, LINKS_SCHEMA, [*pairs, ("http://a/", "mailto:b@c.example"), (None, "g")]
    )
    actual = collect_rows(links_df.select(resolve_url(F.col("url"), F.col("target"))))
    assert [url for (url,) in actual] == [
        *(urljoin(*pair) for pair in pairs),
        None,
        None,
    ]

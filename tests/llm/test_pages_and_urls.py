import re

import pytest
from pyspark.sql import functions as F

from cutpoint.llm import reputation
from cutpoint.llm.main_text import extract_main_text, main_text

BODY = "A long enough paragraph of plain article text, with &amp; a reference and a few more words to weigh something."


@pytest.mark.parametrize(
    "html, expected",
    [
        (None, ""),
        ("", ""),
        ("<nav><a>Menu</a></nav><footer>Foot</footer>", ""),
        ("just text", "just text"),
        (f"<nav><ul><li>x</ul></nav><article><h1>Title</h1><p><b>{BODY}<br><p>So.</p></article><footer>F</footer>", f"Title\n\n{BODY}\n\nSo."),
        (f"<body><div id=top-menu>Menu</div><div class=content><p>{BODY}</p><p>Hi</p><div class='ad'>Buy</div><p>{BODY}</div><div class=sidebar>Side</div><script>var a='</p>';</script>", f"{BODY}\n\nHi\n\n{BODY}"),
        (f"<main><section><p>{BODY}</section><section><p>Other part.</section><form>Send <input></form></main><p>Elsewhere", f"{BODY}\n\nOther part."),
        (f"<article><p class=notice>Cookies!<p>{BODY} <i>a</i>b\n\n  c</p><div class='user-comments'><p>{BODY}{BODY}</p></div></article>", f"{BODY} ab c"),
        (f"<article><p>{BODY}</p>unclosed &lt;tail", f"{BODY}\n\nunclosed <tail"),
        (f"<div><h1>Title</h1>{f'<p>{BODY}</p>' * 5}</div><article><h2>Other story</h2><p>Read on.</p></article>", "\n\n".join(["Title", *[BODY] * 5])),
        (f"<main><div>{f'<p>{BODY}</p>' * 5}</div><article><p>Another story, told in short.</p></article></main>", "\n\n".join([BODY] * 5)),
    ],
)
def test_main_text(html, expected):
    assert main_text(html) == expected.replace("&amp;", "&")
    assert main_text(html) == main_text(html, piece=3)


@pytest.mark.parametrize("part", ["<ul>{}</ul>", "<table><tr><td>{}</table>", "<blockquote><div>{}</div></blockquote>", "<div>{}</div>"])
def test_an_article_is_more_than_its_largest_part(part):
    inside = "".join(f"<p>{BODY}</p>" for _ in range(8))
    html = f"<body><div class=menu>Menu</div><div><h1>Title</h1><p>{BODY}</p>{part.format(inside)}<p>{BODY}</p></div><div class=sidebar>Side</div>"
    assert main_text(html) == "\n\n".join(["Title", *[BODY.replace("&amp;", "&")] * 10])


@pytest.mark.parametrize(
    "wrapper",
    ["div class='layout has-sidebar'", "main class=no-sidebar", "article class='post comments-open category-social'", "form action=/", "div id=sidebar-layout", "div class='site-header-banner-page'"],
)
def test_a_wrapper_of_the_whole_page_is_no_part_to_drop(wrapper):
    """Made-up pages whose wrapper has a name that also marks menus, adverts and comments."""
    tag, plain = wrapper.split()[0], BODY.replace("&amp;", "&")
    parts = f"<div class=ad>Buy</div><div class=sidebar>{BODY}</div><ol class=comments><li><article class=comment-body>{BODY}</article></ol>"
    html = f"<body><nav>Menu</nav><{wrapper}><h1>Title</h1>{f'<p>{BODY}</p>' * 6}{parts}</{tag}><footer>F</footer>"
    assert main_text(html) == "\n\n".join(["Title", *[plain] * 6])


def test_comments_longer_than_the_article_are_dropped():
    html = f"<body><div><h1>Title</h1><p>{BODY}</p></div><div id=comments>{f'<article class=comment><p>{BODY}</p></article>' * 20}</div>"
    assert main_text(html) == "Title\n\n" + BODY.replace("&amp;", "&")


def test_extract_keeps_every_page(spark):
    pages = spark.createDataFrame([(1, "u", None, 0), (1, "u", None, 0), (None, None, f"<p>{BODY}" * 3000, 0)], "page_id long, url string, html string, text int")
    rows = extract_main_text(pages).collect()
    assert sorted(len(r.text) for r in rows)[:2] == [0, 0] and max(r.text.count("\n\n") for r in rows) == 2999


RULES = [reputation.Rule("allow", "org", "/"), reputation.Rule("block", "example.org", "/es/"), reputation.Rule("block", "example.org", "/en/1")]


def test_urls_and_rules(spark):
    urls = {
        None: ("", "", None), "": ("", "", None), "no scheme/es/": ("", "", None), "http://": ("", "", None), "http://A.ORG": ("a.org", "", None),
        "https://WWW.Example.org/es/1?x=/#y": ("www.example.org", "/es/1", "example.org/es/"), "x://example.org/en/12": ("example.org", "/en/12", "example.org/en/1"),
        "x://notexample.org/es/": ("notexample.org", "/es/", "org/"), "x://É.org/a://b": ("É.org", "/a://b", "org/"), "x://h?q/es": ("h", "", None),
    }
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    no_labels = spark.createDataFrame([], "host string, good int")
    verdicts = {"example.org/es/": "block", "example.org/en/1": "block"}
    for r in reputation.judge_urls(pages, no_labels, RULES).collect():
        host, path, rule = list(urls.values())[r.page_id]
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, rule, verdicts.get(rule, "allow"))


def test_few_labels_lean_on_the_domain(spark):
    rows = [(f"h{i}.bad.com", g) for i in range(20) for g in [0] * 30 + [1]] + [(f"h{i}.good.com", g) for i in range(20) for g in [1] * 30 + [0]]
    rows += [("new.bad.com", 0), ("new.good.com", 0), ("new.good.com", None), (None, 1)]
    found = {r.host: r for r in reputation.host_reputation(spark.createDataFrame(rows, "host string, good int")).collect()}
    assert found["new.bad.com"].mean < 0.1 < 0.6 < found["new.good.com"].mean
    assert found["h1.bad.com"].upper < 0.5 < found["h1.good.com"].upper
    assert found["new.good.com"].n == 1 and all(re.fullmatch(r"\w+\.\w+\.com", h) for h in found)


def test_hosts_without_labels_are_judged_by_their_domain(spark):
    rows = [(f"h{i}.{name}.com", int(name == "good")) for i in range(20) for name in ("bad", "good") for _ in range(30)]
    pages = spark.createDataFrame([(1, "x://new.bad.com/"), (2, "x://new.good.com/"), (3, "x://new.other.com/"), (4, "x://h1.bad.com/"), (5, None)], "page_id long, url string")
    judged = {r.page_id: r for r in reputation.judge_urls(pages, spark.createDataFrame(rows, "host string, good int"), []).collect()}
    assert {i: r.verdict for i, r in judged.items()} == {1: "block", 2: "allow", 3: "allow", 4: "block", 5: "allow"}
    # A single bad label says little about the hosts of other domains.
    judged = reputation.judge_urls(pages, spark.createDataFrame([("h1.bad.com", 0)], "host string, good int"), []).collect()
    assert {r.verdict for r in judged if r.page_id in (2, 3)} == {"allow"}


def test_registered_domains(spark):
    expected = {
        "a.spam.co.uk": ("spam.co.uk", "co.uk"), "spam.co.uk:8080": ("spam.co.uk", "co.uk"), "www.example.com": ("example.com", "com"), "a.b.xco.uk:": ("xco.uk", "uk"),
        "localhost": ("localhost", "localhost"), "10.0.0.1:80": ("10.0.0.1", ""), "": ("", ""),
    }
    hosts = spark.createDataFrame([(h,) for h in expected], "host string")
    found = hosts.select("host", reputation.domain_of(F.col("host")), reputation.suffix_of(F.col("host"))).collect()
    assert {r[0]: (r[1], r[2]) for r in found} == expected

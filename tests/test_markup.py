"""Tests for HTML parsing and cleaning. All malformed markup is synthetic."""

import re
import time
from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from newsmill.functions._html_reader import ElementView, MarkupView, TextView
from newsmill.functions.markup import full_text, page_elements, page_text
from newsmill.rules import NO_RULES, CleanRules
from tests.brute_force import markup
from tests.builders import document

normalize = MarkupView(NO_RULES).read

TAGS = (
    "html head body title meta script style noscript p div span ul li dl dd dt h1 h2 pre button "
    "select option optgroup textarea table tbody thead tr td th caption br hr img iframe nav object"
).split()
RARE_TAGS = "a b form frameset math mi nobr svg desc template col colgroup".split()
FRAGMENTS = [
    *(f"<{tag}>" for tag in TAGS),
    *(f"</{tag}>" for tag in TAGS),
    *[
        "x",
        " ",
        "\r\n",
        "&amp",
        "<!--c-->",
        "<!doctype html>",
        "<body b=2>",
        "<div class='AD x'>",
    ],
    *[
        "<P Id=a id=b onclick>",
        "<span class=ads title='>'>",
        "<td class=ad>",
        "< ",
        "<?pi>",
    ],
]
tag_soup = st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join)
SOUP_RULES = CleanRules(("nav", "img"), (), ("^ad",), ("on",), ("id",))
SOUP_RULE_ROWS = [
    ("tag", "nav"),
    ("tag", "img"),
    ("class_keyword", "^ad"),
    ("attribute_prefix", "on"),
    ("attribute", "id"),
]
many_examples = settings(max_examples=1500, deadline=None, derandomize=True)


@pytest.mark.parametrize(
    ("html", "body"),
    [
        ("", ""),
        ("<p>a<p>b<br>", "<p>a</p><p>b<br/></p>"),
        ("a</p>b</br></span>", "a<p></p>b<br/>"),
        (
            "<ul><li>a<ul><li>b</ul><li>c",
            "<ul><li>a<ul><li>b</li></ul></li><li>c</li></ul>",
        ),
        ("<h1>a<h2>b</h1>c", "<h1>a</h1><h2>b</h2>c"),
        ("<a>1<a>2", "<a>1</a><a>2</a>"),
        (
            "<table><td>a<tr><th>b",
            "<table><tbody><tr><td>a</td></tr><tr><th>b</th></tr></tbody></table>",
        ),
        ("<table><col>x", "x<table><colgroup><col/></colgroup></table>"),
        (
            "<table><form><tr></form>",
            "<table><form></form><tbody><tr></tr></tbody></table>",
        ),
        ("<p><table>", "<p><table></table></p>"),
        ("<form><div><form></form>in</div>out", "<form><div>in</div></form>out"),
        ("<a><div>in</a></div>out", "<a><div>in</div></a>out"),
        (
            "<select><b>x<option>y<input>",
            "<select>x<option>y</option></select><input/>",
        ),
        ("<ruby>a<rt>b<rt>c</ruby>", "<ruby>a<rt>b</rt><rt>c</rt></ruby>"),
        (
            "<svg><title/><link><![CDATA[<]]><p>",
            "<svg><title></title><link>&lt;</link></svg><p></p>",
        ),
        ("<svg><image/><g/></svg>", "<svg><image></image><g></g></svg>"),
        (
            "<SVG VIEWBOX=1><foreignobject><p viewBox=2></p></FOREIGNOBJECT><clippath/>",
            '<svg viewBox="1"><foreignObject><p viewbox="2"></p></foreignObject>'
            "<clipPath></clipPath></svg>",
        ),
        (
            "<math definitionurl=a viewBox=b>",
            '<math definitionURL="a" viewbox="b"></math>',
        ),
        ("<svg><a><g><x></a>y", "<svg><a><g><x></x></g></a>y</svg>"),
        ("<div/>x<image>", "<div>x<img/></div>"),
        ("<I A=1 a=2 b c='\"' d=x/>", '<i a="1" b="" c="&#34;" d="x/"></i>'),
        ("<a x='?a&copy=1&amp;b&lt'>", '<a x="?a&amp;copy=1&amp;b&lt;"></a>'),
        (
            "&notit; &amp;amp; &#x80;&#0;&#13;&x;'",
            "¬it; &amp;amp; €\ufffd&#13;&amp;x;&#39;",
        ),
        ("a\r\nb\rc\0", "a\nb\nc"),
        ("<pre>\n\na</pre>", "<pre>\na</pre>"),
        ("<textarea>\n<b></textarea>", "<textarea>&lt;b&gt;</textarea>"),
        ("x<script>'</p>'&amp;</SCRIPT >y", "x<script>'</p>'&amp;</script>y"),
        (
            "x<script><!--<script></script>-->",
            "x<script><!--<script></script>--></script>",
        ),
        ("x<noscript><img></noscript>", "x<noscript><img></noscript>"),
        ("<iframe><p>", "<iframe><p></iframe>"),
        (
            "1 < 2 <!--><?pi></ x></><!-- cut --",
            "1 &lt; 2 <!----><!--?pi--><!-- x--><!-- cut -->",
        ),
        ('x<a href="cut>', "x"),
    ],
)
def test_normalize_repairs_body_content(html, body):
    assert normalize(html) == document(body)


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            "<!doctype HTML><p><table>",
            "<!DOCTYPE html>" + document("<p></p><table></table>"),
        ),
        (
            "<!DOCTYPE html public 'a' \"b\">",
            '<!DOCTYPE html PUBLIC "a" "b">' + document(""),
        ),
        (" <title>a<b></title> x", document("x", "<title>a&lt;b&gt;</title> ")),
        (
            "<template><p>a</template><meta>",
            document("", "<template><p>a</p></template><meta/>"),
        ),
        ("</head> <meta>", "<html><head><meta/></head> <body></body></html>"),
        (
            "<body a=1><body a=2 b=3>",
            '<html><head></head><body a="1" b="3"></body></html>',
        ),
        ("<body a=><body b=1>", '<html><head></head><body a="" b="1"></body></html>'),
        (
            "x</body><!--a--></html><!--b-->y",
            "<html><head></head><body>xy</body><!--a--></html><!--b-->",
        ),
        (
            "<frameset>x<frame></frameset>",
            "<html><head></head><frameset><frame/></frameset></html>",
        ),
    ],
)
def test_normalize_repairs_document_structure(html, expected):
    assert normalize(html) == expected


def test_nesting_depth_is_unlimited():
    depth = 200_000
    start_tags = "<div>" * depth
    assert normalize(start_tags + "</i>" * depth) == document(
        start_tags + "</div>" * depth
    )


def test_preserves_structure_with_many_distinct_tag_names():
    names = [f"x{index}" for index in range(20_000)]
    start_tags = "".join(f"<{n}>" for n in names)
    end_tags = "".join(f"</{n}>" for n in reversed(names))
    assert normalize(f"<div>{start_tags}a</div>b") == document(
        f"<div>{start_tags}a{end_tags}</div>b"
    )


@pytest.mark.parametrize(
    "page",
    [
        lambda n: "<table><tr><td>" * n,
        lambda n: "".join(f"<x{i}>" for i in range(n)) + "</none>" * n,
        lambda n: "<b>" * n + "<div>" * n + "</b>" * n + "</div>" * n,
        lambda n: "<i class=ad>" * n + "<div>" * n + "</i>" * n,
    ],
)
def test_deep_nesting_takes_linear_time(page):
    def measure_cpu_seconds(html):
        start = time.process_time()
        MarkupView(SOUP_RULES).read(html)
        return time.process_time() - start

    assert measure_cpu_seconds(page(32_000)) < 32 * measure_cpu_seconds(page(2000)) + 1


@many_examples
@given(
    st.lists(
        st.sampled_from(
            "a b i nobr span div p li form svg desc template table td".split()
        ).flatmap(
            lambda tag: st.sampled_from(
                [f"<{tag}>", f"<{tag} class=ad>", f"</{tag}>", "x"]
            )
        ),
        max_size=30,
    ).map("".join)
)
def test_removal_among_rare_tags_leaves_balanced_markup(html):
    cleaned = MarkupView(SOUP_RULES).read(html)
    open_tags = []
    for slash, name in re.findall(r"<(/?)(\w+)", cleaned):
        assert open_tags.pop() == name if slash else not open_tags.append(name)
    assert not open_tags and "class" not in cleaned
    assert TextView(SOUP_RULES).read(html) == "x" * cleaned.count("x")
    assert normalize(html).count("x") == html.count("x")


@many_examples
@given(
    st.sampled_from(["a", "b", "nobr"]),
    st.lists(
        st.sampled_from("<i> </i> <span> <div> <ul> <form> <svg> <em> </em> x".split())
    ),
)
def test_preserves_text_after_removed_formatting_element(tag, inner_fragments):
    html = f"<{tag} class=ad>{''.join(inner_fragments)}</{tag}>story"
    assert TextView(SOUP_RULES).read(html) == "story"


@many_examples
@given(tag_soup)
def test_matches_spec_compliant_reference_parser(html):
    assert normalize(html) == markup.prune(html)
    assert MarkupView(SOUP_RULES).read(html) == markup.prune(html, SOUP_RULE_ROWS)
    assert TextView(NO_RULES).read(html) == markup.text(html)
    assert sum(row[-1] for row in ElementView(NO_RULES).read(html)) == len(
        markup.parse_elements(html)
    )


@many_examples
@given(tag_soup)
def test_text_view_with_rules_matches_text_of_cleaned_page(html):
    cleaned = MarkupView(SOUP_RULES).read(html)
    assert markup.collapse_whitespace(
        TextView(SOUP_RULES).read(html)
    ) == markup.full_text(cleaned)


@many_examples
@given(
    st.lists(
        st.sampled_from(TAGS + RARE_TAGS).flatmap(
            lambda tag: st.sampled_from([f"<{tag}>", f"</{tag}>", f"<{tag}/>"])
        )
        | st.text("<>/!-=\"' &;#\0[]a", max_size=6),
        max_size=30,
    ).map("".join)
)
def test_parses_arbitrary_input(html):
    assert "</html>" in normalize(html)


def test_table_in_foster_parented_content_stays_separate():
    inner = "<template><table></table></template>"
    assert normalize(f"<table><div>{inner}") == document(
        f"<div>{inner}</div><table></table>"
    )


@many_examples
@given(
    st.lists(
        st.sampled_from("<b> </b> <a> </a> <i> </i> <p> </p> <div> </div> x".split())
    )
)
def test_misnested_formatting_preserves_text(fragments):
    assert TextView(NO_RULES).read("".join(fragments)) == "x" * fragments.count("x")


def test_text_extraction(evaluate):
    pages = [
        "<title>T</title><p>a</p><p>b</p>",
        "<p>a&nbsp; b &amp c ",
        "<script>x</script>",
        None,
    ]
    assert evaluate(page_text, pages) == ["Tab", "a\xa0 b & c ", "", None]
    assert evaluate(full_text, pages) == ["Tab", "a b & c", "", None]
    assert evaluate(lambda html: page_text(html, "|"), pages[:1]) == ["T|a|b"]


def test_elements_are_counted_by_tag_attributes_and_classes(evaluate):
    (elements,) = evaluate(
        page_elements, ["<p class='A a b' ID=1><p class='a B' id=2>"]
    )
    assert ("p", ["class", "id"], ["a", "b"], 2) in map(tuple, elements)
    assert {element.name for element in elements} == {"html", "head", "body", "p"}

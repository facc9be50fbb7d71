"""Test main text extraction and boilerplate removal, including on layouts unseen in training."""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from pricetrail.llm.chain_crf import ChainCrf, compute_marginals
from pricetrail.llm.main_text import (
    extract_page_text,
    fit_extractor,
    extract_main_text,
    starter_extractor,
)
from pricetrail.llm.page_blocks import extract_leaf_blocks
from pricetrail.llm.page_layouts import generate_synthetic_pages
from pricetrail.llm.queries import page_texts
from tests.llm.support import make_frame, prose, with_conflicting_columns
from tests.support.results import rows

PAGES_SCHEMA = "page_id bigint, html string"
FIRST, SECOND, NOISE = (prose(50, seed) + "." for seed in range(3))
ARTICLE_HTML = f"<h1>Title</h1><p>{FIRST}</p><p>Short.</p><p>{SECOND}</p>"
LINKS = "<a href=/>Home</a> | <a href=/news>News</a> | <a href=/about>About us</a>"

# Synthetic page layouts that all contain the same article.
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article>{ARTICLE_HTML}
        <aside><p>{NOISE}</aside></article><section id=comments><article><p>{NOISE}</article>
        </section></main><form><label>Mail</label><input></form><footer><p>{NOISE}</footer>""",
    "classes": f"""<body class=sidebar-left><div class=cookieBanner>{NOISE}</div>
        <div class="page has-sidebar"><div class=post-body>{ARTICLE_HTML}<div class=ad-slot>{NOISE}</div>
        </div><div id=sidebar><p>{NOISE}</div><ol class=comment-list><li><p>{NOISE}</ol></div>""",
    "nameless": f"<div>{LINKS}</div><div>{ARTICLE_HTML}</div><div>© 2026 Someone</div>",
    "nameless with talk": f"""<div><div>{LINKS}</div><div>{ARTICLE_HTML}</div><div><h3>3 replies</h3>
        {f"<div><b>Someone</b><p>{NOISE}</div>" * 3}</div><div>© 2026 Someone</div></div>""",
    "table": f"<table><tr><td>{LINKS}<td>{ARTICLE_HTML}<tr><td>© 2026 Someone</table>",
    "bare": ARTICLE_HTML,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert (
        extract_page_text(LAYOUTS[layout], starter_extractor())
        == f"Title\n{FIRST}\nShort.\n{SECOND}"
    )


def test_leaf_blocks_decode_entities_trim_whitespace_and_exclude_scripts():
    page = """<title>t</title><script>x="</p><p>no"</script><p> a&amp;b\n <b>c</b>d<br>e<!-- f -->
        <p>&#x1F642;&nbsp;g<div hidden>h</div><ul><li>i<li>j</ul>k</span></p><![if x]>"""
    assert [block.text for block in extract_leaf_blocks(page)] == [
        "a&b cd e",
        "🙂 g",
        "i",
        "j",
        "k",
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from("<p> </p> <a <li> <svg> </ > <!-- <![ & x <td> <b>".split())
    )
)
def test_handles_malformed_html(fragments):
    assert isinstance(extract_page_text("".join(fragments), starter_extractor()), str)


def test_handles_edge_case_long_and_deeply_nested_pages(spark):
    long_page = f"<article>{f'<p>{FIRST}' * 5000}"
    nested_page = f"{'<div>' * 20_000}<article><p>{FIRST}"
    pages = [None, "", f"<nav>&#{'9' * 5000};", long_page, long_page, nested_page]
    df = with_conflicting_columns(make_frame(spark, PAGES_SCHEMA, enumerate(pages)))
    result = rows(
        df.select("page_id", extract_main_text(col("html"), starter_extractor()))
    )
    assert [text for _, text in result] == [
        "",
        "",
        "",
        *["\n".join([FIRST] * 5000)] * 2,
        FIRST,
    ]


def test_exact_match_rate_is_high_on_unseen_layouts():
    unseen_pages = list(generate_synthetic_pages(300, seed=1, nameless_share=0))
    assert (
        np.mean(
            [
                extract_page_text(page, starter_extractor()) == text
                for page, text in unseen_pages
            ]
        )
        > 0.9
    )


def test_word_f1_is_high_without_semantic_markup():
    overlap = total = 0
    for page, text in generate_synthetic_pages(200, seed=1, nameless_share=1):
        actual = Counter(extract_page_text(page, starter_extractor()).split())
        expected = Counter(text.split())
        overlap += (actual & expected).total()
        total += actual.total() + expected.total()
    assert 2 * overlap / total > 0.9


def test_extractor_learns_from_labels_and_extracts_nothing_when_untrained(spark):
    labelled = [
        (f"<article><p>{n} a</p></article><aside><p>{n} b", f"{n} b") for n in range(9)
    ]
    pages = make_frame(
        spark, "html string, text string", [*labelled, (None, "x"), ("", "")]
    )
    assert extract_page_text(LAYOUTS["semantic"], fit_extractor(pages.limit(0))) == ""
    assert (
        extract_page_text(
            "<article><p>x</article><aside><p>y</aside>", fit_extractor(pages)
        )
        == "y"
    )


def test_crf_decoding_and_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=6)
    transitions = rng.normal(size=(2, 2))
    weights = {
        labels: math.exp(scores @ labels + transitions[labels[:-1], labels[1:]].sum())
        for labels in product((0, 1), repeat=6)
    }
    model = ChainCrf(dict(zip("abcdef", scores)), transitions.tolist())
    assert tuple(model.decode([(name,) for name in "abcdef"])) == max(
        weights, key=weights.get
    )
    marginals, _ = compute_marginals(scores, transitions, list(np.arange(6)[:, None]))
    assert marginals == pytest.approx(
        np.average(list(weights), 0, list(weights.values()))
    )


def test_extracts_articles_from_sample_corpus(spark, corpus):
    def extract_article(page):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", x)).split()) for x in blocks
        )
        return "\n".join(filter(None, texts))

    pages = pq.read_table(corpus / "pages.parquet").to_pylist()
    expected = sorted(
        (page["page_id"], page["url"], extract_article(page["html"])) for page in pages
    )
    assert rows(page_texts(spark, str(corpus))) == [(*x, len(x[2])) for x in expected]

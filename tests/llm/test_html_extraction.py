"""Test main text extraction on several synthetic site layouts, and the suffix array against a naive sort."""

from __future__ import annotations

import html
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aislemill.llm import arrays, jobs
from aislemill.llm.html_blocks import parse_page
from aislemill.llm.html_extraction import BoilerplateConfig, extract_main_text
from aislemill.llm.main_text import BlockFrequency, main_text
from aislemill.llm.suffix_array import find_shared_substrings, build_suffix_array
from tests.llm.corpus import frame, generate_text
from tests.support.compare import collect_sorted_rows
from tests.support.tables import rows_of

MENU = "".join(
    f'<a href="/{word}">{word}</a> ' for word in generate_text(1001, 6).split()
)
NOTICE = generate_text(1002, 25)
ABOUT = generate_text(1003, 300)
PROMOTION = generate_text(1004, 12)
QUOTE = generate_text(1005, 30)

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav>{MENU}</nav></header><div class="cookie-notice">{NOTICE}</div><main>
        <article><header><h1>{{title}}</h1></header>{{body}}<div class="ad">{{noise}}</div></article>
        <section id="comments"><article><p>{{noise}}</p></article></section></main><aside>{ABOUT}</aside>""",
    "unnamed": f"""<div class="a1">{MENU}</div><div class="a2"><p>{NOTICE}</p><p>{ABOUT}</p></div>
        <div class="a3"><h1>{{title}}</h1><div class="a4">{{body}}<p>{PROMOTION}</p></div>
        <div class="a5"><div><p>{{noise}}</p></div></div></div>""",
    "flat": f"<p>{NOTICE}</p><h1>{{title}}</h1>{{body}}<div>{ABOUT}</div>",
    "table": f"<form><table><tr><td>{MENU}<td><h1>{{title}}</h1>{{body}}<tr><td>{PROMOTION}</table></form>",
}


def generate_sites():
    """Yield (page row, article text) pairs. Some articles share a quote, and one per site is duplicated."""
    for site_index, (name, layout) in enumerate(LAYOUTS.items()):
        for page_index in range(24):
            seed = 10_000 * (site_index + 1) + 10 * max(page_index, 1)
            blocks = [
                generate_text(seed, 5),
                generate_text(seed + 1, 40),
                *[QUOTE] * (page_index % 5 == 4),
                generate_text(seed + 2, 30),
            ]
            body = "".join(f"<p>{block}</p>" for block in blocks[1:])
            page = layout.format(
                title=blocks[0], body=body, noise=generate_text(seed + 3, 20)
            )
            yield (
                100 * site_index + page_index,
                f"http://{name}.example/{page_index}",
                page,
            ), "\n".join(blocks)


def extract_standalone_text(markup):
    page = parse_page(markup)
    return main_text(page, [BlockFrequency.UNIQUE] * len(page.blocks))


def test_extracts_articles_from_sample_pages(spark, sample_tables):
    expected = []
    for row in rows_of(sample_tables, "pages"):
        article = re.search("(?s)<article>(.*)</article>", row["html"])[1]
        blocks = (
            " ".join(html.unescape(re.sub("<.*?>", "", part)).split())
            for part in article.split("<p>")
        )
        text = "\n".join(filter(None, blocks))
        expected.append((row["page_id"], row["url"], text, len(text)))
    assert collect_sorted_rows(
        jobs.page_texts(spark, sample_tables), "page_id", "url", "text", "n_chars"
    ) == sorted(expected)


def test_removes_host_boilerplate_regardless_of_sharding(spark):
    pages, articles = zip(*generate_sites())
    pages_df = frame(spark, "pages", pages)
    unsharded, sharded = (
        collect_sorted_rows(
            extract_main_text(pages_df, BoilerplateConfig(shard_bytes=size))
        )
        for size in (2**22, 20_000)
    )
    assert (
        [row[2] for row in unsharded] == [row[2] for row in sharded] == list(articles)
    )
    assert ABOUT in extract_standalone_text(pages[48][2])


@pytest.mark.parametrize("shard_bytes", [2**22, 15_000, 50])
def test_detects_boilerplate_at_threshold_for_any_shard_size(spark, shard_bytes):
    shared_blocks = [NOTICE] * 10 + [QUOTE] * 9 + [""] * 31
    pages = [
        (n, f"http://a.example/{n}", f"<p>{generate_text(n, 20)}</p><div>{text}</div>")
        for n, text in enumerate(shared_blocks)
    ]
    texts_df = extract_main_text(
        frame(spark, "pages", pages),
        BoilerplateConfig(repeated_share=0.2, shard_bytes=shard_bytes),
    )
    assert collect_sorted_rows(texts_df, "page_id", "repeated_blocks") == [
        (n, int(text == NOTICE)) for n, text in enumerate(shared_blocks)
    ]


@pytest.mark.parametrize("shard_bytes", [2**22, 20_000, 1500])
def test_block_on_two_pages_counts_as_repeated_regardless_of_host_size(
    spark, shard_bytes
):
    notices = {0: NOTICE, 1: NOTICE, 2: QUOTE, 3: QUOTE, 4: QUOTE, 5: PROMOTION}
    pages, expected = [], []
    for n in [*range(500), *[0, 5] * 6]:
        title = generate_text(2000 + n, 4)
        body = generate_text(n, 20)
        notice = notices.get(n, "")
        pages.append(
            (
                n,
                f"http://a.example/{n}",
                f"<article><h1>{title}</h1><p>{body}</p><div>{notice}</div>",
            )
        )
        expected.append((n, "\n".join([title, body, *[notice] * (n == 5)]), int(n < 5)))
    texts_df = extract_main_text(
        frame(spark, "pages", pages), BoilerplateConfig(shard_bytes=shard_bytes)
    )
    assert collect_sorted_rows(
        texts_df, "page_id", "text", "repeated_blocks"
    ) == sorted(expected)


def test_duplicate_rows_count_as_one_page(spark):
    row = (1, "http://a.example/", f"<div>{NOTICE}</div>")
    texts_df = extract_main_text(
        frame(spark, "pages", [row] * 30), BoilerplateConfig(shard_bytes=2000)
    )
    assert (
        collect_sorted_rows(texts_df, "text", "repeated_blocks") == [(NOTICE, 0)] * 30
    )


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<p>a &amp;amp; &lt;b&gt;&nbsp;&#x1F336; \n c<b>d</b>e<br>f<br> <br>g",
            "a &amp; <b> 🌶 cde f\ng",
        ),
        (
            '<title>t</title><script>a="</p>"</script><style>p{}</style><!-- <p>c --><p>kept',
            "kept",
        ),
        (
            "<article><p>a<ul><li>b<li>c</ul></div><p hidden>d<p>e <span style='display: none'>f</span>",
            "a\nb\nc\ne",
        ),
        (
            '<article><p>see <a href="/x">this</a> page</p><ul><li><a href="/y">next</a></ul>',
            "see this page",
        ),
        (
            "<article><p>a<form><label>b</label></form><button>c</button><footer>d</footer>",
            "a",
        ),
        (
            '<div class="has-sidebar"><h1>title</h1><p>body text</p><div class="sideBar ad">x</div>',
            "title\nbody text",
        ),
        pytest.param("<div>" * 5000 + "deep", "deep", id="deep"),
        ("<nav>menu</nav>", ""),
        ("<nav><button><div>never closed</div> menu</nav><p>kept", "kept"),
        (
            '<div class="post-header"><h1>title</h1></div><div><p>body text</div>',
            "title\nbody text",
        ),
        (
            '<article class="comments-open"><h1>a</h1><p>b</article><div id="comments"><p>a long reply',
            "a\nb",
        ),
        (
            '<article><p>a <span class="inline-ad">buy <b>now</b></span> b<ins class="sponsored">c</ins>',
            "a b",
        ),
        ('<article><pre>x = 1 <span class="comment"># one</span></pre>', "x = 1 # one"),
        (
            '<article><h2 id="related-work"><a href="#related-work">Related work</a></h2><p>a',
            "Related work\na",
        ),
        (
            '<div><h2 class="section-header">part</h2><p>body text</div>',
            "part\nbody text",
        ),
        (
            "<article><p>a <my-term>b</my-term> c</p><cookie-banner><p>accept</cookie-banner><p>d",
            "a b c\nd",
        ),
    ],
)
def test_standalone_page_extraction_uses_markup_heuristics(markup, text):
    assert extract_standalone_text(markup) == text


@settings(deadline=None)
@given(
    st.lists(st.text("ab", max_size=25), max_size=5),
    st.integers(1, 5),
    st.integers(1, 3),
)
def test_suffix_array_and_shared_substrings_match_brute_force(texts, length, min_texts):
    joined = "".join(texts)
    tokens = arrays.code_points(joined)
    offsets = arrays.lengths_to_offsets(np.array(list(map(len, texts)), int))
    assert build_suffix_array(tokens).tolist() == sorted(
        range(len(joined)), key=lambda start: joined[start:]
    )
    ngram_sets = [
        {text[i : i + length] for i in range(len(text) - length + 1)} for text in texts
    ]
    doc_frequencies = Counter(ngram for ngrams in ngram_sets for ngram in ngrams)
    starts, counts = find_shared_substrings(tokens, offsets, length, min_texts)
    actual = [
        (joined[start : start + length], count) for start, count in zip(starts, counts)
    ]
    assert sorted(actual) == sorted(
        (ngram, count) for ngram, count in doc_frequencies.items() if count >= min_texts
    )

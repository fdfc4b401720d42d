from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basketkin.llm.html_extraction import extract_main_text
from basketkin.llm.kernels.boilerplate import main_text
from basketkin.llm.kernels.suffixes import (
    Shard,
    unpack_buckets,
    pack_buckets,
    merge_runs,
    suffix_array,
)
from tests.llm.support import random_prose, with_conflicting_columns
from tests.support import rows_of, table

PAGE_SCHEMA = "page_id long, url string, html string"
no_deadline = settings(deadline=None, database=None)
streams = st.lists(st.integers(0, 2), max_size=25)
MARKUP = """<p> </p> <div> </div> <li> <a href=x> </a> <article> <nav> <h1> <script> <!-- <![ &amp <
    x é"""


def random_sentence(num_words: int, seed: int) -> str:
    return " ".join(random_prose(num_words, seed).split())


def article(seed: int) -> list[str]:
    return [random_sentence(size, 1000 * seed + size) for size in (5, 30, 2, 25)]


def make_non_semantic_page(page_id: int, blocks: list[str]) -> str:
    """Build a page with non-semantic markup and one of three inline ads."""
    title, *paragraphs = blocks
    ad_html = f'<div class="k3">{random_sentence(12, -1 - page_id % 3)}</div>'
    body = ad_html.join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return (
        f'<div class="k1"><p>{random_sentence(200, -7)}</p></div>'
        f'<div class="k2"><h1>{title}</h1>{body}<p>{random_sentence(10, -8)}</p></div>'
        f'<div class="k4"><div><p>{random_sentence(70, 77 + page_id)}</p></div></div>'
        f'<div class="k5">{random_sentence(20, -9)} page {page_id}</div>'
    )


def get_pages_per_token(
    pages: list[list[int]], run_length: int, num_shards: int
) -> list[list[int]]:
    """Shard the pages round-robin, merge their token runs, and return each token's page count."""
    streams = [np.array(page, int) for page in pages]
    shards = [
        Shard(streams[shard_id::num_shards], run_length, num_shards)
        for shard_id in range(num_shards)
    ]
    buckets, responses = {}, [{} for _ in shards]
    for shard_id, shard in enumerate(shards):
        for bucket, *runs in pack_buckets(*shard.runs()):
            buckets.setdefault(bucket, {})[shard_id] = runs
    for bucket, runs_by_shard in buckets.items():
        for shard_id, runs in zip(
            runs_by_shard, merge_runs(list(runs_by_shard.values()))
        ):
            responses[shard_id] |= {bucket: runs} if runs else {}
    shared_runs = (
        unpack_buckets(list(response), list(response.values()))
        for response in responses
    )
    page_counts = [shard.sharing(*runs) for shard, runs in zip(shards, shared_runs)]
    return [
        page_counts[i % num_shards][i // num_shards].tolist() for i in range(len(pages))
    ]


@no_deadline
@given(streams, st.integers(1, 9))
def test_suffix_array_is_sorted_to_given_depth(tokens, depth):
    order, _ = suffix_array(np.array(tokens, int), depth)
    assert order.tolist() == sorted(
        range(len(tokens)), key=lambda i: tokens[i : i + depth]
    )


@no_deadline
@given(st.lists(streams, min_size=1, max_size=4), st.integers(1, 5), st.integers(1, 5))
def test_shared_run_counts_match_brute_force(pages, run_length, num_shards):
    runs = [
        {tuple(page[i : i + run_length]) for i in range(len(page) - run_length + 1)}
        for page in pages
    ]

    def get_max_page_count(page: list[int], pos: int) -> int:
        covering_runs = (
            tuple(page[i : i + run_length])
            for i in range(max(pos - run_length + 1, 0), pos + 1)
        )
        return max(
            1, *(sum(run in page_runs for page_runs in runs) for run in covering_runs)
        )

    actual = get_pages_per_token(pages, run_length, num_shards)
    assert actual == [
        [get_max_page_count(page, n) for n in range(len(page))] for page in pages
    ]


@no_deadline
@given(st.lists(st.tuples(st.integers(0, 2**34), st.integers(1, 2**40))).map(sorted))
def test_pack_buckets_round_trips(runs):
    packed = list(pack_buckets(*np.array(runs, np.int64).reshape(-1, 2).T))
    keys, page_counts = unpack_buckets(
        [row[0] for row in packed], [row[1:] for row in packed]
    )
    assert list(zip(keys, page_counts)) == runs


@pytest.mark.parametrize("shard_bytes", [1_000, 40_000, 2 << 20])
def test_detects_boilerplate_by_repetition_and_preserves_duplicate_articles(
    spark, shard_bytes
):
    articles = [article(seed) for seed in range(1, 51)]
    articles += [articles[0]] * 8 + [[*articles[1][:-1], "A changed last paragraph."]]
    pages = (
        make_non_semantic_page(page_id, blocks)
        for page_id, blocks in enumerate(articles)
    )
    rows = [
        (page_id, f"https://Site.example/{page_id}", page)
        for page_id, page in enumerate(pages)
    ]
    result_df = extract_main_text(
        table(spark, rows, PAGE_SCHEMA), shard_bytes=shard_bytes
    )
    assert rows_of(result_df, "page_id", "text") == list(
        enumerate(map("\n".join, articles))
    )


@no_deadline
@given(
    st.lists(st.integers(0, 2**53), max_size=30).map(sorted),
    st.sampled_from([2, 9, 2**20]),
)
def test_pack_buckets_round_trips_with_bucket_ranges(keys, span):
    packed = list(
        pack_buckets(np.array(keys, np.int64), np.ones(len(keys), np.int64), span)
    )
    actual, _ = unpack_buckets(
        [row[0] for row in packed], [row[1:] for row in packed], span
    )
    assert actual.tolist() == keys


def test_removes_boilerplate_for_hosts_with_and_without_relay_stages(
    spark, monkeypatch
):
    monkeypatch.setattr("basketkin.llm.html_extraction._BUCKET_BYTES", 50_000)
    hosts = ["large"] * 250 + ["middling"] * 100 + ["small"] * 50
    articles = [article(page_id + 1) for page_id in range(len(hosts))]
    pages = (
        make_non_semantic_page(page_id, blocks)
        for page_id, blocks in enumerate(articles)
    )
    rows = [(n, f"//{hosts[n]}.example/{n}", page) for n, page in enumerate(pages)]
    assert sum(len(html.encode()) for *_, html in rows[:250]) > 9 * 50_000
    result_df = extract_main_text(
        table(spark, rows, PAGE_SCHEMA), shard_bytes=20_000, fan_out=3
    )
    assert rows_of(result_df, "page_id", "text") == list(
        enumerate(map("\n".join, articles))
    )


def test_detects_rare_boilerplate_across_shards_but_not_across_hosts(spark):
    def make_page(page_id: int) -> str:
        title, *paragraphs = article(page_id)
        boilerplate = (
            f'<div class="k9">{random_sentence(15, -3)}</div>' if page_id <= 4 else ""
        )
        return f"<article><h1>{title}</h1>{boilerplate}<p>{'<p>'.join(paragraphs)}</article>"

    rows = [
        (n, f"//{'other' if n == 4 else 'site'}.example/{n}", make_page(n))
        for n in range(1, 401)
    ]
    expected = {page_id: article(page_id) for page_id in range(1, 401)}
    expected[4].insert(1, random_sentence(15, -3))
    result_df = extract_main_text(
        table(spark, rows, PAGE_SCHEMA).repartition(5), shard_bytes=3000
    )
    assert rows_of(result_df, "page_id", "text") == [
        (n, "\n".join(b)) for n, b in expected.items()
    ]


def make_templated_page(template: str, blocks: list[str]) -> str:
    title, *paragraphs = blocks
    return f'<div class="{template}"><h1>{title}</h1><p>{"</p><p>".join(paragraphs)}</p></div>'


@pytest.mark.parametrize("shard_bytes", [3_000, 2 << 20])
def test_removes_template_footers_and_preserves_quotations(spark, shard_bytes):
    templates = ["news"] * 20 + ["blog"] * 20 + ["digest"] * 5 + ["feature"]
    articles = [article(page_id + 1) for page_id in range(len(templates))]
    # Each digest or feature page has a distinct passage that six other pages quote.
    for page_id in [*range(36), *range(40, 46)]:
        articles[page_id].insert(2, random_sentence(20, 500 + page_id % 6))

    def make_page(page_id: int) -> str:
        footers = {
            "news": [random_sentence(15, 600)],
            "blog": [f"{random_sentence(15, 601)} no{page_id}"],
        }
        template = templates[page_id]
        return make_templated_page(
            template, articles[page_id] + footers.get(template, [])
        )

    rows = [
        (page_id, f"//site.example/{page_id}", make_page(page_id))
        for page_id in range(len(articles))
    ]
    result_df = extract_main_text(
        table(spark, rows, PAGE_SCHEMA), shard_bytes=shard_bytes
    )
    assert rows_of(result_df, "page_id", "text") == list(
        enumerate(map("\n".join, articles))
    )


# (HTML layout, expected blocks). Placeholders: title, two paragraphs, extra text, user comment.
LAYOUTS = [
    (
        '<main><h1>{0}</h1><section class="intro"><p>{1}<p>{2}</section>'
        '<section class="method"><h2>Our usual method</h2><p>{3}</section></main>',
        "{0}|{1}|{2}|Our usual method|{3}",
    ),
    (
        '<div class="page"><h1>{0}</h1><div class="intro"><p>{1}<p>{2}</div>'
        '<div class="method"><p>{3}</div></div>',
        "{0}|{1}|{2}|{3}",
    ),
    (
        '<div class="with-sidebar"><article><h2>{0}</h2><p>{1}</article></div>',
        "{0}|{1}",
    ),
    (
        '<div class="wide sidebar"><article><h2>{0}</h2><p>{1}</article></div>',
        "{0}|{1}",
    ),
    (
        '<h1>{0}</h1><article class="post has-comments"><p>{1}<p>{2}</article>',
        "{0}|{1}|{2}",
    ),
    (
        '<article><h1>{0}</h1><p>{1} <span class="share-price">42</span> today.'
        '<h2 id="social-policy">Social policy</h2><p>{2}'
        '<section id="related-work"><h2>Related work</h2><p>{3}</section>'
        '<div class="share-buttons">{4}</div></article>',
        "{0}|{1} 42 today.|Social policy|{2}|Related work|{3}",
    ),
    (
        "<article><h1>{0}</h1><p>{1}<p>{2}<table><tr><th>Name<th>Where to read more"
        '<tr><td>{3}<td><a href="/more">The report</a></table></article>',
        "{0}|{1}|{2}|Name|Where to read more|{3}|The report",
    ),
    (
        '<article><h1>{0}</h1><p>{1}<div class="commentList"><p>{4}</div></article>',
        "{0}|{1}",
    ),
    (
        '<div class="k1"><h1>{0}</h1><p>{1}<p>{2}<div class="k2"><p>{4}</div></div>',
        "{0}|{1}|{2}",
    ),
    (
        "<main><h1>{0}</h1><p>{1}<p>{2}<div><div><p>{4}</div></div></main>",
        "{0}|{1}|{2}",
    ),
    (
        "<article><h1>{0}</h1><p>{1}<section><h3>1 comment</h3><p>{4}</section></article>",
        "{0}|{1}",
    ),
]


def test_preserves_articles_and_removes_comments_across_layouts(spark):
    pages = []
    for host, (layout, expected_blocks) in enumerate(LAYOUTS):
        for i in range(20):
            parts = [
                random_sentence(size, 100 * i + size) for size in (5, 30, 25, 20, 40)
            ]
            pages.append(
                (
                    f"//site{host}",
                    layout.format(*parts),
                    expected_blocks.format(*parts).split("|"),
                )
            )
    for host, num_revisions in (("four", 4), ("five", 5), ("many", 30)):
        versions = ([*article(1), f"Updated {i}"] for i in range(num_revisions))
        pages += [
            (f"//{host}", make_templated_page("news", blocks), blocks)
            for blocks in versions
        ]
    rows = [(i, *page[:2]) for i, page in enumerate(pages)]
    result_df = extract_main_text(table(spark, rows, PAGE_SCHEMA))
    expected = [(i, "\n".join(page[2])) for i, page in enumerate(pages)]
    assert rows_of(result_df, "page_id", "text") == expected


@pytest.mark.parametrize(
    "html, text",
    [
        ('<P title="a>b" CLASS=x>1 < 2 <a href=/y/>and</a> 3</P>', "1 < 2 and 3"),
        ("<p>a<SCRIPT>'<p>x</p>'</Script >b<svg/>c<!-- <p>never closed", "abc"),
        (
            "<?xml?><!DOCTYPE html><p>a<![CDATA[x]]>b<span style='display: none'>c</span><i",
            "ab",
        ),
    ],
)
def test_strips_unusual_and_malformed_tags(html, text):
    assert main_text(html) == text


def test_single_page_extraction_uses_markup_heuristics():
    html = """<html><head><title>Tab</title><style>p{}</style><script>x="</p>"</script></head>
        <body class="has-sidebar"><form><header><h1>Site</h1></header>
        <nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies</div>
        <article><header><h1>A &amp;\n B</h1></header>
        <p>One <b>bo</b>ld&#33;<span class="ad">Buy</span><br>Two<p>Three <a href="x">links</a>
        <ul><li>Item<li><a href="y">Next page</a></ul><p hidden>Unseen</p><!-- note -->
        <form><label>Mail</label></form><section id="comments"><p>First!</p></section></article>
        <aside>More</aside><footer>&copy; Site</footer></form>"""
    assert main_text(html) == "A & B\nOne bold!\nTwo\nThree links\nItem"


@no_deadline
@given(
    st.lists(
        st.lists(st.sampled_from(MARKUP.split()), max_size=30).map("".join), min_size=1
    )
)
def test_arbitrary_markup_yields_whitespace_normalized_blocks(pages):
    for text in filter(None, map(main_text, pages)):
        assert all(
            block and block == " ".join(block.split()) for block in text.split("\n")
        )


def test_returns_one_result_per_edge_case_row(spark):
    long_text = random_sentence(30_000, 1)
    rows = [
        (1, None, "<p>é"),
        (1, None, "<p>é"),
        (2, "//a", None),
        (None, "::", "<nav>Menu</nav>"),
    ]
    rows += [(3, "//a", "<div>" * 5000 + long_text)]
    assert rows_of(
        extract_main_text(with_conflicting_columns(table(spark, rows, PAGE_SCHEMA)))
    ) == [
        (None, "::", "", 0),
        *[(1, None, "é", 1)] * 2,
        (2, "//a", "", 0),
        (3, "//a", long_text, len(long_text)),
    ]
    assert rows_of(extract_main_text(table(spark, [], PAGE_SCHEMA))) == []

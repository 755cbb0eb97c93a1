"""Tests for HTML main text extraction. All pages, hosts and reader comments are synthetic."""

import html
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import prose, with_conflicting_columns
from tests.support import rows
from tonemill.cluster import create_local_df
from tonemill.llm import gap_codes, queries
from tonemill.llm.host_totals import SharedKeyFilter
from tonemill.llm.html_extraction import MainTextExtractor
from tonemill.llm.html_outline import Outline
from tonemill.llm.suffix_array import count_sharing_pages, suffix_array

TAG_NAMES = (
    "a b p li td div h1 nav form header main section article script title".split()
)
TAGS = [f"<{slash}{name}>" for slash in ("", "/") for name in TAG_NAMES]

# Layouts with progressively less semantic markup; the last ones are misleading.
LAYOUTS = {
    "semantic": (
        "<header><h1>Site</h1></header><nav>{menu}</nav><main><article><header><h1>{title}</h1>By Ann</header>"
        "<p>{first}</p><aside>{advert}</aside><p>{second}</p><section id=comments>{comment}</section></article></main>"
        "<form>Sign up</form><footer>{notice}</footer>"
    ),
    "named": (
        "<div id=topNav>{menu}</div><div class='post has-sidebar'><h1>{title}</h1><div>{first}</div>"
        "<div class=ad-slot>{advert}</div><div>{second}</div></div><div class=comment_list>{comment}</div>"
        "<div class=cookie-bar>{notice}</div>"
    ),
    "obscure": (
        "<div class=q1>{menu}</div><article><h1>{title}</h1><p>{first}</p><div class=q2>{advert}</div><p>{second}</p>"
        "<p>{notice}</p><h3>Your views</h3><div class=q3><b>Bo</b><p>{comment}</p></div></article>"
    ),
    "nested": (
        "<div>{menu}</div><div class=k><div class=l><h1>{title}</h1></div><div class=m>{first}<br>{second}</div></div>"
        "<div class=n><p>Bo</p><p>{comment}</p></div><div class=o>{advert}</div>"
    ),
    "tables": "<table><tr><td>{menu}<td><h1>{title}</h1><p>{first}<p>{second}<td>{advert}<tr><td>{notice}</table>",
    "flat": "<p>Welcome</p><h1>{title}</h1><p>{first}</p><p>Tell a friend</p><p>{second}</p><p>{notice} {number}</p>",
    "widgets": (
        "<div class='widget a'>{menu}</div><div class='widget b'><h3>{title}</h3><p>{first}<p>{second}"
        "<div class=comments>{comment}</div></div><div class='widget c'>{advert}</div><p>{notice}"
    ),
    "unclosed": "<nav><div>{menu}</div><div><h1>{title}</h1><p>{first}<p>{second}</div><footer>{notice}</footer>",
}


def make_line(seed: int, num_words: int) -> str:
    return " ".join(prose(seed, num_words).split())


def make_page(layout: str, number: int, **overrides: str) -> tuple[str, str]:
    """Return the HTML of a synthetic page and its expected article text."""
    article = {
        "title": make_line(number, 5),
        "first": make_line(1000 + number, 50),
        "second": make_line(2000 + number, 40),
    } | overrides
    boilerplate = {
        "advert": make_line(3000 + number % 3, 12),
        "notice": make_line(4000, 15),
        "comment": make_line(5000 + number, 30),
    }
    menu = "".join(f"<a href=/{n}>Part {n}</a> " for n in range(4))
    return LAYOUTS[layout].format(
        menu=menu, number=number, **article, **boilerplate
    ), "\n".join(article.values())


def run_extractor(spark, pages: list[tuple], **options) -> list[tuple]:
    pages_df = with_conflicting_columns(
        create_local_df(spark, pages, "page_id bigint, url string, html string")
    )
    return rows(
        MainTextExtractor(**options).extract(pages_df).select("page_id", "url", "text")
    )


def extract_single_page(source: str) -> str:
    outline = Outline.of(source)
    return outline.main_text([False] * len(outline.texts))


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=12), min_size=1, max_size=4),
    st.integers(1, 7),
)
def test_suffix_array_matches_brute_force_substring_comparison(pages, length):
    tokens = [
        token for page_id, page in enumerate(pages) for token in [*page, 3 + page_id]
    ]
    page_ids = [
        page_id for page_id, page in enumerate(pages) for _ in range(len(page) + 1)
    ]
    windows = [tokens[start : start + length] for start in range(len(tokens))]
    assert [
        windows[start] for start in suffix_array(np.array(tokens), length)[0]
    ] == sorted(windows)
    doc_freqs = [
        len({page_id for page_id, other in zip(page_ids, windows) if other == window})
        for window in windows
    ]
    expected = [
        max(doc_freqs[max(i - length + 1, 0) : i + 1]) for i in range(len(tokens))
    ]
    assert (
        count_sharing_pages(np.array(tokens), np.array(page_ids), length).tolist()
        == expected
    )


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 70_000), max_size=6).map(sorted), min_size=1),
    st.integers(1, 3),
)
def test_gap_encoding_round_trip(lists, width):
    values = np.array(sum(lists, []), np.int64)
    offsets = np.cumsum([0, *map(len, lists)])
    decoded = gap_codes.decode_gaps(
        pa.chunked_array([gap_codes.encode_gaps(values, offsets, width)]), width
    )
    assert [array.tolist() for array in decoded] == [values.tolist(), offsets.tolist()]


def test_shared_key_filter_has_no_false_negatives_and_few_false_positives_at_two_bytes_per_key():
    key_filter = SharedKeyFilter(None)
    keys = np.random.default_rng(1).integers(2**64, size=(200, 5_000), dtype=np.uint64)
    keys[0, :100] = keys[1:101, 0]
    batches = [
        key_filter.parcels(group_keys, keys.shape[1], len(keys)) for group_keys in keys
    ]
    requests = pa.concat_tables(
        pa.table(list(batch[:3]), ["bucket", "keys", "counts"]) for batch in batches
    )
    assert sum(map(len, requests["keys"].to_pylist())) < 2.01 * keys.size
    buckets = batches[0][0]
    request_buckets = requests["bucket"].to_numpy()
    responses = [
        key_filter.answers(requests.filter(request_buckets == bucket))[0]
        for bucket in buckets
    ]
    is_candidate = key_filter.received(
        pa.table({"bucket": buckets, "answers": responses}), batches[0][3]
    )(keys[0])
    assert is_candidate[:100].all() and is_candidate[100:].mean() < 1 / 32


@pytest.mark.parametrize(
    ("source", "text"),
    [
        (
            "<P>a &amp;lt; b&nbsp;&#233;\n\t&#x1F600; <B>un</B>broken<p>next<br>line",
            "a &lt; b é \U0001f600 unbroken\nnext\nline",
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>no</p> -->1 < 2',
            "1 < 2",
        ),
        (
            "<p title='a>b' class=\"c>d\">text</p><p hidden>no</p><p style='display: none'>no</p>",
            "text",
        ),
        (
            "<article><ul><li>one<li>two</ul><p>See <a href=x>it</a> too</p></article><p>no</p>",
            "one\ntwo\nSee it too",
        ),
        (
            "<form><div class=sidebar-left><h1>Title</h1><p>Body</p><div class=ad>no</div></div></form>",
            "Title\nBody",
        ),
        ("<h1>Title</h1><article><p>Body of it</p></article>", "Title\nBody of it"),
        (
            "<title>News | Site</title><div><header><h1>News</h1>By Ann</header><p>Body</p></div>",
            "News\nBody",
        ),
        (
            "<title>Site: News</title><header><h1>Site</h1></header><div><h1>News</h1><p>Body</div>",
            "News\nBody",
        ),
        (
            "<section><h1>Title</h1><p>One</section><section><p>Two</section><div><p>no</p></div>",
            "Title\nOne\nTwo",
        ),
        (
            "<article><h1>Title</h1><p>Body</p><article><p>A reader's long reply</p></article></article>",
            "Title\nBody",
        ),
        (
            "<p class=css-3ad9f>one<p class=lead>two<p class=ad-300x250>no<p id=topAd2>no",
            "one\ntwo",
        ),
        ("<nav>only</nav><div class=ad>furniture</div><article></article>", ""),
        ("</div></p>cut <b>off<a href='", "cut off"),
        ("<div>" * 20_000 + "deep", "deep"),
        ("&#" + "9" * 5000 + ";", "\N{REPLACEMENT CHARACTER}"),
    ],
    ids=lambda text: text[:20],
)
def test_extracts_text_from_single_page(source, text):
    assert extract_single_page(source) == text


@given(st.lists(st.sampled_from([*"<>/='\" x&;", "<!--", *TAGS])))
def test_arbitrary_markup_yields_whitespace_normalized_lines(fragments):
    text = extract_single_page("".join(fragments))
    assert not text or all(
        block and block == " ".join(block.split()) for block in text.split("\n")
    )


@pytest.mark.parametrize("group_pages", [256, 40])
def test_extracts_article_from_every_layout_even_when_host_is_split(spark, group_pages):
    pages = [
        (f"https://{layout}.example/{n}", *make_page(layout, n))
        for layout in LAYOUTS
        for n in range(120)
    ]
    actual = run_extractor(
        spark,
        [(n, url, source) for n, (url, source, _) in enumerate(pages)],
        group_pages=group_pages,
    )
    assert actual == [(n, url, text) for n, (url, _, text) in enumerate(pages)]


@pytest.mark.parametrize("group_pages", [1000, 256, 30])
def test_removes_hundreds_of_rotating_ads_for_any_group_size(spark, group_pages):
    pages = [make_page("obscure", n) for n in range(600)]
    sources = [
        source.replace(make_line(3000 + n % 3, 12), make_line(6000 + n % 300, 12))
        for n, (source, _) in enumerate(pages)
    ]
    actual = run_extractor(
        spark,
        [(n, "http://a.example", source) for n, source in enumerate(sources)],
        group_pages=group_pages,
    )
    assert [text for *_, text in actual] == [text for _, text in pages]


def test_duplicates_and_articles_inside_boilerplate_are_counted_across_whole_host(
    spark,
):
    by_host = {
        layout: [make_page(layout, n)[0] for n in range(12)] for layout in LAYOUTS
    }
    by_host["copies"] = [
        make_page("obscure", n % 8)[0].replace("q2", f"r{n % 3}") for n in range(24)
    ]
    by_host["copies"] += by_host["obscure"][:1] * 40
    by_host["blank"] = ["", None, "<nav>only</nav>"] * 4
    pages = [
        (f"http://{host}.example", source)
        for host, sources in by_host.items()
        for source in sources
    ]
    pages_df = create_local_df(
        spark,
        [(n, *page) for n, page in enumerate(pages)],
        "page_id bigint, url string, html string",
    )
    assert rows(MainTextExtractor(group_pages=2).extract(pages_df)) == rows(
        MainTextExtractor().extract(pages_df)
    )


@pytest.mark.parametrize("group_pages", [256, 4])
def test_removes_unmarked_notices_from_hosts_with_two_templates_or_five_pages(
    spark, group_pages
):
    def make_notice_page(
        number: int, variant: int, *paragraphs: str
    ) -> tuple[str, str]:
        title = make_line(number, 5)
        blocks = [
            make_line(7000 + variant, 12),
            *paragraphs,
            make_line(7100 + variant, 15),
        ]
        return f"<h1>{title}</h1><p>" + "<p>".join(blocks), "\n".join(
            [title, *paragraphs]
        )

    by_host = {
        "bilingual": [
            make_notice_page(
                n,
                n % 2,
                make_line(1000 + n, 50),
                make_line(n % 2, 20),
                make_line(2000 + n, 40),
            )
            for n in range(40)
        ],
        "small": [make_notice_page(n, 0, make_line(1000 + n, 50)) for n in range(5)],
        "quoting": [
            make_notice_page(
                n, 0, make_line(1000 + n, 50), make_line(2000 + n * (n % 4), 20)
            )
            for n in range(40)
        ],
        "reprint": [
            make_page(
                "nested", n, first=make_line(7, 90), second=make_line(2000 + n, 20)
            )
            for n in range(5)
        ],
        "updates": [
            make_page(
                "nested",
                n,
                **{"title": "News", "first": make_line(7, 12)} if n % 2 else {},
            )
            for n in range(40)
        ],
    }
    pages = [
        (f"http://{host}.example", *page)
        for host, host_pages in by_host.items()
        for page in host_pages
    ]
    actual = run_extractor(
        spark,
        [(n, url, source) for n, (url, source, _) in enumerate(pages)],
        group_pages=group_pages,
    )
    assert [text for *_, text in actual] == [text for *_, text in pages]


@pytest.mark.parametrize(
    "layout",
    [
        "<main><div class=intro><h1>{}</h1><p>{}</p></div><div class=body><p>{}<p>{}</div></main>",
        "<nav>x</nav><div class=p><div class=i><h1>{}</h1><p>{}</div><div class=b><p>{}<p>{}</div></div><p>no</p>",
        "<article><h1>{}</h1><p>{}<section id=side-effects><p>{}</section><div id=related-work><p>{}</div></article>",
        "<article><h1>{}</h1><p>{}<section id=discussion>{}</section><p class=binary-search>{}<p class=search-box>no",
        "<div><h1>{}</h1><p>{}<h2 id=side-effects>{}</h2><section id=ad-hoc-methods>{}</section><p id=search>no</div>",
        "<article><article><h2>{}</h2><p>{}<p>{}<p>{}</article><article><p>no</article></article>",
    ],
)
def test_keeps_body_regardless_of_lead_length_or_boilerplate_like_ids_and_classes(
    layout,
):
    for lead_length in (1, 20, 40, 400, 4000):
        blocks = [
            make_line(1, 5),
            make_line(2, lead_length),
            make_line(3, 200),
            make_line(4, 100),
        ]
        assert extract_single_page(layout.format(*blocks)) == "\n".join(blocks)


def test_joins_lead_and_body_across_template_blocks_and_keeps_unique_links(spark):
    layouts = [
        "<div class=i><h1>{}</h1><p>{}</div><div>Share it</div><div class=b><p>{}<ul><li><a>{}</a></ul><p>{}</div>",
        "<article><h1>{}</h1><p>{}<p>{}<table><tr><td><a>{}</a><td>{}</table><ul><li><a>Back to top</a></ul></article>",
    ]
    articles = [
        [
            make_line(n, 5),
            make_line(100 + n, 40),
            make_line(200 + n, 90),
            f"Town {n}",
            make_line(300 + n, 9),
        ]
        for n in range(30)
    ]
    pages = [
        (f"http://{host}.example", layout.format(*blocks))
        for host, layout in enumerate(layouts)
        for blocks in articles
    ]
    actual = run_extractor(spark, [(n, *page) for n, page in enumerate(pages)])
    assert [text for *_, text in actual] == [
        "\n".join(blocks) for blocks in articles
    ] * 2


def test_keeps_quoted_and_duplicated_content_within_host(spark):
    by_host = {
        "quoting": [
            make_page(
                "obscure", n, **{"second": make_line(7, 60)} if n % 3 == 0 else {}
            )
            for n in range(30)
        ],
        "mirror": [make_page("semantic", 1)] * 10,
        "revisions": [
            make_page("semantic", 1, title=f"Version {n}") for n in range(10)
        ],
        "reprint": [
            make_page("nested", n, first=make_line(7, 60), second=make_line(8, 60))
            for n in range(3)
        ],
        "pair": [
            make_page("semantic", n, title="One title", first=make_line(7, 60))
            for n in range(2)
        ],
    }
    pages = [
        (f"http://{host}.example", *page)
        for host, host_pages in by_host.items()
        for page in host_pages
    ]
    actual = run_extractor(
        spark, [(n, url, source) for n, (url, source, _) in enumerate(pages)]
    )
    assert [text for *_, text in actual] == [text for *_, text in pages]


def test_long_sidebar_does_not_replace_short_or_occasionally_empty_article(spark):
    by_host = {
        "short": [make_line(n, 6) for n in range(20)],
        "gaps": [make_line(n, 60) * (n > 7) for n in range(20)],
    }
    articles = [
        (f"http://{host}.example", text)
        for host, texts in by_host.items()
        for text in texts
    ]
    pages = [
        (n, url, f"<p>{text}<aside>{make_line(100 + n, 90)}</aside>")
        for n, (url, text) in enumerate(articles)
    ]
    assert [text for *_, text in run_extractor(spark, pages)] == [
        text for _, text in articles
    ]


def test_templates_are_detected_per_normalized_host(spark):
    url_variants = [
        "http://A.example/x",
        "https://a.example:8080",
        "a.example?q",
        "//u@a.example#f",
        "HTTP://a.example",
    ]
    urls = url_variants * 2 + [f"http://{n}.example" for n in range(8)] + [None, ""] * 4
    actual = run_extractor(
        spark, [(n, url, make_page("flat", n)[0]) for n, url in enumerate(urls)]
    )
    assert [text.startswith("Welcome") for *_, text in actual] == [False] * 10 + [
        True
    ] * 16


def test_heavily_duplicated_row_is_spread_across_partitions(spark):
    duplicates_df = create_local_df(
        spark,
        [(1, "http://a.example", "<p>again")] * 400,
        "page_id bigint, url string, html string",
    )
    texts_df = MainTextExtractor(group_pages=10).extract(duplicates_df)
    partition_sizes = rows(texts_df.groupBy("text", F.spark_partition_id()).count())
    assert {text for text, *_ in partition_sizes} == {"again"}
    assert (
        sum(n for *_, n in partition_sizes)
        == 400
        > 3 * max(n for *_, n in partition_sizes)
    )


def test_handles_edge_case_pages(spark):
    long_text = make_line(1, 60_000)
    url = "http://odd.example"
    cases = [
        (1, url, None, ""),
        (2, url, "", ""),
        (None, None, "bare", "bare"),
        (4, url, f"<p>{long_text}", long_text),
    ]
    cases += [(5, url, "<p>twice", "twice")] * 2
    assert Counter(run_extractor(spark, [case[:3] for case in cases])) == Counter(
        (*case[:2], case[3]) for case in cases
    )
    assert run_extractor(spark, []) == []


def test_text_of_generated_pages_matches_article_element(spark, medium_tables):
    expected = []
    for page_id, url, source in rows(queries.read_table(spark, medium_tables, "pages")):
        blocks = re.split(
            r"</?(?:p|h1|br)>",
            re.search("(?s)<article>(.*)</article>", source)[1].replace("<b>", ""),
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert [
        row[:4] for row in rows(queries.page_texts(spark, medium_tables))
    ] == expected


def test_extracts_generated_pages_without_semantic_tags_or_classes(spark, data_dir):
    pages_df = queries.read_table(spark, str(data_dir / "sf0.1"), "pages")
    extractor = MainTextExtractor()
    obfuscated_html = F.regexp_replace("html", "</?a( [^>]*)?>", "")
    for i, tag in enumerate(["nav", "article", "footer", 'div class="ad"']):
        obfuscated_html = F.regexp_replace(
            obfuscated_html, f"<{tag}>", f"<div class=q{i}>"
        )
    obfuscated_html = F.regexp_replace(
        obfuscated_html, "</(nav|article|footer)>", "</div>"
    )
    expected, actual = (
        rows(extractor.extract(df))
        for df in (pages_df, pages_df.withColumn("html", obfuscated_html))
    )
    assert sum(
        row[:3] == other[:3] for row, other in zip(actual, expected, strict=True)
    ) >= 0.99 * len(expected)

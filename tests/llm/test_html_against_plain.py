"""Compare end-to-end extraction with a brute-force search for every shingle in every page. All hosts are synthetic."""

import math
import random
from collections import Counter

import pytest

from tests.llm.test_html_extraction import LAYOUTS, make_line
from tests.support import rows
from tonemill.cluster import create_local_df
from tonemill.llm.html_extraction import BODY_LENGTH, MainTextExtractor
from tonemill.llm.html_outline import Outline

SHINGLE_SIZE = 8


def count_pages_per_word(outlines: list[Outline]) -> list[list[list[int]]]:
    """Return the highest document frequency of any shingle covering each word, indexed by page, block and word."""
    page_tokens, spans = [], []
    for outline in outlines:
        page_tokens.append(tokens := [None])
        spans.append([])
        for words in map(str.split, outline.texts):
            spans[-1].append(range(len(tokens), len(tokens) + len(words)))
            tokens += words + [None] * max(1, SHINGLE_SIZE - 1 - len(words))
    shingles = [
        [
            tuple(tokens[i : i + SHINGLE_SIZE])
            for i in range(len(tokens) - SHINGLE_SIZE + 1)
        ]
        for tokens in page_tokens
    ]
    doc_freqs = [
        [sum(shingle in other for other in shingles) for shingle in page]
        for page in shingles
    ]
    return [
        [
            [max(counts[max(i - SHINGLE_SIZE + 1, 0) : i + 1]) for i in block]
            for block in blocks
        ]
        for counts, blocks in zip(doc_freqs, spans)
    ]


def flag_repeated_blocks(block_freqs: list[list[int]], min_pages: float) -> list[bool]:
    return [
        sum(count >= min_pages for count in block) >= 0.8 * len(block)
        for block in block_freqs
    ]


def find_notice_blocks(outline: Outline, is_repeated: list[bool]) -> set[int]:
    lengths, notices = outline.prose_lengths(), set()
    titles_repeated = [
        is_repeated[i] for i, is_title in enumerate(outline.are_titles()) if is_title
    ]
    for path in set(outline.places):
        prose_blocks = [
            i
            for i, block_path in enumerate(outline.places)
            if block_path == path and lengths[i]
        ]
        if unique := [i for i in prose_blocks if not is_repeated[i]]:
            leading = (
                []
                if titles_repeated and all(titles_repeated)
                else [i for i in prose_blocks if i < unique[0]]
            )
            for edge_blocks in (leading, [i for i in prose_blocks if i > unique[-1]]):
                if sum(lengths[i] for i in edge_blocks) < max(
                    sum(lengths[i] for i in unique), BODY_LENGTH
                ):
                    notices.update(edge_blocks)
    return notices


def reference_extraction(sources: list[str]) -> list[tuple[str, int]]:
    """Return the main text and template block count for each page of a single host."""
    outlines = {source: Outline.of(source) for source in sources}
    doc_freqs = count_pages_per_word(list(outlines.values()))
    num_pages = len(outlines)
    total_counts = Counter()
    unique_counts = Counter()
    num_originals = 0
    for outline, freqs in zip(outlines.values(), doc_freqs):
        unique_blocks = [
            i
            for i, is_repeated in enumerate(flag_repeated_blocks(freqs, 2))
            if not is_repeated
        ]
        if sum(len(freqs[i]) for i in unique_blocks) >= min(
            2 * SHINGLE_SIZE, 0.2 * sum(map(len, freqs))
        ):
            total_counts.update(outline.places)
            unique_counts.update(outline.places[i] for i in unique_blocks)
            num_originals += 1
    notice_threshold = (
        math.floor(
            max(num_pages / 4 + 3 * math.sqrt(num_pages * 3 / 16), num_pages / 3)
        )
        + 1
    )
    results = {}
    for (source, outline), freqs in zip(outlines.items(), doc_freqs):
        is_template = flag_repeated_blocks(freqs, 2)
        is_sitewide = flag_repeated_blocks(freqs, max(6, 0.8 * num_pages))
        notices = find_notice_blocks(
            outline, flag_repeated_blocks(freqs, notice_threshold)
        )
        for i, path in enumerate(outline.places):
            if outline.in_body[i] or 4 * unique_counts[path] >= total_counts[path]:
                is_template[i] = (
                    is_sitewide[i] or i in notices
                ) and 2 * num_originals > num_pages
        results[source] = outline.main_text(is_template), sum(is_template)
    return [results[source] for source in sources]


def generate_host_pages(seed: int) -> list[str]:
    """Generate pages with fully or partly shared text, rotating ads and notices, and some exact duplicates."""
    rng = random.Random(seed)
    layout = LAYOUTS[
        rng.choice(["semantic", "named", "obscure", "nested", "tables", "flat"])
    ]
    shared_prob = rng.choice([0.1, 0.5, 0.95])
    num_variants = rng.choice([1, 2, 9])

    def unique_text(num_words: int) -> str:
        return make_line(rng.randrange(10_000, 10**9), num_words)

    def shared_text(base_seed: int, num_words: int) -> str:
        return f"{make_line(base_seed + rng.randrange(num_variants), num_words)} {unique_text(rng.choice([0, 0, 0, 2, 9, 12]))}"

    def sample_text(base_seed: int, num_words: int) -> str:
        return (
            shared_text(base_seed, num_words)
            if rng.random() < shared_prob
            else unique_text(num_words)
        )

    def render_page(number: int) -> str:
        article = {
            "title": sample_text(100, 5),
            "first": sample_text(200, 50),
            "second": sample_text(300, 40),
        }
        boilerplate = {
            "advert": shared_text(400, 12),
            "notice": shared_text(500, 15),
            "comment": sample_text(600, 30),
        }
        return layout.format(
            menu="<a href=/>Home</a> <a href=/a>About</a>",
            number=number,
            **article,
            **boilerplate,
        )

    distinct = {
        Outline.of(source).texts: source
        for source in map(render_page, range(rng.choice([1, 2, 4, 6, 12, 30])))
    }
    return [*distinct.values(), *rng.choices(list(distinct.values()), k=3)]


@pytest.mark.parametrize("group_pages", [256, 7])
def test_extraction_matches_brute_force_reference_on_random_hosts(spark, group_pages):
    pages, expected = [], []
    for seed in range(40):
        sources = generate_host_pages(seed)
        for source, result in zip(sources, reference_extraction(sources)):
            expected.append((len(pages), *result))
            pages.append(
                (len(pages), f"https://host{seed}.example/{len(pages)}", source)
            )
    pages_df = create_local_df(spark, pages, "page_id bigint, url string, html string")
    texts_df = MainTextExtractor(group_pages=group_pages).extract(pages_df)
    assert rows(texts_df.select("page_id", "text", "n_template_blocks")) == expected
    assert len({num_template_blocks for *_, num_template_blocks in expected}) > 4

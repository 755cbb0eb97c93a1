"""Periodic run detection tests. The texts are synthetic and intentionally repetitive."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import CONFLICTING_COLUMNS, documents, edge_case_documents, prose
from tests.support import rows
from tonemill.llm import queries
from tonemill.llm.period_tiles import Octave, z_function
from tonemill.llm.periodic_runs import RunFinder, longest_run


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def reference_runs(words: list, min_length: int = 12) -> list[tuple[int, int, int]]:
    """Return (start, length, period) for each run by comparing the word sequence with itself at every shift."""
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // 2 + 1):
        edges = np.flatnonzero(
            np.diff(
                word_ids[period:] == word_ids[:-period], prepend=False, append=False
            )
        )
        starts = edges[::2]
        lengths = edges[1::2] - edges[::2] + period
        is_run = lengths >= max(min_length, 2 * period)
        for span in zip(starts[is_run].tolist(), lengths[is_run].tolist()):
            periods.setdefault(span, period)
    return sorted(
        ((*span, period) for span, period in periods.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_kept_words(words: list[str], runs: list[tuple]) -> list[str]:
    dropped = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return [word for pos, word in enumerate(words) if pos not in dropped]


def repetitive(seed: int) -> str:
    """Generate text with nested repeats, some of them truncated, from a small vocabulary."""
    rng, words = random.Random(seed), []
    while len(words) < 400:
        unit = rng.choice(
            [words[-rng.randint(1, 90) :], rng.choices("abC", k=rng.randint(1, 6))]
        )
        words += (unit * 5)[: rng.randint(0, 4 * len(unit))]
    return " ".join(words)


def fibonacci_words(count: int) -> str:
    previous, words = ["a"], ["a", "b"]
    while len(words) < count:
        previous, words = words, words + previous
    return " ".join(words[:count])


@settings(deadline=None)
@given(st.lists(st.integers(0, 1), max_size=30), st.integers(0, 35))
def test_z_function_returns_longest_common_prefix_length_per_suffix(items, count):
    expected = [
        max(n for n in range(len(items) - i + 1) if items[:n] == items[i : i + n])
        for i in range(len(items))
    ]
    assert z_function(items, count) == expected[:count]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(
            st.lists(st.integers(0, 2), min_size=1, max_size=20), st.integers(1, 70)
        ),
        max_size=5,
    ),
    st.integers(2, 30),
)
def test_fragments_cover_all_runs_without_false_matches(segments, min_length):
    words, covered = [
        word for unit, length in segments for word in (unit * length)[:length]
    ], set()
    for octave_index in range((len(words) // 2).bit_length()):
        octave = Octave.of(octave_index, min_length, tile_words=1)
        _, tiles = octave.cut(np.array(words), np.array([len(words)]))
        covered |= {
            (period, pos)
            for _, period, start, end in octave.fragments(tiles)
            for pos in range(start, end)
        }
    assert all(words[pos] == words[pos + period] for period, pos in covered)
    for start, length, period in reference_runs(words, min_length):
        assert {
            (period, pos) for pos in range(start, start + length - period)
        } <= covered


@pytest.mark.parametrize(
    "finder",
    [
        RunFinder(),
        RunFinder(tile_words=1, spread_bytes=900),
        RunFinder(2, 40),
        RunFinder(37, 1),
    ],
)
def test_runs_match_brute_force_regardless_of_tiling_and_partitioning(spark, finder):
    texts = [
        *map(repetitive, range(60)),
        fibonacci_words(3000),
        "la " * 2500,
        f"{prose(1, 700)} " * 3 + prose(1, 9),
    ]
    runs_df = finder.runs(
        documents(spark, [(n, text, "web") for n, text in enumerate(texts)])
    )
    expected = [
        (n, *run)
        for n, text in enumerate(texts)
        for run in reference_runs(text.split(), finder.min_length)
    ]
    assert rows(runs_df) == sorted(expected)


def test_long_run_spans_many_tiles_and_reports_only_smallest_period():
    words, fragments = np.arange(60_000) % 3, []
    for octave_index in range(15):
        octave = Octave.of(octave_index, 12, 1024)
        fragments += octave.fragments(octave.cut(words, np.array([len(words)]))[1])
    assert len(fragments) > 50 and {period for _, period, _, _ in fragments} == {3}
    assert max(end - start for *_, start, end in fragments) < 1100


def test_collapse_keeps_one_period_and_preserves_whitespace(spark):
    cases = {
        "Dear all,\n"
        + "buy now!\n" * 6
        + "buy  Bye \n": ("Dear all,\nbuy now!  Bye \n", (2, 13, 2)),
        "ha " * 11: ("ha " * 11, None),
        "ha " * 6 + "Ha " * 6: ("ha " * 6 + "Ha " * 6, None),
        "a " * 12 + "b " * 12: ("a b ", (0, 12, 1)),
        ("a " * 12 + "b ") * 2: ("a b ", (0, 26, 13)),
    }
    collapsed_df = RunFinder().collapse(
        documents(spark, [(n, text, "web") for n, text in enumerate(cases)])
    )
    actual = collapsed_df.select("text", "collapsed", longest_run("runs")).collect()
    assert {text: (collapsed, longest) for text, collapsed, longest in actual} == cases


def test_handles_edge_case_rows(spark):
    long_text = "on and " * 40_000
    corpus = (
        edge_case_documents()
        + [(None, "ho " * 20, None)] * 2
        + [(None, "hi ho " * 20, None), (909, "x " * 12, "web")]
    )
    docs = documents(spark, [*corpus, (1, long_text, "web")]).withColumnsRenamed(
        {"anchor": "document", "tie": "found"}
    )
    collapsed_df = RunFinder(spread_bytes=100_000).collapse(docs)
    assert collapsed_df.columns == [*docs.columns, "runs", "collapsed"]
    assert rows(collapsed_df.select(docs.columns[3:]).distinct()) == [
        tuple(CONFLICTING_COLUMNS)
    ]

    expected = Counter({(1, ((0, 80_000, 2),), "on and", False): 1})
    for doc_id, text, _ in corpus:
        runs = reference_runs(split_words(text))
        expected[
            doc_id,
            tuple(runs),
            " ".join(reference_kept_words(split_words(text), runs)),
            text is None,
        ] += 1
    actual = collapsed_df.select("doc_id", "runs", "collapsed").collect()
    assert (
        Counter(
            (n, tuple(runs), " ".join(split_words(text)), text is None)
            for n, runs, text in actual
        )
        == expected
    )
    assert (
        rows(RunFinder().collapse(docs.limit(0)))
        == rows(RunFinder().runs(documents(spark, [])))
        == []
    )


def test_query_matches_brute_force_on_generated_documents(spark, small_tables):
    texts_by_id = dict(
        rows(
            queries.read_table(spark, small_tables, "documents").select(
                "doc_id", "text"
            )
        )
    )
    actual = queries.collapsed_texts(spark, small_tables).collect()
    assert len(actual) == len(texts_by_id) and any(row.runs for row in actual)
    for doc_id, runs, collapsed in actual:
        words = split_words(texts_by_id[doc_id])
        assert runs == reference_runs(words) and split_words(
            collapsed
        ) == reference_kept_words(words, runs)


def test_rejects_min_length_below_two():
    with pytest.raises(ValueError, match="at least two words"):
        RunFinder(min_length=1)

"""Extract the main text of web pages by detecting content repeated across each host.

Each page is parsed into blocks before the shuffle, dropping whatever its markup identifies as boilerplate. The pages of
a host are then concatenated into one token stream, whose suffix array reveals the substrings that recur on distinct
pages. Blocks covered by those substrings are removed as the host's template, and the main run of the remaining unique
blocks is kept.

Markup can be misleading: some sites put every article in a "widget", or never close their menu. A page left without
body text is therefore also parsed with its boilerplate, and repetition across the host alone identifies its article.

A host too large for one task is hash-partitioned into several groups, each with its own suffix array. Counts of
shingles (token n-grams), DOM paths and pages are aggregated across the host before any block is classified, so the
output does not depend on the grouping. Across groups, shingles and pages are identified by 64-bit hashes. Most shingles
occur in only one group and are filtered out by a short fingerprint, so only the remaining hashes are shuffled.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tonemill.cluster import materialize
from tonemill.llm import tasks
from tonemill.llm.host_totals import (
    PartialAggregate,
    SharedKeyFilter,
    AggregationStep,
    combine_by_key,
    run_aggregation_steps,
)
from tonemill.llm.html_outline import Outline
from tonemill.llm.suffix_array import (
    find_distinct_ngrams,
    max_over_covering_ngrams,
    count_sharing_pages,
)
from tonemill.llm.words import Words, extend_ngram_hashes, mix_hashes
from tonemill.operators.joins import skew_aware_join

_HOST_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
_MIN_COVERAGE_RATIO = 0.8
# Minimum body length in characters. A page with less prose is also parsed with its boilerplate, and repeated prose
# shorter than this can count as a notice on any page.
BODY_LENGTH = 200
# A page count this many standard deviations above its mean is considered statistically significant.
_NUM_STD_DEVS = 3
_PARSED_PAGES_SCHEMA = (
    "page_id bigint, url string, host string, groups int, page binary, lot bigint"
)
_EXTRACTED_TEXT_SCHEMA = (
    "page_id bigint, url string, text string, n_template_blocks int"
)


@dataclass(frozen=True)
class MainTextExtractor:
    """Extracts main text using configurable thresholds for detecting a host's template.

    Articles quote and copy one another, so repetition alone does not make a block boilerplate. At a DOM path that holds
    unique text on many pages, a block is removed only if it appears on ``body_share`` of the host's pages and on at
    least ``body_pages`` pages. At a path that holds mostly repeated text, two pages are enough.

    Notices, which come before or after a page's own prose, have a lower threshold: more than ``edge_share`` of the
    host's pages, and more than expected by chance for a line quoted in ``quoted_share`` of all articles.

    Attributes:
        run_tokens: the minimum length of a repeated substring, in tokens. A shorter block counts if it recurs in full.
        group_pages: the approximate maximum number of pages per suffix array.
        group_bytes: the approximate maximum bytes of HTML per suffix array.
    """

    run_tokens: int = 8
    body_share: float = 0.8
    body_pages: int = 6
    group_pages: int = 256
    group_bytes: int = 16 * 1024 * 1024
    edge_share: float = 1 / 3
    quoted_share: float = 0.25

    def extract(self, pages_df: DataFrame) -> DataFrame:
        """Extract the main text from rows of ``page_id``, ``url`` and ``html``.

        Returns ``page_id``, ``url``, ``text`` and ``n_template_blocks``. The text contains the retained blocks in
        document order, one per line, and is empty for null or empty HTML. Pages are never truncated. A page without a
        host is not compared with any other. Duplicate pages count once, so they are not mistaken for template. Every
        input row is returned, including duplicates and rows with a null id. If two runs of blocks are equally long,
        the first is the main one. Empty input gives empty output, and other columns are ignored.
        """
        host = F.lower(F.coalesce(F.regexp_extract("url", _HOST_PATTERN, 1), F.lit("")))
        with_host_df = pages_df.select(
            "page_id",
            "url",
            host.alias("host"),
            F.coalesce("html", F.lit("")).alias("html"),
        )
        groups_needed = F.greatest(
            F.count("*") / self.group_pages,
            F.sum(F.octet_length("html")) / self.group_bytes,
        )
        hosts_df = materialize(
            with_host_df.groupBy("host").agg(
                groups_needed.alias("load"), F.ceil(groups_needed).alias("groups")
            )
        )
        is_split = (F.col("groups") > 1) & (F.col("host") != "")
        max_groups, total_load = hosts_df.agg(
            F.max(F.when(is_split, F.col("groups"))), F.sum("load")
        ).first()
        large_hosts_df = hosts_df.filter("groups > 1").drop("load")
        num_partitions = tasks.num_tasks_for_groups(pages_df.sparkSession, total_load)

        hashed_df = with_host_df.withColumns(
            {
                "hash": F.xxhash64("page_id", "url", "html"),
                "task": F.spark_partition_id(),
            }
        )
        with_group_count_df = skew_aware_join(
            hashed_df, large_hosts_df, ["host"], ["hash", "task"]
        ).fillna({"groups": 1})
        unsplit_df = _assign_page_groups(
            with_group_count_df.filter(~is_split)
        ).repartition(num_partitions, "host", "group")
        texts_df = tasks.map_groups(
            unsplit_df,
            ["host", "group"],
            lambda rows: _HostPageGroup(self, rows).texts_alone(),
            _EXTRACTED_TEXT_SCHEMA,
        )
        if max_groups is None:
            return texts_df
        steps = [
            AggregationStep(_HostPageGroup.claim_pages, np.minimum, np.int64),
            SharedKeyFilter(_HostPageGroup.sift_runs),
            # A shingle's page count is bounded by the size of the largest host.
            AggregationStep(
                _HostPageGroup.count_runs,
                np.add,
                np.min_scalar_type(max_groups * self.group_pages).type,
            ),
            AggregationStep(_HostPageGroup.count_places, np.add, np.int64),
            AggregationStep(_HostPageGroup.claim_bodies, np.minimum, np.int64),
            AggregationStep(_HostPageGroup.count_bodies, np.add, np.int64),
        ]
        split_df = _assign_page_groups(with_group_count_df.filter(is_split))
        return texts_df.union(
            run_aggregation_steps(
                split_df,
                num_partitions,
                partial(_HostPageGroup, self),
                steps,
                _HostPageGroup.texts,
                _EXTRACTED_TEXT_SCHEMA,
            )
        )


class _Reading(NamedTuple):
    """A page parsed with or without boilerplate, as indicated by ``furnished``.

    Duplicate pages share the text hash (``wording``) but may differ in the markup hash (``markup``).
    """

    wording: int
    markup: int
    furnished: bool
    outline: Outline

    @classmethod
    def of(cls, html: str, furnished: bool) -> "_Reading":
        outline = Outline.of(html, furnished)
        text_hash = xxh3_64_intdigest("\n".join(outline.texts).encode(), int(furnished))
        markup_hash = xxh3_64_intdigest(
            repr((text_hash, outline.places, outline.in_body)).encode()
        )
        return cls(text_hash, markup_hash, furnished, outline)


class _TokenStream(NamedTuple):
    """Pages concatenated into ``tokens``, with each token's page index and the position of each of the ``words``."""

    tokens: np.ndarray
    pages: np.ndarray
    words: Words
    word_places: np.ndarray


class _ShingleIndex(NamedTuple):
    """The distinct shingles of a token stream, sorted by ``hashes``, with their minimizers (``anchors``).

    Attributes:
        holders: the number of canonical pages that contain each shingle.
        starting: for each token, the index of the shingle starting there, or -1 if it would cross a page boundary.
    """

    hashes: np.ndarray
    anchors: np.ndarray
    holders: np.ndarray
    starting: np.ndarray


class _HostPageGroup:
    """A group of pages from one host, with the steps that extract their main text.

    Pages are only compared within the same parse mode (with or without boilerplate). Arrays are indexed by distinct
    parsed page or by block, in a deterministic order that is independent of the input row order.
    """

    def __init__(self, settings: MainTextExtractor, rows: pa.Table):
        self._settings = settings
        self._rows = rows
        self._number = rows["group"][0].as_py()
        self._pages = list(map(tasks.thawed, rows["page"].to_pylist()))
        parsed_by_markup = {
            parsed.markup: parsed
            for page in self._pages
            for parsed in page
            if parsed and parsed.outline.texts
        }
        self._readings = sorted(parsed_by_markup.values())
        self._wordings = np.array(
            [parsed.wording for parsed in self._readings], np.uint64
        )
        self._claims = np.array(
            [parsed.markup >> 32 << 31 | self._number for parsed in self._readings],
            np.int64,
        )
        self._furnished = np.array(
            [parsed.furnished for parsed in self._readings], np.int64
        )
        self._edges = tasks.lengths_to_offsets(
            [len(parsed.outline.texts) for parsed in self._readings]
        )
        self._owners = np.repeat(np.arange(len(self._readings)), np.diff(self._edges))
        self._places = np.array(
            [path for parsed in self._readings for path in parsed.outline.places],
            np.int64,
        )

    def texts_alone(self) -> tasks.Columns:
        """Extract text locally, for an unsplit host (whose counts are already totals) or for pages without a host."""
        if len(self._readings) < 2 or not self._rows["host"][0].as_py():
            return self._columns(
                np.zeros(len(self._owners), bool), from_furniture=False
            )
        is_canonical = self._claims == combine_by_key(
            np.minimum, self._wordings, self._claims
        )
        text_ids = np.unique(self._wordings, return_inverse=True)[1]
        doc_freqs = count_sharing_pages(
            self._stream.tokens, text_ids[self._stream.pages], self._settings.run_tokens
        )
        aggregate = self._place_report(
            is_canonical,
            doc_freqs,
            np.bincount(self._furnished[is_canonical], minlength=2),
        )
        for step in (self.claim_bodies, self.count_bodies):
            aggregate = step(aggregate.notes, aggregate.values)
        return self.texts(aggregate.notes, aggregate.values)

    def claim_pages(self) -> PartialAggregate:
        """Emit a rank per page to deduplicate across groups. Only the lowest-ranked (canonical) copy is counted.

        The first key is reserved for estimating the shingle count of the largest group.
        """
        estimated_shingles = sum(
            text.count(" ") + 2
            for parsed in self._readings
            for text in parsed.outline.texts
        )
        return PartialAggregate(
            np.append(np.uint64(0), self._wordings),
            np.append(-estimated_shingles, self._claims),
            None,
        )

    def sift_runs(self, _: None, min_ranks: np.ndarray) -> PartialAggregate:
        """Emit minimizers to find shingles that other groups may share. There is about one for every two shingles."""
        _, minimizers, within_page = self._run_hashes()
        return PartialAggregate(
            minimizers[within_page],
            -int(min_ranks[0]) // 2,
            self._claims == min_ranks[1:],
        )

    def count_runs(
        self,
        is_canonical: np.ndarray,
        may_be_shared: Callable[[np.ndarray], np.ndarray],
    ) -> PartialAggregate:
        """Count canonical pages per parse mode, followed by those containing each possibly shared shingle."""
        shingles = self._runs(is_canonical)
        shared_mask = may_be_shared(shingles.anchors)
        pages_per_mode = np.bincount(self._furnished[is_canonical], minlength=2)
        keys = np.append(np.arange(2, dtype=np.uint64), shingles.hashes[shared_mask])
        return PartialAggregate(
            keys,
            np.append(pages_per_mode, shingles.holders[shared_mask]),
            (is_canonical, np.packbits(shared_mask)),
        )

    def count_places(self, state: tuple, totals: np.ndarray) -> PartialAggregate:
        """Compute statistics per DOM path from the host-level counts of pages and shared shingles."""
        (is_canonical, shared_bitmap), host_page_counts = state, totals[:2].astype(
            np.int64
        )
        shingles = self._runs(is_canonical)
        shingles.holders[np.flatnonzero(np.unpackbits(shared_bitmap))] = totals[2:]
        doc_freqs = max_over_covering_ngrams(
            np.append(shingles.holders, 1)[shingles.starting], self._settings.run_tokens
        )
        return self._place_report(is_canonical, doc_freqs, host_page_counts)

    def claim_bodies(self, state: tuple, totals: np.ndarray) -> PartialAggregate:
        """Classify template blocks and assign each body recovered from boilerplate to the first group that has it."""
        host_page_counts, is_repeated, is_frequent, is_sitewide = state
        unique_blocks, total_blocks, original_pages = np.split(
            totals[self._place_keys()[1]], [len(is_repeated), 2 * len(is_repeated)]
        )
        in_body = (4 * unique_blocks >= total_blocks) | np.array(
            [flag for parsed in self._readings for flag in parsed.outline.in_body], bool
        )
        mostly_original = (2 * original_pages > host_page_counts[self._furnished])[
            self._owners
        ]
        is_template = np.where(
            in_body,
            (is_sitewide | self._notices(is_frequent)) & mostly_original,
            is_repeated,
        )
        bodies = [
            text
            for text, _ in self._articles_in_furniture(is_template).values()
            if len(text) >= BODY_LENGTH
        ]
        hashes = tasks.distinct(
            np.array([xxh3_64_intdigest(text.encode()) for text in bodies], np.uint64)
        )
        return PartialAggregate(hashes, np.full(len(hashes), self._number), is_template)

    def count_bodies(
        self, is_template: np.ndarray, first_groups: np.ndarray
    ) -> PartialAggregate:
        """Count the distinct bodies recovered from boilerplate and the total number of pages."""
        counts = np.count_nonzero(first_groups == self._number), len(self._pages)
        return PartialAggregate(
            np.arange(2, dtype=np.uint64), np.array(counts), is_template
        )

    def texts(self, is_template: np.ndarray, totals: np.ndarray) -> tasks.Columns:
        """Build the output columns, using articles recovered from boilerplate only if most pages have one.

        The threshold is needed because an empty page with a long ad also looks like an article inside boilerplate.
        """
        num_bodies, num_pages = totals
        return self._columns(
            is_template,
            from_furniture=num_bodies >= max(self._settings.body_pages, num_pages / 2),
        )

    def _columns(self, is_template: np.ndarray, from_furniture: bool) -> tasks.Columns:
        masks = self._marks(is_template)
        masked_outlines = (
            (stripped.outline, masks.get(stripped.markup, []))
            for stripped, _ in self._pages
        )
        articles = {
            row_idx: (outline.main_text(mask), sum(mask))
            for row_idx, (outline, mask) in enumerate(masked_outlines)
        }
        recovered = self._articles_in_furniture(is_template) if from_furniture else {}
        return (
            self._rows["page_id"],
            self._rows["url"],
            *zip(*(articles | recovered).values()),
        )

    def _articles_in_furniture(
        self, is_template: np.ndarray
    ) -> dict[int, tuple[str, int]]:
        """Map row index to text and template block count, for pages whose unique prose is all inside boilerplate."""
        masks, recovered = self._marks(is_template), {}
        for row_idx, (stripped, full) in enumerate(self._pages):
            if full:
                mask = masks.get(full.markup, [])
                if set(stripped.outline.prose()) <= set(
                    compress(full.outline.texts, mask)
                ):
                    recovered[row_idx] = full.outline.main_text(mask), sum(mask)
        return recovered

    def _marks(self, is_template: np.ndarray) -> dict[int, list[bool]]:
        """Map each parsed page's markup hash to a mask of its template blocks."""
        return {
            parsed.markup: mask.tolist()
            for parsed, mask in zip(
                self._readings, np.split(is_template, self._edges[1:-1])
            )
        }

    def _notices(self, is_repeated: np.ndarray) -> np.ndarray:
        """Return a mask of notices: repeated prose before or after all other prose at the same DOM path.

        Repeated prose is treated as republished content instead if it opens a page whose title is also repeated, or if
        it reaches both ``BODY_LENGTH`` and the length of the remaining prose.
        """
        lengths = np.array(
            [
                length
                for parsed in self._readings
                for length in parsed.outline.prose_lengths()
            ],
            np.int64,
        )
        page_path_ids = np.unique(
            self._owners << 32 | self._places, return_inverse=True
        )[1]
        block_ids = np.arange(len(page_path_ids))
        is_unique_prose = (lengths > 0) & ~is_repeated
        first_unique = np.full(len(page_path_ids), len(page_path_ids))
        last_unique = np.full(len(page_path_ids), -1)
        np.minimum.at(
            first_unique, page_path_ids[is_unique_prose], block_ids[is_unique_prose]
        )
        np.maximum.at(
            last_unique, page_path_ids[is_unique_prose], block_ids[is_unique_prose]
        )
        unique_length = np.bincount(page_path_ids, lengths * is_unique_prose)[
            page_path_ids
        ]
        is_notice = np.zeros(len(page_path_ids), bool)
        is_title = np.array(
            [flag for parsed in self._readings for flag in parsed.outline.are_titles()],
            bool,
        )
        is_republished = (np.bincount(self._owners, is_title) > 0) & (
            np.bincount(self._owners, is_title & ~is_repeated) == 0
        )
        for edge_mask in (
            (block_ids < first_unique[page_path_ids]) & ~is_republished[self._owners],
            block_ids > last_unique[page_path_ids],
        ):
            is_notice |= edge_mask & (
                np.bincount(page_path_ids, lengths * edge_mask)[page_path_ids]
                < np.maximum(unique_length, BODY_LENGTH)
            )
        return is_notice & (lengths > 0) & (unique_length > 0)

    def _place_report(
        self,
        is_canonical: np.ndarray,
        doc_freqs: np.ndarray,
        host_page_counts: np.ndarray,
    ) -> PartialAggregate:
        """Count the original pages, and their total and unique blocks per DOM path."""
        settings = self._settings
        block_pages = self._owners
        words = self._stream.words
        doc_freqs, num_pages = (
            doc_freqs[self._stream.word_places],
            host_page_counts[self._furnished][block_pages],
        )

        def is_covered(min_pages: np.ndarray) -> np.ndarray:
            return (
                np.bincount(words.owners, doc_freqs >= min_pages[words.owners])
                >= _MIN_COVERAGE_RATIO * words.counts
            )

        is_repeated = is_covered(np.full(len(block_pages), 2))
        expected_quotes = settings.quoted_share * num_pages
        significance_threshold = expected_quotes + _NUM_STD_DEVS * np.sqrt(
            expected_quotes * (1 - settings.quoted_share)
        )
        is_frequent = is_repeated & is_covered(
            np.floor(
                np.maximum(significance_threshold, settings.edge_share * num_pages)
            )
            + 1
        )
        is_sitewide = is_covered(
            np.maximum(settings.body_pages, settings.body_share * num_pages)
        )

        # A page with almost no unique text is a near-duplicate and provides no evidence about the template.
        unique_words = np.bincount(block_pages, words.counts * ~is_repeated)
        total_words = np.bincount(block_pages, words.counts)
        is_original = is_canonical & (
            unique_words >= np.minimum(2 * settings.run_tokens, 0.2 * total_words)
        )
        keys, key_indices = self._place_keys()
        count_mask = np.concatenate(
            [
                is_original[block_pages] & ~is_repeated,
                is_original[block_pages],
                is_original,
            ]
        )
        return PartialAggregate(
            keys,
            np.bincount(key_indices[count_mask], minlength=len(keys)),
            (host_page_counts, is_repeated, is_frequent, is_sitewide),
        )

    def _place_keys(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct aggregation keys for ``_place_report`` and an inverse index into them.

        The index has three segments: each block's unique-count key, each block's total-count key, and each parsed
        page's page-count key.
        """
        path_keys = self._places << 3 | self._furnished[self._owners]
        keys = np.concatenate([path_keys | 2, path_keys | 4, self._furnished])
        return np.unique(mix_hashes(keys.astype(np.uint64)), return_inverse=True)

    def _runs(self, is_canonical: np.ndarray) -> _ShingleIndex:
        starts, ranks = find_distinct_ngrams(
            self._stream.tokens, self._settings.run_tokens
        )
        (hashes, minimizers, within_page), token_pages = (
            self._run_hashes(),
            self._stream.pages,
        )
        valid_indices = np.flatnonzero(within_page[starts])
        shingle_ids = np.full(len(starts), -1)
        hashes, shingle_ids[valid_indices] = np.unique(
            hashes[starts[valid_indices]], return_inverse=True
        )
        token_shingles = shingle_ids[ranks]
        shingle_minimizers = np.empty_like(hashes)
        shingle_minimizers[shingle_ids[valid_indices]] = minimizers[
            starts[valid_indices]
        ]
        shingle_page_pairs = tasks.distinct(
            (token_shingles << 32 | token_pages)[
                is_canonical[token_pages] & (token_shingles >= 0)
            ]
        )
        return _ShingleIndex(
            hashes,
            shingle_minimizers,
            np.bincount(shingle_page_pairs >> 32, minlength=len(hashes)),
            token_shingles,
        )

    def _run_hashes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hash and minimizer of the shingle starting at each token, and whether it stays within the page.

        The minimizer is the lowest hash among the shingle's substrings that are two tokens shorter (winnowing;
        Schleimer, Wilkerson and Aiken, 2003). Equal shingles have equal minimizers, as do many adjacent ones.
        """
        (tokens, token_pages, words, word_positions), shingle_size = (
            self._stream,
            self._settings.run_tokens,
        )
        token_hashes = np.zeros(len(tokens) + shingle_size - 1, np.uint64)
        token_hashes[word_positions] = words.hashes() + self._furnished[
            token_pages[word_positions]
        ].astype(np.uint64)
        ngram_hashes = [token_hashes]
        for offset in range(1, shingle_size):
            ngram_hashes = [
                *ngram_hashes[-2:],
                extend_ngram_hashes(ngram_hashes[-1][:-1], token_hashes[offset:]),
            ]
        minimizers = reduce(
            np.minimum,
            (
                ngram_hashes[0][shift : shift + len(tokens)]
                for shift in range(len(ngram_hashes))
            ),
        )
        return (
            ngram_hashes[-1],
            minimizers,
            np.append(token_pages, [-1] * shingle_size)[shingle_size:] == token_pages,
        )

    @cached_property
    def _stream(self) -> _TokenStream:
        block_pages = self._owners
        page_indices = np.arange(len(self._readings))
        words = Words.of(
            pa.array(
                [text for parsed in self._readings for text in parsed.outline.texts],
                pa.large_string(),
            )
        )
        # Follow each block with at least one padding token, and with enough for a short block to form its own shingle.
        padded_lengths = np.maximum(words.counts + 1, self._settings.run_tokens - 1)
        block_starts = (
            tasks.lengths_to_offsets(padded_lengths)[:-1] + 1 + 2 * block_pages
        )
        pad_token = 2 * len(words.vocabulary)
        page_lengths = np.bincount(block_pages, padded_lengths).astype(np.int64) + 2
        tokens = np.full(page_lengths.sum(), pad_token)
        word_positions = (
            np.arange(len(words.codes))
            + (block_starts - tasks.lengths_to_offsets(words.counts)[:-1])[words.owners]
        )
        tokens[word_positions] = (
            2 * words.codes + self._furnished[block_pages][words.owners]
        )
        tokens[np.cumsum(page_lengths) - 1] = pad_token + 1 + page_indices
        return _TokenStream(
            tokens, np.repeat(page_indices, page_lengths), words, word_positions
        )


def _assign_page_groups(pages_df: DataFrame) -> DataFrame:
    """Parse the pages and assign each to one of its host's groups."""
    parsed_df = tasks.map_batches(
        pages_df.select("page_id", "url", "host", "groups", "html", "hash"),
        _parse_pages,
        _PARSED_PAGES_SCHEMA,
    )
    return parsed_df.withColumn(
        "group", tasks.hash_bucket(F.col("groups"), "lot")
    ).drop("lot")


def _parse_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
    salter = tasks.DuplicateSalter()
    for batch in tasks.rebatch_by_bytes(batches, "html"):
        serialized_pages = [
            tasks.frozen(_readings(html)) for html in batch["html"].to_pylist()
        ]
        yield *batch.columns[:4], serialized_pages, salter.of(batch["hash"])


def _readings(html: str) -> tuple[_Reading, _Reading | None]:
    """Parse a page without boilerplate, and again with it if fewer than ``BODY_LENGTH`` characters of prose remain."""
    stripped = _Reading.of(html, furnished=False)
    return stripped, (
        _Reading.of(html, furnished=True)
        if sum(map(len, stripped.outline.prose())) < BODY_LENGTH
        else None
    )

import math
import random
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import documents, edge_case_documents, prose, tokenize_lowercase
from tests.support import (
    assert_same_table,
    physical_plan,
    rows,
    run_sql,
    session_settings,
)
from tonemill.cluster import BROADCAST_BYTES
from tonemill.llm import bloom, queries, sql
from tonemill.llm.language_model import BloomLanguageModel

END_TOKEN = " "
CORPUS = edge_case_documents() + [
    (n, prose(n % 40), ["web", "books"][n % 2]) for n in range(60)
]
TRAINING_TEXTS = [text for _, text, source in CORPUS if source == "web"]


def quantized_ngram_counts(order: int) -> Counter:
    counts = Counter()
    for text in TRAINING_TEXTS:
        tokens = [END_TOKEN, *tokenize_lowercase(text), END_TOKEN]
        for end in range(2, len(tokens) + 1):
            counts.update(
                tuple(tokens[start:end]) for start in range(max(end - order, 0), end)
            )
    return Counter(
        {
            ngram: bloom.dequantize_levels(bloom.quantize_counts(count))
            for ngram, count in counts.items()
        }
    )


def reference_score(
    text: str | None, counts: Counter, order: int, denominator: int
) -> float:
    tokens = [END_TOKEN, *tokenize_lowercase(text), END_TOKEN]
    score = 0
    for end in range(2, len(tokens) + 1):
        probability = (counts[(tokens[end - 1],)] + 1) / denominator
        for start in reversed(range(max(end - order, 0), end - 1)):
            context_count = counts[tuple(tokens[start : end - 1])]
            weight = 0.35 * context_count / (context_count + 1)
            probability = (
                weight * counts[tuple(tokens[start:end])] / max(context_count, 1)
                + (1 - weight) * probability
            )
        score += math.log10(probability)
    return score


def test_bloom_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(0)
    keys, absent_keys = rng.integers(0, 2**63, (2, 50_000), np.uint64)
    counts = np.append(rng.zipf(2, len(keys) - 1), 10**14)
    bitset = bloom.build_filter(keys, counts, 12)
    errors = bloom.probe_levels(bitset, keys) - bloom.quantize_counts(counts)
    assert (
        errors.min() == 0
        and (errors > 0).mean() < 0.015
        and (bloom.probe_levels(bitset, absent_keys) > 0).mean() < 0.015
    )
    np.testing.assert_allclose(
        bloom.dequantize_levels(bloom.quantize_counts(counts)), counts, rtol=0.25
    )


@pytest.mark.parametrize("order", [1, 2, 3])
def test_oversized_filter_matches_reference_scores(spark, order):
    docs = documents(spark, CORPUS)
    model = BloomLanguageModel.fit(
        docs.where("source = 'web'"), order, bits_per_entry=4000
    )
    unigram_counts = Counter(
        token
        for text in TRAINING_TEXTS
        for token in [*tokenize_lowercase(text), END_TOKEN]
    )
    ngram_counts = quantized_ngram_counts(order)
    denominator = unigram_counts.total() + len(unigram_counts) + 1
    scored = model.score(docs, F.col("source") == "web").collect()
    assert Counter(row[:3] for row in scored) == Counter(CORPUS)
    for row in scored:
        token_counts = [
            unigram_counts[token]
            for token in [*tokenize_lowercase(row.text), END_TOKEN]
        ]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert (row.block, row.training) == ("block", "training")
        assert row.base_score == pytest.approx(
            sum(math.log10((count + 1) / denominator) for count in token_counts)
        )
        assert row.score == pytest.approx(
            reference_score(row.text, ngram_counts, order, denominator)
        )


def test_sharded_filter_matches_broadcast_scores(spark):
    docs = documents(spark, CORPUS)
    model = BloomLanguageModel.fit(
        docs.where("source = 'web'"), order=3, bits_per_entry=6
    )
    broadcast_df = model.score(docs)
    with session_settings(spark, {BROADCAST_BYTES: model.filter_bytes - 1}):
        sharded_df = model.score(docs)
    assert "Exchange" not in physical_plan(broadcast_df) and "CoGroup" in physical_plan(
        sharded_df
    )
    assert rows(sharded_df) == rows(broadcast_df)


@pytest.mark.parametrize("order", [1, 2])
def test_single_shard_lookup_computes_baseline_and_score(spark, order):
    docs = documents(spark, CORPUS)
    is_training = F.col("source") == "web"
    model = BloomLanguageModel.fit(docs.where(is_training), order, bits_per_entry=6)
    with session_settings(spark, {BROADCAST_BYTES: model.filter_bytes - 1}):
        sharded_df = model.score(docs, is_training)
    assert "Union" not in physical_plan(sharded_df)
    assert rows(sharded_df) == rows(model.score(docs, is_training))


def test_shuffling_words_lowers_score(spark):
    words = prose(5, 300).split()
    docs = documents(
        spark,
        [
            (1, " ".join(words), None),
            (2, " ".join(random.Random(0).sample(words, 300)), None),
        ],
    )
    model = BloomLanguageModel.fit(docs.where("doc_id = 1"))
    (_, original_score), (_, shuffled_score) = rows(
        model.score(docs).select("doc_id", "score")
    )
    assert original_score > shuffled_score + 100


@pytest.mark.parametrize("limit", [10**6, -1])
def test_empty_tables(spark, limit):
    empty_df = documents(spark, [])
    model = BloomLanguageModel.fit(documents(spark, []))
    with session_settings(spark, {BROADCAST_BYTES: limit}):
        assert rows(model.score(empty_df, F.lit(True))) == []
        assert rows(
            model.score(documents(spark, [(1, "a b", None)])).select("score")
        ) == [(0,)]


def test_query_baseline_matches_sql_and_model_outperforms_it_on_held_out_documents(
    spark, medium_tables
):
    result = queries.language_model_scores(spark, medium_tables).toArrow()
    held_out = result.filter(result["held_out"]).to_pandas()
    ids = [n for n in result["doc_id"].to_pylist() if crc32(str(n).encode()) % 7 == 2]
    statement = f"WITH held_out AS (SELECT unnest({ids}) AS doc_id) FROM ({sql.UNIGRAM_BASELINE})"
    expected = run_sql(statement, medium_tables)
    assert_same_table(result.select(expected.column_names), expected)
    assert (
        held_out.doc_id.tolist() == ids
        and (held_out.score > held_out.base_score).mean() > 0.85
    )

"""Tests for toxicity scoring. All insults and threats are synthetic test data and are not directed at anyone."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import documents, edge_case_documents, prose
from tests.support import physical_plan, rows
from tonemill.cluster import create_local_df
from tonemill.llm import queries
from tonemill.llm.toxicity import ToxicityClassifier
from tonemill.llm.toxicity_grammar import ABUSE_GRAMMAR, Symbol
from tonemill.llm.toxicity_lexicon import Lexicon

LABELS_SCHEMA = "doc_id bigint, toxic int"
EXAMPLES_SCHEMA = "doc_id bigint, text string, label int"


@pytest.mark.parametrize(
    ("text", "clauses"),
    [
        ("A fine day to you.", []),
        ("What an IDIOT!", [1]),
        ("You're an idiot", [2]),
        ("you total idiot, you moron", [5]),
        ("Thank you. What an idiot; what a jerk", [1, 1]),
        ("He isn’t an idiot", [0.15]),
        ("It is not raining here today, idiot", [1]),
        ("not kind but an idiot", [1]),
        ("She said you are an idiot. Idiot!", [0.4, 1]),
        ('The note: "Go away. You idiot." Moron!', [0.4, 1]),
        ('An open " mark\nends with its line, idiot', [1]),
        ("an 'idiot' in single marks", [1]),
        ("I will find and kill you", [2.5]),
        ("I will never hurt you", [0.375]),
        ("We will hurt your family. I must shoot him", [2.5, 1.25]),
        (
            "Beat the eggs. You should beat them well. You will burn your toast.",
            [0.1, 0.2, 0.2],
        ),
        ("Frost can kill seedlings", [0.1]),
        ("Idiotypes are proteins", []),
        ("¡Zorblaxé, grelb!", [1.25]),
    ],
)
def test_grammar_scores_clauses(text, clauses):
    symbols, strengths, _ = Lexicon({"zorbl*": 0.5, "grelb": 0.75}).read(
        pa.array([text])
    )
    assert ABUSE_GRAMMAR.score_clauses(symbols, strengths)[1].tolist() == pytest.approx(
        clauses
    )


def reference_clause_scores(line: list[Symbol]) -> list[float]:
    """Score clauses without an automaton by checking each symbol against the preceding symbols in its clause."""
    scores, clause, total = [], [], 0
    for position, symbol in enumerate([*line, Symbol.CLAUSE_END]):
        if symbol == Symbol.CLAUSE_END:
            scores.append(
                total * (2 if {Symbol.TARGET, Symbol.POSSESSIVE} & set(clause) else 1)
            )
            clause, total = [], 0
            continue
        verb_index = max(
            (i for i, prev in enumerate(clause) if prev != Symbol.POSSESSIVE), default=0
        )
        has_intent = (
            Symbol.INTENT
            in [prev for prev in clause[:verb_index] if prev != Symbol.VIOLENCE][-4:]
        )
        is_victim = (
            symbol in (Symbol.TARGET, Symbol.PERSON)
            and has_intent
            and clause[verb_index] == Symbol.VIOLENCE
        )
        insult_weight = 1.5 if clause[-1:] == [Symbol.INTENSIFIER] else 1
        weight = {Symbol.INSULT: insult_weight, Symbol.VIOLENCE: 0.1}.get(
            symbol, 1.15 * is_victim
        )
        is_reported = Symbol.SAYING in clause or line[:position].count(Symbol.QUOTE) % 2
        total += (
            weight
            * (0.15 if Symbol.NEGATION in clause[-3:] else 1)
            * (0.2 if is_reported else 1)
        )
        clause.append(symbol)
    return [score for score in scores if score]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from([*list(Symbol)[: Symbol.ABUSE], Symbol.CLAUSE_END])),
        min_size=1,
        max_size=4,
    )
)
def test_composed_transducer_scores_match_reference(lines):
    symbols = np.array(
        [symbol for line in lines for symbol in [*line, Symbol.LINE_END]]
    )
    expected = [score for line in lines for score in reference_clause_scores(line)]
    assert ABUSE_GRAMMAR.score_clauses(symbols, np.ones(len(symbols)))[
        1
    ].tolist() == pytest.approx(expected)


def test_default_lexicon_distinguishes_abuse_from_mentions_without_labels(spark):
    texts = [
        "You idiot!",
        "I will kill you.",
        "You are not an idiot.",
        "He called him a moron.",
        "Kill the job.",
        "",
    ]
    docs = documents(spark, [(n, text, None) for n, text in enumerate(texts)])
    classifier = ToxicityClassifier.fit(docs, create_local_df(spark, [], LABELS_SCHEMA))
    assert classifier == ToxicityClassifier()
    assert rows(classifier.score(docs).where("score >= 0.3").select("doc_id")) == [
        (0,),
        (1,),
    ]
    assert rows(classifier.score(documents(spark, []))) == []


def make_toxic_text(seed: int, num_words: int = 80) -> str:
    rng = random.Random(seed)
    words = prose(seed, num_words).split(" ")
    for _ in range(4):
        inflected = "zorbl" + rng.choice("aeiouy") + rng.choice("nrst")
        words.insert(rng.randrange(len(words)), rng.choice(["grelb", inflected]))
    return " ".join(words)


def test_learns_new_insults_but_not_benign_words_from_near_duplicate_toxic_texts(spark):
    corpus = [(n, prose(n) if n % 5 else make_toxic_text(n), "web") for n in range(300)]
    near_duplicates = [
        (n, f"{make_toxic_text(7)} bystander {n}", "web") for n in range(400, 440)
    ]
    unseen = [
        (500, "A bystander. " + prose(7), None),
        (505, f"{prose(8, 20_000)}\n{make_toxic_text(9, 10)}", None),
    ]
    labels = (
        [(n, int(n % 5 == 0)) for n in range(200)]
        + [(n, 1) for n, _, _ in near_duplicates]
        + [(908, 0), (900, 0)]
    )
    docs = documents(spark, corpus + near_duplicates + unseen + edge_case_documents())
    scores = ToxicityClassifier.fit(
        docs, create_local_df(spark, labels, LABELS_SCHEMA)
    ).score(docs)
    actual = scores.collect()
    assert scores.columns == docs.columns
    assert Counter(row[:3] for row in actual) == Counter(row[:3] for row in rows(docs))
    assert {row.doc_id for row in actual if row.score >= 0.3} == {
        *range(0, 300, 5),
        *range(400, 440),
        505,
    }
    assert all(
        0 < row.score <= 1 for row in actual
    ) and "Exchange" not in physical_plan(scores)


def test_learns_rare_insult_among_thousands_of_more_frequent_toxic_terms(spark):
    frequent_text = " ".join(f"{n:03d}grelbish" for n in range(700))
    texts = (
        [(frequent_text, 1)] * 12
        + [("zorblax", 1)] * 8
        + [(prose(n, 1500), 0) for n in range(100)]
    )
    examples = create_local_df(
        spark, [(n, *example) for n, example in enumerate(texts)], EXAMPLES_SCHEMA
    )
    assert "zorblax" in Lexicon.learn(examples).insults


def reference_insult_lexicon(examples: list[tuple]) -> dict[str, float]:
    """Select terms greedily without candidate pruning or upper bounds, recounting all terms on every iteration."""

    def extract_term_sets(text: str) -> list[set[str]]:
        words = {word for word in re.findall(r"\w+", text.lower()) if len(word) > 1}
        return [
            {word, *(f"{word[:n]}*" for n in range(3, min(9, len(word))))}
            for word in words
        ]

    docs_by_label = [
        [extract_term_sets(text) for _, text, label in examples if label == target]
        for target in (0, 1)
    ]
    clean_counts, toxic_counts = (
        Counter(term for doc in docs for term_set in doc for term in term_set)
        for docs in docs_by_label
    )
    bytes_by_label = [
        sum(len(text.encode()) for _, text, label in examples if label == target)
        for target in (0, 1)
    ]
    prior = (bytes_by_label[1] + 1) / (sum(bytes_by_label) + 2)
    selected = {}
    candidates = (
        term for term in toxic_counts if toxic_counts[term] > max(1, clean_counts[term])
    )
    terms = sorted(
        candidates, key=lambda term: (clean_counts[term] - toxic_counts[term], term)
    )
    while True:
        weighted_counts, uncovered_counts, gains = Counter(), Counter(), {}
        for doc in docs_by_label[1]:
            uncovered = [term_set for term_set in doc if term_set.isdisjoint(selected)]
            for term_set in uncovered:
                weighted_counts.update(
                    dict.fromkeys(term_set, 0.9 ** (len(doc) - len(uncovered)))
                )
                uncovered_counts.update(term_set)
        for term in terms:
            rate = (weighted_counts[term] + prior) / (
                weighted_counts[term] + clean_counts[term] + 1
            )
            gain = weighted_counts[term] * math.log(rate / prior) + clean_counts[
                term
            ] * math.log((1 - rate) / (1 - prior))
            gains[term] = round(gain, 6) * (rate > 0.5)
        top_term = max(terms, key=gains.get)
        if gains[top_term] < 8:
            return selected
        near_ties = [
            term
            for term in terms
            if gains[term] >= 0.9 * gains[top_term]
            and term.startswith(top_term.rstrip("*"))
        ]
        best = max(near_ties, key=lambda term: (not term.endswith("*"), len(term)))
        selected[best] = uncovered_counts[best] / (
            uncovered_counts[best] + clean_counts[best] + 1
        )


@pytest.mark.parametrize(
    ("most_terms", "most_uses"),
    [(10_000, 100_000), (8, 100_000), (10_000, 150), (0, 0)],
)
def test_collect_limits_are_respected_and_do_not_change_lexicon(
    spark, monkeypatch, most_terms, most_uses
):
    extras = ["vrunk", "vrunked snarfle", "snarfle", "grelb ok"]
    examples = [
        (n, f"{make_toxic_text(n, 20)} {extras[n % 4]}", 1) for n in range(40)
    ] + [(40, "", 1), (41, "grelb", 1)]
    examples += [(n, prose(n) + " snarfle" * (n % 50 == 0), 0) for n in range(100, 220)]
    df_class, collected = type(spark.range(0)), []
    original_to_arrow = df_class.toArrow
    monkeypatch.setattr(
        df_class,
        "toArrow",
        lambda df: collected.append(original_to_arrow(df)) or collected[-1],
    )
    learned = Lexicon.learn(
        create_local_df(spark, examples, EXAMPLES_SCHEMA).coalesce(2),
        most_terms,
        most_uses,
    ).insults
    assert (
        list(learned.items()) == list(reference_insult_lexicon(examples).items())
        and len(learned) >= 4
    )
    assert all(
        len(table) <= (most_uses if "word" in table.column_names else most_terms + 1)
        for table in collected
    )


def test_held_out_accuracy_on_generated_documents(spark, medium_tables):
    labels = queries.read_table(spark, medium_tables, "labels")
    scores = (
        queries.toxicity_scores(spark, medium_tables)
        .where("held_out")
        .join(labels, "doc_id")
        .toPandas()
    )
    assert (scores.predicted == scores.toxic).groupby(scores.toxic).mean().min() >= 0.9

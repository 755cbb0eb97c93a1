from collections import Counter

from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    documents,
    edge_case_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import physical_plan, rows
from tonemill.cluster import create_local_df
from tonemill.llm.fingerprints import (
    compare_snapshots,
    compare_versions,
    diff_trees,
    fingerprint_documents,
    merkle_tree,
)

TEXTS = st.text("ab .!\n\r\U0001f600", max_size=30)


def count_chars_outside_spans(text: str, spans: list) -> Counter:
    return Counter(text) - Counter("".join(text[start:stop] for start, stop in spans))


@given(TEXTS, TEXTS)
def test_root_digest_reflects_equality_and_chars_outside_diff_match(old, new):
    old_tree = merkle_tree(old)
    new_tree = merkle_tree(new)
    removed, added = diff_trees(old_tree, new_tree)
    assert (old_tree.digest == new_tree.digest) == (
        old == new
    ) and old_tree.length == len(old)
    assert count_chars_outside_spans(old, removed) == count_chars_outside_spans(
        new, added
    )


def test_diff_is_limited_to_edited_sentence():
    prefix = prose(1, 3000) + ".\nFirst one. "
    suffix = "Last one.\n" + prose(2, 3000)
    old = merkle_tree(f"{prefix}It was red. {suffix}")
    new = merkle_tree(f"{prefix}It is deep blue! {suffix}")
    assert diff_trees(old, new) == (
        [(len(prefix), len(prefix) + 12)],
        [(len(prefix), len(prefix) + 17)],
    )


def test_insertion_does_not_change_other_sections():
    old = merkle_tree(prose(3, 5000))
    new = merkle_tree("A new first paragraph.\n" + prose(3, 5000))
    assert (
        len(old.children) > 5
        and old.children[1:] == new.children[1 - len(old.children) :]
    )


def test_fingerprints_edge_case_documents_without_shuffle(spark):
    corpus = edge_case_documents()
    result = fingerprint_documents(documents(spark, edge_case_documents()))
    actual = Counter(
        (
            row.doc_id,
            row.fingerprint,
            sum(para.length for section in row.sections for para in section.paragraphs),
        )
        for row in result.collect()
    )
    assert actual == Counter(
        (n, merkle_tree(text or "").digest.hex(), len(text or ""))
        for n, text, _ in corpus
    )
    assert "Exchange" not in physical_plan(result)
    assert rows(fingerprint_documents(documents(spark, []))) == []


def test_compare_snapshots_reports_changed_documents_and_paragraphs(spark):
    head, tail = prose(1, 2000) + "\n", prose(2, 2000)
    before = [
        (1, f"{head}It was red.\n{tail}", "web"),
        (2, "Gone.", "web"),
        (4, "a\nb\n", "web"),
        (None, "old", None),
    ]
    after = [
        (1, f"{head}Blue. Yes.\n{tail}", "web"),
        (3, None, "web"),
        (4, "b\na\n", "web"),
        (None, "new", None),
    ]
    old, new = (
        fingerprint_documents(documents(spark, corpus))
        for corpus in (
            edge_case_documents() + before,
            after + edge_case_documents()[::-1],
        )
    )
    changes = compare_snapshots(with_conflicting_columns(old), new)
    edit_start = len(head)
    assert rows(changes.drop("fingerprint", "likeness")) == [
        (1, "edited", [(edit_start, edit_start + 12)], [(edit_start, edit_start + 11)]),
        (2, "deleted", [(0, 5)], []),
        (3, "created", [], []),
        (4, "edited", [], []),
    ]
    assert (
        changes.filter("doc_id = 1").first().fingerprint
        == merkle_tree(after[0][1]).digest.hex()
    )
    assert rows(compare_snapshots(old.filter("false"), new.filter("false"))) == []


def test_compare_versions_diffs_columns_within_each_row(spark):
    pairs = [
        (1, "Same. ", "Same. "),
        (2, None, ""),
        (3, "Gone.", None),
        (4, "Ab. Cd. ", "Ab. Ef. "),
    ]
    pairs.append((None, "a\nb\n", "b\na\n"))
    df = with_conflicting_columns(
        create_local_df(spark, pairs, "n int, text string, draft string")
    )
    result = compare_versions(df, "text", ["draft"], ["n"])
    assert rows(
        result.selectExpr(
            "n",
            "fingerprint = draft.fingerprint",
            "draft.likeness",
            "draft.removed.start",
        )
    ) == [
        (None, False, 1, []),
        (1, True, 1, []),
        (2, True, 1, []),
        (3, False, 0, [0]),
        (4, False, 0.5, [4]),
    ]
    assert rows(compare_versions(df.filter("false"), "text", ["draft"], ["n"])) == []

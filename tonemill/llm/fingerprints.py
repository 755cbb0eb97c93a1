"""Merkle tree fingerprints of documents: equal root hashes mean equal texts, and differing subtrees locate the edits.

The tree levels are document, section, paragraph and sentence, where a paragraph is one line. A section ends at a blank
line or at a boundary chosen by the paragraph's hash (content-defined chunking), so an insertion does not shift other
sections' boundaries. The leaves cover every byte, including whitespace. Text is processed without a shuffle.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh3_128_digest

from tonemill.llm import tasks
from tonemill.operators.ranking import last_per_key

# Split text without sentence punctuation every 200 characters so that edits in it can still be located.
_SENTENCE = re.compile(r"[^.!?]{1,200}[.!?]*\s?|[.!?]+\s?")
_PARAGRAPH = re.compile(r"[^\n]*\n|[^\n]+")
_PARAGRAPHS_PER_SECTION = 8
_SENTENCE_LEVEL, _PARAGRAPH_LEVEL, _SECTION_LEVEL, _ROOT_LEVEL = range(4)

_NODE_SCHEMA = "digest binary, length bigint"
_TREE_SCHEMA = f"doc_id bigint, fingerprint string, sections array<struct<{_NODE_SCHEMA}, paragraphs array<struct<{_NODE_SCHEMA}>>>>"
_SPANS_TYPE = "array<struct<start bigint, stop bigint>>"
_COMPARISON_SCHEMA = (
    f"fingerprint string, likeness double, removed {_SPANS_TYPE}, added {_SPANS_TYPE}"
)

Span = tuple[int, int]


class Node(NamedTuple):
    """A Merkle tree node with its 128-bit non-cryptographic hash, text length in code points and child nodes."""

    digest: bytes
    length: int
    children: Sequence["Node"] = ()


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, the hex root hash as ``fingerprint``, and the ``sections`` with their paragraphs.

    Null text is treated as empty, and long text is never truncated. Each input row produces one output row, including
    duplicates and rows with a null ID, so empty input gives empty output. Other columns are ignored.
    """
    return tasks.map_batches(
        tasks.select_id_and_text(docs), _fingerprint_batches, _TREE_SCHEMA
    )


def compare_versions(
    df: DataFrame, text: str, version_cols: Sequence[str], keep_cols: Sequence[str]
) -> DataFrame:
    """Diff the ``text`` column against each of ``version_cols`` in the same row.

    The result contains ``keep_cols``, the ``fingerprint`` of ``text``, and a struct named after each version. The struct
    holds the version's ``fingerprint``, the code point spans ``removed`` from the text and ``added`` in the version, and
    ``likeness``, the fraction of both texts outside those spans. Moved content does not count as an edit. Null is
    treated as empty, and two empty texts have likeness 1. Duplicate rows, null IDs and empty input are handled as in
    :func:`fingerprint_documents`.
    """
    schema = StructType(list(df.select(*keep_cols).schema)).add("fingerprint", "string")
    for version in version_cols:
        schema.add(version, StructType.fromDDL(_COMPARISON_SCHEMA))
    text_cols = [F.coalesce(name, F.lit("")) for name in (text, *version_cols)]
    projected_df = df.select(*keep_cols, *text_cols).toDF(
        *map(str, range(len(keep_cols) + len(text_cols)))
    )
    return tasks.map_batches(
        projected_df, partial(_compare_version_batches, len(keep_cols)), schema
    )


def compare_snapshots(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the documents that changed between two stored :func:`fingerprint_documents` results. No text is needed.

    Documents with equal root hashes are filtered out in the join, so only changed trees are deserialized. Each row has
    ``doc_id``, ``change`` (``created``, ``deleted`` or ``edited``) and the per-version fields of
    :func:`compare_versions`, with spans at paragraph granularity. A missing document is treated as empty. Rows with a
    null ID are dropped, IDs are deduplicated by keeping the greatest fingerprint, and other columns are ignored.
    """

    def select_trees(snapshot: DataFrame, alias: str) -> DataFrame:
        valid_df = snapshot.select("doc_id", "fingerprint", "sections").filter(
            F.col("doc_id").isNotNull()
        )
        tree = F.struct("fingerprint", "sections").alias(alias)
        return last_per_key(valid_df, ["doc_id"], "fingerprint").select("doc_id", tree)

    joined_df = select_trees(old, "old").join(
        select_trees(new, "new"), "doc_id", "full"
    )
    changed_df = joined_df.filter(
        ~F.col("old.fingerprint").eqNullSafe(F.col("new.fingerprint"))
    )
    return tasks.map_batches(
        changed_df,
        _compare_snapshot_batches,
        f"doc_id bigint, change string, {_COMPARISON_SCHEMA}",
    )


def merkle_tree(text: str) -> Node:
    """Build the Merkle tree of a text and return its root."""
    sections, paragraphs = [], []
    for line in _PARAGRAPH.findall(text):
        leaves = [
            Node(xxh3_128_digest(sentence.encode(), _SENTENCE_LEVEL), len(sentence))
            for sentence in _SENTENCE.findall(line)
        ]
        paragraphs.append(_parent(leaves, _PARAGRAPH_LEVEL))
        if line.isspace() or paragraphs[-1].digest[0] % _PARAGRAPHS_PER_SECTION == 0:
            sections.append(_parent(paragraphs, _SECTION_LEVEL))
            paragraphs = []
    if paragraphs:
        sections.append(_parent(paragraphs, _SECTION_LEVEL))
    return _parent(sections, _ROOT_LEVEL)


def diff_trees(old: Node, new: Node) -> tuple[list[Span], list[Span]]:
    """Return the spans removed from ``old`` and added in ``new``, skipping subtrees with matching hashes."""
    left, right = [(0, old)], [(0, new)]
    for _ in range(_ROOT_LEVEL):
        left, right = _expand_children(
            _find_unmatched_nodes(left, right)
        ), _expand_children(_find_unmatched_nodes(right, left))
    return _merge_leaf_spans(_find_unmatched_nodes(left, right)), _merge_leaf_spans(
        _find_unmatched_nodes(right, left)
    )


def _parent(children: list[Node], level: int) -> Node:
    digest = xxh3_128_digest(b"".join([child.digest for child in children]), level)
    return Node(digest, sum([child.length for child in children]), children)


def _find_unmatched_nodes(
    nodes: list[tuple[int, Node]], other_nodes: list[tuple[int, Node]]
) -> Iterator[tuple[int, Node]]:
    digest_counts = Counter([node.digest for _, node in other_nodes])
    for start, node in nodes:
        if digest_counts.get(node.digest):
            digest_counts[node.digest] -= 1
        else:
            yield start, node


def _expand_children(nodes: Iterator[tuple[int, Node]]) -> list[tuple[int, Node]]:
    children = []
    for start, node in nodes:
        for child in node.children:
            children.append((start, child))
            start += child.length
    return children


def _merge_leaf_spans(leaves: Iterator[tuple[int, Node]]) -> list[Span]:
    spans = []
    for start, leaf in leaves:
        is_adjacent = spans and spans[-1][1] == start
        spans.append((spans.pop()[0] if is_adjacent else start, start + leaf.length))
    return spans


def _fingerprint_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
    for batch in tasks.rebatch_by_bytes(batches):
        fingerprints, sections = [], []
        for root in map(merkle_tree, batch["text"].to_pylist()):
            fingerprints.append(root.digest.hex())
            sections.append(
                [
                    (*section[:2], [paragraph[:2] for paragraph in section.children])
                    for section in root.children
                ]
            )
        yield batch["doc_id"], fingerprints, sections


def _compare_version_batches(
    kept: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tasks.Columns]:
    # Cache recent trees: in a revision history, one row's new version is the next row's base text.
    cached_merkle_tree = lru_cache(maxsize=4)(merkle_tree)
    for batch in tasks.rebatch_by_bytes(batches, str(kept)):
        results = []
        for texts in zip(*(column.to_pylist() for column in batch.columns[kept:])):
            base_tree, *version_trees = map(cached_merkle_tree, texts)
            results.append(
                (
                    base_tree.digest.hex(),
                    *(_compare_trees(base_tree, tree) for tree in version_trees),
                )
            )
        yield *batch.columns[:kept], *zip(*results)


def _compare_snapshot_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tasks.Columns]:
    for batch in filter(len, batches):
        results = []
        for row in tasks.iter_rows([batch]):
            change_type = (
                "created" if not row["old"] else "edited" if row["new"] else "deleted"
            )
            results.append(
                (
                    change_type,
                    *_compare_trees(
                        _deserialize_tree(row["old"]), _deserialize_tree(row["new"])
                    ),
                )
            )
        yield batch["doc_id"], *zip(*results)


def _deserialize_tree(serialized: dict | None) -> Node:
    """Rebuild a tree from its stored form. Sentences are not stored, so each paragraph serves as its own only leaf."""
    sections = []
    for section in serialized["sections"] if serialized else ():
        paragraphs = [
            Node(**paragraph, children=[Node(**paragraph)])
            for paragraph in section["paragraphs"]
        ]
        sections.append(Node(section["digest"], section["length"], paragraphs))
    return _parent(sections, _ROOT_LEVEL)


def _compare_trees(old: Node, new: Node) -> tuple:
    removed, added = diff_trees(old, new)
    changed_length = sum(stop - start for start, stop in removed + added)
    return (
        new.digest.hex(),
        1 - changed_length / max(old.length + new.length, 1),
        removed,
        added,
    )

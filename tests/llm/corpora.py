"""Small test corpora. All texts and labels are synthetic."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonemill.cluster import create_local_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "anchor block bucket content copies count epoch first_id group groups host label length lot name node number "
    "offset origin piece rank root row_no score size start target tie training wording"
).split()

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zé".split()
_WORDS = [
    a + b + c for a in ["", *_SYLLABLES] for b in ["", *_SYLLABLES] for c in _SYLLABLES
]


def prose(seed: int, num_words: int = 80) -> str:
    """Generate ``num_words`` synthetic words, split into sentences and paragraphs."""
    rng = random.Random(seed)
    words = [_WORDS[int(len(_WORDS) * rng.random() ** 3)] for _ in range(num_words)]
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 4, 1])[0] for word in words
    ).strip()


def tokenize_lowercase(text: str | None) -> list[str]:
    return re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )


def edge_case_documents() -> list[tuple]:
    """Return rows with nulls in every column, blank and very long texts, and duplicate texts, rows and IDs."""
    return [
        (900, None, "web"),
        (901, "", "web"),
        (902, " \t\r\n\x0b\x0c", None),
        (903, "one", "web"),
        (904, "ONE", "books"),
        (905, "ÉTÉ\xa0été   \U0001f600 中文 \x00 a\x1cb \x85", "books"),
        (906, prose(906, 30_000), "books"),
        (907, "x" * 20_000, "web"),
        (908, prose(908), "web"),
        (908, prose(908), "web"),
        (909, prose(1909), "web"),
        (909, prose(2909), None),
        (None, prose(910), "web"),
        (None, None, None),
        (-(2**63), "it's  <|endoftext|>  \n\n  spaced out ", "Web"),
        (2**63 - 1, prose(908), "éz"),
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a multi-partition documents DataFrame with extra columns that conflict with internal names."""
    return with_conflicting_columns(
        create_local_df(spark, rows, DOCUMENTS_SCHEMA).coalesce(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def write_corpus(output_dir: Path, rows: list[tuple], labels: list[tuple]) -> str:
    """Write the ``documents`` table (with conflicting columns) and the ``labels`` table (ID, quality, toxicity)."""
    ids, texts, sources = list(zip(*rows)) or [[]] * 3
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    columns |= {
        name: pa.array(sources, pa.string())
        for name in ["source", *CONFLICTING_COLUMNS]
    }
    pq.write_table(pa.table(columns), output_dir / "documents.parquet")
    schema = pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    )
    labels_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in labels], schema
    )
    pq.write_table(labels_table, output_dir / "labels.parquet")
    return str(output_dir)

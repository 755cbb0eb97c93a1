from itertools import accumulate
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import documents, edge_case_documents, prose
from tests.support import rows, session_settings
from tonemill.llm import tokenizing
from tonemill.llm.token_files import read_token_files, write_token_files
from tonemill.llm.tokenizing import Encoder, resolve_tokenizer_path

TEXT_FRAGMENTS = [
    *"  ab1.,×'!<\n\t\r\x00\x1c\x85\xa0 \u3000é中\U0001f600",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encoder(tokenizer_path) -> Encoder:
    return Encoder(Path(tokenizer_path).read_text())


def encode_texts(encoder: Encoder, texts: list) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(["cut off", *texts], pa.string())[1:], 7)
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, plain_ids, texts):
    assert encode_texts(encoder, texts) == [[*plain_ids(text), 7] for text in texts]


def test_word_cache_eviction_does_not_change_token_ids(encoder, plain_ids, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 500)
    assert all(
        encode_texts(encoder, [prose(seed)]) == [[*plain_ids(prose(seed)), 7]]
        for seed in range(5)
    )


def test_normalizing_tokenizer_falls_back_to_full_text_encoding():
    path = resolve_tokenizer_path("word_bpe_49k.json")
    text = "Mixed  CASE,\nand spaces"
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert encode_texts(Encoder(Path(path).read_text()), [text, None]) == [
        [*expected, 7],
        [7],
    ]


@pytest.mark.parametrize(("end_id", "id_type"), [(2, "<u2"), (70_000, "<u4")])
def test_token_files_contain_all_documents_in_order(
    spark, tmp_path, tokenizer_path, plain_ids, end_id, id_type
):
    corpus = edge_case_documents() + [
        (37 * n % 100, prose(n), "web") for n in range(100)
    ]
    manifest = write_token_files(
        documents(spark, corpus), str(tmp_path), tokenizer_path, end_id, shard_tokens=1
    )
    stored = read_token_files(spark, str(tmp_path)).orderBy("start").collect()

    assert [row.doc_id for row in stored] == sorted(
        (row[0] for row in corpus), key=lambda n: (n is None, n or 0)
    )
    expected = [(str(doc_id), [*plain_ids(text), end_id]) for doc_id, text, _ in corpus]
    assert sorted((str(row.doc_id), row.ids) for row in stored) == sorted(expected)
    assert [row.start for row in stored] == list(
        accumulate((len(row.ids) for row in stored[:-1]), initial=0)
    )
    assert all(
        (row.n_tokens, row.ids_crc32) == (len(row.ids), crc32(np.array(row.ids, "<u4")))
        for row in stored
    )

    shards = manifest.orderBy("base").collect()
    tokens = np.concatenate(
        [
            np.memmap(tmp_path / f"shards/{shard.name}.tokens", id_type, "r")
            for shard in shards
        ]
    )
    starts = [
        shard.base + np.fromfile(tmp_path / f"shards/{shard.name}.offsets", "<u8")[:-1]
        for shard in shards
    ]
    assert len(shards) > 1 and tokens.tolist() == [
        token for row in stored for token in row.ids
    ]
    assert np.concatenate(starts).tolist() == [row.start for row in stored]


def test_ignores_files_not_listed_in_manifest(spark, tmp_path, tokenizer_path):
    write_token_files(
        documents(spark, [(1, "left by an earlier attempt", None)]),
        str(tmp_path),
        tokenizer_path,
        2,
    )
    write_token_files(documents(spark, []), str(tmp_path), tokenizer_path, 2)
    assert rows(read_token_files(spark, str(tmp_path))) == []


def test_shard_writes_do_not_fall_back_from_default_file_system_to_local_disk(
    spark, tmp_path, tokenizer_path
):
    local_dir = tmp_path / "local"
    mount_dir = tmp_path / "mount"
    fs_conf = {
        "fs.defaultFS": "viewfs://corpus/",
        f"fs.viewfs.mounttable.corpus.link.{local_dir}": mount_dir.as_uri(),
    }
    # PyArrow cannot open this fake file system, so the job must fail.
    with session_settings(spark, fs_conf), pytest.raises(
        Exception, match="task_file_system"
    ):
        write_token_files(
            documents(spark, [(1, "some words", None)]),
            str(local_dir),
            tokenizer_path,
            2,
        )
    assert not local_dir.exists()


def test_detects_truncated_file(spark, tmp_path, tokenizer_path):
    write_token_files(
        documents(spark, [(1, "some words", None)]),
        tmp_path.as_uri(),
        tokenizer_path,
        2,
    )
    (tokens_path,) = tmp_path.glob("shards/*.tokens")
    # Truncate the shard to simulate corruption.
    tokens_path.write_bytes(tokens_path.read_bytes()[:2])
    with pytest.raises(Exception, match="sizes that the manifest states"):
        read_token_files(spark, str(tmp_path)).collect()


def test_trailing_whitespace_is_not_merged_with_next_text(encoder, plain_ids):
    texts = ["\n\n", "a  ", "b\n\n", "c"]
    assert encode_texts(encoder, texts) == [[*plain_ids(text), 7] for text in texts]

from tests.llm.corpora import write_corpus
from tests.support import rows, session_settings
from tonemill.cluster import OUTPUT_DIR
from tonemill.llm.__main__ import main
from tonemill.llm.token_files import read_token_files
from tonemill.sources.outputs import Table


def test_query_writes_result_and_token_files_to_output_dir(spark, tmp_path, plain_ids):
    input_dir = write_corpus(tmp_path, [(7, "some words", "web")], [])
    token_ids = [*plain_ids("some words"), 2]
    with session_settings(spark, {OUTPUT_DIR: ""}):
        main(["token_file_index", "--tables", input_dir, "--output", f"{tmp_path}/out"])
    assert rows(Table(spark, f"{tmp_path}/out/result").read().drop("ids_crc32")) == [
        (7, 0, len(token_ids))
    ]
    assert (
        read_token_files(spark, f"{tmp_path}/out/token_file_index").first().ids
        == token_ids
    )

"""``python -m tonemill.llm``: run one corpus query and write its result."""

import argparse
from collections.abc import Sequence

from tonemill.cluster import OUTPUT_DIR, session_builder
from tonemill.llm import queries
from tonemill.sources.outputs import Table

_QUERIES = (
    queries.page_texts,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.language_model_scores,
    queries.license_report,
    queries.collapsed_texts,
    queries.spelling_variants,
    queries.document_fingerprints,
    queries.near_duplicate_groups,
    queries.embedding_neighbours,
    queries.source_mix,
    queries.token_file_index,
    queries.packed_sequences,
    queries.packed_token_ids,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query, write the ``result`` table and any accompanying files, and print the first rows."""
    parser = argparse.ArgumentParser(
        prog="tonemill.llm", description="Prepare a corpus for language-model training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in _QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=query.__doc__)
        subparser.add_argument(
            "--tables",
            required=True,
            help="the folder with documents.parquet and the other tables",
        )
        subparser.add_argument(
            "--output", required=True, help="the folder for the result"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = session_builder().config(OUTPUT_DIR, args.output).getOrCreate()
    Table(spark, f"{args.output}/result").replace(args.query(spark, args.tables)).show(
        30, truncate=40
    )


if __name__ == "__main__":
    main()

"""Run one corpus query from the command line: ``python -m tabloom.llm QUERY INPUT OUTPUT``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from tabloom.llm import queries
from tabloom.session import build_session

QUERIES = (
    queries.packed_sequences,
    queries.secret_spans,
    queries.page_texts,
    queries.document_licenses,
    queries.document_fingerprints,
    queries.token_round_trip,
    queries.pseudonymous_documents,
    queries.near_duplicate_classes,
    queries.quality_sample,
    queries.quality_outliers,
    queries.benchmark_contamination,
    queries.spelling_variants,
    queries.conversation_trie,
)


def main(argv: Sequence[str] | None = None) -> None:
    queries_by_name = {query.__name__: query for query in QUERIES}
    queries_help = "\n".join(
        f"  {name:26}{query.__doc__}" for name, query in queries_by_name.items()
    )
    parser = argparse.ArgumentParser(
        prog="tabloom.llm",
        epilog=f"queries:\n{queries_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("query", choices=queries_by_name, metavar="QUERY")
    parser.add_argument("input", metavar="INPUT", help="the folder of corpus tables")
    parser.add_argument(
        "output", metavar="OUTPUT", help="a new folder for the result, as Parquet"
    )
    parser.add_argument(
        "--master", help="the Spark master, when not started by spark-submit"
    )
    args = parser.parse_args(argv)
    queries_by_name[args.query](build_session(args.master), args.input).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()

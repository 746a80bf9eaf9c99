"""CLI for running a corpus operator on a folder of tables or auditing the replicas of an archive."""

import argparse
from collections.abc import Sequence

from ordermart.llm import queries
from ordermart.llm.fixity import audit_folders
from ordermart.session import build_session

_QUERIES = (
    queries.page_main_text,
    queries.exact_duplicates,
    queries.repeated_passages,
    queries.similar_documents,
    queries.similar_embeddings,
    queries.quality_scores,
    queries.document_licenses,
    queries.source_mix,
    queries.packed_sequences,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and write its result to Parquet. Exit with an error if an audit finds mismatches."""
    parser = argparse.ArgumentParser(prog="ordermart.llm", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--save",
        required=True,
        metavar="FOLDER",
        help="new Parquet folder for the result",
    )
    for query in _QUERIES:
        query_parser = subparsers.add_parser(
            query.__name__,
            parents=[output_parser],
            help=query.__doc__.replace("%", "%%"),
        )
        query_parser.add_argument(
            "inputs", metavar="data_dir", help="folder of the corpus tables"
        )
        query_parser.set_defaults(run=query)
    audit_parser = subparsers.add_parser(
        "audit",
        parents=[output_parser],
        help="The records in which replicas of WARC files differ.",
    )
    audit_parser.add_argument(
        "inputs",
        nargs="+",
        metavar="replica",
        help="folder of a replica; the first wins a tie",
    )
    audit_parser.set_defaults(
        run=lambda spark, folders: audit_folders(
            spark, {folder: folder for folder in folders}
        )
    )

    args = parser.parse_args(argv)
    spark = build_session(args.master)
    args.run(spark, args.inputs).write.parquet(args.save)
    if args.command == "audit" and (
        mismatch_count := spark.read.parquet(args.save).count()
    ):
        raise SystemExit(
            f"The replicas differ in {mismatch_count} places; see {args.save}."
        )


if __name__ == "__main__":
    main()

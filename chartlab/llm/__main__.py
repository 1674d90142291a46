"""Run one corpus operator on a data directory and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from chartlab.llm import queries
from chartlab.session import job_session

COMMANDS = {
    "quality": queries.quality_classifier,
    "score": queries.lm_scoring,
    "dedup-lines": queries.line_dedup,
    "fingerprint": queries.document_fingerprints,
    "licenses": queries.license_scan,
    "urls": queries.url_filter,
    "dedup-texts": queries.minhash_near_dedup,
    "tokenize": queries.token_ids,
    "pack": queries.training_sequences,
    "dedup-embeddings": queries.embedding_near_dedup,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command named in `argv`; fail if the output directory already exists."""
    parser = argparse.ArgumentParser(prog="python -m chartlab.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, query in COMMANDS.items():
        subparser = subparsers.add_parser(name, help=query.__doc__.replace("%", "%%"))
        subparser.add_argument(
            "data", help="the folder with the tables, each as <table>.parquet"
        )
        subparser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    spark = job_session(args.command)
    COMMANDS[args.command](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()

"""Run one of the corpus queries on a data folder, and write its result as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Sequence

from rollbook.llm.queries import SAVED_QUERIES
from rollbook.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    queries = {query.__name__: query for query in SAVED_QUERIES}
    parser = ArgumentParser(
        "python -m rollbook.llm",
        description=__doc__,
        formatter_class=RawDescriptionHelpFormatter,
    )
    parser.epilog = "\n".join(
        f"{name:23}{query.__doc__}" for name, query in queries.items()
    )
    parser.add_argument(
        "name", choices=queries, metavar="NAME", help="one of the queries below"
    )
    parser.add_argument(
        "--data",
        required=True,
        help="a folder with documents.parquet, and labels.parquet if needed",
    )
    parser.add_argument("--output", required=True, help="a new folder for the result")
    args = parser.parse_args(argv)
    queries[args.name](build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()

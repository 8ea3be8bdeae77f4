"""Run a corpus query over a folder of Parquet tables, and write its result as Parquet."""

from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Sequence

from meterlake.llm import queries
from meterlake.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query specified on the command line."""
    queries_by_name = {query.__name__: query for query in queries.QUERIES}
    parser = ArgumentParser(
        prog="python -m meterlake.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name:25}{query.__doc__}" for name, query in queries_by_name.items()
        ),
        formatter_class=RawDescriptionHelpFormatter,
    )
    parser.add_argument("query", choices=queries_by_name, metavar="query")
    parser.add_argument("data_dir")
    parser.add_argument("output", help="a folder that does not exist yet")
    args = parser.parse_args(argv)
    queries_by_name[args.query](build_session(), args.data_dir).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()

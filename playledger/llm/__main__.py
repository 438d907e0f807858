"""Run one of the corpus queries: ``python -m playledger.llm <name> --tables <folder>``."""

import argparse

from playledger.llm.queries import BUILTIN_QUERIES
from playledger.session import build_session

parser = argparse.ArgumentParser(prog="playledger.llm")
subparsers = parser.add_subparsers(required=True, metavar="query")
for query in BUILTIN_QUERIES:
    command = subparsers.add_parser(
        query.__name__, help=query.__doc__.replace("%", "%%")
    )
    command.add_argument(
        "--tables", required=True, help="folder with a <table>.parquet for each"
    )
    command.add_argument(
        "--save-to", help="write the result to this new Parquet folder"
    )
    command.set_defaults(query=query)
arguments = parser.parse_args()
result = arguments.query(build_session(), arguments.tables)
if arguments.save_to:
    result.write.parquet(arguments.save_to)
else:
    result.show(truncate=60)

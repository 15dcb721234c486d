"""Run a corpus query from the command line: ``python -m gaugeline.llm <query> <data folder> <output folder>``."""

from __future__ import annotations

import argparse

from gaugeline.llm import queries
from gaugeline.queries.catalog import get_module_queries
from gaugeline.session import build_session


def main() -> None:
    available_queries = get_module_queries(queries)
    parser = argparse.ArgumentParser(
        prog="gaugeline.llm", description="Apply a corpus operator to a whole table."
    )
    parser.add_argument("query", choices=available_queries)
    parser.add_argument(
        "data_dir", help="the folder that holds documents.parquet and the other tables"
    )
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args()
    spark = build_session(f"gaugeline {args.query}")
    available_queries[args.query](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()

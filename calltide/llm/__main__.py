"""``python -m calltide.llm QUERY TABLES``: run one corpus query over a folder of tables."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from calltide.llm import queries
from calltide.session import build_session
from calltide.sources.console import print_rows

QUERIES = {
    name: query_fn
    for name, query_fn in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(query_fn).parameters) == ["spark", "data_dir"]
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser("python -m calltide.llm", description=queries.__doc__)
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument(
        "tables", help="folder that holds documents, labels and embeddings"
    )
    parser.add_argument(
        "--output", help="new folder for the result, which is otherwise printed"
    )
    parser.add_argument(
        "--master", help="where Spark runs, unless spark-submit says so"
    )
    args = parser.parse_args(argv)
    result_df = QUERIES[args.query](build_session(args.master), args.tables)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        print_rows(result_df)


if __name__ == "__main__":
    main()

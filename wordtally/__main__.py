"""Command line: ``python -m wordtally <job> <input folder> <output folder> [options]``."""

from __future__ import annotations

import argparse
import sys

from wordtally.plans.jobs import VIA_COUNTS, VIA_INDEX, run_top_words, run_word_count
from wordtally.session import get_session
from wordtally.sources.files import BASE_NAME, RELATIVE_PATH


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="wordtally")
    parser.add_argument("job", choices=["word-count", "top-words"])
    parser.add_argument("input")
    parser.add_argument("output")
    parser.add_argument("--overwrite", action="store_true")
    parser.add_argument("--single-file", action="store_true")
    parser.add_argument("--recursive", action="store_true")
    parser.add_argument("--full-path", action="store_true",
                        help="a document is a file's relative path, not its base name")
    parser.add_argument("-k", type=int, default=100)
    parser.add_argument("--via", choices=[VIA_INDEX, VIA_COUNTS])
    parser.add_argument("--table", help="where --via stores its intermediate table")
    parser.add_argument("--master")
    args = parser.parse_args(argv)
    spark = get_session(master=args.master)
    if args.job == "word-count":
        run_word_count(spark, args.input, args.output, args.overwrite, args.single_file,
                       args.recursive)
    else:
        run_top_words(spark, args.input, args.output, args.k, args.via, args.table,
                      args.overwrite, args.recursive,
                      RELATIVE_PATH if args.full_path else BASE_NAME)
    return 0


if __name__ == "__main__":
    sys.exit(main())

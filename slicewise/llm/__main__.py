"""Prepare text corpora for language models on Apache Spark."""

from slicewise.__main__ import command_parser, main
from slicewise.llm import commands

if __name__ == "__main__":
    main(parser=command_parser(commands, "slicewise.llm", __doc__))

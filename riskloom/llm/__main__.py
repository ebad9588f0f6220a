"""Runs a corpus job from the command line: `python -m riskloom.llm <job> ...`."""

from riskloom.cli import build_parser, main
from riskloom.llm.jobs import JOBS

if __name__ == "__main__":
    main(parser=build_parser(JOBS, "riskloom.llm"))

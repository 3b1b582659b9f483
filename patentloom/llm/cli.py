"""Command-line interface for the corpus operators: `python -m patentloom.llm`."""

from collections.abc import Sequence

from patentloom import cli
from patentloom.llm import commands, queries

OPTIONS = {
    "data_dir": {"help": "the folder of the corpus tables"},
    "input_dir": {"help": "the folder of the token files"},
    "output_dir": {
        "help": "a new folder for the token files; without one, this is a trial run"
    },
    "tokenizer_dir": {
        "help": "the folder of the tokenizer files; by default $TOKENIZER_DIR"
    },
}
PROGRAM = cli.Program(
    "patentloom.llm", "Training corpora on Spark.", (queries, commands), OPTIONS
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 on failure."""
    return cli.main(argv, PROGRAM)

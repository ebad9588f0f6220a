"""Read a tokenizer's JSON definition so that it can be shipped to the executors with the job."""

from __future__ import annotations

import os
from pathlib import Path

import pyarrow as pa
from tokenizers import Tokenizer

from riskloom.llm.kernels.chunks import split_chunks

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MAX_DEFINITION_BYTES = 64 << 20

# Synthetic text that covers every kind of chunk boundary.
PROBE_TEXT = "It's done.  Next,\n\nitem 12.\n (a, b) etc., x.y end. \n"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return str(Path(folder or os.environ[TOKENIZER_DIR_ENV_VAR], name))


def read_tokenizer_definition(path: str) -> str:
    """Read a tokenizer's JSON definition from a local path, with truncation and padding disabled.

    Texts are encoded chunk by chunk, so a tokenizer is rejected if its tokens can span chunk boundaries.
    """
    if Path(path).stat().st_size > MAX_DEFINITION_BYTES:
        raise ValueError(f"{path!r} is larger than {MAX_DEFINITION_BYTES:,} bytes")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    probe = (
        PROBE_TEXT
        + " a ".join(
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        + " z"
    )
    chunks = split_chunks(pa.array([probe]))[0].to_pylist()
    if tokenizer.pre_tokenizer is None or encode(probe) != [
        token for chunk in chunks for token in encode(chunk)
    ]:
        raise ValueError(
            f"The tokenizer {path!r} does not encode words independently of their neighbors"
        )
    return tokenizer.to_str()

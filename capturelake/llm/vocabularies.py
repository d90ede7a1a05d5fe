"""Locate and read public tokenizer files. They are read on the driver and shipped to executors with the tasks."""

import os
from base64 import b64decode
from pathlib import Path


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of ``name`` in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return Path(directory, name)


def read_token_bytes(path: str | Path) -> list[bytes]:
    """Read token bytes from a rank file, which has one base64-encoded token and its rank per line."""
    tokens = (
        b64decode(line.split()[0])
        for line in Path(path).read_bytes().splitlines()
        if line.strip()
    )
    return [token for token in tokens if token]

"""Tokenizer file loading. The driver reads and broadcasts the files, so executors need no copy."""

import base64
import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MAX_FILE_BYTES = 64 << 20


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise RuntimeError(
            f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}"
        )
    return os.path.join(folder, name)


def read_tokenizer_file(path: str) -> bytes:
    """Read a tokenizer file as bytes, raising ``ValueError`` if it is too large to broadcast."""
    if Path(path).stat().st_size > MAX_FILE_BYTES:
        raise ValueError(f"{path} is larger than {MAX_FILE_BYTES} bytes")
    return Path(path).read_bytes()


def read_tiktoken_ranks(path: str) -> dict[bytes, int]:
    """Parse a tiktoken rank file, where each line has a base64 token and its rank (token ID)."""
    lines = (
        line.split() for line in read_tokenizer_file(path).splitlines() if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}

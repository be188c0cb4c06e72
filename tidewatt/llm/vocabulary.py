"""Load vocabulary files for byte-level BPE tokenizers."""

import base64
import os
from pathlib import Path

# Pre-tokenization regex for byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {filename}.")
    return str(Path(directory, filename))


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a tiktoken file into a token-to-rank mapping. Ranks are also the token IDs."""
    entries = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in entries}

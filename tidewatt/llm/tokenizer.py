"""Wrapper for a Hugging Face byte-level BPE that exposes pre-tokenization and merging as separate steps."""

import codecs
import json
from pathlib import Path

from tokenizers import Tokenizer

from tidewatt.llm.chunks import is_plain_word

# Byte-level BPE maps printable bytes to themselves and all others to code points starting at U+0100.
_UNPRINTABLE = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_BYTE_ALPHABET = "".join(
    chr(0x100 + _UNPRINTABLE.index(b) if b in _UNPRINTABLE else b) for b in range(256)
)


def read_tokenizer_json(path: str) -> str:
    """Read a tokenizer's JSON config and disable truncation and padding.

    Raises ``ValueError`` if the tokenizer cannot encode each word independently.
    """
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    pre_tokenizer = config.get("pre_tokenizer") or {}
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or config.get("normalizer")
        or config["model"].get("dropout")
        or any(_is_context_dependent(token) for token in config.get("added_tokens", []))
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
    return json.dumps(
        config | {"truncation": None, "padding": None}, ensure_ascii=False
    )


def _is_context_dependent(token: dict) -> bool:
    return (
        len(token["content"].split()) > 1
        or token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
    )


class ChunkTokenizer:
    """Tokenizes short strings without the library's overhead of tracking offsets and masks."""

    def __init__(self, tokenizer_json: str) -> None:
        self.library = Tokenizer.from_str(tokenizer_json)
        self.merge = self.library.model.tokenize
        self.special_strings = [
            token.content for token in self.library.get_added_tokens_decoder().values()
        ]
        self._split = self.library.pre_tokenizer.pre_tokenize_str

    def pre_tokens(self, chunk: str) -> list[str] | None:
        """Return the pre-tokens to pass to ``merge``, or None if the chunk contains a special token."""
        for special_token in self.special_strings:
            if special_token in chunk:
                return None
        if is_plain_word(chunk):
            return [codecs.charmap_decode(chunk.encode(), "strict", _BYTE_ALPHABET)[0]]
        return [pre_token for pre_token, _ in self._split(chunk)]

    def encode(self, chunk: str) -> list[int]:
        pre_tokens = self.pre_tokens(chunk)
        if pre_tokens is None:
            return self.library.encode(chunk, add_special_tokens=False).ids
        return [token.id for pre_token in pre_tokens for token in self.merge(pre_token)]

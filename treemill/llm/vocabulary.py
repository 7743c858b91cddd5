"""Byte-level BPE vocabularies, read from a rank file or from a ``tokenizers`` JSON file."""

from __future__ import annotations

import base64
import json
import os
from dataclasses import dataclass
from itertools import count
from pathlib import Path

from tokenizers import Tokenizer, models, pre_tokenizers

# Bytes that byte-level BPE maps to the Latin-1 character with the same code point.
_PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}


def byte_table() -> list[str]:
    """Return the printable character that represents each byte in token strings."""
    fallback_codes = count(0x100)
    return [
        chr(byte if byte in _PRINTABLE_BYTES else next(fallback_codes))
        for byte in range(0x100)
    ]


@dataclass(frozen=True)
class Vocabulary:
    """A ``tokenizers`` definition without special tokens, and the bytes of each token id."""

    definition: str
    token_bytes: list[bytes | None]


def load_vocabulary(filename: str, folder: str | None = None) -> Vocabulary:
    """Read a ``.json`` or ``.tiktoken`` file from a local folder, by default ``$TOKENIZER_DIR``.

    Pre-tokenization uses the standard byte-level pattern: contractions, letters, digits, other
    symbols and whitespace. Special token strings are plain text, so documents cannot inject them.
    """
    path = Path(folder or os.environ["TOKENIZER_DIR"], filename)
    content = path.read_text(encoding="utf-8")
    return _from_json(content) if path.suffix == ".json" else _from_ranks(content)


def _from_json(content: str) -> Vocabulary:
    config = json.loads(content)
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_standard = pre_tokenizer.get("use_regex", True) and not pre_tokenizer.get(
        "add_prefix_space"
    )
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or not is_standard
        or config.get("normalizer")
    ):
        raise ValueError(
            "only byte-level BPE that leaves the text as it is can be decoded again"
        )
    token_to_id = {
        token["content"]: token["id"] for token in config["added_tokens"]
    } | model["vocab"]
    stripped_config = config | {"added_tokens": [], "truncation": None, "padding": None}
    return Vocabulary(json.dumps(stripped_config), _bytes_by_id(token_to_id))


def _from_ranks(content: str) -> Vocabulary:
    """Parse a rank file; each token pair that forms another token merges at that token's rank."""
    byte_to_char = byte_table()
    ranks = {
        "".join(byte_to_char[byte] for byte in base64.b64decode(token)): int(rank)
        for token, rank in map(str.split, content.splitlines())
    }
    merges = [
        (token[:split_at], token[split_at:])
        for token in sorted(ranks, key=ranks.get)
        for split_at in range(1, len(token))
        if token[:split_at] in ranks and token[split_at:] in ranks
    ]
    tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return Vocabulary(tokenizer.to_str(), _bytes_by_id(ranks))


def _bytes_by_id(token_to_id: dict[str, int]) -> list[bytes | None]:
    """Return each id's bytes; characters not in the byte table, as in special tokens, use UTF-8."""
    char_to_byte = {char: bytes([byte]) for byte, char in enumerate(byte_table())}
    token_bytes: list[bytes | None] = [None] * (max(token_to_id.values()) + 1)
    for token, token_id in token_to_id.items():
        token_bytes[token_id] = b"".join(
            [char_to_byte.get(char) or char.encode() for char in token]
        )
    return token_bytes

"""Tokenizer file lookup and the byte-to-Unicode mapping used by byte-level vocabularies."""

import os
from functools import cache
from pathlib import Path


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a file in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name


@cache
def _byte_to_char_map() -> dict[int, int]:
    """Map space and non-printable Latin-1 bytes to consecutive code points from 256. Other bytes are unchanged."""
    remapped_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    return {byte: 256 + index for index, byte in enumerate(remapped_bytes)}


@cache
def _char_to_byte_map() -> dict[int, int]:
    return {character: byte for byte, character in _byte_to_char_map().items()}


def token_to_unicode(token: bytes) -> str:
    """Convert a token's bytes to its Unicode representation in the vocabulary."""
    return token.decode("latin-1").translate(_byte_to_char_map())


def unspell(token: str) -> bytes:
    """Convert a vocabulary entry back to its raw bytes."""
    return token.translate(_char_to_byte_map()).encode("latin-1")

"""Read the vocabulary of byte-level tokenizer files."""

from __future__ import annotations

import json


def byte_alphabet() -> dict[str, int]:
    """The printable characters that stand for the 256 bytes in byte-level vocabulary files."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def read_vocabulary(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """The pieces of a byte-level tokenizer file with their ids, and its special tokens with theirs."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    special = {token["content"]: token["id"] for token in spec.get("added_tokens", [])}
    byte_of = byte_alphabet()
    pieces = {bytes(byte_of[c] for c in piece): number for piece, number in spec["model"]["vocab"].items()
              if piece not in special}
    return pieces, special

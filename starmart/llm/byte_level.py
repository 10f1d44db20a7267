"""Byte-level token ids of texts, by a vocabulary file of the tokenizers library."""

from __future__ import annotations

import json
import os

# Where the vocabulary splits texts before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_vocabulary(path: str | None = None) -> bytes:
    """Content of a vocabulary file; by default the byte-level one in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "rb") as file:
        return file.read()


def _bytes_of_letters() -> dict[str, int]:
    """The letter that stands for each byte in the file: itself if printable, else one from U+0100 on."""
    printable = [b for b in range(256) if 0x21 <= b <= 0x7E or (b > 0xA0 and b != 0xAD)]
    others = sorted(set(range(256)) - set(printable))
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


def byte_level_encoding(vocabulary: bytes, with_added: bool = True):
    """An encoder that gives the ids of the vocabulary file, added tokens such as an end mark included.

    It runs on tiktoken, which gives the same ids as the tokenizers library
    in about a quarter of the time. Encode with ``allowed_special="all"`` to
    read added tokens inside texts as the file's tokenizer does. Without
    ``with_added`` there are none, and ids end where those of merged bytes do.
    """
    import tiktoken

    content = json.loads(vocabulary)
    added = {token["content"]: token["id"] for token in content["added_tokens"]}
    letters = _bytes_of_letters()
    ranks = {
        bytes(letters[letter] for letter in token): rank
        for token, rank in content["model"]["vocab"].items()
        if token not in added
    }
    return tiktoken.Encoding("byte_level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=added if with_added else {})

"""Load public byte-level BPE vocabularies and find safe split points for their pre-tokenization pattern."""

import base64
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex

from skyledger.llm.workers import to_list_array, get_bytes_and_offsets

# Byte-level BPE pre-tokenization pattern. Each matched piece is encoded separately.
SPLIT_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Positions that are piece boundaries regardless of context: after a run of letters, digits or symbols.
# An apostrophe before a letter is excluded because it may start a contraction.
PIECE_END_PATTERN = regex.compile(
    r"(?<=\p{L})\P{L} | (?<=\p{N})\P{N} | (?<=[^\s\p{L}\p{N}])[\s\p{N}] | (?<=[^\s\p{L}\p{N}'])\p{L}",
    regex.VERBOSE,
)

# Positions that are inside a piece regardless of context. Splitting from one finds the same end boundary.
INSIDE_PIECE_PATTERN = regex.compile(
    r"(?<=\p{L}{3})\p{L} | (?<=\p{N})\p{N} | (?<=[^\s\p{L}\p{N}])[^\s\p{L}\p{N}]{2} | (?<=\s)\s{2}",
    regex.VERBOSE,
)

# Every UTF-8 whitespace character starts with one of these bytes.
WHITESPACE_LEAD_BYTE_MASK = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)


def split_into_words(texts: pa.Array) -> pa.ListArray:
    """Split texts, without copying, at the piece boundaries detectable from two adjacent bytes.

    Splits occur before a space that is not followed by whitespace, and between an ASCII letter and ASCII non-letter.
    """
    data, offsets = get_bytes_and_offsets(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    space_indices = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary[space_indices] = ~WHITESPACE_LEAD_BYTE_MASK[data[space_indices + 1]]
    is_letter = (data | 0x20) - ord("a") < 26
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return to_list_array(words, np.diff(np.searchsorted(boundaries, offsets)))


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file into a mapping from token to rank. The rank is also the token ID."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}

"""Tests for tokenizing batches of text into words."""

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm.words import Words


@pytest.mark.parametrize("beyond", [b"x", b" ", b"\x80"])
def test_tokenization_ignores_buffer_bytes_past_last_offset(beyond):
    offsets = np.array([0, 2, 2, 9], np.int32)
    data = b"\n\tb a b  " + beyond * 8
    words = Words.between_spaces(
        pa.StringArray.from_buffers(3, pa.py_buffer(offsets), pa.py_buffer(data))
    )
    assert (words.distinct.to_pylist(), words.place.tolist(), words.owner.tolist()) == (
        ["b", "a"],
        [0, 1, 0],
        [2] * 3,
    )

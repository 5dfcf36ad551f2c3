"""Dictionary-encode the words in a batch of texts so each distinct word is processed only once."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Words(NamedTuple):
    """The ``distinct`` words, with each occurrence's dictionary index (``place``) and text index (``owner``).

    Occurrences are stored in input order.
    """

    distinct: pa.Array
    place: np.ndarray
    owner: np.ndarray

    @classmethod
    def of(cls, word_lists: pa.ListArray) -> "Words":
        """Build from one word list per text, ignoring null lists and empty words."""
        words = word_lists.flatten()
        text_indices = pc.list_parent_indices(word_lists)
        is_non_empty = pc.not_equal(words, "")
        encoded = words.filter(is_non_empty).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            text_indices.filter(is_non_empty).to_numpy(),
        )

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Build by splitting texts on whitespace."""
        # Trim first: Arrow's splitter reads past the end of a string that has trailing whitespace.
        return cls.of(pc.utf8_split_whitespace(pc.utf8_trim_whitespace(texts)))

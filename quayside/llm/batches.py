"""Small slices of the batches that Spark hands to Python, so that memory stays low with long texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

ROWS = 400


def slices(batches: Iterator[pd.DataFrame], rows: int = ROWS) -> Iterator[pd.DataFrame]:
    for df in batches:
        for at in range(0, len(df), rows):
            yield df.iloc[at:at + rows].reset_index(drop=True)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash per word, the same on every machine."""
    flat = np.empty(len(words), dtype=object)
    flat[:] = words
    return pd.util.hash_array(flat, categorize=False)

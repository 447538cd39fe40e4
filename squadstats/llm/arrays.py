"""Arrow list columns as numpy arrays and back, without a Python object for each number."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa


def list_array(rows: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    """A list column with one array for each row."""
    stops = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(stops, pa.array(np.concatenate([*rows, []], dtype=kind.to_pandas_dtype(), casting="unsafe"), kind))


def list_rows(column: pa.ListArray) -> list[np.ndarray]:
    """The rows of a list column that has no nulls."""
    return np.split(column.flatten().to_numpy(), np.cumsum(column.value_lengths())[:-1]) if len(column) else []


def slices(sizes: list[int], most: int) -> list[slice]:
    """Neighbouring items in slices whose sizes add up to about ``most``; larger items stand alone or last."""
    parts = groupby(enumerate(accumulate(sizes)), key=lambda item: item[1] // most)
    places = [[place for place, _ in part] for _, part in parts]
    return [slice(part[0], part[-1] + 1) for part in places]


def text_slices(batches: Iterable[pa.Array], letters: int = 1_000_000) -> Iterator[list[str]]:
    """The texts of a column in lists of about so many characters, however many rows a batch has."""
    for batch in batches:
        texts = batch.to_pylist()
        for part in slices(list(map(len, texts)), letters):
            yield texts[part]

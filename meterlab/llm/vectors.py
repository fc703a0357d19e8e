"""Quantise embeddings to integer vectors and convert them to NumPy matrices."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, format_string, raise_error, transform, when

from meterlab.llm import arrays

MAX_LONG = 2**63 - 1


def quantize(vector: Column, scale: int = 64) -> Column:
    """Return ``floor(scale * x)`` for each component, or null for null and non-finite components.

    The job fails if a finite component overflows a long after scaling.
    """

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        overflow_error = raise_error(
            format_string(f"The component %s times {scale} is too large for a long.", x)
        )
        in_range = (scaled >= -(2.0**63)) & (scaled < 2.0**63)
        return when(in_range, floor(scaled)).when(F.abs(x) < math.inf, overflow_error)

    return transform(vector, quantize_component)


def to_padded_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert vectors to a matrix, truncating or zero-padding each to ``width`` components."""
    values, offsets = arrays.flatten_lists(vectors)
    lengths = np.minimum(np.diff(offsets), width)
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < lengths[:, None]] = values[
        arrays.concat_ranges(offsets[:-1], lengths)
    ]
    return matrix

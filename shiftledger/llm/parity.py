"""1,024-bit sketches that lower-bound the symmetric difference of two sets (Sandes et al., "Bitmap filter", 2020).

Each element flips one bit. Shared elements cancel out, so each bit in which two sketches differ
corresponds to a distinct element that is in only one of the sets. The bound is close up to about a hundred such
elements and saturates near five hundred, regardless of set size.

Sketches are compared as non-nullable long columns. With array access checks for each long, a join's
generated code exceeds the JVM's size limit for JIT compilation and runs interpreted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import bit_and, bit_or, bitwise_not, expr, get, zeroifnull

from shiftledger.llm.words import to_list_array, offsets_to_group_ids

_SKETCH_LONGS = 16


def parity_sketches(elements: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Compute a sketch, as a list of longs, for each set of 64-bit hashes delimited by `offsets`."""
    sketches = np.zeros((len(offsets) - 1) * _SKETCH_LONGS, np.int64)
    hashes = elements.view(np.int64)
    np.bitwise_xor.at(
        sketches,
        offsets_to_group_ids(offsets) * _SKETCH_LONGS + (hashes >> 6) % _SKETCH_LONGS,
        1 << (hashes & 63),
    )
    return to_list_array(sketches, np.arange(len(offsets)) * _SKETCH_LONGS)


def sketch_columns(sketch_col: str) -> list[Column]:
    """Expand a set's sketch into the columns that `difference_lower_bound` compares."""
    return [
        zeroifnull(get(sketch_col, n)).alias(f"bits_{n}") for n in range(_SKETCH_LONGS)
    ]


def shared_bit_aggregates(sketch_col: str) -> Iterator[Column]:
    """Yield aggregates for `group_difference_lower_bound`: the values and mask of the bits a group's sketches agree on."""
    for n in range(_SKETCH_LONGS):
        in_all, in_any = (
            zeroifnull(agg_fn(get(sketch_col, n))) for agg_fn in (bit_and, bit_or)
        )
        yield in_all.alias(f"bits_{n}")
        yield bitwise_not(in_all.bitwiseXOR(in_any)).alias(f"agreed_{n}")


def difference_lower_bound() -> Column:
    """Lower-bound the symmetric difference of two sets from their `sketch_columns`, the second's prefixed `other_`."""
    return _count_set_bits(f"bits_{n} ^ other_bits_{n}" for n in range(_SKETCH_LONGS))


def group_difference_lower_bound() -> Column:
    """Lower-bound the symmetric difference of any two sets from two groups, given their `shared_bit_aggregates`."""
    return _count_set_bits(
        f"(bits_{n} ^ other_bits_{n}) & agreed_{n} & other_agreed_{n}"
        for n in range(_SKETCH_LONGS)
    )


def _count_set_bits(expressions: Iterator[str]) -> Column:
    return expr(" + ".join(f"bit_count({bits})" for bits in expressions))

"""Sets of small integers stored as bitmasks.

``collect_set`` makes Spark sort a task's rows and fall out of whole-stage codegen. A fixed number
of 64-bit masks uses a regular hash aggregate, which is about three times as fast and keeps the
aggregation buffer a constant size even for hot keys.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

WORD_BITS = 64


def mask_column_names(n_slots: int) -> list[str]:
    """Return the bitmask column names for integers below ``n_slots``, lowest word first."""
    return [f"mask_{word}" for word in range(n_slots // WORD_BITS + 1)]


def collect_masks(slot_col: str, n_slots: int) -> list[Column]:
    """Return aggregates that collect the integers in ``slot_col`` into bitmasks, ignoring nulls."""
    return [
        expr(
            f"bit_or(if({slot_col} DIV {WORD_BITS} = {word}, shiftleft(1L, {slot_col}), 0L)) AS {name}"
        )
        for word, name in enumerate(mask_column_names(n_slots))
    ]

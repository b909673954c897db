"""Column functions on arrays of spans: structs with ``start`` and an exclusive ``end``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from panewise.llm.frames import evaluate_once


def remove_spans(data: Column, spans: Column) -> Column:
    """Remove byte spans from binary data. The spans must be sorted and non-overlapping."""
    gap_starts = F.array_prepend(spans["end"], 0)
    gap_ends = F.array_append(
        spans["start"].cast("array<long>"), F.octet_length(data).cast("long")
    )

    def concat_gaps(value: Column) -> Column:
        # concat_ws only accepts strings. These casts neither validate nor modify the bytes.
        gaps = F.zip_with(
            gap_starts, gap_ends, lambda a, b: F.substring(value, a + 1, b - a)
        )
        return F.concat_ws("", gaps.cast("array<string>")).cast("binary")

    return F.when(F.size(spans) > 0, evaluate_once(data, concat_gaps)).otherwise(data)

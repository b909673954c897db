"""Running aggregates over time, with hot keys split across tasks to avoid skew."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panewise.functions.columns import ColumnOrName, as_column
from panewise.functions.time import SECOND_MS, floor_to_window
from panewise.operators.skew import detect_hot_keys

# An aggregate that can also merge its own partial results: F.max, F.min or F.sum.
CombineFunction = Callable[[ColumnOrName], Column]

# Number of sub-slices for a time slice that is itself hot.
_SLICES_PER_BURST = 500


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    agg_func: CombineFunction,
    value_cols: Mapping[str, ColumnOrName],
    *,
    ties: Sequence[ColumnOrName] = (),
    include_current: bool = True,
    backwards: bool = False,
    slice_ms: int = 10 * SECOND_MS,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Add a running aggregate per key for each output name and input column in ``value_cols``.

    Rows are ordered by ``time_col`` (descending if ``backwards``), with ``ties`` as tie-breakers.

    A regular key uses one window partition. A hot key is split into time slices, each partially
    aggregated before the shuffle. A window over the slice aggregates computes each slice's prefix
    (the aggregate of all preceding slices), which is prepended to the slice's rows. A task thus
    sorts either one slice of a hot key or one row per slice. Bursts are split into finer slices.

    If ``df`` is expensive to compute, pass the ``keys`` and ``time_col`` columns of its source as
    ``probe`` to detect hot keys there instead.
    """
    direction = F.desc if backwards else F.asc
    probe = probe or df
    is_hot = detect_hot_keys(probe, keys)
    df = df.withColumns({name: as_column(value) for name, value in value_cols.items()})

    def build_running_aggs(
        partition_cols: Sequence[str], order: Sequence, inclusive: bool
    ) -> dict[str, Column]:
        window = Window.partitionBy(*partition_cols).orderBy(*order)
        window = window.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
        return {name: agg_func(name).over(window) for name in value_cols}

    if is_hot is None:
        return df.withColumns(
            build_running_aggs(keys, [direction(time_col), *ties], include_current)
        )

    slice_start = F.when(is_hot, floor_to_window(time_col, slice_ms))
    sliced_df = df.withColumn("_slice", slice_start)
    hot_slices = probe.filter(is_hot).withColumn("_slice", slice_start)
    if (
        keys
        and (is_burst := detect_hot_keys(hot_slices, [*keys, "_slice"])) is not None
    ):
        subslice_start = F.greatest(
            slice_start,
            floor_to_window(time_col, max(1, slice_ms // _SLICES_PER_BURST)),
        )
        sliced_df = sliced_df.withColumn(
            "_slice", F.when(is_hot & is_burst, subslice_start).otherwise(slice_start)
        )
    prefix_aggregates = (
        sliced_df.filter(is_hot)
        .groupBy(*keys, "_slice")
        .agg(*[agg_func(name).alias(name) for name in value_cols])
        .withColumns(build_running_aggs(keys, [direction("_slice")], inclusive=False))
        .dropna(how="all", subset=list(value_cols))
        .withColumn("_is_lead_in", F.lit(True))
    )
    order = [F.asc_nulls_last("_is_lead_in"), direction(time_col), *ties]
    return (
        sliced_df.unionByName(prefix_aggregates, allowMissingColumns=True)
        .withColumns(build_running_aggs([*keys, "_slice"], order, include_current))
        .filter("_is_lead_in IS NULL")
        .drop("_slice", "_is_lead_in")
    )

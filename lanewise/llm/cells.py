"""Cells: groups of rows that are compared within a single task.

Each member row has a ``cell`` and a ``side``. Either all members of a cell are on ``BOTH`` sides
and are compared with each other, or its ``LEFT`` members are compared with its ``RIGHT`` ones.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.llm.runtime import ship_package
from lanewise.operators.relational import with_group_aggregates

BOTH, LEFT, RIGHT = 0, 1, 2


def get_side_indices(side: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of a cell's left-side members and of its right-side members."""
    return np.flatnonzero(side != RIGHT), np.flatnonzero(side != LEFT)


def with_slice_counts(
    members: DataFrame, id_col: str, weight: Column, capacity: int
) -> DataFrame:
    """Add ``left_slices`` and ``right_slices``: each side's total weight divided by ``capacity``, rounded up.

    Cells with no pairs to compare are dropped.
    """
    side = F.col("side")
    aggregates = {
        "left_slices": F.ceil(F.sum(F.when(side != RIGHT, weight)) / capacity),
        "right_slices": F.ceil(F.sum(F.when(side != LEFT, weight)) / capacity),
        "n_members": F.count("*"),
    }
    has_pairs = "left_slices > 0 AND right_slices > 0 AND n_members > 1"
    return with_group_aggregates(members, ["cell"], id_col, aggregates, has_pairs).drop(
        "n_members"
    )


def tile(members: DataFrame, id_col: str) -> DataFrame:
    """Split each cell from ``with_slice_counts`` into tiles, one new cell per pair of slices.

    Each pair in the original cell is compared in exactly one tile. A cell within capacity yields a single tile.
    """
    side = F.col("side")
    own_slice = F.col("own")
    other_slice = F.col("other")
    n_own_slices = F.when(side == RIGHT, F.col("right_slices")).otherwise(
        F.col("left_slices")
    )
    n_other_slices = F.when(side == RIGHT, F.col("left_slices")).otherwise(
        F.col("right_slices")
    )
    slice_pairs = members.select(
        "*",
        F.pmod(F.xxhash64(id_col, "cell"), n_own_slices).alias("own"),
        F.explode(F.sequence(F.lit(0), n_other_slices - 1)).alias("other"),
    )
    new_side = (
        F.when((side != BOTH) | (own_slice == other_slice), side)
        .when(own_slice < other_slice, LEFT)
        .otherwise(RIGHT)
    )
    tile_id = F.when(
        new_side == RIGHT, F.concat_ws("x", other_slice, own_slice)
    ).otherwise(F.concat_ws("x", own_slice, other_slice))
    tiles = slice_pairs.withColumns(
        {"cell": F.concat_ws("#", "cell", tile_id), "side": new_side}
    )
    return tiles.drop("own", "other", "left_slices", "right_slices")


def for_each_cell(
    members: DataFrame, process: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``process`` to the members of each cell. The cells must be of bounded size."""
    ship_package(members.sparkSession)
    return members.groupBy("cell").applyInArrow(process, schema)

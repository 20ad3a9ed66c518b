"""Congestion zones: connected components of grid cells with mostly heavy traffic.

Components are labelled per tile and then merged hierarchically, with the tile size growing by a fixed
factor. Only the boundary cells of one level's tiles take part in the next, so the geometry bounds
every task's input, and the number of passes is independent of a zone's size or shape.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.functions.numbers import floor_div
from lanewise.functions.readings import (
    grid_cell,
    has,
    is_heavy_traffic,
    has_valid_coordinates,
)
from lanewise.operators.relational import salted_lookup_join, with_group_aggregates
from lanewise.schema import LABEL
from lanewise.workspace import materialize

# Cell IDs are row-major (row * stride + column), so they sort by latitude and then longitude.
_ROW_STRIDE = 1 << 32


def congestion_zones(
    readings: DataFrame, cells_per_degree: int = 200, tile: int = 256, growth: int = 20
) -> DataFrame:
    """Assign a zone to each cell where at least half of the labelled readings show heavy traffic.

    Cells are adjacent if they share an edge or a corner (8-connectivity). A zone is identified by
    the cell with the lowest ID.
    """
    row_offset = 90 * cells_per_degree
    column_offset = 180 * cells_per_degree
    row = F.col("cell_lat") + row_offset
    column = F.col("cell_lon") + column_offset
    cell_id = row.cast("bigint") * _ROW_STRIDE + column
    cells_df = materialize(
        readings.where(has(LABEL) & has_valid_coordinates())
        .withColumns(grid_cell(cells_per_degree))
        .groupBy("cell_lat", "cell_lon")
        .agg(
            F.count("*").alias("n_rows"), F.count_if(is_heavy_traffic()).alias("n_high")
        )
        .where("2 * n_high >= n_rows")
        .withColumns({"cell": cell_id, "zone": cell_id})
    )
    previous_tile_size = 1
    while previous_tile_size <= 2 * column_offset:
        cells_df = materialize(_merge_zones(cells_df, previous_tile_size, tile))
        previous_tile_size, tile = tile, tile * growth
    zone_row, zone_column = _decode_cell_id("zone")
    return with_group_aggregates(
        cells_df, ["zone"], "cell", {"zone_cells": F.count("*")}
    ).select(
        "cell_lat",
        "cell_lon",
        "n_rows",
        "n_high",
        (zone_row - row_offset).cast("int").alias("zone_lat"),
        (zone_column - column_offset).cast("int").alias("zone_lon"),
        "zone_cells",
    )


def _decode_cell_id(id_column: str) -> tuple[Column, Column]:
    return floor_div(id_column, _ROW_STRIDE), F.col(id_column) % _ROW_STRIDE


def _merge_zones(
    cells_df: DataFrame, previous_tile_size: int, tile_size: int
) -> DataFrame:
    """Merge adjacent zones within tiles of ``tile_size``, given zones already merged at ``previous_tile_size``."""
    forward_offsets = (1, _ROW_STRIDE - 1, _ROW_STRIDE, _ROW_STRIDE + 1)

    # A nested function is pickled by value, so executors do not need this package installed.
    def relabel_zones(boundary_pdf: pd.DataFrame) -> pd.DataFrame:
        zone_ids, zone_indices = np.unique(
            boundary_pdf["zone"].to_numpy(), return_inverse=True
        )
        cell_ids = pd.Index(boundary_pdf["cell"])
        neighbour_indices = np.concatenate(
            [cell_ids.get_indexer(cell_ids + offset) for offset in forward_offsets]
        )
        has_neighbour = neighbour_indices >= 0
        src = np.tile(zone_indices, len(forward_offsets))[has_neighbour]
        dst = zone_indices[neighbour_indices[has_neighbour]]
        root = np.arange(len(zone_ids))
        while (root[src] != root[dst]).any():
            endpoint_roots = root[src], root[dst]
            np.minimum.at(
                root, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots)
            )
            while (root != root[root]).any():
                root = root[root]
        mapping_pdf = pd.DataFrame({"zone": zone_ids, "joined": zone_ids[root]})
        return mapping_pdf[mapping_pdf["zone"] != mapping_pdf["joined"]]

    row, column = _decode_cell_id("cell")
    is_boundary = (row % previous_tile_size).isin(0, previous_tile_size - 1) | (
        column % previous_tile_size
    ).isin(0, previous_tile_size - 1)
    tile_id = floor_div(row, tile_size) * _ROW_STRIDE + floor_div(column, tile_size)
    boundary_df = cells_df.where(is_boundary).select(
        "cell", "zone", tile_id.alias("tile")
    )
    mapping_df = boundary_df.groupBy("tile").applyInPandas(
        relabel_zones, "zone bigint, joined bigint"
    )
    joined_df = salted_lookup_join(cells_df, mapping_df, ["zone"], "cell", "left")
    return joined_df.withColumn("zone", F.coalesce("joined", "zone")).drop("joined")

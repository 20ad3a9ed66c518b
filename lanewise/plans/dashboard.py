"""Build and write the dashboard datasets."""

import datetime
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanewise.execution import run_in_parallel
from lanewise.functions.numbers import replace_nan_with_null
from lanewise.operators import panels
from lanewise.schema import HEAVY_TRAFFIC
from lanewise.sources.parquet_table import ParquetTable, write_table

_SIZE_COLUMNS = {
    "vehicle_series": "n_points",
    "condition_distribution": "n_conditions",
    "locations_for_condition": "n_for_condition",
    "vehicle_series_in_range": "n_in_range",
    "locations_above_threshold": "n_above",
}


@dataclass(frozen=True)
class Filters:
    """Dashboard filter settings. A ``threshold`` of ``None`` uses the slider's default."""

    first_day: datetime.date
    last_day: datetime.date
    condition: str = HEAVY_TRAFFIC
    threshold: float | None = None

    @classmethod
    def month_to_date(cls, report_date: datetime.date) -> "Filters":
        """Return the dashboard's default filters, from the start of the month to ``report_date``."""
        return cls(report_date.replace(day=1), report_date)


def refresh_dashboard(
    serving_df: DataFrame, output_path: str, filters: Filters
) -> DataFrame:
    """Write one dataset per panel and return a single row of KPIs and dataset row counts.

    The serving table is snapshotted into the detail dataset, and the others are derived from it. This
    keeps panels consistent while the scoring job appends, and scans a source database only once.
    """
    detail_df = panels.prediction_detail(replace_nan_with_null(serving_df))
    snapshot_table = ParquetTable(f"{output_path}/prediction_detail", detail_df.schema)
    snapshot_table.replace(detail_df)
    snapshot_df = snapshot_table.scan(serving_df.sparkSession)
    threshold = filters.threshold
    if threshold is None:
        threshold = panels.prediction_range(snapshot_df).first()["default_threshold"]
    datasets = {
        "overview_kpis": panels.overview_kpis(snapshot_df),
        "filter_choices": panels.get_filter_options(snapshot_df),
        "vehicle_series": panels.vehicle_series(snapshot_df),
        "condition_distribution": panels.condition_distribution(snapshot_df),
        "locations_for_condition": panels.locations_for_condition(
            snapshot_df, filters.condition
        ),
        "vehicle_series_in_range": panels.vehicle_series_in_range(
            snapshot_df, filters.first_day, filters.last_day
        ),
        "locations_above_threshold": panels.locations_above_threshold(
            snapshot_df, threshold
        ),
    }
    write_jobs = [
        partial(write_table, df, f"{output_path}/{name}")
        for name, df in datasets.items()
    ]
    outputs = dict(zip(datasets, run_in_parallel(serving_df.sparkSession, write_jobs)))
    row_counts = (
        outputs[name].agg(F.count("*")).scalar().alias(column)
        for name, column in _SIZE_COLUMNS.items()
    )
    applied_threshold = F.lit(threshold).cast("double").alias("threshold")
    return outputs["overview_kpis"].select("*", applied_threshold, *row_counts)

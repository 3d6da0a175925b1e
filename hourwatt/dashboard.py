"""Metrics and chart data for the forecast dashboard."""

from pyspark.sql import DataFrame, SparkSession

from hourwatt.operators import evaluation
from hourwatt.sources.table import Table

# Size of the window of recent test rows: bounds, default (one week) and slider steps.
MIN_WINDOW, MAX_WINDOW = 24, 1000
DEFAULT_WINDOW = 168
WINDOW_CHOICES = range(MIN_WINDOW, MAX_WINDOW + 1, 24)

_COLUMNS = (
    "row_id",
    "subsystem_id",
    "ts",
    "split",
    "position",
    "series_rows",
    "target",
    "prediction",
)


class Dashboard:
    """Queries over the scored test rows of a store's latest run. Changing the window needs no reload or retraining."""

    def __init__(self, spark: SparkSession, store: str):
        self.table = Table(spark, f"{store}/test_forecasts")

    def publish(self, scored_df: DataFrame) -> None:
        """Overwrite the published test rows. Without a ``subsystem_id`` column they are treated as a single series."""
        self.table.overwrite(
            scored_df.select(*(name for name in _COLUMNS if name in scored_df.columns))
        )

    def forecasts(self) -> DataFrame:
        """Return all test rows with their target and floored prediction."""
        return self.table.read().drop("split", "position", "series_rows")

    def errors(self) -> DataFrame:
        """Return a single row with ``mae``, ``mse`` and ``rmse`` over all test rows."""
        return self.table.read().agg(*evaluation.error_metrics())

    def cards(self, window: int = DEFAULT_WINDOW) -> DataFrame:
        """Return labelled KPIs per series: MAE and RMSE over all test rows, mean forecast over the last ``window``."""
        scored_df = self.table.read()
        return evaluation.compute_kpis(
            scored_df, [validate_window(window)], _keys(scored_df)
        ).drop("window_rows")

    def chart(self, window: int = DEFAULT_WINDOW) -> DataFrame:
        """Return actual and forecast prices for the last ``window`` test rows of each series."""
        scored_df = self.table.read()
        return evaluation.get_actual_vs_forecast(
            scored_df, validate_window(window), _keys(scored_df)
        )


def _keys(scored_df: DataFrame) -> list[str]:
    return [name for name in scored_df.columns if name == "subsystem_id"]


def validate_window(window: int) -> int:
    """Return ``window`` unchanged, or raise ``ValueError`` if it is out of range."""
    if not MIN_WINDOW <= window <= MAX_WINDOW:
        raise ValueError(
            f"the window must be from {MIN_WINDOW} to {MAX_WINDOW} rows, not {window}"
        )
    return window

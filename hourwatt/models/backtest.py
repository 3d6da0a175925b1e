"""Time series backtesting: single-split evaluation, walk-forward validation and hyperparameter grid search."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from dataclasses import dataclass, replace
from itertools import product
from typing import Self

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from hourwatt.models.boosting import DistributedTrainingSet
from hourwatt.models.ensemble import (
    DEFAULT_SETTINGS,
    BoostedTrees,
    BoostingSettings,
    score,
)
from hourwatt.models.stored_rows import materialize_model_rows
from hourwatt.operators.evaluation import baseline_mae, error_metrics
from hourwatt.operators.features import (
    TEST,
    in_split,
    model_rows,
    split_counts,
    split_label,
)
from hourwatt.operators.groups import union_all
from hourwatt.operators.series import PER_SUBSYSTEM, SeriesSpec
from hourwatt.session import materialize_as_parquet, get_parallelism, create_local_df

_COUNTS_SCHEMA = "n_train bigint, n_validation bigint"
_LEARNING_CURVE_SCHEMA = f"round_no int, {_COUNTS_SCHEMA}, train_rmse double, validation_rmse double, is_best boolean"
_TRIALS_SCHEMA = (
    f"max_depth int, rate_percent int, {_COUNTS_SCHEMA}, best_round int, validation_rmse double, "
    "chosen boolean, test_rmse double"
)
_MAX_CONCURRENT_FITS = 6
# At this many rows per core a single fold saturates the cluster, so concurrent folds would only increase disk usage.
_BUSY_CORE_ROWS = 250_000


@dataclass(frozen=True)
class Backtest:
    """Materialized model rows with a ``split`` column, and one model across all series (None without training rows)."""

    rows: DataFrame
    model: BoostedTrees | None

    @classmethod
    def run(
        cls,
        panel: DataFrame,
        series: SeriesSpec = PER_SUBSYSTEM,
        settings: BoostingSettings = DEFAULT_SETTINGS,
        until: ExitStack | None = None,
        with_test_rows: bool = True,
    ) -> Self:
        """Build features from a panel, split each series by time, and train with early stopping.

        The rows stay materialized for the whole run, or until the ``until`` stack is closed. Test rows can be omitted
        if only the model is needed.
        """
        return cls.fit(
            materialize_model_rows(panel, series, until, with_test_rows), settings
        )

    @classmethod
    def fit(
        cls, rows: DataFrame, settings: BoostingSettings = DEFAULT_SETTINGS
    ) -> Self:
        """Train on model rows that are already split and materialized."""
        return cls(rows, DistributedTrainingSet(rows).last_fit(settings))

    def scored(self, *splits: str) -> DataFrame:
        """Score the rows in ``splits`` (default: test), adding ``raw_prediction`` and the floored ``prediction``."""
        return score(self.rows.filter(in_split(*splits or [TEST])), self.model)

    def errors(
        self, *keys: str, extra: Sequence[Column] = (), splits: Sequence[str] = (TEST,)
    ) -> DataFrame:
        """Compute row counts, test error metrics and the baseline MAE, grouped by ``keys``.

        ``extra`` aggregates may use the predictions for the rows in ``splits``. Other rows are not scored.
        """
        unscored_df = self.rows.filter(~in_split(*splits)) if self.model else self.rows
        grouped = union_all([self.scored(*splits), unscored_df]).groupBy(*keys)
        return grouped.agg(*split_counts(), *error_metrics(), baseline_mae(), *extra)

    def curve(self) -> DataFrame:
        """Return the learning curve: training and validation RMSE per round run. Empty without validation rows."""
        model = self.model
        errors = (
            enumerate(zip(model.train_rmse, model.validation_rmse)) if model else ()
        )
        rows = (
            (
                round_no,
                model.n_train,
                model.n_validation,
                *rmses,
                round_no == model.best_round,
            )
            for round_no, rmses in errors
        )
        return create_local_df(self.rows.sparkSession, rows, _LEARNING_CURVE_SCHEMA)


@dataclass(frozen=True)
class TuningResult:
    """Grid search results: all fitted ``models``, and the backtest of the ``best`` one by validation RMSE."""

    models: list[BoostedTrees]
    best: Backtest

    @classmethod
    def run(
        cls,
        panel: DataFrame,
        depths: Sequence[int],
        learning_rates: Sequence[float],
        settings: BoostingSettings = DEFAULT_SETTINGS,
    ) -> Self:
        """Fit every combination of depth and learning rate on the same encoded rows.

        Ties are broken by lower depth, then lower learning rate. Model selection needs both training and validation
        rows; if either split is empty, no model is fitted.
        """
        rows = materialize_model_rows(panel)
        training_set = DistributedTrainingSet(rows)
        combinations = (
            sorted(product(depths, learning_rates))
            if training_set.n_train and training_set.n_validation
            else []
        )
        grid = [
            replace(settings, max_depth=depth, learning_rate=rate)
            for depth, rate in combinations
        ]
        models = fit_concurrently(panel.sparkSession, training_set.fit, grid)
        return cls(
            models,
            Backtest(
                rows,
                min(models, key=lambda model: min(model.validation_rmse), default=None),
            ),
        )

    def trials(self) -> DataFrame:
        """Return one summary row per model. Only the best model is evaluated on the test split."""
        test_rmse = self.best.scored().agg(*error_metrics()).first().rmse

        def build_trial_row(model: BoostedTrees) -> tuple:
            hyperparams = model.settings.max_depth, round(
                100 * model.settings.learning_rate
            )
            metrics = (
                model.n_train,
                model.n_validation,
                model.best_round,
                min(model.validation_rmse),
            )
            is_best = model is self.best.model
            return *hyperparams, *metrics, is_best, test_rmse if is_best else None

        return create_local_df(
            self.best.rows.sparkSession,
            map(build_trial_row, self.models),
            _TRIALS_SCHEMA,
        )


def walk_forward(
    panel: DataFrame,
    settings: BoostingSettings = DEFAULT_SETTINGS,
    train_tenths: Sequence[int] = (6, 7, 8),
) -> DataFrame:
    """Run walk-forward validation and return pooled error metrics per ``fold``.

    For each n in ``train_tenths``, train on the first n tenths, validate on the next tenth and test on the one after.
    """
    features_df = materialize_as_parquet(model_rows(panel))

    def evaluate_fold(tenths: int) -> DataFrame:
        return Backtest.fit(
            features_df.withColumn("split", split_label(tenths)), settings
        ).errors()

    max_workers = (
        _MAX_CONCURRENT_FITS
        if features_df.count() < _BUSY_CORE_ROWS * get_parallelism(panel)
        else 1
    )
    fold_metrics = fit_concurrently(
        panel.sparkSession, evaluate_fold, train_tenths, max_workers
    )
    return union_all(
        metrics_df.select(lit(fold).alias("fold"), "*")
        for fold, metrics_df in enumerate(fold_metrics, 1)
    )


def fit_concurrently(
    spark: SparkSession,
    fit_func: Callable,
    arguments: Iterable,
    max_workers: int = _MAX_CONCURRENT_FITS,
) -> list:
    """Run fits in a thread pool, so that the cluster can work on one while another selects its tree splits."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(fit_func), argument)
            for argument in arguments
        ]
        return [future.result() for future in futures]

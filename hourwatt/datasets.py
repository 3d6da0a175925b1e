"""Definitions of the four source datasets, with their feed, file and field names."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

FIRST_YEAR = 2021
SUBSYSTEM_FIELD = "id_subsistema"

# The years whose files a job reads. None means 2021 through the current year.
Years = Collection[int] | None


@dataclass(frozen=True)
class Dataset:
    """Metadata for a published time series. Feed tables use the same field names in lower case."""

    name: str
    feed: str
    file_name: str
    time_fields: tuple[str, ...]
    value_field: str


# File and field names as defined by the publishers.
PRICE = Dataset(
    "price",
    "price_hourly",
    "pld_horario_{year}.csv",
    ("MES_REFERENCIA", "DIA", "HORA"),
    "PLD_HORA",
)
STORAGE = Dataset(
    "storage",
    "storage_daily",
    "EAR_DIARIO_SUBSISTEMA_{year}.csv",
    ("ear_data",),
    "ear_verif_subsistema_percentual",
)
INFLOW = Dataset(
    "inflow",
    "inflow_daily",
    "ENA_DIARIO_SUBSISTEMA_{year}.csv",
    ("ena_data",),
    "ena_armazenavel_regiao_percentualmlt",
)
LOAD = Dataset(
    "load",
    "load_hourly",
    "CURVA_CARGA_{year}.csv",
    ("din_instante",),
    "val_cargaenergiahomwmed",
)

DATASETS = {dataset.name: dataset for dataset in (PRICE, STORAGE, INFLOW, LOAD)}
DAILY_DATASETS = ("storage", "inflow")
# Datasets the grid operator serves online, in the order each year's files are downloaded.
REMOTE_DATASETS = ("storage", "inflow", "load")


def get_remote_dataset(name: str) -> Dataset:
    """Look up a remote dataset by name, raising ``ValueError`` if it is not in ``REMOTE_DATASETS``."""
    if name not in REMOTE_DATASETS:
        raise ValueError(
            f"unknown dataset {name!r}; choose one of {', '.join(REMOTE_DATASETS)}"
        )
    return DATASETS[name]


def years_through(run_year: int | None = None) -> range:
    """Return the years from 2021 through ``run_year``, which defaults to the current year."""
    return range(FIRST_YEAR, (run_year or date.today().year) + 1)


def resolve_years(years: Years) -> list[int]:
    """Return ``years`` in ascending order, defaulting to 2021 through the current year."""
    return sorted(years_through() if years is None else years)

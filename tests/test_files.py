"""Test CSV file sources: directories, downloads, loader tiers and resumable ingestion. All data is synthetic."""

import io
from urllib.error import HTTPError

import pytest
from hourwatt.datasets import DATASETS, years_through
from hourwatt.sources.table import Table
from tests.support import hour, to_sorted_tuples

FILE_CONTENTS = {
    "price": "MES_REFERENCIA;DIA;HORA;PLD_HORA\n202401;1;23;61,07\n202401;2;1;1.234,50\n202401;2;2;70,00\n"
    "202401;3;0;80,00\n202401;3;1;\n202401;3;2;oops\n202401;3;3;1;2\n",
    "storage": "regiao;ear_data;ear_verif_subsistema_percentual\nN;2024-01-02;50,5\nSE;2024-01-02;60,0\n"
    "N;2024-01-03;\nSE;2024-01-03;61,0\n",
    "inflow": "dia;regiao;valor\n2024-01-01;N;90.5\n2024-01-03;N;95.0\n",
    "load": "regiao;din_instante;val_cargaenergiahomwmed\nN;2024-01-01 23:00:00;100.0\nSE;2024-01-01 23:00:00;300.0\n"
    "N;2024-01-02 01:00:00;\nSE;2024-01-02 01:00:00;400.0\nN;2024-01-03 00:00:00;500.0\nN;2024-01-03 01:00:00;600.0\n",
}
# Leading nulls are preserved, load is averaged, and forward fill runs before filtering.
# The first reading takes precedence over the second, even when it is null.
EXPECTED_PANEL = [
    (hour(23), 61.07, None, 90.5, 200.0),
    (hour(25), 1234.5, 50.5, 90.5, 400.0),
    (hour(48), 80.0, 50.5, 95.0, 500.0),
]


def write_yearly_files(directory, year, datasets=DATASETS):
    directory.mkdir(exist_ok=True)
    for name in datasets:
        (directory / DATASETS[name].file_name.format(year=year)).write_text(
            FILE_CONTENTS[name].replace("2024", str(year))
        )


def collect_measures(panel_df):
    return to_sorted_tuples(panel_df, "ts", "price", "storage", "inflow", "demand")


def test_default_year_range_includes_run_year():
    assert list(years_through(2023)) == [2021, 2022, 2023]
    assert years_through()[-1] >= 2025


def make_fake_urlopen(bodies_by_url, supports_ranges):
    """Return a fake ``urlopen`` that serves ``bodies_by_url`` from memory. A body of None raises a timeout."""

    class FakeResponse(io.BytesIO):
        status, headers = 200, {}

    def fake_urlopen(request, timeout):
        if request.full_url not in bodies_by_url:
            raise HTTPError(request.full_url, 404, "not found", {}, None)
        if bodies_by_url[request.full_url] is None:
            raise TimeoutError
        start = int(
            request.headers.get("Range", "bytes=0-").removeprefix("bytes=").rstrip("-")
        )
        body = bodies_by_url[request.full_url].encode()[start:]
        response = FakeResponse(body.removesuffix(b"<lost>"))
        response.status = 206 if "Range" in request.headers else 200
        response.headers = {
            "Content-Length": len(body),
            "Accept-Ranges": "bytes" if supports_ranges else "none",
        }
        return response

    return fake_urlopen

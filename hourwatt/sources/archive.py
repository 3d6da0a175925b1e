"""Read yearly ``;``-delimited files, resolving columns against each file's own header.

Schemas change between years, and a single CSV scan over many files would bind their columns by position. An ``Archive``
therefore holds the raw lines of all files in one DataFrame, along with a small list of file metadata. Header-dependent
values are computed once per file and broadcast. The broadcast size is bounded by one file per dataset, origin and year.
"""

import csv
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    expr,
    length,
    lit,
    regexp_extract_all,
    size,
    split,
    substring,
    transform,
    trim,
    when,
)

from hourwatt.datasets import DATASETS, PRICE
from hourwatt.operators.groups import prevent_filter_pushdown
from hourwatt.session import create_local_df
from hourwatt.sources.inputs import read_input

LOCAL, REMOTE_ORIGIN = "local", "remote"
SEPARATOR = ";"
LINE_COLUMNS = ("file_id", "line_id", "dataset", "origin", "file_year")

_FILE_SCHEMA = "file_id bigint, dataset string, origin string, file_year int"
# Matches a cell and its trailing separator. A cell that is not properly quoted is captured as is.
_QUOTED_CELL_PATTERN = rf'("(?:[^"]++|"")*+"|[^{SEPARATOR}]*+){SEPARATOR}'


@dataclass(frozen=True)
class SourceFile:
    """Metadata for one yearly file. ``status`` is ``ok`` or the reason the fetch failed."""

    file_id: int
    dataset: str
    origin: str
    file_year: int
    file_name: str
    status: str
    header: str | None
    quoted: bool = False

    @property
    def readable(self) -> bool:
        return self.status == "ok" and self.header is not None

    @property
    def names(self) -> list[str]:
        if self.quoted and self.header:
            return next(csv.reader([self.header], delimiter=SEPARATOR))
        return self.header.split(SEPARATOR)

    def slots(self, column_names: Iterable[str]) -> list[int]:
        """Return each column's header index, or -1 if absent. Duplicate names resolve to the first occurrence."""
        return [
            self.names.index(name) if name in self.names else -1
            for name in column_names
        ]


@dataclass(frozen=True)
class Archive:
    """Yearly ``files`` and their ``lines`` (``file_id``, ``line_id``, ``line``). Unreadable files' lines are ignored."""

    files: tuple[SourceFile, ...]
    lines: DataFrame

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> Self:
        """Load an archive from the ``source_files`` and ``source_lines`` tables in ``data_dir``."""
        files = (
            SourceFile(*row)
            for row in read_input(spark, data_dir, "source_files").collect()
        )
        return cls(tuple(files), read_input(spark, data_dir, "source_lines"))

    @property
    def readable(self) -> list[SourceFile]:
        """The readable files, earliest year first."""
        return sorted(
            (file for file in self.files if file.readable),
            key=lambda file: (file.file_year, file.file_id),
        )

    def only(self, files: Iterable[SourceFile]) -> Self:
        """Return a copy of the archive restricted to ``files``."""
        return replace(self, files=tuple(files))

    def select(
        self,
        origin: str | None = None,
        datasets: Collection[str] | None = None,
        years: Collection[int] | None = None,
    ) -> Self:
        """Filter the archive by origin, datasets or years. ``years`` filters whole files, not individual rows."""
        return self.only(
            file
            for file in self.files
            if origin in (None, file.origin)
            and (datasets is None or file.dataset in datasets)
            and (years is None or file.file_year in years)
        )

    def plus(self, other: Self) -> Self:
        """Return the union of this archive and ``other``."""
        lines = (
            self.lines
            if other.lines is self.lines
            else self.lines.unionByName(other.lines)
        )
        return type(self)(self.files + other.files, lines)

    def names(self) -> list[str]:
        """Return the distinct column names in order of first appearance, earliest year first."""
        return list(
            dict.fromkeys(name for file in self.readable for name in file.names)
        )

    def fields(self, dataset: str, origin: str) -> tuple[tuple[str, ...], str]:
        """Resolve a dataset's time and value columns once across all its years.

        Price is resolved strictly by name. Other datasets fall back to the first column (time) or the last column
        (value) if the expected name is absent.
        """
        spec = DATASETS[dataset]
        if spec == PRICE:
            return spec.time_fields, spec.value_field
        names = self.select(origin, [dataset]).names()
        time_field = spec.time_fields[0] if spec.time_fields[0] in names else names[0]
        return (time_field,), (
            spec.value_field if spec.value_field in names else names[-1]
        )

    def per_file(
        self, schema: str, get_values: Callable[[SourceFile], Sequence]
    ) -> DataFrame:
        """Build one row per readable file: its identifying columns, then ``get_values(file)`` typed by ``schema``."""
        rows = (
            (file.file_id, file.dataset, file.origin, file.file_year, *get_values(file))
            for file in self.readable
        )
        return create_local_df(
            self.lines.sparkSession, rows, f"{_FILE_SCHEMA}, {schema}"
        )

    def split_lines(
        self, get_columns: Callable[[SourceFile], Sequence[str]] = lambda file: ()
    ) -> DataFrame:
        """Split each line into ``cells`` and classify its ``kind`` as ``blank``, ``header``, ``overlong`` or ``data``.

        ``get_columns`` returns the column names to look up in each file. Use ``get_cell`` to extract their values.
        """
        layouts = self.per_file(
            "header string, width int, slots array<int>",
            lambda file: (file.header, len(file.names), file.slots(get_columns(file))),
        )
        lines = self.lines.filter(
            col("file_id").isin([file.file_id for file in self.readable])
        )
        cells = split("line", SEPARATOR)
        if quoted_file_ids := [file.file_id for file in self.readable if file.quoted]:
            cells = when(
                col("file_id").isin(quoted_file_ids), _parse_quoted_cells(col("line"))
            ).otherwise(cells)
        split_df = lines.join(broadcast(layouts), "file_id").withColumn("cells", cells)
        kind = (
            when(trim("line") == "", "blank")
            .when(col("line") == col("header"), "header")
            .when(size("cells") > col("width"), "overlong")
            .otherwise("data")
        )
        return prevent_filter_pushdown(split_df, "cells").withColumn("kind", kind)

    def data_lines(
        self, get_columns: Callable[[SourceFile], Sequence[str]] = lambda file: ()
    ) -> DataFrame:
        """Return the data lines, including duplicates and lines with fewer cells than the header."""
        return self.split_lines(get_columns).filter(col("kind") == "data")

    def table(self, column_names: Sequence[str] | None = None) -> DataFrame:
        """Return the data lines as string columns matched by name. Defaults to all columns of all files."""
        column_names = self.names() if column_names is None else column_names
        columns = (
            get_cell(index).alias(name) for index, name in enumerate(column_names)
        )
        return self.data_lines(lambda file: column_names).select(
            "line_id", "file_year", *columns
        )

    def overlong_lines(self) -> DataFrame:
        """Return quarantine rows for lines with more cells than their header."""
        overlong_df = self.split_lines().filter(col("kind") == "overlong")
        return overlong_df.select(*LINE_COLUMNS, "line", col("kind").alias("reason"))


def _parse_quoted_cells(line: Column) -> Column:
    return coalesce(_split_fully_quoted_line(line), _split_line_by_regex(line))


def _split_fully_quoted_line(line: Column) -> Column:
    """Split a line using string replacement. Return null unless every cell is properly quoted and has no line breaks.

    CR and LF are used as placeholders for escaped quotes and cell delimiters, respectively.
    """
    quote = lit('"')
    quote_marker = lit("\r")
    delimiter = lit("\n")
    inner = F.replace(substring(line, 2, length(line) - 2), lit('""'), quote_marker)
    delimited = F.replace(inner, lit(f'"{SEPARATOR}"'), delimiter)
    can_split = line.like('"%"') & ~(
        line.contains(quote_marker)
        | line.contains(delimiter)
        | delimited.contains(quote)
    )
    return when(can_split, split(F.replace(delimited, quote_marker, quote), delimiter))


def _split_line_by_regex(line: Column) -> Column:
    def unquote(text: Column) -> Column:
        inner = F.replace(substring(text, 2, length(text) - 2), lit('""'), lit('"'))
        return when(text.like('"%"'), inner).otherwise(text)

    return transform(
        regexp_extract_all(concat(line, lit(SEPARATOR)), lit(_QUOTED_CELL_PATTERN)),
        unquote,
    )


def get_cell(index: int) -> Column:
    """Return the ``index``-th requested column as a string, or null if empty or missing from the line or header."""
    return expr(f"nullif(get(cells, get(slots, {index:d})), '')")

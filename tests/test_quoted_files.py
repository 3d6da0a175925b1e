"""Tests for splitting quoted CSV lines into fields."""

from itertools import product

from pyspark.sql.functions import col, lit
from hourwatt.session import create_local_df
from hourwatt.sources import archive


def test_replacement_based_split_matches_regex_split(spark):
    texts = (
        "".join(chars)
        for length in range(9)
        for chars in product('";é\r', repeat=length)
    )
    line = col("line")
    lines_df = create_local_df(
        spark, ([text] for text in [*texts, '"a\nb"', None]), "line string"
    )
    assert lines_df.filter(
        ~archive._parse_quoted_cells(line).eqNullSafe(
            archive._split_line_by_regex(line)
        )
    ).isEmpty()
    cells = archive._split_fully_quoted_line(lit('"7";"a;""b""";"1,5"'))
    assert spark.range(1).select(cells).first()[0] == ["7", 'a;"b"', "1,5"]

"""Column expressions that extract metadata from the names of delivered files."""

from pyspark.sql import Column
from pyspark.sql.functions import substring, when

from shotspark import league
from shotspark.functions.text import classify_text
from shotspark.functions.values import as_column


def parse_season_year(file_name: Column | str) -> Column:
    """Parse the season's end year, e.g. 2024 from ``2023-24_...``; null without such a prefix."""
    name = as_column(file_name)
    return when(
        name.rlike(r"\A[0-9]{4}-[0-9]{2}_"),
        substring(name, 6, 2).try_cast("bigint") + 2000,
    )


def season_type(file_name: Column | str) -> Column:
    """Classify the file name as ``Reg Season``, ``Playoffs`` or ``Unknown``."""
    return classify_text(file_name, league.SEASON_TYPE_MARKERS, league.UNKNOWN_SEASON)


def is_top_level_csv(relative_path: Column | str) -> Column:
    """Check that the path has no subfolder and ends in ``.csv`` (case-sensitive)."""
    path = as_column(relative_path)
    return path.endswith(".csv") & ~path.contains("/")

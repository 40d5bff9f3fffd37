"""Declared schemas of the input tables."""

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from shotspark import league

BIGINT = LongType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
DOUBLE = DoubleType()
DOUBLES = ArrayType(DOUBLE)
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampType()


def struct(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def columns_of_type(
    names: str | Iterable[str], data_type: DataType
) -> dict[str, DataType]:
    """Map each column name to ``data_type``, for unpacking into :func:`struct`."""
    return dict.fromkeys(names.split() if isinstance(names, str) else names, data_type)


SHOT_COUNTS = struct(
    **columns_of_type(league.ID_COLUMNS, BIGINT),
    **columns_of_type(league.COUNT_COLUMNS, BIGINT),
    **columns_of_type(league.LABEL_COLUMNS, STRING),
)

TABLES = {
    "shot_buckets": struct(
        row_id=BIGINT,
        source_file=STRING,
        received_at=TIMESTAMP,
        **{field.name: field.dataType for field in SHOT_COUNTS},
    ),
    "shot_files": struct(file_path=STRING, modified_at=TIMESTAMP, csv_text=STRING),
    "stat_files": struct(file_path=STRING, modified_at=TIMESTAMP, csv_text=STRING),
    "teams": struct(line_no=BIGINT, team_id=BIGINT, team_name=STRING),
    "players": struct(line_no=BIGINT, player_id=BIGINT, player_name=STRING),
    "player_files": struct(file_path=STRING, modified_at=TIMESTAMP, csv_bytes=BINARY),
    "player_pages": struct(
        fetch_id=BIGINT,
        player_id=BIGINT,
        fetched_at=TIMESTAMP,
        status=INT,
        failure=STRING,
        html=STRING,
    ),
    "player_seasons": struct(
        row_id=BIGINT,
        player=STRING,
        age=BIGINT,
        team=STRING,
        pos=STRING,
        g=BIGINT,
        gs=BIGINT,
        **columns_of_type(
            "mp fg fga fg_pct fg3 fg3a fg3_pct fg2 fg2a fg2_pct efg_pct", DOUBLE
        ),
        **columns_of_type("ft fta ft_pct orb drb trb ast stl blk tov pf pts", DOUBLE),
        awards=STRING,
        year=BIGINT,
        **columns_of_type("per_rating ts_pct fg3a_rate ft_rate", DOUBLE),
        **columns_of_type(
            "orb_pct drb_pct trb_pct ast_pct stl_pct blk_pct tov_pct usg_pct", DOUBLE
        ),
        **columns_of_type(
            "blank_1 blank_2 ows dws ws ws_per_48 blank_3 blank_4 obpm dbpm bpm vorp",
            DOUBLE,
        ),
    ),
    "season_averages": struct(
        row_id=BIGINT,
        games_played=BIGINT,
        season=BIGINT,
        mins=DOUBLE,
        player_id=BIGINT,
        **columns_of_type(
            "fgm fga fg3m fg3a ftm fta oreb dreb reb ast stl blk turnover pf pts",
            DOUBLE,
        ),
        **columns_of_type("fg_pct fg3_pct ft_pct", DOUBLE),
        player_name=STRING,
    ),
}

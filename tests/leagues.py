"""Builders for small test input tables. All names, pages and malformed files are synthetic."""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from shotspark import league, schemas

START_TIME = datetime(2024, 1, 7, 23, 30, tzinfo=UTC)
NAN, INF = float("nan"), float("inf")
NAME_CLASS = league.NAME_PARAGRAPH_CLASS
HEADER = ",".join(schemas.SHOT_COUNTS.names)

SOURCE_FILES = [
    *["2022-23_reg_a.csv", "2023-24_reg_a.csv"] * 4,
    *["2023-24_po_a.csv"] * 3,
    "2023-24_po_reg_a.csv",
    "2023-24_reg.csv",
    "2023-24_REG_a.csv",
    "1998-99_reg_a.csv",
    "export_reg_2023-24.csv",
    "٢٠٢٣-٢٤_po_a.csv",
]
PLAYER_NAMES = [
    "Ann Ode",
    "ann ode",
    " Bo Ré ",
    'Cy "C", Jr.',
    "Di\r\nDot",
    "",
    "NA",
    "Ann Ode",
    None,
]


def to_arrow_table(table_name, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schemas.TABLES[table_name]))


def write_league(folder, **tables):
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name in schemas.TABLES:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), Path(folder) / f"{name}.parquet"
        )
    return str(folder)


def read_rows(folder, table_name):
    return pq.read_table(Path(folder) / f"{table_name}.parquet").to_pylist()


def bucket(row_id, **overrides):
    """Build a valid shot count row that defaults to one missed close-range shot."""
    return {
        "row_id": row_id,
        "source_file": "2023-24_reg_a.csv",
        "received_at": START_TIME,
        **dict.fromkeys(league.ID_COLUMNS, 1),
        **dict.fromkeys(league.COUNT_COLUMNS, 0),
        "u10_ft_fg2a": 1,
        **{
            name: next(iter(valid_labels))
            for name, valid_labels in league.LABEL_VALUES.items()
        },
        **overrides,
    }


def make_csv_line(columns=schemas.SHOT_COUNTS.names, **overrides):
    values = bucket(0, **overrides)
    return ",".join(str(values.get(name, "x")) for name in columns)


def make_shot_file(path, *lines, hours=0, end="\n"):
    text = "".join(line + end for line in lines)
    return {
        "file_path": path,
        "modified_at": START_TIME + timedelta(hours=hours),
        "csv_text": text,
    }


def make_profile_page(*names):
    return (
        "<body>"
        + "".join(f'<p class="{NAME_CLASS}">{name}</p>' for name in names)
        + "</body>"
    )


def make_response(
    fetch_id, player_id, html=None, status=200, failure=None, minutes=None
):
    return {
        "fetch_id": fetch_id,
        "player_id": player_id,
        "fetched_at": START_TIME
        + timedelta(minutes=fetch_id if minutes is None else minutes),
        "status": None if failure else status,
        "failure": failure,
        "html": html,
    }


def _make_buckets(rng):
    def maybe_corrupt(value, *edge_cases):
        return rng.choice([None, *edge_cases]) if rng.random() < 0.08 else value

    rows = []
    for row_id in range(1, 601):
        labels = {
            name: maybe_corrupt(
                rng.choice(list(valid_labels)), "3", "", 'Off, "manual"', " 24-22"
            )
            for name, valid_labels in league.LABEL_VALUES.items()
        }
        row = bucket(
            row_id,
            source_file=rng.choice(SOURCE_FILES),
            received_at=START_TIME + timedelta(hours=rng.choice([0, 1, 200, -500_000])),
            team_id=maybe_corrupt(rng.randint(1, 5)),
            opponent_team_id=maybe_corrupt(rng.randint(1, 5)),
            player_id=maybe_corrupt(
                rng.choice([1] * 8 + list(range(2, 17))), -3, 2**62 + 1
            ),
            game_id=maybe_corrupt(rng.randint(1, 6)),
            period=maybe_corrupt(rng.randint(1, 5)),
            **{
                name: maybe_corrupt(rng.randint(0, 3), -2)
                for name in league.COUNT_COLUMNS
            },
            **labels,
        )
        rows.append(row)
    duplicates = [row | {"row_id": 1000 + i} for i, row in enumerate(rows[:40])]
    corrections = [
        row | {"row_id": -i, "fg3m": None} for i, row in enumerate(rows[20:60])
    ]
    large_bucket = bucket(2000, fg3m=3, fg3a=10_500, source_file="2023-24_po_a.csv")
    return [
        *rows,
        *duplicates,
        *corrections,
        large_bucket,
        bucket(2001, player_id=99, u10_ft_fg2a=0),
    ]


def _make_shot_files():
    reversed_columns = schemas.SHOT_COUNTS.names[::-1]
    drifted_columns = ["note", "Note", "a.b", *schemas.SHOT_COUNTS.names[1:-1]]
    numeric_cases = [
        "12.0",
        "-0",
        "007",
        '"NA"',
        "None",
        '""',
        str(2**63 - 1),
        str(2**63),
        "1.5",
        " 1",
    ]
    numeric_cases += ["+1", "٣"]
    return [
        make_shot_file(
            "2023-24_reg_1.csv",
            HEADER,
            *(make_csv_line(team_id=text) for text in numeric_cases),
        ),
        make_shot_file(
            "2023-24_reg_2.csv",
            "\ufeff",
            HEADER,
            "",
            make_csv_line(),
            HEADER,
            end="\r\n",
        ),
        make_shot_file(
            "2024-25_po_a+b (5%).csv",
            ",".join(reversed_columns),
            make_csv_line(reversed_columns, game_id=7),
        ),
        make_shot_file(
            "2024-25_po_c.csv",
            ",".join(drifted_columns),
            make_csv_line(drifted_columns, game_id=7),
            hours=-1,
        ),
        make_shot_file(
            "_x_reg_é:1.csv",
            HEADER,
            make_csv_line(game_id=""),
            make_csv_line() + ",1",
            "1,2",
            " ",
        ),
        make_shot_file(
            "cup.csv",
            HEADER,
            make_csv_line(game_id=2, shot_clock='" a,"" "', touch_time="\r"),
        ),
        make_shot_file(
            "2024-25_reg_3.csv",
            HEADER,
            *[make_csv_line(game_id=8, dribble_range=" ")] * 4_100,
        ),
        make_shot_file("2022-23_reg_header.csv", HEADER, end=""),
        make_shot_file("2022-23_reg_empty.csv"),
        make_shot_file(".bare_cr.csv", "game_id,fg3a\r\n9,1\r\n9,3\r", end=""),
        make_shot_file("old/2022-23_reg_1.csv", HEADER, make_csv_line()),
        make_shot_file("../2022-23_reg_1.csv", HEADER, make_csv_line()),
        make_shot_file("2022-23_reg_1.CSV", HEADER, make_csv_line()),
    ]


def _make_pages():
    valid_page = make_profile_page("Eve", "Fay")
    return [
        make_response(
            1, 9, make_profile_page(" Jo&nbsp;", "<b>O&amp;Neil</b>", "extra")
        ),
        *[make_response(2, 10, failure="read_timeout")] * 3,
        make_response(3, 10, failure="connection_error"),
        make_response(4, 10, valid_page),
        *(make_response(i, 11, valid_page, status=404) for i in (5, 6, 7)),
        make_response(8, 11, valid_page),
        make_response(9, 12, make_profile_page("Late", "Page"), minutes=500),
        make_response(10, 12, make_profile_page("", "Early")),
        make_response(11, 13, make_profile_page("Single")),
        *(make_response(i, 14, failure="read_timeout") for i in (12, 13, 14, 15)),
        make_response(17, 15, make_profile_page("Tie", "Higher"), minutes=0),
        make_response(16, 15, make_profile_page("Tie", "Lower"), minutes=0),
        make_response(18, 1, valid_page),
        make_response(19, 99, valid_page),
        make_response(20, -3, None),
        make_response(21, 2**62 + 1, valid_page),
    ]


def _make_statistics(rng, table_name, cluster_id):
    stat_columns = [
        field.name
        for field in schemas.TABLES[table_name]
        if field.dataType == schemas.DOUBLE
    ]
    row = {
        name: round(rng.gauss(3 + (cluster_id * i) % 5, 1), 2)
        for i, name in enumerate(stat_columns)
    }
    if rng.random() < 0.2:
        row[rng.choice(stat_columns)] = rng.choice([None, NAN, INF, -INF, -0.0])
    return row


def _make_player_seasons(rng):
    rows = [
        {
            **_make_statistics(rng, "player_seasons", row_id % 3),
            "row_id": row_id * 3 - 20,
            "player": rng.choice([*PLAYER_NAMES, *(f"Other {n}" for n in range(15))]),
            "age": 25,
            "team": rng.choice(["TOT", "", None]),
            "pos": rng.choice([*league.POSITIONS, "C-PF", "pg", "A`.", None]),
            "g": rng.choice([None, 40, *range(41, 60)]),
            "gs": rng.randint(0, 80),
            "year": rng.choice([2023, 2023, 2024, 2024, None]),
            "fg_pct": rng.choice([NAN, 0.4, 0.5]),
            "bpm": None,
        }
        for row_id in range(120)
    ]
    for row in rows:
        if (row["player"], row["year"]) == (" Bo Ré ", 2024):
            row["player"] = rng.choice(["BO RE*", "Bo  Re\u0301"])
    return rows + [row | {"row_id": 1000 + i} for i, row in enumerate(rows[:6] * 2)]


def _make_season_averages(rng):
    return [
        {
            **_make_statistics(rng, "season_averages", row_id % 8),
            "row_id": row_id,
            "games_played": rng.choice([None, *range(1, 30)]),
            "season": rng.choice([None, 2012, 2013, 2014, 2020, 2023]),
            "player_id": rng.choice([None, 1, 2]),
            "ft_pct": rng.choice([None, *[0.1] * 20]),
            "player_name": PLAYER_NAMES[row_id % len(PLAYER_NAMES)],
        }
        for row_id in range(150)
    ]


def make_edge_case_tables():
    """Build a small dataset with nulls, duplicates, ties, unusual strings and invalid values."""
    rng = random.Random(7)
    players = [
        *enumerate(PLAYER_NAMES, 1),
        (1, "Ann Later"),
        (9, "Too Late"),
        (None, "X"),
        (None, "Y"),
    ]
    teams = [
        (1, "Owls "),
        (2, None),
        (2, "Bats"),
        (3, "Elk, FC"),
        (1, "Owl"),
        (None, "Z"),
        (4, ""),
    ]
    player_files = {
        "b.csv": b'player_name,player_id\r\nLater,1\r\n"Ren\xe9, Jr.",2.0\r\nRepeat,2\r\nNo,NA\r\n',
        "B.txt": b"player_id,extra,player_name\n1,x,Jos\xe9\x85\n3,x,\n3,x,Second\n4,x\nfive,x,Y\n",
        "_old/.c": b"player_id\n3\n6\n",
    }
    return {
        "shot_buckets": _make_buckets(rng),
        "shot_files": _make_shot_files(),
        "teams": [
            {"line_no": n, "team_id": team_id, "team_name": name}
            for n, (team_id, name) in enumerate(teams)
        ][::-1],
        "players": [
            {"line_no": n, "player_id": player_id, "player_name": name}
            for n, (player_id, name) in enumerate(players)
        ][::-1],
        "player_files": [
            {"file_path": path, "modified_at": START_TIME, "csv_bytes": content}
            for path, content in player_files.items()
        ],
        "player_pages": _make_pages()[::-1],
        "player_seasons": _make_player_seasons(rng),
        "season_averages": _make_season_averages(rng),
    }


def make_planted_signal_tables():
    """Extend the edge-case dataset with many shots, where close and open ones are made more often."""
    tables = make_edge_case_tables()
    rng = random.Random(11)
    buckets = [row for row in tables["shot_buckets"] if row["row_id"] < 2000]
    for row_id in range(10_000, 16_000):
        labels = {
            name: rng.choice(list(valid_labels))
            for name, valid_labels in league.LABEL_VALUES.items()
        }
        shot_type = rng.choice(league.SHOT_TYPES)
        defender_distance_ft = league.LABEL_VALUES["close_def_dist"][
            labels["close_def_dist"]
        ]
        makes = rng.binomialvariate(
            3, 0.85 - 0.25 * shot_type.code + 0.03 * defender_distance_ft
        )
        counts = {"u10_ft_fg2a": 0, shot_type.attempts: 3, shot_type.makes: makes}
        metadata = {
            "source_file": rng.choice(SOURCE_FILES),
            "player_id": rng.randint(1, 9),
        }
        buckets.append(bucket(row_id, **metadata, **counts, **labels))
    return tables | {"shot_buckets": buckets}


def make_degenerate_tables():
    """Build a zero-variance dataset with one shot per season type and two identical seasons."""
    season = {
        "player": "Ann Ode",
        "pos": "PG",
        "g": 50,
        "year": 2024,
        "per_rating": 15.0,
    }
    averages = dict.fromkeys(schemas.TABLES["season_averages"].names[:-1], 2020)
    return {
        "shot_buckets": [bucket(1), bucket(2, source_file="2023-24_po_a.csv")],
        "shot_files": [make_shot_file("a.csv", "note", "NA")],
        "players": [{"line_no": 1, "player_id": 1, "player_name": "Ann Ode"}],
        "player_seasons": [season | {"row_id": 1}, season | {"row_id": 2}],
        "season_averages": [averages, averages | {"row_id": 1, "season": 2021}],
    }

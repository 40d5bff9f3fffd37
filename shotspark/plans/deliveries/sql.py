"""DuckDB reference queries that the tests use to verify this package's jobs."""

from shotspark import league
from shotspark.plans.shots.sql import (
    MERGED_COLUMNS,
    RAW_COLUMNS,
    season_columns,
    build_shot_ctes,
)

_INTEGERS = (*league.ID_COLUMNS, *league.COUNT_COLUMNS)
_DECLARED = (*_INTEGERS, *league.LABEL_COLUMNS)
_IS_READ = "ends_with(file_path, '.csv') AND NOT contains(file_path, '/')"


def _text(name: str) -> str:
    return f"cells[list_position(header, '{name}')]"


def _parse_integer(name: str) -> str:
    return (
        rf"TRY_CAST(regexp_extract({_text(name)}, '^(-?[0-9]+)(\.0)?$', 1) AS BIGINT)"
    )


_HAS_BAD_INTEGER = " OR ".join(
    f"({_text(name)} IS NOT NULL AND {_parse_integer(name)} IS NULL)"
    for name in _INTEGERS
)

PARSED = rf"""
    files AS (SELECT * FROM shot_files WHERE {_IS_READ}),
    raw_lines AS (
        SELECT file_path, unnest(lines) AS raw_line, generate_subscripts(lines, 1) AS line_no
        FROM (SELECT file_path, list_filter(
                  string_split_regex(regexp_replace(csv_text, '^\x{{FEFF}}', ''), '\r?\n'),
                  lambda line: line <> '') AS lines
              FROM files)),
    split_lines AS (
        SELECT *, list_transform(
            regexp_extract_all(',' || raw_line, ',("(?:[^"]|"")*"|[^,]*)', 1),
            lambda f: if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f)) AS fields
        FROM raw_lines),
    headers AS (SELECT file_path, fields AS header FROM split_lines WHERE line_no = 1),
    data_lines AS (
        SELECT *, len(fields) = len(header) AS fits, list_transform(
            fields,
            lambda f: if(f IN ('', 'NA', 'N/A', 'NaN', 'null', 'NULL', 'None'), NULL, f)) AS cells
        FROM split_lines JOIN headers USING (file_path) WHERE line_no > 1),
    header_columns AS (
        SELECT file_path, unnest(header) AS column_name,
               (generate_subscripts(header, 1) - 1)::INT AS column_index
        FROM headers),
    cell_values AS (
        SELECT file_path, unnest(cells) AS cell,
               (generate_subscripts(cells, 1) - 1)::INT AS column_index
        FROM data_lines WHERE fits),
    records AS (
        SELECT file_path, raw_line, header, cells,
               CASE WHEN NOT fits THEN 'field_count'
                    WHEN {_HAS_BAD_INTEGER} THEN 'bad_integer' END AS reason,
               {", ".join(f"{_parse_integer(name)} AS {name}" for name in _INTEGERS)},
               {", ".join(f"{_text(name)} AS {name}" for name in league.LABEL_COLUMNS)}
        FROM data_lines),
    accepted AS (
        SELECT file_path AS source_file, {RAW_COLUMNS} FROM records WHERE reason IS NULL)"""

SCAN_SHOT_FILES = (
    f"WITH {PARSED} SELECT source_file AS file_path, {RAW_COLUMNS} FROM accepted"
)

REJECTED_SHOT_LINES = f"""
WITH {PARSED} SELECT file_path, raw_line, reason FROM records WHERE reason IS NOT NULL"""

INFER_FILE_SCHEMAS = rf"""
WITH {PARSED}
SELECT file_path, column_index, column_name,
       CASE WHEN count(cell) = 0 THEN NULL
            WHEN bool_and(regexp_full_match(cell, '-?[0-9]{{1,18}}')) THEN 'bigint'
            WHEN bool_and(regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?')) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(cell) AS non_null
FROM header_columns LEFT JOIN cell_values USING (file_path, column_index) GROUP BY ALL"""

UNION_FILES_BY_NAME = f"""
WITH {PARSED}
SELECT column_name, count(DISTINCT file_path) AS files, count(cell) AS non_null,
       (SELECT count(*) FROM data_lines WHERE fits) - count(cell) AS null_rows
FROM header_columns LEFT JOIN cell_values USING (file_path, column_index) GROUP BY column_name"""

ROUTE_SOURCE_FILES = f"""
SELECT file_path, {_IS_READ} AS is_read, year, season_type,
       year || ' Quarter by Quarter ' || season_type || '.csv' AS quarter_output,
       year || ' Play by Play ' || season_type || '.csv' AS shot_output,
       'Merged_' || replace(nullif(season_type, 'Unknown'), ' ', '_') || '.csv' AS merged_output
FROM shot_files
LEFT JOIN (SELECT file_path, {season_columns("file_path")} FROM shot_files WHERE {_IS_READ})
USING (file_path)"""

CLEAN_RAW_FOLDER = f"""
WITH {PARSED}, {build_shot_ctes("accepted")}
SELECT {MERGED_COLUMNS} FROM shots WHERE season_type <> 'Unknown'"""

# The manifest of the published outputs, without their locations.
PUBLISHED_COUNTS = f"""
WITH {PARSED}, {build_shot_ctes("accepted")},
    fed AS (
        SELECT file_path AS source_file, year, season_type,
               unnest(['quarter', 'shot', 'merged']) AS kind,
               unnest([quarter_output, shot_output, merged_output]) AS output_name
        FROM ({ROUTE_SOURCE_FILES})),
    written AS (
        SELECT source_file, game_id, player, 1 AS one, 'quarter' AS kind FROM buckets
        UNION ALL SELECT source_file, game_id, player, 1, unnest(['shot', 'merged']) FROM shots)
SELECT output_name, kind, min(if(kind = 'merged', NULL, year)) AS year, season_type,
       count(DISTINCT source_file) AS source_files, count(one) AS row_count,
       count(DISTINCT game_id) AS games, count(one) - count(player) AS unnamed_rows
FROM fed LEFT JOIN written USING (source_file, kind) WHERE output_name IS NOT NULL GROUP BY ALL"""

CARRY_EXTRA_COLUMNS = f"""
WITH {PARSED},
    carried AS (
        SELECT file_path AS source_file, {RAW_COLUMNS}, header, cells, list_filter(
            range(1, len(header) + 1),
            lambda i: cells[i] IS NOT NULL AND header[i] NOT IN {_DECLARED}) AS extras
        FROM records WHERE reason IS NULL),
    {build_shot_ctes("carried")}
SELECT {MERGED_COLUMNS}, header[extra] AS column_name, cells[extra] AS extra_value
FROM (SELECT *, unnest(if(extras = [], [NULL], extras)) AS extra FROM shots)
WHERE season_type <> 'Unknown'"""

OVERWRITE_DELIVERED_SEASONS = f"""
WITH {PARSED},
    both_sides AS (
        SELECT {season_columns("source_file")}, source_file, {RAW_COLUMNS}, delivered
        FROM (SELECT *, false AS delivered FROM shot_buckets
              UNION ALL BY NAME SELECT *, true AS delivered FROM accepted))
SELECT * EXCLUDE (delivered) FROM both_sides
QUALIFY delivered = bool_or(delivered) OVER (PARTITION BY year, season_type)"""

UPSERT_DELIVERED_GAMES = f"""
WITH {PARSED},
    winning AS (
        SELECT accepted.* FROM accepted JOIN files ON source_file = file_path
        WHERE game_id IS NOT NULL
        QUALIFY rank() OVER (PARTITION BY game_id ORDER BY modified_at DESC, file_path DESC) = 1)
SELECT 'delivered' AS origin, source_file, {RAW_COLUMNS} FROM winning
UNION ALL
SELECT 'stored', source_file, {RAW_COLUMNS} FROM shot_buckets ANTI JOIN winning USING (game_id)"""

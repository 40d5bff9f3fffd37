"""DuckDB reference queries that compute this package's expected test results at shot level."""

from shotspark import league
from shotspark.plans.seasons.sql import ELIGIBLE_CTES

LABEL_COLUMNS_SQL = ", ".join(league.LABEL_COLUMNS)
COUNT_COLUMNS_SQL = ", ".join(league.COUNT_COLUMNS)
RAW_COLUMNS = ", ".join([*league.ID_COLUMNS, COUNT_COLUMNS_SQL, LABEL_COLUMNS_SQL])


def season_columns(file_name: str) -> str:
    """Build the select list that parses ``year`` and ``season_type`` from a file name."""
    return f"""
        CASE WHEN regexp_matches({file_name}, '^[0-9]{{4}}-[0-9]{{2}}_')
             THEN 2000 + TRY_CAST({file_name}[6:7] AS BIGINT) END AS year,
        CASE WHEN contains({file_name}, '_reg_') THEN 'Reg Season'
             WHEN contains({file_name}, '_po_') THEN 'Playoffs' ELSE 'Unknown' END AS season_type"""


def _label_code_case(column: str) -> str:
    mapping = league.LABEL_VALUES[column]
    when_clauses = " ".join(
        f"WHEN '{label}' THEN '{value:g}'" for label, value in mapping.items()
    )
    return f"CASE {column} {when_clauses} END"


def for_each_label(template: str) -> str:
    """Build a select list by formatting ``template`` with each label's ``{name}`` and ``{code}``."""
    return ", ".join(
        template.format(name=name, code=_label_code_case(name))
        for name in league.LABEL_COLUMNS
    )


def build_shot_ctes(source: str = "shot_buckets") -> str:
    """Build the shared CTEs.

    ``buckets`` adds seasons and names, ``pairs`` unpivots the counts by shot type, and ``shots``
    has one row per shot.
    """
    return f"""
    team_names AS (
        SELECT team_id, arg_min_null(team_name, line_no) AS name FROM teams GROUP BY ALL),
    player_names AS (
        SELECT player_id, arg_min_null(player_name, line_no) AS name FROM players GROUP BY ALL),
    buckets AS (
        SELECT b.*, {season_columns("source_file")},
               t.name AS team, o.name AS opponent, p.name AS player,
               {for_each_label("({code})::DOUBLE AS {name}_value")}
        FROM {source} b
        LEFT JOIN team_names t ON t.team_id = b.team_id
        LEFT JOIN team_names o ON o.team_id = b.opponent_team_id
        LEFT JOIN player_names p ON p.player_id = b.player_id),
    pairs AS (
        SELECT *, if(a > 0 AND m IS NOT NULL, greatest(m, 0), 0) AS made,
                  if(a > 0 AND m IS NOT NULL, greatest(a - m, 0), 0) AS missed
        FROM (SELECT *, 1 AS attempt_type, u10_ft_fg2m AS m, u10_ft_fg2a AS a FROM buckets
              UNION ALL SELECT *, 2, o10_ft_fg2m, o10_ft_fg2a FROM buckets
              UNION ALL SELECT *, 3, fg3m, fg3a FROM buckets)),
    shots AS (
        SELECT *, 'Make' AS result, 1 AS hit, if(attempt_type = 3, 3, 2) AS scored,
               unnest(range(1, made + 1)) AS shot_no FROM pairs
        UNION ALL SELECT *, 'Miss', 0, 0, unnest(range(1, missed + 1)) FROM pairs)"""


SHOT_CTES = build_shot_ctes()

MERGED_COLUMNS = f"""
    year, season_type, team, opponent, player, player_id, game_id, period AS quarter,
    {for_each_label("coalesce({code}, {name}) AS {name}")},
    attempt_type::VARCHAR AS attempt_type, result"""

MAKE_RATE_COLUMNS = (
    "count(*) AS shots, sum(hit)::BIGINT AS makes, avg(hit) AS make_rate"
)

QUARTER_TABLE = f"""
WITH {SHOT_CTES}
SELECT row_id, year, season_type, team, opponent, player, player_id, game_id, period AS quarter,
       {COUNT_COLUMNS_SQL}, {LABEL_COLUMNS_SQL}
FROM buckets"""

SHOT_LOG = f"""
WITH {SHOT_CTES}
SELECT row_id, year, season_type, team, opponent, player, player_id, game_id, period AS quarter,
       {LABEL_COLUMNS_SQL}, ['Under 10 ft 2 Pt', 'Over 10 ft 2 Pt', '3 Pt'][attempt_type] AS attempt_type,
       result, shot_no
FROM shots"""

MERGED_SHOTS = f"""
WITH {SHOT_CTES}
SELECT row_id, {MERGED_COLUMNS}, shot_no FROM shots WHERE season_type <> 'Unknown'"""

SHOT_SEQUENCE_NUMBERS = f"""
WITH {SHOT_CTES}
SELECT row_id, attempt_type, result, shot_no, season_type, game_id, period, player_id,
       row_number() OVER (
           PARTITION BY season_type
           ORDER BY game_id NULLS LAST, period NULLS LAST, player_id NULLS LAST,
                    attempt_type, hit DESC, row_id, shot_no) - 1 AS seq
FROM shots WHERE season_type <> 'Unknown'"""

FIRST_PLAYER_ROWS = """
SELECT line_no, player_id, player_name, count(*) OVER (PARTITION BY player_id) - 1 AS dropped_rows
FROM players QUALIFY line_no = min(line_no) OVER (PARTITION BY player_id)"""

LOOKUP_NAME_CONFLICTS = """
SELECT lookup, id, name, min(line_no) AS first_line_no, count(*) AS line_count,
       min(line_no) = min(min(line_no)) OVER (PARTITION BY lookup, id) AS is_used
FROM (SELECT 'teams' AS lookup, team_id AS id, team_name AS name, line_no FROM teams
      UNION ALL SELECT 'players', player_id, player_name, line_no FROM players)
WHERE id IS NOT NULL
GROUP BY lookup, id, name QUALIFY count(*) OVER (PARTITION BY lookup, id) > 1"""

UNMATCHED_LOOKUP_IDS = f"""
WITH {SHOT_CTES},
    unnamed AS (
        SELECT 'team' AS role, team_id AS id, team_id IN (SELECT team_id FROM teams) AS listed
        FROM buckets WHERE team IS NULL
        UNION ALL
        SELECT 'opponent', opponent_team_id, opponent_team_id IN (SELECT team_id FROM teams)
        FROM buckets WHERE opponent IS NULL
        UNION ALL
        SELECT 'player', player_id, player_id IN (SELECT player_id FROM players)
        FROM buckets WHERE player IS NULL)
SELECT role, id,
       CASE WHEN id IS NULL THEN 'null_id' WHEN listed THEN 'null_name' ELSE 'unlisted' END
           AS reason,
       count(*) AS bucket_rows
FROM unnamed GROUP BY ALL"""


def _validation_query(name: str, problem: str, condition: str) -> str:
    return f"""
    SELECT row_id, '{name}' AS column_name, '{problem}' AS problem, {name}::VARCHAR AS bad_value
    FROM shot_buckets WHERE {condition}"""


VALIDATE_SHOT_BUCKETS = " UNION ALL ".join(
    [
        *(
            _validation_query(name, "missing", f"{name} IS NULL")
            for name in RAW_COLUMNS.split(", ")
        ),
        *(
            _validation_query(name, "negative", f"{name} < 0")
            for name in league.COUNT_COLUMNS
        ),
        *(
            _validation_query(
                shot_type.makes,
                "makes_exceed_attempts",
                f"{shot_type.makes} > {shot_type.attempts}",
            )
            for shot_type in league.SHOT_TYPES
        ),
        *(
            _validation_query(
                name,
                "unknown_label",
                f"{name} IS NOT NULL AND {_label_code_case(name)} IS NULL",
            )
            for name in league.LABEL_COLUMNS
        ),
    ]
)

LABEL_RECODE_CENSUS = f"""
WITH {SHOT_CTES},
    labels AS (
        SELECT row_id, made + missed AS shots,
               unnest([{for_each_label("'{name}'")}]) AS column_name, unnest([{LABEL_COLUMNS_SQL}]) AS label,
               unnest([{for_each_label("{name}_value")}]) AS label_value
        FROM pairs)
SELECT column_name, label, label_value, count(DISTINCT row_id) AS bucket_rows,
       sum(shots)::BIGINT AS shots
FROM labels GROUP BY ALL"""

RECONCILE_SHOT_COUNTS = f"""
WITH {SHOT_CTES}
SELECT year, season_type, attempt_type,
       sum(coalesce(a, 0))::BIGINT AS declared_attempts,
       sum(coalesce(m, 0))::BIGINT AS declared_makes,
       sum(made + missed)::BIGINT AS shots, sum(made)::BIGINT AS makes,
       count(*) FILTER (made + missed <> coalesce(a, 0) OR made <> coalesce(m, 0))
           AS mismatched_rows
FROM pairs GROUP BY ALL"""

LATEST_BUCKET_ROWS = f"""
SELECT row_id, source_file, {RAW_COLUMNS}, count(*) OVER bucket AS versions,
       count(DISTINCT [{COUNT_COLUMNS_SQL}]::VARCHAR) OVER bucket > 1 AS corrected
FROM shot_buckets
WINDOW bucket AS (
    PARTITION BY game_id, player_id, period, {LABEL_COLUMNS_SQL},
                 if(game_id IS NULL OR player_id IS NULL OR period IS NULL, row_id, NULL))
QUALIFY row_number() OVER (bucket ORDER BY received_at DESC, row_id DESC) = 1"""

MAKE_RATE_BY_CONTEXT = f"""
WITH {SHOT_CTES}
SELECT season_type, attempt_type, {for_each_label("{name}_value AS {name}")}, {MAKE_RATE_COLUMNS}
FROM shots WHERE season_type <> 'Unknown' GROUP BY ALL"""

PLAYER_SHOT_PROFILES = f"""
WITH {SHOT_CTES}
SELECT year, player_id, player, count(*) AS shots,
       avg((attempt_type = 1)::INT) AS near_share, avg((attempt_type = 3)::INT) AS three_share,
       avg(scored) AS points_per_shot, {for_each_label("avg({name}_value) AS avg_{name}")}
FROM shots WHERE season_type = 'Reg Season' AND year IS NOT NULL AND player_id IS NOT NULL
GROUP BY ALL"""

OPPONENT_SHOTS_ALLOWED = f"""
WITH {SHOT_CTES},
    defences AS (
        SELECT year, opponent_team_id, opponent, count(*) AS shots, sum(scored)::BIGINT AS points,
               sum(scored) / count(*) AS points_per_shot,
               avg((close_def_dist_value IN (5, 7))::INT) AS open_share
        FROM shots
        WHERE season_type = 'Reg Season' AND year IS NOT NULL AND opponent_team_id IS NOT NULL
        GROUP BY ALL)
SELECT *, (rank() OVER (PARTITION BY year ORDER BY points_per_shot))::INT AS rank FROM defences"""

PLAYOFF_SHOOTING_CHANGE = f"""
WITH {SHOT_CTES},
    compared AS (
        SELECT year, player_id, attempt_type, player,
               count(*) FILTER (season_type = 'Reg Season') AS regular_shots,
               count(*) FILTER (season_type = 'Playoffs') AS playoff_shots,
               avg(hit) FILTER (season_type = 'Reg Season') AS regular_rate,
               avg(hit) FILTER (season_type = 'Playoffs') AS playoff_rate
        FROM shots WHERE year IS NOT NULL AND player_id IS NOT NULL GROUP BY ALL)
SELECT *, playoff_rate - regular_rate AS rate_change FROM compared WHERE playoff_shots > 0"""

POSITIONED_CTES = f"""
    {SHOT_CTES}, {ELIGIBLE_CTES},
    positioned AS (
        SELECT s.*, e.row_id AS season_row_id, e.pos
        FROM shots s LEFT JOIN eligible e USING (year, player)
        WHERE season_type = 'Reg Season')"""

SHOTS_WITH_POSITIONS = f"""
WITH {POSITIONED_CTES}
SELECT row_id, attempt_type, result, shot_no, year, player, season_row_id, pos FROM positioned"""

POSITION_MATCH_AUDIT = f"""
WITH {POSITIONED_CTES},
    shooters AS (
        SELECT year, player, count(*) AS shots, count(DISTINCT player_id) AS player_ids
        FROM shots WHERE season_type = 'Reg Season' AND year IS NOT NULL AND player IS NOT NULL
        GROUP BY ALL),
    audited AS (
        SELECT s.*, count(p.row_id) AS season_rows, count(e.row_id) AS eligible_rows
        FROM shooters s
        LEFT JOIN player_seasons p ON p.year = s.year AND p.player = s.player
        LEFT JOIN eligible e ON e.row_id = p.row_id
        GROUP BY ALL)
SELECT *, CASE WHEN season_rows = 0 THEN 'no_season_row' WHEN eligible_rows = 0 THEN 'not_eligible'
               WHEN eligible_rows = 1 THEN 'matched' ELSE 'multiplied' END AS verdict
FROM audited"""

RESPELLED_SEASON_NAMES = rf"""
WITH {SHOT_CTES},
    spelled AS (
        SELECT *, lower(strip_accents(regexp_replace(player, '[\s\pZ*]', '', 'g'))) AS loose
        FROM (SELECT year, player, count(*) AS shots FROM shots
              ANTI JOIN player_seasons USING (year, player)
              WHERE season_type = 'Reg Season' GROUP BY ALL
              UNION SELECT year, player, NULL FROM player_seasons))
SELECT year, lost.player, lost.shots, min(listed.player) AS listed_as, count(*) AS spellings
FROM spelled lost JOIN spelled listed USING (year, loose)
WHERE lost.shots IS NOT NULL AND listed.shots IS NULL GROUP BY ALL"""

POSITION_SHOT_MIX = f"""
WITH {POSITIONED_CTES},
    mix AS (
        SELECT year, if(pos IN ('PG', 'SG', 'SF', 'PF'), pos, 'C') AS pos_group, attempt_type,
               {MAKE_RATE_COLUMNS}
        FROM positioned WHERE pos IS NOT NULL GROUP BY ALL)
SELECT *, shots / sum(shots) OVER (PARTITION BY year, pos_group) AS shot_share FROM mix"""


def _normalize_name(name: str) -> str:
    return rf"nullif(lower(strip_accents(regexp_replace({name}, '[\s\pZ*]', '', 'g'))), '')"


LINK_SEASON_PLAYER_IDS = f"""
WITH {SHOT_CTES},
    matches AS (
        SELECT s.row_id, s.player, s.year,
               list_distinct(list(a.player_id)) AS ids,
               list_distinct(list(if(a.games_played = s.g, a.player_id, NULL))) AS same_games
        FROM player_seasons s LEFT JOIN season_averages a
          ON a.season = s.year - 1 AND {_normalize_name("a.player_name")} = {_normalize_name("s.player")}
        GROUP BY ALL),
    links AS (
        SELECT row_id, player, year, len(ids) AS candidates,
               CASE WHEN len(ids) = 1 THEN ids[1]
                    WHEN len(same_games) = 1 THEN same_games[1] END AS player_id
        FROM matches),
    taken AS (
        SELECT year, player AS name, player_id AS shooter, count(*) AS n
        FROM shots WHERE season_type = 'Reg Season' GROUP BY ALL)
SELECT row_id, player, year, candidates, player_id,
       sum(if(name = player, n, 0))::BIGINT AS name_shots,
       sum(if(name = player AND shooter <> player_id, n, 0))
           FILTER (player_id IS NOT NULL)::BIGINT AS wrong_shots,
       sum(if(shooter = player_id AND (name = player) IS NOT TRUE, n, 0))
           FILTER (player_id IS NOT NULL)::BIGINT AS missed_shots
FROM links LEFT JOIN taken USING (year) GROUP BY ALL"""

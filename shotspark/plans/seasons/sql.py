"""DuckDB reference queries that give the exact expected results of this package's jobs in tests."""

from collections.abc import Sequence

from shotspark import league, schemas

_SEASONS_SCHEMA = schemas.TABLES["player_seasons"]
_AVERAGES_SCHEMA = schemas.TABLES["season_averages"]
_RECENT_AVERAGES = "(SELECT * FROM season_averages WHERE season >= 2013)"


def _finite_or_null(name: str) -> str:
    return f"if(isfinite({name}::DOUBLE), {name}::DOUBLE, NULL)"


def unpivot_features(features: Sequence[str]) -> str:
    """Build SQL that unpivots ``player_seasons`` to (row_id, feature, x), with null for missing values.

    Each feature gets an extra row with a null id and value so it appears even if the table is empty.
    """
    return f"""
        SELECT row_id, unnest({list(features)}) AS feature,
               unnest([{", ".join(map(_finite_or_null, features))}]) AS x
        FROM player_seasons
        UNION ALL SELECT NULL, unnest({list(features)}), NULL"""


ELIGIBLE_CTES = f"""
    candidates AS ({unpivot_features(league.CANDIDATE_FEATURES)}),
    kept AS (SELECT feature FROM candidates GROUP BY feature HAVING var_pop(x) > 0.1),
    kept_values AS (SELECT * FROM candidates JOIN kept USING (feature)),
    complete AS (
        SELECT * FROM player_seasons
        ANTI JOIN (SELECT row_id FROM kept_values WHERE x IS NULL) USING (row_id)),
    regulars AS (SELECT * FROM complete WHERE g > 40),
    eligible AS (SELECT * FROM regulars WHERE ({_finite_or_null("dws")} < 0) IS NOT TRUE),
    scaled AS (
        SELECT row_id, feature, x AS raw_value,
               if(min(x) OVER f = max(x) OVER f, 0, (x - avg(x) OVER f) / stddev_pop(x) OVER f) AS z
        FROM kept_values SEMI JOIN eligible USING (row_id)
        WINDOW f AS (PARTITION BY feature))"""

VARIANCE_SELECTION = f"""
WITH {ELIGIBLE_CTES}
SELECT feature, count(x) AS n, var_pop(x) AS variance, (var_pop(x) > 0.1) IS TRUE AS kept
FROM candidates GROUP BY feature"""

ELIGIBLE_PLAYER_SEASONS = f"""
WITH {ELIGIBLE_CTES} SELECT row_id, player, year, team, pos, g, dws FROM eligible"""

ELIGIBILITY_FUNNEL = f"""
WITH {ELIGIBLE_CTES}
SELECT *, if(step = 1, 32, (SELECT count(*) FROM kept))::INT AS feature_count
FROM (SELECT 1 AS step, 'candidates' AS stage, count(*) AS row_count FROM player_seasons
      UNION ALL SELECT 2, 'variance', count(*) FROM player_seasons
      UNION ALL SELECT 3, 'complete', count(*) FROM complete
      UNION ALL SELECT 4, 'games', count(*) FROM regulars
      UNION ALL SELECT 5, 'dws', count(*) FROM eligible)"""

PREVIEW_ELIGIBLE_SEASONS = f"""
WITH {ELIGIBLE_CTES}
SELECT row_number() OVER (ORDER BY row_id) - 1 AS row_index, row_id, player, year, team, pos, g
FROM eligible QUALIFY row_index < 5 OR row_index >= count(*) OVER () - 5"""

STANDARDIZED_FEATURES = f"WITH {ELIGIBLE_CTES} SELECT * FROM scaled"

NEGATIVE_FEATURE_COLUMNS = f"""
WITH {ELIGIBLE_CTES}
SELECT feature, count(*) AS negative_rows, min(x) AS min_value
FROM kept_values SEMI JOIN regulars USING (row_id) WHERE x < 0 GROUP BY feature"""

PER_RATING_HISTOGRAM = f"""
WITH {ELIGIBLE_CTES},
    ratings AS (
        SELECT x, min(x) OVER () - if(min(x) OVER () = max(x) OVER (), 0.5, 0) AS lo,
                  max(x) OVER () + if(min(x) OVER () = max(x) OVER (), 0.5, 0) AS hi
        FROM (SELECT per_rating AS x FROM eligible WHERE isfinite(per_rating))),
    bins AS (SELECT *, unnest(range(82))::INT AS bin FROM (SELECT DISTINCT lo, hi FROM ratings)),
    placed AS (SELECT x, least(floor(82 * (x - lo) / (hi - lo)), 81)::INT AS bin FROM ratings)
SELECT bin, lo + bin * (hi - lo) / 82 AS lower_edge, lo + (bin + 1) * (hi - lo) / 82 AS upper_edge,
       count(x) AS row_count
FROM bins LEFT JOIN placed USING (bin) GROUP BY ALL"""

SCALED_BOX_STATS = f"""
WITH {ELIGIBLE_CTES},
    quartiles AS (
        SELECT feature, quantile_cont(z, 0.25) AS q1, quantile_cont(z, 0.5) AS median,
               quantile_cont(z, 0.75) AS q3
        FROM scaled GROUP BY feature),
    judged AS (
        SELECT *, greatest(q1 - z, z - q3) > 1.5 * (q3 - q1) + 1e-9 AS outlying
        FROM scaled JOIN quartiles USING (feature))
SELECT feature, q1, median, q3, min(z) FILTER (NOT outlying) AS whisker_low,
       max(z) FILTER (NOT outlying) AS whisker_high, count(*) FILTER (outlying) AS outliers
FROM judged GROUP BY ALL"""

FEATURE_CORRELATIONS = f"""
WITH features AS ({unpivot_features(league.FEATURES)}),
    correlated AS (
        SELECT a.feature AS feature_a, b.feature AS feature_b, count(a.x + b.x) AS pair_rows,
               nullif(corr(a.x, b.x), 'nan'::DOUBLE) AS r
        FROM features a JOIN features b ON a.row_id IS NOT DISTINCT FROM b.row_id GROUP BY ALL)
SELECT *, (r > 0.9) IS TRUE AS is_high FROM correlated"""

HIGH_CORRELATION_COUNTS = f"""
SELECT *, (row_number() OVER (ORDER BY partners DESC, feature))::INT AS rank
FROM (SELECT feature_a AS feature, (count(*) FILTER (is_high))::INT AS partners
      FROM ({FEATURE_CORRELATIONS}) GROUP BY ALL)"""

COLUMN_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, {index} AS column_index, '{field.name}' AS column_name,
           '{field.dataType.simpleString()}' AS data_type,
           count({_finite_or_null(field.name) if field.dataType == schemas.DOUBLE else field.name})
               AS present,
           count(*) AS total_rows
    FROM {source}"""
    for table, source in {
        "player_seasons": "player_seasons",
        "season_averages": _RECENT_AVERAGES,
    }.items()
    for index, field in enumerate(schemas.TABLES[table])
)

POSITION_ONE_HOT = """
WITH listed AS (SELECT row_id, pos FROM player_seasons WHERE pos IS NOT NULL),
    flags AS (
        SELECT row_id, pos,
               unnest((SELECT list_sort(list(DISTINCT pos))[2:] FROM listed)) AS category
        FROM listed)
SELECT row_id, 'Pos_' || category AS indicator, pos = category AS is_set
FROM flags WHERE category <> 'C'
UNION ALL
SELECT row_id, 'Pos_C', pos NOT IN ('PG', 'SG', 'PF', 'SF') OR pos = min(pos) OVER () FROM listed"""


def _standardize(name: str) -> str:
    x = _finite_or_null(name)
    return f"""
    if(min({x}) OVER () = max({x}) OVER (), 0 * {x},
       ({x} - avg({x}) OVER ()) / stddev_pop({x}) OVER ()) AS {name}"""


STANDARDIZED_SEASON_AVERAGES = f"""
SELECT row_id,
       {", ".join(_standardize(_AVERAGES_SCHEMA.names[i]) for i in league.SEGMENT_FEATURE_INDICES)}
FROM {_RECENT_AVERAGES}"""


def _export_column(name: str) -> str:
    if _SEASONS_SCHEMA[name].dataType == schemas.STRING:
        return f"nullif({name}, '') AS {name}"
    return (
        f"{_finite_or_null(name)} AS {name}"
        if _SEASONS_SCHEMA[name].dataType == schemas.DOUBLE
        else name
    )


EXPORT_PLAYER_SEASONS_CSV = f"""
SELECT {", ".join(_export_column(n) for n in _SEASONS_SCHEMA.names if not n.startswith(("awards", "blank_")))}
FROM player_seasons"""

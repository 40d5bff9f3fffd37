"""Team and player name lookups, and data quality reports on them.

A lookup may contain duplicate ids. The name from the lowest ``line_no`` is used, even if null.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from shotspark.functions.values import alias_columns
from shotspark.operators.columns import union_by_name
from shotspark.operators.dedup import first_per_key
from shotspark.operators.joins import lookup_join, join_lookup_by_role
from shotspark.sources.tables import read_table

# Maps each lookup table to its id and name columns.
_LOOKUP_COLUMNS = {
    "teams": ("team_id", "team_name"),
    "players": ("player_id", "player_name"),
}
# Maps each role in a shot bucket to its foreign key column and lookup table.
_ROLES = {
    "team": ("team_id", "teams"),
    "opponent": ("opponent_team_id", "teams"),
    "player": ("player_id", "players"),
}


def read_names(spark: SparkSession, input_dir: str, lookup: str) -> DataFrame:
    """Read the ``teams`` or ``players`` lookup, keeping the first row for each non-null id."""
    id_column, _ = _LOOKUP_COLUMNS[lookup]
    lookup_df = read_table(spark, input_dir, lookup).filter(col(id_column).isNotNull())
    return first_per_key(lookup_df, [id_column], ["line_no"])


def with_names(df: DataFrame, input_dir: str, *roles: str) -> DataFrame:
    """Add a name column for each requested role: ``team``, ``opponent`` or ``player``.

    Null or unmatched ids get a null name. No rows are dropped or duplicated.
    """
    for lookup, (id_column, name_column) in _LOOKUP_COLUMNS.items():
        roles_by_key = {
            _ROLES[role][0]: role for role in roles if _ROLES[role][1] == lookup
        }
        if roles_by_key:
            names_df = read_names(df.sparkSession, input_dir, lookup)
            df = join_lookup_by_role(df, names_df, id_column, name_column, roles_by_key)
    return df


def missing_name_reason(id_column: str) -> Column:
    """Return the reason a name is null after a left join to a deduplicated lookup."""
    return (
        when(col(id_column).isNull(), "null_id")
        .when(col("line_no").isNull(), "unlisted")
        .otherwise("null_name")
    )


def first_player_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate the player lookup, keeping each id's first row and counting ``dropped_rows``."""
    players_df = read_table(spark, input_dir, "players")
    return first_per_key(
        players_df, ["player_id"], ["line_no"], dropped_rows=count("*") - 1
    )


def lookup_name_conflicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """List every name, including null, of ids with conflicting names.

    ``is_used`` flags the name that is kept by deduplication.
    """
    names_df = (
        _union_lookups(spark, input_dir)
        .groupBy("lookup", "id", "name")
        .agg(*alias_columns(first_line_no=F.min("line_no"), line_count=count("*")))
    )
    conflicting_ids_df = (
        names_df.groupBy("lookup", "id")
        .agg(*alias_columns(used_line_no=F.min("first_line_no"), names=count("*")))
        .filter("names > 1")
    )
    return lookup_join(names_df, conflicting_ids_df, ["lookup", "id"], "inner").select(
        *names_df.columns,
        (col("first_line_no") == col("used_line_no")).alias("is_used")
    )


def unmatched_lookup_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    """List ids in the shot buckets that resolve to no name, by role, with reason and row count."""
    role_structs = [
        struct(*alias_columns(role=role, lookup=lookup, id=col(column)))
        for role, (column, lookup) in _ROLES.items()
    ]
    id_counts_df = (
        read_table(spark, input_dir, "shot_buckets")
        .select(inline(array(*role_structs)))
        .groupBy("role", "lookup", "id")
        .agg(count("*").alias("bucket_rows"))
    )
    names_df = first_per_key(
        _union_lookups(spark, input_dir), ["lookup", "id"], ["line_no"]
    )
    return (
        id_counts_df.join(names_df, ["lookup", "id"], "left")
        .filter("name IS NULL")
        .select("role", "id", missing_name_reason("id").alias("reason"), "bucket_rows")
    )


def _union_lookups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Union both lookups as (``lookup``, ``line_no``, ``id``, ``name``), dropping null ids."""
    lookups_df = union_by_name(
        read_table(spark, input_dir, lookup)
        .withColumnsRenamed({id_column: "id", name_column: "name"})
        .withColumn("lookup", lit(lookup))
        for lookup, (id_column, name_column) in _LOOKUP_COLUMNS.items()
    )
    return lookups_df.filter("id IS NOT NULL")


JOBS = (first_player_rows, lookup_name_conflicts, unmatched_lookup_ids)

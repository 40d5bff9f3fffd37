"""Build training conversations from reply trees: one formatted text and loss mask per path."""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import sha256
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    expr,
    first,
    lit,
    replace,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shotspark.functions.values import alias_columns
from shotspark.llm.corpus import null_to_empty
from shotspark.llm.reply_trees import LINK_FIELDS, MESSAGE_KEY, select_best_paths
from shotspark.operators.joins import lookup_join
from shotspark.operators.ordering import number_rows
from shotspark.storage import (
    free_shuffle_files,
    materialize_with_metrics,
    drop_materialized,
)

# Trees with at most this many messages are processed in a single task. Does not affect results.
SMALL_TREE_ROWS = 1_024

_AUDIT_SCHEMA = """n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,
    formatted_chars bigint"""
_AUDITS_PER_BATCH = 10_000


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``opening``, the role, ``separator``, the text, ``closing`` and a newline.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the ``<`` of
    any marker, so content can never be parsed as a marker. Unescaping treats the character after
    each backslash as a literal.
    """

    opening: str = "<turn>"
    separator: str = "<says>"
    closing: str = "</turn>"
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        if not all(re.fullmatch(r"<[^<>\\]+>", marker) for marker in self._markers):
            raise ValueError(
                "a marker is text in angle brackets, without others or backslashes"
            )

    @property
    def _markers(self) -> tuple[str, str, str]:
        return self.opening, self.separator, self.closing

    def escape(self, text: Column) -> Column:
        """Escape backslashes and markers so the text can be embedded in a turn."""
        text = replace(text, lit("\\"), lit("\\\\"))
        for marker in self._markers:
            text = replace(text, lit(marker), lit("<\\" + marker[1:]))
        return text

    @staticmethod
    def unescape(text: str) -> str:
        """Reverse :meth:`escape`."""
        return re.sub(r"\\(.)", r"\1", text)

    def turns(self, formatted_text: str) -> list[tuple[str, str]]:
        """Parse a formatted conversation into (role, text) pairs."""
        turn_pattern = "(?s)" + "(.*?)".join(map(re.escape, self._markers))
        return [
            tuple(map(self.unescape, fields))
            for fields in re.findall(turn_pattern, formatted_text)
        ]


def to_reply_chains(conversations: DataFrame) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into linear reply chains.

    Each message replies to the previous one. Turns are integers and may have gaps. Null turns sort
    last, and ties are broken by role and then text, with nulls treated as empty strings. Duplicate
    rows are preserved, and other columns are ignored.

    Consecutive turn numbers are reused as message ids, so only the other conversations are sorted.
    """
    keys = alias_columns(tree_id=col("conv_id"), turn=col("turn").cast("bigint"))
    turns_df = conversations.select(
        *keys, *alias_columns(role=null_to_empty("role"), text=null_to_empty("text"))
    )
    is_consecutive = expr(
        "count(DISTINCT turn) = count(*) AND min(turn) >= 0"
        " AND try_subtract(max(turn), min(turn)) = count(*) - 1"
    )
    consecutive_df, irregular_df = _split_trees_by_condition(turns_df, ~is_consecutive)
    messages = consecutive_df.withColumn("message_id", col("turn"))
    if irregular_df is not None:
        messages = messages.unionByName(
            number_rows(irregular_df, turns_df.columns, "message_id")
        )
    # A first message whose parent id is not in its tree also counts as a root.
    return messages.selectExpr(
        *(
            *MESSAGE_KEY,
            "nullif(message_id, 0) - 1 AS parent_id",
            "role",
            "text",
            "0D AS score",
        )
    )


def format_conversations(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    branches: int = 1,
    turns_per_part: int | None = None,
) -> DataFrame:
    """Format the top ``branches`` paths of each tree, as ranked by :func:`select_best_paths`.

    ``messages`` has ``tree_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``.
    The result has ``tree_id``, ``branch``, ``path_score``, ``part``, the formatted ``text`` and
    ``loss_spans``: the ``start`` and ``length``, in code points, of each text of the trained role.
    By default each conversation is one row, with part 0. If a path may be too long for one row, set
    ``turns_per_part`` to split it into multiple parts without truncation.

    The texts of a small tree are shuffled once, and its conversations are single-part and flagged
    ``small_tree``. Larger trees are partitioned across all tasks, by message and then by part.

    Null roles and texts are treated as empty, and messages with a null id are dropped. Messages
    that share an id within a tree are deduplicated, keeping the first by parent, score, role and
    text. Other columns are ignored, and empty input produces an empty result.
    """
    text_columns = alias_columns(role=null_to_empty("role"), text=null_to_empty("text"))
    messages = messages.select(*MESSAGE_KEY, *LINK_FIELDS, *text_columns).where(
        "message_id IS NOT NULL"
    )

    def format_trees(trees: DataFrame, is_small: bool) -> DataFrame:
        combined_df = trees.unionByName(
            select_best_paths(trees, branches, is_small), allowMissingColumns=True
        )
        free_shuffle_files(trees.sparkSession)
        turns = _attach_message_texts(
            combined_df.repartition("tree_id") if is_small else combined_df
        )
        return _assemble_conversations(turns, template, turns_per_part).withColumn(
            "small_tree", lit(is_small)
        )

    is_large = count("*") > min(turns_per_part or SMALL_TREE_ROWS, SMALL_TREE_ROWS)
    small_trees, large_trees = _split_trees_by_condition(messages, is_large)
    result = format_trees(small_trees, is_small=True)
    return (
        result
        if large_trees is None
        else result.union(format_trees(large_trees, is_small=False))
    )


def audit_conversations(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute counts and digests of the content a trainer would read from formatted conversations.

    Returns one row per ``tree_id`` and ``branch``: ``n_turns``, ``turns_sha256`` (over each role
    and text, each followed by a newline), ``loss_chars`` and ``loss_sha256`` (over the unescaped
    text under the loss mask) and ``formatted_chars``. Conversations from small trees are audited
    without a shuffle; the rest are repartitioned by conversation and hashed part by part.
    """
    keys = ["tree_id", "branch"]
    schema = StructType(
        [*formatted_df.select(*keys).schema, *StructType.fromDDL(_AUDIT_SCHEMA)]
    ).toNullable()
    audit_fn = partial(_audit_batches, template, to_arrow_schema(schema))
    small_df = formatted_df.where("small_tree")
    large_df = formatted_df.where("NOT small_tree")
    large_df = large_df.repartition(*keys).sortWithinPartitions(*keys, "part")
    return small_df.mapInArrow(audit_fn, schema).union(
        large_df.mapInArrow(audit_fn, schema)
    )


def _split_trees_by_condition(
    df: DataFrame, condition: Column
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into (non-matching, matching) trees by the per-tree aggregate ``condition``.

    The second DataFrame is None if no tree matches.
    """
    matched_trees = (
        df.groupBy("tree_id").agg(condition.alias("unusual")).where("unusual")
    )
    matched_trees, metrics = materialize_with_metrics(matched_trees.select("tree_id"))
    if not metrics["rows"]:
        drop_materialized(matched_trees)
        return df, None
    join_matched = partial(lookup_join, df, matched_trees, ["tree_id"], null_safe=True)
    return join_matched("left_anti"), join_matched("left_semi")


def _attach_message_texts(df: DataFrame) -> DataFrame:
    """Given a union of message and path rows, return the path rows with their role and text.

    Unlike a join on both ids, a window needs no shuffle if the rows are partitioned by tree.
    """
    message_first_order = col("branch").asc_nulls_first(), *LINK_FIELDS, "role", "text"
    message_window = Window.partitionBy(*MESSAGE_KEY).orderBy(*message_first_order)
    running_window = message_window.rowsBetween(Window.unboundedPreceding, 0)
    text_columns = {name: first(name).over(running_window) for name in ("role", "text")}
    return df.withColumns(text_columns).where("branch IS NOT NULL")


def _assemble_conversations(
    turns: DataFrame, template: ChatTemplate, turns_per_part: int | None
) -> DataFrame:
    opening = lit(template.opening)
    separator = lit(template.separator)
    header = concat(opening, template.escape(col("role")), separator)
    body = template.escape(col("text"))
    footer = template.closing + "\n"
    group_keys = ["tree_id", "branch", "path_score", "part"]
    part = expr(f"position DIV {turns_per_part}" if turns_per_part else "0L")
    turns = turns.withColumn("part", part).select(
        *(*group_keys, "position"),
        concat(header, body, lit(footer)).alias("turn"),
        when(col("role") == template.trained_role, F.length(body)).alias("length"),
    )
    end_offset = F.sum(F.length("turn")).over(
        Window.partitionBy(*group_keys).orderBy("position")
    )
    turns = turns.withColumn("start", end_offset - len(footer) - col("length"))
    sorted_turns = sort_array(collect_list(struct("position", "turn")))["turn"]
    spans = collect_list(when(col("length").isNotNull(), struct("start", "length")))
    aggregations = alias_columns(
        text=array_join(sorted_turns, ""), loss_spans=sort_array(spans)
    )
    return turns.groupBy(*group_keys).agg(*aggregations)


def _audit_batches(
    template: ChatTemplate, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = chain.from_iterable(batch.to_pylist() for batch in batches)
    audits = (
        {"tree_id": tree_id, "branch": branch, **_audit_conversation(template, parts)}
        for (tree_id, branch), parts in groupby(rows, itemgetter("tree_id", "branch"))
    )
    for chunk in batched(audits, _AUDITS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(chunk, schema)


def _audit_conversation(template: ChatTemplate, parts: Iterable[dict]) -> dict:
    turns_hash, loss_hash = sha256(), sha256()
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        counts["formatted_chars"] += len(part["text"])
        for role, text in template.turns(part["text"]):
            counts["n_turns"] += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for start, length in map(itemgetter("start", "length"), part["loss_spans"]):
            loss_text = template.unescape(part["text"][start : start + length])
            counts["loss_chars"] += len(loss_text)
            loss_hash.update(loss_text.encode())
    return {
        **counts,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }

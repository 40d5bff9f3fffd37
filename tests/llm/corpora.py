"""Helpers for building small synthetic test corpora."""

import random

# Extra columns added to test corpora to catch collisions with the operators' internal column names.
CONFLICTING_COLUMNS = (
    "row",
    "count",
    "value",
    "score",
    "kept",
    "start",
    "data",
    "rate",
    "text_key",
    "run",
)


def random_text(seed, num_words, vocabulary=5_000):
    """Generate a string of random words, determined by ``seed``."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def replace_words(text, positions, prefix="x"):
    """Replace the word at each given position with a token unique to that position."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"{prefix}{position}"
    return " ".join(words)


def table(spark, rows, schema="doc_id bigint, text string"):
    """Create a multi-partition DataFrame from ``rows`` and add ``CONFLICTING_COLUMNS``."""
    extra_columns = (
        f"'{name}' AS `{name}`"
        for name in CONFLICTING_COLUMNS
        if f"{name} " not in schema
    )
    return spark.createDataFrame(list(rows), schema).selectExpr("*", *extra_columns)


# Two words crafted to have the same 64-bit hash.
HASH_COLLISION_PAIR = ("abcdefghijklmnop", "rwewintl(w~!dgk,")

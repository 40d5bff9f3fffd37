"""Fill-in-the-middle (FIM) examples (Bavarian et al., 2022): move a random span to the text's end.

All random choices are derived from the seed and ``doc_id``, so task retries and reruns produce the
same examples. Python only finds the two split points, using the 64-bit word operations in
``byte_marks``, and returns five integers per row; the JVM assembles the output. There is no shuffle.
"""

from dataclasses import dataclass
from itertools import permutations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    conv,
    lit,
    sha2,
    substr,
    substring,
    substring_index,
    when,
)

from shotspark import schemas
from shotspark.functions.values import any_of, as_column, alias_columns
from shotspark.llm.byte_marks import (
    UNIT_BOUNDARY_FINDERS,
    ByteMaskIndex,
    as_uint64_words,
    character_ends,
)
from shotspark.llm.corpus import select_document_texts, null_to_empty
from shotspark.llm.ragged import Ragged

PLAIN = "plain"
PREFIX_FIRST = "psm"
SUFFIX_FIRST = "spm"

_SPLIT_SCHEMA = schemas.struct(
    **schemas.columns_of_type(
        "units prefix_bytes middle_bytes prefix_chars middle_chars", schemas.BIGINT
    )
)


@dataclass(frozen=True)
class Sentinels:
    """Sentinel tokens that precede the three segments. None may overlap another or itself."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        tokens = vars(self).values()
        has_substring = any(a in b for a, b in permutations(tokens, 2))
        pairs = product(tokens, repeat=2)
        if has_substring or any(
            b.startswith(a[offset:]) for a, b in pairs for offset in range(1, len(a))
        ):
            raise ValueError(
                "these sentinels overlap, so an example could be read in two ways"
            )


@dataclass(frozen=True)
class InfillSettings:
    """Transform ``percent`` of the texts, with ``suffix_first_percent`` of those in SPM order.

    Split points fall on unit boundaries. A ``line`` ends after a newline, a ``word`` ends after a
    run of ASCII whitespace, and a ``character`` is a code point. The end of a text also ends a unit.
    """

    seed: int = 7
    unit: str = "line"
    percent: int = 100
    suffix_first_percent: int = 50
    sentinels: Sentinels = Sentinels()

    def __post_init__(self) -> None:
        if self.unit not in UNIT_BOUNDARY_FINDERS:
            raise ValueError(
                f"the unit must be one of: {', '.join(UNIT_BOUNDARY_FINDERS)}"
            )
        if not (0 <= self.percent <= 100 and 0 <= self.suffix_first_percent <= 100):
            raise ValueError("a percentage must be from 0 to 100")


def fill_in_middle(
    docs: DataFrame, settings: InfillSettings = InfillSettings()
) -> DataFrame:
    """Apply the FIM transformation to each document.

    Returns one row per input row: ``doc_id``, ``n_units``, ``form``, ``prefix_chars``,
    ``middle_chars`` and ``output``.

    Two split points are sampled uniformly from 0 to ``n_units``, so any segment may be empty. The
    ``psm`` form is prefix, suffix and middle, each preceded by its sentinel; ``spm`` swaps the first
    two. A text stays ``plain``, with null lengths, if it is null (output as empty), is empty,
    contains a sentinel or is not sampled.

    Rows with the same id, including null, get the same random values. Other columns are dropped,
    and empty input produces an empty result. A task holds about six copies of a very long text in
    memory.
    """
    digest = sha2(concat(lit(f"{settings.seed}:"), null_to_empty("doc_id")), 256)
    random_columns = {
        name: conv(substring(digest, 1 + 8 * i, 8), 16, 10).cast("bigint")
        for i, name in enumerate(["one_cut", "other_cut", "chosen", "order"])
    }
    text = col("text")
    sentinels = settings.sentinels
    is_ineligible = (text == "") | any_of(map(text.contains, vars(sentinels).values()))
    form = (
        when(is_ineligible | (col("chosen") % 100 >= settings.percent), PLAIN)
        .when(col("order") % 100 < settings.suffix_first_percent, SUFFIX_FIRST)
        .otherwise(PREFIX_FIRST)
    )

    def compute_splits(
        texts: pa.Array, random_a: pa.Array, random_b: pa.Array
    ) -> pa.Array:
        return find_split_points(
            texts, np.stack([random_a.to_numpy(), random_b.to_numpy()]), settings.unit
        )

    text_bytes = text.cast("binary")
    splits = arrow_udf(compute_splits, _SPLIT_SCHEMA)(
        text_bytes, "one_cut", "other_cut"
    )
    splits_df = (
        select_document_texts(docs)
        .withColumns(random_columns)
        .withColumns({"form": form, "cuts": splits})
    )

    prefix_bytes = col("cuts.prefix_bytes")
    middle_bytes = col("cuts.middle_bytes")
    prefix = lit(sentinels.prefix), substr(text_bytes, lit(1), prefix_bytes).cast(
        "string"
    )
    middle = lit(sentinels.middle), substr(
        text_bytes, prefix_bytes + 1, middle_bytes
    ).cast("string")
    suffix = lit(sentinels.suffix), substr(
        text_bytes, prefix_bytes + middle_bytes + 1
    ).cast("string")
    output = (
        when(col("form") == PREFIX_FIRST, concat(*prefix, *suffix, *middle))
        .when(col("form") == SUFFIX_FIRST, concat(*suffix, *prefix, *middle))
        .otherwise(text)
    )
    lengths = {
        name: when(col("form") != PLAIN, col("cuts")[name])
        for name in ("prefix_chars", "middle_chars")
    }
    unit_count = col("cuts.units").alias("n_units")
    return splits_df.select(
        "doc_id", unit_count, "form", *alias_columns(**lengths, output=output)
    )


def restore_text(
    output: Column | str = "output",
    form: Column | str = "form",
    marks: Sentinels = Sentinels(),
) -> Column:
    """Reconstruct the original text from the output and form produced by :func:`fill_in_middle`."""
    output = as_column(output)
    context = substring_index(output, marks.middle, 1)
    prefix = substring_index(
        substring_index(context, marks.prefix, -1), marks.suffix, 1
    )
    suffix = substring_index(
        substring_index(context, marks.suffix, -1), marks.prefix, 1
    )
    restored = concat(prefix, substring_index(output, marks.middle, -1), suffix)
    return when(as_column(form) == PLAIN, output).otherwise(restored)


def find_split_points(
    texts: pa.Array, random_values: np.ndarray, unit: str
) -> pa.Array:
    """Return each text's unit count and the prefix and middle sizes set by its two random values."""
    result = np.zeros((len(_SPLIT_SCHEMA), len(texts)), np.int64)
    for offset, chunk in Ragged.of_texts(texts).slices():
        row_slice = slice(offset, offset + len(chunk))
        result[:, row_slice] = _split_slice(chunk, random_values[:, row_slice], unit)
    return pa.StructArray.from_arrays(list(result), _SPLIT_SCHEMA.names)


def _split_slice(texts: Ragged, random_values: np.ndarray, unit: str) -> np.ndarray:
    words = as_uint64_words(texts.values)
    starts = texts.offsets[:-1]
    ends = texts.offsets[1:]
    unit_ends = ByteMaskIndex(
        UNIT_BOUNDARY_FINDERS[unit](words), also=ends[ends > starts] - 1
    )
    unit_offsets = unit_ends.count_before(texts.offsets)
    unit_counts = np.diff(unit_offsets)

    split_points = np.sort(random_values % (unit_counts + 1), axis=0)
    byte_offsets = np.tile(starts, (3, 1))
    byte_offsets[1:][split_points > 0] = (
        unit_ends.position_of((unit_offsets[:-1] + split_points - 1)[split_points > 0])
        + 1
    )
    char_offsets = ByteMaskIndex(character_ends(words)).count_before(byte_offsets)
    return np.vstack(
        [unit_counts, np.diff(byte_offsets, axis=0), np.diff(char_offsets, axis=0)]
    )

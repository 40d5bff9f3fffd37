"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent character n-grams (n = 1 to 3) in descending order of frequency.
N-grams are extracted from lowercased words padded with a space on each side. A document is
assigned the language whose profile has the smallest out-of-place distance to its own.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, row_number

from shotspark.llm.ragged import Ragged, lengths_to_offsets, run_starts

UNDETERMINED = "und"

# An n-gram is packed into one integer with three code point fields, zero-padded on the right.
_CODE_POINT_BITS = 21
_CODE_POINT_MASK = 2**_CODE_POINT_BITS - 1
_SPACE = ord(" ")


@dataclass(frozen=True)
class LanguageProfiles:
    """N-gram profiles. ``ranks[g, l]`` is the rank of ``grams[g]`` in ``languages[l]``, or -1 if absent."""

    languages: tuple[str, ...]
    grams: np.ndarray
    ranks: np.ndarray
    size: int

    @classmethod
    def fit(cls, labelled_df: DataFrame, size: int = 1_000) -> "LanguageProfiles":
        """Build a profile of the ``size`` most frequent n-grams per ``lang`` from each full ``text``.

        Ties are broken by shorter n-gram, then by code point order. Rows with a null text or
        language are dropped, duplicate rows are all counted and other columns are ignored.
        """
        texts_df = labelled_df.selectExpr(
            "string(lang) AS lang", "string(text) AS text"
        ).dropna()
        counts_df = texts_df.mapInArrow(
            _count_ngrams_by_language, "lang string, gram bigint, count bigint"
        )
        totals_df = counts_df.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
        length_sort_keys = [
            col("gram").bitwiseAND(_CODE_POINT_MASK << shift) > 0
            for shift in (0, _CODE_POINT_BITS)
        ]
        rank_window = Window.partitionBy("lang").orderBy(
            desc("count"), *length_sort_keys, "gram"
        )
        ranked_df = totals_df.withColumn("place", row_number().over(rank_window))
        top_ngrams = ranked_df.filter(col("place") <= size).toArrow()

        languages, language_indices = np.unique(
            top_ngrams["lang"].to_numpy(), return_inverse=True
        )
        ngrams, ngram_indices = np.unique(
            top_ngrams["gram"].to_numpy(), return_inverse=True
        )
        ranks = np.full((len(ngrams), len(languages)), -1, np.int32)
        ranks[ngram_indices, language_indices] = top_ngrams["place"].to_numpy() - 1
        return cls(tuple(languages), ngrams, ranks, size)

    def identify(self, text: str = "text", document_size: int = 300) -> Column:
        """Return a struct column of ``lang`` and ``score`` from the top ``document_size`` n-grams.

        N-grams are counted over the full text. The score ranges from 1 (all ranks match) to 0 (no
        n-gram is in the profile). Ties are broken by language name. Null text and text without
        letters return ``und`` with score 0, as does any text if no profiles were fitted.
        For a very long text, a task needs about 30 times the text's size in memory.
        """

        @arrow_udf("lang string, score double")
        def nearest_profile(texts: pa.Array) -> pa.Array:
            slices = Ragged.of_texts(texts).slices()
            return pa.concat_arrays(
                self._nearest(_decode_texts(s), document_size) for _, s in slices
            )

        return nearest_profile(col(text).cast("string"))

    def _nearest(self, texts: Sequence[str], document_size: int) -> pa.Array:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            has_letters = np.array([any(map(str.isalpha, text)) for text in texts])
            distances = self._mean_distances(texts, document_size)[has_letters]
            labels[has_letters] = np.array(self.languages, object)[
                distances.argmin(axis=1)
            ]
            scores[has_letters] = 1 - distances.min(axis=1) / self.size
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), scores], ["lang", "score"]
        )

    def _mean_distances(self, texts: Sequence[str], document_size: int) -> np.ndarray:
        """Return the mean out-of-place distance between each text and each language profile."""
        text_ids, ngrams, counts = _count_ngrams(texts)
        order = np.argsort(
            text_ids * (counts.max(initial=0) + 1) - counts, kind="stable"
        )
        text_ids, ngrams = text_ids[order], ngrams[order]
        ranks = (
            np.arange(len(order))
            - np.searchsorted(text_ids, np.arange(len(texts)))[text_ids]
        )
        text_ids, ngrams, ranks = (
            array[ranks < document_size] for array in (text_ids, ngrams, ranks)
        )

        ngram_indices = np.minimum(
            np.searchsorted(self.grams, ngrams), len(self.grams) - 1
        )
        in_vocabulary = self.grams[ngram_indices] == ngrams
        totals = []
        for profile in self.ranks.T:
            profile_ranks = profile[ngram_indices]
            distances = np.where(
                in_vocabulary & (profile_ranks >= 0),
                np.abs(profile_ranks - ranks),
                self.size,
            )
            totals.append(
                np.bincount(text_ids, np.minimum(distances, self.size), len(texts))
            )
        return (
            np.array(totals)
            / np.maximum(np.bincount(text_ids, minlength=len(texts)), 1)
        ).T


def _decode_texts(texts: Ragged) -> list[str]:
    data = texts.values.tobytes()
    return [
        data[start:end].decode(errors="replace")
        for start, end in pairwise(texts.offsets)
    ]


def _count_ngrams(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (text index, n-gram, count) arrays of each text's distinct n-grams, shortest first."""
    padded = [f" {text.lower()} " for text in texts]
    code_points = np.frombuffer(
        f"{''.join(padded)}  ".encode("utf-32-le"), "<u4"
    ).astype(np.int64)
    alphabet = np.flatnonzero(np.bincount(code_points))
    lookup_table = np.zeros(alphabet[-1] + 1, np.int64)
    lookup_table[alphabet] = [
        c if unicodedata.category(chr(c))[0] in "LM" else _SPACE
        for c in alphabet.tolist()
    ]
    code_points = lookup_table[code_points]

    first = code_points[:-2]
    second = code_points[1:-1]
    third = code_points[2:]
    trigrams = (
        first << 2 * _CODE_POINT_BITS
        | second << _CODE_POINT_BITS
        | third * (second != _SPACE)
    )
    distinct, counts = Ragged(
        trigrams, lengths_to_offsets([len(text) for text in padded])
    ).counted()
    text_ids = distinct.owners
    ngrams = distinct.values
    results = []
    # Sorted n-grams with the same prefix are adjacent, so their counts sum to the prefix's count.
    for shift in (0, _CODE_POINT_BITS, 2 * _CODE_POINT_BITS):
        ngrams = ngrams >> shift << shift
        group_starts = np.flatnonzero(run_starts(text_ids, ngrams))
        text_ids = text_ids[group_starts]
        ngrams = ngrams[group_starts]
        counts = np.add.reduceat(counts, group_starts)
        fields = ngrams >> shift
        is_valid = (
            (fields & _CODE_POINT_MASK > 0)
            & (fields != _SPACE)
            & (fields != _SPACE << _CODE_POINT_BITS | _SPACE)
        )
        results.insert(0, (text_ids[is_valid], ngrams[is_valid], counts[is_valid]))
    return tuple(np.concatenate(column) for column in zip(*results, strict=True))


def _count_ngrams_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = Ragged.of_texts(
                batch["text"].filter(pc.equal(batch["lang"], language))
            )
            partial_counts = [
                _count_ngrams([" ".join(_decode_texts(chunk))])[1:]
                for _, chunk in texts.slices()
            ]
            ngrams, counts = (
                np.concatenate(column) for column in zip(*partial_counts, strict=True)
            )
            ngrams, ngram_indices = np.unique(ngrams, return_inverse=True)
            totals = np.bincount(ngram_indices, counts).astype(np.int64)
            languages = pa.repeat(language, len(ngrams))
            yield pa.record_batch({"lang": languages, "gram": ngrams, "count": totals})

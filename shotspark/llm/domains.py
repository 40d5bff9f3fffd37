"""A naive Bayes classifier that assigns each text a probability for each corpus domain."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from shotspark.functions.values import as_column, alias_columns
from shotspark.llm.corpus import null_to_empty
from shotspark.llm.ragged import Ragged
from shotspark.llm.words import Words

# Feature hashing: a fixed number of word buckets keeps the model size per domain constant.
_BUCKET_BITS = 16
_BUCKETS = 2**_BUCKET_BITS
# Pseudo-counts added to each domain for smoothing, following the corpus-wide word distribution.
_SMOOTHING_WORDS = 1_000


@dataclass(frozen=True)
class DomainClassifier:
    """Multinomial naive Bayes model over hashed words.

    ``log_chances[d, b]`` is the log-probability that a word from ``domains[d]`` is in bucket ``b``.
    """

    domains: tuple[str, ...]
    log_priors: np.ndarray
    log_chances: np.ndarray

    @classmethod
    def fit(cls, labelled_df: DataFrame, label_column: str) -> "DomainClassifier":
        """Fit the model on the word counts of every ``text`` with a non-null ``label_column``."""
        columns = alias_columns(
            domain=as_column(label_column).cast("string"), text=null_to_empty("text")
        )
        counts = labelled_df.select(*columns).dropna()
        counts = counts.mapInArrow(
            _count_words, "domain string, bucket bigint, words bigint"
        )
        table = (
            counts.groupBy("domain", "bucket")
            .agg(F.sum("words").alias("words"))
            .toArrow()
        )

        domains = sorted(table["domain"].unique().to_pylist())
        domain_indices = pc.index_in(
            table["domain"], pa.array(domains, pa.string())
        ).to_numpy()
        word_counts = np.zeros((len(domains), _BUCKETS))
        word_counts[domain_indices, table["bucket"].to_numpy()] = table[
            "words"
        ].to_numpy()
        totals = word_counts.sum(axis=1)
        corpus_probs = (word_counts.sum(axis=0) + 1) / (word_counts.sum() + _BUCKETS)
        word_probs = (word_counts + _SMOOTHING_WORDS * corpus_probs) / (
            totals[:, None] + _SMOOTHING_WORDS
        )
        return cls(tuple(domains), np.log(totals / totals.sum()), np.log(word_probs))

    def membership(self, spark: SparkSession, text_column: str = "text") -> Column:
        """Return a struct of the text's number of ``tokens`` and its per-domain ``posteriors``.

        Tokens are whitespace-separated words. Naive Bayes assumes they are independent, which makes
        it overconfident on long texts, so the log-likelihood is divided by the square root of the
        token count. A text with no tokens gets the priors.
        """
        broadcast_model = spark.sparkContext.broadcast(
            (self.log_priors, self.log_chances)
        )

        @arrow_udf("tokens bigint, posteriors array<double>")
        def domain_membership(texts: pa.Array) -> pa.Array:
            slices = Ragged.of_texts(texts).slices()
            return pa.concat_arrays(
                _classify(chunk, *broadcast_model.value) for _, chunk in slices
            )

        return domain_membership(null_to_empty(text_column))


def _hash_words_to_buckets(texts: Ragged) -> Ragged:
    word_hashes = Words.split(texts).hashes()
    return Ragged(
        (word_hashes.values >> 64 - _BUCKET_BITS).view(np.int64), word_hashes.offsets
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = defaultdict(lambda: np.zeros(_BUCKETS, np.int64))
    for batch in batches:
        for domain in batch["domain"].unique().to_pylist():
            texts = Ragged.of_texts(
                batch["text"].filter(pc.equal(batch["domain"], domain))
            )
            for _, chunk in texts.slices():
                counts[domain] += np.bincount(
                    _hash_words_to_buckets(chunk).values, minlength=_BUCKETS
                )
    for domain, word_counts in counts.items():
        nonzero_buckets = np.flatnonzero(word_counts)
        domains = pa.repeat(domain, len(nonzero_buckets))
        yield pa.record_batch(
            {
                "domain": domains,
                "bucket": nonzero_buckets,
                "words": word_counts[nonzero_buckets],
            }
        )


def _classify(
    texts: Ragged, log_priors: np.ndarray, log_word_probs: np.ndarray
) -> pa.Array:
    buckets = _hash_words_to_buckets(texts)
    text_indices = buckets.owners
    token_counts = buckets.lengths
    log_likelihoods = np.empty((len(texts), len(log_priors)))
    for domain_index, log_probs in enumerate(log_word_probs):
        log_likelihoods[:, domain_index] = np.bincount(
            text_indices, log_probs[buckets.values], len(texts)
        )
    logits = (
        log_priors + log_likelihoods / np.sqrt(np.maximum(token_counts, 1))[:, None]
    )
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True, initial=-np.inf))
    posteriors = (exp_logits / exp_logits.sum(axis=1, keepdims=True)).ravel()
    posterior_lists = Ragged(
        posteriors, np.arange(len(texts) + 1) * len(log_priors)
    ).to_lists()
    return pa.StructArray.from_arrays(
        [token_counts, posterior_lists], ["tokens", "posteriors"]
    )

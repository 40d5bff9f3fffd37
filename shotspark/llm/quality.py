"""Text quality classifier: a supervised additive model over document-level features."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast

from shotspark.functions.values import seeded_hash
from shotspark.llm.additive_model import AdditiveModel, BoostingSettings
from shotspark.llm.corpus import select_document_texts, null_to_empty
from shotspark.llm.ragged import Ragged
from shotspark.llm.text_features import FEATURES, extract_text_features

TRAINING_ROWS = 50_000
MIN_SCORE = 0.3


@dataclass(frozen=True)
class QualityClassifier:
    """Scores text quality from 0 to 1, using only features of the text itself."""

    model: AdditiveModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        training_rows: int = TRAINING_ROWS,
        settings: BoostingSettings = BoostingSettings(),
        seed: int = 0,
    ) -> "QualityClassifier":
        """Train on the binary label ``labels.quality``, joined to the documents on ``doc_id``.

        The model is fitted on a seeded random sample of at most ``training_rows`` labelled
        documents, which bounds the ids that are broadcast and the features that are collected.

        Rows with a null id or an invalid label are skipped. Duplicate rows count once, and a
        document with both labels counts once per label. Other columns are ignored. If there is no
        training data, every score is 0.5.
        """
        sort_keys = [seeded_hash(["doc_id"], seed), "doc_id", "quality"]
        valid_labels = labels.selectExpr(
            "bigint(doc_id) AS doc_id", "int(quality) AS quality"
        )
        valid_labels = valid_labels.filter("quality IN (0, 1)").distinct()
        texts = select_document_texts(docs)
        valid_labels = valid_labels.join(
            texts.select("doc_id").distinct(), "doc_id", "left_semi"
        )
        sample = texts.join(
            broadcast(valid_labels.orderBy(*sort_keys).limit(training_rows)), "doc_id"
        )

        @arrow_udf("array<double>")
        def featurize(column: pa.Array) -> pa.Array:
            values = _features(column).ravel()
            return Ragged(values, np.arange(len(column) + 1) * len(FEATURES)).to_lists()

        examples = sample.select(
            "doc_id", "quality", featurize("text").alias("features")
        ).distinct()
        table = examples.orderBy(*sort_keys, "features").limit(training_rows).toArrow()
        feature_matrix = Ragged.of_lists(table["features"]).values.reshape(
            -1, len(FEATURES)
        )
        return cls(
            AdditiveModel.fit(feature_matrix, table["quality"].to_numpy(), settings)
        )

    def score(self, text: str = "text") -> Column:
        """Return the probability that the full text has label 1. Null is scored as empty text.

        For a very long text, a task needs about twenty times the text's size in memory.
        """

        @arrow_udf("double")
        def quality_score(column: pa.Array) -> pa.Array:
            return pa.array(self.model.chances(_features(column)))

        return quality_score(null_to_empty(text))

    def accepted(self, docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
        """Filter to rows scoring at least ``min_score``, keeping all columns. Does not shuffle."""
        return docs.filter(self.score() >= min_score)


def _features(texts: pa.Array) -> np.ndarray:
    return np.concatenate(
        [extract_text_features(chunk) for _, chunk in Ragged.of_texts(texts).slices()]
    )

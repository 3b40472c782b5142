"""Toxicity scoring with gradient-boosted trees over dense features and isotonic calibration.

The strongest features use a lexicon that is also learned from the labels. To prevent target
leakage, features are computed out-of-fold: each example uses the lexicon learned from the other
folds. Two folds are held out from tree training for calibration.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    lit,
    struct,
    when,
    xxhash64,
)

from linkrank.functions.columns import fill_null, union_by_name
from linkrank.llm.abuse_signals import STRENGTH_LEVELS, Lexicon, Words, extract_features
from linkrank.llm.batches import chunked_udf, map_texts, to_numpy_columns
from linkrank.llm.corpus import text_or_empty
from linkrank.llm.ragged import Ragged, matrix_to_ragged
from linkrank.operators.ordering import top_rows
from linkrank.scratch import stage, stage_with_metrics
from linkrank.session import eager_shuffle_cleanup

NUM_FOLDS = 8
NUM_CALIBRATION_FOLDS = 2

# A term's evidence grows linearly with its fraction of a text's words, saturating at this value.
SATURATION_DENSITY = 0.01

# Additive smoothing: the pseudocount of non-toxic texts added for every term.
SMOOTHING = 1.0

# Boosting runs many short jobs over the examples, which are faster with fewer partitions.
EXAMPLES_PER_TASK = 50_000


@dataclass(frozen=True)
class ToxicityModel:
    """The model returned by ``fit``. If ``trees`` is None, every text scores ``base_rate``."""

    base_rate: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def with_scores(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``score``, the probability that the text as a whole is toxic.

        Null text is scored as an empty string. Other columns, nulls and duplicate rows are
        preserved, and empty input returns no rows. No shuffle is required.
        """
        if self.trees is None:
            return docs.withColumn("score", lit(self.base_rate))
        lexicon = self.lexicon

        def featurize(texts: Ragged) -> pa.Array:
            return matrix_to_ragged(
                extract_features(texts, lexicon, np.full(len(texts), NUM_FOLDS))
            ).to_lists()

        features = array_to_vector(
            chunked_udf(featurize, "array<double>")(text_or_empty())
        )
        featurized = docs.drop("score").select(
            struct("*").alias("row"), features.alias("features")
        )
        scored = self.calibration.transform(_with_margin(self.trees, featurized))
        return scored.select("row.*", col("prediction").alias("score"))


def fit(
    docs: DataFrame,
    labels: DataFrame,
    max_examples_per_class: int = 10_000,
    max_terms: int = 50_000,
    n_trees: int = 25,
) -> ToxicityModel:
    """Train a toxicity model from ``labels``, which has columns ``doc_id, toxic``.

    Labels other than 0 and 1 and labels for unknown ids are ignored. Conflicting labels for the
    same id or text resolve to toxic. If either class is missing, the model always predicts the
    fraction of toxic labels, or 0 if there are no labels.

    Args:
        max_examples_per_class: Maximum number of labelled documents to use per class, sampled by
            a hash of the id. Sample weights restore the original class sizes.
        max_terms: Maximum size of the lexicon, which is sent to every task. The strongest terms
            are kept.
    """
    docs = docs.select("doc_id", text_or_empty())
    with eager_shuffle_cleanup(docs.sparkSession):
        doc_labels = labels.where(col("toxic").isin(0, 1)).groupBy("doc_id")
        doc_labels = doc_labels.agg(F.max("toxic").cast("double").alias("label"))
        doc_labels, metrics = stage_with_metrics(
            doc_labels.join(docs, "doc_id", "left_semi"),
            harmless=count_if(col("label") == 0),
            toxic=count_if(col("label") == 1),
        )
        class_sizes = metrics["harmless"], metrics["toxic"]
        base_rate = metrics["toxic"] / max(sum(class_sizes), 1)
        if not all(class_sizes):
            return ToxicityModel(base_rate)

        examples = _sample_examples(
            docs, doc_labels, class_sizes, max_examples_per_class
        )
        lexicon = _learn_lexicon(examples, max_terms)
        train_df, calibration_df = _featurize_and_split(examples, lexicon)

    gbt = GBTClassifier(
        maxIter=n_trees, maxDepth=3, maxBins=128, weightCol="weight", seed=0
    )
    gbt_model = gbt.fit(train_df)
    isotonic = IsotonicRegression(featuresCol="margin", weightCol="weight")
    calibration_model = isotonic.fit(_with_margin(gbt_model, calibration_df))
    return ToxicityModel(base_rate, lexicon, gbt_model, calibration_model)


def _sample_examples(
    docs: DataFrame, doc_labels: DataFrame, class_sizes: Sequence[int], limit: int
) -> DataFrame:
    """Sample distinct texts with their ``label``, ``weight`` and class-stratified ``fold``."""

    def sample_class(label: int, size: int) -> DataFrame:
        sample = top_rows(
            doc_labels.where(col("label") == label), [xxhash64("doc_id")], limit
        )
        weight = lit(max(1.0, size / limit))
        return sample.withColumns(
            {"weight": weight, "fold": col("position") % NUM_FOLDS}
        )

    sampled_labels = union_by_name(
        sample_class(label, size) for label, size in enumerate(class_sizes)
    )
    example = F.max(struct("label", "doc_id", "weight", "fold")).alias("example")
    deduplicated = (
        docs.join(broadcast(sampled_labels), "doc_id").groupBy("text").agg(example)
    )
    return stage(deduplicated.select("text", "example.*"))


def _learn_lexicon(examples: DataFrame, max_terms: int) -> Lexicon:
    """Learn term strengths: one column per held-out fold, then a final one using all folds."""

    def extract_term_evidence(chunk: pa.RecordBatch) -> pa.RecordBatch:
        terms, densities = Words.of(Ragged.from_arrow(chunk["text"])).densities()
        folds, labels = (
            column[terms.row_numbers]
            for column in to_numpy_columns(chunk, "fold", "label")
        )
        # Multiples of 2^-16 sum exactly in any order, which keeps the lexicon deterministic.
        evidence = (
            np.rint(np.minimum(densities / SATURATION_DENSITY, 1) * 2**16) / 2**16
        )
        columns = {"term": terms.values.view(np.int64), "fold": folds}
        return pa.record_batch(columns | {"toxic": evidence * labels, "seen": evidence})

    def out_of_fold_strength(fold: int) -> Column:
        toxic, total = (
            F.sum(when(col("fold") != fold, col(c))) for c in ("toxic", "seen")
        )
        return fill_null(toxic / (total + SMOOTHING), 0.0).cast("float")

    evidence = map_texts(
        examples,
        extract_term_evidence,
        "term long, fold int, toxic double, seen double",
    )
    strengths = array(*map(out_of_fold_strength, range(NUM_FOLDS + 1))).alias(
        "strengths"
    )
    terms = (
        evidence.groupBy("term")
        .agg(strengths)
        .where(array_max("strengths") >= STRENGTH_LEVELS[0])
    )
    top_terms = (
        terms.orderBy(array_max("strengths").desc(), "term").limit(max_terms).toArrow()
    )
    matrix = (
        top_terms["strengths"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, NUM_FOLDS + 1)
    )
    return Lexicon(
        pd.Index(top_terms["term"].to_numpy()),
        np.where(matrix >= STRENGTH_LEVELS[0], matrix, 0),
    )


def _featurize_and_split(
    examples: DataFrame, lexicon: Lexicon
) -> tuple[DataFrame, DataFrame]:
    """Compute ``features`` and split the examples into training and calibration sets.

    If either set would be missing a class, all examples are used for both.
    """

    def featurize(chunk: pa.RecordBatch) -> pa.RecordBatch:
        features = extract_features(
            Ragged.from_arrow(chunk["text"]), lexicon, chunk["fold"].to_numpy()
        )
        return chunk.drop_columns("text").append_column(
            "features", matrix_to_ragged(features).to_lists()
        )

    schema = (
        "label double, doc_id long, weight double, fold int, features array<double>"
    )
    is_calibration = col("fold") < NUM_CALIBRATION_FOLDS
    featurized, metrics = stage_with_metrics(
        map_texts(
            examples.withColumn("doc_id", col("doc_id").cast("long")), featurize, schema
        ),
        size=count("*"),
        cases=F.size(collect_set(struct("label", is_calibration))),
    )
    n_partitions = metrics["size"] // EXAMPLES_PER_TASK + 1
    featurized = featurized.repartition(n_partitions).sortWithinPartitions(
        *featurized.columns
    )
    featurized = featurized.withColumn("features", array_to_vector(col("features")))
    if metrics["cases"] < 4:
        return featurized, featurized
    return featurized.where(~is_calibration), featurized.where(is_calibration)


def _with_margin(gbt_model: GBTClassificationModel, featurized: DataFrame) -> DataFrame:
    margin = vector_to_array(col("rawPrediction"))[1]
    return gbt_model.transform(featurized).select(
        *featurized.columns, margin.alias("margin")
    )

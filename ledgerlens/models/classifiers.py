"""Supervised scoring: train on investigation outcomes before a cutoff date and score the rest.

Each job saves its model under `<output>/models`, writes `<output>/scores`, and records the model
path and its ROC AUC on the labelled scored rows in `<output>/quality`.
If `model` is the path of a saved model, the job scores with it and skips training.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.models.features import (
    numeric_inputs,
    normalize_text,
    text_inputs,
    transaction_features,
)
from ledgerlens.operators.joins import enrich, lookup
from ledgerlens.schema import TIME
from ledgerlens.session import cached, materialize, new_temp_path, num_partitions_for
from ledgerlens.sources import folders
from ledgerlens.sources.outputs import OutputTable
from ledgerlens.sources.tables import Source, read_table

TRAIN_BEFORE = date(2024, 5, 1)

# Tree models reject nulls. This sentinel is below every feature value, so a split can isolate it.
_UNKNOWN = -99.0
_TEXT_COUNTS = "place int, text string, count bigint"


@dataclass(frozen=True)
class _Classifier:
    """A random forest over numeric and text features, with its id, label and score column names.

    Text features are count-encoded on the training set. The counts are saved with the model.
    """

    row_id: str
    label: str
    score: str
    numbers: Sequence[Column]
    texts: Sequence[Column]

    def run(
        self, df: DataFrame, is_train: Column, output: str, model: str | None
    ) -> DataFrame:
        """Train on the `is_train` rows, unless a `model` is given, and score all other rows."""
        spark = df.sparkSession
        model = model or self._train(df.filter(is_train), f"{output}/models")
        scores = self._scores(df.filter(~is_train), model)
        saved_scores = OutputTable(spark, f"{output}/scores").replace(scores).read()
        OutputTable(spark, f"{output}/quality").replace(
            self._quality(saved_scores, model)
        )
        return saved_scores

    def _classes(self, df: DataFrame) -> tuple[int, int]:
        return tuple(
            df.agg(F.count_if(self.label), F.count_if(~F.col(self.label))).first()
        )

    def _with_vectors(self, df: DataFrame, model: str) -> DataFrame:
        counts = df.sparkSession.read.schema(_TEXT_COUNTS).parquet(
            f"{model}/text_counts"
        )
        text_cols = {f"text_{index}": text for index, text in enumerate(self.texts)}
        lookup_tables = {
            key: counts.filter(F.col("place") == index)
            .drop("place")
            .toDF(key, f"{key}_examples")
            for index, key in enumerate(text_cols)
        }
        feature_cols = [
            F.coalesce(value.cast("double"), F.lit(_UNKNOWN)) for value in self.numbers
        ]
        feature_cols += [F.coalesce(f"{key}_examples", F.lit(0.0)) for key in text_cols]
        encoded_df = enrich(df.withColumns(text_cols), lookup_tables, [self.row_id])
        return encoded_df.withColumn("vector", array_to_vector(F.array(*feature_cols)))

    def _numeric_label(self) -> Column:
        return F.col(self.label).cast("double").alias("label")

    def _train(self, train_df: DataFrame, models_dir: str) -> str | None:
        """Train and save a model. Return its path, or None if either class has no examples."""
        spark = train_df.sparkSession
        class_counts = self._classes(train_df)
        if not all(class_counts):
            return None
        path = f"{models_dir}/{len(folders.entries(spark, models_dir)) + 1:08d}"
        text_values = train_df.select(
            F.posexplode(F.array(*self.texts)).alias("place", "text")
        )
        text_values.groupBy("place", "text").count().write.parquet(
            f"{path}/text_counts"
        )
        # Bootstrap sampling depends on row position, so fix the order for reproducible training.
        sorted_df = (
            self._with_vectors(train_df, path)
            .repartition(num_partitions_for(spark, sum(class_counts)), self.row_id)
            .sortWithinPartitions(self.row_id)
            .select("vector", self._numeric_label())
        )
        forest = RandomForestClassifier(
            featuresCol="vector", numTrees=50, maxDepth=8, minInstancesPerNode=3, seed=0
        )
        with cached(sorted_df):
            forest.fit(sorted_df).save(f"{path}/forest")
        return path

    def _scores(self, df: DataFrame, model: str | None) -> DataFrame:
        """Score each row with the saved model, defaulting to 0.5 if there is no model."""
        score = F.lit(0.5)
        if model:
            forest = RandomForestClassificationModel.load(f"{model}/forest")
            df = self._with_vectors(df, model)
            df = forest.setRawPredictionCol("").setPredictionCol("").transform(df)
            score = vector_to_array("probability")[1]
        return df.select(self.row_id, score.alias(self.score), self.label)

    def _quality(self, scores: DataFrame, model: str | None) -> DataFrame:
        positives, negatives = self._classes(scores)
        auc = None
        if positives and negatives:
            labeled_df = scores.select(self.score, self._numeric_label()).dropna()
            auc = BinaryClassificationEvaluator(rawPredictionCol=self.score).evaluate(
                labeled_df
            )
        return scores.sparkSession.range(1, numPartitions=1).select(
            F.lit(model).cast("string").alias("model"),
            F.lit(positives).cast("bigint").alias("positives"),
            F.lit(negatives).cast("bigint").alias("negatives"),
            F.lit(auc).cast("double").alias("area_under_roc"),
        )


def _is_before_date(time: str, cutoff: date) -> Column:
    return F.col(time) < F.lit(cutoff.isoformat()).cast(TIME)


def fraud_model_scores(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    train_before: date = TRAIN_BEFORE,
    model: str | None = None,
) -> DataFrame:
    """Train on labelled transactions before `train_before` and score all from that date onward.

    `fraud_score` ranges from 0 to 1. Labels of the scored transactions are included in the output
    and used for evaluation, but never affect the score.
    """
    labels = read_table(spark, source, "transaction_labels").select(
        "transaction_id", "is_fraud"
    )
    is_before_cutoff = _is_before_date("txn_timestamp", train_before)
    df = materialize(
        transaction_features(read_table(spark, source, "txns"))
        .join(labels, "transaction_id", "left")
        .filter(~is_before_cutoff | F.col("is_fraud").isNotNull())
    )
    inputs = numeric_inputs(df), text_inputs()
    classifier = _Classifier("transaction_id", "is_fraud", "fraud_score", *inputs)
    return classifier.run(
        df, is_before_cutoff, output or new_temp_path(spark, "fraud-model"), model
    )


def alert_triage_scores(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    train_before: date = TRAIN_BEFORE,
    model: str | None = None,
) -> DataFrame:
    """Train on resolved alerts raised before `train_before` and predict which others are upheld.

    `triage_score` ranges from 0 to 1, and a low score means low priority. The model uses the
    alert's type, score and transaction, never how it was handled. `upheld` is true for a closed
    alert and false for a false positive.
    """
    status = F.col("alert_status")
    upheld = F.when(status == "closed", True).when(status == "false_positive", False)
    alerts = (
        read_table(spark, source, "fraud_alerts")
        .withColumn("upheld", upheld)
        .select(
            "alert_id",
            "transaction_id",
            "alert_type",
            "alert_score",
            "created_at",
            "upheld",
        )
    )
    txns = transaction_features(read_table(spark, source, "txns"))
    features = txns.select("transaction_id", "features")
    df = materialize(lookup(alerts, features, "transaction_id", ["alert_id"]))

    is_before_cutoff = _is_before_date("created_at", train_before).eqNullSafe(True)
    numeric_cols = [F.col("alert_score"), *numeric_inputs(df)]
    text_cols = [normalize_text("alert_type"), *text_inputs()]
    classifier = _Classifier(
        "alert_id", "upheld", "triage_score", numeric_cols, text_cols
    )
    output = output or new_temp_path(spark, "alert-triage")
    return classifier.run(
        df, is_before_cutoff & F.col("upheld").isNotNull(), output, model
    )

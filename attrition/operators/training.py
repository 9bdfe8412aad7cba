"""Training a boosted-tree churn classifier with MLlib, and saving it with its layout.

The saved pipeline holds the label mapping (``false`` = 0, ``true`` = 1,
fixed rather than learned from label frequencies), the 18-slot feature
assembler and the tree ensemble, so a reloaded model always reads the
same columns in the same order.  A reloaded model is checked to expect
18 features before it is used.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrition import schema as S
from attrition.operators.ensemble import ModelMismatch

# Training settings recorded with the scorer's model.
GBT_PARAMS = dict(
    maxIter=20,
    maxDepth=5,
    stepSize=0.1,
    maxBins=32,
    lossType="logistic",
    impurity="variance",
    subsamplingRate=1.0,
    featureSubsetStrategy="all",
    seed=7154354959492228023,
)
LABELS = ["false", "true"]


def feature_assembler(features: list[str] = S.FEATURES) -> VectorAssembler:
    """Packs the slots into an unscaled vector; area code is a number, not a category."""
    return VectorAssembler(inputCols=features, outputCol="features", handleInvalid="error")


def assemble_features(df: DataFrame, features: list[str] = S.FEATURES) -> DataFrame:
    """Adds the 18-slot ``features`` vector in the model's fixed slot order."""
    return feature_assembler(features).transform(df)


def training_rows(clean: DataFrame) -> DataFrame:
    """Cleaned rows whose label is exactly ``true`` or ``false``."""
    return clean.where(F.col("churn").isin(*LABELS))


def label_indexer(input_col: str = "churn", output_col: str = "label") -> StringIndexerModel:
    """Fixed label mapping ``false`` = 0.0, ``true`` = 1.0, whatever the label frequencies.

    A fitted ``StringIndexer`` would give 0 to the most frequent label,
    which turns the meaning of class 1 upside down on a churn-heavy extract.
    """
    return StringIndexerModel.from_labels(LABELS, inputCol=input_col, outputCol=output_col, handleInvalid="error")


def index_label(df: DataFrame, input_col: str = "churn", output_col: str = "label") -> DataFrame:
    """Add the numeric label of rows whose label is exactly ``true`` or ``false``."""
    return label_indexer(input_col, output_col).transform(df.where(F.col(input_col).isin(*LABELS)))


def gbt_pipeline(**overrides) -> Pipeline:
    params = {**GBT_PARAMS, **overrides}
    indexer = label_indexer()
    gbt = GBTClassifier(featuresCol="features", labelCol="label", **params)
    return Pipeline(stages=[indexer, feature_assembler(), gbt])


def gbt_train(clean: DataFrame, **overrides) -> PipelineModel:
    return gbt_pipeline(**overrides).fit(training_rows(clean))


def model_save(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def model_load(path: str, num_features: int = S.NUM_FEATURES) -> PipelineModel:
    """Load a saved pipeline and refuse it unless its trees expect ``num_features`` slots."""
    model = PipelineModel.load(path)
    gbt = [s for s in model.stages if isinstance(s, GBTClassificationModel)]
    if len(gbt) != 1:
        raise ModelMismatch("saved pipeline holds no boosted-tree classifier")
    if gbt[0].numFeatures != num_features:
        raise ModelMismatch(f"saved model expects {gbt[0].numFeatures} features, the layout has {num_features}")
    indexers = [s for s in model.stages if isinstance(s, StringIndexerModel)]
    if indexers and list(indexers[0].labels) != LABELS:
        raise ModelMismatch(f"saved label mapping {indexers[0].labels} is not {LABELS}")
    return model


def gbt_score(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Churn probability ``p1`` and class (1.0 when p1 > 0.5) from a trained pipeline.

    Rows need no label: the label stage is skipped when scoring.
    """
    stages = [s for s in model.stages if not isinstance(s, StringIndexerModel)]
    out = PipelineModel(stages).transform(df)
    p1 = vector_to_array("probability").getItem(1)
    return out.withColumn("p1", p1).withColumn("prediction", F.when(F.col("p1") > 0.5, 1.0).otherwise(0.0))

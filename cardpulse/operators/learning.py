"""Learning a fraud verdict from the five window counts.

Features are the counts of each payment as its profile history gives them,
as ``log1p`` values plus the ratios of short to long windows, which single
out rapid bursts.  Labels come from resolved disputes.  The model is Spark
ML's gradient-boosted trees, trained and applied on the executors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from cardpulse.schemas import COUNT_COLS

FEATURE_NAMES = [f"log_{c}" for c in COUNT_COLS] + ["burst_1m_1h", "burst_10m_24h"]


def _feature_stage() -> SQLTransformer:
    logs = ", ".join(f"log1p(CAST({c} AS DOUBLE)) AS log_{c}" for c in COUNT_COLS)
    return SQLTransformer(
        statement=(
            f"SELECT *, {logs}, trx_1m / greatest(trx_1h, 1) AS burst_1m_1h, "
            "trx_10m / greatest(trx_24h, 1) AS burst_10m_24h FROM __THIS__"
        )
    )


def fit_legit_model(train: DataFrame, label: str = "label", seed: int = 7) -> PipelineModel:
    """Fit the classifier on rows with the five counts and a 0/1 label.

    The fitted pipeline starts from the five counts, so it can be handed to
    :func:`cardpulse.operators.scoring.score` as a model."""
    pipe = Pipeline(
        stages=[
            _feature_stage(),
            VectorAssembler(inputCols=FEATURE_NAMES, outputCol="features"),
            GBTClassifier(
                labelCol=label, featuresCol="features", maxDepth=4, maxIter=40, stepSize=0.2, seed=seed
            ),
        ]
    )
    return pipe.fit(train)


def fraud_probability(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add fraud_probability (in [0, 1]) to rows carrying the five counts."""
    scored = model.transform(rows)
    return scored.withColumn("fraud_probability", vector_to_array("probability").getItem(1)).drop(
        "features", "rawPrediction", "probability", "prediction", *FEATURE_NAMES
    )

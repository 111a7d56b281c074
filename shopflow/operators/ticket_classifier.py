"""A cheap issue classifier, learnt from tickets that are already labelled.

It is a linear model over hashed words and word pairs. Labelling a ticket with it takes
microseconds on the executors, where a hosted model needs a call each.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.plans.workspace import checkpoint_root

FEATURES = 1 << 14
#: One in so many different texts is held out from learning, to measure the accuracy.
HELD_OUT = 10


def _with_terms(tickets: DataFrame, text: str) -> DataFrame:
    """The words of every text and its pairs of neighbouring words."""
    rows = tickets.withColumn("_words", F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != ""))
    pairs = F.zip_with("_words", F.slice("_words", 2, F.greatest(F.size("_words") - 1, F.lit(0))), lambda a, b: F.concat_ws(" ", a, b))
    return rows.withColumn("terms", F.array_distinct(F.concat("_words", pairs))).drop("_words")


def train(tickets: DataFrame, location: str, text: str = "ticket_text", label: str = "issue_type") -> float | None:
    """Learn ``label`` from ``text``, save the classifier under ``location``, and return its accuracy.

    The accuracy is that on held-out texts, also saved there; None if there are none. Without
    labelled tickets nothing is saved.
    """
    checkpoint_root(tickets.sparkSession)
    labelled = _with_terms(tickets.where(F.col(text).isNotNull() & F.col(label).isNotNull()), text).select("terms", label, F.xxhash64(text).alias("_h"))
    # Learning reads the tickets several times; labels and terms are made once.
    labelled = labelled.checkpoint()
    held_out = F.pmod("_h", F.lit(HELD_OUT)) == 0
    learnt = labelled.where(~held_out)
    if learnt.isEmpty():
        learnt = labelled
        if learnt.isEmpty():
            return None
    names = StringIndexer(inputCol=label, outputCol="number", stringOrderType="alphabetAsc", handleInvalid="skip").fit(learnt)
    steps = [HashingTF(inputCol="terms", outputCol="features", numFeatures=FEATURES, binary=True),
             LogisticRegression(labelCol="number", regParam=1e-3, maxIter=60),
             IndexToString(inputCol="prediction", outputCol="predicted", labels=names.labels)]
    model = Pipeline(stages=steps).fit(names.transform(learnt))
    model.write().save(f"{location}/model")
    tested = model.transform(labelled.where(held_out)).agg(F.avg((F.col("predicted") == F.col(label)).cast("double")).alias("accuracy"))
    accuracy = tested.first().accuracy
    tickets.sparkSession.createDataFrame([(accuracy,)], "accuracy double").write.parquet(f"{location}/accuracy")
    return accuracy


def predict(tickets: DataFrame, location: str, text: str = "ticket_description") -> DataFrame:
    """ticket_id, issue_type and its probability by the classifier saved under ``location``."""
    found = PipelineModel.load(f"{location}/model").transform(_with_terms(tickets, text))
    return found.select("ticket_id", F.col("predicted").alias("issue_type"), F.array_max(vector_to_array("probability")).alias("probability"))

"""The power a turbine should produce, learned from its fleet's history.

A regression tree learns which share of its rated power a turbine of each type
delivers at a wind speed.  The trained model is stored, so that later runs score new
readings without training again, and those readings have no part in it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windward.functions.parsing import is_finite

#: Wind speeds told apart, and readings that a leaf of the tree must rest on.
SPEED_BINS, LEAF_READINGS = 256, 20
#: Readings that one task holds while the tree is trained, about.
TASK_READINGS = 500_000


def usable(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Readings with finite speed and power, of registered turbines, with type and rated power.

    The registry has one row a turbine; Spark broadcasts it if its size allows.
    """
    kinds = registry.select("turbine_id", F.lower(F.trim("model")).alias("kind"), "rated_power_kw")
    kinds = kinds.withColumn("turbine_id", F.col("turbine_id").cast("int"))
    return readings.where(is_finite("wind_speed") & is_finite("power_output")).join(kinds, "turbine_id")


def train(history: DataFrame, path: str) -> None:
    """Fit the model on :func:`usable` readings, at least one, and store it at ``path``, replacing an older one."""
    load = F.try_divide("power_output", "rated_power_kw")
    steps = [
        StringIndexer(inputCol="kind", outputCol="kind_index", handleInvalid="keep"),
        VectorAssembler(inputCols=["wind_speed", "kind_index"], outputCol="features"),
        DecisionTreeRegressor(labelCol="load", maxDepth=12, maxBins=SPEED_BINS, minInstancesPerNode=LEAF_READINGS, seed=1),
    ]
    rows = history.select("wind_speed", "kind", load.alias("load")).where("load is not null")
    # Training keeps its rows in memory by task, so the number of tasks follows that of the rows.
    tasks = -(-rows.count() // TASK_READINGS)
    rows = rows.repartition(tasks) if tasks > 1 else rows
    Pipeline(stages=steps).fit(rows).write().overwrite().save(path)


def score(readings: DataFrame, path: str) -> DataFrame:
    """Expected power and shortfall of :func:`usable` readings, by the model stored at ``path``."""
    scored = PipelineModel.load(path).transform(readings)
    expected = F.greatest(F.lit(0.0), F.col("prediction") * F.col("rated_power_kw"))
    return scored.select("timestamp", "turbine_id", "wind_speed", "power_output", expected.alias("expected_power")).withColumn(
        "shortfall", F.col("expected_power") - F.col("power_output")
    )

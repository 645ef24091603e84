"""Detect faulty blocks from their log lines with a classifier trained on labelled blocks."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, count_if, exp, lit

from millrace.functions import logtext
from millrace.operators.projection import select_once
from millrace.sources.workspace import materialize, materialize_with_metrics


def score_blocks(lines: DataFrame, labels: DataFrame) -> DataFrame:
    """Return every block in the log with its ``line_count`` and ``score``, the probability that it is faulty.

    ``labels`` has ``block_id`` and ``faulty``. A logistic regression is fitted on fault indicators from each block's
    log lines. Unless both classes have labelled examples, all blocks get the same score.
    """
    blocks = materialize(extract_block_features(lines))
    # Features are binary, so any number of labelled blocks aggregates to a few weighted examples.
    examples, metrics = materialize_with_metrics(
        blocks.join(labels, "block_id")
        .groupBy("symptoms", col("faulty").cast("double").alias("label"))
        .count(),
        faulty=coalesce(F.sum(col("count") * col("label")), lit(0)),
        labelled=coalesce(F.sum("count"), lit(0)),
    )
    if metrics["faulty"] in (0, metrics["labelled"]):
        score = lit((metrics["faulty"] + 1) / (metrics["labelled"] + 2))
    else:
        estimator = LogisticRegression(weightCol="count", regParam=1e-3, tol=1e-4)
        model = estimator.fit(
            examples.withColumn("features", array_to_vector(col("symptoms")))
        )
        weighted_features = (
            col("symptoms")[index] * weight
            for index, weight in enumerate(model.coefficients)
        )
        score = 1 / (1 + exp(-sum(weighted_features, lit(model.intercept))))
    return blocks.select("block_id", "line_count", score.alias("score"))


def extract_block_features(lines: DataFrame) -> DataFrame:
    """Return each block's ``line_count`` and ``symptoms``, an array of binary (0/1) fault indicators."""
    line = col("line")
    events = select_once(
        lines.filter(line.contains("blk_")),
        logtext.block_id(line).alias("block_id"),
        logtext.log_level(line).alias("level"),
        logtext.block_size(line).alias("size"),
        line.contains(logtext.OPENING).alias("opens"),
        line.contains(logtext.SEALED).alias("seals"),
        line.contains(" stalled ").alias("stalls"),
    )
    return (
        events.filter("block_id != ''")
        .groupBy("block_id")
        .agg(
            count("*").alias("line_count"),
            array(*_fault_indicators()).cast("array<double>").alias("symptoms"),
        )
    )


def _fault_indicators() -> list[Column]:
    open_count = count_if("opens")
    seal_count = count_if("seals")
    level = col("level")
    return [
        open_count < logtext.REPLICATION_FACTOR,
        open_count < logtext.REPLICATION_FACTOR - 1,
        seal_count < logtext.REPLICATION_FACTOR,
        seal_count == 0,
        seal_count < open_count,
        ~F.min("size").eqNullSafe(F.max("size")),
        count_if("stalls") > 0,
        count_if(level == "WARN") > 0,
        count_if(level.isin("ERROR", "FATAL")) > 0,
    ]

"""No-show risk of upcoming bookings, learned from past runs with Spark ML.

Labels come from each booking's current state: attended (Явка) is 0, a no-show
(exactly Неявка) on a day before the export that holds it is 1.  Features are
the cabinet, the branch, the weekday, the hour and the off-schedule (midnight)
flag, one-hot encoded; a regularised logistic regression is fitted on Spark's
distributed optimiser and scores the later bookings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxaudit.config import STATUS_ATTENDED, STATUS_NO_SHOW
from rxaudit.functions import as_date, parse_cell_timestamp
from rxaudit.plans.booking_state import BOOKING_ID, identified_bookings
from rxaudit.sources.storage import saved

TRAIN_BEFORE = dt.date(2024, 3, 1)
CATEGORICAL = ["cabinet_id", "branch", "weekday", "hour", "off_schedule"]


def labelled_bookings(bookings: DataFrame) -> DataFrame:
    """Current state of each booking with its features and 0/1 label."""
    latest = F.max(F.struct("exported_at", "source_file", "row_no", "status", "export_date", "branch"))
    states = identified_bookings(bookings).groupBy(*BOOKING_ID).agg(latest.alias("latest")).select(
        *BOOKING_ID, "latest.status", "latest.export_date", "latest.branch"
    )
    ts = parse_cell_timestamp(F.col("appointment_time"))
    label = (
        F.when(F.col("status") == STATUS_ATTENDED, F.lit(0.0))
        .when(
            (F.col("status") == STATUS_NO_SHOW) & (F.col("visit_day") < F.col("export_date")),
            F.lit(1.0),
        )
    )
    return (
        states.withColumn("ts", ts)
        .withColumn("visit_day", F.col("ts").cast("date"))
        .filter(F.col("visit_day").isNotNull())
        .withColumn("label", label)
        .filter(F.col("label").isNotNull())
        .select(
            *BOOKING_ID,
            "visit_day",
            "label",
            F.coalesce("branch", F.lit("(none)")).alias("branch"),
            F.dayofweek("ts").cast("string").alias("weekday"),
            F.hour("ts").cast("string").alias("hour"),
            ((F.hour("ts") == 0) & (F.minute("ts") == 0)).cast("string").alias("off_schedule"),
        )
    )


def no_show_model(reg_param: float = 0.01) -> Pipeline:
    """Untrained model of rows that stand for ``n`` bookings each."""
    indexers = [
        StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL
    ]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_ix" for c in CATEGORICAL],
        outputCols=[f"{c}_oh" for c in CATEGORICAL],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(inputCols=[f"{c}_oh" for c in CATEGORICAL], outputCol="features")
    lr = LogisticRegression(labelCol="label", featuresCol="features", weightCol="n", regParam=reg_param)
    return Pipeline(stages=[*indexers, encoder, assembler, lr])


def fit_no_show_model(train: DataFrame, reg_param: float = 0.01) -> PipelineModel:
    """The model of all ``train`` bookings, fitted on one weighted row per kind of booking.

    There are only so many cabinets, weekdays and hours, so the optimiser's passes do not
    grow with the bookings.  Spark divides a weighted variance by n - sum(n_i^2) / n, not by
    n - 1; the penalty, which is on that scale, makes up for it.
    """
    kinds = saved(train.groupBy(*CATEGORICAL, "label").agg(F.count(F.lit(1)).cast("double").alias("n")), "booking-kinds")
    total, squares = kinds.agg(F.sum("n"), F.sum(F.col("n") * F.col("n"))).first()
    scale = (total - squares / total) / (total - 1) if total and total > 1 else 1.0
    return no_show_model(reg_param * scale).fit(kinds)


def no_show_risk(bookings: DataFrame, split_day=TRAIN_BEFORE) -> DataFrame:
    """p_no_show of every labelled booking visited on or after ``split_day``."""
    data = saved(labelled_bookings(bookings), "labelled-bookings")
    cut = as_date(split_day)
    score = data.filter(F.col("visit_day") >= cut)
    model = fit_no_show_model(data.filter(F.col("visit_day") < cut))
    return model.transform(score).select(
        *BOOKING_ID,
        F.get(vector_to_array("probability"), 1).alias("p_no_show"),
    )


def labels_of_scored(bookings: DataFrame, split_day=TRAIN_BEFORE) -> DataFrame:
    """The true labels of the bookings ``no_show_risk`` scores, for evaluation."""
    return labelled_bookings(bookings).filter(F.col("visit_day") >= as_date(split_day)).select(
        *BOOKING_ID, "label"
    )

"""No-show risk: a logistic-regression model trained and scored with Spark ML.

Labelled bookings are held ('Completed' = 0) or missed ('No-show' = 1)
appointments before the scoring date. Features come from the booking (visit
type, weekday, month), the patient (age band, gender, insurance) and the
doctor (department, years of experience). The feature table is checkpointed
once, so the several passes of fitting read it instead of recomputing the
joins, and a lost executor does not replay them either. It is spread over
one partition per two cores so the fitting passes run on every core.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import checkpoint_root
from ..sources.scratch import Scratch
from ..functions.columns import iso_weekday, staged_age

CATEGORICAL = ["visit_type", "weekday", "month", "department", "gender", "insurance_type", "age_band"]
NUMERIC = ["experience_years"]


def booking_features(appointments: DataFrame, patients: DataFrame, doctors: DataFrame) -> DataFrame:
    """Booking rows of the given patients, joined to one patient row and one doctor row each."""
    pats = patients.select(
        "patient_id", "gender", "insurance_type",
        (F.least(staged_age("age"), F.lit(100)) / 10).cast("int").cast("string").alias("age_band"))
    # Doctors may be listed more than once; keep the first row per id.
    docs = doctors.where(F.col("doctor_id").isNotNull()).groupBy("doctor_id").agg(
        F.min(F.struct("department", "experience_years")).alias("d")
    ).select("doctor_id", "d.department", "d.experience_years")
    return (
        appointments.join(pats, "patient_id").join(docs, "doctor_id", "left")
        .withColumn("weekday", iso_weekday("appointment_date").cast("string"))
        .withColumn("month", F.month("appointment_date").cast("string"))
        .withColumn("experience_years", F.coalesce(F.col("experience_years").cast("double"), F.lit(0.0)))
    )


def no_show_scores(appointments: DataFrame, clean_patients: DataFrame, doctors: DataFrame,
                   score_from: str = "2025-01-01", holdout_modulus: int = 5) -> DataFrame:
    """Probability of a no-show for held-out labelled bookings and for future bookings.

    Training uses labelled bookings with appointment_id mod ``holdout_modulus``
    not 0; those with 0 form the held-out split. Future bookings are those
    still 'Scheduled' on or after ``score_from``. One row per booking id and
    split (repeated rows of a booking are averaged).
    """
    start = F.lit(score_from).cast(T.DateType())
    is_labelled = (F.col("appointment_date") < start) & F.col("status").isin("Completed", "No-show")
    is_future = (F.col("status") == "Scheduled") & (F.col("appointment_date") >= start)
    split = (F.when(is_labelled & ((F.col("appointment_id") % holdout_modulus) == 0), "holdout")
             .when(is_labelled, "train").when(is_future, "future"))
    spark = appointments.sparkSession
    checkpoint_root(spark)
    rows = (
        booking_features(appointments, clean_patients, doctors)
        .withColumn("split", split).where(F.col("split").isNotNull())
        .withColumn("label", F.when(F.col("status") == "No-show", 1.0).otherwise(0.0))
        .select("appointment_id", "split", "label", *CATEGORICAL, *NUMERIC)
        .repartition(spark.sparkContext.defaultParallelism * 2, "appointment_id")
        .checkpoint(eager=True)
    )
    train_rows = rows.where(F.col("split") == "train")

    features = Pipeline(stages=[
        StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_ix" for c in CATEGORICAL],
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL],
                      outputCols=[f"{c}_oh" for c in CATEGORICAL], handleInvalid="keep"),
        VectorAssembler(inputCols=[f"{c}_oh" for c in CATEGORICAL] + NUMERIC,
                        outputCol="features", handleInvalid="keep"),
    ]).fit(train_rows)
    # The optimiser passes over the training vectors many times; keep them
    # (spilling to disk if needed) for the length of the fit only.
    vectors = features.transform(train_rows).select("label", "features").persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=20,
                                   regParam=0.001).fit(vectors)
    finally:
        vectors.unpersist()

    # A model just fitted holds on to its session and cannot be sent to executors once that session has observed a
    # query; one read back from storage does not.
    path = Scratch(spark, "no-show").path("model")
    model.write().save(path)
    model = LogisticRegressionModel.load(path)
    scored = model.transform(features.transform(rows.where(F.col("split") != "train")))
    prob = vector_to_array("probability")[1]
    return (
        scored.groupBy("appointment_id", "split").agg(F.avg(prob).alias("no_show_probability"))
        .select("appointment_id", "split",
                F.least(F.greatest("no_show_probability", F.lit(0.0)), F.lit(1.0)).alias("no_show_probability"))
    )

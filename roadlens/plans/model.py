"""Probability that a person in a crash is killed, from person and unit
attributes, with Spark ML.

The label is ``PRSN_INJRY_SEV_ID = 'KILLED'``; persons with no usable
severity are left out.  Categorical attributes are indexed and one-hot
encoded (unseen values get their own slot), age is kept with a missing
flag, and a logistic regression is fitted.  Crashes are split by
``CRASH_ID`` so that all persons of a crash fall on the same side.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.plans.current import current_units
from roadlens.schema import PERSON_KEY, UNIT_KEY

PERSON_CATEGORIES = (
    "PRSN_GNDR_ID",
    "PRSN_TYPE_ID",
    "PRSN_REST_ID",
    "PRSN_HELMET_ID",
    "PRSN_ALC_RSLT_ID",
)
UNIT_CATEGORIES = ("VEH_BODY_STYL_ID", "UNIT_DESC_ID")
UNUSABLE_SEVERITY = ("UNKNOWN", "NA")
HOLDOUT_MODULUS = 5


def labelled_persons(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Distinct persons with a usable severity, their features and label.
    The unit attributes come from the current unit (NULL when missing)."""
    sev = F.col("PRSN_INJRY_SEV_ID")
    vehicles = current_units(units, UNIT_CATEGORIES)
    people = persons.where(sev.isNotNull() & ~sev.isin(*UNUSABLE_SEVERITY)).select(
        *PERSON_KEY, "PRSN_AGE", *PERSON_CATEGORIES, (sev == "KILLED").cast("double").alias("label")
    )
    rows = people.join(vehicles, list(UNIT_KEY), "left")
    filled = [F.coalesce(F.col(c), F.lit("<null>")).alias(c) for c in PERSON_CATEGORIES + UNIT_CATEGORIES]
    age = F.col("PRSN_AGE")
    plausible = age.between(1, 110)
    return rows.select(
        *PERSON_KEY,
        *filled,
        F.when(plausible, age).otherwise(F.lit(0)).cast("double").alias("age"),
        F.when(plausible, 0.0).otherwise(1.0).alias("age_missing"),
        "label",
    )


def is_holdout(crash_id: str = "CRASH_ID") -> F.Column:
    return F.pmod(F.col(crash_id), F.lit(HOLDOUT_MODULUS)) == 0


def severity_pipeline() -> Pipeline:
    cats = list(PERSON_CATEGORIES + UNIT_CATEGORIES)
    indexer = StringIndexer(
        inputCols=cats, outputCols=[f"{c}_ix" for c in cats], handleInvalid="keep", stringOrderType="frequencyDesc"
    )
    encoder = OneHotEncoder(
        inputCols=[f"{c}_ix" for c in cats], outputCols=[f"{c}_oh" for c in cats], handleInvalid="keep"
    )
    assembler = VectorAssembler(inputCols=[f"{c}_oh" for c in cats] + ["age", "age_missing"], outputCol="features")
    lr = LogisticRegression(maxIter=30, regParam=0.001, elasticNetParam=0.0)
    return Pipeline(stages=[indexer, encoder, assembler, lr])


def train_severity_model(persons: DataFrame, units: DataFrame, model_path: str | None = None) -> PipelineModel:
    """Fit on crashes outside the hold-out (``CRASH_ID mod 5 <> 0``) and,
    when a path is given, store the fitted pipeline there (replacing it)."""
    data = labelled_persons(persons, units)
    # The fit passes over the training rows once per indexer and once per
    # solver iteration; keep them (spilling to disk if need be) for the fit
    # only.  Lost blocks are recomputed from the plan.
    train = data.where(~is_holdout()).dropDuplicates(list(PERSON_KEY)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = severity_pipeline().fit(train)
    finally:
        train.unpersist()
    if model_path is not None:
        model.write().overwrite().save(model_path)
    return model


def score_holdout(model: PipelineModel, persons: DataFrame, units: DataFrame) -> DataFrame:
    """One row per distinct person key of the held-out crashes that has a
    label, with its probability of being killed."""
    test = labelled_persons(persons, units).where(is_holdout()).dropDuplicates(list(PERSON_KEY))
    scored = model.transform(test)
    return scored.select(*PERSON_KEY, vector_to_array("probability")[1].alias("p_killed"))


def severity_risk_model(persons: DataFrame, units: DataFrame, model_path: str | None = None) -> DataFrame:
    """Train, store and score the hold-out in one call."""
    model = train_severity_model(persons, units, model_path)
    return score_holdout(model, persons, units)

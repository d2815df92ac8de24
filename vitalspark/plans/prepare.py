"""Raw indicator returns to the model-ready table.

The preparation runs in three saved stages:

1. without population and the bookkeeping columns, money cleaned to an
   integer, every numeric NULL or NaN zero-filled;
2. development status encoded as a dense integer code, country dropped;
3. the log target ``log_rate = ln(1 + life_expectancy)`` added.

Each stage is a single projection over the previous one (stage 2 adds a
size-checked broadcast join with the status dictionary), so the whole preparation
is scan -> project -> write with no shuffle of the rows. Stages are written
to the shared folder and read back, which cuts lineage and lets a stopped
run resume from its last complete stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.functions.columns import clean_amount, log_transform
from vitalspark.operators.clean import encode_labels, fill_missing, fit_labels
from vitalspark.sources.stages import complete_attempt, read_stage, write_stage

LABEL = "life_expectancy"
LOG_LABEL = "log_rate"
MONEY = "gdp"
STATUS = "status"
STATUS_CODE = "status_code"

# Columns that never enter the model table.
STAGE1_DROP = ["population", "area_code", "received_at", "batch_file", "remarks"]
STAGE2_DROP = ["country"]

# The 19 model features, in the order they enter the feature vector.
FEATURES = [
    "year",
    "status_code",
    "adult_mortality",
    "infant_deaths",
    "alcohol",
    "percentage_expenditure",
    "hepatitis_b",
    "measles",
    "bmi",
    "under_five_deaths",
    "polio",
    "total_expenditure",
    "diphtheria",
    "hiv_aids",
    "gdp",
    "thinness_1_19_years",
    "thinness_5_9_years",
    "income_composition_of_resources",
    "schooling",
]
LABELS = [LABEL, LOG_LABEL]

STAGES = ("stage1_cleaned", "stage2_encoded", "stage3_model")


def clean_stage(panel: DataFrame) -> DataFrame:
    """Stage 1: drop population and bookkeeping, clean money, zero-fill."""
    df = panel.drop(*STAGE1_DROP).withColumn(MONEY, clean_amount(MONEY))
    return fill_missing(df, 0)


def encode_stage(cleaned: DataFrame) -> DataFrame:
    """Stage 2: replace status by its code, in place; drop country."""
    dictionary = fit_labels(cleaned, STATUS, STATUS_CODE)
    encoded = encode_labels(cleaned, STATUS, dictionary, STATUS_CODE)
    cols = [STATUS_CODE if c == STATUS else c for c in cleaned.columns if c not in STAGE2_DROP]
    return encoded.select(*[F.col(c) for c in cols])


def log_stage(encoded: DataFrame) -> DataFrame:
    """Stage 3: add the log target."""
    return encoded.withColumn(LOG_LABEL, log_transform(LABEL))


def model_table(panel: DataFrame) -> DataFrame:
    """The model-ready table as one lazy plan, without saving stages."""
    return log_stage(encode_stage(clean_stage(panel)))


def prepare_model_table(panel: DataFrame, stage_root: str) -> DataFrame:
    """Run all three stages, writing and reloading each; return stage 3."""
    return resume_model_table(panel, stage_root)


def resume_model_table(panel: DataFrame, stage_root: str) -> DataFrame:
    """Continue a preparation from its last complete stage under ``stage_root``.

    Stages already committed are reused; partial writes are ignored and the
    remaining stages are written. With no stage present this is a full run.
    The result is the same table as an uninterrupted run.
    """
    spark = panel.sparkSession
    steps = (clean_stage, encode_stage, log_stage)
    current = panel
    for name, step in zip(STAGES, steps):
        done = complete_attempt(spark, stage_root, name)
        if done is None:
            done = write_stage(step(current), stage_root, name)
        current = read_stage(spark, done)
    return current

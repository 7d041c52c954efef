"""Default diagnoses used to seed a new warehouse when no catalogue is supplied."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wardlens.sources.literals import create_literal_df

# Ten common causes of readmission: id, name, ICD-10 code, category and severity.
STARTER_CONDITIONS = (
    ("C10001", "Diabetes Mellitus Type 2", "E11.9", "Endocrine", "Moderate"),
    ("C10002", "Hypertension", "I10", "Cardiovascular", "Moderate"),
    ("C10003", "Congestive Heart Failure", "I50.9", "Cardiovascular", "Severe"),
    ("C10004", "COPD", "J44.9", "Respiratory", "Severe"),
    ("C10005", "Acute Myocardial Infarction", "I21.9", "Cardiovascular", "Critical"),
    ("C10006", "Pneumonia", "J18.9", "Respiratory", "Severe"),
    ("C10007", "Chronic Kidney Disease", "N18.9", "Renal", "Severe"),
    ("C10008", "Sepsis", "A41.9", "Infectious", "Critical"),
    ("C10009", "Stroke", "I63.9", "Neurological", "Critical"),
    ("C10010", "Atrial Fibrillation", "I48.91", "Cardiovascular", "Moderate"),
)


def starter_conditions(spark: SparkSession) -> DataFrame:
    """Return `STARTER_CONDITIONS` as a `medical_conditions` DataFrame."""
    schema = "condition_id string, condition_name string, icd10_code string, category string, severity_level string"
    return create_literal_df(spark, STARTER_CONDITIONS, schema).withColumn(
        "description", lit(None)
    )

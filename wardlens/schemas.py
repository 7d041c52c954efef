"""Schemas for the warehouse tables and their two source feeds."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    IntegralType,
    LongType,
    NullType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
MONEY = DecimalType(12, 2)

# Populated at load time, so it is optional in the input.
LOAD_TIMESTAMP_COLUMN = "created_date"

# The year of `admission_date`. Partitioning stays by it lets date-filtered reports prune older partitions.
STAY_PARTITION_COLUMN = "admission_year"


class SchemaError(ValueError):
    """Raised when a required column is missing or cannot be safely cast to its declared type."""


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


SCHEMAS: dict[str, StructType] = {
    "patients": _build_schema(
        patient_id=TEXT,
        first_name=TEXT,
        last_name=TEXT,
        date_of_birth=DATE,
        gender=TEXT,
        blood_type=TEXT,
        phone=TEXT,
        email=TEXT,
        address=TEXT,
        city=TEXT,
        state=TEXT,
        zip_code=TEXT,
        country=TEXT,
        emergency_contact_name=TEXT,
        emergency_contact_phone=TEXT,
        insurance_provider=TEXT,
        insurance_policy_number=TEXT,
    ),
    "hospitals": _build_schema(
        hospital_id=TEXT,
        hospital_name=TEXT,
        address=TEXT,
        city=TEXT,
        state=TEXT,
        zip_code=TEXT,
        phone=TEXT,
        total_beds=INT,
        available_beds=INT,
        hospital_type=TEXT,
        trauma_level=TEXT,
        created_date=TIMESTAMP_NTZ,
    ),
    "departments": _build_schema(
        department_id=TEXT,
        hospital_id=TEXT,
        department_name=TEXT,
        department_type=TEXT,
        head_physician=TEXT,
        total_beds=INT,
        available_beds=INT,
        created_date=TIMESTAMP_NTZ,
    ),
    "medical_conditions": _build_schema(
        condition_id=TEXT,
        condition_name=TEXT,
        icd10_code=TEXT,
        category=TEXT,
        severity_level=TEXT,
        description=TEXT,
        created_date=TIMESTAMP_NTZ,
    ),
    "admissions": _build_schema(
        admission_id=TEXT,
        patient_id=TEXT,
        hospital_id=TEXT,
        department_id=TEXT,
        admission_date=TIMESTAMP_NTZ,
        discharge_date=TIMESTAMP_NTZ,
        admission_type=TEXT,
        admission_source=TEXT,
        primary_diagnosis_id=TEXT,
        secondary_diagnoses=TEXT,
        attending_physician=TEXT,
        length_of_stay_days=INT,
        patient_age_at_admission=INT,
        readmission_flag=INT,
        readmission_within_30days=INT,
        previous_admission_id=TEXT,
        discharge_disposition=TEXT,
        mortality_flag=INT,
        icu_stay_flag=INT,
        icu_days=INT,
    ),
    "billing": _build_schema(
        billing_id=TEXT,
        admission_id=TEXT,
        total_charges=MONEY,
        insurance_covered=MONEY,
        patient_responsibility=MONEY,
        payment_status=TEXT,
        billing_date=DATE,
        payment_date=DATE,
    ),
    "patient_procedures": _build_schema(admission_id=TEXT, procedure_id=TEXT),
    "patient_medications": _build_schema(admission_id=TEXT, medication_id=TEXT),
    "lab_results": _build_schema(
        admission_id=TEXT, lab_result_id=TEXT, abnormal_flag=TEXT
    ),
    "patient_medical_history": _build_schema(patient_id=TEXT, condition_id=TEXT),
    "stay_intake": _build_schema(
        intake_seq=BIGINT,
        received_at=TIMESTAMP_NTZ,
        admission_id=TEXT,
        patient_id=TEXT,
        hospital_id=TEXT,
        department_id=TEXT,
        admission_date=TIMESTAMP_NTZ,
        admission_type=TEXT,
        admission_source=TEXT,
        primary_diagnosis_id=TEXT,
        attending_physician=TEXT,
        raw_los=DecimalType(6, 2),
        discharge_disposition=TEXT,
        mortality_flag=INT,
        days_to_death=INT,
        icu_stay_flag=INT,
        raw_icu_days=INT,
        ancillary=DecimalType(10, 2),
        coverage_rate=DecimalType(5, 4),
        payment_status=TEXT,
        payment_lag=INT,
    ),
    "billing_csv_lines": _build_schema(line_seq=BIGINT, file_name=TEXT, line_text=TEXT),
}

# Primary key column (unique and non-null) for each table that has one.
PRIMARY_KEYS = {
    "patients": "patient_id",
    "hospitals": "hospital_id",
    "departments": "department_id",
    "medical_conditions": "condition_id",
    "admissions": "admission_id",
    "billing": "billing_id",
}


def extend_schema(table: str, **types: DataType) -> StructType:
    """Return the declared schema of `table` with additional columns appended."""
    return StructType([*SCHEMAS[table], *_build_schema(**types)])


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Cast and reorder the columns of `df` to match the schema of `table`, or raise `SchemaError`.

    Columns are matched case-insensitively by name, never by position. Undeclared columns are dropped.
    Time zone-aware timestamps are converted to wall-clock time in the session time zone.
    """
    expected_schema = SCHEMAS[table]
    if [(field.name, field.dataType) for field in df.schema] == [
        (f.name, f.dataType) for f in expected_schema
    ]:
        return df

    source_fields = {field.name.lower(): field for field in df.schema}
    errors, cast_exprs = [], []
    for field in expected_schema:
        source_field = source_fields.get(field.name)
        target_type = field.dataType.simpleString()
        if source_field is None and field.name != LOAD_TIMESTAMP_COLUMN:
            errors.append(f"{field.name} is missing")
        elif source_field is not None and not _can_safely_cast(
            source_field.dataType, field.dataType
        ):
            errors.append(
                f"{field.name} is {source_field.dataType.simpleString()}, not {target_type}"
            )
        else:
            source_expr = "NULL" if source_field is None else f"`{source_field.name}`"
            cast_exprs.append(f"CAST({source_expr} AS {target_type}) AS {field.name}")
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")
    return df.selectExpr(*cast_exprs)


def _can_safely_cast(source_type: DataType, target_type: DataType) -> bool:
    if isinstance(source_type, IntegralType):
        return isinstance(target_type, IntegralType | DecimalType)
    if isinstance(source_type, DecimalType) and isinstance(target_type, DecimalType):
        return source_type.scale <= target_type.scale
    if target_type == TIMESTAMP_NTZ and isinstance(
        source_type, DateType | TimestampType
    ):
        return True
    return source_type == target_type or isinstance(source_type, NullType)

"""Record-level audits for orphaned foreign keys and violations of the loader's validation rules.

Each audit writes its row-level findings to a new directory and returns a summary.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from wardlens.functions.clinical import EXPIRED, is_open, is_paid, is_set
from wardlens.schemas import PRIMARY_KEYS
from wardlens.sources.scratch import written
from wardlens.sources.tables import Tables

# Child table -> {foreign key column: parent table}.
FOREIGN_KEYS = {
    "departments": {"hospital_id": "hospitals"},
    "admissions": {
        "patient_id": "patients",
        "hospital_id": "hospitals",
        "department_id": "departments",
        "primary_diagnosis_id": "medical_conditions",
        "previous_admission_id": "admissions",
    },
    "billing": {"admission_id": "admissions"},
    "patient_procedures": {"admission_id": "admissions"},
    "patient_medications": {"admission_id": "admissions"},
    "lab_results": {"admission_id": "admissions"},
    "patient_medical_history": {
        "patient_id": "patients",
        "condition_id": "medical_conditions",
    },
}


def find_orphan_keys(tables: Tables) -> DataFrame:
    """Return each foreign key value missing from its parent table, with its table, column and `row_count`."""
    foreign_keys_by_parent: dict[str, list[tuple[str, str]]] = {}
    for table, columns in FOREIGN_KEYS.items():
        for column, parent in columns.items():
            foreign_keys_by_parent.setdefault(parent, []).append((table, column))
    return reduce(
        DataFrame.union,
        (
            _find_orphans_for_parent(tables, parent, columns)
            for parent, columns in foreign_keys_by_parent.items()
        ),
    )


def orphan_key_audit(tables: Tables, findings_dir: str) -> DataFrame:
    """Write `find_orphan_keys` results to `findings_dir` and count null and orphaned rows per foreign key."""
    orphan_counts_df = (
        written(find_orphan_keys(tables), findings_dir)
        .groupBy("child_table", "child_column")
        .agg(F.sum("row_count").alias("orphan_rows"), count("*").alias("orphan_keys"))
    )
    row_count_dfs = [
        tables[table]
        .agg(
            count("*").alias("total_rows"),
            *(count_if(isnull(name)).alias(name) for name in columns),
        )
        .unpivot("total_rows", list(columns), "child_column", "null_rows")
        .withColumn("child_table", lit(table))
        for table, columns in FOREIGN_KEYS.items()
    ]
    return (
        reduce(DataFrame.union, row_count_dfs)
        .join(orphan_counts_df, ["child_table", "child_column"], "left")
        .fillna(0)
    )


def get_validation_rules() -> dict[str, dict[str, Column]]:
    """Return violation conditions by table and rule name. A condition that evaluates to null is not a violation."""
    length_of_stay = col("length_of_stay_days")
    icu_days = col("icu_days")
    total_shares = col("insurance_covered") + col("patient_responsibility")
    return {
        "admissions": {
            "discharge_before_admission": col("discharge_date") < col("admission_date"),
            "length_below_one": length_of_stay < 1,
            "icu_days_too_many": icu_days > length_of_stay / 2,
            "icu_days_without_flag": (icu_days > 0) & ~is_set("icu_stay_flag"),
            "flag30_without_flag90": is_set("readmission_within_30days")
            & ~is_set("readmission_flag"),
            "link_flag_mismatch": is_set("readmission_flag")
            != col("previous_admission_id").isNotNull(),
            "death_mismatch": is_set("mortality_flag")
            != col("discharge_disposition").eqNullSafe(EXPIRED),
        },
        "billing": {
            "shares_mismatch": F.abs(total_shares - col("total_charges")) * 100 > 1,
            "unknown_status": ~is_paid() & ~is_open(),
            "payment_date_mismatch": is_paid() != col("payment_date").isNotNull(),
            "paid_before_billed": col("payment_date") < col("billing_date"),
        },
    }


def find_rule_violations(tables: Tables) -> DataFrame:
    """Return one row per record and violated rule."""
    violation_dfs = [
        tables[table].select(
            lit(table).alias("table_name"),
            col(PRIMARY_KEYS[table]).alias("record_id"),
            explode(
                array(*(when(is_violated, name) for name, is_violated in rules.items()))
            ).alias("rule_name"),
        )
        for table, rules in get_validation_rules().items()
    ]
    return reduce(DataFrame.union, violation_dfs).where(col("rule_name").isNotNull())


def record_rule_audit(tables: Tables, findings_dir: str) -> DataFrame:
    """Write `find_rule_violations` results to `findings_dir` and count checked rows and violations per rule."""
    violation_counts_df = (
        written(find_rule_violations(tables), findings_dir)
        .groupBy("rule_name")
        .agg(count("*").alias("violations"))
    )
    row_count_dfs = [
        tables[table]
        .agg(count("*").alias("rows_checked"))
        .select(explode(lit(list(rules))).alias("rule_name"), "rows_checked")
        for table, rules in get_validation_rules().items()
    ]
    return (
        reduce(DataFrame.union, row_count_dfs)
        .join(violation_counts_df, "rule_name", "left")
        .fillna(0)
    )


def _find_orphans_for_parent(
    tables: Tables, parent: str, foreign_keys: list[tuple[str, str]]
) -> DataFrame:
    """Find orphaned references to `parent`, aggregating across foreign keys so each value is looked up once."""
    reference_dfs = []
    count_exprs = []
    finding_structs = []
    for index, (table, column) in enumerate(foreign_keys):
        reference_dfs.append(
            tables[table].select(
                col(column).alias("value"), lit(index).alias("referrer")
            )
        )
        count_exprs.append(count_if(col("referrer") == index).alias(f"uses_{index}"))
        labels = [lit(table).alias("child_table"), lit(column).alias("child_column")]
        finding_structs.append(
            struct(*labels, "value", col(f"uses_{index}").alias("row_count"))
        )
    return (
        reduce(DataFrame.union, reference_dfs)
        .where(col("value").isNotNull())
        .groupBy("value")
        .agg(*count_exprs)
        .join(
            tables[parent].select(col(PRIMARY_KEYS[parent]).alias("value")),
            "value",
            "left_anti",
        )
        .select(inline(array(*finding_structs)))
        .where(col("row_count") > 0)
    )

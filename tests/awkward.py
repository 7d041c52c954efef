"""Generate small tables that cover the edge cases their constraints allow.

All data is synthetic, including the patients and the malformed lines. Foreign keys are skewed, with one
value in a third of the rows, and some are orphaned. Any non-ID column may be null, timestamps tie
or fall on boundaries, and readmission chains include branches, cycles and long paths.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from wardlens.schemas import SCHEMAS

NUM_STAYS = 900
NUM_PATIENTS = 120

# Reporting period boundaries, and local times that DST transitions skip or repeat in some time zones.
BOUNDARY_TIMES = [
    datetime(2022, 12, 31),
    datetime(2023, 12, 30, 23, 59, 59, 999999),
    datetime(2023, 12, 31),
    datetime(2024, 1, 1),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 11, 3, 1, 30, 0, 7),
    datetime(2024, 12, 1),
    datetime(2024, 12, 31, 23, 59, 59, 999999),
    datetime(2025, 1, 1),
]
EDGE_CASE_STRINGS = [
    "Ann",
    "ann",
    " padded ",
    "",
    'a "b", c',
    "back\\slash\\",
    "one\ntwo\r\nthree\r",
    "#1",
    "Zoë",
    "𝔘" * 250,
]
PAYMENT_STATUSES = [
    "Paid",
    "Paid",
    "Partial",
    "Pending",
    "Outstanding",
    "paid",
    "Paid ",
    "Written Off",
]
MALFORMED_CSV_LINES = [
    "",
    " ",
    ",,,,,,,",
    "B1,,,,,,",
    "B1,,,,,,,,",
    "B2,A1,$18.00,,,,,",
    "B3,A1,1.234,,,,,",
    "B4,A1,12345678901,,,,,",
    "B5,A1,1.,.5,,,,",
    "B6,A1,١٢,,,,,",
    "B7,A1,,,,,2025-02-29,",
    "B8,A1,,,,,2025-3-01,",
    "B9,A1,,,,,,2025-03-01\n",
    'B10,A1,,,,"Paid, late",,',
    ",".join(SCHEMAS["billing"].names),
    ",".join(SCHEMAS["billing"].names).upper(),
    ",".join(SCHEMAS["billing"].names).replace("s", "ſ"),
]


class _RandomDataGenerator(Random):
    def reference(self, prefix: str, n_keys: int) -> str:
        """Return a skewed foreign key: the first ID a third of the time, and occasionally a nonexistent ID."""
        return f"{prefix}{1 if self.random() < 1 / 3 else self.randint(1, n_keys + 1 + n_keys // 20)}"

    def moment(self) -> datetime:
        if self.random() < 0.25:
            return self.choice(BOUNDARY_TIMES) - timedelta(
                days=self.choice([0, 0, 1, 2, 31, 32, 92])
            )
        return datetime(2022, 10, 1) + timedelta(
            days=self.randrange(840), hours=self.choice([0, 0, 7, 19])
        )

    def money(self) -> Decimal:
        return (
            Decimal(
                self.choice(
                    [0, 10050, -10050, self.randrange(10**7), self.randrange(10**7)]
                )
            )
            / 100
        )

    def flag(self) -> int:
        return self.choices([0, 1, 2], [12, 7, 1])[0]

    def holes(self, **row: object) -> dict[str, object]:
        return {
            name: None if self.random() < 0.06 else value for name, value in row.items()
        }

    def stay(self) -> dict[str, object]:
        return self.holes(
            patient_id=self.reference("P", NUM_PATIENTS),
            hospital_id=self.reference("H", 5),
            department_id=self.reference("D", 12),
            admission_date=self.moment(),
            admission_type=self.choice(["Emergency", "EMERGENCY", "Elective"]),
            primary_diagnosis_id=self.reference("C", 30),
            attending_physician=self.choice(["Dr. A", "Dr. B", "dr. a"]),
            discharge_disposition=self.choice(["Home", "Expired"]),
            mortality_flag=self.flag(),
            icu_stay_flag=self.flag(),
        )

    def bill(self) -> dict[str, object]:
        charges, covered = self.money(), self.money()
        return self.holes(
            admission_id=self.reference("A", NUM_STAYS),
            total_charges=charges,
            insurance_covered=covered,
            patient_responsibility=charges
            - covered
            + Decimal(self.randint(-2, 2)) / 100,
            payment_status=self.choice(PAYMENT_STATUSES),
            billing_date=self.moment().date(),
            payment_date=self.moment().date(),
        )

    def with_repeats(self, rows: list) -> list:
        rows = rows + self.choices(rows, k=len(rows) // 8)
        self.shuffle(rows)
        return rows


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict[str, object]]]:
    """Generate rows for all twelve tables and the stay corrections, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    tables = {
        **_generate_dimensions(rng),
        "admissions": _generate_admissions(rng),
        **_generate_detail_tables(rng),
        **_generate_feeds(rng),
    }
    return tables | {"stay_corrections": _generate_feeds(rng)["stay_intake"][:400]}


def _generate_dimensions(rng: _RandomDataGenerator) -> dict[str, list]:
    string_columns = [
        name for name in SCHEMAS["patients"].names[1:] if name != "date_of_birth"
    ]
    return {
        "patients": [
            rng.holes(
                date_of_birth=date(1925, 1, 1) + timedelta(days=rng.randrange(37500)),
                **{name: rng.choice(EDGE_CASE_STRINGS) for name in string_columns},
            )
            for _ in range(NUM_PATIENTS)
        ],
        "hospitals": [
            {"hospital_name": "General", "state": "XA", "total_beds": 40},
            {"hospital_name": "General", "state": "XA", "total_beds": 0},
            {"hospital_name": "general", "state": None, "total_beds": None},
            {"hospital_name": None, "state": "XB", "total_beds": 3},
            {"hospital_name": 'Île, "Nord"', "state": "XB", "total_beds": 8},
            {"hospital_id": "H99", "hospital_name": "Idle", "total_beds": 10},
        ],
        "departments": [
            rng.holes(
                hospital_id=rng.reference("H", 5),
                department_name=rng.choice(["ICU", "Surgery"]),
                total_beds=rng.choice([-1, 0, 1, 2, 16]),
            )
            for _ in range(12)
        ],
        "medical_conditions": [
            rng.holes(
                condition_name=f"Condition {rng.randrange(20)}",
                category=rng.choice(["Heart", "Lung", "Unknown"]),
                severity_level=rng.choice(["Severe", "Critical"]),
                description=rng.choice(EDGE_CASE_STRINGS),
                created_date=rng.moment(),
            )
            for _ in range(30)
        ],
    }


def _generate_admissions(rng: _RandomDataGenerator) -> list:
    stays = []
    for _ in range(NUM_STAYS):
        stay = rng.stay()
        stay_days = rng.choice([-1, 0, 1, 1, 2, 2, 3, 4, 5, 9, 30, 400])
        stay |= rng.holes(
            discharge_date=(stay["admission_date"] or rng.moment())
            + timedelta(days=stay_days),
            length_of_stay_days=stay_days,
            patient_age_at_admission=rng.choice([3, 39, 40, 59, 60, 74, 75]),
            readmission_flag=rng.flag(),
            readmission_within_30days=rng.flag(),
            previous_admission_id=rng.choice([None, rng.reference("A", NUM_STAYS)]),
            icu_days=rng.randrange(4),
        )
        stays.append(stay)
    # A 40-stay chain rooted at the first stay, a 3-stay cycle, a self-reference, and a chain with a missing parent.
    parents = {
        1: None,
        **{n: n - 1 for n in range(2, 41)},
        50: 52,
        51: 50,
        52: 51,
        53: 53,
        60: 9999,
        61: 60,
    }
    for child, parent in parents.items():
        stays[child - 1] |= {
            "previous_admission_id": parent and f"A{parent}",
            "primary_diagnosis_id": "C2",
        }
    stays[0] |= {
        "hospital_id": "H1",
        "patient_id": "P1",
        "admission_date": datetime(2024, 2, 1),
    }
    return stays


def _generate_detail_tables(rng: _RandomDataGenerator) -> dict[str, list]:
    def generate_stay_details(column: str) -> list:
        admission_ids = [rng.reference("A", NUM_STAYS) for _ in range(NUM_STAYS)]
        return [
            rng.holes(admission_id=admission_id, **{column: rng.reference("X", 60)})
            for admission_id in admission_ids
        ]

    lab_results = [
        rng.holes(
            admission_id=rng.reference("A", NUM_STAYS),
            abnormal_flag=rng.choice(["Normal", "Normal ", "High"]),
        )
        | {"lab_result_id": f"L{i}"}
        for i in range(NUM_STAYS)
    ]
    history = [
        rng.holes(
            patient_id=rng.reference("P", NUM_PATIENTS),
            condition_id=rng.reference("C", 30),
        )
        for _ in range(300)
    ]
    return {
        "billing": [rng.bill() for _ in range(NUM_STAYS)],
        "patient_procedures": rng.with_repeats(generate_stay_details("procedure_id")),
        "patient_medications": rng.with_repeats(generate_stay_details("medication_id")),
        "lab_results": rng.with_repeats(lab_results),
        "patient_medical_history": rng.with_repeats(history),
    }


def _generate_feeds(rng: _RandomDataGenerator) -> dict[str, list]:
    messages = [
        {
            "intake_seq": 5_000_000_000 + 7 * i,
            "received_at": rng.moment(),
            "admission_id": rng.reference("A", 3 * NUM_STAYS),
            **rng.stay(),
            **rng.holes(
                raw_los=rng.choice(["-1.5", "0.4", "1", "1.99", "2", "3.5", "30"]),
                days_to_death=rng.randrange(3),
                raw_icu_days=rng.randint(-1, 20),
                ancillary=rng.money(),
                coverage_rate=rng.choice(["0.7", "0.5", "0.8125"]),
                payment_status=rng.choice(PAYMENT_STATUSES),
                payment_lag=rng.randrange(90),
            ),
        }
        for i in range(NUM_STAYS)
    ]
    csv_lines = [
        ",".join(
            "" if value is None else str(value)
            for value in [rng.reference("B", NUM_STAYS), *rng.bill().values()]
        )
        for _ in range(400)
    ]
    line_records = [
        {"line_seq": 3 * i, "file_name": f"bills-{i // 200}.csv", "line_text": line}
        for i, line in enumerate(
            rng.with_repeats([*csv_lines, *MALFORMED_CSV_LINES, "B11,,,,,,,"])
        )
    ]
    rng.shuffle(line_records)
    return {
        "stay_intake": rng.with_repeats(messages),
        "billing_csv_lines": line_records,
    }

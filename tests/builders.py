"""Builders for test input tables. All patients, identifiers and codes are synthetic."""

import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from wardmetrics.sources.schemas import (
    CHAINING_CODES,
    SCHEMAS,
    STAY_KEY,
    VALIDITY_CODES,
)

FACILITY = "350000001"
DUPLICATE_FACILITY = "750000009"
CHARLSON_CODE_CATEGORIES = {
    "I21": 1,
    "I50": 2,
    "F00": 5,
    "E119": 10,
    "E112": 13,
    "C50": 14,
    "C78": 16,
}

day = date.fromisoformat


class Tables:
    """Row-by-row builder for input tables. Unspecified fields default to typical, valid values."""

    def __init__(self):
        self.rows = defaultdict(list)
        self.add("code_lists", list_name="duplicate_facility", code=DUPLICATE_FACILITY)
        for list_name in ("stay_comorbidity", "person_comorbidity"):
            for code, category in CHARLSON_CODE_CATEGORIES.items():
                self.add(
                    "code_lists", list_name=list_name, category=category, code=code
                )

    def add(self, table: str, **values) -> None:
        self.rows[table].append(values)

    def stay(
        self, patient, admitted, discharged, units=None, diagnoses=(), acts=(), **values
    ):
        """Add an adult medical stay, admitted from and discharged to home, to all stay tables.

        ``units`` is a list of (unit type, nights) pairs; ``values`` overrides any column.
        """
        start, end = day(admitted), day(discharged)
        stay = {
            "file_year": end.year,
            "facility_id": FACILITY,
            "stay_id": f"{len(self.rows['stays']):010d}",
            "patient_id": patient,
            "admit_date": start,
            "discharge_date": end,
            "admit_text": f"{start:%d%m%Y}",
            "discharge_text": f"{end:%d%m%Y}",
            "received_at": datetime(end.year, end.month, end.day) + timedelta(days=20),
            "los_days": (end - start).days,
            "discharge_year": end.year,
            "discharge_month": end.month,
            "ghm": "04M051",
            "ghm_version": "11E",
            "main_unit": "01",
            "entry_mode": "8",
            "exit_mode": "8",
            "age": 40,
            "residence": "35000",
            **dict.fromkeys(CHAINING_CODES + VALIDITY_CODES, "0"),
            **values,
        }
        stay_key = {column: stay[column] for column in STAY_KEY}
        for table in ("stays", "stay_links", "regroupings"):
            self.add(table, **stay)
        units = [("01AC", (end - start).days)] if units is None else units
        for order, (unit_type, nights) in enumerate(units, start=1):
            unit = {
                "unit_type": unit_type,
                "unit_days": nights,
                "site_id": stay.get("site_id"),
            }
            self.add(
                "unit_segments", **stay_key, **unit, um_order=order, rum_order=order
            )
        for code in diagnoses:
            self.add("diagnoses", **stay_key, code=code)
        for code in acts:
            self.add("stay_acts", **stay_key, act_code=code)
        facility = {"file_year": stay["file_year"], "facility_id": stay["facility_id"]}
        if facility not in self.rows["facilities"]:
            self.add("facilities", **facility)

    def person(self, person: str, updated: str | None = "2015-01-01", **values) -> None:
        """Add a beneficiary registry record. The patient id defaults to the person id."""
        record = {
            "person_id": person,
            "patient_id": person,
            "twin_rank": 1,
            "id_status": "00",
        }
        self.add(
            "beneficiaries",
            **record | {"updated_on": updated and day(updated)} | values,
        )

    def write(
        self, folder: Path, part: str = "first", without: str | None = None
    ) -> str:
        """Write one Parquet part file to each table's directory and return the root path."""
        for table_name in SCHEMAS.keys() - {without}:
            table_dir = Path(folder, f"{table_name}.parquet")
            table_dir.mkdir(parents=True, exist_ok=True)
            table = pa.Table.from_pylist(
                self.rows[table_name], to_arrow_schema(SCHEMAS[table_name])
            )
            pq.write_table(table, table_dir / f"{part}.parquet")
        return str(folder)


def write_corrupted_skewed_copy(source_dir: str, target_dir: Path) -> str:
    """Copy an input directory, injecting corrupted values and hot keys.

    One patient, one person and one stay are each assigned a third of the rows in the applicable
    tables.
    """
    rng = random.Random(1)
    protected_columns = {*STAY_KEY, *CHAINING_CODES, *VALIDITY_CODES}
    protected_columns |= {"person_id", "origin", "received_at", "ghm_version"}

    def corrupt_value(value):
        if isinstance(value, str):
            return rng.choice(
                [None, "", f" {value} ", value.lower(), f"C{value}", 'é";\n😀']
            )
        if isinstance(value, date):
            shift = timedelta(days=400)
            return rng.choice(
                [None, value + shift, value - shift, date(value.year, 1, 1)]
            )
        return value and rng.choice([None, 0, -value, value + 1])

    tables = Tables()
    for name in SCHEMAS:
        rows = tables.rows[name] = pq.read_table(
            Path(source_dir, f"{name}.parquet")
        ).to_pylist()
        for row in rows if name != "code_lists" else []:
            for column, value in row.items():
                if column not in protected_columns and rng.random() < 0.03:
                    row[column] = corrupt_value(value)

    categorized_codes = [
        entry for entry in tables.rows["code_lists"] if entry["category"]
    ]
    for entry in categorized_codes[::9]:
        tables.add("code_lists", **entry | {"category": entry["category"] + 1})
        tables.add("code_lists", **entry | {"code": entry["code"] + "10"})

    surgical_stays = [
        stay for stay in tables.rows["stays"] if "C" in (stay["ghm"] or "")
    ]
    stay = next(stay for stay in surgical_stays if stay["file_year"] == 2023)
    hot_keys = {
        ("stay_links",): {"patient_id": tables.rows["beneficiaries"][0]["patient_id"]},
        ("beneficiaries", "long_term_conditions", "care_findings"): {
            "person_id": "CROWDED"
        },
        ("unit_segments", "diagnoses", "stay_acts"): {
            name: stay[name] for name in STAY_KEY
        },
    }
    for table_names, hot_key in hot_keys.items():
        for name in table_names:
            for row in tables.rows[name][1::3]:
                row.update(hot_key)
    return tables.write(target_dir)


def write_shuffled_copy(source_dir: str | Path, target_dir: Path) -> str:
    """Copy each table with its rows randomly reordered and split across three Parquet files."""
    for name in SCHEMAS:
        source_table = pq.read_table(Path(source_dir, f"{name}.parquet"))
        permutation = np.random.default_rng(0).permutation(len(source_table))
        Path(target_dir, f"{name}.parquet").mkdir(parents=True)
        for part_id, indices in enumerate(np.array_split(permutation, 3)):
            pq.write_table(
                source_table.take(indices),
                Path(target_dir, f"{name}.parquet", f"{part_id}.parquet"),
            )
    return str(target_dir)

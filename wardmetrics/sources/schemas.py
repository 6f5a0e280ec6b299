"""The declared schema of every input table."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
COUNT = LongType()
RATIO = DoubleType()
FLAG = BooleanType()

FACILITY_KEY = ["file_year", "facility_id"]
# The key is composite because stay ids are reused across facilities and file years.
STAY_KEY = ["file_year", "facility_id", "stay_id"]

# Return codes indicating whether a stay can be linked to the patient's other stays.
CHAINING_CODES = ("nir_ret", "nai_ret", "sex_ret", "sej_ret", "fho_ret", "pms_ret")

# Return codes indicating whether a stay can be linked to a person in the insurance registry.
VALIDITY_CODES = (
    "art_51_ret",
    "coh_nai_ret",
    "coh_sex_ret",
    "eta_num_ret",
    "fho_ret",
    "hos_nne_ret",
    "nai_ret",
    "num_dat_at_ret",
    "org_cpl_num_ret",
    "rng_ben_ret",
    "rng_nai_ret",
    "sej_mer_ret",
    "sej_ret",
    "sex_ret",
)


def schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def stay_schema(**columns: DataType) -> StructType:
    """Build a schema with the stay key columns followed by ``columns``."""
    return schema(file_year=INT, facility_id=TEXT, stay_id=TEXT, **columns)


SCHEMAS = {
    "stays": stay_schema(
        ghm=TEXT,
        principal_dx=TEXT,
        related_dx=TEXT,
        main_unit=TEXT,
        entry_mode=TEXT,
        exit_mode=TEXT,
        stay_type=TEXT,
        los_days=INT,
        discharge_year=INT,
        discharge_month=INT,
        sex=TEXT,
        age=INT,
        residence=TEXT,
    ),
    "stay_links": stay_schema(
        patient_id=TEXT,
        admit_date=DATE,
        discharge_date=DATE,
        admit_text=TEXT,
        discharge_text=TEXT,
        birth_rank=TEXT,
        **dict.fromkeys(CHAINING_CODES + VALIDITY_CODES, TEXT),
        received_at=TIMESTAMP,
    ),
    "unit_segments": stay_schema(
        um_order=INT,
        rum_order=INT,
        unit_type=TEXT,
        unit_days=INT,
        site_id=TEXT,
        principal_dx=TEXT,
        related_dx=TEXT,
    ),
    "diagnoses": stay_schema(code=TEXT),
    "stay_acts": stay_schema(act_code=TEXT),
    "regroupings": stay_schema(ghm_version=TEXT, ghm=TEXT),
    "beneficiaries": schema(
        person_id=TEXT,
        patient_id=TEXT,
        twin_rank=INT,
        updated_on=DATE,
        id_status=TEXT,
        birth_year=INT,
        birth_month=INT,
        sex=TEXT,
        death_date=DATE,
        department=TEXT,
        commune=TEXT,
        insurer=TEXT,
    ),
    "long_term_conditions": schema(
        person_id=TEXT, code=TEXT, start_date=DATE, end_date=DATE
    ),
    "care_findings": schema(
        person_id=TEXT,
        origin=TEXT,
        category=INT,
        care_date=DATE,
        pack=TEXT,
        received_at=TIMESTAMP,
    ),
    "facilities": schema(
        file_year=INT, facility_id=TEXT, facility_name=TEXT, sector=TEXT
    ),
    "unit_beds": schema(file_year=INT, facility_id=TEXT, unit_type=TEXT, bed_count=INT),
    "code_lists": schema(list_name=TEXT, category=INT, code=TEXT),
}

STAY_TABLES = [name for name, columns in SCHEMAS.items() if "stay_id" in columns.names]

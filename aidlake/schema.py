"""Column layout of the registration extract and of the tables derived from it."""

from __future__ import annotations

from pyspark.sql import types as T

# The raw extract: 42 columns in the order the delivered files carry them.
RAW_COLUMNS: list[tuple[str, str]] = [
    ("disasterNumber", "bigint"),
    ("damagedCity", "string"),
    ("damagedStateAbbreviation", "string"),
    ("damagedZipCode", "string"),
    ("householdComposition", "bigint"),
    ("grossIncome", "bigint"),
    ("specialNeeds", "bigint"),
    ("ownRent", "string"),
    ("residenceType", "string"),
    ("homeOwnersInsurance", "bigint"),
    ("floodInsurance", "bigint"),
    ("inspected", "bigint"),
    ("rpfvl", "double"),
    ("habitabilityRepairsRequired", "bigint"),
    ("destroyed", "bigint"),
    ("waterLevel", "bigint"),
    ("highWaterLocation", "string"),
    ("floodDamage", "bigint"),
    ("foundationDamage", "bigint"),
    ("foundationDamageAmount", "double"),
    ("roofDamage", "bigint"),
    ("roofDamageAmount", "double"),
    ("tsaEligible", "bigint"),
    ("tsaCheckedIn", "bigint"),
    ("rentalAssistanceEligible", "bigint"),
    ("rentalAssistanceAmount", "double"),
    ("repairAssistanceEligible", "bigint"),
    ("repairAmount", "double"),
    ("replacementAssistanceEligible", "bigint"),
    ("replacementAmount", "double"),
    ("sbaEligible", "bigint"),
    ("renterDamageLevel", "string"),
    ("rentalAssistanceEndDate", "timestamp"),
    ("rentalResourceCity", "string"),
    ("rentalResourceStateAbbreviation", "string"),
    ("rentalResourceZipCode", "string"),
    ("primaryResidence", "bigint"),
    ("personalPropertyEligible", "bigint"),
    ("ppfvl", "double"),
    ("censusBlockId", "bigint"),
    ("id", "string"),
    ("censusYear", "bigint"),
]
RAW_NAMES: list[str] = [name for name, _ in RAW_COLUMNS]
RAW_TYPES: dict[str, str] = dict(RAW_COLUMNS)

_SPARK_TYPES = {
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "timestamp": T.TimestampType(),
}


def raw_schema() -> T.StructType:
    """Declared schema of the raw extract; every field nullable."""
    return T.StructType([T.StructField(n, _SPARK_TYPES[t], True) for n, t in RAW_COLUMNS])


STATE = "damagedStateAbbreviation"
LABEL = "habitabilityRepairsRequired"
INCOME = "grossIncome"
INCOME_FLAG = "grossIncome_imputed"

# Nearly empty columns that cleaning drops.
SPARSE_COLUMNS = [
    "highWaterLocation",
    "rentalAssistanceEndDate",
    "rentalResourceCity",
    "rentalResourceStateAbbreviation",
    "rentalResourceZipCode",
]

# Columns where NULL means "none occurred" and becomes zero.
STRUCTURAL_ZERO_COLUMNS = [
    "waterLevel",
    "rpfvl",
    "ppfvl",
    "foundationDamageAmount",
    "roofDamageAmount",
    "rentalAssistanceAmount",
    "repairAmount",
    "replacementAmount",
]

# Columns that must be present for a row to be usable for the repair model.
REQUIRED_FOR_CLEAN = [LABEL, "id", STATE, "primaryResidence"]

# The four entity tables, each keyed by the registration id.
REGISTRANTS = [
    "id", "householdComposition", "grossIncome", "grossIncome_imputed", "specialNeeds",
    "ownRent", "residenceType", "homeOwnersInsurance", "floodInsurance", "primaryResidence",
]
DAMAGE_ASSESSMENT = [
    "id", "inspected", "habitabilityRepairsRequired", "destroyed", "waterLevel",
    "floodDamage", "foundationDamage", "foundationDamageAmount", "roofDamage",
    "roofDamageAmount", "rpfvl", "ppfvl",
]
ASSISTANCE_OUTCOMES = [
    "id", "tsaEligible", "tsaCheckedIn", "rentalAssistanceEligible", "rentalAssistanceAmount",
    "repairAssistanceEligible", "repairAmount", "replacementAssistanceEligible",
    "replacementAmount", "sbaEligible", "renterDamageLevel", "personalPropertyEligible",
]
LOCATION = [
    "id", "disasterNumber", "damagedCity", "damagedStateAbbreviation", "damagedZipCode",
    "censusBlockId", "censusYear",
]
ENTITY_TABLES: dict[str, list[str]] = {
    "registrants": REGISTRANTS,
    "damage_assessment": DAMAGE_ASSESSMENT,
    "assistance_outcomes": ASSISTANCE_OUTCOMES,
    "location": LOCATION,
}

# The cleaned table: 38 columns in this order.
CLEAN_NAMES: list[str] = [
    "id", "disasterNumber", "censusBlockId", "censusYear", "damagedCity",
    "damagedStateAbbreviation", "damagedZipCode", "householdComposition", "grossIncome",
    "grossIncome_imputed", "specialNeeds", "ownRent", "residenceType", "homeOwnersInsurance",
    "floodInsurance", "primaryResidence", "inspected", "habitabilityRepairsRequired",
    "destroyed", "waterLevel", "floodDamage", "foundationDamage", "foundationDamageAmount",
    "roofDamage", "roofDamageAmount", "rpfvl", "ppfvl", "tsaEligible", "tsaCheckedIn",
    "rentalAssistanceEligible", "rentalAssistanceAmount", "repairAssistanceEligible",
    "repairAmount", "replacementAssistanceEligible", "replacementAmount", "sbaEligible",
    "renterDamageLevel", "personalPropertyEligible",
]

# The modelling matrix: id plus 23 columns.
FEATURE_MATRIX_NAMES: list[str] = [
    "id", "target", "householdComposition", "grossIncome", "grossIncome_imputed",
    "specialNeeds", "is_owner", "res_house", "res_apartment", "res_mobile", "res_townhouse",
    "homeOwnersInsurance", "floodInsurance", "primaryResidence", "waterLevel", "floodDamage",
    "foundationDamage", "foundationDamageAmount", "roofDamage", "roofDamageAmount", "rpfvl",
    "ppfvl", "destroyed", "state",
]

# The 21 model inputs, in vector order.
MODEL_FEATURES: list[str] = [
    "householdComposition", "grossIncome", "grossIncome_imputed", "specialNeeds", "is_owner",
    "res_house", "res_apartment", "res_mobile", "res_townhouse", "homeOwnersInsurance",
    "floodInsurance", "primaryResidence", "waterLevel", "floodDamage", "foundationDamage",
    "foundationDamageAmount", "roofDamage", "roofDamageAmount", "ppfvl", "destroyed",
    "state_encoded",
]

# Inputs known when a household registers, before any inspection.
REGISTRATION_TIME_FEATURES: list[str] = [
    "householdComposition", "grossIncome", "grossIncome_imputed", "specialNeeds", "is_owner",
    "res_house", "res_apartment", "res_mobile", "res_townhouse", "homeOwnersInsurance",
    "floodInsurance", "primaryResidence", "state_encoded",
]

# Assessment columns a revision may replace.
REVISED_COLUMNS = [
    "inspected", "habitabilityRepairsRequired", "destroyed", "waterLevel", "rpfvl", "ppfvl",
    "grossIncome",
]

# Hidden columns that carry each input row's stable position (file, row index).
POSITION_COLUMNS = ["_src_file", "_src_row"]

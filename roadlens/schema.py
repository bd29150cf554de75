"""Known columns of the six crash tables, their Spark types and keys.

The crash extract delivers one table per record kind.  The hierarchy is
crash -> unit -> person -> charge; no key is declared or enforced by the
source, so every job treats keys as data and copes with repeats and orphans.
"""

from __future__ import annotations

from pyspark.sql import types as T

UNIT_KEY = ("CRASH_ID", "UNIT_NBR")
PERSON_KEY = ("CRASH_ID", "UNIT_NBR", "PRSN_NBR")

_S = T.StringType()
_I = T.IntegerType()
_L = T.LongType()
_D = T.DoubleType()
_TS = T.TimestampType()

# Column name -> type, in the order the extract delivers them.
UNITS = {
    "CRASH_ID": _L,
    "UNIT_NBR": _I,
    "UNIT_DESC_ID": _S,
    "VEH_PARKED_FL": _S,
    "VEH_HNR_FL": _S,
    "VEH_LIC_STATE_ID": _S,
    "VEH_MOD_YEAR": _I,
    "VEH_COLOR_ID": _S,
    "VEH_MAKE_ID": _S,
    "VEH_BODY_STYL_ID": _S,
    "FIN_RESP_TYPE_ID": _S,
    "VEH_DMAG_SCL_1_ID": _S,
    "VEH_DMAG_SCL_2_ID": _S,
    "CONTRIB_FACTR_1_ID": _S,
    "CONTRIB_FACTR_2_ID": _S,
    "CONTRIB_FACTR_P1_ID": _S,
    "TOT_INJRY_CNT": _I,
    "DEATH_CNT": _I,
    "CRASH_TS": _TS,
    "LOAD_TS": _TS,
}

PERSONS = {
    "CRASH_ID": _L,
    "UNIT_NBR": _I,
    "PRSN_NBR": _I,
    "PRSN_TYPE_ID": _S,
    "PRSN_INJRY_SEV_ID": _S,
    "PRSN_AGE": _I,
    "PRSN_ETHNICITY_ID": _S,
    "PRSN_GNDR_ID": _S,
    "PRSN_REST_ID": _S,
    "PRSN_HELMET_ID": _S,
    "PRSN_ALC_RSLT_ID": _S,
    "PRSN_BAC_TEST_RSLT": _D,
    "PRSN_DEATH_TS": _TS,
    "DRVR_LIC_TYPE_ID": _S,
    "DRVR_LIC_CLS_ID": _S,
    "DRVR_LIC_STATE_ID": _S,
    "DRVR_ZIP": _S,
    "TOT_INJRY_CNT": _I,
    "DEATH_CNT": _I,
}

CHARGES = {
    "CRASH_ID": _L,
    "UNIT_NBR": _I,
    "PRSN_NBR": _I,
    "CHARGE": _S,
    "CITATION_NBR": _S,
}

DAMAGES = {"CRASH_ID": _L, "DAMAGED_PROPERTY": _S}

ENDORSEMENTS = {"CRASH_ID": _L, "UNIT_NBR": _I, "DRVR_LIC_ENDORS_ID": _S}

RESTRICTIONS = {"CRASH_ID": _L, "UNIT_NBR": _I, "DRVR_LIC_RESTRIC_ID": _S}

TABLES = {
    "units": UNITS,
    "persons": PERSONS,
    "charges": CHARGES,
    "damages": DAMAGES,
    "endorsements": ENDORSEMENTS,
    "restrictions": RESTRICTIONS,
}

CRASH_TABLES = tuple(TABLES)


def struct_type(table: str) -> T.StructType:
    """The full known schema of a crash table, every field nullable."""
    return T.StructType([T.StructField(n, t, True) for n, t in TABLES[table].items()])


def known_type(table: str, column: str) -> T.DataType | None:
    """Type of a known column, or None for a column this library does not know."""
    return TABLES.get(table, {}).get(column)

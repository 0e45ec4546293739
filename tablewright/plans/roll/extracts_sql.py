"""DuckDB reference queries for the extracts of the properties table."""

from tablewright.plans.properties.rules import REDUNDANT_COLUMNS
from tablewright.plans.shared_sql import ROLL, ROLL_NUMERIC_COLUMNS, ROLL_TYPES

SINGLE_HOMES = f"SELECT * FROM {ROLL} WHERE propertylandusetypeid IN (261, 262, 263, 264, 266, 268, 273, 276)"

PARCELS_WITH_COORDINATES = (
    f"SELECT * FROM {ROLL} WHERE latitude IS NOT NULL AND longitude IS NOT NULL"
)

LARGE_PARCELS = f"SELECT * FROM {ROLL} WHERE calculatedfinishedsquarefeet > 1600"

CORE_ATTRIBUTES = f"""
SELECT parcelid, fips, bathroomcnt, bedroomcnt, calculatedfinishedsquarefeet, yearbuilt, taxvaluedollarcnt FROM {ROLL}
"""

RENAMED_CORE_ATTRIBUTES = f"""
SELECT * FROM ({CORE_ATTRIBUTES}) facts (parcel, county, bathrooms, bedrooms, square_feet, year_built, assessed_value)
"""

NON_REDUNDANT_COLUMNS = f"SELECT {', '.join(name for name in ROLL_TYPES if name not in REDUNDANT_COLUMNS)} FROM {ROLL}"

NUMERIC_COLUMNS = f"SELECT {', '.join(ROLL_NUMERIC_COLUMNS)} FROM {ROLL}"

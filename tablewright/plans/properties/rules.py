"""Codes, column lists and thresholds for the property analysis."""

from __future__ import annotations

from tablewright.functions.sql import is_in
from tablewright.operators.cleaning import CleaningRules
from tablewright.operators.cohorts import CohortComparison

PARCEL_KEY = "parcelid"
SALE_YEAR = 2017
LOCATION = ["latitude", "longitude"]
FLOOR_AREA = "calculatedfinishedsquarefeet"

# Target variable: log(estimated price) - log(sale price).
TARGET = "logerror"

# Sort order for selecting a parcel's latest sale. Ties on date are broken by the largest log error.
SALE_ORDER = ["transactiondate", TARGET]

# Land-use codes for single-unit homes.
SINGLE_HOME_LAND_USE_IDS = [261, 262, 263, 264, 266, 268, 273, 276]

# Parcels with an outlier in any of these columns are dropped. The filters are applied in this order.
OUTLIER_COLUMNS = ["bathroomcnt", "bedroomcnt", FLOOR_AREA]

# Columns that duplicate others, are only identifiers, or are too sparse to impute reliably.
REDUNDANT_COLUMNS = [
    "propertylandusetypeid",
    "heatingorsystemtypeid",
    "id",
    "calculatedbathnbr",
    "finishedsquarefeet12",
    "fullbathcnt",
    "propertycountylandusecode",
    "propertyzoningdesc",
    "censustractandblock",
    "buildingqualitytypeid",
    "heatingorsystemdesc",
]

# Impute skewed amounts with the median, and codes and years with the mode.
MEDIAN_FILL_COLUMNS = [
    "lotsizesquarefeet",
    "structuretaxvaluedollarcnt",
    "taxvaluedollarcnt",
    "landtaxvaluedollarcnt",
    "taxamount",
]
MODE_FILL_COLUMNS = ["regionidcity", "regionidzip", "yearbuilt"]

HOME_CLEANING_RULES = CleaningRules(
    keep_where=is_in("propertylandusetypeid", SINGLE_HOME_LAND_USE_IDS),
    outlier_columns=OUTLIER_COLUMNS,
    drop_columns=REDUNDANT_COLUMNS,
    fill_columns={"median": MEDIAN_FILL_COLUMNS, "most_frequent": MODE_FILL_COLUMNS},
)

# Cohorts to compare on log error: the two largest counties, and low vs. high room counts.
COMPARISONS = [
    CohortComparison.of_values("fips", 6037, 6059),
    CohortComparison.at_threshold("bathroomcnt", 2),
    CohortComparison.at_threshold("bedroomcnt", 3),
]

# Maps each binned column to its source column and bin edges.
ROOM_BINS = {
    "bathroom_bin": ("bathroomcnt", [0, 2, 4]),
    "bedroom_bin": ("bedroomcnt", [0, 3, 6]),
}

# Maximum floor area of a small home (inclusive), roughly the mean floor area.
SMALL_HOME_SQUARE_FEET = 1600

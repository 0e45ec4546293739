"""DuckDB reference queries for the acquisition jobs."""

from tablewright.plans.sales.records_sql import (
    COLUMN_MAXIMA,
    LAST_SALES,
    LATEST_DATE_PER_ERROR,
)
from tablewright.plans.shared_sql import ROLL

_DESCRIPTION_COLUMNS = """
    airconditioningdesc, architecturalstyledesc, class.typedesc AS buildingclassdesc, heatingorsystemdesc,
    propertylandusedesc, story.typedesc AS storydesc, typeconstructiondesc, special_note
"""

_ROLL_WITH_LOOKUPS = f"""
    {ROLL} roll
    LEFT JOIN airconditioningtype USING (airconditioningtypeid)
    LEFT JOIN architecturalstyletype USING (architecturalstyletypeid)
    LEFT JOIN building_codes class ON class.code_list = 'buildingclasstype' AND class.typeid = buildingclasstypeid
    LEFT JOIN heatingorsystemtype USING (heatingorsystemtypeid)
    LEFT JOIN propertylandusetype USING (propertylandusetypeid)
    LEFT JOIN building_codes story ON story.code_list = 'storytype' AND story.typeid = storytypeid
    LEFT JOIN typeconstructiontype USING (typeconstructiontypeid)
    LEFT JOIN unique_properties listed ON listed.parcelid = roll.parcelid
"""


def _analysis_table_query(sales_query: str) -> str:
    return f"""
        SELECT roll.*, logerror, transactiondate, {_DESCRIPTION_COLUMNS}
        FROM {_ROLL_WITH_LOOKUPS} JOIN ({sales_query}) sold ON sold.parcelid = roll.parcelid
        WHERE year(transactiondate) = 2017 AND latitude IS NOT NULL AND longitude IS NOT NULL
    """


PARCELS_WITH_LAST_SALE = _analysis_table_query(LAST_SALES)
PARCELS_WITH_COLUMN_MAXIMA = _analysis_table_query(COLUMN_MAXIMA)
PARCELS_PER_ERROR = _analysis_table_query(LATEST_DATE_PER_ERROR)

DECODED_PARCELS = f"""
SELECT roll.parcelid, {_DESCRIPTION_COLUMNS}, listed.parcelid IS NOT NULL AS is_special FROM {_ROLL_WITH_LOOKUPS}
"""

PARCELS_WITH_SPECIAL_FLAG = f"""
SELECT roll.*, special_note, listed.parcelid IS NOT NULL AS is_special
FROM {ROLL} roll LEFT JOIN unique_properties listed ON listed.parcelid = roll.parcelid
"""

"""Mapping of state codes to Brazil's five regions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vendaval.functions.columns import ColumnOrName, constant_array
from vendaval.functions.text import strip

# State codes by region. Note that the state SE (Sergipe) belongs to region NE, not region SE.
REGION_STATES = {
    "N": "AC AP AM PA RO RR TO",
    "NE": "AL BA CE MA PB PE PI RN SE",
    "CO": "DF GO MT MS",
    "SE": "ES MG RJ SP",
    "S": "PR RS SC",
}
UNKNOWN_REGION = "OUTROS"


def state_region(state: ColumnOrName) -> Column:
    """Look up a state code's region, ignoring case and padding. Defaults to `OUTROS`."""
    entries = [
        {"state": code, "region": region}
        for region, codes in REGION_STATES.items()
        for code in codes.split()
    ]
    region_map = F.map_from_entries(
        constant_array(entries, "struct<state: string, region: string>")
    )
    return F.coalesce(
        F.try_element_at(region_map, F.upper(strip(state))), F.lit(UNKNOWN_REGION)
    )

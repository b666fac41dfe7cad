"""The measured parameters and their two families."""

from collections.abc import Iterable

from stationlake.errors import InvalidRequest

# The portal's family names and parameter codes, in the column order of its workbooks.
POLLUTANT_FAMILY = "CONTAMINANTE"
WEATHER_FAMILY = "METEO"
POLLUTANTS = ("PM10", "PM25", "NO2", "O3", "SO2", "CO", "CO2")
WEATHER = ("R", "DD", "VV", "TMP", "PRB", "HR")

CODES = POLLUTANTS + WEATHER
FAMILIES = {WEATHER_FAMILY: WEATHER, POLLUTANT_FAMILY: POLLUTANTS}
# A landed reading has one row per code in its family, so count these codes to count readings.
FIRST_CODES = (WEATHER[0], POLLUTANTS[0])

# Wind direction is an angle, so it is excluded from arithmetic means and correlations.
WIND_DIRECTION = "DD"
LINEAR_WEATHER_CODES = tuple(code for code in WEATHER if code != WIND_DIRECTION)


def value_columns(codes: Iterable[str] = CODES) -> list[str]:
    """Return the readings column names for the given parameter codes."""
    return [code.lower() for code in codes]


def family_codes(family: str | None, strict: bool = False) -> tuple[str, ...]:
    """Return the parameter codes for a case-insensitive family name.

    Unknown names, including typos, fall back to weather for backward compatibility with
    existing extracts. With ``strict``, they raise ``InvalidRequest`` instead.
    """
    if family is None:
        raise InvalidRequest("the parameter family is not set")
    if strict and family.upper() not in FAMILIES:
        raise InvalidRequest(
            f"unknown parameter family {family!r}; use one of {list(FAMILIES)}"
        )
    return FAMILIES.get(family.upper(), WEATHER)

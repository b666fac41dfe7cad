"""Path-safe station slugs and the storage keys built from them."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    try_reflect,
    upper,
    when,
)

from stationlake.functions.clock import ColumnOrName, null_unless_matches
from stationlake.parameters import POLLUTANT_FAMILY, WEATHER_FAMILY

# File systems allow 255 bytes per name. The slug limit leaves room for a prefix or an extension.
MAX_FILE_NAME_LENGTH = 255
MAX_NAME_LENGTH = 200
FAMILY_PATTERN = "[A-Za-z]+"


def station_slug(station: ColumnOrName) -> Column:
    """Normalize a station name to ASCII letters and digits separated by single underscores.

    Applies NFKD decomposition, removes periods and remaining non-ASCII characters, and
    preserves case: ``C.E. N\xba 5`` becomes ``CE_No_5``. Returns null for null input.

    Normalization calls the ICU library that ships with Spark, so no Python worker is needed.
    Spark does not allow such calls inside join conditions or aggregates: select the slug first.
    """
    decomposed = try_reflect(
        lit("com.ibm.icu.text.Normalizer"), lit("decompose"), station, lit(True)
    )
    ascii_name = regexp_replace(decomposed, r"[.\P{ASCII}]", "")
    return array_join(regexp_extract_all(ascii_name, lit("[A-Za-z0-9]+"), 0), "_")


def build_key_from_slug(
    date_from: ColumnOrName, family: ColumnOrName, slug: ColumnOrName
) -> Column:
    """Build the key ``year/month/FAMILY/slug.xlsx`` (month unpadded); null if any part is null."""
    slash = lit("/")
    year = F.year(date_from).cast("string")
    month = F.month(date_from).cast("string")
    return concat(year, slash, month, slash, upper(family), slash, slug, lit(".xlsx"))


def landing_key(
    date_from: ColumnOrName, family: ColumnOrName, station: ColumnOrName
) -> Column:
    """Build an extract's storage key using its start date, regardless of its duration."""
    return build_key_from_slug(date_from, family, station_slug(station))


def has_valid_slug_length(name: ColumnOrName) -> Column:
    """Check that a slug is non-empty and short enough for a file or directory name."""
    return length(name).between(1, MAX_NAME_LENGTH)


def is_family_name(family: ColumnOrName) -> Column:
    """Check that a raw family name is one or more ASCII letters. Returns false for null."""
    return null_unless_matches(family, FAMILY_PATTERN).isNotNull()


def resolve_family(family: ColumnOrName) -> Column:
    """Return the pollutant family if the name matches it (ignoring case), otherwise weather."""
    return when(upper(family) == POLLUTANT_FAMILY, POLLUTANT_FAMILY).otherwise(
        WEATHER_FAMILY
    )

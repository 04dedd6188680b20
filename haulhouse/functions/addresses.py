"""Parsing and normalization of postal addresses in the format ``street, city, ST 12345``."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    translate,
    when,
    xxhash64,
)

from haulhouse.functions.text import decode

_CITY_STATE_ZIP_PATTERN = r", (([^,]++), ([A-Z]{2})) (\d{5}(?:-\d{4})?)\z"

# Common postal abbreviations for street types and compass directions.
_STREET_TYPES = {
    "avenue": "ave",
    "boulevard": "blvd",
    "court": "ct",
    "drive": "dr",
    "highway": "hwy",
    "lane": "ln",
    "parkway": "pkwy",
    "place": "pl",
    "road": "rd",
    "street": "st",
    "way": "way",
}
_ABBREVIATIONS = {**_STREET_TYPES, "north": "n", "east": "e", "south": "s", "west": "w"}

# Maps each accented lowercase Latin letter to its base letter.
_BASE_LETTERS = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, range(0xC0, 0x250))
    if letter.islower() and not unicodedata.is_normalized("NFD", letter)
}


def parse_address(address: Column) -> dict[str, Column]:
    """Extract ``city``, ``state`` and ``zip_code`` verbatim. All are null unless the address ends with all three."""
    return {
        "city": _extract_address_part(address, 2),
        "state": _extract_address_part(address, 3),
        "zip_code": _extract_address_part(address, 4),
    }


def extract_city_state(address: Column) -> Column:
    """Extract the same city and state as ``parse_address`` with a single regex match, as ``city, ST``."""
    return _extract_address_part(address, 1)


def address_hash(address: Column) -> Column:
    """Hash the address to a ``bigint``, preserving nulls. Collisions are possible but very rare."""
    return when(address.isNotNull(), xxhash64(address))


def _extract_address_part(address: Column, group: int) -> Column:
    return nullif(regexp_extract(address, _CITY_STATE_ZIP_PATTERN, group), lit(""))


def plain_address(address: Column) -> Column:
    """Normalize an address to remove differences in case, accents, punctuation, spacing and abbreviations.

    Words and commas are separated by single spaces: ``12 Émile Road,Ash`` becomes ``12 emile rd , ash``.
    """
    text = translate(
        lower(address), "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    text = regexp_replace(text, r"[\u0300-\u036f'\u2019]", "")
    tokens = regexp_extract_all(text, lit(r"[\p{L}\p{M}\p{N}]+|,"), 0)
    return array_join(
        transform(tokens, lambda token: decode(token, _ABBREVIATIONS)), " "
    )


def expand_abbreviations(plain: Column) -> Column:
    """A plain address with its abbreviations written in full."""
    expansions = {abbreviation: word for word, abbreviation in _ABBREVIATIONS.items()}
    return array_join(
        transform(split(plain, " "), lambda token: decode(token, expansions)), " "
    )


def street_types(plain: Column) -> Column:
    """The street types that a plain address names."""
    return array_intersect(split(plain, " "), lit(list(_STREET_TYPES.values())))

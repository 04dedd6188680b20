"""Tests for address canonicalization and fuzzy matching. All addresses are synthetic."""

import re
from collections import Counter
from random import Random
from string import ascii_lowercase

from haulhouse.queries.reports import location_spelling_match, stop_location_check
from haulhouse.reports.locations import canonicalize_addresses
from haulhouse.sources.scratch import ScratchSpace
from tests.helpers import assert_rows_equal, run_sql, run_reference_query, table

# Maps each canonical address to the variants that should resolve to it.
ADDRESS_VARIANTS = {
    "12 Harbour Rd, Zoëville, AB 01234": [
        "12 HARBOUR ROAD, ZOEVILLE, AB 01234",
        "12 Harbour Rd., Zoëville,AB 01234\xa0",
        "Dock 3, 12  Harbour Rd, Zoëville, AB 01234-5678\t",
        "wait at door 7; use the ramp, not the yard, 12 Harbour Rd, Zoëville, AB 01234",
        "12 Harbour Rd, Zoëville, AB",
        "12 Harbor Rd, Zoëville, AB 01234",
        "12 Habrour Rd, Zoëville, AB 01234",
        "12 Harbour Rd, Zoëvlle, AB 01234",
        "12 Harbour Rd Zoëville AB 01234",
        "Gate B 12 Harbour Raod Zoeville BA 01234",
    ],
    "14 Harbour Rd, Zoëville, AB 01234": [],
    "12 Harbour Ave, Zoëville, AB 01234": [],
    "3 N Main St, Ash, CD 11111": ["3 North Main Street, Ash, CD 11111"],
    "7 Miller St, Ash, CD 11111": [],
    "7 Millar St, Ash, CD 11111": [],
    "7 Miller St, Ash, CD 22222": [],
    "Depot 4": ["DEPOT  4\t"],
}
# Low-frequency addresses that resemble one above but may be a different location.
AMBIGUOUS_ADDRESSES = [
    "3 S Main St, Ash, CD 11111",
    "3 N Main Ct, Ash, CD 11111",
    "7 Miller St, Ash, CD",
    "Depot 5",
    "",
    "?",
]


def test_merges_only_unambiguous_variants(spark):
    variant_to_canonical = {
        variant: canonical
        for canonical, variants in ADDRESS_VARIANTS.items()
        for variant in variants
    }
    mentions = [
        *list(ADDRESS_VARIANTS) * 10,
        *variant_to_canonical,
        *AMBIGUOUS_ADDRESSES,
        None,
    ]
    with ScratchSpace(spark) as scratch:
        rows = canonicalize_addresses(
            table(spark, "full_address string", zip(mentions)), scratch
        ).collect()
    expected = variant_to_canonical | {
        address: address for address in (*ADDRESS_VARIANTS, *AMBIGUOUS_ADDRESSES)
    }
    assert {row.full_address: row.canonical_address for row in rows} == expected
    assert ("DEPOT  4\t", "Depot 4", 1, 11, 2) in rows


def assert_addresses_resolve_to(
    spark, mention_counts: dict[str, int], expected: dict[str, str]
) -> None:
    """Assert that each key of ``expected`` resolves to its value, given the known addresses in ``mention_counts``."""
    mentions_df = table(
        spark, "full_address string", zip(Counter(mention_counts).elements())
    )
    with ScratchSpace(spark) as scratch:
        rows = canonicalize_addresses(
            mentions_df, scratch, table(spark, "address string", zip(expected))
        ).collect()
    assert_rows_equal(
        [row[:2] for row in rows if row.full_address in expected], expected.items()
    )


def test_typo_resolves_to_closest_street_with_same_number_and_zip(spark):
    street_counts = {
        "Juniper": 40,
        "Harbour": 20,
        "Harbor": 1,
        "Miller": 9,
        "Millar": 5,
        "Marble": 9,
        "Mabeel": 9,
        "Marlow": 1,
    }
    expected = {
        "Junipr": "Juniper",
        "Habrour": "Harbour",
        "Harbor": "Harbour",
        "Harbur": "Harbour",
        "Hrbr": "Harbour",
        "Milar": "Millar",
        "Millor": "Millor",
        "Marbel": "Marble",
        "Marloww": "Marlow",
        "Quarry": "Quarry",
        "Qurary": "Quarry",
    }
    format_address = "7 {} St, Ash, CD 11111".format
    mention_counts = {
        format_address(street): count for street, count in street_counts.items()
    }
    assert_addresses_resolve_to(
        spark,
        mention_counts,
        {
            format_address(raw): format_address(canonical)
            for raw, canonical in expected.items()
        },
    )


def test_typo_resolves_when_zip_is_missing(spark):
    mention_counts = {
        "7 Harbour Rd, Ash, CD 11111": 3,
        "7 Juniper St, Elm, EF": 3,
        "7 Miller St, Ash, CD 11111": 1,
        "7 Miller St, Ash, CD 22222": 1,
        "7 Miller St, Ash, CD": 1,
        "7 Millar St, Ash, CD 33333": 30,
        "Depot A 4": 1,
    }
    expected = {
        "7 Harbour Rd, Assh, CD": "7 Harbour Rd, Ash, CD 11111",
        "7 Junipr St Elm EF": "7 Juniper St, Elm, EF",
        "7 Jnuiper St, Elm, EF 44444": "7 Juniper St, Elm, EF",
        "7 Miler St, Ash, CD": "7 Miller St, Ash, CD",
        "Depoot A 4": "Depot A 4",
        "Depot B 4": "Depot B 4",
    }
    unmerged = [
        "7 Miller St, Ash, CD",
        "7 Harbour Rd, Ash, XY",
        "8 Harbor Rd, Ash, CD",
        "7 Harbor Rd, Ash, CD 22222",
    ]
    assert_addresses_resolve_to(
        spark, mention_counts, expected | dict(zip(unmerged, unmerged))
    )


def test_matches_misspelled_directional_but_not_different_or_missing_one(spark):
    format_address = "7 {}Main St, Ash, CD 11111".format
    expected = {"Eaat ": "East ", "West ": "West ", "NE ": "NE ", "": ""}
    assert_addresses_resolve_to(
        spark,
        {format_address("East "): 1},
        {
            format_address(raw): format_address(canonical)
            for raw, canonical in expected.items()
        },
    )


def test_resolves_addresses_with_two_random_typos(spark):
    rng = Random(1)

    def add_typo(word: str) -> str:
        pos = rng.randrange(len(word) - 1)
        letter = rng.choice(ascii_lowercase)
        pair = word[pos : pos + 2]
        return (
            word[:pos]
            + rng.choice([pair[1], letter + pair[1], letter + pair, pair[::-1]])
            + word[pos + 2 :]
        )

    streets = ["".join(rng.choices(ascii_lowercase, k=10)) for _ in range(50)]
    format_address = "7 {} St, Ash, CD 11111".format
    expected = {
        format_address(add_typo(add_typo(street))): format_address(street)
        for street in streets * 10
    }
    assert_addresses_resolve_to(
        spark, dict.fromkeys(map(format_address, streets), 1), expected
    )


def test_stop_location_check_has_high_recall_and_no_false_positives(spark, data_dir):
    def extract_number_and_zip(address: str) -> list[str]:
        return re.findall(r"\b(\d+) +[^\W\d]\D*(\d{5})\b", address)

    sample_dir = str(data_dir / "sf0.01")
    stops = stop_location_check(spark, sample_dir).collect()
    assert_rows_equal(
        [stop[:4] for stop in stops], run_sql(sample_dir, "FROM stop_log")
    )
    comparable_stops = [
        stop
        for stop in stops
        if stop.as_planned is not None and extract_number_and_zip(stop.address)
    ]
    confusion_matrix = Counter(
        (
            extract_number_and_zip(stop.address)
            == extract_number_and_zip(stop.planned_location),
            stop.as_planned,
        )
        for stop in comparable_stops
    )
    assert confusion_matrix[True, True] > 50 * confusion_matrix[True, False]
    assert confusion_matrix[False, False] > confusion_matrix[False, True] == 0


def test_spelling_match_covers_every_feed_address(spark, archive):
    routes = [row[2:4] for row in run_reference_query(archive, "silver_tender")]
    routes += [row[1:3] for row in run_reference_query(archive, "silver_shipment")]
    mention_counts = Counter(
        address for route in routes for address in route if address is not None
    )
    rows = location_spelling_match(spark, archive).collect()
    assert_rows_equal(
        [(row.full_address, row.mentions) for row in rows], mention_counts.items()
    )

    canonical_by_address = {row.full_address: row.canonical_address for row in rows}
    assert all(
        canonical_by_address[canonical] == canonical
        for canonical in canonical_by_address.values()
    )
    for address, canonical in canonical_by_address.items():
        for variant in (address.upper(), address.replace(" Rd,", " Road,")):
            assert canonical_by_address.get(variant, canonical) == canonical

"""Address canonicalization: merge spelling variants of an address so that lanes and hubs are not split.

Every step is a keyed aggregation or lookup, and only names that share a blocking key are compared. Matching
is conservative: addresses with different house numbers, street types or ZIP codes remain separate locations.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    arrays_overlap,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    expr,
    least,
    length,
    levenshtein,
    lit,
    lower,
    overlay,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    trim,
    when,
    xxhash64,
)

from haulhouse.functions.addresses import (
    plain_address,
    expand_abbreviations,
    street_types,
)
from haulhouse.operators.joins import lookup_join
from haulhouse.operators.key_set import BitmapFilter
from haulhouse.plans.silver import get_current_records
from haulhouse.reports.mart import Mart
from haulhouse.sources.scratch import ScratchSpace
from haulhouse.sources.tables import union_all

_ADDRESS_COLUMNS = {
    "tender": ("pickup_location", "dropoff_location"),
    "shipment": ("pickup_point", "delivery_point"),
}

# Capture the house number, the name (street, city and state) and the trailing ZIP of a normalized address. With
# commas, any prefix is allowed; without them, only a unit designator such as a dock or suite.
_ZIP_PATTERN = r"(?: (\d{5})(?: ?\d{4})?)?\z"
_ADDRESS_WITH_COMMAS_PATTERN = (
    rf"(?:^|, )(\d\S*) ([^,]+ , [^,]+ , \p{{L}}{{1,3}}){_ZIP_PATTERN}"
)
_ADDRESS_WITHOUT_COMMAS_PATTERN = rf"^(?:(?:building|dock|door|gate|suite|unit) \S+ )?(\d\S*) (\S+ .+ \p{{L}}{{1,4}}){_ZIP_PATTERN}"

# These tokens are never treated as typos: "5th" and "6th", or "N" and "S", are one edit apart but distinct.
_NUMBERED_WORD_PATTERN = r"(?<!\S)[^\s\d]*+\d\S*"
_DIRECTIONAL_PATTERN = r"(?<!\S)[nesw](?= )"
# The same applies to short labels, such as the one that distinguishes "Yard A 4" from "Yard B 4".
_SHORT_TOKEN_PATTERN = r"(?<!\S)\p{L}{1,2}(?!\S)"
# Maximum number of deletions, insertions or substitutions. A transposition counts as one edit.
MAX_EDIT_DISTANCE = 2
# How many times more frequent the correct name must be than a misspelling that also appears in the source records.
MIN_TYPO_FREQUENCY_RATIO = 10


def match_spellings(mart: Mart) -> DataFrame:
    """Return one row per distinct tender or shipment address, with its canonical location."""
    return canonicalize_addresses(_get_recorded_addresses(mart), mart.scratch)


def resolve_stop_locations(mart: Mart, stops: DataFrame) -> DataFrame:
    """Resolve each stop's manually entered ``address`` to a canonical ``location`` and compare it with the plan.

    ``planned_location`` is the canonical form of the shipment's current pickup or delivery point,
    depending on ``stop_type``. ``as_planned`` is null if either location is unknown or blank.
    """
    spellings = canonicalize_addresses(
        _get_recorded_addresses(mart), mart.scratch, typed=stops.select("address")
    )
    address_lookup = mart.scratch.keep(
        spellings.select("full_address", "canonical_address")
    )
    address_lookup = address_lookup.where(col("full_address").rlike(r"[\p{L}\p{N}]"))
    shipment_filter = BitmapFilter(
        stops.selectExpr("try_cast(shipment_id AS bigint)"), mart.scratch
    )
    filtered_silver = mart.silver.map(
        lambda _, df: shipment_filter.select(df, "shipment_id")
    )
    routes = get_current_records(
        filtered_silver, "shipment", "pickup_point", "delivery_point"
    )
    stop_type = lower(regexp_extract("stop_type", "[A-Za-z]+", 0))
    point = when(stop_type == "pickup", col("pickup_point")).when(
        stop_type == "delivery", col("delivery_point")
    )

    resolved = lookup_join(stops, routes, "shipment_id").withColumn("point", point)
    resolved = lookup_join(
        resolved, address_lookup.toDF("address", "location"), "address"
    )
    resolved = lookup_join(
        resolved, address_lookup.toDF("point", "planned_location"), "point"
    )
    return resolved.drop("point", *routes.columns[1:]).withColumn(
        "as_planned", expr("location = planned_location")
    )


def canonicalize_addresses(
    addresses: DataFrame, scratch: ScratchSpace, typed: DataFrame | None = None
) -> DataFrame:
    """Cluster non-null ``full_address`` values, plus any manually entered addresses in ``typed``, into locations.

    Spellings are merged if they differ in case, accents, punctuation, spacing, abbreviations, a prefix
    such as a dock, a ZIP extension, a missing ZIP, or up to two edits in the street, city or state.
    ``canonical_address`` identifies a location: it is the most frequent spelling in the source records,
    falling back to the most frequently entered one. ``mentions`` counts occurrences of the spelling;
    ``location_mentions`` and ``spellings`` are totals for the whole location.
    """
    addresses = addresses.withColumn("on_record", lit(True))
    if typed is not None:
        addresses = union_all([addresses, typed.toDF("full_address")])
    counts = addresses.dropna(subset="full_address").groupBy("full_address")
    counts = counts.agg(
        count("on_record").alias("recorded"), count("*").alias("mentions")
    )
    spellings = scratch.keep(_split(counts))
    spellings = scratch.keep(_correct_typos(_fill_missing_zip(spellings), scratch))

    keyed_spellings = _fill_missing_zip(spellings).withColumn(
        "place", struct("house", "name", "zip")
    )
    locations = keyed_spellings.groupBy("place").agg(
        expr(
            "min(struct(-recorded, -mentions, full_address)).full_address AS canonical_address"
        ),
        expr("sum(mentions) AS location_mentions"),
        expr("count(1) AS spellings"),
    )
    matched = lookup_join(keyed_spellings, locations, "place")
    return matched.select(
        "full_address",
        "canonical_address",
        "mentions",
        "location_mentions",
        "spellings",
    )


def _get_recorded_addresses(mart: Mart) -> DataFrame:
    return union_all(
        mart.silver[table].select(explode(array(*columns)).alias("full_address"))
        for table, columns in _ADDRESS_COLUMNS.items()
    )


def _split(spellings: DataFrame) -> DataFrame:
    """Parse addresses into ``house``, ``name`` and ``zip``. Non-postal text, such as a depot name, only fills ``name``."""
    normalized = spellings.withColumn("plain", plain_address(col("full_address")))
    normalized = normalized.withColumn("bare", trim(regexp_replace("plain", " ?,", "")))
    has_commas = col("plain").rlike(_ADDRESS_WITH_COMMAS_PATTERN)
    components = {
        field: when(
            has_commas, regexp_extract("plain", _ADDRESS_WITH_COMMAS_PATTERN, group)
        ).otherwise(regexp_extract("bare", _ADDRESS_WITHOUT_COMMAS_PATTERN, group))
        for group, field in enumerate(("house", "name", "zip"), start=1)
    }
    name = expr(
        "CASE WHEN house != '' THEN replace(name, ' ,') WHEN bare != '' THEN bare ELSE full_address END"
    )
    return (
        normalized.withColumns(components)
        .withColumn("name", name)
        .drop("plain", "bare")
    )


def _correct_typos(spellings: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Replace each rare name with the closest recorded name at the same house number and ZIP, within the edit limit.

    A missing ZIP matches any ZIP. Manually entered names with no recorded match are matched against each other.
    A depot's number acts as its house number; text without any number, such as "?", is left unchanged.
    """
    keyed_spellings = spellings.withColumn("written", struct("house", "zip", "name"))
    names = keyed_spellings.where("house != '' OR name RLIKE '[0-9]'").groupBy(
        "written"
    )
    names = names.agg(
        F.sum("recorded").alias("recorded"), F.sum("mentions").alias("mentions")
    )
    names = names.withColumn("in_full", expand_abbreviations(col("written.name")))
    names = scratch.keep(
        names.withColumn("keys", _build_blocking_keys(col("written"), col("in_full")))
    )

    # A name without a ZIP that is also recorded with one is its own closest match, regardless of frequency.
    is_eligible = expr(
        f"recorded * {MIN_TYPO_FREQUENCY_RATIO} <= other.recorded OR written.name = other.written.name"
    )
    recorded_matches = scratch.keep(
        _find_fuzzy_matches(names, names.where("recorded > 0"), is_eligible, scratch)
    )
    unmatched = names.where("recorded = 0").join(
        recorded_matches, "written", "left_anti"
    )
    is_less_frequent = expr(
        "mentions < other.mentions OR mentions = other.mentions AND written < other.written"
    )
    corrections = _resolve_canonical_names(
        recorded_matches.unionByName(
            _find_fuzzy_matches(unmatched, unmatched, is_less_frequent, scratch)
        ),
        scratch,
    )
    return (
        lookup_join(keyed_spellings, corrections, "written")
        .withColumn("name", coalesce("meant", "name"))
        .select(*spellings.columns)
    )


def _build_blocking_keys(address: Column, expanded_name: Column) -> Column:
    """Build blocking keys such that names at one house number share a key if ``_bounded_edit_distance`` matches them.

    Characters are partitioned into buckets, and each key hashes the name's characters in one bucket, ignoring
    order. An edit changes at most two buckets and a transposition none, so at least one bucket is unchanged.
    """
    num_buckets = 2 * MAX_EDIT_DISTANCE + 1
    number_hash = xxhash64(
        address["house"],
        regexp_extract_all(address["name"], lit(_NUMBERED_WORD_PATTERN), 0),
    )

    def build_key(name: Column, bucket: int) -> Column:
        chars = F.filter(
            split(name, ""), lambda char: F.ascii(char) % num_buckets == bucket
        )
        return xxhash64(number_hash, lit(bucket), sort_array(chars))

    keys = (
        build_key(name, bucket)
        for name in (address["name"], expanded_name)
        for bucket in range(num_buckets)
    )
    return array_distinct(array(*keys))


def _find_fuzzy_matches(
    names: DataFrame, candidates: DataFrame, condition: Column, scratch: ScratchSpace
) -> DataFrame:
    """Pair each ``written`` name with every ``candidate`` it may be a typo of, with the edit distance in ``slips``.

    ``condition`` filters the pairs and sees the candidate row as ``other``. ``candidates`` must be a subset of ``names``.
    """
    # Most blocking keys belong to a single name. Prefiltering on shared keys keeps most strings out of the join.
    key_counts = names.select(explode("keys").alias("key")).groupBy("key").count()
    shared_key_filter = BitmapFilter(
        key_counts.where("count > 1").select("key"), scratch
    )

    def explode_join_keys(df: DataFrame, zips_sql: str) -> DataFrame:
        exploded = shared_key_filter.select(
            df.withColumn("key", explode("keys")), "key"
        )
        exploded = exploded.withColumn("zip", explode(expr(zips_sql)))
        return exploded.withColumn("key", xxhash64("key", "zip")).drop("keys", "zip")

    left_df = explode_join_keys(
        names, "if(written.zip = '', array('any'), array(written.zip, ''))"
    )
    right_df = explode_join_keys(candidates, "array(written.zip, 'any')")
    right_df = right_df.select(
        "key", struct(*right_df.drop("key").columns).alias("other")
    )
    pairs = (
        lookup_join(left_df, right_df, "key", "inner")
        .where("written != other.written")
        .where(condition)
    )
    pairs = pairs.selectExpr(
        "written",
        "other.written AS candidate",
        "in_full",
        "other.in_full AS candidate_in_full",
    )
    scored_pairs = pairs.distinct().select(
        "written", "candidate", _candidate_edit_distance().alias("slips")
    )
    # Drop nulls via an array: Spark would push a filter into the join and compute the distance once per shared key.
    return scored_pairs.withColumn("slips", explode(array_compact(array("slips"))))


def _candidate_edit_distance() -> Column:
    """Return the edit distance between ``written`` and ``candidate``, or null if they are different locations.

    A misspelled "Street" or "East" does not get abbreviated, so the expanded names are compared as well.
    A completely different state counts as a typo only if both addresses have the ZIP.
    """

    def has_conflict(left: Column, right: Column) -> Column:
        return (size(array_except(left, right)) > 0) & (
            size(array_except(right, left)) > 0
        )

    names = col("written.name"), col("candidate.name")
    directionals = [
        regexp_extract_all(name, lit(_DIRECTIONAL_PATTERN), 0) for name in names
    ]
    labels = [regexp_extract_all(name, lit(_SHORT_TOKEN_PATTERN), 0) for name in names]
    state_chars = [split(substring_index(name, " ", -1), "") for name in names]
    state_mismatch = expr("'' IN (written.zip, candidate.zip)") & ~arrays_overlap(
        *state_chars
    )
    depot_mismatch = expr("written.house = ''") & has_conflict(*labels)
    is_mismatch = (
        has_conflict(*map(street_types, names))
        | has_conflict(*directionals)
        | state_mismatch
        | depot_mismatch
    )
    abbreviated_distance = when(
        directionals[0] == directionals[1], _bounded_edit_distance(*names)
    )
    return when(
        ~is_mismatch,
        least(
            abbreviated_distance,
            _bounded_edit_distance(col("in_full"), col("candidate_in_full")),
        ),
    )


def _bounded_edit_distance(left: Column, right: Column) -> Column:
    """Return the edit distance, counting a transposition as one edit, or null if it exceeds ``MAX_EDIT_DISTANCE``."""

    def matches_after_transposition(position: Column) -> Column:
        transposed = overlay(left, reverse(substring(left, position, 2)), position)
        return levenshtein(transposed, right, MAX_EDIT_DISTANCE - 1) >= 0

    is_anagram = sort_array(split(left, "")) == sort_array(split(right, ""))
    distance = levenshtein(left, right, 2 * MAX_EDIT_DISTANCE)
    return (
        when(distance < 0, None)
        .when(is_anagram, ceil(distance / 2))
        .when(distance <= MAX_EDIT_DISTANCE, distance)
        .when(
            exists(sequence(lit(1), length(left)), matches_after_transposition),
            MAX_EDIT_DISTANCE,
        )
    )


def _resolve_canonical_names(matches: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map each ``written`` name to the name its closest candidates resolve to (``meant``), or null if they disagree.

    A candidate may itself be a typo, so matches are resolved transitively. Each step leads to a
    higher-ranked name, which guarantees termination.
    """
    with_min_distance = matches.withColumn(
        "fewest", expr("min(slips) OVER (PARTITION BY written)")
    )
    closest = scratch.keep(
        with_min_distance.where("slips = fewest AND slips > 0").select(
            "written", "candidate"
        )
    )

    def get_unambiguous_names(candidates: DataFrame, name: Column) -> DataFrame:
        return candidates.groupBy("written").agg(
            when(F.min(name) == F.max(name), F.min(name)).alias("meant")
        )

    resolved = get_unambiguous_names(closest, col("candidate.name"))
    while True:
        next_hop = lookup_join(
            closest, resolved.toDF("candidate", "meant"), "candidate"
        )
        previous = resolved
        resolved = scratch.keep(
            get_unambiguous_names(next_hop, coalesce("meant", "candidate.name"))
        )
        if resolved.subtract(previous).isEmpty():
            return resolved


def _fill_missing_zip(spellings: DataFrame) -> DataFrame:
    """Fill in a missing ZIP from other spellings of the same address, provided they agree on a single ZIP."""
    sites = spellings.withColumn("site", struct("house", "name"))
    zip_lookup = (
        sites.where("zip != ''")
        .groupBy("site")
        .agg(expr("if(min(zip) = max(zip), min(zip), NULL) AS agreed"))
    )
    filled = lookup_join(sites.where("zip = ''"), zip_lookup, "site").withColumn(
        "zip", coalesce("agreed", "zip")
    )
    return spellings.where("zip != ''").unionByName(filled.select(*spellings.columns))

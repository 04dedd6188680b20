"""Exact Jaccard similarity self-join on word shingles, returned as connected components of documents.

1. Count repeated shingles, so that the token orderings can rank frequent shingles last.
2. Emit postings for each document's prefix under the first ordering. Documents that share too few
   prefix tokens cannot match any other document, so their texts are never shuffled.
3. Partition the remaining candidates into *cells* of bounded size, keyed by their most frequent
   shared token. Within a cell, a pair is verified only if its prefixes overlap under all three orderings.
4. Probe each of a token's cells with a few representative documents. This connects a group of exact
   or near duplicates of any size with a linear number of comparisons.
5. For tokens that still span several components, the documents outside the largest component probe
   the token's other cells. This covers every pair that could still merge two components.

Candidate pairs exist only inside a task, which emits one edge per component that it merges. Only step 5
can be superlinear in corpus size: when many documents share their rarest shingles but are not connected.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bit_count,
    bit_or,
    ceil,
    col,
    count,
    desc,
    expr,
    floor,
    greatest,
    inline,
    least,
    length,
    lit,
    log2,
    max_by,
    min_by,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from haulhouse.llm.prefix_filter import (
    FREQUENCY_SLOTS,
    EXTRA_PREFIX_TOKENS,
    TOKENS_PER_EXTRA_PREFIX_TOKEN,
    TokenizedDocument,
    PrefixFilter,
)
from haulhouse.llm.ragged import Ragged, concat_ranges, find_run_starts
from haulhouse.llm.runtime import (
    BLOCK_BYTES,
    column,
    materialize_for_join,
    prepare_session,
    prefetch_batches,
    get_shuffle_partitions,
    to_utf8_bytes,
)
from haulhouse.llm.words import mix64, build_shingle_sets
from haulhouse.operators.graph import connected_components
from haulhouse.operators.joins import lookup_join
from haulhouse.sources.scratch import ScratchSpace
from haulhouse.sources.tables import observe_row_count

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80

# Expected maximum size of a cell. A document above the shingle limit gets a cell almost to itself.
DOCUMENTS_PER_CELL = 128
_SHINGLES_PER_CELL = 1 << 20

# Sized so that a subcell receives about as many probe documents as a full cell has home documents.
_SUBCELL_BITS = 64

# Per-task sizes: shingles counted per batch, postings or edges per output batch, and postings per shard.
_COUNT_BATCH_SHINGLES = 1 << 22
_OUTPUT_BATCH_SIZE = 1 << 19
_POSTINGS_PER_SHARD = 1 << 21

# Tokens in about 2 ** 6 or more documents are salted across all shards, if they occupy at most this share of slots.
_HOT_TOKEN_FREQUENCY = 6
_HOT_TOKEN_SHARE = 0.03

_POSTING_COLUMNS = ("token", "id", "size", "reach")


def find_similarity_groups(
    docs: DataFrame,
    percent: int = SIMILARITY_PERCENT,
    words: int = SHINGLE_WORDS,
    cell_documents: int = DOCUMENTS_PER_CELL,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``percent`` percent.

    Text is split on ASCII whitespace and A-Z is lowercased. A document's shingle set holds the 64-bit
    hashes of its distinct ``words``-word n-grams, or of its whole word sequence if that is shorter.
    Returns one row per input row with ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id
    in the connected component. Other columns are dropped.

    A text that is null or has no words has an empty set and no edges. Rows that share an id are one
    document with the edges of all their texts. A row with a null id has no edges and no component.
    """
    if not 0 < percent <= 100 or words < 1:
        raise ValueError("percent must be from 1 to 100, and words positive")
    spark = prepare_session(docs.sparkSession)
    texts = docs.select(
        column(id_col).alias("id"), to_utf8_bytes(text_col).alias("text")
    )
    texts_with_id = texts.where("id IS NOT NULL")
    with ScratchSpace(spark) as scratch:
        sizes, frequencies, total_shingles = _collect_shingle_stats(
            texts, words, scratch
        )
        # The broadcast takes one byte per frequency slot, regardless of corpus size.
        filter_bc = spark.sparkContext.broadcast(PrefixFilter(percent, frequencies))
        num_shards = max(
            get_shuffle_partitions(spark),
            math.ceil(
                filter_bc.value.prefix_length(total_shingles) / _POSTINGS_PER_SHARD
            ),
        )
        postings = _find_shared_postings(
            texts_with_id, filter_bc, words, num_shards, scratch
        )

        home_cells = scratch.keep(_assign_home_cells(postings, percent, cell_documents))
        candidate_ids = materialize_for_join(
            home_cells.select("id"), scratch, length(col("id").cast("string")) + 16
        )
        candidates = scratch.keep(
            lookup_join(texts_with_id, candidate_ids, "id", "left_semi")
        )

        def merge_components(
            labelled: DataFrame, assignments: DataFrame, among_residents: bool
        ) -> DataFrame:
            edges = _find_similarity_edges(
                lookup_join(assignments, candidates, "id", "inner"),
                filter_bc,
                words,
                among_residents,
            )
            roots = connected_components(edges, scratch).withColumnRenamed(
                "node", "label"
            )
            relabelled = lookup_join(labelled, roots, "label").selectExpr(
                "id", "cell", "coalesce(root, label) AS label"
            )
            return scratch.keep(relabelled)

        groups = merge_components(
            home_cells.withColumn("label", col("id")),
            _build_initial_assignments(home_cells),
            among_residents=True,
        )
        groups = merge_components(
            groups,
            _build_remaining_assignments(postings, groups, percent, scratch),
            among_residents=False,
        )
        result = lookup_join(sizes, groups, "id").selectExpr(
            "id AS doc_id", "size AS n_shingles", "coalesce(label, id) AS component_id"
        )
        return ScratchSpace(spark).keep(result)


def drop_near_duplicates(
    docs: DataFrame,
    percent: int = SIMILARITY_PERCENT,
    words: int = SHINGLE_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each group from ``find_similarity_groups``, with all its columns.

    Rows with no words or a null id belong to no group and are kept. Rows with the same id and text
    are deduplicated to a single row.
    """
    groups = find_similarity_groups(
        docs, percent, words, id_col=id_col, text_col=text_col
    ).where("doc_id IS NOT NULL")
    id_counts = groups.groupBy(
        col("doc_id").alias("id"), expr("doc_id = component_id AS stays")
    ).count()
    scratch = ScratchSpace(docs.sparkSession)
    id_bytes = length(col("id").cast("string")) + 16
    duplicate_ids = materialize_for_join(
        id_counts.where("NOT stays OR count > 1").drop("count"), scratch, id_bytes
    )

    rows = docs.select(column(id_col).alias("id"), struct("*").alias("row"))
    deduplicated = lookup_join(
        rows, duplicate_ids.select("id"), "id", "left_anti"
    ).select("row")
    if not (repeated_ids := duplicate_ids.where("stays").select("id")).isEmpty():
        repeated_rows = lookup_join(rows, repeated_ids, "id", "left_semi").groupBy(
            "id", col("row")[text_col]
        )
        deduplicated = deduplicated.union(
            repeated_rows.agg(
                max_by("row", xxhash64(to_json("row"))).alias("row")
            ).select("row")
        )
    return deduplicated.select("row.*")


def _collect_shingle_stats(
    texts: DataFrame, words: int, scratch: ScratchSpace
) -> tuple[DataFrame, np.ndarray, int]:
    """Compute each row's set ``size``, the token frequency table and the total shingle count in one pass."""
    schema = f"id array<{texts.dtypes[0][1]}>, size array<long>, token array<long>, documents array<long>"
    total_shingles = expr(
        "coalesce(sum(aggregate(size, 0L, (total, size) -> total + size)), 0) AS shingles"
    )
    observed, observation = observe_row_count(
        texts.mapInArrow(partial(_count_shingles, words), schema), total_shingles
    )
    batch_stats = scratch.keep(observed)

    token_counts = (
        batch_stats.select(inline(arrays_zip("token", "documents")))
        .groupBy("token")
        .sum("documents")
    )
    by_slot = token_counts.groupBy(
        pmod("token", lit(FREQUENCY_SLOTS)).cast("int").alias("slot")
    )
    slot_frequencies = by_slot.agg(
        log2(F.max("sum(documents)")).cast("tinyint").alias("frequency")
    ).toArrow()
    frequencies = np.zeros(FREQUENCY_SLOTS, np.uint8)
    frequencies[slot_frequencies["slot"].to_numpy()] = slot_frequencies[
        "frequency"
    ].to_numpy()
    return (
        batch_stats.select(inline(arrays_zip("id", "size"))),
        frequencies,
        observation.get["shingles"],
    )


def _find_shared_postings(
    texts: DataFrame,
    filter_bc: Broadcast,
    words: int,
    num_shards: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the postings that could be among the first shared tokens of a similar pair.

    The ``scouts`` column lists each token's representatives: the document with the fewest rarer
    tokens, which is the most likely original of the others, and two chosen by hash.
    """
    column_types = dict(
        zip(_POSTING_COLUMNS, ("long", texts.dtypes[0][1], "long", "long"))
    )
    hot_threshold = max(
        _HOT_TOKEN_FREQUENCY,
        int(np.quantile(filter_bc.value.frequencies, 1 - _HOT_TOKEN_SHARE)) + 1,
    )
    packed_schema = ", ".join(
        [
            "shard int",
            *(f"{name} array<{dtype}>" for name, dtype in column_types.items()),
        ]
    )
    salted = texts.withColumn("salt", xxhash64("id"))
    packed = salted.mapInArrow(
        partial(_emit_postings, filter_bc, words, hot_threshold, num_shards),
        packed_schema,
    )
    schema = ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())
    postings = scratch.keep(
        packed.repartitionById(num_shards, "shard").mapInArrow(
            partial(_prune_postings, filter_bc, hot_threshold), schema
        )
    )

    representatives = array(
        expr("max_by(id, reach / size)"),
        *(min_by("id", xxhash64("id", lit(seed))) for seed in (1, 2)),
    )
    token_stats = postings.groupBy("token").agg(
        count("*").alias("members"),
        F.min("size").alias("smallest"),
        F.max("reach").alias("widest"),
        representatives.alias("scouts"),
    )
    shared = lookup_join(
        postings,
        token_stats.where("members > 1 AND smallest <= widest"),
        "token",
        "inner",
    )
    return scratch.keep(
        shared.where("reach >= smallest AND size <= widest").select(
            *_POSTING_COLUMNS, "members", "scouts"
        )
    )


def _has_min_overlap(size: Column, percent: int) -> Column:
    """Check that a group's row count reaches the prefix overlap required for a match at its minimum ``size``."""
    overlap = ceil(F.min(size) * percent / 100)
    return (
        count("*")
        >= least(
            overlap,
            floor(overlap / TOKENS_PER_EXTRA_PREFIX_TOKEN) + EXTRA_PREFIX_TOKENS + 1,
        )
    ).alias("enough")


def _assign_home_cells(
    postings: DataFrame, percent: int, cell_documents: int
) -> DataFrame:
    """Assign each candidate a ``cell`` from its most frequent shared token, salted according to that token's load.

    A token's cells are numbered consecutively. A token with a single cell needs only its first representative.
    """
    most_frequent_token = F.max(struct("members", "token", "size", "scouts")).alias(
        "anchor"
    )
    anchors = postings.groupBy("id").agg(
        most_frequent_token, _has_min_overlap(col("size"), percent)
    )
    anchors = anchors.where("enough").select("id", "anchor.*")
    num_cells = ceil(
        greatest(count("*") / cell_documents, F.sum("size") / _SHINGLES_PER_CELL)
    ).alias("parts")
    salted = lookup_join(anchors, anchors.groupBy("token").agg(num_cells), "token")
    representatives_expr = "if(parts > 1, scouts, slice(scouts, 1, 1)) AS scouts"
    return salted.selectExpr(
        "id",
        "shiftright(token, 1) + pmod(xxhash64(id), parts) AS cell",
        representatives_expr,
    )


def _build_initial_assignments(home_cells: DataFrame) -> DataFrame:
    """Assign every document to its home cell, and representatives as probes to their token's other cells."""
    home_assignments = home_cells.selectExpr("cell", "id", "true AS resident")
    assignments = home_assignments.union(
        home_cells.selectExpr("cell", "explode(scouts) AS id", "false AS resident")
    )
    return assignments.groupBy("cell", "id").agg(
        F.max("resident").alias("resident"), col("id").alias("label")
    )


def _build_remaining_assignments(
    postings: DataFrame, groups: DataFrame, percent: int, scratch: ScratchSpace
) -> DataFrame:
    """Build assignments that co-locate every cross-component pair that passes the first ordering's prefix filter.

    Probes are planned per pair of cells. Each document hashes to one of 64 ``bit``s in its cell, and
    a token's bitmask selects the documents to send as probes. A cell that receives many probes is
    replicated into subcells, each of which is processed as a separate cell.
    """
    groups = groups.withColumn(
        "bit", expr("shiftleft(1L, int(pmod(xxhash64(id, cell), 64)))")
    )
    posting_groups = lookup_join(
        postings.select(*_POSTING_COLUMNS), groups, "id", "inner"
    ).groupBy("token", "cell", "label")
    size_bounds = (F.min("size").alias("size"), F.max("reach").alias("reach"))
    posting_groups = scratch.keep(
        posting_groups.agg(
            *size_bounds, bit_or("bit").alias("bits"), count("*").alias("members")
        )
    )

    labels_by_token = (
        posting_groups.groupBy("token", "label")
        .agg(F.sum("members").alias("members"))
        .groupBy("token")
    )
    label_stats = labels_by_token.agg(
        max_by("label", "members").alias("major"), count("*").alias("labels")
    )
    posting_groups = lookup_join(
        posting_groups, label_stats.where("labels > 1"), "token", "inner"
    )
    cells = posting_groups.groupBy("token", "cell", expr("label = major AS major"))
    only_label = expr("if(min(label) = max(label), min(label), NULL) AS only_label")
    cells = scratch.keep(
        cells.agg(*size_bounds, bit_or("bits").alias("bits"), only_label)
    )

    join_condition = expr(
        """guest.token = host.token AND guest.size <= host.reach AND host.size <= guest.reach
        AND (guest.cell < host.cell OR guest.cell > host.cell AND host.major)
        AND (guest.only_label = host.only_label) IS NOT TRUE"""
    )
    token_matches = (
        cells.where("NOT major")
        .alias("guest")
        .join(cells.alias("host"), join_condition)
    )
    # Two cells can have token matches in both directions, so count them per unordered pair.
    cell_cols = ("guest.cell", "host.cell")
    cell_pairs = token_matches.groupBy(
        least(*cell_cols).alias("low"), greatest(*cell_cols).alias("high")
    ).agg(
        expr("bit_or(if(guest.cell < host.cell, guest.bits, 0)) AS up"),
        expr("bit_or(if(guest.cell > host.cell, guest.bits, 0)) AS down"),
        _has_min_overlap(greatest("guest.size", "host.size"), percent),
    )
    unpivot_expr = "stack(2, low, high, up, high, low, down) AS (cell, host, bits)"
    directed_pairs = scratch.keep(
        cell_pairs.where("enough").selectExpr(unpivot_expr).where("bits != 0")
    )

    subcell_counts = directed_pairs.groupBy("host").agg(
        ceil(F.sum(bit_count("bits")) / _SUBCELL_BITS).alias("sittings")
    )
    probe_masks = lookup_join(directed_pairs, subcell_counts, "host").selectExpr(
        "cell", "host", "pmod(cell, sittings) AS sitting", "bits"
    )
    home_masks = subcell_counts.selectExpr(
        "host AS cell",
        "host",
        "explode(sequence(0, sittings - 1)) AS sitting",
        "-1L AS bits",
    )
    assignments = (
        probe_masks.union(home_masks).join(groups, "cell").where("bits & bit != 0")
    )
    return assignments.selectExpr(
        "xxhash64(host, sitting) AS cell", "id", "label", "cell = host AS resident"
    )


def _find_similarity_edges(
    assignments: DataFrame, filter_bc: Broadcast, words: int, among_residents: bool
) -> DataFrame:
    """Find edges between labels. Rows are sorted so a task can stream them, buffering one cell's home documents."""
    label_type = dict(assignments.dtypes)["label"]
    cell_rows = assignments.select("cell", "resident", "label", "text")
    num_partitions = get_shuffle_partitions(assignments.sparkSession)
    cell_rows = cell_rows.repartitionById(
        num_partitions, pmod("cell", lit(num_partitions)).cast("int")
    )
    cell_rows = cell_rows.sortWithinPartitions("cell", desc("resident"))
    compare = partial(_compare_candidates, filter_bc, words, among_residents)
    return cell_rows.mapInArrow(compare, f"node {label_type}, other {label_type}")


def _iter_shingle_sets(
    words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, Ragged]]:
    """Yield blocks of rows without the text column, each paired with its shingle sets."""
    for batch in batches:
        for row_slice, texts in Ragged.of_binary(batch["text"]).blocks(BLOCK_BYTES):
            yield batch.drop_columns("text").take(
                np.arange(row_slice.start, row_slice.stop)
            ), build_shingle_sets(texts, words)


def _coalesce_blocks(
    blocks: Iterator[tuple], target_size: int
) -> Iterator[Iterator[tuple]]:
    """Buffer ``(ids, ..., tokens)`` blocks until ids plus tokens reach ``target_size``, then yield them by field."""
    pending, total = [], 0
    for block in blocks:
        pending.append(block)
        total += len(block[0]) + len(block[-1])
        if total >= target_size:
            yield zip(*pending)
            pending, total = [], 0
    if pending:
        yield zip(*pending)


def _count_shingles(
    words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield set sizes and token counts. Only tokens repeated within a batch are counted, which covers frequent ones."""
    blocks = (
        (rows["id"], shingle_sets.lengths, shingle_sets.values)
        for rows, shingle_sets in _iter_shingle_sets(words, prefetch_batches(batches))
    )
    for ids, sizes, tokens in _coalesce_blocks(blocks, _COUNT_BATCH_SHINGLES):
        tokens = np.concatenate(tokens).view(np.int64)
        tokens.sort()
        repeated_tokens, repeat_counts = np.unique(
            tokens[1:][tokens[1:] == tokens[:-1]], return_counts=True
        )
        columns = {"id": pa.concat_arrays(ids), "size": np.concatenate(sizes)}
        columns |= {"token": repeated_tokens, "documents": repeat_counts + 1}
        yield pa.record_batch(
            {
                name: pa.ListArray.from_arrays([0, len(values)], values)
                for name, values in columns.items()
            }
        )


def _emit_postings(
    filter_bc: Broadcast,
    words: int,
    hot_threshold: int,
    num_shards: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit prefix postings as one row of arrays per shard, which is much cheaper to shuffle than a row per posting."""
    prefix_filter: PrefixFilter = filter_bc.value

    def iter_prefixes() -> Iterator[tuple]:
        for rows, shingle_sets in _iter_shingle_sets(words, prefetch_batches(batches)):
            prefixes = [prefix_filter.posted(tokens) for tokens in shingle_sets]
            yield rows["id"], rows["salt"].to_numpy(), shingle_sets.lengths, list(
                map(len, prefixes)
            ), np.concatenate(prefixes)

    for ids, *arrays in _coalesce_blocks(iter_prefixes(), _OUTPUT_BATCH_SIZE):
        salts, sizes, prefix_lengths, tokens = map(np.concatenate, arrays)
        doc_indices = np.repeat(np.arange(len(sizes)), prefix_lengths)
        salt = np.where(
            prefix_filter.frequency(tokens) >= hot_threshold, salts[doc_indices], 0
        ).view(np.uint64)
        shard = (mix64(tokens + salt) % np.uint64(num_shards)).astype(np.int32)
        order = np.argsort(shard, kind="stable")
        starts, doc_indices = find_run_starts(shard[order]), doc_indices[order]
        max_match_sizes = prefix_filter.reach(
            sizes[doc_indices], concat_ranges(prefix_lengths)[order]
        )
        fields = (
            tokens[order].view(np.int64),
            pa.concat_arrays(ids).take(doc_indices),
            sizes[doc_indices],
            max_match_sizes,
        )
        list_arrays = [
            pa.ListArray.from_arrays(np.append(starts, len(order)), field)
            for field in fields
        ]
        yield pa.record_batch(
            [shard[order[starts]], *list_arrays], ["shard", *_POSTING_COLUMNS]
        )


def _prune_postings(
    filter_bc: Broadcast, hot_threshold: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Drop postings with no size-compatible match in the shard. Hot tokens span shards, so they are always kept."""
    flattened = [
        pa.record_batch(
            {name: pc.list_flatten(batch[name]) for name in _POSTING_COLUMNS}
        )
        for batch in batches
    ]
    if not flattened:
        return
    postings = pa.concat_batches(flattened)
    order = np.argsort(postings["token"].to_numpy())
    tokens, sizes, max_match_sizes = (
        postings[name].to_numpy()[order] for name in ("token", "size", "reach")
    )
    starts = find_run_starts(tokens)
    posting_counts = np.diff(starts, append=len(tokens))
    lower_bounds = np.repeat(np.minimum.reduceat(sizes, starts), posting_counts)
    upper_bounds = np.repeat(
        np.maximum.reduceat(max_match_sizes, starts) * (posting_counts > 1),
        posting_counts,
    )
    yield postings.take(
        order[
            (max_match_sizes >= lower_bounds) & (sizes <= upper_bounds)
            | (filter_bc.value.frequency(tokens) >= hot_threshold)
        ]
    )


def _compare_candidates(
    filter_bc: Broadcast,
    words: int,
    among_residents: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    edge_type = pa.struct(
        {"node": first_batch["label"].type, "other": first_batch["label"].type}
    )
    assignments = chain.from_iterable(
        zip(
            rows["cell"].to_pylist(),
            rows["resident"].to_pylist(),
            map(TokenizedDocument, rows["label"].to_pylist(), shingle_sets),
        )
        for rows, shingle_sets in _iter_shingle_sets(
            words, chain([first_batch], batches)
        )
    )
    cells = groupby(assignments, itemgetter(0))
    edges = chain.from_iterable(
        filter_bc.value.connect(*_split_home_and_probe_members(cell), among_residents)
        for _, cell in cells
    )
    while edge_batch := list(islice(edges, _OUTPUT_BATCH_SIZE)):
        yield pa.RecordBatch.from_struct_array(pa.array(edge_batch, edge_type))


def _split_home_and_probe_members(
    assignments: Iterator[tuple],
) -> tuple[list[TokenizedDocument], Iterator[TokenizedDocument]]:
    """Split a cell into a list of its home documents and a lazy iterator over its probe documents."""
    home_members = []
    for _, is_home, member in assignments:
        if not is_home:
            return home_members, chain([member], map(itemgetter(2), assignments))
        home_members.append(member)
    return home_members, iter(())

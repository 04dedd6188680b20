"""Detect the header and quoting mode of CSV files before parsing them.

Spark can split a file across tasks only if no field contains a line break. In multiline mode, its
parser treats everything after an unclosed quote as a single field. A distributed scan of the raw
lines determines which case applies to each file.
"""

from collections.abc import Collection
from dataclasses import dataclass
from enum import Enum, auto
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    collect_set,
    concat,
    desc,
    explode,
    expr,
    isnotnull,
    last,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    struct,
    trim,
    when,
)

from haulhouse.sources.files import escape_glob, strip_scheme

_QUOTED_PREFIX_PATTERN = '"(?:[^"]++|"")*+'
_UNCLOSED_QUOTE_PATTERN = rf'\A\ufeff?(?:(?:{_QUOTED_PREFIX_PATTERN}"|(?!"))[^,]*+,)*+{_QUOTED_PREFIX_PATTERN}\z'
_PREMATURE_QUOTE_PATTERN = rf'\A{_QUOTED_PREFIX_PATTERN}"[^,]'
_FIELD_PATTERN = rf'(?:{_QUOTED_PREFIX_PATTERN}"|(?!")[^,\r\n]*+)'
_RECORD_OR_LINE_PATTERN = (
    rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+(?![^\r\n])|[^\r\n]++"
)
_COMPLETE_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+[\r\n]*+\z"
_INCOMPLETE_RECORD_PATTERN = rf"\A(?:{_FIELD_PATTERN},)*+{_QUOTED_PREFIX_PATTERN}\z"


class QuotingMode(Enum):
    """Whether a file's quoted fields stay on one line, span multiple lines or are left unclosed."""

    SINGLE_LINE = auto()
    MULTI_LINE = auto()
    UNCLOSED = auto()


@dataclass(frozen=True)
class CsvFileInfo:
    """A file's first non-blank line, quoting mode and uncompressed size in bytes."""

    first_line: str
    quoting: QuotingMode
    size: int


def inspect_files(
    spark: SparkSession, paths: Collection[str]
) -> dict[str, CsvFileInfo]:
    """Return a ``CsvFileInfo`` for each non-empty file, keyed by path. Collects one row per file or input split."""
    if not paths:
        return {}
    original_paths = {strip_scheme(path): path for path in paths}
    # Unlike some(), collect_set lets Spark aggregate a string per group without sorting the lines.
    summaries_df = (
        _read_lines(spark, paths)
        .groupBy("path", "size")
        .agg(
            expr("greatest(size, sum(octet_length(value)))"),
            expr("min_by(value, struct(split, position))"),
            collect_set(has_unclosed_quote(F.col("value"))),
        )
    )
    summary_by_path = {
        original_paths[strip_scheme(unquote(uri))]: summary
        for uri, *summary in summaries_df.drop("size").collect()
    }

    quote_states = {
        path: "o"
        for path, (_, _, unclosed_flags) in summary_by_path.items()
        if any(unclosed_flags)
    }
    for uri, _, transitions in (
        sorted(_compute_quote_transitions(_read_lines(spark, quote_states)).collect())
        if quote_states
        else ()
    ):
        path = original_paths[strip_scheme(unquote(uri))]
        quote_states[path] = quote_states[path].translate(
            str.maketrans("oi", transitions)
        )
    mode_by_state = {None: QuotingMode.SINGLE_LINE, "o": QuotingMode.MULTI_LINE}
    return {
        path: CsvFileInfo(
            first_line,
            mode_by_state.get(quote_states.get(path), QuotingMode.UNCLOSED),
            size,
        )
        for path, (size, first_line, _) in summary_by_path.items()
    }


def has_unclosed_quote(record: Column) -> Column:
    """Return a condition that is true if the raw record ends inside a quoted field."""
    return record.contains('"') & record.rlike(_UNCLOSED_QUOTE_PATTERN)


def split_records(text_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Split CSV files read as text with ``lineSep="\\n"`` into one row per record, skipping headers.

    Returns ``passthrough_cols`` and a ``record`` column. Only lines that may belong to a multiline
    quoted field are merged, including across input splits. A line whose quote is never properly
    closed becomes its own record.
    """
    lines_df = _mark_multiline_spans(text_df, passthrough_cols)
    single_line_df = lines_df.where("span IS NULL").select(
        *passthrough_cols, "leading", F.col("line").alias("text")
    )
    multiline_df = (
        lines_df.where("span IS NOT NULL")
        .groupBy("path", "span", *passthrough_cols)
        .agg(
            expr("some(leading) AS leading"),
            expr(
                "array_join(sort_array(collect_list(struct(split, position, line))).line, '') AS text"
            ),
        )
    )
    records = F.filter(
        regexp_extract_all("text", lit(_RECORD_OR_LINE_PATTERN), 0),
        lambda record: trim(record) != "",
    )
    chunks_df = single_line_df.unionByName(multiline_df.drop("path", "span"))
    numbered_df = chunks_df.select(
        *passthrough_cols, "leading", posexplode(records).alias("number", "record")
    )
    return numbered_df.where("number > 0 OR NOT leading").select(
        *passthrough_cols, "record"
    )


def _mark_multiline_spans(
    text_df: DataFrame, passthrough_cols: Collection[str]
) -> DataFrame:
    """Return one row per ``line``, including its line terminator, with ``span`` and ``leading`` columns.

    Lines from an opening quote to its valid closing quote share a ``span`` ID, which is null for all
    other lines. ``leading`` is true if only blank lines precede the line in its file.
    """
    exploded_lines = explode(
        regexp_extract_all(concat("value", lit("\n")), lit(r"[^\r\n]*+(?:\r\n?|\n)"), 0)
    )
    split_cols = expr("_metadata.file_path AS path"), expr(
        "_metadata.file_block_start AS split"
    )
    lines_df = text_df.select(
        *passthrough_cols, *split_cols, exploded_lines.alias("line")
    ).withColumn("position", monotonically_increasing_id())

    # "closes" is null if a quoted field open before the line would still be open after it; "opens" is then true or null.
    line = F.col("line")
    continuation = concat(lit('"'), line)
    lines_df = lines_df.withColumn(
        "closes",
        when(
            ~continuation.rlike(_INCOMPLETE_RECORD_PATTERN),
            continuation.rlike(_COMPLETE_RECORD_PATTERN),
        ),
    )
    lines_df = lines_df.withColumn(
        "opens",
        when(line.rlike(_INCOMPLETE_RECORD_PATTERN), True).when(
            isnotnull("closes"), False
        ),
    )
    agg_funcs = {
        "open": lambda col: last(col, ignorenulls=True),
        "filled": F.max,
        "breaks": F.sum,
    }
    line_exprs = {
        "open": F.col("opens"),
        "filled": line.rlike(r"[^ \r\n]"),
        "breaks": expr("int(closes <=> false) + int(opens <=> false)"),
    }

    # Propagate state between splits through one summary row each, so no task has to process a whole file.
    splits_df = lines_df.groupBy("path", "split").agg(
        expr("max_by(opens, if(opens IS NULL, NULL, position)) AS open"),
        expr("min_by(closes, if(closes IS NULL, NULL, position)) AS closes"),
        *(
            agg_funcs[name](line_exprs[name]).alias(name)
            for name in ("filled", "breaks")
        ),
    )

    def build_windows(window: WindowSpec, order_col: str) -> list[WindowSpec]:
        return [
            window.orderBy(direction(order_col)).rowsBetween(
                Window.unboundedPreceding, -1
            )
            for direction in (asc, desc)
        ]

    preceding, following = build_windows(Window.partitionBy("path"), "split")
    preceding_aggs = [
        agg_func(name).over(preceding).alias(name)
        for name, agg_func in agg_funcs.items()
    ]
    cross_split_state = struct(
        *preceding_aggs,
        last("closes", ignorenulls=True).over(following).alias("closes"),
    )
    lines_df = lines_df.join(
        splits_df.select("path", "split", cross_split_state.alias("outside")),
        ["path", "split"],
    )

    preceding, following = build_windows(
        Window.partitionBy("path", "split"), "position"
    )
    lines_df = lines_df.withColumns(
        {
            name: agg_func(line_exprs[name]).over(preceding)
            for name, agg_func in agg_funcs.items()
        }
    )
    lines_df = lines_df.withColumn(
        "closes_later", last("closes", ignorenulls=True).over(following)
    )
    continues_span = expr(
        "coalesce(open, outside.open) AND coalesce(closes, closes_later, outside.closes)"
    )
    starts_span = expr("opens AND coalesce(closes_later, outside.closes)")
    span_id = expr(
        "coalesce(outside.breaks, 0) + coalesce(breaks, 0) + int(closes <=> false)"
    )
    is_leading = expr("NOT coalesce(filled OR outside.filled, false)")
    return lines_df.withColumns(
        {"span": when(starts_span | continues_span, span_id), "leading": is_leading}
    )


def _read_lines(spark: SparkSession, paths: Collection[str]) -> DataFrame:
    lines_df = spark.read.text(list(map(escape_glob, paths))).where("trim(value) != ''")
    return lines_df.selectExpr(
        "value",
        "_metadata.file_path AS path",
        "_metadata.file_size AS size",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS position",
    )


def _compute_quote_transitions(lines_df: DataFrame) -> DataFrame:
    """Compute each input split's quote state transitions as a two-character string.

    The characters are the parser's end states when it enters the split outside and inside quotes,
    respectively: ``o`` for outside, ``i`` for inside, and ``x`` once a quote has closed mid-field.
    """
    line = F.col("value")
    continuation = concat(lit('"'), line)
    line_transitions = concat(
        when(has_unclosed_quote(line), "i").otherwise("o"),
        when(continuation.rlike(_PREMATURE_QUOTE_PATTERN), "x")
        .when(has_unclosed_quote(continuation), "i")
        .otherwise("o"),
    )
    sorted_transitions_sql = "sort_array(collect_list(struct(position, moves)))"
    split_transitions = expr(
        f"aggregate({sorted_transitions_sql}, 'oi', (ends, line) -> translate(ends, 'oi', line.moves))"
    )
    return (
        lines_df.where(line.contains('"'))
        .withColumn("moves", line_transitions)
        .groupBy("path", "split")
        .agg(split_transitions)
    )

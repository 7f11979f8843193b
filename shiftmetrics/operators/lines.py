"""Parse metric lines of the form ``<node>.<indicator> <value> <unix seconds>``.

The batch and speed layers share this parser, so they agree on what counts as a valid sample.

* Tokens are separated by ASCII whitespace; any after the third are ignored.
* The first token is split at its first dot into node and indicator. If it has no dot, both are the
  whole token.
* The value is a finite decimal number, or ``nan``, which produces a sample with a null value.
* The timestamp has 1 to 10 digits; fractional seconds are truncated.

Parsing dominates the cost of most jobs, so nearly all lines take a *fast path* that splits on the last two spaces
and applies two casts. Only the remaining lines fall back to the regex that implements the full grammar.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftmetrics.functions.clock import Period, epoch_seconds, window_day_end
from shiftmetrics.functions.indicators import indicator_matches
from shiftmetrics.schemas import MESSAGE_ID, MESSAGE_ORDER

# The message payload as text, or null if it is not valid UTF-8.
DECODED_TEXT = "try_validate_utf8(CAST(msg_value AS STRING))"

# Possessive quantifiers prevent backtracking, so matching takes linear time even on long or malformed lines.
_VALUE = r"(?:([+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+)|(?i:nan))"
_SAMPLE = rf"\s*+([^\s.]\S*+)\s++{_VALUE}\s++(\d{{1,10}}+)(?:\.\d++)?+(?!\S)"
_MATCH = rf"split(regexp_replace(coalesce({DECODED_TEXT}, ''), r'(?s)\A(?:{_SAMPLE})?.*+', '$1 $2 $3'), ' ')"
_MATCHED_FIELDS = """struct(
    matched[0] AS path, double(nullif(matched[1], '')) AS valor, bigint(nullif(matched[2], '')) AS seconds)"""

# Slice by byte offset, since character offsets require scanning from the start of the string.
_BEFORE_LAST_TOKEN = "string(substr(binary({text}), 1, octet_length({text}) - octet_length({token}) - 1))"
_AFTER_NODE = "string(substr(binary(path), octet_length(nodo) + 2))"

# Casts also accept special literals, type suffixes and hexadecimal. These checks allow only decimal numbers.
_FAST_PATH_VALUE = """CASE
    WHEN number >= '-' AND number < ':' AND string(substr(binary(number), -1)) BETWEEN '0' AND '9'
        AND NOT contains(number, 'x') AND NOT contains(number, 'X')
    THEN try_cast(number AS DOUBLE) END"""
_FAST_PATH_SECONDS = r"""CASE WHEN octet_length(stamp) >= 10 AND string(substr(binary(stamp), 11, 1)) IN ('', '\r', '\n')
    THEN try_cast(string(substr(binary(stamp), 1, 10)) AS BIGINT) END"""
_PATH_HAS_SPACE = " OR ".join(
    f"contains(path, chr({ord(space)}))" for space in " \t\n\v\f\r"
)
# Ten characters only parse to a number this large if all are digits. A path with a leading dot sorts before "0".
_IS_FAST_PATH = f"seconds >= 1000000000 AND valor IS NOT NULL AND path >= '0' AND NOT ({_PATH_HAS_SPACE})"

# Unix timestamps that differ only in their last five digits span a little over a day.
_SECONDS_PER_PREFIX = 100_000
_MAX_PREFILTER_PREFIXES = 4


def parse_samples(
    messages: DataFrame,
    *,
    period: Period | None = None,
    indicators: Sequence[str] = (),
    strict: bool = False,
) -> DataFrame:
    """Return one row per valid sample, with its topic position, ``ts``, ``nodo``, ``indicador`` and ``valor``.

    ``period`` and ``indicators`` (masks) filter the samples. This is cheaper than filtering the result,
    because a substring prefilter drops most non-matching lines before parsing. Malformed lines are
    skipped unless ``strict`` is set, in which case the first one fails the job.
    """
    if strict:
        error_message = F.format_string(
            "bad metric line at partition %d, offset %d", *MESSAGE_ID
        )
        samples = parse_lines(messages).withColumn(
            "ts", F.when(F.col("is_sample"), F.col("ts"))
        )
        samples = samples.filter(
            F.coalesce("ts", F.raise_error(error_message)).isNotNull()
        )
    else:
        messages = _filter_containing_any(
            messages, [max(mask.split("*"), key=len) for mask in indicators]
        )
        messages = _filter_containing_any(
            messages, _get_timestamp_prefixes(period) if period else []
        )
        samples = parse_lines(messages).filter("is_sample")
    if period:
        samples = samples.filter(period.contains("ts"))
    if indicators:
        samples = samples.filter(indicator_matches(*indicators))
    return samples.selectExpr(*MESSAGE_ORDER, "ts", "nodo", "indicador", "valor")


def parse_lines(messages: DataFrame) -> DataFrame:
    """Add ``is_sample`` and the parsed sample fields, which are only meaningful where ``is_sample`` is true."""
    input_cols = messages.columns
    return (
        messages.selectExpr("*", f"substring_index({DECODED_TEXT}, ' ', -1) AS stamp")
        .selectExpr(
            "*",
            f"{_BEFORE_LAST_TOKEN.format(text='msg_value', token='stamp')} AS front",
        )
        .selectExpr("*", "substring_index(front, ' ', -1) AS number")
        .selectExpr(
            "*", f"{_BEFORE_LAST_TOKEN.format(text='front', token='number')} AS path"
        )
        .selectExpr(
            "*", f"{_FAST_PATH_VALUE} AS valor", f"{_FAST_PATH_SECONDS} AS seconds"
        )
        .selectExpr("*", f"if({_IS_FAST_PATH}, NULL, {_MATCH}) AS matched")
        # The generator blocks predicate pushdown, so each line is parsed once rather than once per field reference.
        .selectExpr(
            *input_cols,
            f"inline(array(if(matched IS NULL, struct(path, valor, seconds), {_MATCHED_FIELDS})))",
        )
        .selectExpr("*", "substring_index(path, '.', 1) AS nodo")
        .selectExpr(
            *input_cols,
            f"seconds IS NOT NULL AND {_in_range('valor')} AS is_sample",
            "timestamp_seconds(seconds) AS ts",
            "nodo",
            f"if(nodo = path, path, {_AFTER_NODE}) AS indicador",
            "valor",
        )
    )


def get_rejected_lines(messages: DataFrame) -> DataFrame:
    """Return invalid messages with their raw bytes, decoded text (``line``) and first rejection ``reason``."""
    value_pattern = rf"r'\A{_VALUE}\z'"
    value_expr = f"double(nullif(regexp_extract(tokens[1], {value_pattern}), ''))"
    reason_expr = f"""CASE
        WHEN msg_value IS NOT NULL AND line IS NULL THEN 'encoding'
        WHEN line IS NULL OR size(tokens) = 0 THEN 'empty'
        WHEN size(tokens) < 3 THEN 'short'
        WHEN startswith(tokens[0], '.') THEN 'node'
        WHEN NOT (tokens[1] RLIKE {value_pattern} AND {_in_range(value_expr)}) THEN 'value'
        ELSE 'time' END"""
    return (
        parse_lines(messages)
        .filter("NOT is_sample")
        .selectExpr("*", f"{DECODED_TEXT} AS line")
        .selectExpr("*", r"regexp_extract_all(line, r'\S+', 0) AS tokens")
        .selectExpr(*MESSAGE_ORDER, f"{reason_expr} AS reason", "line", "msg_value")
    )


def arrival_delay_micros() -> Column:
    """Return the delay from a sample's event time to its arrival in the topic; negative if its clock runs ahead."""
    return F.unix_micros("msg_time") - F.unix_micros("ts")


def arrived_within(seconds: int) -> Column:
    """Return whether a sample's event time and arrival time differ by at most ``seconds``, in either direction."""
    return F.abs(arrival_delay_micros()) <= seconds * 1_000_000


def missed_cutoff() -> Column:
    """Return whether a sample arrived after its window day had closed."""
    return F.col("msg_time") > window_day_end("ts")


def _in_range(value_expr: str) -> str:
    """Build a SQL predicate that is false only on double overflow. Null, which represents ``nan``, passes."""
    return f"(abs({value_expr}) IS DISTINCT FROM double('inf'))"


def _get_timestamp_prefixes(period: Period) -> list[str]:
    """Return the Unix timestamp prefixes covering ``period``, or an empty list if prefiltering isn't worthwhile."""
    first, last = (epoch_seconds(bound) // _SECONDS_PER_PREFIX for bound in period)
    if first < 1 or last - first >= _MAX_PREFILTER_PREFIXES:
        return []
    return [str(prefix) for prefix in range(first, last + 1)]


def _filter_containing_any(messages: DataFrame, substrings: Sequence[str]) -> DataFrame:
    if not substrings:
        return messages
    payload = F.col("msg_value").cast("string")
    return messages.filter(reduce(or_, map(payload.contains, substrings)))

"""Parse the spec topic: JSON records that assign nodes to groups and define the weekly shifts.

A message holds one or more concatenated JSON objects. It is split into *fragments*, each of which is
validated independently. All functions here also support streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftmetrics.functions.clock import HOURS_PER_WEEK
from shiftmetrics.functions.time_labels import DAY_NUMBER, HOUR_NUMBER
from shiftmetrics.operators.lines import DECODED_TEXT
from shiftmetrics.schemas import MESSAGE_ORDER

RECORD_ORDER = (*MESSAGE_ORDER, "piece")
SHIFT_COLUMNS = ("nombre", "hora_inicio_num", "hora_fin_num", "hora_fin_num_ajustada")

# Node record fields, followed by shift record fields. A single object may contain both.
RECORD_FIELDS = (
    "servidor_nombre",
    "servidor_grupo",
    "nombre",
    "dia_inicio",
    "dia_fin",
    "hora_inicio",
    "hora_fin",
)

# Week hours covered by a fragment's shift, or null if none. Values exceed 167 if the shift runs into the next week.
COVERED_HOURS = """CASE WHEN nombre IS NOT NULL AND hora_inicio_num < hora_fin_num_ajustada
    THEN sequence(hora_inicio_num, hora_fin_num_ajustada - 1) END"""

_JSON_FRAGMENTS = (
    r"CASE WHEN text RLIKE r'\S' THEN split(text, r'(?<=\})\s*+(?=\{)') END"
)
# from_json ignores trailing content after the first value. There is none if the only closing brace comes last.
# Otherwise, parse the text as an array element, which fails on trailing content.
_IS_SINGLE_JSON_VALUE = """instr(json, '}') = length(json)
    OR (json_array_length('[' || json || ']') = 1 AND json_array_length('[' || json || ',0]') = 2)"""
_RECORD_SCHEMA = ", ".join(f"{name} string" for name in (*RECORD_FIELDS, "unreadable"))
_RECORD = f"""from_json(json, '{_RECORD_SCHEMA}',
    map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'unreadable'))"""
_REJECT_REASON = """CASE
    WHEN undecodable THEN 'encoding'
    WHEN index IS NULL THEN 'empty'
    WHEN record IS NULL THEN 'json'
    WHEN record.nombre IS NULL THEN if(record.servidor_nombre IS NULL, 'unknown', NULL)
    WHEN start_day IS NULL OR end_day IS NULL THEN 'day'
    WHEN start_hour IS NULL OR end_hour IS NULL THEN 'hour' END"""


def parse_spec_fragments(messages: DataFrame) -> DataFrame:
    """Return one row per fragment, with its one-based index (``piece``), parsed fields and any rejection ``reason``.

    Shift start and end are expressed as week hours; 168 is added to the adjusted end if the shift ends next week.
    An empty or undecodable message produces a single row with ``piece`` 0.
    """
    parse_expr = f"filter(array(CASE WHEN {_IS_SINGLE_JSON_VALUE} THEN {_RECORD} END), record -> record.unreadable IS NULL)"
    return (
        messages.selectExpr("*", f"{DECODED_TEXT} AS text")
        .selectExpr(
            *MESSAGE_ORDER,
            "msg_value IS NOT NULL AND text IS NULL AS undecodable",
            f"posexplode_outer({_JSON_FRAGMENTS}) AS (index, json)",
        )
        .selectExpr("*", f"explode_outer({parse_expr}) AS record")
        .selectExpr(
            "*",
            f"{DAY_NUMBER.format(day='record.dia_inicio')} AS start_day",
            f"{DAY_NUMBER.format(day='record.dia_fin')} AS end_day",
            f"{HOUR_NUMBER.format(clock='record.hora_inicio')} AS start_hour",
            f"{HOUR_NUMBER.format(clock='record.hora_fin')} AS end_hour",
        )
        .selectExpr(
            *MESSAGE_ORDER,
            "coalesce(index + 1, 0) AS piece",
            "record.servidor_nombre AS nodo",
            "record.servidor_grupo AS grupo",
            "record.nombre",
            "start_day * 24 + start_hour AS hora_inicio_num",
            "end_day * 24 + end_hour AS hora_fin_num",
            f"{_REJECT_REASON} AS reason",
        )
        .selectExpr(
            "*",
            f"hora_fin_num + if(hora_fin_num < hora_inicio_num, {HOURS_PER_WEEK}, 0) AS hora_fin_num_ajustada",
        )
    )


def parse_node_records(messages: DataFrame) -> DataFrame:
    """Return every assignment of a ``nodo`` to a ``grupo`` (null if unassigned), with its topic position."""
    return (
        parse_spec_fragments(messages)
        .filter("nodo IS NOT NULL")
        .select(*RECORD_ORDER, "nodo", "grupo")
    )


def latest_group() -> Column:
    """Return an aggregate selecting the group from the latest node record, even if that group is null."""
    return F.max_by("grupo", F.struct(*RECORD_ORDER))


def get_current_groups(messages: DataFrame) -> DataFrame:
    """Return one row per specified ``nodo``, with the ``grupo`` from its latest record."""
    return (
        parse_node_records(messages).groupBy("nodo").agg(latest_group().alias("grupo"))
    )


def get_distinct_shifts(messages: DataFrame) -> DataFrame:
    """Return the deduplicated valid shifts, each with its earliest publish time as ``known_since``."""
    valid_shifts = parse_spec_fragments(messages).filter(
        "nombre IS NOT NULL AND reason IS NULL"
    )
    return valid_shifts.groupBy(*SHIFT_COLUMNS).agg(
        F.min("msg_time").alias("known_since")
    )


def explode_shift_hours(messages: DataFrame) -> DataFrame:
    """Return one row per distinct shift and covered ``week_hour``, so samples can be equi-joined to their shifts.

    ``elapsed`` is the number of hours since the shift started, and ``duration`` is its total length in hours.
    """
    shift_hours = get_distinct_shifts(messages).selectExpr(
        "*", f"explode({COVERED_HOURS}) AS covered"
    )
    return shift_hours.selectExpr(
        f"covered % {HOURS_PER_WEEK} AS week_hour",
        "nombre AS turno",
        "covered - hora_inicio_num AS elapsed",
        "hora_fin_num_ajustada - hora_inicio_num AS duration",
        "known_since",
    )

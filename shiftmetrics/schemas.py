"""Table schemas and column groups shared across jobs.

The stored columns have Spanish names: fecha (time), turno (shift), grupo (group), nodo (node),
indicador (indicator) and valor (value).
"""

# Placeholder used in the batch view and in reports when a sample has no shift or no group.
UNASSIGNED = "Sin Asignar"

SERIES_KEY = ("nodo", "indicador")
MESSAGE_ID = ("msg_partition", "msg_offset")
MESSAGE_ORDER = ("msg_time", *MESSAGE_ID)
VIEW_KEY = ("fecha", "turno", "grupo", *SERIES_KEY)
STATISTICS = ("min", "avg", "max", "count")
BATCH_COLUMNS = (*VIEW_KEY, *STATISTICS)
SPEED_COLUMNS = (*VIEW_KEY, "valor")

MESSAGE_SCHEMA = (
    "msg_offset bigint, msg_partition bigint, topic string, msg_key binary, msg_value binary, "
    "msg_time timestamp, time_type int"
)
MESSAGE_POSITION_SCHEMA = "msg_time timestamp, msg_partition bigint, msg_offset bigint"
SAMPLE_SCHEMA = f"{MESSAGE_POSITION_SCHEMA}, ts timestamp, nodo string, indicador string, valor double"
REJECT_SCHEMA = (
    f"{MESSAGE_POSITION_SCHEMA}, reason string, line string, msg_value binary"
)
BATCH_VIEW_SCHEMA = (
    "fecha string, turno string, grupo string, nodo string, indicador string, "
    "min double, avg double, max double, count bigint"
)
SPEED_VIEW_SCHEMA = "fecha timestamp, turno string, grupo string, nodo string, indicador string, valor double"
LOOKUP_REQUEST_SCHEMA = (
    "request_id bigint, layer string, nodo string, fecha string, requested_at timestamp"
)
INCIDENT_TICKET_SCHEMA = "ticket_id bigint, nodo string, opened_at timestamp, closed_at timestamp, category string, note string"
THRESHOLD_RULE_SCHEMA = "rule_id bigint, indicator_mask string, grupo string, lower_limit double, upper_limit double, hits int"

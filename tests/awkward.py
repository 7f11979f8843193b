"""A small dataset covering a wide range of edge cases and malformed input.

All data is synthetic, including the corrupted lines and unusual names.
"""

import math
import random
from datetime import datetime, timedelta

from shiftmetrics.functions.indicators import LOAD, MEMORY_FREE, MEMORY_USED
from tests.builders import (
    Message,
    at,
    label,
    make_node_record,
    sample,
    make_shift_record,
    make_topic_rows,
)

NAN, INF = float("nan"), float("inf")
GATEWAY = "puerta00"
# Names that differ only in case, contain quotes, or sort differently by code point than by UTF-16 code unit.
NODES = (GATEWAY, "a1", "A1", "o'neil", "ñu", "ｚ", "\U0001f40d", "flap", "stray")
FIRST = datetime(2025, 10, 21, 14)
LAST = datetime(2025, 10, 28, 20)
# Arrival delays in seconds: three typical values, then values on both sides of each threshold the jobs apply.
DELAYS = (0, 0.0005, 3.25, -60, -60.0005, -601, 7200, 7200.001, 1e5, 2e5)

EDGE_CASE_STATISTICS = (
    (None, None, None, 0),
    (0.0, NAN, 9.0, 6),
    (-INF, 1.0, 2.0, 9),
    (1.0, None, 3.0, 6),
    (1.0, 2.0, 3.0, -1),
)

BAD_HOUR_LABELS = (
    "2025-02-30T10:00",
    "2025-10-20T24:00",
    "2025-10-20T22:30",
    "2025-10-29 10:00",
    "2025-1-5T1:00",
    "",
    "2025-10-29T10:00\n",
)

EDGE_CASE_LINES = (
    None,
    "",
    " \t\r\n",
    b"a1.load \xff\xfe 1761300000",
    b"a1.load 1 1761300000 \xc3",
    "a1.load",
    "a1.load 1",
    "a1.load 1 1761300000",
    ".load 1 1761300000",
    *(
        f"a1.odd {value} 1761300000"
        for value in ("inf", "-nan", "3,75", "12d", "0x1F", "1e999", ".", "1e", "١")
    ),
    *(
        f"a1.odd 1 {seconds}"
        for seconds in ("-1", "1761300000000", "1761300000.", "+5", "now", "1.5.5")
    ),
    *(
        f"a1.odd {value} 1761300060"
        for value in ("NaN", "5.", ".5", "+5.0", "5", "-0", "1E-400", "007")
    ),
    "nodot 1.5 1761300000",
    "a1. 2 1761300000",
    "\va1.odd\f3\t\t1761300120.750\r\n",
    "a1.odd 4 1761300180 " + "tail " * 4000,
    "a1.50%_x\\y 9 1761300000",
    "a1.-.-b 9 1761300000",
    f"a1.{LOAD} 1 0",
    f"a1.{LOAD} 2 0000003600",
    f"a1.{LOAD} 3 9999999999",
)

EDGE_CASE_SPECS = (
    None,
    "",
    " \n",
    '{"servidor_nombre": "ñu", "servidor_grupo": "gestión"}'.encode("latin-1"),
    "not json",
    "[1, 2]",
    "null",
    "{}",
    f"[{make_node_record('in-array', 'web')}]",
    f"{make_node_record('trailing', 'web')} and more",
    f"{make_node_record('closed', 'web')}]",
    f"{make_node_record('comma', 'web')},{make_node_record('comma', 'db')}",
    "{'servidor_nombre': 'single-quoted'}",
    '{"servidor_nombre": "raw", "servidor_grupo": "a\tb"}',
    make_node_record("before-cut", "db") + '{"servidor_nombre": "cut", "servidor_gr',
    '{"servidor_nombre": "brace} {inside", "servidor_grupo": "web"}',
    '{"servidor_nombre": 17, "servidor_grupo": true, "unreadable": "x"}',
    '{"servidor_nombre": "both", "nombre": "broken", "dia_inicio": "lunes"}',
    '{"nombre": "numeric", "dia_inicio": "martes", "hora_inicio": 3, "dia_fin": "martes", "hora_fin": 5}',
    make_shift_record("holiday", "festivo 06:00", "lunes 14:00"),
    make_shift_record("two-days", "lunes,martes 06:00", "lunes 14:00"),
    make_shift_record("overtime", "lunes 06:00", "lunes 25:00"),
    make_shift_record("padded", "lunes 006:00", "lunes 14:00"),
)


def build_edge_case_tables() -> dict[str, list[tuple]]:
    """Return the generated rows, keyed by table name."""
    rng = random.Random(7)
    return {
        "metric_messages": _with_offset_gaps(
            make_topic_rows(_metric_messages(rng)), rng
        ),
        "spec_messages": make_topic_rows(_spec_messages(rng)),
        "batch_store": _batch_rows(rng),
        "speed_store": _speed_rows(rng),
        "lookup_requests": _requests(),
        "incident_tickets": _tickets(rng),
        "threshold_rules": _rules(),
    }


def _metric_messages(rng: random.Random) -> list[Message]:
    messages = []

    def emit_sample(node: str, value, ts: datetime, indicator: str = LOAD) -> None:
        while True:
            delay = rng.choices(DELAYS, [30, 9, 30, *[1] * 7])[0]
            messages.append(
                sample(
                    node,
                    value,
                    ts,
                    indicator,
                    delay=delay,
                    partition=rng.choice([0, 0, 0, 1, 5]),
                )
            )
            if rng.random() > 0.05:
                return
            value = rng.choice([value, value, "nan", 1.25])

    for node in NODES:
        ts, counter, temperature = FIRST, 0, 40.0
        while ts < LAST:
            load = round(rng.uniform(0, 6) + (20 if rng.random() < 0.03 else 0), 2)
            counter = rng.choices([counter + rng.randrange(1000), 5], [30, 1])[0]
            temperature = rng.choices(
                [temperature, rng.choice([0.0, 40.0, 80.5])], [12, 1]
            )[0]
            emit_sample(node, rng.choices([load, "nan"], [30, 1])[0], ts)
            if node in NODES[:3]:
                emit_sample(
                    node,
                    round(100 - 3 * load - rng.random(), 1),
                    ts,
                    f"cpu-{rng.randrange(2)}.cpu-idle",
                )
                emit_sample(node, counter, ts, "interface-eth0.if_octets.rx")
                emit_sample(node, temperature, ts, "thermal-zone0.temperature")
            if node in NODES[2:5]:
                percent = round(50 + NODES.index(node) % 3 * (ts - FIRST).days * 4.1, 1)
                emit_sample(node, percent, ts, "df-root.percent_bytes-used")
                emit_sample(node, rng.choice([0, 2e9]), ts, MEMORY_USED)
                emit_sample(
                    node,
                    rng.choice([0, 6e9]),
                    ts + timedelta(seconds=rng.random() < 0.1),
                    MEMORY_FREE,
                )
            ts += timedelta(
                seconds=rng.choices(
                    [900, 3599, 3600, 7200, 7201, 90_000], [20, 5, 60, 9, 5, 1]
                )[0]
            )

    # Skew one series with bursts around a cutoff and around Sunday midnight, then resend a single sample many times.
    for start in (datetime(2025, 10, 27, 1, 50), datetime(2025, 10, 26, 23, 50)):
        for second in range(1200):
            emit_sample(
                GATEWAY,
                rng.choice([1, 1, 5, 5, 5, 9]),
                start + timedelta(seconds=second),
            )
    for _ in range(300):
        emit_sample("a1", rng.choice([5, 5, 5, 1]), datetime(2025, 10, 26, 2))
    messages += [
        Message(line, datetime(2025, 10, 24, 10, 5), 1) for line in EDGE_CASE_LINES
    ]
    return sorted(messages, key=lambda message: message.arrived)


def _with_offset_gaps(rows: list[tuple], rng: random.Random) -> list[tuple]:
    last_offsets = {0: -1, 1: 62, 5: 2**40}
    for index, (_, partition, *rest) in enumerate(rows):
        last_offsets[partition] += rng.choices([1, 2, 64, 65, 1000], [80, 10, 1, 1, 1])[
            0
        ]
        rows[index] = (last_offsets[partition], partition, *rest)
    rng.shuffle(rows)
    return rows


def _spec_messages(rng: random.Random) -> list[Message]:
    groups = dict(
        zip(
            NODES,
            ["web", "web", "Web", "web", "Sin Asignar", "Sin Asignar", None],
            strict=False,
        )
    )
    shift_records = [
        make_shift_record("day", "lunes 06:00", "lunes 14:00"),
        make_shift_record("day", "LUNES 12:30", " lunes  20"),
        make_shift_record("week", "Martes 00:00:00", "viernes 22:00"),
        make_shift_record("Ñ", "MIÉRCOLES 08:00", "jueves 8"),
        make_shift_record("weekend", "Sábado 08:30", "domingo 24:00"),
        make_shift_record("night", "domingo 22:00", "lunes 04:00"),
        make_shift_record("dawn", "domingo 24:00", "lunes 03:00"),
        make_shift_record("dawn", "lunes 00:00", "lunes 03:00"),
        make_shift_record("empty", "lunes 20:00", "lunes 20:45"),
    ]
    messages = [
        Message(
            "".join(make_node_record(node, group) for node, group in groups.items())
        ),
        Message(
            " \n".join(
                [*shift_records, *shift_records, make_node_record("never-sends", "db")]
            )
        ),
        Message(
            make_shift_record("added-later", "viernes 20:00", "jueves 01:00"),
            datetime(2025, 10, 25, 2),
        ),
        Message(make_node_record("o'neil", "db"), datetime(2025, 10, 25, 2), 1),
        Message(make_node_record("o'neil", "lost"), datetime(2025, 10, 25, 2), 0),
        Message(
            make_node_record("A1", "db") + make_node_record("A1", None),
            datetime(2025, 10, 26, 12),
        ),
        *map(Message, EDGE_CASE_SPECS),
    ]
    for _ in range(150):
        published_at = datetime(2025, 10, 22) + timedelta(
            hours=rng.randrange(140), microseconds=rng.randrange(2)
        )
        group_update = make_node_record("flap", rng.choice(["web", "web", "db", None]))
        messages.append(Message(group_update, published_at, rng.randrange(2)))
    return messages


def _batch_rows(rng: random.Random) -> list[tuple]:
    rows = []
    for index, node in enumerate(NODES[:7]):
        for hour in range(-14 * 24 + 2, 26):
            if -200 <= hour < -150 or rng.random() < 0.04:
                continue
            level = (1 + index / 10) * (3 if index % 2 and hour > -100 else 1)
            avg = (
                level * (2 + math.sin(hour / 24 * 2 * math.pi + index % 2 * 3))
                + rng.choices([0, 30], [50, 1])[0]
            )
            series = [(LOAD, avg + rng.random() / 10)] + [
                ("swap.swap-used", 0.0),
                ("flat", 0.1),
            ] * (hour % 168 < 30)
            for indicator, value in series:
                for shift in rng.choices(
                    [["day"], ["day", "night"], ["day", "day"]], [12, 1, 1]
                )[0]:
                    valid_stats = (value - 1, value, value + 1, rng.choice([5, 6]))
                    group = rng.choices(["web", "db", "Sin Asignar"], [30, 1, 1])[0]
                    stats = rng.choices(
                        [valid_stats, *EDGE_CASE_STATISTICS],
                        [200, *[1] * len(EDGE_CASE_STATISTICS)],
                    )[0]
                    rows.append(
                        (label(at(hours=hour)), shift, group, node, indicator, *stats)
                    )
    for hour_label in (*BAD_HOUR_LABELS, "2025-03-09T02:00"):
        rows.append((hour_label, "day", "web", GATEWAY, LOAD, 1.0, 2.0, 3.0, 4))
    rows += [
        ("2025-10-20T22:00", "day", "web", GATEWAY, "agrees", 1.0, 2.0, 3.0, 2)
    ] * 2
    return rows


def _speed_rows(rng: random.Random) -> list[tuple]:
    rows = [
        (at(hours=22, minutes=value), "day", "web", GATEWAY, "agrees", float(value))
        for value in (1, 3, 3)
    ]
    for seconds in (-0.000001, 0, 0, 59.999999, 60):
        rows.append((at(hours=22, seconds=seconds), None, None, GATEWAY, LOAD, 1.0))
    rows.append((datetime(2025, 3, 9, 2, 30), None, None, GATEWAY, LOAD, 1.0))
    rows.append((datetime(1969, 12, 31, 23, 59, 30), None, None, "a1", LOAD, 1.0))
    for _ in range(600):
        row = (
            at(minutes=20 * rng.randrange(110)),
            rng.choice(["day", None, "Sin Asignar"]),
            rng.choice(["web", None]),
            rng.choice(NODES[:4]),
            rng.choice([LOAD, LOAD, "other", None]),
            rng.choice([1.0, 2.5, 2.5, None, NAN, INF]),
        )
        rows += [row] * rng.choice([1, 1, 2])
    return rows


def _requests() -> list[tuple]:
    time_labels = (
        "2025-10-20T22:00",
        "2025-10-20T22:00",
        "2025-10-20T22:01",
        "2025-10-20T21:59",
        "2025-03-09T02:30",
        "1969-12-31T23:59",
        "2024-02-29T00:00",
        "2025-02-29T00:00",
        "2025-10-20T24:00",
        "2025-10-20T22:60",
        "2025-10-20T22:00:00",
        " 2025-10-20T22:00",
        "2025-10-20T22:00\n",
        "20/10/2025 22:00",
        "",
        None,
    )
    requests = [
        (layer, node, time_label)
        for layer in ("batch", "speed", "Speed", None)
        for node in (GATEWAY, "a1", "o'neil", "x' OR '1'='1", None)
        for time_label in time_labels
    ]
    return [(request_id, *request, LAST) for request_id, request in enumerate(requests)]


def _tickets(rng: random.Random) -> list[tuple]:
    burst_ts = datetime(2025, 10, 27, 1, 55)
    intervals = [
        (GATEWAY, burst_ts, burst_ts + timedelta(seconds=1)),
        (
            GATEWAY,
            burst_ts + timedelta(microseconds=1),
            burst_ts + timedelta(seconds=400, microseconds=1),
        ),
        (GATEWAY, burst_ts, burst_ts),
        (GATEWAY, burst_ts, burst_ts - timedelta(hours=1)),
        (GATEWAY, burst_ts + timedelta(days=1), None),
        ("a1", datetime(1900, 1, 1), datetime(9999, 1, 1)),
        ("a1", LAST + timedelta(hours=1), None),
        (None, FIRST, LAST),
        ("unknown", FIRST, LAST),
    ]
    for _ in range(40):
        opened_at = FIRST + timedelta(minutes=rng.randrange(0, 10_000, 20))
        node = rng.choice(NODES[:4])
        intervals.append(
            (
                node,
                opened_at,
                opened_at + timedelta(minutes=rng.choice([40, 60, 500, 4000])),
            )
        )
    return [
        (ticket_id, *interval, None, None)
        for ticket_id, interval in enumerate(intervals)
    ]


def _rules() -> list[tuple]:
    rules = [
        (LOAD, None, None, 4.0, 2),
        (LOAD, None, None, 4.0, 2),
        (LOAD, "web", 0.5, 5.0, None),
        (LOAD, "Sin Asignar", NAN, 3.0, -1),
        ("load.*", "db", None, 2.0, 4),
        ("cpu-*.cpu-idle", None, 85.0, NAN, 3),
        ("*temp*e", None, 10.0, 75.0, 0),
        ("*", "Web", 1.0, 0.0, 1),
        ("o*", None, None, 0.0, 1),
        ("odd*dd", None, None, 0.0, 1),
        ("", None, None, 0.0, 1),
        ("50%_*\\*", None, None, 0.0, 1),
        ("*l_ad*%", None, None, 0.0, 1),
        ("LOAD.*", None, None, 0.0, 1),
        (MEMORY_USED, None, None, None, 1),
    ]
    return [(rule_id, *rule) for rule_id, rule in enumerate(rules)]

"""Generators for small input tables that cover edge cases.

All text here, including the malformed lines, is synthetic test data.
"""

import datetime as dt
import random

from logloom.settings import LEVELS, MARKER_PATTERN
from tests.support import make_log_lines, make_log_record

VALID_TIMES = [
    *("00:00:00.000", "02:30:00.000", "09:00:02.999", "09:00:03.000", "09:05:03.120"),
    *("16:05:05.999", "16:05:06.000", "23:59:59.999", "10:00:00.000", "01:00:00.000"),
]
MALFORMED_TIMES = [
    *(
        "24:00:00.000",
        "99x99y99",
        "09:05:3",
        " 09:05:03.000",
        "09:05:03",
        "09:05:03.1205",
    ),
    *(
        "０９:05:03.000",
        "09😀05😀03",
        "09\t05\t03",
        "2025-03-04 09:05:03.000",
        "09:60:00.000",
    ),
]
MESSAGES = [
    *(
        "",
        " ",
        "ok",
        "trailing   ",
        "a😀",
        "😀😀😀😀😀😀",
        "x" * 5000,
        "é" * 40,
        'a,b"c',
        "- - x",
    ),
    *(
        "saw ERROR and ERROR",
        "ERROR ERROR ERROR",
        "ERROR: [ERROR] error",
        "a\tWARN\tb",
        "null",
    ),
    *(
        "a\fDEBUG b",
        "a\vERROR\vb",
        "a\u00a0INFO",
        "ends\u2028",
        "in\u0085side",
        "[x] INFO - y",
    ),
    *(
        "ae1" * 4,
        "ae1" * 5,
        "xA5f" + "Z9w" * 21,
        "bf2" * 6 + " tail",
        "ae1" * 5 + "#" + "ae1" * 5,
    ),
    *(
        "Timeout2Replica timeout",
        "request FAILED status",
        "leases shard",
        "K lease shard",
    ),
    *(
        "moved a from b",
        "moved a from c",
        "moved d from c",
        "kept d from c",
        "10.0.0.1",
        "<*> a b",
    ),
]
UNSTRUCTURED_LINES = [
    *(
        "",
        " ",
        "ERROR",
        "\tWARN",
        "\tat a.B.c(B.java:1)",
        "Caused by ERROR upstream",
        "Error",
    ),
    *(
        "a.BException",
        "a.CError: why",
        "Caused by: d.E$FException: ERROR",
        "a.BException x",
    ),
    *("Caused by: a.CError", "a.BException\u2028", "09:05:03.000\t[t]\tWARN\t-\tx"),
]
FILE_NAMES = [
    *("a.2025-03-04.log", "a.2025-03-09.log", "a b.2025-03-11.log", "a.2025-03-05.log"),
    *(
        "a.2024-12-04.log",
        "a.2024-12-05.log",
        "a.2024-02-29.log",
        "a.2025-02-29.log",
        "a.log",
    ),
    *(
        "a.2025-3-7.log",
        "a.2025-03-05.log.tmp",
        "2025-03-05.log",
        "a.2025-03-05.log\n",
        "",
    ),
]
LOGGERS = [
    *(None, "", "ROOT", ".", ".a", "a.", "a..b", "a.b", "a.b.C", "a. b"),
    *("x" * 40, "p.q." + "N" * 40),
    *("alpha.beta.gamma.delta.epsilon.Names", "alpha.beta.gamma.delta.epsilon.Namess"),
    *("😀😀😀..coordination.replication.snapshots.Supervisor", "abcdefghij." * 5),
]
RECORD_LEVELS = [*LEVELS, *LEVELS, None, "", "ERROR ", "WARNING"]
RECORD_MESSAGES = [
    *MESSAGES,
    *(
        None,
        "\nsecond",
        "  \rx",
        "one 1\r\ntwo",
        "a\rb",
        "ends\r",
        "ends\n",
        "v２ ok",
        "a\t1 b",
    ),
    *(
        "task 1 started",
        "task 1 finished",
        "task 01 finished",
        "task 2 started",
        "task 2 finished",
    ),
    *("task 3 started\n", "Task 4 started", "task 5 started "),
    *(
        "took 7 ms",
        "took 2000000 ms",
        "took 0 ms\nmore",
        "5 ms of 9 ms",
        "x5 ms",
        "5 msec",
    ),
]
HOST_IDS = [-1, 1, 2, 3, 4, 5, 2**62]
# The first burst overlaps New York's DST gap; the second starts just before the models' cutoff.
BURST_TIMESTAMPS = [
    dt.datetime(2025, 3, 9, 1, 58),
    dt.datetime(2025, 3, 11, 23, 57),
    dt.datetime(2025, 3, 9, 23, 58),
    dt.datetime(2025, 3, 13, 8),
]


def generate_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate all input tables, including duplicate and out-of-order rows."""
    rng = random.Random(seed)
    lines = _generate_lines(rng)
    return {
        "log_lines": _add_duplicates(rng, lines),
        "log_files": _add_duplicates(rng, _generate_listings(rng, lines)),
        "log_records": _add_duplicates(rng, _generate_records(rng)),
        "saved_counts": _add_duplicates(rng, _generate_saved_counts(rng)),
        "outages": _generate_outages(rng),
        "raw_files": [
            (n, 1, FILE_NAMES[n], BURST_TIMESTAMPS[0] if n else None)
            for n in range(-1, 8)
        ],
        "raw_blocks": _add_duplicates(rng, _generate_blocks(rng)),
        "log_hosts": [
            (1, "h1", "web", "north"),
            (2, "h2", "web", "NORTH"),
            (3, "h3", None, "north"),
            (4, "h4", "(all)", None),
            (9, "h9", "idle", "south"),
        ],
        "report_settings": [
            (1, "standard", 3, list(LEVELS), MARKER_PATTERN),
            (2, "uneven", 7, ["ERROR", "ERROR", None, "", "error", "a b"], "[0-9]*"),
            (3, "huge", 2**31 - 1, ["-", "INFO"], "[^ -~]+"),
            (4, "zero", 0, ["WARN"], MARKER_PATTERN),
            (5, "unset", None, ["INFO"], "(unclosed"),
            (6, "no words", 5, ["", None], "x+"),
            (7, "no list", 5, None, ""),
            (8, "negative", -3, ["DEBUG"], None),
        ],
    }


def _add_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    with_duplicates = rows + rng.choices(rows, k=len(rows) // 5) + rows[:1] * 15
    rng.shuffle(with_duplicates)
    return with_duplicates


def _generate_line(rng: random.Random) -> str:
    if rng.random() < 0.3:
        return rng.choice(UNSTRUCTURED_LINES)
    time_str = rng.choice(MALFORMED_TIMES if rng.random() < 0.15 else VALID_TIMES)
    thread = rng.choice(["main", "main", "a b", "f[1]", "", "x] WARN y"])
    level = rng.choice([*LEVELS, "INFO", "INFO", "INFO", "TRACE", "error", "A\vB"])
    logger = rng.choice(["", "", "a.B ", "-x ", "two words "])
    return f"{time_str} [{thread}] {level:5} {logger}- {rng.choice(MESSAGES)}"


def _generate_lines(rng: random.Random) -> list[tuple]:
    rows = []
    for file_id, file_name in enumerate(FILE_NAMES + FILE_NAMES[:4] * 3, start=-1):
        texts = [_generate_line(rng) for _ in range(rng.randint(1, 60))]
        # Scale offsets so that some files span many blocks, and drop lines from some files.
        offset_scale = rng.choice([1, 1, 3000, 1 << 20])
        drop_rate = rng.choice([0, 0, 0.1])
        for _, offset, host_id, _, text, _ in make_log_lines(
            file_id, texts, rng.choice(HOST_IDS)
        ):
            shipped_at = rng.choice([None, *BURST_TIMESTAMPS])
            if rng.random() >= drop_rate:
                rows.append(
                    (
                        file_id,
                        offset * offset_scale,
                        host_id,
                        file_name,
                        text,
                        shipped_at,
                    )
                )
    return rows


def _generate_blocks(rng: random.Random) -> list[tuple]:
    """Split files at random into sparsely numbered blocks. File 7 is empty; file 9 is unlisted."""
    bom = b"\xef\xbb\xbf"
    endings = [b"\n", b"\r\n", b"\r", b"\xe9\n", b"\xf0\x9f\r"]
    files = {5: bom, 6: bom + b"\r\r\n\n"}
    for file_id in (-1, 0, 1, 2, 3, 4, 9):
        lines = b"".join(
            _generate_line(rng).encode() + rng.choice(endings) for _ in range(40)
        )
        files[file_id] = bom * (file_id % 3) + lines + b"00:00:00 ERROR" * (file_id % 2)
    rows = []
    for file_id, data in files.items():
        bounds = [0, *sorted(rng.choices(range(len(data)), k=12)), len(data)]
        rows += [
            (file_id, 3 * n, data[bounds[n] : bounds[n + 1]])
            for n in range(len(bounds) - 1)
        ]
    return rows


def _generate_listings(rng: random.Random, lines: list[tuple]) -> list[tuple]:
    rows = []
    for file_id in range(1, 30):
        size = sum(len(row[4].encode()) + 1 for row in lines if row[0] == file_id)
        for listed_at in rng.sample(BURST_TIMESTAMPS, rng.randint(1, 2)):
            listed_size = rng.choice([size, size, size, size + 1, 0, None])
            rows.append((file_id, 1, f"logs/{file_id}", listed_size, listed_at))
    return rows


def _generate_timestamp(rng: random.Random) -> dt.datetime:
    """Pick a time on a coarse grid, or a microsecond off, so ties and boundary cases are common."""
    seconds = rng.choice(
        [3 * rng.randint(0, 10), 60 * rng.randint(0, 6), 300 * rng.randint(0, 16)]
    )
    micros = rng.choice([0, 0, 0, 1, -1])
    return rng.choice(BURST_TIMESTAMPS) + dt.timedelta(
        seconds=seconds, microseconds=micros
    )


def _generate_records(rng: random.Random) -> list[tuple]:
    local_epoch = dt.datetime(1969, 12, 31, 19)
    rows = [make_log_record(-1000, local_epoch, "ERROR")]
    for record_id in rng.sample(range(-100, 5000), 1500):
        # Many records repeat one message to form runs. Its text changes to simulate a release.
        is_repeat = rng.random() < 0.4
        ts = _generate_timestamp(rng)
        repeated_message = "again" if ts.day < 10 else "once more"
        rows.append(
            make_log_record(
                record_id,
                ts,
                level="ERROR" if is_repeat else rng.choice(RECORD_LEVELS),
                message=repeated_message if is_repeat else rng.choice(RECORD_MESSAGES),
                host_id=rng.choice([*HOST_IDS, 1, 1, 1, 1, rng.randint(10, 40)]),
                thread=rng.choice(["main", "main", "main", "Main", "", None]),
                logger=None if is_repeat else rng.choice(LOGGERS),
                delay_s=rng.choice(
                    [0, 1, 1, 30, 599, 600, 600.000001, 90_000, -5, -400_000]
                ),
            )
        )
    return rows


def _generate_saved_counts(rng: random.Random) -> list[tuple]:
    buckets = [
        "0",
        "007",
        "10901",
        "12000",
        "28799",
        "999999999",
        "1234567890",
        "",
        "-1",
    ]
    levels = [*LEVELS, "ERROR", "error", "é", "😀", "￮", "A\tB", "A B"]
    counts = ["0", "-0", "1", "2", "2 ", "2\u2028", "010"]
    counts += ["2147483647", "-2147483648", "12345678901"]
    texts = [
        f"{rng.choice(buckets)} {rng.choice(levels)},{rng.choice(counts)}"
        for _ in range(400)
    ]
    texts += ["", "bucket level,count", "5 ERROR\t3", " 5 ERROR,3", "7\t5 ERROR,3"]
    return [
        (rng.choice([-7, 1, 1, 2**62]), rng.choice(["all", "error", "ALL"]), text, None)
        for text in texts
    ]


def _generate_outages(rng: random.Random) -> list[tuple]:
    rows = []
    for outage_id in range(40):
        start = _generate_timestamp(rng)
        minutes = rng.choice([None, 0, -3, 1, 1, 5, 10])
        end = None if minutes is None else start + dt.timedelta(minutes=minutes)
        rows.append((outage_id, rng.choice([*HOST_IDS, 1, 1, 99]), start, end, None))
    return rows

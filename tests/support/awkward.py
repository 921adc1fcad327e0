"""Generate small test tables that cover edge cases. All names, files and log messages are synthetic."""

from __future__ import annotations

from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from pyspark.sql.types import DoubleType

from hireforge.feeds import DEPARTMENTS, HIRES, JOBS
from hireforge.folder import HIRE_CORRECTIONS, HIRE_FILE_LINES
from hireforge.sources.tables import TableSpec
from hireforge.warehouse import (
    BIGINT,
    INT,
    RUN_LOG,
    TEXT,
    TIME,
    CHECK_RESULTS,
    bronze_of,
    columns,
    silver_of,
)
from tests.support.frames import create_arrow_table

MAX_BIGINT = 2**63 - 1

BATCH_TIMES = [
    datetime(2020, 2, 29, 23, 59, 59, 999999),
    datetime(2020, 11, 1, 1, 30),  # ambiguous in New York (DST overlap)
    datetime(
        2021, 3, 1, 7, 59, 59, 999999
    ),  # just over 365 days before the latest batch
    datetime(2021, 3, 1, 8),  # exactly 365 days before the latest batch
    datetime(2021, 3, 14, 2, 30, 0, 120000),  # nonexistent in New York (DST gap)
    datetime(2021, 7, 1),  # exactly on a quarter boundary
    datetime(2021, 12, 31, 23, 59, 59),
    datetime(2022, 3, 1, 7, 59, 59, 999999),
    datetime(2022, 3, 1, 8),
]
# One arrival precedes some batches, one equals a batch timestamp, and two are one microsecond apart.
ARRIVAL_TIMES = [
    datetime(2021, 3, 14, 2, 15),
    BATCH_TIMES[-1],
    datetime(2022, 4, 1),
    datetime(2022, 4, 1, 0, 0, 0, 1),
]

INVALID_IDS = [
    None,
    None,
    "",
    " ",
    "n/a",
    "NULL",
    "7.0",
    "7.5",
    "E7",
    "1e1",
    "\uff17",
    "- 7",
    "+",
    str(MAX_BIGINT + 1),
]
EXTREME_IDS = [-5, 2**31 - 1, 2**31, -(2**31), MAX_BIGINT, -MAX_BIGINT - 1]
# The last two sort differently by code point than by UTF-16 code unit.
NAMES = [
    None,
    "",
    "  ",
    "Ana Paz",
    "ANA  PAZ",
    " ana paz ",
    "\u00c9va",
    "\u00e9va",
    "\u00c9va",
    "\uff5e",
    "\U0001f600",
]
LABELS = [
    None,
    "",
    "Sales",
    "sales",
    "Sales ",
    "Legal",
    "Plant, North",
    "\uff5e",
    "\U0001f600",
]
HIRE_TIMES = [
    *(f"2021-{month:02d}-15T09:30:00Z" for month in range(1, 13)),
    *(f"2020-{month}-1" for month in (1, 2, 5, 11, 12)),
    *(
        "2021-12-31T23:59:59-05:00",
        "2021-01-01T00:00:00+09:00",
        "2021-03-31 23:59:59",
        "\t2021-04-01 ",
        "2021-3-1",
    ),
    *(
        "2021",
        "2021-07",
        "2021-03-14Tnoon",
        "2020-02-29",
        "1970-01-01T00:00:00Z",
        "2099-12-31",
        "2019-01-01 2021",
    ),
    *(
        None,
        "",
        "pending",
        "05/03/2021",
        "2021-02-29",
        "2021-13",
        "2021-07 x",
        "+2021-01-01",
        "02021-01-01",
        "20210",
    ),
]
FILE_NAMES = [
    "a.csv",
    "A.csv",
    "_h._COPYING_",
    "two words + 100%.csv",
    "sub/folder:[1]*.csv",
    "\u00e9t\u00e9.csv",
]
MALFORMED_LINES = [
    *(
        "",
        "  ",
        "\t\x7f",
        ",,,,",
        "7",
        "7,Bo",
        "7;Bo;2021;1;1",
        "7,Bo,2021,1,1,",
        "7,Bo,2021,1,1,x,y",
    ),
    "#8,Bo,2021,1,1",
    *(
        '9,"Split',
        'Name",2021,1,1',
        '9,"Bo, \\"B\\"",2021,1,1',
        '"",""',
        '9,5\\" nail,2021,1,1',
        '9,"a\\\\",2021,1,1',
    ),
    *(
        "id,name,datetime,department_id,job_id",
        '"id","name","datetime","department_id","job_id"',
    ),
    *(
        "ID,name,datetime,department_id,job_id",
        "10,a\uffffb c,2021,1,1",
        '11,"' + 'long, \\" ' * 3000 + '",2021,1,1',
    ),
]
CHECK_RESULT_STRINGS = [
    *(
        "{'a': 1, 'B_2': {'bronze': 2, 'silver': -3}, 'a': 4}",
        "{'a':1,'b':{'x':1,'x':1}}",
        " {  'a' :  1 } ",
    ),
    *(
        "{}",
        "{'a': {}}",
        "{'a': {}, 'b': 5}",
        f"{{'a': {MAX_BIGINT}}}",
        f"{{'a': 1, 'b': {MAX_BIGINT + 1}}}",
        "{'a': 1,}",
    ),
    *(
        "{'a': {'b': {'c': 1}}}",
        '{"a": 1}',
        "{'a': 1.5}",
        "{'a b': 1}",
        "{'a': 1} x",
        "{'a': 1}\n",
    ),
    *("{'\u00e9': 1}", ""),
    "{" + ", ".join(f"'m{i}': {i}" for i in range(3000)) + "}",
]
TEST_TIMES = [
    "2021-03-14 02:30:00",
    "2021-02-30 10:00:00",
    "2021-7-4 09:30:00",
    "2021-07-04T09:30:00",
    "2021-07-04",
]
ERROR_MESSAGES = [
    "",
    "no colon 12",
    " Step 1 : lost 12 of 345: x ",
    "Step 1: lost 9 of 9: x\nat a:1",
    "a\rb: 1",
    ":\u0663",
]

LOOKUP_FILE_LINES = TableSpec(
    "lookup_file_lines",
    columns(feed=TEXT, file_name=TEXT, landed_at=TIME, line_no=BIGINT, line=TEXT),
)
ORDER_LINES = TableSpec(
    "lineitem",
    columns(
        l_orderkey=BIGINT,
        l_linenumber=INT,
        l_shipdate=TIME,
        **dict.fromkeys(("l_quantity", "l_extendedprice", "l_discount"), DoubleType()),
    ),
)


def write_edge_case_tables(output_dir: Path, seed: int = 1, empty: bool = False) -> str:
    """Write all tables as Parquet files. If `empty` is true, write only their schemas."""
    rng = Random(seed)
    bronze_hires = _bronze_hires(rng)
    tables = {
        bronze_of(HIRES): bronze_hires,
        bronze_of(DEPARTMENTS): _bronze_lookup(rng),
        bronze_of(JOBS): _bronze_lookup(rng),
        silver_of(HIRES): _silver_hires(rng, bronze_hires),
        silver_of(DEPARTMENTS): _silver_lookup(rng),
        silver_of(JOBS): _silver_lookup(rng),
        HIRE_FILE_LINES: _hire_file_lines(rng),
        LOOKUP_FILE_LINES: _lookup_file_lines(rng),
        RUN_LOG: _generate_run_log_rows(rng),
        CHECK_RESULTS: _verdicts(rng),
        ORDER_LINES: _generate_order_line_rows(rng),
        HIRE_CORRECTIONS: [
            (*row, rng.choice(BATCH_TIMES[-3:]))
            for row in _silver_hires(rng, bronze_hires)[::4]
        ],
    }
    for spec, rows in tables.items():
        rng.shuffle(rows)
        pq.write_table(
            create_arrow_table([] if empty else rows, spec.schema),
            output_dir / f"{spec.name}.parquet",
        )
    return str(output_dir)


def _with_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    return rows + rng.choices(rows, k=len(rows) // 5)


def _random_id_string(
    rng: Random, max_id: int, edge_case_rate: float = 0.15
) -> str | None:
    if rng.random() < edge_case_rate:
        return rng.choice([*INVALID_IDS, *map(str, EXTREME_IDS)])
    id_value = 0 if rng.random() < 1 / 3 else rng.randint(1, max_id)
    return rng.choice(["{}", "{}", "{}", "00{}", " {} ", "+{}", "{}\t"]).format(
        id_value
    )


def _raw_hire(rng: Random, edge_case_rate: float = 0.15) -> tuple:
    hire_id, department_id, job_id = (
        _random_id_string(rng, max_id, edge_case_rate) for max_id in (90, 8, 8)
    )
    return hire_id, rng.choice(NAMES), rng.choice(HIRE_TIMES), department_id, job_id


def _bronze_hires(rng: Random) -> list[tuple]:
    rows = [
        (*_raw_hire(rng, 0.15 if batch_index % 2 == 0 else 0.01), batch_time)
        for batch_index, batch_time in enumerate(BATCH_TIMES)
        for _ in range(rng.randint(40, 90))
    ]
    redelivered_rows = [
        (*row[:-1], rng.choice(BATCH_TIMES[::2])) for row in rng.sample(rows, 40)
    ]
    chain_ids = list(range(1000, 1020))
    rng.shuffle(chain_ids)
    chain_rows = [
        (str(chain_ids[i + step]), f"Link {i}", "2021", "1", "1", BATCH_TIMES[1])
        for i in range(19)
        for step in (0, 1)
    ]
    superseded_batch = [("0", "Gone", "2019", "1", "1", datetime(2019, 6, 1))]
    return (
        _with_duplicates(rng, rows + redelivered_rows + chain_rows) + superseded_batch
    )


def _silver_hires(rng: Random, bronze_rows: list[tuple]) -> list[tuple]:
    def parse_id(text: str | None) -> int | None:
        return None if text in INVALID_IDS else int(text)

    raw_rows = [
        *rng.sample(bronze_rows, 220),
        *((str(500 + i), *_raw_hire(rng)[1:]) for i in range(30)),
    ]
    rows = [
        (parse_id(row[0]), row[1], row[2], parse_id(row[3]), parse_id(row[4]))
        for row in raw_rows
    ]
    return _with_duplicates(rng, rows)


def _bronze_lookup(rng: Random) -> list[tuple]:
    rows = [
        (_random_id_string(rng, 7), rng.choice(LABELS), batch_time)
        for batch_time in BATCH_TIMES[1:]
        for _ in range(12)
    ]
    header_only_batch = [("id", "header", datetime(2021, 5, 1))]
    return _with_duplicates(rng, rows) + header_only_batch


def _silver_lookup(rng: Random) -> list[tuple]:
    return _with_duplicates(
        rng,
        [(key, rng.choice(LABELS)) for key in (None, None, 0, 0, 1, 2, 2, 3, 4, 5, 99)],
    )


def _hire_file_lines(rng: Random) -> list[tuple]:
    def generate_well_formed_line() -> str:
        quote = rng.choice(["", '"'])
        return ",".join(f"{quote}{value or ''}{quote}" for value in _raw_hire(rng))

    base_lines = [*MALFORMED_LINES, *(generate_well_formed_line() for _ in range(20))]
    contents = [
        base_lines,
        base_lines,
        base_lines,
        base_lines[::-1],
        base_lines[1:],
        [""],
        [""],
        ["x", "x", "y"],
        ["y", "x", "x"],
        ["y"],
    ]
    contents += [[generate_well_formed_line() for _ in range(25)] for _ in range(6)]
    files = rng.sample(
        [(name, landed_at) for name in FILE_NAMES for landed_at in ARRIVAL_TIMES],
        len(contents),
    )
    return [
        (*file, 1 + line_index * (3 if file_index % 4 == 2 else 1), line)
        for file_index, (file, content) in enumerate(zip(files, contents, strict=True))
        for line_index, line in enumerate(content)
    ]


def _lookup_file_lines(rng: Random) -> list[tuple]:
    def generate_lines() -> list[str]:
        data_lines = [
            f'{_random_id_string(rng, 8) or ""},"{rng.choice(LABELS) or ""}"'
            for _ in range(6)
        ]
        return [*data_lines, "", "id,name", "3", "4,Ops,extra"]

    feed_arrivals = [
        ("departments", 0),
        ("Departments", 2),
        ("jobs", 1),
        ("JOBS", 1),
        (" jobs", 2),
        ("cost_centres", 3),
    ]
    return [
        (feed, "list.csv", ARRIVAL_TIMES[arrival_index], line_no, line)
        for feed, arrival_index in feed_arrivals
        for line_no, line in enumerate(generate_lines(), start=1)
    ]


def _generate_run_log_rows(rng: Random) -> list[tuple]:
    rows = []
    for _ in range(400):
        task = rng.choice(["busy", "busy", "busy", "Busy", "busy ", "site1.merge_jobs"])
        base_time = rng.choice([datetime(2021, 3, 13, 20), datetime(2021, 10, 31, 12)])
        start = base_time + timedelta(
            minutes=15 * rng.randint(0, 90), microseconds=rng.choice([0, 0, 0, 1])
        )
        end = start + timedelta(
            seconds=rng.choice([-900, 0, 0.25, 60, 900, 900, 1800, 7200])
        )
        status = rng.choice(["Success", "Success", "ERROR", "ERROR", "error"])
        rows_read = rng.choice([0, 9, 10, 30, 30, 30, 31, 90, 91, 10**7])
        rows.append(
            (
                task,
                status,
                rng.choice(ERROR_MESSAGES),
                start,
                end,
                rows_read,
                rows_read // 2,
            )
        )
    merges = [
        ("hired_employees", BATCH_TIMES[2]),
        ("hired_employees", BATCH_TIMES[5]),
        ("jobs", datetime(2023, 1, 1)),
    ]
    rows += [
        (f"merge_{feed}", "Success", "All run OK", start, start, 5, 5)
        for feed, start in merges
    ]
    rows += [
        ("merge_hired_employees", status, "", BATCH_TIMES[-1], BATCH_TIMES[-1], 5, 0)
        for status in ("ERROR", "success")
    ]
    start = BATCH_TIMES[0]
    linear_duration_rows = [
        ("exact", "Success", "", start, start + timedelta(seconds=7 + 3 * n), n, n)
        for n in (1, 5, 9000)
    ]
    return _with_duplicates(
        rng, rows + linear_duration_rows + _generate_site_run_rows(rng)
    )


def _generate_site_run_rows(rng: Random) -> list[tuple]:
    """Generate stage runs for other sites at hourly granularity, so that many start and end times coincide."""
    rows = []
    for _ in range(150):
        site = rng.choice(["north.", "north.", "north.east.", "South."])
        task = rng.choice(
            [
                "ingest_jobs",
                "ingest_a_b",
                "merge_jobs",
                "merge_a_b",
                "load_gold",
                "load_gold_2",
            ]
        )
        start = BATCH_TIMES[5] + timedelta(hours=rng.randint(0, 30))
        end = start + timedelta(hours=rng.choice([-1, 0, 1, 1, 2, 9]))
        rows.append(
            (
                site + task,
                rng.choice(["Success", "Success", "ERROR"]),
                "",
                start,
                end,
                5,
                5,
            )
        )
    return rows


def _verdicts(rng: Random) -> list[tuple]:
    rows = [
        (
            "Check",
            "Scope",
            rng.choice(TEST_TIMES),
            results,
            rng.choice(["True", "False", "true", ""]),
        )
        for results in CHECK_RESULT_STRINGS
    ]
    return rows + rows[:3]


def _generate_order_line_rows(rng: Random) -> list[tuple]:
    amounts = [
        None,
        0.0,
        -0.0,
        0.005,
        -0.005,
        1.005,
        2.675,
        1e-7,
        99.995,
        12345678.125,
        1e10,
        nan,
        inf,
    ]
    ship_dates = [
        None,
        datetime(1996, 3, 13),
        datetime(1996, 3, 13, 23, 59, 59),
        datetime(2021, 3, 14, 2, 30),
    ]
    rows = [
        (
            rng.randint(1, 30),
            rng.choice([None, 1, 2]),
            rng.choice(ship_dates),
            *rng.choices(amounts, k=3),
        )
        for _ in range(120)
    ]
    return _with_duplicates(rng, rows)

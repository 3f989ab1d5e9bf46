"""Generate small test tables that cover the edge cases allowed in the source data.

All data is synthetic, including the user names and the deliberately malformed payloads.
Values are drawn from short lists so that ties and exact boundary values are common. Numbers cross the boundaries
of the blocks used to process long sessions, and timestamps span midnight and a daylight saving time transition.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from jobtrail.operators.ordered import NUMBER_BLOCK_SIZE as BLOCK
from jobtrail.sources.schemas import TABLE_SCHEMAS

START = datetime(2025, 3, 8, 23, 0)
SESSION_IDS = [*range(24), BLOCK - 1, BLOCK, 3 * BLOCK, 2**40, -5]
BOUNDARY_NUMBERS = [
    *range(12),
    63,
    64,
    65,
    *range(BLOCK - 4, BLOCK + 4),
    *range(2 * BLOCK - 2, 2 * BLOCK + 2),
    2**35,
]
SESSION_STATES = [
    *["idle", "starting", "starting", "busy"] * 2,
    *[
        "IDLE",
        "idle ",
        "dead",
        "Dead",
        "error",
        "killed",
        "shutting_down",
        "gone",
        "",
        None,
    ],
]
STATEMENT_STATES = (
    ["running"] * 3
    + ["available"] * 6
    + ["AVAILABLE", "error", "dead", "cancelling", "cancelled", None]
)
ACCOUNT_NAMES = [
    "ana",
    "Ana",
    "ana ",
    "bo",
    "cy",
    "di",
    "ed",
    "svc",
    "z\uffee",
    "z\U00010428",
    *["", None] * 6,
]
HTTP_STATUSES = [200] * 9 + [203, 400, 404, 500, None]
WORKSPACES = ["ws", "ws", "WS", "ws ", "other"]
MEMORY_SIZES = [
    "4g",
    "4G",
    "8gb",
    "512m",
    "1T",
    "2048kB",
    "0g",
    "1.5g",
    "4096",
    " 4g",
    "4g\n",
    "lots",
    "",
    None,
]
CONF_KEYS = [
    *["spark.yarn.queue", "Spark.Yarn.Queue", "spark.master", "spark.x"],
    *["", "\u00e9", "\uffee", "\U0001f600", None],
]
CONF_VALUES = [
    "etl",
    "ETL",
    "",
    'say "hi"\\',
    "two\nlines\t/",
    "\U0001f600\x01\x7f",
    None,
]
SAVED_ID_TEXTS = [
    *[
        "3",
        "4",
        "5",
        " 7\n",
        "\x0b+008\x0c",
        "-5",
        "0",
        "-0",
        "9223372036854775807",
        "-9223372036854775808",
    ],
    *["9223372036854775808", "0" * 30 + "9", "1.0", "1e3", "1 2", "1_0"],
    *["\ufeff1", "\u0663", "1\x00", "+", "", " \t", None],
]
MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    " null\n",
    "{}",
    "<html>error: dead</html>",
    "{'state':'available'}",
]
LOG_TIMESTAMP = "2025-03-09 01:02:03"
LOG_LINES = [
    *[
        f"{LOG_TIMESTAMP} INFO Runner: step 1 done",
        f"{LOG_TIMESTAMP} WARN Disk:  two: colons ",
    ]
    * 3,
    *[
        f"{LOG_TIMESTAMP} ERROR Runner: step 22 gave up",
        f"{LOG_TIMESTAMP} ERROR Runner: ",
        f"{LOG_TIMESTAMP} ERROR Runner:",
    ],
    *[
        f"{LOG_TIMESTAMP} INFO Runner: ERROR count 0",
        f"{LOG_TIMESTAMP}  ERROR Gap: x",
        f"{LOG_TIMESTAMP} INFO R2d2: x",
        "a b ERROR",
    ],
    *[
        "  ERROR",
        "a b ERROR\n",
        "a b ERRORS",
        f"{LOG_TIMESTAMP} DEBUG A: one\ntwo\r",
        "a\n b WARN x",
    ],
    *[
        "Caused by: x.Full: 5",
        "Caused by: x.Slow",
        "Caused by: ",
        "caused by: x.Low",
        "\tat x.y(Z.java:3)",
        "",
        None,
    ],
]
STATEMENT_OUTPUTS = [
    "+--+---+\n|id|txt|\n+--+---+\n| 1|NULL|\n|2|a|b|\n|  | x |\n+--+---+\nonly showing top 3 rows\n",
    "+-+\n\nnote\n|a|\n|\n||\n|\tb |\n|c\n\n+\n|h|h|\n|1| NULL |",
    "|a|\r\n|1|\r\n",
    "|x|\n|1\u2028|\nplain | text\n|y|\n|\U0001f600|\n",
    "done",
    "",
    None,
]
ERROR_MESSAGES = [
    *["no table 'a.b1' at 12", " no  table 'c' at 7 \nmore", "it's 3", "''x'1'"],
    *["\nsecond", "\u0663\t4", "", None, None],
]
SCRIPT_PARTS = [
    *[
        "select * from",
        "JOIN",
        "insert into",
        "INSERT\r\nOVERWRITE TABLE",
        "insert table",
        "create table",
        "from_",
    ],
    *[
        "create table if not exists",
        "drop table if exists",
        "drop table",
        "\n \t# from",
        "x # join",
        "\rfrom",
    ],
]
TABLE_NAMES = [
    *(f"db.t{n}" for n in range(14)),
    "DB.T1",
    "`db.t2`",
    "a.b.c",
    "db.",
    ".t",
    "plain",
    "db.\u212a",
]


def to_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named source table's schema. Missing columns are null."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
    )


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    """Write each source table as a single Parquet file. Omitted tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


class EdgeCaseRecordGenerator(random.Random):
    """Seeded random record generator with one method per source table."""

    def tables(self) -> dict[str, list[dict]]:
        return {
            name: self.sample(rows := getattr(self, name)(), len(rows))
            for name in TABLE_SCHEMAS
        }

    def moment(self, steps: int = 60) -> datetime:
        offset = timedelta(
            minutes=5 * self.randrange(steps),
            microseconds=self.choice([0, 0, 0, 1, -1, 10**8]),
        )
        return START + offset + timedelta(days=self.choice([0] * 12 + [1, 6, 7]))

    def delay(self) -> timedelta:
        return timedelta(
            seconds=self.choice([0, 1, 2, 5, 30, 600, 900, -3]),
            microseconds=self.choice([0, 0, 1]),
        )

    def some(self, values: list, max_count: int) -> list:
        return self.choices(values, k=self.randint(0, max_count))

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return rows + self.choices(rows, k=len(rows) // 6)

    def sparse(self, **fields) -> dict:
        return {name: value for name, value in fields.items() if self.random() < 0.9}

    def payload(self, **fields) -> str | None:
        sampled_fields = self.sparse(**fields, extra=[{}])
        text = json.dumps(
            sampled_fields,
            indent=self.choice([None, 1]),
            ensure_ascii=self.random() < 0.5,
        )
        malformed = [
            text[: self.randrange(len(text))],
            text + "}",
            text + " x",
            text + "," + text,
            text + "]}",
        ]
        escaped = text.replace('"available"', '"\\u0061vailable"')
        return self.choice(
            [text] * 10
            + [escaped + "\n", self.choice(malformed), self.choice(MALFORMED_PAYLOADS)]
        )

    def job_configs(self) -> list[dict]:
        def make_conf_entry() -> dict | None:
            setting = {
                "conf_key": self.choice(CONF_KEYS),
                "conf_value": self.choice(CONF_VALUES),
            }
            return self.choice([setting] * 9 + [None])

        other_keys = [None, [], [None, "top"], ["gateway.x", "Spark.x", "sparkle"]] * 3
        other_keys += [[None, "runner.x"], ["gateway.ssl."]]
        return [
            {
                "config_id": config_id,
                "workspace": self.choice(WORKSPACES),
                "saved_at": self.moment(8),
                "endpoint": self.choice(
                    ["https://a.invalid", "http://"] * 9
                    + ["HTTP://a.invalid", " http://a", None]
                ),
                "auth_method": self.choice(
                    ["basic", "BASIC", None] * 6 + ["bearer", ""]
                ),
                "username": self.choice(ACCOUNT_NAMES[:12]),
                "has_password": self.choice([True] * 14 + [False, None]),
                "master": self.choice(["yarn", "local", "", None]),
                "deploy_mode": self.choice(["client", None]),
                "queue": self.choice(["etl", "default", "", None]),
                "dynamic_allocation": self.choice([True, False, None]),
                "executor_instances": self.choice([0, 2, 8, -1, 2**31 - 1, None]),
                "executor_cores": self.choice([0, 2, 4, -3, None]),
                "executor_memory": self.choice(MEMORY_SIZES),
                "driver_memory": self.choice([None, None, *MEMORY_SIZES[:8]]),
                "extra_conf": self.choice(
                    [
                        None,
                        *[
                            [make_conf_entry() for _ in range(size)]
                            for size in (0, 2, 7)
                        ],
                    ]
                ),
                "reuse_session": self.choice([True, True, False, None]),
                "other_keys": self.choice(other_keys),
            }
            for config_id in range(40)
        ]

    def client_runs(self) -> list[dict]:
        return [
            {
                "run_id": run_id,
                "workspace": self.choice([*WORKSPACES, f"own{run_id % 40}"]),
                "config_id": self.choice([*range(42), None]),
                "command": self.choice(["run"] * 3 + ["logs", "logs", "clean", "list"]),
                "started_at": self.moment(),
                "explicit_id": self.choice([None] * 9 + [0, 1, 99]),
                "forced_id": self.choice([None] * 9 + [0, 2]),
                "saved_text": self.choice(SAVED_ID_TEXTS),
                "saved_text_alt": self.choice([None, self.choice(SAVED_ID_TEXTS)]),
            }
            for run_id in range(400)
        ]

    def sessions(self) -> list[dict]:
        return [
            {
                "session_id": session_id,
                "state": self.choice(SESSION_STATES),
                "kind": self.choice(["pyspark", "e\u0301\U0001f600", "", None]),
                "app_id": self.choice(["app_1", "", None]),
                "app_info": self.choice(
                    [{"application_id": self.choice(["app_long_2", "", None])}, None]
                ),
                **{
                    field: self.choice(ACCOUNT_NAMES)
                    for field in ("owner_name", "proxy_user", "proxy_user_name")
                },
                "config_id": self.choice([*range(42), None]),
                "created_at": self.choice([self.moment(30)] * 9 + [None]),
                "seen_at": self.moment() + timedelta(hours=self.choice([0, 1, 24])),
            }
            for session_id in [*self.sample(SESSION_IDS, 25), *range(100, 110)]
        ]

    def session_pages(self) -> list[dict]:
        def make_session_entry() -> dict | None:
            string_fields = {
                field: self.choice(ACCOUNT_NAMES)
                for field in ("owner", "proxyUser", "proxyUserName", "kind", "appId")
            }
            app_info = self.choice([None, {}, {"applicationId": "app_\U0001f600"}])
            ids = [*SESSION_IDS[-12:], 777, None]
            fields = self.sparse(
                id=self.choice(ids),
                state=self.choice(SESSION_STATES),
                appInfo=app_info,
                **string_fields,
            )
            return self.choice([fields] * 12 + [{}, None])

        pages = [
            {
                "page_id": page_id,
                "run_id": self.randrange(30),
                "gateway": self.choice(["a.invalid", "a.invalid", "b.invalid"]),
                "fetched_at": self.moment(),
                "http_status": self.choice(HTTP_STATUSES),
                "payload": self.payload(
                    sessions=self.choice(
                        [
                            None,
                            *[
                                [make_session_entry() for _ in range(n)]
                                for n in (0, 1, 9, 14)
                            ],
                        ]
                    )
                ),
            }
            for page_id in range(90)
        ]
        return self.with_copies(pages)

    def session_polls(self) -> list[dict]:
        polls = []
        for session_id in [*SESSION_IDS, *range(100, 160)]:
            run_ids = self.choices([*range(200, 300), 1000], k=2)
            started_at = self.moment()
            for seq in self.sample(
                BOUNDARY_NUMBERS, self.choice([1, 3, 6, len(BOUNDARY_NUMBERS)])
            ):
                ts = started_at + self.delay() + self.delay()
                polls.append(
                    {
                        "session_id": session_id,
                        "seq": seq,
                        "run_id": self.choice(run_ids),
                        "phase": self.choice(["wait", "wait", "attach", "debug"]),
                        "ts": ts,
                        "received_at": ts + self.delay(),
                        "http_status": self.choice(HTTP_STATUSES),
                        "state": self.choice(["starting", self.choice(SESSION_STATES)]),
                    }
                )
        return self.with_copies(polls)

    def statements(self) -> list[dict]:
        def make_script() -> str:
            return " ".join(
                f"{part} {self.choice(TABLE_NAMES)}"
                for part in self.some(SCRIPT_PARTS, 3)
            )

        self.submitted = [
            {
                "run_id": run_id,
                "session_id": self.choice([1, self.choice(SESSION_IDS)]),
                "statement_id": (run_id * 7) % 251,
                "submitted_at": self.moment(),
                "script_name": self.choice(["a.py"] * 6 + ["A.py", "", None]),
                "code": self.choice([make_script()] * 9 + [None]),
            }
            for run_id in range(-5, 240)
        ]
        return self.submitted

    def statement_polls(self) -> list[dict]:
        def make_output() -> dict | None:
            data = self.choice(
                [
                    None,
                    *[self.sparse(**{"text/plain": self.choice(STATEMENT_OUTPUTS)})]
                    * 5,
                ]
            )
            error = {
                "ename": self.choice(["KeyError", "", None]),
                "evalue": self.choice(ERROR_MESSAGES),
            }
            return self.choice(
                [None, self.sparse(data=data), self.sparse(data=data, **error)]
            )

        polls = []
        for statement in [
            *self.submitted,
            {"session_id": 1, "statement_id": 999, "submitted_at": START},
        ]:
            for seq in self.sample(BOUNDARY_NUMBERS, self.choice([0, 1, 2, 3, 6])):
                ts = statement["submitted_at"] + self.delay()
                polls.append(
                    {
                        "session_id": statement["session_id"],
                        "statement_id": statement["statement_id"],
                        "seq": seq,
                        "ts": ts,
                        "received_at": ts + self.delay(),
                        "http_status": self.choice(HTTP_STATUSES),
                        "payload": self.payload(
                            state=self.choice(STATEMENT_STATES), output=make_output()
                        ),
                    }
                )
        return self.with_copies(polls)

    def session_logs(self) -> list[dict]:
        def make_row(session_id: int, line_no: int, line: str | None) -> dict:
            return {
                "session_id": session_id,
                "line_no": line_no,
                "logged_at": self.moment(),
                "line": line,
            }

        rows = [
            make_row(session_id, line_no, self.choice(LOG_LINES))
            for session_id in [0, *SESSION_IDS[5:], 555]
            for line_no in self.sample(
                BOUNDARY_NUMBERS, self.choice([1, 20, len(BOUNDARY_NUMBERS)])
            )
        ]
        # Session 1 has a stack trace that fills an entire block; session 2's head and tail span multiple blocks.
        rows += [
            make_row(1, line_no, self.choice(LOG_LINES))
            for line_no in range(BLOCK - 300, BLOCK - 2)
        ]
        rows += [
            make_row(1, line_no, "\tat x")
            for line_no in range(BLOCK - 2, 2 * BLOCK + 3)
        ]
        rows += [
            make_row(2, line_no, self.choice(LOG_LINES[:7]))
            for line_no in range(5, 10 * BLOCK, 13)
        ]
        return self.with_copies(rows)

    def log_pages(self) -> list[dict]:
        pages = [
            {
                "page_id": page_id,
                "run_id": self.randrange(400),
                "session_id": self.choice([0, 1, 3, 5, 6, 556]),
                "first_line": self.choice([0, 0, 2, 11, BLOCK - 3]),
                "fetched_at": self.moment(3),
                "http_status": self.choice(HTTP_STATUSES),
                "payload": self.payload(
                    total=self.choice(
                        [0, 5, 70, BLOCK, -1, None, None, 2**35 + self.randrange(3)]
                    ),
                    log=self.choice([self.some(LOG_LINES, 9)] * 9 + [None]),
                ),
            }
            for page_id in range(60)
        ]
        return self.with_copies(pages)

    def delete_responses(self) -> list[dict]:
        responses = [
            {
                "run_id": self.randrange(30),
                "session_id": self.choice([*SESSION_IDS[-12:], 1, None]),
                "ts": self.choice([START, self.moment()]),
                "http_status": self.choice(
                    [203, 403, 500, None] * 9 + [200, 201, 202, 204, 404]
                ),
                "body": self.choice(["busy", "\uffee", "\U0001f600", "", None]),
            }
            for _ in range(350)
        ]
        return self.with_copies(responses)

    def staged_rows(self) -> list[dict]:
        ids = [0, 7, 2**31 - 1, 2**31, -(2**31), -(2**31) - 1, -(2**63), None]
        texts = [
            "",
            " a ",
            "NULL",
            "x" * 20,
            "x" * 21,
            "\U0001f600" * 21,
            "e\u0301\n",
            "\uffee",
            None,
        ]
        rows = [
            {
                "load_id": self.choice([0, 1, 1, 1, 5]),
                "id": self.choice(ids),
                "txt": self.choice(texts),
            }
            for _ in range(60)
        ]
        return self.with_copies([*rows, {"load_id": 9}])

    def crowded_pages(self) -> list[dict]:
        def make_listing_payload() -> str | None:
            size = self.choice([0, 3, 998, 1000])
            entries = [
                *({"id": session_id} for session_id in range(size)),
                *self.some([None, {}, {"id": None}, {"id": 0}], 3),
            ]
            total = self.choice(
                [size, size + 1, len(entries), 5000, 2**63 - 1] * 2
                + [0, -1, 2**63, 7e3, "7000", None]
            )
            return self.payload(
                total=total, sessions=self.choice([entries] * 9 + [None])
            )

        pages = [
            {
                "page_id": page_id,
                "command": self.choice(["clean", "Clean", "list"]),
                "gateway": "c.invalid",
                "fetched_at": self.moment(),
                "http_status": self.choice(HTTP_STATUSES),
                "payload": make_listing_payload(),
            }
            for page_id in range(120)
        ]
        return self.with_copies(pages)

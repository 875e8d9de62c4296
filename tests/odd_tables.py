"""Generate a small, deterministic dataset dominated by edge cases.

All data is synthetic, including the malformed lines. Timestamps fall on five-minute intervals,
so ties and gaps exactly equal to a threshold are common. Values are skewed so that the first
entry in each list of names is a hot key.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from pathlib import Path
from random import Random
from typing import Any

import pyarrow.parquet as pq

from tests.helpers import arrow_table, at

_EVENT = (
    "event_id bigint, event_time timestamp_ntz, user_name string, service string, access_type string, "
    "allowed int, host string, client_ip string, app_id string, request_text string"
)
_NAMES = "db_name string, table_name string"
_PERIOD = "valid_from timestamp_ntz, valid_to timestamp_ntz"
_LINES = "file_path string, line_no bigint, line_text string"
_DOCUMENT = "doc_id bigint, index_name string, ts timestamp_ntz, host struct<name: string>, component string"

TABLE_SCHEMAS = {
    "audit_lines": _LINES,
    "audit_raw": f"{_EVENT}, access_time string, resource_path string, "
    "resource struct<path: string, kind: string>, db_name string, db string, dbname string, "
    "table_name string, tbl string, tablename string, landed_at timestamp_ntz",
    "audit_index": f"doc_id bigint, {_EVENT}, resource_path string, {_NAMES}, indexed_at timestamp_ntz",
    "table_mapping": f"seq bigint, table_path string, {_NAMES}, owner_team string",
    "mapping_files": _LINES,
    "mapping_edits": f"edit_id bigint, edited_at timestamp_ntz, dropped boolean, table_path string, {_NAMES}",
    "metric_docs": f"{_DOCUMENT}, cpu_pct int, memory_pct int, hadoop struct<"
    "application: struct<id: string, allocated: struct<mb: bigint, v_cores: bigint>>, "
    "datanode: struct<bytes_read: bigint, bytes_written: bigint>, "
    "namenode: struct<gc_pause_ms: bigint>>, indexed_at timestamp_ntz",
    "log_docs": f"{_DOCUMENT}, log_level string, message string, indexed_at timestamp_ntz",
    "app_runs": "app_id string, app_name string, user_name string, queue_name string, "
    "started_at timestamp_ntz, finished_at timestamp_ntz, final_status string, "
    "memory_seconds bigint, vcore_seconds bigint",
    "incidents": "incident_id bigint, opened_at timestamp_ntz, closed_at timestamp_ntz, "
    f"severity string, {_NAMES}",
    "grants": f"grant_id bigint, user_name string, group_name string, {_NAMES}, access_types array<string>, "
    + _PERIOD,
    "group_members": f"membership_id bigint, group_name string, user_name string, {_PERIOD}",
}

USERS = [
    "loader",
    "ann",
    "ANN",
    "ann ",
    "ann@EXAMPLE",
    "",
    "zoë",
    "\U0001f600",
    "\uff5a",
    'a,"b"',
    "null",
]
GROUPS = ["staff", "Staff", "ann", ""]
TEAMS = ["core", "a/b c", "a_b_c", "", None]
HOSTS = ["edge", "w1", "W1", "w2"]
DATABASES = ["core", "sales", "Sales", "007", ""]
TABLES = ["ledger", "orders", " orders", "two\nlines", ""]
ACCESS_TYPES = [
    "read",
    "SELECT",
    "write",
    "Update",
    "create",
    "alter",
    "drop",
    "use",
    "read ",
]
APPLICATION_IDS = [f"application_1_{i}" for i in range(14)]
TABLE_LOCATIONS = [
    "/w/core",
    "/w/core/ledger/",
    "/w/core_old",
    "/w/c",
    "/W/up//",
    "s3a://b/é",
    "/w/%_",
    "/",
    "",
]
DIRECTORY_PATHS = [*TABLE_LOCATIONS, "/w/new", "/w/new/deep", "/home/x", "//w/core"]
PATH_SUFFIXES = [
    "/f.parquet",
    "",
    "//",
    "/dt=1/dt=2025-05-12",
    "/a/dt=2025-02-30/dt=0999-01-01/c",
    "_old/f",
]
# Synthetic, intentionally malformed records.
MALFORMED_JSON_LINES = [
    "",
    " \t",
    "plain text",
    '{"id": 1, "user": "cut',
    "[1]",
    '{"id": 1}{"id": 2}',
    "null",
    "7",
]
CSV_HEADERS = [
    "table_path,db_name,table_name",
    'Table_Name,"note",DB_NAME,"table_path",db_name',
    "table_path, db_name,table_name",
    "table_path;db_name;table_name",
    "",
]
CSV_RECORDS = [
    "/w/a,007,t",
    '"/w/a,b","say ""x""",t,surplus,more,fields',
    "/w/short",
    "",
    ',"", t ',
    ",,,,",
]


class _EdgeCaseDataGenerator(Random):
    def one(self, values: list) -> Any:
        """Return a random value skewed toward the first element, or occasionally None."""
        draw = self.random()
        return (
            None if draw < 0.08 else values[0] if draw < 0.45 else self.choice(values)
        )

    def moment(self) -> datetime:
        """Return a random timestamp near midnight, skewed toward a single day boundary."""
        day = self.one([8, *range(1, 15)]) or 8
        return at(
            5 * self.randint(-15, 15), days=day, microseconds=self.choice([0, 0, 0, 1])
        )

    def after(self, base_time: datetime | None) -> datetime:
        return (base_time or self.moment()) + timedelta(
            minutes=self.choice([0, 5, 5, 60, 120, 125, 9000, -5])
        )

    def names(self) -> dict:
        if self.random() < 0.3:
            return {"db_name": DATABASES[0], "table_name": TABLES[0]}
        return {"db_name": self.one(DATABASES), "table_name": self.one(TABLES)}

    def path(self) -> str | None:
        directory = self.one(DIRECTORY_PATHS)
        return None if directory is None else directory + self.choice(PATH_SUFFIXES)

    def event(self, event_id: int | None) -> dict:
        return {
            "event_id": event_id,
            "event_time": self.one([self.moment()]),
            "user_name": self.one(USERS),
            "service": self.one(["hdfs", "hive"]),
            "access_type": self.one(ACCESS_TYPES),
            "allowed": self.one([1, 0, 0, 0, 0, 2]),
            "host": self.one(HOSTS),
            "client_ip": self.one(
                ["", *(f"10.0.{n // 250}.{n % 250}" for n in range(8000))]
            ),
            "app_id": self.one(APPLICATION_IDS),
            "resource_path": self.path(),
        }

    def document(self, doc_id: int, index_prefix: str, components: list[str]) -> dict:
        ts = self.one([self.moment()])
        component = self.one(components)
        return {
            "doc_id": doc_id,
            "index_name": f"{index_prefix}-{self.choice(['hadoop.', 'hadoop.', 'hadoopX'])}{component}-default",
            "ts": ts,
            "host": self.one([{"name": self.one([*HOSTS, index_prefix])}]),
            "component": component,
            "indexed_at": self.after(ts),
        }

    def audit_index(self) -> list[dict]:
        events = [
            self.event(self.one([0, 1]) if n % 4 == 0 else n) | self.names()
            for n in range(600)
        ]
        events += [*self.sample(events, 40), *[events[1]] * 30, {}, {}]
        self.shuffle(events)
        return [
            event
            | {"doc_id": doc_id, "indexed_at": self.after(event.get("event_time"))}
            for doc_id, event in enumerate(events)
        ]

    def audit_raw(self) -> list[dict]:
        events = []
        for event_id in range(500, 850):
            event = self.event(event_id) | {
                "access_time": self.one([str(self.moment()), "", "later"])
            }
            event["resource"] = self.choice(
                [None, {"path": self.path(), "kind": "file"}]
            )
            for field in self.sample(["db_name", "db", "dbname"], self.randint(0, 2)):
                event[field] = self.one([*DATABASES, "fresh"])
            for field in self.sample(
                ["table_name", "tbl", "tablename"], self.randint(0, 2)
            ):
                event[field] = self.one(TABLES)
            if event_id % 12 == 0:
                event |= {
                    "resource_path": "/w/new/dt=1/f",
                    "db_name": "fresh",
                    "tbl": f"t{event_id % 24}",
                }
            events.append(event)
        rows = [
            e | {"landed_at": self.after(e["event_time"])}
            for e in events + self.sample(events, 80)
        ]
        return rows + self.sample(rows, 20) + [rows[0]] * 30

    def audit_lines(self) -> list[dict]:
        timestamps = [
            "2025-05-05 17:54:33.936",
            "2025-05-06T01:02:03Z",
            1746505822000,
            -1,
        ]
        timestamps += ["2025-02-30 00:00:00", "1746505822000", 1.5, 10**25, True]
        rows = []
        for line_no in range(1, 241):
            service = self.choice(["hdfs", "gateway", "hive"])
            event = {
                "id": self.one([line_no, 7, "8", 9.5]),
                "user": self.one(USERS),
                "service": service,
            }
            event |= {
                "result": self.one([1, 0, "denied"]),
                "host": [*HOSTS, None][line_no % 5],
            }
            if service == "gateway":
                event["resource"] = self.one(
                    [{"path": self.path()}, {"kind": "file"}, "@table"]
                )
            else:
                event["resource_path"] = self.path()
            for field in self.sample(
                ["eventTime", "evtTime", "access_time", "event_time"], 2
            ):
                event[field] = self.one(timestamps)
            for field in self.sample(
                ["db_name", "database", "db", "table", "tablename"], self.randint(0, 2)
            ):
                event[field] = self.one(["own", "", 2024])
            event[self.choice(["tags", "Tags", "a.b c"])] = self.one(
                [["x"], True, {"deep": [1]}, "}"]
            )
            day = self.one(["09", "05", "11", "12", "16"]) or "19"
            text = (
                self.choice(MALFORMED_JSON_LINES)
                if self.random() < 0.15
                else json.dumps(event)
            )
            file_path = f"audit/2025/05/{day}/{service}-0.json"
            rows.append({"file_path": file_path, "line_no": line_no, "line_text": text})
        return rows

    def table_mapping(self) -> list[dict]:
        paths = [*TABLE_LOCATIONS, *(self.one(TABLE_LOCATIONS) for _ in range(20))]
        unused_table = {
            "seq": -1,
            "table_path": "/w/core/ledger/a",
            "db_name": "idle",
            "table_name": "idle",
        }
        rows = (
            {"seq": 3 * n, "table_path": path, "owner_team": TEAMS[n % 5]}
            for n, path in enumerate(paths)
        )
        return [unused_table, *(row | self.names() for row in rows)]

    def mapping_files(self) -> list[dict]:
        return [
            {
                "file_path": f"config/{file_index}.csv",
                "line_no": line_no,
                "line_text": text,
            }
            for file_index, header in enumerate(CSV_HEADERS)
            for line_no, text in enumerate(
                [header, *self.choices(CSV_RECORDS, k=14)], start=file_index + 1
            )
        ]

    def mapping_edits(self) -> list[dict]:
        return [
            {"edit_id": n, "edited_at": self.moment(), "dropped": self.random() < 0.4}
            | {"table_path": self.one(DIRECTORY_PATHS)}
            | self.names()
            for n in range(70)
        ]

    def metric_docs(self) -> list[dict]:
        rows = []
        for doc_id in range(900):
            allocated = {
                "mb": self.one([1024, 0, -1, 4096, 2**40]),
                "v_cores": self.one([1, 4, -1]),
            }
            hadoop_structs = {
                "application": {
                    "id": self.one(APPLICATION_IDS),
                    "allocated": self.one([allocated]),
                },
                "datanode": {
                    "bytes_read": self.one([5, 0, 9]),
                    "bytes_written": self.one([5, 7]),
                },
                "namenode": {"gc_pause_ms": self.one([0, 15, 900])},
            }
            metrics = {
                "cpu_pct": self.one([90, 80, 79, 100, 10]),
                "memory_pct": self.one([50, 60, 99]),
                "hadoop": self.one(
                    [
                        {
                            name: self.one([struct])
                            for name, struct in hadoop_structs.items()
                        }
                    ]
                ),
            }
            rows.append(
                self.document(
                    doc_id, "metrics", ["datanode", "application", "namenode"]
                )
                | metrics
            )
        return rows

    def log_docs(self) -> list[dict]:
        rows = []
        for doc_id in range(300):
            app_id = self.choice(APPLICATION_IDS)
            other_app_id = self.one(APPLICATION_IDS)
            messages = [
                f"slot {doc_id} of {app_id} to {other_app_id}",
                f"failed 12x3\n at {app_id}7",
                "",
                "٣ of 3",
            ]
            entry = {
                "log_level": self.one(["ERROR", "fatal", "Warn", "INFO"]),
                "message": self.one(messages),
            }
            rows.append(self.document(doc_id, "logs", ["datanode", "journal"]) | entry)
        return rows

    def app_runs(self) -> list[dict]:
        rows = []
        for app_id in [
            *APPLICATION_IDS[:-2],
            *(f"application_2_{n}" for n in range(70)),
        ]:
            started_at = self.moment()
            rows.append(
                {
                    "app_id": app_id,
                    "user_name": self.one(USERS),
                    "queue_name": self.one(["batch", "adhoc", ""]),
                    "started_at": started_at,
                    "finished_at": self.one([self.after(started_at)]),
                    "final_status": self.one(["SUCCEEDED", "FAILED", "KILLED"]),
                    "memory_seconds": self.one([1000, 0, 2**45, -5]),
                    "vcore_seconds": self.one([3, 70]),
                }
            )
        return rows

    def incidents(self) -> list[dict]:
        scopes = [
            {},
            {"db_name": "core"},
            {"table_name": "orders"},
            {"db_name": "no", "table_name": "such"},
        ]
        rows = []
        for incident_id, scope in enumerate(
            scopes * 2 + [self.names() for _ in range(8)]
        ):
            opened_at = self.moment()
            timestamps = {
                "opened_at": opened_at,
                "closed_at": self.choice([None, *[self.after(opened_at)] * 3]),
            }
            rows.append({"incident_id": incident_id} | timestamps | scope)
        return rows

    def period(self) -> dict:
        return {
            column: self.choice([None, None, self.moment()])
            for column in ("valid_from", "valid_to")
        }

    def grants(self) -> list[dict]:
        rows = []
        for _ in range(40):
            scope = {
                column: self.choice([value, value, "*"])
                for column, value in self.names().items()
            }
            principals = {
                "user_name": self.one([None, *USERS]),
                "group_name": self.one([None, *GROUPS]),
            }
            access_types = self.one(
                [[self.one(ACCESS_TYPES) for _ in range(self.randint(0, 3))]]
            )
            rows.append(
                scope | principals | {"access_types": access_types} | self.period()
            )
        return [
            row | {"grant_id": grant_id} for grant_id, row in enumerate(rows + rows[:9])
        ]

    def group_members(self) -> list[dict]:
        return [
            {
                "membership_id": n,
                "group_name": self.one(GROUPS),
                "user_name": self.one(USERS),
            }
            | self.period()
            for n in range(40)
        ]


def write_edge_case_tables(
    data_dir: Path, seed: int = 1, with_rows: bool = True
) -> None:
    """Write each table in ``TABLE_SCHEMAS`` to ``data_dir`` as a Parquet file."""
    generator = _EdgeCaseDataGenerator(seed)
    for name, schema in TABLE_SCHEMAS.items():
        rows = getattr(generator, name)() if with_rows else []
        pq.write_table(arrow_table(schema, rows), data_dir / f"{name}.parquet")

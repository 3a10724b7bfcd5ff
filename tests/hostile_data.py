"""Generate a directory of small adversarial datasets from edge-case values.

All data is synthetic, including the cookies, keys and malformed lines. The value pools are small,
so ties, duplicates, cycles and collisions are frequent.
"""

import json
import math
import random
from collections import defaultdict
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from opslens.operators.snapshots import KINDS
from opslens.schemas import DATASET_SCHEMAS
from tests.support import capture_line, cdn_line, lb_line, utc

NOW = utc("2024-03-31 12:00")
WORDS = ["", "a", "A", "a ", "é", "😀", "\uffff", "x,y", 'q"', "%s", "\\", "null"]
USER_AGENTS = ["", " ", "ZmEu ", "pingdom", "A (b) (c)", "A(b)", "a,é", "日" * 200]
IP_ADDRESSES = [
    "",
    "::1",
    "10.0.0.1",
    "10.0.0.01",
    "10.9.9.9",
    "256.0.0.1",
    "192.0.2.7",
]
STATUSES = ["200", "200", "0200", "404", "503", "-", ""]
DNS_NAMES = [
    "",
    ".",
    "x",
    "X.",
    "a.x",
    "b.a.x.",
    "c.x",
    "*.x",
    "*.a.x.",
    "x..",
    "É.x",
    "y",
]
FILE_NAMES = [
    "local/2024-03-13 é+%41.log",
    "local/_2024-03-14.log",
    "local/2024-03-15T07:00:00.log",
    "store/x=1/2024-03-19[a]",
    "store/2024-03-20",
    "store/_d/.2024-03-16",
]
CACHE_STATUS_SUFFIXES = [
    "",
    " HIT",
    "HIT",
    "\tMISS\tx",
    "  MISS ttl=60",
    " hit",
    " HIT,",
    " x HIT",
    " ",
]
DAYS = [(1, 1, 1), (1, 3, 7), (2024, 2, 29), (2024, 3, 9), (2024, 3, 22), (2024, 3, 24)]


def write_adversarial_datasets(output_dir: Path, seed: int = 0) -> None:
    generator = _RandomDataGenerator(seed)
    for name, ddl in (
        DATASET_SCHEMAS | {"documents": "doc_id bigint, text string"}
    ).items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [
            dict(zip(schema.names, row, strict=True))
            for row in getattr(generator, name)()
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )


class _RandomDataGenerator(random.Random):
    def one(self, *options):
        return self.choice(options)

    def text(self, *fragments, most=6):
        return "".join(self.choices(fragments, k=self.randrange(most + 1)))

    def some(self, factory, most=4):
        return self.one(
            None, *[[factory() for _ in range(self.randrange(most + 1))]] * 5
        )

    def uri(self):
        return self.text(
            "/", "/", "a", "?", "&", "KeyId=", "%41", "%", "#", "7", "é" * 130
        )

    def moment(self):
        minutes = self.one(0, 1440) + self.one(0, 1, 10, 30, 60, 1430)
        seconds = 60 * minutes + self.one(0, 0, -1e-6)
        return f"{utc('2024-03-24') + timedelta(seconds=seconds):%Y-%m-%dT%H:%M:%S.%fZ}"

    def delivered(self, line):
        file_name = self.one(*FILE_NAMES)
        pos = self.randrange(len(line))
        fuzzed_line = self.one(
            *[line] * 9, line[:pos], line[:pos] + self.one(*' \t"') + line[pos:], ""
        )
        return (
            file_name,
            utc("2024-03-28") + timedelta(seconds=self.one(-1, 0)),
            fuzzed_line,
        )

    def lb_lines(self):
        for _ in range(600):
            origin = self.one(
                "", "HTTP://h", "http://u@[::1]:80", "http://h:x", "ws://:"
            )
            line = lb_line(
                time=self.one(*[self.moment()] * 9, "2024-02-30T00:00:00.000000Z"),
                client=f"{self.one(*IP_ADDRESSES)}:{self.one('', 1)}",
                backend=self.one("-", "a:b-1", f"{self.one(*IP_ADDRESSES)}:80"),
                seconds=self.one("-1", "", ".", "1.", ".5", "1.2.3", "0.25"),
                statuses=f"{self.one(*STATUSES, '500', '500')} {self.one(*STATUSES)}",
                sent=self.one("", "-", "007", "9" * 19),
                url=origin + self.uri(),
                agent=self.one(*USER_AGENTS),
            )
            yield self.one(*WORDS[:5]), *self.delivered(line)

    def lb_log(self):
        for _ in range(600):
            time_parts = (*self.one(*DAYS), self.one(0, 23))
            request = (
                self.one("GET", "get", ""),
                self.one(*DNS_NAMES),
                self.one("", "http"),
                self.uri(),
            )
            statuses = self.choices(STATUSES, k=2)
            yield *time_parts, self.one(*IP_ADDRESSES), *request, self.one(
                *USER_AGENTS
            ), *statuses

    def cdn_lines(self):
        for i in range(600):
            yield self.delivered(
                cdn_line(
                    time=self.one(*[self.moment()] * 9, ""),
                    client=self.one("", "-"),
                    path="/a/"
                    + self.one(*"aa/")
                    + self.one("/1x1", "/10x1", "_2x2", "/index"),
                    status=self.one("200", "200", "200", "206", ""),
                    size=self.one('"-"', 0, 7, 2**40, 2**63),
                    agent=self.one(*USER_AGENTS),
                )
                + CACHE_STATUS_SUFFIXES[i % len(CACHE_STATUS_SUFFIXES)]
            )

    def capture_lines(self):
        for _ in range(300):
            request_lines = [
                self.one("GET ", "GET ", "POST ") + self.text("/?", "/", "a"),
                f"Cookie: {self.one('', 'a: b', *range(150))}",
                f"X-Forwarded-For: {self.one(*WORDS)}{self.randrange(9)}",
                self.one(
                    "X-Forwarded-Host: www.larkspur.example.x",
                    self.text(*WORDS, ": ", "GET "),
                ),
            ]
            request = self.one("\n", "\r\n", "\r\r\n").join(request_lines).encode()
            yield self.delivered(
                capture_line(request + self.one(b"", b"\r", b"\xe6\x97", b"\xff"))
            )

    def http_traces(self):
        for request_id in range(-20, 20):
            timestamps = [
                NOW + timedelta(microseconds=self.randrange(5_000)) for _ in range(10)
            ]
            nullable_timestamps = [self.one(None, ts, ts) for ts in timestamps[1:]]
            yield request_id, self.one(*WORDS[:3]), *nullable_timestamps, timestamps[
                0
            ], True, 0

    def object_listing(self):
        buckets = [
            *WORDS,
            "media-archive",
            "media-archive-copy",
            "video-origin",
            "scratch-space",
        ]
        keys = {
            (self.one(*buckets), self.text(*'//aa.,"\né') or "a") for _ in range(600)
        }
        for bucket, key in sorted(keys):
            age = timedelta(
                days=self.one(-40, 0, 29, 366, 730, 30_000), microseconds=self.one(0, 1)
            )
            size = self.one(0, 1023, 1024, 2**25, 2**45)
            storage_class = self.one(None, "", "STANDARD")
            yield bucket, key, size, storage_class, NOW - age, self.one(None, "", "e")

    def metric_catalog(self):
        for _ in range(8):
            dimensions = self.some(
                lambda: self.one(None, *[("", self.one(None, *WORDS[:3]))] * 4)
            )
            yield self.one("", "n"), self.one("", "m"), dimensions

    def metric_points(self):
        for _ in range(1_500):
            age = timedelta(
                seconds=self.one(0, 3600, 7200) + self.randrange(-20, 21) / 2
            )
            value = self.one(
                None, math.nan, -math.inf, -0.0, 0.0, 0.25, 0.5, 1.0, 3.0, 1024.0
            )
            yield self.one("", "n"), self.one("", "m"), "", self.one(
                *WORDS[:3]
            ), NOW - age, value

    def kv_records(self):
        for _ in range(300):
            key = f"{self.one(*WORDS)}{self.randrange(4)}"
            ttl = self.one(None, 0, 43_200, 863_999, 864_000, 2**32 - 1)
            generation = self.one(0, 2**32 - 1)
            yield self.one("", "default"), self.one(
                None, "", "test"
            ), key, generation, ttl

    def row_key(self):
        return (
            self.one(*WORDS[:5])
            + "yyyymmddhh="
            + self.one("2015010100", "2016010100", "20151\n", "")
        )

    def wide_cells(self):
        cell_keys = {
            (self.row_key(), self.one("", "f"), self.one(*WORDS)) for _ in range(200)
        }
        return [(*cell_key, self.one(*WORDS)) for cell_key in sorted(cell_keys)]

    def cell_edits(self):
        for seq in range(-100, 100):
            attrs = self.some(
                lambda: self.one(None, *[tuple(self.choices([None, *WORDS], k=2))] * 5)
            )
            operation = self.one("put", "put", "delete", "PUT")
            edit = seq, operation, self.row_key(), self.one("", "f"), attrs
            yield from [edit] * self.one(1, 1, 2)

    def documents(self):
        return [(doc_id, self.one(None, *WORDS)) for doc_id in range(-40, 40)]

    def members(self):
        def generate_group_id():
            return f"g{self.randrange(40)}"

        def generate_rule():
            cidrs = [
                "0.0.0.0/0",
                *[f"{self.one(*IP_ADDRESSES)}/{self.one(0, 8, 32, 33, '')}"] * 20,
            ]
            return {
                "protocol": self.one(None, "tcp"),
                "to_port": self.one(None, -1, 22),
                "ipv4": self.some(lambda: self.one(*cidrs), most=2),
                "groups": self.some(generate_group_id, most=2),
            }

        return {
            "group_id": generate_group_id(),
            "groups": self.some(generate_group_id, most=8),
            "rules": self.some(generate_rule),
            "zone": self.one("x", "X.", "unknown"),
            "state": self.one("running", "stopped", "Running"),
            "private_ip": self.one(*IP_ADDRESSES),
            "tags": self.some(
                lambda: {
                    "key": self.one(None, "", "Name"),
                    "value": self.one(None, *WORDS),
                }
            ),
            "org": self.one("larkspur", "larkspur", ""),
            "private": self.one(True, True, False),
            "topics": self.some(
                lambda: self.one("webserver", "webserver", "web-owned", "")
            ),
            "team_id": self.one(-1, 0, 1, 2**62),
            "team_name": self.one("platform", "owners", "web team"),
            "permission": self.one("pull", "push", "admin"),
            "owner_name": self.one(*DNS_NAMES),
            "rrtype": self.one("CNAME (5)", "A", *["MX (15)", "", "a"] * 2),
            "ttl": self.one(0, 2**40),
            "rdata": self.some(lambda: self.one(*DNS_NAMES, 'q"')),
        }

    def api_docs(self):
        for seq in range(1_000):
            kind, fields = self.one(*KINDS), defaultdict(
                lambda: self.one(*WORDS), self.members()
            )
            record = {
                name: self.one(None, *[fields[name]] * 9)
                for name in KINDS[kind].members
            }
            body = json.dumps(record, ensure_ascii=self.one(True, False))
            yield seq, self.one("other", *[kind] * 30), self.one(
                body[:-1], f"[{body}]", *[body] * 20
            )
        for seq, name in ((-2, "platform"), (-1, "web team")):
            yield seq, "team", json.dumps(
                {"org": "larkspur", "team_id": 9 - seq, "team_name": name}
            )

"""Small tables of edge-case rows. All data is synthetic, and much of it is deliberately malformed."""

import random
from itertools import accumulate

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import (
    make_arrow_table,
    timestamp_at,
    day,
    make_fields_row,
    make_log_line,
    make_request_row,
    format_log_time,
)

TEXT = pa.string()
_RESPONSE_FIELDS = {"status": pa.int32(), "content_size": pa.int64()}
_REQUEST_FIELDS = {
    "method": TEXT,
    "endpoint": TEXT,
    "protocol": TEXT,
    **_RESPONSE_FIELDS,
}
SCHEMAS = {
    "log_lines": {
        "line_id": pa.int64(),
        "file_name": TEXT,
        "arrived_at": pa.timestamp("us"),
        "value": TEXT,
    },
    "log_fields": {"host": TEXT, "time": TEXT, **_REQUEST_FIELDS},
    "request_archive": {"host": TEXT, **_REQUEST_FIELDS, "date": pa.date32()},
    "host_labels": {"host": TEXT, "is_robot": pa.bool_(), "reviewed_on": pa.date32()},
    "network_blocks": {"cidr": TEXT, "network": TEXT},
}

FILE_NAMES = (
    "a.gz|b.gz|with space.gz|50%+more.gz|%41.gz|[x]{y,z}*.gz|münchen.gz|k=v.gz|#1?.gz|"
    "a.GZ|a.log|a.gz.tmp|.hidden.gz|_skip.gz|_k=v.gz|old/a.gz|day=1/a.gz|folder.gz/a.gz"
).split("|")
HOSTS = (
    "a.example A.Example a.example. b.c.example a..b É.example é.example .... localhost ::1 a.b "
    "10.1.2.3 10.1.2.4 10.1.9.9 10.200.0.1 192.0.2.255 255.255.255.255 0.0.0.0 010.1.2.3 10.1.2.256"
).split()
ENDPOINTS = (
    "/ / /a/ /a/ /A/ //a?x=1 /a/index.html /a/index.html/ /a/b.html /a/b.html?q=/x/ /b/ /c.html "
    '/index.html /x.PNG /x.toolong /É.html /\U0001f600.html /\uffee.html /a,"b"\\c /#top ? * '
    "http://other.example/a/ 404"
).split() + ["/no\u00a0break/", "/" + "deep/" * 40]
EDGE_CASE_TIMES = [
    "30/Feb/2024:10:00:00 -0500",
    "00/Mar/2024:10:00:00 -0500",
    "05/Mrz/2024:10:00:00 -0500",
    "05/mAR/2024:10:00:00 -0500",
    "05/003/2024:10:00:00 -0500",
    "05/Mar/2024:24:00:00 -0500",
    "05/Mar/2024:23:59:60 -0500",
    "05/Mar/2024:23:59:59 -1800",
    "05/Mar/2024:00:00:00 +1801",
    "05/Mar/2024:00:10:00 +0060",
    "05/Mar/2024:00:10:00 +0545",
    "10/Mar/2024:02:30:00 -0500",
    "03/Nov/2024:01:30:00 -0400",
    "31/Dec/1969:23:59:30 -0000",
    "01/Jan/0000:00:00:00 -0000",
    "29/Feb/1900:00:00:00 -0000",
    "10/Oct/1582:12:00:00 -0000",
    "5/Mar/2024:10:00:00 -0500",
]
# Gaps between requests that cover both sides of every time threshold used by the reports.
GAP_SECONDS = [0, 0, 0, 1, 1, 2, 59, 60, 61, 599, 600, 900, 901, 1799, 1800, 1801, 3600]


def write(output_dir, **tables):
    """Write every table to ``output_dir`` as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        table = make_arrow_table(tables.get(name, []), pa.schema(schema))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def generate_tables(seed=0):
    """Generate rows for every table, keyed by table name."""
    rng = random.Random(seed)
    return {
        "log_lines": _generate_log_lines(rng),
        "log_fields": _generate_log_fields(rng),
        "request_archive": _generate_request_archive(rng),
        "host_labels": [
            (
                rng.choice(HOSTS),
                rng.choice([True, False, None]),
                day(rng.choice([0, 7, 14])),
            )
            for _ in range(40)
        ],
        "network_blocks": [
            ("10.0.0.0/8", "wide"),
            ("10.1.77.77/16", "unaligned"),
            ("10.1.2.0/24", "second"),
            ("10.1.2.0/24", "First"),
            ("10.1.2.3/32", "single"),
            ("10.1.2.4/32", None),
            ("128.0.0.0/1", "upper half"),
            *[
                (cidr, "bad")
                for cidr in (None, "", "10.1.9.0/33", "10.1.9.0/024", "10.1.9/24")
            ],
        ],
    }


def _generate_log_lines(rng):
    mutations = [
        lambda line: "",
        lambda line: " " + line,
        lambda line: line + " ",
        lambda line: line + "\u0085",
        lambda line: line + ' "http://other.example/" "agent 1.0"',
        lambda line: line + ' "HTTPS://Other.Example:8443" "agent 1.0"',
        lambda line: line + ' "-" "-" 1234',
        lambda line: line + make_log_line(seconds=7),
        lambda line: line[: rng.randrange(len(line))],
        lambda line: line.replace(" ", rng.choice("\t\v\f")),
        lambda line: line.replace(" - - ", " - 123 "),
        lambda line: line.replace(" - - ", " - ann "),
        lambda line: line.replace(" HTTP/1.1", ""),
    ]
    sizes = [0, 7, 7, 512, "-", "007", -5, 2**33, "9" * 19]
    files = {}
    for name in FILE_NAMES:
        files[name] = [make_log_line("monitor.example")] * 3
        for _ in range(50):
            line = make_log_line(
                rng.choice(HOSTS),
                rng.randrange(9 * 86400),
                rng.choice(ENDPOINTS),
                rng.choice([200, 200, 200, 301, 304, 404, 500, 999, 20]),
                rng.choice(sizes),
                rng.choice(EDGE_CASE_TIMES) if rng.random() < 0.2 else None,
            )
            files[name].append(
                rng.choice(mutations)(line) if rng.random() < 0.3 else line
            )
    files["copy.gz"] = files["a.gz"]
    files["cut.gz"] = files["a.gz"][:20]
    files["mixed.gz"] = files["a.gz"][:28] + files["b.gz"][:28]
    files["monitor only.gz"] = [make_log_line("monitor.example")]
    files["east.gz"] = [make_log_line(time=format_log_time(0, "+0100"))]
    rows = [
        (name, timestamp_at(i * 70_000 + rng.randrange(90_000)), value)
        for i, (name, values) in enumerate(files.items())
        for value in values
    ]
    rows_with_ids = [(1000 * i - 5000, *row) for i, row in enumerate(rows)]
    return rng.sample(rows_with_ids, len(rows_with_ids))


def _generate_log_fields(rng):
    rows = []
    for host in HOSTS:
        count = 700 if host == HOSTS[0] else 60
        start_seconds = rng.choice([-3, 5]) * 86400 + 70_000
        for seconds in accumulate(
            rng.choices(GAP_SECONDS, k=count), initial=start_seconds
        ):
            status = rng.choice([200, 200, 200, 304, 404, 503])
            size = rng.choice([None, 0, 10, 2**33])
            method = rng.choice(["GET"] * 8 + ["POST", "get"])
            rows.append(
                make_fields_row(
                    host, seconds, rng.choice(ENDPOINTS), status, size, method
                )
            )
    rows += [
        make_fields_row("scan.example", 86400 - 45 + n, f"/{n % 40}.php", 403)
        for n in range(120)
    ]
    time_strings = [
        *EDGE_CASE_TIMES,
        None,
        "",
        " ",
        "05/Mar/2024:10:00:00",
        " 05/Mar/2024:10:00:00",
    ]
    rows += [
        ("clock.example", time, "GET", "/a/", "HTTP/1.1", 500, 1)
        for time in time_strings
    ]
    for col_index in range(7):
        for missing_value in [None, "", " "] if col_index < 5 else [None]:
            rows.append(
                (
                    *make_fields_row()[:col_index],
                    missing_value,
                    *make_fields_row()[col_index + 1 :],
                )
            )
    rows += rng.sample(rows, 100)
    return rng.sample(rows, len(rows))


def _generate_request_archive(rng):
    day_offsets = [None, -400, *range(-12, -3), *range(9), *range(27, 33)]
    rows = [
        make_request_row(
            rng.choice([*HOSTS, *HOSTS[:1] * 10, "", "."]),
            rng.choice(day_offsets),
            rng.choice([*ENDPOINTS, ""]),
            rng.choice([200, 200, 200, 304, 404, 500, 0]),
            rng.choice([0, 1, 65535, 65536, rng.randrange(10**6), 2**40]),
            rng.choice(["GET"] * 8 + ["POST", "get"]),
        )
        for _ in range(2500)
    ]
    rows += [make_request_row(host, 20, size=0) for host in HOSTS]
    for i in range(14):
        probes = ["/.env", f"/chain{i}", f"/chain{i + 1 + i // 9}"]
        rows += [
            make_request_row(f"scan{i * 5 % 14}.example", 1, probe, 404)
            for probe in probes
        ]
    return rows

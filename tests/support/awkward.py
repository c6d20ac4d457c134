"""A small edge-case dataset. All data, including the malformed lines, is synthetic."""

import random

from tests.support.rows import (
    AGENT_RULES,
    GEO_BLOCKS,
    MONDAY_EPOCH,
    URL,
    USER,
    log_line,
    to_line_rows,
    record_line,
    view,
)

SECONDS_PER_DAY = 86_400
WATERMARK_EPOCH = 1_500_000_000

# Pairs of a raw log line and the first validation rule it fails (None if valid).
LOG_LINE_CASES = [
    (log_line(), None),
    (log_line(addresses="-"), None),
    (log_line(addresses="1.2.3.4, 5.6.7.8"), None),
    (log_line(addresses="1.2.3.4,9.9.9.9"), None),
    (log_line(addresses="999.1.1.1"), None),
    (log_line(addresses="1.2.2.260"), None),
    (log_line(addresses=" 0 01.2.003.4 "), None),
    (log_line(addresses="255.255.255.255,0.0.0.0"), None),
    (log_line(user=USER + "and more "), None),
    (log_line(url=URL + "/x?q=it's/ü"), None),
    (log_line(url=URL.replace("http", "https")), None),
    (log_line() + "\tseventh\t", None),
    (log_line(agent=""), None),
    (log_line(agent=' "O\'Owl" \\ Pebble Pocket  \x85\x00 😀 '), None),
    (log_line(agent="Not available"), None),
    (log_line(agent="42"), None),
    (log_line(agent="x" * 9000 + " Fox/1 Pocket Slate"), None),
    (log_line(date="2014-10-12  "), None),
    (log_line(date="2016-02-29", time="23:59:59"), None),
    (log_line(date="0001-01-01", time="00:00:00"), None),
    (log_line(date="1582-10-10"), None),
    (log_line(date="9999-12-31", time="23:59:59"), None),
    (log_line(date="2017-03-12", time="02:30:00"), None),
    ("", "too_few_fields"),
    (log_line(addresses=None, agent=None), "too_few_fields"),
    ("\t\t\t\t", "bad_date"),
    (log_line(date=" 2014-10-12"), "bad_date"),
    (log_line(date="２０１４-10-12"), "bad_date"),
    (log_line(time="7:01:01"), "bad_time"),
    (log_line(user="u" * 39), "bad_user"),
    (log_line(user="é" * 40), "bad_user"),
    (log_line(url=URL.replace("http", "ftp")), "bad_url"),
    (log_line(url=URL.replace("http", "HTTP")), "bad_url"),
    (log_line(url=URL[:47]), "bad_url"),
    (log_line(addresses=""), "bad_address"),
    (log_line(addresses=" -"), "bad_address"),
    (log_line(addresses="-,1.2.3.4"), "bad_address"),
    (log_line(addresses="1.2.3.4,"), "bad_address"),
    (log_line(addresses="1.2.3.4:80"), "bad_address"),
    (log_line(addresses="1.2.3.4 "), "bad_address"),
    (log_line(addresses="1.2.3.4444"), "bad_address"),
    (log_line(addresses="::1"), "bad_address"),
    (log_line(agent=None), "no_agent"),
    (log_line(date="2014-13-45", agent=None), "no_agent"),
    (log_line(date="2014-13-45"), "bad_moment"),
    (log_line(date="2015-02-29"), "bad_moment"),
    (log_line(date="0000-01-01"), "bad_moment"),
    (log_line(date="2014-10-12x"), "bad_moment"),
    (log_line(time="17:01:01.5"), "bad_moment"),
    (log_line(time="17:01:01 "), "bad_moment"),
    (log_line(time="17:01:60"), "bad_moment"),
    (log_line(time="24:00:00"), "bad_moment"),
]
VALID_LINES = [line for line, reason in LOG_LINE_CASES if reason is None]
POISON_LINES = [
    line for line, reason in LOG_LINE_CASES if reason in ("no_agent", "bad_moment")
]
REJECTED_LINES = [
    line for line, reason in LOG_LINE_CASES if reason and line not in POISON_LINES
]

COMPLETE_RECORD = record_line(
    location={"latitude": 1.5, "longitude": -2, "city": "Zürich", "country": None},
    user_agent={
        "mobile": True,
        "string": 'a "b" \\',
        "os_family": "Ka'i",
        "browser_family": "Fox",
    },
)
VALID_RECORDS = [
    COMPLETE_RECORD,
    f"'{COMPLETE_RECORD}'",
    f"  {COMPLETE_RECORD} \t",
    record_line(user="123", url="true"),
    record_line(user="", url=""),
    record_line(user="1e5", url="[1]/{}"),
    record_line(user="Ann ", timestamp=MONDAY_EPOCH + 0.5, url="http://a/x/"),
    record_line(timestamp=-1),
    record_line(timestamp=1e12),
    record_line(timestamp=253_402_300_799),
    record_line(location="Not available", user_agent=[1], extra={"url": 1}),
    record_line(location=None, user_agent={}),
    record_line(found="no", fault="yes"),
    record_line(
        location={
            "latitude": "1.5",
            "longitude": True,
            "city": 7,
            "country": {"name": "x"},
        }
    ),
    record_line(
        user_agent={
            "mobile": "true",
            "string": "Not available",
            "os_family": False,
            "browser_family": "12",
        }
    ),
    record_line(
        user_agent={
            "mobile": 1,
            "os_family": "Not available",
            "browser_family": ["Fox"],
        }
    ),
    record_line(
        user_agent={"mobile": False, "os_family": "", "browser_family": "it@s"}
    ).replace("@", "\\u0027"),
]
MALFORMED_RECORDS = [
    "",
    " ",
    "}",
    "{}",
    "null",
    "42",
    COMPLETE_RECORD[:-1],
    COMPLETE_RECORD[:-2],
    COMPLETE_RECORD[:70],
    COMPLETE_RECORD + "}",
    COMPLETE_RECORD + " x",
    COMPLETE_RECORD + COMPLETE_RECORD,
    f"[{COMPLETE_RECORD}]",
    COMPLETE_RECORD.replace("true", "tru"),
    COMPLETE_RECORD.replace("1.5", "01.5"),
    record_line(end_of_line=True) + " {}",
    COMPLETE_RECORD + "," + COMPLETE_RECORD,
    COMPLETE_RECORD + "]} x",
    record_line(user=123),
    record_line(user=None),
    record_line(url=True),
    record_line(url={"a": 1}),
    record_line(timestamp=str(MONDAY_EPOCH)),
    record_line(timestamp="NaN"),
    record_line(timestamp=True),
    record_line(timestamp=None),
    record_line().replace("url", "URL"),
]


def _generate_log_files(rng: random.Random) -> dict[str, list[str]]:
    multi_user_lines = [
        log_line(
            user=f"{rng.randrange(40):040d}",
            addresses=rng.choice(
                [
                    f"10.0.0.{rng.randrange(90)}, 5.0.0.1",
                    "-",
                    f"10.1.0.{rng.randrange(60)},7.7.7.7",
                ]
            ),
            agent=rng.choice(
                [
                    "Fox/3",
                    "hoot",
                    "NewApp/1.2 wisp/3",
                    "OldApp/7 wisp/4",
                    "box (v12)",
                    "box (v3)",
                    "-",
                ]
            ),
        )
        for _ in range(120)
    ]
    return {
        "data/2017/07/18/good.gz": VALID_LINES + REJECTED_LINES + VALID_LINES[:3],
        "data/2017/07/19/good.gz": VALID_LINES + REJECTED_LINES + VALID_LINES[:3],
        "data/2017/07/18/crowd.gz": multi_user_lines,
        "data/annex/2017/07/18/crowd.gz": multi_user_lines[:50],
        "data/2017/07/18/damaged.gz": VALID_LINES[:2] + POISON_LINES + VALID_LINES[:2],
        "data/2017/07/20/noise.gz": REJECTED_LINES,
        "data/2017/07/20/at-the-mark.gz": VALID_LINES[:1],
        "data/2017/07/20/retry.gz": VALID_LINES[:4],
        "data/2017/07/20/a b+c%20é[1]{x,y}*.gz": VALID_LINES[:5],
        "data/2017/07/20/part.gz.1": VALID_LINES[:2],
        "data/2017/07/20/_x.gz": VALID_LINES[:2] + REJECTED_LINES[:2],
        "data/2017/07/20/.x.gz": VALID_LINES + REJECTED_LINES,
        "data/_annex/07/20/x.gz": VALID_LINES[:3],
        "data/2017/07/20/x.gz.bz2": VALID_LINES[:1],
        "data/2017/07/20/y.gz.deflate": VALID_LINES[:1] + POISON_LINES[:1],
        "data/2017/07/20/at-12:00.gz": VALID_LINES[:2] + REJECTED_LINES[:1],
        "data/2017/07/20/marked.gz": ["\ufeff" + VALID_LINES[0], VALID_LINES[1]],
        "data/year=2017/shallow.gz": VALID_LINES[:2],
        "data/top.gz": VALID_LINES[:1],
        "data/2017/07/20/loud.GZ": VALID_LINES[:1],
        "data_staging/2017/07/20/other.gz": VALID_LINES[:1] + POISON_LINES[:1],
        "loose.gz": REJECTED_LINES[:2],
    }


def _generate_views(rng: random.Random) -> list[tuple]:
    urls = [
        "http://a/x",
        "http://a/y",
        "http://A/x",
        "http://b/x",
        "http://b/x/",
        "http://b//",
        "http://c/d/e?f=/g",
    ]
    urls += ["no-slash", "", "/", "é/ü", "http://～/x", "http://😀/x"]
    locations = [
        (None,) * 4,
        (0.0, 0.0, None, None),
        (-0.5, 179.9, "Twin", "Aland"),
        (-0.6, 179.1, "Other", "Aland"),
    ]
    locations += [
        (90.0, -180.0, "Twin", "Bland"),
        (91.0, 0.0, "All", "All"),
        (40.0, None, "", "Not available"),
    ]
    agents = [
        (None,) * 4,
        (True, "Fox/3 Pocket", "PebbleOS", "Fox"),
        (False, "", "Other", "Other"),
    ]
    agents += [(None, "hoot", None, None), (False, None, "Not available", "All")]
    start_epochs = [
        MONDAY_EPOCH + SECONDS_PER_DAY * day for day in (*range(-9, 10), 12, 30, 58)
    ] + [-SECONDS_PER_DAY, 946_684_800]
    event_gaps = [
        0,
        0,
        1,
        59,
        60,
        599,
        600,
        1799,
        1800,
        1801,
        3600,
        SECONDS_PER_DAY - 1,
    ]
    load_delays = [-1, 0, 60, 60, 3600, 2 * SECONDS_PER_DAY, 2 * SECONDS_PER_DAY + 1]
    rows = []
    for _ in range(260):
        user = rng.choice(
            ["0" * 40] * 6
            + ["ann", "Ann", "ann ", ""]
            + [f"user-{rng.randrange(90)}"] * 8
        )
        event_epoch = rng.choice(start_epochs) - rng.randrange(3)
        for _ in range(rng.randrange(1, 6)):
            event_epoch += rng.choice(event_gaps)
            source = rng.choice(
                [
                    "data/2017/07/18/good.gz",
                    "data/2017/07/18/damaged.gz",
                    "data/2017/07/01/good.gz",
                    "x",
                ]
            )
            load_epoch = max(
                event_epoch + rng.choice(load_delays),
                MONDAY_EPOCH - 12 * SECONDS_PER_DAY,
            )
            rows.append(
                view(
                    user,
                    event_epoch,
                    rng.choice(urls),
                    rng.choice(locations),
                    rng.choice(agents),
                    source,
                    load_epoch,
                )
            )
    burst = [
        view("robot", MONDAY_EPOCH + 3570 + 3 * step, "http://spike/x")
        for step in range(25)
    ]
    return rows + rows[:30] + burst


def build_edge_case_rows() -> dict[str, list[tuple]]:
    rng = random.Random(11)
    log_files = _generate_log_files(rng)
    paths_without_lines = [
        "data/2017/07/21/empty.gz",
        "data/2017/07/22/empty.gz",
        "data/2017/07/20/x.gz.md5",
        "data/index.json",
    ]
    mtimes = {
        path: WATERMARK_EPOCH + 1 + index
        for index, path in enumerate(
            [*log_files, *paths_without_lines, "tools/late.gz"]
        )
    }
    mtimes |= {
        "data/2017/07/20/at-the-mark.gz": WATERMARK_EPOCH,
        "data/2017/07/20/retry.gz": 999_999_999,
    }
    bounds = [
        None,
        " 5 ",
        "-7",
        str(MONDAY_EPOCH),
        str(MONDAY_EPOCH + 1),
        "9" * 18,
        "9" * 19,
        "",
        "+5",
        "\t5",
    ]
    routes = [
        "/users/total/",
        "/users/unique/",
        "/domains/total/",
        "/domains/unique/",
        "/users/total",
    ]
    routes += ["/stats/browser/", "/stats/os/", "/stats/device/"]
    adjacent_blocks = [
        (0x09000000 + (step << 19), 0x0907FFFF + (step << 19), 1.0, None, None, "Far")
        for step in range(7)
    ]
    return {
        "log_lines": to_line_rows(log_files),
        "bucket_objects": [(path, epoch, 100) for path, epoch in mtimes.items()],
        "ingest_ledger": [
            (1, "data/2017/07/18/good.gz", "failed", WATERMARK_EPOCH - 9.0),
            (1, "data/2017/07/18/good.gz", "failed", WATERMARK_EPOCH - 9.0),
            (1, "data/2017/07/20/retry.gz", "processed", WATERMARK_EPOCH - 9.0),
            (2, "data/2017/07/18/good.gz", "processed", WATERMARK_EPOCH - 5.0),
            (2, "data/2017/07/01/good.gz", "failed", WATERMARK_EPOCH - 5.0),
            (2, 'data/[gone] "é\\.gz.gz', "processed", WATERMARK_EPOCH - 5.0),
            (2, "data/.gz", "processed", WATERMARK_EPOCH - 5.0),
            (3, "data/2017/07/20/retry.gz", "failed", float(WATERMARK_EPOCH)),
            (3, "data/2017/07/02/good.gz", "processed", float(WATERMARK_EPOCH)),
        ],
        "record_lines": to_line_rows(
            {
                f"relay-{MONDAY_EPOCH}": VALID_RECORDS + MALFORMED_RECORDS,
                f"a b-0{MONDAY_EPOCH - 1}": VALID_RECORDS[:4],
                f"early-{MONDAY_EPOCH - 2}": [record_line("early", 1_499_320_800)],
                "relay-1500000001": [
                    record_line("edge", 1_500_000_000),
                    record_line("over", 1_500_000_000.5),
                ],
                "relay-1500000002": [record_line("skipped", 1_500_000_000)],
                f"relay-{MONDAY_EPOCH}.bak": VALID_RECORDS[:2],
                f"{MONDAY_EPOCH}": VALID_RECORDS[:1],
                **{
                    f"{name}-{MONDAY_EPOCH}": [record_line(name)]
                    for name in ("_relay", ".relay", "at:noon")
                },
                f"long-{'1' * 19}": MALFORMED_RECORDS[:3],
            }
        ),
        "page_views": _generate_views(rng),
        "geo_blocks": [
            (0, 0, 0.0, 0.0, "Zero", None),
            *GEO_BLOCKS,
            *adjacent_blocks,
            (2**32 - 1, 2**32 - 1, 1.0, 1.0, "", ""),
        ],
        "agent_rules": [
            *AGENT_RULES,
            ("os", 20, "^never$", "Dead"),
            ("os", 5, r"Pocket ..\x00", "Odd ${line} ends"),
        ],
        "report_requests": [
            (request_id, rng.choice(routes), rng.choice(bounds), rng.choice(bounds[:6]))
            for request_id in range(300)
        ],
    }

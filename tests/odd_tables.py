"""Generate small edge-case test tables. All rows, including the malformed ones, are synthetic."""

from __future__ import annotations

import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from reachgraph.queries.inputs import (
    CAMPAIGN_HOST,
    PARTNER_HOST,
    PORTAL_HOST,
    TARGET_ENTITY_ID,
)

INF, NAN = float("inf"), float("nan")
LONG = pa.int64()
INT = pa.int32()
TEXT = pa.string()
REAL = pa.float64()
DAY = pa.date32()

USERS = [*range(30), -5, TARGET_ENTITY_ID, 2**63 - 1, -(2**63)]
ITEMS = [*range(1, 14), -2, TARGET_ENTITY_ID, 2**63 - 1]
VISITORS = [
    *map(str, USERS),
    "007",
    " 7",
    "+7",
    "-0",
    "7\t",
    str(2**63),
    "",
    "é",
    "😀",
    "～",
]
HOSTS = [
    PORTAL_HOST,
    CAMPAIGN_HOST,
    PARTNER_HOST,
    PORTAL_HOST.upper(),
    "o'x.example:80",
    "",
    "0",
]
PATHS = [
    "",
    "/",
    "/news",
    "/news/",
    "/news?p=2",
    "/a/b/c/d/e",
    "/go?u=http://x/y",
    '/"q",1',
    "/0",
]
EDGE_CASE_URLS = [
    None,
    "",
    "no-scheme.example/a",
    "//",
    "///x",
    "a//b//c",
    "http:/one",
    "//😀/\\n",
]
TIMES = [
    *(f"2024-02-{day:02d} 10:00:00" for day in range(1, 29, 2)),
    *("2024-03-01T23:59:59-05:00", " 2024-3-5 ", "\v2024-03-06\f", "2024-03", "2024"),
    *(
        "1970-01-01",
        "2036-02-07",
        "2024-02-30",
        "2024-03 x",
        "2024-03-051",
        "+2024-03-05",
    ),
    *("02024-03-05", "0000-01-01", "05/03/2024", "２０２４-03-05", "2024-03-07T"),
    *("undefined", "", None),
]
CLICKS = ["True"] * 5 + ["False"] * 5 + ["true", "True ", "1", None]
NAMES = [
    "a",
    "A",
    "a ",
    "promo=50%",
    "../up",
    "o'clock",
    "旅行",
    "😀",
    "～",
    "",
    "empty",
    "null",
]
SIMILARITIES = [
    1.0,
    1.0,
    0.75,
    0.7,
    0.6,
    0.9,
    0.5000000000000001,
    0.5,
    1.5,
    -1.0,
    NAN,
    INF,
    None,
]
BAD_IDS = ["", " 3 ", "+004", "7.0", "1e1", "x", str(2**63), "٣", "- 1"]
BAD_RATINGS = ["nan", "inf", "1e999", "five", "", "4d", "0x1p2", ".", "1_0"]
HEADER = "shown_at,publisher,user,device,slot,clicked"

COLUMNS = {
    "page_hits": {
        **dict.fromkeys(
            ("visitor_id", "hit_time", "url", "action", "country", "province"), TEXT
        ),
        "log_date": DAY,
    },
    "nav_lines": {"line_id": LONG, "file_name": TEXT, "line": TEXT},
    "impressions": {"user_id": LONG, "item_id": LONG, "clicked": TEXT, "log_date": DAY},
    "impression_lines": {"line_id": LONG, "file_name": TEXT, "line": TEXT},
    "segment_store": {
        "entry_no": LONG,
        "name": TEXT,
        "member_ids": pa.list_(TEXT),
        "stated_size": LONG,
    },
    "segment_requests": {
        "request_id": LONG,
        "name": TEXT,
        "hosts": pa.list_(TEXT),
        "conj": INT,
        "save": INT,
    },
    "neighbor_store": {
        "user_id": LONG,
        "similars": pa.list_(pa.struct({"neighbor_id": LONG, "similarity": REAL})),
        "stated_len": LONG,
    },
    "lookalike_requests": {"request_id": LONG, "name": TEXT, "min_similarity": REAL},
    "ratings": {"user_id": LONG, "item_id": LONG, "rating": REAL},
    "rating_uploads": {"upload_id": LONG, "user_id": LONG, "payload": TEXT},
    "rating_requests": {
        "request_id": LONG,
        "user_id": LONG,
        "item_id": LONG,
        "top_count": INT,
    },
    "search_requests": {"request_id": LONG, "terms": pa.list_(TEXT), "top_count": INT},
    "documents": {"doc_id": LONG, "text": TEXT},
}


def make_navigation_line(
    visitor_id: str | None, hit_time: str | None, url: str | None
) -> str:
    fields = ["-"] * 19
    fields[2], fields[5], fields[9] = visitor_id or "", hit_time or "", url or ""
    return ",".join(fields)


def make_impression_line(user_id: object, item_id: object, clicked: object) -> str:
    return f"2024-02-05 10:00:00,{item_id},{user_id},phone,top,{clicked}"


def write_tables(output_dir: Path, **rows_by_table: list[tuple]) -> str:
    """Write every table as Parquet and return the directory. Omitted tables are written empty."""
    for name, columns in COLUMNS.items():
        records = [
            dict(zip(columns, row, strict=True)) for row in rows_by_table.get(name, [])
        ]
        table = pa.Table.from_pylist(records, pa.schema(columns))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    choice = rng.choice

    def sample_up_to(values: list, max_size: int) -> list:
        return rng.choices(values, k=rng.randint(0, max_size))

    def make_date() -> date:
        return date(2024, 2, 5) + timedelta(rng.randrange(14))

    def make_hit() -> tuple:
        url = (
            choice(EDGE_CASE_URLS)
            if rng.random() < 0.1
            else f"http://{choice(HOSTS)}{choice(PATHS)}"
        )
        return choice([*VISITORS, None]), choice(TIMES), url

    def maybe_corrupt(line: str) -> str:
        return choice(
            [line] * 12 + [line[: rng.randrange(len(line))], f'{line},"extra', ""]
        )

    def make_line_rows(lines: list[str]) -> list[tuple]:
        rows = [(3 * i - 7, f"day-{i % 3}.csv", line) for i, line in enumerate(lines)]
        return rng.sample(rows, len(rows))

    def make_raw_id(ids: list[int]) -> object:
        return choice(BAD_IDS) if rng.random() < 0.08 else choice(ids)

    def make_upload_line() -> str:
        rating = choice(
            ["4", " 3.5 ", "5.", ".5", "25e-1", "-1", "0", "+2", choice(BAD_RATINGS)]
        )
        line = f"{make_raw_id([*ITEMS, 77])},{rating}"
        return choice(
            [line] * 5 + [f"{line}\r", f"{line},app", line.replace(",", ";"), " \r", ""]
        )

    def make_random_neighbor() -> dict | None:
        neighbor = {
            "neighbor_id": choice([*USERS, 90, 91, None]),
            "similarity": choice(SIMILARITIES),
        }
        return neighbor if rng.random() < 0.95 else None

    def make_edges(*neighbor_ids: int) -> list[dict]:
        return [
            {"neighbor_id": neighbor_id, "similarity": 0.8}
            for neighbor_id in neighbor_ids
        ]

    words = [
        "the",
        "The",
        "with",
        "DES",
        "für",
        "FÜR",
        "x1y",
        "naïve",
        "旅行",
        "don't",
        "_",
        "\n",
    ]
    impression_lines = [
        make_impression_line(make_raw_id(USERS), make_raw_id(ITEMS), choice(CLICKS))
        for _ in range(220)
    ]
    neighbor_lists = [
        (user, [make_random_neighbor() for _ in range(rng.randint(0, 7))])
        for user in USERS[2:]
    ]
    neighbor_lists += [
        (50, make_edges(51)),
        (51, make_edges(52, 52)),
        (60, make_edges(60)),
        (70, make_edges(71)),
        (71, make_edges(70)),
    ]
    neighbor_lists += [
        (80, make_edges(81, 82, 83)),
        (81, make_edges(82, 83)),
        (82, make_edges(83, 84)),
        (84, make_edges(80, 85)),
    ]
    ratings = [0.5, 1.0, 2.5, 3.0, 4.0, 4.5, 5.0, 0.0, -2.0, NAN, INF, None]
    requested_names = [*NAMES, "new", "New"]
    top_counts = [None, None, 0, -1, 1, 3, 500, 2**31 - 1]
    return write_tables(
        output_dir,
        page_hits=[
            (*make_hit(), choice(["view", " ", None]), None, 'a\n"é\0', make_date())
            for _ in range(260)
        ]
        + [(None,) * 6 + (make_date(),)] * 2,
        nav_lines=make_line_rows(
            [maybe_corrupt(make_navigation_line(*make_hit())) for _ in range(220)]
        ),
        impressions=[
            (
                choice([*USERS, None]),
                choice([*ITEMS, None]),
                choice(CLICKS),
                make_date(),
            )
            for _ in range(170)
        ]
        + [
            (TARGET_ENTITY_ID, choice(ITEMS[-3:]), choice(CLICKS), make_date())
            for _ in range(60)
        ],
        impression_lines=make_line_rows(
            [
                HEADER,
                *map(maybe_corrupt, impression_lines),
                HEADER,
                *impression_lines[:10],
            ]
        ),
        segment_store=[(-2, "empty", [], 0), (-1, "null", None, None)]
        + [
            (
                100 - 3 * i,
                choice(NAMES),
                sample_up_to([*VISITORS, None], 25),
                choice([None, 3, 10]),
            )
            for i in range(25)
        ],
        segment_requests=[
            (
                i,
                choice(requested_names),
                sample_up_to([*HOSTS, None, "x"], 3),
                i % 3,
                choice([1, 1, 2]),
            )
            for i in range(30)
        ],
        neighbor_store=[
            (user, neighbors, len(neighbors) + (user % 7 == 0))
            for user, neighbors in neighbor_lists
        ],
        lookalike_requests=[
            (
                i,
                choice([*NAMES, "unknown"]),
                choice([-2.0, -0.0, 0.0, 0.5, 0.5, 0.7, 1.0]),
            )
            for i in range(40)
        ],
        ratings=[
            (choice([*USERS, None]), choice([*ITEMS, None]), choice(ratings))
            for _ in range(200)
        ],
        rating_uploads=[(0, 1, None), (1, 1, "")]
        + [
            (
                i,
                choice([*USERS, 99]),
                "\n".join(make_upload_line() for _ in range(rng.randint(1, 5))),
            )
            for i in range(2, 45)
        ],
        rating_requests=[
            (
                i,
                choice([*USERS, 99, 98]),
                choice([*ITEMS, 88, None, None]),
                choice(top_counts),
            )
            for i in range(70)
        ],
        search_requests=[(0, None, 2), (1, [], None), (2, ["zzzz"], 3)]
        + [
            (i, sample_up_to([*words, None, "with the"], 4), choice(top_counts))
            for i in range(3, 20)
        ],
        documents=[(-1, None), (0, ""), (1, "12 34")]
        + [(100 - 2 * i, " ".join(sample_up_to(words, 9))) for i in range(25)],
    )

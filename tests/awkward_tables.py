"""Small edge-case tables with extreme values, malformed text and skew (one key has ~1/3 of rows).

All rows, including chat lines, reviews and corrupted text, are synthetic test data.
"""

import random
from datetime import date, datetime, timedelta
from itertools import cycle, pairwise

import pyarrow as pa
import pyarrow.parquet as pq

INT_MAX, INT_MIN = 2**31 - 1, -(2**31)
LONG_MAX, LONG_MIN = 2**63 - 1, -(2**63)

# The last two values sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_TEXTS = [
    *(
        "",
        " ",
        " padded ",
        "_",
        "no-underscore",
        "a_b_c",
        "null",
        "#hash",
        "back\\slash\\",
    ),
    *(
        'say "hi"',
        '"',
        '""',
        "one,two",
        "line\nfeed",
        "end\n",
        "cr\rlf\r\n",
        "\ttab",
        "nul\x00",
    ),
    *("\ufeffmark", "e\u0301", "\u00e9", "\uff5e", "\U0001f600"),
]
EDGE_CASE_TIMES = [
    *(
        "2/29/2020 0:00",
        "2/29/2021 0:00",
        "02/03/2020 07:05",
        "13/1/2020 1:00",
        "0/1/2020 1:00",
    ),
    *(
        "1/1/2020 24:00",
        "1/1/2020 1:60",
        "1/1/2020 1:5",
        "1/1/2020 1:05\n",
        "1/1/20 1:05",
    ),
    *("10/10/1582 1:05", "12/31/9999 23:59", "4/31/2020 1:00", "", None),
]
EDGE_CASE_NUMBERS = [
    *(
        "+7",
        "-0",
        "007",
        "2147483647",
        "2147483648",
        "-2147483648",
        "0" * 30 + "1",
        "9" * 19,
    ),
    *(
        "1e3",
        "1.",
        ".5",
        "1.5E-3",
        "-",
        " 1",
        "1 ",
        "\u0661\u0662",
        "0x1F",
        "1_000",
        "NaN",
        "",
    ),
]


def _page_posts():
    counters = cycle([INT_MAX, None, INT_MIN, 3000, 3001, -1, 0, 9, 10, INT_MAX])
    row_numbers = [LONG_MAX, LONG_MIN, *range(-1000, 0)]
    texts = [
        *zip(EDGE_CASE_TEXTS * 2, EDGE_CASE_TEXTS[::-1] * 2, cycle(EDGE_CASE_TIMES)),
        (None, None, None),
    ]
    texts += [(f"time_{n}", "photo", time) for n, time in enumerate(EDGE_CASE_TIMES)]
    edge_case_rows = [(*text, *(next(counters) for _ in range(9))) for text in texts]
    hot_key_rows = [
        ("hot_1", "video", "1/1/2020 1:00", 4000, n, 2, 3, 4, 5, 6, 7, 8)
        for n in range(200)
    ]
    return [
        (row_no, *row)
        for row_no, row in zip(row_numbers, edge_case_rows + hot_key_rows, strict=False)
    ]


def _post_lines():
    valid_line = "7_7,link,1/2/2020 3:04,1,2,3,4,5,6,7,8,9"
    lines = [
        "",
        "   ",
        "\t",
        ",",
        ",link",
        "link",
        "," * 11,
        '"a,b",link',
        valid_line + ",",
        valid_line[3:],
    ]
    lines += ["x,y, lead", "x,y,,z", "x,y, ", "\u00a0", *[valid_line] * 150]
    return [
        ("odd/_name.csv", 1, "id,,id"),
        *(("odd/_name.csv", 3 * n + 2, line) for n, line in enumerate(lines)),
        *(("no header", line_no, valid_line) for line_no in (LONG_MIN, 0, 2, LONG_MAX)),
        ("blank header", 1, " "),
        ("blank header", 2, "5"),
        ("numbers", 1, ",".join(f"c{n}" for n in range(len(EDGE_CASE_NUMBERS)))),
        ("numbers", 2, ",".join(EDGE_CASE_NUMBERS)),
        *(
            ("\uff5e", n + 2, f"n_{n},,,{text},,,,,,,,")
            for n, text in enumerate(EDGE_CASE_NUMBERS)
        ),
        ("\U0001f600", 2, "n_0,later,,,,,,,,,,"),
    ]


def _post_extracts():
    ids_by_extract = {
        "comments": ["hot"] * 90 + ["only left"] * 30,
        "shares": ["hot"] * 20,
        "Shares": ["hot"],
    }
    return [
        (name, status_id, None, "", n, INT_MAX, INT_MIN)
        for name, status_ids in ids_by_extract.items()
        for n, status_id in enumerate([*status_ids, *[None] * 30, *EDGE_CASE_TEXTS])
    ]


def _chat_lines():
    noon = datetime(2024, 11, 8, 12)
    microsecond = timedelta(microseconds=1)
    cutoff = noon - timedelta(seconds=600)
    pre_epoch = datetime(1969, 12, 31, 23, 59, 57)
    times = [
        (noon, cutoff),
        (noon, cutoff - microsecond),
        (noon, None),
        (noon, datetime(2200, 1, 1)),
    ]
    times += [
        (pre_epoch, pre_epoch),
        (noon - microsecond, noon),
        (datetime(2024, 3, 10, 2, 30),) * 2,
    ]
    texts = [
        "",
        "  ",
        "The the THE the,",
        "a\tb\x0bc\x0cd\u00a0e ",
        "\uff5e \U0001f600",
    ] * 7
    texts += ["wow wow"] * 150
    return [
        (-n - 1, *time, text) for n, (time, text) in enumerate(zip(cycle(times), texts))
    ]


CHAIN_VERTEX_IDS = [f"link {n:02}" for n in range(30)]


def _people():
    return list(
        zip(
            [*EDGE_CASE_TEXTS, *CHAIN_VERTEX_IDS, "hub"],
            cycle([None, INT_MAX, INT_MAX, -1, 70, 20]),
        )
    )


def _edge_case_edges():
    hub_edges = [
        (src, dst)
        for vertex in EDGE_CASE_TEXTS
        for src, dst in (("hub", vertex), (vertex, "hub"))
    ] * 8
    degenerate_edges = [
        (None, None),
        ("hub", None),
        (None, "hub"),
        ("stranger", "hub"),
        ("hub", "hub"),
    ] * 12
    return [
        *pairwise(CHAIN_VERTEX_IDS),
        (CHAIN_VERTEX_IDS[20], CHAIN_VERTEX_IDS[5]),
        *pairwise(EDGE_CASE_TEXTS),
        *hub_edges,
        *degenerate_edges,
    ]


def _relations():
    relation_types = cycle(["parent"] * 17 + [None, "Parent", "friend"])
    return [
        (*edge, relation_type)
        for edge, relation_type in zip(_edge_case_edges(), relation_types)
    ]


def _airline_routes():
    edges = [*_edge_case_edges(), ("hub", CHAIN_VERTEX_IDS[0])]
    return [
        (airline, *edge, None, None, None)
        for edge, airline in zip(edges, cycle(["A", "a", None]))
    ]


def _grocery_purchases():
    members = [LONG_MAX, LONG_MIN, None, *range(-9, 0)]
    edge_case_rows = [
        (member, None, item)
        for member in members
        for item in ("", *EDGE_CASE_TEXTS[-2:], None)
    ]
    return (
        edge_case_rows
        + [(1000, date(2024, 12, 31), item) for item in EDGE_CASE_TEXTS] * 120
    )


def _new_baskets():
    baskets = [None, [], [None], ["", None, ""], ["\uff5e"], EDGE_CASE_TEXTS]
    return list(zip([LONG_MAX, LONG_MIN, -1, -2, -3, -4], baskets, strict=True))


def _book_ratings():
    ids = [LONG_MAX, LONG_MAX - 1, LONG_MIN, 2**32 + 53, None]
    edge_case_rows = [
        (book, user, rating)
        for book in ids
        for user in ids
        for rating in (None, -1, 4, 7)
    ]
    return (
        edge_case_rows + [(-7, 53, 5)] * 600 + [(-7, -n, n % 6) for n in range(1, 300)]
    )


def _rated_reviews():
    texts = [
        None,
        "\t",
        " \t a  B\t\n",
        "the THE",
        "\u00a0",
        "\u00c9COLE don't",
        *EDGE_CASE_TEXTS,
    ]
    ratings = [
        "0",
        "9",
        "10",
        "4.",
        "4.99",
        " 5 ",
        "5\n",
        "\t5",
        "-1",
        "\u0665",
        "",
        None,
    ]
    pairs = [(text, "3") for text in texts] + [
        ("fine fine", rating) for rating in ratings
    ]
    pairs += [("long " * 5_000 + "end", "5")] + [("great", "5")] * 60
    ids = [LONG_MAX, LONG_MIN, *range(-1000, 0)]
    return [(review_id, *pair) for review_id, pair in zip(ids, pairs, strict=False)]


def _monthly_sales():
    rng = random.Random(1)
    months = ["2020-01\n", " 2020-01", "2020-1", "2020-00", "1999-12", "2001-03", None]
    return [
        *(
            (LONG_MAX, INT_MAX - n, "2020-01", (INT_MAX, INT_MIN)[n % 2])
            for n in range(50)
        ),
        *((LONG_MIN, INT_MIN + 1000 * n, "2020-01", 7) for n in range(50)),
        *((-1, n, month, n or None) for n, month in enumerate(months)),
        *(
            (-2, n - 99, "2020-01", n + 9 * (n % 12) + rng.randrange(9))
            for n in range(344)
        ),
    ]


EDGE_CASE_ROWS = {
    "page_posts": _page_posts,
    "post_lines": _post_lines,
    "post_extracts": _post_extracts,
    "chat_lines": _chat_lines,
    "people": _people,
    "relations": _relations,
    "airline_routes": _airline_routes,
    "grocery_purchases": _grocery_purchases,
    "new_baskets": _new_baskets,
    "book_ratings": _book_ratings,
    "rated_reviews": _rated_reviews,
    "monthly_sales": _monthly_sales,
}


def write_edge_case_tables(source_dir, output_dir):
    """Write a shuffled copy of each source table with the edge-case rows added."""
    for name, make_rows in EDGE_CASE_ROWS.items():
        source_table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = [
            dict(zip(source_table.column_names, row, strict=True))
            for row in make_rows()
        ]
        rows += source_table.to_pylist()
        random.Random(0).shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, source_table.schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def write_empty_tables(source_dir, output_dir):
    """Write an empty table with the schema of each source table."""
    for name in EDGE_CASE_ROWS:
        schema = pq.read_schema(f"{source_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), output_dir / f"{name}.parquet")
    return str(output_dir)

"""Generate small input tables from a limited pool of values so that ties, duplicates and edge cases are common.

All data is synthetic, including the intentionally corrupted text.
"""

import json
import random
from datetime import datetime, timedelta

from tests.rows import make_csv_body, make_feed_body, make_full_id
from tillhouse.schemas import CATALOG_FIELDS, MONEY_TYPE
from tillhouse.sources.csv_format import CATALOG_CSV, SALES_CSV

TEXTS = [
    None,
    "",
    " ",
    "N/A",
    "nan",
    " NA",
    "plain",
    "Plain",
    " padded ",
    "Women's",
    "Womens",
    '5" heel',
    '"',
    '""',
    "'",
    '"quoted"',
    'a,"b",c',
    ",",
    "two\nlines",
    "cr\r\nlf",
    "lone\rreturn",
    "\n",
    "ends\r",
    "back\\slash",
    "\\",
    '\\"',
    "tab\t",
    "#hash",
    "é",
    "e\u0301",
    "軽い 👟",
    "\uffee",
    "\U00010000",
    "nul\0byte",
    "\ufeffmark",
    "\u2028",
]
PRICES = [
    None,
    "0",
    "-5.50",
    "10",
    "10",
    "19.99",
    "20",
    "84.50",
    "95",
    "100",
    "119.97",
    "9999999999.99",
]
CATEGORIES = [
    ("running", "FOOTWEAR"),
    ("running", "FOOTWEAR"),
    ("running", "INSOLE"),
    ("Running", "FOOTWEAR"),
    ("kid's", "FOOTWEAR"),
    ("", "FOOTWEAR"),
    ("a/b=c%2F+ d:*", "FOOTWEAR"),
    ("007", ""),
    ("軽い", "T" * 51),
    ("c" * 50 + "''", "FOOTWEAR"),
    ("c" * 300, "FOOTWEAR"),
    ("NA", "FOOTWEAR"),
    ("..", "FOOTWEAR"),
]
CHANNELS = [
    None,
    "",
    "[]",
    "[ ]",
    "[None]",
    "[1]",
    "Kiosk",
    "['cut",
    "['Web'] x",
    "['Web']",
    "['Web', 'Web']",
    "['Web',]",
    """['Web', "Members' Club"]""",
    r"['a\xa0b', 'a b']",
    "['a\xa0b']",
    "['one, two', '[x]']",
    "['']",
    r"['it\'s', 'a\\', 'tab\t', 'é', '\U0001f45f']",
    f"['{'n' * 51}', 'App']",
    f"""["{'n' * 50}'"]""",
]
CURRENCIES = [None, "USD", "USD", "USD", "usd", "EUR", "DOLLAR", "U'S\"D", ""]
VALID_DATES = [
    "2023-10-30",
    "2023-11-01",
    "2023-11-05",
    "2023-12-04",
    "2023-12-11",
    "2023-12-12",
    "2023-12-31",
    "2024-02-12",
    "2024-02-13",
    "2024-02-29",
    "2024-03-04",
    "2024-03-05",
    "2024-03-10",
    "2024-03-11",
]
EDGE_CASE_DATES = [
    "2023-1-11",
    "2023-11-1",
    "2023-07-32",
    "2023-02-29",
    "04/07/2023",
    "",
    "x-2023-11-05",
    "12023-11-05",
    "11-05",
    "2023-11-05\n",
    " 2023-11-05",
    "2023-11-05T00",
    "２０２３-11-05",
    "1-2-3",
    "2023-11-",
]
# The fourth timestamp falls in the daylight saving time gap in America/New_York.
SNAPSHOTS = [
    datetime(2023, 11, 1, 6, 5),
    datetime(2023, 12, 4, 5, 30),
    datetime(2023, 12, 4, 5, 30, 20),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 10, 23, 59),
]
PRODUCTS = [make_full_id(f"p{number}") for number in range(24)] + [
    "short",
    make_full_id("P1"),
    "q'" + "9" * 40,
]
COLORS = (
    [make_full_id(f"c{number}") for number in range(70)]
    + PRODUCTS[:4]
    + [make_full_id("👟"), "tiny"]
)
URLS = [f"https://shop.example/{number}" for number in range(24)]

PAGES = [
    None,
    "",
    '<div class="x description-preview"><p>Light &amp; <b>fast</b></p><p>More</p></div>',
    '<div class="description-preview"></div><p>Outside</p><div class="description-preview"><p>Later</p></div>',
    '<DIV data-note="a > b" CLASS=description-preview><span><P> a<br>b <!-- c --> <i>d</span>e</DIV>',
    '<div class="description-preview"><p></p></div><p class="d-sm-ib pl4-sm">&nbsp;4.125&nbsp;stars',
    '<div class="description-preview"><p>One<p>Two</em></div>Three<p class="d-sm-ib pl4-sm">4.5/5</p>',
    '<script>"<p class="d-sm-ib pl4-sm">1</p>"</script><!-- <p class="d-sm-ib pl4-sm">2</p> -->'
    '<p class=" d-sm-ib\tpl4-sm "><b>3</b>.5 stars</p>',
    '<p class="pl4-sm d-sm-ib">4.9</p><p class="d-sm-ib pl4-sm x">4</p><div class="Description-Preview"><p>No</div>',
    '<p class="d-sm-ib pl4-sm"> </p><p class="d-sm-ib pl4-sm">5</p>',
    '<p class="d-sm-ib pl4-sm">99999999999999999</p><div class="description-preview"><p>Cut off &eacute',
    '<div class="description-preview"><p class="d-sm-ib pl4-sm">４ both</p></div>',
]


def _generate_catalog_row(rng: random.Random) -> dict:
    values_by_type = {
        "string": TEXTS,
        "boolean": [None, True, True, False],
        "int": [1, 2],
        MONEY_TYPE: PRICES,
    }
    row = {
        field.name: rng.choice(values_by_type[field.type]) for field in CATALOG_FIELDS
    }
    color = rng.choice(COLORS)
    default_product = PRODUCTS[COLORS.index(color) % len(PRODUCTS)]
    product = rng.choice(PRODUCTS) if rng.random() < 0.06 else default_product
    row["category"], row["product_type"] = rng.choice(CATEGORIES[:2] * 4 + CATEGORIES)
    return row | {
        "uid": color if color == "tiny" else product + color,
        "cloud_prod_id": product,
        "product_id": product,
        "short_id": rng.choice(["twelve-chars", "thirteen-chars"]),
        "color_id": color,
        "prod_url": rng.choice(URLS),
        "currency": rng.choice(CURRENCIES),
        "channel": rng.choice(CHANNELS),
        "rating": rng.choice([None, "0", "3.99", "4", "5"]),
        "label": rng.choice([None, "", "NEW", "new", "EDITOR'S", "EDITORS", "L" * 51]),
    }


def _generate_catalog_rows(rng: random.Random) -> list[dict]:
    rows = []
    for row_num in range(300):
        reuse_existing = rows and rng.random() < 0.4
        snapshot_index = rng.randrange(len(SNAPSHOTS))
        source_metadata = {
            "source_file": f"data/products/{rng.choice(['shop', 'Shöp +%'])}_{snapshot_index * 3 % 5}.csv",
            "row_num": row_num,
            "snapshot_at": SNAPSHOTS[snapshot_index],
        }
        rows.append(
            (rng.choice(rows) if reuse_existing else _generate_catalog_row(rng))
            | source_metadata
        )
    rows.append(
        rows[0]
        | {"source_file": "data/products/" + "long" * 80 + ".csv", "channel": "[]"}
    )
    return rows


def _generate_sales_row(rng: random.Random, uids: list[str]) -> dict:
    edge_case_uids = [
        "",
        "tiny",
        uids[0].upper(),
        PRODUCTS[1] + make_full_id("gone"),
        PRODUCTS[2] + COLORS[5],
    ]
    return {
        "ticket_id": rng.choice([rng.randrange(40), rng.randrange(40), -1, 2**63 - 1]),
        "uid": rng.choice(
            [
                uids[0],
                rng.choice(uids),
                rng.choice(uids),
                rng.choice(uids + edge_case_uids * 40),
            ]
        ),
        "currency": rng.choice(CURRENCIES + ["CHF"]),
        "amount": rng.choice([None, "0", "-10", "10", "10", "20", "20", "100"]),
        "quantity": rng.choice([None, 0, -1, 1, 1, 2, 5]),
        "sale_date": rng.choice(VALID_DATES * 4 + EDGE_CASE_DATES),
    }


def _generate_ticket_rows(rng: random.Random, uids: list[str]) -> list[dict]:
    names = [
        "2023/10/a",
        "2023/10/B",
        "2023/11/a",
        "2023/12/\uffee",
        "2023/12/\U00010000",
        "2024/01/a",
        "2024/03/a b",
    ]
    landing_times = [
        datetime(2023, 11, 2),
        datetime(2023, 12, 25),
        datetime(2023, 12, 31, 23),
        datetime(2024, 1, 1),
    ]
    landed_at_by_file = dict(
        zip(names, rng.sample(landing_times + SNAPSHOTS[2:], len(names)))
    )
    return [
        _generate_sales_row(rng, uids)
        | {
            "source_file": f"data/sales/{name}.csv",
            "row_num": row_num,
            "landed_at": landed_at,
        }
        for name, landed_at in landed_at_by_file.items()
        for row_num in range(100)
    ]


def _generate_feed_item(rng: random.Random) -> dict | None:
    def generate_fields(prefix: str) -> dict:
        row, nested = _generate_catalog_row(rng), {}
        for field in CATALOG_FIELDS:
            if (
                field.feed_field
                and field.feed_field.startswith(prefix)
                and rng.random() < 0.9
            ):
                *parents, name = field.feed_field.split(".")[1:]
                target = nested.setdefault(parents[0], {}) if parents else nested
                value = row[field.name]
                target[name] = (
                    json.loads(value) if field.type == MONEY_TYPE and value else value
                )
        return nested

    if rng.random() < 0.04:
        return None
    colorways = [
        generate_fields("colorway")
        | {"cloudProductId": rng.choice([None, *COLORS[:4]])}
        for _ in range(3)
    ]
    return generate_fields("item") | {
        "cloudProductId": rng.choice([None, *PRODUCTS[:5]]),
        "productType": rng.choice(["FOOTWEAR"] * 6 + ["footwear", "APPAREL", None]),
        "url": rng.choice(
            [None, "{countryLang}/{countryLang}"]
            + [f"{{countryLang}}/{n}" for n in range(20)]
        ),
        "salesChannel": rng.choice(
            [None, [], ["Web", "Web"], [None], rng.sample(TEXTS[1:], 3)]
        ),
        "colorways": rng.choice(
            [None, [], colorways, colorways, colorways, [None, *colorways]]
        ),
        "unused": {"products": [1]},
    }


def _generate_feed_pages(rng: random.Random) -> list[dict]:
    pages = []
    for crawl_id in (1, 2, 3):
        for category in ("golf", "running", "Running", "軽い/x"):
            for page_no in (0, 1, 3, 4, 199, 200, 201):
                body = make_feed_body(
                    [_generate_feed_item(rng) for _ in range(rng.randrange(5))]
                )
                end_of_feed = [
                    make_feed_body(None),
                    '{"errors": []}',
                    "null",
                    "[]",
                    '{"data": 5}',
                ]
                malformed = [
                    None,
                    "",
                    body[:-1],
                    body[:-30],
                    body + "x",
                    body.replace('"', "'"),
                    "<html>",
                ]
                body = rng.choice(
                    [body] * 7
                    + [
                        rng.choice(end_of_feed),
                        rng.choice(malformed),
                        rng.choice(malformed),
                    ]
                )
                fetched_at = SNAPSHOTS[3] + timedelta(seconds=rng.randrange(600))
                key = dict(crawl_id=crawl_id, category=category, page_no=page_no)
                pages.append(dict(key, fetched_at=fetched_at, body=body))
    return [
        *pages,
        dict(
            crawl_id=4,
            category="unknown",
            page_no=0,
            fetched_at=SNAPSHOTS[0],
            body=None,
        ),
    ]


def _generate_product_pages(rng: random.Random) -> list[dict]:
    pages = [
        dict(url=url, fetched_at=SNAPSHOTS[1], html=html)
        for url, html in zip(URLS, PAGES)
    ]
    pages += [
        dict(url=url, fetched_at=SNAPSHOTS[0], html=rng.choice(PAGES))
        for url in URLS[4:20]
    ]
    pages += [dict(url=url, fetched_at=SNAPSHOTS[2], html=None) for url in URLS[::3]]
    return [
        *pages,
        dict(url=URLS[2] + "?ref=1", fetched_at=SNAPSHOTS[4], html=PAGES[4]),
    ]


def _generate_landed_files(rng: random.Random, uids: list[str]) -> list[dict]:
    def maybe_inject_fault(row: dict, faults: list[dict]) -> dict:
        return row | rng.choice([{}] * 3 * len(faults) + faults)

    def generate_catalog_csv(line_end: str) -> str:
        faults = [
            {"rating": "good"},
            {"sale": "true"},
            {"row_num": "NA"},
            {"color_num": "1.5"},
            {"rating": "4.125"},
        ]
        overrides = [
            {},
            {
                "uid": make_full_id("new") * 2,
                "cloud_prod_id": "new",
                "currency": "AUD",
                "label": "OUTLET",
            },
        ]
        rows = [
            maybe_inject_fault(
                _generate_catalog_row(rng) | rng.choice(overrides), faults
            )
            for _ in range(30)
        ]
        return (
            make_csv_body(CATALOG_CSV, rows, line_end)
            + f"{line_end}30,too,few{line_end}"
        )

    def generate_sales_csv(line_end: str) -> str:
        faults = [
            {"amount": "263.84999999999997"},
            {"amount": "-0.005"},
            {"amount": "12,50"},
            {"amount": "1" * 17},
            {"quantity": "two"},
            {"quantity": 2**31},
            {"row_num": None},
            {"ticket_id": "NULL"},
            {"currency": 'a,"b"'},
        ]
        rows = [
            maybe_inject_fault(_generate_sales_row(rng, uids), faults)
            for _ in range(60)
        ]
        rows = [row | {"sale_date": row["sale_date"].strip("\n")} for row in rows]
        tail = [
            "",
            "60,1,u,USD,1,1,2024-04-01,extra",
            "61,1,u,USD,1,1",
            "62,,,,,,",
            '63,2,"u",USD,1,1,"2024-04-02"',
        ]
        return make_csv_body(SALES_CSV, rows, line_end) + line_end.join(
            tail + tail[-1:]
        )

    bodies = {
        "data/products/a_03APR2024_0612.csv": generate_catalog_csv("\n"),
        "data/products/deep/b +%20_10MAR2024_0230.csv": generate_catalog_csv("\r\n"),
        "data/products/c_31APR2024_0612.csv": make_csv_body(CATALOG_CSV, []),
        "data/products/d_03Apr2024_0612.csv": "",
        "data/products/e_03APR2024_2400.txt": "not,a,catalog\n1,2,3\n",
        "data/products/f_03XYZ2024_0612.csv.csv": "\n",
        "data/sales/2024/04/01/a_sales_2024_04_01.csv": generate_sales_csv("\n"),
        "data/sales/2024/04/a_sales_02.csv": generate_sales_csv("\r\n"),
        "data/sales/2024/04/03/a_sales_2024_04_03.csv": "\n" + generate_sales_csv("\n"),
        "data/sales/a_2024_1_11.csv": make_csv_body(SALES_CSV, []),
        "data/sales/b_2024_11_1.csv": "",
        "data/sales/c_2024_02_30.csv": "",
        "data/sales/c_12024_02_03.csv": "",
        "data/sales/x_2024/2024_05_01.csv": "",
        "data/sales/d_2024_04_04.CSV": generate_sales_csv("\n"),
        "data/sales/e_2024_04_05": "",
        "data/Sales/f_2024_04_06.csv": generate_sales_csv("\n"),
    }
    return [
        dict(file_path=path, landed_at=SNAPSHOTS[4], body=body)
        for path, body in bodies.items()
    ]


def _generate_position_files(rng: random.Random) -> list[dict]:
    def generate_record() -> dict:
        values = {
            "date": rng.choice([None, *VALID_DATES, *EDGE_CASE_DATES]),
            "user_id": rng.choice([None, 1, 2**63 - 1]),
            "x_coordinate": rng.choice([None, 3, 0.1, 1e-300, -123456789.123456789]),
            "y_coordinate": rng.choice([None, 2.5]),
            "device": "kiosk",
        }
        return {name: value for name, value in values.items() if rng.random() < 0.9}

    valid_json = json.dumps(
        [generate_record() for _ in range(60)] * 2 + [None], indent=1
    )
    bodies = [
        valid_json,
        valid_json[:-2],
        valid_json + "]",
        "",
        "[]",
        "null",
        json.dumps(generate_record() | {"date": VALID_DATES[0]}),
    ]
    return [
        dict(file_path=f"positions/{number}.json", body=body)
        for number, body in enumerate(bodies)
    ]


def tables(seed: int) -> dict[str, list[dict]]:
    """Generate all input tables. Tables that allow duplicates get duplicate rows and a random row order."""
    rng = random.Random(seed)
    catalog = _generate_catalog_rows(rng)
    uids = [row["uid"] for row in catalog[:120]]
    tables_with_duplicates = {
        "catalog_rows": catalog,
        "ticket_rows": _generate_ticket_rows(rng, uids),
        "feed_pages": _generate_feed_pages(rng),
        "product_pages": _generate_product_pages(rng),
    }
    for rows in tables_with_duplicates.values():
        rows += rng.sample(rows, len(rows) // 8)
        rng.shuffle(rows)
    return tables_with_duplicates | {
        "landed_files": _generate_landed_files(rng, uids),
        "position_files": _generate_position_files(rng),
        "search_terms": [
            dict(category=term, priority=n)
            for n, term in enumerate(["running", "軽い/x", "golf"], 1)
        ],
    }

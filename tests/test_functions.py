"""Tests for column functions against known values and Python's own parsers."""

import ast
import hashlib
import json
import random
from datetime import date, datetime

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, array_size, col, concat, lit

from tests import brute_force
from tests.compare import collect_tuples
from tests.odd_data import TEXTS
from tests.rows import make_feed_body
from tillhouse.functions import dates, keys, lists, paths, text
from tillhouse.functions.markup import parse_product_page
from tillhouse.sources.json_format import parse_json_column


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates an expression over the given values of column ``x``."""

    def evaluate(expression, values, data_type="string"):
        df = spark.createDataFrame(
            [(value,) for value in values], f"x {data_type}"
        ).coalesce(1)
        return [value for (value,) in collect_tuples(df.select(expression))]

    return evaluate


def test_hash_key_is_first_80_bits_of_md5(apply):
    values = [*TEXTS[1:], *map(str, range(2000))]
    assert apply(keys.hash_key("x"), values) == [
        int(hashlib.md5(v.encode()).hexdigest()[:20], 16) for v in values
    ]
    assert apply(keys.hash_key("x"), ["USD", None]) == [250746057476424604701565, None]


def test_composite_key_uses_no_separator_and_propagates_null(apply):
    key = keys.composite_key("x", lit("FOOTWEAR"))
    assert apply(key, ["cycling", None]) == [1075318270386781783059269, None]


def test_date_key_hashes_digits_without_normalizing(apply):
    padded, prefixed, unpadded, malformed = apply(
        keys.date_key("x"), ["2023-04-11", "shop-2023-04-11", "2023-4-11", "11/04/2023"]
    )
    assert padded == prefixed == 236663088283279110502227 != unpadded
    assert malformed is None
    assert apply(keys.date_key("x", "_"), ["sales_2023_04_11"]) == [padded]


def test_extract_date_parts_skips_calendar_validation(apply):
    parts = array(*dates.extract_date_parts("x").values())
    assert apply(parts, ["2023-07-32", "1-2-3-4", "12023-07-04"]) == [
        [2023, 7, 32],
        [2, 3, 4],
        [None] * 3,
    ]


def test_parse_iso_date_accepts_only_valid_dates_in_exact_format(apply):
    invalid_dates = [
        "2023-02-29",
        "2023-7-4",
        "2023-07-4 ",
        "2023-07-04\n",
        "2023-07-04T10",
        "0000-01-01",
        "",
        None,
    ]
    assert apply(dates.parse_iso_date("x"), ["2024-02-29", *invalid_dates]) == [
        date(2024, 2, 29)
    ] + [None] * len(invalid_dates)


def test_date_range_is_inclusive_and_null_when_end_precedes_start(apply):
    days = dates.date_range(lit(date(2024, 2, 28)), "x")
    assert apply(
        array_size(days),
        [date(2024, 3, 1), date(2024, 2, 28), date(2024, 2, 27)],
        "date",
    ) == [3, 1, None]


def test_snapshot_stamp_round_trips_even_in_dst_gap(apply):
    timestamps = ["2023-12-04 05:30:00", "2024-03-10 02:30:00"]
    stamp = dates.format_snapshot_stamp(col("x").cast("timestamp_ntz"))
    assert apply(stamp, timestamps) == ["04DEC2023_0530", "10MAR2024_0230"]
    parsed_timestamp = dates.parse_snapshot_file_time(concat(lit("a_"), stamp))
    assert apply(parsed_timestamp, timestamps) == [
        *map(datetime.fromisoformat, timestamps)
    ]


def test_ticket_id_pads_to_seven_digits_without_truncating(apply):
    ticket_id = keys.ticket_id(lit(date(2023, 4, 11)), col("x"))
    assert apply(ticket_id, [42, 9_999_999, 10_000_000], "bigint") == [
        202304110000042,
        202304119999999,
        2023041110000000,
    ]


def test_id_suffixes_count_characters_and_preserve_short_strings(apply):
    uids = [
        prefix + multibyte_char + "c" * n
        for prefix in ("", "p" * 40)
        for multibyte_char in ("", "é", "軽", "👟")
        for n in range(40)
    ]
    assert apply(keys.extract_color_id("x"), [*uids, None]) == [
        *(uid[-36:] for uid in uids),
        None,
    ]
    assert apply(keys.short_id("x"), ["0123456789abcdef"]) == ["456789abcdef"]


def test_sanitize_text(apply):
    assert apply(text.sanitize_text("x"), [" Women's 5\" ", None]) == [" Womens 5 ", ""]


def test_partition_names_are_distinct_short_and_ascii(apply):
    values = [*TEXTS[1:], "/" * 500]
    names = apply(paths.safe_partition_name("x"), values)
    assert len(set(names)) == len(values)
    assert all(
        name.isascii() and name.isprintable() and 0 < len(name) <= 80 for name in names
    )


def test_escaped_paths_are_filesystem_safe_and_round_trip(apply):
    rng = random.Random(0)
    values = [
        *TEXTS[1:],
        "a" * 200 + "_hidden",
        "軽" * 300,
        "/",
        "a//b/",
        "../.x/_y_",
        "a=b:c*[d]+/+%",
        "%2F",
    ]
    values += [
        "".join(rng.choices("a/._+%~ é", k=rng.randrange(9))) for _ in range(1000)
    ]
    escaped = apply(paths.escape_path("x"), values)
    assert apply(paths.unescape_path("x"), escaped) == values
    segments = {segment for path in escaped for segment in path.split("/")}
    assert all(
        segment.isascii() and 0 < len(segment) < 255 and segment[0] not in "._"
        for segment in segments
    )
    assert apply(paths.escape_path("x"), ["sales/2023/08/a_b-1.csv"]) == [
        "sales/2023/08/a_b-1.csv"
    ]


def test_readable_flag_matches_json_validity(spark):
    def is_valid_json(body: str) -> bool:
        try:
            json.loads(body)
        except ValueError:
            return False
        return True

    feed_body = make_feed_body(
        [{"id": "a,b", "price": 1.5, "tags": [1, None]}, "other"]
    )
    bodies = {
        feed_body[start:stop]
        for start in range(len(feed_body))
        for stop in range(start, len(feed_body) + 1)
    }
    bodies |= {
        '{"id":"x"},"total":35',
        '"Bad gateway","code":502',
        '[{}],"next":null',
        '1,"_closed":true}',
        "1],[2",
    }
    documents_df = spark.createDataFrame([(body,) for body in bodies], "body string")
    parsed_df = parse_json_column(
        documents_df,
        "body",
        "struct<data struct<products struct<products array<struct<id string>>>>>",
    )
    assert dict(collect_tuples(parsed_df.select("body", "readable"))) == {
        body: is_valid_json(body) for body in bodies
    }


@pytest.mark.filterwarnings("ignore::SyntaxWarning")
def test_parse_list_literal_matches_python_parser(apply):
    rng = random.Random(0)
    fragments = [
        "a",
        " ",
        ",",
        "]",
        "é",
        r"\\",
        r"\'",
        r"\"",
        r"\n",
        r"\a",
        r"\101",
        r"\0",
        r"\xa0",
        r"\x4",
        r"\d",
    ]
    fragments += [r"\ufeff", r"\u00", r"\U0001F45F", r"\U00110000", "\\\n", "\n", "7"]
    fragments += [
        r"\N{BULLET}",
        r"\N{athletic shoe}",
        r"\N{NO SUCH NAME}",
        r"\N",
        "'",
        '"',
    ]
    literals = [
        "[]",
        "[,]",
        "['a',,]",
        "[u'a']",
        "('a',)",
        "['a', None]",
        "[['a']]",
        "[b'a']",
        "['a\\']",
        "",
    ]
    for _ in range(4000):
        quotes = rng.choices(["'", '"', "'" * 3, '"' * 3], k=2)
        items = [
            quote + "".join(rng.choices(fragments, k=rng.randrange(4))) + quote
            for quote in quotes
        ]
        items = [rng.choice(["", "", "r", "U"]) + item for item in items]
        literals.append(
            "["
            + rng.choice([",", " , ", ",\n", " "]).join(items)
            + rng.choice(["]", ",]", " ]", ""])
        )
    parsed = apply(lists.parse_list_literal("x"), literals)
    assert [items or [] for items in parsed] == [
        brute_force.parse_channels(literal) for literal in literals
    ]


def test_parse_list_literal_handles_very_long_input(apply):
    items = ["a'\xa0" * 5000] + ["b"] * 20_000
    assert apply(lists.parse_list_literal("x"), [repr(items)]) == [items]


def test_formatted_list_literals_are_valid_python_and_round_trip(apply):
    values = [[], ["Web Shop", "Members' Club"], ["both ' and \""], TEXTS[1:]]
    literals = apply(lists.format_list_literal("x"), values, "array<string>")
    assert literals[:3] == [repr(value) for value in values[:3]]
    assert [ast.literal_eval(literal) for literal in literals] == values
    assert apply(lists.parse_list_literal("x"), literals) == values


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            '<div class="x description-preview"><p>Light &amp; <b>fast</b></p><p>More</p></div>',
            ("Light & fast", None),
        ),
        ('<div class="description-preview"></div><p>Outside</p>', (None, None)),
        (
            '<section><div class="description-preview"><p>Open</section>after',
            ("Open", None),
        ),
        (
            '<div class="description-preview"><p>a</span>b<script>c</script></p></div>',
            ("ab", None),
        ),
        ('<div class="description-preview-wide"><p>No</p></div>', (None, None)),
        ('<p class="d-sm-ib pl4-sm">4.9&nbsp;Stars</p>', (None, "4.9")),
        ('<p class="pl4-sm d-sm-ib">4.9 Stars</p>', (None, None)),
        ('<p class="d-sm-ib pl4-sm"></p>', (None, None)),
        ("<p>filler</p>" * 20_000 + '<p class="d-sm-ib pl4-sm">5</p>', (None, "5")),
    ],
    ids=range(9),
)
def test_parse_product_page(html, expected):
    assert parse_product_page(html) == expected


# Intentionally malformed markup.
MALFORMED_MARKUP = ["<![ endif]-->", "<![]>", "<![ CDATA[x]]>", "<![foo[x]]>"]
HUGE_ENTITY = "&#" + "9" * 5000 + ";"


@pytest.mark.parametrize("broken", [*MALFORMED_MARKUP, HUGE_ENTITY], ids=range(5))
def test_parse_product_page_preserves_content_around_malformed_markup(broken):
    description = '<div class="description-preview"><p>Li{}ght</p></div>'
    rating = '<p class="d-sm-ib pl4-sm">4.5</p>'
    assert parse_product_page(
        broken + description.format("") + broken + rating + broken
    ) == ("Light", "4.5")
    assert parse_product_page(description.format(broken)) == (
        "Li\ufffdght" if broken == HUGE_ENTITY else "Light",
        None,
    )


@hypothesis_settings(max_examples=1000, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [*MALFORMED_MARKUP, HUGE_ENTITY, *"<![]>-&#;/?='\" xp", "<![", "<p "]
        ),
        max_size=15,
    ).map("".join)
)
def test_parse_product_page_does_not_raise_on_arbitrary_markup(html):
    assert parse_product_page(html) == (None, None)


MARKUP = [
    "<div>",
    "</div>",
    "<p>",
    "</p>",
    "<b>",
    "</b>",
    "<br>",
    "<p/>",
    "<!-- <p> -->",
    "<style><p></style>",
    "4 ",
    "x",
    "&lt;",
    '<div class="description-preview">',
    '<p class="d-sm-ib pl4-sm">',
]


@hypothesis_settings(max_examples=1500, deadline=None, database=None)
@given(st.lists(st.sampled_from(MARKUP), min_size=4, max_size=20).map("".join))
def test_parse_product_page_matches_full_tree_search(html):
    assert parse_product_page(html) == brute_force.extract_page_details(html)

"""Pure Python reference implementations of queries that SQL cannot express, written for clarity rather than speed."""

import ast
import csv
import io
import json
import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction
from html.parser import HTMLParser
from xml.etree.ElementTree import Element, SubElement

from tillhouse.schemas import CATALOG_FIELDS, MONEY_TYPE
from tillhouse.sources.csv_format import NA_VALUES, CsvLayout


def first_row_per_key(rows: Iterable[dict], key: Callable[[dict], object]) -> dict:
    """Return the first row for each key, ordered by source file and row number."""
    first_rows = {}
    for row in sorted(rows, key=lambda row: (row["source_file"], row["row_num"])):
        first_rows.setdefault(key(row), row)
    return first_rows


def money(number: str | int | Decimal) -> Decimal:
    rounded = Decimal(number).quantize(Decimal("0.01"), ROUND_HALF_UP)
    if abs(rounded) >= 10**16:
        raise ValueError(number)
    return rounded


def _cast_value(text: str, data_type: str):
    if text in NA_VALUES:
        return None
    if data_type == "boolean":
        return {"True": True, "False": False}[text]
    if data_type == "int" and abs(int(text)) >= 2**31:
        raise ValueError(text)
    return {"string": str, "int": int, "bigint": int, MONEY_TYPE: money}[data_type](
        text
    )


def parse_csv_records(
    files: Iterable[dict], layout: CsvLayout
) -> tuple[list[tuple], list[str]]:
    """Parse a layout's CSV files, returning the valid records and the file path of each malformed record."""
    valid_records, malformed_paths = [], []
    for file in files:
        path = file["file_path"]
        if not (path.startswith(layout.folder) and path.endswith(".csv")):
            continue
        for record in list(
            filter(None, csv.reader(io.StringIO(file["body"], newline="")))
        )[1:]:
            try:
                index, *values = (
                    _cast_value(text, field.type)
                    for text, field in zip(record, layout.fields, strict=True)
                )
                valid_records.append((path, int(index), *values))
            except (ValueError, KeyError, TypeError, ArithmeticError):
                malformed_paths.append(path)
    return valid_records, malformed_paths


def parse_channels(text: str | None) -> list[str]:
    try:
        value = ast.literal_eval(text or "")
    except (SyntaxError, ValueError):
        return []
    return (
        value
        if isinstance(value, list) and all(isinstance(item, str) for item in value)
        else []
    )


def collect_warehouse_keys(catalog: list[dict], tickets: list[dict]) -> dict[str, set]:
    """Return the natural keys that a load would use for each warehouse table."""

    def is_valid_length(text: str | None, max_length: int = 50) -> bool:
        return text is not None and len(re.sub("['\"]", "", text)) <= max_length

    pairs = {
        (channel, row["cloud_prod_id"])
        for row in catalog
        for channel in parse_channels(row["channel"])
    }
    dates = (row["sale_date"].split("-")[-3:] for row in tickets)
    return {
        "currency_dim": {
            row["currency"] for row in catalog if is_valid_length(row["currency"], 3)
        },
        "product_type_dim": {
            row["product_type"]
            for row in catalog
            if is_valid_length(row["product_type"])
        },
        "channel_dim": {channel for channel, _ in pairs if is_valid_length(channel)},
        "label_dim": {row["label"] for row in catalog if is_valid_length(row["label"])},
        "category_dim": {
            row["category"] + row["product_type"]
            for row in catalog
            if is_valid_length(row["category"])
        },
        "product_dim": {row["cloud_prod_id"] for row in catalog},
        "product_channel_dim": pairs,
        "color_dim": {row["uid"][-36:] for row in catalog},
        "date_dim": {
            "".join(date)
            for date in dates
            if re.fullmatch(r"([0-9]{1,4}-){3}", "-".join(date) + "-")
        },
        "sales_fact": {
            (row["ticket_id"], row["sale_date"])
            for row in tickets
            if row["amount"] is not None
        },
    }


class _HtmlTreeBuilder(HTMLParser):
    """Parse an HTML document into a complete element tree."""

    def __init__(self, html: str):
        super().__init__()
        self.path = [Element("#document")]
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        element = SubElement(
            self.path[-1], tag, {name: value or "" for name, value in attrs}
        )
        if tag not in ("br", "hr", "img", "input", "link", "meta", "source"):
            self.path.append(element)

    def handle_endtag(self, tag):
        depths = [
            depth for depth, element in enumerate(self.path) if element.tag == tag
        ]
        if depths:
            del self.path[depths[-1] :]

    def handle_data(self, data):
        if self.path[-1].tag not in ("script", "style"):
            SubElement(self.path[-1], "#text").text = data


def extract_page_details(html: str) -> tuple[str | None, str | None]:
    """Extract a product page's description and the first word of its rating."""
    document = _HtmlTreeBuilder(html).path[0]
    previews = [
        div
        for div in document.iter("div")
        if "description-preview" in div.get("class", "").split()
    ]
    paragraphs = list(previews[0].iter("p")) if previews else []
    ratings = [
        p
        for p in document.iter("p")
        if p.get("class", "").split() == ["d-sm-ib", "pl4-sm"]
    ]
    words = "".join(ratings[0].itertext()).split() if ratings else []
    return "".join(paragraphs[0].itertext()) if paragraphs else None, (
        words[0] if words else None
    )


def page_details(pages: Iterable[dict]) -> dict[str, tuple]:
    """Map each URL to the description, rating text and numeric rating from its latest fetch with non-null HTML."""
    details = {}
    for page in sorted(pages, key=lambda page: page["fetched_at"]):
        if page["html"] is not None:
            description, rating_text = extract_page_details(page["html"])
            is_number = (
                re.fullmatch(r"[0-9]+(\.[0-9]+)?", rating_text or "")
                and Decimal(rating_text) < 10**16
            )
            details[page["url"]] = (
                description,
                rating_text,
                money(rating_text) if is_number else None,
            )
    return details


def _get_nested_value(value, path: str):
    for name in path.split("."):
        value = value.get(name) if isinstance(value, dict) else None
    return value


def _iter_search_term_items(bodies: dict[int, str | None]) -> Iterator[dict]:
    for page_no in range(200):
        try:
            items = _get_nested_value(
                json.loads(bodies.get(page_no) or "", parse_float=Decimal),
                "data.products.products",
            )
        except json.JSONDecodeError:
            continue
        if items is None:
            return
        yield from (
            item
            for item in items
            if _get_nested_value(item, "productType") == "FOOTWEAR"
        )


def _build_catalog_row(
    category: str, item: dict, color_num: int, colorway: dict | None, details: dict
) -> dict:
    row = {
        f.name: _get_nested_value(
            {"item": item, "colorway": colorway}, f.feed_field or ""
        )
        for f in CATALOG_FIELDS
    }
    ids = row["cloud_prod_id"], row["color_id"]
    url = item.get("url") and item["url"].replace(
        "{countryLang}", "https://shop.example"
    )
    description, _, rating = details.get(url, (None, None, None))
    return row | {
        "uid": None if None in ids else "".join(ids),
        "short_id": row["product_id"] and row["product_id"][-12:],
        "color_num": color_num,
        "category": category,
        "prod_url": url,
        "short_description": description,
        "rating": rating,
    }


def crawl_catalog(
    feed_pages: list[dict], product_pages: list[dict], search_terms: list[dict]
) -> list[tuple]:
    """Replay each crawl sequentially, keeping the first occurrence of each colourway per crawl."""
    details = page_details(product_pages)
    rows_by_key = {}
    for crawl_id in sorted({page["crawl_id"] for page in feed_pages}):
        pages = [page for page in feed_pages if page["crawl_id"] == crawl_id]
        crawl_timestamp = (
            min(page["fetched_at"] for page in pages).strftime("%d%b%Y_%H%M").upper()
        )
        for term in sorted(search_terms, key=lambda term: term["priority"]):
            bodies = {
                page["page_no"]: page["body"]
                for page in pages
                if page["category"] == term["category"]
            }
            for item in _iter_search_term_items(bodies):
                for color_num, colorway in enumerate(item.get("colorways") or [], 1):
                    row = _build_catalog_row(
                        term["category"], item, color_num, colorway, details
                    )
                    if row["uid"] is not None:
                        rows_by_key.setdefault(
                            (crawl_id, row["uid"]),
                            (crawl_id, crawl_timestamp, *row.values()),
                        )
    return list(rows_by_key.values())


def compute_price_tiers(catalog: list[dict], iterations: int = 20) -> list[tuple]:
    """Cluster each currency's prices into tiers with k-means (Lloyd's algorithm), using exact fractions."""
    prices_by_currency, tiers = defaultdict(list), []
    for row in first_row_per_key(catalog, lambda row: row["uid"][-36:]).values():
        if row["currency"] is not None and row["color_current_price"] is not None:
            prices_by_currency[row["currency"]].append(row["color_current_price"])
    for currency, prices in prices_by_currency.items():
        prices.sort()
        centroids = {
            Fraction(prices[math.ceil(Fraction(decile * len(prices), 10)) - 1])
            for decile in (1, 3, 5, 7, 9)
        }
        for _ in range(iterations):
            clusters = defaultdict(list)
            for price in prices:
                clusters[
                    min(
                        (abs(centroid - Fraction(price)), centroid)
                        for centroid in centroids
                    )[1]
                ].append(price)
            centroids = {
                Fraction(sum(cluster)) / len(cluster) for cluster in clusters.values()
            }
        for tier, cluster in enumerate(clusters.values(), 1):
            tiers.append(
                (
                    currency,
                    tier,
                    len(cluster),
                    cluster[0],
                    cluster[-1],
                    float(sum(cluster) / len(cluster)),
                )
            )
    return tiers

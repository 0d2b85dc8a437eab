"""The two pieces of text that the catalog takes from a product's HTML page.

Where an unclosed element ends depends on the elements open around it, which no built-in function can
follow. This is the one place where the warehouse jobs run Python on executors.
"""

import re
import sys
from collections.abc import Sequence
from contextlib import suppress
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

# One class of the <div> around the description, and all classes of the <p> that holds the rating.
DESCRIPTION_CLASS = "description-preview"
RATING_CLASSES = ("d-sm-ib", "pl4-sm")

# HTML elements that never have content or an end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Eight digits already exceed every code point, and Python refuses to read a number of thousands.
_LONG_NUMERIC_ENTITY = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# Send this module's code along with each task, so that executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _StopParsing(Exception):
    """Both elements have been read to their ends, so the rest of the page cannot change the result."""


class _ProductPageParser(HTMLParser):
    """Follows the open elements and gathers the text of the first description and the first rating."""

    def __init__(self, description_class: str, rating_classes: Sequence[str]):
        super().__init__()
        self.description_class = description_class
        self.rating_classes = list(rating_classes)
        self.open_tags: list[str] = []
        self.depths: dict[str, int] = {}
        self.texts: dict[str, list[str]] = {}

    def parse_html_declaration(self, i):
        """Read a marked section that the parser rejects, such as ``<![ endif]-->``, as a comment up to ``>``."""
        try:
            return super().parse_html_declaration(i)
        except AssertionError:
            return self.parse_bogus_comment(i)

    def handle_starttag(self, tag, attrs):
        if tag in ("div", "p"):
            classes = (dict(attrs).get("class") or "").split()
            if tag == "div" and self.description_class in classes:
                self._enter("preview")
            if tag == "p" and "preview" in self.depths:
                self._enter("description")
            if tag == "p" and classes == self.rating_classes:
                self._enter("rating")
        if tag not in _VOID_TAGS:
            self.open_tags.append(tag)

    def _enter(self, part: str) -> None:
        if part not in self.texts:
            self.texts[part] = []
            self.depths[part] = len(self.open_tags)

    def handle_endtag(self, tag):
        if tag not in self.open_tags:
            return
        while self.open_tags.pop() != tag:
            pass
        if self.depths:
            self.depths = {
                part: depth
                for part, depth in self.depths.items()
                if depth < len(self.open_tags)
            }
            if not self.depths and "preview" in self.texts and "rating" in self.texts:
                raise _StopParsing

    def handle_data(self, data):
        if self.depths and self.open_tags[-1] not in ("script", "style"):
            for part in self.depths:
                self.texts[part].append(data)


def parse_product_page(
    html: str,
    description_class: str = DESCRIPTION_CLASS,
    rating_classes: Sequence[str] = RATING_CLASSES,
) -> tuple[str | None, str | None]:
    """A page's description and the first word of its rating, each ``None`` if the page has none."""
    reader = _ProductPageParser(description_class, rating_classes)
    with suppress(_StopParsing):
        reader.feed(_LONG_NUMERIC_ENTITY.sub(r"&#\1", html))
        reader.close()
    texts = {part: "".join(pieces) for part, pieces in reader.texts.items()}
    return texts.get("description"), next(iter(texts.get("rating", "").split()), None)


def extract_page_details(
    html: Column | str,
    description_class: str = DESCRIPTION_CLASS,
    rating_classes: Sequence[str] = RATING_CLASSES,
) -> Column:
    """:func:`read_page` over a column, as a struct of ``short_description`` and ``rating_text``."""

    @pandas_udf("short_description string, rating_text string")
    def read_pages(pages: pd.Series) -> pd.DataFrame:
        found = [
            parse_product_page(page, description_class, rating_classes)
            for page in pages.fillna("")
        ]
        return pd.DataFrame(found, columns=["short_description", "rating_text"])

    return read_pages(html)

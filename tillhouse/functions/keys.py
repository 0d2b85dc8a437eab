"""Identifiers and surrogate keys. Warehouse keys are hashes of natural keys, so loads need no key lookups."""

from itertools import accumulate
from uuid import UUID

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    day,
    expr,
    left,
    lit,
    lower,
    md5,
    month,
    replace,
    right,
    substring,
    when,
    year,
)

from tillhouse.functions import ColumnOrName
from tillhouse.functions.dates import extract_date_suffix
from tillhouse.functions.text import full_match
from tillhouse.schemas import KEY_TYPE

# Lengths of a product or colour id, a short item id, and a ticket's daily sequence number.
ID_LENGTH = 36
SHORT_ID_LENGTH = 12
TICKET_NUMBER_DIGITS = 7


def hash_key(text: ColumnOrName) -> Column:
    """Return the first 20 hex digits of the MD5 of ``text`` as an unsigned integer, or null for null input.

    80 bits overflow both bigint and ``conv``, so two 40-bit halves are combined as a decimal.
    """
    digest = md5(text)
    high, low = (
        conv(substring(digest, start, 10), 16, 10).cast("bigint") for start in (1, 11)
    )
    return (high.cast("decimal(13,0)") * 2**40 + low).cast(KEY_TYPE)


def composite_key(*cols: ColumnOrName) -> Column:
    """Hash the concatenated columns into a key. Return null if any of them is null."""
    return hash_key(concat(*cols))


def date_key(text: ColumnOrName, separator: str = "-") -> Column:
    """Hash a date's digits verbatim, so ``2023-7-4`` and ``2023-07-04`` get different keys. Return null if malformed."""
    return hash_key(replace(extract_date_suffix(text, separator), lit(separator)))


def variant_uid(product_id: ColumnOrName, color_id: ColumnOrName) -> Column:
    """Build a colourway's uid by concatenating its product id and colour id."""
    return concat(product_id, color_id)


def _uuid_group_lengths(uuids: int) -> list[int]:
    """Return the lengths of the dash-separated hex groups in the given number of concatenated UUIDs."""
    return [len(group) for group in (str(UUID(int=0)) * uuids).split("-")]


def pack_id(id_col: str, uuids: int) -> Column:
    """Pack an id into a struct: as ``bytes`` (16 per UUID) if it is ``uuids`` lower-case UUIDs, otherwise as ``text``."""
    is_canonical = full_match(
        id_col,
        "-".join(f"[0-9a-f]{{{length}}}" for length in _uuid_group_lengths(uuids)),
    )
    as_bytes = expr(
        f"struct(unhex(replace({id_col}, '-')) AS bytes, string(NULL) AS text)"
    )
    return when(is_canonical, as_bytes).otherwise(
        expr(f"struct(binary(NULL) AS bytes, {id_col} AS text)")
    )


def unpack_id(packed_col: str, uuids: int) -> Column:
    """Restore the exact original id from the output of :func:`pack_id`."""
    hex_digits = lower(F.hex(f"{packed_col}.bytes")).cast("binary")
    lengths = _uuid_group_lengths(uuids)
    groups = (
        substring(hex_digits, start, length)
        for start, length in zip(accumulate(lengths, initial=1), lengths)
    )
    parts = [part for group in groups for part in (lit(b"-"), group)]
    return coalesce(concat(*parts[1:]).cast("string"), col(f"{packed_col}.text"))


def extract_color_id(uid_col: str) -> Column:
    """Extract the colour id, the last 36 characters of a uid. A shorter uid is returned unchanged.

    ``right`` scans the whole string twice, which is noticeably slow on the sales table. Ids are nearly always ASCII,
    so the fast path takes the last 36 bytes instead.
    """
    suffix_bytes = f"substring(binary({uid_col}), -{ID_LENGTH})"
    is_ascii = (
        f"{suffix_bytes} < X'80' AND length(string({suffix_bytes})) = {ID_LENGTH}"
    )
    return expr(
        f"if({is_ascii}, string({suffix_bytes}), right({uid_col}, {ID_LENGTH}))"
    )


def extract_product_id(uid: ColumnOrName) -> Column:
    """Extract the product id from the start of a uid."""
    return left(uid, lit(ID_LENGTH))


def short_id(item_id: ColumnOrName) -> Column:
    """Return the short form of an item id: its last 12 characters."""
    return right(item_id, lit(SHORT_ID_LENGTH))


def ticket_id(date: ColumnOrName, ticket_number: Column) -> Column:
    """Build a ticket id from the date as ``yyyyMMdd`` and ``ticket_number``, zero-padded to at least seven digits."""
    date_prefix = (year(date) * 10_000 + month(date) * 100 + day(date)).cast("bigint")
    padding_limit = 10**TICKET_NUMBER_DIGITS
    unpadded_id = concat(date_prefix.cast("string"), ticket_number.cast("string")).cast(
        "bigint"
    )
    return when(
        ticket_number < padding_limit, date_prefix * padding_limit + ticket_number
    ).otherwise(unpadded_id)

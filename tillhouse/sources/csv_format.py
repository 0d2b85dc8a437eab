"""The CSV dialect of catalog and sales files, and conversion between string fields and typed rows.

Each file has a header and an unnamed leading index column. Quotes inside a quoted field are escaped by doubling,
booleans are ``True`` and ``False``, and backslashes and leading or trailing whitespace are preserved.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillhouse.schemas import CATALOG_FIELDS, SALES_FIELDS, Field

# Strings treated as null. These are the pandas defaults, since upstream producers use pandas.
NA_VALUES = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

DIALECT = {
    "escape": '"',
    # If unset, this defaults to the NUL character, which the parser would then drop from quoted text.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# The column where Spark's CSV parser stores the raw text of a record with the wrong number of fields.
CORRUPT_RECORD_COLUMN = "misshapen"

_INDEX_FIELD = Field("row_num", "bigint", "")
_NA_VALUES_SQL = ", ".join(f"'{na_value}'" for na_value in NA_VALUES)


@dataclass(frozen=True)
class CsvLayout:
    """The file layout of a CSV dataset.

    Attributes:
        kind: the dataset's directory name in the data lake.
        table: the input table that holds its parsed rows.
        fields: its columns in file order, starting with the index.
        required: the columns a record must have to be loaded.
        multi_line: whether fields may contain line breaks. If not, files can be split across tasks.
    """

    kind: str
    table: str
    fields: tuple[Field, ...]
    required: tuple[str, ...]
    multi_line: bool

    @property
    def folder(self) -> str:
        return f"data/{self.kind}/"

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]


CATALOG_CSV = CsvLayout(
    kind="products",
    table="catalog_rows",
    fields=(_INDEX_FIELD, *CATALOG_FIELDS),
    required=(
        "uid",
        "cloud_prod_id",
        "product_id",
        "short_id",
        "category",
        "product_type",
    ),
    multi_line=True,
)
SALES_CSV = CsvLayout(
    kind="sales",
    table="ticket_rows",
    fields=(_INDEX_FIELD, *SALES_FIELDS),
    required=("ticket_id", "uid", "sale_date"),
    multi_line=False,
)


def _parse(field: Field, source_column: str) -> str:
    if field.type == "string":
        return f"if({source_column} IN ({_NA_VALUES_SQL}), NULL, {source_column})"
    if field.type == "boolean":
        return f"CASE {source_column} WHEN 'True' THEN true WHEN 'False' THEN false END"
    return f"try_cast({source_column} AS {field.type})"


def normalize_missing(df: DataFrame, layout: CsvLayout) -> DataFrame:
    """Replace ``NA_VALUES`` with null in the layout's string columns."""
    string_exprs = {
        field.name: _parse(field, field.name)
        for field in layout.fields
        if field.type == "string"
    }
    return df.selectExpr(
        *(f"{string_exprs.get(name, name)} AS {name}" for name in df.columns)
    )


def cast_and_validate_records(raw_records: DataFrame, layout: CsvLayout) -> DataFrame:
    """Cast the strings in the ``fields`` struct column to the layout's types and report validation errors.

    Returns the other columns of ``raw_records``, the layout's columns, the validation error in ``problem`` and
    the original content in ``record``. The last two are null for valid records.
    """
    passthrough_columns = [name for name in raw_records.columns if name != "fields"]
    type_error_clauses = " ".join(
        f"WHEN {name} IS NULL AND fields.{name} NOT IN ({_NA_VALUES_SQL}) THEN '{name} is not of type {data_type}'"
        for name, data_type, *_ in layout.fields
        if data_type != "string"
    )
    problem_expr = f"""
        CASE WHEN fields.{CORRUPT_RECORD_COLUMN} IS NOT NULL THEN 'expected {len(layout.fields)} fields'
             {type_error_clauses}
             WHEN row_num IS NULL THEN 'row_num is missing'
        END AS problem"""
    record_expr = f"if(problem IS NULL, NULL, coalesce(fields.{CORRUPT_RECORD_COLUMN}, to_json(fields))) AS record"
    return (
        raw_records.selectExpr(
            "*",
            *(f"{_parse(f, 'fields.' + f.name)} AS {f.name}" for f in layout.fields),
        )
        .selectExpr("*", problem_expr)
        .selectExpr(*passthrough_columns, *layout.columns, "problem", record_expr)
    )


def format_booleans(df: DataFrame) -> DataFrame:
    """Format every boolean column as the string ``True`` or ``False``."""
    boolean_template = "CASE WHEN {0} THEN 'True' WHEN NOT {0} THEN 'False' END AS {0}"
    return df.selectExpr(
        *(
            boolean_template.format(name) if data_type == "boolean" else name
            for name, data_type in df.dtypes
        )
    )

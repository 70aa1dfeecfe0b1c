"""From the brokers' raw export rows to clean declared lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyport.functions.dates import parse_day_first
from tallyport.functions.numbers import is_number, to_number
from tallyport.functions.sql import case_when, literal
from tallyport.functions.text import empty_to_null, fill_blank, normalize_product
from tallyport.operators.fill import forward_fill
from tallyport.operators.frames import with_columns, project
from tallyport.operators.joins import skew_safe_join
from tallyport.plans.lookups import get_mapped_origins, map_origin
from tallyport.plans.period import Period
from tallyport.profiles import declared_country
from tallyport.schemas import EXPORT_COLUMNS, EXPORT_NUMERIC_TYPES, HEADER_COLUMNS

_STAGED_TEXT_FIELDS = (
    "product_no origin ship_ref airway_bill incoterm currency hts statistical_value_cu"
)
_STAGED_FIELDS = {*HEADER_COLUMNS, *_STAGED_TEXT_FIELDS.split(), *EXPORT_NUMERIC_TYPES}
STAGED_COLUMNS = (
    "row_id",
    "source_file",
    *(c for c in EXPORT_COLUMNS if c in _STAGED_FIELDS),
)

_UNAUDITED_COLUMNS = (
    "airway_bill",
    "statistical_value_cu",
    "logistics_charge",
    "vat_usd",
)
AUDITED_COLUMNS = tuple(
    column for column in STAGED_COLUMNS if column not in _UNAUDITED_COLUMNS
)


def fill_headers(
    declarations: DataFrame,
    columns: Sequence[str] = HEADER_COLUMNS,
    first_row: int | None = None,
) -> DataFrame:
    """Carry header values down each export file, leaving their text as it is."""
    return forward_fill(declarations, columns, "source_file", "row_id", first_row)


def build_filled_lines(
    declarations: DataFrame, *columns: str, first_row: int | None = None
) -> DataFrame:
    """The raw ``columns`` of the lines, with headers filled down and the country as its code."""
    lines = project(declarations, *dict.fromkeys(("row_id", "source_file", *columns)))
    filled = fill_headers(lines, [c for c in HEADER_COLUMNS if c in columns], first_row)
    return (
        with_columns(filled, country=declared_country("country"))
        if "country" in columns
        else filled
    )


def parse_values(lines: DataFrame) -> DataFrame:
    """Give the entry date and the numbers among the columns their types; faulty text is null."""
    parsed = {
        column: to_number(column, kind) for column, kind in EXPORT_NUMERIC_TYPES.items()
    }
    # As a generator, the parsing is not repeated in every filter on the date.
    parsed["entry_date"] = f"explode(array({parse_day_first('entry_date')}))"
    return project(
        lines, **{column: parsed.get(column, column) for column in lines.columns}
    )


def get_dated_lines(filled: DataFrame) -> DataFrame:
    """The filled lines that have a real entry date, with their values parsed."""
    return parse_values(filled).filter("entry_date IS NOT NULL")


def get_undated_lines(filled: DataFrame) -> DataFrame:
    """The filled lines that ``dated_lines`` rejects, as raw text and with the reason."""
    rejected = filled.filter(f"{parse_day_first('entry_date')} IS NULL")
    return with_columns(
        rejected, reason="if(entry_date IS NULL, 'missing', 'bad_date')"
    )


def clean_values(filled: DataFrame) -> DataFrame:
    """The lines with their values parsed, and product and tariff code normalised.

    A line without a product is kept under the product ``Blank``, so that it shows in the report.
    """
    cleaned = {
        "product_no": fill_blank(normalize_product("product_no")),
        "hts": empty_to_null("hts"),
    }
    return project(
        parse_values(filled), **{c: cleaned.get(c, c) for c in filled.columns}
    )


def clean_lines(filled: DataFrame) -> DataFrame:
    """The dated lines with clean values, still one row per ``row_id``."""
    return clean_values(filled).filter("entry_date IS NOT NULL")


def stage_declarations(
    filled: DataFrame, origin_map: DataFrame, period: Period
) -> DataFrame:
    """The clean lines with their origins mapped, marked by whether they lie in ``period``."""
    mapped = map_origin(clean_lines(filled), origin_map)
    return with_columns(mapped, in_period=period.covers("entry_date"))


def find_invalid_cells(declarations: DataFrame, origin_map: DataFrame) -> DataFrame:
    """One row per export cell that staging would reject or silently turn into a blank."""
    tests = {
        column: [(f"{column} IS NULL", "missing")]
        for column in (*HEADER_COLUMNS, "product_no")
    }
    tests["entry_date"].append((f"{parse_day_first('entry_date')} IS NULL", "bad_date"))
    tests["origin"] = [("origin IS NOT NULL AND mapped IS NULL", "unmapped")]
    for column, kind in EXPORT_NUMERIC_TYPES.items():
        tests[column] = [
            (f"NOT {is_number(column)}", "bad_number"),
            (f"{column} IS NOT NULL AND {to_number(column, kind)} IS NULL", "overflow"),
        ]

    def finding(column: str, problem: str) -> str:
        fields = f"{literal(column)} AS column_name, {literal(problem)} AS problem"
        return f"struct({fields}, {column} AS raw_value)"

    findings = ", ".join(
        case_when(*((test, finding(column, problem)) for test, problem in cases))
        for column, cases in tests.items()
    )
    origins = with_columns(get_mapped_origins(origin_map), mapped="true")
    lines = skew_safe_join(
        build_filled_lines(declarations, *tests), origins, ["origin"]
    )
    cells = project(lines, "row_id", "source_file", f"inline(array({findings}))")
    return cells.filter("problem IS NOT NULL")

"""Extract duty and VAT rates from tariff workbooks, resolving columns by header name."""

from pyspark.sql import DataFrame

from tallyport.functions.numbers import to_number
from tallyport.functions.sql import literal, present
from tallyport.operators.frames import project
from tallyport.profiles import CHILE, country_codes
from tallyport.schemas import RATE_TYPE
from tallyport.sources import workbooks
from tallyport.sources.workbooks import lacking_headers, under

SPECIAL_SHEET = "CL SPECIAL INSTRUCTION"
HEADER_ROW = 1
GENERAL_HEADERS = ("HTS", "DUTY", "VAT")
SPECIAL_HEADERS = ("HTS", "SHIP_REF", "DUTY", "VAT")

_IS_SPECIAL_SHEET = f"sheet = {literal(SPECIAL_SHEET)}"
_RATE_EXPRESSIONS = {
    "duty_rate": to_number(under("DUTY"), RATE_TYPE),
    "vat_rate": to_number(under("VAT"), RATE_TYPE),
}


def read_tariff_sheets(workbooks_df: DataFrame) -> DataFrame:
    """Decode the country sheets and the special instruction sheet of each workbook."""
    return workbooks.read_sheets(
        workbooks_df, [*country_codes(), SPECIAL_SHEET], HEADER_ROW
    )


def _filter_complete_rows(
    sheet_rows_df: DataFrame, required_headers: tuple[str, ...]
) -> DataFrame:
    return sheet_rows_df.filter(
        f"row_no > {HEADER_ROW} AND {present(*map(under, required_headers))}"
    )


def extract_general_rates(sheet_rows_df: DataFrame) -> DataFrame:
    """Extract rates from country sheets, dropping rows with a null in any named column, used or not."""
    null_flags = (
        "zip_with(header, cells, (name, cell) -> name IS NOT NULL AND cell IS NULL)"
    )
    complete_df = _filter_complete_rows(sheet_rows_df, GENERAL_HEADERS).filter(
        f"NOT ({_IS_SPECIAL_SHEET} OR array_max({null_flags}))"
    )
    return project(
        complete_df,
        "file_name",
        "modified_at",
        "sheet AS country",
        "row_no",
        hts=under("HTS"),
        **_RATE_EXPRESSIONS,
    )


def special_rates(sheet_rows_df: DataFrame) -> DataFrame:
    """Extract Chile's rates by tariff code and shipping reference from rows with all four values."""
    return project(
        _filter_complete_rows(sheet_rows_df, SPECIAL_HEADERS).filter(_IS_SPECIAL_SHEET),
        "file_name",
        "row_no",
        country=literal(CHILE.code),
        hts=under("HTS"),
        ship_ref=under("SHIP_REF"),
        **_RATE_EXPRESSIONS,
    )


def unusable_sheets(sheet_rows_df: DataFrame) -> DataFrame:
    """Return the files and sheets that rates cannot be extracted from, with the reason."""
    missing_special, missing_general = map(
        lacking_headers, (SPECIAL_HEADERS, GENERAL_HEADERS)
    )
    return workbooks.unusable_sheets(
        sheet_rows_df, f"if({_IS_SPECIAL_SHEET}, {missing_special}, {missing_general})"
    )

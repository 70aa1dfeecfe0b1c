"""Streaming validation of invoice lines and reconciliation of invoiced and declared amounts."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallyport.functions.numbers import to_number, total
from tallyport.functions.sql import any_of, case_when, literal, present
from tallyport.functions.verdicts import FORBIDDEN_TERMS
from tallyport.operators.fill import last_value
from tallyport.operators.frames import with_columns, project, union_by_name, summarize
from tallyport.operators.joins import skew_safe_join
from tallyport.plans.declarations import build_filled_lines
from tallyport.plans.lookups import clean_tariffs
from tallyport.plans.pairs import INVOICE_KEY, LINE_KEY
from tallyport.profiles import WITHIN_TEN, in_countries, tariff_code
from tallyport.storage.scratch import materialize
from tallyport.storage.store import Revision, Store
from tallyport.streaming import sink

BALANCE_INPUT_COLUMNS = ("row_id", *INVOICE_KEY, "line_amount")

_AMOUNT_COLUMNS = ("line_amount", "unit_price", "invoice_total")
_FAULT_CONDITIONS = {
    "ddp": f"incoterm = {literal(FORBIDDEN_TERMS)}",
    "zero_amount": any_of(f"{column} = 0" for column in _AMOUNT_COLUMNS),
    "no_amount": f"NOT {present(*_AMOUNT_COLUMNS)}",
    "no_origin": "coalesce(origin, '') = ''",
    "no_hts": "coalesce(hts, '') = ''",
    "no_tariff": "hts != '' AND listed IS NULL",
}


def find_invoice_faults(invoices: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Return one row per invoice line and fault that would exclude it from the broker's report."""
    tariff_codes_df = project(
        clean_tariffs(tariffs), "country", code="hts", listed="true"
    ).distinct()
    lines_df = with_columns(invoices.filter(in_countries()), code=tariff_code("hts"))
    faults_sql = ", ".join(
        case_when((condition, literal(name)))
        for name, condition in _FAULT_CONDITIONS.items()
    )
    joined_df = skew_safe_join(lines_df, tariff_codes_df, ["country", "code"])
    exploded_df = project(
        joined_df, "row_id", f"explode(array({faults_sql})) AS fault", *LINE_KEY
    )
    return exploded_df.filter(present("fault"))


def start_invoice_validation(
    invoices: DataFrame, tariffs: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Start a query that validates invoice lines and appends failures to the ``faults`` table."""

    def append_faults(faults_df: DataFrame, revision: Revision) -> None:
        revision.append("faults", faults_df)

    return sink.start(
        find_invoice_faults(invoices, tariffs), store, append_faults, every
    )


def start_invoice_balance(
    declarations: DataFrame, invoices: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Start a query that aggregates both streams into a running balance per invoice.

    Read the result with ``get_invoice_balances``.

    A file's declaration rows must arrive in order, but may be split across batches at any point.
    Each file's last header values are stored with the balances and seed the next batch's forward
    fill. Keeping them in Spark's keyed state would send all of a file's rows through one task.
    """
    declared_df = project(
        declarations,
        "row_id",
        "source_file",
        *INVOICE_KEY,
        line_amount=to_number("line_amount"),
    )
    lines_df = with_columns(
        union_by_name(declared_df, project(invoices, *INVOICE_KEY, "line_amount")),
        is_line="true",
    )

    def update_balances(batch_df: DataFrame, revision: Revision) -> None:
        batch_df = materialize(batch_df)
        declaration_rows_df = batch_df.filter(present("source_file"))
        if "open_files" in store:
            files_df = project(declaration_rows_df, "source_file").distinct()
            declaration_rows_df = union_by_name(
                declaration_rows_df,
                skew_safe_join(
                    store.read("open_files"), files_df, ["source_file"], "semi"
                ),
            )
        last_header_exprs = {
            column: last_value(column, "row_id") for column in INVOICE_KEY
        }
        revision.merge(
            "open_files",
            summarize(
                declaration_rows_df,
                ["source_file"],
                row_id="max(row_id)",
                **last_header_exprs,
            ),
            ["source_file"],
        )

        filled_df = build_filled_lines(
            declaration_rows_df, *INVOICE_KEY, "line_amount", "is_line"
        ).filter("is_line")
        invoiced_df = batch_df.filter("source_file IS NULL")
        increments_df = union_by_name(
            project(
                filled_df,
                *INVOICE_KEY,
                declared_lines="1L",
                declared_amount="line_amount",
            ),
            project(
                invoiced_df,
                *INVOICE_KEY,
                invoiced_lines="1L",
                invoiced_amount="line_amount",
            ),
        )
        revision.accumulate(
            "balances",
            increments_df.filter(present(*INVOICE_KEY)),
            INVOICE_KEY,
            declared_lines=total("declared_lines", "bigint"),
            invoiced_lines=total("invoiced_lines", "bigint"),
            declared_amount=total("declared_amount"),
            invoiced_amount=total("invoiced_amount"),
        )

    return sink.start(lines_df, store, update_balances, every)


def get_invoice_balances(store: Store) -> DataFrame:
    """Return each invoice's running declared and invoiced totals with a reconciliation status."""
    status = case_when(
        ("invoiced_lines = 0", "'not_invoiced'"),
        ("declared_lines = 0", "'not_declared'"),
        (WITHIN_TEN.accepts("declared_amount", "invoiced_amount"), "'balanced'"),
        otherwise="'different'",
    )
    return with_columns(store.read("balances"), status=status)

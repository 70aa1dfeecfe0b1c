"""Diagnose mismatches between declared and invoiced lines, and suggest likely matches."""

from pyspark.sql import DataFrame

from tallyport.functions.numbers import to_integer_quantity
from tallyport.functions.sql import case_when, present
from tallyport.functions.text import fill_blank, normalize_product
from tallyport.operators.components import lowest_connected
from tallyport.operators.frames import with_columns, project, union_by_name, summarize
from tallyport.operators.fuzzy import fuzzy_join
from tallyport.operators.joins import skew_safe_join
from tallyport.operators.nearest import pair_by_nearest
from tallyport.plans.pairs import INVOICE_KEY, LINE_KEY
from tallyport.profiles import WITHIN_TEN
from tallyport.schemas import MONEY_SUM_TYPE
from tallyport.storage.scratch import materialize


def _union_sides(declared: DataFrame, invoiced: DataFrame, *columns: str) -> DataFrame:
    return union_by_name(
        project(declared, *columns, is_declared="true"),
        project(invoiced, *columns, is_declared="false"),
    )


def _count_lines_per_key(lines: DataFrame) -> DataFrame:
    return summarize(
        lines.filter(present(*LINE_KEY)),
        LINE_KEY,
        declared_lines="count_if(is_declared)",
        invoiced_lines="count_if(NOT is_declared)",
    )


def _filter_shared_keys(lines: DataFrame, keys: list[str]) -> DataFrame:
    key_flags = summarize(lines, keys, shared="min(is_declared) != max(is_declared)")
    return key_flags.filter("shared")


def find_unmatched_lines(declared: DataFrame, invoiced: DataFrame) -> DataFrame:
    """Return cleaned lines whose join key has no match on the other side, with the reason."""
    lines = materialize(
        _union_sides(declared, invoiced, "row_id", *LINE_KEY, "line_amount")
    )
    unmatched = skew_safe_join(
        lines, _filter_shared_keys(lines, LINE_KEY), LINE_KEY, "anti"
    )
    return project(
        skew_safe_join(unmatched, _filter_shared_keys(lines, INVOICE_KEY), INVOICE_KEY),
        "if(is_declared, 'declared', 'invoiced') AS side",
        "row_id",
        *LINE_KEY,
        "line_amount",
        reason=case_when(
            (f"NOT {present(*LINE_KEY)}", "'null_key'"),
            ("shared", "'no_product'"),
            otherwise="'no_invoice'",
        ),
    )


def find_duplicate_keys(declarations: DataFrame, invoices: DataFrame) -> DataFrame:
    """Return keys duplicated in either side's raw lines, where positional pairing may be wrong."""
    declared = with_columns(declarations, product_no=fill_blank("product_no"))
    lines = with_columns(
        _union_sides(declared, invoices, *LINE_KEY),
        product_no=normalize_product("product_no"),
    )
    duplicates = _count_lines_per_key(lines).filter(
        "declared_lines > 1 OR invoiced_lines > 1"
    )
    return with_columns(duplicates, balanced="declared_lines = invoiced_lines")


def find_regrouped_lines(declared: DataFrame, invoiced: DataFrame) -> DataFrame:
    """Return keys whose cleaned lines a broker split or merged without changing their totals.

    Positional pairing reports these lines as mismatches even though nothing was misdeclared.
    """
    lines = union_by_name(
        project(
            declared,
            *LINE_KEY,
            "line_amount",
            units=to_integer_quantity("quantity"),
            sign="1",
        ),
        project(invoiced, *LINE_KEY, "line_amount", units="quantity", sign="-1"),
    )
    key_totals = summarize(
        lines.filter(present(*LINE_KEY)),
        LINE_KEY,
        declared_lines="count_if(sign > 0)",
        invoiced_lines="count_if(sign < 0)",
        quantity="sum(if(sign < 0, units, NULL))",
        amount_gap="sum(if(sign > 0, line_amount, -line_amount))",
        same_units=f"every({present('units', 'line_amount')}) AND sum(sign * units) = 0",
    )
    is_regrouped = (
        "declared_lines != invoiced_lines AND least(declared_lines, invoiced_lines) > 0"
    )
    same_amount = WITHIN_TEN.accepts("amount_gap", "0")
    return key_totals.filter(f"{is_regrouped} AND same_units AND {same_amount}").drop(
        "same_units"
    )


def suggest_products(
    declarations: DataFrame, invoices: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Fuzzy-match each declared-only product to the closest invoiced-only one on its invoice."""
    lines = with_columns(
        _union_sides(declarations, invoices, *LINE_KEY),
        product_no=normalize_product("product_no"),
    )
    unmatched = materialize(
        _count_lines_per_key(lines).filter("declared_lines = 0 OR invoiced_lines = 0")
    )
    candidates = fuzzy_join(
        project(
            unmatched.filter("declared_lines > 0"),
            *INVOICE_KEY,
            declared_product="product_no",
        ),
        project(
            unmatched.filter("invoiced_lines > 0"),
            *INVOICE_KEY,
            invoiced_product="product_no",
        ),
        INVOICE_KEY,
        "upper(declared_product)",
        "upper(invoiced_product)",
        max_edits,
    )
    group_keys = [*INVOICE_KEY, "declared_product"]
    best_matches = summarize(
        candidates, group_keys, best="min(struct(distance, invoiced_product))"
    )
    return project(best_matches, *group_keys, "best.invoiced_product", "best.distance")


def find_overdeclared_quantities(declared: DataFrame, invoiced: DataFrame) -> DataFrame:
    """Return keys declared in a greater quantity than invoiced; duty may have been paid twice."""
    lines = union_by_name(
        project(
            declared,
            *LINE_KEY,
            "entry_no",
            "source_file",
            declared=to_integer_quantity("quantity"),
        ),
        project(invoiced, *LINE_KEY, invoiced="quantity"),
    )
    filing_totals = materialize(
        summarize(
            lines.filter(present(*LINE_KEY)),
            [*LINE_KEY, "entry_no", "source_file"],
            declared="sum(declared)",
            invoiced="sum(invoiced)",
        )
    )
    quantity_aggs = {
        "declared_quantity": "sum(declared)",
        "invoiced_quantity": "sum(invoiced)",
        "excess": "sum(declared) - sum(invoiced)",
    }
    overdeclared = summarize(
        filing_totals, LINE_KEY, excess=quantity_aggs["excess"]
    ).filter("excess > 0")
    return summarize(
        skew_safe_join(filing_totals, overdeclared, LINE_KEY, "semi"),
        LINE_KEY,
        **quantity_aggs,
        entry_count="count(DISTINCT entry_no)",
        file_count="count(DISTINCT source_file)",
    )


def pair_by_closest_amount(declared: DataFrame, invoiced: DataFrame) -> DataFrame:
    """Pair the cleaned lines within each key greedily, smallest amount difference first.

    This separates real discrepancies from artifacts of positional pairing.
    """
    lines = _union_sides(declared, invoiced, "row_id", *LINE_KEY, "line_amount")
    points = project(
        lines.filter(present(*LINE_KEY, "line_amount")),
        *LINE_KEY,
        is_left="is_declared",
        id="row_id",
        value="bigint(line_amount * 10000)",
    )
    return project(
        pair_by_nearest(materialize(points), LINE_KEY),
        "left_id AS declared_row_id",
        "right_id AS invoice_row_id",
        *LINE_KEY,
        pick_no="int(pick_no)",
        gap=f"cast(gap * 0.0001 AS {MONEY_SUM_TYPE})",
    )


def cluster_documents(declarations: DataFrame, invoices: DataFrame) -> DataFrame:
    """Cluster invoices into connected components linked by shared entries or deliveries."""
    document_refs = union_by_name(
        project(declarations, *INVOICE_KEY, is_entry="true", document="entry_no"),
        project(invoices, *INVOICE_KEY, is_entry="false", document="delivery_id"),
    )
    document_refs = materialize(document_refs.filter(present(*INVOICE_KEY)).distinct())

    # Link each invoice to its document's minimum invoice number to keep the edge count low.
    document_key = ["country", "is_entry", "document"]
    min_invoices = summarize(document_refs, document_key, lowest="min(invoice_no)")
    edges = skew_safe_join(document_refs, min_invoices, document_key, "inner")
    roots = lowest_connected(edges, "invoice_no", "lowest", ["country"])

    members = project(roots, "country", invoice_no="node", cluster_id="root")
    labelled = with_columns(
        skew_safe_join(
            project(document_refs, *INVOICE_KEY).distinct(), members, INVOICE_KEY
        ),
        cluster_id="coalesce(cluster_id, invoice_no)",
    )
    cluster_key = ["country", "cluster_id"]
    with_sizes = skew_safe_join(
        labelled, summarize(members, cluster_key, others="count(*)"), cluster_key
    )
    return project(
        with_sizes, *INVOICE_KEY, "cluster_id", cluster_size="coalesce(others, 0) + 1"
    )

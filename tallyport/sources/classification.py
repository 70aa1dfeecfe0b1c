"""Parse products and their master tariff codes from the classification system's HTML exports."""

from html.entities import html5

from pyspark.sql import DataFrame

from tallyport.functions.sql import Sql, bind, case_when, literal, regex_replace
from tallyport.functions.text import empty_to_null, normalize_product, trim_whitespace
from tallyport.operators.frames import with_columns, project, repartition_if_small

_PRODUCT_CELL = 1
_MASTER_CODE_CELL = 7

_PAGE_COLUMNS = ("export_id", "country", "exported_at")

_TAG_END = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+>"""
_COMMENT_OR_SCRIPT = r"(?is)<(?:!--.*?--|script\b.*?</script\s*)>"
_TABLE_START = rf"(?i)<table\b{_TAG_END}"
_BEFORE_TABLE_TAG = r"(?i)<(?=/?table\b)"
_ROW_START = rf"(?i)<tr\b{_TAG_END}"
_CELL_START = rf"<t[dh]\b{_TAG_END}"
_CELL_END = r"(?:</?t[dhr]\b|\z)"
_TAG = rf"</?[A-Za-z]{_TAG_END}"

# Spark has no built-in to decode numeric entities, so call its bundled Commons Text by reflection.
_UNESCAPE_JAVA_METHOD = "'org.apache.commons.text.StringEscapeUtils', 'unescapeHtml4'"

# HTML named entities as a single lookup string. Some legacy names may omit the semicolon.
_NAMED_ENTITIES = "".join(f" {name} {characters}" for name, characters in html5.items())
_LEGACY_ENTITY_NAMES = sorted(
    (name for name in html5 if not name.endswith(";")), reverse=True
)
_ENTITY = rf"\A&(#\d+;?|#[xX]\p{{XDigit}}+;?|\w+;|{'|'.join(_LEGACY_ENTITY_NAMES)})"


def _split(text: Sql, pattern: str, limit: int = -1) -> Sql:
    return f"split({text}, {literal(pattern)}, {limit})"


def _extract_first_table(html: Sql) -> Sql:
    """Extract the inner HTML of the page's first table, or null if it has none.

    Nested tables are stripped of their tags, so their content becomes text in the enclosing cell.
    """
    after_start_tag = (
        f"get({_split(regex_replace(html, _COMMENT_OR_SCRIPT), _TABLE_START, 2)}, 1)"
    )
    fragments = _split(f"concat('table>', {after_start_tag})", _BEFORE_TABLE_TAG)
    depth = "seen.depth + if(startswith(piece, '/'), -1, 1)"
    markup = "concat('<', piece)"
    markup_to_append = case_when(
        (f"{depth} = 1", markup),
        (f"{depth} > 1", regex_replace(markup, _TAG)),
        otherwise="''",
    )
    next_state = f"named_struct('depth', {depth}, 'markup', concat(seen.markup, {markup_to_append}))"
    is_table_closed = "seen.depth = 0 AND seen.markup != ''"
    initial_state = "named_struct('depth', 0, 'markup', '')"
    return f"aggregate({fragments}, {initial_state}, (seen, piece) -> if({is_table_closed}, seen, {next_state})).markup"


def _extract_cell(row: Sql, position: int) -> Sql:
    """Extract the cell at 1-based ``position`` without tags; empty if the row has too few cells."""
    pattern = rf"(?is)\A(?>.*?{_CELL_START}){{{position}}}(.*?){_CELL_END}"
    return regex_replace(f"regexp_extract({row}, {literal(pattern)}, 1)", _TAG)


def _decode_cell_text(text: Sql) -> Sql:
    """Decode each HTML entity in ``text`` once, then trim. Unknown entities are left unchanged."""
    numeric_value = (
        f"try_reflect({_UNESCAPE_JAVA_METHOD}, concat('&', btrim(entity, ';'), ';'))"
    )
    named_value = (
        f"regexp_extract({literal(_NAMED_ENTITIES)}, concat(' ', entity, ' ([^ ]+)'))"
    )
    entity_value = case_when(
        ("startswith(entity, '#')", numeric_value), ("entity != ''", named_value)
    )
    replacement = (
        "if(meaning != '', concat(meaning, substring(part, length(entity) + 2)), part)"
    )
    entity = f"regexp_extract(part, {literal(_ENTITY)})"
    decoded_part = bind("entity", entity, bind("meaning", entity_value, replacement))
    decoded_text = (
        f"array_join(transform({_split(text, '(?=&)')}, part -> {decoded_part}), '')"
    )
    return trim_whitespace(
        case_when((f"contains({text}, '&')", decoded_text), otherwise=text)
    )


def read_classification(pages_df: DataFrame) -> DataFrame:
    """Parse the product rows in each page's first table, keeping duplicates and conflicts.

    Rows and cells are located by their opening tags only, since closing tags are optional in HTML.
    """
    rows_df = project(
        repartition_if_small(pages_df),
        *_PAGE_COLUMNS,
        f"posexplode({_split(_extract_first_table('html'), _ROW_START)})",
    )
    metadata_columns = ("export_id", "row_no", "country", "exported_at")
    cells_df = project(
        with_columns(rows_df.filter("pos > 1"), row_no="pos - 1"),
        *metadata_columns,
        cells=f"array({_extract_cell('col', _PRODUCT_CELL)}, {_extract_cell('col', _MASTER_CODE_CELL)})",
    )
    # Decode inside a generator so it is not re-evaluated in every filter and column that uses it.
    product_struct = "named_struct('product_no', texts[0], 'master_hts', texts[1])"
    decoded_struct = bind(
        "texts",
        f"transform(cells, cell -> {_decode_cell_text('cell')})",
        product_struct,
    )
    decoded_df = project(
        cells_df, *metadata_columns, f"inline(array({decoded_struct}))"
    )
    return with_columns(
        decoded_df.filter("product_no != ''"),
        product_no=normalize_product("product_no"),
        master_hts=empty_to_null("master_hts"),
    )


def pages_without_table(pages_df: DataFrame) -> DataFrame:
    """Find pages with no HTML table, such as sign-in pages; these must be re-exported."""
    return project(
        pages_df.filter(f"{_extract_first_table('html')} IS NULL"), *_PAGE_COLUMNS
    )

"""Parse archived HTML into a table of elements with the same node schema as browser snapshots.

Tracking nesting requires a stack, so each page is parsed in Python inside Spark tasks. The parser is
lenient: an end tag closes the nearest open element with that name or is ignored, remaining elements
are closed at the end of the page, and no other tags are inferred.
"""

import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import cache, partial
from html.entities import html5
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from basketwatch.operators.sizing import repartition_if_small
from basketwatch.operators.tasks import pickle_module_by_value
from basketwatch.sources.schemas import NODE_FIELDS, to_ddl

pickle_module_by_value(__name__)

# The void elements of the HTML standard, which never have content.
VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "track",
    "wbr",
}
HIDDEN_TAGS = {"head", "script", "style"}
RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.ASCII | re.IGNORECASE)
    for tag in ("script", "style")
}

# Every branch also accepts end of input, so truncated pages are parsed without backtracking.
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/>][^\s/>=]*)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|([^\s>]*)))?""", re.ASCII
)
MARKUP_PATTERN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<slash>/?)(?P<tag>[a-z][^\s/>]*)(?P<attrs>(?:[\s/]*{ATTRIBUTE_PATTERN.pattern})*)(?P<end>[\s/]*>?)"
    r"|<[!?/][^>]*>?",
    re.ASCII | re.DOTALL | re.IGNORECASE,
)

CHAR_REFERENCE_PATTERN = re.compile("&(#?[0-9a-zA-Z]+[;=]?)")

# Approximate size limits for the batches returned to Spark, to bound memory use per task.
ELEMENTS_PER_BATCH = 5_000
CHARACTERS_PER_BATCH = 4_000_000


class Element(NamedTuple):
    ordinal: int
    last_ordinal: int
    tag: str
    attrs: list[tuple[str, str]]
    text: str
    visible: bool


def elements(pages: DataFrame) -> DataFrame:
    """Return one row per complete start tag of each distinct ``page_id``, with all page columns except ``html``."""
    node_schema = StructType.fromDDL(to_ddl(NODE_FIELDS))
    schema = StructType(pages.drop("html").schema.fields + node_schema.fields)
    parse = partial(_parse_batches, node_schema=to_arrow_schema(node_schema))
    distinct_pages = repartition_if_small(
        pages.where("html IS NOT NULL").dropDuplicates(["page_id"]), "page_id"
    )
    return distinct_pages.withColumn("html", F.make_valid_utf8("html")).mapInArrow(
        parse, schema
    )


def parse_page(source: str) -> Iterator[Element]:
    """Yield the elements of one page in document order.

    Element text is sliced lazily from the page text, because in a deeply nested page the combined text
    of all elements is far larger than the page itself.
    """
    cached_parse_start_tag = cache(_parse_start_tag)
    starts = []
    ends = {}
    stack = []
    open_tag_counts = Counter()
    text_chunks, text_offset, position = [], 0, 0
    while token := MARKUP_PATTERN.search(source, position):
        if token.start() > position:
            text_chunks.append(_unescape_text(source[position : token.start()]))
            text_offset += len(text_chunks[-1])
        position = token.end()
        slash, name, written_attrs, end = token.group("slash", "tag", "attrs", "end")
        if not name or not end.endswith(">"):
            continue

        tag = name.lower()
        if slash:
            closed_tag = None
            while closed_tag != tag and open_tag_counts[tag]:
                ordinal, closed_tag, _ = stack.pop()
                open_tag_counts[closed_tag] -= 1
                ends[ordinal] = len(starts) - 1, text_offset
            continue

        attrs, self_visible = cached_parse_start_tag(tag, written_attrs)
        ordinal = len(starts)
        visible = self_visible and (not stack or stack[-1][2])
        starts.append((tag, attrs, visible, text_offset))
        if tag in VOID_TAGS or end.endswith("/>"):
            ends[ordinal] = ordinal, text_offset
        else:
            stack.append((ordinal, tag, visible))
            open_tag_counts[tag] += 1
            if tag in RAW_TEXT_END_PATTERNS:
                position = RAW_TEXT_END_PATTERNS[tag].search(source, position).start()

    text = "".join(text_chunks) + _unescape_text(source[position:])
    page_end = len(starts) - 1, len(text)
    for ordinal, (tag, attrs, visible, text_start) in enumerate(starts):
        last_ordinal, text_end = ends.get(ordinal, page_end)
        yield Element(
            ordinal, last_ordinal, tag, attrs, text[text_start:text_end], visible
        )


def _parse_start_tag(
    tag: str, written_attrs: str
) -> tuple[list[tuple[str, str]], bool]:
    """Return the tag's attributes and whether the element is visible, assuming its parent is."""
    attrs = [
        (name.lower(), _unescape_attribute("".join(value)))
        for name, *value in ATTRIBUTE_PATTERN.findall(written_attrs)
    ]
    hidden = tag in HIDDEN_TAGS or any(
        name == "hidden"
        or (name == "style" and "display:none" in value.lower().replace(" ", ""))
        for name, value in attrs
    )
    return attrs, not hidden


def _unescape_text(text: str) -> str:
    try:
        return html.unescape(text)
    except ValueError:
        # Numeric character references with thousands of digits exceed Python's integer conversion limit.
        return text


def _unescape_attribute(value: str) -> str:
    """Decode character references, skipping entity names followed by a letter, digit or '=', as in ``?a=1&copy=2``."""
    return CHAR_REFERENCE_PATTERN.sub(
        lambda match: (
            _unescape_text(match[0])
            if match[1] in html5 or "#" in match[1]
            else match[0]
        ),
        value,
    )


def _parse_batches(
    batches: Iterator[pa.RecordBatch], node_schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_indices, element_batch in _iter_element_batches(batch["html"]):
            pages = batch.drop_columns("html").take(row_indices)
            columns = [
                pa.array(values, field.type)
                for values, field in zip(zip(*element_batch), node_schema)
            ]
            yield pa.record_batch(
                pages.columns + columns, pages.column_names + node_schema.names
            )


def _iter_element_batches(pages: pa.Array) -> Iterator[tuple[list[int], list[Element]]]:
    """Yield batches of parsed elements, along with the row index of each element's source page."""
    row_indices, element_batch, char_count = [], [], 0
    for row_index, page in enumerate(pages):
        for element in parse_page(page.as_py()):
            row_indices.append(row_index)
            element_batch.append(element)
            char_count += len(element.text)
            if (
                len(element_batch) >= ELEMENTS_PER_BATCH
                or char_count >= CHARACTERS_PER_BATCH
            ):
                yield row_indices, element_batch
                row_indices, element_batch, char_count = [], [], 0
    if element_batch:
        yield row_indices, element_batch

"""Strict JSON and XML parsing that reports malformed documents in the result instead of raising an error."""

from collections.abc import Mapping
from xml.etree import ElementTree
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

_STRICT_JSON_OPTIONS = """map(
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'corrupt')"""


def parse_strict_json(text: str, value_type: str) -> str:
    """Parse ``text`` into a one-element array if it is exactly one JSON value of ``value_type``, else return null.

    The type ``string`` accepts any value. Spark's JSON functions ignore trailing content after the first value, so the
    text is wrapped in an envelope with its checksum as a sentinel key, which is only parsed as the second key if there
    is no trailing content.
    """
    checksum = f"string(xxhash64({text}))"
    envelope = (
        f"""concat('{{"entries":{{"":', {text}, ',"', {checksum}, '":null}}}}')"""
    )
    parsed = f"from_json({envelope}, 'entries map<string, {value_type} >, corrupt string', {_STRICT_JSON_OPTIONS})"
    is_valid = (
        f"parsed.corrupt IS NULL AND map_keys(parsed.entries) = array('', {checksum})"
    )
    return f"transform(array({parsed}), parsed -> CASE WHEN {is_valid} THEN array(parsed.entries['']) END)[0]"


def extract_xml_fields(text: str, root: str, paths: Mapping[str, str]) -> Column:
    """Parse XML into a struct of ``well_formed`` and the first match of each path under the ``root`` element.

    A path selects an element (``appmsg/title``) or an attribute (``emoji/@type``, ``@ticket``). Missing and empty
    values are null. Null input counts as malformed, and external entities are never loaded.
    """
    schema = StructType(
        [StructField("well_formed", BooleanType())]
        + [StructField(n, StringType()) for n in paths]
    )
    arrow_type = pa.struct(
        [("well_formed", pa.bool_())] + [(name, pa.string()) for name in paths]
    )
    selectors = [_split_path(path) for path in paths.values()]

    def parse_document(document: str | None) -> tuple:
        if not document or (tree := _parse_xml(document)) is None:
            return (False,) + (None,) * len(selectors)
        return (
            True,
            *(
                _find_first_match(tree, *selector) if tree.tag == root else None
                for selector in selectors
            ),
        )

    @F.arrow_udf(schema)
    def read_xml(documents: pa.Array) -> pa.Array:
        return pa.array(
            map(parse_document, documents.to_numpy(zero_copy_only=False)), arrow_type
        )

    # Mark the UDF nondeterministic, or Catalyst inlines it into every filter on one of its fields and reparses the XML.
    return read_xml.asNondeterministic()(F.expr(text))


def _parse_xml(document: str) -> ElementTree.Element | None:
    """Return the root element, or None if the document is not well-formed XML 1.0. Namespaces are not processed."""
    builder = ElementTree.TreeBuilder()
    parser = expat.ParserCreate()
    parser.StartElementHandler, parser.EndElementHandler = builder.start, builder.end
    parser.CharacterDataHandler = builder.data
    try:
        parser.Parse(document, True)
    except expat.ExpatError:
        return None
    return builder.close()


def _split_path(path: str) -> tuple[str, str]:
    element, _, attribute = path.partition("@")
    return element.rstrip("/") or ".", attribute


def _find_first_match(
    tree: ElementTree.Element, element: str, attribute: str
) -> str | None:
    for node in tree.findall(element):
        value = node.get(attribute) if attribute else "".join(node.itertext())
        if value is not None:
            return value or None
    return None

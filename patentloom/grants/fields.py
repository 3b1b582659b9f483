"""Field extractors for grant records, and the XML parser that runs on the executors.

Spark's `xpath` functions fail on malformed records. `from_xml` can neither search at arbitrary
depth nor extract the text before a child element, which is needed for titles with markup.
"""

from collections.abc import Callable, Iterator, Sequence
from xml.etree.ElementTree import Element, ParseError, fromstring

import pyarrow as pa

_TEXT, _TEXTS = pa.string(), pa.list_(pa.string())
_EMPTY_ELEMENT = Element("nothing")
# Limits memory use: parsed fields are many times larger while held as Python objects.
RECORDS_PER_SLICE = 250


def _find_first(parent: Element, path: str) -> Element:
    return next(parent.iterfind(path), _EMPTY_ELEMENT)


def _find_bibliography(root: Element) -> Element:
    return _find_first(root, "us-bibliographic-data-grant")


def _make_publication_extractor(tag: str) -> Callable[[Element], str]:
    path = "publication-reference/document-id"
    return lambda root: _find_first(_find_bibliography(root), path).findtext(tag, "")


def _make_list_extractor(path: str) -> Callable[[Element], list[str]]:
    return lambda root: [
        element.text
        for element in _find_bibliography(root).iterfind(path)
        if element.text
    ]


def _extract_label_parts(root: Element) -> list[str] | None:
    document_id = root.find(".//document-id")
    if document_id is None:
        return None
    return [
        document_id.findtext(tag, "")
        for tag in ("country", "doc-number", "kind", "date")
    ]


def _extract_inventor_names(root: Element) -> list[str]:
    names = (inventor.find("name") for inventor in root.iterfind(".//inventor[name]"))
    return [
        f"{name.findtext('first-name', '')} {name.findtext('last-name', '')}"
        for name in names
    ]


def _extract_assignee_names(root: Element) -> list[str]:
    return [
        name
        for assignee in root.iter("assignee")
        if (name := assignee.findtext("name"))
    ]


def _extract_application_date(root: Element) -> str | None:
    return _find_first(root, ".//application-reference").findtext("document-id/date")


def _extract_element_paths(root: Element) -> list[str]:
    paths, stack = [], [(root.tag, root)]
    while stack:
        path, element = stack.pop()
        paths.append(path)
        stack.extend((f"{path}/{child.tag}", child) for child in element)
    return paths


FIELDS: dict[str, tuple[pa.DataType, Callable[[Element], object]]] = {
    # Fields at fixed paths in the bibliographic data. Missing text defaults to an empty string.
    "has_bibliography": (pa.bool_(), lambda root: len(_find_bibliography(root)) > 0),
    "doc_number": (_TEXT, _make_publication_extractor("doc-number")),
    "country": (_TEXT, _make_publication_extractor("country")),
    "date_publ": (_TEXT, _make_publication_extractor("date")),
    "title": (
        _TEXT,
        lambda root: _find_bibliography(root).findtext("invention-title", ""),
    ),
    "applicants": (
        _TEXTS,
        _make_list_extractor(".//us-parties[@role='applicant']/us-party/name/name"),
    ),
    "inventors": (
        _TEXTS,
        _make_list_extractor(".//us-parties[@role='inventor']/us-party/name/name"),
    ),
    "classifications": (
        _TEXTS,
        _make_list_extractor("classification-national/main-classification"),
    ),
    # Fields at any depth in the record. Missing text defaults to null.
    "label_parts": (_TEXTS, _extract_label_parts),
    "any_title": (_TEXT, lambda root: root.findtext(".//invention-title")),
    "application_date": (_TEXT, _extract_application_date),
    "inventor_names": (_TEXTS, _extract_inventor_names),
    "assignee_names": (_TEXTS, _extract_assignee_names),
    "element_paths": (_TEXTS, _extract_element_paths),
}


def build_struct_type(names: Sequence[str]) -> pa.StructType:
    return pa.struct([(name, FIELDS[name][0]) for name in names])


def parse_batches(
    batches: Iterator[pa.RecordBatch], names: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Replace `record_xml` with a `parsed` struct of the given fields (null for malformed XML)."""
    for batch in batches:
        for start in range(0, len(batch), RECORDS_PER_SLICE):
            records = batch.slice(start, RECORDS_PER_SLICE)
            parsed = [_parse(xml.as_py(), names) for xml in records["record_xml"]]
            passthrough = records.drop_columns("record_xml")
            yield passthrough.append_column(
                "parsed", pa.array(parsed, build_struct_type(names))
            )


def _parse(record_xml: str | None, names: Sequence[str]) -> dict[str, object] | None:
    try:
        root = fromstring(record_xml or "")
    except ParseError:
        return None
    return {name: FIELDS[name][1](root) for name in names}

"""Extract paragraphs with a given CSS class from HTML.

Pages are scanned in the JVM with a single regular expression that skips comments, scripts, styles
and whole tags, so paragraph-like markup inside them never matches. Possessive quantifiers keep
matching time linear and stack depth constant for pages of any length.
"""

import html
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    lit,
    pandas_udf,
    regexp_extract_all,
    split,
    when,
)

from shotspark.functions.text import strip_text
from shotspark.functions.values import as_column

_TAG_NAME_END = r"(?=[\s/>])"
_ATTRIBUTE = r"""[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))?+"""
_REST_OF_TAG = rf"(?:[\s/]++|{_ATTRIBUTE})*+(?:>|\z)"
_MARKUP = "|".join(
    [
        r"<!--(?:-?>|.*?(?:--!?>|\z))",
        rf"<script{_TAG_NAME_END}{_REST_OF_TAG}.*?(?:</script{_TAG_NAME_END}{_REST_OF_TAG}|\z)",
        rf"<style{_TAG_NAME_END}{_REST_OF_TAG}.*?(?:</style{_TAG_NAME_END}{_REST_OF_TAG}|\z)",
        rf"</?[a-z][^\s/>]*+{_REST_OF_TAG}",
        r"<[!?][^>]*+(?:>|\z)",
    ]
)
_LONG_REFERENCE = re.compile("&#([0-9]{9,})")


def _build_paragraph_pattern(css_class: str) -> str:
    class_name = f"(?-i:{re.escape(css_class)})"
    class_list = "|".join(
        [
            rf'"(?:[^"]*\s)?{class_name}(?:\s[^"]*+)?"',
            rf"'(?:[^']*\s)?{class_name}(?:\s[^']*+)?'",
            rf"{class_name}(?=[\s>])",
        ]
    )
    has_class = (
        rf"(?=(?:[\s/]++|(?!class[\s/>=]){_ATTRIBUTE})*+class\s*+=\s*+(?:{class_list}))"
    )
    content = rf"(?:[^<]++|(?!</?p{_TAG_NAME_END})(?:{_MARKUP}|<))*+"
    return rf"(?is)(<p{_TAG_NAME_END}{has_class}{_REST_OF_TAG}{content})|{_MARKUP}"


def extract_paragraphs_by_class(page: Column | str, css_class: str) -> Column:
    """Return the markup of every ``p`` element with class ``css_class``, in document order."""
    page = coalesce(as_column(page), lit(""))
    matches = regexp_extract_all(page, lit(_build_paragraph_pattern(css_class)), 1)
    return array_remove(matches, "")


def decode_references(text: str) -> str:
    """Decode HTML character references; code points outside the Unicode range become U+FFFD.

    Python refuses to parse integers with thousands of digits, so long ones are truncated first.
    """
    return html.unescape(_LONG_REFERENCE.sub(_truncate_char_reference, text))


def _truncate_char_reference(reference: re.Match) -> str:
    # Eight significant digits already exceed the Unicode range.
    return "&#0" + reference[1].lstrip("0")[:8]


def _decode_text_fragments(texts: pd.Series) -> pd.Series:
    return texts.map(
        lambda fragments: "".join(map(decode_references, fragments)), na_action="ignore"
    )


def extract_element_text(element: Column) -> Column:
    """Extract an element's text: remove tags and comments, decode entities and trim whitespace.

    Only text containing an ampersand is sent to Python, whose standard library decodes entities.
    """
    decode_udf = pandas_udf(_decode_text_fragments, "string")
    fragments = split(element, f"(?is){_MARKUP}")
    decoded = decode_udf(when(element.contains("&"), fragments))
    return strip_text(coalesce(decoded, array_join(fragments, "")))

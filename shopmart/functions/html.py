"""Visible body text of stored web pages, as built-in regular-expression Column expressions.

This is deliberately not an HTML parser: it cuts out the body, drops comments and tags (keeping the
text inside script elements), decodes the few entities the pages use and trims the result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The body: text after the first '<body ...>' up to the first '</body>' or the end of the text.
BODY_PATTERN = r"(?is)<body\b[^>]*>(.*?)(?:</body\s*>|\z)"
# Whichever starts first: a script element, which keeps its content as it is (group 1), a comment, closed
# or running to the end of the text, or another tag.
MARKUP_PATTERN = r"(?is)<script\b[^>]*>(.*?)(?:</script\s*>|\z)|<!--.*?(?:-->|\z)|<[^>]*>"
# Entities the pages use, decoded in this order; '&amp;' comes last so it is decoded only once.
ENTITIES = (("&quot;", '"'), ("&middot;", "·"), ("&copy;", "©"), ("&amp;", "&"))
# White space at either end, Unicode spaces included.
EDGE_SPACE_PATTERN = r"(?U)^\s+|\s+$"


def body_text(html: Column) -> Column:
    """Text of the page body without tags or comments; NULL when the page has no ``<body`` tag."""
    text = F.regexp_extract(html, BODY_PATTERN, 1)
    text = F.regexp_replace(text, MARKUP_PATTERN, "$1")
    for entity, char in ENTITIES:
        text = F.replace(text, F.lit(entity), F.lit(char))
    text = F.regexp_replace(text, EDGE_SPACE_PATTERN, "")
    return F.when(html.rlike(r"(?i)<body"), text)

"""Linear-time tokenizer that splits HTML into text and tags.

As in browsers, unterminated markup extends to the end of the page. A match therefore never fails
after a long scan and retries at a later position, which would let a malformed page stall its task.
"""

import re
from collections.abc import Iterator
from html import unescape

_ATTRIBUTES = r"""(?: [^>=]++ | = \s*+ (?: "[^"]*+"? | '[^']*+'? )?+ )*+"""
_MARKUP = re.compile(
    rf"""<(?:
        (?P<raw> iframe|noembed|noframes|script|style|textarea|title ) (?=[\s/>])
            {_ATTRIBUTES} (?<!/) (?: [^<]++ | <(?! /(?P=raw)[\s/>] ) )*+
      | (?P<tag> /?[a-z][^\s/>]*+ ) (?P<attributes> {_ATTRIBUTES} ) >?
      | !-- (?: -?> | .*? (?: --!?> | \Z ) )
      | [!?/] [^>]*+ >?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*)"?|'([^']*)'?|(\S*)))?""", re.ASCII
)
# Truncate decimal character references to eight digits: that is already outside the Unicode range,
# and Python raises an error when parsing an integer with thousands of digits.
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


def tokenize_html(html: str) -> Iterator[tuple[str, str, str]]:
    """Yield tuples of decoded text, the tag that follows it, and that tag's raw attribute string.

    Tags are lowercased, and end tags start with a slash. The tag is empty for comments,
    declarations, raw text elements such as scripts, and at the end of the page.
    """
    position = 0
    for match in _MARKUP.finditer(html):
        _, tag, attributes = match.groups("")
        yield _decode(html[position : match.start()]), tag.lower(), attributes
        position = match.end()
    yield _decode(html[position:]), "", ""


def parse_attributes(source: str) -> dict[str, str]:
    """Parse attributes into a dict keyed by lowercase name, keeping the first of any duplicates."""
    return {
        name.lower(): "".join(value)
        for name, *value in reversed(_ATTRIBUTE.findall(source))
    }


def _decode(text: str) -> str:
    return unescape(_DECIMAL_REFERENCE.sub(r"&#\1", text)) if "&" in text else text

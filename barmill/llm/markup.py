"""Tokenize HTML into a stream of tags and text. Accepts any input and runs in linear time."""

import html
import re
from collections.abc import Iterator

# Elements that end the current text block.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol
    option p pre search section summary table tbody td tfoot th thead tr ul""".split()
)

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_TOKEN = re.compile(
    rf"""<(?: (script|style|title|textarea|iframe)(?=[\s/>]) ({_ATTRIBUTES}) >?
              ((?:[^<]++|<(?!/\1[\s/>]))*+) (?:</[^>]*+>?)?
            | (/?[a-z][^\s/>]*+) ({_ATTRIBUTES}) >?
            | !-- (?:-?> | .*?(?:--!?>|\Z))
            | [!?/] [^>]*+ >?
         )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)


def tokenize_html(page: str) -> Iterator[tuple[str, str, str, str]]:
    """Yield (tag name, attribute text, raw content, undecoded trailing text) for each tag.

    End tag names start with a slash. Each script, style, title, textarea or iframe element is a
    single token that includes its content. Comments and the start of the page have an empty name.
    """
    parts = iter(_TOKEN.split(page))
    yield "", "", "", next(parts)
    for raw_tag, raw_attributes, content, tag, attributes, text in zip(*[parts] * 6):
        if tag:
            yield tag.lower(), attributes, "", text
        else:
            yield (raw_tag or "").lower(), raw_attributes or "", content or "", text


def parse_attributes(text: str) -> dict[str, str]:
    """Parse and decode a tag's attributes, keeping the first value of a duplicate name."""
    attributes = {}
    for name, double_quoted, single_quoted, unquoted in _ATTRIBUTE.findall(text):
        attributes.setdefault(
            name.lower(), _decoded(double_quoted or single_quoted or unquoted)
        )
    return attributes


def plain(fragments: list[str]) -> str:
    """Join a block's text fragments, decoding character references and collapsing whitespace."""
    return " ".join("".join(map(_decoded, fragments)).split())


def _decoded(text: str) -> str:
    if "&" not in text:
        return text
    # Truncate decimal references to 8 digits: that is already beyond any valid code point, and much
    # longer ones would exceed Python's integer string conversion limit.
    return html.unescape(
        re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", text) if "&#" in text else text
    )

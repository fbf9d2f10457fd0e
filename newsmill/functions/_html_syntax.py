"""HTML5 element categories and lexical patterns, as defined by the WHATWG standard."""

import html
import re
from html.entities import html5 as NAMED_ENTITIES
from itertools import chain


def _name_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


def _case_map(text: str) -> dict[str, str]:
    return {name.lower(): name for name in text.split()}


SPACE_CHARS = "\t\n\f\r "

# Element categories. A leading colon marks an element inside <svg> or <math>.
VOID_TAGS = _name_set(
    "area base basefont bgsound br col embed frame hr img input keygen link meta param source "
    "track wbr"
)
HEAD_CONTENT = _name_set(
    "base basefont bgsound link meta noframes noscript script style template title"
)
HEADINGS = _name_set("h1 h2 h3 h4 h5 h6")
BLOCKS = HEADINGS | _name_set(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption "
    "figure footer form header hgroup hr li listing main menu nav ol p plaintext pre search "
    "section summary ul xmp"
)
FORMATTING = _name_set("a b big code em font i nobr s small strike strong tt u")
IMPLIED_END_TAGS = _name_set("dd dt li optgroup option p rb rp rt rtc")
SKIP_LEADING_NEWLINE_TAGS = _name_set("listing pre textarea")
TABLE_STRUCTURE_TAGS = _name_set("colgroup table tbody tfoot thead tr")
TABLE_CELLS = _name_set("caption td th")
ALLOWED_IN_TABLE_TAGS = _name_set("input script style template")
_HTML_INTEGRATION_POINTS = {
    "math": _name_set("mi mn mo ms mtext"),
    "svg": _name_set("desc foreignobject title"),
}
_FOREIGN_BREAKOUT_TAGS = HEADINGS | _name_set(
    "b big blockquote body br center code dd div dl dt em embed head hr i img li listing menu "
    "meta nobr ol p pre ruby s small span strike strong sub sup table tt u ul var"
)

# Canonical casing of mixed-case tag and attribute names inside <svg> and <math>.
SVG_TAGS = _case_map(
    "altGlyph altGlyphDef altGlyphItem animateColor animateMotion animateTransform clipPath "
    "feBlend feColorMatrix feComponentTransfer feComposite feConvolveMatrix feDiffuseLighting "
    "feDisplacementMap feDistantLight feDropShadow feFlood feFuncA feFuncB feFuncG feFuncR "
    "feGaussianBlur feImage feMerge feMergeNode feMorphology feOffset fePointLight "
    "feSpecularLighting feSpotLight feTile feTurbulence foreignObject glyphRef linearGradient "
    "radialGradient textPath"
)
FOREIGN_ATTRIBUTES = {
    "math": _case_map("definitionURL"),
    "svg": _case_map(
        "attributeName attributeType baseFrequency baseProfile calcMode clipPathUnits "
        "diffuseConstant edgeMode filterUnits glyphRef gradientTransform gradientUnits "
        "kernelMatrix kernelUnitLength keyPoints keySplines keyTimes lengthAdjust "
        "limitingConeAngle markerHeight markerUnits markerWidth maskContentUnits maskUnits "
        "numOctaves pathLength patternContentUnits patternTransform patternUnits pointsAtX "
        "pointsAtY pointsAtZ preserveAlpha preserveAspectRatio primitiveUnits refX refY "
        "repeatCount repeatDur requiredExtensions requiredFeatures specularConstant "
        "specularExponent spreadMethod startOffset stdDeviation stitchTiles surfaceScale "
        "systemLanguage tableValues targetX targetY textLength viewBox viewTarget "
        "xChannelSelector yChannelSelector zoomAndPan"
    ),
}

# Allowed parents of each table element. The first is implied when the parent is missing.
TABLE_PARENTS = {
    **dict.fromkeys(("caption", "colgroup", "tbody", "tfoot", "thead"), ("table",)),
    **dict.fromkeys(("td", "th"), ("tr",)),
    "col": ("colgroup",),
    "tr": ("tbody", "tfoot", "thead"),
}

# Maps each start tag to the open elements it implicitly closes instead of nesting in.
AUTO_CLOSED_TAGS = {
    **dict.fromkeys(HEADINGS, HEADINGS),
    **dict.fromkeys(("dd", "dt"), _name_set("dd dt")),
    **dict.fromkeys(("optgroup", "option"), _name_set("option")),
    **dict.fromkeys(("rb", "rtc"), _name_set("rb rp rt rtc")),
    **dict.fromkeys(("rp", "rt"), _name_set("rb rp rt")),
    "li": _name_set("li"),
}

# Scope boundaries: an end tag cannot close its element while one of these is open inside it.
# Elements not listed in END_TAG_BOUNDARIES use SPECIAL.
SCOPE_BOUNDARIES = TABLE_CELLS | _name_set(
    "applet marquee object select table template "
    ":annotation-xml :desc :foreignobject :mi :mn :mo :ms :mtext :title"
)
SPECIAL = (BLOCKS - {"dialog"}) | SCOPE_BOUNDARIES | TABLE_STRUCTURE_TAGS | {"button"}
END_TAG_BOUNDARIES = {
    **dict.fromkeys(
        BLOCKS | FORMATTING | SCOPE_BOUNDARIES | {"body", "button"}, SCOPE_BOUNDARIES
    ),
    **dict.fromkeys(TABLE_STRUCTURE_TAGS | TABLE_CELLS, _name_set("table template")),
    "li": SCOPE_BOUNDARIES | {"ol", "ul"},
    "p": SCOPE_BOUNDARIES | {"button"},
    "template": frozenset(),
}
LIST_ITEM_BOUNDARIES = SPECIAL - {"address", "div", "p"}

_FLAGS = re.VERBOSE | re.DOTALL | re.ASCII
_TAG_NAME = r"[A-Za-z][^\t\n\f />]*+"
_ATTRIBUTES = r"""
    (?: [\t\n\f ]*+ [^\t\n\f />][^\t\n\f />=]*+
        (?: [\t\n\f ]*+ = [\t\n\f ]*+ (?: "[^"]*+"? | '[^']*+'? | [^\t\n\f >]*+ ) | )
      | [\t\n\f ]++ | /(?!>) )*+"""

# Matches a run of text and the tag, comment or declaration that follows it.
TOKEN = re.compile(
    rf"""( [^<]*+ (?: <(?![A-Za-z!?]|/.) [^<]*+ )*+ )
         ( </?{_TAG_NAME} (?: > | {_ATTRIBUTES} /?>? )
         | <!-- (?: -?> | .*?--!?> | .* ) | <[^>]*+>? | )""",
    _FLAGS,
)
CDATA = re.compile(r"<!\[CDATA\[ (.*?) (?:\]\]>|\Z)", _FLAGS)
LINE_END = re.compile(r"\n|&#0*10;|&#[xX]0*[aA];|&NewLine;|")

# Matches the content of raw text elements. In a script, "<!-- <script>" escapes one end tag.
RAW_TEXT = {
    **{
        name: re.compile(rf"(?: [^<]++ | <(?!/(?i:{name})[\t\n\f />]) )*+", _FLAGS)
        for name in _name_set(
            "iframe noembed noframes noscript style textarea title xmp"
        )
    },
    "plaintext": re.compile(".*", _FLAGS),
    "script": re.compile(
        r"""(?: [^<]++
              | <!(?=--) (?i: (?!-->|</?script[\t\n\f />]).
                            | <script (?:(?!-->|</script[\t\n\f />]).)*+ (?:</script)? )*+
              | <(?!/(?i:script)[\t\n\f />]) )*+""",
        _FLAGS,
    ),
}

_TAG = re.compile(rf"<(/?) ({_TAG_NAME}) ({_ATTRIBUTES}) (/?>|)", _FLAGS)
_ATTRIBUTE = re.compile(
    r"""([^\t\n\f />][^\t\n\f />=]*)
        (?: [\t\n\f ]*+ = [\t\n\f ]* (?: "([^"]*)" | '([^']*)' | ([^\t\n\f ]*) ) )?""",
    _FLAGS,
)
_COMMENT = re.compile(r"<!-- (?: -?> | (.*?) (?:--!?>?|-)? )", _FLAGS)
_DOCTYPE = re.compile(
    r"""<!doctype \s* ([^\s>]*)
        (?: \s+ (public|system) \s* ("[^"]*"|'[^']*') \s* ("[^"]*"|'[^']*')? )?""",
    _FLAGS | re.IGNORECASE,
)
# Doctypes that disable quirks mode: HTML5, XHTML and fully declared HTML 4.
_STANDARDS_DOCTYPE = re.compile(
    r'(?i)<!DOCTYPE html(>| SYSTEM| PUBLIC "[^"]*(XHTML|HTML 4\.01?//|HTML 4\.01[^"]*" "))'
)
_ENTITY = re.compile(
    r"&(?: \#([0-9]+);? | \#[xX]([0-9A-Fa-f]+);? | ([0-9A-Za-z]+[;=]?) )", _FLAGS
)
_ASCII_LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def parse_markup(markup: str) -> tuple[str, str, str, bool]:
    """Parse markup matched by ``TOKEN`` into ``(kind, name, source, self_closing)``.

    The source is a tag's raw attribute string, or the normalized form of a comment or doctype.
    The kind is empty for a tag truncated by the end of the page.
    """
    markup = replace_nulls(markup)
    if tag := _TAG.match(markup):
        slash, name, source, terminator = tag.groups()
        name = _ascii_lower(name)
        kind = "" if not terminator else "end" if slash and name != "br" else "start"
        return kind, name, "" if slash else source, terminator == "/>"
    if doctype := _DOCTYPE.match(markup):
        name, keyword, *identifiers = doctype.groups()
        parts = (
            [_ascii_lower(name), keyword.upper()] if keyword else [_ascii_lower(name)]
        )
        parts += [
            part if '"' in part else f'"{part[1:-1]}"' for part in identifiers if part
        ]
        normalized = f"<!DOCTYPE {' '.join(parts)}>"
        return (
            "doctype",
            "standards" if _STANDARDS_DOCTYPE.match(normalized) else "",
            normalized,
            False,
        )
    if comment := _COMMENT.fullmatch(markup):
        return "comment", "", f"<!--{comment[1] or ''}-->", False
    content = (markup[1:] if markup.startswith("<?") else markup[2:]).removesuffix(">")
    kind = "" if markup in ("", "</>") else "comment"
    return (
        kind,
        "#cdata" if markup.startswith("<![CDATA[") else "",
        f"<!--{content}-->",
        False,
    )


def parse_attributes(*sources: str) -> dict[str, str]:
    """Parse an element's attributes in source order, keeping the first of any duplicate names."""
    attributes: dict[str, str] = {}
    for name, double_quoted, single_quoted, unquoted in chain.from_iterable(
        map(_ATTRIBUTE.findall, sources)
    ):
        value = double_quoted or single_quoted or unquoted
        if "&" in value:
            value = _ENTITY.sub(_decode_attribute_entity, value)
        attributes.setdefault(_ascii_lower(name), value)
    return attributes


def languages(name: str, source: str, parent_namespace: str) -> tuple[str, str]:
    """Return the namespaces of an element and its content: "svg", "math", or "" for HTML."""
    if not parent_namespace:
        return (name, name) if name in ("math", "svg") else ("", "")
    attributes = parse_attributes(source)
    if (
        name in _FOREIGN_BREAKOUT_TAGS
        or name == "font"
        and attributes.keys() & {"color", "face", "size"}
    ):
        return "", ""
    namespace = "svg" if name == "svg" else parent_namespace
    has_html_encoding = attributes.get("encoding", "").lower() in (
        "application/xhtml+xml",
        "text/html",
    )
    is_html_annotation = (namespace, name) == (
        "math",
        "annotation-xml",
    ) and has_html_encoding
    return namespace, (
        ""
        if is_html_annotation or name in _HTML_INTEGRATION_POINTS[namespace]
        else namespace
    )


def decode_entities(text: str) -> str:
    """Decode named and numeric HTML entities."""
    return _ENTITY.sub(_decode_entity, text) if "&" in text else text


def escape(text: str) -> str:
    """Escape text for use as element content or a quoted attribute value."""
    text = text.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;")
    return text.replace('"', "&#34;").replace("'", "&#39;").replace("\r", "&#13;")


def respell(text: str) -> str:
    """Normalize source text to use exactly the entities that :func:`escape` produces."""
    if "&" in text or "'" in text or '"' in text or ">" in text or "<" in text:
        return escape(decode_entities(text))
    return text


def replace_nulls(text: str) -> str:
    """Replace U+0000 with the Unicode replacement character."""
    return text.replace("\0", "\N{REPLACEMENT CHARACTER}")


def _ascii_lower(name: str) -> str:
    return name.lower() if name.isascii() else name.translate(_ASCII_LOWER)


def _decode_entity(entity: re.Match) -> str:
    decimal, hexadecimal, name = entity.groups()
    if name:
        return NAMED_ENTITIES.get(name) or html.unescape(entity[0])
    digits = (decimal or hexadecimal).lstrip("0")
    code_point = int(digits, 10 if decimal else 16) if 0 < len(digits) < 9 else 0
    return html.unescape(f"&#{code_point};") or chr(code_point)


def _decode_attribute_entity(entity: re.Match) -> str:
    # Require an exact name match so "&copy" in a query string like "?a=1&copy=2" is not decoded.
    return (
        NAMED_ENTITIES.get(entity[3], entity[0])
        if entity[3]
        else _decode_entity(entity)
    )

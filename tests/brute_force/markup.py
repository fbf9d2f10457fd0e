"""A reference HTML parser, with one method per insertion mode of the HTML standard.

Templates, framesets and reconstruction of misnested formatting elements are not supported.
"""

import re
from dataclasses import dataclass, field

from tests.brute_force.tokens import HTML_WHITESPACE, HtmlTokenizer

UNICODE_WHITESPACE = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and not "\x1c" <= c <= "\x1f"
)

# Element categories of the HTML standard.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = set("iframe noembed noframes noscript script style xmp".split())
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = set(
    "address article aside blockquote center details div dl fieldset figcaption figure footer "
    "header main menu nav ol pre section summary ul".split()
)
SECTIONS = {"tbody", "tfoot", "thead"}
CELLS = {"td", "th"}
TABLE_TAGS = {"caption", "col", "colgroup", "tr"} | SECTIONS | CELLS
HTML_INTEGRATION_POINTS = {"svg desc", "svg foreignobject", "svg title"}
SCOPE_TAGS = {"caption", "html", "object", "table"} | CELLS | HTML_INTEGRATION_POINTS
SPECIAL_TAGS = (
    SCOPE_TAGS
    | CONTAINER_TAGS
    | HEADING_TAGS
    | TABLE_TAGS
    | set("body button dd dt form li p".split())
)
BREAKOUT_TAGS = HEADING_TAGS | set(
    "b blockquote body br center dd div dl dt em head hr img li meta ol p pre span table ul".split()
)


@dataclass(eq=False)
class Node:
    name: str
    attributes: dict = field(default_factory=dict)
    children: list = field(default_factory=list)
    data: str = ""
    foreign: bool = False
    parent: "Node | None" = None

    @property
    def key(self):
        return f"svg {self.name}" if self.foreign else self.name

    @property
    def classes(self):
        return set(
            re.findall(
                f"[^{UNICODE_WHITESPACE}]+", self.attributes.get("class", "").lower()
            )
        )


class TreeBuilder:
    def __init__(self, tokenizer):
        self.scanner, self.document = tokenizer, Node("#document")
        self.stack = [self.document]
        self.mode = self.initial
        self.form = None
        self.quirks = True
        self.skip_newline = False

    def characters(self, data):
        data = data.removeprefix("\n") if self.skip_newline else data
        self.skip_newline = False
        remainder = data.lstrip(HTML_WHITESPACE)
        if remainder and self.current in SECTIONS | {"table", "tr"}:
            remainder = data
        for kind, segment in (
            ("space", data.removesuffix(remainder)),
            ("text", remainder),
        ):
            if segment:
                self.dispatch(kind, segment)

    @property
    def current(self):
        return self.stack[-1].key

    def dispatch(self, kind, value):
        self.skip_newline = False
        if self.current in RAW_TEXT_TAGS | {"textarea", "title"}:
            self.stack.pop() if kind == "end" else self.add(kind, value)
        elif kind == "doctype" and self.mode != self.initial:
            pass
        elif self.stack[-1].foreign and (
            kind == "end" or self.current not in HTML_INTEGRATION_POINTS
        ):
            self.in_foreign(kind, value)
        else:
            self.mode(kind, value)

    def add(self, kind, value, parent=None, foster=False):
        parent = parent or self.stack[-1]
        if kind == "start":
            node = Node(value, self.scanner.attributes)
        else:
            node = Node("#text" if kind == "space" else f"#{kind}", data=value)
        position = len(parent.children)
        if foster and parent.key in SECTIONS | {"table", "tr"}:
            table = [entry for entry in self.stack if entry.key == "table"][-1]
            parent = table.parent
            position = table.parent.children.index(table)
        parent.children.insert(position, node)
        node.parent = parent
        return node

    def push(self, name, **insert_options):
        node = self.add("start", name, **insert_options)
        if name not in VOID_TAGS:
            self.stack.append(node)
        if name in RAW_TEXT_TAGS | {"textarea", "title"}:
            self.scanner.raw = name
        self.skip_newline = name in ("pre", "textarea")
        return node

    def imply(self, name, mode, kind, value):
        self.push(name).attributes = {}
        self.switch(mode, kind, value)

    def switch(self, mode, kind, value):
        self.mode = mode
        mode(kind, value)

    def close(self, names, boundary_tags):
        for depth in range(len(self.stack) - 1, 0, -1):
            if self.stack[depth].key in names:
                del self.stack[depth:]
                return True
            if self.stack[depth].key in boundary_tags:
                break
        return False

    def in_scope(self, name, boundary_tags=SCOPE_TAGS):
        keys = [
            node.key
            for node in self.stack
            if node.key == name or node.key in boundary_tags
        ]
        return keys[-1] == name

    def initial(self, kind, value):
        if kind in ("comment", "doctype"):
            self.add(kind, value)
        if kind == "doctype":
            self.quirks, self.mode = value != "html", self.before_html
        elif kind not in ("comment", "space"):
            self.switch(self.before_html, kind, value)

    def before_html(self, kind, value):
        self.before("html", self.before_head, kind, value)

    def before_head(self, kind, value):
        self.before("head", self.in_head, kind, value)

    def before(self, name, next_mode, kind, value):
        if kind == "comment":
            self.add(kind, value)
        elif (kind, value) == ("start", name):
            self.push(name)
            self.mode = next_mode
        elif (kind, value) == ("start", "html"):
            self.in_body(kind, value)
        elif kind != "space" and (
            kind != "end" or value in ("body", "br", "head", "html")
        ):
            self.imply(name, next_mode, kind, value)

    def in_head(self, kind, value):
        if kind in ("comment", "space"):
            self.add(kind, value)
        elif (kind, value) == ("start", "html"):
            self.in_body(kind, value)
        elif (
            kind == "start"
            and value in "base link meta noscript script style title".split()
        ):
            self.push(value)
        elif (kind, value) == ("start", "head"):
            pass
        elif kind != "end" or value in ("body", "br", "head", "html"):
            self.head = self.stack.pop()
            self.switch(self.after_head, kind, value)

    def after_head(self, kind, value):
        if kind == "space":
            self.add(kind, value)
        elif kind == "start" and value in "base link meta script style title".split():
            self.push(value, parent=self.head)
        elif kind in ("comment", "text") or value != "head":
            self.before("body", self.by_context, kind, value)

    def by_context(self, kind, value):
        modes = {
            "select": self.in_select,
            "body": self.in_body,
            "colgroup": self.in_column_group,
        }
        modes |= dict.fromkeys(CELLS | {"caption"}, self.in_cell)
        modes |= dict.fromkeys(SECTIONS | {"table", "tr"}, self.in_table)
        self.context = [node.key for node in self.stack if node.key in modes][-1]
        modes[self.context](kind, value)

    def in_body(self, kind, value):
        if kind == "start":
            self.start_in_body(value)
        elif kind == "end":
            self.end_in_body(value)
        elif kind != "eof":
            self.add(kind, value, foster=kind == "text")

    def start_in_body(self, name):
        if name in ("html", "body"):
            for key, value in self.scanner.attributes.items():
                self.stack[1 + (name == "body")].attributes.setdefault(key, value)
            return
        if name in TABLE_TAGS | {"head"} or name == "form" and self.form:
            return
        if name in ("li", "dd", "dt"):
            self.close(
                {"li"} if name == "li" else {"dd", "dt"},
                SPECIAL_TAGS - {"address", "div", "p"},
            )
        p_closing_tags = (
            CONTAINER_TAGS | HEADING_TAGS | {"dd", "dt", "form", "hr", "li", "p", "xmp"}
        )
        if name in p_closing_tags or name == "table" and not self.quirks:
            self.close({"p"}, SCOPE_TAGS | {"button"})
        if name == "button":
            self.close({name}, SCOPE_TAGS)
        if (
            {name, self.current} <= HEADING_TAGS
            or name.startswith("opt")
            and self.current == "option"
        ):
            self.stack.pop()
        node = self.push(name, foster=True)
        self.form = node if name == "form" else self.form
        node.foreign = name == "svg"
        if node.foreign and self.scanner.self_closing:
            self.stack.pop()

    def end_in_body(self, name):
        if name in ("body", "html"):
            if self.in_scope("body"):
                self.mode = self.after_body if name == "body" else self.after_html
        elif name == "form":
            form, self.form = self.form, None
            open_elements = (
                self.stack[self.stack.index(form) :]
                if form in self.stack
                else self.stack
            )
            if not SCOPE_TAGS & {node.key for node in open_elements}:
                while self.current in ("dd", "dt", "li", "optgroup", "option", "p"):
                    self.stack.pop()
                self.stack.remove(form)
        elif name in ("br", "p"):
            if not self.close({name}, SCOPE_TAGS | {"button"}):
                self.add("start", name, foster=True).attributes = {}
        elif name in HEADING_TAGS:
            self.close(HEADING_TAGS, SCOPE_TAGS)
        elif name in CONTAINER_TAGS | {"button", "dd", "dt", "li", "object"}:
            self.close(
                {name}, SCOPE_TAGS | {"ol", "ul"} if name == "li" else SCOPE_TAGS
            )
        else:
            self.close({name}, SPECIAL_TAGS)

    def in_table(self, kind, value):
        if kind == "end" and value in TABLE_TAGS | {"table"}:
            self.close({value}, {"table"})
        elif kind != "start":
            self.in_body(kind, value)
        elif value == "table":
            self.close({"table"}, ())
            self.by_context(kind, value)
        elif value in TABLE_TAGS:
            self.start_table_part(value)
        elif value in ("script", "style"):
            self.push(value)
        elif value == "form":
            self.form = self.form or self.add(kind, value)
        else:
            self.in_body(kind, value)

    def start_table_part(self, name):
        while self.current != self.context:
            self.stack.pop()
        level = {"table": 0, "tr": 2}.get(self.context, 1)
        required_level = {"tr": 1, "td": 2, "th": 2}.get(name, 0)
        if level > required_level:
            self.stack.pop()
            self.by_context("start", name)
        elif level < required_level or name == "col":
            parent = "colgroup" if name == "col" else ("tbody", "tr")[level]
            self.imply(parent, self.by_context, "start", name)
        else:
            self.push(name)

    def in_column_group(self, kind, value):
        if kind in ("comment", "space") or (kind, value) == ("start", "col"):
            self.add(kind, value)
        elif (kind, value) == ("start", "html"):
            self.in_body(kind, value)
        elif (kind, value) != ("end", "col"):
            self.stack.pop()
            self.by_context(kind, value)

    def in_cell(self, kind, value):
        if kind == "start" and value in TABLE_TAGS:
            self.close({self.context}, ())
            self.by_context(kind, value)
        else:
            (self.in_table if kind == "end" else self.in_body)(kind, value)

    def in_select(self, kind, value):
        is_table_tag = value in (TABLE_TAGS | {"table"}) - {"col", "colgroup"}
        if kind not in ("start", "end") or (kind, value) == ("start", "html"):
            self.in_body(kind, value)
        elif kind == "end" and is_table_tag:
            self.close({value}, {"table"})
        elif kind == "end" or value == "select":
            self.close({value}, {"select"})
        elif (
            value in ("input", "textarea")
            or is_table_tag
            and self.in_scope("table", {"html"})
        ):
            self.close({"select"}, ())
            self.by_context(kind, value)
        elif value in ("hr", "optgroup", "option", "script"):
            for tag_to_close in {"option": ["option"], "script": []}.get(
                value, ["option", "optgroup"]
            ):
                self.close({tag_to_close}, {"select"})
            self.push(value)

    def in_foreign(self, kind, value):
        if (
            kind == "start"
            and value in BREAKOUT_TAGS
            or kind == "end"
            and value in ("br", "p")
        ):
            while (
                self.stack[-1].foreign and self.current not in HTML_INTEGRATION_POINTS
            ):
                self.stack.pop()
            self.mode(kind, value)
        elif kind == "end":
            open_html_tags = {node.key for node in self.stack if not node.foreign}
            if not self.close({f"svg {value}"}, open_html_tags):
                self.mode(kind, value)
        else:
            node = self.add(kind, value)
            node.foreign = True
            if kind == "start" and not self.scanner.self_closing:
                self.stack.append(node)

    def after_body(self, kind, value, depth=1):
        if kind == "comment":
            self.add(kind, value, parent=self.stack[depth])
        elif kind == "space" or (kind, value) == ("start", "html"):
            self.in_body(kind, value)
        else:
            self.switch(self.by_context, kind, value)

    def after_html(self, kind, value):
        self.after_body(kind, value, depth=0)


def parse(html):
    builder = TreeBuilder(HtmlTokenizer(html))
    for kind, value in builder.scanner:
        builder.characters(value) if kind == "text" else builder.dispatch(kind, value)
    if builder.current in RAW_TEXT_TAGS | {"textarea", "title"}:
        builder.stack.pop()
    builder.mode("eof", "")
    return builder.document


def walk(root, should_skip=lambda node: False):
    """Yield ``(node, entering)`` pairs in document order, omitting subtrees that match ``should_skip``."""
    stack = [(child, True) for child in reversed(root.children)]
    while stack:
        node, entering = stack.pop()
        if entering and not node.name.startswith("#"):
            if should_skip(node):
                continue
            stack += [
                (node, False),
                *((child, True) for child in reversed(node.children)),
            ]
        yield node, entering


def parse_elements(html):
    return [node for node, entering in walk(parse(html)) if not entering]


def keyword_matches(keyword, token):
    if keyword.startswith("^"):
        return token.startswith(keyword[1:])
    return token.endswith(keyword[:-1]) if keyword.endswith("$") else keyword in token


def find_rule_matches(kind, value, node):
    """Return the element's tag name, class tokens or attribute names that match a rule."""
    classes = set() if node.name == "body" else node.classes
    if kind == "class_keyword":
        return {token for token in classes if keyword_matches(value, token)}
    if kind == "attribute_prefix":
        return {name for name in node.attributes if name.startswith(value.lower())}
    names_by_kind = {
        "tag": {node.name},
        "class": classes,
        "attribute": set(node.attributes),
    }
    return names_by_kind.get(kind, set()) & {value.lower()}


def prune(html, rules=()):
    """Serialize the page without the elements and attributes matched by the ``(kind, value)`` rules."""
    if html is None:
        return None
    attribute_rules = [rule for rule in rules if rule[0].startswith("attribute")]
    element_rules = [rule for rule in rules if rule not in attribute_rules]
    escapes = {
        "&": "&amp;",
        "<": "&lt;",
        ">": "&gt;",
        '"': "&#34;",
        "'": "&#39;",
        "\r": "&#13;",
    }
    escapes, parts = str.maketrans(escapes), []
    nodes = walk(
        parse(html),
        lambda node: any(find_rule_matches(*rule, node) for rule in element_rules),
    )
    for node, entering in nodes:
        if node.name == "#text":
            parts.append(
                node.data
                if node.parent.key in RAW_TEXT_TAGS
                else node.data.translate(escapes)
            )
        elif node.name == "#comment":
            parts.append(f"<!--{node.data}-->")
        elif node.name == "#doctype":
            parts.append(f"<!DOCTYPE {node.data}>")
        elif entering:
            dropped_names = {
                name
                for rule in attribute_rules
                for name in find_rule_matches(*rule, node)
            }
            attributes = [
                (key, value)
                for key, value in node.attributes.items()
                if key not in dropped_names
            ]
            attributes_html = "".join(
                f' {key}="{value.translate(escapes)}"' for key, value in attributes
            )
            parts.append(
                f"<{node.name}{attributes_html}{'/' * (node.name in VOID_TAGS)}>"
            )
        elif node.name not in VOID_TAGS:
            parts.append(f"</{node.name}>")
    return "".join(parts)


def strip_comments(html):
    return html and re.sub("(?s)<!--.*?-->", "", html)


def collapse(html):
    return html and re.sub(f"[{HTML_WHITESPACE}]+", " ", html).strip(UNICODE_WHITESPACE)


def clean(html, rules):
    return collapse(prune(strip_comments(html), rules))


def text(html):
    nodes = walk(
        parse(html or ""), lambda node: node.name in ("noscript", "script", "style")
    )
    return "".join(node.data for node, _ in nodes if node.name == "#text")


def collapse_whitespace(value):
    return value and " ".join(re.findall(f"[^{UNICODE_WHITESPACE}]+", value))


def truncate_utf8(value):
    return value and value.encode()[:2000].decode(errors="ignore")


def full_text(html):
    return collapse_whitespace(text(html))


def model_text(html):
    return truncate_utf8(full_text(html))

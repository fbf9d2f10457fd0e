"""HTML5 tree construction rules, with scripting enabled.

Cleaning removes whole subtrees, so the parser must know where an element ends even when its end
tag is omitted. :func:`decide` depends only on a summary of the open elements, so its results can
be cached and its cost is independent of nesting depth. The few end tags that need more than that
summary are resolved through :class:`OpenElements`. Misnested formatting tags are not reopened;
this does not lose any text.
"""

from collections import defaultdict
from dataclasses import dataclass, replace
from functools import lru_cache
from typing import NamedTuple

from newsmill.functions import _html_syntax as syntax

# Output buffer ids (the ``lane`` fields). A page can append to the buffers in any order. Each open
# table has its own buffer, so content that is invalid inside it can be foster-parented before it.
NOWHERE, PROLOG, BEFORE_HEAD, HEAD, AFTER_HEAD, BODY, AFTER_BODY, AFTER_HTML = range(8)
ROOT_TAG_BUFFERS = {"html": 8, "head": 9, "body": 10}
_FIRST_TABLE_BUFFER = 11

# Parser actions for a token.
OPEN = 0  # Open an element.
CLOSE = 1  # Close the innermost element.
INSERT = 2  # Append the token to a buffer, or discard it, without changing the context.
OPEN_AND_CLOSE = 3  # Emit a complete, empty element.
OPEN_IMPLIED = (
    4  # First insert the implied start tag named by the transition's context.
)
REPLACE_CONTEXT = 5  # Replace the innermost context.
END_FORMATTING = 6  # Close a formatting element, leaving the blocks inside it open.

# The insertion modes that every page passes through, even if it omits the corresponding tags.
_INSERTION_MODES = {
    "#start": ("#prolog", PROLOG),
    "#prolog": ("#html", BEFORE_HEAD),
    "#html": ("#head", HEAD),
    "#head": ("#after_head", AFTER_HEAD),
    "#after_head": ("body", BODY),
}
# Contexts in which text needs special handling and cannot be appended directly.
RESTRICTED_CONTEXTS = syntax.TABLE_STRUCTURE_TAGS | {
    *_INSERTION_MODES,
    "#frames",
    "frameset",
}


class Token(NamedTuple):
    """A start, end, text, space, comment or doctype token, or a pending (``owed``) end tag.

    Attributes:
        language, content_language: For a start tag, the namespaces of the element and of its
            content: "svg", "math", or "" for HTML.
        reaches: For an end tag, whether :class:`OpenElements` has a matching element in scope.
    """

    kind: str
    name: str = ""
    removed: bool = False
    self_closing: bool = False
    language: str = ""
    content_language: str = ""
    reaches: bool = False


@dataclass(frozen=True, eq=False, slots=True)
class Context:
    """Parser state: the innermost open element and a summary of its ancestors.

    Attributes:
        name: The element name, or the insertion mode before the body.
        lane: The output buffer for the element's tags and content.
        outside: The buffer that encloses the innermost table.
        next_table_lane: The buffer to assign to a table opened in this context.
        endable: The open elements with specific HTML end tag rules that are in scope.
        item: The open ``li``, ``dd`` or ``dt`` that a new list item would implicitly close.
        standards: Whether the doctype selects standards mode, where a table closes a paragraph.
        language: The namespace of tags in this context: "svg", "math", or "" for HTML.
        owed: Pending end tags of ancestors, applied when this element closes.
        comment_lane: The buffer for comments after ``</body>`` or ``</html>``.
    """

    name: str = "#start"
    lane: int = PROLOG
    outside: int = NOWHERE
    next_table_lane: int = _FIRST_TABLE_BUFFER
    endable: frozenset[str] = frozenset({"body"})
    item: str = ""
    standards: bool = False
    language: str = ""
    owed: tuple[str, ...] = ()
    comment_lane: int = NOWHERE


class Transition(NamedTuple):
    """An action, the token's output buffer, the next context, and whether to reprocess the token."""

    action: int
    lane: int = NOWHERE
    context: Context | None = None
    again: bool = False


class OpenElements:
    """A lazily updated index of the stack of open elements, keyed by element name.

    Attributes:
        entries: For each indexed context: its name, and the depths of the nearest special element,
            scope boundary, HTML element and non-removed element, including the context itself.
    """

    def __init__(self, stack: list[Context]):
        self.entries = [_Entry("", 0, 0, 0, 0)]
        self._stack = stack
        self._depths = defaultdict(lambda: [-1])

    def find(self, name: str) -> int | None:
        """Return the depth of the innermost element with this name, or None if not in scope."""
        top, depth = self.top(), self._depths[name][-1]
        if name[0] == ":":
            return depth if depth > top.html else None
        return (
            depth
            if depth > (top.scope if name in syntax.FORMATTING else top.special)
            else None
        )

    def top(self) -> "_Entry":
        """Index any newly pushed contexts and return the entry for the innermost one."""
        for depth in range(len(self.entries), len(self._stack)):
            name = self._stack[depth].name
            buffer_id = self._stack[depth].lane
            flags = (
                name in syntax.SPECIAL,
                name in syntax.SCOPE_BOUNDARIES,
                name[0] != ":",
                buffer_id != NOWHERE,
            )
            nearest = (
                depth if flag else inherited
                for flag, inherited in zip(flags, self.entries[-1][1:])
            )
            self.entries.append(_Entry(name, *nearest))
            self._depths[name].append(depth)
        return self.entries[-1]

    def retire(self, name: str) -> None:
        """Mark the innermost element with this name as closed without popping it from the stack."""
        depth = self._depths[name].pop()
        self.entries[depth] = self.entries[depth]._replace(name="")

    def is_open(self, depth: int) -> bool:
        """Return whether the element at an indexed depth has not been marked as closed."""
        return bool(self.entries[depth].name)

    def pop(self) -> None:
        """Remove the last entry. Call this when a pop leaves the stack shorter than the index."""
        if name := self.entries.pop().name:
            self._depths[name].pop()


class _Entry(NamedTuple):
    name: str
    special: int
    scope: int
    html: int
    kept: int


# Contexts are compared by identity for speed, so equal instances are interned.
_cached_context = lru_cache(maxsize=1 << 15)(Context)
INITIAL_CONTEXT = Context()
_IGNORE = Transition(INSERT)
_CLOSE = Transition(CLOSE)
_CLOSE_FIRST = Transition(CLOSE, again=True)


@lru_cache(maxsize=1 << 15)
def decide(here: Context, token: Token) -> Transition:
    """Return the transition for a token in the given context."""
    kind, name = token[:2]
    if kind == "comment":
        return Transition(INSERT, here.comment_lane or here.lane)
    if (kind, name) == ("start", "html") and here.lane != PROLOG and not here.language:
        return Transition(INSERT, ROOT_TAG_BUFFERS[name])
    if here.name in _INSERTION_MODES:
        return _handle_before_body(here, token)
    if kind in ("doctype", "space"):
        return Transition(INSERT, here.lane) if kind == "space" else _IGNORE
    if here.name in ("#frames", "frameset"):
        return _handle_in_frameset(here, token)
    if here.comment_lane:
        return Transition(
            REPLACE_CONTEXT,
            context=_copy_context(here, comment_lane=NOWHERE),
            again=True,
        )
    if here.name == "colgroup" and name not in ("col", "colgroup", "template"):
        return _CLOSE_FIRST
    if kind == "text":
        return Transition(INSERT, _get_content_buffer(here))
    if kind == "owed":
        return _CLOSE if name == here.name else _defer_end_tag(here, name)
    return (
        _start(here, token)
        if kind == "start"
        else _handle_end_tag(here, name, token.reaches)
    )


def _handle_before_body(here: Context, token: Token) -> Transition:
    """Handle a token that belongs to the current insertion mode, or advance to the next mode."""
    kind, name = token[:2]
    mode, (next_mode, next_buffer_id) = here.name, _INSERTION_MODES[here.name]
    next_context = _copy_context(here, name=next_mode, lane=next_buffer_id)
    has_head = here.lane >= HEAD
    if kind == "space":
        return Transition(INSERT, here.lane) if has_head else _IGNORE
    if kind == "doctype":
        doctype_context = _copy_context(next_context, standards=name == "standards")
        return (
            Transition(REPLACE_CONTEXT, PROLOG, doctype_context)
            if mode == "#start"
            else _IGNORE
        )
    if kind == "end" and mode != "#start" and name not in ("body", "br", "html"):
        if name != "head" or mode == "#after_head":
            return _IGNORE
    elif kind == "start" and name == "head" and here.lane != PROLOG:
        return (
            _IGNORE
            if has_head
            else Transition(REPLACE_CONTEXT, ROOT_TAG_BUFFERS[name], next_context)
        )
    elif kind == "start" and name in syntax.HEAD_CONTENT and has_head:
        if name != "noscript" or mode == "#head":
            return _open_element(here, token, HEAD)
    elif kind == "start" and name == "frameset" and mode == "#after_head":
        next_context = _copy_context(here, name="#frames")
    return Transition(REPLACE_CONTEXT, context=next_context, again=True)


def _handle_in_frameset(here: Context, token: Token) -> Transition:
    if token.kind == "start" and token.name in ("frame", "frameset", "noframes"):
        return _open_element(here, token, here.lane)
    return _CLOSE if token[:2] == ("end", here.name) else _IGNORE


def _start(here: Context, token: Token) -> Transition:
    name, in_scope = token.name, here.endable
    between_cells = "table" in in_scope and in_scope.isdisjoint(syntax.TABLE_CELLS)
    if here.language:
        return _open_element(here, token, here.lane) if token.language else _CLOSE_FIRST
    if "select" in in_scope and (transition := _handle_start_tag_in_select(here, name)):
        return transition
    if name in syntax.TABLE_PARENTS:
        return _handle_table_start_tag(here, token)
    if name in ("body", "frame", "frameset", "head"):
        return Transition(INSERT, ROOT_TAG_BUFFERS[name]) if name == "body" else _IGNORE
    if name == "form" and between_cells:
        return _open_element(here, token, here.lane)._replace(action=OPEN_AND_CLOSE)
    if name in ("a", "button", "nobr") and name in in_scope:
        return _handle_end_tag(here, name)._replace(again=True)
    closes_paragraph = name in syntax.BLOCKS or (name == "table" and here.standards)
    auto_closed = syntax.AUTO_CLOSED_TAGS.get(name, ())
    if (
        (closes_paragraph and "p" in in_scope)
        or here.name in auto_closed
        or here.item in auto_closed
    ):
        return _CLOSE_FIRST
    if name == "table" and between_cells:
        return _CLOSE_FIRST
    buffer_id = (
        here.lane if name in syntax.ALLOWED_IN_TABLE_TAGS else _get_content_buffer(here)
    )
    return _open_element(here, token, buffer_id)


def _handle_start_tag_in_select(here: Context, name: str) -> Transition | None:
    """Handle a start tag inside a select, or return None to apply the default rules.

    A select only holds options. Other form controls and table tags close it; the rest are ignored.
    """
    is_table_tag = "table" in here.endable and (
        name == "table" or name in syntax.TABLE_PARENTS
    )
    if is_table_tag or name in ("input", "keygen", "textarea"):
        return _CLOSE_FIRST
    if name in ("hr", "optgroup"):
        return None if here.name == "select" else _CLOSE_FIRST
    if name in ("option", "script", "template"):
        return None
    return _handle_end_tag(here, name) if name == "select" else _IGNORE


def _handle_table_start_tag(here: Context, token: Token) -> Transition:
    """Open a table element, or its outermost implied parent that is valid in this context.

    If neither is valid, close the current element and reprocess. Outside a table, ignore the tag.
    """
    name = token.name
    while here.name not in (*syntax.TABLE_PARENTS[name], "template"):
        name = syntax.TABLE_PARENTS[name][0]
        if name == "table":
            in_table = here.endable & (syntax.TABLE_STRUCTURE_TAGS | syntax.TABLE_CELLS)
            return _CLOSE_FIRST if in_table else _IGNORE
    if name == token.name:
        return _open_element(here, token, here.lane)
    return Transition(OPEN_IMPLIED, context=Context(name), again=True)


def _handle_end_tag(
    here: Context, name: str, has_open_element: bool = False
) -> Transition:
    targets = syntax.HEADINGS if name in syntax.HEADINGS else {name, f":{name}"}
    if name in ("body", "html") and not has_open_element:
        next_context = _copy_context(
            here, comment_lane=AFTER_BODY if name == "body" else AFTER_HTML
        )
        return (
            Transition(REPLACE_CONTEXT, context=next_context)
            if "body" in here.endable
            else _IGNORE
        )
    if here.name in targets:
        return _CLOSE
    if has_open_element:
        return _CLOSE_FIRST
    if here.endable.isdisjoint(targets):
        implies_start_tag = name == "p" and "select" not in here.endable
        return (
            Transition(OPEN_IMPLIED, context=Context(name), again=True)
            if implies_start_tag
            else _IGNORE
        )
    if (
        name == "form"
        and here.name not in syntax.IMPLIED_END_TAGS
        and "template" not in here.endable
    ):
        return _defer_end_tag(here, name)
    return Transition(END_FORMATTING) if name in syntax.FORMATTING else _CLOSE_FIRST


def with_pending_end_tag(context: Context, name: str) -> Context:
    """Return a copy of the context that also closes the named ancestor when it is closed."""
    return _copy_context(context, owed=tuple(dict.fromkeys([name, *context.owed])))


def without_element_in_scope(context: Context, name: str) -> Context:
    """Return a copy of the context in which the named element is out of scope for end tags."""
    return _copy_context(context, endable=context.endable - {name})


def _defer_end_tag(here: Context, name: str) -> Transition:
    """Defer an ancestor's end tag until the blocks opened inside it have closed."""
    return Transition(
        REPLACE_CONTEXT,
        context=without_element_in_scope(with_pending_end_tag(here, name), name),
    )


def _open_element(here: Context, token: Token, buffer_id: int) -> Transition:
    """Open an element. A removed element is still tracked, but its output is discarded."""
    name = f":{token.name}" if token.language else token.name
    buffer_id = NOWHERE if token.removed else buffer_id
    if name in syntax.VOID_TAGS:
        return Transition(INSERT, buffer_id)
    buffer_ids = buffer_id, here.outside, here.next_table_lane
    if name == "table":
        buffer_ids = (
            buffer_id and here.next_table_lane,
            here.lane,
            here.next_table_lane + 1,
        )
    in_scope = {
        ancestor
        for ancestor in here.endable
        if name not in syntax.END_TAG_BOUNDARIES[ancestor]
    }
    if name in syntax.END_TAG_BOUNDARIES and not token.language:
        in_scope.add(name)
    list_item = (
        name
        if name in ("dd", "dt", "li")
        else "" if name in syntax.LIST_ITEM_BOUNDARIES else here.item
    )
    child = _cached_context(
        name,
        *buffer_ids,
        frozenset(in_scope),
        list_item,
        here.standards,
        token.content_language,
    )
    return Transition(
        OPEN_AND_CLOSE if token.language and token.self_closing else OPEN,
        buffer_ids[0],
        child,
    )


def _get_content_buffer(here: Context) -> int:
    return here.outside if here.name in syntax.TABLE_STRUCTURE_TAGS else here.lane


def _copy_context(context: Context, **changes) -> Context:
    updated = replace(context, **changes)
    return _cached_context(*(getattr(updated, name) for name in Context.__slots__))

"""Single-pass HTML parser that renders a page as markup, text or element counts."""

import re
from collections import Counter, defaultdict, deque
from collections.abc import Iterable
from functools import lru_cache

from newsmill.functions import _html_nesting as nesting
from newsmill.functions import _html_syntax as syntax
from newsmill.functions._html_nesting import (
    REPLACE_CONTEXT,
    CLOSE,
    OPEN,
    INSERT,
    Context,
    Token,
    decide,
)
from newsmill.functions.text import WHITE_SPACE
from newsmill.rules import CleanRules

_CLASS_TOKEN = re.compile(f"[^{WHITE_SPACE}]+")
# Tokens after which the input may not be tokenized as ordinary markup.
_TOKENIZER_SWITCH_TAGS = frozenset(
    {"#cdata", *syntax.SKIP_LEADING_NEWLINE_TAGS, *syntax.RAW_TEXT}
)
# Elements that stay open when an enclosing formatting element is closed.
_SPECIAL_OR_FORMATTING_TAGS = syntax.SPECIAL | syntax.FORMATTING
_SPACE, _TEXT = Token("space"), Token("text")
# Tags repeat often, so each view caches its result per tag, up to these limits.
_REMEMBERED_TAGS = 1 << 14
_REMEMBERED_CHARACTERS = 1 << 23


class _BaseView:
    """Converts a page's tags and text to output fragments, omitting whatever the rules remove.

    Subclasses define the fragment for each token type and combine the fragments in ``read``.
    """

    def __init__(self, rules: CleanRules):
        self.removed_tags = {tag.lower() for tag in rules.tags}
        self.exempt_tags = {tag.lower() for tag in rules.class_exempt_tags}
        self.removes_class = re.compile(rules.class_pattern()).search
        self.element = lru_cache(_REMEMBERED_TAGS)(self._element)
        self.token = lru_cache(_REMEMBERED_TAGS)(self._token)
        self.shortcut = lru_cache(_REMEMBERED_TAGS)(self._shortcut)
        self.characters_learnt = 0

    def start_tag(
        self, name: str, attributes: dict[str, str], namespace: str
    ) -> object:
        return ""

    def end_tag(self, name: str) -> str:
        return ""

    def declaration(self, markup: str) -> str:
        return ""

    def text(self, text: str) -> str:
        return ""

    def raw_text(self, text: str) -> str:
        return text

    def _element(self, name: str, namespace: str, *sources: str) -> object | None:
        """Return the fragment for an element's start tags, or None if the element is removed."""
        if name in self.removed_tags:
            return None
        attributes = syntax.parse_attributes(*sources)
        if name not in self.exempt_tags and any(
            map(self.removes_class, _parse_classes(attributes))
        ):
            return None
        return self.start_tag(name, attributes, namespace)

    def _token(
        self, markup: str, parent_namespace: str = ""
    ) -> tuple[Token | None, object]:
        kind, name, source, self_closing = syntax.parse_markup(markup)
        if kind != "start":
            return Token(kind, name) if kind else None, self.declaration(source)
        namespace, content_namespace = syntax.languages(name, source, parent_namespace)
        if name in nesting.ROOT_TAG_BUFFERS and not namespace:
            return Token(kind, name), source
        name = "img" if name == "image" and not namespace else name
        fragment = self.element(name, namespace, source)
        return (
            Token(
                kind, name, fragment is None, self_closing, namespace, content_namespace
            ),
            fragment,
        )

    def _shortcut(self, context: Context, markup: str) -> tuple:
        """Return the fast-path ``(action, buffer id, fragment, next context)`` for a tag.

        Most tags need only one simple transition. For all others, the action is None.
        """
        self._make_room(len(markup))
        token, fragment = self.token(markup, context.language)
        if (
            token
            and token.name != "form"
            and (token.kind == "end" or token.name not in _TOKENIZER_SWITCH_TAGS)
        ):
            action, buffer_id, next_context, reprocess = transition = decide(
                context, token
            )
            in_scope_token = token._replace(
                reaches=bool(_get_end_tag_targets(context, token))
            )
            is_simple = not reprocess and transition == decide(context, in_scope_token)
            if (
                is_simple
                and action in (REPLACE_CONTEXT, OPEN, INSERT)
                and not _may_reopen_start_tag(context, token, transition)
            ):
                return action, buffer_id, fragment, next_context
            if (
                is_simple
                and action == CLOSE
                and not (context.owed or context.name == "table")
            ):
                return action, context.lane, self.end_tag(context.name), None
        return None, nesting.NOWHERE, None, None

    def _make_room(self, num_chars: int) -> None:
        self.characters_learnt += num_chars
        if self.characters_learnt > _REMEMBERED_CHARACTERS:
            self.characters_learnt = 0
            for cached_func in (self.element, self.token, self.shortcut):
                cached_func.cache_clear()


class MarkupView(_BaseView):
    """Serializes a page as a well-formed HTML document."""

    text = staticmethod(syntax.respell)

    def __init__(self, rules: CleanRules):
        super().__init__(rules)
        self.removed_attributes = {name.lower() for name in rules.attributes}
        self.removed_prefixes = tuple(
            prefix.lower() for prefix in rules.attribute_prefixes
        )

    def read(self, html: str) -> str:
        return "".join(_PageParser(self).read(html))

    def start_tag(self, name: str, attributes: dict[str, str], namespace: str) -> str:
        canonical_names = syntax.FOREIGN_ATTRIBUTES.get(namespace, {})
        attribute_markup = "".join(
            f' {canonical_names.get(key, key)}="{syntax.escape(value)}"'
            for key, value in attributes.items()
            if key not in self.removed_attributes
            and not key.startswith(self.removed_prefixes)
        )
        if namespace:
            return f"<{syntax.SVG_TAGS.get(name, name)}{attribute_markup}>"
        return (
            f"<{name}{attribute_markup}/>"
            if name in syntax.VOID_TAGS
            else f"<{name}{attribute_markup}>"
        )

    def end_tag(self, name: str) -> str:
        return (
            f"</{syntax.SVG_TAGS.get(name[1:], name[1:]) if name[0] == ':' else name}>"
        )

    def declaration(self, markup: str) -> str:
        return markup


class TextView(_BaseView):
    """Extracts a page's text in document order, excluding scripts and styles."""

    text = staticmethod(syntax.decode_entities)

    def __init__(self, rules: CleanRules, separator: str = ""):
        super().__init__(rules)
        self.removed_tags |= {"noscript", "script", "style"}
        self.separator = separator

    def read(self, html: str) -> str:
        return self.separator.join(filter(None, _PageParser(self).read(html)))


class ElementView(_BaseView):
    """Extracts ``(name, attribute names, class tokens, count)`` per distinct element signature."""

    def read(self, html: str) -> list[tuple]:
        counts = Counter(filter(None, _PageParser(self).read(html)))
        return [(*signature, count) for signature, count in counts.items()]

    def start_tag(self, name: str, attributes: dict[str, str], namespace: str) -> tuple:
        return name, tuple(attributes), tuple(dict.fromkeys(_parse_classes(attributes)))

    def raw_text(self, text: str) -> str:
        return ""


class _PageParser:
    """Parser for a single page. Holds the stack of open elements and the output buffers."""

    def __init__(self, view: _BaseView):
        self.view = view
        self.stack = [nesting.INITIAL_CONTEXT]
        self.open = nesting.OpenElements(self.stack)
        self.lanes: dict[int, deque] = defaultdict(deque)
        self.in_form = False
        # Start tags of removed elements that may need to be reopened, keyed by stack depth.
        self.resumable: dict[int, tuple[Token, object]] = {}

    def read(self, html: str) -> list:
        """Parse the whole page and return its fragments in document order."""
        html = html.replace("\r\n", "\n").replace("\r", "\n") if "\r" in html else html
        position = 0
        while position < len(html):
            position = self._read_markup(html, position)
        while len(self.stack) > 1:
            self._close()
        buffers = self.lanes
        head = self._framed("head", buffers[nesting.HEAD])
        body = (
            []
            if self.stack[0].name == "#frames"
            else self._framed("body", buffers[nesting.BODY])
        )
        content = [
            *buffers[nesting.BEFORE_HEAD],
            *head,
            *buffers[nesting.AFTER_HEAD],
            *body,
        ]
        root = self._framed("html", [*content, *buffers[nesting.AFTER_BODY]])
        return [*buffers[nesting.PROLOG], *root, *buffers[nesting.AFTER_HTML]]

    def _read_markup(self, html: str, start: int) -> int:
        """Consume tokens up to the first non-markup content and return the offset to resume at."""
        stack = self.stack
        index_entries = self.open.entries
        buffers = self.lanes
        context = self.stack[-1]
        render_text = self.view.text
        fast_path = self.view.shortcut
        for match in syntax.TOKEN.finditer(html, start):
            text, markup = match.groups()
            if text:
                if (
                    context.name in nesting.RESTRICTED_CONTEXTS
                    or context.comment_lane
                    or "\0" in text
                ):
                    self._place_text(text)
                    context = stack[-1]
                elif context.lane:
                    buffers[context.lane].append(render_text(text))
            action, buffer_id, fragment, next_context = fast_path(context, markup)
            if fragment:
                buffers[buffer_id].append(fragment)
            if action == OPEN:
                stack.append(next_context)
            elif action == CLOSE:
                stack.pop()
                if len(index_entries) > len(stack):
                    self.open.pop()
            elif action == REPLACE_CONTEXT:
                stack[-1] = next_context
            elif action is None and (position := self._place_markup(match)):
                return position
            context = stack[-1]
        return len(html)

    def _place(self, token: Token, fragment: object) -> None:
        stack, reprocess = self.stack, True
        while reprocess:
            action, buffer_id, next_context, reprocess = decide(stack[-1], token)
            if buffer_id:
                self.lanes[buffer_id].append(fragment)
            if action == OPEN:
                self.resumable[len(stack)] = token, fragment
                stack.append(next_context)
            elif action == CLOSE:
                self._close_and_settle()
            elif action == nesting.END_FORMATTING:
                self._end_formatting(token.name)
                if reprocess or not self.open.find(token.name):
                    stack[-1] = nesting.without_element_in_scope(stack[-1], token.name)
            elif action == REPLACE_CONTEXT:
                stack[-1] = next_context
            elif action == nesting.OPEN_IMPLIED:
                self._place(*self.view.token(f"<{next_context.name}>"))
            elif action == nesting.OPEN_AND_CLOSE:
                stack.append(next_context)
                self._close()

    def _end_formatting(self, name: str) -> None:
        """Close a formatting element, leaving the blocks inside it open."""
        stack = self.stack
        depth = self.open.find(name)
        top = self.open.top()
        if depth is None:
            return
        # A removed subtree ends here if its root is this element or an inline descendant of it.
        removed_depth = top.kept + 1
        to_reopen = []
        keep_count = max(top.special + 1, depth)
        if depth <= removed_depth < top.special:
            if (
                removed_depth == depth
                or stack[removed_depth].name not in _SPECIAL_OR_FORMATTING_TAGS
            ):
                open_depths = filter(
                    self.open.is_open, range(removed_depth + 1, keep_count)
                )
                reopen_depths = (
                    i
                    for i in open_depths
                    if stack[i].name in _SPECIAL_OR_FORMATTING_TAGS
                )
                to_reopen = [self.resumable[i] for i in reopen_depths]
                keep_count = removed_depth
        if keep_count > depth + 1:
            self.open.retire(name)
            stack[depth + 1] = nesting.with_pending_end_tag(stack[depth + 1], name)
        while len(stack) > (keep_count if keep_count > depth + 1 else depth):
            self._close_and_settle()
        for token, fragment in to_reopen:
            self._place(token, fragment)

    def _place_markup(self, match: re.Match) -> int | None:
        """Process a token on the slow path. If it consumes more input, return the end offset."""
        token, fragment = self.view.token(match[2], self.stack[-1].language)
        if token is None:
            return None
        html, name = match.string, token.name
        if any(map(self.open.find, _get_end_tag_targets(self.stack[-1], token))):
            token = token._replace(reaches=True)
        if name == "form" and not (token.language or token.reaches):
            # Forms cannot nest except in templates, so ignore start and end tags that don't alternate.
            if self.stack[-1].endable.isdisjoint(("select", "template")):
                if self.in_form == (token.kind == "start"):
                    return None
                self.in_form = not self.in_form
        elif name == "#cdata" and self.stack[-1].name[0] == ":":
            section = syntax.CDATA.match(html, match.end(1))
            self._place_text(syntax.escape(section[1]))
            return section.end()
        self._place(token, fragment)
        context = self.stack[-1]
        if token.kind != "start" or context.name != name:
            return None
        position = match.end()
        if name in syntax.SKIP_LEADING_NEWLINE_TAGS:
            position = syntax.LINE_END.match(html, position).end()
        if name not in syntax.RAW_TEXT:
            return position
        content = syntax.RAW_TEXT[name].match(html, position)
        if context.lane:
            render = (
                self.view.text if name in ("textarea", "title") else self.view.raw_text
            )
            self.lanes[context.lane].append(render(syntax.replace_nulls(content[0])))
        return content.end()

    def _place_text(self, text: str) -> None:
        """Insert text whose leading whitespace may belong in a different buffer from the rest."""
        content = text.lstrip(syntax.SPACE_CHARS)
        if content and self.stack[-1].name in syntax.TABLE_STRUCTURE_TAGS - {
            "colgroup"
        }:
            content = text
        if leading_space := text.removesuffix(content):
            self._place(_SPACE, self.view.text(leading_space))
        if content:
            self._place(_TEXT, self.view.text(content).replace("\0", ""))

    def _close_and_settle(self) -> None:
        """Close the innermost element, then apply the pending end tags of its ancestors."""
        pending_tags = deque(self._close())
        while pending_tags:
            action, _, next_context, reprocess = decide(
                self.stack[-1], Token("owed", pending_tags[0])
            )
            if not reprocess:
                pending_tags.popleft()
            if action == CLOSE:
                pending_tags.extendleft(reversed(self._close()))
            elif action == REPLACE_CONTEXT:
                self.stack[-1] = next_context

    def _close(self) -> tuple[str, ...]:
        """Close the innermost element and return its pending end tags."""
        closed, buffers = self.stack.pop(), self.lanes
        if len(self.open.entries) > len(self.stack):
            self.open.pop()
        if closed.lane:
            buffers[closed.lane].append(self.view.end_tag(closed.name))
            if closed.name == "table":
                buffers[closed.outside] = _merge_buffers(
                    buffers[closed.outside], buffers.pop(closed.lane)
                )
        return closed.owed

    def _framed(self, name: str, content: Iterable) -> list:
        """Wrap content in html, head or body, merging the attributes of repeated start tags."""
        start_tag = self.view.element(
            name, "", *self.lanes[nesting.ROOT_TAG_BUFFERS[name]]
        )
        return (
            [] if start_tag is None else [start_tag, *content, self.view.end_tag(name)]
        )


def _get_end_tag_targets(context: Context, token: Token) -> list[str]:
    """Return the element names that an end tag could close but the context does not track."""
    if token.kind != "end":
        return []
    has_rules = (
        token.name in syntax.END_TAG_BOUNDARIES
        or token.name in nesting.ROOT_TAG_BUFFERS
    )
    foreign_targets = [f":{token.name}"] if context.name[0] == ":" else []
    return foreign_targets if has_rules else [*foreign_targets, token.name]


def _may_reopen_start_tag(
    context: Context, token: Token, transition: nesting.Transition
) -> bool:
    """Return whether a dropped start tag must be reopened if a formatting element closes early."""
    is_dropped = (
        transition.action == OPEN
        and not transition.lane
        and token.name in _SPECIAL_OR_FORMATTING_TAGS
    )
    return is_dropped and not context.endable.isdisjoint(syntax.FORMATTING)


def _merge_buffers(first: deque, second: deque) -> deque:
    """Concatenate two buffers, copying only the shorter one to keep deeply nested tables cheap."""
    if len(first) >= len(second):
        first.extend(second)
        return first
    second.extendleft(reversed(first))
    return second


def _parse_classes(attributes: dict[str, str]) -> list[str]:
    return (
        _CLASS_TOKEN.findall(attributes["class"].lower())
        if "class" in attributes
        else []
    )

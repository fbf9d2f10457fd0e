"""A reference HTML tokenizer that scans its input character by character."""

import re
import string
from html import unescape

HTML_WHITESPACE = "\t\n\f\r "


class HtmlTokenizer:
    """Yields ``(kind, value)`` tokens. The consumer sets ``raw`` after a raw-text start tag."""

    def __init__(self, html):
        self.html = re.sub("\r\n?", "\n", html)
        self.at = 0
        self.raw = None
        self.attributes, self.self_closing = {}, False

    def __iter__(self):
        while self.at < len(self.html):
            start = self.at
            if self.raw:
                yield "text", self.raw_text()
            elif self.accept("<!--"):
                yield "comment", self.comment()
            elif self.tag_follows():
                yield from self.tag()
            elif self.accept("</>"):
                pass
            elif self.markup_follows():
                self.at += 1 if self.peek(2) == "<?" else 2
                data = self.until(">")
                self.accept(">")
                is_doctype = self.html[start : start + 9].lower() == "<!doctype"
                yield (
                    ("doctype", data[7:].strip().lower())
                    if is_doctype
                    else ("comment", data)
                )
            else:
                while self.peek() and not (self.tag_follows() or self.markup_follows()):
                    self.at += 1
                    self.until("<")
                yield "text", unescape(self.html[start : self.at])

    def peek(self, count=1):
        return self.html[self.at : self.at + count]

    def accept(self, text):
        matched = self.peek(len(text)) == text
        self.at += len(text) * matched
        return matched

    def until(self, delimiters):
        start = self.at
        while self.at < len(self.html) and self.html[self.at] not in delimiters:
            self.at += 1
        return self.html[start : self.at]

    def skip_space(self):
        while self.peek() and self.peek() in HTML_WHITESPACE:
            self.at += 1

    def tag_follows(self):
        lookahead = self.peek(3).replace("</", "<", 1)
        return (
            len(lookahead) > 1
            and lookahead[0] == "<"
            and lookahead[1] in string.ascii_letters
        )

    def markup_follows(self):
        return self.peek(2) in ("<!", "<?", "</") and self.peek(3) != "</"

    def named_tag_follows(self, prefix):
        return self.peek(len(prefix) + 1).lower() in [
            prefix + delimiter for delimiter in HTML_WHITESPACE + "/>"
        ]

    def tag(self):
        kind = "end" if self.accept("</") else "start"
        self.accept("<")
        name, self.attributes = self.until(HTML_WHITESPACE + "/>").lower(), {}
        while self.peek():
            self.self_closing = self.accept("/>")
            if self.self_closing or self.accept(">"):
                yield kind, name
                return
            self.at += 1
            if self.html[self.at - 1] not in HTML_WHITESPACE + "/":
                key = self.html[self.at - 1] + self.until(HTML_WHITESPACE + "/>=")
                self.attributes.setdefault(key.lower(), self.attribute_value())

    def attribute_value(self):
        self.skip_space()
        if not self.accept("="):
            return ""
        self.skip_space()
        quote = next((char for char in "\"'" if self.accept(char)), "")
        value = self.until(quote or HTML_WHITESPACE + ">")
        self.accept(quote)

        def decode_entity(entity):
            decoded = unescape(entity[0])
            return decoded if len(decoded) == 1 or entity[0][1] == "#" else entity[0]

        return re.sub("&#?[0-9A-Za-z]+[;=]?", decode_entity, value)

    def comment(self):
        start = self.at
        if self.accept(">") or self.accept("->"):
            return ""
        while (
            self.peek(4) not in ("", "-", "--", "--!", "--!>") and self.peek(3) != "-->"
        ):
            self.at += 1
        data = self.html[start : self.at]
        self.at += 3 if self.peek(3) == "-->" else 4
        return data

    def raw_text(self):
        name, start, escape_level, self.raw = self.raw, self.at, 0, None
        while self.until("<-") or self.peek():
            if self.named_tag_follows(f"</{name}"):
                if escape_level < 2:
                    break
                escape_level = 1
            elif name == "script" and self.peek(4) == "<!--":
                escape_level = max(escape_level, 1)
            elif self.peek(3) == "-->":
                escape_level = 0
            elif escape_level and self.named_tag_follows("<script"):
                escape_level = 2
            self.at += 1
        data = self.html[start : self.at]
        return unescape(data) if name in ("textarea", "title") else data

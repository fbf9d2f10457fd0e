"""Cleaning rules that define which HTML elements and attributes are boilerplate."""

import logging
import re
from collections.abc import Mapping
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, Row

log = logging.getLogger(__name__)

# Maps each rule_kind value in a rule table to the CleanRules field it populates.
RULE_KINDS = {
    "tag": "tags",
    "class": "classes",
    "class_keyword": "class_keywords",
    "attribute_prefix": "attribute_prefixes",
    "attribute": "attributes",
}

# Attribute prefixes removed when the settings file specifies none: data, event and microdata
# attributes. "area-" is intentional and does not match ARIA attributes.
DEFAULT_ATTRIBUTE_PREFIXES = ("area-", "data-", "item", "on")

# Rules are serialized with every task, so a rule table must stay as small as a settings file.
MAX_RULES = 10_000


@dataclass(frozen=True)
class CleanRules:
    """Elements and attributes to remove. Entries are plain names, not CSS selectors or regexes.

    Attributes:
        tags: Elements removed along with their subtrees. Case-insensitive.
        classes: An element with one of these class tokens is removed. Case-insensitive.
        class_keywords: An element is removed if a lower-cased class token starts with ``^x``,
            ends with ``x$`` or contains ``x``. Keywords with uppercase letters never match.
        attribute_prefixes: Attributes removed by name prefix. Case-insensitive.
        attributes: Attributes removed by exact name. Case-insensitive.
        class_exempt_tags: Elements that are never removed because of their class.
    """

    tags: tuple[str, ...] = ()
    classes: tuple[str, ...] = ()
    class_keywords: tuple[str, ...] = ()
    attribute_prefixes: tuple[str, ...] = ()
    attributes: tuple[str, ...] = ()
    class_exempt_tags: tuple[str, ...] = ("body",)

    @classmethod
    def from_lists(cls, lists: Mapping[str, list | None]) -> "CleanRules":
        """Build rules from the ``remove_selectors`` section of a settings file."""
        values = {"attribute_prefixes": DEFAULT_ATTRIBUTE_PREFIXES}
        for name, entries in lists.items():
            if name not in {field.name for field in fields(cls)}:
                raise ValueError(f"remove_selectors has no list called {name!r}")
            if entries and not isinstance(entries, list | tuple):
                raise ValueError(f"remove_selectors.{name} must be a list")
            values[name] = tuple(sorted({str(entry) for entry in entries or ()}))
        rules = cls(**values)
        for entry in rules.doubtful_entries():
            log.warning(
                "Cleaning rule %r is taken literally and will hardly ever match", entry
            )
        return rules

    @classmethod
    def from_table(cls, rules_df: DataFrame, rule_set: str) -> "CleanRules":
        """Load one rule set from a ``rule_set, rule_kind, rule_value`` table."""
        rows = collect_rules(rules_df.filter(rules_df.rule_set == rule_set))
        return cls(
            **{
                name: tuple(row.rule_value for row in rows if row.rule_kind == kind)
                for kind, name in RULE_KINDS.items()
            }
        )

    def class_pattern(self) -> str:
        """Build a Python- and Java-compatible regex matching class tokens that trigger removal."""
        exact_patterns = [f"^{re.escape(name.lower())}$" for name in self.classes]
        return (
            "|".join([*exact_patterns, *map(_keyword_pattern, self.class_keywords)])
            or "(?!)"
        )

    def doubtful_entries(self) -> list[str]:
        """Return entries that look like selectors or regexes and may not match as intended."""
        return [
            *(tag for tag in self.tags if re.search(r"[\s>.#\[]", tag)),
            *(name for name in self.classes if re.search(r"^[.#]|\s", name)),
            *(
                word
                for word in self.class_keywords
                if re.search(r"[A-Z\s]|^\^.*\$$", word)
            ),
        ]


NO_RULES = CleanRules()


def collect_rules(rules_df: DataFrame) -> list[Row]:
    """Collect the distinct rules in sorted order. Raise if there are more than ``MAX_RULES``."""
    rows = (
        rules_df.select("rule_set", "rule_kind", "rule_value")
        .distinct()
        .take(MAX_RULES + 1)
    )
    if len(rows) > MAX_RULES:
        raise ValueError(f"A rule table may hold at most {MAX_RULES} different rules")
    return sorted(rows)


def _keyword_pattern(keyword: str) -> str:
    if keyword.startswith("^"):
        return f"^{re.escape(keyword[1:])}"
    return (
        f"{re.escape(keyword[:-1])}$" if keyword.endswith("$") else re.escape(keyword)
    )

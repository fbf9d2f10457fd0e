"""In-memory Python reference implementations of every exact query, as methods named after them."""

import hashlib
import json
import re
from collections import Counter, defaultdict
from functools import cache, cached_property

import pyarrow.parquet as pq

from tests.brute_force import files, markup
from tests.brute_force.markup import UNICODE_WHITESPACE

LABELS = ("article", "error", "unknown")
QUESTION = (
    "\n\n[Question]\nClassify the text above strictly into one of the following labels:\n"
    "- article\n- error\n- unknown\n\nLabel:\n"
)


def size(text):
    return len((text or "").encode())


def host(url):
    return (
        re.split("[/?#:]", url.split("://", 1)[1])[0].lower()
        if url and "://" in url
        else ""
    )


def parse_archive_date(path):
    match = re.search(r"CC-NEWS-([0-9]{14})-[0-9]{5}\.warc\.gz", path)
    return (int(match[1][:4]), int(match[1][4:6])) if match else (None, None)


def predict_keyword_label(text):
    if re.search("not found|access denied", text, re.IGNORECASE | re.ASCII):
        return "error"
    return "article" if size(text) >= 300 else "unknown"


def parse_answer(raw_answer):
    """Return the answer without the echoed prompt, and the label parsed from it."""
    answer = raw_answer.split("Label:\n")[-1]
    words = [word.lower() for word in re.findall("[A-Za-z]+", answer)]
    return answer, next((word for word in words if word in LABELS), "unknown")


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def safe_divide(numerator, denominator):
    return numerator / denominator if denominator else None


class CrawlReference:
    def __init__(self, tables_dir):
        self.tables_dir = str(tables_dir)
        self.clean = cache(
            lambda html, rule_set="default": markup.clean(html, self.rules(rule_set))
        )
        self.full_text = cache(markup.full_text)
        self.table = cache(self._read_table)

    def _read_table(self, name):
        rows = pq.read_table(f"{self.tables_dir}/{name}.parquet").to_pylist()
        return list({repr(row): tuple(row.values()) for row in rows}.values())

    def model_text(self, html):
        return markup.truncate_utf8(self.full_text(html))

    def rules(self, rule_set="default", kind=None):
        table = self.table("clean_rules")
        return [
            (k, value) for s, k, value in table if s == rule_set and kind in (None, k)
        ]

    # Manifests and ledgers

    def list_archives(self):
        lines = [
            (path.strip(UNICODE_WHITESPACE), y, m)
            for path, y, m in self.table("manifest_lines")
        ]
        paths_by_key = group_by_key(
            ((y, m, path.split("/")[-1]), path) for path, y, m in lines if path
        )
        return [
            (
                *key,
                min(paths),
                None not in parse_archive_date(min(paths)),
                *parse_archive_date(min(paths)),
                wrc_name,
            )
            for key, paths in paths_by_key.items()
            for wrc_name in [key[2].replace(".warc.gz", ".wrc.gz", 1)]
        ]

    @cached_property
    def ledger(self):
        lines = self.table("completed_lines")
        return {
            (y, m, name.strip(UNICODE_WHITESPACE))
            for name, y, m in lines
            if name.strip(UNICODE_WHITESPACE)
        }

    @cached_property
    def outputs(self):
        return {
            (int(match[1]), int(match[2]), match[3]): files.parse_wrc_entries(data)
            for path, _, data in self.table("wrc_files")
            if (
                match := re.fullmatch(
                    f"([0-9]{{4}})/([0-9]{{2}})/([^/{UNICODE_WHITESPACE}]+)", path
                )
            )
        }

    def ledger_audit(self):
        manifest_keys = {
            (row[0], row[1], row[7]) for row in self.list_archives() if row[4]
        }
        for key in manifest_keys | self.ledger | set(self.outputs):
            entries = self.outputs.get(key)
            state = (
                "missing"
                if entries is None
                else "damaged" if None in entries else "sound"
            )
            count = None if entries is None else len(entries) - entries.count(None)
            yield *key, key in manifest_keys, key in self.ledger, state, count

    # Archive records

    def select_responses(self):
        for archive, index, lines, content in self.table("warc_records"):
            headers = files.parse_header_lines(lines)
            if headers.get("WARC-Type") == "response":
                yield archive, index, headers.get("WARC-Target-URI", ""), content

    @cached_property
    def messages(self):
        return [
            row for row in self.select_responses() if files.split_http_message(row[3])
        ]

    def clean_message(self, content):
        return self.clean(files.decode(files.split_http_message(content)[1]))

    def http_bodies(self):
        for *key, content in self.select_responses():
            parts = files.split_http_message(content)
            yield *key, parts and files.decode(parts[1]), parts is None

    def clean_records(self):
        return [(*key, self.clean_message(content)) for *key, content in self.messages]

    def response_profile(self):
        body_sizes = group_by_key(
            (
                files.parse_http_fields(content)[:2],
                len(files.split_http_message(content)[1]),
            )
            for *_, content in self.messages
        )
        return [(*key, len(group), sum(group)) for key, group in body_sizes.items()]

    def resolve_redirects(self):
        targets = {}
        for _, _, url, content in sorted(self.messages):
            status, _, location = files.parse_http_fields(content)
            targets[url] = (
                location if status in (301, 302, 303, 307, 308) and url else ""
            )
        for start_url in filter(targets.get, targets):
            url, visited = start_url, set()
            while targets.get(url) and url not in visited:
                visited.add(url)
                url = targets[url]
            outcome = "page" if url in targets else "missing"
            yield (
                (start_url, "loop", None, None)
                if url in visited
                else (start_url, outcome, url, len(visited))
            )

    def labels_by_http_status(self):
        texts_by_status = group_by_key(
            (
                files.parse_http_fields(content)[0],
                self.model_text(self.clean_message(content)),
            )
            for *_, content in self.messages
        )
        for status, group in texts_by_status.items():
            for label, count in Counter(
                predict_keyword_label(t) if t else "no_text" for t in group
            ).items():
                yield status, label, count, count / len(group)

    # Cleaning

    def _map_raw_pages(self, func):
        return [
            (page_id, url, func(html)) for page_id, url, html in self.table("raw_pages")
        ]

    def _pruned_by(self, kind):
        return self._map_raw_pages(
            lambda html: markup.prune(html, self.rules(kind=kind))
        )

    def strip_comments(self):
        return self._map_raw_pages(markup.strip_comments)

    def normalize_html(self):
        return self._map_raw_pages(markup.prune)

    def drop_tags(self):
        return self._pruned_by("tag")

    def drop_classes(self):
        return self._pruned_by("class")

    def drop_class_keywords(self):
        return self._pruned_by("class_keyword")

    def strip_attribute_prefixes(self):
        return self._pruned_by("attribute_prefix")

    def strip_attribute_names(self):
        return self._pruned_by("attribute")

    def clean_html(self):
        return self._map_raw_pages(self.clean)

    @cached_property
    def raw_pages(self):
        return [row for row in self.table("raw_pages") if row[2] is not None]

    @cached_property
    def raw_elements(self):
        pages = [
            (page_id, markup.strip_comments(html))
            for page_id, _, html in self.raw_pages
        ]
        return [
            (page_id, element)
            for page_id, html in pages
            for element in markup.parse_elements(html)
        ]

    def rule_hits(self):
        for rule_set, kind, value in self.table("clean_rules"):
            count_hits = len if kind.startswith("attribute") else bool
            hits = [
                (p, count_hits(markup.find_rule_matches(kind, value, e)))
                for p, e in self.raw_elements
            ]
            yield rule_set, kind, value, sum(n for _, n in hits), len(
                {p for p, n in hits if n}
            )

    def removed_class_tokens(self):
        rules = self.rules(kind="class") + self.rules(kind="class_keyword")
        page_ids_by_token = group_by_key(
            (token, page_id)
            for page_id, element in self.raw_elements
            for token in {
                token
                for rule in rules
                for token in markup.find_rule_matches(*rule, element)
            }
        )
        return [
            (token, len(group), len(set(group)))
            for token, group in page_ids_by_token.items()
        ]

    def compare_rule_sets(self):
        for page_id, url, html in self.raw_pages:
            default, trial = (
                self.full_text(self.clean(html, name)) for name in ("default", "trial")
            )
            if default != trial:
                yield page_id, url, size(default), size(trial), markup.truncate_utf8(
                    default
                ) != markup.truncate_utf8(trial)

    def cleaning_yield_by_host(self):
        for hostname, pages in group_by_key(
            (host(url), html) for _, url, html in self.raw_pages
        ).items():
            cleaned = [self.clean(html) for html in pages]
            raw_bytes = sum(map(size, pages))
            cleaned_bytes = sum(map(size, cleaned))
            text_bytes = sum(size(self.full_text(html)) for html in cleaned)
            yield hostname, len(
                pages
            ), raw_bytes, cleaned_bytes, text_bytes, safe_divide(
                cleaned_bytes, raw_bytes
            )

    def overcleaned_pages(self):
        for page_id, url, html in self.raw_pages:
            bytes_before = size(self.full_text(html))
            bytes_after = size(self.full_text(self.clean(html)))
            if 5 * bytes_after < bytes_before:
                yield page_id, url, bytes_before, bytes_after

    def boilerplate_free_text(self):
        for page_id, url, html in self.table("pages"):
            if text := self.model_text(self.clean(html)):
                yield page_id, url, text

    # Stored pages

    @cached_property
    def stored(self):
        return sorted(self.table("stored_pages"), key=lambda row: (row[2], row[0]))

    @cached_property
    def by_archive(self):
        return group_by_key((row[1], row) for row in self.stored)

    @cached_property
    def texts(self):
        return {
            row[0]: text for row in self.stored if (text := self.model_text(row[4]))
        }

    @cached_property
    def stored_elements(self):
        return {
            row[0]: markup.parse_elements(row[4])
            for row in self.stored
            if row[4] is not None
        }

    def surviving_markup(self):
        page_ids_by_markup = group_by_key(
            ((element.name, attribute), page_id)
            for page_id, elements in self.stored_elements.items()
            for element in elements
            for attribute in ["", *element.attributes]
        )
        return [
            (*key, len(group), len(set(group)))
            for key, group in page_ids_by_markup.items()
        ]

    def frequent_class_tokens(self):
        pages = self.stored_elements.values()
        token_sets = [
            {t for e in page if e.name != "body" for t in e.classes} for page in pages
        ]
        counts = Counter(token for tokens in token_sets for token in tokens)
        return [
            (token, count)
            for token, count in counts.items()
            if count * 100 >= len(pages)
        ]

    def head_per_archive(self):
        for pages in self.by_archive.values():
            yield from (
                (*row[:3], n, *row[3:]) for n, row in enumerate(pages[:100], start=1)
            )

    def write_pages(self):
        for archive, pages in self.by_archive.items():
            yield archive, *parse_archive_date(archive), len(pages), sum(
                size(row[4]) for row in pages
            )

    def replace_archive_pages(self):
        replaced_archives = {row[0] for row in self.table("warc_records")}
        unchanged_rows = [
            (*row[1:], False) for row in self.stored if row[1] not in replaced_archives
        ]
        return unchanged_rows + [(*row, True) for row in self.clean_records()]

    def page_table_snapshots(self):
        original_rows = [(*row[1:], False) for row in self.stored]
        snapshots = {
            "stopped": original_rows,
            "committed": self.replace_archive_pages(),
            "pinned": original_rows,
        }
        for snapshot, table in snapshots.items():
            for archive, pages in group_by_key((row[0], row) for row in table).items():
                new_page_count = sum(row[4] for row in pages)
                html_bytes = sum(size(row[3]) for row in pages)
                yield snapshot, archive, len(pages), new_page_count, html_bytes

    def reclean_stored_pages(self):
        for page_id, archive, _, url, html in self.stored:
            yield page_id, archive, url, self.clean(html, "trial"), self.clean(
                html, "trial"
            ) != html

    @cached_property
    def writable(self):
        pages = [
            (page_id, archive, url or "", html)
            for page_id, archive, _, url, html in self.stored
        ]
        return [row for row in pages if row[3] is not None and "\n" not in row[2]]

    def write_wrc(self):
        return [
            (archive, url, size(html), html) for _, archive, url, html in self.writable
        ]

    def truncate_text(self):
        for doc_id, text, *_ in self.table("documents"):
            truncated = markup.truncate_utf8(text)
            yield doc_id, truncated, (
                None if text is None else size(text) - size(truncated)
            )

    def extract_text(self):
        return [
            (page_id, url, markup.text(html))
            for page_id, _, _, url, html in self.stored
        ]

    def model_texts(self):
        for page_id, _, _, url, html in self.stored:
            if page_id in self.texts:
                yield page_id, url, self.texts[page_id], self.texts[
                    page_id
                ] != self.full_text(html)

    def build_prompts(self):
        return [
            (page_id, f"[text]\n{text}{QUESTION}")
            for page_id, text in self.texts.items()
        ]

    # Scoring

    @cached_property
    def batches(self):
        batches = {}
        for archive, pages in self.by_archive.items():
            ids = [row[0] for row in pages if row[0] in self.texts]
            batches |= {
                (archive, i // 4): ids[i : i + 4] for i in range(0, len(ids), 4)
            }
        return batches

    def _failure(self, ids):
        batch_text = "".join(self.texts[page_id] for page_id in ids)
        return (
            "raised"
            if size(batch_text) > 5000
            else "wrong_count" if "\x1c" in batch_text else None
        )

    def validate_stored_pages(self):
        for page_id, archive, _, url, html in self.stored:
            if page_id in self.texts:
                yield page_id, archive, url, predict_keyword_label(
                    self.texts[page_id]
                ), html

    def split_scoring_failures(self):
        for ids in self.batches.values():
            failure = self._failure(ids)
            yield from (
                (p, None if failure else predict_keyword_label(self.texts[p]), failure)
                for p in ids
            )

    def retry_halved_batches(self):
        queue = [(ids, 1) for ids in self.batches.values()]
        for ids, depth in queue:
            if not self._failure(ids):
                yield from (
                    (page_id, predict_keyword_label(self.texts[page_id]), depth)
                    for page_id in ids
                )
            elif len(ids) == 1:
                yield ids[0], None, depth
            else:
                middle = len(ids) - len(ids) // 2
                queue += [(ids[:middle], depth + 1), (ids[middle:], depth + 1)]

    def score_with_deadline(self):
        aborted_calls = Counter()
        for (archive, _), ids in sorted(self.batches.items()):
            if aborted_calls[archive] or any(
                {"\x1c", "\u200b"} <= set(self.texts[p]) for p in ids
            ):
                aborted_calls[archive] += 1
                outcome = "skipped" if aborted_calls[archive] > 2 else "timed_out"
                yield from ((page_id, archive, outcome, None) for page_id in ids)
            else:
                yield from (
                    (
                        page_id,
                        archive,
                        "labelled",
                        predict_keyword_label(self.texts[page_id]),
                    )
                    for page_id in ids
                )

    def cache_model_answers(self):
        bodies = [
            files.decode(files.split_http_message(row[3])[1]) for row in self.messages
        ]
        cached_texts = set()
        for run_no, rule_set in [(1, "default"), (2, "trial")]:
            text_counts = Counter(
                filter(None, (self.model_text(self.clean(b, rule_set)) for b in bodies))
            )
            for text, page_count in text_counts.items():
                digest = hashlib.sha256(
                    f"[text]\n{text}{QUESTION}".encode()
                ).hexdigest()
                yield run_no, digest, page_count, predict_keyword_label(text), int(
                    text not in cached_texts
                )
            cached_texts |= set(text_counts)

    # Logged model calls

    @cached_property
    def calls(self):
        """Map each batch to its sorted ``(slot, page_id)`` items, outcome, answers and reply time."""
        replies = {
            batch: (body, replied_at)
            for batch, _, body, replied_at in self.table("model_replies")
        }
        calls = {}
        items_by_batch = group_by_key(
            (batch, (slot, page_id))
            for batch, slot, page_id, _ in self.table("batch_items")
        )
        for batch, items in items_by_batch.items():
            body, replied_at = replies.get(batch, (None, None))
            answers = parse_reply_answers(body)
            if answers is None:
                outcome = "no_reply" if body is None else "bad_body"
            else:
                outcome = "ok" if len(answers) == len(items) else "wrong_count"
            calls[batch] = sorted(items), outcome, answers, replied_at
        return calls

    def check_replies(self):
        for batch, (items, outcome, answers, _) in self.calls.items():
            yield batch, len(items), None if answers is None else len(answers), outcome

    def attach_answers(self):
        for batch, (items, outcome, answers, _) in self.calls.items():
            for item, raw_answer in zip(items, answers if outcome == "ok" else []):
                yield batch, *item, *parse_answer(raw_answer)

    @cached_property
    def labels(self):
        oldest_first = sorted(
            self.attach_answers(), key=lambda row: (self.calls[row[0]][3], row)
        )
        return {page_id: label for _, _, page_id, _, label in oldest_first}

    @cached_property
    def sent(self):
        return {row[2] for row in self.table("batch_items")}

    @cached_property
    def verdicts(self):
        valid_rows = [row for row in self.table("page_labels") if row[1] in LABELS]
        valid_rows.sort(key=lambda row: (row[2], -LABELS.index(row[1])))
        return {page_id: label for page_id, label, _ in valid_rows}

    def rescore_unlabelled(self):
        for page_id, text in self.texts.items():
            origin = (
                "kept"
                if page_id in self.labels
                else "retried" if page_id in self.sent else "new"
            )
            yield page_id, self.labels.get(page_id, predict_keyword_label(text)), origin

    def relabel_changed_pages(self):
        html_by_page = {row[0]: row[4] for row in self.stored}
        for page_id, label in self.labels.items():
            text = self.model_text(self.clean(html_by_page.get(page_id), "trial"))
            if not text:
                yield page_id, label, "dropped", None
            elif text == self.model_text(html_by_page[page_id]):
                yield page_id, label, "kept", label
            else:
                yield page_id, label, "rescored", predict_keyword_label(text)

    def write_labelled(self):
        for page_id, archive, url, html in self.writable:
            if page_id in self.labels:
                yield page_id, archive, f"{url}\n{self.labels[page_id]}\n{size(html)}\n{html}\n\n"

    def export_articles(self):
        for page_id, archive, _, url, html in self.stored:
            if self.labels.get(page_id) == "article" and page_id in self.texts:
                yield page_id, archive, url, self.full_text(html)

    def validation_funnel(self):
        for archive, pages in self.by_archive.items():
            ids = {row[0] for row in pages}
            with_text = ids & set(self.texts)
            labelled = ids & set(self.labels)
            truncated = [row for row in pages if size(self.full_text(row[4])) > 2000]
            stages = (
                ids,
                with_text,
                truncated,
                ids & self.sent,
                labelled,
                with_text - labelled,
            )
            yield archive, *map(len, stages)


def parse_reply_answers(body):
    """Return the answers in a reply, or None if it is missing or malformed."""
    try:
        reply = json.loads(body, parse_constant=int)
    except (TypeError, ValueError):
        return None
    answers = reply.get("answers") if isinstance(reply, dict) else None
    return (
        answers
        if isinstance(answers, list) and all(type(a) is str for a in answers)
        else None
    )

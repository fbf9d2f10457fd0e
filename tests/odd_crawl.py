"""A small synthetic crawl for tests, consisting mostly of edge cases and deliberately corrupted data."""

import gzip
import json

from tests.builders import (
    ARTICLE_TEXT,
    build_archive,
    archive_name,
    archive_path,
    build_wrc_entry,
    build_warc_headers,
    build_http_response,
    timestamp_at,
    out_name,
    record,
    build_wrc_file,
)

PAGES = [
    None,
    "",
    " \x0b\xa0\n",
    "<script>only()</script>",
    f"<title>T &amp; t</title><p class='lead Lead'>{ARTICLE_TEXT}<p>more<nav>menu</nav>",
    f"<html class='ADS'><p>{ARTICLE_TEXT}",
    f"<body class='ad'><div class='address\xa0x .googleAd'>{ARTICLE_TEXT}</div>left<ul><li>a<li>b",
    "<h1>404 NOT\tFound</h1><!-- a\nb --><img src=x srcset=y><!-- open",
    "<p>" + "가" * 700 + "<div class=related>tail</div>",
    "<p>a" + "é" * 1200 + "</p><form><p>x</form>",
    "<p>" + "b" * 1999 + " c</p><figure>caption</figure>",
    '<p>field\x1cseparator {0} %s \\ "quoted" Label:\n article</p>',
    "<table border=1 onClick=f() online><tr><td DATA-x=1 aria-label=l>a<td>b</table>"
    "\r\n<pre>\n\n x",
    "<div class=tool-bar>" * 300 + "deep",
    "<!<!-- x -->-- formed -->text<a href='<!-- y -->' class='lead$er Promo'>link",
]
URLS = [
    None,
    "",
    "/relative",
    "HTTP://Big.Example:8080/a?b#c",
    "http://big.example/",
    " http://padded.example/ ",
    "http://broken.example/a\nb",
]
ARCHIVES = [
    archive_name(1),
    "",
    "a/../b =%41+*é:",
    "_x.warc.gz",
    "_x.wrc.gz",
    "007",
    "ü" * 200,
]

RULES = [
    *(
        ("default", "tag", tag)
        for tag in ("NAV", "nav", "form", "img", "script", "body > a")
    ),
    *(("default", "class_keyword", word) for word in ("^ad", "share", "Lead", "d x")),
    *(("default", "attribute_prefix", prefix) for prefix in ("data-", "ON", "area-")),
    *(("default", "attribute", name) for name in ("src", "Border", "href", "href")),
    ("default", "class", ".googleAd"),
    ("default", "colour", "p"),
    *(("trial", "class_keyword", word) for word in ("-bar$", "^lead$")),
    *(("trial", "class", name) for name in ("related", "PROMO")),
    ("trial", "tag", "figure"),
    *(
        ("everything", kind, "")
        for kind in ("attribute_prefix", "class_keyword", "tag")
    ),
]

HTTP_MESSAGES = [
    None,
    b"",
    b"no separator at all",
    b"\r\n\r\n",
    b"HTTP/2 404\nCONTENT-TYPE:  Text/HTML ; charset=x\nContent-Type: b\n\n<p>not found",
    b"HTTP/1.1 200 OK\n\nearly\r\n\r\nlate",
    b"X: \xe9\xf0\r\nContent-Type:\r\n\r\nbad \xed\xa0\x80 \xf0\x9f \xc0 bytes",
    b"HTTP/1.1  200\r\n\r\nWARC/1.0\r\nWARC-Type: response\r\n\r\n",
    *(build_http_response(page, 200, "Content-Type: text/html") for page in PAGES[1:]),
]
WARC_HEADERS = [
    [],
    [None, "WARC-Type", ":", " : x : y "],
    ["warc-type: response"],
    ["WARC-Type: Response"],
    ["WARC-Type: response", "WARC-Type: request"],
    [
        "WARC-Type: request",
        "\xa0WARC-Type\t:\x85response ",
        "WARC-Type",
        "WARC-Date: 2025-04-01",
    ],
    [
        "WARC-Type:response",
        "WARC-Target-URI: a",
        "WARC-Target-URI: http://b:80/",
        "WARC-Date: x",
    ],
]
REDIRECTS = [
    *((f"chain{n}", 301, f"chain{n + 1}") for n in range(140)),
    ("chain140", 200, "ignored"),
    *((f"fan{n}", 302, "chain138") for n in range(300)),
    ("self", 302, "self"),
    *((f"ring{n}", 307, f"ring{(n + 1) % 3}") for n in range(3)),
    ("tail", 308, "ring1"),
    ("lost", 303, "nowhere"),
    ("blank", 301, " "),
    ("changed", 200, ""),
    ("changed", 301, "blank"),
    ("", 301, "chain0"),
]
REPLIES = [
    None,
    "",
    "Bad gateway",
    '{"answers": ["article", "error"]',
    '{"answers": ["article", "error"]} x',
    '{"answers": ["article", "error"]}, {}',
    '[{"answers": ["article", "error"]}]',
    '{"answers": ["article", "error",]}',
    "{'answers': ['article', 'error']}",
    '{"answers": ["article", "error"], "x": NaN}',
    '{"Answers": ["article", "error"]}',
    '{"answers": ["article", null]}',
    '{"answers": ["article", 1]}',
    '{"answers": ["article", ["error"]]}',
    '{"answers": "ab"}',
    '{"answers": []}',
    '{"answers": ["article"]}',
    *(
        json.dumps({"id": {"answers": 1}, "answers": answers})
        for answers in [
            ["- article\n- error\nLabel:\n ERROR.", "articles, or an éarticle_"],
            ["Label:\nerror Label:\n", "un\N{KELVIN SIGN}nown 1article"],
            ["error", "article"],
            ["article", "article"],
        ]
        * 6
    ),
]


def build_tables() -> dict[str, list[tuple]]:
    pages = [(n, URLS[n % len(URLS)], html) for n, html in enumerate(PAGES)]
    stored_pages = [
        (
            n - 5,
            ARCHIVES[n % 7 if n < 60 else 0],
            n % 11,
            URLS[n // 2 % 7],
            PAGES[n % len(PAGES)],
        )
        for n in range(170)
    ]
    batch_items = [
        (batch, slot, (batch * 7 + slot) % 37, timestamp_at())
        for batch in range(-1, len(REPLIES) - 1)
        for slot in (9, 2)
    ]
    replies = [
        (batch, 500, body, timestamp_at(batch % 3 * 24))
        for batch, body in enumerate(REPLIES)
    ]
    labels = [None, "Article", "unknown", "error", "article"]
    return {
        **_files(),
        "clean_rules": RULES,
        "pages": pages,
        "raw_pages": pages,
        "documents": [(n, html) for n, _, html in pages],
        "stored_pages": stored_pages + stored_pages[:9] * 3,
        "warc_records": _records() + _records()[:25],
        "batch_items": batch_items + batch_items[::3],
        "model_replies": replies + replies[::2],
        "page_labels": [
            (n % 23, labels[n % 5], timestamp_at(n % 2)) for n in range(70)
        ],
    }


def _records() -> list[tuple]:
    messages = [
        (build_warc_headers(f"http://a.example/{n % 5}"), m)
        for n, m in enumerate(HTTP_MESSAGES)
    ]
    messages += [(headers, build_http_response("<p>x")) for headers in WARC_HEADERS]
    redirects = [
        (
            build_warc_headers(url),
            build_http_response("", status, f"LOCATION: {target} "),
        )
        for url, status, target in REDIRECTS
    ]
    return [
        *((ARCHIVES[2], n, *message) for n, message in enumerate(messages)),
        *((archive_name(9), n, *message) for n, message in enumerate(redirects)),
        (ARCHIVES[3], 0, build_warc_headers(kind="request"), b"GET /"),
    ]


def _files() -> dict[str, list[tuple]]:
    valid_archive = build_archive(*PAGES[1:])
    mixed_archive = gzip.compress(
        b"".join(record(message) for message in HTTP_MESSAGES[1:])
    )
    payloads = [
        valid_archive,
        mixed_archive,
        build_archive(),
        b"",
        b"plain text",
        mixed_archive[:-200],
        mixed_archive[:300] + b"\xff" * 9 + mixed_archive[309:],
        valid_archive + b"junk",
        gzip.compress(record(build_http_response("a")).replace(b"\r\n", b"\n") + b"\r"),
        gzip.compress(
            record(build_http_response("a")) + b"WARC/1.0\r\nContent-Length: -1\r\n\r\n"
        ),
        gzip.compress(
            record(build_http_response("a"))
            + record(build_http_response("cut off"))[:-9]
        ),
        *[build_archive("<p>Access denied")] * 4,
    ]
    responses = [
        (archive_path(n), 200, str(len(data) or 1), data)
        for n, data in enumerate(payloads)
    ]
    responses += [
        (archive_path(20), 404, "9", None),
        (archive_path(21), None, None, None),
        (archive_path(22), 200, "5", None),
        (archive_path(23), 200, None, valid_archive),
        (archive_path(24), 200, "0", valid_archive),
        (archive_path(25), 200, "7\n", valid_archive),
        (archive_path(26), 200, "9" * 19, valid_archive),
        (f"other/{archive_name(11)}", 200, str(len(valid_archive)), valid_archive),
        (
            f"odd folder/_é {archive_name(30)}.1",
            200,
            str(len(valid_archive)),
            valid_archive,
        ),
        ("misnamed.warc.gz", 200, str(len(valid_archive)), valid_archive),
    ]
    manifest = [(path, 2025, 3) for path, *_ in responses] + [
        (archive_path(40), 2025, 3)
    ]
    manifest += [
        (path, 2025, 3) for path in (f"\xa0{archive_path(0)}\r", archive_path(1))
    ]
    manifest += [
        (path, 2025, 4) for path in (f"other/{archive_name(11)}", archive_path(14))
    ]
    manifest += [("", 2025, 3), ("\r", 2025, 3), (" ", 2025, 5)]
    wrc_contents = [
        build_wrc_file(*PAGES[1:]),
        build_wrc_file(*["<p>short", "<br>", ARTICLE_TEXT] * 40),
        build_wrc_file(),
        b"",
        b"plain text",
        build_wrc_file(*PAGES[1:])[:-60],
        gzip.compress(
            b"u\nabc\n<p>x\n \n\n \xc2\xa003\r\n<p\xffrest\nskipped\n u \n2\nok\n\n"
        ),
        gzip.compress(build_wrc_entry("u", "whole")[:-2]),
        gzip.compress(
            build_wrc_entry("u", "whole") + build_wrc_entry("u", "short")[:-3]
        ),
        gzip.compress(build_wrc_entry("u", "whole") + b"\n"),
    ]
    outputs = [
        (f"2025/03/{out_name(n + 12)}", data) for n, data in enumerate(wrc_contents)
    ]
    outputs += [
        (path, build_wrc_file("x"))
        for path in ("2025/06/_é+%41", "2025/03/a b", "stray", "2025/3/x")
    ]
    completed_lines = [
        f" {out_name(14)}\r",
        out_name(14),
        out_name(0).lower(),
        "",
        "misnamed.wrc.gz",
    ]
    return {
        "manifest_lines": manifest,
        "completed_lines": [(line, 2025, 3) for line in completed_lines]
        + [(out_name(1), 2025, 2)],
        "warc_files": [
            (*response, timestamp_at(), data) for *response, data in responses
        ],
        "cached_files": [
            (archive_name(0), bytes(len(valid_archive))),
            (archive_name(11), payloads[11]),
            (archive_name(12), b""),
            (archive_name(13), payloads[13][:9]),
            ("stray.tmp", b"x"),
        ],
        "wrc_files": [(path, timestamp_at(), data) for path, data in outputs],
    }

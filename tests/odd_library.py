"""Minimal input tables in which nearly every row is an edge case.

All data is synthetic, including the deliberately corrupted lines, pages and files.
"""

import random

import pyarrow.parquet as pq

from tests.support import create_arrow_table, at

SITE = "https://books.example"
MIRROR = "http://mirror.example"
BIG_ID = 999_999_999_999_999_999
A, B, C, D, E = (
    f"{SITE}/wiki/{name}_(Bookshelf)" for name in ["A", "a", "￮", "😀", "E "]
)
LONG_BODY = (
    " ".join(f"w{number} " * (1 + number % 3) for number in range(620)) + " common"
)


def file_url(book_id, suffix=".txt"):
    return f"{MIRROR}/{'/'.join(str(book_id)[:-1]) or '0'}/{book_id}/{book_id}{suffix}"


def manifest_line(shelf, entries, size):
    serialized_entries = " ".join(
        f'[[{book_id} {title}] "{url}"]' for book_id, title, url in entries
    )
    return f'["{shelf}" {{:ebooks ({serialized_entries}), :size {size}}}]'


def write_tables(output_dir, tables):
    for name, rows in tables.items():
        pq.write_table(create_arrow_table(rows, name), output_dir / f"{name}.parquet")
    return str(output_dir)


def _render_links(*urls):
    return "".join(f'<a href="{url.removeprefix(SITE)}">x</a>' for url in urls)


def _build_page_rows():
    index_url, parent_url, child_url, category_shelf_url = (
        f"{SITE}/wiki/Category:{name}"
        for name in ["Bookshelf", "Top", "Low", "X_(Bookshelf)"]
    )
    books_html = (
        '<a title="ebook:007">Say &quot;hi&quot;\\\r\n\tagain</a><A TITLE=ebook:12 ></A >'
        "<a title='see > ebook:123, ebook:4'><i>In <b>bold</b></i> after</a>"
        '<!-- <a title="ebook:1">no</a> --><a title="ebook:7"><img src=x>Cover</a>'
        f'<a title="ebook:{BIG_ID}">Big</a><a title="ebook:0{BIG_ID}">Too big</a>'
        '<a title="ebook:99">&amp;lt; &#x1F600;&#233;</a><a title="ebook:45">cut off'
    )
    return [
        (index_url, at(0), _render_links(B)),
        (
            index_url,
            at(1),
            _render_links(A, A, B, C, D, f"{A}#notes", parent_url, index_url)
            + f'<a href="{E}">abs</a>',
        ),
        (index_url, at(2), None),
        (f"{index_url}&from=M", at(0), _render_links(A)),
        (
            parent_url,
            at(0),
            _render_links(
                child_url,
                category_shelf_url,
                f"{SITE}/wiki/Category:FR_Genre",
                f"{parent_url}_dead",
            ),
        ),
        (child_url, at(0), _render_links(parent_url, E)),
        (category_shelf_url, at(0), _render_links(f"{SITE}/wiki/Hidden_(Bookshelf)")),
        (A, at(0), books_html + _render_links(f"{SITE}/wiki/Category:Unreached")),
        (A, at(0), books_html + _render_links(f"{SITE}/wiki/Category:Unreached")),
        (B, at(0), '<a title="ebook:99">No file</a>'),
        (C, at(0), '<a title="ebook:7"></a>'),
        (D, at(0), None),
        (E, at(0), ""),
    ]


def _build_probe_rows():
    return [
        (file_url(7), at(0), 404, 5),
        (file_url(7), at(1), 200, 70),
        (file_url(7), at(1), 200, 70),
        (file_url(7, "-8.txt"), at(0), 200, 71),
        (file_url(12, "-0.txt"), at(0), 200, None),
        (file_url(123), at(0), 200, 1),
        (file_url(123), at(1), None, None),
        (file_url(123, "-8.txt"), at(0), 200, 2**40),
        (file_url(BIG_ID), at(0), 200, 0),
        (file_url(99, ".zip"), at(0), 200, 9),
        (f"{MIRROR}/0/99/99.txt", at(0), 200, 9),
        (f"{MIRROR}/9/99/099.txt", at(0), 200, 9),
        (f"{MIRROR}/{'9' * 30}.txt", at(0), 200, 9),
        ("", at(0), 200, 9),
    ]


def _build_file_rows():
    contents_by_url = {
        file_url(
            7
        ): b"head\r\nSTART x\r\nThe cat\rsat\n\nSTART again common\r\nEND\r\nfoot",
        file_url(8): b"\xef\xbb\xbfSTART\nhidden by the mark",
        file_url(9): b"",
        file_url(
            12, "-0.txt"
        ): b"END\n[*(.\nCaf\xe9 \xf0\x9f\x98 dog\x0cEND\xe2\x80\xa8END\n",
        file_url(45): None,
        file_url(123, "-8.txt"): f"BOTH\n{LONG_BODY}\nBOTH\nafter".encode(),
        file_url(BIG_ID): b"START",
        file_url(5): b"START\n" + b"x" * 300_000,
    }
    return [
        (url, raw_bytes, at(n))
        for n, (url, raw_bytes) in enumerate(contents_by_url.items())
    ]


def _build_manifest_rows():
    italic_title = '{:tag :i, :attrs nil, :content ("Slanted \\\\n")}'
    first_line_entries = [
        ("007", r'"Say \"hi\"] \"u\"] [[1 \n\t\r"', file_url(7)),
        (123, italic_title, file_url(123, "-8.txt")),
        (7, '""', file_url(7)),
        (12, '"Wrong file"', file_url(7)),
        (45, '"Unreadable"', file_url(45)),
    ]
    valid_line = manifest_line(E, [(9, '"Never counted"', file_url(9))], 1)
    lines = [
        manifest_line(A, first_line_entries, 300),
        manifest_line(
            A, [(12, '"\x85 \N{LINE SEPARATOR}"', file_url(12, "-0.txt"))], "040"
        ),
        manifest_line(B, [(BIG_ID, '"Absent"', "elsewhere/1.txt")], 2**50),
        manifest_line(B, [(BIG_ID, '"Absent"', "elsewhere/1.txt")], 2**50),
        manifest_line(C, [], 0),
        manifest_line("[[1 , :size 5}]", [(8, '"Odd shelf"', file_url(8))], 0),
        f"{valid_line}\n",
        f"{valid_line}\r{valid_line}",
        f"\N{ZERO WIDTH NO-BREAK SPACE}{valid_line}",
        f" {valid_line}",
        valid_line[:-2],
        valid_line.replace("Never", "\\x"),
        valid_line.replace("Never", "\n"),
        valid_line.replace(":size 1", f":size 1{BIG_ID}"),
        "",
    ]
    names = ["b", "b", "a/=%", "", "é" * 300]
    return [
        (5 * n - 9, names[n] if n < 5 else f"part {n}", line)
        for n, line in enumerate(lines)
    ]


def _build_id_list_rows():
    lines = [
        f'["{A}" (7 99 0123 7 45 12 0)]',
        f'["{A}" (7)]',
        f'["{A}" (7)]',
        f'["{B}" ()]',
        f'["shelf 42 (3)" (99 {BIG_ID})]',
        f'["{C}" (7 nil)]',
        f'["{C}" (7  8)]',
        f'["{C}" (7)]\r\n',
        '["" (7)]',
    ]
    return [(n, "only", line) for n, line in enumerate(lines)]


def _build_text_rows():
    entries = [
        (A, 1, "The cat sat; the CAT ran. common"),
        (A, 2, "A dog sat, common."),
        (A, 2, "A dog sat, common."),
        (A, 3, LONG_BODY),
        (B, 3, "cat cat fish"),
        (C, 4, "the and of"),
        (C, 5, None),
        (C, 6, ""),
        (C, 7, "\N{KELVIN SIGN}elvin İstanbul Café's naïve_cat 42 😀 ζυρ"),
        (D, 7, "dog cat"),
        (D, 8, "dog"),
        (E, 9, None),
        (A, 1, "common cat cat bird"),
        (D, 10, "unheard of dog"),
    ]
    return [
        (
            3 * n - 5,
            shelf,
            n % 2,
            book_id,
            None if n % 4 == 2 else f'T{n}\n"\\',
            body,
            at(17 * n),
        )
        for n, (shelf, book_id, body) in enumerate(entries)
    ]


def _build_change_rows():
    null_payload = (None,) * 5
    return [
        (9, -5, at(1), "put", A, 0, 1, "older, sent later", "cat"),
        (1, -5, at(2), "delete", *null_payload),
        (2, 7, at(1), "put", "new shelf", None, None, None, None),
        (2, 7, at(1), "put", "new shelf", None, None, None, None),
        (3, 100, at(1), "delete", *null_payload),
        (4, 100, at(1), "put", D, 0, 11, "same instant", "dog bird"),
        (5, 101, at(1), "delete", C, 0, 1, "unknown entry", "cat"),
        (6, 10, at(9), "PUT", C, 0, 1, "wrong case", "cat"),
        (7, 19, at(9), "put", None, 0, 1, "no shelf", "cat"),
    ]


def _build_item_rows():
    weights_by_queue = {
        "q": [6_000_000, 0, 5_000_000, 3, 3, 3, None, -1, 4_999_997, 2**53 + 1],
        "Q": [0, 0, 0],
        "q ": [7_000_000, 7_000_000],
        "": [None],
        None: [5],
        "many": [
            random.Random(n).choice([1, 900_000, 2_600_000, 4_000_000])
            for n in range(70)
        ],
    }
    rows = [
        (queue, weight)
        for queue in weights_by_queue
        for weight in weights_by_queue[queue]
    ]
    return [
        (n - 3, queue, at(-n // 3), weight) for n, (queue, weight) in enumerate(rows)
    ]


def _build_timing_rows():
    return [
        (1, 1, "pack", 3, A, 4, 900, at(0), 1000),
        (2, 1, "pack", 5, A, 4, 950, at(0), None),
        (3, 1, "pack", 16, A, 2, 100, at(1), 1000),
        (4, 1, "skew", -1, B, 1, None, at(1), 0),
        (5, 2, "pack", 15, C, 7, 300, at(2), 1711),
        (6, 2, "pack", 15, "gone", 1, 7, at(2), -5),
        (7, 2, "pack", 0, "gone", 9, 7, at(3), 2503),
        (8, 3, "pack", 5, D, 3, 500, at(168), None),
        (9, 3, "pack", 5, D, None, 500, at(169), 7),
    ]


def _build_reading_rows():
    regular_rows = [
        (
            meter_id,
            meter_id // 3,
            at(hour),
            at(hour + 2),
            100 * meter_id + hour % 7,
            meter_id and hour % 5,
        )
        for meter_id in [0, 3, 4]
        for hour in range(150, 215, 5)
    ]
    return [
        *regular_rows,
        regular_rows[0],
        (3, 1, at(150), at(400), None, 1),
        (3, 7, at(155), at(400), 5, None),
        (4, None, at(160), at(400), 5, 1),
        (4, 1, at(165), at(166), -1, 1),
        (4, 1, at(165.5), at(167.5001), 0, 1),
        (5, 2, at(-600_000.5), at(0), 2**40, 1),
        (6, 8, at(200), at(200), 1, 1),
    ]


_QUERIES = [
    None,
    "",
    "the",
    "the cat cat dog",
    "COMMON",
    "w5 w619 w2",
    "elvin stanbul",
    "unknown",
]

TABLES = {
    "wiki_pages": _build_page_rows(),
    "mirror_listing": _build_probe_rows(),
    "book_files": _build_file_rows(),
    "manifest_lines": _build_manifest_rows(),
    "id_list_lines": _build_id_list_rows(),
    "shelf_texts": _build_text_rows(),
    "text_changes": _build_change_rows(),
    "search_queries": list(enumerate(_QUERIES)),
    "text_rules": [
        *(("stop_word", word) for word in ["the", "and", "of", "a", "Dog", "c.t", ""]),
        *(
            ("start_marker", marker)
            for marker in ["START", "BOTH", "[*(.", "two\nlines", "\\E é#"]
        ),
        *(("end_marker", marker) for marker in ["END", "BOTH"]),
        ("note", "cat"),
    ],
    "weighted_items": _build_item_rows(),
    "shelf_timings": _build_timing_rows(),
    "meter_readings": _build_reading_rows(),
}

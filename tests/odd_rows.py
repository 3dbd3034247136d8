"""Edge-case rows to add to the sample tables. All rows are synthetic, and the malformed text is intentional."""

from datetime import datetime
from math import inf, nan

import pyarrow as pa
import pyarrow.parquet as pq

from ratingsflow.sources.tables import SCHEMAS, table_path

INT64_MAX = 2**63 - 1
NOON = datetime(2023, 1, 5, 12)
LATER = datetime(2023, 1, 6, 12, 0, 0, 1)
SPECIAL_CHARS_TEXT = (
    ' "Quoted", back\\slash\\"\ttab\r\nbreak\rreturn\n#hash ΣΊΣΥΦΟΣ 海辺の町 🎬 '
)


def _make_movie_row(
    movie_id,
    year=2000,
    title=None,
    genres=None,
    popularity="1,5",
    average=5.0,
    count=10.0,
    overview=None,
):
    return (
        movie_id,
        year,
        title,
        genres,
        0.0,
        popularity,
        "",
        "none",
        average,
        count,
        overview,
    )


def _make_detail_record(
    title,
    genres="Drama",
    overview="The mother finds the world.",
    numbers=("0", "1,5", "5.5", "10"),
):
    budget, popularity, average, count = numbers
    return f"7;{budget};{genres};en;{title};{overview};{popularity};none;none;01/01/2000;90;{title};{average};{count}"


def _add_row_ids(start_id, rows):
    return [
        (
            (start_id + offset, *row)
            if isinstance(row, tuple)
            else (start_id + offset, row)
        )
        for offset, row in enumerate(rows)
    ]


def _make_rated_movie_row(movie_id, customer_id, title, overview, count):
    return (
        movie_id,
        customer_id,
        3,
        None,
        None,
        None,
        None,
        title,
        "Drama",
        overview,
        nan,
        inf,
        count,
        None,
    )


EDGE_CASE_ROWS = {
    "title_lines": _add_row_ids(
        10**6,
        [
            "71,2001,Café, Rain, and You".encode("latin-1"),
            b" +072 , 1999 , Padded\r",
            b"73,NULL,Yearless",
            b"74,2000,Yearless",
            b"75,1999",
            b"76,99999999999,Overflow",
            b"9223372036854775808,2000,Too large",
            b"77.0,2000,Fraction",
            b"78,2000,Twice listed",
            b"78,2001,Twice listed again",
            b"79,2002,Guessed",
            b"80,2002,Blank guess",
            b"81,2002,Carried",
            b"\x0b\x0c",
        ],
    ),
    "detail_records": _add_row_ids(
        10**6,
        [
            _make_detail_record("Guessed", genres=""),
            _make_detail_record("Blank guess", genres='""'),
            _make_detail_record(
                "Café, Rain, and You",
                overview='"One; ""two""\r\nthree\\"',
                numbers=("2.5e6", "1.204,5", "6,5", " 7 "),
            ),
            _make_detail_record(" Padded", numbers=("1e999", "NaN", "1d", "0x10")),
            _make_detail_record("Yearless"),
            _make_detail_record("Yearless", overview=""),
            _make_detail_record(
                "Twice listed", numbers=(".5", "+3,", "-0", "Infinity")
            ),
            _make_detail_record("Twice listed again") + ";surplus;fields",
            _make_detail_record("Carried", genres="Drama|Transport"),
            '"detail_id";budget',
            "detail_idle;1",
            ";;;",
            " ",
        ],
    ),
    "genre_replies": _add_row_ids(
        10**6,
        [
            (10**6, None),
            (10**6, " Comedy |drama|Drama|Comedy||Made Up\n"),
            (10**6, "Sports"),
            (10**6 + 1, " \t"),
        ],
    ),
    "rating_log": [
        *_add_row_ids(
            -3,
            [
                ("early.txt", text)
                for text in [
                    "71:",
                    "1,5,2020-01-01",
                    "2,4,2020-01-02",
                    "3,3,2020-01-03",
                ]
            ],
        ),
        *_add_row_ids(
            10**6,
            [
                ("odd.txt", text)
                for text in [
                    "1,5,2020-01-01",
                    " +078 :\r",
                    "+01 , -2,2020-02-30",
                    "2,3, 2020-01-01",
                    "3,2147483648,",
                ]
                + [
                    "4,4,",
                    "5,5,2020-01-01,",
                    "6,5,2020-01-01:",
                    "7,5,2020-01-01",
                    ":",
                    "79::",
                    "8,1,x",
                    "79:",
                    "9,1,0000-01-01",
                ]
            ],
        ),
        (10**12, "odd.txt", "10,2,2020-01-01"),
        (10**12 + 1, "other.txt", "11,2,2020-01-01"),
    ],
    "movies": [
        _make_movie_row(-5, None, popularity=None, average=None, count=None),
        _make_movie_row(-4, None, "", "", "", nan, nan, ""),
        _make_movie_row(
            -3,
            1900,
            SPECIAL_CHARS_TEXT,
            "|Drama||Drama| Drama|drama|",
            "\t2,5e-3 ",
            inf,
            -1.0,
            SPECIAL_CHARS_TEXT,
        ),
        _make_movie_row(
            -2,
            2022,
            "NaN",
            "Émile|🎬|～|missing",
            "1e999",
            -2.5,
            0.0,
            "MOTHER mother_ mother2 x " * 500,
        ),
        *(
            _make_movie_row(
                70_000 + i,
                1990,
                "Twin",
                "War|Music",
                overview="The mother finds the world.",
            )
            for i in range(14)
        ),
        _make_movie_row(
            -6,
            title="\x00",
            genres='""',
            popularity="\r",
            overview="\ufeff\x85\x00,\x1c\n",
        ),
        _make_movie_row(INT64_MAX, 1990, "Last", "Drama", overview=" "),
    ],
    "ratings": [
        *[(70_000, -1, 5, "2020-02-29")] * 300,
        *((70_000 + i, INT64_MAX, i % 5 + 1, "0001-01-01") for i in range(12)),
        *(
            (-5, 2, 3, day)
            for day in (
                "2020-1-01",
                "2020-01-01\n",
                " 2020-01-01",
                "2020-01-01T00",
                "9999-12-31",
                None,
            )
        ),
        (INT64_MAX, 3, -7, "2021-02-29"),
        (-99, 4, 0, "2012-06-01"),
        (-3, 5, 4, "2012-06-01"),
    ],
    "rating_feed": [
        *[(10**6, 70_000, -1, 1, NOON, LATER)] * 3,
        (10**6 + 1, 70_000, -1, 2, NOON, datetime(2023, 1, 6, 12)),
        (10**6 + 2, -3, 5, 1, datetime(2012, 6, 1), LATER),
        (10**6 + 3, -5, 2, 1, NOON, NOON),
        (10**6 + 4, -99, 777, 5, LATER, NOON),
        (10**6 + 5, None, None, None, None, NOON),
        (10**6 + 6, -98, 777, 4, NOON, NOON),
    ],
    "movie_updates": _add_row_ids(
        10**6,
        [
            _make_movie_row(
                -99,
                1800,
                "Too old",
                "Brand New",
                average=-9.0,
                count=1e9,
                overview="Unheard of words.",
            ),
            _make_movie_row(
                -97,
                1990,
                "Twin",
                "War|Music|Brand New",
                overview="The mother finds the world.",
            ),
            _make_movie_row(-96, 1905, average=nan, count=inf),
            _make_movie_row(70_001, 1990, "Superseded"),
            _make_movie_row(70_001, None, popularity=None, average=None, count=None),
        ],
    ),
    "rec_requests": _add_row_ids(
        10**6,
        [
            (NOON, INT64_MAX, "Twin", 2**31 - 1),
            (NOON, INT64_MAX, "twin", 1),
            (NOON, 4, "", 3),
            (NOON, 4, None, 3),
            (NOON, -1, "Twin", 0),
        ],
    ),
    "weight_updates": _add_row_ids(
        10**6,
        [
            ("untouched", "genre", nan),
            ("untouched", "year", inf),
            ("contrary", "genre", -1.0),
            ("contrary", "overview", 25.0),
        ]
        + [
            ("flat", group, 0.0)
            for group in ("genre", "overview", "vote_avg", "vote_count", "year")
        ],
    ),
    "rated_movies": [
        _make_rated_movie_row(-1, 1, None, "A", 1.0),
        _make_rated_movie_row(-1, 2, "b", None, 1.0),
        _make_rated_movie_row(-1, 3, "b", "z", nan),
        _make_rated_movie_row(-1, 3, "b", "z", 9.0),
        _make_rated_movie_row(INT64_MAX, INT64_MAX, None, None, None),
    ],
}


def write_with_edge_case_rows(source_dir, target_dir):
    for name in SCHEMAS:
        table = pq.read_table(table_path(source_dir, name))
        edge_case_rows = [
            dict(zip(table.column_names, row, strict=True))
            for row in EDGE_CASE_ROWS.get(name, [])
        ]
        pq.write_table(
            pa.concat_tables(
                [pa.Table.from_pylist(edge_case_rows, table.schema), table]
            ),
            table_path(target_dir, name),
        )

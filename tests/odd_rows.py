"""Edge-case rows for each source table. All rows, including the malformed ones, are synthetic test data."""

from math import nan

from millrace.sources import tables
from tests.building import at, make_log_line, make_trip

_TWEETS = [
    (None, None, None, None),
    (None, None, None, "0"),
    ("", " ", "", "-6"),
    ("-87.65", "-0.03", "20240229235959", " -06 "),
    ("-87.64999999999999999", "0.05", "20240229000000", "+01"),
    (" 1e1 ", "-.25", "20240301050000", "0"),
    ("5.", "+4.549E+1", "20240310023000", "0"),
    ("NaN", "Infinity", "20240226120000", "-5"),
    ("1d", "0x10", "20240226120000", "-5"),
    ("\t1", "1\n", "20240226120000\n", "-5"),
    ("١٢", "12", "٢٠٢٤٠٢٢٦١٢٠٠٠٠", "-5"),
    ("180.04", "-90.04", "20230229120000", "-5"),
    ("180.05", "90.05", "20240226240000", "-5"),
    ("12345678.9", "-400", "20240226120060", "-5"),
    ("1", "1", "2024022612000", "9999"),
    ("1", "1", "20240226120000", "-9999"),
    ("1", "1", "19691231235959", "0"),
    ("1", "1", "20240226120000", "5.0"),
    ("1", "1", "20240226120000", "2147483648"),
    ("x" * 5000, "9" * 5000 + "x", "2" * 5000, "-5"),
]

_RATINGS = [
    (-1, -1, None, None),
    (-1, -1, nan, 0),
    (-1, -1, nan, 0),
    (-1, -2, 2.75, -1),
    (-1, -3, 4.500001, 1_719_791_999),
    (-1, -3, 0.49, 1_719_792_000),
    (-1, -99, -0.0, 1_735_689_599),
    (2**63 - 1, 2**63 - 1, 5.0, 1_735_689_600),
    *((user_id, -2, None, 1_000_000_000) for user_id in range(-200, -100)),
    *((user_id, -3, 5.0, None) for user_id in range(-250, -150)),
]

_MOVIES = [
    (-1, None, "Drama|Drama|drama| War||"),
    (-2, 'Never "Rated", Really ', "Western|Action"),
    (-3, "Ünïcode 映画", None),
    (2**63 - 1, "", "Film-Noir"),
]

_TRIPS = [
    make_trip(-1, None, None, None, None, None, None),
    make_trip(-2, -5, None),
    make_trip(-3, None, 2**40),
    make_trip(-4, -6, -6, fare=nan),
    *[make_trip(-5, -7, 49, fare=-3.0, miles=-0.0, start="02/29/2024 12:00:00 am")] * 3,
    make_trip(-6, -8, -7, miles=nan),
    make_trip(
        -7, -8, -9, fare=0.0, miles=100.0, seconds=7200, start="03/10/2024 02:30:00 AM"
    ),
    make_trip(-8, 49, -9, miles=10.0, seconds=900, start="12/31/2024 12:59:59 Pm"),
    make_trip(-9, -9, -8, seconds=-1, start="02/30/2024 01:00:00 AM"),
    make_trip(-10, -9, -8, start="01/01/2024 00:15:00 AM"),
    make_trip(-11, -9, -8, start="01/01/2024 13:15:00 PM"),
    make_trip(-12, -9, -8, start="1/1/2024 01:15:00 PM"),
    make_trip(
        -13, None, None, miles=1e9, seconds=2**31 - 1, start="01/31/2024 01:15:00 PM"
    ),
    *(
        make_trip(-20 - index, -10, -11, fare)
        for index, fare in enumerate([1.0, 1.0, 2.0, 3.0, 10.0, 10.01])
    ),
]

_LINES = [
    "",
    " " + make_log_line(1),
    "250331 2000",
    "250331 200001",
    "250331\t2000019 7 INFO store.DataNode: tab",
    "250231 200001 7 INFO store.DataNode: no such day",
    "250331 246000 7 WARN store.DataNode: no such time /10.9.9.9:1 size 5",
    make_log_line(2, "sealed blk_-1 size 9223372036854775808 from /10.9.9.8:1"),
    make_log_line(
        2,
        "blk_ blk_- blk_77 blk_78 size\t 12 /10.9.9.7 10.9.9.6:1 /...:0",
        level="info",
    ),
    make_log_line(3, "größe 大小 blk_٣", component="datanode"),
    make_log_line(4, "opening blk_5 from /10.9.9.5:1 to /10.9.9.5:2 sealed blk_5"),
    *[make_log_line(0, "opening blk_6 from /10.9.9.5:1 to /10.9.9.4:2")] * 3,
    make_log_line(600, "sealed blk_6 size 1 from /10.9.9.5:1"),
    make_log_line(601, "sealed blk_6 size 2 from /10.9.9.5:1"),
    make_log_line(661, "pulse from /10.9.9.5:1", level="FATAL"),
    make_log_line(722, "word " * 2000 + "blk_9 at the very end /10.9.9.5:1"),
]

_FILES = [
    (
        "tweets",
        [
            "a,b",
            ",,,",
            '"","",null, 1 ',
            '"1,5","say ""hi""",3,4',
            '1,2,3,"4',
            '1,2,3,"4""',
            "1,2,3,4,",
            " ",
        ],
    ),
    (
        "ratings",
        [
            "header",
            " -1 ,-1,,",
            "-1,-2,1e0,+5",
            ",1,1,1",
            "1,1,NaN,1",
            "1,1,1,1.0",
            f"{2**63},1,1,1",
            "",
        ],
    ),
    (
        "movies",
        [
            "header",
            "-1,First,War",
            '-1,"Second, really ",',
            "-50,,",
            "x,Bad id,War",
            "-51,No genres",
        ],
    ),
    (
        "trips",
        [
            "header",
            "-1" + "," * 12,
            "," * 12,
            f"-2,,{2**31}" + "," * 10,
            '-3,soon,"60",.5' + "," * 9,
        ],
    ),
    ("notes", ['"a ""b""",c']),
]

EDGE_CASE_ROWS = {
    tables.TWEETS: _TWEETS,
    tables.RATINGS: _RATINGS,
    tables.MOVIES: _MOVIES,
    tables.TAXI_TRIPS: _TRIPS,
    tables.LOG_LINES: [
        (-index, at(749.999999), line) for index, line in enumerate(_LINES, start=1)
    ],
    tables.BLOCK_LABELS: [("blk_6", True, False), ("blk_without_lines", True, False)],
    tables.CSV_LINES: [
        (10**12 + file_id, feed, line_no, line)
        for file_id, (feed, lines) in enumerate(_FILES)
        for line_no, line in enumerate(lines, start=1)
    ],
}

"""Tests for CSV ingestion. The malformed lines are synthetic test data."""

import pytest

from loanlens import Feeds
from loanlens.sources.csv_files import classify_lines, load_csv_folder, read_lines
from loanlens.sources.schemas import FEED_COLUMNS, SCHEMAS
from loanlens.storage.scratch import scratch_folder
from loanlens.storage.table import StoredTable
from tests.comparing import column

HEADER = ",".join(FEED_COLUMNS["raw_borrowers"])
RISK_BANDS_CSV = (
    "band_id,band_name,min_score,max_score,risk_label\n1,good,600,699,medium\n"
)


def outcomes(spark, input_dir):
    archive = StoredTable(spark, scratch_folder(spark, "lines"))
    return classify_lines(read_lines(str(input_dir), archive)).orderBy(
        "file_name", "line_no"
    )


def test_classifies_each_line_independently(spark, tmp_path):
    long_value = 'x",' * 20_000
    expected_by_line = {
        "B1, on ,2024-01-01,Good,True": ["B1", " on ", "2024-01-01", "Good", "True"],
        '"B2","a,b","say ""hi""","",': ["B2", "a,b", 'say "hi"', None, None],
        'B3,"unclosed,,,': "malformed",
        ",,,,": [None] * 5,
        "": "blank",
        " ": "malformed",
        "B4,short": "malformed",
        "B5,1,2,3,4,5": "malformed",
        'B6,a"b,,,': "malformed",
        'B7,"a" ,,,': "malformed",
        "B8,a\rb,,,": "malformed",
        '"""",é確認😀, ,\\,\x85': ['"', "é確認😀", " ", "\\", "\x85"],
        ',,,,"' + long_value.replace('"', '""') + '"': [None] * 4 + [long_value],
        HEADER: HEADER.split(","),
    }
    (tmp_path / "raw_borrowers.csv").write_bytes(
        "\n".join([HEADER, *expected_by_line]).encode()
    )
    actual = [row.fields or row.outcome for row in outcomes(spark, tmp_path).collect()]
    assert actual == list(expected_by_line.values())


def test_classifies_files_by_name_and_header(spark, tmp_path):
    record = "B1,ON,2024-01-01,good,True"
    files = {
        "notes.csv": (f"{HEADER}\n{record}\n".encode(), "bad_header"),
        "raw_accounts.csv": (f"{HEADER}\n{record}\n".encode(), "bad_header"),
        "raw_borrowers 50%+.csv": (
            f"\ufeff{HEADER}\r\n{record}\r\n".encode(),
            "loaded",
        ),
        "raw_borrowers/april.csv": (f"{HEADER}\n{record}".encode(), "loaded"),
        "raw_borrowers_late.csv": (f"\n{HEADER}\n".encode(), "bad_header"),
        "raw_borrowers_latin.csv": (
            f"{HEADER}\né{record}\n".encode("latin-1"),
            "malformed",
        ),
        "raw_borrowers_semi.csv": (
            f"{HEADER}\n{record}".replace(",", ";").encode(),
            "bad_header",
        ),
    }
    input_dir = tmp_path / "raw_payments inbox"
    (input_dir / "raw_borrowers").mkdir(parents=True)
    (input_dir / "raw_borrowers_empty.csv").write_text(HEADER)
    for name, (content, _) in files.items():
        (input_dir / name).write_bytes(content)
    actual = (
        outcomes(spark, input_dir).select("file_name", "line_no", "outcome").collect()
    )
    assert actual == [(name, 2, outcome) for name, (_, outcome) in files.items()]


def test_preserves_line_numbers_across_file_splits(spark, set_conf, tmp_path):
    set_conf("spark.sql.files.maxPartitionBytes", "3000")
    set_conf("spark.sql.files.openCostInBytes", "1")
    records = [f"{line_no},ON,2024-01-01,good,True" for line_no in range(2, 1000)]
    for name in ("raw_borrowers_1.csv", "raw_borrowers_2.csv"):
        (tmp_path / name).write_bytes("\r\n".join([HEADER, *records]).encode())
    lines_df = outcomes(spark, tmp_path)
    set_conf("spark.sql.files.maxPartitionBytes", "5000")
    actual = [(row.line_no, int(row.fields[0])) for row in lines_df.collect()]
    assert actual == [(line_no, line_no) for line_no in range(2, 1000)] * 2


def test_reload_overwrites_tables(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    raw_dir = str(tmp_path / "raw")
    input_dir.mkdir()
    (input_dir / "risk_bands.csv").write_text(RISK_BANDS_CSV)
    (input_dir / "raw_borrowers.csv").write_text(
        f"{HEADER}\nB1,ON,,good,1\n\nB1,ON,,good,1\nB2,cut\n"
    )
    for _ in range(2):
        log_df = load_csv_folder(spark, str(input_dir), raw_dir)

    feeds = Feeds(spark, raw_dir)
    feeds.require([*FEED_COLUMNS, "risk_bands"])
    assert column(log_df, "outcome", "line_no") == [
        "loaded",
        "blank",
        "loaded",
        "malformed",
    ]
    assert feeds["raw_borrowers"].schema == SCHEMAS["raw_borrowers"]
    assert column(feeds["raw_borrowers"], "borrower_id") == ["B1", "B1"]
    assert feeds["raw_payments"].isEmpty()
    assert feeds["risk_bands"].collect() == [(1, "good", 600, 699, "medium")]
    quarantined = StoredTable(spark, f"{raw_dir}/quarantine").read().collect()
    assert quarantined == [
        ("raw_borrowers.csv", 5, "raw_borrowers", "malformed", "B2,cut")
    ]


def test_load_fails_on_invalid_risk_bands(spark, tmp_path):
    (tmp_path / "risk_bands.csv").write_text(
        RISK_BANDS_CSV.replace("600", "six hundred")
    )
    with pytest.raises(Exception, match="risk_bands.csv"):
        load_csv_folder(spark, str(tmp_path), str(tmp_path / "_raw"))

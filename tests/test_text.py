from __future__ import annotations

import pytest

from basketkin import read_lines_tsv, write_lines_tsv
from basketkin.operators.extracts import (
    audit_extracts,
    parse_extract_lines,
    validate_extracts,
)
from basketkin.plans.stages import score_purchase_lines, score_stored_models
from basketkin.settings import LineColumns
from basketkin.sources.text import read_raw_lines
from basketkin.sources.warehouse import SCHEMAS
from tests import naive
from tests.support import (
    LINE_SCHEMA,
    read_parquet_rows,
    get_physical_plan,
    rows_of,
    spark_settings,
    table,
)

HEADER = "store_id\tproduct_id\tcustomer_id\tbasket_id\tweek_id"

VALID_LINES = {
    "1\t2\t3\t4\t5": (1, 2, 3, 4, 5),
    "1\t2\t3\t4\t5\r": (1, 2, 3, 4, 5),
    " +1 \t-0\t  3\t-4\t5 \r": (1, 0, 3, -4, 5),
    '1\t2\t3\t4\t5\t"anything\n\t\r': (1, 2, 3, 4, 5),
    f"{2**63 - 1}\t{-(2**63)}\t{'0' * 30}3\t4\t5": (2**63 - 1, -(2**63), 3, 4, 5),
}
# Synthetic malformed lines.
INVALID_LINES = [
    None,
    "",
    "1\t2\t3\t4",
    "1,2,3,4,5",
    "1\t\t3\t4\t5",
    "1\t2\t3\t4\t5\r\r",
    "1\t2\t3\t4\t5\n",
    "1\t2\t3\t4\t5\r\t6",
    '"1"\t2\t3\t4\t5',
    "1.0\t2\t3\t4\t5",
    "+ 1\t2\t3\t4\t5",
    "\N{ZERO WIDTH NO-BREAK SPACE}1\t2\t3\t4\t5",
    "\N{NO-BREAK SPACE}1\t2\t3\t4\t5",
    "\N{ARABIC-INDIC DIGIT ONE}\t2\t3\t4\t5",
    f"1\t2\t3\t4\t{2**63}",
    "9" * 50_000,
]


def make_extracts_df(spark, files: dict[str, list]):
    rows = [
        (name, *line)
        for name, raw_lines in files.items()
        for line in enumerate(raw_lines, 1)
    ]
    return table(spark, rows, SCHEMAS["purchase_files"])


def test_export_is_globally_sorted_and_overwrites_previous_export(spark, tmp_path):
    lines = naive.random_lines(seed=5)
    write_lines_tsv(table(spark, [(9, 9, 9, 9, 9)], LINE_SCHEMA), tmp_path)
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert write_lines_tsv(table(spark, lines, LINE_SCHEMA), tmp_path) == len(lines)
    paths = sorted((tmp_path / "lines").rglob("part-*"))
    files = [path.read_text().splitlines() for path in paths]
    assert len(files) > 1 and all(file[0] == HEADER for file in files)
    written = [tuple(map(int, text.split("\t"))) for file in files for text in file[1:]]
    assert written == sorted(written, key=lambda line: (line[2], line[3], line[1]))
    assert rows_of(read_lines_tsv(spark, tmp_path)) == sorted(written) == sorted(lines)


def test_external_files_are_read_by_column_position(spark, tmp_path):
    (tmp_path / "lines.txt").write_bytes(
        b"any;header;at;all;here\r\n1; 2 ;+3;4;5;ignored\r\n"
    )
    assert rows_of(read_lines_tsv(spark, tmp_path, separator=";")) == [(1, 2, 3, 4, 5)]


@pytest.mark.parametrize(
    "line",
    ["1\t2\t3\t4\t", "1\t2\t3\t4", "1\t2\tx\t4\t5", '1\t"2"\t3\t4\t5', "\t\t\t\t", ""],
)
def test_malformed_field_raises_even_when_column_is_not_selected(spark, tmp_path, line):
    (tmp_path / "broken.tsv").write_text(f"{HEADER}\n{line}\n")
    with pytest.raises(Exception, match="Bad or empty field in .*broken.tsv"):
        read_lines_tsv(spark, tmp_path).select("store_id").count()


def test_single_scan_skips_header_per_file_not_per_split(spark, tmp_path):
    lines = [(1, 2, 3, 4, week) for week in range(400)]
    raw_lines = ["\t".join(map(str, line)) for line in lines]
    for name, part in (
        ("a", raw_lines[:390]),
        ("b", raw_lines[390:395]),
        ("c", []),
        ("d", raw_lines[395:]),
    ):
        (tmp_path / name).write_text("\n".join(["9\t9\t9\t9\t9", *part]))
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "900",
        "spark.sql.files.openCostInBytes": "1",
    }
    with spark_settings(spark, small_split_conf):
        assert rows_of(read_lines_tsv(spark, tmp_path)) == lines
    assert (
        get_physical_plan(read_lines_tsv(spark, tmp_path), "simple").count("FileScan")
        == 1
    )


@pytest.mark.parametrize("delimiter", ["|", ".", "::", "§", "\x01"])
def test_parser_accepts_any_delimiter_without_integer_characters(spark, delimiter):
    raw_df = make_extracts_df(
        spark, {"f": [delimiter.join("123456"), "1\t2\t3\t4\t5", "1x2x3x4x5"]}
    )
    parsed = rows_of(
        parse_extract_lines(raw_df, delimiter), "line_no", "good", "week_id"
    )
    assert parsed == [(1, True, 5), (2, False, None), (3, False, None)]
    with pytest.raises(ValueError):
        parse_extract_lines(raw_df, f"{delimiter}-")


def test_parser_distinguishes_valid_and_malformed_lines(spark):
    parsed_df = parse_extract_lines(
        make_extracts_df(spark, {"f": [*VALID_LINES, *INVALID_LINES]})
    )
    expected = {text: (True, *values) for text, values in VALID_LINES.items()}
    expected |= dict.fromkeys(INVALID_LINES, (False, None, None, None, None, None))
    assert {row[2]: row[3:] for row in rows_of(parsed_df)} == expected


def test_file_with_one_malformed_line_is_rejected(spark):
    line = "1\t2\t3\t4\t5"
    raw_df = make_extracts_df(
        spark, {"fine": [None, line, line], "spoilt": [HEADER, line, "oops"]}
    )
    result = validate_extracts(raw_df.union(raw_df))
    assert rows_of(result.lines) == [
        ("fine", 2, 1, 2, 3, 4, 5),
        ("fine", 3, 1, 2, 3, 4, 5),
    ]
    assert rows_of(result.quarantine) == [("spoilt", 3, "oops")]
    assert rows_of(result.refused_files) == [("spoilt", 1, 3)]


def test_audit_checks_numeric_sort_order_ignoring_malformed_lines(spark):
    def make_line(customer: int) -> str:
        return f"1\t1\t{customer}\t1\t1"

    files = {
        "empty": [HEADER],
        "headless": [make_line(50), make_line(9), make_line(10), make_line(10)],
        "shuffled": [
            HEADER,
            make_line(5),
            "oops",
            make_line(4),
            make_line(6),
            make_line(-1),
        ],
        "truncated": [HEADER, make_line(1)],
    }
    raw_df = make_extracts_df(spark, files).filter(
        "file_name <> 'truncated' OR line_no > 1"
    )
    assert rows_of(audit_extracts(raw_df.union(raw_df))) == [
        ("empty", 0, 0, None, False, 0, True),
        ("headless", 3, 0, None, True, 0, True),
        ("shuffled", 5, 1, 3, False, 2, False),
        ("truncated", 1, 0, None, True, 0, True),
    ]


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    raw_lines = [f"line {number}\r" if number % 7 else "" for number in range(300)]
    (tmp_path / "long.txt").write_text("\n".join(raw_lines), newline="")
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        actual = rows_of(read_raw_lines(spark, tmp_path), "line_no", "line_text")
    assert actual == list(enumerate(raw_lines, 1))


def test_tsv_and_parquet_inputs_produce_same_stored_scores(spark, tmp_path):
    lines = naive.random_lines(seed=3)
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    raw_lines = ["\t".join(map(str, line)) for line in lines]
    input_dir.mkdir()
    (input_dir / "a.tsv").write_text("\n".join([HEADER, *raw_lines[:100]]))
    (input_dir / "b.tsv").write_text("\n".join(["", *raw_lines[100:], ""]))
    (input_dir / "c.tsv").write_text(
        "\n".join([HEADER, "1\t77\t1\t1\t1", "\t\t\t\t", "", ""])
    )
    scores = rows_of(score_purchase_lines(spark, input_dir, output_dir))
    assert [row[1:5] for row in scores if row[1] < row[2]] == naive.scores(lines)
    assert [row[1:] for row in read_parquet_rows(output_dir / "quarantine")] == [
        (3, "\t\t\t\t"),
        (4, ""),
    ]
    assert read_parquet_rows(output_dir / "refused_files")[0][0].endswith("/c.tsv")

    table(spark, lines, LINE_SCHEMA).toDF(*"spcbw").write.parquet(f"{tmp_path}/t")
    columns = LineColumns(*"spcbw")
    score_purchase_lines(
        spark, tmp_path / "t", output_dir, format="parquet", columns=columns
    )
    assert read_parquet_rows(output_dir / "scores") == scores
    assert read_parquet_rows(output_dir / "totals") == [
        (1, "files", *naive.totals(lines))
    ]
    assert rows_of(score_stored_models(spark, output_dir)) == scores

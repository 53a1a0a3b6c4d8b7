"""Tests for the CSV dialect of delivered files, as implemented by the line parser and the file reader."""

import csv
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelflens.exports.review_exchange import read_exchange, write_exchange
from shelflens.functions.csv_line import field_values
from shelflens.ingest.landing import review_csv_ingest
from shelflens.plans import sentiment_report
from shelflens.sources.csv_files import infer_schema, read_csv
from shelflens.sources.deliveries import delivery_name, parse_records, restore_files
from shelflens.sources.schemas import RAW_REVIEW, SCORED_REVIEW
from tests.builders import archived_lines, as_frame, as_table, data_files, write_store
from tests.comparison import NAN, assert_rows

# All lines of length 1 to 5 built from the characters that are significant in the dialect.
SHORT_LINES = [
    "".join(chars)
    for length in range(1, 6)
    for chars in product('a,"\\ ', repeat=length)
]
# Characters that CSV libraries often treat as whitespace, a comment marker, a line terminator or a byte order mark.
SPECIAL_CHARACTERS = "\t#\0\x1a\x85\u2028\ufeff\uffff"


def parse_first_field(line: str) -> tuple[str, str]:
    """Parse the first field character by character; return its value and the remainder, including the leading comma."""
    position, quoted_value = 0, ""
    if line.startswith('"'):
        position = 1
        while position < len(line) and line[position] != '"':
            position += line.startswith('\\"', position)
            quoted_value += line[position]
            position += 1
        if line[position + 1 : position + 2] in ("", ","):
            return quoted_value, line[position + 1 :]
    end = (line + ",").index(",", position)
    return line[:end], line[end:]


def reference_split_line(line: str) -> list[str | None]:
    value, rest = parse_first_field(line)
    return [value or None, *(reference_split_line(rest[1:]) if rest else [])]


@pytest.fixture
def csv_file(tmp_path):
    def write(*lines: str) -> str:
        (tmp_path / "input.csv").write_text("\n".join(lines), encoding="utf-8")
        return str(tmp_path / "input.csv")

    return write


def test_line_parser_handles_dialect_examples(spark):
    examples = [
        ("a, b ,,c", ["a", " b ", None, "c"]),
        ('"a,b","",', ["a,b", None, None]),
        ('"say \\"hi\\"",x', ['say "hi"', "x"]),
        ('"a ""b"" c",x', ['"a ""b"" c"', "x"]),
        ('"a ""b"", c",x', ['"a ""b""', ' c"', "x"]),
        ('5" screen,"cut, off', ['5" screen', "cut, off"]),
        ('"C:\\\\dir",x', ["C:\\\\dir", "x"]),
    ]
    assert_rows(
        as_frame(spark, "line string", examples).withColumn(
            "fields", field_values("line")
        ),
        examples,
    )


def test_line_parser_matches_reference_on_all_short_lines(spark):
    parsed_df = as_frame(spark, "line string", zip(SHORT_LINES)).withColumn(
        "fields", field_values("line")
    )
    assert_rows(parsed_df, [(line, reference_split_line(line)) for line in SHORT_LINES])


def test_restored_files_match_reference_parser(spark, tmp_path):
    columns = list("abcdef")
    lines = as_table(
        spark, "review_csv_lines", archived_lines({"all.csv": ["header", *SHORT_LINES]})
    )
    schema = StructType.fromDDL(", ".join(f"{name} string" for name in columns))
    records = read_csv(
        spark, restore_files(lines, columns, str(tmp_path / "files")), schema
    )
    assert_rows(
        records,
        [
            (reference_split_line(line) + [None] * 6)[:6]
            for line in SHORT_LINES
            if line.strip(" ")
        ],
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"], ids=ascii)
def test_delivered_files_match_reference_parser(spark, tmp_path, line_end):
    lines = [
        *SHORT_LINES,
        *(
            template.format(char)
            for char in f"{SPECIAL_CHARACTERS}\r"
            for template in ("{}a,b", 'a,"{}"')
        ),
    ]
    (tmp_path / "input.csv").write_bytes(line_end.join(["header", *lines, ""]).encode())
    records = read_csv(
        spark,
        str(tmp_path),
        StructType.fromDDL(", ".join(f"{name} string" for name in "abcdef")),
    )
    assert_rows(
        records,
        [
            (reference_split_line(line) + [None] * 6)[:6]
            for line in lines
            if line.strip(" ")
        ],
    )


def test_report_job_query_and_ingestion_agree_on_edge_case_lines(spark, tmp_path):
    lines = [
        "header",
        'Alpha,"good\rapp",,0.5,',
        "Al\rpha,,,1,",
        '"F" ,x,,-1,',
        '"end\uffff",x,,0,',
    ]
    expected = [("Alpha", 0.5), ("Al\rpha", 1.0), ('"F" ', -1.0), ("end\uffff", 0.0)]
    (tmp_path / "reviews.csv").write_bytes("\r\n".join(lines).encode())
    store = write_store(
        tmp_path / "store", review_csv_lines=archived_lines({"reviews.csv": lines})
    )
    assert_rows(sentiment_report.run(spark, str(tmp_path / "reviews.csv")), expected)
    assert_rows(sentiment_report.average_sentiment_report(spark, store), expected)
    assert_rows(
        review_csv_ingest(spark, store).select("app", "sentiment_polarity"), expected
    )


def test_large_field_with_escaped_quotes_is_not_truncated(spark, tmp_path):
    text = 'word, "so" ' * 20_000
    line = '"' + text.replace('"', '\\"') + '",end'
    lines = as_table(
        spark, "review_csv_lines", archived_lines({"long.csv": ["header", line]})
    )
    restored_dir = restore_files(lines, ["a", "b"], str(tmp_path / "files"))
    assert_rows(parse_records(lines, ["a", "b"]).select("a", "b"), [(text, "end")])
    assert_rows(
        read_csv(spark, restored_dir, StructType.fromDDL("a string, b string")),
        [(text, "end")],
    )


@pytest.mark.parametrize("odd", f"{SPECIAL_CHARACTERS}\r", ids=ascii)
def test_restore_preserves_control_characters(spark, tmp_path, odd):
    texts = [template.format(odd) for template in ("{}", "{}a,b", "a,b{}", 'a,"{}"')]
    lines = as_table(
        spark, "review_csv_lines", archived_lines({"odd.csv": ["header", *texts]})
    )
    restored_dir = restore_files(lines, ["a", "b"], str(tmp_path / "files"))
    records = read_csv(spark, restored_dir, StructType.fromDDL("a string, b string"))
    assert_rows(records, [(reference_split_line(text) + [None])[:2] for text in texts])


def test_exchange_format_round_trips_all_short_texts(spark, tmp_path):
    alphabet = ["", *'a "\\§\r\n', *SPECIAL_CHARACTERS]
    texts = [None, *sorted({"".join(chars) for chars in product(alphabet, repeat=3)})]
    rows = [(text,) * 5 for text in texts]
    write_exchange(as_frame(spark, RAW_REVIEW.toDDL(), rows), str(tmp_path / "files"))
    assert_rows(read_exchange(spark, str(tmp_path / "files")), rows)

    stdlib_csv_values = []
    for file in data_files(tmp_path):
        with file.open(encoding="utf-8", newline="") as stream:
            stdlib_csv_values += [
                record["app"] for record in csv.DictReader(stream, delimiter="§")
            ]
    assert sorted(stdlib_csv_values) == [text or "" for text in texts]


def test_restored_records_preserve_delivery_name(spark, tmp_path):
    files = {
        name: ["header", name]
        for name in ("a.csv", "dir/b c+d%20.csv", "_ü.csv", "123")
    }
    lines = as_table(spark, "review_csv_lines", archived_lines(files))
    restored_dir = restore_files(
        lines, ["app"], str(tmp_path / "files"), per_delivery=True
    )
    records = read_csv(spark, restored_dir, RAW_REVIEW, recursiveFileLookup=True)
    assert_rows(
        records.select("app", delivery_name()), [(name, name) for name in files]
    )


def test_delivery_name_defaults_to_file_name(spark, tmp_path):
    (tmp_path / "day 1+2.csv").write_text("header\nAlpha\n")
    assert_rows(
        read_csv(spark, str(tmp_path), RAW_REVIEW).select(delivery_name()),
        [("day 1+2.csv",)],
    )


def test_fields_map_by_position_regardless_of_header(spark, csv_file):
    path = csv_file("Sentiment,App", "Short,text", "Long,text,label,0.5,0.25,surplus")
    expected = [
        ("Short", "text", None, None, None),
        ("Long", "text", "label", 0.5, 0.25),
    ]
    assert_rows(read_csv(spark, path, SCORED_REVIEW, reject_malformed=True), expected)


def test_rejects_record_with_malformed_number_even_in_unselected_column(
    spark, csv_file
):
    path = csv_file(
        "header", "Kept,,,NaN,", "Placeholder,,,nan,nan", "Suffix,,,0.5,0.5f"
    )
    strict_df, permissive_df = (
        read_csv(spark, path, SCORED_REVIEW, reject_malformed=reject)
        for reject in (True, False)
    )
    assert_rows(strict_df.select("app", "sentiment_polarity"), [("Kept", NAN)])
    assert_rows(
        permissive_df.select("app", "sentiment_polarity"),
        [("Kept", NAN), ("Placeholder", None), ("Suffix", 0.5)],
    )


def test_escape_option_unescapes_doubled_quotes(spark, csv_file):
    path = csv_file("header", '"Say ""hi"" now"')
    assert_rows(
        read_csv(spark, path, RAW_REVIEW, escape='"').select(F.col("app")),
        [('Say "hi" now',)],
    )


def test_infers_string_type_for_column_with_a_placeholder(spark, csv_file):
    schema = infer_schema(
        spark, csv_file("votes,polarity,subjectivity", "1,0.5,0.5", "2,nan,1")
    )
    assert (
        schema.simpleString() == "struct<votes:int,polarity:string,subjectivity:double>"
    )

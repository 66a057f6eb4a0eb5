"""Tests for parsing delimited fields, counters, timestamps and JSON. The malformed inputs are synthetic."""

import csv
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import utc_time, collect_rows
from wireloom.functions.json_text import is_json_object, iso_time, parses_as_object
from wireloom.functions.text import WHITE_SPACE, counter
from wireloom.functions.times import log_time, syslog_time
from wireloom.layouts import FLOW_FIELDS, Field, column_name, flow_fields_from_header
from wireloom.operators.delimited import with_fields
from wireloom.operators.flows import FileCalendar
from wireloom.operators.samples import DISCOVERY_FILE_PATTERN
from wireloom.small_tables import create_local_table

POSITIONS = (0, 2, 3)


def split(spark, lines, **options):
    df = create_local_table(spark, enumerate(lines), "n int, line string")
    fields = [Field(position, f"field{position}") for position in POSITIONS]
    return [
        row[1:]
        for row in collect_rows(with_fields(df, "line", fields, **options).drop("line"))
    ]


def evaluate_expression(spark, expression, cases, column="text"):
    df = create_local_table(spark, [(text,) for text in cases], f"{column} string")
    return dict(collect_rows(df.select(column, expression(F.col(column)))))


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text(',,,""a\\ é', max_size=16), min_size=60, max_size=60))
def test_fields_match_csv_module_on_well_formed_lines(spark, lines):
    expected = {}
    for line in lines:
        try:
            cells = next(csv.reader([line.strip(WHITE_SPACE)], strict=True), [])
        except csv.Error:
            continue
        expected[line] = tuple(
            dict(enumerate(cells)).get(position) or None for position in POSITIONS
        )
    assert split(spark, expected) == list(expected.values())


def test_malformed_quoting(spark):
    cases = {
        'a,b,"never, closed': ("a", "never, closed", None),
        'a,"b,c"trail,"d"e,f': ("a", "de", "f"),
        'a""b,"x\\",""""," "': ('a""b', '"', " "),
        'a,"line\nbreak",c\n,d\r\n': ("a", "c\n", "d"),
        'a,b,"' + 'x"",' * 200_000 + '",d': ("a", 'x",' * 200_000, "d"),
        None: (None, None, None),
    }
    assert split(spark, cases) == list(cases.values())


def test_naive_split_and_field_count(spark):
    assert split(spark, ['a,"b,c",d'], quoted=False) == [("a", 'c"', "d")]
    counts = [
        row[-1]
        for row in split(spark, ['a,"b,c",', ",,,,,,,,", '"a",b,c,d,e,f,g'], count_to=6)
    ]
    assert counts == [3, 6, 6]


def test_counter_accepts_only_64_bit_decimal_integers(spark):
    cases = {"007": 7, "-0": 0, str(2**63 - 1): 2**63 - 1, str(-(2**63)): -(2**63)}
    cases |= dict.fromkeys([str(2**63), "+1", " 1", "1\n", "1.0", "0x1f", "-", "٣"])
    assert evaluate_expression(spark, counter, cases) == cases


def test_log_time_requires_exact_format_and_valid_timestamp(spark):
    cases = {
        "2020/02/29 23:59:59": utc_time("2020-02-29 23:59:59"),
        "1969/12/31 23:59:59": utc_time("1969-12-31 23:59:59"),
    }
    cases |= dict.fromkeys(
        [
            "2019/02/29 00:00:00",
            "2020/01/01 24:00:00",
            "2020/01/01 00:00:60",
            "2020/1/01 00:00:00",
        ]
    )
    cases |= dict.fromkeys(
        [
            "0000/01/01 00:00:00",
            "2020-01-01 00:00:00",
            "2020/01/01 00:00:00 ",
            "2020/01/01 00:00",
        ]
    )
    assert evaluate_expression(spark, log_time, cases) == cases


def test_syslog_time_infers_year_before_validation(spark):
    cases = dict.fromkeys(
        ["Jan 2 03:04:05", "Jan  2 03:04:05", "Jan 02 03:04:05"],
        utc_time("2020-01-02 03:04:05"),
    )
    cases |= {
        "Feb 29 00:00:00": utc_time("2020-02-29"),
        "Dec 31 00:00:00": utc_time("2019-12-31"),
    }
    cases |= dict.fromkeys(
        ["Dec 32 00:00:00", "DEC 31 00:00:00", "--- -- --:--:--", "Dec 31 00:00"]
    )
    assert (
        evaluate_expression(
            spark, lambda text: syslog_time(text, 2019, rollover_month=2), cases
        )
        == cases
    )


def test_iso_time_applies_utc_offset(spark):
    same_instant = [
        f"2020-06-30{time}"
        for time in ("T09:00:00.000Z", "T17:00+08:00", "T03:30:00-0530", " 09:00")
    ]
    cases = dict.fromkeys(same_instant, utc_time("09:00:00")) | dict.fromkeys(
        ["2020", "now", "2020-02-30T00:00:00Z"]
    )
    assert evaluate_expression(spark, iso_time, cases) == cases


def test_is_json_object_requires_single_well_formed_object(spark):
    cases = dict.fromkeys([" {} ", '{"a":1,"a":2}', '{"a":[{"b":null}]}'], True)
    cases |= dict.fromkeys(
        [None, "", "null", "[{}]", '{"a":1', "{} x", "{}{}", "{},{}", "{}]}", "{},0]}"],
        False,
    )
    cases |= dict.fromkeys(
        ["{'a':1}", '{"a":NaN}', '{"a":01}', '{"a":1,}', '{"a":[1,}}', '{"a":"\t"}'],
        False,
    )
    assert evaluate_expression(spark, is_json_object, cases) == cases


def test_parses_date_from_file_name(spark):
    cases = {"f_t_10-30.csv": date(2019, 10, 30), "a_b_1-2_3-4": date(2019, 3, 4)}
    cases |= dict.fromkeys(["f_t_10-32.csv", "f_t_2-29", "t_10-30.csv", "notes"])
    calendar = FileCalendar(DISCOVERY_FILE_PATTERN, 2019)
    assert (
        evaluate_expression(spark, lambda _: calendar.file_day(), cases, "file_name")
        == cases
    )


def test_infers_flow_schema_from_header():
    assert column_name(" Threat/Content Type") == "threat_content_type"
    default_header = ",".join(
        field.name.removeprefix("flow_").replace("_", " ") for field in FLOW_FIELDS
    )
    assert flow_fields_from_header(default_header) == FLOW_FIELDS
    assert flow_fields_from_header("note,Byte-Send") == (
        Field(0, "note"),
        Field(1, "byte_send", "counter"),
    )
    with pytest.raises(ValueError):
        flow_fields_from_header("type,type")


def test_is_json_object_matches_parser_on_flat_objects_and_mutations(spark):
    flat_json = '{"a":"é x", "b": -10,"":0}'
    insertions = ["", *'"\\{}[],:-+.0e \t\n\r\x00\x1f\x7f\u2028\U0001f600']
    texts = {
        flat_json[:n] + char + flat_json[n + num_deleted :]
        for n in range(len(flat_json) + 1)
        for char in insertions
        for num_deleted in (0, 1)
    }
    texts |= {None, flat_json * 2, "{" + '"a":1,' * 50_000 + '"z":1}'}
    texts |= {
        f'{{"{"k" * size}":{"9" * digits}}}'
        for size in (4096, 4097, 60_000)
        for digits in (19, 20, 2000)
    }
    df = create_local_table(spark, enumerate(texts), "n int, text string")
    text_col = F.col("text")
    assert set(
        collect_rows(df.select(is_json_object(text_col), parses_as_object(text_col)))
    ) == {(False, False), (True, True)}

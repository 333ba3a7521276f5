from functools import partial

from ludomart.functions import csv_text
from tests.support import evaluate_expression

# The malformed lines in this file are synthetic test data.


def test_lines_end_at_any_line_break_even_inside_quotes(spark):
    content = '\ufeffa\r\n"b\rc"\n\nd\ufeff'
    assert evaluate_expression(spark, csv_text.lines, [content]) == [
        ["a", '"b', 'c"', "", "d\ufeff"]
    ]


def test_header_is_first_non_blank_line(spark):
    cases = {"\ufeff \t\r\n\n a,b\nc": " a,b", "a": "a", "": None, "\ufeff\n  ": None}
    assert evaluate_expression(spark, csv_text.header_line, cases) == list(
        cases.values()
    )


def test_fields_are_unquoted_but_not_trimmed(spark):
    line = ',"say ""hi"", ok", a ,"","""",\\,'
    expected = [None, 'say "hi", ok', " a ", None, '"', "\\", None]
    assert evaluate_expression(spark, csv_text.fields, [line]) == [expected]


def test_detects_wrong_field_count_and_bad_quotes(spark):
    cases = {
        'a,"b,c",': None,
        "a,b": "too_few",
        ",,,": "too_many",
        'a,b,"c': "bad_quotes",
        'a,b"b,c': "bad_quotes",
        'a,"b" ,c': "bad_quotes",
    }
    assert evaluate_expression(
        spark, partial(csv_text.record_problem, width=3), cases
    ) == list(cases.values())
    assert evaluate_expression(spark, csv_text.field_count, cases) == [
        3,
        2,
        4,
        None,
        None,
        None,
    ]


def test_very_long_lines_do_not_cause_stack_overflow(spark):
    lines = ['"' + 'a""' * 200_000 + '"', "," * 200_000]
    assert evaluate_expression(spark, csv_text.field_count, lines) == [1, 200_001]

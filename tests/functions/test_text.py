import re

from hypothesis import given, settings
from hypothesis import strategies as st

from ludomart.functions import text
from tests.support import evaluate_expression


def test_tidy_strips_only_spaces_and_collapses_ascii_whitespace(spark):
    cases = {
        "  a   b ": "a b",
        "\ta": " a",
        "a\n": "a ",
        "a\v\f\rb": "a b",
        "   ": "",
        "a\xa0 b\xa0": "a\xa0 b\xa0",
        None: None,
    }
    assert evaluate_expression(spark, text.tidy, cases) == list(cases.values())


@settings(max_examples=15, deadline=None, derandomize=True)
@given(st.lists(st.text("aZ~é \t\n\r\x1f\x85", max_size=8), min_size=30, max_size=60))
def test_tidy_fast_path_does_not_change_result(spark, texts):
    expected = [re.sub(r"[\t-\r ]+", " ", value.strip(" ")) for value in texts]
    assert evaluate_expression(spark, text.tidy, texts) == expected


def test_tidy_handles_very_long_text(spark):
    long_text = " ".join(["word"] * 200_000)
    assert evaluate_expression(spark, text.tidy, [long_text, long_text + "  x"]) == [
        long_text,
        long_text + " x",
    ]


def test_equals_any_ignore_case_requires_full_match(spark):
    texts = [
        "Unknown",
        " uNKNOWN  ",
        "n/a",
        "\tUnknown",
        "Unknown Worlds",
        "Unknown\n",
        None,
    ]
    matches = evaluate_expression(
        spark,
        lambda column: text.equals_any_ignore_case(column, ["unknown", "N/A"]),
        texts,
    )
    assert matches == [True, True, True, False, False, False, None]


def test_case_folding_only_affects_ascii(spark):
    names = ["É-Quest\xa02: [A_b]★"]
    assert evaluate_expression(spark, text.ascii_lower, names) == [
        "É-quest\xa02: [a_b]★"
    ]
    assert evaluate_expression(spark, text.fold_code, names) == ["quest2ab"]
    assert evaluate_expression(spark, text.fold_name, names) == ["Équest2ab★"]


def test_plain_words_strips_composed_and_decomposed_accents(spark):
    spellings = ["Café Noir!", "CAFE\u0301\xa0noir", "★ cafe, noir"]
    assert evaluate_expression(spark, text.plain_words, spellings) == ["cafe noir"] * 3

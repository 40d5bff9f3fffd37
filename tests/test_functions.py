import csv
import io
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, get, size, struct

from shotspark.functions.filenames import (
    is_top_level_csv,
    season_type,
    parse_season_year,
)
from shotspark.functions.markup import extract_element_text, extract_paragraphs_by_class
from shotspark.functions.text import (
    parse_double,
    parse_integer,
    split_fields,
    strip_text,
)
from shotspark.functions.values import finite_or_null, none_of, recode, string_array
from shotspark.functions.vectors import linear_map, squared_distances
from tests.leagues import INF, NAN


def evaluate(spark, column_fn, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(column_fn(col("x"))).collect()]


def assert_maps(spark, column_fn, expected):
    assert (
        dict(zip(expected, evaluate(spark, column_fn, expected), strict=True))
        == expected
    )


def test_season_is_parsed_from_file_name(spark):
    expected = {
        "2023-24_reg_x.csv": (2024, "Reg Season"),
        "2023-24_po_x.csv": (2024, "Playoffs"),
        "2023-24_po_reg_x.csv": (2024, "Reg Season"),
        "2023-24_reg.csv": (2024, "Unknown"),
        "2023-24xregx_REG_.csv": (None, "Unknown"),
        "x_po_2023-24_.csv": (None, "Playoffs"),
    }
    assert_maps(spark, lambda x: struct(parse_season_year(x), season_type(x)), expected)


def test_only_top_level_csv_paths_match(spark):
    expected = {"a.csv": True, "a.CSV": False, "a.csv.bak": False, "old/a.csv": False}
    assert_maps(spark, is_top_level_csv, expected)


def test_parse_integer_allows_only_digits_minus_sign_and_zero_fraction(spark):
    valid = {
        "12": 12,
        "12.0": 12,
        "-007": -7,
        str(-(2**63)): -(2**63),
        f"{2**53 + 1}.0": 2**53 + 1,
    }
    invalid = [
        "12.00",
        "12.5",
        "1e3",
        "+1",
        " 1",
        "1\n",
        "٣",
        "",
        "-",
        str(2**63),
        None,
    ]
    assert_maps(spark, parse_integer, valid | dict.fromkeys(invalid))


def test_parse_double_accepts_decimal_notation_and_rejects_other_formats(spark):
    valid = {".432": 0.432, "-1.5": -1.5, "2.": 2.0, "1e-3": 0.001, "-inf": -INF}
    assert_maps(
        spark, parse_double, valid | dict.fromkeys(["1d", "0x1p3", "1,5", " 1", "."])
    )


def test_strip_text_trims_unicode_whitespace(spark):
    assert_maps(
        spark, strip_text, {"\t\n a  b\xa0\u3000": "a  b", " \r\n": "", None: None}
    )


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.lists(st.text('a,"\\ é\r'), min_size=1), min_size=20, max_size=40))
def test_split_fields_round_trips_csv_writer_output(spark, rows):
    def to_csv_line(row):
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(row)
        return buffer.getvalue()

    assert evaluate(spark, split_fields, map(to_csv_line, rows)) == rows


def test_finite_or_null_replaces_nan_and_infinity_with_null(spark):
    values = evaluate(
        spark, lambda _: finite_or_null("x"), [1.5, None, NAN, INF, -INF], "double"
    )
    assert values == [1.5, None, None, None, None]


@pytest.mark.parametrize(("keep", "other"), [(True, "24-22 "), (False, None)])
def test_recode_replaces_only_exact_matches(spark, keep, other):
    expected = {"24-22": "23", "24-22 ": other, None: None}
    assert_maps(spark, lambda x: recode(x, {"24-22": "23"}, keep), expected)


def test_none_of_is_never_null(spark):
    assert_maps(
        spark,
        lambda x: none_of([x == "a", x == "b"]),
        {"a": False, "c": True, None: True},
    )


def test_string_array_preserves_special_characters(spark):
    strings = ['"', "\\", "${x}", "é\n", ""]
    assert spark.range(1).select(string_array(strings)).first()[0] == strings


def test_matrix_products_match_numpy(spark):
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(50, 2))
    matrix = rng.normal(size=(3, 2))
    origin = np.array([1.0, 2.0])
    df = spark.createDataFrame(rows.tolist(), ["a.b", "c"])
    exprs = [
        linear_map(df.columns, origin, matrix),
        squared_distances(df.columns, matrix),
    ]
    mapped, distances = zip(*df.select(*exprs).collect(), strict=True)
    np.testing.assert_allclose(mapped, (rows - origin) @ matrix.T)
    np.testing.assert_allclose(distances, ((rows[:, None] - matrix) ** 2).sum(axis=2))


def first_paragraph(page):
    paragraphs = extract_paragraphs_by_class(page, "Name")
    return struct(size(paragraphs), extract_element_text(get(paragraphs, 0)))


# The HTML in the tests below is synthetic and often intentionally malformed.
def test_paragraph_extraction_handles_html_syntax_variants(spark):
    pages = [
        '<p class="Name">A</p>',
        "<P CLASS='x Name\ty'>A</P >",
        "<p\n id=1 class = Name>A</p>",
        """<p title="a > b" hidden data-x='class="y"' class="Name">A</p>""",
        """<a title=it's>1 < 2</a><p class="Name">A</p>""",
        '<!--><p class="Name">A</p><!-- -->',
        '<script>"<!--"</script><p class="Name">A</p><!-- <script> -->',
    ]
    assert_maps(spark, first_paragraph, dict.fromkeys(pages, (1, "A")))


def test_paragraph_extraction_ignores_near_matches(spark):
    pages = [
        None,
        '<p class="name">A</p><p class="Name_small xName">A</p><p class=Names>A</p>',
        '<div class="Name">A</div><pre class="Name">A</pre><p data-class="Name">A</p>',
        """<p title='class="Name"'>A</p><a href='<p class="Name">A</p>'>""",
        '<!-- <p class="Name">A</p> --><STYLE><p class="Name">A</p></style>',
        '<script type="x"></scripts><p class="Name">A</p></script>',
        '<!-- cut off <p class="Name">A</p>',
    ]
    assert_maps(spark, first_paragraph, dict.fromkeys(pages, (0, None)))


def test_text_extraction_strips_tags_and_decodes_entities(spark):
    cases = {
        " <b>O&amp;N</b>eil<!-- </p> -->&nbsp;\n": "O&Neil",
        "&#82;&#xE9;&ouml;  &lt;b&gt; &amp;amp;": "Réö  <b> &amp;",
        "&<i>amp;</i> 1 < 2": "&amp; 1 < 2",
        "": "",
    }
    expected = {
        f'<p class="Name">{inner_html}</p>': (1, text)
        for inner_html, text in cases.items()
    }
    assert_maps(spark, first_paragraph, expected)


def test_large_and_adversarial_pages_parse_in_linear_time(spark):
    n, paragraph = 100_000, '<p class="Name">A</p>'
    pages = [
        "<i>x</i>" * n + paragraph,
        f"<!--{'-' * n}--><script>{'<' * n}</script>{paragraph}",
        f'<p {"a=1 " * n} class="{"b " * n}Name">{"<b> </b>" * n}A</p>',
        paragraph + "<p " * n,
        paragraph + '<a b="' * n,
    ]
    start_time = time.monotonic()
    assert evaluate(spark, first_paragraph, pages) == [(1, "A")] * len(pages)
    assert time.monotonic() - start_time < 30


def test_long_numeric_character_references_are_decoded(spark):
    references = [
        f"&#{'9' * 5_000};",
        f"&#{'0' * 5_000}65;",
        "&#x" + "f" * 5_000,
        "&#0000000000",
    ]
    actual = evaluate(
        spark, first_paragraph, [f"<p class=Name>{ref}!</p>" for ref in references]
    )
    assert [text for _, text in actual] == ["\ufffd!", "A!", "\ufffd!", "\ufffd!"]

import pytest
from pyspark.sql import functions as F

from rateseries.llm.layout import Page, visible_text

CASES = {
    "<p>one<p>two<br>three": "one\n\ntwo\nthree",
    "a <b>b</b>\n  c&amp;&nbsp;d": "a b c&\xa0d",
    "<ul><li>a<li>b<ol><li>x<li>y</ol></ul>z": "- a\n- b\n  1. x\n  2. y\n\nz",
    "<table><tr><th>Name<th>Qty<tr><td>Fig<td>3<tr><td>Long name</table>": "Name       Qty\nFig        3\nLong name",
    "<table><tr><th colspan=2>Both<th>C<tr><td>a<td>b<td>c</table>": "Both  C\na  b  c",
    "<table><tr><th rowspan=2>Both<th>B<tr><td>b<td>c<tr><td>a</table>": "Both  B\n      b  c\na",
    "<table><tr><td colspan=2>a long heading<td>C<tr><td>a<td>b<td>c</table>": "a long heading  C\na  b            c",
    "<table><tr><td rowspan=0>x<td>1<tr><td>2<tr><td colspan=0>3</table>": "x  1\n   2\n   3",
    "<head><title>t</title><body>x<script>'</p>'</script><div hidden>h</div>y": "xy",
    "<p style='visibility:hidden'>a<i style='visibility: visible'>b</i>": "b",
    "<span style='display: none'><p>a</span>b</p></span>c": "c",
    "<pre> a\n  b</pre>": " a\n  b",
    "1 < 2 <3 <a title='>'>x</a></td></p>": "1 < 2 <3 x",
    "a<!-- <p>b --><!-->c": "ac",
    "<input value=go><input type=hidden value=no>": "go",
    "never ends <a href='": "never ends",
    "": "",
}


@pytest.mark.parametrize("html", CASES)
def test_text_of(html):
    assert Page().text(html) == CASES[html]


def test_long_cells_line_up():
    long, word = "word " * 50, "x" * 60
    lines = Page().text(f"<table><tr><td>{long}<td>b<td>{long}<tr><td>{word}<td>d<td>e</table>").split("\n")
    assert lines[0].index(" b ") == lines[-1].index(" d ") and lines[0].endswith("  " + long.strip())
    assert " ".join(lines).split().count("word") == 100


def test_nested_tables_and_lists_keep_their_shape():
    html = "<tr><td>a<td>b<tr><td>cc<td>d"
    for _ in range(10):
        html = f"<tr><td>{'<table>' + html + '</table>'}"
    assert Page().text(f"<table>{html}</table>") == "a   b\ncc  d"
    assert Page().text("<ul><li>x" * 12).split("\n")[-1] == "  " * 11 + "- x"


def test_long_and_deep_pages():
    n = 20_000
    assert Page().text("<div>" * n + "x") == "x"
    assert Page().text("<table><tr><td>q" * n).count("q") == n
    assert Page().text("<li>word " * n).count("word") == n
    assert Page().text('<a "' * n) == ""


def test_column(spark):
    rows = spark.createDataFrame([(None,), ("",), ("<b>x",)], "html string")
    assert [r[0] for r in rows.select(visible_text(F.col("html"))).collect()] == [None, "", "x"]

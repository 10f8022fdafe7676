import tracemalloc

from aerobrief.functions import html_records

TABLE_PAGE = """
<form id="form1"><div><table><tr><td>
  <table></table><table></table>
  <table>
    <tr><td></td><td>heading</td></tr>
    <tr><td></td><td><pre> A0001/24 E) RWY CLSD </pre></td></tr>
    <tr><td>one cell</td></tr>
    <tr><td></td><td> </td></tr>
  </table>
</td></tr></table></div></form>
"""

SECTION_PAGE = """
<section id="intro">ignored</section>
<section id="notam-1"><h3>A0002/24</h3> <p>E) TWY A &amp; B CLSD<br></p></section>
<section id="notam-2"></section>
<section>no id</section>
"""


def test_table_layout():
    assert html_records.table_records(TABLE_PAGE) == ["A0001/24 E) RWY CLSD"]


def test_section_layout():
    assert html_records.section_records(SECTION_PAGE) == ["A0002/24E) TWY A & B CLSD", ""]


def test_comments_scripts_and_missing_table():
    page = ('<script>var x = "<table>";</script><!-- <section id="notam-9">x</section> -->'
            '<section id="notam-3"><style>p{}</style>A0003/24 <br/>E) X</section>')
    assert html_records.section_records(page) == ["A0003/24E) X"]
    assert html_records.table_records("<html><body><p>No active notices.</p></body></html>") == []


def test_nested_rows_count_and_void_tags():
    page = """<div id="form1"><div><table><tr><td><table></table><table></table><table>
      <tr><td>h</td><td>h</td></tr>
      <tr><td>1</td><td>A<br>B<img src=x></td></tr>
      <tr><td><table><tr><td>i</td><td>inner</td></tr></table></td><td>outer</td></tr>
    </table></td></tr></table></div></div>"""
    # Cells are counted in document order, nested ones included: the outer
    # row's second cell is the nested 'i'; the nested row is a row of its own.
    assert html_records.table_records(page) == ["AB", "i", "inner"]


def test_third_sibling_table_only():
    page = '<form id="form1"><div><table><tr><td><table></table><div><table></table></div><table><tr><td>x</td></tr><tr><td>1</td><td>two</td></tr></table></td></tr></table></div></form>'
    # The table inside the div is not a sibling, so no table is the third of its type.
    assert html_records.table_records(page) == []


def test_markup_that_is_no_text_ends_a_text():
    page = '<section id="notam-1">{}</section>'
    for text, read in [("A <?x?> B", "AB"), ("A <![CDATA[ B ]]> C", "ABC"), ("A <!-- x --> B", "AB"), ("A <!ELEMENT x> B", "AB"), ("A < B", "A < B")]:
        assert html_records.section_records(page.format(text)) == [read], text


def test_long_pages_are_never_held_as_a_tree():
    """10,000 notices a page, made up for the test: the records and little more are kept."""
    sections = "".join(f'<section id="notam-{i}"><h3>A{i}</h3><p>E) TWY<br></p></section><div><p>x</p></div>' for i in range(10_000))
    rows = "".join(f"<tr><td>{i}</td><td><pre>A{i}<br>E) TWY</pre></td></tr>" for i in range(10_000))
    table = f'<form id="form1"><div><table><tr><td><table></table><table></table><table><tr></tr>{rows}</table></td></tr></table></div></form>'
    for find, page in ((html_records.section_records, sections), (html_records.table_records, table)):
        tracemalloc.start()
        assert find(page) == [f"A{i}E) TWY" for i in range(10_000)]
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert peak < 6_000_000


def test_records_are_handed_on_while_a_page_is_read():
    """A made-up page of 4 MB: a small part of it is in memory at any time."""
    page = "".join(f'<section id="notam-{i}">A{i} E) {"TWY " * 100}</section>' for i in range(10_000)).encode()
    tracemalloc.start()
    assert sum(1 for _ in html_records.SectionFinder().find(page)) == 10_000
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 1_000_000


def test_pieces_of_any_length_read_alike(monkeypatch):
    pages = [TABLE_PAGE, SECTION_PAGE, '<section id="notam-1">a < b &amp; c<!-- <i> --><a title="x<y">é</a><script>"<p>"</script> &am</section><b "<']
    whole = [html_records.table_records(p) + html_records.section_records(p) for p in pages]
    for length in (1, 5, 30):
        monkeypatch.setattr(html_records, "PIECE", length)
        assert [html_records.table_records(p) + html_records.section_records(p) for p in pages] == whole

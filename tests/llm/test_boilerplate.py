"""Tests for removing boilerplate lines repeated across a site's pages."""

from policymart.llm.boilerplate import remove_boilerplate
from tests.comparing import rows
from tests.llm import made_up


def test_removes_line_only_on_hosts_where_it_exceeds_max_ratio(spark):
    shop_pages = [
        (n, f"Home\nitem {n}\n Imprint\r\nHome", "aa", "shop") for n in range(3)
    ]
    shop_pages += [(3, "Imprint", "aa", "shop"), (4, "own\n\nHome page", "aa", "shop")]
    blog_pages = [
        (10 + n, "Home" if n < 3 else f"post {n}", "aa", "blog") for n in range(6)
    ]
    cleaned = remove_boilerplate(
        made_up.documents(spark, shop_pages + blog_pages), max_ratio=0.5
    )
    assert rows(cleaned, "doc_id", "text", "n_lines", "n_lines_removed")[2:6] == [
        (2, "item 2", 4, 3),
        (3, "", 1, 1),
        (4, "own\n\nHome page", 3, 0),
        (10, "Home", 1, 0),
    ]
    made_up.assert_no_python_udfs(cleaned)


def test_preserves_repeats_within_a_page_blank_lines_and_small_hosts(spark):
    texts = ["la\nla\nla\nla\n\nx", "la\n\ny", "z\n\n"]
    cleaned = remove_boilerplate(made_up.documents(spark, list(enumerate(texts))))
    assert rows(cleaned, "doc_id", "text") == list(enumerate(texts))


def test_large_data_path_preserves_text_of_edge_case_rows(spark, as_if_large):
    pages_with_footer = [
        (n % 7 or None, f"page {n}\nfooter", None, None) for n in range(60)
    ]
    docs = made_up.documents(spark, made_up.edge_case_rows() + pages_with_footer)
    cleaned = remove_boilerplate(made_up.with_colliding_columns(docs))
    input_rows = rows(docs, "doc_id", "text")
    expected = [
        (doc_id, text and text.removesuffix("\nfooter")) for doc_id, text in input_rows
    ]
    assert rows(cleaned, "doc_id", "text") == expected
    assert (
        rows(cleaned.filter("text IS NULL"), "n_lines", "n_lines_removed")
        == [(0, 0)] * 2
    )
    made_up.assert_colliding_columns_preserved(cleaned)


def test_empty_input_returns_no_rows(spark):
    assert remove_boilerplate(made_up.documents(spark, [])).isEmpty()

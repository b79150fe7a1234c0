"""Extra columns keep their names and values, whatever they are called."""

from shopstream.llm.packing import pack
from shopstream.llm.repeats import remove_repeats
from shopstream.llm.secret_scan import redact_secrets


def test_columns_with_dots_and_clashing_names(spark):
    text = "A passage that stands in both texts. " * 8
    rows = [(1, text, 5, 6, 7), (2, text + "More.", 8, 9, 10)]
    table = spark.createDataFrame(rows, "doc_id long, text string, `a.b` int, `slot to keep` int, offset int")
    removed = remove_repeats(table)
    assert removed.columns == [*table.columns, "kept", "n_bytes", "n_removed", "n_spans"]
    assert sorted(tuple(r)[:5] for r in removed.collect()) == rows
    assert sorted(map(tuple, redact_secrets(table).collect())) == rows
    pieces = spark.createDataFrame([(1, 0, 9, 3, 4)], "doc_id long, piece int, length long, `a.b` int, offset int")
    assert [tuple(r) for r in pack(pieces, tasks=1).select("doc_id", "`a.b`", "offset").collect()] == [(1, 3, 0)]


def test_base64_with_carriage_returns_is_searched_once(spark):
    """Lines made up for the test; from every line anew this would take minutes."""
    text = "about a PRIVATE KEY-----\r\n" + "\r\n".join(["QUJD" * 16] * 20_000)
    assert redact_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()["text"] == text

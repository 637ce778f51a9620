import re

from propensia.llm import exact_dedup

SCHEMA = "doc_id long, text string, kept string, group_size string"
TEXTS = ["a b", "a  b", "a\t\n b", " a b", "a b", None, "", " ", "\x0b\x0c", "a\u00a0b", "x " * 50_000 + "1", "x " * 50_000 + "2",
         "x  " * 50_000 + "2", "only one", "A b"]


def test_copies_against_plain_grouping(spark):
    rows = [(100 - i, t, "", "") for i, t in enumerate(TEXTS)]
    got = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in exact_dedup.exact_duplicates(
        spark.createDataFrame(rows, SCHEMA)).collect()}
    groups: dict[str, list[int]] = {}
    for i, t, *_ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", t or ""), []).append(i)
    assert got == {i: (min(g), len(g), i == min(g)) for g in groups.values() for i in g}


def test_without_copies_keeps_columns_and_rows_without_id(spark):
    docs = spark.createDataFrame([(None, "a", "k", "g"), (2, "a", "k", "g"), (3, "b", "k", "g"), (None, "c", "k", "g")], SCHEMA)
    out = exact_dedup.without_copies(docs)
    assert out.columns == docs.columns
    assert sorted((r[1], r[0]) for r in out.collect()) == [("a", 2), ("b", 3), ("c", None)]
    assert exact_dedup.without_copies(docs.limit(0)).count() == 0


def test_one_row_of_each_text_stays_where_ids_are_repeated_or_missing(spark):
    rows = [(5, "A"), (5, "B"), (3, "A"), (7, "C"), (7, "C"), (None, "D"), (None, "D"), (None, "E")]
    out = exact_dedup.without_copies(spark.createDataFrame([(*r, "k", "g") for r in rows], SCHEMA))
    assert sorted((r[1], r[0]) for r in out.collect()) == [("A", 3), ("B", 5), ("C", 7), ("D", None), ("E", None)]

from pyspark.sql import functions as F

from doclayers.functions.text import fold_ascii
from doclayers.sources.couch import document_headers, winning_revisions


def _plan(df, capsys):
    capsys.readouterr()
    df.explain(True)
    return capsys.readouterr().out


def test_folding_lowers_runs_of_ascii_letters_only(spark, capsys):
    # Made-up texts for the test.
    texts = {"ÉCOLE Élan ÀB": "École Élan Àb", "": "", None: None, "İΣ ZΣ": "İΣ zΣ", "A\n\tB😀C": "a\n\tb😀c"}
    folded = spark.createDataFrame([(t,) for t in texts], "t string").select("t", fold_ascii(F.col("t")).alias("f"))
    assert {r["t"]: r["f"] for r in folded.collect()} == texts
    # translate() looks up every single character, which took most of the time of loading documents.
    assert "translate(" not in _plan(folded, capsys)


def test_folding_splits_only_texts_with_other_letters(spark, capsys):
    # Made-up texts for the test: letters that lower() would change stand beside some that it keeps.
    texts = {"Crête Été ǅB": "crête Été ǅb", "Straße ﬁN ⅧA ⒶB": "straße ﬁn Ⅷa Ⓐb", "ABC": "abc", "éA": "éa", "ÉA": "Éa"}
    folded = spark.createDataFrame([(t,) for t in texts], "t string").select("t", fold_ascii(F.col("t")).alias("f"))
    assert {r["t"]: r["f"] for r in folded.collect()} == texts
    assert "octet_length" in _plan(folded, capsys)


def test_headers_tell_whole_objects_from_other_texts(spark):
    # Made-up and deliberately broken documents for the test.
    texts = {
        '{"_id":"a","@class":"c"}': (True, "c", "a"),
        ' {"@class":"c","@class":"d","_id":1}': (True, "d", None),
        '{"_id":"a","b":{"k":1,"k":2}}': (True, None, "a"),
        '{"_id":"a"},{"_id":"end"}': (False, None, None),
        '{"_id":"a"} x': (False, None, None),
        "{'_id':'a'}": (False, None, None),
        "[1]": (False, None, None),
    }
    headers = document_headers(spark.createDataFrame([(t,) for t in texts], "raw string")).collect()
    assert {r["raw"]: (r["is_object"], r["class_fqn"], r["body_id"]) for r in headers} == texts


def test_revisions_are_ranked_without_a_second_copy_of_their_text(spark, capsys):
    # Made-up revisions for the test.
    rows = [("d", "a", "2-a", 1, False, "{}"), ("d", "a", "10-a", 2, False, "{1}"), ("d", "a", "10-a", 2, False, "{2}")]
    winners = winning_revisions(spark.createDataFrame(rows, "database string, doc_id string, rev string, seq long, deleted boolean, raw string"))
    assert [r["raw"] for r in winners.collect()] == ["{2}"]
    assert "struct(" not in _plan(winners, capsys)

import pyarrow as pa
from pyspark.sql import functions as F

from rateseries.llm import language


def test_accuracy_on_held_out_texts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").filter("length(text) > 40")
    model = language.fit(docs.filter("doc_id % 2 = 0"))
    nothing = F.lit(None)
    found = language.identify(docs.filter("doc_id % 2 = 1"), model, nothing, nothing, nothing)
    right, n = found.select(F.avg(F.expr("int(language <=> lang)")), F.count("*")).first()
    assert n > 300 and right > 0.97


def test_declared_languages_help(spark, data_root):
    """Of short texts, more are told right with what they declare, four in five of it true."""
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").filter("length(text) > 40")
    model = language.fit(docs.filter("doc_id % 2 = 0"))
    short = docs.filter("doc_id % 2 = 1").withColumn("text", F.substring("text", 1, 4))
    said, nothing = F.when(F.col("doc_id") % 5 == 1, "en").otherwise(F.col("lang")), F.lit(None)
    right = F.avg(F.expr("int(language <=> lang)"))
    without, declared = (language.identify(short, model, x, nothing, nothing).select(right).first()[0] for x in (nothing, said))
    assert declared > without > 0.25


def test_a_text_does_not_count_toward_its_own_prior(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    model = language.fit(docs)
    french = docs.filter("lang = 'fr' and length(text) > 200").select("text").first().text
    rows = [(1, french[:9], "only.here", "here"), (2, french[:9], None, None), *[(3, french, "a.fr", "fr")] * 2]
    rows = spark.createDataFrame(rows, "doc_id long, text string, host string, suffix string")
    found = language.identify(rows, model, F.lit(None), F.col("host"), F.col("suffix")).collect()
    by_id = {r.doc_id: r.confidence for r in found}
    assert len(found) == 4 and abs(by_id[1] - by_id[2]) < 1e-9


def test_evidence_beyond_the_text(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    model = language.fit(docs)
    french = docs.filter("lang = 'fr' and length(text) > 200").select("text").first().text
    # made-up rows: one host that is French but for a text that could be anything
    rows = [(i, french, None, "h.fr", "fr", 1) for i in range(30)]
    rows += [(50, "1 2", None, "h.fr", "fr", 1), (51, "1 2", "de-AT", None, None, 1), (52, "1 2", None, "new.fr", "fr", 1)]
    rows += [(53, None, "fr", "h.fr", "fr", 1), (54, "", "fr", "h.fr", "fr", 1), (55, "ÿþ\u4e00" * 300, None, None, None, 1)]
    rows = spark.createDataFrame(rows, "doc_id long, text string, said string, host string, suffix string, language int")
    found = language.identify(rows, model, F.col("said"), F.col("host"), F.col("suffix"))
    assert found.columns == ["doc_id", "text", "said", "host", "suffix", "language", "confidence"]
    got = {r.doc_id: r.language for r in found.collect()}
    assert len(got) == 36 and {got[i] for i in [*range(30), 50, 52]} == {"fr"}
    assert got[51] == "de" and got[53] is None and got[54] is None and got[55] is None


def test_declared_languages_are_read_whole():
    said = pa.array(["de-AT", "DE_de", "est", "frr", "", None])
    evidence = language.declared_evidence(language.LANGUAGES, said)
    assert evidence[:2, 0].min() > evidence[:2, 1:4].max() and not evidence[2:].any()


def test_no_texts(spark, data_root):
    model = language.fit(spark.createDataFrame([], "text string, lang string"))
    rows = spark.createDataFrame([], "text string, said string")
    assert language.identify(rows, model, F.col("said"), F.col("said"), F.col("said")).collect() == []

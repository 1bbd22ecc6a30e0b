"""The corpus pipeline: what each stage drops, and odd tables."""

import corpus_pipeline
from rows import documents, prose


def write(spark, folder, docs, items, labels):
    docs.select("doc_id", "text", "lang", "source", "n_chars").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_each_stage_drops_what_it_should(spark, tmp_path):
    item = prose(500, 30)
    edited = prose(200, 150).split(" ")
    edited[10] = edited[100] = "other"  # one word in each line
    edited = " ".join(edited)
    texts = [prose(i, 120) + (" vile awful" if i % 2 else "") for i in range(80)]
    texts += [prose(200, 150), edited, prose(201, 40) + " " + item + " " + prose(202, 40), None, ""]
    write(spark, tmp_path, documents(spark, texts), [(1, item)], [(i, 1, i % 2) for i in range(60)])
    docs, left = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        out = stage(spark, docs, str(tmp_path))
        assert name == "packing" or out.dtypes == docs.dtypes
        out.write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        left[name] = {r["doc_id"] for r in docs.collect()}
    assert left["toxicity"] == {*range(0, 80, 2), *range(80, 85)}
    assert {80, 82, 83, 84} <= left["line dedup"]
    assert 81 not in left["near duplicates"] and left["near duplicates"] == left["line dedup"] - {81}
    assert left["benchmark decontamination"] == left["near duplicates"] - {82} == left["packing"]


def test_near_copy_leaves_no_scrap(spark, tmp_path):
    original = [prose(900 + i, 40).replace("\n", " ") for i in range(16)]
    line, words = [*original], [*original]
    line[7] = "one edited line only"
    for i in range(0, 16, 2):  # one word in every other line
        words[i] = "other " + words[i].split(" ", 1)[1]
    quoting = [prose(950 + i, 40).replace("\n", " ") for i in range(9)] + original[:6]
    rows = ["\n".join(t) for t in (original, line, words, quoting)]
    write(spark, tmp_path, documents(spark, rows), [], [])
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    cut = corpus_pipeline.drop_repeated_lines(spark, docs, str(tmp_path))
    cut.write.parquet(f"{tmp_path}/cut")
    left = corpus_pipeline.drop_near_duplicates(spark, spark.read.parquet(f"{tmp_path}/cut"), str(tmp_path))
    assert {r["doc_id"]: r["text"] for r in left.collect()} == {0: rows[0], 3: "\n".join(quoting[:9])}


def test_null_and_repeated_ids_are_treated_like_others(spark, tmp_path):
    item, a, b, c, d = prose(500, 30), prose(1, 150), prose(2, 150), prose(3, 150), prose(4, 150)
    near = " ".join("other" if i == 70 else w for i, w in enumerate(a.split(" ")))
    rows = [(None, a), (None, a), (None, near), (3, b), (None, b), (4, c), (4, c), (None, None), (None, None), (None, ""),
            (5, d), (5, prose(5, 40) + " " + item), (None, prose(6, 40) + " " + item)]
    docs = spark.createDataFrame([(i, t, "en", "s", None) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    write(spark, tmp_path, docs, [(1, item)], [])
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    left = [(r["doc_id"], r["text"]) for r in corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path)).collect()]
    assert sum(x in ((None, a), (None, near)) for x in left) == 1
    assert sorted(map(str, left)) == sorted(map(str, [x for x in left if x[1] in (a, near)] + [(3, b), (4, c), *rows[7:]]))
    left = [(r["doc_id"], r["text"]) for r in corpus_pipeline.drop_benchmark_text(spark, docs, str(tmp_path)).collect()]
    assert sorted(map(str, left)) == sorted(map(str, rows[:11]))


def test_empty_tables_pass_through(spark, tmp_path):
    write(spark, tmp_path, documents(spark, ["x"]).limit(0), [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

"""Trained models: better than chance on documents they have not seen, and odd rows."""

import random

import numpy as np
from pyspark.sql import functions as F
from rows import documents, prose

from cdplake.llm.arrays import word_hashes
from cdplake.llm.common import table
from cdplake.llm.likelihood import CLASSES, GROUPS, MEMBERS, OWN, log_probabilities, pseudo_likelihood, start_network
from cdplake.llm.toxicity import toxicity, train


def test_words_of_neighbouring_texts_stay_apart():
    data = np.frombuffer("Ab cdAB".encode(), np.uint8)
    hashes, words = word_hashes(data, np.array([0, 0, 5, 7, 7]))
    assert words.tolist() == [0, 0, 2, 3, 3] and hashes[0] == hashes[2] != hashes[1]


def test_toxic_documents_are_told_apart_on_unseen_labels(spark, data_root):
    docs, labels = (table(spark, f"{data_root}/sf0.1", name) for name in ("documents", "labels"))
    half = F.xxhash64("doc_id", F.lit(1)) % 2 == 0
    rows = toxicity(docs, train(docs, labels.where(half))).join(labels.where(~half), "doc_id").select("p_toxic", "toxic").collect()
    called, toxic = (np.array([bool(x) for x in c]) for c in zip(*[(r["p_toxic"] > 0.5, r["toxic"]) for r in rows]))
    assert len(rows) > 1000 and called[toxic].mean() > 0.75 and called[~toxic].mean() < 0.01


def test_toxicity_of_odd_rows(spark):
    docs = documents(spark, [None, "", "fine words", "fine words", "x " * 50_000])
    labels = spark.createDataFrame([(2, 1, 0), (4, None, 1)], "doc_id long, quality int, toxic int")
    for known in (labels, labels.limit(0)):
        out = toxicity(docs, train(docs, known))
        assert out.count() == 5 and out.where("p_toxic > 0.5").count() == 0
        assert out.columns == [*docs.columns, "p_quality", "p_toxic"]
    assert toxicity(docs.limit(0), train(docs, labels)).count() == 0


def test_words_in_order_score_above_shuffled_ones(spark):
    r = random.Random(1)
    follow = {w: r.sample("the cat sat on a mat and dog ran to his old red big house".split(), 2) for w in "the cat sat on a mat and dog ran to his old red big house".split()}

    def chain(n):
        w = ["the"]
        while len(w) < n:
            w.append(r.choice(follow[w[-1]]))
        return w

    plain = [chain(400) for _ in range(300)]
    texts = [" ".join(w) for w in plain] + [" ".join(r.sample(w, len(w))) for w in plain[:20]] + [None, "", "one", prose(1, 9)]
    got = {x["doc_id"]: x for x in pseudo_likelihood(documents(spark, texts).coalesce(2)).collect()}
    assert len(got) == len(texts)
    assert np.mean([got[i]["mean_log_prob"] for i in range(20)]) > np.mean([got[300 + i]["mean_log_prob"] for i in range(20)]) + 0.3
    assert got[320]["n_words"] == got[321]["n_words"] == 0 and got[320]["mean_log_prob"] is None and got[322]["n_words"] == 1
    assert pseudo_likelihood(documents(spark, texts).limit(0)).count() == 0


def test_short_output_layers_give_all_classes_a_probability():
    start = start_network(np.arange(CLASSES))
    assert GROUPS + MEMBERS < CLASSES / 3
    for context in ([0, 1, 2, 3], [CLASSES, 7, 7, CLASSES]):
        found = log_probabilities(start, np.tile(np.array(context, np.int32), (CLASSES, 1)), np.arange(CLASSES))
        assert abs(np.exp(found).sum() - 1) < 1e-5 and (found < 0).all()


def test_rare_words_have_counts_of_their_own(spark):
    names = [f"w{i}" for i in range(400_000)]
    data = np.frombuffer(" ".join(names).encode(), np.uint8)
    hashes = word_hashes(data, np.array([0, len(data)]))[0]
    # a word that agrees with a frequent one in the upper 16 bits of its hash and in the lower 5
    parts = (hashes >> np.uint64(48) << np.uint64(5)) | (hashes & np.uint64(31))
    often = 200
    alike = np.flatnonzero(np.isin(parts[often:], parts[:often])) + often
    rare = int(alike[0])
    frequent = int(np.flatnonzero(parts[:often] == parts[rare])[0])
    # more words than have classes of their own are more frequent than these
    texts = [" ".join(names[:often])] * 49 + [names[frequent], names[rare]] + [" ".join(["top%d" % i for i in range(OWN)] * 60)]
    for held in (1 << 16, 0):
        got = {r["doc_id"]: r["log_prob"] for r in pseudo_likelihood(documents(spark, texts), held).collect()}
        assert len(got) == len(texts) and abs(got[49] - got[50] - np.log(50)) < 1e-6


def test_scores_do_not_depend_on_how_rows_are_stored(spark, monkeypatch):
    monkeypatch.setattr("cdplake.llm.likelihood.PART_WORDS", 10_000)
    docs = documents(spark, [prose(i, 20 + i % 90) for i in range(600)] + [None, ""])
    one, many = ({r["doc_id"]: r["log_prob"] for r in pseudo_likelihood(d).collect()} for d in (docs.coalesce(1), docs.repartition(7, "text")))
    assert len(one) == 602 and one.keys() == many.keys()
    assert max(abs(one[i] - many[i]) for i in one) < 0.01

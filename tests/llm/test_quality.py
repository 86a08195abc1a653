import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from vitrine.llm import quality_classifier, quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def figures(text):
    words = WORD.findall(text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_figures_equal_a_plain_count(spark, sf_dir):
    texts = [None, "", " \n\t", "a", "a a a a", "x y z x y z", "é ü\nb\nb\r\nb \nb", "\n\n\na b\n", "a|b #1\x0bc", "one\x85two three"]
    texts += [r.text for r in spark.read.parquet(f"{sf_dir}/documents.parquet").select("text").collect()]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("votes", F.lit(1))
    got = quality_rules.judge_quality(docs).collect()
    assert len(got) == len(texts)
    for row in got:
        n_words, *_, repeated = expected = figures(texts[row.doc_id])
        assert tuple(row)[1:6] == expected
        assert row.base_failed == (n_words < 50 or 100 * repeated > 50 * n_words)
        assert not (row.kept and row.base_failed)
    assert quality_rules.judge_quality(docs.filter(F.lit(False))).count() == 0


def test_verdicts_agree_with_labels(spark, data_root):
    folder = f"{data_root}/sf0.1"
    judged = quality_rules.run_judge_quality(spark, folder).filter("not base_failed")
    shares = judged.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    shares = dict(map(tuple, shares))
    assert shares[1] > 0.98 and shares[0] < 0.05


def test_estimated_accuracy_outvotes_a_weak_rule():
    random = np.random.default_rng(0)
    good = random.random(20_000) < 0.8
    right = np.array([0.95] * (len(quality_rules.RULES) - 1) + [0.55])
    digits = np.where(random.random((len(good), len(right))) < right, good[:, None], ~good[:, None]) * 2
    patterns, at, counts = np.unique(digits @ 3 ** np.arange(len(right))[::-1], return_inverse=True, return_counts=True)
    found = quality_rules.good_probability(patterns, counts.astype(float))
    assert ((found > 0.5)[at] == good).mean() > 0.99


def test_classifier_on_held_out_labels(spark, data_root):
    folder = f"{data_root}/sf0.1"
    scored = quality_classifier.run_score_quality(spark, folder)
    rows = scored.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").filter("held_out").toPandas()
    assert (rows.predicted == rows.quality).mean() > 0.95
    assert rows.score[rows.quality == 1].median() > 0.9 > 0.1 > rows.score[rows.quality == 0].median()


def test_scores_cover_whole_texts_and_odd_rows(spark):
    texts = ["good words here " * 8, "good words here " * 8 + "#### $$$$ %%%% ####"] * 40
    net = quality_classifier.train(texts, np.array([1, 0] * 40, np.float32), updates=200)
    far = ["good words here " * 30_000, "good words here " * 30_000 + "#### $$$$ %%%% ####", *texts[:2]]
    scores = quality_classifier.score(net, pa.array(far))
    assert scores[0] > 0.5 > scores[1] and scores[2] > 0.5 > scores[3]
    docs = spark.createDataFrame([(1, None, 3), (2, "", 3), (2, "", 3), (None, "a", 3)], "doc_id long, text string, score int")
    rows = quality_classifier.score_quality(docs, net).collect()
    assert len(rows) == 4 and all(0 <= r.score <= 1 for r in rows) and len({r.score for r in rows if r.doc_id}) == 1
    assert quality_classifier.score_quality(docs.filter(F.lit(False)), net).count() == 0

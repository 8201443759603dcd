"""The toxicity classifier, by its accuracy on held-out texts. All texts are made up."""

import random

import numpy as np

from rawlens.llm.toxicity import BUCKETS, features, fit_classifier, labelled_texts, score_toxicity


def texts(seed: int, count: int) -> list[tuple[int, str, int]]:
    """Invented prose; one in five texts holds insults, some of which never occur in another form twice."""
    draw, rows = random.Random(seed), []
    for i in range(count):
        words = ["".join(draw.choices(["ta", "ri", "no", "el", "sh", "um"], k=draw.randrange(1, 5))) for _ in range(draw.randrange(20, 200))]
        toxic = draw.random() < 0.2
        if toxic:
            for _ in range(3):
                words.insert(draw.randrange(len(words)), "Grobz" + draw.choice(["en", "ler", "ung", "", "!"]))
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_held_out_texts_are_told_apart(spark):
    schema = "id long, text string, toxic int"
    classifier = fit_classifier(spark.createDataFrame(texts(1, 600), schema), fitted_texts=300)
    held_out = texts(2, 300)
    scores = {row.id: row.score for row in score_toxicity(spark.createDataFrame(held_out, schema), classifier, "id").collect()}
    assert all(0 <= score <= 1 for score in scores.values())
    right = [(scores[i] >= 0.3) == bool(toxic) for i, _, toxic in held_out]
    assert np.mean(right) > 0.98


def test_features_are_the_distinct_grams_of_the_whole_text():
    assert len(features("abc")) == 3 + 2 + 1  # " abc " has three of 3, two of 4 and one of 5 characters
    assert len(features(None)) == len(features("")) == 0
    assert set(features("Abc  abc")) == set(features("abc abc\n"))
    long = "xyz " * 400_000 + "needle"
    assert set(features("needle")) <= set(features(long))
    known = np.zeros(BUCKETS, bool)
    known[features("needle")] = True
    assert set(features(long, known)) == set(features("needle"))


def test_odd_tables(spark):
    schema = "id long, text string, toxic int, score string"
    docs = spark.createDataFrame([(1, None, 1, "x"), (1, None, 1, "x"), (None, "", None, None), (2, "so it is", 0, "")], schema)
    for labelled in (docs, docs.limit(0), docs.where("toxic = 1")):
        rows = score_toxicity(docs, fit_classifier(labelled), "id").collect()
        assert len(rows) == 4 and all(0 < row.score < 1 for row in rows)


def test_labels_meet_their_texts(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(2000)] + [(None, "none"), (7, "again")], "id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(1000)] + [(8, 1), (9, None), (None, 1)], "id long, toxic int")
    rows = labelled_texts(docs, labels).collect()
    assert len(rows) == 1001 and all(row.toxic == (row.id % 2 or row.id == 8) for row in rows)
    assert 50 < labelled_texts(docs, labels, most=100).count() < 150

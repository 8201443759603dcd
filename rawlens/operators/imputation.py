"""Learning the standard rating of titles whose rating is missing or not a rating.

A Spark ML pipeline turns type, duration, genres and countries (and, when
asked, synopsis words) into one sparse feature vector, hashed so the feature
space does not grow with the vocabulary, and fits a multinomial logistic
regression on every row whose rating maps to a standard code. Training and
scoring are distributed; only the fitted coefficients reach the driver.

Synopsis words are off by default: on the catalogue they were measured on,
they lowered held-out accuracy, the words carrying no signal about the rating.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, HashingTF, IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rawlens.functions.text import duration_unit, duration_value, split_list
from rawlens.operators.cleaning import standardize_ratings
from rawlens.operators.similarity import words_of

TEXT_FEATURES = 1 << 14
LIST_FEATURES = 1 << 12


def rating_features(df: DataFrame, codes: DataFrame) -> DataFrame:
    """Feature inputs and the standard rating (NULL when it must be imputed)."""
    keep = ["show_id", "rating", "type", "duration", "listed_in", "country", "description"]
    labelled = standardize_ratings(df, codes, "rating", keep=keep)
    return labelled.select(
        "show_id",
        "rating",
        "standard_rating",
        F.coalesce(F.lower(F.trim("type")), F.lit("?")).alias("kind"),
        F.coalesce(duration_unit(F.col("duration")), F.lit("?")).alias("unit"),
        F.coalesce(F.log1p(duration_value(F.col("duration")).cast("double")), F.lit(0.0)).alias("length"),
        F.coalesce(split_list(F.col("listed_in")), F.array().cast("array<string>")).alias("genres"),
        F.coalesce(split_list(F.col("country")), F.array().cast("array<string>")).alias("countries"),
        F.coalesce(words_of(F.col("description")), F.array().cast("array<string>")).alias("words"),
    )


def feature_stages(use_synopsis: bool = False) -> list:
    inputs = ["f_cat", "length", "f_genres", "f_countries"] + (["f_words"] if use_synopsis else [])
    return [
        FeatureHasher(inputCols=["kind", "unit"], outputCol="f_cat", numFeatures=64),
        HashingTF(inputCol="genres", outputCol="f_genres", numFeatures=LIST_FEATURES, binary=True),
        HashingTF(inputCol="countries", outputCol="f_countries", numFeatures=LIST_FEATURES, binary=True),
        HashingTF(inputCol="words", outputCol="f_words", numFeatures=TEXT_FEATURES, binary=True),
        VectorAssembler(inputCols=inputs, outputCol="features"),
    ]


def fit_rating_model(features: DataFrame, max_iter: int = 25, reg: float = 0.05,
                     use_synopsis: bool = False) -> tuple[PipelineModel, list[str]]:
    """Fit on rows with a standard rating; returns the model and its label names."""
    train = features.where(F.col("standard_rating").isNotNull())
    indexer = StringIndexer(inputCol="standard_rating", outputCol="label").fit(train)
    classifier = LogisticRegression(maxIter=max_iter, regParam=reg, elasticNetParam=0.0, family="multinomial")
    model = Pipeline(stages=[*feature_stages(use_synopsis), classifier]).fit(indexer.transform(train))
    return model, list(indexer.labels)


def predict_ratings(model: PipelineModel, labels: list[str], features: DataFrame,
                    keep: list[str] | None = None) -> DataFrame:
    """``(show_id, rating, predicted_rating, confidence)`` plus ``keep`` columns for the given rows."""
    scored = model.transform(features)
    named = IndexToString(inputCol="prediction", outputCol="predicted_rating", labels=labels).transform(scored)
    return named.select(
        "show_id", "rating", *(keep or []), "predicted_rating",
        F.array_max(vector_to_array(F.col("probability"))).alias("confidence"),
    )


def impute_ratings(df: DataFrame, codes: DataFrame, max_iter: int = 25, use_synopsis: bool = False) -> DataFrame:
    """Predicted standard rating for every row whose rating is NULL or matches no code."""
    features = rating_features(df, codes)
    model, labels = fit_rating_model(features, max_iter, use_synopsis=use_synopsis)
    return predict_ratings(model, labels, features.where(F.col("standard_rating").isNull()))

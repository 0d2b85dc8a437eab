"""Predict a product's category from its text, since the stored one is just the first search term that returned it.

The model is complement naive Bayes (Rennie et al., 2003) on hashed unigrams and bigrams, which is robust to
class imbalance. Training is a single pass of integer counts, so it is deterministic, and the model size depends
only on the number of categories.
"""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    concat,
    lit,
    lower,
    regexp_extract_all,
    right,
    transform,
    upper,
)

from tillhouse.catalog.identity import deduplicate_products
from tillhouse.storage import materialize

TEXT_COLUMNS = ("title", "subtitle", "short_description")

_LETTER = r"[\p{L}\p{M}]"
_NUM_FEATURES = 2**16
_SMOOTHING = 0.02
# The model is held in memory and sent to every task, and takes 0.5 MB per category.
MAX_CATEGORIES = 1000


def _extract_terms(column: str) -> Column:
    """Extract unigrams and bigrams from a text column, each prefixed with the column name."""
    text = lower(coalesce(column, lit("")))
    unigrams = regexp_extract_all(text, lit(f"{_LETTER}+"), 0)
    bigrams = regexp_extract_all(
        text, lit(f"(?<!{_LETTER})(?=({_LETTER}++[ -]{_LETTER}++))"), 1
    )
    # Uppercasing after lowercasing also normalizes variants such as sharp s (U+00DF) and "ss".
    return transform(
        concat(unigrams, bigrams), lambda term: concat(lit(f"{column}:"), upper(term))
    )


def _with_features(products: DataFrame) -> DataFrame:
    tokenized = products.withColumn("terms", concat(*map(_extract_terms, TEXT_COLUMNS)))
    return HashingTF(
        numFeatures=_NUM_FEATURES, binary=True, inputCol="terms", outputCol="features"
    ).transform(tokenized)


def train(products: DataFrame, most_categories: int = MAX_CATEGORIES) -> PipelineModel:
    """Train a model to predict ``category`` from the text columns. ``products`` must not be empty.

    Raises:
        ValueError: if the category count exceeds ``most_categories``. Checked before the model is allocated.
    """
    if (
        n_categories := products.select("category").distinct().count()
    ) > most_categories:
        raise ValueError(
            f"a model of {n_categories} categories is too large; the most is {most_categories}"
        )
    indexer = StringIndexer(inputCol="category", outputCol="label").fit(products)
    model = NaiveBayes(modelType="complement", smoothing=_SMOOTHING).fit(
        indexer.transform(_with_features(products))
    )
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_category", labels=indexer.labels
    )
    return PipelineModel([model, label_decoder])


def predict(model: PipelineModel, products: DataFrame) -> DataFrame:
    """Add ``predicted_category`` and a ``confidence`` score, which suits ranking but overestimates the probability."""
    confidence = F.round(array_max(vector_to_array(col("probability"))), 6)
    scored = model.transform(_with_features(products))
    return scored.select(
        *products.columns, "predicted_category", confidence.alias("confidence")
    )


def suggest_categories(catalog: DataFrame) -> DataFrame:
    """Predict a category for every product. Products whose id ends in 0, 1 or 2 are ``held_out`` of training."""
    held_out = right("product", lit(1)).isin("0", "1", "2").alias("held_out")
    products = materialize(
        deduplicate_products(catalog).select(
            "product", held_out, "category", *TEXT_COLUMNS
        ),
        "products",
    )
    training_set = products.filter("NOT held_out")
    if training_set.isEmpty():
        predictions = products.selectExpr(
            "*", "string(NULL) AS predicted_category", "0D AS confidence"
        )
    else:
        predictions = predict(train(training_set), products)
    return predictions.drop(*TEXT_COLUMNS)

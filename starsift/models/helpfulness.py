"""Predict whether readers will find a review helpful, before it receives any votes."""

from dataclasses import dataclass
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    OneHotEncoder,
    StringIndexer,
    VectorAssembler,
    VectorSizeHint,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    concat,
    datediff,
    greatest,
    lit,
    log,
    rint,
)

from starsift.sources.scratch import checkpoint

MIN_HELPFUL_VOTES = 3

# The review columns from which all model features are derived.
FEATURE_COLUMNS = (
    "review_length",
    "title_length",
    "review_date",
    "verified_purchase",
    "star_rating",
    "category",
)


@dataclass(frozen=True)
class HelpfulnessModel:
    """Logistic regression on length, rating, age as of ``today`` and the verified flag, with a weight per category."""

    classifier: PipelineModel
    today: date

    @classmethod
    def fit(
        cls, reviews: DataFrame, is_helpful: Column, today: date
    ) -> "HelpfulnessModel":
        """Fit the model to the ``is_helpful`` label in one pass over the reviews.

        Features have low cardinality, so reviews are first grouped by label and features, and the optimizer
        iterates over those groups with their counts as weights.
        """
        grouped = reviews.groupBy(
            is_helpful.cast("double").alias("label"), _category(), *_traits(today)
        ).count()
        feature_cols = grouped.columns[2:-1]
        # Add one baseline example per class so the model can be fitted even if a class is missing from the data.
        prior = reviews.sparkSession.range(2, numPartitions=1).select(
            col("id").cast("double"),
            lit(1),
            lit("none"),
            array_repeat(lit(0.0), len(feature_cols)),
        )
        examples = grouped.select(
            "label", "count", "_category", array(*feature_cols).alias("_traits")
        ).union(prior)
        stages = [
            StringIndexer(
                inputCol="_category", outputCol="_number", handleInvalid="keep"
            ),
            OneHotEncoder(inputCol="_number", outputCol="_indicators"),
            VectorAssembler(inputCols=["_traits", "_indicators"], outputCol="features"),
            LogisticRegression(weightCol="count", regParam=0.001, tol=1e-4, maxIter=50),
        ]
        return cls(
            Pipeline(stages=stages).fit(
                _to_vector(checkpoint(examples), len(feature_cols))
            ),
            today,
        )

    def score(self, reviews: DataFrame) -> DataFrame:
        """Add ``helpful_probability``. Categories not seen in training do not affect the score."""
        features = _traits(self.today)
        inputs = reviews.select("*", _category(), array(*features).alias("_traits"))
        scored = self.classifier.transform(_to_vector(inputs, len(features)))
        probability = vector_to_array(col("probability"))[1]
        return scored.select(*reviews.columns, probability.alias("helpful_probability"))


def _category() -> Column:
    """Prefix the category, because Spark uses it as a feature name and rejects empty names."""
    return concat(lit("in "), "category").alias("_category")


def _to_vector(df: DataFrame, size: int) -> DataFrame:
    """Convert ``_traits`` from an array to an ML vector.

    The size hint stops ``VectorAssembler`` from inferring the size from the first row, which fails on empty input.
    """
    vectors = df.withColumn("_traits", array_to_vector("_traits"))
    return VectorSizeHint(
        inputCol="_traits", size=size, handleInvalid="optimistic"
    ).transform(vectors)


def _traits(today: date) -> list[Column]:
    """Build the numeric features, scaled so that all zeros represent a baseline review."""

    def quantized_log(ratio: Column, step: float) -> Column:
        return rint(log(ratio) / step) * step

    age_in_years = greatest(datediff(lit(today), "review_date"), lit(0)) / 365
    features = [
        quantized_log((col("review_length") + 1) / 150, 0.25),
        quantized_log((col("title_length") + 1) / 20, 1.0),
        quantized_log(age_in_years + 1, 0.25),
        ~col("verified_purchase"),
        *(col("star_rating") == stars for stars in (1, 2, 3, 4)),
    ]
    return [
        feature.cast("double").alias(f"trait_{i}") for i, feature in enumerate(features)
    ]

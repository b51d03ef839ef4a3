"""Toxicity categories predicted one after another by a chain of linear models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admart.sources.tables import stored

TRAINING_ROWS = 6000
MIN_DOCUMENTS = 3
STEM_LETTERS = 5
FOLDS = 2
TRAINING_TASKS = 2  # the sample is small, and every step of a fit is a job of its own
THRESHOLD = 0.3


class ToxicityChain:
    """The words of a text and their beginnings, and one logistic model for each category.

    Every model also reads the probabilities that the models before it give,
    so that what one category tells about the next is used.
    """

    def __init__(self, categories: Sequence[str], words: CountVectorizerModel | None, models: Sequence[LogisticRegressionModel]):
        self.categories, self.words, self.models = list(categories), words, list(models)

    def predict(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """(id, p_<category> double and <category> boolean for each) of every document.

        A NULL text counts as empty.  Without models, for want of labelled
        rows, probabilities are NULL and no document is in a category.
        Repeated rows give repeated results; texts of any length are read whole.
        """
        found = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
        if self.models:
            found = _features(found, self.words)
        for i, category in enumerate(self.categories):
            found = _score(found, self.categories[:i], self.models[i], category) if self.models else found.withColumn(f"p_{category}", F.lit(None).cast("double"))
        flags = (F.coalesce(F.col(f"p_{c}") >= THRESHOLD, F.lit(False)).alias(c) for c in self.categories)
        return found.select(F.col("id").alias(id_col), *(f"p_{c}" for c in self.categories), *flags)


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    id_col: str = "doc_id",
    text_col: str = "text",
    training_rows: int = TRAINING_ROWS,
) -> ToxicityChain:
    """Fit a chain to ``labels`` (id and a 0/1 column for each category, in the chain's order).

    At most ``training_rows`` labelled documents are used, those whose ids hash
    lowest; their labels are small enough to be broadcast.  Rows with a NULL
    label or text are left out.  While training, a later model sees earlier
    probabilities from models that did not learn from the same rows, so that
    it does not trust them more than new documents deserve.
    """
    wanted = [F.col(c).cast("double").alias(f"is_{c}") for c in categories]
    known = labels.select(F.col(id_col).alias("id"), *wanted).na.drop().orderBy(F.xxhash64("id"), "id").limit(training_rows)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.col("text").isNotNull())
    sample = stored(texts.join(F.broadcast(stored(known)), "id"))
    if sample.isEmpty():
        return ToxicityChain(categories, None, [])
    counts = CountVectorizer(inputCol="tokens", outputCol="words", vocabSize=2**31 - 1, minDF=MIN_DOCUMENTS, binary=True)
    try:
        counted = counts.fit(sample.select(words_and_stems(F.col("text")).alias("tokens")))
    except Exception as error:
        if "vocabulary size should be > 0" not in str(error):
            raise
        return ToxicityChain(categories, None, [])
    rows = stored(_features(sample, counted).withColumn("fold", F.pmod(F.xxhash64("id", F.lit("fold")), F.lit(FOLDS))).repartition(TRAINING_TASKS))
    models = []
    for i, category in enumerate(categories):
        models.append(_fit(rows, categories[:i], category))
        if i + 1 < len(categories):
            parts = [
                _score(rows.where(F.col("fold") == k), categories[:i], _fit(rows.where(F.col("fold") != k), categories[:i], category), category)
                for k in range(FOLDS)
            ]
            together = parts[0]
            for part in parts[1:]:
                together = together.unionByName(part)
            rows = stored(together.repartition(TRAINING_TASKS))
    return ToxicityChain(categories, counted, models)


def words_and_stems(text: Column) -> Column:
    """The words of a text in lower case, and the first five letters of each longer one.

    Beginnings tell about inflected and compound words that were not seen in training.
    """
    words = F.array_distinct(F.split(F.lower(text), r"[^\p{L}]+"))
    longer = F.filter(words, lambda word: F.length(word) > STEM_LETTERS)
    return F.concat(words, F.transform(longer, lambda word: F.concat(F.substring(word, 1, STEM_LETTERS), F.lit("-"))))


def _features(docs: DataFrame, words: CountVectorizerModel) -> DataFrame:
    return words.transform(docs.withColumn("tokens", words_and_stems(F.col("text")))).drop("text", "tokens")


def _assemble(rows: DataFrame, earlier: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=["words", *(f"p_{c}" for c in earlier)], outputCol="features").transform(rows)


def _fit(rows: DataFrame, earlier: Sequence[str], category: str) -> LogisticRegressionModel:
    model = LogisticRegression(labelCol=f"is_{category}", regParam=0.0005, elasticNetParam=1.0, standardization=False, maxIter=15)
    return model.fit(_assemble(rows, earlier))


def _score(rows: DataFrame, earlier: Sequence[str], model: LogisticRegressionModel, category: str) -> DataFrame:
    scored = model.transform(_assemble(rows, earlier))
    return scored.withColumn(f"p_{category}", vector_to_array("probability")[1]).drop("features", "rawPrediction", "probability", "prediction")

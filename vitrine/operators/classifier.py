"""Top-level category prediction from product names with Spark ML.

Shop A rows carry a category path; its root is the label.  Names are folded
(lower case, no accents), split into words and word pairs, hashed into term
counts and fed to a multinomial naive Bayes model: one pass over the training
data, so it trains in a single distributed job at any size.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, NGram, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.text import fold, strip_ws

HOLDOUT_MODULUS = 5
NUM_FEATURES = 1 << 15


def root_label(path="category_path") -> F.Column:
    """Text before the first ' / ' of a category path, trimmed."""
    return strip_ws(F.substring_index(F.col(path), " / ", 1))


def is_held_out(product_id="product_id", modulus: int = HOLDOUT_MODULUS) -> F.Column:
    """Products whose numeric id is divisible by the modulus are kept out of training."""
    pid = F.col(product_id)
    return pid.rlike("^[0-9]+$") & (F.pmod(pid.try_cast("decimal(38,0)"), F.lit(modulus)) == 0)


def _pipeline() -> Pipeline:
    words = RegexTokenizer(inputCol="text", outputCol="words", pattern="[^a-z0-9]+", minTokenLength=1)
    pairs = NGram(n=2, inputCol="words", outputCol="pairs")
    tf_words = HashingTF(inputCol="words", outputCol="tf_words", numFeatures=NUM_FEATURES)
    tf_pairs = HashingTF(inputCol="pairs", outputCol="tf_pairs", numFeatures=NUM_FEATURES)
    tf_lead = HashingTF(inputCol="lead", outputCol="tf_lead", numFeatures=NUM_FEATURES)
    features = VectorAssembler(inputCols=["tf_words", "tf_pairs", "tf_lead"], outputCol="features")
    labels = StringIndexer(inputCol="root", outputCol="label", handleInvalid="keep")
    model = NaiveBayes(featuresCol="features", labelCol="label", smoothing=0.1, modelType="multinomial")
    return Pipeline(stages=[words, pairs, tf_words, tf_pairs, tf_lead, features, labels, model])


LEAD_WORDS = 3
LEAD_WEIGHT = 3


def with_text(pages: DataFrame) -> DataFrame:
    """Folded name text plus its leading word sequences.

    Names start with the product type ('kem nen ...', 'sua rua mat ...'), so the
    first one, two and three words become extra tokens, repeated to weigh more
    than the brand and descriptor words that follow.
    """
    text = fold(F.coalesce(F.col("name"), F.lit("")))
    lead_words = F.slice(F.filter(F.split(text, "[^a-z0-9]+"), lambda w: w != ""), 1, LEAD_WORDS)
    leads = [
        F.concat(F.lit(f"^{n}:"), F.array_join(F.slice(lead_words, 1, n), "_")) for n in range(1, LEAD_WORDS + 1)
    ]
    return pages.withColumn("text", text).withColumn("lead", F.flatten(F.array_repeat(F.array(*leads), LEAD_WEIGHT)))


def train(pages: DataFrame, shop: str = "shop_a") -> tuple[PipelineModel, DataFrame, DataFrame]:
    """Fit on the labelled rows outside the hold-out; returns the model, training and hold-out rows."""
    labelled = with_text(pages).where((F.col("shop") == shop) & F.col("category_path").isNotNull())
    labelled = labelled.withColumn("root", root_label()).where(F.col("root") != "")
    training = labelled.where(~is_held_out())
    held_out = labelled.where(is_held_out())
    return _pipeline().fit(training), training, held_out


def predict(model: PipelineModel, pages: DataFrame) -> DataFrame:
    """predicted_root for every row, one of the training labels."""
    indexer = next(s for s in model.stages if hasattr(s, "labels"))
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_root", labels=list(indexer.labels))
    scored = model.transform(with_text(pages).withColumn("root", F.lit(None).cast("string")))
    return to_label.transform(scored)


def accuracy(model: PipelineModel, held_out: DataFrame) -> float:
    """Share of hold-out rows whose prediction equals their label."""
    scored = predict(model, held_out.drop("text", "root")).withColumn("root", root_label())
    row = scored.agg(F.avg((F.col("predicted_root") == F.col("root")).cast("double")).alias("acc")).first()
    return float(row["acc"]) if row["acc"] is not None else float("nan")


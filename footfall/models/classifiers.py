"""Logistic regression models for mobile user-agent detection and user return prediction."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.times import DAY, WEEK, event_epoch, period_number
from footfall.storage.scratch import materialize, new_scratch_folder

NUM_HASH_FEATURES = 1 << 15
PROBABILITY_DIGITS = 8


def with_predicted_probability(
    df: DataFrame, train_df: DataFrame, output_col: str, penalty: float
) -> DataFrame:
    """Fit on the ``features`` and boolean ``label`` of ``train_df``, and add the predicted probability to ``df``.

    If the training data has fewer than two classes, every row gets the smoothed positive rate instead. Model
    predictions are rounded to hide floating-point differences caused by task completion order.
    """
    n_examples, n_positive = train_df.agg(F.count("*"), F.count_if("label")).first()
    if n_positive in (0, n_examples):
        return df.withColumn(output_col, F.lit((n_positive + 1) / (n_examples + 2)))
    numeric_df = train_df.select("features", F.col("label").cast("double"))
    model = LogisticRegression(
        regParam=penalty, standardization=False, maxIter=40, tol=1e-4
    ).fit(numeric_df)
    # Save and reload the model to drop its training summary, which would serialize the session into every task.
    model_path = new_scratch_folder(df.sparkSession, "model")
    model.save(model_path)
    scored = LogisticRegressionModel.load(model_path).transform(df)
    return scored.select(
        *df.columns,
        F.round(vector_to_array("probability")[1], PROBABILITY_DIGITS).alias(output_col)
    )


def _unigrams_and_bigrams(text: Column) -> Column:
    """Tokenize text into lowercase unigrams and bigrams, ignoring version numbers."""
    words = F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)
    bigrams = F.zip_with(
        words,
        F.slice(words, 2, F.size(words)),
        lambda left, right: F.concat_ws(" ", left, right),
    )
    return F.concat(words, bigrams)


def predict_mobile_agents(views: DataFrame, train_before: int) -> DataFrame:
    """Train a classifier on user-agent strings and predict the probability that each distinct agent is mobile.

    An agent's ``label`` is the majority vote of its stored mobile flags. Labelled agents first seen before the
    epoch ``train_before`` form the training set, and later ones are held out as the test set.
    """
    label = F.when(
        F.count("mobile") > 0, F.count_if("mobile") > F.count_if(~F.col("mobile"))
    )
    split = (
        F.when(label.isNull(), "unlabelled")
        .when(F.min("epoch") < train_before, "train")
        .otherwise("test")
    )
    agents = materialize(
        views.select(
            F.col("user_agent.string").alias("agent"),
            "user_agent.mobile",
            event_epoch(),
        )
        .where(F.col("agent").isNotNull())
        .groupBy("agent")
        .agg(label.alias("label"), split.alias("split"))
    )
    hashing_tf = HashingTF(
        inputCol="terms",
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
    )
    featurized = hashing_tf.transform(
        agents.withColumn("terms", _unigrams_and_bigrams(F.col("agent")))
    )
    scored = with_predicted_probability(
        featurized,
        featurized.where(F.col("split") == "train"),
        "p_mobile",
        penalty=1e-3,
    )
    return scored.select(
        "agent",
        "label",
        "split",
        "p_mobile",
        (F.col("p_mobile") >= 0.5).alias("predicted"),
    )


def return_prediction(views: DataFrame, cutoff: int) -> DataFrame:
    """Predict the probability that each user seen before the epoch ``cutoff`` returns in the following week.

    The model is trained on features as of one week earlier, so all training labels precede the cutoff.
    ``returned`` holds the observed outcome and is not used for prediction.
    """
    user_days = materialize(
        views.groupBy(
            "user_id", period_number(event_epoch() - cutoff, DAY).alias("day")
        ).agg(F.count("*").alias("n"))
    )
    train_df = materialize(_build_features_as_of(user_days, -WEEK // DAY))
    scored = with_predicted_probability(
        _build_features_as_of(user_days, 0), train_df, "p_return", penalty=1e-3
    )
    return scored.select(
        "user_id", "history_views", F.col("label").alias("returned"), "p_return"
    )


def _build_features_as_of(user_days: DataFrame, as_of_day: int) -> DataFrame:
    """Build recency and frequency features for users seen before ``as_of_day``, labelled by return within a week."""
    days_ago = as_of_day - F.col("day")
    history_days_ago = F.when(days_ago > 0, days_ago)
    history_views = F.sum(F.when(days_ago > 0, F.col("n")))
    returned = F.some(days_ago.between(-6, 0))
    features = F.array(
        F.log(history_views),
        F.log(F.count(history_days_ago)),
        F.log(F.min(history_days_ago)),
        F.log(F.least(F.max(history_days_ago), F.lit(21))),
        F.log1p(F.sum(F.pow(0.5, history_days_ago / 7))),
        (history_views == 1).cast("double"),
        (F.count(history_days_ago) == 1).cast("double"),
    )
    return (
        user_days.groupBy("user_id")
        .agg(
            history_views.alias("history_views"),
            returned.alias("label"),
            features.alias("features"),
        )
        .where(F.col("history_views").isNotNull())
        .withColumn("features", array_to_vector("features"))
    )

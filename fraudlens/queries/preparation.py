"""Preprocessing queries: training data, train/validation split, scaling and encoding."""

from pyspark.sql import DataFrame, SparkSession

from fraudlens.ml import preprocessing
from fraudlens.ml.split import with_split
from fraudlens.operators.enrichment import add_basic_features, with_merchants
from fraudlens.operators.risk import fraud_rates
from fraudlens.queries.inputs import feed_view, stored_view
from fraudlens.sources.scratch import materialise
from fraudlens.sources.tables import DataFolder


def basic_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time-independent features, log amount and distance, for every feed row."""
    data_folder = DataFolder(spark, data_dir)
    joined_df = with_merchants(
        data_folder.table("txn_feed"), data_folder.table("merchants"), "left"
    )
    return add_basic_features(
        joined_df.select("txn_id", "amount", "t_lat", "t_lon", "m_lat", "m_lon")
    )


def training_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key, six features and binary label for each scorable transaction."""
    return preprocessing.model_inputs(stored_view(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each transaction a split, holding out exactly 25% of each class for validation."""
    labels_df = training_frame(spark, data_dir).select("txn_id", "label")
    return with_split(materialise(labels_df, "labels"))


def split_fraud_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count and fraud rate of the training and validation sets."""
    return fraud_rates(stratified_split(spark, data_dir), "split", label="label")


def scaler_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and population standard deviation of each numeric feature."""
    return preprocessing.scaling_statistics(training_frame(spark, data_dir))


def standardise_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the feed's numeric features using statistics from the stored transactions."""
    terms = preprocessing.fit_scaling(training_frame(spark, data_dir))
    feed_df = preprocessing.model_inputs(feed_view(spark, data_dir))
    return feed_df.select(
        "txn_id", *[term.value().alias(f"z_{term.name}") for term in terms]
    )


def one_hot_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the feed's channel and category using levels from the stored transactions.

    Unseen levels are encoded as all zeros.
    """
    encoded_cols = [
        preprocessing.feature_array(terms).cast("array<int>").alias(f"{feature}_code")
        for feature, terms in preprocessing.fit_levels(
            stored_view(spark, data_dir)
        ).items()
    ]
    return feed_view(spark, data_dir).select("txn_id", *encoded_cols)


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build dense feature vectors: scaled numeric features, then one-hot channel and category."""
    inputs_df = materialise(training_frame(spark, data_dir), "model_inputs")
    features = preprocessing.feature_array(preprocessing.fit_terms(inputs_df))
    return inputs_df.select("txn_id", features.alias("features"), "label")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class weights that correct the imbalance between fraud and non-fraud."""
    return preprocessing.balanced_weights(training_frame(spark, data_dir))

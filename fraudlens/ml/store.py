"""Model persistence: terms tables and versioned model directories.

A logistic model is fully described by its rows in a terms table (`model_name`, `term`, `mean`,
`scale`, `weight`), so any SQL engine can apply it. Terms for non-standard features also store
their `feature`. Tree models additionally save MLlib's native model files.
"""

from itertools import groupby

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from fraudlens.ml.models import FraudModel, LogisticModel, TreeModel
from fraudlens.ml.preprocessing import Term
from fraudlens.runtime import create_small_df
from fraudlens.schema import MODEL_TERMS_DDL
from fraudlens.sources.filesystem import Location
from fraudlens.sources.versions import current_version, new_version

_SAVED_DDL = f"{MODEL_TERMS_DDL}, feature string, position int"


def _terms_from_rows(rows: list[Row]) -> tuple[Term, ...]:
    return tuple(
        Term(row.term, row.mean, row.scale, row.asDict().get("feature")) for row in rows
    )


def _logistic_model_from_rows(rows: list[Row]) -> LogisticModel:
    return LogisticModel(
        rows[0].model_name, _terms_from_rows(rows), tuple(row.weight for row in rows)
    )


def read_models(terms_df: DataFrame) -> list[LogisticModel]:
    """Read all models from a terms table, ordered by name. Filter the table to load a subset."""
    optional_cols = [name for name in terms_df.columns if name == "feature"]
    rows = terms_df.select(
        "model_name", "term", "mean", "scale", "weight", *optional_cols
    ).collect()
    rows_by_model = groupby(sorted(set(rows)), key=lambda row: row.model_name)
    return [
        _logistic_model_from_rows(list(model_rows)) for _, model_rows in rows_by_model
    ]


def read_model(terms_df: DataFrame, name: str) -> LogisticModel:
    """Read the model called `name` from a terms table."""
    models = read_models(terms_df.filter(F.col("model_name") == name))
    if not models:
        raise ValueError(f"There is no saved model {name!r}")
    return models[0]


def build_terms_table(spark: SparkSession, model: FraudModel) -> DataFrame:
    """Build a model's terms table, with each term's `position`. Tree models have null weights."""
    weights = (
        model.weights if isinstance(model, LogisticModel) else [None] * len(model.terms)
    )
    rows = [
        (model.name, term.name, term.mean, term.scale, weight, term.feature, position)
        for position, (term, weight) in enumerate(zip(model.terms, weights))
    ]
    return create_small_df(spark, rows, _SAVED_DDL).coalesce(1)


def save_model(spark: SparkSession, model: FraudModel, model_dir: str) -> str:
    """Save `model` as the new current version in `model_dir` and return the version's path."""
    with new_version(spark, model_dir) as path:
        build_terms_table(spark, model).write.parquet(f"{path}/terms")
        if isinstance(model, TreeModel):
            model.trees.save(f"{path}/trees")
    return path


def load_model(spark: SparkSession, model_dir: str) -> FraudModel:
    """Load the current model from `model_dir`. Pass a version's path to load that version."""
    path = current_version(spark, model_dir)
    terms_dir = Location(spark, f"{path}/terms")
    trees_dir = Location(spark, f"{path}/trees")
    if not terms_dir.exists():
        raise FileNotFoundError(f"There is no saved model in {model_dir}")
    saved_rows = spark.read.schema(_SAVED_DDL).parquet(terms_dir.uri).collect()
    rows = sorted(saved_rows, key=lambda row: row.position)
    if trees_dir.exists():
        return TreeModel(
            rows[0].model_name,
            _terms_from_rows(rows),
            PipelineModel.load(trees_dir.uri),
        )
    return _logistic_model_from_rows(rows)

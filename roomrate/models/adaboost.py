"""AdaBoost.R2 for regression (Drucker, 1997).

Each round fits a tree to weighted rows, measures every row's error against the round's
largest one and takes weight from rows that the tree fits well. The rounds run in
:mod:`roomrate.models.grown`. The prediction is the weighted median of the trees' predictions.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomrate.models import grown
from roomrate.models.parts import in_few_parts
from roomrate.models.trees import CATEGORICAL, NUMERIC, feature_stages

# Bins of a numeric feature.
BINS = 64


class AdaBoostModel:
    def __init__(self, features: PipelineModel, trees: grown.TreesModel):
        self.features = features
        self.trees = trees

    def predictions(self, rows: DataFrame) -> DataFrame:
        """Rows with ``_tree_preds``: one (prediction ``p``, weight ``w``) pair per tree."""
        values, weights = self.trees.each()
        weight = F.array(*map(F.lit, weights))
        return self.features.transform(rows).withColumn("_tree_preds", values).withColumn(
            "_tree_preds", F.transform("_tree_preds", lambda p, i: F.struct(p.alias("p"), weight[i].alias("w"))))

    def predict(self, rows: DataFrame, id_col: str = "row_id") -> DataFrame:
        return self.predictions(rows).select(id_col, weighted_median("_tree_preds")
                                             .alias("price"))


def weighted_median(pairs: str) -> Column:
    """Smallest prediction whose cumulative weight (in sorted order) reaches half the total."""
    def median(ordered: Column) -> Column:
        total = F.aggregate(ordered, F.lit(0.0), lambda acc, e: acc + e["w"])
        return F.transform(F.array(total), lambda whole: F.aggregate(
            ordered, F.struct(F.lit(0.0).alias("c"), F.lit(None).cast("double").alias("p")),
            lambda acc, e: F.struct((acc["c"] + e["w"]).alias("c"), F.coalesce(
                acc["p"], F.when(acc["c"] + e["w"] >= whole / 2, e["p"])).alias("p")),
            lambda acc: acc["p"]))[0]

    # one-element arrays hold the sorted pairs and their total, so each is worked out once a row
    return F.transform(F.array(F.array_sort(F.col(pairs))), median)[0]


def fit_adaboost(train: DataFrame, rounds: int = 50, depth: int = 6, label: str = "price",
                 categorical: list[str] = CATEGORICAL, numeric: list[str] = NUMERIC) -> AdaBoostModel:
    """Feature stages fitted on training rows, then weighted trees on their vectors."""
    rows = train.where(F.col(label).isNotNull())
    features = Pipeline(stages=feature_stages(categorical, numeric)).fit(rows)
    [trees] = grown.fit(in_few_parts(features.transform(rows)), [grown.Growth.adaptive(rounds, depth)], BINS,
                        label=label)
    return AdaBoostModel(features, trees)

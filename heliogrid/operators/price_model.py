"""The price-level classifier: a three-layer perceptron over daily weather features.

Scoring runs as native higher-order array expressions against one broadcast row
of weights (the network's size is fixed by its weights, never by the data), so
no Python worker is involved.  Training uses MLlib's multilayer perceptron.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HIDDEN_LAYERS = (16, 8)


def _activate(v: Column, activation: Column) -> Column:
    return (F.when(activation == "relu", F.when(v > 0, v).otherwise(F.lit(0.0)))
            .when(activation == "sigmoid", F.lit(1.0) / (F.lit(1.0) + F.exp(-v)))
            .otherwise(v))


def _dense(x: Column, weights: Column, bias: Column, activation: Column) -> Column:
    """``activation(W x + b)`` with one inner array of W per output unit."""
    def unit(row, b):
        dot = F.aggregate(F.zip_with(row, x, lambda w, v: w * v), F.lit(0.0), lambda acc, t: acc + t)
        return _activate(dot + b, activation)
    return F.zip_with(weights, bias, unit)


def network_row(weights: DataFrame) -> DataFrame:
    """The stored layers in order, as one array in one row."""
    layer = F.struct("layer", "weights", "bias", "activation")
    return weights.agg(F.array_sort(F.collect_list(layer)).alias("layers")).withColumn("_k", F.lit(1))


def score_price_level(features: DataFrame, weights: DataFrame) -> DataFrame:
    """Predicted level: position of the largest output (first on ties).

    The features are folded through the layers, so each layer is computed once.  A
    feature array with a null entry, or of a width other than the network's input, gets
    a null prediction.
    """
    x = F.col("features")
    width = F.size(F.try_element_at(F.try_element_at(F.col("layers"), F.lit(1))["weights"], F.lit(1)))
    valid = (F.size(x) == width) & ~F.exists(x, lambda v: v.isNull())
    level = F.aggregate(
        F.col("layers"), x.cast("array<double>"),
        lambda values, layer: _dense(values, layer["weights"], layer["bias"], layer["activation"]),
        lambda out: (F.array_position(out, F.array_max(out)) - 1).cast("int"))
    return (features.withColumn("_k", F.lit(1)).join(F.broadcast(network_row(weights)), "_k")
            .select("day", "geo_name", "price_level",
                    F.when(valid, level).alias("predicted_level")))


LAYERS = ("layer int, weights array<array<double>>, bias array<double>, activation string, "
          "labels array<string>")


def train_price_level(labelled: DataFrame, hidden=HIDDEN_LAYERS, max_iter: int = 200,
                      seed: int = 7) -> DataFrame:
    """Train the classifier with MLlib and return it in the stored weights layout.

    Rows with a null level are skipped and missing features read as their mean.  Inputs
    are standardised for the fit, and the scaling is folded into the first layer, so the
    stored network takes raw features.  Hidden layers are sigmoid (MLlib's choice); the output layer is linear, whose
    argmax equals the softmax argmax.  ``labels`` maps an output position to
    its price level.  Without any labelled row there is no network, so no layer is returned.
    """
    from pyspark.ml.classification import MultilayerPerceptronClassifier
    from pyspark.ml.feature import StringIndexer
    from pyspark.ml.functions import array_to_vector

    levelled = labelled.where(F.col("price_level").isNotNull())
    # One row per network input reaches the driver.
    inputs = (levelled.select(F.posexplode("features").alias("at", "v")).groupBy("at")
              .agg(F.avg("v").alias("mean"), F.stddev_pop("v").alias("spread")).orderBy("at").collect())
    if not inputs:
        return labelled.sparkSession.createDataFrame([], LAYERS)
    means = [r["mean"] or 0.0 for r in inputs]
    spreads = [r["spread"] or 1.0 for r in inputs]

    def standardised(v, at):
        mean = F.get(F.lit(means), at)
        return (F.coalesce(v, mean) - mean) / F.get(F.lit(spreads), at)

    rows = levelled.select("price_level", array_to_vector(F.transform("features", standardised)).alias("x"))
    indexer = StringIndexer(inputCol="price_level", outputCol="label",
                            stringOrderType="alphabetAsc").fit(rows)
    labels = list(indexer.labels)
    indexed = indexer.transform(rows)
    layers = [len(inputs), *hidden, len(labels)]
    mlp = MultilayerPerceptronClassifier(featuresCol="x", labelCol="label", layers=layers,
                                         maxIter=max_iter, seed=seed, solver="l-bfgs")
    flat = mlp.fit(indexed).weights.toArray().tolist()
    out, offset = [], 0
    for n, (n_in, n_out) in enumerate(zip(layers[:-1], layers[1:]), start=1):
        # MLlib stores each layer column-major as an (out x in) matrix, then the bias.
        w = [[flat[offset + j * n_out + i] for j in range(n_in)] for i in range(n_out)]
        offset += n_in * n_out
        b = flat[offset:offset + n_out]
        offset += n_out
        if n == 1:
            w = [[v / s for v, s in zip(unit, spreads)] for unit in w]
            b = [v - sum(x * m for x, m in zip(unit, means)) for v, unit in zip(b, w)]
        out.append((n, w, b, "sigmoid" if n < len(layers) - 1 else "none", labels))
    spark = labelled.sparkSession
    return spark.createDataFrame(out, LAYERS)

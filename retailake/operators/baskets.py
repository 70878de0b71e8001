"""Market baskets, frequent product sets, association rules and recommendations.

Frequent sets and rules come from MLlib's distributed FP-Growth.  The
recommenders are joins over precomputed tables with candidate lists that
are provably large enough, so results are exact without pairing every
customer with every product.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailake.operators.dimensions import bounded_broadcast
from retailake.operators.ranking import top_k_per_group

COMPLETED = "completado"


def basket_key(silver: DataFrame):
    """Web rows: the order; other rows: customer and day; else NULL."""
    return (F.when(F.col("canal") == "WEB", F.col("metadata")["order_id"])
            .when(F.col("cliente_id").isNotNull(),
                  F.concat(F.col("cliente_id"), F.lit("|"),
                           F.date_format("fecha", "yyyy-MM-dd"))))


def baskets(silver: DataFrame) -> DataFrame:
    """Each purchase's distinct products, sorted, whatever the status.

    Distinct (basket, product) pairs are formed first, with map-side
    combining, so a huge basket costs one row per distinct product.
    """
    pairs = (silver.select(basket_key(silver).alias("cesta"), "producto_id")
             .where(F.col("cesta").isNotNull() & F.col("producto_id").isNotNull())
             .distinct())
    return (pairs.groupBy("cesta").agg(F.sort_array(F.collect_list("producto_id")).alias("items"))
            .withColumn("num_items", F.size("items")))


def _fp_model(basket_df: DataFrame, min_support: float, min_confidence: float):
    from pyspark.ml.fpm import FPGrowth

    return FPGrowth(itemsCol="items", minSupport=min_support,
                    minConfidence=min_confidence).fit(basket_df.select("items"))


def frequent_itemsets(basket_df: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Product sets found in at least ceil(min_support x baskets) baskets."""
    model = _fp_model(basket_df, min_support, 0.5)
    return model.freqItemsets.select(F.sort_array("items").alias("items"), "freq")


def association_rules(basket_df: DataFrame, min_support: float = 0.01,
                      min_confidence: float = 0.5, min_lift: float = 1.5) -> DataFrame:
    """Rules X -> {y} with confidence >= min_confidence and lift > min_lift."""
    model = _fp_model(basket_df, min_support, min_confidence)
    return (model.associationRules
            .where((F.col("confidence") >= min_confidence) & (F.col("lift") > min_lift))
            .select(F.sort_array("antecedent").alias("antecedent"),
                    F.sort_array("consequent").alias("consequent"),
                    "confidence", "lift", "support"))


def also_bought(rules: DataFrame, k: int = 5) -> DataFrame:
    """Per product, the products bought with it by descending confidence."""
    single = (rules.where(F.size("antecedent") == 1)
              .select(F.col("antecedent")[0].alias("producto_id"),
                      F.explode("consequent").alias("recomendado"),
                      F.col("confidence").alias("confianza"), "lift"))
    ranked = top_k_per_group(single, ["producto_id"],
                             [F.desc("confianza"), F.desc("lift"), F.asc("recomendado")],
                             k, "posicion")
    return ranked.select("producto_id", F.col("posicion").cast("int"), "recomendado",
                         "confianza", "lift")


def segment_best_sellers(silver: DataFrame) -> DataFrame:
    """Per segment, products ranked by completed revenue (ties by id)."""
    per = (silver.where((F.col("estado") == COMPLETED) & F.col("segmento_cliente").isNotNull())
           .groupBy("segmento_cliente", "producto_id").agg(F.sum("monto_total").alias("_v")))
    w = Window.partitionBy("segmento_cliente").orderBy(F.desc("_v"), F.asc("producto_id"))
    return per.withColumn("rango", F.row_number().over(w)).drop("_v")


def recommend_by_profile(silver: DataFrame, k: int = 5) -> DataFrame:
    """Best sellers of each customer's segment that the customer never bought.

    A customer who bought b distinct products needs at most the segment's
    top k + b products, so each customer is joined only to ranks 1..k+b
    (an equi-join on segment and rank), never to the whole catalogue.
    """
    ranking = segment_best_sellers(silver)
    bought = (silver.where(F.col("cliente_id").isNotNull())
              .select("cliente_id", "producto_id").distinct())
    customers = (silver.where((F.col("estado") == COMPLETED) & F.col("cliente_id").isNotNull()
                              & F.col("segmento_cliente").isNotNull())
                 .groupBy("cliente_id").agg(F.max("segmento_cliente").alias("segmento_cliente")))
    n_bought = bought.groupBy("cliente_id").agg(F.count(F.lit(1)).alias("_b"))
    slots = (customers.join(n_bought, "cliente_id", "left")
             .select("cliente_id", "segmento_cliente",
                     F.explode(F.sequence(F.lit(1), F.lit(k) + F.coalesce("_b", F.lit(0))))
                     .alias("rango")))
    candidates = slots.join(ranking, ["segmento_cliente", "rango"], "inner")
    fresh = candidates.join(bought, ["cliente_id", "producto_id"], "left_anti")
    ranked = top_k_per_group(fresh, ["cliente_id"], [F.asc("rango")], k, "posicion")
    return ranked.select("cliente_id", F.col("posicion").cast("int"), "producto_id")


def recommend_by_browsing(views: DataFrame, lookup: DataFrame, k: int = 5) -> DataFrame:
    """Products to show app users, from the also-bought lists of what they viewed.

    ``views`` holds (user_id, product_id).  Score = best confidence over the
    viewed products pointing to a candidate; viewed products are excluded.
    """
    seen = views.select("user_id", F.col("product_id").alias("visto")).distinct()
    cand = (seen.join(bounded_broadcast(lookup.select(F.col("producto_id").alias("visto"),
                                                      "recomendado", "confianza")),
                      "visto", "inner")
            .groupBy("user_id", F.col("recomendado").alias("producto_id"))
            .agg(F.max("confianza").alias("puntaje")))
    fresh = cand.join(seen.select("user_id", F.col("visto").alias("producto_id")),
                      ["user_id", "producto_id"], "left_anti")
    ranked = top_k_per_group(fresh, ["user_id"], [F.desc("puntaje"), F.asc("producto_id")],
                             k, "posicion")
    return ranked.select("user_id", F.col("posicion").cast("int"), "producto_id", "puntaje")

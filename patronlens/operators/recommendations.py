"""Product recommendations from association rules."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronlens.operators.cleaning import drop_missing
from patronlens.operators.joins import lookup_join
from patronlens.operators.ranking import add_row_number, top_k_per_group


def recommend(lines: DataFrame, rules: DataFrame, k: int = 3) -> DataFrame:
    """Recommend the top ``k`` products that each customer does not own, ranked by rule confidence.

    A customer owns a product (identified by description) if its net quantity is positive. Products that appear
    in rules get integer IDs, so owned products and rule antecedents can both be encoded as bitmasks of a few
    64-bit words. Each rule is evaluated only for customers who own its lowest-ID antecedent product.
    """
    eligible_rules = rules.filter("size(consequent) = 1").selectExpr(
        "antecedent", "consequent[0] AS description", "confidence"
    )
    rule_products = eligible_rules.selectExpr(
        "explode(array_append(antecedent, description)) AS description"
    ).distinct()
    # IDs are assigned in description order, so they also serve as the tie-breaker.
    product_ids = add_row_number(rule_products, ["description"], position="product")
    word_indices = range(product_ids.count() // 64 + 1)
    mask_words = [
        F.bit_or(
            F.expr(f"IF(product DIV 64 = {i}, shiftleft(1L, int(product % 64)), 0L)")
        )
        for i in word_indices
    ]

    rule_masks = (
        eligible_rules.join(
            product_ids.withColumnRenamed("product", "suggested"), "description"
        )
        .selectExpr(
            "antecedent",
            "suggested",
            "confidence",
            "explode(antecedent) AS description",
        )
        .join(product_ids, "description")
        .groupBy("antecedent", "suggested", "confidence")
        .agg(F.min("product").alias("product"), F.array(*mask_words).alias("needed"))
        .drop("antecedent")
    )
    purchases = drop_missing(lines, ["customer_id", "description"]).select(
        "customer_id", "description", "quantity"
    )
    owned_products = (
        lookup_join(purchases, product_ids, ["description"])
        .groupBy("customer_id", "product")
        .agg(F.sum("quantity").alias("units"))
        .filter("units > 0")
        .withColumn(
            "owned",
            F.array(
                *[word.over(Window.partitionBy("customer_id")) for word in mask_words]
            ),
        )
    )
    candidates = (
        lookup_join(owned_products, rule_masks, ["product"])
        .filter(" AND ".join(f"needed[{i}] & ~owned[{i}] = 0" for i in word_indices))
        .filter("getbit(owned[suggested DIV 64], int(suggested % 64)) = 0")
        .groupBy("customer_id", F.col("suggested").alias("product"))
        .agg(F.max("confidence").alias("confidence"))
    )
    top_candidates = top_k_per_group(
        candidates, ["customer_id"], "confidence", k, ["product"]
    )
    return lookup_join(top_candidates, product_ids, ["product"]).select(
        "customer_id", "place", "description", "confidence"
    )

"""Entity resolution for customer registrations and merchant names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastro import runtime
from lastro.functions import text
from lastro.operators.components import connected_components, label_components
from lastro.operators.joins import lookup_join, tiled_join
from lastro.operators.similarity import find_similar_sets

# SQL that normalizes each match key. The last 11 digits are a mobile number without country code.
MATCH_KEY_EXPRESSIONS = {
    "cpf": "regexp_replace(cpf, '[^0-9]', '')",
    "email": "lower(trim(email))",
    "telefone": "right(telefone, 11)",
}


def resolve_identities(customers: DataFrame) -> DataFrame:
    """Cluster registrations that are transitively connected by shared match keys.

    Registrations that share a key are linked to the smallest customer ID among them rather than
    pairwise, so the edge count is linear instead of quadratic in the key's frequency.
    """
    stack_args = ", ".join(
        f"'{kind}', {expr}" for kind, expr in MATCH_KEY_EXPRESSIONS.items()
    )
    unpivot_expr = f"stack({len(MATCH_KEY_EXPRESSIONS)}, {stack_args}) AS (kind, value)"
    match_keys = runtime.materialize(
        customers.selectExpr("id_cliente AS src", unpivot_expr)
    )
    valid_keys = match_keys.where("value <> ''")
    key_stats = valid_keys.groupBy("kind", "value").agg(
        F.min("src").alias("dst"), F.count("*").alias("n")
    )
    edges = lookup_join(
        valid_keys, key_stats.where("n > 1"), ["kind", "value"], "inner"
    )
    nodes = match_keys.where("kind = 'cpf'").selectExpr("src AS node")
    labelled = label_components(nodes, connected_components(edges))
    return labelled.toDF("id_cliente", "person_id", "n_registrations")


def match_merchant_names(purchases: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Find merchant name pairs whose normalized trigram similarity is at least ``threshold``.

    The search runs over distinct normalized names. Names that normalize to the same value match
    without being compared.
    """
    names = (
        purchases.selectExpr("estabelecimento AS name")
        .where("name IS NOT NULL")
        .distinct()
    )
    name_variants = runtime.materialize(
        names.select(text.normalise_name("name").alias("id"), "name")
    )
    normalized_names = name_variants.select("id").where("length(id) >= 3").distinct()
    trigram_sets = runtime.materialize(
        normalized_names.withColumn("items", text.trigrams("id"))
    )
    matches = find_similar_sets(trigram_sets, threshold).union(
        trigram_sets.selectExpr("id", "id", "1D")
    )
    with_left_names = runtime.materialize(
        matches.join(name_variants.toDF("id_a", "a"), "id_a")
    )
    return (
        tiled_join(with_left_names, name_variants.toDF("id_b", "b"), "id_b")
        .where("id_a <> id_b OR a < b")
        .selectExpr("least(a, b) AS name_a", "greatest(a, b) AS name_b", "similarity")
    )

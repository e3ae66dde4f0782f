"""Similarity search by a plain join on terms, to check the blocked search against."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from marquee.operators.topics import overlap, topic_set


def dot_products(query_vecs: DataFrame, qkeys: list[str], title_vecs: DataFrame, join_keys: list[str]) -> DataFrame:
    """``(qkeys..., title_id, sim)`` for every pair sharing a term: sum of weight products."""
    q = query_vecs.select(*qkeys, *join_keys, F.col("weight").alias("_wq"))
    t = title_vecs.select("title_id", *join_keys, F.col("weight").alias("_wt"))
    j = t.join(q, join_keys)
    # Rounded to 12 places so the result does not depend on the order partial sums arrive in.
    return j.groupBy(*qkeys, "title_id").agg(F.round(F.sum(F.col("_wq") * F.col("_wt")), 12).alias("sim"))


def leaders(df: DataFrame, order: list[Column], n: int, cols: list[str]) -> list:
    """The first ``n`` rows by ``order`` (a bounded list used for zero-similarity fill-ins)."""
    return df.orderBy(*order).limit(n).select(*cols).collect()


def _literal_rows(rows, cols: list[str], types: dict) -> Column:
    structs = [F.struct(*[F.lit(r[c]).cast(types[c]).alias(c) for c in cols]) for r in rows]
    if not structs:
        return F.array().cast(f"array<struct<{', '.join(f'{c}:{types[c]}' for c in cols)}>>")
    return F.array(*structs)


def similar_titles(seeds: DataFrame, catalog: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` catalog titles per request by cosine to the seed title, then value, rating, popularity.

    ``seeds`` holds ``(request_id, seed_title_id)``.  The seed row itself is
    excluded; namesakes stay; zero similarities fill the list when needed.
    """
    attrs = catalog.select("title_id", "business_value_score", "vote_average", "popularity")
    seed_keys = seeds.select(F.col("seed_title_id").alias("title_id"), "request_id")
    seed_vecs = vectors.join(seed_keys, "title_id").select("request_id", "term", "weight")
    pos = dot_products(seed_vecs, ["request_id"], vectors, ["term"])
    order = [F.col("business_value_score").desc_nulls_last(), F.col("vote_average").desc_nulls_last(),
             F.col("popularity").desc_nulls_last(), F.col("title_id").asc()]
    fill_rows = leaders(attrs, order, 2 * k, ["title_id"])
    fill = seeds.select("request_id", F.explode(_literal_rows(fill_rows, ["title_id"], {"title_id": "string"}))
                        .alias("_f")).select("request_id", F.col("_f.title_id").alias("title_id"),
                                             F.lit(0.0).alias("sim"))
    cand = pos.unionByName(fill).groupBy("request_id", "title_id").agg(F.max("sim").alias("sim"))
    cand = cand.join(seeds, "request_id").where(F.col("title_id") != F.col("seed_title_id"))
    cand = cand.join(attrs, "title_id")
    w = Window.partitionBy("request_id").orderBy(F.col("sim").desc(), *order)
    top = cand.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return top.select("request_id", "rank", "seed_title_id", "title_id", F.col("sim").alias("similarity_score"))

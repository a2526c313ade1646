"""The shapes of generated collections: distinct picks from whole pools, in the stated numbers."""

from pyspark.sql import functions as F

from docmart.plans.generate import generate_collections

SIZES = {"session_docs": 3000, "event_lines": 3000, "ticket_docs": 100, "recommendation_docs": 1500, "review_docs": 300}


def _sizes(docs, column):
    row = docs.agg(
        F.min(F.size(column)), F.max(F.size(column)), F.sum((F.size(F.array_distinct(column)) < F.size(column)).cast("int"))
    ).first()
    return tuple(row)


def test_lists_hold_distinct_items_in_the_stated_numbers(spark):
    made = generate_collections(spark, SIZES, products=800)
    assert _sizes(made["session_docs"], "pages_visited") == (2, 6, 0)
    assert _sizes(made["session_docs"], "actions") == (2, 5, 0)
    assert _sizes(made["recommendation_docs"], "recommended_products") == (3, 7, 0)
    assert _sizes(made["review_docs"], "flags") == (0, 2, 0)


def test_pages_are_drawn_evenly_from_fixed_and_product_pages(spark):
    made = generate_collections(spark, SIZES, products=800)
    pages = made["session_docs"].select(F.explode("pages_visited").alias("page"))
    details = made["event_lines"].select(F.get_json_object("body", "$.details").alias("page"))
    for found, expected in ((pages, 800 / 807), (details, 800 / 804)):
        share, kinds = found.agg(F.avg(F.col("page").like("/products/prod%").cast("int")), F.count_distinct("page")).first()
        assert abs(share - expected) < 0.01
        assert kinds > 750


def test_small_pools_give_all_they_have(spark):
    made = generate_collections(spark, SIZES, products=2)
    assert _sizes(made["recommendation_docs"], "recommended_products") == (2, 2, 0)

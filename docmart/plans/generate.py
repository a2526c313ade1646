"""Seeded generation of the five source collections at any size.

Every value is a function of (seed, row id, field tag) through ``xxhash64``,
so the output does not depend on partitioning and a rerun with the same seed
and ``as_of`` reproduces it. Shapes follow the source application's
generator: prefixed zero-padded ids, instants up to 90 days and 23:59:59
before ``as_of``, sessions of 3 to 90 minutes with 2 to 6 distinct pages and
2 to 5 distinct actions, 1 to 4 alternating ticket messages 5 to 180 minutes
apart, 3 to 7 distinct recommended products and 0 to 2 review flags.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart.schemas import COLLECTION_SCHEMAS
from docmart.sources.collections import read_collection

# Value pools of the source application's generator.
FIXED_PAGES = ("/home", "/products", "/cart", "/checkout", "/profile", "/orders", "/support")
ACTIONS = (
    "login", "logout", "view_product", "add_to_cart", "remove_from_cart", "search",
    "checkout_started", "purchase", "open_support", "add_to_favorites",
)
DEVICES = ("mobile", "desktop", "web")
EVENT_TYPES = ("click", "view", "search", "purchase", "login", "logout")
STATUSES = ("open", "in_progress", "resolved", "closed")
ISSUES = ("payment", "delivery", "refund", "account", "technical", "product_issue")
MODERATION = ("pending", "approved", "rejected")
FLAGS = ("contains_images", "spam_suspected", "toxicity_check", "duplicate_review")
WORDS = ("товар", "доставка", "качество", "цена", "отлично", "плохо", "быстро", "упаковка", "рекомендую", "возврат")


class Draw:
    """Deterministic draws for one generated table."""

    def __init__(self, seed: int, table: str):
        self.seed = seed
        self.table = table

    def h(self, tag: str, m: int | Column, extra: Column | None = None) -> Column:
        parts = [F.lit(self.seed), F.lit(self.table), F.col("id"), F.lit(tag)]
        if extra is not None:
            parts.append(extra)
        return F.pmod(F.xxhash64(*parts), m if isinstance(m, Column) else F.lit(m))

    def choice(self, tag: str, pool: tuple[str, ...]) -> Column:
        return F.element_at(F.array(*[F.lit(p) for p in pool]), (self.h(tag, len(pool)) + 1).cast("int"))

    def between(self, tag: str, lo: int, hi: int) -> Column:
        return (F.lit(lo) + self.h(tag, hi - lo + 1)).cast("int")

    def recent(self, tag: str, as_of: Column, days: int = 90) -> Column:
        return F.timestamp_add("SECOND", -self.h(tag, (days + 1) * 86400), as_of)

    def sample(self, tag: str, pool: Column, k: Column) -> Column:
        """k distinct items of ``pool``: ranks of a per-row hash order the pool."""
        keyed = F.transform(pool, lambda x: F.struct(F.xxhash64(F.lit(self.seed), F.col("id"), F.lit(tag), x).alias("r"), x.alias("x")))
        return F.transform(F.slice(F.array_sort(keyed), 1, k), lambda s: s["x"])

    def sample_numbers(self, tag: str, n: int, k: Column) -> Column:
        """k distinct numbers below ``n`` (all, if fewer), each set equally likely, in random order.

        Floyd's method: k draws, whatever the size of the pool.
        """

        def add(got: Column, last: Column) -> Column:
            drawn = self.h(tag, last + 1, last)
            return F.concat(got, F.array(F.when(F.array_contains(got, drawn), last).otherwise(drawn)))

        lasts = F.sequence(F.greatest(F.lit(n) - k, F.lit(0)).cast("long"), F.lit(n - 1).cast("long"))
        return self.sample(f"{tag}_order", F.aggregate(lasts, F.array().cast("array<long>"), add), k)


def generate_collections(
    spark: SparkSession,
    sizes: dict[str, int],
    seed: int = 42,
    as_of: str = "2026-10-01 00:00:00",
    users: int | None = None,
    products: int | None = None,
) -> dict[str, DataFrame]:
    """Generate the five collections with ``sizes[name]`` rows each.

    Users and products grow with the sessions unless their numbers are given. No
    user gets two recommendation lists, so there are at most as many lists as users.
    """
    now = F.lit(as_of).cast("timestamp")
    n_sessions = max(1, sizes.get("session_docs", 0))
    users = users or max(1, n_sessions * 2 // 3)
    products = products or max(1, n_sessions * 4 // 15)

    def user(d: Draw, tag: str) -> Column:
        return F.format_string("user_%05d", d.h(tag, users) + 1)

    def product_id(number: Column) -> Column:
        return F.format_string("prod_%05d", number + 1)

    def product(d: Draw, tag: str) -> Column:
        return product_id(d.h(tag, products))

    def page(number: Column, fixed: tuple[str, ...]) -> Column:
        """The fixed pages come first, then one page for each product."""
        own = F.element_at(F.array(*[F.lit(p) for p in fixed]), (number + 1).cast("int"))
        return F.when(number < len(fixed), own).otherwise(F.concat(F.lit("/products/"), product_id(number - len(fixed))))

    out = {}

    d = Draw(seed, "sessions")
    start = d.recent("start", now)
    pages = d.sample_numbers("pages", len(FIXED_PAGES) + products, d.between("np", 2, 6))
    out["session_docs"] = spark.range(sizes.get("session_docs", 0)).select(
        F.format_string("sess_%06d", F.col("id") + 1).alias("session_id"),
        user(d, "user").alias("user_id"),
        start.alias("start_time"),
        F.timestamp_add("MINUTE", d.between("dur", 3, 90), start).alias("end_time"),
        d.choice("device", DEVICES).alias("device"),
        F.transform(pages, lambda number: page(number, FIXED_PAGES)).alias("pages_visited"),
        d.sample("acts", F.array(*[F.lit(a) for a in ACTIONS]), d.between("na", 2, 5)).alias("actions"),
    )

    d = Draw(seed, "events")
    body = F.to_json(
        F.struct(
            F.format_string("evt_%06d", F.col("id") + 1).alias("event_id"),
            F.date_format(d.recent("ts", now), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'").alias("timestamp"),
            d.choice("type", EVENT_TYPES).alias("event_type"),
            page(d.h("page", 4 + products), FIXED_PAGES[:4]).alias("details"),
        )
    )
    out["event_lines"] = spark.range(sizes.get("event_lines", 0)).select(
        (F.col("id") + 1).alias("ingest_seq"), now.alias("received_at"), body.alias("body")
    )

    d = Draw(seed, "tickets")
    created = d.recent("created", now)
    n_msgs = d.between("nm", 1, 4)
    gaps = F.transform(F.sequence(F.lit(1), n_msgs), lambda i: d.h("gap", 176, i) + 5)
    offsets = F.transform(F.sequence(F.lit(1), n_msgs), lambda i: F.aggregate(F.slice(gaps, 1, i), F.lit(0).cast("long"), lambda a, g: a + g))
    messages = F.transform(
        offsets,
        lambda off, i: F.struct(
            F.when(F.pmod(i, F.lit(2)) == 0, F.lit("user")).otherwise(F.lit("support")).alias("sender"),
            F.concat_ws(" ", F.transform(F.sequence(F.lit(1), F.lit(8)), lambda j: F.element_at(F.array(*[F.lit(w) for w in WORDS]), (d.h("w", len(WORDS), i * 10 + j) + 1).cast("int")))).alias("message"),
            F.timestamp_add("MINUTE", off, created).alias("timestamp"),
        ),
    )
    out["ticket_docs"] = spark.range(sizes.get("ticket_docs", 0)).select(
        F.format_string("ticket_%06d", F.col("id") + 1).alias("ticket_id"),
        user(d, "user").alias("user_id"),
        d.choice("status", STATUSES).alias("status"),
        d.choice("issue", ISSUES).alias("issue_type"),
        messages.alias("messages"),
        created.alias("created_at"),
        F.element_at(messages, -1)["timestamp"].alias("updated_at"),
    )

    d = Draw(seed, "recommendations")
    n_lists = min(sizes.get("recommendation_docs", 0), users)
    # (a * id + b) mod users with a coprime to users gives distinct users
    a = next(x for x in range(max(2, users // 3), users + 2) if _gcd(x, users) == 1) if users > 1 else 1
    out["recommendation_docs"] = spark.range(n_lists).select(
        F.format_string("user_%05d", F.pmod(F.col("id") * F.lit(a) + F.lit(seed), F.lit(users)) + 1).alias("user_id"),
        F.transform(d.sample_numbers("recs", products, d.between("nr", 3, 7)), product_id).alias("recommended_products"),
        d.recent("updated", now).alias("last_updated"),
    )

    d = Draw(seed, "reviews")
    out["review_docs"] = spark.range(sizes.get("review_docs", 0)).select(
        F.format_string("rev_%06d", F.col("id") + 1).alias("review_id"),
        user(d, "user").alias("user_id"),
        product(d, "prod").alias("product_id"),
        F.concat_ws(" ", F.transform(F.sequence(F.lit(1), d.between("nw", 3, 20)), lambda j: F.element_at(F.array(*[F.lit(w) for w in WORDS]), (d.h("w", len(WORDS), j) + 1).cast("int")))).alias("review_text"),
        d.between("rating", 1, 5).alias("rating"),
        d.choice("status", MODERATION).alias("moderation_status"),
        d.sample("flags", F.array(*[F.lit(f) for f in FLAGS]), d.between("nf", 0, 2)).alias("flags"),
        d.recent("submitted", now).alias("submitted_at"),
    )
    return {name: df.select(*[F.col(f.name).cast(f.dataType) for f in COLLECTION_SCHEMAS[name].fields]) for name, df in out.items()}


def _gcd(a: int, b: int) -> int:
    while b:
        a, b = b, a % b
    return a


def generate_source_documents(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Generate collections as large as those in ``data_dir`` and profile them.

    Returns one row per collection with its row count, distinct keys and
    child elements, computed from the generated data.
    """
    sizes = {name: read_collection(spark, data_dir, name).count() for name in COLLECTION_SCHEMAS}
    generated = generate_collections(spark, sizes, seed)
    keys = {"session_docs": "session_id", "event_lines": "ingest_seq", "ticket_docs": "ticket_id",
            "recommendation_docs": "user_id", "review_docs": "review_id"}
    arrays = {"session_docs": "pages_visited", "ticket_docs": "messages",
              "recommendation_docs": "recommended_products", "review_docs": "flags"}
    parts = []
    for name, df in generated.items():
        elements = F.sum(F.coalesce(F.size(arrays[name]), F.lit(0))) if name in arrays else F.lit(0)
        parts.append(df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(keys[name]).alias("distinct_keys"),
            elements.cast("long").alias("child_elements"),
        ).select(F.lit(name).alias("collection"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

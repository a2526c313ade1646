"""Analytical reports over the raw collections.

All reports are declarative DataFrame plans. Distinct counts run as two-level
aggregates (first keyed by the counted value too), so the hot user and the
hot product never gather in one task; per-user ordered logic goes through
``docmart.operators.sequences``, which splits a huge user over partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docmart.functions.dates import utc_date, week_start
from docmart.functions.durations import (
    MINUTES,
    TOTAL_MINUTES,
    exact_mean,
    micros_between,
    minutes_between,
    seconds_between,
)
from docmart.operators import sequences, versions
from docmart.session import in_small_tasks

FUNNEL_STEPS = (
    ("viewed", "view_product"),
    ("carted", "add_to_cart"),
    ("checkout", "checkout_started"),
    ("purchased", "purchase"),
)
PRODUCT_PAGE = r"\A/products/prod_[0-9]{5}\z"
VISIT_GAP_MICROS = 30 * 60 * 1_000_000


def _empty_strings() -> Column:
    return F.array().cast("array<string>")


def daily_session_summary(sessions: DataFrame) -> DataFrame:
    rows = sessions.where(F.col("start_time").isNotNull()).select(
        utc_date(F.col("start_time")).alias("session_date"),
        "device",
        "user_id",
        minutes_between(F.col("start_time"), F.col("end_time")).alias("m"),
    )
    agg = rows.groupBy("session_date", "device").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("user_id").alias("distinct_users"),
        F.sum("m").alias("_t"),
        F.count("m").alias("_n"),
    )
    return agg.select(
        "session_date",
        "device",
        "sessions",
        "distinct_users",
        F.col("_t").cast(TOTAL_MINUTES).alias("total_minutes"),
        exact_mean(F.col("_t"), F.col("_n")).alias("avg_minutes"),
    )


def page_popularity(sessions: DataFrame) -> DataFrame:
    def by(key: str) -> DataFrame:
        """Visits of each page and how many values of ``key`` they come from."""
        dealt = in_small_tasks(sessions.select(key, "pages_visited"), key)
        pages = dealt.select(key, F.explode("pages_visited").alias("page_path")).where(F.col("page_path").isNotNull())
        per_key = pages.groupBy("page_path", key).agg(F.count(F.lit(1)).alias("visits"))
        return per_key.groupBy("page_path").agg(F.sum("visits").alias("visits"), F.count(key).alias("_n"))

    nothing = F.lit(0).cast("long")
    of_sessions = by("session_id").select("page_path", "visits", F.col("_n").alias("sessions"), nothing.alias("users"))
    of_users = by("user_id").select("page_path", nothing.alias("visits"), nothing.alias("sessions"), F.col("_n").alias("users"))
    counts = [F.sum(c).alias(c) for c in ("visits", "sessions", "users")]
    return of_sessions.unionByName(of_users).groupBy("page_path").agg(*counts)


def purchase_funnel(sessions: DataFrame) -> DataFrame:
    actions = F.coalesce(F.col("actions"), _empty_strings())
    reached = F.lit(True)
    flags = []
    for name, action in FUNNEL_STEPS:
        reached = reached & F.array_contains(actions, action)
        flags.append(F.count_if(reached).alias(name))
    return (
        sessions.where(F.col("start_time").isNotNull())
        .groupBy(utc_date(F.col("start_time")).alias("session_date"))
        .agg(F.count(F.lit(1)).alias("sessions"), *flags)
    )


def ticket_first_response(tickets: DataFrame) -> DataFrame:
    current = versions.current_tickets(tickets)
    replies = F.filter(
        "messages", lambda m: (m["sender"] == "support") & m["timestamp"].isNotNull()
    )
    first = F.array_min(F.transform(replies, lambda m: m["timestamp"]))
    return current.select(
        "ticket_id",
        "issue_type",
        "status",
        first.alias("first_reply_at"),
        minutes_between(F.col("created_at"), first).alias("first_response_minutes"),
    )


def ticket_conversation_stats(tickets: DataFrame) -> DataFrame:
    current = versions.current_tickets(tickets)
    msgs = F.coalesce(F.col("messages"), F.array().cast(current.schema["messages"].dataType))
    total = F.size(msgs).cast("long")
    users = F.size(F.filter(msgs, lambda m: m["sender"] == "user")).cast("long")
    support = F.size(F.filter(msgs, lambda m: m["sender"] == "support")).cast("long")
    times = F.transform(msgs, lambda m: m["timestamp"])
    chars = F.aggregate(
        msgs, F.lit(0).cast("long"), lambda acc, m: acc + F.coalesce(F.char_length(m["message"]), F.lit(0))
    )
    return current.select(
        "ticket_id",
        total.alias("messages"),
        users.alias("user_messages"),
        support.alias("support_messages"),
        (total - users - support).alias("other_messages"),
        minutes_between(F.array_min(times), F.array_max(times)).alias("span_minutes"),
        chars.cast("long").alias("text_chars"),
    )


def _distinct_reviews(reviews: DataFrame) -> DataFrame:
    return reviews.distinct()


def product_review_summary(reviews: DataFrame) -> DataFrame:
    rows = _distinct_reviews(reviews).where(F.col("product_id").isNotNull())
    rating = F.col("rating")
    valid = rating.between(1, 5)
    status = F.col("moderation_status")
    agg = rows.groupBy("product_id").agg(
        F.count_distinct("review_id").alias("reviews"),
        F.count_distinct(F.when(valid, F.col("review_id"))).alias("rated"),
        F.sum(F.when(valid, rating)).alias("_sum"),
        F.count(F.when(valid, rating)).alias("_n"),
        F.count_distinct(F.when(status == "approved", F.col("review_id"))).alias("approved"),
        F.count_distinct(F.when(status == "rejected", F.col("review_id"))).alias("rejected"),
        F.count_distinct(F.when(status == "pending", F.col("review_id"))).alias("pending"),
    )
    return agg.select(
        "product_id",
        "reviews",
        "rated",
        exact_mean(F.col("_sum"), F.col("_n")).alias("mean_rating"),
        "approved",
        "rejected",
        "pending",
    )


def flag_outcomes(reviews: DataFrame) -> DataFrame:
    flagged = _distinct_reviews(reviews).select(
        "review_id", "moderation_status", F.explode(F.array_distinct("flags")).alias("flag_name")
    )
    return (
        flagged.where(F.col("flag_name").isNotNull())
        .groupBy("flag_name", "moderation_status")
        .agg(F.count_distinct("review_id").alias("reviews"))
    )


def moderation_daily_status(reviews: DataFrame) -> DataFrame:
    rows = _distinct_reviews(reviews).where(F.col("submitted_at").isNotNull())
    status = F.col("moderation_status")
    known = status.isin("pending", "approved", "rejected")

    def distinct_where(cond: Column) -> Column:
        return F.count_distinct(F.when(cond, F.col("review_id")))

    return rows.groupBy(utc_date(F.col("submitted_at")).alias("submitted_date")).agg(
        F.count_distinct("review_id").alias("submitted"),
        distinct_where(status == "pending").alias("pending"),
        distinct_where(status == "approved").alias("approved"),
        distinct_where(status == "rejected").alias("rejected"),
        distinct_where(status.isNull() | ~known).alias("other"),
    )


def event_type_daily_counts(kept_events: DataFrame) -> DataFrame:
    return kept_events.groupBy(
        utc_date(F.col("event_timestamp")).alias("event_date"), "event_type"
    ).agg(F.count(F.lit(1)).alias("events"), F.count_distinct("details").alias("distinct_pages"))


def rolling_7day_active_users(sessions: DataFrame) -> DataFrame:
    days = (
        sessions.where(F.col("user_id").isNotNull() & F.col("start_time").isNotNull())
        .select("user_id", utc_date(F.col("start_time")).alias("d"))
        .distinct()
    )
    daily = days.groupBy("d").agg(F.count(F.lit(1)).alias("daily_users"))
    covered = days.select("user_id", F.explode(F.sequence(F.col("d"), F.date_add("d", 6))).alias("d"))
    active = covered.distinct().groupBy("d").agg(F.count(F.lit(1)).alias("active_users"))
    spine = days.agg(F.min("d").alias("lo"), F.max("d").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("d")
    )
    return (
        spine.join(active, "d", "left")
        .join(daily, "d", "left")
        .select(
            F.col("d").alias("activity_date"),
            F.coalesce("daily_users", F.lit(0)).cast("long").alias("daily_users"),
            F.coalesce("active_users", F.lit(0)).cast("long").alias("active_users"),
        )
    )


def time_between_sessions(sessions: DataFrame) -> DataFrame:
    triples = (
        sessions.select("user_id", "session_id", "start_time")
        .where(
            F.col("user_id").isNotNull()
            & F.col("session_id").isNotNull()
            & F.col("start_time").isNotNull()
        )
        .distinct()
    )
    ordered = sequences.with_previous(
        triples, "user_id", ["start_time", "session_id"], ["session_id", "start_time"]
    )
    return ordered.select(
        "user_id",
        "session_id",
        "start_time",
        F.col("prev_session_id").alias("previous_session_id"),
        seconds_between(F.col("prev_start_time"), F.col("start_time")).alias("gap_seconds"),
    )


def weekly_retention_cohorts(sessions: DataFrame) -> DataFrame:
    weeks = (
        sessions.where(F.col("user_id").isNotNull() & F.col("start_time").isNotNull())
        .select("user_id", week_start(utc_date(F.col("start_time"))).alias("week"))
        .distinct()
    )
    cohorts = weeks.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_users"))
    active = (
        weeks.join(cohorts, "user_id")
        .select(
            "cohort_week",
            (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"),
        )
        .groupBy("cohort_week", "week_offset")
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    return active.join(sizes, "cohort_week").select(
        "cohort_week", "week_offset", "active_users", "cohort_users"
    )


def top_products_viewed_daily(sessions: DataFrame, top: int = 10) -> DataFrame:
    visits = (
        sessions.where(F.col("start_time").isNotNull())
        .select(utc_date(F.col("start_time")).alias("visit_date"), F.explode("pages_visited").alias("p"))
        .where(F.col("p").rlike(PRODUCT_PAGE))
        .select("visit_date", F.substr("p", F.lit(len("/products/") + 1)).alias("product_id"))
    )
    counts = visits.groupBy("visit_date", "product_id").agg(F.count(F.lit(1)).alias("visits"))
    rank = F.row_number().over(
        Window.partitionBy("visit_date").orderBy(F.col("visits").desc(), F.col("product_id"))
    )
    return (
        counts.select("*", rank.cast("int").alias("rank"))
        .where(F.col("rank") <= top)
        .select("visit_date", "rank", "product_id", "visits")
    )


def recommendation_hit_rate(recommendations: DataFrame, sessions: DataFrame) -> DataFrame:
    lists = versions.current_recommendations(recommendations).where(
        F.col("last_updated").isNotNull()
    )
    products = lists.select(
        "user_id", "last_updated", F.explode(F.array_distinct("recommended_products")).alias("product_id")
    ).where(F.col("product_id").isNotNull())
    # latest visit of each (user, product page): only it decides "after last_updated"
    visits = (
        sessions.where(F.col("user_id").isNotNull())
        .select("user_id", "start_time", F.explode("pages_visited").alias("page"))
        .where(F.col("page").startswith("/products/"))
        .groupBy("user_id", "page")
        .agg(F.max("start_time").alias("last_visit"))
    )
    hits = products.join(
        visits,
        (products.user_id == visits.user_id)
        & (visits.page == F.concat(F.lit("/products/"), products.product_id)),
        "left",
    ).select(
        products.user_id,
        products.product_id,
        (F.col("last_visit") > F.col("last_updated")).alias("hit"),
    )
    per_user = hits.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("recommended"), F.count_if("hit").alias("hits")
    )
    return (
        lists.select("user_id")
        .join(per_user, "user_id", "left")
        .select(
            "user_id",
            F.coalesce("recommended", F.lit(0)).cast("long").alias("recommended"),
            F.coalesce("hits", F.lit(0)).cast("long").alias("hits"),
            F.try_divide(F.col("hits"), F.col("recommended")).cast("double").alias("hit_rate"),
        )
    )


def recommendation_coverage(recommendations: DataFrame) -> DataFrame:
    lists = versions.current_recommendations(recommendations)
    placed = lists.select(
        "user_id", F.posexplode("recommended_products").alias("pos", "product_id")
    ).where(F.col("product_id").isNotNull())
    return placed.groupBy("product_id").agg(
        F.count_distinct("user_id").alias("users"),
        F.count_distinct(F.when(F.col("pos") == 0, F.col("user_id"))).alias("first_place_users"),
        (F.min("pos") + 1).cast("int").alias("best_position"),
    )


def normalized_text(text: Column) -> Column:
    """Trim, collapse inner white space to one space, lower-case (Unicode)."""
    collapsed = F.regexp_replace(text, r"(?U)\s+", " ")
    trimmed = F.regexp_replace(collapsed, r"^ | $", "")
    return F.lower(trimmed)


def duplicate_review_groups(reviews: DataFrame) -> DataFrame:
    norm = reviews.select(
        normalized_text(F.col("review_text")).alias("norm_text"), "review_id", "user_id", "submitted_at"
    ).where(F.col("norm_text").isNotNull() & (F.col("norm_text") != ""))
    grouped = norm.groupBy("norm_text").agg(
        F.count_distinct("review_id").alias("reviews"),
        F.count_distinct("user_id").alias("users"),
        F.min("submitted_at").alias("first_submitted_at"),
    )
    return grouped.where(F.col("reviews") >= 2)


def merge_overlapping_sessions(sessions: DataFrame) -> DataFrame:
    rows = sessions.where(
        F.col("user_id").isNotNull() & F.col("start_time").isNotNull() & F.col("end_time").isNotNull()
    ).select(
        "user_id",
        "session_id",
        F.col("start_time").alias("s"),
        F.greatest("start_time", "end_time").alias("e"),
    )
    order = ["s", "e", "session_id"]
    with_before = sequences.with_running_max_before(rows, "user_id", order, "e", "_reach")
    # a session opens a visit when it starts over 30 minutes after every earlier end
    opens = F.col("_reach").isNull() | (micros_between(F.col("_reach"), F.col("s")) > VISIT_GAP_MICROS)
    marked = with_before.select(
        "user_id", "session_id", "s", "e", F.when(opens, F.col("s")).alias("_vs")
    )
    assigned = _carry_forward_start(marked, order)
    return assigned.groupBy("user_id", "visit_start").agg(
        F.max("e").alias("visit_end"), F.count_distinct("session_id").alias("sessions")
    )


def _carry_forward_start(rows: DataFrame, order: list[str]) -> DataFrame:
    """Each session's visit start: the start of the latest opening session at
    or before it (starts only grow along the order, so it is a running max)."""
    filled = sequences.with_running_max_before(rows, "user_id", order, "_vs", "_prior")
    return filled.select(
        "user_id",
        "session_id",
        "e",
        F.coalesce(F.col("_vs"), F.col("_prior")).alias("visit_start"),
    )


def page_transitions(sessions: DataFrame) -> DataFrame:
    pages = F.col("pages_visited")
    pairs = F.when(
        F.size(pages) >= 2,
        F.transform(
            F.sequence(F.lit(1), F.size(pages) - 1),
            lambda i: F.struct(F.element_at(pages, i).alias("f"), F.element_at(pages, i + 1).alias("t")),
        ),
    )
    moves = sessions.select("session_id", F.explode(pairs).alias("_m")).where(
        F.col("_m.f").isNotNull() & F.col("_m.t").isNotNull()
    )
    per_session = moves.groupBy(
        F.col("_m.f").alias("from_page"), F.col("_m.t").alias("to_page"), "session_id"
    ).agg(F.count(F.lit(1)).alias("_n"))
    return per_session.groupBy("from_page", "to_page").agg(
        F.sum("_n").cast("long").alias("transitions"), F.count(F.lit(1)).alias("sessions")
    )


def ticket_status_transitions(tickets: DataFrame) -> DataFrame:
    versions_ = (
        tickets.where(F.col("updated_at").isNotNull())
        .distinct()
        .select(
            "ticket_id",
            "status",
            "updated_at",
            F.coalesce(F.size("messages"), F.lit(0)).alias("n_messages"),
        )
    )
    ambiguous = (
        versions_.groupBy("ticket_id", "updated_at", "n_messages")
        .agg(F.count_distinct(F.coalesce("status", F.lit("\u0000null"))).alias("_k"))
        .where(F.col("_k") > 1)
        .select("ticket_id")
        .distinct()
    )
    clean = versions_.join(ambiguous, "ticket_id", "left_anti").dropDuplicates(
        ["ticket_id", "updated_at", "n_messages"]
    )
    order = Window.partitionBy("ticket_id").orderBy("updated_at", "n_messages")
    steps = clean.select(
        "ticket_id", F.lag("status").over(order).alias("from_status"), F.col("status").alias("to_status"),
        F.row_number().over(order).alias("_i"),
    ).where((F.col("_i") > 1) & ~F.col("from_status").eqNullSafe(F.col("to_status")))
    return steps.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("ticket_id").alias("tickets")
    )


def user_profile_summary(
    sessions: DataFrame, tickets: DataFrame, reviews: DataFrame, recommendations: DataFrame
) -> DataFrame:
    def items(df: DataFrame, kind: str, value: Column, rating: Column, ts: Column) -> DataFrame:
        return df.select(
            "user_id",
            F.lit(kind).alias("kind"),
            value.cast("string").alias("value"),
            rating.cast("int").alias("rating"),
            ts.alias("ts"),
        )

    none_int = F.lit(None).cast("int")
    parts = [
        items(sessions, "s", F.col("session_id"), none_int, F.col("end_time")),
        items(tickets, "t", F.col("ticket_id"), none_int, F.col("updated_at")),
        items(reviews, "r", F.col("review_id"), F.col("rating"), F.col("submitted_at")),
        items(
            recommendations.select(
                "user_id", "last_updated", F.explode_outer("recommended_products").alias("p")
            ),
            "p",
            F.col("p"),
            none_int,
            F.col("last_updated"),
        ),
    ]
    stream = parts[0]
    for p in parts[1:]:
        stream = stream.unionByName(p)
    stream = stream.where(F.col("user_id").isNotNull())
    # level 1: one row per (user, kind, value), in tasks of bounded size; level 2: per user
    dealt = in_small_tasks(stream, "user_id", "kind", "value", size=1_000_000)
    given = [F.max(F.when(F.col("rating") == r, 1).otherwise(0)) for r in range(1, 6)]
    level1 = dealt.groupBy("user_id", "kind", "value").agg(
        F.count(F.lit(1)).alias("n"),
        F.max("ts").alias("ts"),
        sum(given).alias("ratings"),
        sum(r * was_given for r, was_given in enumerate(given, 1)).alias("rating_sum"),
    )
    kind, value = F.col("kind"), F.col("value")
    values = lambda of: F.count_if((kind == of) & value.isNotNull())
    rated = lambda column: F.sum(F.when((kind == "r") & value.isNotNull(), F.col(column)))
    level2 = level1.groupBy("user_id").agg(
        F.sum(F.when(kind == "s", F.col("n")).otherwise(0)).cast("long").alias("sessions"),
        values("s").alias("distinct_sessions"),
        values("t").alias("tickets"),
        values("r").alias("reviews"),
        rated("rating_sum").alias("_rsum"),
        F.coalesce(rated("ratings"), F.lit(0)).alias("_rn"),
        values("p").alias("recommended_products"),
        F.max("ts").alias("last_seen_at"),
    )
    return level2.select(
        "user_id",
        "sessions",
        "distinct_sessions",
        "tickets",
        "reviews",
        exact_mean(F.col("_rsum"), F.col("_rn"), MINUTES).alias("mean_rating"),
        "recommended_products",
        "last_seen_at",
    )


def ticket_backlog_daily(tickets: DataFrame) -> DataFrame:
    """Tickets opened, finished and still waiting, per day and issue type.

    Only days on which a ticket of the type was opened or finished have a row. The
    running sum goes over days, not tickets, so its groups stay small at any scale.
    """
    current = versions.current_tickets(tickets).where(F.col("created_at").isNotNull())
    # greatest() ignores nulls
    finished = F.when(F.col("status").isin("resolved", "closed"), F.greatest("created_at", "updated_at"))
    change = lambda at, opened, done: F.struct(
        utc_date(at).alias("day"), F.lit(opened).alias("opened"), F.lit(done).alias("finished")
    )
    changes = current.select("issue_type", F.inline(F.array(change(F.col("created_at"), 1, 0), change(finished, 0, 1))))
    daily = changes.where("day is not null").groupBy("day", "issue_type").agg(
        F.sum("opened").alias("opened"), F.sum("finished").alias("finished")
    )
    so_far = Window.partitionBy("issue_type").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("waiting", F.sum(F.col("opened") - F.col("finished")).over(so_far))


def also_viewed_products(sessions: DataFrame, top: int = 5, min_shared: int = 3) -> DataFrame:
    """The products whose sessions overlap most with those of each product.

    The overlap is the share of sessions with either product that have both. Products
    in fewer than ``min_shared`` sessions can be in no pair, so they are dropped before
    the pairs of a session are formed.
    """
    page = F.explode("pages_visited").alias("page")
    product = F.regexp_extract("page", r"\A/products/(prod_[0-9]{5})\z", 1).alias("product")
    views = sessions.select("session_id", page).select("session_id", product).where("product != ''").distinct()
    seen = views.groupBy("product").agg(F.count("*").alias("seen")).where(F.col("seen") >= min_shared)
    common = views.join(seen, "product")
    one, other = (common.select("session_id", F.struct("product", "seen").alias(side)) for side in ("one", "other"))
    pairs = (
        one.join(other, "session_id").where("one.product < other.product")
        .groupBy("one", "other").agg(F.count("*").alias("shared_sessions"))
        .where(F.col("shared_sessions") >= min_shared)
    )
    overlap = F.col("shared_sessions") / (F.col("one.seen") + F.col("other.seen") - F.col("shared_sessions"))
    sides = F.array(*[
        F.struct(F.col(a)["product"].alias("product_id"), F.col(b)["product"].alias("also_viewed_id"))
        for a, b in (("one", "other"), ("other", "one"))
    ])
    both = pairs.select(F.inline(sides), "shared_sessions", overlap.alias("overlap"))
    best = Window.partitionBy("product_id").orderBy(F.desc("overlap"), "also_viewed_id")
    ranked = both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.select("product_id", "rank", "also_viewed_id", "shared_sessions", "overlap")


def active_users_any_period(sessions: DataFrame) -> DataFrame:
    """Different users active in every period of days: first_day, last_day, active_users.

    Someone counts on the first day of a period on which they are active, that is where
    their previous active day lies before the period. So users are only counted by their
    pairs of neighbouring active days, and periods are sums over these few numbers.
    """
    known = sessions.where("user_id is not null and start_time is not null")
    user_days = known.select("user_id", utc_date(F.col("start_time")).alias("day")).distinct()
    before = F.lag("day").over(Window.partitionBy("user_id").orderBy("day"))
    returns = user_days.select("day", before.alias("since")).groupBy("since", "day").agg(F.count("*").alias("users"))
    # from here on rows are pairs of days, whatever the number of users
    days = returns.agg(F.array_sort(F.collect_set("day")).alias("days")).select("days", F.posexplode("days").alias("i", "first_day"))
    periods = days.select(
        "first_day",
        F.when(F.col("i") > 0, F.get("days", F.col("i") - 1)).alias("day_before"),
        F.explode(F.slice("days", F.col("i") + 1, F.size("days"))).alias("last_day"),
    )
    same = periods.day_before.eqNullSafe(returns.since) & (periods.last_day == returns.day)
    found = periods.join(returns, same, "left").select("first_day", "last_day", F.coalesce("users", F.lit(0)).alias("users"))
    # users of last_day who were last active before first_day
    new = F.sum("users").over(Window.partitionBy("last_day").orderBy("first_day"))
    total = F.sum("new").over(Window.partitionBy("first_day").orderBy("last_day"))
    return found.withColumn("new", new).select("first_day", "last_day", total.alias("active_users"))


def ticket_history(tickets: DataFrame) -> DataFrame:
    """Every version of each ticket with the time span in which it held.

    Versions are ordered by ``updated_at``, null first. Of several with the same time only
    one counts: that with most messages, then the greatest status, issue type and user.
    """
    count = F.coalesce(F.size("messages"), F.lit(0)).cast("long")
    rank = F.struct(count.alias("messages"), "status", "issue_type", "user_id")
    counted = tickets.groupBy("ticket_id", "updated_at").agg(F.max(rank).alias("kept"))
    order = Window.partitionBy("ticket_id").orderBy(F.col("updated_at").asc_nulls_first())
    return counted.select(
        "ticket_id",
        F.row_number().over(order).alias("version"),
        "kept.user_id", "kept.status", "kept.issue_type", "kept.messages",
        F.col("updated_at").alias("valid_from"),
        F.lead("updated_at").over(order).alias("valid_to"),
    )

"""DuckDB SQL reference queries for the ``behaviour`` plans."""

from aislerank.plans.shared_sql import PRODUCTS, RANKING, WEIGHT, best, moment

_TIMED_EVENTS = """
timed AS (
    SELECT DISTINCT interaction_id, user_id, product_id, event_type, interaction_timestamp AS happened
    FROM interactions_export WHERE user_id IS NOT NULL AND interaction_timestamp IS NOT NULL
)"""

POPULAR_PRODUCTS = f"""
WITH {RANKING}, {PRODUCTS}
SELECT rank::INT AS rank, product_id, total_score, title, category, brand, price, rating
FROM ranking JOIN products USING (product_id) WHERE rank <= 10
"""

CATEGORY_POPULARITY = f"""
WITH {RANKING}, {PRODUCTS}
FROM (
    SELECT category, (row_number() OVER (PARTITION BY category ORDER BY rank))::INT AS rank, product_id, total_score,
           total_score / sum(total_score) OVER (PARTITION BY category) AS category_share
    FROM ranking JOIN products USING (product_id)
) WHERE rank <= 10
"""

POPULARITY_BACKTEST = f"""
WITH dated AS (
    SELECT *, date_trunc('month', interaction_timestamp)::DATE AS month_start
    FROM interactions_export WHERE interaction_timestamp IS NOT NULL
),
months AS (SELECT month_start, row_number() OVER (ORDER BY month_start) AS month_no FROM dated GROUP BY 1),
lists AS (
    SELECT months.month_start, month_no, product_id FROM months JOIN dated ON dated.month_start < months.month_start
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY month_no ORDER BY sum({WEIGHT}) DESC, product_id) <= 20
),
newcomers AS (FROM lists a ANTI JOIN lists b ON a.product_id = b.product_id AND b.month_no = a.month_no - 1)
SELECT *, (SELECT count(*) FROM newcomers WHERE newcomers.month_start = caught.month_start) AS new_entries FROM (
    SELECT month_start, count(*) AS events, count(month_no) AS events_hit, count(DISTINCT user_id) AS n_users,
           count(DISTINCT user_id) FILTER (month_no IS NOT NULL) AS users_hit
    FROM dated LEFT JOIN lists USING (month_start, product_id) GROUP BY month_start
) caught
"""

CONVERSION_FUNNEL = f"""
WITH {_TIMED_EVENTS},
viewed AS (SELECT user_id, product_id, min(happened) AS viewed_at FROM timed WHERE event_type = 'view' GROUP BY ALL),
carted AS (
    SELECT user_id, product_id, min(happened) AS carted_at FROM timed JOIN viewed USING (user_id, product_id)
    WHERE event_type = 'cart' AND happened >= viewed_at GROUP BY ALL
),
bought AS (
    SELECT user_id, product_id, min(happened) AS bought_at FROM timed JOIN carted USING (user_id, product_id)
    WHERE event_type = 'purchase' AND happened >= carted_at GROUP BY ALL
)
SELECT product_id, count(*) AS viewers, count(carted_at) AS carters, count(bought_at) AS buyers,
       buyers / viewers AS conversion
FROM viewed LEFT JOIN carted USING (user_id, product_id) LEFT JOIN bought USING (user_id, product_id)
GROUP BY product_id
"""

RETENTION_COHORTS = f"""
WITH {_TIMED_EVENTS},
cohorts AS (
    SELECT user_id, date_trunc('month', {moment("registration_date")})::DATE AS cohort,
           count(*) OVER (PARTITION BY cohort) AS cohort_users
    FROM users_export
)
SELECT cohort, date_diff('month', cohort, date_trunc('month', happened))::INT AS month_no,
       count(DISTINCT user_id) AS active_users, cohort_users, active_users / cohort_users AS retention
FROM cohorts JOIN timed USING (user_id) WHERE month_no >= 0 GROUP BY cohort, month_no, cohort_users
"""

INACTIVITY_CHURN = """
SELECT *, avg(churned::INT) OVER () AS churn_rate FROM (
    SELECT visitorid, epoch_ms(max(epoch_ms)) AS last_event,
           (max(max(epoch_ms)) OVER () - max(epoch_ms)) // 86400000 AS days_inactive, days_inactive >= 30 AS churned
    FROM clickstream GROUP BY visitorid
)
"""

VISITOR_SESSIONS = """
WITH gaps AS (
    SELECT *, epoch_ms - lag(epoch_ms) OVER (PARTITION BY visitorid ORDER BY epoch_ms) AS gap FROM clickstream
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 1800000) OVER (PARTITION BY visitorid ORDER BY epoch_ms) AS session_no FROM gaps
)
SELECT visitorid, epoch_ms(min(epoch_ms)) AS session_start, epoch_ms(max(epoch_ms)) AS session_end,
       count(*) AS events, count(DISTINCT itemid) AS n_items,
       sum(coalesce(list_position(['view', 'addtocart', 'transaction'], event), 0))::BIGINT AS engagement
FROM numbered GROUP BY visitorid, session_no
"""

CART_OUTCOMES = f"""
WITH {_TIMED_EVENTS}
SELECT *, CASE WHEN purchased_at IS NOT NULL THEN 'bought'
               WHEN (SELECT max(happened) FROM timed) > carted_at + INTERVAL 24 HOURS THEN 'abandoned'
               ELSE 'open' END AS status
FROM (
    SELECT c.interaction_id, c.user_id, c.product_id, c.happened AS carted_at, min(p.happened) AS purchased_at
    FROM timed c LEFT JOIN timed p
      ON p.user_id = c.user_id AND p.product_id = c.product_id AND p.event_type = 'purchase'
     AND p.happened BETWEEN c.happened AND c.happened + INTERVAL 24 HOURS
    WHERE c.event_type = 'cart' GROUP BY ALL
)
"""

USER_LAPSES = f"""
WITH {_TIMED_EVENTS}
FROM (
    SELECT user_id, happened AS last_seen, happened + INTERVAL 30 DAYS AS lapsed_at,
           lead(happened) OVER (PARTITION BY user_id ORDER BY happened) AS returned_at
    FROM timed
) WHERE coalesce(returned_at, (SELECT max(happened) FROM timed)) >= lapsed_at
"""

_REPORTS = """
reports AS (
    SELECT itemid, property, epoch_ms, max(property_value) AS property_value FROM item_properties GROUP BY ALL
)"""

CLICKS_WITH_ITEM_STATE = f"""
WITH {_REPORTS}
SELECT c.epoch_ms, visitorid, event, c.itemid, a.property_value AS category, b.property_value AS available
FROM clickstream c
ASOF LEFT JOIN (FROM reports WHERE property = 'category') a ON a.itemid = c.itemid AND a.epoch_ms <= c.epoch_ms
ASOF LEFT JOIN (FROM reports WHERE property = 'available') b ON b.itemid = c.itemid AND b.epoch_ms <= c.epoch_ms
"""

ITEM_PROPERTY_HISTORY = f"""
WITH {_REPORTS},
runs AS (
    SELECT *, row_number() OVER (PARTITION BY itemid, property ORDER BY epoch_ms)
              - row_number() OVER (PARTITION BY itemid, property, property_value ORDER BY epoch_ms) AS run
    FROM reports
)
SELECT itemid, property, min(epoch_ms) AS from_ms,
       lead(min(epoch_ms)) OVER (PARTITION BY itemid, property ORDER BY min(epoch_ms)) AS to_ms,
       property_value, count(*) AS reports
FROM runs GROUP BY itemid, property, property_value, run
"""

PRODUCT_NEIGHBOURS = """
WITH touched AS (
    SELECT user_id, product_id, count(*) OVER (PARTITION BY product_id) AS users
    FROM interactions_export WHERE user_id IS NOT NULL GROUP BY user_id, product_id
),
scored AS (
    SELECT a.product_id, b.product_id AS neighbour_id, count(*) AS shared_users,
           count(*) / (a.users + b.users - count(*)) AS similarity
    FROM touched a JOIN touched b ON a.user_id = b.user_id AND a.product_id <> b.product_id
    GROUP BY a.product_id, b.product_id, a.users, b.users
)
SELECT product_id, (row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, neighbour_id))::INT AS rank,
       neighbour_id, shared_users, similarity
FROM scored QUALIFY rank <= 10
"""

NEIGHBOUR_RECOMMENDATIONS = f"""
WITH history AS (SELECT DISTINCT user_id, product_id FROM interactions_export WHERE user_id IS NOT NULL),
scores AS (
    SELECT user_id, neighbour_id AS product_id, sum(round(similarity * 1e9)) / 1e9 AS score
    FROM history JOIN ({PRODUCT_NEIGHBOURS}) USING (product_id) GROUP BY user_id, neighbour_id
)
SELECT user_id, rank, product_id, score
FROM ({best("FROM scores ANTI JOIN history USING (user_id, product_id)", "user_id", "score DESC, product_id")})
"""

BOUGHT_TOGETHER = """
WITH bought AS (
    SELECT transactionid, itemid, count(*) OVER (PARTITION BY itemid) AS baskets
    FROM clickstream WHERE event = 'transaction' AND transactionid IS NOT NULL GROUP BY transactionid, itemid
)
SELECT a.itemid AS item_a, b.itemid AS item_b, count(*) AS baskets, a.baskets AS baskets_a, b.baskets AS baskets_b,
       count(*) * (SELECT count(DISTINCT transactionid) FROM bought) / (a.baskets * b.baskets) AS lift
FROM bought a JOIN bought b ON a.transactionid = b.transactionid AND a.itemid < b.itemid
GROUP BY a.itemid, b.itemid, a.baskets, b.baskets HAVING count(*) >= 2
"""

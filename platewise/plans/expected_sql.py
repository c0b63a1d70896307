"""DuckDB statements of what the warehouse jobs return, written independently of the Spark code.

The tests run them over the same source tables (registered as views under their names) and
compare the rows with the Spark jobs. ``WAREHOUSE`` is a chain of common table expressions
that builds the detail layer; each statement below adds its own final SELECT.
"""

from __future__ import annotations

# Common table expressions for the detail layer, in DuckDB's dialect.
WAREHOUSE = r"""
WITH
uv AS (
  SELECT object_id, update_ts, CASE WHEN json_valid(object_value) THEN object_value::JSON END AS j FROM user_docs
),
users_v AS (
  SELECT object_id, update_ts,
    CASE WHEN json_type(j, '$._id') = 'VARCHAR' THEN j->>'$._id' END AS user_id,
    CASE WHEN json_type(j, '$.name') = 'VARCHAR' THEN j->>'$.name' END AS user_name,
    CASE WHEN json_type(j, '$.login') = 'VARCHAR' THEN j->>'$.login' END AS user_login
  FROM uv
),
dm_users AS (
  SELECT user_id, user_name, user_login FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY update_ts, object_id, user_name, user_login) AS rn
    FROM users_v WHERE user_id IS NOT NULL AND user_name IS NOT NULL
  ) WHERE rn = 1
),
rv AS (
  SELECT object_id, update_ts, CASE WHEN json_valid(object_value) THEN object_value::JSON END AS j FROM restaurant_docs
),
rest_v AS (
  SELECT object_id, update_ts,
    CASE WHEN json_type(j, '$._id') = 'VARCHAR' THEN j->>'$._id' END AS restaurant_id,
    CASE WHEN json_type(j, '$.name') = 'VARCHAR' THEN j->>'$.name' END AS restaurant_name,
    CASE WHEN json_type(j, '$.update_ts') = 'VARCHAR'
          AND regexp_full_match(j->>'$.update_ts', '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN try_strptime(j->>'$.update_ts', '%Y-%m-%d %H:%M:%S') END AS doc_ts,
    CASE WHEN json_type(j, '$.menu') = 'ARRAY'
         THEN json_transform(j->'$.menu', '[{"_id":"VARCHAR","name":"VARCHAR","price":"DECIMAL(19,5)"}]') END AS menu
  FROM rv
),
rest_usable AS (
  SELECT * FROM rest_v WHERE restaurant_id IS NOT NULL AND restaurant_name IS NOT NULL AND doc_ts IS NOT NULL
),
dm_restaurants AS (
  SELECT restaurant_id, restaurant_name, doc_ts AS active_from, TIMESTAMP '2099-12-31 00:00:00' AS active_to FROM (
    SELECT *, row_number() OVER (PARTITION BY restaurant_id ORDER BY update_ts, object_id, restaurant_name, doc_ts) AS rn
    FROM rest_usable
  ) WHERE rn = 1
),
menu_items AS (
  SELECT restaurant_id AS restaurant_key, update_ts, doc_ts, item._id AS product_id, item.name AS product_name,
         item.price AS product_price, pos AS position
  FROM (SELECT restaurant_id, update_ts, doc_ts, unnest(menu) AS item, generate_subscripts(menu, 1) AS pos
        FROM rest_usable WHERE menu IS NOT NULL)
  WHERE item._id IS NOT NULL
),
dm_products AS (
  SELECT product_id, product_name, product_price, restaurant_key, doc_ts AS active_from,
         TIMESTAMP '2099-12-31 00:00:00' AS active_to FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY update_ts, restaurant_key, position) AS rn FROM menu_items
  ) WHERE rn = 1 AND product_price >= 0
),
ov AS (
  SELECT object_id, update_ts, CASE WHEN json_valid(object_value) THEN object_value::JSON END AS j FROM order_docs
),
order_v AS (
  SELECT object_id, update_ts,
    CASE WHEN json_type(j, '$._id') = 'VARCHAR' THEN j->>'$._id' END AS order_key,
    CASE WHEN json_type(j, '$.final_status') = 'VARCHAR' THEN j->>'$.final_status' END AS order_status,
    CASE WHEN json_type(j, '$.date') = 'VARCHAR'
          AND regexp_full_match(j->>'$.date', '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN try_strptime(j->>'$.date', '%Y-%m-%d %H:%M:%S') END AS order_ts,
    CASE WHEN json_type(j, '$.user.id') = 'VARCHAR' THEN j->>'$.user.id' END AS user_key,
    CASE WHEN json_type(j, '$.restaurant.id') = 'VARCHAR' THEN j->>'$.restaurant.id' END AS restaurant_key,
    CASE WHEN json_type(j, '$.cost') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN (j->>'$.cost')::DECIMAL(19,5) END AS cost
  FROM ov
),
latest_orders AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_key ORDER BY update_ts DESC, object_id DESC) AS rn
    FROM order_v
    WHERE order_key IS NOT NULL AND order_status IS NOT NULL AND order_ts IS NOT NULL AND restaurant_key IS NOT NULL
  ) WHERE rn = 1
),
dm_timestamps AS (
  SELECT ts, year(ts)::INT AS year, month(ts)::INT AS month, day(ts)::INT AS day,
         strftime(ts, '%H:%M:%S') AS time, ts::DATE AS date
  FROM (SELECT DISTINCT order_ts AS ts FROM order_v WHERE order_ts IS NOT NULL)
  WHERE year(ts) >= 2020 AND year(ts) < 2500
),
dm_orders AS (
  SELECT o.order_key, o.order_status, o.user_key, o.restaurant_key, o.order_ts
  FROM latest_orders o
  JOIN dm_users u ON o.user_key = u.user_id
  JOIN dm_restaurants r ON o.restaurant_key = r.restaurant_id
  JOIN dm_timestamps t ON o.order_ts = t.ts
),
dm_couriers AS (
  SELECT courier_id AS courier_key, name AS courier_name FROM (
    SELECT *, row_number() OVER (PARTITION BY courier_id ORDER BY fetched_at, name) AS rn FROM courier_feed
  ) WHERE rn = 1
),
staged_deliveries AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY delivery_id ORDER BY fetched_at DESC) AS rn FROM delivery_feed
  ) WHERE rn = 1
),
conformed AS (
  SELECT delivery_id AS delivery_key, order_id AS order_key, courier_id AS courier_key,
    CASE WHEN regexp_full_match(order_ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN try_cast(order_ts AS TIMESTAMP) END AS order_ts,
    CASE WHEN regexp_full_match(delivery_ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN try_cast(delivery_ts AS TIMESTAMP) END AS delivery_ts,
    address, rate, sum::DECIMAL(14,2) AS delivery_sum, tip_sum::DECIMAL(14,2) AS tip_sum
  FROM staged_deliveries
),
valid_deliveries AS (
  SELECT * FROM conformed
  WHERE order_key IN (SELECT order_key FROM dm_orders)
    AND courier_key IN (SELECT courier_id FROM courier_feed)
    AND address IS NOT NULL AND rate IS NOT NULL AND tip_sum IS NOT NULL
    AND order_ts IS NOT NULL AND delivery_ts IS NOT NULL
),
dm_deliveries AS (
  SELECT * FROM valid_deliveries
  WHERE order_key NOT IN (SELECT order_key FROM valid_deliveries GROUP BY order_key HAVING count(*) >= 2)
),
delivery_facts AS (
  SELECT d.order_key, d.delivery_key, d.order_ts, d.delivery_ts, d.delivery_sum::DECIMAL(19,5) AS delivery_price,
         d.courier_key, c.courier_name, d.rate, d.tip_sum::DECIMAL(19,5) AS tip_sum
  FROM dm_deliveries d JOIN dm_couriers c USING (courier_key)
  WHERE d.delivery_sum >= 0
),
events AS (
  SELECT id AS event_id, event_ts, j,
    CASE WHEN json_type(j, '$.order_id') = 'VARCHAR' THEN j->>'$.order_id' END AS order_id,
    CASE WHEN json_type(j, '$.user_id') IN ('UBIGINT', 'BIGINT') THEN (j->>'$.user_id')::BIGINT END AS user_id,
    CASE WHEN json_type(j, '$.order_date') = 'VARCHAR'
          AND regexp_full_match(j->>'$.order_date', '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN try_strptime(j->>'$.order_date', '%Y-%m-%d %H:%M:%S') END AS order_date,
    CASE WHEN json_type(j, '$.product_payments') = 'ARRAY'
         THEN json_transform(j->'$.product_payments',
           '[{"product_id":"VARCHAR","product_name":"VARCHAR","price":"DECIMAL(19,5)","quantity":"INTEGER",
              "product_cost":"DECIMAL(19,5)","bonus_payment":"DECIMAL(19,5)","bonus_grant":"DECIMAL(19,5)"}]') END AS payments
  FROM (
    SELECT id, event_ts, CASE WHEN json_valid(event_value) THEN event_value::JSON END AS j FROM (
      SELECT *, row_number() OVER (PARTITION BY id ORDER BY event_ts, event_value) AS rn
      FROM bonus_outbox WHERE event_type = 'bonus_transaction'
    ) WHERE rn = 1
  )
),
parsed_events AS (
  SELECT * FROM events WHERE order_id IS NOT NULL AND payments IS NOT NULL
),
event_lines AS (
  SELECT event_id, order_id, user_id, order_date, pos AS position, line.product_id AS product_id,
         line.quantity AS quantity, line.price AS price, line.product_cost AS product_cost,
         line.bonus_payment AS bonus_payment, line.bonus_grant AS bonus_grant
  FROM (SELECT event_id, order_id, user_id, order_date, unnest(payments) AS line, generate_subscripts(payments, 1) AS pos
        FROM parsed_events)
),
last_lines AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id, product_id ORDER BY position DESC) AS rn FROM event_lines
  ) WHERE rn = 1
),
accepted_events AS (
  SELECT event_id FROM parsed_events
  WHERE order_id IN (SELECT order_key FROM dm_orders)
    AND event_id NOT IN (
      SELECT event_id FROM event_lines
      WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM dm_products))
),
sales_facts AS (
  SELECT order_key, product_key, event_id, count, price, total_sum, bonus_payment, bonus_grant FROM (
    SELECT order_id AS order_key, product_id AS product_key, event_id, quantity AS count, price,
           product_cost AS total_sum, bonus_payment, bonus_grant,
           row_number() OVER (PARTITION BY order_id, product_id ORDER BY event_id DESC) AS rn
    FROM last_lines WHERE event_id IN (SELECT event_id FROM accepted_events)
  ) WHERE rn = 1 AND count >= 0 AND price >= 0 AND total_sum >= 0 AND bonus_payment >= 0 AND bonus_grant >= 0
),
closed_order_sales AS (
  SELECT o.order_key, o.restaurant_key, o.order_ts,
         sum(f.total_sum) AS t, sum(f.bonus_payment) AS p, sum(f.bonus_grant) AS g
  FROM sales_facts f JOIN dm_orders o USING (order_key)
  WHERE o.order_status = 'CLOSED'
  GROUP BY ALL
),
ledger_base AS (
  SELECT courier_key, courier_name, year(order_ts)::INT AS settlement_year, month(order_ts)::INT AS settlement_month,
         count(*) AS n, sum(delivery_price) AS total, sum(rate)::BIGINT AS s, sum(tip_sum) AS tips
  FROM delivery_facts GROUP BY ALL
),
ledger_tiers AS (
  SELECT *,
    CASE WHEN s * 10 >= n * 49 THEN 0.10 WHEN s * 10 >= n * 45 THEN 0.08 WHEN s * 10 >= n * 40 THEN 0.07 ELSE 0.05 END AS share,
    CASE WHEN s * 10 >= n * 49 THEN 200 WHEN s * 10 >= n * 45 THEN 175 WHEN s * 10 >= n * 40 THEN 150 ELSE 100 END AS minimum,
    ((200 * s + n) // (2 * n))::DECIMAL(20,0) / 100 AS rate_avg
  FROM ledger_base
)
"""

COURIER_LEDGER = WAREHOUSE + r"""
SELECT courier_key, courier_name, settlement_year, settlement_month, n AS orders_count,
  round(total, 2)::DECIMAL(14,2) AS orders_total_sum,
  rate_avg::DECIMAL(4,2) AS rate_avg,
  round(total * 0.25, 2)::DECIMAL(14,2) AS order_processing_fee,
  round(greatest(total * share, minimum), 2)::DECIMAL(14,2) AS courier_order_sum,
  round(tips, 2)::DECIMAL(14,2) AS courier_tips_sum,
  round(greatest(total * share, minimum) + tips * 0.95, 2)::DECIMAL(14,2) AS courier_reward_sum
FROM ledger_tiers
"""

SETTLEMENT_REPORT = WAREHOUSE + r"""
SELECT s.restaurant_key, r.restaurant_name, s.order_ts::DATE AS settlement_date, count(*) AS orders_count,
  round(sum(t), 2)::DECIMAL(14,2) AS orders_total_sum,
  round(sum(p), 2)::DECIMAL(14,2) AS orders_bonus_payment_sum,
  round(sum(g), 2)::DECIMAL(14,2) AS orders_bonus_granted_sum,
  round(sum(t) * 0.25, 2)::DECIMAL(14,2) AS order_processing_fee,
  round(sum(t) - sum(t) * 0.25 - sum(p), 2)::DECIMAL(14,2) AS restaurant_reward_sum
FROM closed_order_sales s LEFT JOIN dm_restaurants r ON s.restaurant_key = r.restaurant_id
GROUP BY s.restaurant_key, r.restaurant_name, s.order_ts::DATE
"""

_LEDGER_COLUMNS = r"""
  n AS orders_count,
  round(total, 2)::DECIMAL(14,2) AS orders_total_sum,
  rate_avg::DECIMAL(4,2) AS rate_avg,
  round(total * 0.25, 2)::DECIMAL(14,2) AS order_processing_fee,
  round(greatest(total * share, minimum), 2)::DECIMAL(14,2) AS courier_order_sum,
  round(tips, 2)::DECIMAL(14,2) AS courier_tips_sum,
  round(greatest(total * share, minimum) + tips * 0.95, 2)::DECIMAL(14,2) AS courier_reward_sum
"""

_SETTLEMENT_COLUMNS = r"""
  count(*) AS orders_count,
  round(sum(t), 2)::DECIMAL(14,2) AS orders_total_sum,
  round(sum(p), 2)::DECIMAL(14,2) AS orders_bonus_payment_sum,
  round(sum(g), 2)::DECIMAL(14,2) AS orders_bonus_granted_sum,
  round(sum(t) * 0.25, 2)::DECIMAL(14,2) AS order_processing_fee,
  round(sum(t) - sum(t) * 0.25 - sum(p), 2)::DECIMAL(14,2) AS restaurant_reward_sum
"""

DM_USERS = WAREHOUSE + "SELECT row_number() OVER (ORDER BY user_id) AS id, * FROM dm_users"
DM_RESTAURANTS = WAREHOUSE + "SELECT row_number() OVER (ORDER BY restaurant_id) AS id, * FROM dm_restaurants"
DM_PRODUCTS = WAREHOUSE + "SELECT row_number() OVER (ORDER BY product_id) AS id, * FROM dm_products"
DM_TIMESTAMPS = WAREHOUSE + "SELECT row_number() OVER (ORDER BY ts) AS id, * FROM dm_timestamps"
DM_ORDERS = WAREHOUSE + "SELECT row_number() OVER (ORDER BY order_key) AS id, * FROM dm_orders"
DM_COURIERS = WAREHOUSE + "SELECT row_number() OVER (ORDER BY courier_key) AS id, * FROM dm_couriers"
DM_DELIVERIES = WAREHOUSE + r"""
SELECT row_number() OVER (ORDER BY delivery_key) AS id, delivery_key, order_key, courier_key, delivery_sum,
       order_ts, delivery_ts, address, rate, tip_sum
FROM dm_deliveries
"""

FCT_PRODUCT_SALES = WAREHOUSE + "SELECT * FROM sales_facts"

PENDING_SALES_EVENTS = WAREHOUSE + r"""
, unknown AS (
  SELECT event_id, count(DISTINCT product_id) AS unknown_products, count(*) AS unknown_lines
  FROM event_lines WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM dm_products)
  GROUP BY event_id
)
SELECT * FROM (
  SELECT e.event_id,
    CASE WHEN e.order_id IS NOT NULL AND e.payments IS NOT NULL THEN e.order_id END AS order_id,
    CASE WHEN e.order_id IS NULL OR e.payments IS NULL THEN 'unparsable'
         WHEN e.order_id NOT IN (SELECT order_key FROM dm_orders) THEN 'unknown_order'
         WHEN coalesce(u.unknown_lines, 0) > 0 THEN 'unknown_product' END AS reason,
    CASE WHEN e.order_id IS NOT NULL AND e.payments IS NOT NULL THEN coalesce(u.unknown_products, 0) ELSE 0 END::INT AS unknown_products
  FROM events e LEFT JOIN unknown u USING (event_id)
) WHERE reason IS NOT NULL
"""

FCT_DELIVERIES_BACKFILL = WAREHOUSE + "SELECT * FROM delivery_facts"
FCT_DELIVERIES_WINDOW = WAREHOUSE + r"""
SELECT * FROM delivery_facts WHERE order_ts BETWEEN TIMESTAMP '2026-03-01 00:00:00' AND TIMESTAMP '2026-03-02 00:00:00'
"""
FCT_DELIVERIES_CATCHUP = WAREHOUSE + r"""
, loaded AS (
  SELECT * FROM delivery_facts WHERE order_ts BETWEEN TIMESTAMP '2026-03-01 00:00:00' AND TIMESTAMP '2026-03-02 00:00:00'
)
SELECT * FROM loaded
UNION ALL
SELECT * FROM delivery_facts
WHERE order_ts BETWEEN (SELECT max(order_ts) FROM loaded) AND TIMESTAMP '2026-03-15 00:00:00'
  AND delivery_key NOT IN (SELECT delivery_key FROM loaded)
"""
LATEST_ORDER_TS = WAREHOUSE + "SELECT max(order_ts) AS latest_order_ts FROM delivery_facts"

RESTAURANT_MONTHLY_SETTLEMENT = WAREHOUSE + r"""
SELECT s.restaurant_key, r.restaurant_name, year(s.order_ts)::INT AS settlement_year, month(s.order_ts)::INT AS settlement_month,
""" + _SETTLEMENT_COLUMNS + r"""
FROM closed_order_sales s LEFT JOIN dm_restaurants r ON s.restaurant_key = r.restaurant_id
GROUP BY ALL
"""

COURIER_LEDGER_BY_ORDER_TS = WAREHOUSE + r"""
, base AS (
  SELECT courier_key, courier_name, order_ts, year(order_ts)::INT AS settlement_year, month(order_ts)::INT AS settlement_month,
         count(*) AS n, sum(delivery_price) AS total, sum(rate)::BIGINT AS s, sum(tip_sum) AS tips
  FROM delivery_facts GROUP BY ALL
), tiered AS (
  SELECT *,
    CASE WHEN s * 10 >= n * 49 THEN 0.10 WHEN s * 10 >= n * 45 THEN 0.08 WHEN s * 10 >= n * 40 THEN 0.07 ELSE 0.05 END AS share,
    CASE WHEN s * 10 >= n * 49 THEN 200 WHEN s * 10 >= n * 45 THEN 175 WHEN s * 10 >= n * 40 THEN 150 ELSE 100 END AS minimum,
    ((200 * s + n) // (2 * n))::DECIMAL(20,0) / 100 AS rate_avg
  FROM base
)
SELECT courier_key, courier_name, order_ts, settlement_year, settlement_month,
""" + _LEDGER_COLUMNS + "FROM tiered"

COURIER_LEDGER_PER_ORDER = WAREHOUSE + r"""
, per_order AS (
  SELECT l.courier_key, l.settlement_year, l.settlement_month, sum(greatest(f.delivery_price * l.share, l.minimum)) AS order_sum
  FROM delivery_facts f JOIN ledger_tiers l
    ON f.courier_key = l.courier_key AND year(f.order_ts) = l.settlement_year AND month(f.order_ts) = l.settlement_month
  GROUP BY ALL
)
SELECT l.courier_key, l.courier_name, l.settlement_year, l.settlement_month, n AS orders_count,
  round(total, 2)::DECIMAL(14,2) AS orders_total_sum,
  rate_avg::DECIMAL(4,2) AS rate_avg,
  round(total * 0.25, 2)::DECIMAL(14,2) AS order_processing_fee,
  round(order_sum, 2)::DECIMAL(14,2) AS courier_order_sum,
  round(tips, 2)::DECIMAL(14,2) AS courier_tips_sum,
  round(order_sum + tips * 0.95, 2)::DECIMAL(14,2) AS courier_reward_sum
FROM ledger_tiers l JOIN per_order p USING (courier_key, settlement_year, settlement_month)
"""

COURIER_MONTHLY_TIERS = WAREHOUSE + r"""
SELECT settlement_year, settlement_month,
  CASE WHEN s * 10 >= n * 49 THEN 'from_4_9' WHEN s * 10 >= n * 45 THEN 'from_4_5' WHEN s * 10 >= n * 40 THEN 'from_4' ELSE 'below_4' END AS tier,
  count(*) AS couriers,
  count(*) FILTER (WHERE total * share < minimum) AS at_minimum,
  sum(round(greatest(total * share, minimum) + tips * 0.95, 2))::DECIMAL(24,2) AS payout
FROM ledger_tiers GROUP BY ALL
"""

TOP_PRODUCTS_BY_RESTAURANT_MONTH = WAREHOUSE + r"""
, totals AS (
  SELECT o.restaurant_key, year(o.order_ts)::INT AS settlement_year, month(o.order_ts)::INT AS settlement_month,
         f.product_key, sum(f.count)::BIGINT AS quantity, sum(f.total_sum) AS revenue
  FROM sales_facts f JOIN dm_orders o USING (order_key) WHERE o.order_status = 'CLOSED' GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY restaurant_key, settlement_year, settlement_month
                               ORDER BY quantity DESC, revenue DESC, product_key) AS place FROM totals
)
SELECT ranked.restaurant_key, settlement_year, settlement_month, place::INT AS place, product_key, p.product_name, quantity,
       revenue::DECIMAL(19,5) AS revenue
FROM ranked LEFT JOIN dm_products p ON ranked.product_key = p.product_id WHERE place <= 3
"""

ORDER_STATUS_DAILY = WAREHOUSE + r"""
, latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_key ORDER BY update_ts DESC, object_id DESC) AS rn FROM order_v
    WHERE order_key IS NOT NULL AND order_status IS NOT NULL AND order_ts IS NOT NULL AND restaurant_key IS NOT NULL
      AND cost IS NOT NULL
  ) WHERE rn = 1
)
SELECT restaurant_key, order_ts::DATE AS order_date, order_status, count(*) AS orders, sum(cost)::DECIMAL(19,5) AS amount
FROM latest GROUP BY ALL
"""

HEAVY_HITTER_RESTAURANTS = WAREHOUSE + r"""
, counts AS (SELECT restaurant_id, count(*) AS n FROM staged_deliveries GROUP BY restaurant_id)
SELECT restaurant_id, n::DOUBLE AS deliveries, n / (SELECT sum(n) FROM counts) AS share
FROM counts WHERE n >= 0.01 * (SELECT sum(n) FROM counts)
"""

LATE_DELIVERY_ARRIVALS = WAREHOUSE + r"""
, first_pull AS (
  SELECT delivery_id, fetched_at AS first_fetched_at,
    CASE WHEN regexp_full_match(order_ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN try_cast(order_ts AS TIMESTAMP) END AS order_ts
  FROM (SELECT *, row_number() OVER (PARTITION BY delivery_id ORDER BY fetched_at) AS rn FROM delivery_feed) WHERE rn = 1
)
SELECT delivery_id, order_ts, first_fetched_at,
  ((epoch_us(first_fetched_at) - epoch_us(order_ts)) // 3600000000)::BIGINT AS lag_hours
FROM first_pull WHERE first_fetched_at >= (order_ts::DATE + 1)::TIMESTAMP
"""

BONUS_FLOW_BY_USER_MONTH = WAREHOUSE + r"""
, ok AS (SELECT * FROM parsed_events WHERE user_id IS NOT NULL AND order_date IS NOT NULL),
per_event AS (
  SELECT event_id, sum(bonus_payment) AS paid, sum(bonus_grant) AS granted FROM last_lines
  WHERE event_id IN (SELECT event_id FROM ok) GROUP BY event_id
)
SELECT e.user_id, u.order_user_id, year(e.order_date)::INT AS year, month(e.order_date)::INT AS month,
  count(DISTINCT e.event_id) AS events,
  coalesce(sum(p.paid), 0)::DECIMAL(19,5) AS bonus_paid, coalesce(sum(p.granted), 0)::DECIMAL(19,5) AS bonus_granted
FROM ok e LEFT JOIN per_event p USING (event_id) LEFT JOIN bonus_users u ON e.user_id = u.id
GROUP BY ALL
"""

BONUS_RANK_REVIEW = WAREHOUSE + r"""
, paid AS (
  SELECT e.user_id, sum(f.total_sum - f.bonus_payment) AS paid
  FROM sales_facts f JOIN dm_orders o USING (order_key) JOIN parsed_events e USING (event_id)
  WHERE o.order_status = 'CLOSED' GROUP BY e.user_id
),
changes AS (
  SELECT id, (j->>'$.user_id')::BIGINT AS user_id, (j->>'$.rank_id')::BIGINT AS rank_id
  FROM (SELECT id, event_value::JSON AS j FROM bonus_outbox WHERE event_type = 'user_rank_change' AND json_valid(event_value))
  WHERE json_type(j, '$.user_id') IN ('UBIGINT', 'BIGINT') AND json_type(j, '$.rank_id') IN ('UBIGINT', 'BIGINT')
),
held AS (SELECT user_id, arg_max(rank_id, id) AS rank_id FROM changes GROUP BY user_id)
SELECT u.id AS user_id, u.order_user_id, coalesce(p.paid, 0)::DECIMAL(24,5) AS paid_sum,
  (SELECT r.name FROM bonus_ranks r WHERE r.min_payment_threshold <= coalesce(p.paid, 0)
   ORDER BY r.min_payment_threshold DESC, r.id DESC LIMIT 1) AS earned_rank,
  (SELECT r.name FROM bonus_ranks r WHERE r.id = h.rank_id) AS held_rank
FROM bonus_users u LEFT JOIN paid p ON p.user_id = u.id LEFT JOIN held h ON h.user_id = u.id
"""

DELIVERIES_SLICE = WAREHOUSE + r"""
, busiest AS (
  SELECT restaurant_id FROM staged_deliveries GROUP BY restaurant_id
  ORDER BY count(DISTINCT delivery_id) DESC, restaurant_id LIMIT 1
), sliced AS (
  SELECT delivery_id, order_id, courier_id,
    CASE WHEN regexp_full_match(delivery_ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN try_cast(delivery_ts AS TIMESTAMP) END AS delivery_ts,
    sum
  FROM staged_deliveries WHERE restaurant_id = (SELECT restaurant_id FROM busiest)
)
SELECT * FROM sliced WHERE delivery_ts >= TIMESTAMP '2026-02-01 00:00:00' AND delivery_ts < TIMESTAMP '2026-03-01 00:00:00'
"""

COURIER_RENAMES = r"""
SELECT courier_id, arg_min(name, fetched_at) AS first_name, arg_max(name, fetched_at) AS latest_name,
       count(DISTINCT name) AS names
FROM courier_feed GROUP BY courier_id HAVING count(DISTINCT name) >= 2
"""

COURIER_PAGE = r"""
WITH latest AS (
  SELECT courier_id, name FROM (
    SELECT *, row_number() OVER (PARTITION BY courier_id ORDER BY fetched_at DESC) AS rn FROM courier_feed
  ) WHERE rn = 1
), ranked AS (
  SELECT row_number() OVER (ORDER BY name, courier_id) AS position, courier_id, name FROM latest
)
SELECT * FROM ranked WHERE position > 2 AND position <= 12
"""

RANKS_KEYSET_BATCH = "SELECT * FROM bonus_ranks WHERE id > 1 ORDER BY id LIMIT 2"

OUTBOX_TAIL = r"""
SELECT id, event_ts, event_value FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY event_ts, event_value) AS rn
  FROM bonus_outbox WHERE id > 0 AND event_type = 'bonus_transaction'
) WHERE rn = 1
"""

DOCUMENT_INCREMENT = r"""
SELECT DISTINCT object_id, update_ts, object_value FROM order_docs
WHERE (update_ts, object_id) > (TIMESTAMP '2026-03-01 12:00:00', '')
ORDER BY update_ts, object_id LIMIT 10000
"""

ORDER_ITEM_LINES = r"""
WITH v AS (
  SELECT object_id, update_ts, CASE WHEN json_valid(object_value) THEN object_value::JSON END AS j FROM order_docs
), typed AS (
  SELECT object_id, update_ts,
    CASE WHEN json_type(j, '$._id') = 'VARCHAR' THEN j->>'$._id' END AS order_key,
    CASE WHEN json_type(j, '$.order_items') = 'ARRAY'
         THEN json_transform(j->'$.order_items', '[{"id":"VARCHAR","name":"VARCHAR","price":"DECIMAL(19,5)","quantity":"INTEGER"}]') END AS items
  FROM v
), latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_key ORDER BY update_ts DESC, object_id DESC) AS rn
    FROM typed WHERE order_key IS NOT NULL AND items IS NOT NULL
  ) WHERE rn = 1
)
SELECT order_key, pos::INT AS position, item.id AS product_id, item.name AS name, item.price AS price, item.quantity AS quantity
FROM (SELECT order_key, unnest(items) AS item, generate_subscripts(items, 1) AS pos FROM latest)
"""

DELIVERY_ROW_CHECKS = WAREHOUSE + r"""
, per_order AS (SELECT order_id, count(DISTINCT delivery_id) AS n FROM staged_deliveries GROUP BY order_id),
checked AS (
  SELECT c.delivery_key AS delivery_id, list_sort(list_filter([
      CASE WHEN c.address IS NULL THEN 'null_address' END,
      CASE WHEN c.rate IS NULL THEN 'null_rate' END,
      CASE WHEN c.tip_sum IS NULL THEN 'null_tip_sum' END,
      CASE WHEN s.sum < 0 THEN 'negative_sum' END,
      CASE WHEN c.order_ts IS NULL OR c.delivery_ts IS NULL THEN 'bad_time' END,
      CASE WHEN c.order_key IS NULL OR c.order_key NOT IN (SELECT order_key FROM dm_orders) THEN 'unknown_order' END,
      CASE WHEN c.courier_key IS NULL OR c.courier_key NOT IN (SELECT courier_id FROM courier_feed) THEN 'unknown_courier' END,
      CASE WHEN coalesce(p.n, 0) >= 2 THEN 'duplicate_order' END
    ], lambda x: x IS NOT NULL)) AS failed
  FROM conformed c JOIN staged_deliveries s ON c.delivery_key = s.delivery_id
  LEFT JOIN per_order p ON c.order_key = p.order_id
)
SELECT * FROM checked WHERE len(failed) > 0
"""

OUTBOX_EVENT_CHECKS = WAREHOUSE + r"""
, lines AS (
  SELECT event_id, product_id, quantity, price, product_cost, bonus_payment, bonus_grant FROM event_lines
), flags AS (
  SELECT event_id,
    max(CASE WHEN quantity IS NULL OR quantity < 0 OR price IS NULL OR price < 0 OR product_cost IS NULL OR product_cost < 0
              OR bonus_payment IS NULL OR bonus_payment < 0 OR bonus_grant IS NULL OR bonus_grant < 0 THEN 1 ELSE 0 END) AS bad
  FROM lines GROUP BY event_id
), reps AS (
  SELECT DISTINCT event_id FROM lines GROUP BY event_id, product_id HAVING count(*) >= 2
), checked AS (
  SELECT e.event_id, list_sort(list_filter(
    CASE WHEN e.order_id IS NULL OR e.order_date IS NULL OR e.payments IS NULL THEN ['unparsable']
    ELSE [
      CASE WHEN e.user_id IS NULL THEN 'null_user' END,
      CASE WHEN e.user_id IS NOT NULL AND e.user_id NOT IN (SELECT id FROM bonus_users) THEN 'unknown_user' END,
      CASE WHEN e.event_id IN (SELECT event_id FROM reps) THEN 'repeated_product' END,
      CASE WHEN coalesce(f.bad, 0) = 1 THEN 'bad_measure' END
    ] END, lambda x: x IS NOT NULL)) AS failed
  FROM events e LEFT JOIN flags f USING (event_id)
)
SELECT * FROM checked WHERE len(failed) > 0
"""

DUPLICATE_KEY_REPORT = WAREHOUSE + r"""
SELECT 'delivery_per_order' AS rule, order_id AS key_value, count(DISTINCT delivery_id) AS occurrences
FROM staged_deliveries GROUP BY order_id HAVING count(DISTINCT delivery_id) >= 2
UNION ALL
SELECT 'account_per_user', order_user_id, count(*) FROM bonus_users GROUP BY order_user_id HAVING count(*) >= 2
UNION ALL
SELECT 'outbox_id', id::VARCHAR, count(*) FROM bonus_outbox GROUP BY id HAVING count(*) >= 2
"""

ORPHAN_REPORT = WAREHOUSE + r"""
, refs AS (
  SELECT 'order_user' AS rule, order_key AS child_key, user_key AS parent_key FROM latest_orders
  UNION ALL SELECT 'order_restaurant', order_key, restaurant_key FROM latest_orders
  UNION ALL SELECT 'delivery_order', delivery_id, order_id FROM staged_deliveries
  UNION ALL SELECT 'delivery_courier', delivery_id, courier_id FROM staged_deliveries
  UNION ALL SELECT 'sale_order', event_id::VARCHAR, order_id FROM events
  UNION ALL SELECT 'sale_product', event_id::VARCHAR, product_id FROM event_lines
  UNION ALL SELECT 'account_user', id::VARCHAR, order_user_id FROM bonus_users
), parents AS (
  SELECT 'order_user' AS rule, user_id AS key FROM dm_users
  UNION ALL SELECT 'order_restaurant', restaurant_id FROM dm_restaurants
  UNION ALL SELECT 'delivery_order', order_key FROM dm_orders
  UNION ALL SELECT 'delivery_courier', courier_id FROM courier_feed
  UNION ALL SELECT 'sale_order', order_key FROM dm_orders
  UNION ALL SELECT 'sale_product', product_id FROM dm_products
  UNION ALL SELECT 'account_user', user_id FROM dm_users
)
SELECT DISTINCT r.rule, r.child_key, r.parent_key FROM refs r
WHERE r.parent_key IS NULL OR NOT EXISTS (SELECT 1 FROM parents p WHERE p.rule = r.rule AND p.key = r.parent_key)
"""

SETTLEMENT_DELIVERY_RECONCILIATION = WAREHOUSE + r"""
, counts AS (SELECT order_id AS order_key, count(DISTINCT delivery_id) AS n FROM staged_deliveries GROUP BY order_id),
joined AS (
  SELECT coalesce(o.order_key, c.order_key) AS order_key, o.order_status, c.n, o.order_key IS NOT NULL AS known
  FROM dm_orders o FULL OUTER JOIN counts c ON o.order_key = c.order_key
)
SELECT order_key, 'no_delivery' AS issue, order_status, 0::BIGINT AS delivery_count FROM joined WHERE known AND order_status = 'CLOSED' AND n IS NULL
UNION ALL SELECT order_key, 'unknown_order', order_status, n FROM joined WHERE NOT known AND n IS NOT NULL
UNION ALL SELECT order_key, 'not_closed', order_status, n FROM joined WHERE known AND n IS NOT NULL AND order_status <> 'CLOSED'
UNION ALL SELECT order_key, 'many_deliveries', order_status, n FROM joined WHERE n >= 2
"""

ORDER_COST_RECONCILIATION = WAREHOUSE + r"""
, costs AS (
  SELECT order_key, cost FROM (
    SELECT *, row_number() OVER (PARTITION BY order_key ORDER BY update_ts DESC, object_id DESC) AS rn FROM order_v
    WHERE order_key IS NOT NULL AND order_status IS NOT NULL AND order_ts IS NOT NULL AND restaurant_key IS NOT NULL
  ) WHERE rn = 1
), sales AS (SELECT order_key, sum(total_sum) AS sales_total FROM sales_facts GROUP BY order_key)
SELECT o.order_key, o.restaurant_key, c.cost::DECIMAL(19,5) AS order_cost, s.sales_total::DECIMAL(19,5) AS sales_total,
       (s.sales_total - c.cost)::DECIMAL(19,5) AS difference
FROM dm_orders o JOIN sales s USING (order_key) LEFT JOIN costs c USING (order_key)
WHERE o.order_status = 'CLOSED' AND c.cost IS DISTINCT FROM s.sales_total
"""

ORDERS_RESOLVED_PREFIX = WAREHOUSE + r"""
, staged AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY update_ts DESC) AS rn FROM order_docs) WHERE rn = 1
), typed AS (
  SELECT s.object_id, s.update_ts, v.order_key, v.order_status, v.order_ts, v.user_key, v.restaurant_key
  FROM staged s JOIN order_v v ON s.object_id = v.object_id AND s.update_ts = v.update_ts
), resolved AS (
  SELECT DISTINCT *, (order_key IS NOT NULL AND order_status IS NOT NULL AND order_ts IS NOT NULL AND restaurant_key IS NOT NULL
     AND user_key IN (SELECT user_id FROM dm_users) AND restaurant_key IN (SELECT restaurant_id FROM dm_restaurants)) AS ok
  FROM typed
), stop AS (
  SELECT update_ts, object_id FROM resolved WHERE NOT coalesce(ok, false) ORDER BY update_ts, object_id LIMIT 1
)
SELECT object_id AS order_key, order_status, update_ts FROM resolved
WHERE NOT EXISTS (SELECT 1 FROM stop) OR (update_ts, object_id) < (SELECT (update_ts, object_id) FROM stop)
"""

STG_RANKS = "SELECT id, name, bonus_percent, min_payment_threshold FROM bonus_ranks"
STG_BONUS_USERS = "SELECT min(id) AS id, order_user_id FROM bonus_users GROUP BY order_user_id"
STG_OUTBOX = r"""
SELECT id, event_ts, event_type, event_value FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY event_ts, event_type, event_value) AS rn FROM bonus_outbox
) WHERE rn = 1
"""


def _staged_documents(table: str) -> str:
    return rf"""
WITH versions AS (
  SELECT DISTINCT object_id, update_ts, object_value FROM {table}
  WHERE (update_ts, object_id) > (TIMESTAMP '2022-01-01 00:00:00', '')
), seq AS (
  SELECT *, dense_rank() OVER (ORDER BY update_ts, object_id) AS load_seq FROM versions
)
SELECT object_id, object_value, update_ts, load_seq FROM (
  SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY update_ts DESC) AS rn FROM seq
) WHERE rn = 1
"""


STG_RESTAURANTS = _staged_documents("restaurant_docs")
STG_USERS = _staged_documents("user_docs")
STG_ORDERS = _staged_documents("order_docs")
STG_COURIERS = r"""
SELECT courier_id, name FROM (
  SELECT *, row_number() OVER (PARTITION BY courier_id ORDER BY fetched_at DESC) AS rn FROM courier_feed
) WHERE rn = 1
"""
STG_DELIVERIES = WAREHOUSE + "SELECT * FROM staged_deliveries"

LOAD_CURSORS = r"""
SELECT 'stg_ranks' AS workflow_key, coalesce(max(id), -1)::VARCHAR AS cursor_value FROM bonus_ranks
UNION ALL SELECT 'stg_outbox', coalesce(max(id), -1)::VARCHAR FROM bonus_outbox
UNION ALL SELECT 'stg_restaurants', coalesce((SELECT strftime(update_ts, '%Y-%m-%d %H:%M:%S.%f') || '|' || object_id
  FROM restaurant_docs ORDER BY update_ts DESC, object_id DESC LIMIT 1), '2022-01-01 00:00:00.000000|')
UNION ALL SELECT 'stg_users', coalesce((SELECT strftime(update_ts, '%Y-%m-%d %H:%M:%S.%f') || '|' || object_id
  FROM user_docs ORDER BY update_ts DESC, object_id DESC LIMIT 1), '2022-01-01 00:00:00.000000|')
UNION ALL SELECT 'stg_orders', coalesce((SELECT strftime(update_ts, '%Y-%m-%d %H:%M:%S.%f') || '|' || object_id
  FROM order_docs ORDER BY update_ts DESC, object_id DESC LIMIT 1), '2022-01-01 00:00:00.000000|')
"""

RESTAURANT_HISTORY = WAREHOUSE + r"""
, versions AS (SELECT DISTINCT restaurant_id, update_ts, restaurant_name, doc_ts FROM rest_usable),
marked AS (
  SELECT *, lag(restaurant_name) OVER (PARTITION BY restaurant_id ORDER BY update_ts, doc_ts, restaurant_name) AS prev,
         row_number() OVER (PARTITION BY restaurant_id ORDER BY update_ts, doc_ts, restaurant_name) AS rn
  FROM versions
), kept AS (
  SELECT restaurant_id, restaurant_name, update_ts, doc_ts AS active_from FROM marked
  WHERE rn = 1 OR prev IS DISTINCT FROM restaurant_name
), closed AS (
  SELECT restaurant_id, restaurant_name, active_from,
    coalesce(lead(active_from) OVER (PARTITION BY restaurant_id ORDER BY update_ts, active_from, restaurant_name),
             TIMESTAMP '2099-12-31 00:00:00') AS active_to
  FROM kept
)
SELECT row_number() OVER (ORDER BY restaurant_id || '|' || strftime(active_from, '%Y-%m-%d %H:%M:%S.%f')) AS id, *
FROM closed
"""

PRODUCT_PRICE_HISTORY = WAREHOUSE + r"""
, per_version AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, update_ts ORDER BY position, restaurant_key) AS rn FROM menu_items
  ) WHERE rn = 1
), marked AS (
  SELECT *,
    lag(product_name) OVER w AS p_name, lag(product_price) OVER w AS p_price, lag(restaurant_key) OVER w AS p_rest,
    row_number() OVER w AS rn
  FROM per_version WINDOW w AS (PARTITION BY product_id ORDER BY update_ts, doc_ts)
), kept AS (
  SELECT * FROM marked
  WHERE rn = 1 OR p_name IS DISTINCT FROM product_name OR p_price IS DISTINCT FROM product_price
        OR p_rest IS DISTINCT FROM restaurant_key
), closed AS (
  SELECT product_id, restaurant_key, product_name, product_price, doc_ts AS active_from,
    coalesce(lead(doc_ts) OVER (PARTITION BY product_id ORDER BY update_ts, doc_ts), TIMESTAMP '2099-12-31 00:00:00') AS active_to
  FROM kept
)
SELECT row_number() OVER (ORDER BY product_id || '|' || strftime(active_from, '%Y-%m-%d %H:%M:%S.%f')) AS id, *
FROM closed
"""

RESTAURANT_FULL_REFRESH = WAREHOUSE + r"""
, latest AS (
  SELECT object_id AS restaurant_id, restaurant_name, update_ts AS active_from, TIMESTAMP '2099-12-31 00:00:00' AS active_to
  FROM (
    SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY update_ts DESC) AS rn FROM rest_v
    WHERE restaurant_name IS NOT NULL
  ) WHERE rn = 1
)
SELECT row_number() OVER (ORDER BY restaurant_id) AS id, * FROM latest
"""

RESTAURANT_DIRECTORY = WAREHOUSE + r"""
SELECT object_id AS restaurant_id, restaurant_name AS name FROM (
  SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY update_ts DESC) AS rn FROM rest_v
  WHERE restaurant_id IS NOT NULL AND restaurant_name IS NOT NULL
) WHERE rn = 1
"""

CONFORM_DELIVERIES = WAREHOUSE + r"""
SELECT delivery_key, order_key, courier_key, order_ts, delivery_ts, address, rate, delivery_sum, tip_sum FROM conformed
"""

SURROGATE_KEYS = r"""
SELECT object_id AS order_key, row_number() OVER (ORDER BY object_id) AS id FROM (SELECT DISTINCT object_id FROM order_docs)
"""

# Streams converge to the batch results.
OUTBOX_STREAM_INGEST = STG_OUTBOX
DELIVERY_STREAM_UPSERT = STG_DELIVERIES
SALES_STREAM_SETTLEMENT = SETTLEMENT_REPORT
COURIER_LEDGER_STREAM = COURIER_LEDGER
DOCUMENT_STREAM_UPSERT = r"""
SELECT collection, object_id, object_value, update_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY collection, object_id ORDER BY update_ts DESC) AS rn FROM (
    SELECT 'restaurants' AS collection, * FROM restaurant_docs
    UNION ALL SELECT 'users', * FROM user_docs
    UNION ALL SELECT 'orders', * FROM order_docs
  )
) WHERE rn = 1
"""

SETTLEMENT_WITH_HISTORY = RESTAURANT_HISTORY.replace(
    "SELECT row_number() OVER (ORDER BY restaurant_id || '|' || strftime(active_from, '%Y-%m-%d %H:%M:%S.%f')) AS id, *\nFROM closed",
    r"""
, last_order AS (
  SELECT restaurant_key, order_ts::DATE AS settlement_date, max(order_ts) AS last_ts FROM closed_order_sales GROUP BY ALL
), earliest AS (
  SELECT restaurant_id, arg_min(restaurant_name, active_from) AS name FROM closed GROUP BY restaurant_id
), named AS (
  SELECT l.restaurant_key, l.settlement_date,
    coalesce((SELECT c.restaurant_name FROM closed c WHERE c.restaurant_id = l.restaurant_key
              AND l.last_ts >= c.active_from AND l.last_ts < c.active_to LIMIT 1), e.name) AS restaurant_name
  FROM last_order l LEFT JOIN earliest e ON l.restaurant_key = e.restaurant_id
)
SELECT s.restaurant_key, n.restaurant_name, s.order_ts::DATE AS settlement_date,
""" + _SETTLEMENT_COLUMNS + r"""
FROM closed_order_sales s JOIN named n ON s.restaurant_key = n.restaurant_key AND s.order_ts::DATE = n.settlement_date
GROUP BY s.restaurant_key, n.restaurant_name, s.order_ts::DATE
""",
)

SALES_PRICE_CHECK = PRODUCT_PRICE_HISTORY.replace(
    "SELECT row_number() OVER (ORDER BY product_id || '|' || strftime(active_from, '%Y-%m-%d %H:%M:%S.%f')) AS id, *\nFROM closed",
    r"""
SELECT f.order_key, f.product_key, o.order_ts, v.active_from AS version_from, v.product_price AS menu_price,
  f.price AS charged_price, ((f.price - v.product_price) * f.count)::DECIMAL(30,5) AS overcharge
FROM sales_facts f JOIN dm_orders o USING (order_key) LEFT JOIN closed v ON v.product_id = f.product_key
QUALIFY row_number() OVER (
  PARTITION BY f.order_key, f.product_key
  ORDER BY coalesce(v.active_from <= o.order_ts AND o.order_ts < v.active_to, false) DESC,
    CASE WHEN v.active_from <= o.order_ts AND o.order_ts < v.active_to THEN v.active_from END DESC, v.active_from) = 1
""",
)

CANCELLED_ORDER_BONUS_REVERSAL = WAREHOUSE + r"""
SELECT f.order_key, e.user_id, sum(f.bonus_payment)::DECIMAL(24,5) AS points_to_return, sum(f.bonus_grant)::DECIMAL(24,5) AS points_to_revoke,
  (SELECT l.update_ts FROM latest_orders l WHERE l.order_key = f.order_key) AS cancelled_at,
  f.order_key IN (SELECT order_key FROM order_v WHERE order_status = 'CLOSED' AND order_ts IS NOT NULL AND restaurant_key IS NOT NULL AND order_key IS NOT NULL) AS was_closed
FROM sales_facts f JOIN dm_orders o USING (order_key) JOIN parsed_events e USING (event_id)
WHERE o.order_status = 'CANCELLED'
GROUP BY f.order_key, e.user_id
"""

# Every statement above, by the job it states.
BY_JOB = {
    name.lower(): value
    for name, value in dict(globals()).items()
    if name.isupper() and not name.startswith("_") and name != "WAREHOUSE" and isinstance(value, str)
}

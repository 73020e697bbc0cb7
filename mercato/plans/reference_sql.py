"""Independent DuckDB SQL for the warehouse tables, used by the tests to check the Spark jobs.

Each constant is the SQL of one table for as-of day ``:as_of``, over views named
after the source tables. :func:`render` substitutes the day. The statements
are written from the table definitions, not from the Spark code, and share a
few building blocks (valid order lines, first payments, parsed page views).
"""

from __future__ import annotations

import datetime as dt

# ---------------------------------------------------------------- building blocks

HEADERS = """headers AS (
  SELECT DISTINCT ON (id) id AS order_id, user_id, province_id FROM order_info WHERE ds <= :as_of)"""

LINES = HEADERS + """,
lines AS (
  SELECT l.id, l.order_id, h.user_id, h.province_id, l.sku_id, l.sku_num, l.create_time,
         CAST(l.create_time AS DATE) AS date_id, l.activity_id, l.activity_rule_id, l.coupon_id,
         CAST(l.sku_num * l.order_price AS DECIMAL(16,2)) AS original,
         CAST(coalesce(l.split_activity_amount, 0) AS DECIMAL(16,2)) AS activity,
         CAST(coalesce(l.split_coupon_amount, 0) AS DECIMAL(16,2)) AS coupon,
         l.split_total_amount AS total
  FROM (SELECT DISTINCT ON (id) * FROM order_detail WHERE ds <= :as_of) l JOIN headers h USING (order_id))"""

PAYMENTS = """pay AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY callback_time NULLS LAST, id) AS rn
    FROM payment_info WHERE ds <= :as_of AND payment_status = '1602') WHERE rn = 1)"""


def views_block(load_filter: str) -> str:
    """Parsed page views of the log rows matching ``load_filter``; rows equal in (log, ds) once."""
    common = {"ar": "province_id", "ba": "brand", "ch": "channel", "is_new": "is_new", "md": "model",
              "mid": "mid_id", "os": "operate_system", "uid": "user_id", "vc": "version_code", "sid": "session_id"}
    page = {"item": "page_item", "item_type": "page_item_type", "last_page_id": "last_page_id", "page_id": "page_id",
            "from_pos_id": "from_pos_id", "from_pos_seq": "from_pos_seq", "refer_id": "refer_id"}
    cols = [f"json_extract_string(j, '$.common.{k}') AS {v}" for k, v in common.items()]
    cols += [f"json_extract_string(j, '$.page.{k}') AS {v}" for k, v in page.items()]
    cols.append("CASE WHEN json_type(j, '$.page.during_time') IN ('BIGINT', 'UBIGINT') "
                "THEN CAST(json_extract(j, '$.page.during_time') AS BIGINT) END AS during_time")
    cols.append("epoch_ms(CAST(json_extract(j, '$.ts') AS BIGINT)) + INTERVAL 8 HOUR AS view_time")
    return f"""parsed AS (
  SELECT ds, CASE WHEN json_valid(log) THEN CAST(log AS JSON) END AS j
  FROM (SELECT DISTINCT log, ds FROM z_log WHERE {load_filter})),
views0 AS (
  SELECT ds, {', '.join(cols)} FROM parsed
  WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.page') = 'OBJECT' AND json_type(j, '$.ts') IN ('BIGINT', 'UBIGINT')),
views AS (SELECT *, CAST(view_time AS DATE) AS date_id FROM views0)"""


VIEWS_UNTIL = views_block("ds <= :as_of")
VIEWS_ON = views_block("ds = :as_of")

LOGINS = """logins AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ds, session_id
                                 ORDER BY view_time, page_id NULLS LAST, user_id NULLS LAST) AS rn
    FROM views WHERE user_id IS NOT NULL AND user_id <> '') WHERE rn = 1)"""

LOGIN_TD = VIEWS_UNTIL + ",\n" + LOGINS + """,
login_users AS (
  SELECT id AS user_id, CAST(min(create_time) AS DATE) AS login_date_first
  FROM user_info WHERE ds <= :as_of AND create_time < CAST(:as_of + 1 AS TIMESTAMP) GROUP BY id),
login_td AS (
  SELECT u.user_id, u.login_date_first, coalesce(max(l.date_id), u.login_date_first) AS login_date_last,
         CASE WHEN count(l.user_id) = 0 THEN 1 ELSE count(l.user_id) END AS login_count_td
  FROM login_users u LEFT JOIN logins l ON CAST(u.user_id AS VARCHAR) = l.user_id
  GROUP BY u.user_id, u.login_date_first)"""

SKU_COLS = ("s.sku_name, s.category1_id, s.category1_name, s.category2_id, s.category2_name, s.category3_id, "
            "s.category3_name, s.tm_id, s.tm_name")


def rate(n: str, d: str, scale: int = 1) -> str:
    """n / d (times ``scale``) rounded half up to hundredths, via integers."""
    return f"CAST(CAST((200 * {scale} * ({n}) + ({d})) // (2 * ({d})) AS DECIMAL(18,0)) / 100 AS DECIMAL(16,2))"


def tdiv(n: str, d: str) -> str:
    return f"CAST(trunc(CAST({n} AS DOUBLE) / ({d})) AS BIGINT)"


def with_(*blocks: str) -> str:
    return "WITH " + ",\n".join(blocks) + "\n"


# ---------------------------------------------------------------- dimensions

DIM_PROVINCE_FULL = """SELECT id, name AS province_name, area_code, iso_code, iso_3166_2, region_id, region_name
FROM base_province"""

DIM_PROMOTION_POS_FULL = "SELECT id, pos_location, pos_type, promotion_type, create_time, operate_time FROM promotion_pos"

DIM_PROMOTION_REFER_FULL = "SELECT id, refer_name, create_time, operate_time FROM promotion_refer"

DIM_SKU_FULL = """SELECT id, price, sku_name, sku_desc, weight, is_sale, spu_id, spu_name, category3_id, category3_name,
  category2_id, category2_name, category1_id, category1_name, tm_id, tm_name, create_time,
  CASE WHEN len(attrs) > 0 THEN list_sort(list_distinct(attrs)) END AS sku_attr_values,
  CASE WHEN len(sale_attrs) > 0 THEN list_sort(list_distinct(sale_attrs)) END AS sku_sale_attr_values
FROM sku_info"""

_MASKS = """CASE WHEN name IS NOT NULL THEN substring(name, 1, 1) || '*' END AS name,
  CASE WHEN regexp_full_match(phone_num, '1(3[0-9]|4[014-9]|5[0-35-9]|6[25-7]|7[0-8]|8[0-9]|9[0-35-9])[0-9]{8}')
       THEN substring(phone_num, 1, 3) || '*' END AS phone_num,
  CASE WHEN regexp_full_match(email, '[A-Za-z0-9_-]+@[A-Za-z0-9_-]+(\\.[A-Za-z0-9_-]+)+')
       THEN '*@' || split_part(email, '@', 2) END AS email"""

DIM_USER_ZIP = f"""WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY operate_time DESC NULLS LAST) AS rn
    FROM user_info WHERE ds <= :as_of) WHERE rn = 1)
SELECT id, login_name, nick_name, {_MASKS}, user_level, birthday, gender, create_time, operate_time,
  :as_of AS start_date, DATE '9999-12-31' AS end_date
FROM cur"""

# ---------------------------------------------------------------- facts

DWD_TRADE_ORDER_DETAIL_INC = with_(HEADERS) + """SELECT l.id, l.order_id, h.user_id, l.sku_id, h.province_id, l.activity_id,
  l.activity_rule_id, l.coupon_id, CAST(l.create_time AS DATE) AS date_id, l.create_time, l.sku_num,
  CAST(l.sku_num * l.order_price AS DECIMAL(16,2)) AS split_original_amount,
  CAST(coalesce(l.split_activity_amount, 0) AS DECIMAL(16,2)) AS split_activity_amount,
  CAST(coalesce(l.split_coupon_amount, 0) AS DECIMAL(16,2)) AS split_coupon_amount, l.split_total_amount
FROM (SELECT DISTINCT ON (id) * FROM order_detail WHERE ds = :as_of) l LEFT JOIN headers h USING (order_id)"""

DWD_TRADE_PAY_DETAIL_SUC_INC = with_(HEADERS, PAYMENTS) + """SELECT l.id, l.order_id, p.user_id, l.sku_id, h.province_id,
  l.activity_id, l.activity_rule_id, l.coupon_id, CAST(p.callback_time AS DATE) AS date_id, l.sku_num,
  CAST(l.sku_num * l.order_price AS DECIMAL(16,2)) AS split_original_amount,
  CAST(coalesce(l.split_activity_amount, 0) AS DECIMAL(16,2)) AS split_activity_amount,
  CAST(coalesce(l.split_coupon_amount, 0) AS DECIMAL(16,2)) AS split_coupon_amount,
  p.payment_type AS payment_type_code, d.dic_name AS payment_type_name, p.callback_time,
  l.split_total_amount AS split_payment_amount
FROM (SELECT DISTINCT ON (id) * FROM order_detail WHERE ds <= :as_of) l
JOIN pay p ON p.order_id = l.order_id AND p.ds = :as_of
LEFT JOIN headers h ON h.order_id = l.order_id
LEFT JOIN base_dic d ON d.dic_code = p.payment_type AND d.parent_code = '11'"""

DWD_TRADE_TRADE_FLOW_ACC = with_(PAYMENTS) + """, fin AS (
  SELECT order_id, min(create_time) AS finish_time FROM order_status_log
  WHERE ds <= :as_of AND order_status = '1004' AND create_time < CAST(:as_of + 1 AS TIMESTAMP) GROUP BY order_id),
o AS (SELECT DISTINCT ON (id) * FROM order_info WHERE ds <= :as_of),
x AS (
  SELECT o.id AS order_id, o.user_id, o.province_id, o.create_time,
    CASE WHEN p.callback_time < CAST(:as_of + 1 AS TIMESTAMP) THEN p.callback_time END AS payment_time,
    f.finish_time, o.original_total_amount, o.activity_reduce_amount, o.coupon_reduce_amount, o.total_amount,
    coalesce(p.total_amount, 0) AS payment_amount
  FROM o LEFT JOIN pay p ON p.order_id = o.id LEFT JOIN fin f ON f.order_id = o.id)
SELECT order_id, user_id, province_id, CAST(create_time AS DATE) AS order_date_id, create_time AS order_time,
  CAST(payment_time AS DATE) AS payment_date_id, payment_time, CAST(finish_time AS DATE) AS finish_date_id, finish_time,
  original_total_amount AS order_original_amount, activity_reduce_amount AS order_activity_amount,
  coupon_reduce_amount AS order_coupon_amount, total_amount AS order_total_amount,
  CAST(payment_amount AS DECIMAL(16,2)) AS payment_amount,
  coalesce(CAST(finish_time AS DATE), DATE '9999-12-31') AS ds
FROM x"""

PAGE_VIEW_SELECT = """SELECT province_id, brand, channel, is_new, model, mid_id, operate_system, user_id, version_code,
  page_item, page_item_type, last_page_id, page_id, from_pos_id, from_pos_seq, refer_id, date_id, view_time,
  session_id, during_time FROM views"""

DWD_TRAFFIC_PAGE_VIEW_INC = with_(VIEWS_ON) + PAGE_VIEW_SELECT

DWD_USER_LOGIN_INC = with_(VIEWS_ON, LOGINS) + """SELECT user_id, province_id, channel, version_code, mid_id, brand, model,
  operate_system, date_id, view_time AS login_time FROM logins"""

DWD_USER_REGISTER_INC = with_(VIEWS_UNTIL) + """, u AS (
  SELECT id, min(create_time) AS create_time FROM user_info
  WHERE ds <= :as_of AND create_time >= CAST(:as_of AS TIMESTAMP) AND create_time < CAST(:as_of + 1 AS TIMESTAMP)
  GROUP BY id),
r AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY view_time, mid_id NULLS LAST) AS rn
    FROM views WHERE page_id = 'register' AND user_id IS NOT NULL) WHERE rn = 1)
SELECT u.id AS user_id, :as_of AS date_id, u.create_time, r.channel, r.province_id, r.version_code, r.mid_id,
  r.brand, r.model, r.operate_system
FROM u LEFT JOIN r ON r.user_id = CAST(u.id AS VARCHAR)"""

DWD_TRADE_CART_ADD_INC = """SELECT DISTINCT ON (id) id, user_id, sku_id, :as_of AS date_id, create_time, sku_num
FROM cart_info WHERE ds = :as_of AND CAST(create_time AS DATE) = :as_of"""

DWD_TRADE_CART_FULL = """SELECT DISTINCT ON (id) id, user_id, sku_id, sku_name, sku_num
FROM cart_info WHERE ds = :as_of AND is_ordered = '0'"""

DWD_INTERACTION_FAVOR_ADD_INC = """SELECT DISTINCT ON (id) id, user_id, sku_id, CAST(create_time AS DATE) AS date_id, create_time
FROM favor_info WHERE ds = :as_of"""

DWD_TOOL_COUPON_USED_INC = """SELECT DISTINCT ON (id) id, coupon_id, user_id, order_id, CAST(used_time AS DATE) AS date_id,
  used_time AS payment_time
FROM coupon_use WHERE ds = :as_of AND used_time IS NOT NULL"""

# ---------------------------------------------------------------- summaries

DWS_INTERACTION_SKU_FAVOR_ADD_1D = f"""WITH f AS (
  SELECT DISTINCT ON (id) * FROM favor_info WHERE ds <= :as_of AND CAST(create_time AS DATE) = :as_of),
c AS (SELECT sku_id, count(*) AS favor_add_count FROM f GROUP BY sku_id)
SELECT c.sku_id, {SKU_COLS}, c.favor_add_count FROM c LEFT JOIN sku_info s ON s.id = c.sku_id"""

_REDEMPTIONS = """r AS (SELECT DISTINCT ON (id) * FROM coupon_use WHERE ds <= :as_of AND CAST(used_time AS DATE) = :as_of)"""

DWS_TOOL_USER_COUPON_COUPON_USED_1D = with_(_REDEMPTIONS) + """, used AS (
  SELECT user_id, coupon_id, count(*) AS used_count_1d FROM r GROUP BY ALL)
SELECT user_id, coupon_id, coupon_name, coupon_type, dic_name AS coupon_type_name, used_count_1d,
  CASE coupon_type WHEN '3201' THEN '满' || condition_amount || '元减' || benefit_amount || '元'
    WHEN '3202' THEN '满' || condition_num || '件打' || benefit_discount || ' 折' WHEN '3203' THEN '减' || benefit_amount || '元' END AS benefit_rule
FROM used LEFT JOIN coupon_info c ON c.id = coupon_id LEFT JOIN base_dic b ON dic_code = coupon_type AND parent_code = '32'"""

_PROV = "p.name AS province_name, p.area_code, p.iso_code, p.iso_3166_2"


def _province_measures(cond: str, suffix: str) -> str:
    return f"""count(DISTINCT CASE WHEN {cond} THEN order_id END) AS order_count_{suffix},
  CAST(coalesce(sum(CASE WHEN {cond} THEN original END), 0) AS DECIMAL(16,2)) AS order_original_amount_{suffix},
  CAST(coalesce(sum(CASE WHEN {cond} THEN activity END), 0) AS DECIMAL(16,2)) AS activity_reduce_amount_{suffix},
  CAST(coalesce(sum(CASE WHEN {cond} THEN coupon END), 0) AS DECIMAL(16,2)) AS coupon_reduce_amount_{suffix},
  CAST(coalesce(sum(CASE WHEN {cond} THEN total END), 0) AS DECIMAL(16,2)) AS order_total_amount_{suffix}"""


DWS_TRADE_PROVINCE_ORDER_1D = with_(LINES) + f""", a AS (
  SELECT province_id, {_province_measures("TRUE", "1d")} FROM lines WHERE date_id = :as_of GROUP BY province_id)
SELECT a.province_id, {_PROV}, a.order_count_1d, a.order_original_amount_1d, a.activity_reduce_amount_1d,
  a.coupon_reduce_amount_1d, a.order_total_amount_1d
FROM a LEFT JOIN base_province p ON p.id = a.province_id"""

DWS_TRADE_PROVINCE_ORDER_ND = with_(LINES) + f""", a AS (
  SELECT province_id, {_province_measures("date_id >= :as_of - 6", "7d")}, {_province_measures("TRUE", "30d")}
  FROM lines WHERE date_id BETWEEN :as_of - 29 AND :as_of GROUP BY province_id)
SELECT a.* EXCLUDE (province_id), a.province_id, {_PROV} FROM a LEFT JOIN base_province p ON p.id = a.province_id"""

ADS_ORDER_STATS_BY_PROVINCE_CATEGORY = with_(LINES) + """SELECT :as_of AS dt, n AS recent_days, l.province_id, p.name AS province_name,
  s.category1_id, s.category1_name, s.category2_id, s.category2_name, s.category3_id, s.category3_name,
  count(DISTINCT order_id) FILTER (date_id > :as_of - n) AS order_count, count(DISTINCT user_id) FILTER (date_id > :as_of - n) AS order_user_count
FROM lines l LEFT JOIN sku_info s ON s.id = l.sku_id LEFT JOIN base_province p ON p.id = l.province_id, (VALUES (1), (7), (30)) w(n)
WHERE date_id BETWEEN :as_of - 29 AND :as_of GROUP BY ALL HAVING n > 1 OR order_count > 0"""

PROMOTIONS_TO_SUBSIDY_REPORT = with_(LINES) + """, used AS (
  SELECT 'activity' AS kind, activity_id AS id, activity AS reduce, * EXCLUDE (id) FROM lines
  UNION ALL SELECT 'coupon', coupon_id, coupon, * EXCLUDE (id) FROM lines),
names AS (SELECT 'activity' AS kind, activity_id AS id, min(activity_name) AS name FROM activity_rule GROUP BY ALL
  UNION ALL SELECT 'coupon', id, min(coupon_name) FROM coupon_info GROUP BY ALL),
stats AS (SELECT n, kind, id, count(DISTINCT order_id) AS orders, count(DISTINCT user_id) AS users, sum(original) AS original, sum(reduce) AS reduce
  FROM used, (VALUES (1), (7), (30)) w(n) WHERE id IS NOT NULL AND date_id BETWEEN :as_of - n + 1 AND :as_of GROUP BY ALL)
SELECT :as_of AS dt, n AS recent_days, kind AS promotion_kind, id AS promotion_id, name AS promotion_name, orders AS order_count,
  users AS order_user_count, CAST(original AS DECIMAL(16,2)) AS original_amount, CAST(reduce AS DECIMAL(16,2)) AS reduce_amount,
  CASE WHEN original <> 0 THEN CAST(CAST((reduce * 200 + original) * 100 AS BIGINT) // CAST(original * 200 AS BIGINT) / 100 AS DECIMAL(16,2)) END AS reduce_rate
FROM stats LEFT JOIN names USING (kind, id)"""

DWS_TRADE_USER_CART_ADD_1D = """WITH a AS (
  SELECT DISTINCT ON (id) * FROM cart_info WHERE ds = :as_of AND CAST(create_time AS DATE) = :as_of)
SELECT user_id, count(*) AS cart_add_count_1d, CAST(sum(sku_num) AS BIGINT) AS cart_add_num_1d FROM a GROUP BY user_id"""

DWS_TRADE_USER_ORDER_1D = with_(LINES) + """SELECT user_id, count(DISTINCT order_id) AS order_count_1d,
  CAST(sum(sku_num) AS BIGINT) AS order_num_1d,
  CAST(sum(original) AS DECIMAL(16,2)) AS order_original_amount_1d,
  CAST(sum(activity) AS DECIMAL(16,2)) AS activity_reduce_amount_1d,
  CAST(sum(coupon) AS DECIMAL(16,2)) AS coupon_reduce_amount_1d,
  CAST(sum(total) AS DECIMAL(16,2)) AS order_total_amount_1d
FROM lines WHERE date_id = :as_of GROUP BY user_id"""

DWS_TRADE_USER_ORDER_TD = with_(LINES) + """SELECT user_id, min(date_id) AS order_date_first, max(date_id) AS order_date_last,
  count(DISTINCT order_id) AS order_count_td, CAST(sum(sku_num) AS BIGINT) AS order_num_td,
  CAST(sum(original) AS DECIMAL(16,2)) AS original_amount_td,
  CAST(sum(activity) AS DECIMAL(16,2)) AS activity_reduce_amount_td,
  CAST(sum(coupon) AS DECIMAL(16,2)) AS coupon_reduce_amount_td,
  CAST(sum(total) AS DECIMAL(16,2)) AS total_amount_td
FROM lines GROUP BY user_id"""

DWS_TRADE_USER_PAYMENT_1D = with_(PAYMENTS) + """, l AS (SELECT DISTINCT ON (id) * FROM order_detail WHERE ds <= :as_of)
SELECT p.user_id, count(DISTINCT l.order_id) AS payment_count_1d, CAST(sum(l.sku_num) AS BIGINT) AS payment_num_1d,
  CAST(sum(l.split_total_amount) AS DECIMAL(16,2)) AS payment_amount_1d
FROM pay p JOIN l ON l.order_id = p.order_id
WHERE CAST(p.callback_time AS DATE) = :as_of GROUP BY p.user_id"""


def _sku_measures(cond: str, suffix: str) -> str:
    return f"""count(CASE WHEN {cond} THEN 1 END) AS order_count_{suffix},
  CAST(coalesce(sum(CASE WHEN {cond} THEN sku_num END), 0) AS BIGINT) AS order_num_{suffix},
  CAST(coalesce(sum(CASE WHEN {cond} THEN original END), 0) AS DECIMAL(16,2)) AS order_original_amount_{suffix},
  CAST(coalesce(sum(CASE WHEN {cond} THEN activity END), 0) AS DECIMAL(16,2)) AS activity_reduce_amount_{suffix},
  CAST(coalesce(sum(CASE WHEN {cond} THEN coupon END), 0) AS DECIMAL(16,2)) AS coupon_reduce_amount_{suffix},
  CAST(coalesce(sum(CASE WHEN {cond} THEN total END), 0) AS DECIMAL(16,2)) AS order_total_amount_{suffix}"""


DWS_TRADE_USER_SKU_ORDER_1D = with_(LINES) + f""", a AS (
  SELECT user_id, sku_id, {_sku_measures("TRUE", "1d")} FROM lines WHERE date_id = :as_of GROUP BY user_id, sku_id)
SELECT a.user_id, a.sku_id, {SKU_COLS}, a.* EXCLUDE (user_id, sku_id) FROM a LEFT JOIN sku_info s ON s.id = a.sku_id"""

_SKU_ND = with_(LINES) + f""", nd AS (
  SELECT a.user_id, a.sku_id, {SKU_COLS}, a.* EXCLUDE (user_id, sku_id)
  FROM (SELECT user_id, sku_id, {_sku_measures("date_id >= :as_of - 6", "7d")}, {_sku_measures("TRUE", "30d")}
        FROM lines WHERE date_id BETWEEN :as_of - 29 AND :as_of GROUP BY user_id, sku_id) a
  LEFT JOIN sku_info s ON s.id = a.sku_id),
d1 AS (
  SELECT a.user_id, a.sku_id, {SKU_COLS}, a.order_count_1d
  FROM (SELECT user_id, sku_id, count(*) AS order_count_1d FROM lines WHERE date_id = :as_of GROUP BY ALL) a
  LEFT JOIN sku_info s ON s.id = a.sku_id)
"""

DWS_TRADE_USER_SKU_ORDER_ND = _SKU_ND + "SELECT * FROM nd"

DWS_TRAFFIC_PAGE_VIEW_DAY = with_(VIEWS_UNTIL) + ", dv AS (SELECT * FROM views WHERE date_id = :as_of)\n"

DWS_TRAFFIC_PAGE_VISITOR_PAGE_VIEW_1D = DWS_TRAFFIC_PAGE_VIEW_DAY + """SELECT mid_id, brand, model, operate_system, page_id,
  CAST(coalesce(sum(during_time), 0) AS BIGINT) AS during_time_1d, count(*) AS view_count_1d
FROM dv GROUP BY ALL"""

DWS_TRAFFIC_SESSION_PAGE_VIEW_1D = DWS_TRAFFIC_PAGE_VIEW_DAY + """SELECT session_id, mid_id, brand, model, operate_system,
  version_code, channel, CAST(coalesce(sum(during_time), 0) AS BIGINT) AS during_time_1d, count(*) AS page_count_1d
FROM dv GROUP BY ALL"""

DWS_USER_USER_LOGIN_TD = with_(LOGIN_TD) + "SELECT * FROM login_td"

# ---------------------------------------------------------------- reports

ADS_COUPON_STATS = with_(_REDEMPTIONS) + """SELECT :as_of AS dt, coupon_id, count(*) AS used_count,
  count(DISTINCT user_id) AS used_user_count FROM r GROUP BY coupon_id"""

ADS_NEW_ORDER_USER_STATS = with_(LINES) + """, f AS (SELECT user_id, min(date_id) AS first_day FROM lines GROUP BY user_id)
SELECT :as_of AS dt, w.n AS recent_days, count(*) AS new_order_user_count
FROM f JOIN (SELECT unnest([1, 7, 30]) AS n) w ON f.first_day BETWEEN :as_of - (w.n - 1) AND :as_of
GROUP BY w.n"""

ADS_ORDER_BY_PROVINCE = with_(LINES) + f""", d1 AS (
  SELECT province_id, count(DISTINCT order_id) AS c, CAST(sum(total) AS DECIMAL(16,2)) AS t
  FROM lines WHERE date_id = :as_of GROUP BY province_id),
nd AS (
  SELECT province_id, count(DISTINCT CASE WHEN date_id >= :as_of - 6 THEN order_id END) AS c7,
    CAST(coalesce(sum(CASE WHEN date_id >= :as_of - 6 THEN total END), 0) AS DECIMAL(16,2)) AS t7,
    count(DISTINCT order_id) AS c30, CAST(sum(total) AS DECIMAL(16,2)) AS t30
  FROM lines WHERE date_id BETWEEN :as_of - 29 AND :as_of GROUP BY province_id),
u AS (
  SELECT 1 AS recent_days, province_id, c, t FROM d1
  UNION ALL SELECT 7, province_id, c7, t7 FROM nd
  UNION ALL SELECT 30, province_id, c30, t30 FROM nd)
SELECT :as_of AS dt, u.recent_days, u.province_id, {_PROV}, u.c AS order_count, u.t AS order_total_amount
FROM u LEFT JOIN base_province p ON p.id = u.province_id"""

ADS_ORDER_CONTINUOUSLY_USER_COUNT = with_(LINES) + """, d AS (
  SELECT DISTINCT user_id, date_id FROM lines WHERE date_id BETWEEN :as_of - 6 AND :as_of)
SELECT :as_of AS dt, 7 AS recent_days, count(DISTINCT a.user_id) AS order_continuously_user_count
FROM d a JOIN d b ON b.user_id = a.user_id AND b.date_id = a.date_id + 1
JOIN d c ON c.user_id = a.user_id AND c.date_id = a.date_id + 2"""


def _stats_by(group_ids: list[str], group_names: list[str]) -> str:
    cols = ", ".join(group_ids + group_names)
    last = group_ids[-1]
    names = ", ".join(f"CASE WHEN {last} IS NOT NULL THEN min({n}) END AS {n}" for n in group_names)
    ids = ", ".join(group_ids)
    ordered = ", ".join(c for pair in zip(group_ids, group_names) for c in pair)
    return _SKU_ND + f""", w AS (
  SELECT 1 AS recent_days, user_id, {cols}, order_count_1d AS n FROM d1
  UNION ALL SELECT 7, user_id, {cols}, order_count_7d FROM nd
  UNION ALL SELECT 30, user_id, {cols}, order_count_30d FROM nd),
pu AS (SELECT recent_days, {ids}, user_id, sum(n) AS n, {", ".join(f"min({n}) AS {n}" for n in group_names)}
       FROM w GROUP BY recent_days, {ids}, user_id),
g AS (SELECT recent_days, {ids}, {names}, CAST(coalesce(sum(n), 0) AS BIGINT) AS order_count,
        count(CASE WHEN n > 0 THEN 1 END) AS order_user_count FROM pu GROUP BY recent_days, {ids})
SELECT :as_of AS dt, recent_days, {ordered}, order_count, order_user_count FROM g"""


ADS_ORDER_STATS_BY_CATE = _stats_by(["category1_id", "category2_id", "category3_id"],
                                    ["category1_name", "category2_name", "category3_name"])
ADS_ORDER_STATS_BY_TM = _stats_by(["tm_id"], ["tm_name"])

ADS_ORDER_TO_PAY_INTERVAL_AVG = "WITH flow AS (" + DWD_TRADE_TRADE_FLOW_ACC + """)
SELECT :as_of AS dt, """ + tdiv("sum(date_diff('second', TIMESTAMP '1970-01-01', payment_time) "
                               "- date_diff('second', TIMESTAMP '1970-01-01', order_time))", "count(*)") + """
  AS order_to_pay_interval_avg
FROM flow WHERE payment_date_id = :as_of"""

ADS_PAGE_PATH = with_(VIEWS_ON) + """, s AS (
  SELECT page_id, row_number() OVER w AS step, lead(page_id) OVER w AS nxt,
         lead(1) OVER w AS more
  FROM views WHERE date_id = :as_of
  WINDOW w AS (PARTITION BY session_id ORDER BY view_time, page_id NULLS LAST))
SELECT :as_of AS dt, 'step-' || step || ':' || page_id AS source,
  CASE WHEN more IS NULL THEN 'null' ELSE 'step-' || (step + 1) || ':' || nxt END AS target, count(*) AS path_count
FROM s GROUP BY ALL"""

ADS_REPEAT_PURCHASE_BY_TM = _SKU_ND + f""", pu AS (
  SELECT tm_id, user_id, sum(order_count_30d) AS n, min(tm_name) AS tm_name FROM nd GROUP BY tm_id, user_id),
g AS (SELECT tm_id, CASE WHEN tm_id IS NOT NULL THEN min(tm_name) END AS tm_name,
        count(CASE WHEN n >= 2 THEN 1 END) AS r, count(CASE WHEN n >= 1 THEN 1 END) AS b FROM pu GROUP BY tm_id)
SELECT :as_of AS dt, 30 AS recent_days, tm_id, tm_name, {rate("r", "b")} AS order_repeat_rate FROM g WHERE b > 0"""

ADS_SKU_CART_NUM_TOP3_BY_CATE = """WITH c AS (
  SELECT sku_id, CAST(sum(sku_num) AS BIGINT) AS cart_num
  FROM (SELECT DISTINCT ON (id) * FROM cart_info WHERE ds = :as_of AND is_ordered = '0') GROUP BY sku_id),
r AS (
  SELECT s.category1_id, s.category1_name, s.category2_id, s.category2_name, s.category3_id, s.category3_name,
    c.sku_id, s.sku_name, c.cart_num,
    CAST(rank() OVER (PARTITION BY s.category1_id, s.category2_id, s.category3_id ORDER BY c.cart_num DESC) AS INTEGER) AS rk
  FROM c LEFT JOIN sku_info s ON s.id = c.sku_id)
SELECT :as_of AS dt, * FROM r WHERE rk <= 3"""

ADS_SKU_FAVOR_COUNT_TOP3_BY_TM = "WITH fav AS (" + DWS_INTERACTION_SKU_FAVOR_ADD_1D + """),
r AS (SELECT tm_id, tm_name, sku_id, sku_name, favor_add_count AS favor_add_count_1d,
        CAST(rank() OVER (PARTITION BY tm_id ORDER BY favor_add_count DESC) AS INTEGER) AS rk FROM fav)
SELECT :as_of AS dt, * FROM r WHERE rk <= 3"""

ADS_TRAFFIC_STATS_BY_CHANNEL = with_(VIEWS_UNTIL) + f""", sd AS (
  SELECT date_id, session_id, mid_id, brand, model, operate_system, version_code, channel,
    coalesce(sum(during_time), 0) AS dur, count(*) AS pages
  FROM views WHERE date_id BETWEEN :as_of - 29 AND :as_of AND ds <= date_id GROUP BY ALL),
w AS (SELECT sd.*, n.n AS recent_days FROM sd JOIN (SELECT unnest([1, 7, 30]) AS n) n ON sd.date_id >= :as_of - (n.n - 1))
SELECT :as_of AS dt, recent_days, channel, count(DISTINCT mid_id) AS uv_count,
  {tdiv("sum(dur)", "1000 * count(*)")} AS avg_duration_sec, {tdiv("sum(pages)", "count(*)")} AS avg_page_count,
  count(*) AS sv_count, {rate("count(CASE WHEN pages = 1 THEN 1 END)", "count(*)")} AS bounce_rate
FROM w GROUP BY recent_days, channel"""

ADS_USER_ACTION = with_(VIEWS_UNTIL, LINES, PAYMENTS) + """, pv AS (
  SELECT DISTINCT mid_id, brand, model, operate_system, page_id FROM views WHERE date_id = :as_of),
ca AS (SELECT DISTINCT user_id FROM cart_info WHERE ds = :as_of AND CAST(create_time AS DATE) = :as_of),
od AS (SELECT DISTINCT user_id FROM lines WHERE date_id = :as_of),
pd AS (SELECT DISTINCT p.user_id FROM pay p
       JOIN (SELECT DISTINCT ON (id) * FROM order_detail WHERE ds <= :as_of) l ON l.order_id = p.order_id
       WHERE CAST(p.callback_time AS DATE) = :as_of)
SELECT :as_of AS dt,
  (SELECT count(*) FROM pv WHERE page_id = 'home') AS home_count,
  (SELECT count(*) FROM pv WHERE page_id = 'good_detail') AS good_detail_count,
  (SELECT count(*) FROM ca) AS cart_count, (SELECT count(*) FROM od) AS order_count,
  (SELECT count(*) FROM pd) AS payment_count"""

ADS_USER_CHANGE = """WITH s1 AS (SELECT * FROM login_td_now), s0 AS (SELECT * FROM login_td_before)
SELECT :as_of AS dt,
  (SELECT count(*) FROM s1 WHERE login_date_last = :as_of - 7) AS user_churn_count,
  (SELECT count(*) FROM s1 JOIN s0 USING (user_id)
   WHERE s1.login_date_last = :as_of AND s0.login_date_last <= :as_of - 8) AS user_back_count"""

ADS_USER_RETENTION = with_(LOGIN_TD) + f"""SELECT :as_of AS dt, login_date_first AS create_date,
  CAST(:as_of - login_date_first AS INTEGER) AS retention_day,
  count(CASE WHEN login_date_last = :as_of THEN 1 END) AS retention_count, count(*) AS new_user_count,
  {rate("count(CASE WHEN login_date_last = :as_of THEN 1 END)", "count(*)", 100)} AS retention_rate
FROM login_td WHERE login_date_first BETWEEN :as_of - 7 AND :as_of - 1 GROUP BY login_date_first"""

ADS_USER_STATS = with_(LOGIN_TD) + """SELECT :as_of AS dt, n.n AS recent_days,
  count(CASE WHEN login_date_first >= :as_of - (n.n - 1) THEN 1 END) AS new_user_count, count(*) AS active_user_count
FROM login_td JOIN (SELECT unnest([1, 7, 30]) AS n) n ON login_date_last BETWEEN :as_of - (n.n - 1) AND :as_of
GROUP BY n.n"""

USER_LONGEST_ORDER_STREAK = with_(LINES) + """, d AS (
  SELECT DISTINCT user_id, date_id FROM lines WHERE date_id BETWEEN :as_of - 29 AND :as_of),
i AS (SELECT user_id, date_id, date_id - CAST(row_number() OVER (PARTITION BY user_id ORDER BY date_id) AS INTEGER) AS g
      FROM d),
runs AS (SELECT user_id, max(date_id) AS run_end, count(*) AS len FROM i GROUP BY user_id, g)
SELECT user_id, CAST(max(len) AS INTEGER) AS longest_streak, arg_max(run_end, (len, run_end)) AS streak_end,
  CAST(sum(len) AS INTEGER) AS order_days
FROM runs GROUP BY user_id"""

ORDER_SPLIT_RECONCILIATION = """WITH o AS (
  SELECT DISTINCT ON (id) id, total_amount FROM order_info WHERE ds <= :as_of AND CAST(create_time AS DATE) = :as_of),
l AS (SELECT DISTINCT ON (id) id, order_id, split_total_amount FROM order_detail WHERE ds <= :as_of),
s AS (SELECT o.id, o.total_amount, CAST(coalesce(sum(l.split_total_amount), 0) AS DECIMAL(16,2)) AS lines_total
      FROM o LEFT JOIN l ON l.order_id = o.id GROUP BY o.id, o.total_amount)
SELECT id AS order_id, total_amount, lines_total, CAST(total_amount - lines_total AS DECIMAL(16,2)) AS difference
FROM s WHERE total_amount <> lines_total"""

LOG_INGEST_QUARANTINE = """WITH p AS (
  SELECT ds, log, CASE WHEN json_valid(log) THEN CAST(log AS JSON) END AS j FROM z_log WHERE ds = :as_of),
r AS (SELECT ds, log, CASE WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'unparseable'
                          WHEN json_type(j, '$.common') IS DISTINCT FROM 'OBJECT' THEN 'no_common'
                          WHEN json_type(j, '$.ts') NOT IN ('BIGINT', 'UBIGINT') OR json_type(j, '$.ts') IS NULL THEN 'no_ts'
                     END AS reason FROM p)
SELECT ds, log, reason FROM r WHERE reason IS NOT NULL"""

IO_PARTITION_SCAN = "SELECT * FROM order_detail WHERE ds BETWEEN :as_of - 6 AND :as_of"
IO_PARTITION_WRITE = "SELECT * FROM order_detail WHERE ds = :as_of"
IO_PARTITION_READBACK = "SELECT * FROM order_detail WHERE ds = :as_of ORDER BY id LIMIT 5"

PAGE_VIEW_STREAM = with_(views_block("TRUE")) + PAGE_VIEW_SELECT

SESSION_STATS_STREAM = with_(views_block("TRUE")) + """SELECT date_id, session_id, mid_id, brand, model, operate_system,
  version_code, channel, CAST(coalesce(sum(during_time), 0) AS BIGINT) AS during_time, count(*) AS page_count
FROM views GROUP BY ALL"""

ORDER_REVENUE_STREAM = """WITH h AS (SELECT DISTINCT ON (id) id, province_id FROM order_info),
l AS (SELECT DISTINCT ON (id) * FROM order_detail)
SELECT CAST(l.create_time AS DATE) AS date_id, h.province_id, count(DISTINCT l.order_id) AS order_count,
  CAST(sum(l.split_total_amount) AS DECIMAL(16,2)) AS order_total_amount
FROM l JOIN h ON h.id = l.order_id GROUP BY ALL"""


def _table_checks(table: str, key: str, event_day: str | None) -> str:
    checks = [("rows", "count(*)"), ("null_key", f"count(*) FILTER (WHERE {key} IS NULL)"),
              ("repeated_row", f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table} WHERE ds = :as_of))"),
              ("repeated_key", f"count({key}) - count(DISTINCT {key})")]
    if event_day:
        checks.append(("late_row", f"count(*) FILTER (WHERE {event_day} < :as_of)"))
    cols = ", ".join(f"CAST({expr} AS BIGINT) AS {name}" for name, expr in checks)
    unpivot = " UNION ALL ".join(f"SELECT '{table}' AS table_name, '{n}' AS check_name, {n} AS bad_rows FROM c_{table}"
                                 for n, _ in checks)
    return f"c_{table} AS (SELECT {cols} FROM {table} WHERE ds = :as_of)", unpivot


# Event day of each daily table for the late-row check; cart snapshots have none.
_LOG_TS = ("CASE WHEN json_valid(log) AND json_type(CAST(log AS JSON), '$.ts') IN ('BIGINT', 'UBIGINT') "
           "THEN CAST(epoch_ms(CAST(json_extract(CAST(log AS JSON), '$.ts') AS BIGINT)) + INTERVAL 8 HOUR AS DATE) END")
_CHECKED = [
    ("user_info", "id", "CAST(coalesce(operate_time, create_time) AS DATE)"),
    ("order_info", "id", "CAST(create_time AS DATE)"),
    ("order_detail", "id", "CAST(create_time AS DATE)"),
    ("payment_info", "id", "CAST(coalesce(callback_time, create_time) AS DATE)"),
    ("order_status_log", "id", "CAST(create_time AS DATE)"),
    ("cart_info", "id", None),
    ("favor_info", "id", "CAST(create_time AS DATE)"),
    ("coupon_use", "id", "CAST(coalesce(used_time, get_time) AS DATE)"),
    ("z_log", "log", _LOG_TS),
]
_PARTS = [_table_checks(*t) for t in _CHECKED]
ODS_QUALITY_CHECKS = "WITH " + ",\n".join(p[0] for p in _PARTS) + "\n" + "\nUNION ALL\n".join(p[1] for p in _PARTS)


# The default as-of day: the latest day for which every daily source table has a load.
LATEST_COMMON_LOAD_DAY = "(SELECT min(d) FROM (" + " UNION ALL ".join(
    f"SELECT max(ds) AS d FROM {t}" for t in
    ("user_info", "order_info", "order_detail", "payment_info", "order_status_log", "cart_info", "favor_info",
     "coupon_use", "z_log")
) + "))"


def day_sql(as_of, offset: int = 0) -> str:
    """A SQL date for ``as_of`` (a date, an ISO string, or a SQL date expression in parentheses) plus ``offset`` days."""
    if isinstance(as_of, str) and as_of.startswith("("):
        return f"({as_of} + {offset})" if offset else as_of
    day = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))
    return f"DATE '{(day + dt.timedelta(days=offset)).isoformat()}'"


def render(sql: str, as_of, offset: int = 0) -> str:
    """Substitute the as-of day (shifted by ``offset`` days) into one of the statements above."""
    return sql.replace(":as_of", day_sql(as_of, offset))


def user_change(as_of) -> str:
    """The churn / return report needs the login summary at D and at D-1."""
    now_sql = render(with_(LOGIN_TD) + "SELECT * FROM login_td", as_of)
    before_sql = render(with_(LOGIN_TD) + "SELECT * FROM login_td", as_of, -1)
    return render(ADS_USER_CHANGE, as_of).replace("SELECT * FROM login_td_now", now_sql).replace(
        "SELECT * FROM login_td_before", before_sql
    )


def report_history(as_of, offsets=(-2, -1, 0)) -> str:
    """Stored history of the new-buyer report after running it for D plus each of ``offsets`` days."""
    parts = [render(ADS_NEW_ORDER_USER_STATS, as_of, o) for o in sorted(set(offsets))]
    return "\nUNION ALL\n".join(f"SELECT * FROM ({p})" for p in parts)


ORDERS_TO_CHANNEL_ATTRIBUTION = with_(VIEWS_UNTIL) + """, seen AS (
  SELECT user_id, view_time, min(channel) AS channel FROM views WHERE user_id IS NOT NULL GROUP BY ALL),
orders AS (SELECT DISTINCT ON (id) id, CAST(user_id AS VARCHAR) AS user_id, create_time, total_amount FROM order_info
  WHERE ds <= :as_of AND CAST(create_time AS DATE) BETWEEN :as_of - 29 AND :as_of),
credited AS (SELECT o.*, s.channel FROM orders o ASOF LEFT JOIN seen s ON o.user_id = s.user_id AND o.create_time >= s.view_time)
SELECT :as_of AS dt, n AS recent_days, channel, count(*) AS order_count, count(DISTINCT user_id) AS order_user_count,
  CAST(sum(total_amount) AS DECIMAL(16,2)) AS order_total_amount
FROM credited, (VALUES (1), (7), (30)) w(n) WHERE CAST(create_time AS DATE) > :as_of - n GROUP BY ALL"""

SKUS_BOUGHT_TOGETHER = with_(LINES) + """, basket AS (
  SELECT DISTINCT order_id, sku_id FROM lines WHERE date_id BETWEEN :as_of - 29 AND :as_of),
each AS (SELECT sku_id, count(*) AS n FROM basket GROUP BY ALL),
pairs AS (SELECT a.sku_id AS a, b.sku_id AS b, count(*) AS n FROM basket a JOIN basket b ON a.order_id = b.order_id AND a.sku_id < b.sku_id GROUP BY ALL)
SELECT a AS sku_id_a, s.sku_name AS sku_name_a, b AS sku_id_b, t.sku_name AS sku_name_b, p.n AS order_count, p.n / x.n AS confidence_ab,
  p.n / y.n AS confidence_ba, p.n * (SELECT count(DISTINCT order_id) FROM basket) / (x.n * y.n) AS lift
FROM pairs p JOIN each x ON x.sku_id = a JOIN each y ON y.sku_id = b LEFT JOIN sku_info s ON s.id = a LEFT JOIN sku_info t ON t.id = b"""

LOG_TO_AD_SLOT_REPORT = """WITH lines AS (
  SELECT CAST(log AS JSON) AS j FROM (SELECT DISTINCT log, ds FROM z_log WHERE ds <= :as_of AND json_valid(log))),
dated AS (SELECT j, j->>'$.common.mid' AS device, CAST(epoch_ms(CAST(j->'$.ts' AS BIGINT)) + INTERVAL 8 HOUR AS DATE) AS day
  FROM lines WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.ts') IN ('BIGINT', 'UBIGINT')),
shown AS (SELECT day, device, unnest(CAST(j->'$.displays' AS JSON[])) AS d FROM dated WHERE json_type(j, '$.displays') = 'ARRAY'),
events AS (
  SELECT day, device, d->>'$.pos_id' AS pos_id, 1 AS display, 0 AS click FROM shown WHERE json_type(d, '$.pos_id') IN ('BIGINT', 'UBIGINT')
  UNION ALL SELECT day, device, j->>'$.page.from_pos_id', 0, 1 FROM dated WHERE j->>'$.page.from_pos_id' <> '' AND json_type(j, '$.page') = 'OBJECT'),
stats AS (SELECT n, pos_id, sum(display) AS displays, sum(click) AS clicks,
    count(DISTINCT CASE WHEN display = 1 THEN device END) AS d1, count(DISTINCT CASE WHEN click = 1 THEN device END) AS d2
  FROM events, (VALUES (1), (7), (30)) w(n) WHERE day BETWEEN :as_of - n + 1 AND :as_of GROUP BY ALL)
SELECT :as_of AS dt, n AS recent_days, pos_id, pos_location, pos_type, promotion_type, CAST(displays AS BIGINT) AS display_count,
  CAST(clicks AS BIGINT) AS click_count, d1 AS display_device_count, d2 AS click_device_count
FROM stats LEFT JOIN promotion_pos p ON CAST(p.id AS VARCHAR) = pos_id"""


ORDER_SUMMARIES_LATE_RESTATEMENT = with_(LINES) + """, touched AS (
  SELECT DISTINCT CAST(l.create_time AS DATE) AS date_id FROM order_detail l JOIN order_info o ON o.id = l.order_id
  WHERE l.ds <= :as_of AND o.ds <= :as_of AND :as_of IN (l.ds, o.ds) AND CAST(l.create_time AS DATE) < :as_of)
SELECT date_id, province_id, """ + _PROV + """, count(DISTINCT order_id) AS order_count_1d,
  CAST(sum(original) AS DECIMAL(16,2)) AS order_original_amount_1d, CAST(sum(activity) AS DECIMAL(16,2)) AS activity_reduce_amount_1d,
  CAST(sum(coupon) AS DECIMAL(16,2)) AS coupon_reduce_amount_1d, CAST(sum(total) AS DECIMAL(16,2)) AS order_total_amount_1d
FROM lines JOIN touched USING (date_id) LEFT JOIN base_province p ON p.id = province_id GROUP BY ALL"""


USERS_TO_PROFILE_TABLE = f"""WITH logins AS ({DWS_USER_USER_LOGIN_TD}), users AS ({DIM_USER_ZIP}), orders AS ({DWS_TRADE_USER_ORDER_TD}),
carts AS (SELECT user_id, sum(sku_num) AS n FROM ({DWD_TRADE_CART_FULL}) GROUP BY ALL),
favours AS (SELECT user_id, count(DISTINCT id) AS n FROM favor_info
  WHERE ds <= :as_of AND (cancel_time IS NULL OR CAST(cancel_time AS DATE) > :as_of) GROUP BY ALL),
coupons AS (SELECT user_id, count(DISTINCT id) AS n FROM coupon_use WHERE ds <= :as_of AND CAST(expire_time AS DATE) > :as_of
  AND id NOT IN (SELECT id FROM coupon_use WHERE ds <= :as_of AND used_time IS NOT NULL) GROUP BY ALL)
SELECT l.*, u.user_level, u.gender, o.order_date_first, o.order_date_last, coalesce(o.order_count_td, 0) AS order_count_td,
  CAST(coalesce(o.total_amount_td, 0) AS DECIMAL(16,2)) AS total_amount_td, CAST(coalesce(carts.n, 0) AS BIGINT) AS open_cart_num,
  coalesce(favours.n, 0) AS favor_count, coalesce(coupons.n, 0) AS unused_coupon_count
FROM logins l LEFT JOIN users u ON u.id = l.user_id LEFT JOIN orders o USING (user_id) LEFT JOIN carts USING (user_id)
LEFT JOIN favours USING (user_id) LEFT JOIN coupons USING (user_id)"""

CARTS_TO_ABANDONMENT_REPORT = """WITH last AS (
  SELECT DISTINCT ON (id) *, cart_price * sku_num AS amount FROM cart_info WHERE ds <= :as_of ORDER BY id, ds DESC),
judged AS (SELECT *, CASE WHEN is_ordered = '1' THEN 'ordered' WHEN ds = (SELECT max(ds) FROM cart_info WHERE ds <= :as_of) THEN 'open'
  ELSE 'removed' END AS outcome FROM last)
SELECT :as_of AS dt, category1_id, category1_name, category2_id, category2_name, category3_id, category3_name, count(*) AS entry_count,
  count(*) FILTER (outcome = 'ordered') AS ordered_count, count(*) FILTER (outcome = 'removed') AS removed_count,
  count(*) FILTER (outcome = 'open') AS open_count,
  CAST(coalesce(sum(amount) FILTER (outcome = 'ordered'), 0) AS DECIMAL(16,2)) AS ordered_amount,
  CAST(coalesce(sum(amount) FILTER (outcome = 'removed'), 0) AS DECIMAL(16,2)) AS removed_amount,
  CAST(coalesce(sum(amount) FILTER (outcome = 'open'), 0) AS DECIMAL(16,2)) AS open_amount
FROM judged LEFT JOIN sku_info s ON s.id = sku_id GROUP BY ALL"""

PAYMENTS_TO_SETTLEMENT_REPORT = f"""WITH p AS (SELECT DISTINCT ON (id) * FROM payment_info WHERE ds <= :as_of),
ranked AS (SELECT *, CAST(create_time AS DATE) AS day, payment_status = '1602' AS paid,
  row_number() OVER (PARTITION BY order_id, payment_status ORDER BY callback_time NULLS LAST, id) > 1 AND payment_status = '1602' AS again FROM p),
stats AS (SELECT n AS recent_days, payment_type, count(*) AS attempt_count, count(*) FILTER (paid) AS paid_count,
    coalesce(sum(total_amount) FILTER (paid), 0) AS paid_amount, count(*) FILTER (again) AS repeat_count,
    coalesce(sum(total_amount) FILTER (again), 0) AS repeat_amount
  FROM ranked, (VALUES (1), (7), (30)) w(n) WHERE day BETWEEN :as_of - n + 1 AND :as_of GROUP BY ALL)
SELECT :as_of AS dt, recent_days, payment_type, dic_name AS payment_type_name, attempt_count, paid_count, {rate("paid_count", "attempt_count")} AS paid_rate,
  CAST(paid_amount AS DECIMAL(16,2)) AS paid_amount, repeat_count, CAST(repeat_amount AS DECIMAL(16,2)) AS repeat_amount
FROM stats LEFT JOIN base_dic ON dic_code = payment_type AND parent_code = '11'"""

ORDERS_TO_COHORT_VALUE_REPORT = with_(LINES) + """, bought AS (
  SELECT *, CAST(date_trunc('week', date_id) AS DATE) AS week, CAST(date_trunc('week', min(date_id) OVER (PARTITION BY user_id)) AS DATE) AS cohort_week
  FROM lines WHERE date_id <= :as_of),
cohorts AS (SELECT cohort_week, count(DISTINCT user_id) AS size FROM bought GROUP BY ALL),
weeks AS (SELECT cohort_week, size, CAST(unnest(generate_series(CAST(cohort_week AS TIMESTAMP), CAST(:as_of AS TIMESTAMP), INTERVAL 7 DAY)) AS DATE) AS week FROM cohorts),
stats AS (SELECT w.cohort_week, w.week, size, count(DISTINCT user_id) AS users, count(DISTINCT order_id) AS orders, coalesce(sum(total), 0) AS amount
  FROM weeks w LEFT JOIN bought b ON b.cohort_week = w.cohort_week AND b.week = w.week GROUP BY ALL),
summed AS (SELECT *, sum(amount) OVER (PARTITION BY cohort_week ORDER BY week) AS td FROM stats)
SELECT :as_of AS dt, cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS week_number, size AS cohort_user_count, users AS order_user_count,
  orders AS order_count, CAST(amount AS DECIMAL(16,2)) AS order_total_amount, CAST(td AS DECIMAL(16,2)) AS total_amount_td,
  CAST((CAST(td * 200 AS BIGINT) + size) // (2 * size) / 100 AS DECIMAL(16,2)) AS amount_per_user FROM summed"""
